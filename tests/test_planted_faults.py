"""Each check reports a fault that the test plants in made-up rows, and nothing else."""

import datetime as dt
from plateau.plans import customers, sales

T = dt.datetime(2026, 1, 1)


def _rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_order_discounts(spark):
    mart = spark.sql("select * from values (1L, -5.00BD), (2L, -3.00BD), (3L, 0.00BD), (4L, -1.00BD) as t(order_id, mart_discount)")
    detail = spark.sql("select * from values (1L, -5.00BD), (2L, -2.99BD), (5L, -7.00BD) as t(order_id, detail_discount)")
    assert [r[0] for r in _rows(sales.discount_differences(mart, detail))] == [2, 4, 5]


def test_sellable_flag(spark):
    orders = spark.sql("select * from values (1L, true), (2L, false), (3L, true), (4L, false) as t(order_id, has_order_items)")
    lines = spark.sql("""select * from values (1L, 'item', 9.00BD, 9.00BD), (2L, 'fee', 2.00BD, 2.00BD), (3L, 'discount', 4.00BD, 4.00BD)
                         as t(order_id, line_item_type, amount, pos_net)""")
    assert _rows(sales.sellable_differences(orders, lines)) == [(2, False, True), (3, True, False)]


def test_offer_drift(spark):
    narrow = spark.sql("select date'2026-05-01' as business_date, 2L as null_offer_narrow union all select date'2026-05-02', 1L")
    wide = spark.sql("select date'2026-05-01' as business_date, 2L as null_offer_wide")
    assert [r.business_date.day for r in sales.offer_drift(narrow, wide).where("drifted").collect()] == [2]


def test_customer_totals(spark):
    attrs = spark.sql("""select * from values (1L, 2L, 7.00BD, 0L), (2L, 1L, 5.00BD, 0L), (3L, 1L, 1.00BD, 0L)
                         as t(mapped_cust_id, attr_orders, attr_net_sales, attr_guest_orders)""")
    orders = spark.sql("""select * from values (1L, 3.00BD, false), (1L, 4.00BD, false), (2L, 5.00BD, true), (4L, 1.00BD, false)
                          as t(mapped_cust_id, net_sales, is_guest_order)""")
    assert [r[0] for r in sorted(customers.customer_differences(attrs, orders).collect())] == [2, 3, 4]
