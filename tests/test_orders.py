from pyspark.sql import functions as F

from plateau.operators.orders import ORDER_CHANNEL_SQL as CHANNEL_SQL
from plateau.operators.orders import ORDER_IDENTITY_SQL as IDENTITY_SQL
from plateau.operators.orders import ORDER_MART_SQL as MART_SQL
from plateau.operators.orders import OrderBuild, latest_digital, loyalty_order_link
from plateau.plans.sales import SALES_SUMMARY_SQL, sales_summary
from plateau.sources.tables import Raw

from oracle import compare


def test_mart_matches_sql(spark, sf001):
    ob = OrderBuild(Raw(spark, sf001))
    assert compare(ob.mart, MART_SQL, sf001) > 0


def test_channel_matches_sql(spark, sf001):
    ob = OrderBuild(Raw(spark, sf001))
    compare(ob.channel, CHANNEL_SQL, sf001)


def test_identity_matches_sql(spark, sf001):
    ob = OrderBuild(Raw(spark, sf001))
    compare(ob.identity, IDENTITY_SQL, sf001)


def test_odd_rows_one_row_per_order(spark, odd):
    ob = OrderBuild(Raw(spark, odd))
    m = ob.mart
    assert m.count() == m.select("order_id").distinct().count()
    compare(m, MART_SQL, odd)


def test_sales_summary(spark, sf001):
    compare(sales_summary(spark, sf001), SALES_SUMMARY_SQL, sf001)


def test_orders_of_one_day_shuffle_that_day(spark, sf001):
    """Digital orders and ledger entries of other orders are dropped before their shuffle, and the result is the same."""
    from plateau.plans.common import Builds

    b = Builds(spark, sf001)
    day = b.raw.latest_business_date()
    within = b.within(day, day).ob
    columns = within.full.columns
    assert sorted(map(str, within.full.collect())) == sorted(map(str, b.ob.full.where(F.col("business_date") == day).select(columns).collect()))
    for part, whole in ((latest_digital(b.raw, within.wanted), latest_digital(b.raw)), (loyalty_order_link(b.raw, orders=within.wanted), loyalty_order_link(b.raw))):
        assert part.count() * 20 < whole.count()
        assert "LeftSemi" in part._jdf.queryExecution().optimizedPlan().toString()
