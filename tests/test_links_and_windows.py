"""Ledger copies that disagree, and time windows to the microsecond, on rows made up for the tests."""

import datetime as dt
from types import SimpleNamespace

from plateau.operators.campaigns import bucketed_pairs
from plateau.operators.orders import loyalty_order_link


def test_copies_of_a_ledger_row_that_name_different_orders_link_both(spark):
    ledger = spark.createDataFrame(
        [("t1", "U1", " 10 ", dt.datetime(2026, 1, 1)), ("t1", "u1", "11", dt.datetime(2026, 1, 2)),
         ("t2", "u2", "11", dt.datetime(2026, 1, 3)), ("t3", "u2", "x", dt.datetime(2026, 1, 4))],
        "point_transaction_id string, user_id string, pos_transaction_key string, last_updated_at timestamp")
    members = spark.createDataFrame([("u1", " A@x.org", []), ("u2", "cater_b@x.org", [])],
                                    "user_id string, email string, mappings array<struct<external_user_id: string, id_type: string, updated_at: timestamp>>")
    links = loyalty_order_link(SimpleNamespace(point_ledger=ledger, loyalty_members=members)).collect()
    assert {r.order_id: r.loyalty_email for r in links} == {10: "a@x.org", 11: "b@x.org"}


def test_a_send_just_after_the_order_does_not_pair(spark):
    order = dt.datetime(2026, 1, 5, 12, 0, 0, 500_000)
    sends = spark.createDataFrame([(1, "after", order + dt.timedelta(microseconds=1)), (1, "same", order), (1, "edge", order - dt.timedelta(hours=72)),
                                   (1, "early", order - dt.timedelta(hours=72, microseconds=1))], "cust long, name string, sent timestamp")
    orders = spark.createDataFrame([(1, order)], "cust long, ordered timestamp")
    assert {r.name for r in bucketed_pairs(sends, orders, "cust", "sent", "ordered", 0, 72).collect()} == {"same", "edge"}
