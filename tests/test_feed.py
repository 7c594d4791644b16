"""The attribute feed round trip, and the churn score's range and order."""

import datetime as dt
import json

from pyspark.sql import functions as F

from plateau.operators.customers import attribute_feed
from plateau.plans import loyalty
from plateau.plans.customers import customer_attribute_build
from plateau.sources import sinks

RUN = dt.datetime(2026, 7, 1, 5)


def test_feed_round_trip(spark, sf0001):
    attrs = customer_attribute_build(spark, sf0001).cache()
    ids = {str(r.mapped_cust_id) for r in attrs.select("mapped_cust_id").collect()}
    first, state = attribute_feed(attrs, None, RUN)
    rows = first.collect()
    assert {r.external_id for r in rows} == ids and len(rows) == len(ids)
    payload = json.loads(rows[0].payload)
    assert list(payload) == attrs.columns
    # A later run where only recency moved exports nothing.
    later = attrs.withColumn("days_since_last_order", F.col("days_since_last_order") + 5)
    assert attribute_feed(later, state, RUN)[0].count() == 0
    # One customer with one more order is the only row exported.
    one = min(int(i) for i in ids)
    bumped = attrs.withColumn("lifetime_order_count", F.when(F.col("mapped_cust_id") == one, F.col("lifetime_order_count") + 1)
                              .otherwise(F.col("lifetime_order_count")))
    assert [r.external_id for r in attribute_feed(bumped, state, RUN)[0].collect()] == [str(one)]
    attrs.unpersist()


def test_feed_writes_nulls(spark, sf0001):
    attrs = customer_attribute_build(spark, sf0001).withColumn("mapped_email", F.lit(None).cast("string")).limit(1)
    payload = json.loads(attribute_feed(attrs, None, RUN)[0].first().payload)
    assert "mapped_email" in payload and payload["mapped_email"] is None


def test_churn_scores_are_probabilities_rising_with_recency(spark, sf001):
    from plateau.plans.customers import churn_propensity

    rows = churn_propensity(spark, sf001).collect()
    assert rows and len({r.mapped_cust_id for r in rows}) == len(rows)
    for r in rows:
        assert 0.0 <= r.churn_score <= 1.0 and r.expected_gap_days >= 1.0 and r.orders >= 1
        assert r.days_since_last_order >= 1 and r.first_order_date <= r.last_order_date
    # With an equal expected gap, a longer silence never scores lower.
    by_gap = {}
    for r in rows:
        by_gap.setdefault(round(r.expected_gap_days, 6), []).append(r)
    for group in by_gap.values():
        group.sort(key=lambda r: r.days_since_last_order)
        assert all(a.churn_score <= b.churn_score for a, b in zip(group, group[1:]))


def test_loyalty_feed_sends_only_changes(spark, sf0001, tmp_path):
    first = loyalty.export_loyalty_feed(spark, sf0001, str(tmp_path), RUN)
    sent = {r.external_id: json.loads(r.payload) for r in first.collect()}
    assert sent and all(list(p) == ["points_balance", "points_to_expire_eom", "loyalty_user_id"] for p in sent.values())
    assert loyalty.export_loyalty_feed(spark, sf0001, str(tmp_path), RUN).count() == 0
    state = sinks.read_part(spark, str(tmp_path), "state").select("external_id", "payload")
    assert {r.external_id for r in state.collect()} == set(sent)
    one = min(sent)
    old = state.withColumn("payload", F.when(F.col("external_id") == one, "{}").otherwise(F.col("payload")))
    assert [r.external_id for r in loyalty.loyalty_attribute_feed(spark, sf0001, old, RUN).collect()] == [one]
