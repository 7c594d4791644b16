"""Hand-built cases for the business rules, and brute-force checks of the joins."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from plateau.operators import campaigns as C
from plateau.operators import loyalty as L
from plateau.operators.customers import order_sequence
from plateau.sources.schemas import schema

T = dt.datetime


def _members(spark, rows):
    return spark.createDataFrame(rows, schema("loyalty_members"))


def _member(user_id, accounts, tiers=(), mappings=()):
    return (user_id, None, None, None, None, None, None, T(2024, 1, 1), T(2024, 1, 1), T(2024, 1, 1),
            list(mappings), list(tiers), list(accounts), [])


def _ledger(spark, rows):
    return spark.createDataFrame(rows, schema("point_ledger"))


def _entry(tid, user, account, points, day):
    return (tid, user, account, "pos", tid, None, points, 1 if points > 0 else 2, "order",
            T.combine(day, dt.time(12)), day, T.combine(day, dt.time(12)))


def test_fifo_example(spark):
    """+100, +50, +70, -120: 100 points survive, all expiring a year after February's end."""
    from decimal import Decimal as D
    acct = [("Individual Points", True, D("100"), D("220"), T(2026, 3, 1), T(2026, 3, 1))]
    members = _members(spark, [_member("U-1", acct)])
    ledger = _ledger(spark, [
        _entry("t1", "u-1", "Individual Points", D("100"), dt.date(2026, 1, 10)),
        _entry("t2", "u-1", "Individual Points", D("50"), dt.date(2026, 2, 1)),
        _entry("t3", "U-1", "Individual Points", D("70"), dt.date(2026, 2, 28)),
        _entry("t4", "u-1", "Individual Points", D("-120"), dt.date(2026, 3, 1)),
        # A repeated ledger row changes nothing once ledger rows are made distinct.
    ])
    out = L.points_expiring(ledger, members, dt.date(2026, 6, 1)).collect()
    assert [(r.user_id, r.expiry_date, float(r.points_expiring)) for r in out] == [
        ("U-1", dt.date(2027, 2, 28), 100.0)]
    assert out[0].sweep_date == dt.date(2027, 3, 1)


def test_catering_points_expire_on_november_30(spark):
    assert spark.range(1).select(
        L.expiry_date(F.lit(dt.date(2025, 12, 1)), F.lit("Catering Points")).alias("a"),
        L.expiry_date(F.lit(dt.date(2025, 11, 30)), F.lit("Catering Points")).alias("b"),
        L.expiry_date(F.lit(dt.date(2024, 2, 29)), F.lit("Individual Points")).alias("c"),
    ).first() == (dt.date(2026, 11, 30), dt.date(2025, 11, 30), dt.date(2025, 2, 28))


def test_bucketed_pairs_match_brute_force(spark):
    rnd = random.Random(7)
    base = T(2026, 1, 1)
    left = [(rnd.randint(1, 4), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))) for _ in range(300)]
    right = [(rnd.randint(1, 4), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))) for _ in range(300)]
    # Exact boundary cases: 0 h and exactly 72 h apart.
    left += [(9, base), (9, base + dt.timedelta(hours=10))]
    right += [(9, base + dt.timedelta(hours=72)), (9, base + dt.timedelta(hours=10))]
    ldf = spark.createDataFrame(left, "cust bigint, lt timestamp").withColumn("li", F.monotonically_increasing_id())
    rdf = spark.createDataFrame(right, "cust bigint, rt timestamp").withColumn("ri", F.monotonically_increasing_id())
    got = sorted((r.li, r.ri) for r in C.bucketed_pairs(ldf, rdf, "cust", "lt", "rt", 0, 72).collect())
    L_ = ldf.collect()
    R_ = rdf.collect()
    want = sorted((a.li, b.ri) for a in L_ for b in R_
                  if a.cust == b.cust and 0 <= (b.rt - a.lt).total_seconds() <= 72 * 3600)
    assert got == want
    got_open = C.bucketed_pairs(ldf, rdf, "cust", "lt", "rt", 0, 72, hi_open=True).count()
    want_open = sum(1 for a in L_ for b in R_
                    if a.cust == b.cust and 0 <= (b.rt - a.lt).total_seconds() < 72 * 3600)
    assert got_open == want_open


def test_order_sequence_matches_plain_window(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        cust = 1 if i % 3 == 0 else rnd.randint(2, 30)   # one hot customer
        local = None if i % 37 == 0 else T(2025, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 60))
        bd = (local or T(2025, 1, 1)).date()
        rows.append((i, cust, bd, local))
    rows.append((999, None, dt.date(2025, 1, 1), None))
    df = spark.createDataFrame(rows, "order_id bigint, mapped_cust_id bigint, business_date date, "
                                     "order_datetime_local timestamp_ntz")
    got = {r.order_id: (r.customer_order_count, r.days_since_prev_order) for r in order_sequence(df).collect()}
    w = Window.partitionBy("mapped_cust_id").orderBy(F.col("order_datetime_local").asc_nulls_first(), "order_id")
    plain = (df.where("mapped_cust_id is not null")
             .select("order_id", F.row_number().over(w).alias("n"),
                     F.datediff("business_date", F.lag("business_date").over(w)).alias("d")))
    want = {r.order_id: (r.n, r.d) for r in plain.collect()}
    assert got == want


def test_engagement_rate_example(spark):
    """4 users sent; one machine open; another user clicks twice: 0.25 human and 0.5 all."""
    # Made-up events for the test.
    cols = ("id string, event_type string, channel string, external_user_id string, workspace string, "
            "event_date date, event_timestamp timestamp_ntz, campaign_id string, canvas_id string, "
            "is_canvas bigint, machine_open boolean, message_variation_id string, dispatch_id string, "
            "ingested_at timestamp")
    d = dt.date(2026, 2, 1)
    ts = T(2026, 2, 1, 9)
    rows = [(f"s{u}", "send", "email", f"{u}", "main", d, ts, "p1", None, 0, None, "v", "d1", ts) for u in range(4)]
    rows += [("o1", "open", "email", "0", "main", d, ts, "p1", None, 0, True, "v", "d1", ts),
             ("c1", "click", "email", "1", "main", d, ts, "p1", None, 0, None, "v", "d1", ts),
             ("c2", "click", "email", "1", "main", d, ts, "p1", None, 0, None, "v", "d1", ts)]
    ev = spark.createDataFrame(rows, cols)
    base = C.activity(ev).groupBy("program_id").agg(F.countDistinct("external_user_id").alias("b")).first().b
    eng = C.engagements(ev).groupBy("program_id").agg(
        F.countDistinct(F.when(F.col("is_human"), F.col("external_user_id"))).alias("h"),
        F.countDistinct("external_user_id").alias("a")).first()
    assert (eng.h / base, eng.a / base) == (0.25, 0.5)
