"""Replayed message events: rows are selected first, then counted by distinct id or kept once per id."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plateau.operators import campaigns as C
from plateau.plans import campaigns as P
from plateau.sources.schemas import schema

from oracle import compare

T = dt.datetime
D = dt.date(2026, 3, 2)


def _event(id_, event_type, channel, user, workspace="main", ingested=T(2026, 3, 2, 12), day=D,
           campaign="camp-1", variation="v1", machine_open=None):
    return (id_, event_type, channel, None, user, workspace, day, T.combine(day, dt.time(9)), ingested,
            campaign, None, None, None, None, variation, None, None, 0, machine_open, None, None)


def _events(spark, rows):
    return spark.createDataFrame(rows, schema("message_events"))


def test_one_copy_per_id_after_the_row_filter(spark):
    """An id whose copies disagree keeps, per job, the first-ingested copy among the rows that job selects."""
    ev = _events(spark, [
        _event("e1", "send", "push", "100", ingested=T(2026, 3, 2, 14)),
        _event("e1", "impression", "banner", "200", workspace="catering", ingested=T(2026, 3, 2, 13)),
        _event("e2", "send", "email", "300", ingested=T(2026, 3, 2, 15)),
        _event("e2", "send", "email", "301", ingested=T(2026, 3, 2, 10)),
        _event("e3", "open", "email", "300"),
    ])
    main = C.activity(ev.where("workspace = 'main'")).orderBy("id").collect()
    assert [(r.id, r.channel, r.external_user_id) for r in main] == [("e1", "push", "100"), ("e2", "email", "301")]
    every = {r.id: (r.workspace, r.channel) for r in C.activity(ev).collect()}
    assert every == {"e1": ("catering", "banner"), "e2": ("main", "email")}
    assert [r.id for r in C.engagements(ev).collect()] == ["e3"]


def test_day_fact_counts_distinct_ids_per_measure(spark):
    """Identical replays count once; a replay that lands in another grain counts there too."""
    ev = _events(spark, [
        _event("s1", "send", "email", "1"),
        _event("s1", "send", "email", "1"),
        _event("s2", "send", "email", "2"),
        _event("s2", "send", "email", "2", day=dt.date(2026, 3, 3)),
        _event("o1", "open", "email", "1", machine_open=True),
        _event("o2", "open", "email", "2"),
        _event("o2", "open", "email", "2"),
        _event("c1", "click", "email", None),
        _event("x1", "send", "email", "3", campaign=None),
    ])
    rows = {r.event_date: r for r in C.campaign_day_fact(ev).collect()}
    first, second = rows[D], rows[dt.date(2026, 3, 3)]
    assert (first.send_events, first.opens_all, first.opens_human, first.clicks) == (2, 2, 1, 1)
    assert (first.unique_sent_users, first.unique_openers_human, first.unique_clickers) == (2, 1, 0)
    assert first.unique_sent_users_matchable == 2
    assert (second.send_events, second.unique_sent_users) == (1, 1)
    assert len(rows) == 2


@pytest.mark.parametrize("job, sql", [
    (P.message_activity, P.MESSAGE_ACTIVITY_SQL),
    (P.message_engagements, P.MESSAGE_ENGAGEMENTS_SQL),
    (P.campaign_day_fact, P.CAMPAIGN_DAY_FACT_SQL),
    (P.campaign_days, P.CAMPAIGN_DAYS_SQL),
    (P.engagement_rate, P.ENGAGEMENT_RATE_SQL),
    (P.dispatch_engagement, P.DISPATCH_ENGAGEMENT_SQL),
    (P.program_user_build, P.PROGRAM_USER_SQL),
    (P.all_conversions, P.ALL_CONVERSIONS_SQL),
    (P.extract_properties, P.EXTRACT_PROPERTIES_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_messaging_jobs_on_odd_rows(spark, odd, job, sql):
    """The tables with repeated ids, disagreeing copies and NULLs give the reference SQL's rows."""
    compare(job(spark, odd), sql, odd)


def test_sketch_reach_within_tolerance(spark, sf001):
    """Merged daily sketches estimate each program's reach within 2% (or 2 users under 100)."""
    rows = P.sketch_reach(spark, sf001).collect()
    assert rows
    for r in rows:
        allowed = 2 if r.exact_users < 100 else 0.02 * r.exact_users
        assert abs(r.approx_users - r.exact_users) <= allowed, r


def test_daily_sketches_estimate_their_own_counts(spark, sf001):
    """Each stored daily sketch estimates the exact distinct count beside it."""
    days = P.campaign_day_sketches(spark, sf001).select(
        "unique_sent_users", "unique_openers_human", "unique_clickers",
        F.hll_sketch_estimate("sent_users_sketch").alias("sent"),
        F.hll_sketch_estimate("opener_users_sketch").alias("openers"),
        F.hll_sketch_estimate("clicker_users_sketch").alias("clickers")).collect()
    assert days
    for r in days:
        for exact, approx in ((r.unique_sent_users, r.sent), (r.unique_openers_human, r.openers),
                              (r.unique_clickers, r.clickers)):
            allowed = 2 if exact < 100 else 0.02 * exact
            assert abs((approx or 0) - exact) <= allowed, r


def test_latest_before_equals_all_pairs(spark):
    """Random made-up times with many ties, repeated programs, and one busy customer."""
    import random

    r = random.Random(8)
    events = [(r.choice([1, 1, 1, 2, 3]), r.randrange(-300, 300), r.choice("pqr"), i) for i in range(400)]
    moments = [(r.choice([1, 1, 2, 4]), r.randrange(-300, 300), i) for i in range(300)]
    windows = {"near": 7, "far": 40, "mid": 23}
    want = {}
    for cust, at, m in moments:
        met = [(t, p, e) for c, t, p, e in events if c == cust and t <= at]
        last = min((e for e in met if at - e[0] < 40), key=lambda e: (-e[0], e[1], e[2]), default=None)
        want[m] = (last, *[len({p for t, p, _ in met if at - t < length}) for length in windows.values()])
    found = C.latest_before(spark.createDataFrame(moments, "cust long, at long, m int"),
                            spark.createDataFrame(events, "cust long, at long, program_id string, event_id int"), windows).collect()
    assert len(found) == len(moments)
    assert {row.m: (tuple(row.latest) if row.latest else None, row.near, row.far, row.mid) for row in found} == want


def test_empty_ranges_give_one_row_without_shares(spark, sf0001):
    for job, count in ((P.exposure_coverage, "person_orders"), (P.click_to_order, "clicks")):
        row, = job(spark, sf0001, "2031-01-01", "2031-01-02").collect()
        assert row[count] == 0 and all(value is None for name, value in row.asDict().items() if name != count)


def test_scorecard_of_a_range(spark, sf001):
    days = "between '2026-02-10' and '2026-04-20'"
    shared, own = P.CAMPAIGN_SCORECARD_SQL.split("\n, x as (")
    own = own.replace("where is_activity and workspace", f"where event_date {days} and is_activity and workspace")
    own = own.replace("where engagement_type is not null and not", f"where event_date {days} and engagement_type is not null and not")
    own = own.replace("where rn = 1 group by 1\n)\nselect r.", f"where rn = 1 and cast(exposure_utc as date) {days} group by 1\n)\nselect r.")
    assert own.count(days) == 3
    sql = f"{shared}\n, x as ({own}"
    assert compare(P.campaign_scorecard(spark, sf001, "2026-02-10", "2026-04-20"), sql, sf001) > 0


def test_day_fact_reads_events_without_holding_their_keys(spark, sf0001):
    """The scan only deals rows out; keys are folded after the shuffle, in parts of bounded size."""
    plan = P.campaign_day_sketches(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "Aggregate" not in plan.rsplit(" Exchange ", 1)[1]
