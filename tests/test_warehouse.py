"""Job-log reports over made-up jobs whose texts mention tables in every way."""

import datetime as dt

import pytest

from plateau.plans import warehouse as W
from plateau.sources.schemas import schema

from oracle import compare

NOON = dt.datetime(2026, 3, 2, 18, tzinfo=dt.timezone.utc)
DAY = dt.date(2026, 3, 2)


def _log(spark, folder, jobs):
    """Write made-up jobs: (user, query, referenced tables, other columns)."""
    rows = [(i, other.get("at", NOON), user, other.get("kind", "query"), "DONE", other.get("error"), other.get("bytes"), 10, other.get("cached", False), query,
             [tuple(name.split(".")) if name else (None, "x") for name in tables]) for i, (user, query, tables, other) in enumerate(jobs)]
    spark.createDataFrame(rows, schema("job_log")).write.parquet(f"{folder}/job_log.parquet")
    return str(folder)


@pytest.mark.parametrize("query, raw", [
    ("select 1 from raw_pos.orders", 1),
    ("select 1 from `RAW_POS`.`orders` o", 1),
    ("select 1 from `shop.raw_pos.orders`", 1),
    ("select 1 from shop . raw_pos . orders", 1),
    ("select 1 from mart.raw_pos_summary", 0),
    ("select 1 from mart.raw_pos", 0),
    ("select 1 from my_raw_pos.orders", 0),
    ("-- raw_pos.orders\nselect 1 from mart.orders", 0),
    ("/* raw_pos.orders\n -- */ select '-- ' from raw_pos.orders", 1),
    ("select '/*' as a, \"raw_pos.orders\" as b from mart.orders -- */ raw_pos.orders", 0),
    ("select 1 /* raw_pos.orders", 0),
    (None, 0),
])
def test_only_names_count(spark, tmp_path, query, raw):
    row = W.query_log_usage(spark, _log(spark, tmp_path, [("a", query, [], {})])).first()
    assert (row.jobs, row.raw_jobs) == (1, raw)


def test_usage_per_user_and_day(spark, tmp_path):
    root = _log(spark, tmp_path, [
        ("A@x.com ", "select * from curated.orders where customer_type = 'person'", [], {"bytes": 5}),
        ("a@x.com", "select 1 -- customer_type = 'person'", [], {"error": "stopped"}),
        ("a@x.com", "select 1", [], {"cached": True, "bytes": 0}),
        # Still the evening of the day before in the business's zone.
        ("a@x.com", "select 1 from legacy.orders", [], {"at": dt.datetime(2026, 3, 2, 5, tzinfo=dt.timezone.utc)}),
        (None, None, [], {"kind": "load"}),
    ])
    got = {(r.user_email, r.job_date): tuple(r)[2:] for r in W.query_log_usage(spark, root).collect()}
    assert got == {
        ("a@x.com", DAY): (3, 1, 1, 5, 30, 0, 0, 0, 1, 1, 1),
        ("a@x.com", DAY - dt.timedelta(days=1)): (1, 0, 0, 0, 10, 0, 1, 0, 0, 0, 0),
        (None, DAY): (1, 0, 0, 0, 10, 0, 0, 0, 0, 0, 0)}
    assert {r.job_date for r in W.query_log_usage(spark, root, start=DAY, end=DAY).collect()} == {DAY}
    own = W.query_log_usage(spark, root, table_groups={"orders": ("curated.orders", "legacy.orders")}, text_patterns={})
    assert own.columns[-1] == "orders_jobs" and own.groupBy().sum("orders_jobs").first()[0] == 2


def test_direct_users_and_users_of_views(spark, tmp_path):
    later = NOON + dt.timedelta(hours=1)
    root = _log(spark, tmp_path, [
        ("a", "select 1 from mart.orders", ["mart.orders", "MART.`orders`"], {}),
        ("A ", "select 1 from x.mart.orders.y", ["mart.orders"], {"at": later}),
        ("b", "select 1 from curated.orders -- mart.orders", ["curated.orders", "mart.orders"], {}),
        ("c", "select 1 from mart.orders_old", ["mart.orders_old", None], {}),
        ("d", None, ["mart.orders"], {"kind": "script"}),
        ("e", "select 1 from mart.orders", ["mart.orders"], {"error": "accessDenied"}),
        ("f", "select 1 from mart.orders", ["mart.orders"], {"kind": "load"}),
    ])
    got = {f"{r.schema_name}.{r.table_name}": tuple(r)[2:] for r in W.table_dependency_audit(spark, root).collect()}
    noon, later = (t.replace(tzinfo=None) for t in (NOON, later))
    assert {name: row[:3] for name, row in got.items()} == {"mart.orders": (2, 2, 1), "curated.orders": (1, 0, 1), "mart.orders_old": (1, 0, 1)}
    assert got["mart.orders"][3] - got["curated.orders"][3] == later - noon


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(W.query_log_usage, W.QUERY_LOG_USAGE_SQL), (W.table_dependency_audit, W.TABLE_DEPENDENCY_AUDIT_SQL)])
def test_reports_match_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert compare(job(spark, root), sql, root) > 0
