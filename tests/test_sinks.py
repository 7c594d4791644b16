"""Reload-window writes: older days kept, window replaced, emptied days gone, reruns idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from plateau.sources import sinks

RUN = dt.datetime(2026, 3, 1, 4)


def _rows(spark, days, tag):
    return spark.createDataFrame([(dt.date(2026, 1, d), tag, i) for d in days for i in range(2)],
                                 "business_date date, tag string, n int")


def _content(spark, target):
    return sorted(tuple(r) for r in sinks.read_table(spark, target).collect())


def test_replace_window(spark, tmp_path):
    target = str(tmp_path / "mart")
    sinks.replace_window(spark, _rows(spark, [1, 2, 3, 4, 5], "old"), target, "business_date", None, RUN)
    assert len(_content(spark, target)) == 10
    # Reload from Jan 3: day 4 has no rows any more, day 6 is new.
    new = _rows(spark, [3, 5, 6], "new")
    sinks.replace_window(spark, new, target, "business_date", dt.date(2026, 1, 3), RUN)
    got = _content(spark, target)
    days = {(r[0].day, r[1]) for r in got}
    assert days == {(1, "old"), (2, "old"), (3, "new"), (5, "new"), (6, "new")}
    # Rows before the start date in the new input are ignored; a rerun changes nothing.
    sinks.replace_window(spark, new.unionByName(_rows(spark, [1], "stray")), target, "business_date",
                         dt.date(2026, 1, 3), RUN)
    assert _content(spark, target) == got
    # A run that stopped before its manifest was committed leaves the table as it was.
    _rows(spark, [7], "half").write.parquet(f"{target}/runs/zzzz/_part=2026-01-07")
    assert _content(spark, target) == got


def test_replace_all(spark, tmp_path):
    target = str(tmp_path / "dim")
    sinks.replace_all(spark, _rows(spark, [1], "a"), target, RUN)
    sinks.replace_all(spark, _rows(spark, [2], "b"), target, RUN)
    assert {r.tag for r in sinks.read_table(spark, target).select("tag").distinct().collect()} == {"b"}
    assert sinks.read_table(spark, target).where(F.col("tag") == "a").count() == 0


def test_a_late_repair_of_an_earlier_hour_is_read(spark, tmp_path):
    target = str(tmp_path / "mart")
    day = dt.date(2026, 1, 1)
    sinks.replace_window(spark, _rows(spark, [1], "nine"), target, "business_date", day, RUN.replace(hour=9))
    sinks.replace_window(spark, _rows(spark, [1], "repair of eight"), target, "business_date", day, RUN.replace(hour=8))
    assert {r[1] for r in _content(spark, target)} == {"repair of eight"}
    # A window that came out empty leaves an empty table.
    sinks.replace_window(spark, _rows(spark, [1], "x").limit(0), target, "business_date", day, RUN)
    assert sinks.read_table(spark, target) is None


def _users(spark, rows):
    return spark.createDataFrame([(k, p, dt.date(2026, 1, d), v) for k, p, d, v in rows], "k string, p string, day date, v int")


def test_update_keys_moves_a_key_to_its_new_day(spark, tmp_path):
    target = str(tmp_path / "users")

    def content():
        return sorted((r.k or "", r.p or "", r.day.day, r.v) for r in sinks.read_table(spark, target).collect())

    def update(rows, **options):
        return sinks.update_keys(spark, _users(spark, rows), target, ["k", "p"], "day", RUN, **options)

    update([("a", "x", 1, 1), ("b", "x", 1, 1), ("a", None, 2, 1), ("c", "x", 3, 1)])
    before = {r.part: r.path for r in sinks.current_manifest(spark, target).collect()}
    update([("a", "x", 4, 2), ("a", None, 2, 2), ("c", "x", 4, 2)])
    assert content() == [("a", "", 2, 2), ("a", "x", 4, 2), ("b", "x", 1, 1), ("c", "x", 4, 2)]
    # Day 3 is empty now and gone.
    assert {r.part for r in sinks.current_manifest(spark, target).collect()} == {"2026-01-01", "2026-01-02", "2026-01-04"} and len(before) == 3
    before = {r.part: r.path for r in sinks.current_manifest(spark, target).collect()}
    # Only earlier values replace stored ones, and days without a change stay as they are.
    update([("a", "x", 1, 3), ("b", "x", 2, 0), ("d", "x", 2, 9)], first_by=["v"])
    assert content() == [("a", "", 2, 2), ("a", "x", 4, 2), ("b", "x", 2, 0), ("c", "x", 4, 2), ("d", "x", 2, 9)]
    assert [r.path for r in sinks.current_manifest(spark, target).collect() if r.part == "2026-01-04"] == [before["2026-01-04"]]
    assert update([("a", "x", 1, 3)], first_by=["v"]) is None


def test_clustered_files_hold_separate_ranges(spark, tmp_path):
    target = str(tmp_path / "dim")
    rows = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.replace_all(spark, rows, target, RUN, cluster_by=["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    table = sinks.read_table(spark, target)
    spans = sorted((r.a, r.b) for r in table.groupBy(F.input_file_name()).agg(F.min("id").alias("a"), F.max("id").alias("b")).collect())
    assert len(spans) > 2 and all(b < a for (_, b), (a, _) in zip(spans, spans[1:])) and table.count() == 20_000
