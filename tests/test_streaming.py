"""The event streams against batch results, with a restart between two arrivals of files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from plateau.sources.tables import Raw
from plateau.streaming import events as S


def _split(spark, root, folder, parts):
    """Write the event feed as `parts` files in arrival order, one folder per part."""
    ev = Raw(spark, root).message_events.withColumn("_part", F.pmod(F.abs(F.hash("id")), F.lit(parts)))
    paths = []
    for p in range(parts):
        d = os.path.join(folder, f"part{p}")
        ev.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(d)
        paths.append(d)
    return paths


def test_ingest_survives_restart(spark, sf0001, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "ckpt"))
    parts = _split(spark, sf0001, str(tmp_path / "parts"), 3)
    src = tmp_path / "src"
    src.mkdir()
    target, ckpt = str(tmp_path / "landed"), str(tmp_path / "stream-ckpt")
    # First arrival: two files, then the job stops.
    for p in parts[:2]:
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), src / f"{os.path.basename(p)}.parquet")
    S.ingest_events(spark, str(src), target, ckpt, max_files=1)
    # Second arrival after the restart, including replays of ids already landed.
    f = [x for x in os.listdir(parts[2]) if x.endswith(".parquet")][0]
    os.link(os.path.join(parts[2], f), src / "part2.parquet")
    S.ingest_events(spark, str(src), target, ckpt, max_files=1)
    landed = S.landed_events(spark, target)
    want = Raw(spark, sf0001).message_events.select("id").distinct().count()
    assert landed.count() == want
    assert landed.select("id").distinct().count() == want


def test_daily_counts_within_bounds(spark, sf0001, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "ckpt"))
    got = S.campaign_daily_stream(spark, sf0001)
    from plateau.operators.campaigns import with_program
    ev = with_program(Raw(spark, sf0001).message_events).where(F.col("program_id").isNotNull())
    upper = ev.groupBy(F.to_date(F.col("event_timestamp")).alias("event_date"), "program_id", "channel",
                       "event_type").agg(F.countDistinct("id").alias("hi"))
    j = upper.join(got, ["event_date", "program_id", "channel", "event_type"], "left")
    assert j.where(F.coalesce("events", F.lit(0)) > F.col("hi")).count() == 0
    assert got.agg(F.sum("events")).first()[0] > 0


def _event(id_, ingested, event_type="click", at=dt.datetime(2026, 3, 1, 12), campaign="c1"):
    """A made-up event for the test."""
    return {"id": id_, "event_type": event_type, "channel": "email", "campaign_id": campaign, "event_date": at.date(), "event_timestamp": at,
            "ingested_at": dt.datetime(2026, 3, 1, ingested, tzinfo=dt.timezone.utc), "user_id": "u", "workspace": "main"}


def _arrive(spark, folder, rows):
    """Append events to the source as one file."""
    from plateau.sources.schemas import schema

    columns = schema("message_events")
    fields = spark.createDataFrame([], columns).columns
    spark.createDataFrame([tuple(row.get(c) for c in fields) for row in rows], columns).coalesce(1).write.mode("append").parquet(folder)


def test_the_earliest_copy_wins_across_batches_and_restarts(spark, tmp_path):
    src, target, ckpt = (str(tmp_path / x) for x in ("src", "landed", "ckpt"))
    _arrive(spark, src, [_event("a", 9, "click"), _event("b", 5, "send")])
    S.ingest_events(spark, src, target, ckpt)
    _arrive(spark, src, [_event("a", 7, "open"), _event("b", 6, "open"), _event("c", 1, "send")])
    S.ingest_events(spark, src, target, ckpt)
    landed = S.landed_events(spark, target)
    assert sorted((r.id, r.event_type) for r in landed.collect()) == [("a", "open"), ("b", "send"), ("c", "send")]
    # The stored table itself has one row per id, so reading it shuffles nothing.
    assert "Exchange" not in landed._jdf.queryExecution().toString()


def test_a_merge_that_was_missed_is_made_up_for(spark, tmp_path, monkeypatch):
    src, target, ckpt = (str(tmp_path / x) for x in ("src", "landed", "ckpt"))
    _arrive(spark, src, [_event("a", 9), _event("b", 5)])
    with monkeypatch.context() as stopped:
        stopped.setattr(S, "merge_landed", lambda *_: None)
        S.ingest_events(spark, src, target, ckpt)
    assert S.landed_events(spark, target).count() == 0
    S.ingest_events(spark, src, target, ckpt)
    S.merge_landed(spark, target)
    assert sorted(r.id for r in S.landed_events(spark, target).collect()) == ["a", "b"]


def test_late_rows_revise_a_day_until_the_watermark_passes(spark, tmp_path):
    src, target, ckpt = (str(tmp_path / x) for x in ("src", "counts", "ckpt"))
    day = dt.datetime(2026, 3, 1, 12)

    def counts():
        return {r.event_date.day: r.events for r in S.daily_counts(spark, target).collect()}

    _arrive(spark, src, [_event("a", 1, at=day), _event("b", 1, at=day + dt.timedelta(days=2))])
    S.stream_daily_counts(spark, src, target, ckpt)
    # After a restart: a late row, a replay, and a row that moves the watermark past the first day.
    _arrive(spark, src, [_event("c", 1, at=day), _event("a", 2, at=day), _event("d", 1, at=day + dt.timedelta(days=9))])
    S.stream_daily_counts(spark, src, target, ckpt)
    assert counts() == {1: 2, 3: 1, 10: 1}
    _arrive(spark, src, [_event("e", 1, at=day)])
    S.stream_daily_counts(spark, src, target, ckpt)
    assert counts() == {1: 2, 3: 1, 10: 1}
