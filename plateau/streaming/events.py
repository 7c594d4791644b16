"""Structured Streaming jobs over the messaging event feed.

`ingest_events` lands events in a log: every micro-batch keeps the
earliest-ingested copy of each id and writes its rows under its own
`batch_id=N` folder with overwrite.  A batch that is replayed after a
crash (its output written but its commit not recorded) therefore rewrites
exactly its own folder.  No batch reads what others have landed.

Once the source is drained, the new batches are merged into the event
table, which holds each id once, in the copy ingested first, partitioned
by event date.  A merge rewrites only the days whose events changed, and
repeating one changes nothing, so a run that stopped before it is made up
for by the next.

`stream_daily_counts` keeps tumbling UTC-day counts per program, channel
and event type with a four-day watermark.  Repeated ids are dropped
within the watermark; each micro-batch writes the counts it revised, and
the table's current value of a day is the one from the latest batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.operators.campaigns import program_id
from plateau.session import checkpoint_dir
from plateau.sources import sinks
from plateau.sources.schemas import schema

LANDED_COLUMNS = ["id", "event_type", "channel", "external_user_id", "workspace", "event_date", "event_timestamp",
                  "ingested_at", "campaign_id", "canvas_id", "message_variation_id", "dispatch_id", "properties"]


def _earliest(events: DataFrame) -> DataFrame:
    """One row per id: the copy ingested first, the smallest of equals."""
    rest = [c for c in LANDED_COLUMNS if c != "id"]
    return events.groupBy("id").agg(F.min_by(F.struct(*rest), F.struct("ingested_at", *rest)).alias("e")).select("id", "e.*")


def event_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The event feed as a stream with its declared schema, files taken in arrival order."""
    r = spark.readStream.schema(schema("message_events")).option("latestFirst", "false")
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(source)


def ingest_events(spark: SparkSession, source: str, target: str, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Run the landing stream until the source is drained, then merge what it landed (restartable from its checkpoint)."""
    def land(batch: DataFrame, batch_id: int) -> None:
        _earliest(batch).write.mode("overwrite").parquet(f"{target.rstrip('/')}/log/batch_id={batch_id}")

    q = (event_stream(spark, source, max_files).writeStream.foreachBatch(land)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    merge_landed(spark, target)


def merge_landed(spark: SparkSession, target: str) -> None:
    """Bring the batches that landed since the last merge into the event table."""
    target = target.rstrip("/")
    try:
        log = spark.read.parquet(f"{target}/log")
    except AnalysisException:  # nothing has landed yet
        return
    held = sinks.read_table(spark, f"{target}/table")
    merged = None if held is None else held.agg(F.max("merged_batch")).first()[0]
    pending = log if merged is None else log.where(F.col("batch_id") > merged)
    newest = pending.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        rows = _earliest(pending).withColumn("merged_batch", F.lit(newest).cast("bigint"))
        sinks.update_keys(spark, rows, f"{target}/table", ["id"], "event_date", dt.datetime.now(), first_by=["ingested_at"])


def landed_events(spark: SparkSession, target: str) -> DataFrame:
    """The event table: one row per id, the copy ingested first.  Reading it is a plain scan."""
    held = sinks.read_table(spark, f"{target.rstrip('/')}/table")
    return (spark.createDataFrame([], schema("message_events")) if held is None else held).select(*LANDED_COLUMNS)


def stream_daily_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                        lateness: str = "4 days", max_files: int | None = None) -> None:
    """Run the daily-count stream until the source is drained (restartable from its checkpoint)."""
    s = event_stream(spark, source, max_files)
    s = (s.withColumn("program_id", program_id()).where(F.col("program_id").isNotNull())
         .withColumn("_ts", F.col("event_timestamp").cast("timestamp"))
         .withWatermark("_ts", lateness)
         .dropDuplicatesWithinWatermark(["id"]))
    counts = s.groupBy(F.window("_ts", "1 day").alias("w"), "program_id", "channel", "event_type").agg(
        F.count("*").alias("events"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.to_date(F.col("w.start")).alias("event_date"), "program_id", "channel", "event_type",
                      "events", F.lit(batch_id).cast("bigint").alias("revision"))
         .write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}"))

    q = (counts.writeStream.outputMode("update").foreachBatch(keep)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def daily_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current day counts: each key's value from its latest revision."""
    t = spark.read.parquet(target)
    return (t.groupBy("event_date", "program_id", "channel", "event_type")
            .agg(F.max_by("events", "revision").alias("events")))


def _run_folder(spark: SparkSession, name: str) -> tuple[str, str]:
    base = checkpoint_dir(spark).rstrip("/")
    run = f"{base}/streams/{name}-{uuid.uuid4().hex}"
    return f"{run}/table", f"{run}/checkpoint"


def event_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the event feed under root once per event id; returns the landed table."""
    target, ckpt = _run_folder(spark, "events")
    ingest_events(spark, f"{root.rstrip('/')}/message_events*.parquet", target, ckpt)
    return landed_events(spark, target)


def campaign_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event feed under root into UTC-day counts; returns the current counts."""
    target, ckpt = _run_folder(spark, "daily")
    stream_daily_counts(spark, f"{root.rstrip('/')}/message_events*.parquet", target, ckpt)
    return daily_counts(spark, target)
