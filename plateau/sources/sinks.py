"""Writing marts by reload window on plain Parquet.

A date-partitioned mart is a set of day folders plus a manifest that
names the current folder of each day.  A reload writes only the days on
or after its start date, under a folder of its own run, and then commits
a new manifest: the previous manifest's days before the start date plus
the days the reload produced.  Days in the window that came out empty are
simply absent from the new manifest, so they vanish.  The manifest is
written last and Spark commits it atomically (uncommitted output stays in
hidden `_temporary` folders that readers skip), so a stopped run leaves
the table as it was and rerunning the same reload repairs it.  Nothing is
ever deleted; earlier runs stay for audit until retention removes them.

Dimensions and full rebuilds use the same scheme with one "day" holding
the whole table.

`update_keys` keeps a table with one row per key up to date: a key may
move to another day, and only the days it leaves and enters are rewritten.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.session import checkpoint_dir

WHOLE = "__whole__"


def _newest(spark: SparkSession, target: str) -> str | None:
    """Path of the newest manifest.  Manifests are numbered in the order of their commits, so a late
    repair of an earlier run counts as the newest version."""
    try:
        files = spark.read.text(f"{target}/manifests/*").inputFiles()
    except AnalysisException:
        return None
    return max((f.rsplit("/", 1)[0] for f in files), key=lambda path: path.rsplit("/", 1)[1], default=None)


def current_manifest(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest committed manifest of a table: (run_id, part, path) rows.  Older ones are not read."""
    newest = _newest(spark, target.rstrip("/"))
    return None if newest is None else spark.read.schema("run_id string, part string, path string").json(newest)


def read_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The current content of a table written by `replace_window` or `replace_all`."""
    m = current_manifest(spark, target)
    if m is None:
        return None
    paths = [r.path for r in m.select("path").distinct().collect()]
    if not paths:
        return None
    return spark.read.parquet(*paths)


def _run_id(run_ts: dt.datetime) -> str:
    return f"{run_ts:%Y%m%dT%H%M%S}-{time.time_ns():020d}"


def _write_days(spark: SparkSession, rows: DataFrame, folder: str, date_col: str) -> list[str]:
    """Write rows into one folder per day under `folder`; returns the days written."""
    # Rebalancing on the day keeps a day's rows together where that is cheap, while adaptive
    # execution splits a day larger than the advisory partition size over several writers.
    (rows.withColumn("_part", F.col(date_col).cast("string")).hint("rebalance", "_part")
     .sortWithinPartitions(date_col).write.partitionBy("_part").parquet(folder))
    try:
        # Partition discovery may type the folder values (as dates); manifests hold them as text.
        return [str(r[0]) for r in spark.read.parquet(folder).select("_part").distinct().collect()]
    except AnalysisException:  # nothing was written
        return []


def _commit(spark: SparkSession, target: str, run: str, entries: list[tuple[str, str, str]]) -> None:
    newest = _newest(spark, target)
    number = 1 if newest is None else int(newest.rsplit("/", 1)[1].split("-")[0]) + 1
    spark.createDataFrame(entries, "run_id string, part string, path string").coalesce(1) \
        .write.json(f"{target}/manifests/{number:012d}-{run}")


def replace_window(spark: SparkSession, rows: DataFrame, target: str, date_col: str, start_date,
                   run_ts: dt.datetime) -> str:
    """Replace the days on or after start_date with `rows` (None: every day); returns the run id."""
    target = target.rstrip("/")
    run = _run_id(run_ts)
    folder = f"{target}/runs/{run}"
    if start_date is not None:
        rows = rows.where(F.col(date_col) >= F.lit(start_date).cast("date"))
    made = _write_days(spark, rows, folder, date_col)
    new = [(run, p, f"{folder}/_part={p}") for p in made]
    prev = current_manifest(spark, target)
    kept = []
    if prev is not None:
        cut = None if start_date is None else str(start_date)
        kept = [(run, r.part, r.path) for r in prev.collect() if cut is not None and r.part < cut]
    _commit(spark, target, run, kept + new)
    return run


def read_days(spark: SparkSession, target: str, days) -> DataFrame | None:
    """The current rows of the given days of a date-partitioned table (only their folders are read)."""
    m = current_manifest(spark, target)
    if m is None:
        return None
    wanted = {str(d) for d in days}
    paths = [r.path for r in m.collect() if r.part in wanted]
    return spark.read.parquet(*paths) if paths else None


def replace_days(spark: SparkSession, rows: DataFrame, target: str, date_col: str, run_ts: dt.datetime, emptied: Iterable = ()) -> str:
    """Replace exactly the days present in `rows`; every other day keeps its folder.  Returns the run id.

    Days in `emptied` go if `rows` has none for them.
    """
    target = target.rstrip("/")
    run = _run_id(run_ts)
    folder = f"{target}/runs/{run}"
    made = _write_days(spark, rows, folder, date_col)
    prev = current_manifest(spark, target)
    done = {*made, *map(str, emptied)}
    kept = [] if prev is None else [(run, r.part, r.path) for r in prev.collect() if r.part not in done]
    _commit(spark, target, run, kept + [(run, p, f"{folder}/_part={p}") for p in made])
    return run


def update_keys(spark: SparkSession, rows: DataFrame, target: str, keys: Sequence[str], date_col: str, run_ts: dt.datetime,
                first_by: Sequence[str] = ()) -> str | None:
    """Put rows into a table with one row per key, partitioned by a date that may change; returns the run id.

    `rows` has each key once.  A row takes the place of its key's stored row, on whatever day that is; with `first_by` only
    if it comes before the stored row in those columns.  Keys may be NULL.  Other rows stay.  Without a change nothing is
    written.
    """
    held = read_table(spark, target)
    if held is None:
        return replace_window(spark, rows, target, date_col, None, run_ts)
    checkpoint_dir(spark)
    rows = rows.checkpoint()

    def named(side: DataFrame, *more: str) -> DataFrame:
        return side.select(*[F.col(c).alias(f"_{c}") for c in (*keys, *more)])

    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    # Only keys, dates and order are read of the whole table.
    wins = F.struct(*[f"_{c}" for c in first_by]) < F.struct(*first_by) if first_by else F.lit(True)
    met = held.select(*keys, date_col, *first_by).join(named(rows, *first_by), same).select(*keys, date_col, wins.alias("_wins")).checkpoint()
    new = rows.join(named(met.where("not _wins")), same, "left_anti") if first_by else rows
    days = [r[0] for r in new.select(date_col).union(met.where("_wins").select(date_col)).distinct().collect()]
    if not days:
        return None
    others = read_days(spark, target, days)
    merged = new if others is None else others.join(named(new), same, "left_anti").unionByName(new)
    return replace_days(spark, merged, target, date_col, run_ts, days)


def replace_all(spark: SparkSession, rows: DataFrame, target: str, run_ts: dt.datetime, cluster_by: Sequence[str] = ()) -> str:
    """Replace a whole unpartitioned table; returns the run id.

    With `cluster_by` each file holds a range of those columns, in order, so a filter on them skips most files.
    """
    target = target.rstrip("/")
    run = _run_id(run_ts)
    folder = f"{target}/runs/{run}/{WHOLE}"
    if cluster_by:
        rows = rows.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    rows.write.parquet(folder)
    _commit(spark, target, run, [(run, WHOLE, folder)])
    return run


def replace_parts(spark: SparkSession, parts: dict[str, DataFrame], target: str, run_ts: dt.datetime) -> str:
    """Replace several tables that belong together in one commit; returns the run id."""
    target = target.rstrip("/")
    run = _run_id(run_ts)
    entries = []
    for name, rows in parts.items():
        rows.write.parquet(f"{target}/runs/{run}/{name}")
        entries.append((run, name, f"{target}/runs/{run}/{name}"))
    _commit(spark, target, run, entries)
    return run


def read_part(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """One of the tables written by `replace_parts`."""
    return read_days(spark, target, [name])
