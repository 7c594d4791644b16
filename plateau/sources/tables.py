"""Readers for the raw feeds.

`Raw` reads each feed from a root folder (`<root>/<name>.parquet`, a file
or a partitioned folder) with its declared schema, and exposes the
de-duplicated forms the jobs build on.  Everything stays lazy; nothing is
cached, so Catalyst can prune columns and push filters into every scan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.sources.schemas import schema


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema."""
    return spark.read.schema(schema(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


def bounded_scan(df: DataFrame, date_col: str, start=None, end=None, workspace=None) -> DataFrame:
    """Inclusive date-range read; rows with a NULL date drop out when a bound is given."""
    if start is not None:
        df = df.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(date_col) <= F.lit(end).cast("date"))
    if workspace is not None:
        df = df.where(F.col("workspace") == workspace)
    return df


def date_range(df: DataFrame, date_col: str, start=None, end=None) -> DataFrame:
    return bounded_scan(df, date_col, start, end)


class Raw:
    """Lazy handles on the raw feeds under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    # De-duplicated forms.  Feeds that may deliver a row twice are reduced
    # to one copy per key with an aggregate, which combines map-side before
    # the shuffle.

    @cached_property
    def menu(self) -> DataFrame:
        """One row per (item_id, store_id); repeated rows are copies."""
        return self.table("menu_items").dropDuplicates(["item_id", "store_id"])

    def items_of(self, orders: DataFrame) -> DataFrame:
        """The POS lines of some orders, with the columns of `orders`; repeated line ids are copies.

        The lines meet their orders first, so one shuffle by order serves the join, the removal of
        copies and every later step by order, and lines of other orders go no further.
        """
        return self.table("pos_items").join(orders, "order_id").dropDuplicates(["order_id", "id"])

    def adjustments_of(self, orders: DataFrame) -> DataFrame:
        """The adjustments of some orders; repeated ids are copies."""
        return self.table("pos_adjustments").join(orders, "order_id").dropDuplicates(["order_id", "id"])

    @cached_property
    def ledger(self) -> DataFrame:
        """One row per point transaction id: the copy updated last (then the greatest reference type)."""
        t = self.table("point_ledger")
        rest = [c for c in t.columns if c != "point_transaction_id"]
        return (t.groupBy("point_transaction_id")
                .agg(F.max_by(F.struct(*rest), F.struct("last_updated_at", "reference_type")).alias("r"))
                .select("point_transaction_id", "r.*"))

    @cached_property
    def events(self) -> DataFrame:
        """Every event row.  A replay repeats an id, and its copies need not agree, so jobs
        select their rows first and then count distinct ids or keep one copy per id."""
        return self.table("message_events")

    def latest_business_date(self) -> dt.date | None:
        """Latest business date in the POS feed (one scalar aggregate)."""
        return self.table("pos_orders").agg(F.max("business_date")).first()[0]

    def latest_event_date(self) -> dt.date | None:
        return self.table("message_events").agg(F.max("event_date")).first()[0]

    def default_as_of(self) -> dt.date:
        """The day after the latest business date: the data's own 'today'."""
        d = self.latest_business_date()
        return (d or dt.date(1970, 1, 1)) + dt.timedelta(days=1)

    def default_event_as_of(self) -> dt.date:
        d = self.latest_event_date()
        return (d or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
