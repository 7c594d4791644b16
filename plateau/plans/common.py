"""Shared pieces of the report jobs: lazy builds, date windows and ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.operators.lines import LineBuild
from plateau.operators.orders import OrderBuild
from plateau.sources.tables import Raw, date_range

RATE = "decimal(18,6)"


class Builds:
    """The raw feeds of one folder and the marts built lazily on them."""

    def __init__(self, spark: SparkSession, root: str, start_date=None, cfg: Config = DEFAULT, end_date=None):
        self.spark = spark
        self.root = root
        self.cfg = cfg
        self.raw = Raw(spark, root)
        self.ob = OrderBuild(self.raw, start_date=start_date, cfg=cfg, end_date=end_date)
        self.lb = LineBuild(self.ob)

    def as_of(self, as_of=None) -> dt.date:
        """The given date, or the day after the latest business date."""
        return _date(as_of) if as_of is not None else self.raw.default_as_of()

    def event_as_of(self, as_of=None) -> dt.date:
        return _date(as_of) if as_of is not None else self.raw.default_event_as_of()

    def within(self, start=None, end=None) -> Builds:
        """The same builds on the orders of a date range, so that the dates reach the order scan."""
        if start is None and end is None:
            return self
        return Builds(self.spark, self.root, self.ob.start_date if start is None else start, self.cfg,
                      self.ob.end_date if end is None else end)

    def report_orders(self, start=None, end=None) -> DataFrame:
        """Mart rows with channel columns at real stores in [start, end]."""
        o = self.within(start, end).ob.with_channel.where(F.col("store_type") != self.cfg.test_store_type)
        return date_range(o, "business_date", start, end)

    def full_orders(self, start=None, end=None) -> DataFrame:
        """Mart rows with channel and identity columns at real stores in [start, end]."""
        o = self.within(start, end).ob.full.where(F.col("store_type") != self.cfg.test_store_type)
        return date_range(o, "business_date", start, end)

    def person_orders(self, start=None, end=None) -> DataFrame:
        """Identified person orders at real stores in [start, end]."""
        return self.full_orders(start, end).where(
            (F.col("customer_type") == "person") & F.col("mapped_cust_id").isNotNull())

    def real_lines(self, start=None, end=None) -> DataFrame:
        """Line mart rows (with private columns) of real-store orders in [start, end]."""
        real = self.ob.stores.where(F.col("store_type") != self.cfg.test_store_type).select("store_id")
        lines = self.lb.full.join(real, "store_id", "left_semi")
        return date_range(lines, "business_date", start, end)


def _date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


def left_join_spread(rows: DataFrame, side: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join on a key that many rows lack.

    Rows without the key find no partner, so they are dealt out by the long column `spread` and don't meet in one task.
    """
    lacking = F.col(key).isNull()
    left = rows.withColumn("_lacks", lacking).withColumn("_key", F.coalesce(F.col(key), F.col(spread)))
    right = side.where(~lacking).withColumn("_lacks", F.lit(False)).withColumnRenamed(key, "_key")
    return left.join(right, ["_key", "_lacks"], "left").drop("_key", "_lacks")


def ratio(num: Column, den: Column, to: str = "double") -> Column:
    """num / den, NULL when den is 0 or NULL."""
    if to == "double":
        return F.try_divide(num.cast("double"), den.cast("double"))
    return F.try_divide(num.cast("decimal(38,10)"), den).cast(to)


def trailing(date_col: Column, as_of: dt.date, days: int) -> Column:
    """as_of − days < date ≤ as_of."""
    a = F.lit(as_of).cast("date")
    return (date_col > F.date_sub(a, days)) & (date_col <= a)
