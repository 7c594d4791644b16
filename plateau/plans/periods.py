"""Sales over calendar periods: weeks, fiscal periods, holidays and year over year.

Orders are first reduced to one row per business date; calendar labels
are column expressions on that date, so no calendar table is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.functions import calendar as cal
from plateau.operators.orders import MONEY, ORDER_MART_CTES
from plateau.plans.common import RATE, Builds, ratio


def _daily(b: Builds, start=None, end=None) -> DataFrame:
    o = b.report_orders(start, end)
    return o.groupBy("business_date").agg(F.count("*").alias("orders"), F.sum("net_sales").alias("net_sales"))


def _as_date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def weekly_sales(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Weekly net sales, weeks labelled by their Saturday, partial weeks flagged."""
    b = Builds(spark, root, start, cfg, end_date=end)
    if start is None or end is None:
        lo, hi = b.raw.pos_orders.agg(F.min("business_date"), F.max("business_date")).first()
        start, end = start or lo, end or hi
    s, e = _as_date(start), _as_date(end)
    d = _daily(b, s, e).withColumn("week_ending", cal.week_ending_saturday("business_date"))
    g = d.groupBy("week_ending").agg(F.sum("orders").cast("bigint").alias("orders"),
                                     F.sum("net_sales").cast(MONEY).alias("net_sales"))
    first = F.date_sub("week_ending", 6)
    lo_d = F.greatest(first, F.lit(s))
    hi_d = F.least(F.col("week_ending"), F.lit(e))
    days = F.greatest(F.datediff(hi_d, lo_d) + 1, F.lit(0)).cast("int")
    return g.select("week_ending", "orders", "net_sales", days.alias("days_in_range"),
                    (days < 7).alias("is_partial"))


def date_dim_build(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The full date dimension over the span of the order feed; empty when there are no orders."""
    lo, hi = Builds(spark, root, cfg=cfg).raw.pos_orders.agg(F.min("business_date"), F.max("business_date")).first()
    day = dt.date(1970, 1, 1)
    return cal.date_dim(spark, lo, hi) if lo else cal.date_dim(spark, day, day).limit(0)


def fiscal_calendar_build(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The fiscal and holiday columns of the date dimension."""
    return date_dim_build(spark, root, cfg).select(
        "cal_date", "day_of_week", "week_beginning", "week_ending", "month", "year", "quarter", "fsc_year", "fsc_period",
        "fsc_qtr", "fsc_week", "fsc_week_of_year", "run_period", "holiday")


def fiscal_sales(spark: SparkSession, root: str, as_of=None, n: int = 3, cfg: Config = DEFAULT) -> DataFrame:
    """Net sales by fiscal period and week for the last n complete fiscal periods before as_of."""
    b = Builds(spark, root, cfg=cfg)
    a = b.as_of(as_of)
    # The calendar of the n periods is small: at most 6 weeks per period.
    span = cal.date_dim(spark, a - dt.timedelta(days=45 * (n + 1)), a)
    per = span.groupBy("fsc_year", "fsc_period").agg(F.max("cal_date").alias("_last"))
    chosen = (per.where(F.col("_last") < F.lit(a)).orderBy(F.col("fsc_year").desc(), F.col("fsc_period").desc())
              .limit(n).select("fsc_year", "fsc_period"))
    days = span.join(chosen, ["fsc_year", "fsc_period"], "left_semi")
    lo, hi = days.agg(F.min("cal_date"), F.max("cal_date")).first()
    weeks = days.groupBy("fsc_year", "fsc_period", "fsc_week").agg(F.min("cal_date").alias("week_beginning"))
    if lo is None:
        return weeks.select("fsc_year", "fsc_period", "fsc_week", "week_beginning",
                            F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast(MONEY).alias("net_sales"))
    d = _daily(Builds(spark, root, lo, cfg, end_date=hi), lo, hi).select(
        cal.fiscal_year("business_date").alias("fsc_year"), cal.fiscal_period("business_date").alias("fsc_period"),
        cal.fiscal_week_of_period("business_date").alias("fsc_week"), "orders", "net_sales")
    g = d.groupBy("fsc_year", "fsc_period", "fsc_week").agg(F.sum("orders").alias("orders"),
                                                             F.sum("net_sales").alias("net_sales"))
    j = weeks.join(g, ["fsc_year", "fsc_period", "fsc_week"], "left")
    return j.select("fsc_year", "fsc_period", "fsc_week", "week_beginning",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("net_sales", F.lit(0)).cast(MONEY).alias("net_sales"))


def holiday_effect(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Average net sales per trading day for each holiday label and for ordinary days."""
    d = _daily(Builds(spark, root, start, cfg, end_date=end), start, end)
    d = d.withColumn("holiday", F.coalesce(cal.holiday_label("business_date"), F.lit("Ordinary")))
    g = d.groupBy("holiday").agg(F.count("*").alias("trading_days"), F.sum("net_sales").cast(MONEY).alias("net_sales"))
    return g.withColumn("net_sales_per_day", ratio(F.col("net_sales"), F.col("trading_days"), RATE))


def holiday_labels(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The holiday label of every date of the order feed, NULL on ordinary days."""
    span = Builds(spark, root, cfg=cfg).raw.pos_orders.agg(F.min("business_date").alias("a"), F.max("business_date").alias("b"))
    days = span.where("a is not null").select(F.explode(F.sequence("a", "b")).alias("cal_date"))
    return days.select("cal_date", cal.holiday_label("cal_date").alias("holiday"))


def fiscal_year_over_year(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Net sales of each fiscal week and period beside the same week or period one fiscal year earlier.

    Units pair by their number, so week 53 has no partner.
    """
    daily = _daily(Builds(spark, root, cfg=cfg), None, None)
    d = F.col("business_date")
    units = F.array(F.struct(F.lit("week").alias("grain"), cal.fiscal_week_of_year(d).cast("int").alias("unit")),
                    F.struct(F.lit("period").alias("grain"), cal.fiscal_period(d).cast("int").alias("unit")))
    now = (daily.select(cal.fiscal_year(d).cast("int").alias("fsc_year"), "net_sales", F.inline(units))
           .groupBy("grain", "fsc_year", "unit").agg(F.count("*").alias("trading_days"), F.sum("net_sales").cast(MONEY).alias("net_sales")))
    prior = now.select("grain", (F.col("fsc_year") + 1).alias("fsc_year"), "unit", F.col("trading_days").alias("prior_trading_days"),
                       F.col("net_sales").alias("prior_net_sales"))
    growth = F.when(F.col("prior_net_sales") != 0, F.col("net_sales") / F.col("prior_net_sales") - 1).cast("double")
    return now.join(prior, ["grain", "fsc_year", "unit"], "left").select(
        "grain", "fsc_year", "unit", "trading_days", "net_sales", "prior_trading_days", "prior_net_sales", growth.alias("growth"))


def year_over_year(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Each day's net sales beside the same weekday 364 days earlier."""
    prior_start = None if start is None else _as_date(start) - dt.timedelta(days=364)
    b = Builds(spark, root, prior_start, cfg, end_date=end)
    daily = _daily(b, prior_start, end)
    cur = daily.where(F.col("business_date") >= F.lit(_as_date(start))) if start is not None else daily
    prev = daily.select(F.date_add("business_date", 364).alias("business_date"),
                        F.col("net_sales").alias("prior_net_sales"))
    j = cur.join(prev, "business_date", "left")
    growth = F.when(F.col("prior_net_sales") != 0, F.col("net_sales") / F.col("prior_net_sales") - 1)
    return j.select("business_date", F.col("net_sales").cast(MONEY).alias("net_sales"),
                    F.col("prior_net_sales").cast(MONEY).alias("prior_net_sales"), growth.cast("double").alias("growth"))


# Reference SQL (DuckDB): weekly sales over the span of the order feed.
WEEKLY_SALES_SQL = ORDER_MART_CTES + """
, span as (select min(business_date) as s, max(business_date) as e from pos_orders),
w as (
  select o.business_date, o.net_sales, cast(o.business_date + cast(6 - dayofweek(o.business_date) as integer) as date) as week_ending
  from orders_x o, span where o.real_store and o.business_date between span.s and span.e
)
select week_ending, count(*) as orders, cast(sum(net_sales) as decimal(18,2)) as net_sales,
  cast(greatest(least(week_ending, any_value(e)) - greatest(week_ending - 6, any_value(s)) + 1, 0) as integer)
    as days_in_range,
  greatest(least(week_ending, any_value(e)) - greatest(week_ending - 6, any_value(s)) + 1, 0) < 7 as is_partial
from w, span group by week_ending
"""

YEAR_OVER_YEAR_SQL = ORDER_MART_CTES + """
, d as (select business_date, sum(net_sales) as ns from orders_x where real_store group by 1)
select c.business_date, cast(c.ns as decimal(18,2)) as net_sales, cast(p.ns as decimal(18,2)) as prior_net_sales,
  case when p.ns <> 0 then cast(c.ns as double) / cast(p.ns as double) - 1 end as growth
from d c left join d p on p.business_date = c.business_date - 364
"""

# The last three complete fiscal periods before the day after the latest business date.  The fiscal
# year ends on the last Sunday of December; weeks run Monday to Sunday; periods follow 4-4-5 weeks
# per quarter and a 53rd week joins period 12.
FISCAL_SALES_SQL = ORDER_MART_CTES + """
, a as (select max(business_date) + 1 as as_of from pos_orders),
days as (
  select cast(unnest(generate_series(as_of - 180, as_of, interval 1 day)) as date) as d from a
),
fy as (
  select d, case when d > make_date(year(d), 12, 31) - cast(dayofweek(make_date(year(d), 12, 31)) as integer) then year(d) + 1
                 else year(d) end as fsc_year
  from days
),
wk as (
  select d, fsc_year,
    cast(floor((d - (make_date(fsc_year - 1, 12, 31) - cast(dayofweek(make_date(fsc_year - 1, 12, 31)) as integer) + 1)) / 7) as integer)
      as w
  from fy
),
per as (
  select d, fsc_year, w + 1 as woy,
    case when w >= 52 then 12
         else 3 * least(w // 13, 3) + case when w - 13 * least(w // 13, 3) < 4 then 1
                                            when w - 13 * least(w // 13, 3) < 8 then 2 else 3 end end as fsc_period
  from wk
),
cal as (
  select d, fsc_year, fsc_period,
    woy - (13 * ((fsc_period - 1) // 3) + [0, 4, 8][((fsc_period - 1) % 3) + 1] + 1) + 1 as fsc_week
  from per
),
chosen as (
  select fsc_year, fsc_period from cal group by 1, 2 having max(d) < (select as_of from a)
  order by fsc_year desc, fsc_period desc limit 3
),
sel as (select c.* from cal c join chosen using (fsc_year, fsc_period)),
weeks as (select fsc_year, fsc_period, fsc_week, min(d) as week_beginning from sel group by 1, 2, 3),
o as (
  select s.fsc_year, s.fsc_period, s.fsc_week, count(*) as n, sum(x.net_sales) as ns
  from orders_x x join sel s on s.d = x.business_date where x.real_store group by 1, 2, 3
)
select cast(w.fsc_year as integer) as fsc_year, cast(w.fsc_period as integer) as fsc_period,
  cast(w.fsc_week as integer) as fsc_week, w.week_beginning,
  cast(coalesce(o.n, 0) as bigint) as orders, cast(coalesce(o.ns, 0) as decimal(18,2)) as net_sales
from weeks w left join o using (fsc_year, fsc_period, fsc_week)
"""
