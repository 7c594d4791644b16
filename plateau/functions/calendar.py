"""Calendar columns: 4-4-5 fiscal calendar, week labels and holiday labels.

Everything here is a column expression on a date, so a report can label
its daily rows directly instead of joining a calendar table.  `date_dim`
builds the full calendar table for a date range when one is wanted.

Fiscal rules: the fiscal year ends on the last Sunday of December and
starts the Monday after; weeks run Monday to Sunday; periods follow a
4-4-5 week pattern per quarter and a 53rd week joins period 12.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _d(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_sunday_of_december(year: Column) -> Column:
    dec31 = F.make_date(year, F.lit(12), F.lit(31))
    return F.date_sub(dec31, F.dayofweek(dec31) - 1)


def fiscal_year(d) -> Column:
    d = _d(d)
    return F.when(d > last_sunday_of_december(F.year(d)), F.year(d) + 1).otherwise(F.year(d)).cast("int")


def fiscal_year_start(d) -> Column:
    return F.date_add(last_sunday_of_december(fiscal_year(d) - 1), 1)


def fiscal_week_of_year(d) -> Column:
    return (F.floor(F.datediff(_d(d), fiscal_year_start(d)) / 7) + 1).cast("int")


def fiscal_period(d) -> Column:
    w = fiscal_week_of_year(d) - 1
    q = F.least(F.floor(w / 13), F.lit(3))
    wq = w - 13 * q
    p = 3 * q + F.when(wq < 4, 1).when(wq < 8, 2).otherwise(3)
    return F.when(w >= 52, 12).otherwise(p).cast("int")


def fiscal_period_start_week(period: Column) -> Column:
    """First fiscal week of year of a period (1-based)."""
    q = F.floor((period - 1) / 3)
    r = (period - 1) - 3 * q
    return (13 * q + F.when(r == 0, 0).when(r == 1, 4).otherwise(8) + 1).cast("int")


def fiscal_week_of_period(d) -> Column:
    return (fiscal_week_of_year(d) - fiscal_period_start_week(fiscal_period(d)) + 1).cast("int")


def run_period(d) -> Column:
    return (1000 + 12 * (fiscal_year(d) - 2001) + fiscal_period(d) - 1).cast("int")


def week_beginning(d) -> Column:
    """Monday of the Monday–Sunday week holding the date."""
    return F.date_trunc("week", _d(d)).cast("date")


def week_ending_saturday(d) -> Column:
    """The Saturday on or after the date, with a Sunday rolling into the week ending six days later."""
    d = _d(d)
    return F.date_add(d, 7 - F.dayofweek(d))


def _nth_weekday(year: Column, month: int, weekday: int, n: int) -> Column:
    """The n-th given weekday (Spark numbering, Sunday = 1) of a month."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    offset = (F.lit(weekday) - F.dayofweek(first) + 7) % 7
    return F.date_add(first, offset + 7 * (n - 1))


def _last_weekday(year: Column, month: int, weekday: int) -> Column:
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.date_sub(last, (F.dayofweek(last) - F.lit(weekday) + 7) % 7)


def easter_sunday(year: Column) -> Column:
    """Western Easter by the anonymous Gregorian algorithm, in integer arithmetic."""
    y = year
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = ((h + l_ - 7 * m + 114) % 31) + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


# Holiday labels, at most one per date; earlier entries win a collision
# (so Valentine's Day beats Presidents Day Weekend).
def holiday_label(d) -> Column:
    d = _d(d)
    y = F.year(d)

    def fixed(month, day):
        return d == F.make_date(y, F.lit(month), F.lit(day))

    mlk = _nth_weekday(y, 1, 2, 3)
    presidents = _nth_weekday(y, 2, 2, 3)
    memorial = _last_weekday(y, 5, 2)
    labor = _nth_weekday(y, 9, 2, 1)
    columbus = _nth_weekday(y, 10, 2, 2)
    easter = easter_sunday(y)
    thanksgiving = _nth_weekday(y, 11, 5, 4)

    def weekend_before(monday):
        return (d == F.date_sub(monday, 2)) | (d == F.date_sub(monday, 1))

    return (F.when(fixed(1, 1), "New Year's Day")
             .when(fixed(2, 14), "Valentine's Day")
             .when(fixed(6, 19), "Juneteenth")
             .when(fixed(7, 4), "Independence Day")
             .when(fixed(11, 11), "Veterans Day")
             .when(fixed(12, 24), "Christmas Eve")
             .when(fixed(12, 25), "Christmas Day")
             .when(fixed(12, 31), "New Year's Eve")
             .when(d == mlk, "Martin Luther King, Jr. Day")
             .when(d == presidents, "Presidents Day")
             .when(d == memorial, "Memorial Day")
             .when(d == labor, "Labor Day")
             .when(d == columbus, "Columbus Day")
             .when(weekend_before(presidents), "Presidents Day Weekend")
             .when(weekend_before(memorial), "Memorial Day Weekend")
             .when(weekend_before(labor), "Labor Day Weekend")
             .when(weekend_before(columbus), "Columbus Day Weekend")
             .when(d == easter, "Easter")
             .when((d == F.date_sub(easter, 2)) | (d == F.date_sub(easter, 1)), "Easter Weekend")
             .when(d == F.date_sub(thanksgiving, 1), "Thanksgiving Eve")
             .when(d == thanksgiving, "C5 - Thanksgiving Day")
             .when(d == F.date_add(thanksgiving, 1), "C5 - Black Friday")
             .when(d == F.date_add(thanksgiving, 2), "C5 - Saturday")
             .when(d == F.date_add(thanksgiving, 3), "C5 - Sunday")
             .when(d == F.date_add(thanksgiving, 4), "C5 - Cyber Monday"))


def _mondays_since(first: Column, d: Column) -> Column:
    """1 on the first day, plus 1 on each later Monday."""
    return (F.datediff(week_beginning(d), week_beginning(first)) / 7 + 1).cast("int")


def mountain_dst(d) -> Column:
    """1 from March's second Sunday until the day before November's first Sunday, else 0."""
    d = _d(d)
    y = F.year(d)
    return ((d >= _nth_weekday(y, 3, 1, 2)) & (d < _nth_weekday(y, 11, 1, 1))).cast("int")


def date_dim(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date in [start, end] with calendar, fiscal, holiday and Mountain daylight-saving columns."""
    n = (end - start).days + 1
    d = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("cal_date"))
    c = F.col("cal_date")
    week = week_beginning(c)
    quarter_year = F.concat_ws("-", F.year(c).cast("string"), F.quarter(c).cast("string"))
    period_start = F.date_add(fiscal_year_start(c), 7 * (fiscal_period_start_week(fiscal_period(c)) - 1))
    return d.select(
        "cal_date", ((F.dayofweek(c) + 5) % 7 + 1).cast("int").alias("day_of_week"),
        F.date_format(c, "EEE").alias("day_of_week_shrt"), F.date_format(c, "EEEE").alias("day_of_week_full"),
        _mondays_since(F.trunc(c, "year"), c).alias("week_num"),
        week.alias("week_beginning"), F.date_add(week, 6).alias("week_ending"),
        _mondays_since(F.trunc(c, "month"), c).alias("week_of_month"),
        F.month(c).alias("month"), F.dayofmonth(c).alias("day_of_month"),
        F.date_format(c, "MMM").alias("month_short"), F.date_format(c, "MMMM").alias("month_full"),
        F.quarter(c).alias("quarter"), F.year(c).alias("year"),
        F.date_format(c, "yyyy-MM").alias("year_month"), quarter_year.alias("year_quarter"),
        holiday_label(c).alias("holiday"), fiscal_year(c).alias("fsc_year"),
        F.floor((fiscal_period(c) - 1) / 3 + 1).cast("int").alias("fsc_qtr"), fiscal_period(c).alias("fsc_period"),
        fiscal_week_of_period(c).alias("fsc_week"), fiscal_week_of_year(c).alias("fsc_week_of_year"),
        (F.datediff(c, period_start) + 1).alias("fsc_day_of_period"),
        (F.datediff(c, fiscal_year_start(c)) + 1).alias("fsc_day_of_year"), run_period(c).alias("run_period"),
        (10_000 + F.datediff(week, F.lit(dt.date(2001, 1, 1))) / 7).cast("int").alias("run_week"),
        mountain_dst(c).alias("mtn_dst"), (7 - mountain_dst(c)).alias("mtn_to_utc"))
