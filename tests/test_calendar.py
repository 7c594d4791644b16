"""The fiscal calendar and holiday labels on dates checked by hand against a printed calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plateau.functions import calendar as cal

D = dt.date


def _dim(spark, start, end):
    return {r.cal_date: r for r in cal.date_dim(spark, start, end).collect()}


@pytest.mark.parametrize("day, label", [
    (D(2026, 1, 1), "New Year's Day"),
    (D(2026, 1, 19), "Martin Luther King, Jr. Day"),
    (D(2026, 2, 14), "Valentine's Day"),
    (D(2026, 2, 16), "Presidents Day"),
    (D(2026, 4, 5), "Easter"),
    (D(2026, 4, 4), "Easter Weekend"),
    (D(2025, 4, 20), "Easter"),
    (D(2024, 3, 31), "Easter"),
    (D(2026, 5, 25), "Memorial Day"),
    (D(2026, 5, 23), "Memorial Day Weekend"),
    (D(2026, 9, 7), "Labor Day"),
    (D(2026, 10, 12), "Columbus Day"),
    (D(2026, 11, 25), "Thanksgiving Eve"),
    (D(2026, 11, 26), "C5 - Thanksgiving Day"),
    (D(2026, 11, 27), "C5 - Black Friday"),
    (D(2026, 11, 30), "C5 - Cyber Monday"),
    (D(2026, 12, 24), "Christmas Eve"),
    (D(2026, 3, 3), None),
    (D(2060, 12, 25), "Christmas Day"),
])
def test_holiday_labels(spark, day, label):
    got = spark.range(1).select(cal.holiday_label(F.lit(day)).alias("h")).first().h
    assert got == label


def test_fiscal_year_2026_starts_after_last_sunday_of_december(spark):
    dim = _dim(spark, D(2025, 12, 27), D(2026, 3, 31))
    # The last Sunday of December 2025 is the 28th: FY2026 starts Monday the 29th.
    assert (dim[D(2025, 12, 28)].fsc_year, dim[D(2025, 12, 29)].fsc_year) == (2025, 2026)
    first = dim[D(2025, 12, 29)]
    assert (first.fsc_period, first.fsc_week, first.fsc_week_of_year) == (1, 1, 1)
    # 4-4-5: period 2 starts in week 5 (26 January), period 3 in week 9 (23 February).
    assert (dim[D(2026, 1, 25)].fsc_period, dim[D(2026, 1, 26)].fsc_period) == (1, 2)
    assert (dim[D(2026, 2, 22)].fsc_period, dim[D(2026, 2, 23)].fsc_period) == (2, 3)
    assert dim[D(2026, 3, 29)].fsc_week == 5
    assert (dim[D(2026, 3, 30)].fsc_period, dim[D(2026, 3, 30)].fsc_qtr) == (4, 2)


def test_week_53_joins_period_12(spark):
    """FY2023 runs from 26 December 2022 to Sunday 31 December 2023: 53 weeks."""
    dim = _dim(spark, D(2023, 12, 18), D(2024, 1, 2))
    last = dim[D(2023, 12, 31)]
    assert (last.fsc_year, last.fsc_week_of_year, last.fsc_period, last.fsc_week) == (2023, 53, 12, 6)
    assert (dim[D(2024, 1, 1)].fsc_year, dim[D(2024, 1, 1)].fsc_week_of_year) == (2024, 1)


def test_weeks_end_on_saturday(spark):
    row = spark.range(1).select(
        cal.week_ending_saturday(F.lit(D(2026, 3, 1))).alias("sun"),
        cal.week_ending_saturday(F.lit(D(2026, 3, 7))).alias("sat"),
        cal.week_ending_saturday(F.lit(D(2026, 3, 4))).alias("wed")).first()
    assert (row.sun, row.sat, row.wed) == (D(2026, 3, 7), D(2026, 3, 7), D(2026, 3, 7))


def test_counters_names_and_daylight_saving(spark):
    """2026 starts on a Thursday, so its second week starts on Monday 5 January."""
    dim = _dim(spark, D(2026, 1, 1), D(2026, 12, 31))
    assert [dim[D(2026, 1, d)].week_num for d in (1, 4, 5, 12)] == [1, 1, 2, 3]
    assert [dim[D(2026, 2, d)].week_of_month for d in (1, 2, 28)] == [1, 2, 5]
    r = dim[D(2026, 8, 5)]
    assert (r.day_of_week_shrt, r.day_of_week_full, r.month_short, r.month_full) == ("Wed", "Wednesday", "Aug", "August")
    assert (r.year_month, r.year_quarter, r.day_of_month) == ("2026-08", "2026-3", 5)
    # Fiscal 2026 starts on 29 December 2025; its period 2 starts on 26 January.
    assert (dim[D(2026, 1, 1)].fsc_day_of_year, dim[D(2026, 1, 26)].fsc_day_of_period) == (4, 1)
    assert [dim[day].mtn_dst for day in (D(2026, 3, 7), D(2026, 3, 8), D(2026, 10, 31), D(2026, 11, 1))] == [0, 1, 1, 0]
    assert (dim[D(2026, 7, 1)].mtn_to_utc, dim[D(2026, 12, 1)].mtn_to_utc) == (6, 7)


def test_run_week_starts_at_10000(spark):
    dim = _dim(spark, D(2001, 1, 1), D(2001, 1, 8))
    assert [dim[D(2001, 1, d)].run_week for d in (1, 7, 8)] == [10000, 10000, 10001]
