"""Reports without a single SQL statement, checked against brute-force recounts."""

from decimal import Decimal

from pyspark.sql import functions as F

from plateau.functions import calendar as cal
from plateau.operators.orders import ORDER_MART_CTES
from plateau.plans.customers import PERSON_CTES, behavior_profile
from plateau.plans.periods import holiday_effect

from oracle import duck


def test_holiday_effect_matches_labelled_daily_totals(spark, sf001):
    daily = duck(sf001).execute(ORDER_MART_CTES + """
        select business_date, sum(net_sales) from orders_x where real_store group by 1""").fetchall()
    days = spark.createDataFrame([(d,) for d, _ in daily], "d date")
    labels = {r.d: r.h or "Ordinary" for r in days.select("d", cal.holiday_label(F.col("d")).alias("h")).collect()}
    want = {}
    for d, ns in daily:
        n, total = want.get(labels[d], (0, Decimal(0)))
        want[labels[d]] = (n + 1, total + ns)
    got = {r.holiday: (r.trading_days, r.net_sales, r.net_sales_per_day) for r in holiday_effect(spark, sf001).collect()}
    assert set(got) == set(want)
    for label, (n, total) in want.items():
        assert got[label][:2] == (n, total)
        assert abs(float(got[label][2]) - float(total) / n) < 1e-6


def test_behavior_profile_counts(spark, sf001):
    rows = {r.mapped_cust_id: r for r in behavior_profile(spark, sf001).collect()}
    latest = duck(sf001).execute("select max(business_date) from pos_orders").fetchone()[0]
    want = dict(duck(sf001).execute(PERSON_CTES + """
        select mapped_cust_id, count(*) from person, as_of
        where has_order_items and business_date > yesterday - 90 and business_date <= yesterday group by 1""").fetchall())
    assert {k: r.eligible_orders for k, r in rows.items()} == want
    for r in rows.values():
        n = r.eligible_orders
        assert r.weekend_orders + r.weekday_orders == n
        assert r.winter_orders + r.spring_orders + r.summer_orders + r.fall_orders == n
        assert r.morning_orders + r.lunch_orders + r.afternoon_orders + r.dinner_orders <= n
        assert max(r.entree_orders, r.kids_orders, r.beverage_orders, r.combo_orders) <= n
        assert r.is_digital_user == (r.digital_orders > 0) and r.is_family == (r.kids_orders > 0)
        assert r.as_of == latest


def test_fiscal_units_pair_by_number_and_keep_the_total(spark, sf001):
    from plateau.plans.periods import fiscal_year_over_year
    from plateau.plans.sales import sales_summary

    rows = {(r.grain, r.fsc_year, r.unit): r for r in fiscal_year_over_year(spark, sf001).collect()}
    total = sum(r.net_sales for r in sales_summary(spark, sf001).collect())
    for grain in ("week", "period"):
        assert sum(r.net_sales for key, r in rows.items() if key[0] == grain) == total
    for (grain, year, unit), row in rows.items():
        prior = rows.get((grain, year - 1, unit))
        assert row.prior_net_sales == (prior and prior.net_sales)
