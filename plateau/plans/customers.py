"""Customer jobs: sequence, attributes, affinity, cohorts, feeds and checks.

Customer metrics keep person orders at real stores only; the filter runs
before any aggregate, so the attribute build and its reconciliation share
one definition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.functions.text import e164_us, email_key, is_digits
from plateau.operators.customers import (RATE, attribute_feed, customer_attributes, order_key,
                                         order_sequence, store_affinity as _affinity)
from plateau.operators.lines import LINE_CTES
from plateau.operators.orders import MONEY
from plateau.operators.orders import ORDER_MART_CTES as _O
from plateau.plans.common import Builds, left_join_spread, ratio, trailing
from plateau.session import checkpoint_dir
from plateau.sources import sinks


def order_sequence_build(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Every identified customer's orders numbered over full history."""
    b = Builds(spark, root, cfg=cfg)
    return order_sequence(b.ob.full)


def _attrs(b: Builds, as_of) -> DataFrame:
    return customer_attributes(b.person_orders(), as_of)


def _default_as_of(b: Builds, as_of):
    """The given date, or yesterday in the data's own calendar (its latest business date)."""
    return b.as_of(as_of) if as_of is not None else b.as_of() - dt.timedelta(days=1)


def customer_attribute_build(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """One attribute row per person customer at as_of (default: the latest business date)."""
    b = Builds(spark, root, cfg=cfg)
    return _attrs(b, _default_as_of(b, as_of))


def customer_attribute_feed(spark: SparkSession, root: str, as_of=None, last_sent: DataFrame | None = None,
                            run_ts=None, cfg: Config = DEFAULT) -> DataFrame:
    """Changed or never-sent customer attributes as (updated_at, external_id, payload)."""
    b = Builds(spark, root, cfg=cfg)
    a = _default_as_of(b, as_of)
    ts = run_ts if run_ts is not None else dt.datetime.combine(a + dt.timedelta(days=1), dt.time(5))
    out, _ = attribute_feed(_attrs(b, a), last_sent, ts)
    return out


def export_attribute_feed(spark: SparkSession, root: str, target: str, as_of=None, run_ts=None, cfg: Config = DEFAULT) -> DataFrame:
    """Export what changed since the stored state of the last run; the export and the next state are one commit."""
    checkpoint_dir(spark)
    b = Builds(spark, root, cfg=cfg)
    a = _default_as_of(b, as_of)
    ts = run_ts if run_ts is not None else dt.datetime.combine(a + dt.timedelta(days=1), dt.time(5))
    out, state = attribute_feed(_attrs(b, a).checkpoint(), sinks.read_part(spark, target, "state"), ts)
    sinks.replace_parts(spark, {"export": out, "state": state}, target, ts)
    return sinks.read_part(spark, target, "export")


def attribute_feed_state(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Fingerprints to store as the next last-sent state of the attribute feed."""
    b = Builds(spark, root, cfg=cfg)
    _, state = attribute_feed(_attrs(b, _default_as_of(b, as_of)), None, dt.datetime(1970, 1, 1))
    return state


def store_affinity(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each person customer's stores by visits, primary store and top-25 JSON lists."""
    b = Builds(spark, root, cfg=cfg)
    return _affinity(b.person_orders(), b.raw.stores)


def customer_store_rows(spark: SparkSession, root: str, min_stores: int = 3, cfg: Config = DEFAULT) -> DataFrame:
    """One row per store for customers who ordered at min_stores or more stores."""
    a = store_affinity(spark, root, cfg).where(F.size("stores") >= min_stores)
    e = a.select("mapped_cust_id", F.posexplode("stores").alias("pos", "s"))
    return e.select("mapped_cust_id", (F.col("pos") + 1).cast("int").alias("position"),
                    "s.store_id", "s.store_name", "s.orders", "s.last_order_date")


def top_customers(spark: SparkSession, root: str, k: int = 50, min_orders: int = 5, as_of=None,
                  cfg: Config = DEFAULT) -> DataFrame:
    """The k person customers with the highest lifetime net sales among those with min_orders orders."""
    a = customer_attribute_build(spark, root, as_of, cfg).where(F.col("lifetime_order_count") >= min_orders)
    order = [F.col("lifetime_net_sales").desc(), F.col("mapped_cust_id")]
    top = a.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "mapped_cust_id",
                      "lifetime_order_count", "lifetime_net_sales", "last_order_date")


def lapsed_customers(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Person customers with no order in 90 days but at least six in 365, by lifetime value."""
    a = customer_attribute_build(spark, root, as_of, cfg)
    return (a.where((F.col("orders_l90") == 0) & (F.col("orders_l365") >= 6))
            .select("mapped_cust_id", "mapped_email", "orders_l365", "lifetime_net_sales", "last_order_date")
            .orderBy(F.col("lifetime_net_sales").desc(), "mapped_cust_id"))


def customer_counts(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Distinct person customers, their orders and net sales per calendar month."""
    p = Builds(spark, root, cfg=cfg).person_orders(start, end)
    return p.groupBy(F.trunc("business_date", "month").alias("month")).agg(
        F.countDistinct("mapped_cust_id").alias("customers"), F.count("*").alias("orders"),
        F.sum("net_sales").cast(MONEY).alias("net_sales"))


def first_vs_repeat(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Orders and net sales per day: unidentified, non-person, first-time and repeat."""
    b = Builds(spark, root, cfg=cfg)
    o = b.full_orders(start, end)
    seq = order_sequence(b.ob.full).select("order_id", "customer_order_count")
    seq = seq.join(o.select("order_id"), "order_id", "left_semi")
    j = o.join(seq, "order_id", "left")
    bucket = (F.when(F.col("mapped_cust_id").isNull(), "Unidentified")
              .when(~F.coalesce(F.col("customer_type") == "person", F.lit(False)), "Non-person")
              .when(F.col("customer_order_count") == 1, "First-time")
              .otherwise("Repeat"))
    return j.groupBy("business_date", bucket.alias("bucket")).agg(
        F.count("*").alias("orders"), F.sum("net_sales").cast(MONEY).alias("net_sales"))


def _person_sequence(b: Builds) -> DataFrame:
    p = b.person_orders()
    s = order_sequence(p).select("order_id", "customer_order_count", "days_since_prev_order")
    return p.join(s, "order_id")


def repeat_cohorts(spark: SparkSession, root: str, days: int = 90, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """N-day second-order rate and days to second order per first-order month and guest flag."""
    b = Builds(spark, root, cfg=cfg)
    a = b.as_of(as_of)
    s = _person_sequence(b).where(F.col("customer_order_count") <= 2)
    g = s.groupBy("mapped_cust_id").agg(
        F.max(F.when(F.col("customer_order_count") == 1, F.col("business_date"))).alias("d1"),
        F.max(F.when(F.col("customer_order_count") == 1, F.col("is_guest_order"))).alias("first_order_guest"),
        F.max(F.when(F.col("customer_order_count") == 2, F.col("business_date"))).alias("d2"))
    g = g.withColumn("cohort_month", F.trunc("d1", "month")).where(
        F.last_day("cohort_month") <= F.date_sub(F.lit(a), days))
    gap = F.datediff("d2", "d1")
    rep = F.col("d2").isNotNull() & (gap <= days)
    r = g.groupBy("cohort_month", "first_order_guest").agg(
        F.count("*").alias("customers"), F.count_if(rep).alias("repeaters"),
        F.avg(F.when(rep, gap)).alias("avg_days_to_second"))
    return r.select("cohort_month", "first_order_guest", "customers", "repeaters",
                    ratio(F.col("repeaters"), F.col("customers")).alias("repeat_rate"), "avg_days_to_second")


def cohort_retention(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each first-order month's customers month by month: how many still order and what they have spent so far.

    Only months that have ended by the latest business date are shown, also those in which nobody ordered.
    """
    b = Builds(spark, root, cfg=cfg)
    return retention_by_month(b.person_orders(), b.as_of() - dt.timedelta(days=1))


def retention_by_month(orders: DataFrame, last_day: dt.date) -> DataFrame:
    """Cohort rows up to last_day from orders with mapped_cust_id, business_date and net_sales."""
    # A customer is one row per month before the window, so a customer with very many orders is small there.
    months = orders.groupBy("mapped_cust_id", F.trunc("business_date", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("net_sales").alias("net_sales"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("mapped_cust_id")))
    active = months.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("orders"), F.sum("net_sales").alias("net_sales"))
    # The last month that has ended: the month before that of the day after last_day.
    ended = F.add_months(F.trunc(F.date_add(F.lit(last_day), 1), "month"), -1)
    cohorts = active.where((F.col("month") == F.col("cohort_month")) & (F.col("month") <= ended)).select(
        "cohort_month", F.col("active_customers").alias("customers"),
        F.explode(F.sequence(F.col("cohort_month"), ended, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = cohorts.join(active, ["cohort_month", "month"], "left").withColumn("active_customers", F.coalesce("active_customers", F.lit(0)))
    return j.select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "customers",
                    "active_customers", F.coalesce("orders", F.lit(0)).alias("orders"),
                    ratio(F.col("active_customers"), F.col("customers")).alias("retention"),
                    F.sum("net_sales").over(so_far).cast(MONEY).alias("cumulative_net_sales"))


def guest_share(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Guest orders as a share of all, first-party digital and web orders, per day."""
    o = Builds(spark, root, cfg=cfg).full_orders(start, end)
    fp = F.col("order_source").isin(*cfg.first_party_order_sources)
    web = F.col("order_source").isin(*cfg.web_order_sources)
    g = o.groupBy("business_date").agg(
        F.count("*").alias("orders"), F.count_if(F.col("is_guest_order")).alias("guest_orders"),
        F.count_if(fp).alias("_fp"), F.count_if(web).alias("_web"))
    return g.select("business_date", "orders", "guest_orders",
                    ratio(F.col("guest_orders"), F.col("orders")).alias("share_all"),
                    ratio(F.col("guest_orders"), F.col("_fp")).alias("share_digital"),
                    ratio(F.col("guest_orders"), F.col("_web")).alias("share_web"))


def order_cadence(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Per person customer: first and latest order, trailing counts, 90-day sales, ticket and gap."""
    b = Builds(spark, root, cfg=cfg)
    a = _default_as_of(b, as_of)
    s = _person_sequence(b).where(F.col("business_date") <= F.lit(a))
    l90 = trailing(F.col("business_date"), a, 90)
    g = s.groupBy("mapped_cust_id").agg(
        F.min("business_date").alias("first_order_date"), F.max("business_date").alias("last_order_date"),
        F.count_if(l90).alias("orders_l90"),
        F.count_if(trailing(F.col("business_date"), a, 180)).alias("orders_l180"),
        F.count_if(trailing(F.col("business_date"), a, 365)).alias("orders_l365"),
        F.coalesce(F.sum(F.when(l90, F.col("net_sales"))), F.lit(0)).cast(MONEY).alias("net_sales_l90"),
        F.avg(F.when(l90 & (F.col("customer_order_count") > 1), F.col("days_since_prev_order"))).alias("avg_gap_l90"))
    return g.select("mapped_cust_id", "first_order_date", "last_order_date", "orders_l90", "orders_l180",
                    "orders_l365", "net_sales_l90",
                    ratio(F.col("net_sales_l90"), F.col("orders_l90"), RATE).alias("avg_ticket_l90"), "avg_gap_l90")


def _person_items(b: Builds, start=None, end=None) -> DataFrame:
    p = b.person_orders(start, end).select("order_id", "mapped_cust_id", "order_datetime_local")
    lines = b.within(start, end).lb.full.where(F.col("line_item_type") == "item")
    return lines.join(p, "order_id")


def category_preferences(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per person customer: favourite category, first-order categories and item, last purchase per category."""
    b = Builds(spark, root, cfg=cfg)
    items = _person_items(b)
    cat = items.where(F.col("revenue_center").isNotNull() & (F.col("revenue_center") != cfg.combo_center))
    per_cat = cat.groupBy("mapped_cust_id", F.col("revenue_center").alias("category")).agg(
        F.sum("qty").alias("units"), F.max("business_date").alias("last_date"))
    fav = per_cat.groupBy("mapped_cust_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("units")).alias("u"),
                                             (-F.datediff("last_date", F.lit(dt.date(1970, 1, 1)))).alias("d"),
                                             F.col("category").alias("c"))))[0]["c"].alias("favorite_category"),
        F.map_from_entries(F.collect_list(F.struct("category", "last_date"))).alias("last_purchase"))
    first = (b.person_orders().groupBy("mapped_cust_id")
             .agg(F.min_by("order_id", order_key()).alias("first_order_id")))
    first_lines = items.join(first.withColumnRenamed("first_order_id", "order_id"), ["mapped_cust_id", "order_id"])
    fl = first_lines.groupBy("mapped_cust_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("revenue_center") != cfg.combo_center,
                                          F.col("revenue_center")))).alias("first_categories"),
        F.min_by("item_name", "order_item_id").alias("first_item"))
    out = fav.join(fl, "mapped_cust_id", "left")
    return out.select("mapped_cust_id", "favorite_category",
                      F.coalesce("first_categories", F.array().cast("array<string>")).alias("first_categories"),
                      "first_item", "last_purchase")


def product_history(spark: SparkSession, root: str, as_of=None, days: int = 365, cfg: Config = DEFAULT) -> DataFrame:
    """Per person customer and product group: orders, units, distinct items and latest purchase."""
    b = Builds(spark, root, cfg=cfg)
    a = _default_as_of(b, as_of)
    items = _person_items(b, a - dt.timedelta(days=days - 1), a).where(F.col("menu_group").isNotNull())
    return items.groupBy("mapped_cust_id", F.col("menu_group").alias("product_group")).agg(
        F.countDistinct("order_id").alias("orders"), F.sum("qty").cast("bigint").alias("units"),
        F.countDistinct("item_name").alias("distinct_items"), F.max("business_date").alias("last_purchase_date"))


def behavior_profile(spark: SparkSession, root: str, as_of=None, days: int = 90, cfg: Config = DEFAULT) -> DataFrame:
    """Trailing-window per-customer counts and flags: menu, channel, daypart, weekday and season.

    Eligible orders are person orders with items.  Menu counts come from
    each order's item lines (entree, kids, beverage, combo), rolled up to
    the order first so that each order counts once per flag.
    """
    b = Builds(spark, root, cfg=cfg)
    a = _default_as_of(b, as_of)
    since = a - dt.timedelta(days=days - 1)
    p = b.person_orders(since, a).where(F.col("has_order_items"))
    menu = (b.within(since, a).lb.full.where(F.col("line_item_type") == "item").join(p.select("order_id"), "order_id", "left_semi")
            .groupBy("order_id").agg(
                F.max(F.col("revenue_center").isin(*cfg.entree_centers)).alias("_entree"),
                F.max(F.col("revenue_center") == "Kids").alias("_kids"),
                F.max(F.col("revenue_center") == "Beverages").alias("_bev"),
                F.max(F.col("composite_item_id").isNotNull()).alias("_combo")))
    o = p.join(menu, "order_id", "left")
    hour = F.hour("order_datetime_local")
    dow = F.dayofweek("business_date")
    month = F.month("business_date")

    def c(cond, name):
        return F.count_if(F.coalesce(cond, F.lit(False))).alias(name)

    g = o.groupBy("mapped_cust_id").agg(
        F.count("*").alias("eligible_orders"),
        c(F.col("_entree"), "entree_orders"), c(F.col("_kids"), "kids_orders"),
        c(F.col("_bev"), "beverage_orders"), c(F.col("_combo"), "combo_orders"),
        c(F.col("revenue_category") == "Digital", "digital_orders"),
        c(F.col("revenue_category") == "In-Store", "in_store_orders"),
        c(F.col("revenue_category") == "Catering", "catering_orders"),
        c(F.col("revenue_category") == "Third_Party", "third_party_orders"),
        c(hour < 11, "morning_orders"), c((hour >= 11) & (hour < 14), "lunch_orders"),
        c((hour >= 14) & (hour < 17), "afternoon_orders"), c(hour >= 17, "dinner_orders"),
        c(dow.isin(1, 7), "weekend_orders"), c(~dow.isin(1, 7), "weekday_orders"),
        c(month.isin(12, 1, 2), "winter_orders"), c(month.isin(3, 4, 5), "spring_orders"),
        c(month.isin(6, 7, 8), "summer_orders"), c(month.isin(9, 10, 11), "fall_orders"))
    flags = [F.col(n) > 0 for n in ("digital_orders", "catering_orders", "kids_orders")]
    return g.withColumn("is_digital_user", flags[0]).withColumn("is_catering_user", flags[1]) \
        .withColumn("is_family", flags[2]).withColumn("as_of", F.lit(a))


def churn_propensity(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Score each person customer's likelihood of not ordering again.

    Inter-order gaps are treated as exponential
    with the customer's own mean gap (the population's mean for one-time
    customers), so the chance that a customer who was going to return
    would still be silent after d days is exp(-d / gap); the score is one
    minus that.  Higher means more likely lapsed.
    """
    b = Builds(spark, root, cfg=cfg)
    a = b.as_of(as_of)
    g = b.person_orders(None, a).groupBy("mapped_cust_id").agg(
        F.count("*").alias("orders"), F.min("business_date").alias("first_order_date"),
        F.max("business_date").alias("last_order_date"), F.sum("net_sales").cast(MONEY).alias("net_sales"))
    g = g.withColumn("mean_gap_days", F.when(
        F.col("orders") > 1, F.datediff("last_order_date", "first_order_date") / (F.col("orders") - 1)))
    # The population mean gap is one scalar aggregate.
    pop = g.agg(F.avg("mean_gap_days")).first()[0]
    gap = F.greatest(F.coalesce(F.col("mean_gap_days"), F.lit(float(pop or 30.0))), F.lit(1.0))
    recency = F.datediff(F.lit(a), "last_order_date")
    return g.select("mapped_cust_id", "orders", "first_order_date", "last_order_date",
                    "net_sales", recency.cast("int").alias("days_since_last_order"),
                    gap.alias("expected_gap_days"),
                    (1 - F.exp(-recency / gap)).alias("churn_score"))


def serving_order_view(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """The curated order view: three-year floor, real stores, sequence, lifetime values, loyalty flag."""
    b = Builds(spark, root, cfg=cfg)
    a = _default_as_of(b, as_of)
    floor = dt.date(a.year - 3, 1, 1)
    o = b.full_orders(floor, None).select("order_id", "business_date", "store_id", "net_sales", "mapped_cust_id")
    seq = order_sequence(b.ob.full).select("order_id", "customer_order_count", "days_since_prev_order")
    attrs = _attrs(b, _default_as_of(b, as_of)).select("mapped_cust_id", "lifetime_order_count", "lifetime_net_sales")
    ext = (b.raw.loyalty_members.select(F.explode("mappings").alias("m"))
           .select(F.col("m.external_user_id").alias("_ext")).where(F.col("_ext").isNotNull()).distinct())
    # External ids that are not a customer id written as text match no order.
    ext = ext.select(F.col("_ext").try_cast("bigint").alias("mapped_cust_id"), "_ext").where(
        F.col("mapped_cust_id").cast("string") == F.col("_ext")).select("mapped_cust_id", F.lit(True).alias("_has"))
    j = o.join(seq, "order_id", "left")
    for side in (attrs, ext):
        j = left_join_spread(j, side, "mapped_cust_id", "order_id")
    return j.select("order_id", "business_date", "store_id", "net_sales", "mapped_cust_id",
                    F.coalesce("customer_order_count", F.lit(0)).cast("bigint").alias("customer_order_count"),
                    "days_since_prev_order",
                    F.coalesce("lifetime_order_count", F.lit(0)).cast("bigint").alias("lifetime_order_count"),
                    "lifetime_net_sales", F.coalesce("_has", F.lit(False)).alias("has_loyalty_account"))


def reconcile_customers(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Customers whose attribute counts differ from a recount over the same person orders."""
    b = Builds(spark, root, cfg=cfg)
    attrs = _attrs(b, _default_as_of(b, as_of)).select(
        "mapped_cust_id", F.col("lifetime_order_count").alias("attr_orders"),
        F.col("lifetime_net_sales").alias("attr_net_sales"), F.col("lifetime_guest_order_count").alias("attr_guest_orders"))
    return customer_differences(attrs, b.person_orders())


def customer_differences(attrs: DataFrame, person: DataFrame) -> DataFrame:
    """Customers whose attr_* totals differ from a recount over their orders."""
    rec = person.groupBy("mapped_cust_id").agg(
        F.count("*").alias("order_orders"), F.sum("net_sales").cast(MONEY).alias("order_net_sales"),
        F.count_if(F.col("is_guest_order")).alias("order_guest_orders"))
    j = attrs.join(rec, "mapped_cust_id", "full")
    diff = (~F.col("attr_orders").eqNullSafe(F.col("order_orders"))
            | ~F.col("attr_net_sales").eqNullSafe(F.col("order_net_sales"))
            | ~F.col("attr_guest_orders").eqNullSafe(F.col("order_guest_orders")))
    return j.where(diff).select("mapped_cust_id", "attr_orders", "order_orders", "attr_net_sales",
                                "order_net_sales", "attr_guest_orders", "order_guest_orders")


def mask_internal_traffic(spark: SparkSession, root: str, mode: str = "drop", cfg: Config = DEFAULT) -> DataFrame:
    """Drop kiosk and staff orders ('drop'), or blank the shared customer id ('blank')."""
    o = Builds(spark, root, cfg=cfg).ob.identity.select("order_id", "mapped_cust_id", "customer_type")
    if mode == "drop":
        return o.where(~F.coalesce(F.col("customer_type").isin("kiosk", "internal"), F.lit(False)))
    if mode == "blank":
        return o.withColumn("mapped_cust_id", F.when(
            ~F.col("mapped_cust_id").eqNullSafe(F.lit(cfg.shared_customer_id)), F.col("mapped_cust_id")))
    raise ValueError(f"unknown mode {mode!r}")


def duplicate_trend(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per month, the share of newly seen person ids whose email already belonged to an earlier id."""
    b = Builds(spark, root, cfg=cfg)
    p = b.person_orders()
    first = p.groupBy("mapped_cust_id").agg(
        F.min_by(F.struct("business_date", "mapped_email"), order_key()).alias("f"),
        F.min(order_key()).alias("k"))
    first = first.select("mapped_cust_id", F.trunc("f.business_date", "month").alias("month"),
                         email_key(F.col("f.mapped_email")).alias("email"), "k")
    # Each email's first id (earliest first order by local time, equal times to
    # the lower id) is the only one of its email that is not a duplicate, so a
    # month's duplicates are its ids with an email minus the first ids that
    # fall in it.  Both counts are aggregates that combine map-side: an email
    # shared by a third of all ids never gathers in one task, and ids without
    # email are never duplicates.
    per_month = first.groupBy("month").agg(F.count("*").alias("new_ids"), F.count("email").alias("_with_email"))
    firsts = (first.where(F.col("email").isNotNull()).groupBy("email")
              .agg(F.min(F.struct(F.col("k.t").alias("t"), "mapped_cust_id", "month")).alias("_w"))
              .groupBy(F.col("_w.month").alias("month")).agg(F.count("*").alias("_firsts")))
    g = per_month.join(firsts, "month", "left").select(
        "month", "new_ids", (F.col("_with_email") - F.coalesce("_firsts", F.lit(0))).alias("duplicate_ids"))
    return g.withColumn("duplicate_share", ratio(F.col("duplicate_ids"), F.col("new_ids")))


def profile_coverage(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Share of person customers without a messaging profile, by first-order month and loyalty status."""
    b = Builds(spark, root, cfg=cfg)
    c = _attrs(b, _default_as_of(b, as_of)).select(
        "mapped_cust_id", "first_order_date", F.col("mapped_cust_id").cast("string").alias("_ext"))
    prof = b.raw.message_profiles.select(F.col("external_id").alias("_ext")).distinct().withColumn("_p", F.lit(True))
    mem = (b.raw.loyalty_members.select(F.explode("mappings").alias("m"))
           .select(F.col("m.external_user_id").alias("_ext")).distinct().withColumn("_l", F.lit(True)))
    j = c.join(prof, "_ext", "left").join(mem, "_ext", "left")
    g = j.groupBy(F.trunc("first_order_date", "month").alias("first_order_month"),
                  F.coalesce("_l", F.lit(False)).alias("is_loyalty")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("_p").isNull()).alias("without_profile"))
    return g.withColumn("share_without", ratio(F.col("without_profile"), F.col("customers")))


def offline_conversion_export(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Person orders with an ISO UTC time and the SHA-256 of the E.164 phone, for ad upload."""
    p = Builds(spark, root, start, cfg).person_orders(start, end).where(F.col("order_timestamp_utc").isNotNull())
    phone = e164_us(F.col("_dig_phone"))
    return p.select("order_id",
                    F.date_format("order_timestamp_utc", "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("event_time"),
                    F.sha2(phone, 256).alias("hashed_phone"), F.col("net_sales").alias("value"))


def recover_guest_email(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Opt-in: an email for web orders without one, from the checkout contact or a checkout event."""
    b = Builds(spark, root, cfg=cfg)
    o = b.full_orders().where(F.col("order_source").isin(*cfg.web_order_sources) & F.col("mapped_email").isNull())
    o = o.select("order_id", "business_date", "mapped_cust_id",
                 email_key(F.col("_dig_booking_email")).alias("_b"), email_key(F.col("_dig_order_email")).alias("_o"))
    ev = (b.raw.events.where((F.col("event_type") == "custom") & (F.col("event_name") == "guest_checkout"))
          .select(F.col("external_user_id").alias("_ext"), F.col("event_date").alias("business_date"),
                  "event_timestamp", "id",
                  email_key(F.get_json_object("properties", "$.checkout.email")).alias("_e")))
    ev = ev.where(is_digits(F.col("_ext")))
    latest = ev.groupBy("_ext", "business_date").agg(
        F.max_by("_e", F.struct("event_timestamp", "id", "_e")).alias("_e"))
    j = o.join(latest, (F.col("mapped_cust_id").cast("string") == F.col("_ext"))
               & (o.business_date == latest.business_date), "left")
    email = F.coalesce("_b", "_o", "_e")
    source = (F.when(F.coalesce("_b", "_o").isNotNull(), "contact")
              .when(F.col("_e").isNotNull(), "event"))
    return j.select("order_id", email.alias("recovered_email"), source.alias("source"))


# Reference SQL (DuckDB) of the customer jobs at their default parameters.

PERSON_CTES = _O + r""",
person as (
  select * from orders_x where real_store and customer_type = 'person' and mapped_cust_id is not null
),
as_of as (select max(business_date) as yesterday, max(business_date) + 1 as today from pos_orders),
ranked as (
  select *,
    row_number() over (partition by mapped_cust_id order by order_datetime_local asc nulls first, order_id) as rn_first,
    row_number() over (partition by mapped_cust_id order by order_datetime_local desc nulls last, order_id desc) as rn_last,
    row_number() over (partition by mapped_cust_id
                       order by mapped_email is null, order_datetime_local desc nulls last, order_id desc) as rn_email
  from person
),
attrs as (
  select r.mapped_cust_id,
    max(case when rn_email = 1 then mapped_email end) as mapped_email,
    count(*) as lifetime_order_count, count(*) filter (where is_catering) as lifetime_catering_order_count,
    count(*) filter (where is_guest_order) as lifetime_guest_order_count,
    cast(sum(net_sales) as decimal(18,2)) as lifetime_net_sales, cast(sum(gross_sales) as decimal(18,2)) as lifetime_gross_sales,
    cast(sum(net_sales) / count(*) as decimal(18,6)) as lifetime_avg_check,
    max(case when rn_first = 1 then business_date end) as first_order_date,
    max(case when rn_last = 1 then business_date end) as last_order_date,
    max(case when rn_first = 1 then store_id end) as first_order_store_id,
    max(case when rn_last = 1 then store_id end) as last_order_store_id,
    max(case when rn_first = 1 then revenue_category end) as first_order_revenue_category,
    max(case when rn_last = 1 then revenue_category end) as last_order_revenue_category,
    cast(any_value(a.yesterday) - max(case when rn_last = 1 then business_date end) as integer) as days_since_last_order,
    cast(any_value(a.yesterday) - max(case when rn_first = 1 then business_date end) as integer) as customer_tenure_days,
    count(distinct store_id) as lifetime_store_count,
    count(*) filter (where business_date > a.yesterday - 30 and business_date <= a.yesterday) as orders_l30,
    count(*) filter (where business_date > a.yesterday - 90 and business_date <= a.yesterday) as orders_l90,
    count(*) filter (where business_date > a.yesterday - 365 and business_date <= a.yesterday) as orders_l365,
    cast(coalesce(sum(net_sales) filter (where business_date > a.yesterday - 30 and business_date <= a.yesterday), 0) as decimal(18,2)) as net_sales_l30,
    cast(coalesce(sum(net_sales) filter (where business_date > a.yesterday - 90 and business_date <= a.yesterday), 0) as decimal(18,2)) as net_sales_l90,
    cast(coalesce(sum(net_sales) filter (where business_date > a.yesterday - 365 and business_date <= a.yesterday), 0) as decimal(18,2)) as net_sales_l365
  from ranked r, as_of a group by r.mapped_cust_id
)"""

ORDER_SEQUENCE_SQL = _O + """
select order_id, mapped_cust_id, business_date,
  row_number() over w as customer_order_count,
  cast(business_date - lag(business_date) over w as integer) as days_since_prev_order
from orders_x where mapped_cust_id is not null
window w as (partition by mapped_cust_id order by order_datetime_local asc nulls first, order_id)
"""

CUSTOMER_ATTRIBUTE_SQL = PERSON_CTES + " select * from attrs"

TOP_CUSTOMERS_SQL = PERSON_CTES + """
select cast(row_number() over (order by lifetime_net_sales desc, mapped_cust_id) as integer) as rank, mapped_cust_id,
  lifetime_order_count, lifetime_net_sales, last_order_date
from attrs where lifetime_order_count >= 5 order by lifetime_net_sales desc, mapped_cust_id limit 50
"""

LAPSED_CUSTOMERS_SQL = PERSON_CTES + """
select mapped_cust_id, mapped_email, orders_l365, lifetime_net_sales, last_order_date
from attrs where orders_l90 = 0 and orders_l365 >= 6
"""

CUSTOMER_COUNTS_SQL = PERSON_CTES + """
select cast(date_trunc('month', business_date) as date) as month, count(distinct mapped_cust_id) as customers, count(*) as orders,
  cast(sum(net_sales) as decimal(18,2)) as net_sales from person group by 1
"""

GUEST_SHARE_SQL = _O + """
select business_date, count(*) as orders, count(*) filter (where is_guest_order) as guest_orders,
  (count(*) filter (where is_guest_order)) / count(*) as share_all,
  case when count(*) filter (where order_source in ('Web', 'Mobile Web', 'iOS', 'ios', 'android')) > 0 then
    (count(*) filter (where is_guest_order)) / (count(*) filter (where order_source in ('Web', 'Mobile Web', 'iOS', 'ios', 'android'))) end as share_digital,
  case when count(*) filter (where order_source in ('Web', 'Mobile Web')) > 0 then
    (count(*) filter (where is_guest_order)) / (count(*) filter (where order_source in ('Web', 'Mobile Web'))) end as share_web
from orders_x where real_store group by 1
"""

FIRST_VS_REPEAT_SQL = _O + """
, seq as (
  select order_id, row_number() over (partition by mapped_cust_id
    order by order_datetime_local asc nulls first, order_id) as n
  from orders_x where mapped_cust_id is not null
)
select business_date,
  case when mapped_cust_id is null then 'Unidentified' when not coalesce(customer_type = 'person', false) then 'Non-person'
       when n = 1 then 'First-time' else 'Repeat' end as bucket,
  count(*) as orders, cast(sum(net_sales) as decimal(18,2)) as net_sales
from orders_x left join seq using (order_id) where real_store group by 1, 2
"""

REPEAT_COHORTS_SQL = PERSON_CTES + """
, firsts as (
  select mapped_cust_id, max(case when rn_first = 1 then business_date end) as d1,
    max(case when rn_first = 2 then business_date end) as d2,
    bool_or(case when rn_first = 1 then is_guest_order end) as first_order_guest
  from ranked group by 1
), c as (
  select *, date_trunc('month', d1) as cohort_month, d2 - d1 as gap from firsts, as_of
  where last_day(date_trunc('month', d1)) <= today - 90
)
select cast(cohort_month as date) as cohort_month, first_order_guest, count(*) as customers,
  count(*) filter (where d2 is not null and gap <= 90) as repeaters,
  (count(*) filter (where d2 is not null and gap <= 90)) / count(*) as repeat_rate,
  avg(gap) filter (where d2 is not null and gap <= 90) as avg_days_to_second
from c group by 1, 2
"""

MASK_INTERNAL_TRAFFIC_SQL = _O + """
select order_id, mapped_cust_id, customer_type from orders_x
where not coalesce(customer_type in ('kiosk', 'internal'), false)
"""

OFFLINE_CONVERSION_EXPORT_SQL = PERSON_CTES + r"""
, ph as (
  select *, regexp_replace(dig_phone, '[^0-9]', '', 'g') as d from person where order_timestamp_utc is not null
), ph2 as (
  select *, case when length(d) = 11 and starts_with(d, '1') then substr(d, 2, 10) else d end as d10 from ph
)
select order_id, strftime(order_timestamp_utc, '%Y-%m-%dT%H:%M:%S') || '+00:00' as event_time,
  case when length(d10) = 10 then sha256('+1' || d10) end as hashed_phone, net_sales as value
from ph2
"""

RECONCILE_CUSTOMERS_SQL = PERSON_CTES + """
select mapped_cust_id, 0::bigint as attr_orders, 0::bigint as order_orders, 0::decimal(18,2) as attr_net_sales,
  0::decimal(18,2) as order_net_sales, 0::bigint as attr_guest_orders, 0::bigint as order_guest_orders
from attrs where false
"""

_AFFINITY = PERSON_CTES + """
, aff_per as (
  select mapped_cust_id, store_id, count(*) as orders, max(business_date) as last_order_date from person group by 1, 2
),
aff as (
  select p.*, s.store_name,
    row_number() over (partition by p.mapped_cust_id order by p.orders desc, p.last_order_date desc, p.store_id) as pos
  from aff_per p left join stores s on s.store_id = p.store_id
)
"""

STORE_AFFINITY_SQL = _AFFINITY + """
select mapped_cust_id,
  list({'store_id': store_id, 'store_name': store_name, 'orders': orders, 'last_order_date': last_order_date}
       order by pos) as stores,
  max(store_id) filter (where pos = 1) as primary_store_id,
  to_json(list(store_name order by pos) filter (where pos <= 25)) as store_names_json,
  to_json(list({'store_id': store_id, 'store_name': store_name, 'orders': orders} order by pos) filter (where pos <= 25))
    as stores_json
from aff group by 1
"""

CUSTOMER_STORE_ROWS_SQL = _AFFINITY + """
select mapped_cust_id, cast(pos as integer) as position, store_id, store_name, orders, last_order_date from aff
where mapped_cust_id in (select mapped_cust_id from aff_per group by 1 having count(*) >= 3)
"""

ORDER_CADENCE_SQL = PERSON_CTES + """
, seq as (
  select mapped_cust_id, business_date, net_sales, row_number() over w as n,
    business_date - lag(business_date) over w as gap
  from person window w as (partition by mapped_cust_id order by order_datetime_local asc nulls first, order_id)
),
g as (
  select mapped_cust_id, min(business_date) as first_order_date, max(business_date) as last_order_date,
    count(*) filter (where business_date > yesterday - 90) as orders_l90,
    count(*) filter (where business_date > yesterday - 180) as orders_l180,
    count(*) filter (where business_date > yesterday - 365) as orders_l365,
    cast(coalesce(sum(net_sales) filter (where business_date > yesterday - 90), 0) as decimal(18,2)) as net_sales_l90,
    avg(gap) filter (where business_date > yesterday - 90 and n > 1) as avg_gap_l90
  from seq, as_of where business_date <= yesterday group by 1
)
select mapped_cust_id, first_order_date, last_order_date, orders_l90, orders_l180, orders_l365, net_sales_l90,
  case when orders_l90 > 0 then cast(net_sales_l90 / orders_l90 as decimal(18,6)) end as avg_ticket_l90, avg_gap_l90
from g
"""

DUPLICATE_TREND_SQL = PERSON_CTES + """
, f as (
  select mapped_cust_id, business_date, order_datetime_local, lower(trim(mapped_email)) as email
  from ranked where rn_first = 1
),
d as (
  select *, case when email is null then false
                 else row_number() over (partition by email order by order_datetime_local asc nulls first, mapped_cust_id) > 1
            end as dup
  from f
)
select cast(date_trunc('month', business_date) as date) as month, count(*) as new_ids,
  count(*) filter (where dup) as duplicate_ids, (count(*) filter (where dup)) / count(*) as duplicate_share
from d group by 1
"""

SERVING_ORDER_VIEW_SQL = PERSON_CTES + """
, seq as (
  select order_id, row_number() over w as n, cast(business_date - lag(business_date) over w as integer) as gap
  from orders_x where mapped_cust_id is not null
  window w as (partition by mapped_cust_id order by order_datetime_local asc nulls first, order_id)
),
ext as (
  select distinct u.m.external_user_id as e from loyalty_members, unnest(mappings) as u(m)
  where u.m.external_user_id is not null
)
select o.order_id, o.business_date, o.store_id, o.net_sales, o.mapped_cust_id,
  coalesce(seq.n, 0) as customer_order_count, seq.gap as days_since_prev_order,
  coalesce(a.lifetime_order_count, 0) as lifetime_order_count, a.lifetime_net_sales,
  ext.e is not null as has_loyalty_account
from orders_x o
left join seq on seq.order_id = o.order_id
left join attrs a on a.mapped_cust_id = o.mapped_cust_id
left join ext on ext.e = cast(o.mapped_cust_id as varchar)
where o.real_store and o.business_date >= make_date(cast(year((select today from as_of)) as integer) - 3, 1, 1)
"""

PROFILE_COVERAGE_SQL = PERSON_CTES + """
, prof as (select distinct external_id as e from message_profiles),
member_ids as (select distinct u.m.external_user_id as e from loyalty_members, unnest(mappings) as u(m))
select cast(date_trunc('month', a.first_order_date) as date) as first_order_month, member_ids.e is not null as is_loyalty,
  count(*) as customers, count(*) filter (where prof.e is null) as without_profile,
  (count(*) filter (where prof.e is null)) / count(*) as share_without
from attrs a
left join prof on prof.e = cast(a.mapped_cust_id as varchar)
left join member_ids on member_ids.e = cast(a.mapped_cust_id as varchar)
group by 1, 2
"""

PRODUCT_HISTORY_SQL = PERSON_CTES + LINE_CTES + """
select p.mapped_cust_id, l.menu_group as product_group, count(distinct l.order_id) as orders,
  cast(sum(l.qty) as bigint) as units, count(distinct l.item_name) as distinct_items,
  max(p.business_date) as last_purchase_date
from lines_f l join person p on p.order_id = l.order_id, as_of
where l.line_item_type = 'item' and l.menu_group is not null
  and p.business_date > as_of.yesterday - 365 and p.business_date <= as_of.yesterday
group by 1, 2
"""

CATEGORY_PREFERENCES_SQL = PERSON_CTES + LINE_CTES + """
, it as (
  select l.order_id, l.order_item_id, l.item_name, l.revenue_center, l.qty, p.mapped_cust_id, p.business_date as bd
  from lines_f l join person p on p.order_id = l.order_id where l.line_item_type = 'item'
),
pc as (
  select mapped_cust_id, revenue_center as category, sum(qty) as units, max(bd) as last_date from it
  where revenue_center is not null and revenue_center <> 'Combos' group by 1, 2
),
fav as (
  select mapped_cust_id,
    max(category) filter (where r = 1) as favorite_category,
    map_from_entries(list({'k': category, 'v': last_date})) as last_purchase
  from (select *, row_number() over (partition by mapped_cust_id order by units desc, last_date desc, category) as r from pc)
  group by 1
),
fl as (
  select it.mapped_cust_id,
    list_sort(list_distinct(list(it.revenue_center) filter (where it.revenue_center <> 'Combos'))) as first_categories,
    arg_min(it.item_name, it.order_item_id) as first_item
  from it join ranked r on r.order_id = it.order_id and r.rn_first = 1 group by 1
)
select f.mapped_cust_id, f.favorite_category, coalesce(fl.first_categories, []::varchar[]) as first_categories,
  fl.first_item, f.last_purchase
from fav f left join fl on fl.mapped_cust_id = f.mapped_cust_id
"""

RECOVER_GUEST_EMAIL_SQL = _O + """
, ge as (
  select external_user_id as ext, event_date as d, event_timestamp, id,
    lower(trim(case when json_valid(properties) then json_extract_string(properties, '$.checkout.email') end)) as e
  from message_events
  where event_type = 'custom' and event_name = 'guest_checkout' and regexp_full_match(external_user_id, '[0-9]+')
),
latest as (
  select ext, d, e from (
    select *, row_number() over (partition by ext, d order by event_timestamp desc, id desc, e desc nulls last) as r
    from ge) where r = 1
),
o as (
  select x.order_id, x.business_date, x.mapped_cust_id, lower(trim(m.booking_email)) as b, lower(trim(m.order_email)) as oe
  from orders_x x join mart m on m.order_id = x.order_id
  where x.real_store and x.order_source in ('Web', 'Mobile Web') and x.mapped_email is null
)
select o.order_id, coalesce(o.b, o.oe, latest.e) as recovered_email,
  case when coalesce(o.b, o.oe) is not null then 'contact' when latest.e is not null then 'event' end as source
from o left join latest on latest.ext = cast(o.mapped_cust_id as varchar) and latest.d = o.business_date
"""

COHORT_RETENTION_SQL = _O + """
, p as (
  select mapped_cust_id as c, cast(date_trunc('month', business_date) as date) as m, net_sales
  from orders_x where real_store and customer_type = 'person'
), f as (select c, min(m) as cohort from p group by 1),
size as (select cohort, count(*) as customers from f group by 1),
ended as (select cast(date_trunc('month', max(business_date) + 1) - interval 1 month as date) as e from pos_orders),
grid as (select cohort, customers, cast(unnest(generate_series(cohort, e, interval 1 month)) as date) as m from size, ended where cohort <= e)
select g.cohort as cohort_month, cast(date_diff('month', g.cohort, g.m) as integer) as months_since, any_value(g.customers) as customers,
  count(distinct p.c) filter (where p.m = g.m) as active_customers, count(p.c) filter (where p.m = g.m) as orders,
  count(distinct p.c) filter (where p.m = g.m) / any_value(g.customers) as retention, sum(p.net_sales) as cumulative_net_sales
from grid g join f on f.cohort = g.cohort join p on p.c = f.c and p.m <= g.m
group by g.cohort, g.m
"""
