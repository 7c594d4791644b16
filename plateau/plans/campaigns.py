"""Campaign jobs: activity and engagement marts, daily facts, reach, attribution.

Event reads are bounded on `event_date` where the job has a date range, so
the bound reaches the Parquet scan.  Orders for attribution are person
orders with a UTC time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.functions.text import digit_id, email_key, is_digits
from plateau.operators import campaigns as C
from plateau.operators.customers import order_sequence
from plateau.operators.orders import MONEY, ORDER_MART_CTES
from plateau.plans.common import Builds, ratio
from plateau.sources import sinks
from plateau.sources.tables import Raw, bounded_scan


def _events(spark, root, start=None, end=None, workspace=None) -> DataFrame:
    return bounded_scan(Raw(spark, root).events, "event_date", start, end, workspace)


def message_activity(spark: SparkSession, root: str, start=None, end=None, workspace: str | None = "main",
                     cfg: Config = DEFAULT) -> DataFrame:
    """Exposure events in one shape for [start, end] in a workspace (None: all)."""
    return C.activity(_events(spark, root, start, end, workspace))


def message_engagements(spark: SparkSession, root: str, start=None, end=None, workspace: str | None = "main",
                        cfg: Config = DEFAULT) -> DataFrame:
    """Engagement events in one shape for [start, end] in a workspace (None: all)."""
    return C.engagements(_events(spark, root, start, end, workspace))


def campaign_day_fact(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """The daily campaign fact per day, workspace, program, channel and variation."""
    return C.campaign_day_fact(_events(spark, root, start, end))


def campaign_day_sketches(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """The daily campaign fact with its mergeable distinct-user sketches, as stored."""
    return C.campaign_day_fact(_events(spark, root, start, end), with_sketches=True)


def reach(days: DataFrame) -> DataFrame:
    """Approximate distinct sent users per program, from stored days of the campaign fact with their sketches."""
    return days.groupBy("program_id").agg(F.hll_sketch_estimate(F.hll_union_agg("sent_users_sketch")).alias("approx_users"))


def stored_reach(spark: SparkSession, target: str, start=None, end=None) -> DataFrame:
    """Reach per program over a range, from the campaign fact that the refresh stored at `target`; reads no events."""
    return reach(bounded_scan(sinks.read_table(spark, target), "event_date", start, end))


def sketch_reach(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Approximate distinct sent users per program over a range, merged from daily sketches."""
    approx = reach(campaign_day_sketches(spark, root, start, end, cfg))
    exact = (C.with_program(_events(spark, root, start, end))
             .where(C.is_exposure(content_card_impressions=True) & F.col("program_id").isNotNull())
             .groupBy("program_id").agg(F.countDistinct("external_user_id").alias("exact_users")))
    return exact.join(approx, "program_id", "left").select(
        "program_id", F.coalesce("approx_users", F.lit(0)).cast("bigint").alias("approx_users"), "exact_users")


def program_dim_build(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """One row per workspace and program: latest name, type, activity span, channels and counts."""
    e = C.with_program(Raw(spark, root).events).where(F.col("program_id").isNotNull())
    name = F.when(F.col("program_type") == "canvas", F.col("canvas_name")).otherwise(F.col("campaign_name"))
    keys = ["workspace", "program_id"]
    # A program's days, channels, variations and names are few, so its events shrink to their combinations before the shuffle.
    seen = e.select(*keys, "event_date", "channel", "message_variation_id", "program_type", name.alias("name"), "event_timestamp", "id").groupBy(
        *keys, "event_date", "channel", "message_variation_id", "name").agg(
        F.max(F.struct("event_timestamp", "id", "program_type")).alias("latest"))
    return seen.groupBy(*keys).agg(
        F.max("latest")["program_type"].alias("program_type"),
        F.max(F.when(F.col("name").isNotNull(), F.struct("latest.event_timestamp", "name")))["name"].alias("program_name"),
        F.min("event_date").alias("first_activity_date"), F.max("event_date").alias("last_activity_date"),
        F.size(F.collect_set("event_date")).cast("bigint").alias("active_days"),
        F.array_sort(F.collect_set("channel")).alias("channels_used"),
        F.size(F.collect_set("message_variation_id")).cast("bigint").alias("variation_count"),
        F.size(F.collect_set("name")).cast("bigint").alias("distinct_names_seen"))


HOUR = 3_600_000_000


def _days(date, days: int) -> dt.date:
    return dt.date.fromisoformat(str(date)) + dt.timedelta(days=days)


def _utc_end(end):
    """Last UTC event day that can precede an order of business date `end` (local evenings run into the next UTC day)."""
    return None if end is None else _days(end, 2)


def _attribution_orders(b: Builds, start=None, end=None, orders: DataFrame | None = None) -> DataFrame:
    """Person orders with a UTC time: those of `orders`, such as a stored mart, or else built from the feeds."""
    persons = b.person_orders(start, end) if orders is None else bounded_scan(orders, "business_date", start, end)
    return (persons.where(F.col("order_timestamp_utc").isNotNull())
            .select("order_id", "business_date", F.col("mapped_cust_id").alias("cust"), "net_sales",
                    F.col("order_timestamp_utc").alias("order_utc")))


def _at(rows: DataFrame, utc: str) -> DataFrame:
    return rows.withColumn("at", F.unix_micros(utc))


def _next_order(events: DataFrame, orders: DataFrame, within: int) -> DataFrame:
    """Events (cust, utc, ...) with the customer's next order, if it comes less than `within` microseconds later.

    On a clock that runs backwards, the next order is the latest before.
    """
    ahead = orders.select("cust", F.lit("").alias("program_id"), F.col("order_id").alias("event_id"), (-F.unix_micros("order_utc")).alias("at"))
    return C.latest_before(events.withColumn("at", -F.unix_micros("utc")), ahead, {"orders": within})


def program_user_build(spark: SparkSession, root: str, cfg: Config = DEFAULT, active_since=None, persons: DataFrame | None = None) -> DataFrame:
    """One row per workspace, program and user: exposure span, channels, engagement and 72-hour orders.

    With `active_since`, only users with an event or order from that day on, still over all their history.  `persons` are
    the person orders, if they are stored.
    """
    b = Builds(spark, root, cfg=cfg)
    ev = b.raw.events
    orders = _attribution_orders(b, orders=persons)
    if active_since is not None:
        person = F.coalesce(digit_id(F.col("external_user_id")).cast("string"), "external_user_id")
        recent = bounded_scan(ev, "event_date", active_since).select(person.alias("_person")).union(
            _attribution_orders(b, active_since, orders=persons).select(F.col("cust").cast("string"))).distinct()
        ev = ev.withColumn("_person", person).join(recent, "_person", "left_semi").drop("_person")
    act = C.activity(ev).where(F.col("external_user_id").isNotNull()).withColumn(
        "_utc", C.instant("event_timestamp"))
    keys = ["workspace", "program_id", "external_user_id"]
    base = act.groupBy(*keys).agg(
        F.min("_utc").alias("first_exposure_utc"), F.max("_utc").alias("last_exposure_utc"),
        F.array_sort(F.collect_set("channel")).alias("channels_touched"))
    eng = C.engagement_rows(ev)
    unsub = C.with_program(ev).where(F.col("event_type") == "unsubscribe").select(*keys).withColumn("_unsub", F.lit(True))
    flags = eng.groupBy(*keys).agg(
        F.max(F.col("is_human") & (F.col("engagement_type") == "open")).alias("opened_human"),
        F.max(F.col("engagement_type") == "click").alias("clicked"),
        F.max(F.col("engagement_type") == "reply").alias("replied"))
    unsub = unsub.groupBy(*keys).agg(F.max("_unsub").alias("unsubscribed"))
    exp = act.where(is_digits(F.col("external_user_id"))).select(
        *keys, F.col("external_user_id").cast("bigint").alias("cust"), "_utc")
    pairs = C.bucketed_pairs(exp, orders, "cust", "_utc", "order_utc", 0, cfg.attribution_hours)
    att = (pairs.select(*keys, "order_id", "net_sales").dropDuplicates(keys + ["order_id"])
           .groupBy(*keys).agg(F.count("*").alias("attributed_orders"),
                               F.sum("net_sales").cast(MONEY).alias("attributed_net_sales")))
    # A NULL program is its own group, so the per-group parts join null-safely.
    j = base
    for part in (flags, unsub, att):
        part = part.select(*[F.col(k).alias("_p_" + k) for k in keys], *[c for c in part.columns if c not in keys])
        on = [F.col(k).eqNullSafe(F.col("_p_" + k)) for k in keys]
        j = j.join(part, on, "left").drop(*["_p_" + k for k in keys])
    return j.select(*keys, F.col("external_user_id").try_cast("bigint").alias("mapped_cust_id"),
                    "first_exposure_utc", "last_exposure_utc", "channels_touched",
                    *[F.coalesce(c, F.lit(False)).alias(c) for c in ("opened_human", "clicked", "replied", "unsubscribed")],
                    F.coalesce("attributed_orders", F.lit(0)).cast("bigint").alias("attributed_orders"),
                    F.coalesce("attributed_net_sales", F.lit(0)).cast(MONEY).alias("attributed_net_sales"))


def last_touch_attribution(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT,
                           persons: DataFrame | None = None) -> DataFrame:
    """Each person order credited to its latest send within the prior 72 hours; `persons` are the person orders, if stored."""
    b = Builds(spark, root, cfg=cfg)
    orders = _attribution_orders(b, start, end, persons)
    lo = None if start is None else (dt.date.fromisoformat(str(start)) - dt.timedelta(days=4))
    sends = C.sends_for_attribution(bounded_scan(b.raw.events, "event_date", lo, _utc_end(end)), cfg)
    won = C.latest_before(_at(orders, "order_utc"), _at(sends, "exposure_utc"), {"programs": cfg.attribution_hours * HOUR + 1})
    return won.where(F.col("latest").isNotNull()).select(
        "order_id", "business_date", F.col("cust").alias("mapped_cust_id"), "net_sales", "latest.program_id", "latest.channel",
        "latest.message_variation_id", "latest.exposure_utc", ((F.col("at") - F.col("latest.at")) / HOUR).alias("hours_to_order"),
        F.col("programs").alias("competing_programs"))


def exposure_coverage(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Share of person orders exposed within 1–7 days before, or not within 14 days, and competing programs."""
    b = Builds(spark, root, cfg=cfg)
    orders = _attribution_orders(b, start, end)
    lo = None if start is None else (dt.date.fromisoformat(str(start)) - dt.timedelta(days=14))
    sends = C.sends_for_attribution(bounded_scan(b.raw.events, "event_date", lo, _utc_end(end)), cfg)
    # Hours count when they are full, so 72 hours last until the 73rd is full.
    j = C.latest_before(_at(orders.select("order_id", "cust", "order_utc"), "order_utc"), _at(sends, "exposure_utc"), {
        "p3": 73 * HOUR, "p7": 169 * HOUR, "any": cfg.lookback_hours * HOUR + 1})

    def pct(cond):
        return F.try_divide(100.0 * F.count_if(cond), F.count("*"))

    h = F.floor((F.col("at") - F.col("latest.at")) / HOUR)
    return j.agg(
        F.count("*").alias("person_orders"), pct(h.isNull()).alias("pct_no_exposure"),
        pct(h <= 24).alias("pct_within_1d"), pct(h <= 48).alias("pct_within_2d"), pct(h <= 72).alias("pct_within_3d"),
        pct(h <= 120).alias("pct_within_5d"), pct(h <= 168).alias("pct_within_7d"),
        F.avg("p3").alias("avg_programs_3d"), F.avg("p7").alias("avg_programs_7d"))


def click_to_order(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Cumulative share of email clicks followed by an order within 6 hours to 14 days."""
    b = Builds(spark, root, cfg=cfg)
    ev = bounded_scan(b.raw.events, "event_date", start, end)
    clicks = (ev.where((F.col("event_type") == "click") & (F.col("channel") == "email")
                       & (F.col("workspace") == cfg.default_workspace) & is_digits(F.col("external_user_id")))
              .select(F.col("external_user_id").cast("bigint").alias("cust"),
                      C.instant("event_timestamp").alias("click_utc")).distinct())
    hi = None if end is None else (dt.date.fromisoformat(str(end)) + dt.timedelta(days=15))
    orders = _attribution_orders(b, start, hi)
    j = _next_order(clicks.withColumnRenamed("click_utc", "utc"), orders, cfg.lookback_hours * HOUR)

    def pct(cond):
        return F.try_divide(100.0 * F.count_if(cond), F.count("*"))

    h = F.floor((F.col("latest.at") - F.col("at")) / -HOUR)
    return j.agg(F.count("*").alias("clicks"), pct(h.isNotNull()).alias("pct_ordered_14d"),
                 pct(h <= 6).alias("pct_within_6h"), pct(h <= 24).alias("pct_within_1d"),
                 pct(h <= 48).alias("pct_within_2d"), pct(h <= 72).alias("pct_within_3d"),
                 pct(h <= 120).alias("pct_within_5d"), pct(h <= 168).alias("pct_within_7d"),
                 pct(h <= 336).alias("pct_within_14d"))


def dispatch_engagement(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each engagement tied to the send it answers by dispatch id and user."""
    ev = Raw(spark, root).events
    eng = C.engagements(ev.where(F.col("workspace") == cfg.default_workspace))
    sends = (ev.where((F.col("event_type") == "send") & F.col("dispatch_id").isNotNull()
                      & F.col("external_user_id").isNotNull())
             .select("dispatch_id", "external_user_id", F.col("id").alias("send_event_id"),
                     F.col("event_timestamp").alias("send_timestamp")))
    first = sends.groupBy("dispatch_id", "external_user_id").agg(
        F.min(F.struct("send_timestamp", "send_event_id")).alias("s"))
    j = eng.join(first, ["dispatch_id", "external_user_id"], "left")
    hours = (F.unix_micros(C.instant("event_timestamp")) - F.unix_micros(C.instant(F.col("s.send_timestamp")))) / 3.6e9
    return j.select(F.col("id").alias("engagement_id"), "engagement_type", "program_id",
                    F.col("s.send_event_id").alias("send_event_id"), F.col("s.send_timestamp").alias("send_timestamp"),
                    hours.alias("hours_from_send"))


def onboarding_events(spark: SparkSession, root: str, days: int = 14, cfg: Config = DEFAULT) -> DataFrame:
    """Messaging events and customers reached in the days after each customer's first order."""
    b = Builds(spark, root, cfg=cfg)
    p = b.person_orders()
    seq = order_sequence(p).where(F.col("customer_order_count") == 1).select("order_id")
    first = (p.join(seq, "order_id", "left_semi").where(F.col("order_timestamp_utc").isNotNull())
             .select(F.col("mapped_cust_id").cast("string").alias("external_user_id"),
                     F.col("order_timestamp_utc").alias("t")))
    ev = b.raw.events.select("id", "event_type", "external_user_id", C.instant("event_timestamp").alias("_ts"))
    # Joined by user and time bucket, so a user with many events is split over time.
    j = C.bucketed_pairs(first, ev, "external_user_id", "t", "_ts", 0, 24 * days)
    return j.groupBy("event_type").agg(F.countDistinct("external_user_id").alias("customers"),
                                       F.countDistinct("id").alias("events"))


def campaign_scorecard(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Reach, engagement, ordering rate and last-touch sales of each program over a range of event dates.

    Users are distinct over the whole range.  Those with a numeric id can be tied to orders; they count as ordering when
    one follows within the attribution window of any exposure.  A customer can be an ordering user of several programs, but
    the sales of an order count for the program that reached them last.
    """
    b = Builds(spark, root, cfg=cfg)
    known = F.col("program_id").isNotNull() & F.col("external_user_id").isNotNull()
    events = bounded_scan(b.raw.events, "event_date", start, end, cfg.default_workspace)
    keys = ["program_id", "external_user_id"]
    exposed = C.with_program(events).where(C.is_exposure() & known).select(*keys, C.instant("event_timestamp").alias("utc"))
    per_user = exposed.select(*keys).distinct().groupBy("program_id").agg(
        F.count("*").alias("users"), F.count_if(is_digits(F.col("external_user_id"))).alias("matchable_users"))
    engaged = C.engagement_rows(events).where(F.col("is_human") & known).select(*keys).distinct().groupBy("program_id").agg(
        F.count("*").alias("engaged_users"))
    # Exposures of a range are followed by orders up to some days after it.
    orders = _attribution_orders(b, None if start is None else _days(start, -2), None if end is None else _days(end, 5))
    matchable = exposed.where(is_digits(F.col("external_user_id"))).select("program_id", F.col("external_user_id").cast("bigint").alias("cust"), "utc").distinct()
    ordering = _next_order(matchable, orders, cfg.attribution_hours * HOUR + 1).where(F.col("latest").isNotNull()).select(
        "program_id", "cust").distinct().groupBy("program_id").agg(F.count("*").alias("ordering_users"))
    touched = last_touch_attribution(spark, root, None if start is None else _days(start, -2), None if end is None else _days(end, 5), cfg)
    influenced = bounded_scan(touched.withColumn("day", F.to_date("exposure_utc")), "day", start, end).groupBy("program_id").agg(
        F.count("*").alias("influenced_orders"), F.sum("net_sales").alias("influenced_net_sales"))
    j = per_user.join(engaged, "program_id", "left").join(ordering, "program_id", "left").join(influenced, "program_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("engaged_users", "ordering_users")]
    return j.select("program_id", "users", "matchable_users", *counts, ratio(F.coalesce("ordering_users", F.lit(0)), F.col("matchable_users")).alias("order_rate"),
                    F.coalesce("influenced_orders", F.lit(0)).alias("influenced_orders"),
                    F.coalesce("influenced_net_sales", F.lit(0)).cast(MONEY).alias("influenced_net_sales"))


def holdout_comparison(spark: SparkSession, root: str, program_id: str | None = None, send_date=None,
                       cfg: Config = DEFAULT) -> DataFrame:
    """Orderers per thousand among users sent a program on a day against holdout profiles, days −14..7."""
    b = Builds(spark, root, cfg=cfg)
    sends = C.with_program(b.raw.events).where((F.col("event_type") == "send") & is_digits(F.col("external_user_id")))
    if program_id is None or send_date is None:
        # Default: the program and day with the most sends (one scalar row).
        top = (sends.where(F.col("program_id").isNotNull()).groupBy("program_id", "event_date")
               .agg(F.countDistinct("id").alias("count"))
               .orderBy(F.col("count").desc(), "program_id", "event_date").first())
        program_id, send_date = (top["program_id"], top["event_date"]) if top else ("", dt.date(1970, 1, 1))
    sd = send_date if isinstance(send_date, dt.date) else dt.date.fromisoformat(str(send_date))
    exposed = (sends.where((F.col("program_id") == program_id) & (F.col("event_date") == F.lit(sd)))
               .select(F.col("external_user_id").cast("bigint").alias("cust")).distinct())
    control = (b.raw.message_profiles.where(F.col("is_holdout") & is_digits(F.col("external_id")))
               .select(F.col("external_id").cast("bigint").alias("cust")).distinct()
               .join(exposed, "cust", "left_anti"))
    groups = (exposed.withColumn("grp", F.lit("exposed"))
              .unionByName(control.withColumn("grp", F.lit("control"))))
    sizes = groups.groupBy("grp").agg(F.count("*").alias("n"))
    orders = (b.person_orders(sd - dt.timedelta(days=14), sd + dt.timedelta(days=7))
              .select(F.col("mapped_cust_id").alias("cust"), F.datediff("business_date", F.lit(sd)).alias("day_offset"))
              .distinct())
    ordered = orders.join(groups, "cust").groupBy("day_offset", "grp").agg(F.countDistinct("cust").alias("orderers"))
    offsets = b.spark.range(-14, 8).select(F.col("id").cast("int").alias("day_offset"))
    grid = sizes.withColumn("day_offset", F.explode(F.sequence(F.lit(-14), F.lit(7))))
    g = grid.join(ordered, ["day_offset", "grp"], "left").withColumn(
        "per_1000", F.when(F.col("n") > 0, 1000.0 * F.coalesce("orderers", F.lit(0)) / F.col("n")))
    p = g.groupBy("day_offset").agg(
        F.max(F.when(F.col("grp") == "exposed", F.col("n"))).alias("exposed_users"),
        F.max(F.when(F.col("grp") == "control", F.col("n"))).alias("control_users"),
        F.max(F.when(F.col("grp") == "exposed", F.col("per_1000"))).alias("exposed_per_1000"),
        F.max(F.when(F.col("grp") == "control", F.col("per_1000"))).alias("control_per_1000"))
    return (offsets.join(p, "day_offset", "left")
            .select("day_offset", F.coalesce("exposed_users", F.lit(0)).cast("bigint").alias("exposed_users"),
                    F.coalesce("control_users", F.lit(0)).cast("bigint").alias("control_users"),
                    "exposed_per_1000", "control_per_1000",
                    (F.col("exposed_per_1000") - F.col("control_per_1000")).alias("gap")))


def campaign_days(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Channels, exposure events and users reached per program and day."""
    a = message_activity(spark, root, start, end, cfg=cfg).where(F.col("program_id").isNotNull())
    # The activity table holds one row per id, so its rows count distinct ids and the only
    # distinct count left is the users' (no expansion of the input per distinct measure).
    return a.groupBy("program_id", "event_date").agg(
        F.array_sort(F.collect_set("channel")).alias("channels"), F.count("*").alias("events"),
        F.countDistinct("external_user_id").alias("users"))


def user_engagement(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """First and last human engagement, count and channels per user and program."""
    e = message_engagements(spark, root, start, end, cfg=cfg).where(
        F.col("is_human") & F.col("program_id").isNotNull() & F.col("external_user_id").isNotNull())
    return e.groupBy("external_user_id", "program_id").agg(
        F.min("event_timestamp").alias("first_engaged"), F.max("event_timestamp").alias("last_engaged"),
        F.count("*").alias("engagements"), F.array_sort(F.collect_set("channel")).alias("channels"))


def engagement_rate(spark: SparkSession, root: str, start=None, end=None, base: str = "sent",
                    cfg: Config = DEFAULT) -> DataFrame:
    """Distinct engaged over distinct sent (or delivered) users per program, human-only and all."""
    ev = _events(spark, root, start, end, cfg.default_workspace)
    if base == "sent":
        b_rows = C.activity(ev).where(F.col("activity_type") == "send")
    else:
        b_rows = C.with_program(ev).where(F.col("event_type") == "delivery")
    bases = b_rows.groupBy("program_id").agg(F.countDistinct("external_user_id").alias("base_users"))
    # Engagements reduce to one row per (program, user) first; both engaged counts are then
    # plain counts of that row set.
    per_user = C.engagements(ev).groupBy("program_id", "external_user_id").agg(F.max("is_human").alias("_h"))
    has_user = F.col("external_user_id").isNotNull()
    eng = per_user.groupBy("program_id").agg(
        F.count_if(has_user & F.col("_h")).alias("engaged_human"),
        F.count_if(has_user).alias("engaged_all"), F.lit(True).alias("_has"))
    j = bases.join(eng, "program_id", "full")
    has = F.coalesce("_has", F.lit(False))

    def rate(c):
        return F.when(has & (F.coalesce("base_users", F.lit(0)) > 0), ratio(F.col(c), F.col("base_users")))

    return j.select("program_id", F.coalesce("base_users", F.lit(0)).alias("base_users"),
                    F.coalesce("engaged_human", F.lit(0)).alias("engaged_human"),
                    F.coalesce("engaged_all", F.lit(0)).alias("engaged_all"),
                    rate("engaged_human").alias("rate_human"), rate("engaged_all").alias("rate_all"))


def subscription_changes(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Subscribes and unsubscribes by day, channel, status and change source."""
    e = Raw(spark, root).events.where(F.col("event_type") == "subscription")
    status = F.lower(F.get_json_object("properties", "$.subscription_status"))
    source = F.get_json_object("properties", "$.state_change_source")
    return e.groupBy("event_date", "channel", status.alias("status"), source.alias("source")).agg(
        F.countDistinct("id").alias("changes"))


def data_maturity(spark: SparkSession, root: str, as_of=None, now=None, load_watermark=None,
                  cfg: Config = DEFAULT) -> DataFrame:
    """Daily event counts per channel, marked mature at two days old, flagged while a load runs."""
    raw = Raw(spark, root)
    a = as_of if as_of is not None else raw.default_event_as_of()
    a = a if isinstance(a, dt.date) else dt.date.fromisoformat(str(a))
    now = now or dt.datetime.combine(a, dt.time(0))
    lw = load_watermark if load_watermark is not None else raw.message_events.agg(F.max("ingested_at")).first()[0]
    g = raw.events.groupBy("event_date", "channel").agg(F.countDistinct("id").alias("events"))
    in_progress = F.lit(lw).cast("timestamp") > F.lit(now).cast("timestamp") if lw is not None else F.lit(False)
    return g.select("event_date", "channel", "events",
                    (F.col("event_date") <= F.date_sub(F.lit(a), 2)).alias("is_mature"),
                    F.coalesce(in_progress, F.lit(False)).alias("load_in_progress"))


def journey_step_funnel(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Users reached, engaged, moved on and converted per step of each messaging journey."""
    return step_funnel(Raw(spark, root).events.where(F.col("workspace") == cfg.default_workspace))


def step_funnel(events: DataFrame) -> DataFrame:
    """One row per journey step with exposures.

    Events are first reduced to one row per step and user, which also folds replays; what a user did elsewhere in the
    journey then comes from a window over that user's few steps.
    """
    e = events.where((F.col("canvas_id") != "") & (F.coalesce("campaign_id", F.lit("")) == "")
                     & F.col("canvas_step_id").isNotNull() & F.col("external_user_id").isNotNull())
    at = F.col("event_timestamp")
    shown = F.when(C.is_exposure(), at)
    steps = e.groupBy("canvas_id", "canvas_step_id", "external_user_id").agg(
        F.min(shown).alias("first"), F.max(shown).alias("last"), F.max(F.when(F.col("event_type") == "conversion", at)).alias("converted"),
        F.coalesce(F.max(C.engagement_type().isNotNull() & ~C.machine_open()), F.lit(False)).alias("engaged"))
    journey = Window.partitionBy("canvas_id", "external_user_id")
    by_step = journey.orderBy("canvas_step_id")
    elsewhere = F.greatest(F.max("last").over(by_step.rowsBetween(Window.unboundedPreceding, -1)),
                           F.max("last").over(by_step.rowsBetween(1, Window.unboundedFollowing)))
    users = steps.withColumn("elsewhere", elsewhere).withColumn("converted", F.max("converted").over(journey)).where(F.col("first").isNotNull())
    return users.groupBy("canvas_id", "canvas_step_id").agg(
        F.count("*").alias("users"), F.count_if("engaged").alias("engaged_users"),
        F.count_if(F.col("elsewhere") > F.col("first")).alias("moved_on_users"),
        F.count_if(F.col("converted") >= F.col("first")).alias("converted_users"))


def all_conversions(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Campaign and journey conversions in one table with the order reference from the payload."""
    e = C.with_program(Raw(spark, root).events).where(F.col("event_type") == "conversion")
    src = F.when(F.coalesce(F.col("campaign_id"), F.lit("")) != "", "campaign").otherwise("canvas")
    return C.one_per_id(e.select(
        "id", "external_user_id", "event_timestamp", "program_id", src.alias("source"),
        F.get_json_object("properties", "$.order_id").try_cast("bigint").alias("order_ref"),
        F.get_json_object("properties", "$.revenue").try_cast("double").alias("revenue"), "ingested_at"))


def json_key_census(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Row counts per JSON key path to depth two in event properties; invalid values under NULL."""
    e = Raw(spark, root).message_events.select("properties").where(F.col("properties").isNotNull())
    obj = F.when(F.ltrim("properties").startswith("{"), F.from_json("properties", "map<string,string>"))
    e = e.withColumn("_m", obj)
    # Each row's paths are made distinct inside the row, so the only shuffle is
    # the final count, which combines map-side.
    per_key = F.transform(F.map_entries("_m"), lambda kv: F.array_union(
        F.array(kv["key"]),
        F.coalesce(F.transform(F.map_keys(F.from_json(
            F.when(F.ltrim(kv["value"]).startswith("{"), kv["value"]), "map<string,string>")),
            lambda s2: F.concat(kv["key"], F.lit("."), s2)), F.array().cast("array<string>"))))
    # A value that is not a valid object stands as one NULL path; one scan serves both.
    paths = F.when(F.col("_m").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct(F.flatten(per_key)))
    return e.select(F.explode(paths).alias("path")).groupBy("path").agg(F.count("*").alias("rows"))


def extract_properties(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Typed columns from custom-event JSON properties; NULL when absent or not convertible."""
    e = Raw(spark, root).events.where(F.col("event_type") == "custom")
    def g(path):
        return F.get_json_object("properties", path)

    return C.one_per_id(e.select(
        "id", g("$.name").alias("name"), g("$.store_id").try_cast("bigint").alias("store_id"),
        email_key(g("$.checkout.email")).alias("checkout_email"),
        g("$.checkout.items").try_cast("bigint").alias("checkout_items"), g("$.note").alias("note"), "ingested_at"))


def app_adoption(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Latest first-use time among each profile's iOS and Android apps; profiles without apps kept."""
    p = Raw(spark, root).message_profiles
    apps = F.from_json("apps", "array<struct<platform:string,first_used:string>>")
    counted = F.filter(apps, lambda a: F.lower(a["platform"]).isin("ios", "android"))
    p = p.select("external_id", counted.alias("_a"))
    return p.select("external_id", F.coalesce(F.size("_a"), F.lit(0)).cast("int").alias("app_count"),
                    F.array_max(F.transform("_a", lambda a: F.try_to_timestamp(a["first_used"]))).alias("latest_first_used")
                    ).withColumn("app_count", F.when(F.col("app_count") < 0, 0).otherwise(F.col("app_count")))


def priority_flag(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """One weather flag per profile, the first set in the declared priority order."""
    p = Raw(spark, root).message_profiles.withColumn("_v", F.try_parse_json("custom_attributes"))
    flag = F.lit(None).cast("string")
    for name in reversed(cfg.weather_priority):
        v = F.try_variant_get("_v", f"$.weather.{name}", "variant")
        is_true = F.coalesce((F.schema_of_variant(v) == "BOOLEAN")
                             & F.try_variant_get("_v", f"$.weather.{name}", "boolean"), F.lit(False))
        flag = F.when(is_true, F.lit(name)).otherwise(flag)
    return p.select("external_id", flag.alias("weather_flag"))


# Reference SQL (DuckDB) of the campaign jobs at their default parameters.
def _first_copy(cols: str) -> str:
    """SQL filter keeping one row per id: the first ingested, ties to the smallest row in column order."""
    order = ", ".join(f"{c.strip()} asc nulls first" for c in cols.split(","))
    return f"qualify row_number() over (partition by id order by ingested_at, {order}) = 1"


_ACTIVITY_COLS = ("external_user_id, workspace, event_date, event_timestamp, program_id, program_type, channel, "
                  "message_variation_id, dispatch_id")
_ENG_COLS = "external_user_id, workspace, event_date, event_timestamp, program_id, channel, engagement_type, dispatch_id"


def _shaped(name: str, extra: str) -> str:
    """CTE of exposure (activity*) or engagement (eng*) rows, one per id after the extra row filter."""
    if name.startswith("activity"):
        return (f"{name} as (\n  select id, {_ACTIVITY_COLS}, event_type as activity_type from evp where is_activity {extra}\n  "
                + _first_copy(_ACTIVITY_COLS + ", event_type") + "\n),\n")
    return (f"{name} as (\n  select id, {_ENG_COLS}, is_machine_open, not is_machine_open as is_human from evp\n"
            f"  where engagement_type is not null {extra}\n  "
            + _first_copy(_ENG_COLS + ", is_machine_open, not is_machine_open") + "\n),\n")


EVENT_CTES = (r""",
ev as (select * from message_events),
evp as (
  select *, coalesce(nullif(campaign_id, ''), canvas_id) as program_id,
    case when (case when is_canvas is not null then is_canvas = 1 else coalesce(canvas_id <> '', false) end)
         then 'canvas' else 'campaign' end as program_type,
    case when (event_type = 'open' and channel in ('email', 'push')) or (event_type = 'read' and channel = 'rcs') then 'open'
         when event_type = 'click' and channel in ('email', 'in_app', 'content_card', 'banner', 'sms', 'rcs') then 'click'
         when event_type = 'reply' and channel in ('sms', 'rcs') then 'reply' end as engagement_type,
    (event_type = 'open' and channel = 'email' and coalesce(machine_open, false)) as is_machine_open,
    (event_type = 'send' and channel in ('email', 'push', 'sms', 'rcs', 'content_card'))
      or (event_type = 'impression' and channel in ('banner', 'in_app')) as is_activity,
    (event_type = 'send' and channel in ('email', 'push', 'sms', 'rcs'))
      or (event_type = 'impression' and channel in ('banner', 'in_app', 'content_card')) as is_reach
  from ev
),
""" + _shaped("activity", "") + _shaped("activity_main", "and workspace = 'main'")
  + _shaped("eng", "") + _shaped("eng_main", "and workspace = 'main'") + r"""
sends as (
  select id as event_id, cast(external_user_id as bigint) as cust, program_id, channel, message_variation_id,
    cast(event_timestamp as timestamptz) as exposure_utc
  from evp where event_type = 'send' and channel in ('email', 'push', 'sms', 'rcs') and workspace = 'main'
    and program_id is not null and regexp_full_match(coalesce(external_user_id, ''), '[0-9]+')
  """ + _first_copy("external_user_id, program_id, channel, message_variation_id, event_timestamp, event_date") + r"""
)""")

_O_EVENTS = ORDER_MART_CTES + EVENT_CTES
_EVENTS = "with _unused as (select 1)" + EVENT_CTES
_PERSON_UTC = ("(select order_id, business_date, mapped_cust_id as cust, net_sales, order_timestamp_utc as order_utc "
               "from orders_x where real_store and customer_type = 'person' and mapped_cust_id is not null "
               "and order_timestamp_utc is not null)")

MESSAGE_ACTIVITY_SQL = _EVENTS + " select * from activity_main"
MESSAGE_ENGAGEMENTS_SQL = _EVENTS + " select * from eng_main"

CAMPAIGN_DAYS_SQL = _EVENTS + """
select program_id, event_date, list_sort(list_distinct(list(channel))) as channels, count(distinct id) as events,
  count(distinct external_user_id) as users
from activity_main where program_id is not null group by 1, 2
"""

USER_ENGAGEMENT_SQL = _EVENTS + """
select external_user_id, program_id, min(event_timestamp) as first_engaged, max(event_timestamp) as last_engaged,
  count(distinct id) as engagements, list_sort(list_distinct(list(channel))) as channels
from eng_main where is_human and program_id is not null and external_user_id is not null group by 1, 2
"""

ENGAGEMENT_RATE_SQL = _EVENTS + """
, b as (select program_id, count(distinct external_user_id) as base_users from activity_main
        where activity_type = 'send' group by 1),
e as (select program_id, count(distinct case when is_human then external_user_id end) as engaged_human,
        count(distinct external_user_id) as engaged_all from eng_main group by 1)
select program_id, coalesce(base_users, 0) as base_users, coalesce(engaged_human, 0) as engaged_human,
  coalesce(engaged_all, 0) as engaged_all,
  case when e.program_id is not null and coalesce(base_users, 0) > 0 then engaged_human / base_users end as rate_human,
  case when e.program_id is not null and coalesce(base_users, 0) > 0 then engaged_all / base_users end as rate_all
from b full join e using (program_id)
"""

CAMPAIGN_DAY_FACT_SQL = _EVENTS + """
select event_date, workspace, program_id, channel, message_variation_id,
  count(distinct id) filter (where event_type = 'send') as send_events,
  count(distinct id) filter (where event_type = 'impression') as impression_events,
  count(distinct id) filter (where event_type = 'delivery') as delivered_events,
  count(distinct id) filter (where engagement_type = 'open') as opens_all,
  count(distinct id) filter (where engagement_type = 'open' and not is_machine_open) as opens_human,
  count(distinct id) filter (where engagement_type = 'click') as clicks,
  count(distinct id) filter (where engagement_type = 'reply') as replies,
  count(distinct id) filter (where event_type = 'unsubscribe') as unsubscribes,
  count(distinct id) filter (where event_type = 'bounce') as bounces,
  count(distinct external_user_id) filter (where is_reach) as unique_sent_users,
  count(distinct external_user_id) filter (where event_type = 'delivery') as unique_delivered_users,
  count(distinct external_user_id) filter (where engagement_type = 'open' and not is_machine_open) as unique_openers_human,
  count(distinct external_user_id) filter (where engagement_type = 'click') as unique_clickers,
  count(distinct external_user_id) filter (where engagement_type = 'reply') as unique_repliers,
  count(distinct external_user_id) filter (where is_reach and regexp_full_match(external_user_id, '[0-9]+'))
    as unique_sent_users_matchable
from evp
where program_id is not null and (event_type in ('send', 'impression', 'delivery', 'unsubscribe', 'bounce')
  or engagement_type is not null)
group by 1, 2, 3, 4, 5
"""

SUBSCRIPTION_CHANGES_SQL = _EVENTS + """
select event_date, channel,
  lower(case when json_valid(properties) then json_extract_string(properties, '$.subscription_status') end) as status,
  case when json_valid(properties) then json_extract_string(properties, '$.state_change_source') end as source,
  count(distinct id) as changes
from ev where event_type = 'subscription' group by 1, 2, 3, 4
"""

ALL_CONVERSIONS_SQL = _EVENTS + """
select * exclude (ingested_at) from (
  select id, external_user_id, event_timestamp, program_id,
    case when coalesce(campaign_id, '') <> '' then 'campaign' else 'canvas' end as source,
    try_cast(case when json_valid(properties) then json_extract_string(properties, '$.order_id') end as bigint) as order_ref,
    try_cast(case when json_valid(properties) then json_extract_string(properties, '$.revenue') end as double) as revenue,
    ingested_at
  from evp where event_type = 'conversion')
""" + _first_copy("external_user_id, event_timestamp, program_id, source, order_ref, revenue")

DISPATCH_ENGAGEMENT_SQL = _EVENTS + """
, s as (
  select * from (
    select dispatch_id, external_user_id, id as send_event_id, event_timestamp as send_timestamp,
      row_number() over (partition by dispatch_id, external_user_id order by event_timestamp, id) as rn
    from ev where event_type = 'send' and dispatch_id is not null and external_user_id is not null) where rn = 1
)
select e.id as engagement_id, e.engagement_type, e.program_id, s.send_event_id, s.send_timestamp,
  (epoch(e.event_timestamp) - epoch(s.send_timestamp)) / 3600.0 as hours_from_send
from eng_main e left join s on s.dispatch_id = e.dispatch_id and s.external_user_id = e.external_user_id
"""

LAST_TOUCH_SQL = _O_EVENTS + f"""
, pairs as (
  select o.*, s.event_id, s.program_id, s.channel, s.message_variation_id, s.exposure_utc
  from {_PERSON_UTC} o join sends s on s.cust = o.cust
    and s.exposure_utc >= o.order_utc - interval 72 hour and s.exposure_utc <= o.order_utc
)
select order_id, business_date, cust as mapped_cust_id, net_sales, program_id, channel, message_variation_id,
  exposure_utc, (epoch(order_utc) - epoch(exposure_utc)) / 3600.0 as hours_to_order, competing_programs
from (select *, row_number() over (partition by order_id order by exposure_utc desc, program_id, event_id) as rn,
        count(distinct program_id) over (partition by order_id) as competing_programs from pairs)
where rn = 1
"""

EXPOSURE_COVERAGE_SQL = _O_EVENTS + f"""
, o as {_PERSON_UTC},
p as (
  select o.order_id, floor((epoch(o.order_utc) - epoch(s.exposure_utc)) / 3600) as h, s.program_id
  from o join sends s on s.cust = o.cust
    and s.exposure_utc >= o.order_utc - interval 336 hour and s.exposure_utc <= o.order_utc
),
per as (
  select order_id, min(h) as h, count(distinct case when h <= 72 then program_id end) as p3,
    count(distinct case when h <= 168 then program_id end) as p7 from p group by 1
)
select count(*) as person_orders, 100.0 * count(*) filter (where h is null) / count(*) as pct_no_exposure,
  100.0 * count(*) filter (where h <= 24) / count(*) as pct_within_1d,
  100.0 * count(*) filter (where h <= 48) / count(*) as pct_within_2d,
  100.0 * count(*) filter (where h <= 72) / count(*) as pct_within_3d,
  100.0 * count(*) filter (where h <= 120) / count(*) as pct_within_5d,
  100.0 * count(*) filter (where h <= 168) / count(*) as pct_within_7d,
  avg(coalesce(p3, 0)) as avg_programs_3d, avg(coalesce(p7, 0)) as avg_programs_7d
from o left join per using (order_id)
"""

CLICK_TO_ORDER_SQL = _O_EVENTS + f"""
, c as (
  select distinct cast(external_user_id as bigint) as cust, cast(event_timestamp as timestamptz) as click_utc from ev
  where event_type = 'click' and channel = 'email' and workspace = 'main'
    and regexp_full_match(coalesce(external_user_id, ''), '[0-9]+')
),
h as (
  select c.cust, c.click_utc, min(floor((epoch(o.order_utc) - epoch(c.click_utc)) / 3600)) as h
  from c join {_PERSON_UTC} o on o.cust = c.cust and o.order_utc >= c.click_utc
    and o.order_utc < c.click_utc + interval 336 hour
  group by 1, 2
)
select count(*) as clicks, 100.0 * count(h.h) / count(*) as pct_ordered_14d,
  100.0 * count(*) filter (where h.h <= 6) / count(*) as pct_within_6h,
  100.0 * count(*) filter (where h.h <= 24) / count(*) as pct_within_1d,
  100.0 * count(*) filter (where h.h <= 48) / count(*) as pct_within_2d,
  100.0 * count(*) filter (where h.h <= 72) / count(*) as pct_within_3d,
  100.0 * count(*) filter (where h.h <= 120) / count(*) as pct_within_5d,
  100.0 * count(*) filter (where h.h <= 168) / count(*) as pct_within_7d,
  100.0 * count(*) filter (where h.h <= 336) / count(*) as pct_within_14d
from c left join h using (cust, click_utc)
"""

CAMPAIGN_SCORECARD_SQL = _O_EVENTS + f"""
, x as (
  select program_id, external_user_id as u, cast(event_timestamp as timestamptz) as utc,
    case when regexp_full_match(external_user_id, '[0-9]+') then cast(external_user_id as bigint) end as cust
  from evp where is_activity and workspace = 'main' and program_id is not null and external_user_id is not null
),
reach as (select program_id, count(distinct u) as users, count(distinct cust) as matchable from x group by 1),
engaged as (
  select program_id, count(distinct external_user_id) as n from evp
  where engagement_type is not null and not is_machine_open and workspace = 'main' group by 1
),
ordering as (
  select x.program_id, count(distinct x.cust) as n from x join {_PERSON_UTC} o on o.cust = x.cust
    and o.order_utc >= x.utc and o.order_utc <= x.utc + interval 72 hour
  group by 1
),
touch as (
  select program_id, count(*) as n, sum(net_sales) as s from (
    select o.order_id, o.net_sales, s.program_id, s.exposure_utc,
      row_number() over (partition by o.order_id order by s.exposure_utc desc, s.program_id, s.event_id) as rn
    from {_PERSON_UTC} o join sends s on s.cust = o.cust
      and s.exposure_utc >= o.order_utc - interval 72 hour and s.exposure_utc <= o.order_utc)
  where rn = 1 group by 1
)
select r.program_id, r.users, r.matchable as matchable_users, coalesce(e.n, 0) as engaged_users,
  coalesce(g.n, 0) as ordering_users, case when r.matchable > 0 then coalesce(g.n, 0) / r.matchable end as order_rate,
  coalesce(t.n, 0) as influenced_orders, cast(coalesce(t.s, 0) as decimal(18,2)) as influenced_net_sales
from reach r left join engaged e using (program_id) left join ordering g using (program_id) left join touch t using (program_id)
"""

ONBOARDING_EVENTS_SQL = _O_EVENTS + """
, firsts as (
  select cast(mapped_cust_id as varchar) as external_user_id, order_timestamp_utc as t from (
    select *, row_number() over (partition by mapped_cust_id order by order_datetime_local asc nulls first, order_id) as n
    from orders_x where real_store and customer_type = 'person' and mapped_cust_id is not null) where n = 1
    and order_timestamp_utc is not null
)
select e.event_type, count(distinct e.external_user_id) as customers, count(distinct e.id) as events
from ev e join firsts f on f.external_user_id = e.external_user_id
  and cast(e.event_timestamp as timestamptz) between f.t and f.t + interval 14 day
group by 1
"""

PROGRAM_DIM_SQL = _EVENTS + """
, named as (select *, case when program_type = 'canvas' then canvas_name else campaign_name end as name from evp
            where program_id is not null)
select workspace, program_id,
  arg_max(program_type, (event_timestamp, id, program_type)) as program_type,
  arg_max(name, (event_timestamp, name)) filter (where name is not null) as program_name,
  min(event_date) as first_activity_date, max(event_date) as last_activity_date,
  count(distinct event_date) as active_days, list_sort(list_distinct(list(channel))) as channels_used,
  count(distinct message_variation_id) as variation_count, count(distinct name) as distinct_names_seen
from named group by 1, 2
"""

PROGRAM_USER_SQL = _O_EVENTS + f"""
, a as (select *, cast(event_timestamp as timestamptz) as utc from activity where external_user_id is not null),
base as (
  select workspace, program_id, external_user_id, min(utc) as first_exposure_utc, max(utc) as last_exposure_utc,
    list_sort(list_distinct(list(channel))) as channels_touched from a group by 1, 2, 3
),
flags as (
  select workspace, program_id, external_user_id,
    bool_or(engagement_type = 'open' and not is_machine_open) as opened_human,
    bool_or(engagement_type = 'click') as clicked, bool_or(engagement_type = 'reply') as replied
  from evp where engagement_type is not null group by 1, 2, 3
),
unsub as (select distinct workspace, program_id, external_user_id from evp where event_type = 'unsubscribe'),
att as (
  select workspace, program_id, external_user_id, count(*) as n, sum(net_sales) as s from (
    select distinct a.workspace, a.program_id, a.external_user_id, o.order_id, o.net_sales
    from a join {_PERSON_UTC} o on o.cust = try_cast(a.external_user_id as bigint)
      and regexp_full_match(a.external_user_id, '[0-9]+')
      and o.order_utc >= a.utc and o.order_utc <= a.utc + interval 72 hour)
  group by 1, 2, 3
)
select b.workspace, b.program_id, b.external_user_id, try_cast(b.external_user_id as bigint) as mapped_cust_id,
  b.first_exposure_utc, b.last_exposure_utc, b.channels_touched,
  coalesce(f.opened_human, false) as opened_human, coalesce(f.clicked, false) as clicked,
  coalesce(f.replied, false) as replied, u.program_id is not null as unsubscribed,
  coalesce(t.n, 0) as attributed_orders, cast(coalesce(t.s, 0) as decimal(18,2)) as attributed_net_sales
from base b
left join flags f on f.workspace = b.workspace and f.program_id is not distinct from b.program_id
  and f.external_user_id = b.external_user_id
left join unsub u on u.workspace = b.workspace and u.program_id is not distinct from b.program_id
  and u.external_user_id = b.external_user_id
left join att t on t.workspace = b.workspace and t.program_id is not distinct from b.program_id
  and t.external_user_id = b.external_user_id
"""

EXTRACT_PROPERTIES_SQL = _EVENTS + """
, j as (select id, ingested_at, case when json_valid(properties) then properties end as p from ev where event_type = 'custom')
select * exclude (ingested_at) from (
  select id, json_extract_string(p, '$.name') as name,
    try_cast(json_extract_string(p, '$.store_id') as bigint) as store_id,
    lower(trim(json_extract_string(p, '$.checkout.email'))) as checkout_email,
    try_cast(json_extract_string(p, '$.checkout.items') as bigint) as checkout_items,
    json_extract_string(p, '$.note') as note, ingested_at
  from j)
""" + _first_copy("name, store_id, checkout_email, checkout_items, note")

DATA_MATURITY_SQL = _EVENTS + """
, p as (select max(event_date) + 1 as as_of, max(ingested_at) as lw from message_events)
select event_date, channel, count(distinct id) as events, event_date <= any_value(as_of) - 2 as is_mature,
  coalesce(any_value(lw) > cast(any_value(as_of) as timestamptz), false) as load_in_progress
from ev, p group by event_date, channel
"""

APP_ADOPTION_SQL = """
with p as (
  select external_id, case when json_valid(apps) and json_type(apps) = 'ARRAY' then apps end as a from message_profiles
),
e as (
  select external_id, unnest(from_json(a, '[{"platform": "VARCHAR", "first_used": "VARCHAR"}]')) as x from p
),
c as (
  select external_id, count(*) as n, max(try_cast(x.first_used as timestamp)) as t from e
  where lower(x.platform) in ('ios', 'android') group by 1
)
select p.external_id, cast(coalesce(c.n, 0) as integer) as app_count, c.t as latest_first_used
from p left join c using (external_id)
"""

HOLDOUT_COMPARISON_SQL = _O_EVENTS + """
, s as (
  select id, program_id, event_date, cast(external_user_id as bigint) as cust from evp
  where event_type = 'send' and regexp_full_match(coalesce(external_user_id, ''), '[0-9]+')
),
sd as (
  select program_id, event_date from s where program_id is not null group by 1, 2
  order by count(distinct id) desc, program_id, event_date limit 1
),
exposed as (select distinct s.cust from s join sd on s.program_id = sd.program_id and s.event_date = sd.event_date),
control as (
  select cast(external_id as bigint) as cust from message_profiles
  where is_holdout and regexp_full_match(coalesce(external_id, ''), '[0-9]+')
  except select cust from exposed
),
grp as (select cust, 'exposed' as g from exposed union all select cust, 'control' as g from control),
sizes as (select g, count(*) as n from grp group by 1),
ord as (
  select distinct mapped_cust_id as cust, cast(business_date - (select event_date from sd) as integer) as off from orders_x
  where real_store and customer_type = 'person' and mapped_cust_id is not null
),
hit as (select o.off, grp.g, count(distinct o.cust) as k from ord o join grp using (cust) group by 1, 2),
offs as (select cast(range as integer) as day_offset from range(-14, 8)),
per as (
  select day_offset,
    (select n from sizes where g = 'exposed') as ne, (select n from sizes where g = 'control') as nc,
    (select k from hit where hit.off = offs.day_offset and hit.g = 'exposed') as ke,
    (select k from hit where hit.off = offs.day_offset and hit.g = 'control') as kc
  from offs
)
select day_offset, coalesce(ne, 0) as exposed_users, coalesce(nc, 0) as control_users,
  case when ne > 0 then 1000.0 * coalesce(ke, 0) / ne end as exposed_per_1000,
  case when nc > 0 then 1000.0 * coalesce(kc, 0) / nc end as control_per_1000,
  (case when ne > 0 then 1000.0 * coalesce(ke, 0) / ne end) - (case when nc > 0 then 1000.0 * coalesce(kc, 0) / nc end) as gap
from per
"""

JSON_KEY_CENSUS_SQL = """
with p as (
  select row_number() over () as rid, properties as j,
    case when json_valid(properties) then json_type(properties) = 'OBJECT' else false end as ok
  from message_events where properties is not null
),
k1 as (select rid, j, unnest(json_keys(case when ok then j end)) as k from p where ok),
paths as (
  select rid, k as path from k1
  union
  select rid, k || '.' || unnest(json_keys(json_extract(j, '$."' || k || '"'))) as path from k1
  where json_type(json_extract(j, '$."' || k || '"')) = 'OBJECT'
)
select path, count(*) as rows from paths group by 1
union all
select null as path, count(*) as rows from p where not ok
"""

PRIORITY_FLAG_SQL = """
with p as (select external_id, case when json_valid(custom_attributes) then custom_attributes end as j from message_profiles)
select external_id,
  case when coalesce(json_type(j, '$.weather.snow') = 'BOOLEAN' and json_extract_string(j, '$.weather.snow') = 'true', false) then 'snow'
       when coalesce(json_type(j, '$.weather.rain') = 'BOOLEAN' and json_extract_string(j, '$.weather.rain') = 'true', false) then 'rain'
       when coalesce(json_type(j, '$.weather.hot') = 'BOOLEAN' and json_extract_string(j, '$.weather.hot') = 'true', false) then 'hot'
       when coalesce(json_type(j, '$.weather.cold') = 'BOOLEAN' and json_extract_string(j, '$.weather.cold') = 'true', false) then 'cold'
  end as weather_flag
from p
"""

JOURNEY_STEP_FUNNEL_SQL = """
with e as (
  select canvas_id as j, canvas_step_id as s, external_user_id as u, event_timestamp as t, event_type = 'conversion' as conversion,
    coalesce((event_type = 'send' and channel in ('email', 'push', 'sms', 'rcs', 'content_card'))
      or (event_type = 'impression' and channel in ('banner', 'in_app')), false) as shown,
    coalesce((event_type = 'open' and (channel = 'push' or (channel = 'email' and not coalesce(machine_open, false))))
      or (event_type = 'read' and channel = 'rcs') or (event_type = 'reply' and channel in ('sms', 'rcs'))
      or (event_type = 'click' and channel in ('email', 'in_app', 'content_card', 'banner', 'sms', 'rcs')), false) as engaged
  from message_events
  where workspace = 'main' and canvas_id <> '' and coalesce(campaign_id, '') = '' and canvas_step_id is not null
    and external_user_id is not null
), f as (select j, s, u, min(t) as first from e where shown group by all)
select j as canvas_id, s as canvas_step_id, count(*) as users,
  count(*) filter (where exists (select 1 from e where e.j = f.j and e.s = f.s and e.u = f.u and engaged)) as engaged_users,
  count(*) filter (where exists (select 1 from e where e.j = f.j and e.s <> f.s and e.u = f.u and shown and e.t > f.first)) as moved_on_users,
  count(*) filter (where exists (select 1 from e where e.j = f.j and e.u = f.u and conversion and e.t >= f.first)) as converted_users
from f group by all
"""
