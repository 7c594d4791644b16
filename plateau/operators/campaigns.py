"""Messaging events as exposures, engagements, daily facts and order matches.

All channel events arrive in one long table.  A replay repeats an event
id, and copies need not agree, so every job first selects the rows it
needs and only then counts distinct ids or keeps one copy per id
(`one_per_id`).  Event times are UTC wall times; sessions run in UTC, so
casting them to `timestamp` gives the instant.

Matching orders to messages is an interval join per customer.  It is
planned as an equi-join on (customer, time bucket) with the exact window
as a residual condition: the bucket width is the window length and each
message row is placed in its own bucket and the one before it, so every
pair within the window meets in exactly one bucket while pairs far apart
never meet.  A customer with many messages and orders is thus split by
time instead of landing in one task, and the join never forms all pairs
of a customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.functions.text import is_digits

EXPOSURE_CHANNELS_SEND = ("email", "push", "sms", "rcs", "content_card")
EXPOSURE_CHANNELS_IMPRESSION = ("banner", "in_app")
OPEN_CHANNELS = ("email", "push")
CLICK_CHANNELS = ("email", "in_app", "content_card", "banner", "sms", "rcs")
REPLY_CHANNELS = ("sms", "rcs")


def program_id() -> Column:
    return F.coalesce(F.nullif(F.col("campaign_id"), F.lit("")), F.col("canvas_id"))


def program_type() -> Column:
    canvas = F.when(F.col("is_canvas").isNotNull(), F.col("is_canvas") == 1).otherwise(
        F.coalesce(F.col("canvas_id") != "", F.lit(False)))
    return F.when(canvas, "canvas").otherwise("campaign")


def with_program(events: DataFrame) -> DataFrame:
    return events.withColumn("program_id", program_id()).withColumn("program_type", program_type())


def instant(c: str | Column) -> Column:
    """A UTC wall time as an instant (the session time zone is UTC)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("timestamp")


def is_exposure(content_card_impressions: bool = False) -> Column:
    et, ch = F.col("event_type"), F.col("channel")
    sends = EXPOSURE_CHANNELS_SEND if not content_card_impressions else tuple(
        c for c in EXPOSURE_CHANNELS_SEND if c != "content_card")
    imps = EXPOSURE_CHANNELS_IMPRESSION + (("content_card",) if content_card_impressions else ())
    return ((et == "send") & ch.isin(*sends)) | ((et == "impression") & ch.isin(*imps))


def engagement_type() -> Column:
    et, ch = F.col("event_type"), F.col("channel")
    return (F.when(((et == "open") & ch.isin(*OPEN_CHANNELS)) | ((et == "read") & (ch == "rcs")), "open")
            .when((et == "click") & ch.isin(*CLICK_CHANNELS), "click")
            .when((et == "reply") & ch.isin(*REPLY_CHANNELS), "reply"))


def machine_open() -> Column:
    return ((F.col("event_type") == "open") & (F.col("channel") == "email")
            & F.coalesce(F.col("machine_open"), F.lit(False)))


def one_per_id(rows: DataFrame) -> DataFrame:
    """One row per event id among the selected rows, which carry `ingested_at`.

    The copy kept is the first ingested; ties go to the smallest row in
    column order, so a rerun keeps the same copy.  It is an aggregate on
    the id, so copies are combined before the shuffle.
    """
    rest = [c for c in rows.columns if c not in ("id", "ingested_at")]
    first = rows.groupBy("id").agg(F.min(F.struct("ingested_at", *rest)).alias("_r"))
    return first.select("id", *[F.col("_r")[c].alias(c) for c in rest])


def activity(events: DataFrame) -> DataFrame:
    """Exposure events in one shape: sends of five channels, impressions of banner and in-app."""
    e = with_program(events).where(is_exposure())
    return one_per_id(e.select("id", "external_user_id", "workspace", "event_date", "event_timestamp", "program_id",
                               "program_type", "channel", "message_variation_id", "dispatch_id",
                               F.col("event_type").alias("activity_type"), "ingested_at"))


def engagement_rows(events: DataFrame) -> DataFrame:
    """Every engagement row (replays included) with its type and machine-open flag."""
    e = with_program(events).withColumn("engagement_type", engagement_type()).where(
        F.col("engagement_type").isNotNull())
    mo = machine_open()
    return e.select("id", "external_user_id", "workspace", "event_date", "event_timestamp", "program_id",
                    "channel", "engagement_type", "dispatch_id", mo.alias("is_machine_open"),
                    (~mo).alias("is_human"), "ingested_at")


def engagements(events: DataFrame) -> DataFrame:
    """Engagement events in one shape: opens, clicks and replies, with the machine-open flag."""
    return one_per_id(engagement_rows(events))


DAY_GRAIN = ["event_date", "workspace", "program_id", "channel", "message_variation_id"]
SKETCH_PRECISION = 15


def campaign_day_fact(events: DataFrame, with_sketches: bool = False) -> DataFrame:
    """Daily counts and distinct users per day, workspace, program, channel and variation.

    Each counted row stands twice, once keyed by its event id and once by
    its user, each with its measures as the bits of one number.  One
    aggregate on (grain, kind, key) takes the bits' OR, which folds replays
    and a user's repeated events; a second on the grain counts keys by bit.
    So every event measure counts distinct ids, every user measure distinct
    users, and no distinct count expands the input once per measure.

    Nearly every key is new, so folding while the events are read would
    only hold a scan's worth of keys in memory.  The rows are dealt out by
    key first.
    """
    e = with_program(events).where(F.col("program_id").isNotNull())
    et = F.col("event_type")
    eng = engagement_type()
    human_open = (eng == "open") & ~machine_open()
    flags = {
        "send_events": et == "send", "impression_events": et == "impression",
        "delivered_events": et == "delivery", "opens_all": eng == "open", "opens_human": human_open,
        "clicks": eng == "click", "replies": eng == "reply", "unsubscribes": et == "unsubscribe",
        "bounces": et == "bounce",
    }
    users = {
        "sent": is_exposure(content_card_impressions=True), "delivered": et == "delivery",
        "opener": human_open, "clicker": eng == "click", "replier": eng == "reply",
    }
    bits = {k: 1 << i for i, k in enumerate([*flags, *users])}
    marks = sum((F.when(v, bits[k]).otherwise(0) for k, v in (flags | users).items()), F.lit(0))
    keyed = e.select(*DAY_GRAIN, marks.alias("_marks"), "id", "external_user_id").where(F.col("_marks") != 0).select(
        *DAY_GRAIN, "_marks", F.inline(F.array(
            F.struct(F.lit(0).alias("_kind"), F.col("id").alias("_key")),
            F.struct(F.lit(1).alias("_kind"), F.col("external_user_id").alias("_key")))))
    keyed = keyed.where((F.col("_kind") == 0) | F.col("_key").isNotNull())
    key = [*DAY_GRAIN, "_kind", "_key"]
    per_key = keyed.repartition(*key).groupBy(*key).agg(F.bit_or("_marks").alias("_marks"))

    def has(measure: str) -> Column:
        return F.col("_marks").bitwiseAND(bits[measure]) != 0

    is_id = F.col("_kind") == 0
    is_user = F.col("_kind") == 1
    aggs = [F.count_if(is_id & has(k)).alias(k) for k in flags]
    aggs += [
        F.count_if(is_user & has("sent")).alias("unique_sent_users"),
        F.count_if(is_user & has("delivered")).alias("unique_delivered_users"),
        F.count_if(is_user & has("opener")).alias("unique_openers_human"),
        F.count_if(is_user & has("clicker")).alias("unique_clickers"),
        F.count_if(is_user & has("replier")).alias("unique_repliers"),
        F.count_if(is_user & has("sent") & is_digits(F.col("_key"))).alias("unique_sent_users_matchable"),
    ]
    if with_sketches:
        def sk(cond, name):
            return F.hll_sketch_agg(F.when(is_user & cond, F.col("_key")), SKETCH_PRECISION).alias(name)
        engaged = has("opener") | has("clicker") | has("replier")
        aggs += [sk(has("sent"), "sent_users_sketch"), sk(has("opener"), "opener_users_sketch"),
                 sk(has("clicker"), "clicker_users_sketch"), sk(engaged, "engaged_users_sketch")]
    return per_key.groupBy(*DAY_GRAIN).agg(*aggs)


def bucketed_pairs(left: DataFrame, right: DataFrame, key: str, l_time: str, r_time: str,
                   lo_hours: float, hi_hours: float, hi_open: bool = False) -> DataFrame:
    """Pairs of rows with equal key and r_time − l_time within [lo, hi] hours.

    Both sides carry `key`; the times are instants.  With hi_open the upper
    bound is exclusive.  See the module docstring for the bucket scheme.
    """
    width = int((hi_hours - lo_hours) * 3600) or 1
    lo_s = int(lo_hours * 3600)
    lb = left.withColumn("_bucket", F.floor((F.unix_seconds(F.col(l_time)) + lo_s) / width))
    rb = right.withColumn("_rb", F.floor(F.unix_seconds(F.col(r_time)) / width)).withColumn(
        "_bucket", F.explode(F.array(F.col("_rb"), F.col("_rb") - 1))).drop("_rb")
    j = lb.join(rb, [key, "_bucket"]).drop("_bucket")
    d = F.unix_micros(F.col(r_time)) - F.unix_micros(F.col(l_time))
    most = int(hi_hours * 3600) * 1_000_000
    return j.where((d >= lo_s * 1_000_000) & (d < most if hi_open else d <= most))


def latest_before(moments: DataFrame, events: DataFrame, windows: dict[str, int]) -> DataFrame:
    """Each moment with the latest event of its customer up to then, and the number of programs with an event in each window.

    Both sides have `cust` and a time `at` in microseconds; events also have `program_id` and a unique `event_id`.  An event
    counts from its own time until a window's length later, that end excluded.  `latest` is the latest event in the widest
    window (of equals that with the smallest program, then the smallest id), or NULL.

    No pairs are formed.  An event of a program ends where the program's next one begins, so a program is open at most once
    at any time.  One sorted pass over a customer adds up what opens and closes and remembers what opened last.  Time is cut
    into slices of the widest window, each event standing in the one or two slices it reaches, so a busy customer is split.
    """
    width = max(windows.values())
    widest = next(name for name, length in windows.items() if length == width)

    def slice_of(at: Column) -> Column:
        return at - F.pmod(at, F.lit(width))

    first = slice_of(F.col("at"))
    placed = events.select("cust", "at", F.struct("at", *[c for c in events.columns if c not in ("cust", "at")]).alias("event"), F.explode(
        F.when(F.col("at") > first, F.array(first, first + width)).otherwise(F.array(first))).alias("slice"))
    same = Window.partitionBy("cust", "slice", "event.program_id").orderBy("at", F.desc("event.event_id"))
    opened = F.greatest("at", "slice")
    placed = placed.withColumn("next", F.lead("at").over(same))
    ends = {name: F.least(F.col("next"), F.col("at") + length) for name, length in windows.items()}
    nothing = {name: F.lit(0).alias(name) for name in windows}
    marks = [F.when(ends[widest] > opened, F.struct(opened.alias("time"), F.col("event"), *[F.when(end > opened, 1).otherwise(0).alias(name) for name, end in ends.items()]))]
    marks += [F.when((end > opened) & (end < F.col("slice") + width), F.struct(
        end.alias("time"), F.lit(None).cast(placed.schema["event"].dataType).alias("event"), *[F.lit(-1).alias(n) if n == name else nothing[n] for n in windows]))
        for name, end in ends.items()]
    marked = placed.select("cust", "slice", F.inline(F.array_compact(F.array(*marks))))
    asked = moments.select("cust", slice_of(F.col("at")).alias("slice"), F.col("at").alias("time"), *nothing.values(), F.struct(
        *[c for c in moments.columns if c != "cust"]).alias("moment"))
    run = Window.partitionBy("cust", "slice").orderBy(
        "time", F.col("moment").isNotNull(), "event.at", F.desc("event.program_id"), F.desc("event.event_id")).rowsBetween(Window.unboundedPreceding, 0)
    passed = marked.unionByName(asked, allowMissingColumns=True).select(
        "cust", "moment", F.last("event", ignorenulls=True).over(run).alias("latest"), *[F.sum(name).over(run).alias(name) for name in windows])
    return passed.where(F.col("moment").isNotNull()).select("cust", "moment.*", F.when(F.col(widest) > 0, F.col("latest")).alias("latest"), *windows)


def sends_for_attribution(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Distinct sends on the attribution channels in the default workspace, to numeric customers."""
    e = with_program(events).where(
        (F.col("event_type") == "send") & F.col("channel").isin(*cfg.attribution_channels)
        & (F.col("workspace") == cfg.default_workspace) & F.col("program_id").isNotNull()
        & is_digits(F.col("external_user_id")))
    e = one_per_id(e.select("id", "external_user_id", "program_id", "channel", "message_variation_id",
                            "event_timestamp", "event_date", "ingested_at"))
    return e.select(F.col("id").alias("event_id"), F.col("external_user_id").cast("bigint").alias("cust"),
                    "program_id", "channel", "message_variation_id",
                    instant("event_timestamp").alias("exposure_utc"), "event_date")
