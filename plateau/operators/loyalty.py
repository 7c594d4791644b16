"""Loyalty builds: member spine, tiers, balances, ledger activity and FIFO expiry.

Member lists (mappings, tiers, accounts, offers) are nested in each member
row and are exploded next to it, so no join is needed to reach them.
Ledger rows reach members through a case-folded user key.  Per-member work
(FIFO lots, current tier) uses windows partitioned by member and account,
which are small groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.operators.orders import MONEY, newest_mapping


def normalized_email(email: Column, cfg: Config = DEFAULT) -> Column:
    """lower(trim(email)) without a leading catering prefix."""
    e = F.lower(F.trim(email))
    p = cfg.catering_email_prefix
    return F.when(e.startswith(p), F.substr(e, F.lit(len(p) + 1))).otherwise(e)


def program_membership(members: DataFrame) -> DataFrame:
    """Current individual and catering membership, tier, first join and last exit per user."""
    t = members.select("user_id", F.explode("tiers").alias("t")).select("user_id", "t.*")
    open_ = F.col("exited_at").isNull()
    key = F.struct("joined_at", "created_at", "tier_rank")

    def current(system):
        return F.max_by("tier_level", F.when(open_ & (F.col("tier_system") == system), key))

    g = t.groupBy("user_id").agg(
        F.max(open_ & (F.col("tier_system") == "individual")).alias("is_individual_member"),
        F.max(open_ & (F.col("tier_system") == "catering")).alias("is_catering_member"),
        current("individual").alias("tier_level"),
        F.min("joined_at").alias("first_joined_at"),
        F.max("exited_at").alias("last_exited_at"))
    return g.select("user_id", F.coalesce("is_individual_member", F.lit(False)).alias("is_individual_member"),
                    F.coalesce("is_catering_member", F.lit(False)).alias("is_catering_member"),
                    "tier_level", "first_joined_at", "last_exited_at")


def member_spine(members: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Newest mapping per user, newest user per external id, every unmapped user kept."""
    m = members.select(
        "user_id", "email", "updated_at",
        F.when(F.size("mappings") > 0, newest_mapping(F.col("mappings"))["external_user_id"]).alias("external_user_id"))
    mapped = m.where(F.col("external_user_id").isNotNull())
    # Newest user per external id: latest updated_at (NULL oldest), then greatest user id.  An
    # aggregate rather than a window, so an external id shared by many users combines map-side.
    kept = (mapped.groupBy("external_user_id")
            .agg(F.max(F.struct("updated_at", "user_id", "email")).alias("_k"))
            .select(F.col("_k.user_id").alias("user_id"), F.col("_k.email").alias("email"),
                    F.col("_k.updated_at").alias("updated_at"), "external_user_id"))
    spine = kept.unionByName(m.where(F.col("external_user_id").isNull()))
    pm = program_membership(members)
    j = spine.join(pm, "user_id", "left")
    return j.select("user_id", "external_user_id", normalized_email(F.col("email"), cfg).alias("email_normalized"),
                    F.coalesce("is_individual_member", F.lit(False)).alias("is_individual_member"),
                    F.coalesce("is_catering_member", F.lit(False)).alias("is_catering_member"),
                    "tier_level", "first_joined_at", "last_exited_at")


def active_accounts(members: DataFrame) -> DataFrame:
    """Every active account entry of every member, with a case-folded user key."""
    a = members.select("user_id", F.explode("accounts").alias("a")).select("user_id", "a.*")
    return a.where(F.coalesce(F.col("is_active"), F.lit(False))).withColumn("user_key", F.lower("user_id"))


def points_balance(members: DataFrame) -> DataFrame:
    """Balance and lifetime points per user and active account, with duplicate flags."""
    a = active_accounts(members)
    g = a.groupBy("user_id", "point_account").agg(
        F.max_by(F.struct("current_balance", "lifetime_value"),
                 F.struct("updated_at", "current_balance")).alias("v"),
        F.count("*").alias("row_count"))
    w = Window.partitionBy("user_id")
    return g.select(
        "user_id", "point_account", F.col("v.current_balance").cast(MONEY).alias("current_balance"),
        F.col("v.lifetime_value").cast(MONEY).alias("lifetime_value"), "row_count",
        (F.col("row_count") > 1).alias("is_duplicate"),
        F.count("*").over(w).alias("account_type_count")).withColumn(
        "has_multiple_types", F.col("account_type_count") > 1)


def ledger_on_active(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct ledger rows whose user holds the row's account as active, with the stored user id."""
    acct = (active_accounts(members).select("user_key", "point_account", F.col("user_id").alias("member_user_id"))
            .dropDuplicates(["user_key", "point_account"]))
    led = ledger.withColumn("user_key", F.lower("user_id"))
    return led.join(acct, ["user_key", "point_account"])


def points_activity(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Each ledger entry on an active account classified, with signed and unsigned points."""
    led = ledger_on_active(ledger, members)
    pm = F.col("point_modification")
    code = F.col("audit_type")
    kind = (F.when(code == 1, "issued").when(code == 2, "redeemed").when(code == 4, "expired")
            .when(code == 16, "adjustment").otherwise("unknown"))
    zero = F.lit(0).cast(MONEY)
    return led.select(
        "point_transaction_id", F.col("member_user_id").alias("user_id"), "point_account",
        F.col("create_date").alias("activity_date"), kind.alias("activity_type"), pm.cast(MONEY).alias("point_modification"),
        F.when(pm > 0, pm).otherwise(zero).cast(MONEY).alias("points_issued"),
        F.when(pm < 0, -pm).otherwise(zero).cast(MONEY).alias("points_removed"),
        F.when(code == 2, F.abs(pm)).otherwise(zero).cast(MONEY).alias("points_redeemed"),
        F.when(code == 4, F.abs(pm)).otherwise(zero).cast(MONEY).alias("points_expired"))


def expiry_date(earned: Column, account: Column, cfg: Config = DEFAULT) -> Column:
    """Catering points expire on the first 30 November on or after earning; others a year after month end."""
    nov30 = F.make_date(F.year(earned), F.lit(11), F.lit(30))
    catering = F.when(earned <= nov30, nov30).otherwise(F.make_date(F.year(earned) + 1, F.lit(11), F.lit(30)))
    return F.when(account == cfg.catering_point_account, catering).otherwise(F.add_months(F.last_day(earned), 12))


def fifo_lots(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """What remains of each credit lot after all debits consume the oldest lots first.

    Per (user, account): D is the total of all debits; a credit survives
    when the running credit total through it exceeds D and keeps
    least(credit, running total − D).

    Totals run on two levels: over the days of an account, which are few, and inside each day that still has points left.
    So an account with most of the ledger is spread over its days.
    """
    led = ledger_on_active(ledger, members)
    pm = F.col("point_modification")
    account = ["member_user_id", "point_account"]
    days = led.groupBy(*account, "create_date").agg(
        F.coalesce(F.sum(F.when(pm > 0, pm)), F.lit(0)).alias("_credits"), F.coalesce(F.sum(F.when(pm < 0, -pm)), F.lit(0)).alias("_debits"))
    part = Window.partitionBy(*account)
    until = F.sum("_credits").over(part.orderBy("create_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = days.select(*account, "create_date", (until - F.col("_credits")).alias("_before"), until.alias("_until"),
                       F.sum("_debits").over(part).alias("_debits")).where(F.col("_until") > F.col("_debits"))
    inside = Window.partitionBy(*account, "create_date").orderBy("transaction_id", "point_transaction_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    credits = led.where(pm > 0).join(left, [*account, "create_date"]).withColumn("_run", F.col("_before") + F.sum(pm).over(inside))
    return (credits.where(F.col("_run") > F.col("_debits"))
            .select(F.col("member_user_id").alias("user_id"), "point_account", "create_date",
                    F.least(pm, F.col("_run") - F.col("_debits")).cast(MONEY).alias("points")))


def points_expiring(ledger: DataFrame, members: DataFrame, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Surviving lots bucketed by expiry date, with sweep date, days left and past-due flag."""
    lots = fifo_lots(ledger, members).withColumn(
        "expiry_date", expiry_date(F.col("create_date"), F.col("point_account"), cfg))
    g = lots.groupBy("user_id", "point_account", "expiry_date").agg(
        F.sum("points").cast(MONEY).alias("points_expiring"))
    a = F.lit(as_of).cast("date")
    return g.select("user_id", "point_account", "expiry_date", "points_expiring",
                    F.date_add("expiry_date", 1).alias("sweep_date"),
                    F.datediff("expiry_date", a).cast("int").alias("days_left"),
                    (F.col("expiry_date") < a).alias("is_past_due"))


def offer_usage(members: DataFrame, as_of: dt.date, bulk_date: dt.date) -> DataFrame:
    """One row per issued wallet offer with kind, redemption and expiry flags."""
    o = members.select("user_id", F.explode("offers").alias("o")).select("user_id", "o.*")
    redeemed = F.col("redeem_date").isNotNull()
    return o.select(
        "user_offer_id", "user_id", "offer_id", F.upper("root_offer_id").alias("root_offer_id"), "offer_name",
        F.col("reward_store").alias("offer_kind"), redeemed.alias("is_redeemed"),
        (~redeemed & F.coalesce(F.col("redemption_end_date") < F.lit(as_of).cast("timestamp"), F.lit(False)))
        .alias("is_expired_unredeemed"),
        F.when(redeemed, F.datediff(F.to_date("redeem_date"), F.to_date("acquire_date"))).cast("int").alias("days_to_redeem"),
        F.coalesce(F.col("create_date") == F.lit(bulk_date), F.lit(False)).alias("is_bulk_load"))


PARTICIPATION_TYPES = ("achievement", "reward", "points_multiplier")
OUTCOMES = ("earned", "awarded", "evaluated", "error", "reversed")


def campaign_participation(activity: DataFrame, spine: DataFrame) -> DataFrame:
    """Loyalty campaign log rows of three creative types with their outcome and external id."""
    a = activity.where(F.col("creative_type").isin(*PARTICIPATION_TYPES))
    s = spine.select(F.lower("user_id").alias("_k"), "external_user_id").dropDuplicates(["_k"])
    j = a.join(s, F.lower(a.user_id) == s._k, "left")
    outcome = F.when(F.col("action").isin(*OUTCOMES), F.col("action")).otherwise("other")
    return j.select("activity_id", "create_date", "user_id", "external_user_id", "campaign_id", "campaign_name",
                    "creative_type", outcome.alias("outcome"))
