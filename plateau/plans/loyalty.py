"""Loyalty jobs: member marts, points, offers, campaigns and their reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.operators import loyalty as L
from plateau.operators.orders import MONEY, ORDER_MART_CTES
from plateau.plans.common import Builds, ratio
from plateau.session import checkpoint_dir
from plateau.sources import sinks
from plateau.sources.tables import Raw


def _as_of(raw: Raw, as_of) -> dt.date:
    if as_of is not None:
        return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    d = raw.point_ledger.agg(F.max("create_date")).first()[0]
    return (d or dt.date(1970, 1, 1)) + dt.timedelta(days=1)


def loyalty_member_build(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """The member spine: one row per kept user with normalized email and programs."""
    return L.member_spine(Raw(spark, root).loyalty_members, cfg)


def program_membership(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Current membership, tier, first join and last exit per user with tier history."""
    return L.program_membership(Raw(spark, root).loyalty_members)


def points_balance_build(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Balance and lifetime points per user and active account, with duplicate flags."""
    return L.points_balance(Raw(spark, root).loyalty_members)


def points_expiry_build(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """First-in-first-out point expiry buckets per user, account and expiry date."""
    raw = Raw(spark, root)
    return L.points_expiring(raw.ledger, raw.loyalty_members, _as_of(raw, as_of), cfg)


def points_activity_build(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each ledger entry on an active account, classified."""
    raw = Raw(spark, root)
    return L.points_activity(raw.ledger, raw.loyalty_members)


def offer_usage_build(spark: SparkSession, root: str, as_of=None, bulk_date=None, cfg: Config = DEFAULT) -> DataFrame:
    """One row per issued wallet offer with kind and redemption flags."""
    raw = Raw(spark, root)
    return L.offer_usage(raw.loyalty_members, _as_of(raw, as_of), bulk_date or cfg.bulk_offer_date)


def campaign_participation_build(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Loyalty campaign log rows of the participation creative types with outcomes."""
    raw = Raw(spark, root)
    return L.campaign_participation(raw.loyalty_activity, L.member_spine(raw.loyalty_members, cfg))


def loyalty_kpis(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Points liability, lifetime points, active members, members with a balance, lapsed catering."""
    m = Raw(spark, root).loyalty_members
    pm = L.program_membership(m)
    had_catering = (m.select("user_id", F.explode("tiers").alias("t"))
                    .where(F.col("t.tier_system") == "catering").select("user_id").distinct())
    nothing = F.lit(None)
    # Balances and memberships stacked into one aggregate: one pass, no join of results.
    bal = L.points_balance(m).select(
        "user_id", "current_balance", "lifetime_value",
        nothing.cast("boolean").alias("_active"), nothing.cast("boolean").alias("_lapsed"))
    mem = pm.join(had_catering.withColumn("_hc", F.lit(True)), "user_id", "left").select(
        nothing.cast("string").alias("user_id"), nothing.cast(MONEY).alias("current_balance"),
        nothing.cast(MONEY).alias("lifetime_value"),
        (F.col("is_individual_member") | F.col("is_catering_member")).alias("_active"),
        (F.coalesce("_hc", F.lit(False)) & ~F.col("is_catering_member")).alias("_lapsed"))
    return bal.unionByName(mem).agg(
        F.coalesce(F.sum("current_balance"), F.lit(0)).cast(MONEY).alias("points_liability"),
        F.coalesce(F.sum("lifetime_value"), F.lit(0)).cast(MONEY).alias("lifetime_points"),
        F.count_if(F.col("_active")).alias("active_members"),
        F.countDistinct(F.when(F.col("current_balance") > 0, F.col("user_id"))).alias("members_with_balance"),
        F.count_if(F.col("_lapsed")).alias("lapsed_catering_members"))


def points_flow(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Monthly issued, redeemed and expired points and active members per account."""
    a = points_activity_build(spark, root, cfg)
    return a.groupBy(F.trunc("activity_date", "month").alias("month"), "point_account").agg(
        F.sum("points_issued").cast(MONEY).alias("points_issued"),
        F.sum("points_redeemed").cast(MONEY).alias("points_redeemed"),
        F.sum("points_expired").cast(MONEY).alias("points_expired"),
        F.countDistinct("user_id").alias("active_members"))


def expiry_forecast(spark: SparkSession, root: str, as_of=None, months: int = 6, cfg: Config = DEFAULT) -> DataFrame:
    """Members and points expiring in each of the next months."""
    raw = Raw(spark, root)
    a = _as_of(raw, as_of)
    e = L.points_expiring(raw.ledger, raw.loyalty_members, a, cfg)
    lim = F.add_months(F.trunc(F.lit(a), "month"), months)
    e = e.where((F.col("expiry_date") >= F.lit(a)) & (F.col("expiry_date") < lim))
    return e.groupBy(F.trunc("expiry_date", "month").alias("expiry_month")).agg(
        F.countDistinct("user_id").alias("members"), F.sum("points_expiring").cast(MONEY).alias("points"))


def offer_redemption(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Issued, redeemed, rate and expired-unredeemed per offer and kind, bulk loads excluded."""
    u = offer_usage_build(spark, root, as_of, cfg=cfg).where(~F.col("is_bulk_load"))
    g = u.groupBy("offer_id", "offer_kind").agg(
        F.count("*").alias("issued"), F.count_if("is_redeemed").alias("redeemed"),
        F.count_if("is_expired_unredeemed").alias("expired_unredeemed"))
    return g.select("offer_id", "offer_kind", "issued", "redeemed",
                    ratio(F.col("redeemed"), F.col("issued")).alias("redemption_rate"), "expired_unredeemed")


def campaign_participants(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Distinct members who earned or were awarded, per loyalty campaign."""
    p = campaign_participation_build(spark, root, cfg)
    names = (p.where(F.col("campaign_name").isNotNull()).groupBy("campaign_id", "campaign_name").count()
             .groupBy("campaign_id").agg(F.min_by("campaign_name", F.struct((-F.col("count")).alias("c"),
                                                                            F.col("campaign_name").alias("n")))
                                         .alias("campaign_name")))
    got = p.where(F.col("outcome").isin("earned", "awarded")).groupBy("campaign_id").agg(
        F.countDistinct(F.lower("user_id")).alias("participants"))
    return got.join(names, "campaign_id", "left").select("campaign_id", "campaign_name", "participants")


def balance_at_risk(spark: SparkSession, root: str, as_of=None, until=None, cfg: Config = DEFAULT) -> DataFrame:
    """Each positive balance with the points expiring between as_of and a horizon."""
    raw = Raw(spark, root)
    a = _as_of(raw, as_of)
    u = until or (a + dt.timedelta(days=90))
    bal = L.points_balance(raw.loyalty_members).where(F.col("current_balance") > 0)
    e = (L.points_expiring(raw.ledger, raw.loyalty_members, a, cfg)
         .where(F.col("expiry_date").between(F.lit(a), F.lit(u)))
         .groupBy("user_id", "point_account").agg(F.sum("points_expiring").alias("_r")))
    j = bal.join(e, ["user_id", "point_account"], "left")
    return j.select("user_id", "point_account", "current_balance",
                    F.coalesce("_r", F.lit(0)).cast(MONEY).alias("points_at_risk"))


def member_sales(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Members, point balances and person net sales per loyalty program, each side aggregated first."""
    b = Builds(spark, root, cfg=cfg)
    spine = L.member_spine(b.raw.loyalty_members, cfg)
    prog = (F.when(F.col("is_catering_member"), "catering").when(F.col("is_individual_member"), "individual"))
    m = spine.select("user_id", "external_user_id", prog.alias("program")).where(F.col("program").isNotNull())
    pts = L.points_balance(b.raw.loyalty_members).groupBy("user_id").agg(F.sum("current_balance").alias("_pts"))
    sales = (b.person_orders(start, end).groupBy("mapped_cust_id").agg(F.sum("net_sales").alias("_ns")))
    j = (m.join(pts, "user_id", "left")
          .join(sales, F.col("external_user_id").try_cast("bigint") == F.col("mapped_cust_id"), "left"))
    return j.groupBy("program").agg(
        F.count("*").alias("members"), F.coalesce(F.sum("_pts"), F.lit(0)).cast(MONEY).alias("points"),
        F.coalesce(F.sum("_ns"), F.lit(0)).cast(MONEY).alias("net_sales"))


def reconcile_points(spark: SparkSession, root: str, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Stored balance against the ledger sum and the FIFO remainder per active account."""
    raw = Raw(spark, root)
    m = raw.loyalty_members
    stored = (L.points_balance(m).select(F.lower("user_id").alias("user_key"), "point_account", "current_balance")
              .groupBy("user_key", "point_account").agg(F.sum("current_balance").alias("stored")))
    led = (L.ledger_on_active(raw.ledger, m).groupBy("user_key", "point_account")
           .agg(F.sum("point_modification").alias("ledger")))
    fifo = (L.points_expiring(raw.ledger, m, _as_of(raw, as_of), cfg)
            .groupBy(F.lower("user_id").alias("user_key"), "point_account")
            .agg(F.sum("points_expiring").alias("fifo")))
    j = stored.join(led, ["user_key", "point_account"], "full").join(fifo, ["user_key", "point_account"], "full")
    return j.select("user_key", "point_account", F.col("stored").cast(MONEY).alias("stored"),
                    F.col("ledger").cast(MONEY).alias("ledger"), F.col("fifo").cast(MONEY).alias("fifo"),
                    F.coalesce(F.col("stored") == F.col("ledger"), F.lit(False)).alias("ledger_matches"),
                    F.coalesce(F.col("stored") == F.col("fifo"), F.lit(False)).alias("fifo_matches"))


def loyalty_link_health(spark: SparkSession, root: str, start=None, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Daily share of orders linked to a loyalty member; under 15% on a closed day is a fault."""
    b = Builds(spark, root, start, cfg)
    a = b.as_of(as_of)
    o = b.full_orders(start, None)
    g = o.groupBy("business_date").agg(F.count("*").alias("orders"),
                                       F.count("loyalty_cust_id").alias("linked"))
    return (g.withColumn("link_share", ratio(F.col("linked"), F.col("orders")))
             .withColumn("is_fault", (F.col("business_date") < F.lit(a)) & (F.col("link_share") < 0.15)))


def _feed_run(raw: Raw, run_ts) -> dt.datetime:
    return run_ts if run_ts is not None else dt.datetime.combine(_as_of(raw, None), dt.time())


def loyalty_attributes(raw: Raw, as_of: dt.date, cfg: Config = DEFAULT) -> DataFrame:
    """Per mapped member the payload for its messaging profile: points balance, points expiring this month, loyalty id."""
    members = L.member_spine(raw.loyalty_members, cfg).where(F.col("external_user_id").isNotNull()).select("user_id", "external_user_id")
    own = F.col("point_account") == cfg.individual_point_account
    balance = L.points_balance(raw.loyalty_members).where(own).select("user_id", "current_balance")
    expiring = (L.points_expiring(raw.ledger, raw.loyalty_members, as_of, cfg)
                .where(own & F.col("expiry_date").between(F.lit(as_of), F.last_day(F.lit(as_of))))
                .groupBy("user_id").agg(F.sum("points_expiring").alias("expiring")))

    def points(name):
        return F.coalesce(F.col(name), F.lit(0)).cast(MONEY)

    payload = F.to_json(F.struct(points("current_balance").alias("points_balance"), points("expiring").alias("points_to_expire_eom"),
                                 F.col("user_id").alias("loyalty_user_id")))
    return members.join(balance, "user_id", "left").join(expiring, "user_id", "left").select(
        F.col("external_user_id").alias("external_id"), payload.alias("payload"))


def changed_payloads(current: DataFrame, last_sent: DataFrame | None, run_ts: dt.datetime) -> DataFrame:
    """The payloads that were never sent or differ from the last one sent."""
    if last_sent is not None:
        current = current.join(last_sent.select("external_id", "payload"), ["external_id", "payload"], "left_anti")
    return current.select(F.lit(run_ts).cast("timestamp").alias("updated_at"), "external_id", "payload")


def loyalty_attribute_feed(spark: SparkSession, root: str, last_sent: DataFrame | None = None, run_ts=None,
                           cfg: Config = DEFAULT) -> DataFrame:
    """Loyalty attributes to send to the messaging profiles: those that changed since last_sent (external_id, payload)."""
    raw = Raw(spark, root)
    ts = _feed_run(raw, run_ts)
    return changed_payloads(loyalty_attributes(raw, ts.date(), cfg), last_sent, ts)


def export_loyalty_feed(spark: SparkSession, root: str, target: str, run_ts=None, cfg: Config = DEFAULT) -> DataFrame:
    """Export what changed since the state stored in `target`; the export and the next state are one commit.

    The next state holds the payloads now sent and, for members that were not exported, those sent before.
    """
    checkpoint_dir(spark)
    raw = Raw(spark, root)
    ts = _feed_run(raw, run_ts)
    last = sinks.read_part(spark, target, "state")
    out = changed_payloads(loyalty_attributes(raw, ts.date(), cfg), last, ts).checkpoint()
    state = out.select("external_id", "payload")
    if last is not None:
        state = state.unionByName(last.join(out, "external_id", "left_anti").select("external_id", "payload"))
    sinks.replace_parts(spark, {"export": out, "state": state}, target, ts)
    return sinks.read_part(spark, target, "export")


# Reference SQL (DuckDB) of the loyalty jobs at their default parameters.
LEDGER_CTE = r"""
with led as (
  select * exclude (rn) from (
    select *, row_number() over (partition by point_transaction_id
                                 order by last_updated_at desc, reference_type desc) as rn from point_ledger) where rn = 1
)
"""

# The loyalty CTEs that follow the ledger; they can extend another chain that defines led.
LOYALTY_BODY = r"""
as_of as (select max(create_date) + 1 as today from point_ledger),
acct as (
  select m.user_id, lower(m.user_id) as user_key, u.a.point_account, u.a.current_balance, u.a.lifetime_value,
    u.a.updated_at
  from loyalty_members m, unnest(m.accounts) as u(a) where coalesce(u.a.is_active, false)
),
acct_k as (select user_key, point_account, any_value(user_id) as member_user_id from acct group by 1, 2),
la as (
  select l.*, k.member_user_id from led l
  join acct_k k on k.user_key = lower(l.user_id) and k.point_account = l.point_account
),
balance as (
  select b.user_id, b.point_account, cast(b.current_balance as decimal(18,2)) as current_balance,
    cast(b.lifetime_value as decimal(18,2)) as lifetime_value, b.row_count, b.row_count > 1 as is_duplicate,
    t.n as account_type_count, t.n > 1 as has_multiple_types
  from (select *, row_number() over (partition by user_id, point_account
                                     order by updated_at desc nulls last, current_balance desc nulls last) as rn,
               count(*) over (partition by user_id, point_account) as row_count from acct) b
  join (select user_id, count(distinct point_account) as n from acct group by 1) t using (user_id)
  where b.rn = 1
),
debits as (
  select *, coalesce(sum(case when point_modification < 0 then -point_modification end)
                     over (partition by member_user_id, point_account), 0) as deb from la
),
credits as (
  select *, sum(point_modification) over (partition by member_user_id, point_account
    order by create_date, transaction_id, point_transaction_id rows between unbounded preceding and current row) as run
  from debits where point_modification > 0
),
lots as (
  select member_user_id as user_id, point_account, create_date, least(point_modification, run - deb) as points,
    case when point_account = 'Catering Points' then
           case when create_date <= make_date(year(create_date), 11, 30) then make_date(year(create_date), 11, 30)
                else make_date(year(create_date) + 1, 11, 30) end
         else cast(last_day(create_date) + interval 12 month as date) end as expiry_date
  from credits where run > deb
),
expiring as (
  select user_id, point_account, expiry_date, cast(sum(points) as decimal(18,2)) as points_expiring,
    cast(expiry_date + 1 as date) as sweep_date, cast(expiry_date - any_value(a.today) as integer) as days_left,
    expiry_date < any_value(a.today) as is_past_due
  from lots, as_of a group by 1, 2, 3
),
tiers as (select user_id, unnest(t) from (select user_id, unnest(tiers) as t from loyalty_members)),
membership as (
  select user_id,
    coalesce(bool_or(exited_at is null and tier_system = 'individual'), false) as is_individual_member,
    coalesce(bool_or(exited_at is null and tier_system = 'catering'), false) as is_catering_member,
    max(case when cur = 1 and exited_at is null and tier_system = 'individual' then tier_level end) as tier_level,
    min(joined_at) as first_joined_at, max(exited_at) as last_exited_at
  from (select *, row_number() over (partition by user_id, (exited_at is null and tier_system = 'individual')
                                     order by joined_at desc nulls last, created_at desc nulls last,
                                              tier_rank desc nulls last) as cur from tiers)
  group by 1
),
mapped as (
  select user_id, email, updated_at,
    (select x.external_user_id from unnest(mappings) as t(x)
     order by x.updated_at desc nulls last, x.external_user_id desc nulls last limit 1) as external_user_id
  from loyalty_members
),
spine as (
  select * exclude (rn) from (
    select *, row_number() over (partition by external_user_id order by updated_at desc nulls last, user_id desc) as rn
    from mapped where external_user_id is not null) where rn = 1
  union all by name
  select * from mapped where external_user_id is null
),
members as (
  select s.user_id, s.external_user_id,
    case when starts_with(lower(trim(s.email)), 'cater_') then substr(lower(trim(s.email)), 7)
         else lower(trim(s.email)) end as email_normalized,
    coalesce(p.is_individual_member, false) as is_individual_member,
    coalesce(p.is_catering_member, false) as is_catering_member,
    p.tier_level, p.first_joined_at, p.last_exited_at
  from spine s left join membership p using (user_id)
),
activity as (
  select point_transaction_id, member_user_id as user_id, point_account, create_date as activity_date,
    case audit_type when 1 then 'issued' when 2 then 'redeemed' when 4 then 'expired' when 16 then 'adjustment'
                    else 'unknown' end as activity_type,
    point_modification,
    case when point_modification > 0 then point_modification else 0 end as points_issued,
    case when point_modification < 0 then -point_modification else 0 end as points_removed,
    case when audit_type = 2 then abs(point_modification) else 0 end as points_redeemed,
    case when audit_type = 4 then abs(point_modification) else 0 end as points_expired
  from la
),
offers as (
  select user_id, unnest(o) from (select user_id, unnest(offers) as o from loyalty_members)
),
usage as (
  select user_offer_id, user_id, offer_id, upper(root_offer_id) as root_offer_id, offer_name,
    reward_store as offer_kind, redeem_date is not null as is_redeemed,
    redeem_date is null and coalesce(redemption_end_date < cast(a.today as timestamptz), false) as is_expired_unredeemed,
    case when redeem_date is not null then cast(cast(redeem_date as date) - cast(acquire_date as date) as integer) end
      as days_to_redeem,
    coalesce(create_date = date '2024-08-15', false) as is_bulk_load
  from offers, as_of a
),
participation as (
  select a.activity_id, a.create_date, a.user_id, m.external_user_id, a.campaign_id, a.campaign_name, a.creative_type,
    case when a.action in ('earned', 'awarded', 'evaluated', 'error', 'reversed') then a.action else 'other' end as outcome
  from loyalty_activity a
  left join (select lower(user_id) as k, any_value(external_user_id) as external_user_id from members group by 1) m
    on m.k = lower(a.user_id)
  where a.creative_type in ('achievement', 'reward', 'points_multiplier')
)"""

LOYALTY_CTES = LEDGER_CTE.rstrip() + ",\n" + LOYALTY_BODY

PROGRAM_MEMBERSHIP_SQL = LOYALTY_CTES + " select * from membership"
LOYALTY_MEMBER_SQL = LOYALTY_CTES + " select * from members"
POINTS_BALANCE_SQL = LOYALTY_CTES + " select * from balance"
POINTS_EXPIRY_SQL = LOYALTY_CTES + " select * from expiring"
POINTS_ACTIVITY_SQL = LOYALTY_CTES + " select * from activity"
OFFER_USAGE_SQL = LOYALTY_CTES + " select * from usage"
CAMPAIGN_PARTICIPATION_SQL = LOYALTY_CTES + " select * from participation"

POINTS_FLOW_SQL = LOYALTY_CTES + """
select cast(date_trunc('month', activity_date) as date) as month, point_account,
  cast(sum(points_issued) as decimal(18,2)) as points_issued, cast(sum(points_redeemed) as decimal(18,2)) as points_redeemed,
  cast(sum(points_expired) as decimal(18,2)) as points_expired, count(distinct user_id) as active_members
from activity group by 1, 2
"""

EXPIRY_FORECAST_SQL = LOYALTY_CTES + """
select cast(date_trunc('month', expiry_date) as date) as expiry_month, count(distinct user_id) as members,
  cast(sum(points_expiring) as decimal(18,2)) as points
from expiring, as_of a
where expiry_date >= a.today and expiry_date < cast(date_trunc('month', a.today) + interval 6 month as date)
group by 1
"""

OFFER_REDEMPTION_SQL = LOYALTY_CTES + """
select offer_id, offer_kind, count(*) as issued, count(*) filter (where is_redeemed) as redeemed,
  (count(*) filter (where is_redeemed)) / count(*) as redemption_rate,
  count(*) filter (where is_expired_unredeemed) as expired_unredeemed
from usage where not is_bulk_load group by 1, 2
"""

CAMPAIGN_PARTICIPANTS_SQL = LOYALTY_CTES + """
, names as (
  select campaign_id, campaign_name from (
    select campaign_id, campaign_name, row_number() over (partition by campaign_id order by count(*) desc, campaign_name) as rn
    from participation where campaign_name is not null group by 1, 2) where rn = 1
)
select p.campaign_id, n.campaign_name, count(distinct lower(p.user_id)) as participants
from participation p left join names n using (campaign_id)
where p.outcome in ('earned', 'awarded') group by 1, 2
"""

BALANCE_AT_RISK_SQL = LOYALTY_CTES + """
select b.user_id, b.point_account, b.current_balance, cast(coalesce(r.p, 0) as decimal(18,2)) as points_at_risk
from balance b left join (
  select user_id, point_account, sum(points_expiring) as p from expiring, as_of a
  where expiry_date between a.today and a.today + 90 group by 1, 2) r using (user_id, point_account)
where b.current_balance > 0
"""

LOYALTY_KPIS_SQL = LOYALTY_CTES + """
select (select cast(coalesce(sum(current_balance), 0) as decimal(18,2)) from balance) as points_liability,
  (select cast(coalesce(sum(lifetime_value), 0) as decimal(18,2)) from balance) as lifetime_points,
  (select count(*) from membership where is_individual_member or is_catering_member) as active_members,
  (select count(distinct user_id) from balance where current_balance > 0) as members_with_balance,
  (select count(*) from membership where not is_catering_member
     and user_id in (select user_id from tiers where tier_system = 'catering')) as lapsed_catering_members
"""

RECONCILE_POINTS_SQL = LOYALTY_CTES + """
, s as (select lower(user_id) as user_key, point_account, sum(current_balance) as stored from balance group by 1, 2),
l as (select lower(member_user_id) as user_key, point_account, sum(point_modification) as ledger from la group by 1, 2),
f as (select lower(user_id) as user_key, point_account, sum(points_expiring) as fifo from expiring group by 1, 2)
select user_key, point_account, cast(stored as decimal(18,2)) as stored, cast(ledger as decimal(18,2)) as ledger,
  cast(fifo as decimal(18,2)) as fifo, coalesce(stored = ledger, false) as ledger_matches,
  coalesce(stored = fifo, false) as fifo_matches
from s full join l using (user_key, point_account) full join f using (user_key, point_account)
"""

MEMBER_SALES_SQL = ORDER_MART_CTES + ",\n" + LOYALTY_BODY + """
, m as (
  select user_id, external_user_id,
    case when is_catering_member then 'catering' when is_individual_member then 'individual' end as program
  from members
),
pts as (select user_id, sum(current_balance) as p from balance group by 1),
sales as (
  select mapped_cust_id, sum(net_sales) as ns from orders_x
  where real_store and customer_type = 'person' and mapped_cust_id is not null group by 1
)
select program, count(*) as members, cast(coalesce(sum(pts.p), 0) as decimal(18,2)) as points,
  cast(coalesce(sum(sales.ns), 0) as decimal(18,2)) as net_sales
from m left join pts using (user_id) left join sales on sales.mapped_cust_id = try_cast(m.external_user_id as bigint)
where program is not null group by 1
"""

LOYALTY_LINK_HEALTH_SQL = ORDER_MART_CTES + """
, a as (select max(business_date) + 1 as as_of from pos_orders)
select business_date, count(*) as orders, count(loyalty_cust_id) as linked,
  count(loyalty_cust_id) / count(*) as link_share,
  business_date < any_value(as_of) and count(loyalty_cust_id) / count(*) < 0.15 as is_fault
from orders_x, a where real_store group by business_date
"""

LOYALTY_ATTRIBUTE_FEED_SQL = LOYALTY_CTES + """
, b as (select user_id, current_balance from balance where point_account = 'Individual Points'),
e as (
  select user_id, sum(points_expiring) as points from expiring, as_of
  where point_account = 'Individual Points' and expiry_date between today and last_day(today) group by 1
)
select cast(today as timestamp) as updated_at, external_user_id as external_id,
  '{"points_balance":' || cast(coalesce(b.current_balance, 0) as decimal(18,2)) || ',"points_to_expire_eom":'
    || cast(coalesce(e.points, 0) as decimal(18,2)) || ',"loyalty_user_id":' || to_json(m.user_id) || '}' as payload
from members m left join b using (user_id) left join e using (user_id), as_of where external_user_id is not null
"""
