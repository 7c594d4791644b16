"""The order mart: one row per POS order, with channel and identity.

All child tables (lines, adjustments, digital orders, ledger links) are
rolled up to the order *before* joining, so every join here is on the
order id against at most one row per order.  The rollups are hash
aggregates with map-side combine, and they leave their output hash
partitioned by order id, so the star join that follows reuses that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.functions.text import after_first, email_key, whole_word
from plateau.sources.tables import Raw

MONEY = "decimal(18,2)"


def money_sum(c) -> Column:
    """Sum of money that is 0 over nothing, kept at two decimals."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def not_flag(c: str) -> Column:
    """True only when the flag is false; a NULL flag is not false."""
    return ~F.coalesce(F.col(c), F.lit(True))


def is_live(prefix: str = "") -> Column:
    return not_flag(prefix + "is_cleared") & not_flag(prefix + "is_voided") & not_flag(prefix + "is_deleted")


def not_deleted(c: str = "is_deleted") -> Column:
    return ~F.coalesce(F.col(c), F.lit(False))


def _date_bounds(po: DataFrame, start_date=None, end_date=None) -> DataFrame:
    if start_date is not None:
        po = po.where(F.col("business_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        po = po.where(F.col("business_date") <= F.lit(end_date).cast("date"))
    return po


def order_headers(raw: Raw, start_date=None, end_date=None) -> DataFrame:
    """One header per order id: the copy with the lowest insertion job."""
    po = _date_bounds(raw.pos_orders, start_date, end_date)
    cols = [c for c in po.columns if c != "order_id"]
    return (po.groupBy("order_id")
            .agg(F.min_by(F.struct(*cols), F.col("insertion_job")).alias("h"))
            .select("order_id", "h.*"))


def order_keys(raw: Raw, start_date=None, end_date=None) -> DataFrame:
    """Store and business date of each order's lowest-job header, reading only the key columns.

    The child tables need only these two columns of the header; a narrow
    aggregate of its own lets the scan prune every other column (an
    aggregate over the whole header row cannot be pruned).
    """
    po = _date_bounds(raw.pos_orders.select("order_id", "insertion_job", "store_id", "business_date"),
                      start_date, end_date)
    return (po.groupBy("order_id")
            .agg(F.min_by(F.struct("store_id", "business_date"), F.col("insertion_job")).alias("k"))
            .select("order_id", "k.store_id", "k.business_date"))


def store_zone_fill(raw: Raw, cfg: Config = DEFAULT) -> DataFrame:
    """Stores with a missing time zone filled from their state."""
    zone_map = F.create_map(*[F.lit(x) for kv in cfg.state_zones for x in kv])
    return raw.stores.withColumn(
        "timezone_name", F.coalesce(F.col("timezone_name"), zone_map[F.col("store_state")]))


def classified_items(raw: Raw, hdr: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every POS line of the given orders with its store, menu row and kind.

    kind is fee, tip or item from the whole word in the menu name for the
    line's item at the order's store; fee wins when both appear.
    """
    menu = raw.menu.select(
        "item_id", "store_id", F.col("name").alias("menu_name"), "revenue_center",
        "menu_group", "price")
    it = raw.items_of(hdr.select("order_id", "store_id", "business_date"))
    it = it.join(menu, ["item_id", "store_id"], "left")
    kind = (F.when(whole_word(F.col("menu_name"), "fee"), "fee")
            .when(whole_word(F.col("menu_name"), "tip"), "tip")
            .otherwise("item"))
    return it.withColumn("kind", kind).withColumn("live", is_live())


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: live totals (tips included), non-tip gross, fee presence, modifier gross."""
    mod_gross = F.aggregate(
        "modifiers", F.lit(0).cast("decimal(38,2)"),
        lambda acc, m: (acc + F.coalesce(m["gross"], F.lit(0))).cast("decimal(38,2)"))
    live = F.col("live")
    return items.groupBy("order_id").agg(
        F.sum(F.when(live, F.col("gross"))).alias("_live_gross"),
        F.sum(F.when(live, F.col("net"))).alias("_live_net"),
        F.sum(F.when(live & (F.col("kind") != "tip"), F.col("gross"))).alias("_item_gross"),
        F.max(F.when(live & (F.col("kind") == "fee"), F.lit(True))).alias("_has_fee"),
        F.sum(mod_gross).alias("_mods_gross"),
    )


def adjustment_rollup(raw: Raw, orders: DataFrame) -> DataFrame:
    """Per order: summed non-deleted discount and promotion amounts (positive)."""
    adj = raw.adjustments_of(orders.select("order_id")).where(not_deleted())
    return adj.groupBy("order_id").agg(
        F.sum(F.when(F.col("kind") == "discount", F.col("amount"))).alias("_disc"),
        F.sum(F.when(F.col("kind") == "promotion", F.col("amount"))).alias("_promo"),
    )


ID_HASHES = 1 << 20


def near_orders(rows: DataFrame, orders: DataFrame | None) -> DataFrame:
    """The rows of some orders and a few others, before any shuffle; None stands for all orders.

    Orders are reduced to a hash of their id with at most ID_HASHES values, so what is broadcast stays small however many
    there are.  Rows of other orders pass where hashes agree; the join by order that follows drops them.
    """
    if orders is None:
        return rows

    def hashed(part: DataFrame) -> DataFrame:
        return part.withColumn("_id_hash", F.pmod(F.xxhash64("order_id"), F.lit(ID_HASHES)).cast("int"))

    wanted = hashed(orders.select("order_id")).select("_id_hash").distinct()
    return hashed(rows).join(F.broadcast(wanted), "_id_hash", "left_semi").drop("_id_hash")


def latest_digital(raw: Raw, orders: DataFrame | None = None) -> DataFrame:
    """Per POS order id, the digital order with the highest id; of the given orders at least."""
    d = near_orders(raw.digital_orders.where(F.col("order_id").isNotNull()), orders)
    cols = ["id", "customer_id", "is_catering", "promise_time", "source", "account_email",
            "booking_email", "order_email", "phone", "is_loyalty_user"]
    return (d.groupBy("order_id")
            .agg(F.max_by(F.struct(*cols), F.col("id")).alias("d"))
            .select("order_id", *[F.col("d." + c).alias("_dig_" + c) for c in cols]))


def loyalty_order_link(raw: Raw, cfg: Config = DEFAULT, orders: DataFrame | None = None) -> DataFrame:
    """POS orders, of the given ones at least, linked to loyalty members through ledger entries naming the order.

    The ledger key is trimmed and cast to a long; members match ignoring
    case; the newest ledger row per order wins.  All copies of a ledger row
    count, since copies can disagree about the order that they name.
    """
    led = (raw.point_ledger
           .select(F.trim("pos_transaction_key").try_cast("bigint").alias("order_id"),
                   F.lower("user_id").alias("user_key"), "last_updated_at", "point_transaction_id")
           .where(F.col("order_id").isNotNull()))
    mem = member_identity(raw, cfg)
    linked = near_orders(led, orders).join(mem, "user_key")
    return (linked.groupBy("order_id")
            .agg(F.max_by(F.struct("loyalty_user_id", "loyalty_cust_id", "loyalty_email"),
                          F.struct("last_updated_at", "point_transaction_id", "loyalty_user_id")).alias("m"))
            .select("order_id", "m.*"))


def newest_mapping(mappings: Column) -> Column:
    """The newest entry of a mappings list: latest updated_at, then highest id text."""
    keyed = F.transform(mappings, lambda m: F.struct(
        m["updated_at"].alias("updated_at"), m["external_user_id"].alias("external_user_id")))
    return F.sort_array(keyed, asc=False)[0]


def member_identity(raw: Raw, cfg: Config = DEFAULT) -> DataFrame:
    """Per loyalty member: case-folded key, stored id, numeric external id and email."""
    m = raw.loyalty_members
    prefix = cfg.catering_email_prefix
    email = F.lower(F.trim("email"))
    email = F.when(email.startswith(prefix), F.expr(f"substr(lower(trim(email)), {len(prefix) + 1})")).otherwise(email)
    newest = F.when(F.size("mappings") > 0, newest_mapping(F.col("mappings"))["external_user_id"])
    return m.select(
        F.lower("user_id").alias("user_key"),
        F.col("user_id").alias("loyalty_user_id"),
        newest.try_cast("bigint").alias("loyalty_cust_id"),
        email.alias("loyalty_email"),
    ).dropDuplicates(["user_key"])


class OrderBuild:
    """Lazily assembled order mart with its channel and identity columns.

    `money` is the star join of the rolled-up children; the channel and
    identity shapes add their own joins on top, so a job that needs only
    money columns never pays for the loyalty or store joins.
    """

    MART_COLUMNS = [
        "order_id", "digital_order_id", "business_date", "store_id", "gross_sales",
        "item_gross_sales", "mods_gross_sales", "discount_amount", "promotions_amount",
        "total_discount_amount", "net_sales", "has_order_items",
    ]
    CHANNEL_COLUMNS = [
        "order_id", "is_catering", "destination", "revenue_category", "order_source",
        "order_datetime_local", "order_timestamp_utc",
    ]
    IDENTITY_COLUMNS = [
        "order_id", "mapped_cust_id", "loyalty_cust_id", "mapped_email", "mapped_email_domain",
        "is_guest_order", "in_store_scan", "customer_type",
    ]

    def __init__(self, raw: Raw, start_date=None, cfg: Config = DEFAULT, stores: DataFrame | None = None,
                 end_date=None):
        self.raw = raw
        self.start_date = start_date
        self.end_date = end_date
        self.cfg = cfg
        self._stores = stores

    @cached_property
    def headers(self) -> DataFrame:
        return order_headers(self.raw, self.start_date, self.end_date)

    @cached_property
    def keys(self) -> DataFrame:
        return order_keys(self.raw, self.start_date, self.end_date)

    @cached_property
    def wanted(self) -> DataFrame | None:
        """Ids of the orders in the date range; None without one."""
        if self.start_date is None and self.end_date is None:
            return None
        return _date_bounds(self.raw.pos_orders.select("order_id", "business_date"), self.start_date, self.end_date)

    @cached_property
    def items(self) -> DataFrame:
        return classified_items(self.raw, self.keys, self.cfg)

    @cached_property
    def stores(self) -> DataFrame:
        return self._stores if self._stores is not None else store_zone_fill(self.raw, self.cfg)

    @cached_property
    def money(self) -> DataFrame:
        """Order money columns (the published mart) plus private context columns."""
        h = self.headers
        o = (h.join(item_rollup(self.items), "order_id", "left")
              .join(adjustment_rollup(self.raw, self.keys), "order_id", "left")
              .join(latest_digital(self.raw, self.wanted), "order_id", "left"))
        sellable = (F.coalesce(F.col("_live_gross"), F.lit(0)) > 0) | (F.coalesce(F.col("_live_net"), F.lit(0)) > 0)

        def on_sellable(c):
            return F.when(sellable, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast(MONEY)

        o = (o.withColumn("has_order_items", sellable)
              .withColumn("item_gross_sales", on_sellable(F.col("_item_gross")))
              .withColumn("mods_gross_sales", on_sellable(F.col("_mods_gross")))
              .withColumn("discount_amount", on_sellable(-F.col("_disc")))
              .withColumn("promotions_amount", on_sellable(-F.col("_promo")))
              .withColumn("total_discount_amount", (F.col("discount_amount") + F.col("promotions_amount")).cast(MONEY))
              .withColumn("net_sales", (F.col("gross_sales") + F.col("total_discount_amount")).cast(MONEY))
              .withColumn("digital_order_id", F.col("_dig_id")))
        return o

    @cached_property
    def mart(self) -> DataFrame:
        return self.money.select(*self.MART_COLUMNS)

    def _channel_cols(self, o: DataFrame) -> DataFrame:
        cfg = self.cfg
        s = self.stores.select("store_id", F.col("store_type").alias("_store_type"),
                               F.col("timezone_name").alias("_tz"), F.col("store_state"),
                               F.col("store_name"))
        o = o.join(s, "store_id", "left")
        dest = F.col("destination")
        truck = F.coalesce(F.col("_store_type") == cfg.catering_store_type, F.lit(False))
        is_catering = (F.coalesce(F.lower(dest).contains("cater"), F.lit(False)) | truck
                       | F.coalesce(F.col("_dig_is_catering"), F.lit(False)))
        destination = (F.when(truck & F.coalesce(F.col("_has_fee"), F.lit(False)), cfg.catering_delivery_destination)
                       .when(truck, cfg.catering_takeout_destination)
                       .otherwise(dest))
        published = F.col("destination_out")
        revenue = (F.when(F.col("is_catering"), "Catering")
                   .when(published.isin(*cfg.digital_destinations), "Digital")
                   .when(published.isin(*cfg.fundraiser_destinations), "Fundraiser")
                   .when(published.isin(*cfg.instore_destinations), "In-Store")
                   .when(published.isin(*cfg.third_party_destinations), "Third_Party")
                   .otherwise("Other"))
        src = F.col("_dig_source")
        rename = F.create_map(*[F.lit(x) for kv in cfg.order_source_renames for x in kv])
        order_source = F.when(F.col("_dig_id").isNotNull(), F.coalesce(rename[src], src))
        t0 = F.coalesce(F.col("closed_time"), F.col("opened_time"))
        local = (F.when(F.to_date(t0) > F.col("business_date"),
                        F.coalesce(F.col("_dig_promise_time"), F.col("opened_time"),
                                   F.col("business_date").cast("timestamp_ntz")))
                 .otherwise(t0))
        return (o.withColumn("is_catering", is_catering)
                 .withColumn("destination_out", destination)
                 .withColumn("revenue_category", revenue)
                 .withColumn("order_source", order_source)
                 .withColumn("order_datetime_local", local)
                 .withColumn("order_timestamp_utc", local_to_utc(F.col("order_datetime_local"), F.col("_tz"))))

    @cached_property
    def with_channel(self) -> DataFrame:
        """Mart columns plus channel columns and the store's type and state."""
        o = self._channel_cols(self.money)
        return o.select(*self.MART_COLUMNS, *[c for c in self.CHANNEL_COLUMNS if c not in ("order_id", "destination")],
                        F.col("destination_out").alias("destination"),
                        F.col("_store_type").alias("store_type"), "store_state", "store_name",
                        "_has_fee", "_dig_id")

    def _identity_cols(self, o: DataFrame) -> DataFrame:
        cfg = self.cfg
        link = loyalty_order_link(self.raw, cfg, self.wanted)
        o = o.join(link, "order_id", "left")
        account = F.when(F.col("_dig_account_email") != "nan", F.col("_dig_account_email"))
        digital_email = F.coalesce(account, F.col("_dig_booking_email"), F.col("_dig_order_email"))
        email = email_key(F.coalesce(digital_email, F.col("loyalty_email")))
        src = F.col("_dig_source")
        staff = F.lit(False)
        dig_email_l = email_key(digital_email)
        for dom in cfg.staff_domains:
            staff = staff | F.coalesce(dig_email_l.endswith(dom.lower()), F.lit(False))
        cust = F.coalesce(F.col("_dig_customer_id"), F.col("loyalty_cust_id"))
        ctype = (F.when(cust.isNull(), F.lit(None).cast("string"))
                 .when(src.isin(*cfg.kiosk_sources), "kiosk")
                 .when(src.isin(*cfg.aggregator_sources), "aggregator")
                 .when(staff, "internal")
                 .otherwise("person"))
        guest = (F.coalesce(F.col("_dig_is_loyalty_user") == F.lit(False), F.lit(False))
                 & F.coalesce(F.lower(src).isin(*cfg.guest_sources), F.lit(False)))
        return (o.withColumn("mapped_cust_id", cust)
                 .withColumn("mapped_email", email)
                 .withColumn("mapped_email_domain", after_first(F.col("mapped_email"), "@"))
                 .withColumn("is_guest_order", guest)
                 .withColumn("in_store_scan", F.col("loyalty_user_id").isNotNull() & F.col("_dig_id").isNull())
                 .withColumn("customer_type", ctype))

    @cached_property
    def with_identity(self) -> DataFrame:
        o = self._identity_cols(self.money)
        return o.select(*self.MART_COLUMNS, *self.IDENTITY_COLUMNS[1:], "loyalty_user_id", "_dig_phone", "_dig_id",
                        "_dig_source", "_dig_booking_email", "_dig_order_email")

    @cached_property
    def full(self) -> DataFrame:
        """Mart, channel and identity columns together."""
        o = self._identity_cols(self._channel_cols(self.money))
        return o.select(*self.MART_COLUMNS,
                        *[c for c in self.CHANNEL_COLUMNS if c not in ("order_id", "destination")],
                        F.col("destination_out").alias("destination"),
                        *self.IDENTITY_COLUMNS[1:],
                        F.col("_store_type").alias("store_type"), "store_state", "store_name",
                        "loyalty_user_id", "_has_fee", "_dig_id", "_dig_customer_id", "_dig_phone", "_dig_source",
                        "_dig_booking_email", "_dig_order_email")

    @cached_property
    def channel(self) -> DataFrame:
        return self.with_channel.select(*self.CHANNEL_COLUMNS)

    @cached_property
    def identity(self) -> DataFrame:
        return self.with_identity.select(*self.IDENTITY_COLUMNS)


def local_to_utc(local: Column, zone: Column) -> Column:
    """Read a local wall time in a zone; NULL zone gives NULL.

    A wall time inside a spring-forward gap moves forward by the gap; a
    repeated one takes the earlier instant.  The session zone is UTC, so
    the UTC wall time casts straight to the instant.
    """
    return F.when(zone.isNotNull(), F.convert_timezone(zone, F.lit("UTC"), local).cast("timestamp"))


# Reference SQL (DuckDB) for the order mart with channel and identity
# columns, as a chain of CTEs ending in `orders_full`.  Tests compare the
# DataFrame build with it; report queries append their own SELECT.
ORDER_MART_CTES = r"""
with hdr as (
  select * exclude (rn) from (
    select *, row_number() over (partition by order_id order by insertion_job) as rn from pos_orders) where rn = 1
),
menu as (
  select * exclude (rn) from (
    select *, row_number() over (partition by item_id, store_id order by name) as rn from menu_items) where rn = 1
),
items as (
  select * exclude (rn) from (select *, row_number() over (partition by id order by order_id) as rn from pos_items) where rn = 1
),
adj as (
  select * exclude (rn) from (select *, row_number() over (partition by id order by order_id) as rn from pos_adjustments) where rn = 1
),
zone_map(state, zone) as (values
  ('CO','America/Denver'),('UT','America/Denver'),('NM','America/Denver'),('WY','America/Denver'),
  ('AZ','America/Phoenix'),('TX','America/Chicago'),('KS','America/Chicago'),('NE','America/Chicago'),
  ('OK','America/Chicago'),('MO','America/Chicago'),('ID','America/Boise'),('NV','America/Los_Angeles')
),
stores_f as (
  select s.* exclude (timezone_name), coalesce(s.timezone_name, z.zone) as timezone_name
  from stores s left join zone_map z on z.state = s.store_state
),
cls as (
  select i.*, h.store_id, h.business_date, m.name as menu_name, m.revenue_center, m.menu_group, m.price,
    case when coalesce(regexp_matches(m.name, '(?i)\bfee\b'), false) then 'fee'
         when coalesce(regexp_matches(m.name, '(?i)\btip\b'), false) then 'tip' else 'item' end as kind,
    (not coalesce(i.is_cleared, true)) and (not coalesce(i.is_voided, true)) and (not coalesce(i.is_deleted, true)) as live
  from items i join hdr h on h.order_id = i.order_id
  left join menu m on m.item_id = i.item_id and m.store_id = h.store_id
),
item_roll as (
  select order_id,
    sum(case when live then gross end) as live_gross,
    sum(case when live then net end) as live_net,
    sum(case when live and kind <> 'tip' then gross end) as item_gross,
    bool_or(live and kind = 'fee') as has_fee,
    sum(coalesce(list_sum([coalesce(x.gross, 0) for x in modifiers]), 0)) as mods_gross
  from cls group by order_id
),
adj_roll as (
  select order_id,
    sum(case when kind = 'discount' then amount end) as disc,
    sum(case when kind = 'promotion' then amount end) as promo
  from adj where not coalesce(is_deleted, false) group by order_id
),
dig as (
  select * exclude (rn) from (
    select *, row_number() over (partition by order_id order by id desc) as rn
    from digital_orders where order_id is not null) where rn = 1
),
mem as (
  select lower(user_id) as user_key, user_id as loyalty_user_id,
    try_cast((select m.external_user_id from unnest(mappings) as t(m)
              order by m.updated_at desc nulls last, m.external_user_id desc nulls last limit 1) as bigint) as loyalty_cust_id,
    case when starts_with(lower(trim(email)), 'cater_') then substr(lower(trim(email)), 7) else lower(trim(email)) end as loyalty_email
  from loyalty_members
),
link as (
  select * exclude (rn) from (
    select try_cast(trim(l.pos_transaction_key) as bigint) as order_id, m.loyalty_user_id, m.loyalty_cust_id, m.loyalty_email,
      row_number() over (partition by try_cast(trim(l.pos_transaction_key) as bigint)
                         order by l.last_updated_at desc, l.point_transaction_id desc, m.loyalty_user_id desc) as rn
    from point_ledger l join mem m on m.user_key = lower(l.user_id)
    where try_cast(trim(l.pos_transaction_key) as bigint) is not null) where rn = 1
),
money as (
  select h.*,
    (coalesce(ir.live_gross, 0) > 0 or coalesce(ir.live_net, 0) > 0) as has_order_items,
    ir.has_fee, d.id as digital_order_id, d.customer_id as dig_customer_id, d.is_catering as dig_is_catering,
    d.promise_time as dig_promise_time, d.source as dig_source, d.account_email, d.booking_email, d.order_email,
    d.phone as dig_phone, d.is_loyalty_user,
    ir.item_gross, ir.mods_gross, ar.disc, ar.promo
  from hdr h left join item_roll ir on ir.order_id = h.order_id
  left join adj_roll ar on ar.order_id = h.order_id
  left join dig d on d.order_id = h.order_id
),
mart as (
  select *,
    cast(case when has_order_items then coalesce(item_gross, 0) else 0 end as decimal(18,2)) as item_gross_sales,
    cast(case when has_order_items then coalesce(mods_gross, 0) else 0 end as decimal(18,2)) as mods_gross_sales,
    cast(case when has_order_items then -coalesce(disc, 0) else 0 end as decimal(18,2)) as discount_amount,
    cast(case when has_order_items then -coalesce(promo, 0) else 0 end as decimal(18,2)) as promotions_amount
  from money
),
orders_full as (
  select m.order_id, m.digital_order_id, m.business_date, m.store_id, m.gross_sales, m.item_gross_sales, m.mods_gross_sales,
    m.discount_amount, m.promotions_amount,
    cast(m.discount_amount + m.promotions_amount as decimal(18,2)) as total_discount_amount,
    cast(m.gross_sales + m.discount_amount + m.promotions_amount as decimal(18,2)) as net_sales,
    m.has_order_items,
    (coalesce(lower(m.destination) like '%cater%', false) or coalesce(s.store_type = 'catering_truck', false)
      or coalesce(m.dig_is_catering, false)) as is_catering,
    case when s.store_type = 'catering_truck' and coalesce(m.has_fee, false) then 'Catering Delivery'
         when s.store_type = 'catering_truck' then 'Catering Takeout' else m.destination end as destination,
    s.store_type, s.store_state, s.store_name, s.timezone_name,
    case when m.digital_order_id is null then null
         when m.dig_source = 'CallCenter' then 'Operator' when m.dig_source = 'mobile_source' then 'iOS'
         when m.dig_source = 'mobile_web_source' then 'Mobile Web' when m.dig_source = 'web_source' then 'Web'
         when m.dig_source in ('ThirdParty', 'Third Party Integration') then 'Integration' else m.dig_source end as order_source,
    case when cast(coalesce(m.closed_time, m.opened_time) as date) > m.business_date
         then coalesce(m.dig_promise_time, m.opened_time, cast(m.business_date as timestamp))
         else coalesce(m.closed_time, m.opened_time) end as order_datetime_local,
    coalesce(m.dig_customer_id, l.loyalty_cust_id) as mapped_cust_id,
    l.loyalty_cust_id, l.loyalty_user_id,
    lower(trim(coalesce(case when m.account_email <> 'nan' then m.account_email end, m.booking_email, m.order_email, l.loyalty_email))) as mapped_email,
    (coalesce(m.is_loyalty_user = false, false) and coalesce(lower(m.dig_source) in ('web_source','mobile_source','mobile_web_source','ios','android'), false)) as is_guest_order,
    (l.loyalty_user_id is not null and m.digital_order_id is null) as in_store_scan,
    case when coalesce(m.dig_customer_id, l.loyalty_cust_id) is null then null
         when m.dig_source = 'kiosk' then 'kiosk'
         when m.dig_source in ('ThirdParty', 'Third Party Integration') then 'aggregator'
         else 'person' end as customer_type,
    m.dig_phone, m.dig_source, m.booking_email as dig_booking_email, m.order_email as dig_order_email
  from mart m left join stores_f s on s.store_id = m.store_id
  left join link l on l.order_id = m.order_id
),
orders_x as (
  select *,
    case when strpos(mapped_email, '@') > 0 then substr(mapped_email, strpos(mapped_email, '@') + 1) end as mapped_email_domain,
    case when timezone_name is not null then timezone(timezone_name, order_datetime_local) end as order_timestamp_utc,
    (store_type <> 'test') as real_store,
    case when is_catering then 'Catering'
         when destination in ('Online Takeout', 'Curbside', 'House Delivery') then 'Digital'
         when destination in ('Fundraiser') then 'Fundraiser'
         when destination in ('Dine In', 'Takeout', 'Drive Thru', 'Kiosk To Go', 'Call in Takeout') then 'In-Store'
         when destination in ('Partner Delivery A', 'Partner Delivery B') then 'Third_Party'
         else 'Other' end as revenue_category
  from orders_full
)
"""


# Reference SQL (DuckDB) for the three order marts, over the CTE chain above.
ORDER_MART_SQL = ORDER_MART_CTES + """
select order_id, digital_order_id, business_date, store_id, gross_sales, item_gross_sales, mods_gross_sales,
  discount_amount, promotions_amount, total_discount_amount, net_sales, has_order_items from orders_x
"""

ORDER_CHANNEL_SQL = ORDER_MART_CTES + """
select order_id, is_catering, destination, revenue_category, order_source, order_datetime_local, order_timestamp_utc
from orders_x
"""

ORDER_IDENTITY_SQL = ORDER_MART_CTES + """
select order_id, mapped_cust_id, loyalty_cust_id, mapped_email, mapped_email_domain, is_guest_order,
  in_store_scan, customer_type from orders_x
"""
