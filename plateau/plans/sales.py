"""Order marts and the sales, menu and discount reports built on them.

Every job takes the raw folder and optional business-date bounds.  The
bounds are plain literals on `business_date`, so they are pushed into the
header scan (and prune partitions on a date-partitioned mart); child
tables are reduced to in-window orders by the header join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.operators.discounts import DETAIL_AMOUNT, DETAIL_COLUMNS, DETAIL_CTES, discount_detail, payment_tender
from plateau.operators.lines import LINE_CTES, merchandise_lines as _merch, sale_shape as _shape
from plateau.operators.orders import MONEY, ORDER_MART_CTES, order_keys, loyalty_order_link as _link
from plateau.operators.orders import store_zone_fill as _zones
from plateau.plans.common import RATE, Builds, ratio
from plateau.sources.tables import date_range


# Marts -------------------------------------------------------------------

def order_mart_build(spark: SparkSession, root: str, start_date=None, cfg: Config = DEFAULT) -> DataFrame:
    """One row per POS order from start_date on with its money columns."""
    return Builds(spark, root, start_date, cfg).ob.mart


def order_channel_build(spark: SparkSession, root: str, start_date=None, cfg: Config = DEFAULT) -> DataFrame:
    """Catering flag, destination, revenue category, order source and order times per order."""
    return Builds(spark, root, start_date, cfg).ob.channel


def order_identity_build(spark: SparkSession, root: str, start_date=None, cfg: Config = DEFAULT) -> DataFrame:
    """Customer id, email, guest and scan flags and customer type per order."""
    return Builds(spark, root, start_date, cfg).ob.identity


def loyalty_order_link(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """POS orders linked to loyalty members through ledger rows naming the order."""
    b = Builds(spark, root, cfg=cfg)
    return _link(b.raw, cfg).select("order_id", "loyalty_user_id", "loyalty_cust_id", "loyalty_email")


def store_zone_fill(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Store time zones, filled from the state where the feed has none."""
    return _zones(Builds(spark, root, cfg=cfg).raw, cfg).select("store_id", "timezone_name")


def order_lines_build(spark: SparkSession, root: str, start_date=None, cfg: Config = DEFAULT) -> DataFrame:
    """The line mart of the orders from start_date on."""
    return Builds(spark, root, start_date, cfg).lb.mart


def combo_composition(spark: SparkSession, root: str, start_date=None, cfg: Config = DEFAULT) -> DataFrame:
    """Each non-catering combo named by its sorted distinct entree centres."""
    return Builds(spark, root, start_date, cfg).lb.combo_composition()


def merchandise_lines(spark: SparkSession, root: str, start_date=None, cfg: Config = DEFAULT) -> DataFrame:
    """Line mart rows without discount and promotion lines."""
    lines = Builds(spark, root, start_date, cfg).lb.full
    return _merch(lines).select("order_id", "line_item_type", "order_item_id", "item_id_seq_num",
                                "item_name", "amount")


def sale_shape(spark: SparkSession, root: str, start_date=None, cfg: Config = DEFAULT) -> DataFrame:
    """How each item line was sold: combo part, alone, combo slot or catering box."""
    return _shape(Builds(spark, root, start_date, cfg).lb.full, cfg)


def discount_detail_build(spark: SparkSession, root: str, start_date=None, cfg: Config = DEFAULT) -> DataFrame:
    """Discount and promotion lines, online discounts split over their components."""
    return discount_detail(Builds(spark, root, start_date, cfg).lb).select(*DETAIL_COLUMNS)


def payment_tender_build(spark: SparkSession, root: str, start_date=None, cfg: Config = DEFAULT) -> DataFrame:
    """One tender label and the POS paid amount per order."""
    return payment_tender(Builds(spark, root, start_date, cfg).ob, cfg)


# Sales reports -----------------------------------------------------------

def sales_summary(spark: SparkSession, root: str, start=None, end=None, by: str = "revenue_category",
                  cfg: Config = DEFAULT) -> DataFrame:
    """Net and gross sales, orders and average check per business day and breakout.

    `by` is revenue_category (default), destination, order_source, store_id or store_state.
    """
    o = Builds(spark, root, start, cfg, end_date=end).report_orders(start, end)
    return (o.groupBy("business_date", by)
            .agg(F.count("*").alias("orders"),
                 F.sum("net_sales").cast(MONEY).alias("net_sales"),
                 F.sum("gross_sales").cast(MONEY).alias("gross_sales"))
            .withColumn("avg_check", ratio(F.col("net_sales"), F.col("orders"), RATE)))


def tender_mix(spark: SparkSession, root: str, start=None, end=None, bucket_split: bool = False,
               cfg: Config = DEFAULT) -> DataFrame:
    """Orders and net sales per tender label; multi-tender labels optionally bucketed as split."""
    b = Builds(spark, root, start, cfg, end_date=end)
    o = b.report_orders(start, end).select("order_id", "net_sales")
    t = payment_tender(b.ob, cfg).select("order_id", "tender_label")
    label = F.col("tender_label")
    if bucket_split:
        label = F.when(label.contains(", "), "split").otherwise(label)
    return (o.join(t, "order_id", "left").groupBy(label.alias("tender_label"))
            .agg(F.count("*").alias("orders"), F.sum("net_sales").cast(MONEY).alias("net_sales")))


def item_sales(spark: SparkSession, root: str, start=None, end=None, catering: str = "include",
               combos: str = "include", cfg: Config = DEFAULT) -> DataFrame:
    """Units, orders, gross and net per business day and item name for item lines."""
    b = Builds(spark, root, start, cfg, end_date=end)
    lines = b.real_lines(start, end).where(F.col("line_item_type") == "item")
    if catering != "include":
        cat = b.ob.with_channel.select("order_id", "is_catering")
        lines = lines.join(cat, "order_id")
        lines = lines.where(F.col("is_catering") if catering == "only" else ~F.col("is_catering"))
    if combos == "exclude":
        lines = lines.where(F.col("composite_item_id").isNull())
    return lines.groupBy("business_date", "item_name").agg(
        F.sum("qty").cast("bigint").alias("units"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("item_gross_sales").cast(MONEY).alias("gross_sales"),
        F.sum("pos_net").cast(MONEY).alias("net_sales"))


def combo_mix(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Distinct combos sold per composition."""
    b = Builds(spark, root, start, cfg, end_date=end)
    ch = b.report_orders(start, end)
    comp = b.lb.combo_composition(ch)
    return comp.groupBy("composition").agg(F.countDistinct("combo_key").alias("combos"))


def modification_rate(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Share of digital-order item lines carrying a No, Add, Substitute or Extra modifier."""
    b = Builds(spark, root, start, cfg, end_date=end)
    dig = b.ob.money.where(F.col("digital_order_id").isNotNull()).select("order_id")
    items = (b.real_lines(start, end).where(F.col("line_item_type") == "item")
             .join(dig, "order_id", "left_semi")
             .select("order_id", "order_item_id", "item_name"))
    code = F.lower(F.trim(F.col("description")))
    changed = F.lit(False)
    for p in cfg.modification_prefixes:
        changed = changed | code.startswith(p)
    mods = (b.lb.full.where((F.col("line_item_type") == "modifier") & changed)
            .select("order_id", "order_item_id").distinct().withColumn("_mod", F.lit(True)))
    j = items.join(mods, ["order_id", "order_item_id"], "left")
    return j.groupBy("item_name").agg(
        F.count("*").alias("item_lines"),
        F.count("_mod").alias("modified_lines")).withColumn(
        "modification_rate", ratio(F.col("modified_lines"), F.col("item_lines")))


def giveaway_programs(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Lines and amount per promotion name and per discount program name."""
    b = Builds(spark, root, start, cfg, end_date=end)
    lines = (b.real_lines(start, end).where(F.col("line_item_type").isin("promotion", "discount"))
             .select("line_item_type", "program_id", "store_id", F.trim("description").alias("name"), "amount"))
    # Most frequent non-NULL name per promotion program and store (ties: smallest).
    # All dates count, so that a line keeps its name whatever range is asked for.
    stores = order_keys(b.raw).select("order_id", "store_id")
    promo = b.raw.adjustments_of(stores).where(F.col("kind") == "promotion").select(
        "store_id", "program_id", F.trim("name").alias("name")).where(F.col("name").isNotNull())
    freq = (promo.groupBy("program_id", "store_id", "name").count()
            .groupBy("program_id", "store_id")
            .agg(F.min_by("name", F.struct((-F.col("count")).alias("c"), F.col("name").alias("n"))).alias("_top")))
    lines = lines.join(freq, ["program_id", "store_id"], "left")
    name = F.when((F.col("line_item_type") == "promotion") & F.col("name").isNull(), F.col("_top")).otherwise(F.col("name"))
    return (lines.groupBy("line_item_type", name.alias("name"))
            .agg(F.count("*").alias("lines"), F.sum("amount").cast(MONEY).alias("amount")))


def top_items(spark: SparkSession, root: str, start=None, end=None, k: int = 25, cfg: Config = DEFAULT) -> DataFrame:
    """The k entree item-and-size pairs with the highest quantity."""
    b = Builds(spark, root, start, cfg, end_date=end)
    lines = b.real_lines(start, end).where(
        (F.col("line_item_type") == "item") & F.col("revenue_center").isin(*cfg.entree_centers))
    g = lines.groupBy("item_name", "item_size").agg(
        F.sum("qty").cast("bigint").alias("qty"), F.countDistinct("order_id").alias("orders"),
        F.sum("item_gross_sales").cast(MONEY).alias("gross_sales"))
    # A global top-k: Spark plans orderBy + limit as TakeOrderedAndProject,
    # a per-partition top-k merged on one task, which never sorts the input.
    top = g.orderBy(F.col("qty").desc(), F.col("item_name").asc_nulls_first(),
                    F.col("item_size").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("qty").desc(), F.col("item_name").asc_nulls_first(), F.col("item_size").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_name", "item_size", "qty",
                      "orders", "gross_sales")


def find_items(spark: SparkSession, root: str, fragment: str = "soup", start=None, end=None,
               cfg: Config = DEFAULT) -> DataFrame:
    """Item names containing a fragment, ignoring case, by gross sales."""
    b = Builds(spark, root, start, cfg, end_date=end)
    lines = b.real_lines(start, end).where(
        (F.col("line_item_type") == "item") & F.lower("item_name").contains(fragment.lower()))
    return (lines.groupBy("item_name").agg(
        F.count("*").alias("lines"), F.sum("qty").cast("bigint").alias("units"),
        F.sum("item_gross_sales").cast(MONEY).alias("gross_sales"))
        .orderBy(F.col("gross_sales").desc(), F.col("item_name")))


# Discount reports --------------------------------------------------------

def _detail(spark, root, start, end, cfg) -> DataFrame:
    b = Builds(spark, root, start, cfg, end_date=end)
    return date_range(discount_detail(b.lb), "business_date", start, end)


def discount_summary(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Distinct orders, discount amount and points by discount type and origin."""
    d = _detail(spark, root, start, end, cfg)
    return d.groupBy("discount_type", "discount_origin").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("discount_amount").cast(DETAIL_AMOUNT).alias("discount_amount"),
        F.sum("points").cast("bigint").alias("points"))


def employee_meals(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Daily orders with a staff-meal discount and the discount cost."""
    d = _detail(spark, root, start, end, cfg).where(F.col("is_employee_meal_discount"))
    return d.groupBy("business_date").agg(
        F.countDistinct("order_id").alias("orders"),
        (-F.sum("discount_amount")).cast(DETAIL_AMOUNT).alias("cost"))


def earned_vs_given(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Earned loyalty redemptions against everything given away, per day."""
    d = _detail(spark, root, start, end, cfg)
    bucket = F.when(F.col("discount_type").isin("reward", "points"), "earned").otherwise("given")
    return d.groupBy("business_date", bucket.alias("bucket")).agg(
        F.countDistinct("order_id").alias("orders"),
        (-F.sum("discount_amount")).cast(DETAIL_AMOUNT).alias("amount"))


def discount_rate(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Discounts beside net sales per revenue category, discounts rolled up to the order first."""
    b = Builds(spark, root, start, cfg, end_date=end)
    o = b.report_orders(start, end).select("order_id", "revenue_category", "net_sales")
    per_order = (discount_detail(b.lb).groupBy("order_id")
                 .agg((-F.sum("discount_amount")).alias("_disc")))
    j = o.join(per_order, "order_id", "left")
    g = j.groupBy("revenue_category").agg(
        F.count("*").alias("orders"), F.sum("net_sales").cast(MONEY).alias("net_sales"),
        F.sum(F.coalesce(F.col("_disc"), F.lit(0))).cast(DETAIL_AMOUNT).alias("discount"))
    den = F.col("net_sales") + F.col("discount")
    return g.withColumn("discount_rate", F.when(den != 0, ratio(F.col("discount"), den)))


def employee_flag_gaps(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Unflagged discount rows whose name looks like a staff meal or a comp, by cause."""
    d = _detail(spark, root, start, end, cfg).where(~F.col("is_employee_meal_discount"))
    n = F.lower(F.col("discount_name"))
    looks = F.lit(False)
    for w in ("meal", "staff", "crew", "manager", "comp"):
        looks = looks | n.contains(w)
    d = d.where(F.coalesce(looks, F.lit(False)))
    cause = F.when(n.contains("manager") | n.contains("comp"), "manager_comp").otherwise("name_pattern")
    return d.groupBy(cause.alias("cause"), "discount_name").agg(
        F.count("*").alias("rows"), F.countDistinct("order_id").alias("orders"),
        F.sum("discount_amount").cast(DETAIL_AMOUNT).alias("amount"))


def discount_error_health(spark: SparkSession, root: str, start=None, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Daily unclassified online discounts; more than one on a closed day is a fault."""
    b = Builds(spark, root, start, cfg)
    a = b.as_of(as_of)
    d = date_range(discount_detail(b.lb), "business_date", start, None).where(F.col("discount_origin") == "online")
    g = d.groupBy("business_date").agg(
        F.count("*").alias("online_rows"),
        F.count_if(F.col("discount_type") == "Error").alias("error_rows"))
    return (g.withColumn("error_share", ratio(F.col("error_rows"), F.col("online_rows")))
             .withColumn("is_fault", (F.col("business_date") < F.lit(a)) & (F.col("error_rows") > 1)))


def offer_resolution_drift(spark: SparkSession, root: str, narrow_start=None, wide_start=None,
                           cfg: Config = DEFAULT) -> DataFrame:
    """Daily NULL-offer counts of a narrow and a wide discount reload, which must agree."""
    raw_b = Builds(spark, root, cfg=cfg)
    if narrow_start is None:
        last = raw_b.raw.latest_business_date()
        narrow_start = last.replace(day=1) if last else None
    if wide_start is None and narrow_start is not None:
        wide_start = narrow_start - dt.timedelta(days=120)

    def counts(s, name):
        d = discount_detail(Builds(spark, root, s, cfg).lb)
        d = date_range(d, "business_date", narrow_start, None)
        return d.groupBy("business_date").agg(F.count_if(
            F.col("discount_type").isin("reward", "offer") & F.col("root_offer_id").isNull()).alias(name))

    return offer_drift(counts(narrow_start, "null_offer_narrow"), counts(wide_start, "null_offer_wide"))


def offer_drift(narrow: DataFrame, wide: DataFrame) -> DataFrame:
    """Both daily NULL-offer counts, and whether they differ."""
    j = narrow.join(wide, "business_date", "full")
    return j.select("business_date",
                    F.coalesce("null_offer_narrow", F.lit(0)).cast("bigint").alias("null_offer_narrow"),
                    F.coalesce("null_offer_wide", F.lit(0)).cast("bigint").alias("null_offer_wide")).withColumn(
        "drifted", F.col("null_offer_narrow") != F.col("null_offer_wide"))


# Reconciliations ---------------------------------------------------------

def reconcile_lines(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Orders whose header gross, discounts or promotions differ from their lines by over half a cent."""
    b = Builds(spark, root, start, cfg, end_date=end)
    return line_differences(date_range(b.ob.mart, "business_date", start, end), b.lb.full)


def line_differences(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with items whose mart row and lines differ; an order without lines counts as 0 there."""
    t = F.col("line_item_type")
    sums = lines.groupBy("order_id").agg(
        F.sum(F.when(t.isin("item", "fee", "modifier"), F.col("item_gross_sales"))).alias("lg"),
        F.sum(F.when(t == "discount", F.col("amount"))).alias("ld"),
        F.sum(F.when(t == "promotion", F.col("amount"))).alias("lp"))
    j = orders.where(F.col("has_order_items")).join(sums, "order_id", "left")
    j = j.select("order_id", "gross_sales",
                 F.coalesce("lg", F.lit(0)).cast(MONEY).alias("line_gross"), "discount_amount",
                 F.coalesce("ld", F.lit(0)).cast(MONEY).alias("line_discounts"), "promotions_amount",
                 F.coalesce("lp", F.lit(0)).cast(MONEY).alias("line_promotions"))
    off = ((F.abs(F.col("gross_sales") - F.col("line_gross")) > 0.005)
           | (F.abs(F.col("discount_amount") - F.col("line_discounts")) > 0.005)
           | (F.abs(F.col("promotions_amount") - F.col("line_promotions")) > 0.005))
    return j.where(off)


def reconcile_discount_total(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Prorated discount detail against the discount and promotion lines, and NULL types."""
    b = Builds(spark, root, start, cfg, end_date=end)
    # Both sides stacked into one aggregate: one pass, no join.
    d = date_range(discount_detail(b.lb), "business_date", start, end).select(
        F.col("discount_amount").alias("_d"), F.lit(None).cast(MONEY).alias("_l"),
        F.col("discount_type").isNull().alias("_null_type"))
    l_ = b.real_lines(start, end).where(F.col("line_item_type").isin("discount", "promotion")).select(
        F.lit(None).cast(DETAIL_AMOUNT).alias("_d"), F.col("amount").alias("_l"), F.lit(False).alias("_null_type"))
    g = d.unionByName(l_).agg(
        F.round(F.coalesce(F.sum("_d"), F.lit(0)), 2).cast(MONEY).alias("detail_total"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast(MONEY).alias("line_total"),
        F.count_if("_null_type").alias("null_types"))
    return g.withColumn("passes", (F.col("detail_total") == F.col("line_total")) & (F.col("null_types") == 0))


def reconcile_order_discounts(spark: SparkSession, root: str, start=None, as_of=None, cfg: Config = DEFAULT) -> DataFrame:
    """Orders whose discount total differs between the order mart and the discount detail."""
    b = Builds(spark, root, start, cfg)
    a = b.as_of(as_of)
    closed = F.col("business_date") < F.lit(a)
    m = (b.report_orders(start, None).where(closed)
         .select("order_id", F.col("total_discount_amount").alias("mart_discount")))
    d = (date_range(discount_detail(b.lb), "business_date", start, None).where(closed)
         .groupBy("order_id").agg(F.round(F.sum("discount_amount"), 2).cast(MONEY).alias("detail_discount")))
    return discount_differences(m, d)


def discount_differences(orders: DataFrame, detail: DataFrame) -> DataFrame:
    """Orders whose mart_discount and detail_discount differ; an order missing on one side counts as 0 there."""
    j = orders.join(detail, "order_id", "full")
    j = j.select("order_id", F.coalesce("mart_discount", F.lit(0)).cast(MONEY).alias("mart_discount"),
                 F.coalesce("detail_discount", F.lit(0)).cast(MONEY).alias("detail_discount"))
    return j.where(F.col("mart_discount") != F.col("detail_discount"))


def reconcile_sellable(spark: SparkSession, root: str, start=None, end=None, cfg: Config = DEFAULT) -> DataFrame:
    """Orders whose has-items flag disagrees with one re-derived from their lines."""
    b = Builds(spark, root, start, cfg, end_date=end)
    o = date_range(b.ob.mart, "business_date", start, end).select("order_id", "has_order_items")
    return sellable_differences(o, b.lb.full)


def sellable_differences(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose has_order_items disagrees with the sums of their item, fee and tip lines."""
    s = (lines.where(F.col("line_item_type").isin("item", "fee", "tip"))
         .groupBy("order_id").agg(F.sum("amount").alias("g"), F.sum("pos_net").alias("n")))
    j = orders.join(s, "order_id", "left")
    from_lines = (F.coalesce(F.col("g"), F.lit(0)) > 0) | (F.coalesce(F.col("n"), F.lit(0)) > 0)
    j = j.select("order_id", "has_order_items", from_lines.alias("from_lines"))
    return j.where(F.col("has_order_items") != F.col("from_lines"))


# Reference SQL (DuckDB): orders and money per business day and revenue category.
SALES_SUMMARY_SQL = ORDER_MART_CTES + """
select business_date, revenue_category, count(*) as orders,
  cast(sum(net_sales) as decimal(18,2)) as net_sales, cast(sum(gross_sales) as decimal(18,2)) as gross_sales,
  cast(sum(net_sales) / count(*) as decimal(18,6)) as avg_check
from orders_x where real_store
group by 1, 2
"""



# Reference SQL (DuckDB) of the order-domain jobs at their default parameters.
_LINES = ORDER_MART_CTES + LINE_CTES
_DETAIL = _LINES + DETAIL_CTES
_REAL_LINES = "(select l.* from lines_f l join orders_x o on o.order_id = l.order_id where o.real_store)"

STORE_ZONE_FILL_SQL = ORDER_MART_CTES + "select store_id, timezone_name from stores_f"

LOYALTY_ORDER_LINK_SQL = ORDER_MART_CTES + "select order_id, loyalty_user_id, loyalty_cust_id, loyalty_email from link"

ORDER_LINES_SQL = _LINES + """
select order_id, line_item_type, order_item_id, item_id_seq_num, item_id, description, item_name, rev_center_name,
  parent_rev_center_name, combo_key, qty, amount, item_gross_sales from lines_f
"""

DISCOUNT_DETAIL_SQL = _DETAIL + """
select order_id, business_date, program_id, component_seq, discount_amount, points, discount_origin, discount_type,
  is_employee_meal_discount, discount_name, root_offer_id from detail
"""

COMBO_COMPOSITION_SQL = _LINES + """
select combo_key, l.order_id, array_to_string(list_sort(list_distinct(list(revenue_center))), ' & ') as composition
from lines_f l join orders_x o on o.order_id = l.order_id
where l.line_item_type in ('item', 'fee') and l.revenue_center in ('Soups', 'Salads', 'Sandwiches') and not o.is_catering
group by combo_key, l.order_id having count(*) > 1
"""

SALE_SHAPE_SQL = _LINES + """
select order_id, order_item_id,
  case when composite_item_id is not null then 'combo_part'
       when parent_rev_center_name is not distinct from rev_center_name then 'alone'
       when parent_rev_center_name = 'Combos' then 'combo_slot' else 'catering_box' end as sale_shape
from lines_f where line_item_type = 'item'
"""

ITEM_SALES_SQL = _LINES + f"""
select business_date, item_name, cast(sum(qty) as bigint) as units, count(distinct order_id) as orders,
  cast(sum(item_gross_sales) as decimal(18,2)) as gross_sales, cast(sum(pos_net) as decimal(18,2)) as net_sales
from {_REAL_LINES} where line_item_type = 'item' group by 1, 2
"""

TOP_ITEMS_SQL = _LINES + f"""
select cast(row_number() over (order by qty desc, item_name asc nulls first, item_size asc nulls first) as integer) as rank,
  item_name, item_size, qty, orders, gross_sales from (
  select item_name, item_size, cast(sum(qty) as bigint) as qty, count(distinct order_id) as orders,
    cast(sum(item_gross_sales) as decimal(18,2)) as gross_sales
  from {_REAL_LINES} where line_item_type = 'item' and revenue_center in ('Soups', 'Salads', 'Sandwiches')
  group by 1, 2) order by qty desc, item_name asc nulls first, item_size asc nulls first limit 25
"""

FIND_ITEMS_SQL = _LINES + f"""
select item_name, count(*) as lines, cast(sum(qty) as bigint) as units,
  cast(sum(item_gross_sales) as decimal(18,2)) as gross_sales
from {_REAL_LINES} where line_item_type = 'item' and contains(lower(item_name), 'soup') group by 1
"""

MODIFICATION_RATE_SQL = _LINES + f"""
, mods as (
  select distinct order_id, order_item_id from lines_f
  where line_item_type = 'modifier' and (starts_with(lower(trim(description)), 'no ')
    or starts_with(lower(trim(description)), 'add ') or starts_with(lower(trim(description)), 'substitute ')
    or starts_with(lower(trim(description)), 'sub ') or starts_with(lower(trim(description)), 'extra '))
)
select l.item_name, count(*) as item_lines, count(m.order_id) as modified_lines,
  count(m.order_id) / count(*) as modification_rate
from {_REAL_LINES} l join mart mo on mo.order_id = l.order_id and mo.digital_order_id is not null
left join mods m on m.order_id = l.order_id and m.order_item_id = l.order_item_id
where l.line_item_type = 'item' group by 1
"""

MERCHANDISE_LINES_SQL = _LINES + """
select order_id, line_item_type, order_item_id, item_id_seq_num, item_name, amount from lines_f
where not (coalesce(lower(line_item_type) in ('discount', 'promotion'), false)
  or coalesce(lower(rev_center_name) in ('discount', 'promotion'), false))
"""

RECONCILE_SELLABLE_SQL = _LINES + """
select m.order_id, m.has_order_items, (coalesce(s.g, 0) > 0 or coalesce(s.n, 0) > 0) as from_lines
from mart m left join (select order_id, sum(amount) as g, sum(pos_net) as n from lines_f
  where line_item_type in ('item', 'fee', 'tip') group by 1) s on s.order_id = m.order_id
where m.has_order_items <> (coalesce(s.g, 0) > 0 or coalesce(s.n, 0) > 0)
"""

RECONCILE_LINES_SQL = _LINES + """
select * from (
  select o.order_id, o.gross_sales, cast(coalesce(s.lg, 0) as decimal(18,2)) as line_gross, o.discount_amount,
    cast(coalesce(s.ld, 0) as decimal(18,2)) as line_discounts, o.promotions_amount,
    cast(coalesce(s.lp, 0) as decimal(18,2)) as line_promotions
  from orders_x o join (
    select order_id, sum(case when line_item_type in ('item', 'fee', 'modifier') then item_gross_sales end) as lg,
      sum(case when line_item_type = 'discount' then amount end) as ld,
      sum(case when line_item_type = 'promotion' then amount end) as lp
    from lines_f group by 1) s on s.order_id = o.order_id
  where o.has_order_items)
where abs(gross_sales - line_gross) > 0.005 or abs(discount_amount - line_discounts) > 0.005
  or abs(promotions_amount - line_promotions) > 0.005
"""

DISCOUNT_SUMMARY_SQL = _DETAIL + """
select discount_type, discount_origin, count(distinct order_id) as orders,
  cast(sum(discount_amount) as decimal(18,6)) as discount_amount, cast(sum(points) as bigint) as points
from detail group by 1, 2
"""

EMPLOYEE_MEALS_SQL = _DETAIL + """
select business_date, count(distinct order_id) as orders, cast(-sum(discount_amount) as decimal(18,6)) as cost
from detail where is_employee_meal_discount group by 1
"""

EARNED_VS_GIVEN_SQL = _DETAIL + """
select business_date, case when discount_type in ('reward', 'points') then 'earned' else 'given' end as bucket,
  count(distinct order_id) as orders, cast(-sum(discount_amount) as decimal(18,6)) as amount
from detail group by 1, 2
"""

DISCOUNT_RATE_SQL = _DETAIL + """
select revenue_category, count(*) as orders, cast(sum(net_sales) as decimal(18,2)) as net_sales,
  cast(sum(coalesce(d, 0)) as decimal(18,6)) as discount,
  case when sum(net_sales) + sum(coalesce(d, 0)) <> 0
       then cast(sum(coalesce(d, 0)) as double) / cast(sum(net_sales) + sum(coalesce(d, 0)) as double) end as discount_rate
from orders_x o left join (select order_id, -sum(discount_amount) as d from detail group by 1) x using (order_id)
where o.real_store group by 1
"""

PAYMENT_TENDER_CTES = r""",
dig_pay as (
  select d.id as digital_order_id,
    coalesce(case when coalesce(t.p.wallet, '') <> '' then t.p.wallet
                  when t.p.charge_status = 'succeeded' and t.p.card_network is not null then t.p.card_network else t.p.tender_name end, 'unknown') as name,
    t.p.amount
  from digital_orders d, unnest(d.payments) as t(p)
  where coalesce(t.p.is_processed, false) and not coalesce(t.p.is_cancelled, false) and not coalesce(t.p.is_failed, false)
    and not coalesce(t.p.is_refund, false) and not coalesce(t.p.is_removed, false) and t.p.deleted_at is null
),
dig_lab as (
  select digital_order_id, string_agg(name, ', ' order by amt desc, name) as dig_label
  from (select digital_order_id, name, sum(amount) as amt from dig_pay group by 1, 2) group by 1
),
pos_pay as (
  select h.order_id,
    case when t.p.tender_name is null then 'unknown' when t.p.tender_name in ('AMEX', 'American Express') then 'amex'
         when t.p.tender_name in ('Cash', 'cash') then 'cash'
         when t.p.tender_name in ('House Account', 'House Acct') then 'house_account' else t.p.tender_name end as name,
    t.p.amount
  from hdr h, unnest(h.payments) as t(p) where not coalesce(t.p.is_deleted, false)
),
pos_lab as (
  select order_id, string_agg(name, ', ' order by amt desc, name) as pos_label, cast(sum(amt) as decimal(18,2)) as pos_amount
  from (select order_id, name, sum(amount) as amt from pos_pay group by 1, 2) group by 1
),
tender as (
  select o.order_id,
    lower(case when dl.dig_label is not null then dl.dig_label when pl.pos_label is not null then pl.pos_label
               when o.total_discount_amount <> 0 and o.net_sales < 1 then 'discount' else 'no_payment' end) as tender_label,
    pl.pos_amount
  from orders_x o left join dig_lab dl on dl.digital_order_id = o.digital_order_id
  left join pos_lab pl on pl.order_id = o.order_id
)"""

PAYMENT_TENDER_SQL = ORDER_MART_CTES + PAYMENT_TENDER_CTES + "select order_id, tender_label, pos_amount from tender"

TENDER_MIX_SQL = ORDER_MART_CTES + PAYMENT_TENDER_CTES + """
select t.tender_label, count(*) as orders, cast(sum(o.net_sales) as decimal(18,2)) as net_sales
from orders_x o left join tender t using (order_id) where o.real_store group by 1
"""

COMBO_MIX_SQL = _LINES + """
, c as (
  select combo_key, l.order_id, array_to_string(list_sort(list_distinct(list(revenue_center))), ' & ') as composition
  from lines_f l join orders_x o on o.order_id = l.order_id
  where l.line_item_type in ('item', 'fee') and l.revenue_center in ('Soups', 'Salads', 'Sandwiches')
    and not o.is_catering and o.real_store
  group by combo_key, l.order_id having count(*) > 1
)
select composition, count(distinct combo_key) as combos from c group by 1
"""

EMPLOYEE_FLAG_GAPS_SQL = _DETAIL + """
select case when regexp_matches(lower(discount_name), 'manager|comp') then 'manager_comp' else 'name_pattern' end as cause,
  discount_name, count(*) as rows, count(distinct order_id) as orders, cast(sum(discount_amount) as decimal(18,6)) as amount
from detail where not is_employee_meal_discount and regexp_matches(lower(discount_name), 'meal|staff|crew|manager|comp')
group by 1, 2
"""

DISCOUNT_ERROR_HEALTH_SQL = _DETAIL + """
, a as (select max(business_date) + 1 as as_of from pos_orders)
select business_date, count(*) as online_rows, count(*) filter (where discount_type = 'Error') as error_rows,
  (count(*) filter (where discount_type = 'Error')) / count(*) as error_share,
  business_date < any_value(as_of) and count(*) filter (where discount_type = 'Error') > 1 as is_fault
from detail, a where discount_origin = 'online' group by business_date
"""

RECONCILE_DISCOUNT_TOTAL_SQL = _DETAIL + f"""
, d as (select cast(round(coalesce(sum(discount_amount), 0), 2) as decimal(18,2)) as detail_total,
          count(*) filter (where discount_type is null) as null_types from detail),
l as (select cast(coalesce(sum(amount), 0) as decimal(18,2)) as line_total from {_REAL_LINES}
      where line_item_type in ('discount', 'promotion'))
select detail_total, line_total, null_types, detail_total = line_total and null_types = 0 as passes from d, l
"""

RECONCILE_ORDER_DISCOUNTS_SQL = _DETAIL + """
, a as (select max(business_date) + 1 as as_of from pos_orders),
m as (select order_id, total_discount_amount as v from orders_x, a where real_store and business_date < as_of),
d as (select order_id, round(sum(discount_amount), 2) as v from detail, a where business_date < as_of group by 1)
select order_id, cast(coalesce(m.v, 0) as decimal(18,2)) as mart_discount,
  cast(coalesce(d.v, 0) as decimal(18,2)) as detail_discount
from m full join d using (order_id)
where cast(coalesce(m.v, 0) as decimal(18,2)) <> cast(coalesce(d.v, 0) as decimal(18,2))
"""

GIVEAWAY_PROGRAMS_SQL = _LINES + f"""
, gl as (
  select line_item_type, item_id as program_id, store_id, trim(description) as name, amount from {_REAL_LINES}
  where line_item_type in ('promotion', 'discount')
),
pn as (
  select a.program_id, h.store_id, trim(a.name) as name, count(*) as c from adj a join hdr h on h.order_id = a.order_id
  where a.kind = 'promotion' and trim(a.name) is not null group by 1, 2, 3
),
top as (
  select program_id, store_id, name as top_name from (
    select *, row_number() over (partition by program_id, store_id order by c desc, name) as r from pn) where r = 1
)
select gl.line_item_type,
  case when gl.line_item_type = 'promotion' and gl.name is null then top.top_name else gl.name end as name,
  count(*) as lines, cast(sum(gl.amount) as decimal(18,2)) as amount
from gl left join top on top.program_id = gl.program_id and top.store_id = gl.store_id
group by 1, 2
"""

# Both reloads must equal the full build on the narrow reload's days, so one full build states the result.
OFFER_RESOLUTION_DRIFT_SQL = _DETAIL + """
, s1 as (select cast(date_trunc('month', max(business_date)) as date) as d from pos_orders)
select business_date,
  count(*) filter (where discount_type in ('reward', 'offer') and root_offer_id is null) as null_offer_narrow,
  count(*) filter (where discount_type in ('reward', 'offer') and root_offer_id is null) as null_offer_wide,
  false as drifted
from detail where business_date >= (select d from s1) group by 1
"""
