"""The line mart: every sold line, modifier and adjustment of an order.

Items, fees and tips come from the POS line feed; modifiers are exploded
from their parent line; discounts, promotions, gift cards and surcharges
come from the adjustment feed.  Both feeds share one shape and are stacked
with `unionByName`, so each is scanned once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.functions.text import whole_word
from plateau.operators.orders import MONEY, OrderBuild, is_live

LINE_COLUMNS = [
    "order_id", "line_item_type", "order_item_id", "item_id_seq_num", "item_id", "description",
    "item_name", "rev_center_name", "parent_rev_center_name", "combo_key", "qty", "amount",
    "item_gross_sales",
]


def group_name(name: Column, cfg: Config = DEFAULT) -> Column:
    """Menu name without a leading size prefix and space, or a leading '.' or '--'."""
    prefixes = "|".join(cfg.size_prefixes)
    return F.regexp_replace(F.regexp_replace(name, rf"^({prefixes}) ", ""), r"^(\.|--)", "")


def size_prefix(name: Column, cfg: Config = DEFAULT) -> Column:
    """The case-sensitive size prefix of a menu name, NULL when there is none."""
    prefixes = "|".join(cfg.size_prefixes)
    return F.nullif(F.regexp_extract(name, rf"^({prefixes}) ", 1), F.lit(""))


def derived_qty(gross: Column, price: Column) -> Column:
    """round(gross / price), at least 1; 1 when the price is 0 or NULL."""
    q = F.round(F.try_divide(gross, price), 0).cast("bigint")
    return F.when(price.isNull() | (price == 0), F.lit(1).cast("bigint")).otherwise(
        F.greatest(F.coalesce(q, F.lit(1).cast("bigint")), F.lit(1).cast("bigint")))


def item_type(line_type: Column, center: Column, cfg: Config = DEFAULT) -> Column:
    return (F.when(line_type == "discount", "Discount")
            .when(line_type == "promotion", "Promotion")
            .when(line_type == "surcharge", "Surcharge")
            .when(center.isin(*cfg.entree_centers), "Entree")
            .when(center == "Kids", "Kids Meals")
            .when(center == "Beverages", "Beverage")
            .otherwise("Other"))


class LineBuild:
    """Lazily assembled line mart over an `OrderBuild`.

    POS lines and adjustments are stacked as they come from their feeds and
    meet the order headers once.  What depends on the order alone (one copy
    per id, the sellable flag) is settled there, before the modifiers are
    exploded and the menu is joined.  The combo parent is the only window
    over the finished lines, so a task sorts them once, and names,
    quantities and types are derived after that sort.
    """

    def __init__(self, ob: OrderBuild):
        self.ob = ob
        self.cfg = ob.cfg

    @cached_property
    def adjustments(self) -> DataFrame:
        """The orders' adjustments that are not deleted, with the two numbers that name each of them as a line."""
        kind = F.col("kind")
        by_id = kind.isin("discount", "gift_card")
        adj = (self.ob.raw.adjustments_of(self.ob.keys.select("order_id"))
               .where(kind.isin("gift_card", "surcharge")
                      | (kind.isin("discount", "promotion") & ~F.coalesce(F.col("is_deleted"), F.lit(False)))))
        # Discounts and gift cards are counted per program, promotions and surcharges per order.
        rank = F.row_number().over(Window.partitionBy("order_id", "kind", F.when(by_id, F.col("program_id"))).orderBy("id"))
        rank = F.when(F.col("id").isNotNull(), rank.cast("bigint"))
        return adj.select(
            "order_id", kind.alias("src"), "id", F.when(by_id, F.col("id")).otherwise(rank).alias("order_item_id"),
            F.when(by_id, rank).otherwise(F.col("id")).alias("item_id_seq_num"), F.col("program_id").alias("item_id"),
            F.col("name").alias("description"),
            F.when(kind.isin("discount", "promotion"), -F.col("amount")).otherwise(F.col("amount")).cast(MONEY).alias("amount"),
            F.col("id").alias("adjustment_id"), "program_id")

    @cached_property
    def raw_lines(self) -> DataFrame:
        """Item, modifier and adjustment rows with their order's store, date and sellable flag, before the menu."""
        items = self.ob.raw.pos_items.select(
            "order_id", F.lit("item").alias("src"), "id", F.col("id").alias("order_item_id"),
            F.lit(1).cast("bigint").alias("item_id_seq_num"), "item_id", "description", F.col("gross").alias("amount"),
            F.col("net").alias("pos_net"), "composite_item_id", "modifiers", is_live().alias("_live"))
        is_item = F.col("src") == "item"
        # The item feed is stacked as read: the join by order then deals out both feeds in one shuffle.
        # The headers are narrow and few beside the lines, so they are hashed and the lines need no sort to meet them.
        u = (items.unionByName(self.adjustments, allowMissingColumns=True).join(self.ob.keys.hint("shuffle_hash"), "order_id")
             .withColumn("_is_item", is_item).dropDuplicates(["order_id", "_is_item", "id"])
             .where(~is_item | F.col("_live")))
        # Sellable: live item, fee and tip lines sum above 0 in gross or net.
        per_order = Window.partitionBy("order_id")

        def above_zero(c: str) -> Column:
            return F.coalesce(F.sum(F.when(is_item, F.col(c))).over(per_order), F.lit(0)) > 0

        u = (u.withColumn("has_order_items", above_zero("amount") | above_zero("pos_net"))
             .where(~F.col("src").isin("discount", "promotion") | F.col("has_order_items")))
        parts = ["src", "item_id_seq_num", "item_id", "description", "amount", "pos_net", "composite_item_id"]
        mods = F.transform(F.coalesce(F.col("modifiers"), F.array()), lambda m: F.struct(
            F.lit("modifier").alias("src"), m["id"].alias("item_id_seq_num"), m["item_id"].alias("item_id"),
            m["modifier_code"].alias("description"), m["gross"].alias("amount"), m["net"].alias("pos_net"),
            F.lit(None).cast("bigint").alias("composite_item_id")))
        return u.select("order_id", "store_id", "business_date", "has_order_items", "order_item_id", "adjustment_id", "program_id",
                        F.explode(F.concat(F.array(F.struct(*parts)), mods)).alias("l")).select("*", "l.*").drop("l")

    @cached_property
    def full(self) -> DataFrame:
        """All lines with derived columns, plus private context columns."""
        cfg = self.cfg
        menu = self.ob.raw.menu.select(
            F.col("item_id").alias("_menu_item"), F.col("store_id").alias("_menu_store"),
            F.col("name").alias("menu_name"), "revenue_center", "menu_group", "price")
        u = self.raw_lines.withColumn("_menu_key", F.when(F.col("src").isin("item", "modifier"), F.col("item_id")))
        u = u.join(menu, (u._menu_key == menu._menu_item) & (u.store_id == menu._menu_store), "left").drop(
            "_menu_key", "_menu_item", "_menu_store")
        kind = (F.when(F.col("src") != "item", F.col("src"))
                .when(whole_word(F.col("menu_name"), "fee"), "fee")
                .when(whole_word(F.col("menu_name"), "tip"), "tip")
                .otherwise("item"))
        u = (u.withColumn("line_item_type", kind)
              .withColumn("_combo", F.coalesce(F.col("composite_item_id"), F.col("order_item_id"))))
        t = F.col("line_item_type")
        # The parent of a combo group is its item line without a composite id.
        w = Window.partitionBy("order_id", "_combo")
        u = u.withColumn("_parent", F.max(F.when((t == "item") & F.col("composite_item_id").isNull(),
                                                 F.struct(F.lit(1).alias("p"), F.col("revenue_center").alias("c")))).over(w))
        name = F.coalesce(F.col("menu_name"), F.col("description"))
        return (u.withColumn("parent_rev_center_name",
                             F.when(F.col("_parent").isNotNull(), F.col("_parent.c")).otherwise(F.col("revenue_center")))
                .withColumn("item_name", group_name(name, cfg))
                .withColumn("item_size", size_prefix(name, cfg))
                .withColumn("rev_center_name", F.col("revenue_center"))
                .withColumn("qty", derived_qty(F.col("amount"), F.col("price")))
                .withColumn("amount", F.col("amount").cast(MONEY))
                .withColumn("item_gross_sales",
                            F.when(t.isin("item", "fee", "modifier", "surcharge"), F.col("amount"))
                            .otherwise(F.lit(0)).cast(MONEY))
                .withColumn("combo_key", F.concat(F.col("order_id").cast("string"), F.lit("-"), F.col("_combo").cast("string")))
                .withColumn("item_type", item_type(t, F.col("revenue_center"), cfg))
                .drop("_combo", "_parent"))

    @cached_property
    def mart(self) -> DataFrame:
        return self.full.select(*LINE_COLUMNS)

    def combo_composition(self, channel: DataFrame | None = None) -> DataFrame:
        """Sorted distinct entree centres of each non-catering combo with more than one such line."""
        cfg = self.cfg
        ch = channel if channel is not None else self.ob.with_channel
        non_cat = ch.where(~F.col("is_catering")).select("order_id")
        lines = (self.full.where(F.col("line_item_type").isin("item", "fee")
                                 & F.col("revenue_center").isin(*cfg.entree_centers))
                 .join(non_cat, "order_id", "left_semi"))
        g = lines.groupBy("combo_key", "order_id").agg(
            F.count("*").alias("_n"), F.array_sort(F.collect_set("revenue_center")).alias("_c"))
        return g.where(F.col("_n") > 1).select("combo_key", "order_id",
                                                F.array_join("_c", " & ").alias("composition"))


def merchandise_lines(lines: DataFrame) -> DataFrame:
    """Lines without discount and promotion markers; NULL markers never remove a line."""
    def marked(c):
        return F.coalesce(F.lower(F.col(c)).isin("discount", "promotion"), F.lit(False))
    return lines.where(~(marked("line_item_type") | marked("item_type") | marked("rev_center_name")))


def sale_shape(lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Paid combo part, sold alone, free combo slot or catering-box line, per item line."""
    it = lines.where(F.col("line_item_type") == "item")
    shape = (F.when(F.col("composite_item_id").isNotNull(), "combo_part")
             .when(F.col("parent_rev_center_name").eqNullSafe(F.col("rev_center_name")), "alone")
             .when(F.col("parent_rev_center_name") == cfg.combo_center, "combo_slot")
             .otherwise("catering_box"))
    return it.select("order_id", "order_item_id", shape.alias("sale_shape"))


# Reference SQL (DuckDB) for the line mart, continuing the order-mart CTE
# chain (`ORDER_MART_CTES`, which ends without a final SELECT) up to `lines_f`.
LINE_CTES = r""",
lines_items as (
  select order_id, kind as line_item_type, id as order_item_id, cast(1 as bigint) as item_id_seq_num, item_id,
    description, menu_name, revenue_center, menu_group, price, composite_item_id, gross as amount, net as pos_net,
    business_date, store_id, cast(null as bigint) as adjustment_id
  from cls where live
),
lines_mods as (
  select c.order_id, 'modifier' as line_item_type, c.id as order_item_id, t.m.id as item_id_seq_num,
    t.m.item_id as item_id, t.m.modifier_code as description, mm.name as menu_name, mm.revenue_center,
    mm.menu_group, mm.price, cast(null as bigint) as composite_item_id, t.m.gross as amount, t.m.net as pos_net,
    c.business_date, c.store_id, cast(null as bigint) as adjustment_id
  from cls c, unnest(c.modifiers) as t(m)
  left join menu mm on mm.item_id = t.m.item_id and mm.store_id = c.store_id
  where c.live
),
lines_adj as (
  select a.order_id, a.kind as line_item_type,
    case when a.kind in ('discount', 'gift_card') then a.id
         else row_number() over (partition by a.order_id, a.kind order by a.id) end as order_item_id,
    case when a.kind in ('discount', 'gift_card')
         then row_number() over (partition by a.order_id, a.kind, a.program_id order by a.id) else a.id end as item_id_seq_num,
    a.program_id as item_id, a.name as description, cast(null as varchar) as menu_name,
    cast(null as varchar) as revenue_center, cast(null as varchar) as menu_group, cast(null as decimal(18,2)) as price,
    cast(null as bigint) as composite_item_id,
    cast(case when a.kind in ('discount', 'promotion') then -a.amount else a.amount end as decimal(18,2)) as amount,
    cast(null as decimal(18,2)) as pos_net, m.business_date, m.store_id, a.id as adjustment_id
  from adj a join mart m on m.order_id = a.order_id
  where a.kind in ('discount', 'gift_card', 'promotion', 'surcharge')
    and (a.kind not in ('discount', 'promotion') or (not coalesce(a.is_deleted, false) and m.has_order_items))
),
lines_u as (
  select * from lines_items union all by name select * from lines_mods union all by name select * from lines_adj
),
lines_x as (
  select *,
    regexp_replace(regexp_replace(coalesce(menu_name, description),
      '^(REG|Mini|LG|PRTY|HALF|Kids|LARGE|Medium|Tray|QUART) ', ''), '^(\.|--)', '') as item_name,
    nullif(regexp_extract(coalesce(menu_name, description),
      '^(REG|Mini|LG|PRTY|HALF|Kids|LARGE|Medium|Tray|QUART) ', 1), '') as item_size,
    revenue_center as rev_center_name,
    case when price is null or price = 0 then 1
         else greatest(coalesce(cast(round(amount / price, 0) as bigint), 1), 1) end as qty,
    cast(case when line_item_type in ('item', 'fee', 'modifier', 'surcharge') then amount else 0 end
         as decimal(18,2)) as item_gross_sales,
    cast(order_id as varchar) || '-' || cast(coalesce(composite_item_id, order_item_id) as varchar) as combo_key
  from lines_u
),
lines_f as (
  select *,
    case when bool_or(line_item_type = 'item' and composite_item_id is null) over w
         then max(case when line_item_type = 'item' and composite_item_id is null then revenue_center end) over w
         else revenue_center end as parent_rev_center_name
  from lines_x
  window w as (partition by order_id, combo_key)
)"""
