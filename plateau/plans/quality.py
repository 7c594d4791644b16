"""Data-quality jobs over the raw feeds: grain, key hygiene and table profiles.

Each returns measures or violations; the caller decides whether to fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.sources.schemas import RAW_DDL
from plateau.sources.tables import Raw

GRAIN_CHECKS = (("pos_orders", ("order_id",)), ("point_ledger", ("point_transaction_id",)),
                ("message_events", ("id",)))

HYGIENE_COLUMNS = (("point_ledger", "user_id"), ("loyalty_activity", "user_id"), ("loyalty_members", "user_id"),
                   ("message_events", "external_user_id"), ("message_profiles", "external_id"),
                   ("point_ledger", "pos_transaction_key"))

PROFILE_DATES = {"pos_orders": "business_date", "digital_orders": "business_date", "point_ledger": "create_date",
                 "loyalty_activity": "create_date", "message_events": "event_date"}
PROFILE_TABLES = ("pos_orders", "pos_items", "pos_adjustments", "digital_orders", "loyalty_members", "point_ledger",
                  "loyalty_activity", "message_events", "message_profiles", "stores", "menu_items", "geo_centroids")


def duplicate_keys(spark: SparkSession, root: str, checks=GRAIN_CHECKS, cfg: Config = DEFAULT) -> DataFrame:
    """Keys occurring more than once per table, with the surplus row count."""
    raw = Raw(spark, root)
    out = None
    for table, keys in checks:
        df = raw.table(table)
        key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if len(keys) > 1 else F.col(keys[0]).cast("string")
        g = (df.groupBy(key.alias("key_value")).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
             .select(F.lit(table).alias("table_name"), "key_value", "rows", (F.col("rows") - 1).alias("surplus")))
        out = g if out is None else out.unionByName(g)
    return out


def key_hygiene(spark: SparkSession, root: str, columns=HYGIENE_COLUMNS, cfg: Config = DEFAULT) -> DataFrame:
    """Mixed case, non-numeric values and keys with several raw spellings, per join-key column."""
    raw = Raw(spark, root)
    out = None
    for table, col in columns:
        v = raw.table(table).select(F.col(col).alias("v")).where(F.col("v").isNotNull())
        per = v.groupBy("v").agg(F.count("*").alias("_n")).withColumn("_norm", F.lower(F.trim("v")))
        spell = per.groupBy("_norm").agg(F.count("*").alias("_spellings"), F.sum("_n").alias("_rows"),
                                         F.sum(F.when((F.col("v") != F.lower("v")) & (F.col("v") != F.upper("v")),
                                                      F.col("_n")).otherwise(0)).alias("_mixed"),
                                         F.sum(F.when(F.trim("v").try_cast("bigint").isNull(), F.col("_n"))
                                               .otherwise(0)).alias("_nonnum"))
        g = spell.agg(F.sum("_rows").alias("rows"), F.sum("_mixed").alias("mixed_case"),
                      F.sum("_nonnum").alias("not_numeric"), F.sum("_spellings").alias("distinct_raw"),
                      F.count("*").alias("distinct_normalized"),
                      F.count_if(F.col("_spellings") > 1).alias("one_to_many"))
        g = g.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                     *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                       ("rows", "mixed_case", "not_numeric", "distinct_raw", "distinct_normalized", "one_to_many")])
        out = g if out is None else out.unionByName(g)
    return out


def table_profile(spark: SparkSession, root: str, tables=PROFILE_TABLES, cfg: Config = DEFAULT) -> DataFrame:
    """Row count, date span and NULL count per top-level column of each raw table (one scan per table)."""
    raw = Raw(spark, root)
    out = None
    for t in tables:
        df = raw.table(t)
        dcol = PROFILE_DATES.get(t)
        aggs = [F.count("*").alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                               for i, c in enumerate(df.columns)]
        aggs += [F.min(dcol).alias("_min"), F.max(dcol).alias("_max")] if dcol else \
            [F.lit(None).cast("date").alias("_min"), F.lit(None).cast("date").alias("_max")]
        one = df.agg(*aggs)
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                                      for i, c in enumerate(df.columns)]))
        g = one.select(F.lit(t).alias("table_name"), stacked.alias("s"), F.col("_rows").alias("rows"),
                       F.col("_min").alias("min_date"), F.col("_max").alias("max_date"))
        g = g.select("table_name", "s.column_name", "rows", "s.nulls", "min_date", "max_date")
        out = g if out is None else out.unionByName(g)
    return out


# Reference SQL (DuckDB) of the quality jobs at their default parameters.
DUPLICATE_KEYS_SQL = """
select 'pos_orders' as table_name, cast(order_id as varchar) as key_value, count(*) as rows, count(*) - 1 as surplus
from pos_orders group by 2 having count(*) > 1
union all
select 'point_ledger', point_transaction_id, count(*), count(*) - 1 from point_ledger group by 2 having count(*) > 1
union all
select 'message_events', id, count(*), count(*) - 1 from message_events group by 2 having count(*) > 1
"""


def _hygiene_sql(table: str, col: str) -> str:
    return f"""
select '{table}' as table_name, '{col}' as column_name, count(*) as rows,
  count(*) filter (where v <> lower(v) and v <> upper(v)) as mixed_case,
  count(*) filter (where try_cast(trim(v) as bigint) is null) as not_numeric,
  count(distinct v) as distinct_raw, count(distinct lower(trim(v))) as distinct_normalized,
  (select count(*) from (select lower(trim({col})) from {table} where {col} is not null
                         group by 1 having count(distinct {col}) > 1)) as one_to_many
from (select {col} as v from {table} where {col} is not null)"""


KEY_HYGIENE_SQL = "\nunion all\n".join(_hygiene_sql(t, c) for t, c in HYGIENE_COLUMNS)


def _top_level_columns(ddl: str) -> list[str]:
    """Column names of a declared table schema, skipping the commas inside nested types."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


def _profile_sql(table: str) -> str:
    d = PROFILE_DATES.get(table)
    span = (f"(select min({d}) from {table}) as min_date, (select max({d}) from {table}) as max_date" if d
            else "cast(null as date) as min_date, cast(null as date) as max_date")
    return "\nunion all\n".join(
        f"select '{table}' as table_name, '{c}' as column_name, count(*) as rows, count(*) - count({c}) as nulls, "
        f"{span} from {table}" for c in _top_level_columns(RAW_DDL[table]))


TABLE_PROFILE_SQL = "\nunion all\n".join(_profile_sql(t) for t in PROFILE_TABLES)
