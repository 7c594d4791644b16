"""Reports over the warehouse's own job log: who runs what, and who still needs a table.

Whether a job uses a table is judged by its query text.  The log's list of referenced tables also holds what views resolve
to, so a job that keeps to the views would look as if it read raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.config import DEFAULT, Config
from plateau.functions.sqltext import table_names, without_comments
from plateau.functions.text import email_key
from plateau.sources.tables import Raw

# Groups of schemas, or of single tables as `schema.table`, whose use is counted.
TABLE_GROUPS = {
    "raw": ("raw_pos", "raw_digital", "raw_loyalty", "staging", "temp"),
    "legacy": ("legacy",),
    "mart": ("mart",),
    "curated": ("curated",),
}
# Patterns of query text outside comments, ignoring case.
TEXT_PATTERNS = {
    "person_filter": r"customer_type\s*=\s*'person'",
    "all_columns": r"select\s+\*",
}


def query_log_usage(spark: SparkSession, root: str, start=None, end=None, table_groups: dict[str, tuple[str, ...]] | None = None,
                    text_patterns: dict[str, str] | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Jobs, failures, cached answers, bytes and slot time per user and business day, and the jobs that match each pattern.

    A job fails when it has an error reason, whatever its state.  It counts for a group of tables when its query names one
    of them outside comments and strings.  Users compare without case and outer spaces; NULL is a user of its own.  Days
    are those of the business's time zone, `start` and `end` included.
    """
    groups = TABLE_GROUPS if table_groups is None else table_groups
    patterns = TEXT_PATTERNS if text_patterns is None else text_patterns
    jobs = Raw(spark, root).job_log
    # The bounds are instants, so they reach the scan.
    if start is not None:
        jobs = jobs.where(F.col("created_at") >= F.to_utc_timestamp(F.lit(str(start)).cast("timestamp"), cfg.business_zone))
    if end is not None:
        after = dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)
        jobs = jobs.where(F.col("created_at") < F.to_utc_timestamp(F.lit(str(after)).cast("timestamp"), cfg.business_zone))
    read = jobs.select(
        email_key(F.col("user_email")).alias("user_email"), F.to_date(F.from_utc_timestamp("created_at", cfg.business_zone)).alias("job_date"),
        "error_reason", "cache_hit", "bytes_processed", "slot_ms", table_names(F.col("query")).alias("tables"), without_comments(F.col("query")).alias("text"))
    read = read.withColumn("names", F.array_union("tables", F.transform("tables", lambda name: F.substring_index(name, ".", 1))))
    hits = {name: F.arrays_overlap("names", F.array(*map(F.lit, members))) for name, members in groups.items()}
    hits |= {name: F.col("text").rlike(f"(?i){pattern}") for name, pattern in patterns.items()}
    return read.groupBy("user_email", "job_date").agg(
        F.count("*").alias("jobs"), F.count("error_reason").alias("failed_jobs"), F.count_if("cache_hit").alias("cached_jobs"),
        F.coalesce(F.sum("bytes_processed"), F.lit(0)).alias("bytes_processed"), F.coalesce(F.sum("slot_ms"), F.lit(0)).alias("slot_ms"),
        *[F.count_if(hit).alias(f"{name}_jobs") for name, hit in hits.items()])


def table_dependency_audit(spark: SparkSession, root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Who still needs a table: jobs that name it themselves, and jobs that only reach it through a view.

    Only queries and scripts without an error count, each once per table.
    """
    jobs = Raw(spark, root).job_log.where(F.col("job_kind").isin("query", "script") & F.col("error_reason").isNull())

    def name(part):
        return F.lower(F.translate(part, "`", ""))

    listed = F.array_distinct(F.transform("referenced_tables", lambda t: F.struct(
        name(t["schema_name"]).alias("schema_name"), name(t["table_name"]).alias("table_name"))))
    uses = jobs.select("created_at", email_key(F.col("user_email")).alias("user"), table_names(F.col("query")).alias("named"), F.inline(listed)).where(
        "schema_name is not null and table_name is not null")
    direct = F.coalesce(F.array_contains("named", F.concat_ws(".", "schema_name", "table_name")), F.lit(False))
    uses = uses.select("schema_name", "table_name", "created_at", "user", direct.alias("direct"))
    return uses.groupBy("schema_name", "table_name").agg(
        F.count_if("direct").alias("direct_jobs"), F.count_if(~F.col("direct")).alias("view_jobs"),
        F.countDistinct(F.when(F.col("direct"), F.col("user"))).alias("direct_users"),
        F.max(F.when(F.col("direct"), F.col("created_at"))).alias("last_direct_at"))


# Reference SQL (DuckDB).  It looks for each name in the text instead of taking the text's names apart.
_CODE = r"""
with code as (
  select *, regexp_replace(query, '--[^\n]*|/\*.*?(\*/|\z)|''[^'']*''|"[^"]*"', ' ', 'gs') as bare,
    regexp_replace(query, '(''[^'']*''|"[^"]*")|--[^\n]*|/\*.*?(\*/|\z)', '\1 ', 'gs') as text
  from job_log
),
jobs as (select *, lower(replace(bare, '`', '')) as names from code)
"""


def _names(group: str) -> str:
    return rf"count(*) filter (where regexp_matches(names, '(^|[^\pL\pN_$])({'|'.join(TABLE_GROUPS[group])})\s*\.\s*[\pL\pN_$]')) as {group}_jobs"


QUERY_LOG_USAGE_SQL = _CODE + rf"""
select lower(trim(user_email)) as user_email, cast(timezone('America/Denver', created_at) as date) as job_date,
  count(*) as jobs, count(error_reason) as failed_jobs, count(*) filter (where cache_hit) as cached_jobs,
  cast(coalesce(sum(bytes_processed), 0) as bigint) as bytes_processed, cast(coalesce(sum(slot_ms), 0) as bigint) as slot_ms,
  {_names('raw')}, {_names('legacy')}, {_names('mart')}, {_names('curated')},
  count(*) filter (where regexp_matches(text, '(?i)customer_type\s*=\s*''person''')) as person_filter_jobs,
  count(*) filter (where regexp_matches(text, '(?i)select\s+\*')) as all_columns_jobs
from jobs group by 1, 2
"""

TABLE_DEPENDENCY_AUDIT_SQL = _CODE + r"""
, listed as (
  select job_id, created_at, lower(trim(user_email)) as u, names, unnest(referenced_tables) as t
  from jobs where job_kind in ('query', 'script') and error_reason is null
),
uses as (
  select distinct job_id, created_at, u, names, lower(replace(t.schema_name, '`', '')) as schema_name,
    lower(replace(t.table_name, '`', '')) as table_name
  from listed where t.schema_name is not null and t.table_name is not null
),
judged as (
  select *, coalesce(regexp_matches(names,
    '(^|[^\pL\pN_$])' || schema_name || '\s*\.\s*' || table_name || '([^\pL\pN_$]|$)'), false) as direct
  from uses
)
select schema_name, table_name, count(*) filter (where direct) as direct_jobs, count(*) filter (where not direct) as view_jobs,
  count(distinct case when direct then u end) as direct_users, max(case when direct then created_at end) as last_direct_at
from judged group by 1, 2
"""
