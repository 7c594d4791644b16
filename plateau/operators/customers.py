"""Customer-level builds: order sequence, attributes and store affinity.

Customers are keyed by `mapped_cust_id`.  One shared account can hold a
large share of all orders, so nothing here puts all of a customer's
orders through one task: aggregates combine map-side, and the order
sequence numbers orders inside (customer, local day) slices and adds the
counts of the customer's earlier days from a small per-day summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateau.operators.orders import MONEY

RATE = "decimal(18,6)"
NO_DAY = dt.date(1900, 1, 1)


def order_key() -> Column:
    """Chronological key of an order: local time (NULL first), then order id."""
    return F.struct(F.col("order_datetime_local").alias("t"), F.col("order_id").alias("o"))


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each identified customer's orders and give the days since the previous one.

    Input columns: order_id, mapped_cust_id, business_date, order_datetime_local.
    Orders are ranked inside (customer, local day); a per-(customer, day)
    summary, far smaller than the orders, carries how many orders came on
    earlier days and the business date of the last of them.  A customer
    with millions of orders is thus spread over thousands of tasks.
    """
    o = (orders.where(F.col("mapped_cust_id").isNotNull())
         .select("order_id", "mapped_cust_id", "business_date", "order_datetime_local")
         .withColumn("_day", F.coalesce(F.to_date("order_datetime_local"), F.lit(NO_DAY))))
    w_day = Window.partitionBy("mapped_cust_id", "_day").orderBy(
        F.col("order_datetime_local").asc_nulls_first(), F.col("order_id"))
    o = (o.withColumn("_rn", F.row_number().over(w_day))
          .withColumn("_prev_in_day", F.lag("business_date").over(w_day)))
    days = o.groupBy("mapped_cust_id", "_day").agg(
        F.count("*").alias("_n"), F.max_by("business_date", order_key()).alias("_last_bd"))
    w_cust = Window.partitionBy("mapped_cust_id").orderBy("_day")
    days = days.select(
        "mapped_cust_id", "_day",
        F.coalesce(F.sum("_n").over(w_cust.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last_bd").over(w_cust).alias("_prev_day_last"))
    j = o.join(days, ["mapped_cust_id", "_day"])
    prev = F.when(F.col("_rn") == 1, F.col("_prev_day_last")).otherwise(F.col("_prev_in_day"))
    return j.select("order_id", "mapped_cust_id", "business_date",
                    (F.col("_before") + F.col("_rn")).cast("bigint").alias("customer_order_count"),
                    F.datediff("business_date", prev).cast("int").alias("days_since_prev_order"))


def _trailing(as_of: dt.date, days: int) -> Column:
    a = F.lit(as_of).cast("date")
    return (F.col("business_date") > F.date_sub(a, days)) & (F.col("business_date") <= a)


def customer_attributes(person: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per person customer: lifetime, first/last, recency, tenure and trailing counts."""
    ctx = F.struct("business_date", "store_id", "revenue_category")
    aggs = [
        F.count("*").alias("lifetime_order_count"),
        F.count_if(F.col("is_catering")).alias("lifetime_catering_order_count"),
        F.count_if(F.col("is_guest_order")).alias("lifetime_guest_order_count"),
        F.sum("net_sales").cast(MONEY).alias("lifetime_net_sales"),
        F.sum("gross_sales").cast(MONEY).alias("lifetime_gross_sales"),
        F.min_by(ctx, order_key()).alias("_first"),
        F.max_by(ctx, order_key()).alias("_last"),
        F.max_by("mapped_email", F.when(F.col("mapped_email").isNotNull(), order_key())).alias("mapped_email"),
        F.countDistinct("store_id").alias("lifetime_store_count"),
    ]
    for n in (30, 90, 365):
        aggs.append(F.count_if(_trailing(as_of, n)).alias(f"orders_l{n}"))
        aggs.append(F.coalesce(F.sum(F.when(_trailing(as_of, n), F.col("net_sales"))), F.lit(0))
                    .cast(MONEY).alias(f"net_sales_l{n}"))
    g = person.groupBy("mapped_cust_id").agg(*aggs)
    a = F.lit(as_of).cast("date")
    return g.select(
        "mapped_cust_id", "mapped_email", "lifetime_order_count", "lifetime_catering_order_count",
        "lifetime_guest_order_count", "lifetime_net_sales", "lifetime_gross_sales",
        F.try_divide(F.col("lifetime_net_sales").cast("decimal(38,10)"), F.col("lifetime_order_count"))
        .cast(RATE).alias("lifetime_avg_check"),
        F.col("_first.business_date").alias("first_order_date"),
        F.col("_last.business_date").alias("last_order_date"),
        F.col("_first.store_id").alias("first_order_store_id"),
        F.col("_last.store_id").alias("last_order_store_id"),
        F.col("_first.revenue_category").alias("first_order_revenue_category"),
        F.col("_last.revenue_category").alias("last_order_revenue_category"),
        F.datediff(a, F.col("_last.business_date")).cast("int").alias("days_since_last_order"),
        F.datediff(a, F.col("_first.business_date")).cast("int").alias("customer_tenure_days"),
        "lifetime_store_count",
        "orders_l30", "orders_l90", "orders_l365", "net_sales_l30", "net_sales_l90", "net_sales_l365")


STORE_ELEMENT = "struct<store_id:bigint,store_name:string,orders:bigint,last_order_date:date>"


def store_affinity(person: DataFrame, stores: DataFrame, top: int = 25) -> DataFrame:
    """Each customer's stores by visits, with the primary store and JSON lists of the top ones.

    Orders are first reduced to one row per (customer, store), so the
    per-customer list is bounded by the number of stores.
    """
    per = (person.groupBy("mapped_cust_id", "store_id")
           .agg(F.count("*").alias("orders"), F.max("business_date").alias("last_order_date"))
           .join(stores.select("store_id", "store_name"), "store_id", "left"))
    key = F.struct((-F.col("orders")).alias("k1"),
                   (-F.datediff("last_order_date", F.lit(NO_DAY))).alias("k2"),
                   F.col("store_id").alias("k3"),
                   F.struct("store_id", "store_name", "orders", "last_order_date").alias("e"))
    g = per.groupBy("mapped_cust_id").agg(F.array_sort(F.collect_list(key)).alias("_k"))
    stores_arr = F.transform("_k", lambda s: s["e"])
    g = g.select("mapped_cust_id", stores_arr.alias("stores"))
    head = F.slice("stores", 1, top)
    return g.select(
        "mapped_cust_id", "stores", F.col("stores")[0]["store_id"].alias("primary_store_id"),
        F.to_json(F.transform(head, lambda s: s["store_name"]), {"ignoreNullFields": "false"}).alias("store_names_json"),
        F.to_json(F.transform(head, lambda s: F.struct(s["store_id"].alias("store_id"),
                                                       s["store_name"].alias("store_name"),
                                                       s["orders"].alias("orders"))),
                  {"ignoreNullFields": "false"}).alias("stores_json"))


FINGERPRINT_COLUMNS = ["lifetime_order_count", "lifetime_net_sales", "first_order_date", "last_order_date",
                       "lifetime_store_count", "orders_l30", "orders_l90", "orders_l365"]


def fingerprint(cols=FINGERPRINT_COLUMNS) -> Column:
    """Deterministic hash of the material attributes; recency is left out.

    The values are hashed as one JSON text so that NULLs and their position
    change the hash.
    """
    return F.xxhash64(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))


def attribute_feed(attrs: DataFrame, last_sent: DataFrame | None, run_ts) -> tuple[DataFrame, DataFrame]:
    """Rows to export (changed or never sent) and the next last-sent state."""
    cur = attrs.withColumn("external_id", F.col("mapped_cust_id").cast("string")).withColumn(
        "fingerprint", fingerprint())
    if last_sent is None:
        changed = cur
    else:
        changed = cur.join(last_sent.select("external_id", "fingerprint"), ["external_id", "fingerprint"], "left_anti")
    payload = F.to_json(F.struct(*[F.col(c) for c in attrs.columns]), {"ignoreNullFields": "false"})
    out = changed.select(F.lit(run_ts).cast("timestamp").alias("updated_at"), "external_id", payload.alias("payload"))
    return out, cur.select("external_id", "fingerprint")
