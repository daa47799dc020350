"""Incremental maintenance of derived tables after a bronze load.

Without a table format that supports MERGE, updates rewrite only the
partitions they touch, using Spark's dynamic partition overwrite: a write
replaces exactly the partitions present in its output and leaves all others
as they are. Where rows are read from the partitions being replaced, they are
first checkpointed to the cluster's shared checkpoint folder, which also cuts
the lineage so an executor loss never re-reads a half-replaced partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.time import instant_literal, parse_instant
from strata.operators.joins import restrict_to_keys
from strata.plans.gold import DAILY_SALES_COLUMNS, daily_sales, daily_totals_from_bronze, \
    gold_customer_ltv_from_bronze
from strata.schemas import STAMP_COLUMN
from strata.session import checkpoint_dir
from strata.sinks.lake import Lake

KEY_BUCKET = "key_bucket"


def _overwrite_partitions(df: DataFrame, lake: Lake, layer: str, table: str) -> None:
    """Replace the partitions present in ``df``; other partitions stay untouched.

    ``insertInto`` takes the overwrite mode from the session, so dynamic mode is
    set for this one write and the previous setting restored afterwards.
    """
    spark = df.sparkSession
    columns = lake.read(layer, table).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*columns).write.insertInto(lake.qualified(layer, table), overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared checkpoint folder (never a local one)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---- current-state table keyed by id ---------------------------------------------

def key_bucket(key: str, buckets: int) -> Column:
    """Hash bucket of a key: the partition a current-state row lives in."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def create_current_state(lake: Lake, layer: str, table: str, current: DataFrame, key: str,
                         buckets: int = 64) -> DataFrame:
    """Hash bucket of a key: the partition a current-state row lives in."""
    """Store a one-row-per-key table partitioned by a hash bucket of the key, so that
    later merges rewrite only the buckets their keys fall in."""
    lake.replace(current.withColumn(KEY_BUCKET, key_bucket(key, buckets)), layer, table,
                 partition_by=[KEY_BUCKET], cluster_by=[key])
    return read_current_state(lake, layer, table)


def read_current_state(lake: Lake, layer: str, table: str) -> DataFrame:
    """The current-state table without its bucket column."""
    return lake.read(layer, table).drop(KEY_BUCKET)


def merge_current_state(lake: Lake, layer: str, table: str, batch: DataFrame, key: str,
                        buckets: int = 64) -> DataFrame:
    """Upsert a batch into a current-state table: the batch row wherever the batch
    holds the key, else the stored row; nothing is deleted. Merging the same
    batch again changes nothing. Only buckets holding batch keys are rewritten.

    The batch must hold at most one row per key.
    """
    stored = lake.read(layer, table)
    incoming = batch.withColumn(KEY_BUCKET, key_bucket(key, buckets))
    touched = incoming.select(KEY_BUCKET).distinct()
    kept = (stored.join(touched, KEY_BUCKET, "left_semi")
            .join(incoming.select(key), key, "left_anti"))
    merged = _materialize(kept.unionByName(incoming.select(*stored.columns)).repartitionByRange(KEY_BUCKET, key))
    _overwrite_partitions(merged, lake, layer, table)
    return read_current_state(lake, layer, table)


# ---- the daily sales report ----------------------------------------------------------

def store_daily_sales(lake: Lake, layer: str, table: str, report: DataFrame) -> DataFrame:
    """Store the daily sales report partitioned by order_date (one partition per date,
    NULL included) so that refreshes can replace single dates."""
    lake.replace(report, layer, table, partition_by=["order_date"])
    return read_daily_sales(lake, layer, table)


def read_daily_sales(lake: Lake, layer: str, table: str) -> DataFrame:
    """The stored daily report in its column order."""
    return lake.read(layer, table).select(*DAILY_SALES_COLUMNS)


def daily_sales_delta(orders: DataFrame, customers: DataFrame, run_ts: dt.datetime | str,
                      stamp_column: str = STAMP_COLUMN) -> DataFrame:
    """Per order_date, the (order_count, amount_sum) that the load at ``run_ts`` adds
    to silver_orders, which pairs valid orders with every customer row.

    New pairs are (new order, any customer row) and (earlier order, new customer
    row). Both sides are reduced to per-customer row counts first, so a customer
    with many rows or orders adds no pair explosion.
    """
    is_new = F.col(stamp_column) == instant_literal(parse_instant(run_ts))
    copies = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("all_copies"),
        F.count(F.when(is_new, F.lit(1))).alias("new_copies"),
    )
    valid = orders.where(F.col("amount") > 0).select(
        "customer_id", "order_id", "order_date", "amount", is_new.alias("_new_order"))
    weighted = valid.join(copies, "customer_id", "inner").select(
        "order_id", "order_date", "amount",
        F.when(F.col("_new_order"), F.col("all_copies")).otherwise(F.col("new_copies")).alias("w"),
    ).where(F.col("w") > 0)
    return weighted.groupBy("order_date").agg(
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("w")).otherwise(F.lit(0))).alias("order_count"),
        F.sum(F.col("amount") * F.col("w")).alias("amount_sum"),
    )


def affected_dates(orders: DataFrame, customers: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Order dates whose silver_orders rows the load at ``run_ts`` changes (NULL included)."""
    return daily_sales_delta(orders, customers, run_ts).select("order_date")


def refresh_daily_sales(lake: Lake, layer: str, table: str, orders: DataFrame, customers: DataFrame,
                        run_ts: dt.datetime | str) -> DataFrame:
    """Rewrite the stored report's rows for the dates the load at ``run_ts`` affects,
    and insert new dates; other dates' partitions are not touched.

    The affected dates are recomputed in full from the updated bronze tables
    (orders narrowed to those dates by a checked-size semi-join), not patched
    with deltas, so running the refresh again for the same load changes nothing.
    Bronze only grows, so no date can lose all its rows.
    """
    dates = affected_dates(orders, customers, run_ts)
    narrowed = restrict_to_keys(orders, dates, "order_date", null_matches=True)
    fresh = daily_sales(daily_totals_from_bronze(narrowed, customers)).repartitionByRange("order_date")
    _overwrite_partitions(fresh, lake, layer, table)
    return read_daily_sales(lake, layer, table)


# ---- customer lifetime value ------------------------------------------------------------

def affected_customers(orders: DataFrame, customers: DataFrame, run_ts: dt.datetime | str,
                       stamp_column: str = STAMP_COLUMN) -> DataFrame:
    """Customers whose lifetime value the load at ``run_ts`` can change: those with new
    customer rows, and those with new orders of positive amount."""
    is_new = F.col(stamp_column) == instant_literal(parse_instant(run_ts))
    new_customers = customers.where(is_new).select("customer_id")
    new_orders = orders.where(is_new & (F.col("amount") > 0)).select("customer_id")
    return new_customers.unionByName(new_orders).where(F.col("customer_id").isNotNull()).distinct()


def store_customer_ltv(lake: Lake, layer: str, table: str, report: DataFrame, buckets: int = 64) -> DataFrame:
    """Store the lifetime value report partitioned by a hash bucket of customer_id, so
    refreshes rewrite only the buckets of affected customers."""
    lake.replace(report.withColumn(KEY_BUCKET, key_bucket("customer_id", buckets)), layer, table,
                 partition_by=[KEY_BUCKET], cluster_by=["customer_id"])
    return read_current_state(lake, layer, table)


def refresh_customer_ltv(lake: Lake, layer: str, table: str, orders: DataFrame, customers: DataFrame,
                         run_ts: dt.datetime | str, buckets: int = 64) -> DataFrame:
    """Recompute the lifetime value of the customers a load affects and rewrite only
    their buckets; rows of other customers in those buckets are kept as stored.

    Affected customers are recomputed in full from the updated bronze tables
    (both tables narrowed to them by a checked-size semi-join), so running the
    refresh again for the same load changes nothing. A customer's rows are
    replaced as a whole, so a cleaned name that no longer occurs disappears.
    """
    affected = affected_customers(orders, customers, run_ts)
    fresh = gold_customer_ltv_from_bronze(restrict_to_keys(customers, affected, "customer_id"),
                                          restrict_to_keys(orders, affected, "customer_id")) \
        .withColumn(KEY_BUCKET, key_bucket("customer_id", buckets))
    stored = lake.read(layer, table)
    touched = affected.select(key_bucket("customer_id", buckets).alias(KEY_BUCKET)).distinct()
    kept = stored.join(touched, KEY_BUCKET, "left_semi").join(affected, "customer_id", "left_anti")
    merged = _materialize(kept.unionByName(fresh.select(*stored.columns))
                          .repartitionByRange(KEY_BUCKET, "customer_id"))
    _overwrite_partitions(merged, lake, layer, table)
    return read_current_state(lake, layer, table)
