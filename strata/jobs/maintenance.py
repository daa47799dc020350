"""Jobs that keep derived tables current after a load, without full rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import RUN_TS, fresh_lake, stage_bronze, tables
from strata.operators.versions import latest_version
from strata.plans import upsert
from strata.plans.gold import GOLD_CUSTOMER_LTV_SQL, GOLD_DAILY_SALES_SUMMARY_SQL, gold_daily_sales_from_bronze
from strata.plans.gold import gold_customer_ltv_from_bronze as ltv
from strata.plans.ingest import appended_rows, load_table


def current_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a load's customer rows into a current-state table (update or insert, no delete);
    merging the same batch twice changes nothing."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    stage_bronze(lake, src, ("customers",))
    upsert.create_current_state(lake, "current", "customers", latest_version(lake.read("bronze", "customers"),
                                                                             "customer_id"), "customer_id")
    load_table(src, "src_customers", lake, "customers", run_ts=RUN_TS)
    batch = appended_rows(lake, "customers", RUN_TS)
    upsert.merge_current_state(lake, "current", "customers", batch, "customer_id")
    return upsert.merge_current_state(lake, "current", "customers", batch, "customer_id")


def gold_daily_sales_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After loading orders and customers, rewrite only the report dates the load affects."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    stage_bronze(lake, src, ("customers", "orders"))
    report = gold_daily_sales_from_bronze(lake.read("bronze", "orders"), lake.read("bronze", "customers"))
    upsert.store_daily_sales(lake, "gold", "gold_daily_sales_summary", report)
    load_table(src, "src_customers", lake, "customers", run_ts=RUN_TS)
    load_table(src, "src_orders", lake, "orders", run_ts=RUN_TS)
    return upsert.refresh_daily_sales(lake, "gold", "gold_daily_sales_summary", lake.read("bronze", "orders"),
                                      lake.read("bronze", "customers"), RUN_TS)


def gold_customer_ltv_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After loading customers and orders, recompute lifetime value only for the
    customers the load affects, rewriting just their buckets of the stored report."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    stage_bronze(lake, src, ("customers", "orders"))
    upsert.store_customer_ltv(lake, "gold", "gold_customer_ltv",
                              ltv(lake.read("bronze", "customers"), lake.read("bronze", "orders")))
    load_table(src, "src_customers", lake, "customers", run_ts=RUN_TS)
    load_table(src, "src_orders", lake, "orders", run_ts=RUN_TS)
    return upsert.refresh_customer_ltv(lake, "gold", "gold_customer_ltv", lake.read("bronze", "orders"),
                                       lake.read("bronze", "customers"), RUN_TS)


# ---- reference statements (DuckDB) ---------------------------------------------------

def _loaded(name: str) -> str:
    return (f"SELECT * FROM bronze_{name} UNION ALL SELECT *, TIMESTAMPTZ '2025-07-01 02:00:00+00' "
            f"FROM src_{name} WHERE updated_at > (SELECT max(ingestion_timestamp) AT TIME ZONE 'UTC' "
            f"FROM bronze_{name})")


CURRENT_STATE_UPSERT_SQL = f"""
WITH batch AS (SELECT *, TIMESTAMPTZ '2025-07-01 02:00:00+00' AS ingestion_timestamp FROM src_customers
               WHERE updated_at > (SELECT max(ingestion_timestamp) AT TIME ZONE 'UTC' FROM bronze_customers)),
target AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
           ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC) AS rn FROM bronze_customers) WHERE rn = 1)
SELECT * FROM batch
UNION ALL
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.customer_id = t.customer_id)
"""


def _daily_sales_after_load() -> str:
    return (f"WITH n_customers AS ({_loaded('customers')}), n_orders AS ({_loaded('orders')}) "
            f"SELECT * FROM (WITH bronze_customers AS (SELECT * FROM n_customers), "
            f"bronze_orders AS (SELECT * FROM n_orders) SELECT * FROM ({GOLD_DAILY_SALES_SUMMARY_SQL}))")


GOLD_DAILY_SALES_UPSERT_SQL = _daily_sales_after_load()
GOLD_CUSTOMER_LTV_UPSERT_SQL = (
    f"WITH n_customers AS ({_loaded('customers')}), n_orders AS ({_loaded('orders')}) "
    f"SELECT * FROM (WITH bronze_customers AS (SELECT * FROM n_customers), "
    f"bronze_orders AS (SELECT * FROM n_orders) SELECT * FROM ({GOLD_CUSTOMER_LTV_SQL}))")
