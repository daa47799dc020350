"""Jobs that write to a lake: namespaces, tables, CTAS, builds, catalog browsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import BRONZE_PREFIX, RUN_TS, SOURCE_PREFIX, SOURCE_SCHEMA_NAME, attach_bronze, fresh_lake, read, \
    scratch_path, stage_bronze, tables
from strata.operators.quality import silver_rejects as silver_rejects_op
from strata.operators.versions import compact_versions
from strata.plans import gold, silver
from strata.plans.erase import ERASE_DELETED_CUSTOMERS_SQL, erase_customers
from strata.functions.time import parse_instant
from strata.plans.ingest import stamp, strip_prefix
from strata.plans.pipeline import BRONZE_TABLES, GOLD, GOLD_TABLES, SILVER, SILVER_TABLES, bronze_inputs, \
    build_gold_tables, build_silver_tables, refresh, row_counts
from strata.schemas import DEMO_PRODUCTS
from strata.sinks.lake import Lake, TableExistsError

MEDALLION = ("bronze", "silver", "gold")
SAMPLE_ROWS = 10


def create_schema_if_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create bronze, silver and gold twice; a table written in between survives."""
    lake = fresh_lake(spark)
    lake.create_layers(MEDALLION)
    lake.create_as_select(read(spark, tables_dir, "bronze_customers"), "bronze", "customers")
    lake.create_layers(MEDALLION)
    present = [layer for layer in MEDALLION if lake.namespace_exists(layer)]
    return spark.createDataFrame([(layer,) for layer in present], "namespace string")


def create_schema_at_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Namespace silver bound to a directory; its new tables are stored below it."""
    lake = fresh_lake(spark)
    location = scratch_path(spark, lake, "silver_location")
    lake.create_namespace("silver", location)
    lake.create_as_select(read(spark, tables_dir, "bronze_orders"), "silver", "orders_copy")
    return spark.createDataFrame([("silver", lake.namespace_location("silver"))],
                                 "namespace string, location string")


def create_table_if_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create bronze customers from a batch's columns, without rows."""
    lake = fresh_lake(spark)
    batch = stamp(read(spark, tables_dir, "src_customers"), RUN_TS)
    lake.create_like(batch, "bronze", "customers")
    return lake.read("bronze", "customers")


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the source rows changed after 2025-06-29 to a copy of bronze customers."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    stage_bronze(lake, src, ("customers",))
    batch = stamp(src.read_changed("src_customers", parse_instant("2025-06-29 00:00:00")), RUN_TS)
    lake.append(batch, "bronze", "customers")
    return lake.read("bronze", "customers")


def create_table_as_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily sales summary as a new gold table; an existing one is never replaced."""
    lake = fresh_lake(spark)
    report = gold.gold_daily_sales_from_bronze(read(spark, tables_dir, "bronze_orders"),
                                               read(spark, tables_dir, "bronze_customers"))
    stored = lake.create_as_select(report, "gold", "gold_daily_sales_summary")
    try:
        lake.create_as_select(report, "gold", "gold_daily_sales_summary")
    except TableExistsError:
        pass
    else:
        raise RuntimeError("a second create must fail")
    return stored


def _sample(spark: SparkSession, tables_dir: str, lake: Lake) -> DataFrame:
    """Ten actual bronze orders stored as silver.test. A limit without ordering lets
    Spark stop after the first rows it finds; which ten is open."""
    return lake.create_as_select(read(spark, tables_dir, "bronze_orders").limit(SAMPLE_ROWS), "silver", "test")


def limit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten arbitrary bronze orders copied into silver.test."""
    return _sample(spark, tables_dir, fresh_lake(spark))


def demo_table_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver.test with ten sample orders, empty gold.test_table and silver.products at a directory."""
    lake = fresh_lake(spark)
    _sample(spark, tables_dir, lake)
    lake.create_empty("gold", "test_table", DEMO_PRODUCTS, if_missing=False)
    lake.create_empty("silver", "products", DEMO_PRODUCTS, location=scratch_path(spark, lake, "products"),
                      if_missing=False)
    counts = row_counts(lake, [("silver", "test"), ("gold", "test_table"), ("silver", "products")],
                        with_layer=False)
    return counts.select(F.concat(F.when(F.col("table_name") == "test_table", F.lit("gold."))
                                  .otherwise(F.lit("silver.")), "table_name").alias("table_name"), "row_count")


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bronze orders stored partitioned by order_date (NULL dates in their own partition)."""
    lake = fresh_lake(spark)
    orders = read(spark, tables_dir, "bronze_orders")
    lake.create_as_select(orders, "bronze", "orders_by_date", partition_by=["order_date"], cluster_by=["order_id"])
    return lake.read("bronze", "orders_by_date").select(*orders.columns)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a stored lake table by its catalog-qualified name."""
    lake = fresh_lake(spark)
    attach_bronze(lake, tables(spark, tables_dir), ("products",))
    return spark.sql(f"SELECT * FROM {lake.qualified('bronze', 'products')}")


def _given_bronze(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The folder's bronze tables, read in place (the builds only read bronze)."""
    src = tables(spark, tables_dir)
    return {name: src.read(f"{BRONZE_PREFIX}{name}") for name in BRONZE_TABLES}


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the four silver tables from bronze."""
    lake = fresh_lake(spark)
    build_silver_tables(lake, _given_bronze(spark, tables_dir))
    return row_counts(lake, [(SILVER, t) for t in SILVER_TABLES], with_layer=False)


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three gold tables from the stored silver tables."""
    lake = fresh_lake(spark)
    build_silver_tables(lake, _given_bronze(spark, tables_dir))
    build_gold_tables(lake)
    return row_counts(lake, [(GOLD, t) for t in GOLD_TABLES], with_layer=False)


def _refreshed_lake(spark: SparkSession, tables_dir: str, current_only: bool = False) -> tuple[Lake, DataFrame]:
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    stage_bronze(lake, src, BRONZE_TABLES)
    counts = refresh(src, lake, SOURCE_SCHEMA_NAME, run_ts=RUN_TS, current_only=current_only,
                     target_name=strip_prefix(SOURCE_PREFIX))
    return lake, counts


def erase_deleted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the names and emails of customers that the source has deleted from a built lake."""
    lake, src = fresh_lake(spark), tables(spark, tables_dir)
    stage_bronze(lake, src, BRONZE_TABLES)
    build_silver_tables(lake, bronze_inputs(lake))
    build_gold_tables(lake)
    deleted = lake.read("bronze", "customers").join(src.read("src_customers"), "customer_id", "left_anti")
    return erase_customers(lake, deleted)


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every bronze table once, then rebuild silver, then gold."""
    return _refreshed_lake(spark, tables_dir)[1]


def medallion_refresh_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As medallion_refresh, with silver and gold built from current versions only."""
    return _refreshed_lake(spark, tables_dir, current_only=True)[1]


def medallion_refresh_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As medallion_refresh, with silver built before the load and then given only
    the rows the load adds; the eleven tables end up exactly as after a rebuild."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    stage_bronze(lake, src, BRONZE_TABLES)
    build_silver_tables(lake, bronze_inputs(lake))
    return refresh(src, lake, SOURCE_SCHEMA_NAME, run_ts=RUN_TS, incremental=True,
                   target_name=strip_prefix(SOURCE_PREFIX))


def show_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogs the session can address, after a medallion refresh."""
    lake, _ = _refreshed_lake(spark, tables_dir)
    return lake.list_catalogs()


def show_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Namespaces of the catalog after a medallion refresh: default, bronze, silver, gold."""
    lake, _ = _refreshed_lake(spark, tables_dir)
    return lake.list_namespaces()


def show_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gold tables; a temporary view registered alongside is left out."""
    lake, _ = _refreshed_lake(spark, tables_dir)
    lake.read(GOLD, "gold_daily_sales_summary").createOrReplaceTempView("daily_sales_preview")
    return lake.list_tables(GOLD)


def catalog_browse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored tables of the three layers, each readable by its qualified name."""
    lake, _ = _refreshed_lake(spark, tables_dir)
    listed = lake.list_all_tables(MEDALLION)
    for layer, table in [(r["namespace"], r["table_name"]) for r in listed.collect()]:  # table names only
        spark.sql(f"SELECT * FROM {lake.qualified(layer, table)} LIMIT 0").collect()
    return listed


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the bronze rows the silver models drop, with the first reason."""
    lake = fresh_lake(spark)
    b = {name: read(spark, tables_dir, f"{BRONZE_PREFIX}{name}") for name in BRONZE_TABLES}
    rejects = silver_rejects_op(b["customers"], b["products"], b["orders"], b["order_items"])
    return lake.create_as_select(rejects, "quarantine", "silver_rejects")


def bronze_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite bronze order items with each distinct version once, first stamp kept.

    The compacted rows are written to a new folder and the table is then pointed
    at it in one catalog update, so readers see either the old or the new table.
    """
    lake = fresh_lake(spark)
    stage_bronze(lake, tables(spark, tables_dir), ("order_items",))
    compacted = compact_versions(lake.read("bronze", "order_items"))
    new_location = scratch_path(spark, lake, "order_items_compacted")
    compacted.write.parquet(new_location)
    lake.set_location("bronze", "order_items", new_location)
    return lake.read("bronze", "order_items")


# ---- reference statements (DuckDB) ---------------------------------------------------

_RUN_TS_SQL = "TIMESTAMPTZ '2025-07-01 02:00:00+00'"
_BRONZE_KEYS = (("customers", "customer_id"), ("products", "product_id"), ("orders", "order_id"),
                ("order_items", "order_item_id"))


def _values(rows: list[tuple], columns: str) -> str:
    body = ", ".join("(" + ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in r) + ")" for r in rows)
    return f"SELECT * FROM (VALUES {body}) AS t({columns})"


def _count_union(named: list[tuple[str, str, str]], with_layer: bool) -> str:
    parts = []
    for layer, name, sql in named:
        lead = f"'{layer}' AS layer, " if with_layer else ""
        parts.append(f"SELECT {lead}'{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})")
    return " UNION ALL ".join(parts)


def _silver_statements() -> list[tuple[str, str]]:
    return [("silver_customers", silver.SILVER_CUSTOMERS_SQL), ("silver_orders", silver.SILVER_ORDERS_SQL),
            ("silver_products", silver.SILVER_PRODUCTS_SQL), ("silver_order_items", silver.SILVER_ORDER_ITEMS_SQL)]


def _gold_statements() -> list[tuple[str, str]]:
    return [("gold_customer_ltv", gold.GOLD_CUSTOMER_LTV_SQL), ("gold_product_sales", gold.GOLD_PRODUCT_SALES_SQL),
            ("gold_daily_sales_summary", gold.GOLD_DAILY_SALES_SUMMARY_SQL)]


def _loaded_bronze_sql(name: str) -> str:
    """bronze_<name> after one load at the run time: old rows plus changed source rows."""
    return (f"SELECT * FROM bronze_{name} UNION ALL SELECT *, {_RUN_TS_SQL} AS ingestion_timestamp "
            f"FROM src_{name} WHERE updated_at > (SELECT max(ingestion_timestamp) AT TIME ZONE 'UTC' "
            f"FROM bronze_{name})")


def _refresh_sql(current_only: bool) -> str:
    outer = ", ".join(f"n_{name} AS ({_loaded_bronze_sql(name)})" for name, _ in _BRONZE_KEYS)
    if current_only:
        reduced = ", ".join(
            f"bronze_{name} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC) AS rn FROM n_{name}) WHERE rn = 1)"
            for name, key in _BRONZE_KEYS)
    else:
        reduced = ", ".join(f"bronze_{name} AS (SELECT * FROM n_{name})" for name, _ in _BRONZE_KEYS)
    bronze_counts = _count_union([("bronze", name, f"SELECT * FROM n_{name}") for name, _ in _BRONZE_KEYS], True)
    model_counts = _count_union([("silver", n, q) for n, q in _silver_statements()]
                                + [("gold", n, q) for n, q in _gold_statements()], True)
    return f"WITH {outer} {bronze_counts} UNION ALL SELECT * FROM (WITH {reduced} {model_counts})"


CREATE_SCHEMA_IF_MISSING_SQL = _values([("bronze",), ("silver",), ("gold",)], "namespace")
CREATE_TABLE_IF_MISSING_SQL = f"SELECT *, {_RUN_TS_SQL} AS ingestion_timestamp FROM src_customers WHERE false"
APPEND_TABLE_SQL = (f"SELECT * FROM bronze_customers UNION ALL SELECT *, {_RUN_TS_SQL} AS ingestion_timestamp "
                    f"FROM src_customers WHERE updated_at > TIMESTAMP '2025-06-29 00:00:00'")
CREATE_TABLE_AS_SELECT_SQL = gold.GOLD_DAILY_SALES_SUMMARY_SQL
DEMO_TABLE_SETUP_SQL = _values([("silver.test", 10), ("gold.test_table", 0), ("silver.products", 0)],
                               "table_name, row_count")
WRITE_PARTITIONED_SQL = "SELECT * FROM bronze_orders"
TABLE_SCAN_SQL = "SELECT * FROM bronze_products"
SILVER_BUILD_SQL = _count_union([("silver", n, q) for n, q in _silver_statements()], False)
GOLD_BUILD_SQL = _count_union([("gold", n, q) for n, q in _gold_statements()], False)
MEDALLION_REFRESH_SQL = _refresh_sql(current_only=False)
MEDALLION_REFRESH_CURRENT_SQL = _refresh_sql(current_only=True)
MEDALLION_REFRESH_INCREMENTAL_SQL = MEDALLION_REFRESH_SQL
SHOW_CATALOGS_SQL = _values([("spark_catalog",)], "catalog")
SHOW_SCHEMAS_SQL = _values([("default",), ("bronze",), ("silver",), ("gold",)], "namespace")
SHOW_TABLES_SQL = _values([("gold", n) for n, _ in _gold_statements()], "namespace, table_name")
CATALOG_BROWSE_SQL = _values([("bronze", n) for n, _ in _BRONZE_KEYS] + [("silver", n) for n, _ in
                                                                        _silver_statements()]
                             + [("gold", n) for n, _ in _gold_statements()], "namespace, table_name")
BRONZE_COMPACTION_SQL = """
SELECT order_item_id, order_id, product_id, quantity, created_at, updated_at,
       MIN(ingestion_timestamp) AS ingestion_timestamp
FROM bronze_order_items GROUP BY order_item_id, order_id, product_id, quantity, created_at, updated_at
"""
SILVER_REJECTS_SQL = """
SELECT 'customers' AS table_name, customer_id AS row_id, ingestion_timestamp,
       CASE WHEN email IS NULL THEN 'email_null' ELSE 'email_too_short' END AS reason
FROM bronze_customers WHERE email IS NULL OR length(email) <= 5
UNION ALL
SELECT 'orders', order_id, ingestion_timestamp,
       CASE WHEN coalesce(amount <= 0, true) THEN 'amount_not_positive' ELSE 'customer_unmatched' END
FROM bronze_orders o
WHERE coalesce(amount <= 0, true) OR customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM bronze_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'products', product_id, ingestion_timestamp, 'price_not_positive'
FROM bronze_products WHERE coalesce(price <= 0, true)
UNION ALL
SELECT 'order_items', order_item_id, ingestion_timestamp,
       CASE WHEN coalesce(quantity <= 0, true) THEN 'quantity_not_positive'
            WHEN order_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_orders o WHERE o.order_id = i.order_id)
              THEN 'order_unmatched'
            ELSE 'product_unmatched' END
FROM bronze_order_items i
WHERE coalesce(quantity <= 0, true)
   OR order_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_orders o WHERE o.order_id = i.order_id)
   OR product_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_products p WHERE p.product_id = i.product_id)
"""
