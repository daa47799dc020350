"""Jobs that check and audit the source and the bronze log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import parse_instant
from strata.jobs.common import BRONZE_PREFIX, RUN_TS, read
from strata.operators import quality
from strata.operators.versions import latest_version, version_intervals as version_intervals_op
from strata.operators.versions import load_freshness as freshness
from strata.plans.ingest import column_max
from strata.plans.silver import clean_text_sql
from strata.plans.pipeline import BRONZE_TABLES
from strata.schemas import KEYS, STAMP_COLUMN


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails held by more than one source customer (exact comparison, NULL never violates)."""
    return quality.check_unique(read(spark, tables_dir, "src_customers"), "email")


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items whose order_id matches no source order."""
    orphans = quality.check_foreign_key(read(spark, tables_dir, "src_order_items"),
                                        read(spark, tables_dir, "src_orders"), "order_id")
    return orphans.select("order_item_id", "order_id")


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations per source table (22 rules, zeros included)."""
    src = {name: read(spark, tables_dir, f"src_{name}") for name in BRONZE_TABLES}
    return quality.data_quality_report(src["customers"], src["products"], src["orders"], src["order_items"],
                                       as_of=parse_instant(RUN_TS))


def cleaned_email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned emails shared by several current customers (the unique constraint lets them through)."""
    return quality.cleaned_email_conflicts(read(spark, tables_dir, "bronze_customers"))


def bronze_source_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders missing in bronze, deleted in the source, or different."""
    current = latest_version(read(spark, tables_dir, "bronze_orders"), "order_id")
    return quality.reconcile(current, read(spark, tables_dir, "src_orders"), "order_id",
                             ["customer_id", "order_date", "amount", "created_at", "updated_at"])


def version_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each customer version in the bronze log."""
    return version_intervals_op(read(spark, tables_dir, "bronze_customers"), "customer_id",
                                ["name", "email", "created_at", "updated_at"])


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct keys each load brought into each bronze table."""
    frames = []
    for name in BRONZE_TABLES:
        df = read(spark, tables_dir, f"{BRONZE_PREFIX}{name}")
        frames.append(df.groupBy(STAMP_COLUMN).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(KEYS[name]).alias("key_count")
        ).select(F.lit(name).alias("table_name"), STAMP_COLUMN, "row_count", "key_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- reference statements (DuckDB) ---------------------------------------------------

CHECK_UNIQUE_SQL = """
SELECT email, COUNT(*) AS occurrences FROM src_customers WHERE email IS NOT NULL
GROUP BY email HAVING COUNT(*) > 1
"""
CHECK_FOREIGN_KEY_SQL = """
SELECT order_item_id, order_id FROM src_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.order_id = i.order_id)
"""


def _rules_sql(table: str, rules: list[tuple[str, str]], source: str | None = None) -> str:
    counts = ", ".join(f"COUNT(*) FILTER (WHERE {cond}) AS {rule}" for rule, cond in rules)
    unpivot = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, {rule} AS violations, row_count FROM c"
        for rule, _ in rules)
    return f"(WITH c AS (SELECT COUNT(*) AS row_count, {counts} FROM {source or table}) {unpivot})"


_COMMON_RULES = [
    ("updated_at_null", "updated_at IS NULL"),
    ("updated_at_before_created", "updated_at < created_at"),
    ("updated_at_future", "updated_at > TIMESTAMP '2025-07-01 02:00:00'"),
]
_NOT_POSITIVE = "coalesce({c} <= 0, true)"

DATA_QUALITY_REPORT_SQL = " UNION ALL ".join([
    _rules_sql("src_customers", _COMMON_RULES + [
        ("email_null", "email IS NULL"), ("email_short", "email IS NOT NULL AND length(email) <= 5")]),
    _rules_sql("src_orders", _COMMON_RULES + [
        ("customer_null", "customer_id IS NULL"),
        ("customer_orphan", "customer_id IS NOT NULL AND customer_id NOT IN "
                            "(SELECT customer_id FROM src_customers WHERE customer_id IS NOT NULL)"),
        ("amount_not_positive", _NOT_POSITIVE.format(c="amount")),
        ("order_date_null", "order_date IS NULL")]),
    _rules_sql("src_products", _COMMON_RULES + [("price_not_positive", _NOT_POSITIVE.format(c="price"))]),
    _rules_sql("src_order_items", _COMMON_RULES + [
        ("order_orphan", "order_id IS NOT NULL AND order_id NOT IN "
                         "(SELECT order_id FROM src_orders WHERE order_id IS NOT NULL)"),
        ("product_orphan", "product_id IS NOT NULL AND product_id NOT IN "
                           "(SELECT product_id FROM src_products WHERE product_id IS NOT NULL)"),
        ("quantity_not_positive", _NOT_POSITIVE.format(c="quantity"))]),
])

_LATEST_CUSTOMERS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
  ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC) AS rn FROM bronze_customers) WHERE rn = 1
"""
_LATEST_ORDERS_SQL = _LATEST_CUSTOMERS_SQL.replace("customer_id", "order_id").replace("bronze_customers",
                                                                                     "bronze_orders")


def _cleaned_email_conflicts_sql() -> str:
    return f"""
WITH cur AS ({_LATEST_CUSTOMERS_SQL}), e AS (
  SELECT customer_id, {clean_text_sql('email')} AS cleaned_email FROM cur WHERE email IS NOT NULL)
SELECT cleaned_email, COUNT(DISTINCT customer_id) AS customer_count, MIN(customer_id) AS first_customer_id
FROM e GROUP BY cleaned_email HAVING COUNT(DISTINCT customer_id) >= 2
"""


CLEANED_EMAIL_CONFLICTS_SQL = _cleaned_email_conflicts_sql()

BRONZE_SOURCE_RECONCILE_SQL = f"""
WITH b AS ({_LATEST_ORDERS_SQL})
SELECT coalesce(b.order_id, s.order_id) AS order_id,
       CASE WHEN b.order_id IS NULL THEN 'missing_in_bronze'
            WHEN s.order_id IS NULL THEN 'deleted_in_source'
            ELSE 'changed' END AS status
FROM b FULL OUTER JOIN src_orders s ON b.order_id = s.order_id
WHERE b.order_id IS NULL OR s.order_id IS NULL
   OR b.customer_id IS DISTINCT FROM s.customer_id OR b.order_date IS DISTINCT FROM s.order_date
   OR b.amount IS DISTINCT FROM s.amount OR b.created_at IS DISTINCT FROM s.created_at
   OR b.updated_at IS DISTINCT FROM s.updated_at
"""

VERSION_INTERVALS_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER w AS rn,
         lag(name) OVER w AS p_name, lag(email) OVER w AS p_email,
         lag(created_at) OVER w AS p_created, lag(updated_at) OVER w AS p_updated
  FROM bronze_customers WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)),
versions AS (
  SELECT customer_id, name, email, created_at, updated_at, ingestion_timestamp AS valid_from FROM ordered
  WHERE rn = 1 OR name IS DISTINCT FROM p_name OR email IS DISTINCT FROM p_email
     OR created_at IS DISTINCT FROM p_created OR updated_at IS DISTINCT FROM p_updated)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
"""

LOAD_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, ingestion_timestamp, COUNT(*) AS row_count, "
    f"COUNT(DISTINCT {key}) AS key_count FROM bronze_{name} GROUP BY ingestion_timestamp"
    for name, key in (("customers", "customer_id"), ("products", "product_id"), ("orders", "order_id"),
                      ("order_items", "order_item_id")))


def load_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each load picked up its rows, per bronze table and load."""
    frames = [freshness(read(spark, tables_dir, f"{BRONZE_PREFIX}{name}")).select(
        F.lit(name).alias("table_name"), "*") for name in BRONZE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def missed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows changed at or before each table's latest load that bronze does not hold."""
    frames = []
    for name in BRONZE_TABLES:
        stored = read(spark, tables_dir, f"{BRONZE_PREFIX}{name}")
        missed = quality.missed_changes(read(spark, tables_dir, f"src_{name}"), stored, KEYS[name],
                                        column_max(stored, STAMP_COLUMN))
        frames.append(missed.select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_id"),
                                    "updated_at"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


LOAD_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, ingestion_timestamp, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE updated_at IS NULL) AS null_change_rows,
       COUNT(*) FILTER (WHERE epoch_us(ingestion_timestamp) < epoch_us(updated_at)) AS future_rows,
       CAST(CAST(MAX(epoch_us(ingestion_timestamp) - epoch_us(updated_at))
         FILTER (WHERE epoch_us(ingestion_timestamp) >= epoch_us(updated_at)) AS DECIMAL(20,0)) / 1000000
         AS DECIMAL(20,6)) AS max_lag_seconds,
       round(AVG(epoch_us(ingestion_timestamp) - epoch_us(updated_at))
         FILTER (WHERE epoch_us(ingestion_timestamp) >= epoch_us(updated_at)) / 1e6, 3) AS avg_lag_seconds
FROM bronze_{name} GROUP BY ingestion_timestamp"""
    for name in BRONZE_TABLES)

MISSED_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, s.{key} AS row_id, s.updated_at FROM src_{name} s
WHERE s.updated_at <= (SELECT max(ingestion_timestamp) AT TIME ZONE 'UTC' FROM bronze_{name})
  AND NOT EXISTS (SELECT 1 FROM bronze_{name} b WHERE b.{key} = s.{key} AND b.updated_at = s.updated_at)"""
    for name, key in (("customers", "customer_id"), ("products", "product_id"), ("orders", "order_id"),
                      ("order_items", "order_item_id")))
