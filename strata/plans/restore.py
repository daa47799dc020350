"""Rebuild the operational database's tables from bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.repair import hold_back
from strata.operators.versions import latest_version
from strata.schemas import BOUNDED_TEXT, FOREIGN_KEYS, KEYS, LONGEST_TEXT, SOURCE_SCHEMAS, UNIQUE
from strata.sinks.lake import Lake

RESTORED = "restored"
QUARANTINE = "quarantine"


def restore_source(bronze: dict[str, DataFrame], lake: Lake, layer: str = RESTORED) -> DataFrame:
    """Store the current version of every source row that satisfies the source's constraints.

    Writes one table per source table with the source's columns, ready to be copied back, and
    ``quarantine`` with the rows held back and why. Returns the quarantine table.
    """
    current = {name: latest_version(bronze[name], KEYS[name]).select(schema.names) for name, schema in SOURCE_SCHEMAS.items()}
    kept, held = hold_back(current, KEYS, BOUNDED_TEXT, LONGEST_TEXT, UNIQUE, FOREIGN_KEYS)
    for name, rows in kept.items():
        lake.replace(rows, layer, name)
    return lake.replace(held, layer, QUARANTINE)


# ---- reference statement (DuckDB) -----------------------------------------------------

def _latest_sql(table: str, key: str) -> str:
    return (f"(SELECT DISTINCT ON ({key}) * FROM bronze_{table} "
            f"ORDER BY {key}, updated_at DESC NULLS LAST, ingestion_timestamp DESC)")


RESTORE_SOURCE_SQL = f"""
WITH c AS (SELECT *, coalesce(length(name) > 255, false) OR coalesce(length(email) > 255, false) AS long FROM {_latest_sql('customers', 'customer_id')}),
c2 AS (SELECT customer_id, CASE WHEN long THEN 'value_too_long' WHEN EXISTS (
         SELECT 1 FROM c d WHERE NOT d.long AND d.email = c.email AND d.customer_id < c.customer_id) THEN 'email_taken' END AS reason FROM c),
p AS (SELECT product_id, CASE WHEN length(name) > 255 THEN 'value_too_long' END AS reason FROM {_latest_sql('products', 'product_id')}),
o AS (SELECT order_id, CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c2 WHERE reason IS NULL)
      THEN 'parent_missing' END AS reason FROM {_latest_sql('orders', 'order_id')}),
i AS (SELECT order_item_id, CASE WHEN (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o WHERE reason IS NULL))
      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p WHERE reason IS NULL))
      THEN 'parent_missing' END AS reason FROM {_latest_sql('order_items', 'order_item_id')})
SELECT 'customers' AS table_name, customer_id AS row_id, reason FROM c2 WHERE reason IS NOT NULL
UNION ALL SELECT 'products', product_id, reason FROM p WHERE reason IS NOT NULL
UNION ALL SELECT 'orders', order_id, reason FROM o WHERE reason IS NOT NULL
UNION ALL SELECT 'order_items', order_item_id, reason FROM i WHERE reason IS NOT NULL
"""
