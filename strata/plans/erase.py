"""Erase the names and emails of customers from every layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.gold import GOLD_CUSTOMER_LTV_SQL, gold_customer_ltv
from strata.plans.incremental import bronze_state, record_applied
from strata.plans.silver import SILVER_CUSTOMERS_SQL, SILVER_ORDERS_SQL, silver_customers, silver_orders
from strata.session import stored
from strata.sinks.lake import Lake

PERSONAL = ("name", "email")
# Tables that hold customer names: layer, table and column of the name.
NAMED_TABLES = (("bronze", "customers", "name"), ("silver", "silver_customers", "cleaned_name"), ("silver", "silver_orders", "customer_name"),
                ("gold", "gold_customer_ltv", "customer_name"))
BRONZE_TABLES = ("customers", "products", "orders", "order_items")


def _names(lake: Lake) -> list[tuple[str, int, int]]:
    """(table, rows, rows without a name) of every table with customer names."""
    counts = [lake.read(layer, table).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(column).isNull(), 1)).alias("unnamed"))
              .select(F.lit(table).alias("table"), "rows", "unnamed") for layer, table, column in NAMED_TABLES]
    return sorted(map(tuple, reduce(DataFrame.unionByName, counts).collect()))


def erase_customers(lake: Lake, customers: DataFrame) -> DataFrame:
    """Remove name and email from all rows of the given ``customer_id``s, in every layer.

    Rows and sales figures stay. Of the eleven tables only the four with customer names are
    written anew, and no earlier version of them is kept, so no stored file has the erased text.
    If nothing is left to erase, nothing is written. Returns (table_name, rows_before,
    rows_after, unnamed_before, unnamed_after).
    """
    before = _names(lake)
    bronze = {name: lake.read("bronze", name) for name in BRONZE_TABLES}
    erased = stored(customers.where("customer_id is not null").select("customer_id", F.lit(True).alias("erased")).distinct())
    held = [bronze["customers"].where("email is not null"), *(lake.read(layer, table).where(F.col(c).isNotNull()) for layer, table, c in NAMED_TABLES)]
    if not all(rows.join(erased, "customer_id", "left_semi").isEmpty() for rows in held):
        columns = [F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else c for c in bronze["customers"].columns]
        changed = lake.replace(bronze["customers"].join(erased, "customer_id", "left").select(columns), "bronze", "customers")
        record_applied(lake, None)
        named = {"silver_customers": silver_customers(changed), "silver_orders": silver_orders(bronze["orders"], changed)}
        silver = {name: lake.replace(rows, "silver", name) for name, rows in named.items()}
        lake.replace(gold_customer_ltv(silver["silver_customers"], silver["silver_orders"]), "gold", "gold_customer_ltv")
        record_applied(lake, bronze_state({**bronze, "customers": changed}))
    for layer, table, _ in NAMED_TABLES:  # also those that an erasure left when it was stopped
        lake.drop_earlier(layer, table)
    rows = [(table, n, m, unnamed, later) for (table, n, unnamed), (_, m, later) in zip(before, _names(lake))]
    return lake.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, unnamed_before long, unnamed_after long")


# ---- reference statement (DuckDB): customers that the source no longer has -------------------

_ERASED_SQL = """(SELECT * REPLACE (CASE WHEN customer_id IN (SELECT customer_id FROM src_customers) THEN name END AS name,
    CASE WHEN customer_id IN (SELECT customer_id FROM src_customers) THEN email END AS email) FROM bronze_customers)"""


def _counts_sql(table: str, column: str, rows: str) -> str:
    count = "(SELECT count(*) FROM ({0}){1})"
    after = rows.replace("bronze_customers", _ERASED_SQL)
    unnamed = f" WHERE {column} IS NULL"
    return (f"SELECT '{table}' AS table_name, {count.format(rows, '')} AS rows_before, {count.format(after, '')} AS rows_after, "
            f"{count.format(rows, unnamed)} AS unnamed_before, {count.format(after, unnamed)} AS unnamed_after")


ERASE_DELETED_CUSTOMERS_SQL = " UNION ALL ".join([
    _counts_sql("customers", "name", "SELECT * FROM bronze_customers"), _counts_sql("silver_customers", "cleaned_name", SILVER_CUSTOMERS_SQL),
    _counts_sql("silver_orders", "customer_name", SILVER_ORDERS_SQL), _counts_sql("gold_customer_ltv", "customer_name", GOLD_CUSTOMER_LTV_SQL)])
