"""Constraint checks and data-quality reports.

The source declares keys, a unique column and foreign keys; the lake declares
none. These operators report violations as DataFrames. Every check is an
aggregation or an anti/outer join on the checked key, so it runs distributed
and reports counts or offending rows, never whole tables on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import clean_text, code_points
from strata.functions.time import wall_time_literal
from strata.operators.versions import latest_version
from strata.plans.silver import MIN_EMAIL_LENGTH, usable_email


def check_unique(df: DataFrame, columns: str | Sequence[str], primary: bool = False,
                 count_name: str = "occurrences") -> DataFrame:
    """Values held by more than one row. For a unique column NULL never violates;
    for a primary key NULL is a violation (reported, with its count, as a group)."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    if primary:
        has_null = F.lit(False)
        for c in cols:
            has_null = has_null | F.col(c).isNull()
        return counted.where((F.col(count_name) > 1) | has_null)
    no_null = F.lit(True)
    for c in cols:
        no_null = no_null & F.col(c).isNotNull()
    return counted.where(no_null & (F.col(count_name) > 1))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_column: str,
                      parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (NULL is not a violation)."""
    parent_column = parent_column or child_column
    keys = parent.select(F.col(parent_column).alias(child_column)).where(F.col(child_column).isNotNull())
    return child.where(F.col(child_column).isNotNull()).join(keys, child_column, "left_anti")


def _with_found(df: DataFrame, parent: DataFrame, column: str, parent_column: str, flag: str) -> DataFrame:
    """Mark whether each row's reference has a parent (a left join on distinct parent keys)."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    return df.join(keys, column, "left")


def _not_positive(c: str) -> Column:
    return F.coalesce(F.col(c) <= 0, F.lit(True))


def data_quality_report(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
                        as_of: dt.datetime | str) -> DataFrame:
    """Rule violations per source table: (table_name, rule, violations, row_count).

    Each table is read once and all its rules are counted in one aggregation;
    reference rules use a left join on distinct parent keys. ``as_of`` is the
    time after which a change time counts as lying in the future.
    """
    future = wall_time_literal(as_of)

    def common(df: DataFrame) -> list[tuple[str, Column]]:
        return [
            ("updated_at_null", F.col("updated_at").isNull()),
            ("updated_at_before_created", F.col("updated_at") < F.col("created_at")),
            ("updated_at_future", F.col("updated_at") > future),
        ]

    def report(name: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
        counts = [F.count(F.lit(1)).alias("row_count")] + [
            F.count(F.when(cond, F.lit(1))).alias(rule) for rule, cond in rules]
        agg = df.agg(*counts)
        stacked = ", ".join(f"'{rule}', `{rule}`" for rule, _ in rules)
        return agg.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, violations)", "row_count").select(
            F.lit(name).alias("table_name"), "rule", F.col("violations").cast("bigint"), "row_count")

    cust = report("src_customers", customers, common(customers) + [
        ("email_null", F.col("email").isNull()),
        ("email_short", F.col("email").isNotNull() & (code_points("email") < MIN_EMAIL_LENGTH)),
    ])
    o = _with_found(orders, customers, "customer_id", "customer_id", "_customer_found")
    ords = report("src_orders", o, common(o) + [
        ("customer_null", F.col("customer_id").isNull()),
        ("customer_orphan", F.col("customer_id").isNotNull() & F.col("_customer_found").isNull()),
        ("amount_not_positive", _not_positive("amount")),
        ("order_date_null", F.col("order_date").isNull()),
    ])
    prods = report("src_products", products, common(products) + [("price_not_positive", _not_positive("price"))])
    i = _with_found(items, orders, "order_id", "order_id", "_order_found")
    i = _with_found(i, products, "product_id", "product_id", "_product_found")
    its = report("src_order_items", i, common(i) + [
        ("order_orphan", F.col("order_id").isNotNull() & F.col("_order_found").isNull()),
        ("product_orphan", F.col("product_id").isNotNull() & F.col("_product_found").isNull()),
        ("quantity_not_positive", _not_positive("quantity")),
    ])
    return cust.unionByName(ords).unionByName(prods).unionByName(its)


def _first_reason(*cases: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in cases:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def silver_rejects(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
                   stamp_column: str = "ingestion_timestamp") -> DataFrame:
    """Bronze rows the silver models drop, each with the first reason that applies:
    (table_name, row_id, ingestion_timestamp, reason). Repeats are kept."""

    def rejected(name: str, df: DataFrame, key: str, reason: Column) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"),
                         F.col(stamp_column).alias("ingestion_timestamp"), reason.alias("reason")) \
            .where(F.col("reason").isNotNull())

    c = rejected("customers", customers, "customer_id", _first_reason(
        (F.col("email").isNull(), "email_null"),
        (~usable_email(), "email_too_short")))
    o = _with_found(orders, customers, "customer_id", "customer_id", "_found")
    o = rejected("orders", o, "order_id", _first_reason(
        (_not_positive("amount"), "amount_not_positive"),
        (F.col("_found").isNull(), "customer_unmatched")))
    p = rejected("products", products, "product_id", _first_reason(
        (_not_positive("price"), "price_not_positive")))
    i = _with_found(items, orders, "order_id", "order_id", "_order_found")
    i = _with_found(i, products, "product_id", "product_id", "_product_found")
    i = rejected("order_items", i, "order_item_id", _first_reason(
        (_not_positive("quantity"), "quantity_not_positive"),
        (F.col("_order_found").isNull(), "order_unmatched"),
        (F.col("_product_found").isNull(), "product_unmatched")))
    return c.unionByName(o).unionByName(p).unionByName(i)


def cleaned_email_conflicts(customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Cleaned emails shared by several current customers:
    (cleaned_email, customer_count, first_customer_id). NULL emails are ignored."""
    current = latest_version(customers, key)
    cleaned = current.where(F.col("email").isNotNull()).select(key, clean_text("email").alias("cleaned_email"))
    return cleaned.groupBy("cleaned_email").agg(
        F.count_distinct(key).alias("customer_count"), F.min(key).alias("first_customer_id")
    ).where(F.col("customer_count") >= 2)


def reconcile(current: DataFrame, source: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """Keys missing on one side or different on ``compare`` columns (NULLs equal):
    (key, status) with status missing_in_bronze, deleted_in_source or changed."""
    left = current.select(key, *[F.col(c).alias(f"_b_{c}") for c in compare], F.lit(True).alias("_in_b"))
    right = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in compare], F.lit(True).alias("_in_s"))
    joined = left.join(right, key, "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_s_{c}"))
    status = (F.when(F.col("_in_b").isNull(), F.lit("missing_in_bronze"))
              .when(F.col("_in_s").isNull(), F.lit("deleted_in_source"))
              .when(~same, F.lit("changed")))
    return joined.select(key, status.alias("status")).where(F.col("status").isNotNull())


def missed_changes(source: DataFrame, stored: DataFrame, key: str, watermark: dt.datetime | None,
                   change_column: str = "updated_at") -> DataFrame:
    """Source rows a latest-load-time watermark can no longer pick up: changed at or
    before the watermark (a UTC wall time), yet no stored row has their key and
    change time. These are late commits and backdated changes; a load with a
    lookback window catches them.

    Only stored rows changed at or before the watermark can match, and the stored
    side is reduced to distinct (key, change time) before the anti-join.
    """
    if watermark is None:
        return source.limit(0).select(key, change_column)
    upper = wall_time_literal(watermark)
    candidates = source.where(F.col(change_column) <= upper).select(key, change_column)
    seen = stored.where(F.col(change_column) <= upper).select(key, change_column).distinct()
    return candidates.join(seen, [key, change_column], "left_anti")


def filled_columns(df: DataFrame) -> DataFrame:
    """How far each column is filled: (column_name, position, row_count, filled_count), in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[F.count(F.col(f"`{c}`")) for c in df.columns]).alias("filled"))
    names = F.array(*[F.lit(c) for c in df.columns])
    return (counts.select("row_count", F.posexplode("filled").alias("at", "filled_count"))
            .select(names[F.col("at")].alias("column_name"), (F.col("at") + 1).alias("position"), "row_count", "filled_count"))
