"""The medallion pipeline: load bronze, then store silver, then gold.

Silver is computed from bronze and stored; gold is computed from the stored
silver tables, so each layer is materialised once and read back by the next.
Every table is replaced on a rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import now_utc, parse_instant
from strata.operators.versions import latest_version
from strata.plans.gold import build_gold
from strata.plans.incremental import apply_new_bronze, bronze_state, record_applied
from strata.plans.ingest import BRONZE, load_schema
from strata.plans.silver import build_silver
from strata.schemas import KEYS
from strata.sinks.lake import Lake
from strata.sources.base import Source

SILVER = "silver"
GOLD = "gold"
BRONZE_TABLES = ("customers", "products", "orders", "order_items")
SILVER_TABLES = ("silver_customers", "silver_orders", "silver_products", "silver_order_items")
GOLD_TABLES = ("gold_customer_ltv", "gold_product_sales", "gold_daily_sales_summary")


def bronze_inputs(lake: Lake, current_only: bool = False) -> dict[str, DataFrame]:
    """The four bronze tables, or with ``current_only`` one latest version per key."""
    tables = {name: lake.read(BRONZE, name) for name in BRONZE_TABLES}
    if current_only:
        tables = {name: latest_version(df, KEYS[name]) for name, df in tables.items()}
    return tables


def build_silver_tables(lake: Lake, bronze: dict[str, DataFrame], current_only: bool = False) -> dict[str, DataFrame]:
    """Store the four silver models (replacing earlier versions); returns the stored tables.

    Tables built from every version also note which bronze rows they hold, for later
    incremental refreshes; say so with ``current_only`` when ``bronze`` is reduced.

    The tables are not bucketed: gold aggregates them map-side before any
    shuffle, so a bucketed layout would save only small shuffles while every
    write of the largest silver table would pay a sort by bucket.
    """
    models = build_silver(bronze["customers"], bronze["products"], bronze["orders"], bronze["order_items"])
    state = None if current_only else bronze_state(bronze)
    stored = {name: lake.replace(df, SILVER, name) for name, df in models.items()}
    record_applied(lake, state)
    return stored


def build_gold_tables(lake: Lake) -> dict[str, DataFrame]:
    """Store the three gold models computed from the stored silver tables."""
    silver = {name: lake.read(SILVER, name) for name in SILVER_TABLES}
    return {name: lake.replace(df, GOLD, name) for name, df in build_gold(silver).items()}


def row_counts(lake: Lake, tables: list[tuple[str, str]], with_layer: bool = True) -> DataFrame:
    """(layer, table_name, row_count) of stored tables, counted lazily by Spark."""
    frames = []
    for layer, name in tables:
        counted = lake.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
        cols = ([F.lit(layer).alias("layer")] if with_layer else []) + [F.lit(name).alias("table_name"), "row_count"]
        frames.append(counted.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refresh(source: Source, lake: Lake, schema: str, *, run_ts: dt.datetime | str | None = None,
            current_only: bool = False, incremental: bool = False, ranges: int | None = None,
            target_name: Callable[[str], str] = lambda n: n) -> DataFrame:
    """One load of every bronze table, then silver, then gold.

    With ``current_only`` silver and gold are built from the latest version of
    each key while bronze keeps every row. With ``incremental`` (every-version
    silver only) stored silver tables receive just the rows that bronze rows
    loaded since their last refresh add; they are rebuilt in full when they are
    missing, were built with ``current_only`` or were left by a stopped refresh. ``ranges``
    splits first loads by key. Returns (layer, table_name, row_count) for the eleven tables.
    """
    run_ts = parse_instant(run_ts) if run_ts is not None else now_utc()
    lake.create_layers()
    load_schema(source, lake, schema, run_ts=run_ts, target_name=target_name, ranges=ranges).collect()
    if not (incremental and not current_only and apply_new_bronze(lake, bronze_inputs(lake))):
        build_silver_tables(lake, bronze_inputs(lake, current_only), current_only)
    build_gold_tables(lake)
    tables = ([(BRONZE, t) for t in BRONZE_TABLES] + [(SILVER, t) for t in SILVER_TABLES]
              + [(GOLD, t) for t in GOLD_TABLES])
    return row_counts(lake, tables)
