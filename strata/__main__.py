"""Command line: run the pipeline as a scheduled Spark job.

    python -m strata refresh --source /data/shop_export --schema shop --lake s3a://wh/lake
    spark-submit --py-files strata.zip strata/__main__.py refresh --source ... --lake ... --cluster
    python -m strata refresh --source ... --lake ... [--incremental | --current-only] [--run-ts ...]
    python -m strata load --source ... --lake ... --table src_orders [--lookback-days 30 --key order_id]

The source is a folder of Parquet tables (``<name>.parquet``) with its own table listing, or
a database given by its JDBC address. Its user and password come from the environment
(``SOURCE_USER``, ``SOURCE_PASSWORD``), and the driver's jar from Spark's ``--jars``:

    spark-submit --jars postgresql.jar ... refresh --source jdbc:postgresql://db/shop --schema public --lake ...

A table's first load is read in ``--ranges`` parts of its key at once. ``--source-prefix``
names the prefix stripped to get bronze table names.
Results are printed as small tables of counts.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from strata.plans.ingest import load_table, strip_prefix
from strata.plans.pipeline import refresh
from strata.schemas import SOURCE_SCHEMAS
from strata.session import build_session
from strata.sinks.lake import Lake
from strata.sources.base import Source
from strata.sources.jdbc import JdbcSource
from strata.sources.parquet import ParquetSource


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strata", description="medallion table jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "load"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--source", required=True, help="folder of the source's Parquet tables, or a jdbc: address")
        cmd.add_argument("--driver", default=None, help="class of the database's JDBC driver, if Spark does not find it")
        cmd.add_argument("--ranges", type=int, default=8, help="parts of the key that a database table's first load reads at once")
        cmd.add_argument("--schema", default="shop", help="source schema")
        cmd.add_argument("--lake", required=True, help="root folder of the lake")
        cmd.add_argument("--prefix", default="", help="namespace prefix of the lake (environment)")
        cmd.add_argument("--source-prefix", default="src_", help="prefix of source table names")
        cmd.add_argument("--run-ts", default=None, help="load time (UTC); default: now")
        cmd.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    ref = sub.choices["refresh"]
    mode = ref.add_mutually_exclusive_group()
    mode.add_argument("--incremental", action="store_true", help="append only the rows the load adds to silver")
    mode.add_argument("--current-only", action="store_true", help="build silver and gold from current versions")
    load = sub.choices["load"]
    load.add_argument("--table", required=True, help="source table to load")
    load.add_argument("--watermark-column", default=None, help="change column to take the watermark from")
    load.add_argument("--lookback-days", type=float, default=None, help="re-read window before the watermark")
    load.add_argument("--key", default=None, help="key column, needed with a lookback and for ranges")
    return parser


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        given = {"user": os.environ.get("SOURCE_USER"), "password": os.environ.get("SOURCE_PASSWORD"), "driver": args.driver}
        return JdbcSource(spark, args.source, args.schema, {name: value for name, value in given.items() if value})
    return ParquetSource(spark, args.source, schemas={f"{args.source_prefix}{name}": schema for name, schema in SOURCE_SCHEMAS.items()})


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(cluster=args.cluster)
    source = _source(spark, args)
    ranges = None if source.repeatable_reads else args.ranges  # files are split by Spark itself
    lake = Lake(spark, root=args.lake, prefix=args.prefix)
    target_name = strip_prefix(args.source_prefix)
    if args.command == "refresh":
        counts = refresh(source, lake, args.schema, run_ts=args.run_ts, incremental=args.incremental,
                         current_only=args.current_only, target_name=target_name, ranges=ranges)
        counts.show(truncate=False)
        return 0
    lookback = dt.timedelta(days=args.lookback_days) if args.lookback_days else None
    result = load_table(source, args.table, lake, target_name(args.table), run_ts=args.run_ts,
                        watermark_column=args.watermark_column, lookback=lookback, key=args.key,
                        ranges=ranges)
    print(f"{result.table} -> bronze.{result.target}: {result.rows} rows, watermark {result.watermark}, "
          f"created {result.created}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
