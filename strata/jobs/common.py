"""Shared pieces of the jobs: the tables folder, the run time, a fresh lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import SOURCE_SCHEMAS, bronze_schema
from strata.session import checkpoint_dir, configure, unique_name
from strata.sinks.lake import Lake
from strata.sources.parquet import ParquetSource

# The time the jobs load at: the day after the bronze log's last daily run.
RUN_TS = "2025-07-01 02:00:00"
SOURCE_SCHEMA_NAME = "shop"
SOURCE_PREFIX = "src_"
BRONZE_PREFIX = "bronze_"
LOOKBACK = dt.timedelta(days=30)

_DECLARED = {f"{SOURCE_PREFIX}{name}": schema for name, schema in SOURCE_SCHEMAS.items()}
_DECLARED.update({f"{BRONZE_PREFIX}{name}": bronze_schema(schema) for name, schema in SOURCE_SCHEMAS.items()})


def tables(spark: SparkSession, tables_dir: str) -> ParquetSource:
    """The folder's tables, read with their declared schemas."""
    configure(spark)
    return ParquetSource(spark, tables_dir, schemas=_DECLARED)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, with its declared schema when it has one."""
    return tables(spark, tables_dir).read(name)


def fresh_lake(spark: SparkSession) -> Lake:
    """A lake of the job's own under the session's warehouse folder."""
    return Lake.isolated(configure(spark))


def stage_bronze(lake: Lake, src: ParquetSource, names: tuple[str, ...]) -> None:
    """Copy the folder's bronze tables into the lake's bronze layer (a restore)."""
    lake.create_namespace("bronze")
    for name in names:
        lake.create_as_select(src.read(f"{BRONZE_PREFIX}{name}"), "bronze", name)


def attach_bronze(lake: Lake, src: ParquetSource, names: tuple[str, ...]) -> None:
    """Make the folder's bronze tables known to the lake where they lie; for jobs that only read them."""
    for name in names:
        lake.register("bronze", name, src.path(f"{BRONZE_PREFIX}{name}"))


def scratch_path(spark: SparkSession, lake: Lake, name: str) -> str:
    """A folder for a job's own files inside its lake."""
    return f"{lake.root}/{unique_name(name + '_')}"


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh streaming checkpoint folder under the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{unique_name(name + '_')}"
