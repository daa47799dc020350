"""Incremental silver maintenance produces exactly the tables a full rebuild produces."""

from __future__ import annotations

import pytest

from strata.jobs.common import SOURCE_PREFIX, SOURCE_SCHEMA_NAME, fresh_lake, stage_bronze, tables
from strata.plans.ingest import strip_prefix
from strata.plans.pipeline import BRONZE_TABLES, SILVER, SILVER_TABLES, bronze_inputs, build_silver_tables, refresh
from strata.plans.silver import build_silver
from tests.conftest import data_dir


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_refresh_equals_rebuild(spark, folder):
    lake = fresh_lake(spark)
    src = tables(spark, data_dir(folder))
    stage_bronze(lake, src, BRONZE_TABLES)
    build_silver_tables(lake, bronze_inputs(lake))
    for run in ("2025-07-01 02:00:00", "2025-07-05 02:00:00"):  # the second run loads future-dated rows
        refresh(src, lake, SOURCE_SCHEMA_NAME, run_ts=run, incremental=True,
                target_name=strip_prefix(SOURCE_PREFIX))
        b = bronze_inputs(lake)
        full = build_silver(b["customers"], b["products"], b["orders"], b["order_items"])
        for name in SILVER_TABLES:
            assert same(lake.read(SILVER, name), full[name]), (run, name)


def equals_rebuild(lake):
    b = bronze_inputs(lake)
    full = build_silver(b["customers"], b["products"], b["orders"], b["order_items"])
    return [name for name in SILVER_TABLES if not same(lake.read(SILVER, name), full[name])] == []


def test_incremental_refresh_after_one_of_current_versions(spark):
    lake = fresh_lake(spark)
    src = tables(spark, data_dir("sf0.001"))
    stage_bronze(lake, src, BRONZE_TABLES)
    for run, current in (("2025-07-01 02:00:00", True), ("2025-07-02 02:00:00", False)):
        refresh(src, lake, SOURCE_SCHEMA_NAME, run_ts=run, current_only=current, incremental=not current,
                target_name=strip_prefix(SOURCE_PREFIX))
    assert equals_rebuild(lake)
