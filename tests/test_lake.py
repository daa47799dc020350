"""The lake catalog: namespaces, creates, appends, evolution, listings, compaction, upserts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.jobs import lake_jobs, maintenance
from strata.schemas import DEMO_PRODUCTS
from strata.sinks.lake import Lake, TableExistsError
from tests.conftest import data_dir


def test_create_namespace_is_idempotent(spark):
    lake = Lake.isolated(spark)
    assert lake.create_namespace("bronze")
    lake.create_as_select(spark.range(3), "bronze", "t")
    assert not lake.create_namespace("bronze")
    assert lake.read("bronze", "t").count() == 3


def test_namespace_at_location_holds_its_tables(spark, tmp_path):
    lake = Lake.isolated(spark)
    where = str(tmp_path / "silver_here")
    lake.create_namespace("silver", where)
    assert lake.namespace_location("silver").endswith(where)
    lake.create_as_select(spark.range(5), "silver", "copy")
    assert lake.location("silver", "copy").startswith("file:" + where) or lake.location(
        "silver", "copy").startswith(where)
    assert any(f.endswith(".parquet") for _, _, fs in os.walk(where) for f in fs)


def test_create_only_refuses_existing(spark):
    lake = Lake.isolated(spark)
    lake.create_empty("gold", "test_table", DEMO_PRODUCTS, if_missing=False)
    with pytest.raises(TableExistsError):
        lake.create_empty("gold", "test_table", DEMO_PRODUCTS, if_missing=False)
    lake.create_as_select(spark.range(2), "gold", "t")
    with pytest.raises(TableExistsError):
        lake.create_as_select(spark.range(9), "gold", "t")
    assert lake.read("gold", "t").count() == 2


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_failed_replace_keeps_the_earlier_rows(spark, partition_by):
    lake = Lake.isolated(spark)
    rows = spark.range(6).withColumn("part", F.col("id") % 2)
    for n in (6, 4, 5):  # the first version, then replacements of a first and of a later one
        lake.replace(rows.where(F.col("id") < n), "gold", "report", partition_by=partition_by)
        assert lake.read("gold", "report").count() == n
        with pytest.raises(Exception, match="made to fail"):
            lake.replace(rows.withColumn("id", F.when(F.col("id") > 2, F.raise_error(F.lit("made to fail")).cast("long"))
                                         .otherwise(F.col("id"))), "gold", "report", partition_by=partition_by)
        assert lake.read("gold", "report").count() == n
    assert [r.table_name for r in lake.list_tables("gold").collect()] == ["report"]


def data_files(root):
    return [os.path.join(d, f) for d, _, files in os.walk(root.removeprefix("file:")) for f in files if f.endswith(".parquet")]


def test_replacing_keeps_one_earlier_version(spark):
    lake = Lake.isolated(spark)
    for n in range(1, 11):
        reader = lake.read("gold", "report") if n > 1 else None
        lake.replace(spark.range(n).coalesce(1), "gold", "report")
        assert lake.read("gold", "report").count() == n
        if n > 1:
            assert reader.count() == n - 1  # planned before the replacement
        lake = Lake(spark, root=lake.root, prefix=lake.prefix)  # as the next day's run has it
    assert len(data_files(lake.root)) == 2
    assert [r.table_name for r in lake.list_tables("gold").collect()] == ["report"]


def test_replacing_forgets_the_notes_of_a_table(spark):
    lake = Lake.isolated(spark)
    lake.replace(spark.range(1), "gold", "report")
    lake.set_property("gold", "report", "strata.note", "of the first version")
    lake.replace(spark.range(2), "gold", "report")
    assert lake.get_property("gold", "report", "strata.note") == ""


def test_stop_between_the_moves_of_a_replacement(spark, monkeypatch):
    lake = Lake.isolated(spark)
    for n in (1, 2):
        lake.replace(spark.range(n), "gold", "report")
    moved, move = [], Lake.set_location

    def stop_after_first(self, *args):
        if moved:
            raise KeyboardInterrupt
        moved.append(move(self, *args))

    monkeypatch.setattr(Lake, "set_location", stop_after_first)
    with pytest.raises(KeyboardInterrupt):
        lake.replace(spark.range(3), "gold", "report")
    monkeypatch.undo()
    for n in (4, 5, 6):
        assert lake.read("gold", "report").count() in (3, n - 1)
        lake.replace(spark.range(n), "gold", "report")
        assert lake.read("gold", "report").count() == n


def test_stop_between_drop_and_rename_loses_no_table(spark, monkeypatch):
    lake = Lake.isolated(spark)
    lake.replace(spark.range(5), "gold", "report")

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(Lake, "_rename", stop)
    with pytest.raises(KeyboardInterrupt):
        lake.replace(spark.range(7).withColumn("more", F.lit(1)), "gold", "report")
    monkeypatch.undo()
    assert lake.exists("gold", "report") and lake.read("gold", "report").count() == 7
    assert not lake.exists("gold", "other")


def test_table_names_are_quoted(spark):
    lake = Lake.isolated(spark)
    for name in ("2024", "order", "1e5", "order-items"):
        lake.create_empty("bronze", name, spark.range(1).schema)
        lake.append(spark.range(3), "bronze", name)
        for n in (6, 5, 4):
            lake.replace(spark.range(n), "bronze", name)
        assert lake.exists("bronze", name) and lake.read("bronze", name).count() == 4


def test_append_evolving_refuses_type_change_without_writing(spark):
    lake = Lake.isolated(spark)
    lake.create_as_select(spark.createDataFrame([(1, "a")], "id bigint, v string"), "bronze", "t")
    with pytest.raises(TypeError):
        lake.append_evolving(spark.createDataFrame([(2, 5)], "id bigint, v int"), "bronze", "t")
    assert lake.read("bronze", "t").count() == 1
    lake.append_evolving(spark.createDataFrame([("x", 3)], "extra string, id bigint"), "bronze", "t")
    rows = {tuple(r) for r in lake.read("bronze", "t").collect()}
    assert rows == {(1, "a", None), (3, None, "x")}


def test_listing_leaves_out_temporary_views(spark):
    lake = Lake.isolated(spark)
    lake.create_as_select(spark.range(1), "gold", "report")
    spark.range(1).createOrReplaceTempView("scratch_view")
    assert [tuple(r) for r in lake.list_tables("gold").collect()] == [("gold", "report")]


def test_limit_sample_rows_are_bronze_rows(spark):
    folder = data_dir("odd")
    sample = lake_jobs.limit_sample(spark, folder)
    bronze = spark.read.parquet(os.path.join(folder, "bronze_orders.parquet"))
    assert sample.count() == 10
    assert sample.exceptAll(bronze).count() == 0


def test_schema_at_location_job(spark):
    row = lake_jobs.create_schema_at_location(spark, data_dir("sf0.01")).first()
    assert row.namespace == "silver" and "silver_location_" in row.location and not row.location.endswith("/")


def test_upsert_rewrites_only_affected_dates(spark):
    out = maintenance.gold_daily_sales_upsert(spark, data_dir("sf0.01"))
    assert out.count() == out.select("order_date").distinct().count()


def test_generators_registered_shapes(spark):
    from strata.jobs import samples

    for job, n in ((samples.generate_customers, 400), (samples.generate_products, 200),
                   (samples.generate_orders, 800), (samples.generate_order_items, 2000)):
        df = job(spark, data_dir("sf0.001"))
        assert df.count() == n
        assert df.agg(F.count_distinct(df.columns[0])).first()[0] == n


def test_report_refreshes_are_idempotent(spark):
    """Refreshing the daily report and lifetime value twice for one load gives the same tables."""
    from strata.jobs.common import RUN_TS, fresh_lake, stage_bronze, tables
    from strata.plans import upsert
    from strata.plans.gold import gold_customer_ltv_from_bronze, gold_daily_sales_from_bronze
    from strata.plans.ingest import load_table

    lake = fresh_lake(spark)
    src = tables(spark, data_dir("sf0.001"))
    stage_bronze(lake, src, ("customers", "orders"))
    orders, customers = lake.read("bronze", "orders"), lake.read("bronze", "customers")
    upsert.store_daily_sales(lake, "gold", "daily", gold_daily_sales_from_bronze(orders, customers))
    upsert.store_customer_ltv(lake, "gold", "ltv", gold_customer_ltv_from_bronze(customers, orders))
    load_table(src, "src_customers", lake, "customers", run_ts=RUN_TS)
    load_table(src, "src_orders", lake, "orders", run_ts=RUN_TS)
    orders, customers = lake.read("bronze", "orders"), lake.read("bronze", "customers")
    once = [upsert.refresh_daily_sales(lake, "gold", "daily", orders, customers, RUN_TS).collect(),
            upsert.refresh_customer_ltv(lake, "gold", "ltv", orders, customers, RUN_TS).collect()]
    twice = [upsert.refresh_daily_sales(lake, "gold", "daily", orders, customers, RUN_TS).collect(),
             upsert.refresh_customer_ltv(lake, "gold", "ltv", orders, customers, RUN_TS).collect()]
    assert [sorted(map(tuple, t), key=repr) for t in once] == [sorted(map(tuple, t), key=repr) for t in twice]
    full = gold_daily_sales_from_bronze(orders, customers).collect()
    assert sorted(map(tuple, full), key=repr) == sorted(map(tuple, once[0]), key=repr)
