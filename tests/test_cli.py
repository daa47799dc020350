"""The command line runs a refresh and a single-table load against a folder of tables."""

from __future__ import annotations

import shutil

from strata.__main__ import _parser, _source, main
from strata.sinks.lake import Lake
from tests.conftest import data_dir


def test_refresh_and_load(spark, tmp_path, capsys):
    source = tmp_path / "source"
    shutil.copytree(data_dir("sf0.001"), source, ignore=shutil.ignore_patterns("bronze_*"))
    lake_root = str(tmp_path / "lake")
    assert main(["refresh", "--source", str(source), "--lake", lake_root, "--prefix", "cli_",
                 "--run-ts", "2025-07-01 02:00:00"]) == 0
    out = capsys.readouterr().out
    assert "gold_daily_sales_summary" in out and "silver_order_items" in out
    lake = Lake(spark, root=lake_root, prefix="cli_")
    assert lake.read("bronze", "orders").count() == spark.read.parquet(str(source / "src_orders.parquet")).count()
    assert main(["load", "--source", str(source), "--lake", lake_root, "--prefix", "cli_",
                 "--table", "src_orders", "--run-ts", "2025-07-02 02:00:00"]) == 0
    assert "bronze.orders" in capsys.readouterr().out


def test_database_source(spark, monkeypatch):
    """The address and credentials are made up for the test; no database is contacted."""
    monkeypatch.setenv("SOURCE_USER", "reader")
    monkeypatch.setenv("SOURCE_PASSWORD", "not-a-real-secret")
    args = _parser().parse_args(["refresh", "--source", "jdbc:postgresql://db.example/shop", "--schema", "public", "--lake", "/lake"])
    source = _source(spark, args)
    assert (source.url, source.schema) == ("jdbc:postgresql://db.example/shop", "public")
    assert source.properties == {"user": "reader", "password": "not-a-real-secret"} and args.ranges == 8
