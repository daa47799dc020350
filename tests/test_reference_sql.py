"""Every job with a reference statement returns exactly that statement's rows,
on the regular tables and on the odd ones (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from strata.jobs import audit, lake_jobs, loads, maintenance, models, reads, reports, samples, streams
from tests.compare import assert_same

CASES = {
    reads: ["source_full_scan", "source_incremental_scan", "source_table_discovery", "ingestion_stamp",
            "project_alias", "filter_not_null", "filter_positive", "filter_conjunction", "join_inner",
            "join_multiway", "select_distinct", "group_by", "agg_sum", "agg_count", "agg_min_max", "agg_avg",
            "str_lower", "str_trim", "str_length", "decimal_multiply", "latest_version", "read_as_of"],
    models: ["silver_customers", "silver_orders", "silver_products", "silver_order_items", "gold_customer_ltv",
             "gold_product_sales", "gold_daily_sales_summary", "gold_customer_ltv_current",
             "gold_product_sales_current", "gold_daily_sales_current", "as_of_daily_sales",
             "silver_customers_current", "silver_orders_current", "silver_products_current",
             "silver_order_items_current", "gold_customer_ltv_as_of"],
    audit: ["check_unique", "check_foreign_key", "data_quality_report", "cleaned_email_conflicts",
            "bronze_source_reconcile", "version_intervals", "load_history", "load_freshness", "missed_changes"],
    lake_jobs: ["create_schema_if_missing", "create_table_if_missing", "append_table", "create_table_as_select",
                "demo_table_setup", "write_partitioned", "table_scan", "silver_build", "gold_build",
                "medallion_refresh", "medallion_refresh_current", "medallion_refresh_incremental", "show_catalogs", "show_schemas", "show_tables",
                "catalog_browse", "bronze_compaction", "silver_rejects", "erase_deleted_customers"],
    loads: ["first_full_load", "incremental_load", "incremental_load_by_change_column",
            "incremental_load_with_lookback", "resume_load_after_restart", "high_water_mark",
            "empty_batch_guard", "schema_ingest"],
    maintenance: ["current_state_upsert", "gold_daily_sales_upsert", "gold_customer_ltv_upsert"],
    reports: ["product_sales_at_sale_price", "unified_customer_ltv", "products_bought_together", "restore_source_tables"],
    streams: ["stream_daily_sales_summary"],
    samples: ["sample_data_generate"],
}
PARAMS = [(module, name) for module, names in CASES.items() for name in names]


@pytest.mark.parametrize("module,name", PARAMS, ids=[n for _, n in PARAMS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, module, name, folder):
    from tests.conftest import data_dir

    tables_dir = data_dir(folder)
    df = getattr(module, name)(spark, tables_dir)
    assert_same(df, getattr(module, f"{name.upper()}_SQL"), tables_dir)
