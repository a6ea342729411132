"""Every job that has reference SQL returns the same rows as DuckDB, on the sample and odd tables."""

from __future__ import annotations

import pytest

from martforge import jobs
from martforge.oracle import ORACLE_FILES, oracle_query
from tests.compare import assert_same_rows

JOBS = {
    "d_calendar_observed": jobs.calendar_of_order_days,
    "date_series": jobs.order_day_series,
    "row_number_key": jobs.numbered_activity_days,
    "calendar_join": jobs.order_lines_with_date_id,
    "date_key_yyyymmdd": jobs.order_day_keys,
    "month_name_forms": jobs.order_day_month_names,
    "date_parts": jobs.activity_date_parts,
    "d_customer": jobs.customer_dimension,
    "d_item": jobs.item_dimension,
    "d_city": jobs.city_dimension,
    "d_category": jobs.category_dimension,
    "d_item_categorized": jobs.item_dimension_with_category,
    "distinct_rows": jobs.distinct_customer_cities,
    "filter_not_null": jobs.order_lines_with_city,
    "group_max": jobs.highest_city_per_customer,
    "correlated_max": jobs.order_lines_with_highest_city,
    "f_daily_sales": jobs.daily_sales,
    "f_daily_sales_datekey": jobs.daily_sales_by_date_key,
    "f_activity": jobs.activity_fact,
    "f_activity_clicks": jobs.activity_click_fact,
    "f_research": jobs.research_fact,
    "group_count": jobs.activity_per_customer_and_action,
    "group_sum": jobs.sales_per_item_customer_city,
    "group_avg_ratio": jobs.mean_unit_price_per_item,
    "line_unit_price": jobs.order_line_unit_prices,
    "price_validity_intervals": jobs.price_intervals,
    "list_price_asof": jobs.order_line_list_prices,
    "f_daily_sales_list_price": jobs.daily_sales_at_list_price,
    "price_log_scan": jobs.usable_price_log,
    "primary_key_check": jobs.order_key_violations,
    "stage_rule_violations": jobs.order_rule_violations,
    "duplicate_order_lines": jobs.repeated_order_lines,
    "late_order_lines": jobs.late_arriving_order_lines,
    "customer_name_variants": jobs.customers_with_name_variants,
    "reconcile_sales_totals": jobs.sales_totals_reconciliation,
    "monthly_sales_by_item": jobs.monthly_item_sales,
    "top_items_by_month": jobs.top_monthly_items,
    "sales_by_city_month": jobs.monthly_city_sales,
    "activity_vs_sales_daily": jobs.daily_activity_and_sales,
    "research_vs_sales_by_category": jobs.category_sales_vs_market,
    "table_scan": jobs.scanned_order_columns,
    "row_count": jobs.stage_row_counts,
    "project_rename": jobs.renamed_activity_columns,
    "prod_customer_research": jobs.prod_research_snapshot,
    "prod_user_activity_log": jobs.prod_activity_snapshot,
    "prod_user_order_log": jobs.prod_order_snapshot,
    "replicate_to_prod": jobs.prod_replication,
    "ctas_replace": jobs.replaced_city_table,
    "ctas_if_absent": jobs.research_snapshot_if_absent,
    "truncate_table": jobs.truncated_activity_copy,
    "refresh_dimensions": jobs.dimension_refresh,
    "refresh_facts": jobs.fact_refresh,
    "catch_up_monthly_runs": jobs.monthly_catch_up,
    "build_documented_mart": jobs.documented_mart,
    "item_name_variants": jobs.items_with_name_variants,
    "insert_select": jobs.appended_city_pairs,
    "setup_warehouse": jobs.warehouse_setup,
    "d_calendar_range": jobs.order_span_calendar,
    "customer_city_moves": jobs.customers_moving_between_cities,
    "repeat_buyers_by_month": jobs.monthly_repeat_buyers,
    "also_bought": jobs.items_bought_together,
    "customer_rfm": jobs.customer_scores,
    "item_sales_around_price_changes": jobs.sales_around_price_changes,
    "dangling_ids": jobs.ids_without_dimension,
    "site_visits": jobs.customer_site_visits,
    "revenue_by_last_action": jobs.monthly_revenue_by_last_action,
}


@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, source_dir), source_dir, oracle_query(name))
