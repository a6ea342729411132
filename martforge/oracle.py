"""Reference SQL for checking jobs against DuckDB.

Each job that a plain SQL query can state has a ``.sql`` file beside its
operator module. The SQL runs over the input tables registered as views
under their own names and must return the same multiset of rows.
"""

from __future__ import annotations

from importlib import resources

# Job name -> (package holding the SQL, file name).
ORACLE_FILES = {
    "d_calendar_observed": ("martforge.operators.sql", "calendar_of_order_days.sql"),
    "date_series": ("martforge.operators.sql", "order_day_series.sql"),
    "row_number_key": ("martforge.operators.sql", "numbered_activity_days.sql"),
    "calendar_join": ("martforge.operators.sql", "order_lines_with_date_id.sql"),
    "date_key_yyyymmdd": ("martforge.operators.sql", "order_day_keys.sql"),
    "month_name_forms": ("martforge.operators.sql", "order_day_month_names.sql"),
    "date_parts": ("martforge.operators.sql", "activity_date_parts.sql"),
    "d_customer": ("martforge.operators.sql", "customer_dimension.sql"),
    "d_item": ("martforge.operators.sql", "item_dimension.sql"),
    "d_city": ("martforge.operators.sql", "city_dimension.sql"),
    "d_category": ("martforge.operators.sql", "category_dimension.sql"),
    "d_item_categorized": ("martforge.operators.sql", "item_dimension_with_category.sql"),
    "distinct_rows": ("martforge.operators.sql", "distinct_customer_cities.sql"),
    "filter_not_null": ("martforge.operators.sql", "order_lines_with_city.sql"),
    "group_max": ("martforge.operators.sql", "highest_city_per_customer.sql"),
    "correlated_max": ("martforge.operators.sql", "order_lines_with_highest_city.sql"),
    "f_research": ("martforge.operators.sql", "research_fact.sql"),
    "group_count": ("martforge.operators.sql", "activity_per_customer_and_action.sql"),
    "group_sum": ("martforge.operators.sql", "sales_per_item_customer_city.sql"),
    "group_avg_ratio": ("martforge.operators.sql", "mean_unit_price_per_item.sql"),
    "line_unit_price": ("martforge.operators.sql", "order_line_unit_prices.sql"),
    "price_validity_intervals": ("martforge.operators.sql", "price_intervals.sql"),
    "list_price_asof": ("martforge.operators.sql", "order_line_list_prices.sql"),
    "f_daily_sales_list_price": ("martforge.operators.sql", "daily_sales_at_list_price.sql"),
    "price_log_scan": ("martforge.operators.sql", "usable_price_log.sql"),
    "primary_key_check": ("martforge.operators.sql", "order_key_violations.sql"),
    "stage_rule_violations": ("martforge.operators.sql", "order_rule_violations.sql"),
    "duplicate_order_lines": ("martforge.operators.sql", "repeated_order_lines.sql"),
    "late_order_lines": ("martforge.operators.sql", "late_arriving_order_lines.sql"),
    "customer_name_variants": ("martforge.operators.sql", "customers_with_name_variants.sql"),
    "reconcile_sales_totals": ("martforge.operators.sql", "sales_totals_reconciliation.sql"),
    "monthly_sales_by_item": ("martforge.operators.sql", "monthly_item_sales.sql"),
    "top_items_by_month": ("martforge.operators.sql", "top_monthly_items.sql"),
    "sales_by_city_month": ("martforge.operators.sql", "monthly_city_sales.sql"),
    "activity_vs_sales_daily": ("martforge.operators.sql", "daily_activity_and_sales.sql"),
    "research_vs_sales_by_category": ("martforge.operators.sql", "category_sales_vs_market.sql"),
    "table_scan": ("martforge.operators.sql", "scanned_order_columns.sql"),
    "row_count": ("martforge.operators.sql", "stage_row_counts.sql"),
    "project_rename": ("martforge.operators.sql", "renamed_activity_columns.sql"),
    "prod_customer_research": ("martforge.plans.sql", "prod_research_snapshot.sql"),
    "prod_user_activity_log": ("martforge.plans.sql", "prod_activity_snapshot.sql"),
    "prod_user_order_log": ("martforge.plans.sql", "prod_order_snapshot.sql"),
    "replicate_to_prod": ("martforge.plans.sql", "prod_replication.sql"),
    "ctas_replace": ("martforge.plans.sql", "replaced_city_table.sql"),
    "ctas_if_absent": ("martforge.plans.sql", "research_snapshot_if_absent.sql"),
    "truncate_table": ("martforge.plans.sql", "truncated_activity_copy.sql"),
    "refresh_dimensions": ("martforge.plans.sql", "dimension_refresh.sql"),
    "refresh_facts": ("martforge.plans.sql", "fact_refresh.sql"),
    "catch_up_monthly_runs": ("martforge.plans.sql", "monthly_catch_up.sql"),
    "build_documented_mart": ("martforge.plans.sql", "documented_mart.sql"),
    "item_name_variants": ("martforge.operators.sql", "items_with_name_variants.sql"),
    "insert_select": ("martforge.plans.sql", "appended_city_pairs.sql"),
    "setup_warehouse": ("martforge.plans.sql", "warehouse_setup.sql"),
    "d_calendar_range": ("martforge.operators.sql", "order_span_calendar.sql"),
    "customer_city_moves": ("martforge.operators.sql", "customer_city_moves.sql"),
    "repeat_buyers_by_month": ("martforge.operators.sql", "repeat_buyers_by_month.sql"),
    "also_bought": ("martforge.operators.sql", "also_bought.sql"),
    "customer_rfm": ("martforge.operators.sql", "customer_rfm.sql"),
    "item_sales_around_price_changes": ("martforge.operators.sql", "item_sales_around_price_changes.sql"),
    "dangling_ids": ("martforge.operators.sql", "dangling_ids.sql"),
    "site_visits": ("martforge.operators.sql", "site_visits.sql"),
    "revenue_by_last_action": ("martforge.operators.sql", "revenue_by_last_action.sql"),
}


def oracle_query(name: str) -> str:
    package, file_name = ORACLE_FILES[name]
    return resources.files(package).joinpath(file_name).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    return {name: oracle_query(name) for name in ORACLE_FILES}
