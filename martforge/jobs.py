"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs from ``source_dir`` (``{name}.parquet``),
runs one warehouse operation over the whole of them and returns the result
as a DataFrame. Jobs that store tables write them into a fresh warehouse
under the shared checkpoint folder, so repeated runs never see each other.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import schemas
from martforge.operators import (
    analytics, approx, buyers, calendar, dimensions, facts, forecast, prices, profile, quality, validation,
)
from martforge.operators.joins import materialize
from martforge.plans import loading, merge, refresh, replicate
from martforge.plans.ids import assign_serial_ids
from martforge.plans.warehouse import Warehouse
from martforge.session import fresh_folder
from martforge.sources import landing, report_files
from martforge.sources.parquet import SourceTables, read_table


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def new_warehouse(spark: SparkSession, source_dir: str | None = None, *tables: str) -> Warehouse:
    """An isolated warehouse under the shared checkpoint folder.

    With ``source_dir`` the stage tables are created, and the named ones (all,
    if none is named) are filled from it; without, layers are created as tables are first written.
    """
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"), prefix=f"w{uuid.uuid4().hex[:10]}_")
    return loading.setup_warehouse(wh, _tables(spark, source_dir), tables or loading.STAGE_NAMES) if source_dir else wh


# --- calendar -------------------------------------------------------------

def calendar_of_order_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.d_calendar_observed(_tables(spark, source_dir).order_log())


def order_span_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.order_span_calendar(_tables(spark, source_dir).order_log())


def order_day_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.date_series(_tables(spark, source_dir).order_log())


def numbered_activity_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.row_number_key(_tables(spark, source_dir).activity_log())


def order_lines_with_date_id(spark: SparkSession, source_dir: str) -> DataFrame:
    log = _tables(spark, source_dir).order_log()
    cal = calendar.d_calendar_observed(log)
    return facts.key_by_calendar(
        log.select("id", "date_time").withColumn("_day", calendar.dates.day_of("date_time")), cal
    ).select("id", "date_time", "date_id")


def order_day_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.date_keys(_tables(spark, source_dir).order_log())


def order_day_month_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.month_name_forms(_tables(spark, source_dir).order_log())


def activity_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.date_parts(_tables(spark, source_dir).activity_log())


# --- dimensions -------------------------------------------------------------

def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.d_customer(_tables(spark, source_dir).order_log())


def item_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.d_item(_tables(spark, source_dir).order_log())


def city_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.d_city(_tables(spark, source_dir).order_log())


def category_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.d_category(_tables(spark, source_dir).price_log())


def item_dimension_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return dimensions.d_item_categorized(t.order_log(), t.price_log())


def distinct_customer_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.distinct_rows(_tables(spark, source_dir).order_log(),
                                    ["customer_id", "first_name", "last_name", "city_id"])


def order_lines_with_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.filter_not_null(_tables(spark, source_dir).order_log(),
                                      ["city_id", "city_name"], keep=["id", "city_id", "city_name"])


def highest_city_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.group_max(_tables(spark, source_dir).order_log(),
                                "customer_id", "city_id", "max_city_id")


def order_lines_with_highest_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.correlated_max(_tables(spark, source_dir).order_log(), "customer_id",
                                     "city_id", "max_city_id", ["id", "customer_id", "city_id"])


# --- facts ------------------------------------------------------------------

def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.f_daily_sales(_tables(spark, source_dir).order_log())


def daily_sales_by_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.f_daily_sales_datekey(_tables(spark, source_dir).order_log())


def activity_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return facts.f_activity(t.activity_log(), calendar.d_calendar_observed(t.order_log()))


def activity_click_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return facts.f_activity(t.activity_log(), calendar.d_calendar_observed(t.order_log()), clicks=True)


def research_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.f_research(_tables(spark, source_dir).customer_research())


def activity_per_customer_and_action(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.group_count(_tables(spark, source_dir).activity_log(), ["customer_id", "action_id"])


def sales_per_item_customer_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.group_sum(_tables(spark, source_dir).order_log(), ["item_id", "customer_id", "city_id"])


def mean_unit_price_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.group_avg_ratio(_tables(spark, source_dir).order_log())


def order_line_unit_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.line_unit_price(_tables(spark, source_dir).order_log())


def order_line_list_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return prices.list_price_asof(t.order_log(), t.price_log())


def price_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.price_validity_intervals(_tables(spark, source_dir).price_log())


def daily_sales_at_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    log = t.order_log()
    return prices.f_daily_sales_list_price(log, t.price_log(), calendar.d_calendar_observed(log))


def usable_price_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable price rows; rows missing a key field are written to quarantine.price_log."""
    wh = new_warehouse(spark)
    log = _tables(spark, source_dir).price_log()
    wh.replace("quarantine", "price_log", prices.quarantined_price_rows(log))
    return prices.usable_price_rows(log)


# --- quality ----------------------------------------------------------------

def order_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the order log's ids before a write into an empty table; the write is refused on any violation."""
    wh = new_warehouse(spark)
    return quality.write_if_keys_unique(_tables(spark, source_dir).order_log(),
                                        lambda batch: wh.replace("stage", "user_order_log_batch", batch))


def order_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking the stage rules; the listed rows are written to quarantine.user_order_log."""
    wh = new_warehouse(spark)
    log = _tables(spark, source_dir).order_log()
    wh.replace("quarantine", "user_order_log", quality.stage_rule_violations(log, keep=log.columns))
    return wh.read("quarantine", "user_order_log").select("id", "reason")


def repeated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_order_lines(_tables(spark, source_dir).order_log())


def late_arriving_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_order_lines(_tables(spark, source_dir).order_log())


def customers_with_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_name_variants(_tables(spark, source_dir).order_log())


def sales_totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    log = _tables(spark, source_dir).order_log()
    return quality.reconcile_sales_totals(log, facts.f_daily_sales(log))


# --- reports ----------------------------------------------------------------

def monthly_item_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_sales_by_item(_tables(spark, source_dir).order_log())


def top_monthly_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_items_by_month(_tables(spark, source_dir).order_log())


def monthly_city_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_city_month(_tables(spark, source_dir).order_log())


def daily_activity_and_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analytics.activity_vs_sales_daily(t.order_log(), t.activity_log())


def category_sales_vs_market(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analytics.research_vs_sales_by_category(t.order_log(), t.price_log(), t.customer_research())


def customers_moving_between_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_city_moves(_tables(spark, source_dir).order_log())


def monthly_repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_buyers_by_month(_tables(spark, source_dir).order_log())


def monthly_revenue_by_last_action(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analytics.revenue_by_last_action(t.order_log(), t.activity_log())


def daily_sales_with_names(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analytics.sales_with_names(t.order_log(), t.price_log())


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.also_bought(_tables(spark, source_dir).order_log())


def customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_rfm(_tables(spark, source_dir).order_log())


def sales_around_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analytics.item_sales_around_price_changes(t.order_log(), t.price_log())


def december_category_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast for December 2021, the month in which the logs end."""
    t = _tables(spark, source_dir)
    return forecast.forecast_category_demand(t.order_log(), t.price_log(), date(2021, 12, 1), 31)


def december_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of each customer to order in December 2021, the month in which the logs end."""
    t = _tables(spark, source_dir)
    return buyers.predict_next_month_buyers(t.order_log(), t.activity_log(), date(2021, 12, 1))


def stage_column_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reduce(DataFrame.unionByName, [profile.profile_columns(t.stage(name), name) for name in loading.STAGE_NAMES])


def ids_without_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.dangling_ids(t.order_log(), t.activity_log(), t.customer_research(), t.price_log())


def customer_site_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analytics.site_visits(t.activity_log(), t.order_log())


def daily_distinct_customers_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_customers(_tables(spark, source_dir).activity_log())


def item_price_quantiles_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_item_price_quantiles(_tables(spark, source_dir).order_log())


# --- delivered files ----------------------------------------------------------

def delivered_csv_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_files.csv_scan(_tables(spark, source_dir).report_lines())


def delivered_csv_cells_without_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_files.csv_scan(_tables(spark, source_dir).report_lines(), drop_first=True)


def delivered_extract_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_files.report_scan(_tables(spark, source_dir).report_lines()).drop("path")


def delivered_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that fail a check, with the reason; they are written to quarantine.report_lines."""
    wh = new_warehouse(spark)
    wh.replace("quarantine", "report_lines", validation.load_rejects(_tables(spark, source_dir).report_lines()))
    return wh.read("quarantine", "report_lines")


CONFORMED_ORDER_COLUMNS = ["report_id", "line_no", "uniq_id", "date_time", "city_id", "city_name",
                           "customer_id", "first_name", "last_name", "item_id", "item_name",
                           "quantity", "payment_amount"]


def conformed_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.conform_types(_tables(spark, source_dir).report_lines()).select(*CONFORMED_ORDER_COLUMNS)


def landed_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every report's extracts twice into a fresh landing folder; the second landing supersedes the first."""
    folder = fresh_folder(spark, "landing")
    lines = _tables(spark, source_dir).report_lines()
    landing.land_extracts(lines, folder)
    return landing.land_extracts(lines, folder)


# --- stored tables --------------------------------------------------------------

def scanned_order_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "user_order_log").select("customer_id", "item_id", "payment_amount")


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    rows = [(name, t.stage(name).count()) for name in loading.STAGE_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def renamed_activity_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).activity_log().select(
        F.col("action_id").alias("activity_id"), "date_time", "customer_id")


def _prod(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return replicate.prod_snapshot(new_warehouse(spark, source_dir, name), name)


def prod_research_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prod(spark, source_dir, "customer_research")


def prod_activity_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prod(spark, source_dir, "user_activity_log")


def prod_order_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prod(spark, source_dir, "user_order_log")


def prod_replication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate twice; the second run replaces the first and gives the same snapshots."""
    wh = new_warehouse(spark, source_dir)
    replicate.replicate_to_prod(wh)
    return replicate.replicate_to_prod(wh)


def replaced_city_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace stage.d_city with the order log's city pairs, twice; no rows double."""
    wh = new_warehouse(spark, source_dir, "user_order_log")
    for _ in range(2):
        wh.replace("stage", "d_city", dimensions.d_city(wh.stage("user_order_log")))
    return wh.read("stage", "d_city")


def research_snapshot_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create prod.customer_research from all stage rows, then ask again from a narrower query."""
    wh = new_warehouse(spark, source_dir, "customer_research")
    research = wh.stage("customer_research")
    wh.create_if_absent("prod", "customer_research", research)
    wh.create_if_absent("prod", "customer_research", research.where(F.col("geo_id").isNull()))
    return wh.read("prod", "customer_research")


def truncated_activity_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a copy of the stage activity log, truncate it, and describe what is left."""
    wh = new_warehouse(spark, source_dir, "user_activity_log")
    wh.replace("stage", "user_activity_log_copy", wh.stage("user_activity_log"))
    wh.truncate("stage", "user_activity_log_copy")
    table = wh.read("stage", "user_activity_log_copy")
    rows = table.count()
    described = [(i + 1, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(table.schema.fields)]
    return spark.createDataFrame(described, "position int, column_name string, data_type string, row_count bigint")


def reappended_activity_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the stage activity log to itself with new ids above every stored id."""
    wh = new_warehouse(spark, source_dir, "user_activity_log")
    stored = wh.stage("user_activity_log")
    batch = stored.select(F.col("id").alias("old_id"), *[c for c in stored.columns if c != "id"])
    with_ids = materialize(assign_serial_ids(batch, wh.max_stored_id("user_activity_log"), id_col="id"))
    wh.append_stage("user_activity_log", with_ids.drop("old_id"), "reappend")
    return with_ids.select("old_id", F.col("id").alias("new_id"))


def appended_activity_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, source_dir, "user_activity_log")
    loading.append_by_name(wh, _tables(spark, source_dir).report_lines(), "user_activity_log")
    return wh.stage("user_activity_log")


def appended_research_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, source_dir, "customer_research")
    loading.append_by_position(wh, _tables(spark, source_dir).report_lines(), "customer_research")
    return wh.stage("customer_research")


def loaded_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, source_dir)
    return loading.load_report(wh, _tables(spark, source_dir).report_lines())


def sales_changed_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered reports; the rows of the stored daily sales fact that this added or changed."""
    wh = new_warehouse(spark, source_dir)
    store = merge.DailySalesStore(wh)
    store.create(merge.daily_sales_state(wh.stage("user_order_log")))
    last_id = wh.max_stored_id("user_order_log")
    materialize(loading.load_report(wh, _tables(spark, source_dir).report_lines()))
    return merge.publish_sales_changes(store, wh.stage("user_order_log").where(F.col("id") > last_id))


def reloaded_reports_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every report twice in replace mode; the second load replaces the first."""
    wh = new_warehouse(spark, source_dir)
    lines = _tables(spark, source_dir).report_lines()
    materialize(loading.load_report(wh, lines, replace=True))
    materialize(loading.load_report(wh, lines, replace=True))
    rows = [(name, wh.stage(name).count()) for name in loading.STAGE_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.refresh_dimensions(new_warehouse(spark, source_dir, "user_order_log"))


def fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, source_dir, "user_order_log", "user_activity_log")
    refresh.refresh_dimensions(wh)
    return refresh.refresh_facts(wh)


def daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered reports, rebuild the mart and return its daily sales fact."""
    wh = new_warehouse(spark, source_dir)
    refresh.report_to_mart(wh, _tables(spark, source_dir).report_lines())
    return wh.read("mart", "f_daily_sales")


def documented_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema of five dimensions and three facts; its tables with their totals."""
    return refresh.build_documented_mart(new_warehouse(spark, source_dir), _tables(spark, source_dir).price_log())


def resumed_daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """A daily run stopped twice (mid-load, then between the refreshes) and started again each time."""
    wh = new_warehouse(spark, source_dir)
    lines = _tables(spark, source_dir).report_lines()
    for stop_at in ("append:user_order_log", "written"):
        def stop(step: str, stop_at=stop_at) -> None:
            if step == stop_at:
                raise refresh.RunInterrupted(step)
        try:
            refresh.report_to_mart(wh, lines, on_step=stop)
        except refresh.RunInterrupted:
            pass
    refresh.report_to_mart(wh, lines)
    return wh.read("mart", "f_daily_sales")


def monthly_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.catch_up_monthly_runs(new_warehouse(spark, source_dir, "user_order_log"), "2020-01-01", "2021-12-01")


def items_with_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.item_name_variants(_tables(spark, source_dir).order_log())


def appended_city_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the order log's city pairs to a stored city table twice; appends keep duplicates."""
    wh = new_warehouse(spark, source_dir, "user_order_log")
    pairs = dimensions.d_city(wh.stage("user_order_log"))
    wh.recreate_empty("stage", "d_city", schemas.D_CITY)
    wh.insert("stage", "d_city", pairs)
    wh.insert("stage", "d_city", pairs)
    return wh.read("stage", "d_city")


def warehouse_setup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the layers and typed stage tables, fill them, and list every stored column."""
    wh = new_warehouse(spark, source_dir)
    rows = []
    for name in loading.STAGE_NAMES:
        table = wh.stage(name)
        count = table.count()
        rows += [(name, i + 1, f.name, f.dataType.simpleString(), count)
                 for i, f in enumerate(table.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, row_count bigint")
