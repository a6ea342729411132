"""Mart refreshes and the daily run that chains load, dimensions and facts.

Each refresh publishes its tables together (see :class:`Warehouse`), so a
failed refresh leaves the previous mart readable. Facts are built against the
calendar stored by the dimension refresh of the same run, because the
calendar key is an ordinal that changes when earlier days appear.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import dates
from martforge.operators import calendar, dimensions, facts, prices
from martforge.operators.joins import materialize
from martforge.plans.loading import load_report
from martforge.plans.warehouse import Warehouse
from martforge.schemas import MONEY_SUM

DIMENSIONS = ("d_calendar", "d_customer", "d_item")
FACTS = ("f_activity", "f_daily_sales")
DOCUMENTED_MART = ("d_calendar", "d_customer", "d_item", "d_city", "d_category", "f_activity", "f_daily_sales", "f_research")


class RunInterrupted(RuntimeError):
    """Raised by a step hook to stop a run part way (the run can be started again)."""


def _counts(warehouse: Warehouse, layer: str, names) -> DataFrame:
    rows = [(name, warehouse.row_count(layer, name)) for name in names]
    return warehouse.spark.createDataFrame(rows, "table_name string, row_count bigint")


def full_refresh(warehouse: Warehouse, layer: str, name: str, rows: DataFrame) -> None:
    """Replace all rows of one table in one step; readers see the old or the new rows."""
    warehouse.replace(layer, name, rows)


def refresh_dimensions(warehouse: Warehouse) -> DataFrame:
    """Rebuild mart.d_calendar, mart.d_customer and mart.d_item from the stage order log.

    The city dimension is not touched. Returns the row count of each rebuilt table.
    """
    log = warehouse.stage("user_order_log")
    warehouse.publish({
        ("mart", "d_calendar"): calendar.d_calendar_observed(log),
        ("mart", "d_customer"): dimensions.d_customer(log),
        ("mart", "d_item"): dimensions.d_item(log),
    })
    return _counts(warehouse, "mart", DIMENSIONS)


def refresh_facts(warehouse: Warehouse) -> DataFrame:
    """Rebuild mart.f_activity and mart.f_daily_sales against the stored calendar."""
    cal = warehouse.read("mart", "d_calendar")
    warehouse.publish({
        ("mart", "f_activity"): facts.f_activity(warehouse.stage("user_activity_log"), cal, stored=True),
        ("mart", "f_daily_sales"): facts.f_daily_sales(warehouse.stage("user_order_log"), cal, stored=True),
    })
    return _counts(warehouse, "mart", FACTS)


def build_documented_mart(warehouse: Warehouse, price_log: DataFrame) -> DataFrame:
    """Build the whole star schema with stable YYYYMMDD date keys and publish its eight tables together.

    The calendar holds every day of the order, activity and research rows, so each dated fact row finds
    its day. Returns each table's row count with the totals of its quantities and amounts, if it has any.
    """
    orders, activity, research = (warehouse.stage(name) for name in ("user_order_log", "user_activity_log", "customer_research"))
    warehouse.publish({
        ("mart", "d_calendar"): calendar.d_calendar_datekey(orders.select("date_time"), activity.select("date_time"), research.select("date_id")),
        ("mart", "d_customer"): dimensions.d_customer(orders),
        ("mart", "d_item"): dimensions.d_item_categorized(orders, price_log),
        ("mart", "d_city"): dimensions.d_city(orders),
        ("mart", "d_category"): dimensions.d_category(price_log),
        ("mart", "f_activity"): facts.f_activity_datekey(activity),
        ("mart", "f_daily_sales"): prices.f_daily_sales_list_price(orders, price_log),
        ("mart", "f_research"): facts.f_research(research),
    })
    totals = []
    for name, table in warehouse.read_together("mart", DOCUMENTED_MART).items():
        quantity = next((c for c in ("quantity", "click_number") if c in table.columns), None)
        amount = next((c for c in ("payment_amount", "amount") if c in table.columns), None)
        totals.append(table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                F.sum(quantity or F.lit(None).cast("long")).alias("quantity"),
                                F.sum(amount or F.lit(None).cast("decimal(38,2)")).cast("decimal(38,2)").alias("amount")))
    return reduce(DataFrame.unionByName, totals)


def report_to_mart(warehouse: Warehouse, report_lines: DataFrame,
                   on_step: Callable[[str], None] | None = None) -> DataFrame:
    """The daily run: load the delivered reports, then rebuild and publish the mart's five tables together.

    Rejected reports are skipped (their status says so) and the run goes on.
    The run can be started again after any failure: reports the manifest
    lists as loaded are skipped, a report whose load did not finish replaces
    its partial rows, and both refreshes are rebuilt in full. Returns the
    load status of every report; the mart holds the rebuilt tables.
    """
    step = on_step or (lambda name: None)
    status = materialize(load_report(warehouse, report_lines, skip_loaded=True,
                                     after_append=lambda table: step(f"append:{table}")))
    step("load")
    log = warehouse.stage("user_order_log")
    cal = materialize(calendar.d_calendar_observed(log))
    # A new calendar may renumber days, so facts and dimensions become visible together.
    warehouse.publish({
        ("mart", "f_activity"): facts.f_activity(warehouse.stage("user_activity_log"), cal, stored=True),
        ("mart", "f_daily_sales"): facts.f_daily_sales(log, cal, stored=True),
        ("mart", "d_calendar"): cal,
        ("mart", "d_customer"): dimensions.d_customer(log),
        ("mart", "d_item"): dimensions.d_item(log),
    }, before_publishing=lambda: step("written"))
    step("published")
    return status


def rejected_reports(status: DataFrame) -> DataFrame:
    """Report ids a run rejected."""
    return status.where(F.col("status") == "rejected").select("report_id").distinct()


def catch_up_monthly_runs(warehouse: Warehouse, first_month: str, last_month: str) -> DataFrame:
    """Replay the mart refresh once per month, in order, as a scheduler's catch-up would.

    The run for a month sees the dated order rows before the first day of the
    next month and replaces the mart of the previous run. Sales groups are
    (day, item, customer), so a group's values never depend on the cut-off:
    the daily aggregate is computed once, stored, and each run only selects
    its days, renumbers the calendar and publishes. Customers and items are likewise
    prepared for all months before the runs. Returns one row per run.
    """
    spark = warehouse.spark
    log = warehouse.stage("user_order_log").where(F.col("date_time").isNotNull())
    daily = materialize(facts.daily_sales_by_day(log))
    day_list = materialize(calendar.observed_days(log, keep_null=False))
    customers = materialize(dimensions.d_customer_by_month(log))
    items = materialize(log.groupBy("item_id", "item_name").agg(F.min(dates.day_of("date_time")).alias("since")))
    months = spark.sql(f"SELECT explode(sequence(DATE'{first_month}', DATE'{last_month}', "
                       f"INTERVAL 1 MONTH)) AS m").collect()
    results = []
    for (month,) in months:
        cutoff = F.add_months(F.lit(month), 1)
        days = day_list.where(F.col("fact_date") < cutoff)
        cal = calendar.number_days(days).select(
            "date_id", "fact_date", dates.day_num("fact_date").alias("day_num"),
            dates.month_num("fact_date").alias("month_num"),
            dates.month_name_long("fact_date").alias("month_name"),
            dates.year_num("fact_date").alias("year_num"))
        sales = facts.key_by_calendar(daily.where(F.col("_day") < cutoff), cal).select(*facts.FACT_SALES_COLUMNS)
        warehouse.publish({
            ("mart", "d_calendar"): cal,
            ("mart", "d_customer"): customers.where((F.col("since") <= month) & (F.col("until").isNull() | (F.col("until") > month))).drop("since", "until"),
            ("mart", "d_item"): items.where(F.col("since") < cutoff).drop("since"),
            ("mart", "f_daily_sales"): sales,
        })
        built = warehouse.read("mart", "f_daily_sales").agg(
            F.count(F.lit(1)).alias("sales_rows"),
            F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount")).first()
        results.append((month, warehouse.row_count("mart", "d_calendar"), built[0], built[1]))
    return spark.createDataFrame(
        results, "run_month date, calendar_rows bigint, sales_rows bigint, payment_amount decimal(24,2)")
