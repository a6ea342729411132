"""Facts and the grouped aggregates they are made of.

Facts are aggregated by calendar day first and only then keyed by the
calendar, so the calendar join probes one row per group instead of one per
log row, and the log is shuffled once (after map-side partial aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import dates
from martforge.functions.money import mean_price, price_ratio, safe_ratio
from martforge.operators.calendar import d_calendar_observed
from martforge.operators.joins import lookup_join, materialize
from martforge.schemas import MONEY_SUM


def stored_calendar(calendar: DataFrame, stored: bool = False) -> tuple[DataFrame, int]:
    """Non-NULL calendar days with their keys and their count.

    A calendar computed from a log is materialised once; one read from a
    stored table (``stored``) is already on disk and is only counted.
    """
    cal = calendar.where(F.col("fact_date").isNotNull()).select(F.col("fact_date").alias("_day"), "date_id")
    if not stored:
        cal = materialize(cal)
    return cal, cal.count()


def key_by_calendar(daily: DataFrame, calendar: DataFrame, stored: bool = False) -> DataFrame:
    """Replace the ``_day`` column of a daily aggregate by the calendar's ``date_id``.

    Days off the calendar drop (inner join). The calendar is one row per day,
    so after the size check it is broadcast and ``daily`` is not shuffled.
    """
    cal, rows = stored_calendar(calendar, stored)
    return lookup_join(daily, cal, "_day", "inner", small_rows=rows).drop("_day")


def group_count(df: DataFrame, keys: list[str], out: str = "rows") -> DataFrame:
    """Rows per key (NULLs form their own groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def group_sum(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of quantity and payment per key; NULLs skipped, NULL when all are NULL."""
    return df.groupBy(*keys).agg(F.sum("quantity").alias("quantity"),
                                 F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount"))


def unit_price(df: DataFrame) -> DataFrame:
    """Adds ``_ratio`` = payment_amount / quantity, NULL for a NULL side or a zero quantity."""
    return df.withColumn("_ratio", price_ratio("payment_amount", "quantity"))


def group_avg_ratio(order_log: DataFrame, key: str = "item_id") -> DataFrame:
    """Mean of per-line unit prices per key (a mean of ratios, not a ratio of sums)."""
    return (unit_price(order_log).groupBy(key)
            .agg(mean_price(F.col("_ratio")).alias("avg_price"),
                 F.count("_ratio").alias("lines")))


def line_unit_price(order_log: DataFrame) -> DataFrame:
    """Unit price of each line rounded half away from zero to 6 places; never fails on 0."""
    return order_log.select(
        "id", "quantity", "payment_amount",
        F.round(safe_ratio("payment_amount", "quantity"), 6).cast("decimal(20,6)").alias("unit_price"))


def daily_sales_by_day(order_log: DataFrame) -> DataFrame:
    """Sales aggregated per (day, item, customer); rows without a time drop."""
    return (unit_price(order_log.where(F.col("date_time").isNotNull()))
            .withColumn("_day", dates.day_of("date_time"))
            .groupBy("_day", "item_id", "customer_id")
            .agg(mean_price(F.col("_ratio")).alias("price"),
                 F.sum("quantity").alias("quantity"),
                 F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount")))


FACT_SALES_COLUMNS = ["date_id", "item_id", "customer_id", "price", "quantity", "payment_amount"]


def f_daily_sales(order_log: DataFrame, calendar: DataFrame | None = None, stored: bool = False) -> DataFrame:
    """Mean unit price, total quantity and payment per (date_id, item, customer).

    ``calendar`` defaults to the observed calendar of the same log; pass the
    stored calendar (with ``stored``) to build the fact against it.
    """
    if calendar is None:
        calendar = d_calendar_observed(order_log)
    return key_by_calendar(daily_sales_by_day(order_log), calendar, stored).select(*FACT_SALES_COLUMNS)


def f_daily_sales_datekey(order_log: DataFrame) -> DataFrame:
    """The daily sales fact keyed by the stable YYYYMMDD date key."""
    return (daily_sales_by_day(order_log)
            .withColumn("date_id", dates.date_key("_day")).select(*FACT_SALES_COLUMNS))


def activity_by_day(activity_log: DataFrame, clicks: bool) -> DataFrame:
    measure = (F.sum("quantity") if clicks else F.count(F.lit(1))).alias("click_number")
    return (activity_log.where(F.col("date_time").isNotNull())
            .withColumn("_day", dates.day_of("date_time"))
            .groupBy("_day", F.col("action_id").alias("activity_id")).agg(measure))


def f_activity(activity_log: DataFrame, calendar: DataFrame, clicks: bool = False,
               stored: bool = False) -> DataFrame:
    """Actions per (action kind, calendar day); days without orders drop.

    With ``clicks`` the logged click quantity is summed instead of counting rows.
    """
    return (key_by_calendar(activity_by_day(activity_log, clicks), calendar, stored)
            .select("activity_id", "date_id", "click_number"))


def f_activity_datekey(activity_log: DataFrame) -> DataFrame:
    """Clicks per (action kind, day), also on days without orders, keyed by the stable YYYYMMDD date key."""
    return (activity_by_day(activity_log, clicks=True)
            .select("activity_id", dates.date_key("_day").alias("date_id"), "click_number"))


def f_research(research: DataFrame) -> DataFrame:
    """Market quantity and amount per (YYYYMMDD day, category, city); unknown categories kept."""
    return (research.withColumn("date_id", dates.date_key(dates.day_of("date_id")))
            .groupBy("date_id", "category_id", "geo_id")
            .agg(F.sum("sales_qty").alias("quantity"),
                 F.sum("sales_amt").cast(MONEY_SUM).alias("amount")))
