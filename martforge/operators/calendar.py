"""Calendar dimension and the date operators built on it.

The observed calendar numbers the days that have orders 1, 2, ... in date
order. The key is an ordinal: a late order on a new, earlier day shifts every
later ``date_id``, so facts are always published with the calendar they were
built on. For a key that never changes use :func:`date_keys`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import dates
from martforge.operators.joins import lookup_join, materialize


def observed_days(log: DataFrame, ts_col: str = "date_time", keep_null: bool = True) -> DataFrame:
    """Distinct days of a timestamp column (one row per day; one NULL row if any time is NULL)."""
    days = log.select(dates.day_of(ts_col).alias("fact_date"))
    if not keep_null:
        days = days.where(F.col("fact_date").isNotNull())
    # At most one row per calendar day survives the partial aggregation, so the
    # shuffle carries a few thousand rows whatever the size of the log.
    return days.distinct()


def number_days(days: DataFrame, day_col: str = "fact_date", key_col: str = "date_id") -> DataFrame:
    """Number distinct days 1, 2, ... ascending, the NULL day last.

    The window has no partition, so Spark runs it in one task; its input is one
    row per calendar day (a few hundred per year), never the log itself.
    """
    order = Window.orderBy(F.col(day_col).asc_nulls_last())
    return days.withColumn(key_col, F.row_number().over(order).cast("int"))


def d_calendar_observed(order_log: DataFrame) -> DataFrame:
    """Calendar of the days with orders: ordinal key, date parts and padded month name."""
    numbered = number_days(observed_days(order_log))
    d = F.col("fact_date")
    return numbered.select(
        "date_id", "fact_date",
        dates.day_num(d).alias("day_num"),
        dates.month_num(d).alias("month_num"),
        dates.month_name_long(d).alias("month_name"),
        dates.year_num(d).alias("year_num"),
    )


def d_calendar_datekey(*times: DataFrame) -> DataFrame:
    """Calendar of every day that occurs in any of the given one-column tables of times, with YYYYMMDD keys."""
    days = reduce(DataFrame.union, [observed_days(log, log.columns[0], keep_null=False) for log in times]).distinct()
    d = F.col("fact_date")
    return days.select(dates.date_key(d).alias("date_id"), "fact_date", dates.day_num(d).alias("day_num"),
                       dates.month_num(d).alias("month_num"), dates.month_name_long(d).alias("month_name"),
                       dates.year_num(d).alias("year_num"))


def calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """Gap-free calendar for each (lo, hi) row of ``bounds``, both ends included.

    ``date_id`` counts days from ``lo`` (1 for the first day) and month names
    are the three-letter short form. Reversed bounds give no rows.
    """
    one_day = F.expr("INTERVAL 1 DAY")
    days = bounds.select(
        "lo", F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi", one_day))
                        .otherwise(F.array().cast("array<date>"))).alias("fact_date"))
    d = F.col("fact_date")
    return days.select(
        (F.datediff(d, F.col("lo")) + 1).cast("int").alias("date_id"), "fact_date",
        dates.day_num(d).alias("day_num"), dates.month_num(d).alias("month_num"),
        dates.month_name_short(d).alias("month_name"), dates.year_num(d).alias("year_num"))


def d_calendar_range(start: str, stop: str) -> DataFrame:
    """Gap-free calendar from ``start`` to ``stop`` (ISO dates, both included)."""
    from pyspark.sql import SparkSession

    bounds = SparkSession.active().range(1).select(F.to_date(F.lit(start)).alias("lo"),
                                                   F.to_date(F.lit(stop)).alias("hi"))
    return calendar_from_bounds(bounds)


def order_span_calendar(order_log: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last order day of the log."""
    days = observed_days(order_log, keep_null=False)
    return calendar_from_bounds(days.agg(F.min("fact_date").alias("lo"), F.max("fact_date").alias("hi")))


def date_series(order_log: DataFrame) -> DataFrame:
    """Every day from the first to the last order day, flagging days that have orders.

    Only the two bounds pass through a global aggregate; the series itself is
    generated from them and joined to the distinct order days.
    """
    days = observed_days(order_log, keep_null=False)
    bounds = days.agg(F.min("fact_date").alias("lo"), F.max("fact_date").alias("hi"))
    series = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("fact_date"))
    flagged = days.withColumn("has_orders", F.lit(True))
    return (series.join(flagged, "fact_date", "left")
            .select("fact_date", F.coalesce("has_orders", F.lit(False)).alias("has_orders")))


def row_number_key(activity_log: DataFrame) -> DataFrame:
    """Number the distinct activity days 1, 2, ... ascending, a missing day last."""
    days = observed_days(activity_log).withColumnRenamed("fact_date", "day")
    return number_days(days, "day", "n").select("day", "n")


def calendar_join(log: DataFrame, calendar: DataFrame, ts_col: str = "date_time") -> DataFrame:
    """Attach ``date_id`` of the calendar day of each row; rows off the calendar drop.

    The calendar holds one row per day; it is materialised, counted and
    broadcast under the row limit, so the log is not shuffled for this join.
    """
    cal = materialize(calendar.where(F.col("fact_date").isNotNull())
                      .select(F.col("fact_date").alias("_cal_day"), "date_id"))
    return (lookup_join(log.withColumn("_day", dates.day_of(ts_col)), cal,
                        F.col("_day") == F.col("_cal_day"), "inner")
            .drop("_day", "_cal_day"))


def date_keys(order_log: DataFrame) -> DataFrame:
    """Stable YYYYMMDD key of every order day."""
    return (observed_days(order_log, keep_null=False)
            .select("fact_date", dates.date_key("fact_date").alias("date_key")))


def month_name_forms(order_log: DataFrame) -> DataFrame:
    """Padded long and three-letter short month name of every order day."""
    return (observed_days(order_log, keep_null=False)
            .select("fact_date", dates.month_name_long("fact_date").alias("month_long"),
                    dates.month_name_short("fact_date").alias("month_short")))


def date_parts(activity_log: DataFrame) -> DataFrame:
    """Day and its parts for every activity row (all NULL when the time is NULL)."""
    day = dates.day_of("date_time")
    return activity_log.select(
        "id", day.alias("day"), dates.day_num(day).alias("day_num"),
        dates.month_num(day).alias("month_num"), dates.year_num(day).alias("year_num"))
