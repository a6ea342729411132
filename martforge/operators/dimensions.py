"""Dimensions and the set operators they use.

Names are compared exactly (case, blanks and script matter) and NULL equals
NULL in every DISTINCT, so two spellings of one customer or item give two
rows. Dimension ids are therefore not unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.joins import lookup_join, materialize


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (NULLs equal); partial aggregation runs before the shuffle."""
    return df.select(*columns).distinct()


def filter_not_null(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Rows where every column of ``columns`` is present; blank text is not NULL and is kept."""
    return df.dropna(subset=columns).select(*(keep or df.columns))


def group_max(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Largest non-NULL ``value`` per ``key`` (NULL key is one group)."""
    return df.groupBy(key).agg(F.max(value).alias(out))


def correlated_max(df: DataFrame, key: str, value: str, out: str, keep: list[str]) -> DataFrame:
    """Attach to every row the largest ``value`` among rows with the same non-NULL ``key``.

    The per-key maximum is aggregated first (map-side combine, one row per key)
    and joined back; a hot key is one row on the small side and its log rows
    stay spread over the big side's partitions.
    """
    maxima = materialize(df.where(F.col(key).isNotNull()).groupBy(key)
                         .agg(F.max(value).alias(out)).withColumnRenamed(key, "_k"))
    joined = lookup_join(df.select(*keep), maxima, F.col(key) == F.col("_k"), "left")
    return joined.select(*keep, out)


def most_frequent(df: DataFrame, key: str, names: list[str]) -> DataFrame:
    """One row per ``key`` with its most frequent combination of ``names``; ties go to the smallest by code point.

    Rows that lack the key or any of the names don't count. Combinations are counted first, so a key with
    a third of all rows is spread until it has one row per combination.
    """
    counts = df.dropna(subset=[key, *names]).groupBy(key, *names).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("_rank"), *names)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{name}").alias(name) for name in names])


def d_customer(order_log: DataFrame) -> DataFrame:
    """Distinct (customer_id, first_name, last_name) with the customer's highest city id.

    One aggregate per name spelling keeps the highest city of that spelling, and a
    second one takes the highest of a customer's spellings, which is joined back. Rows
    without a customer get no city and take no part in it, so however many names they
    carry, they never meet in one task.
    """
    spellings = materialize(order_log.groupBy("customer_id", "first_name", "last_name")
                            .agg(F.max("city_id").alias("_city")))
    return correlated_max(spellings, "customer_id", "_city", "city_id", ["customer_id", "first_name", "last_name"])


def d_customer_by_month(order_log: DataFrame) -> DataFrame:
    """The customer dimension as it stood after each month of dated orders, in one table.

    A row holds for the months from ``since`` on, up to but not including ``until`` (NULL: to this day).
    """
    month = F.trunc(F.to_date("date_time"), "month")
    spellings = order_log.groupBy("customer_id", "first_name", "last_name").agg(F.min(month).alias("_first"))
    # One row per customer and month, so a window per customer stays short.
    highest = (order_log.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month.alias("_month"))
               .agg(F.max("city_id").alias("city_id")))
    so_far = Window.partitionBy("customer_id").orderBy("_month")
    cities = (highest.withColumn("city_id", F.max("city_id").over(so_far))
              .groupBy("customer_id", "city_id").agg(F.min("_month").alias("_from"))
              .withColumn("until", F.lead("_from").over(Window.partitionBy("customer_id").orderBy("_from")))
              .withColumnRenamed("customer_id", "_customer"))
    return (spellings.join(cities, (F.col("customer_id") == F.col("_customer")) & (F.col("until").isNull() | (F.col("until") > F.col("_first"))), "left")
            .select("customer_id", "first_name", "last_name", "city_id", F.greatest("_first", "_from").alias("since"), "until"))


def d_item(order_log: DataFrame) -> DataFrame:
    """Distinct (item_id, item_name) pairs, NULLs kept."""
    return distinct_rows(order_log, ["item_id", "item_name"])


def d_city(order_log: DataFrame) -> DataFrame:
    """Distinct (city_id, city_name) pairs where both are present."""
    return distinct_rows(filter_not_null(order_log, ["city_id", "city_name"]), ["city_id", "city_name"])


def d_category(price_log: DataFrame) -> DataFrame:
    """Distinct (category_id, category_name) pairs of the price log, NULLs kept."""
    return distinct_rows(price_log, ["category_id", "category_name"])


def latest_category(price_log: DataFrame) -> DataFrame:
    """Category of each item's latest price row: greatest datetime, then greatest category (NULL lowest)."""
    rows = price_log.where(F.col("datetime").isNotNull() & F.col("item_id").isNotNull())
    # max_by over a struct orders by datetime first, then category_id with NULL lowest.
    return rows.groupBy("item_id").agg(
        F.max(F.struct("datetime", "category_id")).getField("category_id").alias("category_id"))


def d_item_categorized(order_log: DataFrame, price_log: DataFrame) -> DataFrame:
    """Item dimension with each item's latest category (NULL when it has no dated price row)."""
    cats = materialize(latest_category(price_log).withColumnRenamed("item_id", "_item"))
    items = d_item(order_log)
    return (lookup_join(items, cats, F.col("item_id") == F.col("_item"), "left")
            .select("item_id", "item_name", "category_id"))
