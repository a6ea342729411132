"""Item price log: typed scan, validity intervals and the list price in force.

A price applies from its ``datetime`` until the item's next price change. While
the price log is small and no item has many changes, the intervals are broadcast
and the order log is not shuffled; otherwise both logs are scanned in one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import dates
from martforge.operators.joins import fits_broadcast, materialize
from martforge.operators.ordered import latest_before, next_in_order
from martforge.schemas import MONEY, MONEY_SUM

REQUIRED = ["datetime", "item_id", "price"]

# An order line that looks up its price by a join meets all prices of its item.
MOST_PRICES_PER_LOOKUP = 100


def usable_price_rows(price_log: DataFrame) -> DataFrame:
    """Price rows with a start time, an item and a price."""
    return price_log.dropna(subset=REQUIRED)


def quarantined_price_rows(price_log: DataFrame) -> DataFrame:
    """Price rows missing a start time, an item or a price, with the reason."""
    missing = F.col("datetime").isNull() | F.col("item_id").isNull() | F.col("price").isNull()
    return price_log.where(missing).withColumn("reason", F.lit("missing_field"))


def price_changes(price_log: DataFrame) -> DataFrame:
    """One price per item and time; of several at the same time the highest applies."""
    return usable_price_rows(price_log).groupBy("item_id", "datetime").agg(F.max("price").alias("price"))


def price_validity_intervals(price_log: DataFrame) -> DataFrame:
    """Per item, non-overlapping intervals [valid_from, valid_to) with the price in force.

    Of several prices at the same time the highest applies; ``valid_to`` of an
    item's latest price is NULL.
    """
    # An item repriced in a third of all rows still spans many tasks.
    return (next_in_order(price_changes(price_log), "item_id", "datetime", "valid_to")
            .select("item_id", F.col("datetime").alias("valid_from"), "valid_to", "price"))


def list_price_asof(order_log: DataFrame, price_log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each order line with the list price of its item in force at its time (NULL if none)."""
    keep = keep or ["id", "item_id", "date_time"]
    lines = order_log.select(*keep)
    changes = materialize(price_changes(price_log))
    most = changes.groupBy("item_id").count().agg(F.max("count")).first()[0] or 0
    if most > MOST_PRICES_PER_LOOKUP or not fits_broadcast(changes, changes.count()):
        return latest_before(lines, changes.withColumnRenamed("datetime", "date_time"), "item_id", "date_time", "price", "list_price")
    intervals = changes.select(F.col("item_id").alias("_item"), F.col("datetime").alias("_from"), F.col("price").alias("list_price"),
                               F.lead("datetime").over(Window.partitionBy("item_id").orderBy("datetime")).alias("_to"))
    cond = ((F.col("item_id") == F.col("_item")) & (F.col("date_time") >= F.col("_from"))
            & (F.col("_to").isNull() | (F.col("date_time") < F.col("_to"))))
    return lines.join(F.broadcast(intervals), cond, "left").select(*keep, "list_price")


def f_daily_sales_list_price(order_log: DataFrame, price_log: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Daily sales fact whose price is the exact mean list price of the group's priced lines.

    Days have their key in ``calendar``, or without one their YYYYMMDD key.
    """
    from martforge.operators.facts import FACT_SALES_COLUMNS, key_by_calendar

    lines = list_price_asof(order_log.where(F.col("date_time").isNotNull()), price_log,
                            keep=["date_time", "item_id", "customer_id", "quantity", "payment_amount"])
    daily = (lines.withColumn("_day", dates.day_of("date_time"))
             .groupBy("_day", "item_id", "customer_id")
             .agg(F.round(F.try_divide(F.sum("list_price"), F.count("list_price")), 2).cast(MONEY).alias("price"),
                  F.sum("quantity").alias("quantity"),
                  F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount")))
    if calendar is None:
        return daily.withColumn("date_id", dates.date_key("_day")).select(*FACT_SALES_COLUMNS)
    return key_by_calendar(daily, calendar).select(*FACT_SALES_COLUMNS)
