"""Approximate aggregates: sketches that merge across partitions, so hot keys stay cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import dates
from martforge.functions.money import safe_ratio

# Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch (relative rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(activity_log: DataFrame) -> DataFrame:
    """Estimated distinct active customers per day (HyperLogLog++)."""
    return (activity_log.where(F.col("date_time").isNotNull())
            .groupBy(dates.day_of("date_time").alias("day"))
            .agg(F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).alias("customers")))


def approx_item_price_quantiles(order_log: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of each item's unit price, with its exact line count."""
    usable = (order_log.where(F.col("item_id").isNotNull())
              .withColumn("_ratio", safe_ratio("payment_amount", "quantity").cast("double"))
              .where(F.col("_ratio").isNotNull()))
    q = F.percentile_approx("_ratio", [0.5, 0.9], QUANTILE_ACCURACY)
    return (usable.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("item_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
