"""Demand forecasts from the order history, one small model per item category.

The history is reduced to one number per day and category by Spark. A category's model is its recent mean,
shaped by the weekdays and, where it helps, by what the same days of the year before brought; both
shapes are taken from all categories together, since single ones are too noisy. How many weeks count as
recent is chosen for each category by forecasting the last months from what was known before them.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import dates
from martforge.operators.dimensions import latest_category
from martforge.operators.joins import lookup_join, materialize

RECENT_WEEKS = (8, 13, 26, 52)
TRIALS = 4
HISTORY_DAYS = 3 * 365
_YEAR = 364  # whole weeks, so weekdays meet weekdays


def expected_demand(own: np.ndarray, everything: np.ndarray, at: int, days: int, weeks: int, yearly: bool) -> np.ndarray:
    """Forecast for ``days`` from day ``at`` on, from the days before it alone."""
    recent = max(0, at - 7 * weeks)
    if at == recent:
        return np.zeros(days)
    past = everything[max(0, at - _YEAR):at][::-1]
    by_weekday = np.array([past[6 - i::7].mean() if len(past) > 6 else 1.0 for i in range(7)])  # i days after ``at``
    shape = by_weekday / by_weekday.mean() if by_weekday.mean() > 0 else np.ones(7)
    season = 1.0
    if yearly and recent >= _YEAR:
        before, then = everything[recent - _YEAR:at - _YEAR].mean(), everything[at - _YEAR:at - _YEAR + days].mean()
        season = then / before if before > 0 else 1.0
    return own[recent:at].mean() * season * np.resize(shape, days)


def best_forecast(own: np.ndarray, everything: np.ndarray, days: int) -> np.ndarray:
    """Forecast for the ``days`` after the series, by the settings that did best in trials on its own past."""
    trials = [len(own) - days * n for n in range(1, TRIALS + 1) if len(own) - days * n >= 7 * RECENT_WEEKS[0]]
    settings = [(weeks, yearly) for weeks in RECENT_WEEKS for yearly in (False, True)]

    def error(setting: tuple[int, bool]) -> float:
        return sum(((expected_demand(own, everything, at, days, *setting) - own[at:at + days]) ** 2).sum() for at in trials)

    return expected_demand(own, everything, len(own), days, *min(settings, key=error))


def forecast_category_demand(order_log: DataFrame, price_log: DataFrame, first_day: date, days: int) -> DataFrame:
    """Units that each category of the price log is expected to sell on each of ``days`` from ``first_day`` on.

    Order rows from ``first_day`` on, and those older than ``HISTORY_DAYS``, are ignored. A category without sales gets 0.
    """
    categories = materialize(latest_category(price_log).where("category_id is not null").withColumnRenamed("item_id", "_item"))
    start = first_day - timedelta(HISTORY_DAYS)
    # Items first: far fewer rows than order lines meet the categories.
    per_item = (order_log.where((F.col("date_time") >= F.lit(start)) & (F.col("date_time") < F.lit(first_day)))
                .groupBy("item_id", dates.day_of("date_time").alias("day")).agg(F.sum("quantity").alias("quantity")))
    sold = materialize(lookup_join(per_item, categories, F.col("item_id") == F.col("_item"))
                       .groupBy("category_id", F.datediff("day", F.lit(start)).alias("day")).agg(F.sum("quantity").cast("double").alias("quantity")))
    everything = np.zeros(HISTORY_DAYS)
    for row in sold.groupBy("day").agg(F.sum("quantity").alias("quantity")).collect():  # at most one row per day
        everything[row["day"]] = row["quantity"] or 0
    begins = int(np.argmax(everything != 0))
    ahead = [first_day + timedelta(n) for n in range(days)]

    def model(history: pd.DataFrame) -> pd.DataFrame:
        own, known = np.zeros(HISTORY_DAYS), history.dropna()
        own[known["day"].to_numpy(int)] = known["quantity"]
        return pd.DataFrame({"forecast_date": ahead, "category_id": history["category_id"].iloc[0],
                             "quantity": best_forecast(own[begins:], everything[begins:], days)})

    series = price_log.select("category_id").dropna().distinct().join(sold, "category_id", "left")
    return series.groupBy("category_id").applyInPandas(model, "forecast_date date, category_id int, quantity double")
