"""How likely each customer is to order in the coming month.

The model is a logistic regression on two numbers: on how many days a customer ordered, and on how many they
used the site, within the last ``HISTORY_MONTHS``. It learns from the months before the coming one, each seen
from what was known before it. Both numbers are grouped on a log scale, so the model is fitted to a
table of counts whose size doesn't depend on the number of customers.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import dates
from martforge.operators.joins import materialize

HISTORY_MONTHS = 17
TRAINING_MONTHS = 6
_STEPS = 500


def fit_logistic(features: np.ndarray, rows: np.ndarray, hits: np.ndarray, prior: float = 1.0) -> np.ndarray:
    """Weights (constant first) for grouped outcomes: ``hits`` of ``rows`` per line of ``features``.

    Each step uses the largest curvature possible, so it can't overshoot; ``prior`` keeps weights finite.
    """
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    curvature = (x * rows[:, None] / 4).T @ x + prior * np.eye(x.shape[1])
    for _ in range(_STEPS):
        expected = rows / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(curvature, x.T @ (hits - expected) - prior * weights)
    return weights


def _active_days(log: DataFrame, first_day: date) -> DataFrame:
    """Distinct (customer, day) before ``first_day``, with how many months before its month the day lies."""
    months = 12 * (first_day.year - dates.year_num("day")) + first_day.month - dates.month_num("day")
    return (log.where(F.col("customer_id").isNotNull() & (F.col("date_time") < F.lit(first_day)))
            .select("customer_id", dates.day_of("date_time").alias("day")).distinct()
            .select("customer_id", months.alias("ago")))


def predict_next_month_buyers(order_log: DataFrame, activity_log: DataFrame, first_day: date) -> DataFrame:
    """Chance that a customer orders in the month that begins on ``first_day``: (``customer_id``, ``probability``).

    One row per customer with an earlier order. Rows without a time, or from ``first_day`` on, are ignored.
    All that is learnt are whole counts, so the order of the rows has no influence.
    """
    days = (_active_days(order_log, first_day).withColumn("ordered", F.lit(True))
            .union(_active_days(activity_log, first_day).withColumn("ordered", F.lit(False))))
    ordered, ago = F.col("ordered"), F.col("ago")

    def level(kind: Column, month: int) -> Column:
        """Days of one kind in the history before a month, three levels for each doubling."""
        n = F.count_if(kind & (ago > month) & (ago <= month + HISTORY_MONTHS))
        return F.floor(3 * F.log2(1 + n) + 1e-9).cast("int")

    # Month 0 is the coming one, month 1 the one before it, and so on.
    seen = [F.struct(level(ordered, month).alias("orders"), level(~ordered, month).alias("actions"),
                     F.count_if(ordered & (ago == month)).alias("bought"), F.lit(month).alias("month"))
            for month in range(TRAINING_MONTHS + 1)]
    customers = materialize(days.groupBy("customer_id").agg(F.max(F.when(ordered, ago)).alias("first_order"), F.array(*seen).alias("seen"))
                            .where("first_order is not null"))
    cells = (customers.select("first_order", F.inline(F.slice("seen", 2, TRAINING_MONTHS))).where("first_order > month")
             .groupBy("orders", "actions").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("bought") > 0).alias("buyers")))
    table = np.array(sorted(map(tuple, cells.collect())), dtype=float).reshape(-1, 4)  # at most some hundred levels squared
    constant, orders, actions = fit_logistic(table[:, :2], table[:, 2], table[:, 3]).tolist()
    now = F.col("seen")[0]
    return customers.select("customer_id", (1 / (1 + F.exp(-(constant + orders * now["orders"] + actions * now["actions"])))).alias("probability"))
