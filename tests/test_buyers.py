"""Predicted buyers: quality on months that are known, and independence from later or reordered rows."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.operators.buyers import fit_logistic, predict_next_month_buyers
from martforge.sources.parquet import SourceTables
from tests.compare import duckdb_rows

SHARE_OF_MONTHS = """
    SELECT customer_id, count(DISTINCT month(date_time)) FILTER (date_time >= '2021-01-01' AND date_time < '2021-12-01') / 11 AS share,
           count(*) FILTER (date_time >= '2021-12-01' AND date_time < '2022-01-01') > 0 AS bought
    FROM user_order_log WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING min(date_time) < '2021-12-01'"""


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_better_than_the_share_of_months_with_an_order(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    simple = {customer: (share, bought) for customer, share, bought in duckdb_rows(source_dir, SHARE_OF_MONTHS)[1]}
    predicted = dict(map(tuple, jobs.december_buyers(spark, source_dir).collect()))
    assert predicted.keys() == simple.keys() and all(0 <= p <= 1 for p in predicted.values())
    error = sum((p - simple[customer][1]) ** 2 for customer, p in predicted.items())
    assert error < sum((share - bought) ** 2 for share, bought in simple.values())


def test_later_rows_and_the_order_of_rows_have_no_influence(spark, sf001):
    tables, first_day = SourceTables(spark, sf001), date(2021, 12, 1)
    orders, actions = tables.order_log(), tables.activity_log()
    whole = set(map(tuple, predict_next_month_buyers(orders, actions, first_day).collect()))
    known = F.col("date_time") < F.lit(datetime(2021, 12, 1))
    shuffled = [log.where(known).orderBy(F.xxhash64("id", F.lit(7))).repartition(5) for log in (orders, actions)]
    assert set(map(tuple, predict_next_month_buyers(*shuffled, first_day).collect())) == whole


def test_no_history_and_first_month(spark, sf001):
    orders = SourceTables(spark, sf001).order_log()
    assert predict_next_month_buyers(orders.limit(0), orders.limit(0), date(2021, 12, 1)).isEmpty()
    one = orders.limit(1).withColumns({"customer_id": F.lit(5).cast("long"), "date_time": F.lit("2021-11-30 10:00:00").cast("timestamp_ntz")})
    assert [tuple(r) for r in predict_next_month_buyers(one, one.limit(0), date(2021, 12, 1)).collect()] == [(5, 0.5)]


def test_fitted_weights_give_the_observed_shares():
    levels = np.array([[0.0], [1.0]])
    constant, slope = fit_logistic(levels, np.array([1e5, 1e5]), np.array([2e4, 7e4]))
    assert 1 / (1 + np.exp(-constant)) == pytest.approx(0.2, abs=1e-3)
    assert 1 / (1 + np.exp(-constant - slope)) == pytest.approx(0.7, abs=1e-3)
