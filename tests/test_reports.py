"""Reports that rank, pair, name and forecast, also when one customer or item has most of the rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.operators import analytics, dimensions, forecast
from martforge.operators.ordered import totals_before
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sales_with_names_keep_the_fact(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    named = jobs.daily_sales_with_names(spark, source_dir).cache()
    assert_same_rows(named.drop("price"), source_dir, resources.files("martforge.operators.sql").joinpath("sales_with_names.sql").read_text(encoding="utf-8"))
    keys = ["item_id", "customer_id", "price", "quantity", "payment_amount"]
    fact = jobs.daily_sales_by_date_key(spark, source_dir)
    assert named.select(F.date_format("fact_date", "yyyyMMdd").cast("int"), *keys).exceptAll(fact.select("date_id", *keys)).isEmpty()
    assert named.count() == fact.count()


def test_most_frequent_name_of_a_hot_key(spark):
    rng = random.Random(41)
    rows = [(1 if rng.random() < 0.7 else rng.choice([2, 3, None]), rng.choice(["b", "B", "a ", "ä", None]), rng.choice(["x", "y", None])) for _ in range(2000)]
    rows += [(4, None, "x"), (5, "tie", "b"), (5, "tie", "a")]
    counts = defaultdict(Counter)
    for key, *names in rows:
        if None not in (key, *names):
            counts[key][tuple(names)] += 1
    expected = {(key, *min(found, key=lambda names: (-found[names], [name.encode() for name in names]))) for key, found in counts.items()}
    assert {tuple(r) for r in dimensions.most_frequent(spark.createDataFrame(rows, "k int, a string, b string"), "k", ["a", "b"]).collect()} == expected


def test_items_bought_together_with_a_customer_of_everything(spark, monkeypatch):
    monkeypatch.setattr(analytics, "BASKET_PART", 7)
    rng = random.Random(43)
    rows = [(0, item) for item in range(60)] * 5 + [(rng.randrange(1, 40), rng.randrange(60)) for _ in range(300)] + [(None, 1), (2, None), (99, 5)]
    baskets = defaultdict(set)
    for customer, item in rows:
        if None not in (customer, item):
            baskets[customer].add(item)
    shared = Counter((a, b) for items in baskets.values() for a in items for b in items if a != b)
    expected = set()
    for item in range(60):
        partners = sorted((-n, b) for (a, b), n in shared.items() if a == item)
        expected |= {(item, rank, b, -n) for rank, (n, b) in enumerate(partners[:10], 1)}
    log = spark.createDataFrame(rows, "customer_id long, item_id int")
    assert {tuple(r) for r in analytics.also_bought(log).collect()} == expected
    assert analytics.also_bought(log.limit(0)).isEmpty()


def test_items_bought_together_counted_by_many_tasks_in_steps(spark, monkeypatch):
    rng = random.Random(44)
    rows = [(rng.randrange(50), rng.randrange(-20, 20)) for _ in range(600)]
    log = spark.createDataFrame(rows, "customer_id long, item_id int")
    whole = {tuple(r) for r in analytics.also_bought(log).collect()}
    monkeypatch.setattr(analytics, "TASK_PAIRS", 100)
    counted = analytics.also_bought(log)
    assert {tuple(r) for r in counted.collect()} == whole
    assert counted.rdd.getNumPartitions() > 10


def test_scores_of_customers_with_equal_values(spark):
    rng = random.Random(47)
    rows = [(0 if rng.random() < 0.4 else rng.randrange(1, 90), datetime(2021, 1, 1) + timedelta(rng.randrange(6)), rng.choice([None, 1, 1, 50]))
            for _ in range(700)]
    log = spark.createDataFrame(rows, "customer_id long, date_time timestamp_ntz, payment_amount int")
    got = analytics.customer_rfm(log).collect()
    assert len(got) == len({customer for customer, *_ in rows})
    for value, score in (("last_day", "r_score"), ("order_days", "f_score"), ("payment_amount", "m_score")):
        assert all(row[score] == 1 + 5 * sum(other[value] < row[value] for other in got) // len(got) for row in got)
    assert analytics.customer_rfm(log.limit(0)).isEmpty()


def test_running_totals_over_segments(spark):
    rng = random.Random(53)
    rows = [(1 if rng.random() < 0.8 else 2, n, rng.choice([None, 1, -3, 10])) for n in rng.sample(range(5000), 400)]
    got = {(r.k, r.n): r.before_v for r in totals_before(spark.createDataFrame(rows, "k int, n int, v int"), ["k", "n"], ["v"], buckets=5).collect()}
    assert got == {(k, n): sum(v or 0 for key, m, v in rows if (key, m) < (k, n)) for k, n, _ in rows}


def test_demand_forecast_beats_repeating_the_last_week(spark, sf01):
    got = {(r.forecast_date, r.category_id): r.quantity for r in jobs.december_category_demand(spark, sf01).collect()}
    _, rows = duckdb_rows(sf01, """
        WITH c AS (SELECT item_id, category_id, row_number() OVER (PARTITION BY item_id ORDER BY datetime DESC, category_id DESC NULLS LAST) AS r
                   FROM price_log WHERE datetime IS NOT NULL)
        SELECT date_time::DATE, category_id, sum(quantity)::INT FROM user_order_log JOIN c USING (item_id)
        WHERE r = 1 AND category_id IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL""")
    actual = {(day, category): quantity or 0 for day, category, quantity in rows}
    _, categories = duckdb_rows(sf01, "SELECT DISTINCT category_id FROM price_log WHERE category_id IS NOT NULL")
    ahead = [date(2021, 12, 1) + timedelta(n) for n in range(31)]
    assert got.keys() == {(day, category) for day in ahead for category, in categories}

    def error(predicted) -> float:
        return sum((predicted(day, category) - actual.get((day, category), 0)) ** 2 for day, category in got)

    last_week = {day: date(2021, 11, 24) + timedelta((day - ahead[0]).days % 7) for day in ahead}
    assert error(lambda day, category: got[day, category]) < 0.6 * error(lambda day, category: actual.get((last_week[day], category), 0))


def test_forecast_ignores_the_future_and_short_histories(spark):
    prices = spark.createDataFrame([(datetime(2019, 1, 1), 5, 1), (datetime(2019, 1, 1), 6, 2), (None, None, 3)], "datetime timestamp_ntz, category_id int, item_id int")
    rows = [(datetime(2021, 11, day), 1, 7) for day in range(1, 31)]
    schema = "date_time timestamp_ntz, item_id int, quantity long"
    known, more = (forecast.forecast_category_demand(spark.createDataFrame(log, schema), prices, date(2021, 12, 1), 3).collect()
                   for log in (rows, rows + [(datetime(2021, 12, 1), 1, 900), (None, 1, 900), (datetime(1970, 1, 1), 1, 900)]))
    assert sorted(known) == sorted(more)
    assert {(r.category_id, round(r.quantity, 6)) for r in known} == {(5, 7.0), (6, 0.0)}
    assert forecast.forecast_category_demand(spark.createDataFrame([], schema), prices, date(2021, 12, 1), 3).agg(F.sum("quantity")).first()[0] == 0
    weekly = np.tile([0.0, 10, 20, 30, 20, 10, 0], 60)
    assert forecast.best_forecast(weekly, weekly, 9) == pytest.approx(weekly[:9])
