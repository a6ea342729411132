"""Ordered scans over segments give the same answer as a plain scan, also when one key is hot."""

from __future__ import annotations

import datetime as dt
import random

from collections import defaultdict

from martforge.operators.analytics import customer_city_moves, repeat_buyers_by_month, revenue_by_last_action
from martforge.operators.ordered import max_before, next_in_order, previous_in_order
from martforge.operators.prices import list_price_asof, price_validity_intervals


def _ts(day: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=day, minutes=minute)


def test_next_in_order_with_hot_key(spark):
    rng = random.Random(7)
    # Item 1 holds most rows, so it spans several of the four segments.
    rows = {(1, _ts(0, m)) for m in rng.sample(range(5000), 300)}
    rows |= {(k, _ts(rng.randrange(30))) for k in range(2, 40) for _ in range(3)}
    df = spark.createDataFrame(sorted(rows), "k int, t timestamp_ntz")
    got = {(r.k, r.t): r.nxt for r in next_in_order(df, "k", "t", "nxt", buckets=4).collect()}
    expected = {}
    for k in {k for k, _ in rows}:
        times = sorted(t for kk, t in rows if kk == k)
        expected.update({(k, t): (times[i + 1] if i + 1 < len(times) else None) for i, t in enumerate(times)})
    assert got == expected


def test_max_before_is_exclusive(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([None, rng.randrange(1000)])) for i in rng.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "o long, v int")
    got = {r.o: r.m for r in max_before(df, "o", "v", "m", buckets=5).collect()}
    for o, _ in rows:
        earlier = [v for oo, v in rows if oo < o and v is not None]
        assert got[o] == (max(earlier) if earlier else None)


def test_price_intervals_of_a_hot_item(spark):
    rng = random.Random(5)
    rows = [(rng.choice([7, 7, 7, 8, 9, None]), _ts(rng.randrange(40), rng.randrange(3)),
             rng.choice([None, 1.5, 2.25, 3.0])) for _ in range(400)]
    df = spark.createDataFrame(rows, "item_id int, datetime timestamp_ntz, price double").selectExpr(
        "item_id", "datetime", "CAST(price AS decimal(10,2)) AS price")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        got = sorted(tuple(r) for r in price_validity_intervals(df).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    best = {}
    for item, t, p in rows:
        if item is not None and p is not None:
            best[(item, t)] = max(best.get((item, t), p), p)
    expected = []
    for item in {i for i, _ in best}:
        times = sorted(t for i, t in best if i == item)
        for n, t in enumerate(times):
            nxt = times[n + 1] if n + 1 < len(times) else None
            expected.append((item, t, nxt, best[(item, t)]))
    assert [(a, b, c, float(d)) for a, b, c, d in got] == sorted(expected)


def test_previous_in_order_with_hot_key(spark):
    rng = random.Random(13)
    rows = {(1, m, rng.choice([None, 10, 20])) for m in rng.sample(range(4000), 300)}
    rows |= {(k, rng.randrange(100), rng.randrange(3)) for k in range(2, 30) for _ in range(4)}
    rows = {(k, t): v for k, t, v in sorted(rows)}
    df = spark.createDataFrame([(k, t, v) for (k, t), v in rows.items()], "k int, t int, v int")
    got = {(r.k, r.t): r.prev for r in previous_in_order(df, "k", ["t"], "v", "prev", buckets=4).collect()}
    expected = {}
    for k in {k for k, _ in rows}:
        times = sorted(t for kk, t in rows if kk == k)
        expected.update({(k, t): (rows[(k, times[i - 1])] if i else None) for i, t in enumerate(times)})
    assert got == expected


def test_city_moves_of_a_hot_customer(spark):
    rng = random.Random(17)
    rows = []
    for n in range(1, 400):
        # Customer 5 holds most lines; some lines miss a city or time, and some are repeated.
        customer = 5 if n % 3 else rng.choice([6, 7, None])
        line = (n, customer, _ts(rng.randrange(20), rng.randrange(3)) if n % 29 else None,
                rng.choice([1, 1, 2, 3, None]))
        rows += [line] * (2 if n % 11 == 0 else 1)
    df = spark.createDataFrame(rows, "id long, customer_id long, date_time timestamp_ntz, city_id int")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        got = sorted(tuple(r) for r in customer_city_moves(df).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    lines = sorted({(c, t, i, city) for i, c, t, city in rows if None not in (c, t, city)})
    expected, last = [], {}
    for c, t, _, city in lines:
        if c in last and last[c] != city:
            expected.append((c, t, t.date(), last[c], city))
        last[c] = city
    assert got == sorted(expected) and expected


def test_repeat_buyers_with_a_hot_customer(spark):
    rng = random.Random(23)
    rows = []
    for n in range(1, 500):
        # Customer 9 holds most lines; some lines miss a customer or time, and some are repeated.
        customer = 9 if n % 3 else rng.choice([1, 2, 3, None])
        line = (n, customer, _ts(rng.randrange(120), rng.randrange(1440)) if n % 31 else None)
        rows += [line] * (2 if n % 13 == 0 else 1)
    df = spark.createDataFrame(rows, "id long, customer_id long, date_time timestamp_ntz")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        got = sorted(tuple(r) for r in repeat_buyers_by_month(df).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    days = {}
    for _, c, t in rows:
        if c is not None and t is not None:
            days.setdefault(c, set()).add(t.date())
    months = {}
    for c, ds in days.items():
        ordered = sorted(ds)
        for i, d in enumerate(ordered):
            again = i + 1 < len(ordered) and (ordered[i + 1] - d).days <= 30
            key = (d.year, d.month)
            months.setdefault(key, {})
            months[key][c] = months[key].get(c, False) or again
    expected = sorted((y, m, len(b), sum(b.values())) for (y, m), b in months.items())
    assert got == expected and any(r[3] for r in expected)


def test_highest_city_per_line_with_a_hot_customer(spark):
    from martforge.operators.dimensions import correlated_max

    rng = random.Random(29)
    # Customer 4 holds most lines; cities and customers are sometimes missing.
    rows = [(n, 4 if n % 4 else rng.choice([5, 6, None]), rng.choice([1, 2, 7, None])) for n in range(1, 300)]
    df = spark.createDataFrame(rows, "id long, customer_id long, city_id int")
    got = sorted(tuple(r) for r in correlated_max(df, "customer_id", "city_id", "max_city_id",
                                                  ["id", "customer_id", "city_id"]).collect())
    best = {}
    for _, c, city in rows:
        if c is not None and city is not None:
            best[c] = max(best.get(c, city), city)
    expected = sorted((i, c, city, best.get(c) if c is not None else None) for i, c, city in rows)
    assert got == expected


def _in_segments(spark, n: int, action):
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return action()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_revenue_by_last_action_of_a_hot_customer(spark):
    rng = random.Random(31)

    def event(amount_or_action):
        # Customer 3 takes part in most events; few of them have actions, so credit crosses segments.
        return (3 if rng.random() < 0.7 else rng.choice([1, 2, 4, None]),
                _ts(rng.randrange(90), rng.randrange(5)) if rng.random() < 0.95 else None, amount_or_action)

    orders = [event(rng.choice([None, 1, 2, 5])) for _ in range(600)]
    actions = [event(rng.choice([None, 1, 2, 3])) for _ in range(40)]
    orders += orders[:50]
    actions += actions[:10]
    order_log = spark.createDataFrame(orders, "customer_id long, date_time timestamp_ntz, payment_amount int")
    activity_log = spark.createDataFrame(actions, "customer_id long, date_time timestamp_ntz, action_id long")
    got = _in_segments(spark, 5, lambda: {tuple(r[:3]): tuple(r[3:]) for r in revenue_by_last_action(order_log, activity_log).collect()})
    expected = defaultdict(lambda: [0, None])
    for customer, time, amount in orders:
        if time is None:
            continue
        before = [(t, -1 if kind is None else kind) for c, t, kind in actions if c == customer and None not in (c, t) and t <= time]
        kind = max(before)[1] if before else -1
        group = expected[time.year, time.month, None if kind == -1 else kind]
        group[0] += 1
        if amount is not None:
            group[1] = (group[1] or 0) + amount
    assert got == {key: tuple(values) for key, values in expected.items()}


def test_list_prices_of_a_hot_item(spark):
    rng = random.Random(37)
    prices = [(7 if rng.random() < 0.8 else rng.choice([8, 9, None]), _ts(rng.randrange(50), rng.randrange(9)), rng.randrange(1, 9))
              for _ in range(400)]
    lines = [(i, 7 if i % 3 else rng.choice([8, 9, 10, None]), _ts(rng.randrange(-2, 60), rng.randrange(9)) if i % 19 else None)
             for i in range(500)]
    lines += [(1000, 7, _ts(20))] * 100
    price_log = spark.createDataFrame(prices, "item_id int, datetime timestamp_ntz, price int")
    order_log = spark.createDataFrame(lines, "id long, item_id int, date_time timestamp_ntz")
    got = _in_segments(spark, 5, lambda: sorted(map(str, list_price_asof(order_log, price_log).collect())))
    few = _in_segments(spark, 5, lambda: {r.id: r.list_price for r in list_price_asof(order_log, price_log.where("item_id != 7")).collect()})

    def in_force(item, time):
        before = [(t, price) for i, t, price in prices if i == item and None not in (i, time) and t <= time]
        return max(before)[1] if before else None

    expected = [(i, item, time, in_force(item, time)) for i, item, time in lines]
    assert got == sorted(map(str, spark.createDataFrame(expected, "id long, item_id int, date_time timestamp_ntz, list_price int").collect()))
    # Few prices per item are looked up by a join instead.
    assert few == {i: None if item == 7 else price for i, item, _, price in expected}
