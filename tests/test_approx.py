"""Sketch estimates stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.operators import approx
from martforge.sources.parquet import SourceTables


def test_daily_distinct_customers_within_bounds(spark, sf01):
    log = SourceTables(spark, sf01).activity_log()
    exact = {r[0]: r[1] for r in log.where(F.col("date_time").isNotNull())
             .groupBy(F.to_date("date_time")).agg(F.count_distinct("customer_id")).collect()}
    est = {r.day: r.customers for r in approx.approx_daily_distinct_customers(log).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / max(exact[d], 1) for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_item_price_quantiles_pick_a_ratio_near_the_rank(spark, sf01):
    log = SourceTables(spark, sf01).order_log()
    ratios = defaultdict(list)
    for r in log.select("item_id", "payment_amount", "quantity").collect():
        if r.item_id is not None and r.payment_amount is not None and r.quantity not in (None, 0):
            ratios[r.item_id].append(float(Decimal(r.payment_amount) / Decimal(r.quantity)))
    for row in approx.approx_item_price_quantiles(log).collect():
        values = sorted(ratios[row.item_id])
        assert row.lines == len(values)
        slack = max(1, math.floor(0.01 * len(values)))
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(values))
            near = values[max(0, target - 1 - slack): target + slack]
            assert any(abs(got - v) <= 1e-9 * max(1.0, abs(v)) for v in near), (row.item_id, q, got)
