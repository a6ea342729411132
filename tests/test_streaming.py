"""Streamed facts equal the batch facts after files arrive in waves and the stream restarts."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martforge import schemas
from martforge.operators import calendar, facts
from martforge.plans.merge import DailySalesStore, daily_sales_state, merge_daily_sales_increment
from martforge.plans.warehouse import Warehouse
from martforge.sources.parquet import SourceTables
from martforge.streaming.facts import activity_fact_stream, daily_sales_stream, read_log_stream


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _waves(df, n=3):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(bucket == i) for i in (1, 2, 0)]


def _warehouse(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-stream-"), prefix=f"s{uuid.uuid4().hex[:8]}_")
    return wh.create_layers()


def test_activity_stream_matches_batch_fact_across_restarts(spark, sf001):
    t = SourceTables(spark, sf001)
    cal = calendar.d_calendar_observed(t.order_log())
    wh = _warehouse(spark)
    source, ckpt = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="ckpt-")
    for wave in _waves(t.activity_log()):
        wave.write.mode("append").parquet(source)
        stream = read_log_stream(spark, source, schemas.USER_ACTIVITY_LOG, max_files_per_trigger=1)
        activity_fact_stream(wh, stream, cal, ckpt).awaitTermination()
    assert _rows(wh.read("mart", "f_activity")) == _rows(facts.f_activity(t.activity_log(), cal))


def test_daily_sales_stream_matches_batch_fact_across_restarts(spark, sf001):
    t = SourceTables(spark, sf001)
    store = DailySalesStore(_warehouse(spark))
    source, ckpt = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="ckpt-")
    for wave in _waves(t.order_log()):
        wave.write.mode("append").parquet(source)
        stream = read_log_stream(spark, source, schemas.USER_ORDER_LOG, max_files_per_trigger=1)
        daily_sales_stream(store, stream, ckpt).awaitTermination()
    assert _rows(store.fact()) == _rows(facts.f_daily_sales_datekey(t.order_log()))


def test_a_merge_that_stops_half_way_counts_its_lines_once(spark, sf001, monkeypatch):
    log = SourceTables(spark, sf001).order_log()
    old, new = log.where("id % 3 > 0"), log.where("id % 3 = 0")
    expected = _rows(facts.f_daily_sales_datekey(log))
    for step in ("_note_merge", "_replace_days"):
        store = DailySalesStore(_warehouse(spark))
        store.create(daily_sales_state(old))
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            def stop(*args):
                raise RuntimeError("stopped")
            patch.setattr(DailySalesStore, step, stop)
            merge_daily_sales_increment(store, new, "monday")
        for _ in range(2):
            assert _rows(merge_daily_sales_increment(store, new, "monday")) == expected
        assert _rows(DailySalesStore(store.warehouse).fact()) == expected


def test_many_small_additions_rewrite_the_store_a_few_times(spark, sf001, monkeypatch):
    log = SourceTables(spark, sf001).order_log().where("date_time >= '2021-03-01' and date_time < '2021-03-11'")
    store = DailySalesStore(_warehouse(spark))
    store.create(daily_sales_state(log.limit(0)))
    merges, replace_days = [], DailySalesStore._replace_days
    monkeypatch.setattr(DailySalesStore, "_replace_days", lambda self, path: merges.append(path) or replace_days(self, path))
    for n in (*range(7), 6, 0):  # the last two come again
        store.add(daily_sales_state(log.where(f"id % 7 = {n}")), f"part {n}")
    expected = _rows(facts.f_daily_sales_datekey(log))
    assert len(merges) == 2
    assert _rows(store.fact()) == expected
    assert _rows(DailySalesStore(store.warehouse).fact()) == expected
    # A merge of one increment takes in those that wait.
    assert _rows(merge_daily_sales_increment(store, log.limit(0), "none")) == expected
    assert len(merges) == 3
