"""The published changes of the daily sales fact turn the old fact into the new one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge import jobs, schemas
from martforge.operators.facts import f_daily_sales_datekey
from martforge.plans import loading
from martforge.plans.merge import DailySalesStore, daily_sales_state, publish_sales_changes
from martforge.sources.parquet import SourceTables
from tests.rows import ORDERS, table


def _by_group(fact):
    return {tuple(row)[:3]: tuple(row)[3:] for row in fact.collect()}


def _expected(old, new):
    return {(*key, "updated" if key in old else "inserted", *values, *old.get(key, (None,) * 3))
            for key, values in new.items() if old.get(key) != values}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changes_of_a_load(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    changes = [tuple(row) for row in jobs.sales_changed_by_load(spark, source_dir).collect()]
    loaded = jobs.new_warehouse(spark, source_dir)
    old = _by_group(f_daily_sales_datekey(loaded.stage("user_order_log")))
    loading.load_report(loaded, SourceTables(spark, source_dir).report_lines())
    new = _by_group(f_daily_sales_datekey(loaded.stage("user_order_log")))
    assert len(changes) == len(set(changes)) > 0
    assert set(changes) == _expected(old, new)


def test_changed_equal_and_new_groups(spark):
    log = table(spark, ORDERS, schemas.USER_ORDER_LOG)
    # One line more for a known group, one for a group without a customer, one that changes no value, and a new group.
    more = log.where("id in (1, 6)").unionByName(
        log.where("id = 2").withColumns({"quantity": F.lit(0).cast("long"), "payment_amount": F.lit(0).cast(schemas.MONEY), "item_id": F.lit(101),
                                          "date_time": F.lit("2021-05-03 08:00:00").cast("timestamp_ntz")})).unionByName(
        log.where("id = 5").withColumn("item_id", F.lit(None).cast("int")))
    store = DailySalesStore(jobs.new_warehouse(spark))
    store.create(daily_sales_state(log))
    old, new = _by_group(f_daily_sales_datekey(log)), _by_group(f_daily_sales_datekey(log.unionByName(more)))
    changes = {tuple(row) for row in publish_sales_changes(store, more, increment="monday").collect()}
    assert changes == _expected(old, new) and {row[3] for row in changes} == {"inserted", "updated"} and len(changes) == 3
    assert _by_group(store.fact()) == new
    assert publish_sales_changes(store, more, increment="monday").isEmpty()
    assert _by_group(store.fact()) == new
