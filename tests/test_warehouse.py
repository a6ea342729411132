"""Stored tables: safe replaces, per-load stage partitions, ids, loads and resumable runs."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martforge import schemas
from martforge.operators import dimensions
from martforge.plans import loading, refresh
from martforge.plans.ids import assign_serial_ids
from martforge.plans.warehouse import Warehouse
from martforge.sources.parquet import SourceTables


def _warehouse(spark, source_dir=None) -> Warehouse:
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-"), prefix=f"t{uuid.uuid4().hex[:8]}_")
    return loading.setup_warehouse(wh, SourceTables(spark, source_dir) if source_dir else None)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_failed_replace_keeps_previous_rows(spark):
    wh = _warehouse(spark)
    old = spark.createDataFrame([(1, "a"), (2, "b")], "item_id int, item_name string")
    wh.replace("mart", "d_item", old)
    broken = old.withColumn("item_name", F.raise_error(F.lit("write fails part way")))
    with pytest.raises(Exception):
        wh.replace("mart", "d_item", broken)
    assert _rows(wh.read("mart", "d_item")) == _rows(old)


def test_publish_moves_no_view_when_one_write_fails(spark):
    wh = _warehouse(spark)
    a = spark.createDataFrame([(1,)], "x int")
    wh.publish({("mart", "t1"): a, ("mart", "t2"): a})
    new = spark.createDataFrame([(2,)], "x int")
    with pytest.raises(Exception):
        wh.publish({("mart", "t1"): new, ("mart", "t2"): new.withColumn("x", F.raise_error(F.lit("boom")))})
    assert wh.read("mart", "t1").first().x == 1 and wh.read("mart", "t2").first().x == 1


def test_create_if_absent_and_truncate(spark):
    wh = _warehouse(spark)
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert wh.create_if_absent("prod", "t", df)
    assert not wh.create_if_absent("prod", "t", df.limit(0))
    assert wh.read("prod", "t").count() == 1
    wh.truncate("prod", "t")
    assert wh.read("prod", "t").count() == 0
    assert wh.read("prod", "t").schema.simpleString() == "struct<k:int,v:string>"


def test_replacing_a_load_leaves_other_loads(spark, sf001):
    wh = _warehouse(spark, sf001)
    base = wh.stage("user_activity_log").count()
    some = wh.stage("user_activity_log").limit(5)
    wh.append_stage("user_activity_log", some, "r1")
    wh.append_stage("user_activity_log", some.limit(2), "r1", replace_load=True)
    assert wh.stage("user_activity_log").count() == base + 2
    assert wh.stage_loads("user_activity_log") == {"initial", "r1"}


def test_serial_ids_are_dense_unique_and_above_start(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") * 2).drop("id")
    ids = [r.id for r in assign_serial_ids(df, 500).collect()]
    assert sorted(ids) == list(range(501, 1501))


# Made-up delivered files for the tests: one good report and one with a bad quantity.
GOOD = [
    ("r-good", "user_order_log.csv", 0, "id,uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount"),
    ("r-good", "user_order_log.csv", 1, "7,AAAAAAAA-1111-2222-3333-444444444444,2021-05-01 09:00:00,1,Alpha,10,NA,Lee,100,\"Mug, \"\"XL\"\"\",2.0,1.005"),
    ("r-good", "user_order_log.csv", 2, "8,,2021-05-02 10:00:00,,,11,Bo,Wu,100,Tea,1,5"),
    ("r-good", "customer_research.csv", 0, "date_id,category_id,geo_id,sales_qty,sales_amt"),
    ("r-good", "customer_research.csv", 1, "20210501,1,2,3,4.50"),
]
BAD = [
    ("r-bad", "user_order_log.csv", 0, "id,date_time,quantity,payment_amount"),
    ("r-bad", "user_order_log.csv", 1, "1,2021-05-01 09:00:00,three,1.00"),
    ("r-bad", "user_activity_log.csv", 0, "id,date_time,action_id,customer_id,quantity"),
    ("r-bad", "user_activity_log.csv", 1, "1,2021-05-01 09:00:00,1,10,1"),
]


def _report_lines(spark, rows):
    return spark.createDataFrame(rows, schemas.REPORT_LINES)


def test_load_report_appends_good_and_refuses_bad_reports(spark, sf001):
    wh = _warehouse(spark, sf001)
    before = {n: wh.stage(n).count() for n in loading.STAGE_NAMES}
    max_id = wh.stage("user_order_log").agg(F.max("id")).first()[0]
    status = {(r.report_id, r.table_name): (r.rows_appended, r.status)
              for r in loading.load_report(wh, _report_lines(spark, GOOD + BAD)).collect()}
    assert status[("r-good", "user_order_log")] == (2, "loaded")
    assert status[("r-good", "user_activity_log")] == (0, "loaded")
    assert status[("r-bad", "user_activity_log")] == (0, "rejected")
    after = {n: wh.stage(n).count() for n in loading.STAGE_NAMES}
    assert after == {"user_order_log": before["user_order_log"] + 2,
                     "user_activity_log": before["user_activity_log"],
                     "customer_research": before["customer_research"] + 1}
    new = wh.stage("user_order_log", with_load=True).where(F.col("_load") == "r-good").orderBy("_line").collect()
    assert all(r.id > max_id for r in new) and len({r.id for r in new}) == 2
    assert new[0].uniq_id == "aaaaaaaa-1111-2222-3333-444444444444"
    assert new[0].first_name == "NA" and new[0].item_name == 'Mug, "XL"'
    assert new[0].quantity == 2 and str(new[0].payment_amount) == "1.01"
    research = wh.stage("customer_research", with_load=True).where(F.col("_load") == "r-good").first()
    assert str(research.date_id) == "2021-05-01 00:00:00"


def test_loading_twice_doubles_unless_replacing(spark):
    wh = _warehouse(spark)
    lines = _report_lines(spark, GOOD)
    loading.load_report(wh, lines).collect()
    loading.load_report(wh, lines).collect()
    assert wh.stage("user_order_log").count() == 4
    wh2 = _warehouse(spark)
    loading.load_report(wh2, lines, replace=True).collect()
    loading.load_report(wh2, lines, replace=True).collect()
    assert wh2.stage("user_order_log").count() == 2


def test_append_by_name_refuses_unknown_columns(spark):
    wh = _warehouse(spark)
    lines = _report_lines(spark, [("r", "user_activity_log.csv", 0, "id,date_time,colour"),
                                  ("r", "user_activity_log.csv", 1, "1,2021-01-01 00:00:00,red")])
    with pytest.raises(loading.LoadError):
        loading.append_by_name(wh, lines, "user_activity_log")
    assert wh.stage("user_activity_log").count() == 0


def test_append_by_position_refuses_wrong_field_count(spark):
    wh = _warehouse(spark)
    lines = _report_lines(spark, [("r", "customer_research.csv", 0, "a,b,c,d,e"),
                                  ("r", "customer_research.csv", 1, "20210101,1,2,3")])
    with pytest.raises(loading.LoadError):
        loading.append_by_position(wh, lines)
    assert wh.stage("customer_research").count() == 0


def test_interrupted_run_resumes_to_the_uninterrupted_result(spark, sf001):
    lines = SourceTables(spark, sf001).report_lines()
    straight = _warehouse(spark, sf001)
    refresh.report_to_mart(straight, lines)
    expected = _rows(straight.read("mart", "f_daily_sales"))

    resumed = _warehouse(spark, sf001)

    def stop(step):
        if step == "append:user_activity_log":
            raise refresh.RunInterrupted(step)

    with pytest.raises(refresh.RunInterrupted):
        refresh.report_to_mart(resumed, lines, on_step=stop)
    refresh.report_to_mart(resumed, lines)
    assert _rows(resumed.read("mart", "f_daily_sales")) == expected
    for name in loading.STAGE_NAMES:
        assert resumed.stage(name).count() == straight.stage(name).count()


def test_refresh_dimensions_leaves_city_alone(spark, sf001):
    wh = _warehouse(spark, sf001)
    wh.replace("mart", "d_city", dimensions.d_city(wh.stage("user_order_log")))
    city = wh.physical_of("mart", "d_city")
    counts = {r.table_name: r.row_count for r in refresh.refresh_dimensions(wh).collect()}
    assert set(counts) == {"d_calendar", "d_customer", "d_item"}
    assert wh.physical_of("mart", "d_city") == city
    assert os.path.isdir(wh.root)


def test_new_ids_start_above_every_id_ever_written(spark, sf001):
    wh = _warehouse(spark, sf001)
    stored = wh.stage("user_activity_log")
    actual = stored.agg(F.max("id")).first()[0]
    assert wh.max_stored_id("user_activity_log") == actual
    more = stored.limit(3).withColumn("id", F.col("id") + F.lit(actual))
    highest = more.agg(F.max("id")).first()[0]
    wh.append_stage("user_activity_log", more, "extra")
    assert wh.max_stored_id("user_activity_log") == highest
    wh.empty_stage_loads("user_activity_log", {"extra", "unknown"})
    assert wh.stage("user_activity_log").count() == stored.count()
    assert wh.max_stored_id("user_activity_log") == highest
    assert wh.max_stored_id("customer_research") == 0


def test_replacing_a_report_removes_rows_of_files_it_no_longer_has(spark):
    wh = _warehouse(spark)
    loading.load_report(wh, _report_lines(spark, GOOD), replace=True)
    assert wh.stage("customer_research").count() == 1
    orders = [row for row in GOOD if row[1] == "user_order_log.csv"]
    loading.load_report(wh, _report_lines(spark, orders), replace=True)
    assert (wh.stage("user_order_log").count(), wh.stage("customer_research").count()) == (2, 0)


def test_rejected_reports_and_lines_can_be_read_back(spark):
    wh = _warehouse(spark)
    loading.load_report(wh, _report_lines(spark, GOOD + BAD))
    status = {(r.report_id, r.status) for r in wh.stage(loading.MANIFEST).collect()}
    assert status == {("r-good", "loaded"), ("r-bad", "rejected")}
    assert {r.report_id for r in wh.read("quarantine", "report_lines").collect()} == {"r-bad"}


ANOTHER_PROCESS = """
import json, sys
from pyspark.sql import functions as F
from martforge import schemas
from martforge.plans import loading, refresh
from martforge.plans.merge import DailySalesStore, daily_sales_state
from martforge.plans.warehouse import Warehouse
from martforge.session import build_session

root, rows = sys.argv[1], json.loads(sys.argv[2])
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": root + "-checkpoints"})
wh = loading.setup_warehouse(Warehouse(spark, root))
lines = spark.createDataFrame([tuple(r) for r in rows], schemas.REPORT_LINES)
before = wh.read("mart", "f_daily_sales").count() if wh.exists("mart", "f_daily_sales") else None
refresh.report_to_mart(wh, lines)
store = DailySalesStore(wh)
if store.exists():
    store.upsert(daily_sales_state(wh.stage("user_order_log")), accumulate=True)
else:
    store.create(daily_sales_state(wh.stage("user_order_log")))
print(json.dumps([before, wh.stage("user_order_log").count(), wh.max_stored_id("user_order_log"),
                  wh.read("mart", "f_daily_sales").count(), store.fact().agg(F.sum("quantity")).first()[0]]))
"""


def test_a_second_process_continues_the_warehouse():
    root = tempfile.mkdtemp(prefix="wh-test-")
    seen = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", ANOTHER_PROCESS, root, json.dumps(GOOD)],
                              capture_output=True, text=True, timeout=300, cwd=Path(__file__).parents[1])
        assert done.returncode == 0, done.stderr[-3000:]
        seen.append(json.loads(done.stdout.splitlines()[-1]))
    (nothing, rows, highest, sales, quantity), second = seen
    assert nothing is None and rows == 2
    # The report is known and skipped, all tables are there, and the stored fact is added to.
    assert second == [sales, rows, highest, sales, 2 * quantity]


def test_append_by_name_leaves_out_an_index_column(spark, sf001):
    wh = _warehouse(spark, sf001)
    before = wh.stage("user_activity_log").count()
    lines = [(0, ",id,date_time,action_id,customer_id,quantity"), (1, "0,5,2021-05-01 10:00:00,2,77,3.0")]
    report = spark.createDataFrame([("r1", "user_activity_log.csv", n, line) for n, line in lines],
                                   "report_id string, file_name string, line_no int, line string")
    loading.append_by_name(wh, report, "user_activity_log")
    added = wh.stage("user_activity_log").orderBy(F.desc("id")).first()
    assert wh.stage("user_activity_log").count() == before + 1
    assert (added.action_id, added.customer_id, added.quantity, added.uniq_id) == (2, 77, 3, None)


def test_run_stopped_before_publishing_leaves_the_old_mart(spark, sf001):
    wh = _warehouse(spark, sf001)
    lines = SourceTables(spark, sf001).report_lines()
    refresh.refresh_dimensions(wh)
    refresh.refresh_facts(wh)
    names = [*refresh.DIMENSIONS, *refresh.FACTS]
    before = {name: wh.physical_of("mart", name) for name in names}

    def stop(step):
        if step == "written":
            raise refresh.RunInterrupted(step)

    with pytest.raises(refresh.RunInterrupted):
        refresh.report_to_mart(wh, lines, on_step=stop)
    assert {name: wh.physical_of("mart", name) for name in names} == before


def test_a_publication_stopped_anywhere_leaves_one_consistent_mart(spark, monkeypatch):
    """All eight tables are old or all are new after a stop before, between and after their steps, also once reopened."""
    root, prefix = tempfile.mkdtemp(prefix="wh-test-"), f"t{uuid.uuid4().hex[:8]}_"
    wh = loading.setup_warehouse(Warehouse(spark, root, prefix))
    names = refresh.DOCUMENTED_MART

    def version(n: int):
        return {("mart", name): spark.createDataFrame([(n,)], "v int") for name in names}

    def seen(warehouse: Warehouse) -> set[int]:
        return {table.first().v for table in warehouse.read_together("mart", names).values()}

    def reopened() -> Warehouse:
        return Warehouse(spark, root, prefix).create_layers()

    wh.publish(version(0))
    steps = [("_write_version", 8), ("note_publications", 1), ("_point_view", 1), ("_point_view", 5)]
    for n, (step, stop_at) in enumerate(steps, 1):
        calls, original = [], getattr(Warehouse, step)

        def stopping(self, *args, calls=calls, original=original, stop_at=stop_at):
            calls.append(args)
            if len(calls) == stop_at:
                raise RuntimeError("stopped")
            return original(self, *args)

        before = seen(wh)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(Warehouse, step, stopping)
            wh.publish(version(n))
        assert seen(wh) == ({n} if step == "_point_view" else before)
        wh = reopened()
        assert seen(wh) == ({n} if step == "_point_view" else before)
        # The catalog's views have caught up.
        assert {spark.table(wh.qualified("mart", name)).first().v for name in names} == seen(wh)


def test_building_the_documented_mart_twice_changes_nothing(spark, sf001):
    wh = _warehouse(spark, sf001)
    prices = SourceTables(spark, sf001).price_log()
    first = _rows(refresh.build_documented_mart(wh, prices))
    tables = {name: _rows(table) for name, table in wh.read_together("mart", refresh.DOCUMENTED_MART).items()}
    assert _rows(refresh.build_documented_mart(wh, prices)) == first
    assert {name: _rows(table) for name, table in wh.read_together("mart", refresh.DOCUMENTED_MART).items()} == tables
    days = {row[0] for row in tables["d_calendar"]}
    for fact in ("f_activity", "f_daily_sales", "f_research"):
        assert {row.date_id for row in wh.read("mart", fact).select("date_id").distinct().collect()} - {None} <= days


def test_a_batch_with_stored_ids_is_refused_whole(spark):
    wh = _warehouse(spark)
    columns = "id long, quantity long"
    wh.append_stage("user_order_log", spark.createDataFrame([(i, 1) for i in range(0, 3000, 2)] + [(4, 1)], columns), "first")
    batch = [(i, 2) for i in range(1, 3001, 2)]
    for wrong, clashes in (([4, 2998], {(4, True, 1), (2998, True, 1)}), ([7, None], {(7, False, 2), (None, False, 1)}), ([8, 8], {(8, True, 2)})):
        refused = loading.append_keeping_ids(wh, "user_order_log", spark.createDataFrame(batch + [(i, 2) for i in wrong], columns), "second")
        assert {tuple(r) for r in refused.collect()} == clashes
        assert wh.stage("user_order_log").count() == 1501
    assert loading.append_keeping_ids(wh, "user_order_log", spark.createDataFrame(batch, columns), "second").isEmpty()
    assert wh.stage("user_order_log").where("quantity = 2").agg(F.min("id"), F.max("id"), F.count("id")).first() == (1, 2999, 1500)
    assert loading.append_keeping_ids(wh, "user_order_log", spark.createDataFrame([], columns), "third").isEmpty()


def test_monthly_catch_up_ends_with_the_dimensions_of_the_last_month(spark, sf001):
    wh = _warehouse(spark, sf001)
    log = wh.stage("user_order_log").where("date_time is not null")
    for month, after in (("2020-03-01", "2020-04-01"), ("2021-05-01", "2021-06-01")):
        refresh.catch_up_monthly_runs(wh, month, month)
        seen = log.where(F.col("date_time") < after)
        assert _rows(wh.read("mart", "d_customer")) == _rows(dimensions.d_customer(seen))
        assert _rows(wh.read("mart", "d_item")) == _rows(dimensions.d_item(seen))


def test_the_manifest_of_many_small_reports_is_written_by_several_tasks(spark):
    wh = _warehouse(spark)
    lines = [(f"r{i}", "customer_research.csv", n, line) for i in range(12) for n, line in enumerate(["category_id,geo_id", f"{i},1"])]
    loading.load_report(wh, spark.createDataFrame(lines, "report_id string, file_name string, line_no int, line string"))
    files = [r[0].rsplit("/", 1)[1] for r in wh.stage(loading.MANIFEST).select(F.input_file_name()).distinct().collect()]
    assert len(files) == 12 and len({name.split("-")[1] for name in files}) > 1
