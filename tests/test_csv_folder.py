"""Reports loaded from a folder of real CSV files. All reports are made up for the tests."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martforge.plans import loading
from martforge.plans.warehouse import Warehouse
from martforge.sources.csv_files import report_folder_lines
from martforge.sources.report_files import csv_scan

REPORTS = {
    "2021-05-01 a+b%20": {
        "user_order_log.csv": "\ufeff,id,date_time,quantity,payment_amount,first_name\r\n0,7,2021-05-01 09:00:00,2.0,1.005,NA\r\n1,8,,,,\" x, \"\"y\"\"\"\r\n",
        "customer_research.csv": "sales_amt,date_id\n4.50,20210501\n4.50,20210501",
        "notes.txt": "not a report",
    },
    "nested/éé": {"user_activity_log.csv": "id,quantity,action_id\n1,5,2\n", "user_order_log.csv": "id,quantity\n"},
    "empty": {"user_order_log.csv": ""},
    "shared-id": {"user_order_log.csv": "id,quantity\n7,1\n07,2\n8,1\n", "user_activity_log.csv": "id,quantity\n1,1\n"},
    "unknown": {"user_order_log.csv": "id,colour\n1,red\n"},
    "repeated": {"user_order_log.csv": "id,quantity,quantity\n1,1,2\n"},
    "nameless": {"user_order_log.csv": "id,,quantity\n1,1,2\n"},
}


@pytest.fixture(scope="module")
def folder() -> str:
    root = Path(tempfile.mkdtemp(prefix="reports-"))
    for report, files in REPORTS.items():
        for name, text in files.items():
            path = root / report / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
    return str(root)


def test_lines_keep_their_text_and_number(spark, folder):
    expected = {}
    for report, files in REPORTS.items():
        for name, text in files.items():
            if name.endswith(".csv"):
                lines = text.lstrip("\ufeff").removesuffix("\n").split("\n") if text else []
                expected.update({(report, name, i): line.removesuffix("\r") for i, line in enumerate(lines)})
    assert {tuple(r[:3]): r[3] for r in report_folder_lines(spark, folder).collect()} == expected
    values = {(r.file_name, r.column_name): r.value for r in csv_scan(report_folder_lines(spark, folder)).where("report_id like '2021%' and line_no = 2").collect()}
    assert values["user_order_log.csv", "first_name"] == ' x, "y"' and values["customer_research.csv", "date_id"] == "20210501"


def test_a_file_read_in_parts_is_numbered_through(spark):
    root = Path(tempfile.mkdtemp(prefix="reports-"))
    for report in ("a", "b"):
        (root / report).mkdir()
        (root / report / "user_order_log.csv").write_text("\n".join(f"{report}{i}" for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = report_folder_lines(spark, str(root))
        got = {(r.report_id, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(report, i): f"{report}{i}" for report in "ab" for i in range(5000)}


def test_folder_is_loaded_all_or_nothing_per_report(spark, folder):
    wh = loading.setup_warehouse(Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-"), prefix="csvfolder_"))
    status = {(r.report_id, r.table_name): (r.rows_appended, r.status) for r in loading.load_csv_folder(wh, folder).collect()}
    loaded = {report for (report, _), (_, state) in status.items() if state == "loaded"}
    assert loaded == {"2021-05-01 a+b%20", "nested/éé"} and len(status) == 3 * (len(REPORTS) - 1)
    orders = wh.stage("user_order_log").orderBy("id").collect()
    assert [(str(r.payment_amount), r.quantity, r.first_name) for r in orders] == [("1.01", 2, "NA"), ("None", None, ' x, "y"')]
    assert (wh.stage("customer_research").count(), wh.stage("user_activity_log").count()) == (2, 1)
    reasons = {(r.report_id, r.line_no, r.reason) for r in wh.read("quarantine", "report_lines").collect()}
    assert reasons == {("shared-id", 1, "bad_id"), ("shared-id", 2, "bad_id"), ("unknown", 0, "unknown_column"),
                       ("repeated", 0, "repeated_column"), ("nameless", 0, "unknown_column")}


def test_a_file_without_header_is_rejected(spark):
    wh = loading.setup_warehouse(Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-"), prefix="headless_"))
    lines = spark.createDataFrame([("r", "user_order_log.csv", 1, "1,2")], "report_id string, file_name string, line_no int, line string")
    assert {r.status for r in loading.load_report(wh, lines).collect()} == {"rejected"}
    assert wh.read("quarantine", "report_lines").first().reason == "missing_header"


@pytest.mark.parametrize("line", ["1,x", "1,2,3"])
def test_appends_refuse_invalid_values(spark, line):
    wh = loading.setup_warehouse(Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-"), prefix=f"invalid{len(line)}_"))

    def file(name, *lines):
        return spark.createDataFrame([("r", name, i, text) for i, text in enumerate(lines)], "report_id string, file_name string, line_no int, line string")

    with pytest.raises(loading.LoadError, match="line 2"):
        loading.append_by_name(wh, file("user_activity_log.csv", "id,quantity", "1,2", line), "user_activity_log")
    with pytest.raises(loading.LoadError, match="line 2"):
        loading.append_by_position(wh, file("customer_research.csv", "a,b,c,d,e", "20210101,1,2,3,4", f"20210101,1,{line},7"))
    assert wh.stage("user_activity_log").count() == wh.stage("customer_research").count() == 0
    loading.append_by_position(wh, file("customer_research.csv", "a,b,c,d,e", "20210101,1,2,3.0,4.005"))
    assert [tuple(map(str, r)) for r in wh.stage("customer_research").collect()] == [("2021-01-01 00:00:00", "1", "2", "3", "4.01")]
    assert wh.stage("customer_research").where(F.col("date_id").isNull()).count() == 0
