"""Delivered-file parsing and validation agree with a plain-Python reading of the same lines."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from martforge.operators import validation
from martforge.sources import report_files
from tests import brute_force

SCALES = ["sf0.001", "sf0.1"]


def _lines(spark, scale):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "report_lines.parquet"))
    return df, [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("drop_first", [False, True])
def test_csv_scan_matches_python_csv(spark, scale, drop_first):
    df, rows = _lines(spark, scale)
    got = Counter(tuple(r) for r in report_files.csv_scan(df, drop_first=drop_first).collect())
    assert got == brute_force.cells(rows, drop_first)


@pytest.mark.parametrize("scale", SCALES)
def test_load_rejects_match_python_rules(spark, scale):
    df, rows = _lines(spark, scale)
    got = Counter(tuple(r) for r in validation.load_rejects(df).collect())
    expected = brute_force.rejects(rows)
    assert got == expected
    assert all(n == 1 for n in got.values())


@pytest.mark.parametrize("scale", SCALES)
def test_conformed_values_match_python_conversion(spark, scale):
    df, rows = _lines(spark, scale)
    rejected = {(k[0], k[2]) for k in brute_force.rejects(rows) if k[1] == "user_order_log.csv"}
    kinds = brute_force.KINDS["user_order_log"]
    expected = Counter()
    for report, name, table, no, header, fields in brute_force.parsed(rows):
        if table != "user_order_log" or (report, no) in rejected:
            continue
        values = dict(zip(header, fields))
        typed = {c: brute_force.convert(values.get(c), k) for c, k in kinds.items() if c != "id"}
        expected[(report, no, *[typed[c] for c in sorted(typed)])] += 1
    conformed = validation.conform_types(df)
    cols = sorted(c for c in kinds if c != "id")
    got = Counter(tuple(r) for r in conformed.select("report_id", "line_no", *cols).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_report_scan_layouts(spark, scale):
    df, rows = _lines(spark, scale)
    got = {(r.report_id, r.file_name): r for r in report_files.report_scan(df).collect()}
    for (report, name), lines in brute_force.files(rows).items():
        header = [c for c in brute_force.split(lines[0]) if c != ""]
        row = got[(report, name)]
        assert row.columns == ",".join(header)
        assert row.data_rows == len(lines) - 1
        assert row.has_uniq_id == ("uniq_id" in header)
        assert row.path == f"{report}/{name}"


def test_split_handles_quotes_and_empty_fields(spark):
    # Made-up lines for the test: quoted commas, doubled quotes, empty and missing fields.
    lines = ['a,"b, c","say ""hi""",,', '"",x', 'plain']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    from martforge.functions.csvtext import csv_fields

    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got == [["a", "b, c", 'say "hi"', None, None], [None, "x"], ["plain"]]


def test_fields_are_converted_once_for_rejects_and_typed_rows(spark):
    # Made-up lines, one of them with a wrong quantity.
    lines = ["id,date_time,quantity", "1,2021-05-01 09:00:00,2", '2,"2021-05-01 10:00:00",', "3,2021-05-01 11:00:00,two"]
    parsed = validation.ParsedReports(spark.createDataFrame([("r", "user_order_log.csv", i, line) for i, line in enumerate(lines)],
                                                            "report_id string, file_name string, line_no int, line string"))
    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    rejects, typed = parsed.table_rejects("user_order_log"), parsed.typed("user_order_log")
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == before
    assert [tuple(r) for r in rejects.collect()] == [("r", "user_order_log.csv", 3, "bad_integer")]
    assert {(r["line_no"], r["quantity"], str(r["date_time"])) for r in typed.collect()} == {
        (1, 2, "2021-05-01 09:00:00"), (2, None, "2021-05-01 10:00:00"), (3, None, "2021-05-01 11:00:00")}
    for rows in (rejects, typed):
        assert "RLIKE" not in rows._jdf.queryExecution().optimizedPlan().toString()
