"""Column profiles equal counts made in plain Python."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from martforge import jobs, schemas
from martforge.operators.profile import profile_columns
from martforge.sources.parquet import SourceTables


def _text(value):
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return None if value is None else str(value)


def _profiles(rows, schema, name):
    for i, field in enumerate(schema.fields):
        counts = Counter(row[i] for row in rows)
        nulls = counts.pop(None, 0)
        yield (name, field.name, len(rows), nulls, len(counts), max(counts.values(), default=0),
               _text(min(counts, default=None)), _text(max(counts, default=None)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stage_tables(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    tables = SourceTables(spark, source_dir)
    expected = {row for name, schema in schemas.STAGE_TABLES.items() for row in _profiles(tables.stage(name).collect(), schema, name)}
    found = [tuple(row) for row in jobs.stage_column_profiles(spark, source_dir).collect()]
    assert len(found) == 23 and set(found) == expected


def test_table_without_rows_and_columns_without_values(spark):
    empty = spark.createDataFrame([], schemas.CUSTOMER_RESEARCH)
    assert {tuple(row)[2:] for row in profile_columns(empty, "t").collect()} == {(0, 0, 0, 0, None, None)}
    odd = spark.createDataFrame([(None, ""), (None, "a "), (None, "")], "gap int, text string")
    assert {tuple(row)[1:] for row in profile_columns(odd, "t").collect()} == {
        ("gap", 3, 3, 0, 0, None, None), ("text", 3, 0, 2, 2, "", "a ")}
