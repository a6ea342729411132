"""Delivered CSV reports, given as their text lines.

A report is a set of CSV extracts (``user_order_log.csv``,
``user_activity_log.csv``, ``customer_research.csv``) under one report id. The
``report_lines`` table holds each file's lines with their numbers; line 0 is
the header. A report delivered twice repeats its lines, so lines are taken
once per (report_id, file_name, line_no).

Parsing is expressed with built-in functions: a regular-expression split at
commas outside quotes, and an array lookup of each column's position in the
file's header, so every field of a line is bound by name in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.csvtext import csv_fields, header_names
from martforge.operators.joins import lookup_join, materialize

EXTRACT_NAMES = ["user_order_log.csv", "user_activity_log.csv", "customer_research.csv"]
FILE_KEY = ["report_id", "file_name"]


def extract_lines(report_lines: DataFrame) -> DataFrame:
    """Each line of each file once (a redelivered report repeats its lines)."""
    return report_lines.dropDuplicates(["report_id", "file_name", "line_no"])


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header as an array of column names."""
    return (lines.where(F.col("line_no") == 0)
            .select(*FILE_KEY, header_names("line").alias("header")))


def data_lines(lines: DataFrame, headers: DataFrame | None = None, materialized: bool = False,
               header_rows: int | None = None) -> DataFrame:
    """Data lines with their file's header, split fields (``fields``, empty -> NULL) and field count.

    The header table has one row per file; it is materialised, counted and
    broadcast when small, so the lines are not shuffled to meet it.
    """
    if headers is None:
        headers = file_headers(lines)
    if not materialized:
        headers = materialize(headers)
    body = (lines.where(F.col("line_no") > 0)
            .select(*FILE_KEY, "line_no",
                    csv_fields("line").alias("fields"))
            .withColumn("field_count", F.size("fields")))
    return lookup_join(body, headers, FILE_KEY, "inner", small_rows=header_rows)


def field_of(name: str) -> F.Column:
    """The value of column ``name`` on a data line (NULL when the header lacks it or the line is short)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))


def csv_scan(report_lines: DataFrame, drop_first: bool = False) -> DataFrame:
    """Long form of every delivered file: one row per data line and header column.

    ``value`` is the field text (unquoted; NULL when empty or missing); extra
    fields are dropped. With ``drop_first`` each file's first column is taken
    as a row index and left out.
    """
    lines = data_lines(extract_lines(report_lines))
    cells = lines.select(*FILE_KEY, "line_no", "fields",
                         F.posexplode("header").alias("pos", "column_name"))
    if drop_first:
        cells = cells.where(F.col("pos") > 0)
    return cells.select(*FILE_KEY, "line_no", "column_name",
                        F.get(F.col("fields"), F.col("pos")).alias("value"))


def report_scan(report_lines: DataFrame, template: str = "{report}/{file}",
                names: list[str] | None = None) -> DataFrame:
    """Layout and size of each present extract of each report.

    ``path`` is resolved from ``template``; ``columns`` lists the header names
    (an empty index name left out), ``data_rows`` counts lines after the header.
    """
    names = names or EXTRACT_NAMES
    lines = extract_lines(report_lines).where(F.col("file_name").isin(names))
    sizes = lines.groupBy(*FILE_KEY).agg(F.count_if(F.col("line_no") > 0).alias("data_rows"))
    headers = file_headers(lines).select(
        *FILE_KEY, F.filter("header", lambda c: c != "").alias("named"))
    path = F.replace(F.replace(F.lit(template), F.lit("{report}"), F.col("report_id")),
                     F.lit("{file}"), F.col("file_name"))
    return (headers.join(sizes, FILE_KEY, "inner")
            .select(*FILE_KEY, path.alias("path"),
                    F.array_join("named", ",").alias("columns"),
                    F.col("data_rows").cast("bigint").alias("data_rows"),
                    F.array_contains("named", "uniq_id").alias("has_uniq_id")))


def requested_extracts(report_lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Every (report_id, file_name) requested: each report id with each extract name."""
    names = names or EXTRACT_NAMES
    reports = report_lines.select("report_id").distinct()
    return reports.select("report_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("file_name"))
