"""Loading delivered reports into the stage tables.

A load checks every line of every delivered file first. A report with any
rejected line writes nothing; the files of accepted reports are appended to
the stage table of the same name, columns bound by header name, with fresh
ids above the table's current ids. All reports of a delivery are loaded by
one set of Spark jobs (one append per stage table), never one job per report.

Each stage row carries the id of the report that loaded it (the ``_load``
partition). A manifest table records which reports are loaded; it is written
after the three appends, so a restart reloads (replaces) any report whose
load did not finish and skips the finished ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martforge import schemas
from martforge.functions.csvtext import csv_fields
from martforge.operators.joins import lookup_join, materialize
from martforge.operators.quality import stored_key_clashes
from martforge.operators.validation import COLUMN_KINDS, ParsedReports, breaks_rule, typed_value
from martforge.plans.ids import assign_serial_ids
from martforge.plans.warehouse import LINE_COLUMN, Warehouse
from martforge.sources.csv_files import report_folder_lines
from martforge.sources.parquet import SourceTables
from martforge.sources.report_files import extract_lines

STAGE_NAMES = ["user_order_log", "user_activity_log", "customer_research"]
MANIFEST = "load_manifest"
INITIAL_LOAD = "initial"

MANIFEST_SCHEMA = StructType([
    StructField("report_id", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("rows_appended", LongType(), False),
    StructField("status", StringType(), False),
])


class LoadError(ValueError):
    """A delivery that cannot be loaded as asked; nothing was written."""


def setup_warehouse(warehouse: Warehouse, source: SourceTables | None = None,
                    tables: Sequence[str] = STAGE_NAMES) -> Warehouse:
    """Create the layers and the typed stage tables, or open those stored under the warehouse's root.

    With ``source``, the named stage tables are filled from it once.
    """
    warehouse.create_layers()
    for name, schema in schemas.STAGE_TABLES.items():
        warehouse.create_stage_table(name, schema)
    warehouse.create_stage_table(MANIFEST, MANIFEST_SCHEMA)
    if source is not None:
        for name in tables:
            if INITIAL_LOAD not in warehouse.stage_loads(name):
                warehouse.append_stage(name, source.stage(name), INITIAL_LOAD)
    return warehouse


def loaded_reports(warehouse: Warehouse) -> DataFrame:
    """Reports whose load finished (one row per report id)."""
    return (warehouse.stage(MANIFEST).where(F.col("status") == "loaded")
            .select("report_id").distinct())


def _append_with_ids(warehouse: Warehouse, table: str, rows: DataFrame, replace: bool) -> DataFrame:
    """Append typed rows (with ``report_id``) to a stage table, assigning new ids when it has them.

    Returns the rows as written (ids are fixed by a checkpoint, so reading
    the result again gives the same ids).
    """
    target = warehouse.stage(table)
    if "id" in target.columns:
        rows = assign_serial_ids(rows, warehouse.max_stored_id(table))
    else:
        rows = materialize(rows)
    warehouse.append_stage_loads(table, rows, "report_id", replace_loads=replace)
    return rows


def load_report(warehouse: Warehouse, report_lines: DataFrame, replace: bool = False,
                skip_loaded: bool = False, after_append=None, unique_lines: bool = False) -> DataFrame:
    """Load every delivered report; returns one row per report and stage table.

    ``replace`` makes reloading a report replace its earlier rows in all stage
    tables, also where the new report has no file, instead of doubling them. ``skip_loaded`` leaves reports the manifest lists as loaded
    alone (a resumed run). ``after_append(table)`` is called after each
    table's append, which lets a caller stop a run part way. ``unique_lines``
    says that no line is repeated, which saves a shuffle.

    Lines that fail a check, and headers that don't fit the stage table, are stored with their
    reasons in ``quarantine.report_lines``, and the manifest lists rejected reports too.
    """
    parsed = ParsedReports(report_lines, unique_lines)
    reports = materialize(parsed.lines.select("report_id").distinct())
    warehouse.replace("quarantine", "report_lines", parsed.rejects().unionByName(parsed.header_rejects()))
    rejected = materialize(warehouse.read("quarantine", "report_lines").select("report_id").distinct())
    todo = lookup_join(reports, rejected, "report_id", "left_anti")
    if skip_loaded:
        todo = lookup_join(todo, materialize(loaded_reports(warehouse)), "report_id", "left_anti")
    todo = materialize(todo)
    counts = []
    for table in STAGE_NAMES:
        rows = (lookup_join(parsed.typed(table), todo, "report_id", "left_semi")
                .withColumnRenamed("line_no", LINE_COLUMN))
        written = _append_with_ids(warehouse, table, rows, replace or skip_loaded)
        if replace or skip_loaded:
            _empty_missing(warehouse, table, todo, written)
        counts.append(written.groupBy("report_id").agg(F.count(F.lit(1)).alias("rows_appended"))
                      .withColumn("table_name", F.lit(table)))
        if after_append is not None:
            after_append(table)
    appended = materialize(reduce(DataFrame.unionByName, counts))
    done = (_per_table(todo).join(appended, ["report_id", "table_name"], "left")
            .select("report_id", "table_name",
                    F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"),
                    F.lit("loaded").alias("status")))
    # A report that was loaded before and is now rejected keeps its rows, and so its place in the manifest.
    refused = lookup_join(rejected, materialize(loaded_reports(warehouse)), "report_id", "left_anti")
    refused = _per_table(refused).withColumns({"rows_appended": F.lit(0).cast("bigint"), "status": F.lit("rejected")})
    warehouse.append_stage_loads(MANIFEST, done.unionByName(refused), "report_id", replace_loads=True, few_rows=True)
    status = (_per_table(reports).join(appended, ["report_id", "table_name"], "left")
              .join(rejected.withColumn("_rejected", F.lit(True)), "report_id", "left")
              .select("report_id", "table_name",
                      F.when(F.col("_rejected"), F.lit(0)).otherwise(
                          F.coalesce("rows_appended", F.lit(0))).cast("bigint").alias("rows_appended"),
                      F.when(F.col("_rejected"), F.lit("rejected")).otherwise(F.lit("loaded")).alias("status")))
    return status


def load_csv_folder(warehouse: Warehouse, path: str, **options) -> DataFrame:
    """Load every report found under a folder of CSV files; see :func:`load_report` for options and result."""
    return load_report(warehouse, report_folder_lines(warehouse.spark, path), unique_lines=True, **options)


def _empty_missing(warehouse: Warehouse, table: str, reports: DataFrame, written: DataFrame) -> None:
    """Remove rows that an earlier load of these reports left, where the new load has none (one id per report)."""
    stored = warehouse.stage_loads(table) & {row[0] for row in reports.collect()}
    if stored:
        warehouse.empty_stage_loads(table, stored - {row[0] for row in written.select("report_id").distinct().collect()})


def _per_table(reports: DataFrame) -> DataFrame:
    """One row per report and stage table name."""
    return reports.select("report_id", F.explode(F.array(*[F.lit(n) for n in STAGE_NAMES])).alias("table_name"))


def append_keeping_ids(warehouse: Warehouse, table: str, batch: DataFrame, load_id: str) -> DataFrame:
    """Append a batch that keeps its own ids, unless any of them is NULL, repeated or stored already.

    Returns the clashes (see :func:`martforge.operators.quality.stored_key_clashes`). If there is any, the
    whole batch is refused and the table stays as it was.
    """
    clashes = materialize(stored_key_clashes(batch, warehouse.stage(table)))
    if clashes.isEmpty():
        warehouse.append_stage(table, batch, load_id)
    return clashes


def append_by_name(warehouse: Warehouse, report_lines: DataFrame, table: str) -> None:
    """Append every ``{table}.csv`` file's lines to the stage table, binding columns by header name.

    A column the file lacks is NULL; the file's id is replaced by a new one, and a first column without
    a name is a row index that is left out. A header that doesn't fit the table, or a line with an invalid
    value or field count, fails the load before anything is written.
    """
    parsed = ParsedReports(report_lines.where(F.col("file_name") == f"{table}.csv"))
    # The file's own ids are dropped, so they may be anything.
    wrong = parsed.header_rejects().unionByName(parsed.table_rejects(table).where("reason != 'bad_id'")).limit(1).collect()
    if wrong:
        raise LoadError(f"{table}.csv of report {wrong[0]['report_id']}, line {wrong[0]['line_no']}: {wrong[0]['reason']}")
    rows = parsed.typed(table).withColumnRenamed("line_no", LINE_COLUMN)
    _append_with_ids(warehouse, table, rows, replace=False)


def append_by_position(warehouse: Warehouse, report_lines: DataFrame, table: str = "customer_research") -> None:
    """Append every ``{table}.csv`` file's lines by field position, ignoring header names.

    Field i goes to stage column i. A file whose header or any line has another
    field count than the table's columns, or that holds an invalid value, fails the
    load before anything is written.
    """
    columns = [f.name for f in schemas.STAGE_TABLES[table].fields]
    lines = materialize(extract_lines(report_lines.where(F.col("file_name") == f"{table}.csv")))
    sized = lines.select("report_id", "line_no", csv_fields("line").alias("fields"))
    kinds = COLUMN_KINDS[table]
    types = {f.name: f.dataType for f in schemas.STAGE_TABLES[table].fields}
    broken = [breaks_rule(F.get(F.col("fields"), i), kinds[c], types[c]) for i, c in enumerate(columns)]
    reason = (F.when(F.size("fields") != len(columns), f"not {len(columns)} fields")
              .when((F.col("line_no") > 0) & reduce(Column.__or__, broken), "invalid value"))
    wrong = sized.select("report_id", "line_no", reason.alias("reason")).where("reason is not null").limit(1).collect()
    if wrong:
        raise LoadError(f"{table}.csv of report {wrong[0]['report_id']}, line {wrong[0]['line_no']}: {wrong[0]['reason']}")
    rows = sized.where(F.col("line_no") > 0).select(
        "report_id", F.col("line_no").alias(LINE_COLUMN),
        *[typed_value(F.get(F.col("fields"), i), kinds[c], types[c]).cast(types[c]).alias(c)
          for i, c in enumerate(columns)])
    _append_with_ids(warehouse, table, rows, replace=False)
