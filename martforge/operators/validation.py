"""Stage rules for delivered lines: which lines break them, and typed values for the rest.

Each stage column has a kind that decides how its text is checked and
converted. A line whose field count differs from its header is rejected for
that alone; otherwise every broken rule is reported once per line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge import schemas
from martforge.functions.csvtext import (
    is_uuid_text, to_integer, to_money, to_timestamp,
)
from martforge.operators.joins import lookup_join, materialize
from martforge.session import small_methods
from martforge.sources.report_files import data_lines, extract_lines, field_of, file_headers

# Kind of every stage column, per stage table, in stage column order.
COLUMN_KINDS = {
    "user_order_log": {
        "id": "id", "uniq_id": "uuid", "date_time": "timestamp", "city_id": "int",
        "city_name": "text", "customer_id": "bigint", "first_name": "text", "item_id": "int",
        "item_name": "text", "last_name": "text", "payment_amount": "money", "quantity": "bigint",
    },
    "user_activity_log": {
        "id": "id", "uniq_id": "uuid", "date_time": "timestamp", "action_id": "bigint",
        "customer_id": "bigint", "quantity": "bigint",
    },
    "customer_research": {
        "date_id": "date_or_timestamp", "category_id": "int", "geo_id": "int",
        "sales_qty": "int", "sales_amt": "money",
    },
}

# Reason reported for a broken rule, by column kind.
KIND_REASON = {
    "int": "bad_integer", "bigint": "bad_integer", "money": "bad_decimal",
    "timestamp": "bad_timestamp", "date_or_timestamp": "bad_timestamp",
    "uuid": "bad_uuid", "text": "text_too_long",
}

REASONS = ["field_count", "bad_id", "bad_integer", "bad_decimal", "bad_timestamp", "bad_uuid",
           "text_too_long"]


def table_of_file(file_name: str) -> str:
    return file_name[: -len(".csv")] if file_name.endswith(".csv") else file_name


def typed_value(raw: Column, kind: str, dtype) -> Column:
    """Convert a field's text to its stage type; NULL when empty or invalid."""
    if kind in ("id", "int", "bigint"):
        return to_integer(raw, dtype.simpleString())
    if kind == "money":
        return to_money(raw, dtype)
    if kind == "timestamp":
        return to_timestamp(raw)
    if kind == "date_or_timestamp":
        return to_timestamp(raw, allow_date_key=True)
    if kind == "uuid":
        return F.when(is_uuid_text(raw), F.lower(raw))
    return raw


def breaks_rule(raw: Column, kind: str, dtype) -> Column:
    """True when a non-empty field breaks its column's rule."""
    return breaks_rule_as(raw, typed_value(raw, kind, dtype), kind)


def breaks_rule_as(raw: Column, typed: Column, kind: str) -> Column:
    """As :func:`breaks_rule`, for a field whose typed value is known."""
    if kind == "text":
        return F.coalesce(F.length(raw) > schemas.MAX_TEXT_LENGTH, F.lit(False))
    return raw.isNotNull() & typed.isNull()


class ParsedReports:
    """Delivered lines parsed once: each line taken once, each file's header materialised once.

    The rejects, typed rows and conformed rows of every stage table are all
    derived from the same deduplicated lines, whose fields are converted once.
    """

    def __init__(self, report_lines: DataFrame, unique: bool = False):
        lines = report_lines if unique else extract_lines(report_lines)
        self.lines = materialize(lines)
        self.headers = materialize(file_headers(self.lines))
        self.header_rows = self.headers.count()
        self._checked: dict[str, DataFrame] = {}

    def table_lines(self, table: str) -> DataFrame:
        """Data lines of every ``{table}.csv`` file with each stage column's raw text bound by name.

        Columns: report_id, file_name, line_no, header, field_count, and one
        ``raw_<column>`` per stage column (NULL when the file lacks the column).
        """
        name = f"{table}.csv"
        lines = self.lines.where(F.col("file_name") == name)
        headers = self.headers.where(F.col("file_name") == name)
        parsed = data_lines(lines, headers, materialized=True, header_rows=self.header_rows)
        return parsed.select("report_id", "file_name", "line_no", "header", "field_count",
                             *[field_of(c).alias(f"raw_{c}") for c in COLUMN_KINDS[table]])

    def checked(self, table: str) -> DataFrame:
        """The table's data lines with typed values and the outcome of every check, computed once.

        Columns: report_id, file_name, line_no, the stage columns (invalid values NULL), ``_bad_count``
        and a boolean ``_<reason>`` per kind of broken rule.
        """
        if table not in self._checked:
            kinds = COLUMN_KINDS[table]
            dtypes = {f.name: f.dataType for f in schemas.STAGE_TABLES[table].fields}
            lines = self.table_lines(table).select(
                "report_id", "file_name", "line_no", (F.col("field_count") != F.size("header")).alias("_bad_count"),
                *[F.col(f"raw_{c}") for c in kinds],
                *[typed_value(F.col(f"raw_{c}"), kind, dtypes[c]).cast(dtypes[c]).alias(c) for c, kind in kinds.items()])
            checks: dict[str, list[Column]] = {}
            for col, kind in kinds.items():
                if kind != "id":
                    checks.setdefault(KIND_REASON[kind], []).append(breaks_rule_as(F.col(f"raw_{col}"), F.col(col), kind))
            lines = lines.select("report_id", "file_name", "line_no", "_bad_count", *kinds,
                                 *[reduce(Column.__or__, broken).alias(f"_{reason}") for reason, broken in checks.items()])
            with small_methods(lines.sparkSession):
                self._checked[table] = materialize(lines)
        return self._checked[table]

    def table_rejects(self, table: str) -> DataFrame:
        kinds = COLUMN_KINDS[table]
        checks = [reason for reason in REASONS if reason in {KIND_REASON.get(kind) for kind in kinds.values()}]
        flagged = self.checked(table).select("report_id", "file_name", "line_no", "_bad_count",
                                             *([F.col("id").alias("_id")] if "id" in kinds else []),
                                             *[f"_{reason}" for reason in checks])
        reasons = [F.when(F.col("_bad_count"), F.lit("field_count"))]
        if "id" in kinds:
            # An id (7, 7.0 and 07 are the same) shared by several well-formed lines of one file rejects all of them. The
            # shared ids are found by an aggregate (partial counts before the shuffle), so
            # many lines without an id never meet in one task.
            shared = (flagged.where(~F.col("_bad_count") & F.col("_id").isNotNull())
                      .groupBy("report_id", "file_name", "_id").agg(F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") > 1).select("report_id", "file_name", "_id",
                                                     F.lit(True).alias("_shared")))
            # At most one row per shared id; adaptive execution picks the join from its runtime size.
            flagged = flagged.join(shared, ["report_id", "file_name", "_id"], "left")
            reasons.append(F.when(~F.col("_bad_count") & (F.col("_id").isNull() | F.col("_shared").isNotNull()),
                                  F.lit("bad_id")))
        for reason in checks:
            reasons.append(F.when(~F.col("_bad_count") & F.col(f"_{reason}"), F.lit(reason)))
        return (flagged.select("report_id", "file_name", "line_no",
                               F.explode(F.filter(F.array(*reasons), lambda r: r.isNotNull())).alias("reason")))

    def rejects(self) -> DataFrame:
        """Every data line that breaks a stage rule, once per broken rule."""
        return reduce(DataFrame.unionByName, [self.table_rejects(t) for t in COLUMN_KINDS])

    def header_rejects(self) -> DataFrame:
        """Files that can't be bound to their stage table by name, as rejects of line 0.

        The header is missing, names a column that the table lacks, or names one twice. Only the first
        column may go without a name; it is a row index.
        """
        files = [f"{table}.csv" for table in COLUMN_KINDS]
        known = F.create_map(*(x for table, kinds in COLUMN_KINDS.items()
                               for x in (F.lit(f"{table}.csv"), F.array(*map(F.lit, kinds)))))[F.col("file_name")]
        named = F.when(F.get("header", F.lit(0)) == "", F.slice("header", 2, F.size("header"))).otherwise(F.col("header"))
        headers = self.headers.where(F.col("file_name").isin(files)).select("report_id", "file_name", named.alias("named"), known.alias("known"))
        reason = (F.when(F.size(F.array_except("named", "known")) > 0, "unknown_column")
                  .when(F.size(F.array_distinct("named")) < F.size("named"), "repeated_column"))
        wrong = headers.select("report_id", "file_name", reason.alias("reason")).where("reason is not null")
        without = (self.lines.where(F.col("file_name").isin(files)).groupBy("report_id", "file_name").agg(F.min("line_no").alias("first"))
                   .where("first > 0").select("report_id", "file_name", F.lit("missing_header").alias("reason")))
        return wrong.union(without).select("report_id", "file_name", F.lit(0).alias("line_no"), "reason")

    def typed(self, table: str) -> DataFrame:
        """Data lines of ``{table}.csv`` converted to the stage types (invalid values NULL).

        Columns: report_id, line_no and the stage columns other than ``id``
        (the file's own id is dropped; the table assigns new ones).
        """
        return self.checked(table).select("report_id", "line_no", *[c for c in COLUMN_KINDS[table] if c != "id"])

    def conformed(self, table: str) -> DataFrame:
        """Typed lines that pass every rule (lines with any reject drop)."""
        rejected = materialize(self.table_rejects(table).select("report_id", "line_no").distinct())
        return lookup_join(self.typed(table), rejected, ["report_id", "line_no"], "left_anti")


def load_rejects(report_lines: DataFrame) -> DataFrame:
    """Every delivered data line that breaks a stage rule, once per broken rule."""
    return ParsedReports(report_lines).rejects()


def typed_lines(report_lines: DataFrame, table: str) -> DataFrame:
    """Delivered lines of a table's files converted to the stage types (see :meth:`ParsedReports.typed`)."""
    return ParsedReports(report_lines).typed(table)


def conform_types(report_lines: DataFrame, table: str = "user_order_log") -> DataFrame:
    """Typed lines of a table's files that pass every rule (lines listed by the rejects drop)."""
    return ParsedReports(report_lines).conformed(table)
