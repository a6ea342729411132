"""Text rules for delivered CSV lines: splitting, unquoting and value checks.

A line is split at commas outside double quotes; a quoted field loses its outer
quotes and a doubled quote inside it stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.functions.dates import col_of

# A comma followed by an even number of double quotes up to the end of the line
# lies outside any quoted field.
SEPARATOR_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Value formats accepted by the stage tables.
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0)?$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
DATE_KEY_PATTERN = r"^[0-9]{8}$"
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
LOWER_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def unquote(field: Column) -> Column:
    """Drop the outer quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column | str) -> Column:
    """Array of the raw (still quoted) fields of a CSV line.

    The quote-aware pattern looks ahead to the end of the line at every
    comma; a line without any quote is split at plain commas instead, which
    gives the same fields in one pass.
    """
    text = col_of(line)
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(
        F.split(text, SEPARATOR_OUTSIDE_QUOTES, -1))


def csv_fields(line: Column | str) -> Column:
    """Array of field values of a CSV line: unquoted, an empty field NULL."""
    text = col_of(line)
    # Most lines have no quote, and so nothing to unquote.
    return F.when(F.instr(text, '"') == 0, F.transform(F.split(text, ",", -1), lambda f: F.nullif(f, F.lit("")))).otherwise(
        F.transform(F.split(text, SEPARATOR_OUTSIDE_QUOTES, -1), lambda f: F.nullif(unquote(f), F.lit(""))))


def header_names(line: Column | str) -> Column:
    """Array of column names of a header line: unquoted, an empty name kept as ''."""
    return F.transform(split_fields(line), unquote)


def is_integer_text(v: Column) -> Column:
    return v.rlike(INTEGER_PATTERN)


def to_integer(v: Column, dtype: str) -> Column:
    """Integer text (optionally ending in '.0') to ``dtype``; NULL when invalid or out of range."""
    return F.when(is_integer_text(v), F.regexp_replace(v, r"\.0$", "").try_cast(dtype))


def to_money(v: Column, dtype) -> Column:
    """Decimal text rounded half away from zero to the scale of ``dtype``; NULL when invalid."""
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast(dtype))


def to_timestamp(v: Column, allow_date_key: bool = False) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.f]' (and optionally 'YYYYMMDD', meaning midnight) to timestamp_ntz."""
    result = F.when(v.rlike(TIMESTAMP_PATTERN), v.try_cast("timestamp_ntz"))
    if allow_date_key:
        as_text = F.concat_ws("-", F.substring(v, 1, 4), F.substring(v, 5, 2), F.substring(v, 7, 2))
        result = result.when(v.rlike(DATE_KEY_PATTERN),
                             F.concat(as_text, F.lit(" 00:00:00")).try_cast("timestamp_ntz"))
    return result


def is_uuid_text(v: Column) -> Column:
    return v.rlike(UUID_PATTERN)
