"""Column profiles: what a load holds before anything is built on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType


def value_text(value: Column, dtype: DataType) -> Column:
    """A value as text; times always carry six digits of fraction."""
    text = value.cast("string")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        whole, fraction = F.substring_index(text, ".", 1), F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1))
        text = F.when(text.isNotNull(), F.concat(whole, F.lit("."), F.rpad(F.coalesce(fraction, F.lit("")), 6, "0")))
    return text


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column: gaps, exact distinct values, rows of the most frequent value, and the range.

    Each column is read by itself and counted by value first, so a value that fills most of the table is
    one row per task before the shuffle, and all that follows works on distinct values.
    """
    def profile(column: str, dtype: DataType) -> DataFrame:
        counts = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = F.col("value").isNotNull()
        return counts.agg(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).cast("bigint").alias("top_count"),
            value_text(F.min("value"), dtype).alias("min_value"), value_text(F.max("value"), dtype).alias("max_value"))

    return reduce(DataFrame.unionByName, [profile(f.name, f.dataType) for f in table.schema.fields])
