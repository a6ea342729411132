"""Serial ids for appended rows: unique, increasing, above every stored id.

The rows are materialised once so the layout is fixed; each partition's rows
are counted (one row per partition), prefix offsets are summed over that
small table, and every row's id is its partition offset plus its position in
the partition. No row is shuffled and no global window is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.joins import lookup_join, materialize

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def assign_serial_ids(df: DataFrame, start_after: int, id_col: str = "id") -> DataFrame:
    """Give every row of ``df`` an id in ``start_after + 1 ...``, dense and unique."""
    tagged = materialize(df.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.floor(F.col("_mid") / _PARTITION_SHIFT))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = materialize(counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).drop("_n"))
    return (lookup_join(tagged, offsets, "_part", "inner")
            .withColumn(id_col, (F.lit(start_after) + F.col("_offset")
                                 + (F.col("_mid") - F.col("_part") * _PARTITION_SHIFT) + 1).cast("bigint"))
            .drop("_mid", "_part", "_offset"))
