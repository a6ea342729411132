"""Join helpers: a lookup join that broadcasts only a side of checked size.

Small sides are materialised with a reliable checkpoint (in the shared folder
named by ``spark.checkpoint.dir``), counted, and broadcast only under a row
limit; above it the join is left to a shuffle join, where adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from martforge.session import checkpoint_dir

# Largest side broadcast to every executor. A calendar holds one row per day
# (at most about 3.65 million for any date range), a price interval table one
# row per item and price change.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 48 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(small: DataFrame, rows: int | None = None) -> bool:
    """Whether a materialised table is small enough, in rows and in bytes, to be sent to every executor."""
    if rows is not None and rows > BROADCAST_ROW_LIMIT:
        return False
    # Numbers and dates take a word each; texts are measured, anything else by its JSON form.
    varying = [F.octet_length(F.col(f.name)) if isinstance(f.dataType, (StringType, BinaryType))
               else F.octet_length(F.to_json(F.struct(F.col(f.name))))
               for f in small.schema.fields if isinstance(f.dataType, (StringType, BinaryType, ArrayType, MapType, StructType))]
    if rows is not None and not varying:
        return rows * 8 * (len(small.columns) + 2) <= BROADCAST_BYTE_LIMIT
    width = sum((F.coalesce(x, F.lit(0)) for x in varying), F.lit(8 * (len(small.columns) + 2)))
    size = small.agg(F.count("*").alias("n"), F.sum(width.cast("long")).alias("bytes")).first()
    return size["n"] <= BROADCAST_ROW_LIMIT and (size["bytes"] or 0) <= BROADCAST_BYTE_LIMIT


def lookup_join(big: DataFrame, small: DataFrame, on: Column | str | list, how: str = "inner",
                small_rows: int | None = None) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting the lookup only when its measured size allows it.

    Materialise ``small`` first, so that measuring it doesn't compute it twice. ``small_rows`` is its
    row count, if known.
    """
    side = F.broadcast(small) if fits_broadcast(small, small_rows) else small
    return big.join(side, on, how)
