"""Ordered scans that stay spread over many tasks when one key is hot.

A window partitioned by a key sorts all rows of that key in one task, and a
window without a partition sorts everything in one task. The helpers here
range-partition the rows into segments of similar size instead, scan each
segment with a window, and carry what crosses a segment border through a
small table with one row per segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.joins import lookup_join, materialize


def _segments(df: DataFrame, buckets: int | None) -> int:
    return buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _in_segments(df: DataFrame, by: list[str], buckets: int | None) -> DataFrame:
    """The rows in segments that follow each other in the order of ``by``; ``_seg`` numbers them."""
    return materialize(df.repartitionByRange(_segments(df, buckets), *by).withColumn("_seg", F.spark_partition_id()))


def _with_value_beyond(rows: DataFrame, ranged: DataFrame, key: str, order: list[str], value: Column,
                       following: bool = False) -> DataFrame:
    """Add ``_beyond``: the nearest non-NULL ``value`` of the same key in earlier segments (or ``following`` ones).

    Segments are ordered by key first, so only the key of the very nearest value can
    reach into a segment, and one value per segment tells all.
    """
    place = F.when(value.isNotNull(), F.struct(key, *order))
    nearest = (F.min_by if following else F.max_by)(F.struct(F.col(key).alias("key"), value.alias("value")), place)
    beyond = Window.orderBy(F.desc("_seg") if following else F.asc("_seg")).rowsBetween(Window.unboundedPreceding, -1)
    borders = materialize(ranged.groupBy("_seg").agg(nearest.alias("_end"))
                          .select(F.col("_seg").alias("_bseg"), F.last("_end", ignorenulls=True).over(beyond).alias("_end")))
    return (lookup_join(rows, borders, F.col("_seg") == F.col("_bseg"), "inner")
            .withColumn("_beyond", F.when(F.col(key) == F.col("_end.key"), F.col("_end.value"))).drop("_bseg", "_end"))


def next_in_order(df: DataFrame, key: str, order: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the next larger ``order`` value among the rows of the same ``key``.

    ``(key, order)`` must be unique and non-NULL. The last row of a key gets NULL. A key
    holding a third of all rows spans several segments.
    """
    ranged = _in_segments(df, [key, order], buckets)
    inside = ranged.withColumn("_next", F.lead(order).over(Window.partitionBy("_seg", key).orderBy(order)))
    return (_with_value_beyond(inside, ranged, key, [order], F.col(order), following=True)
            .withColumn(out, F.coalesce("_next", "_beyond")).drop("_seg", "_next", "_beyond"))


def max_before(df: DataFrame, order: str, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a strictly smaller ``order``.

    ``order`` must be unique and non-NULL (aggregate repeated keys first).
    Rows are range-partitioned on ``order``; the running maximum inside a
    segment comes from a window over that segment, and the maximum of all
    earlier segments from a prefix over the one-row-per-segment table.
    """
    n = _segments(df, buckets)
    ranged = materialize(df.repartitionByRange(n, order).withColumn("_seg", F.spark_partition_id()))
    per_seg = ranged.groupBy("_seg").agg(F.max(value).alias("_smax"))
    prior = materialize(per_seg.select(
        F.col("_seg").alias("_pseg"),
        F.max("_smax").over(Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")))
    within = Window.partitionBy("_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_inside", F.max(value).over(within))
    joined = lookup_join(scanned, prior, F.col("_seg") == F.col("_pseg"), "inner")
    # greatest() skips NULLs, so an empty side does not hide the other.
    return joined.withColumn(out, F.greatest("_inside", "_before")).drop("_seg", "_pseg", "_inside", "_before")


def totals_before(df: DataFrame, order: list[str], values: list[str], buckets: int | None = None) -> DataFrame:
    """Add ``before_<value>`` for each of ``values``: its total over all rows that come earlier in ``order``.

    ``order`` must be unique and non-NULL. The difference of two rows' totals is the sum of what lies
    between them, so one scan answers sums over any number of overlapping spans.
    """
    filled = df.withColumns({f"_{v}": F.coalesce(F.col(v), F.lit(0)) for v in values})
    ranged = _in_segments(filled, order, buckets)
    earlier = Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    segments = ranged.groupBy("_seg").agg(*[F.sum(f"_{v}").alias(f"_all_{v}") for v in values])
    segments = materialize(segments.select(F.col("_seg").alias("_bseg"), *[F.sum(f"_all_{v}").over(earlier).alias(f"_all_{v}") for v in values]))
    within = Window.partitionBy("_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumns({f"_{v}": F.sum(f"_{v}").over(within) for v in values})

    def total(v: str) -> Column:
        return F.coalesce(f"_{v}", F.lit(0)) + F.coalesce(f"_all_{v}", F.lit(0))

    return (lookup_join(inside, segments, F.col("_seg") == F.col("_bseg"), "inner")
            .select(*df.columns, *[total(v).alias(f"before_{v}") for v in values]))


def previous_in_order(df: DataFrame, key: str, order: list[str], value: str, out: str,
                      buckets: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the preceding row of the same ``key`` in ``order`` order.

    ``(key, *order)`` must be unique. The first row of a key gets NULL.
    """
    ranged = _in_segments(df, [key, *order], buckets)
    held = F.struct(value)  # never NULL itself, so a NULL value is carried like any other
    inside = ranged.withColumn("_prev", F.lag(held).over(Window.partitionBy("_seg", key).orderBy(*order)))
    return (_with_value_beyond(inside, ranged, key, order, held)
            .withColumn(out, F.coalesce("_prev", "_beyond").getField(value)).drop("_seg", "_prev", "_beyond"))


def latest_before(rows: DataFrame, changes: DataFrame, key: str, time: str, value: str, out: str,
                  buckets: int | None = None) -> DataFrame:
    """As-of join: add to each row the ``value`` of its key's latest change that is not after the row's time.

    Both tables have the columns ``key`` and ``time``; ``changes`` must be unique in them. All
    rows are kept, repeated ones too; without such a change, a key or a time, ``out`` is NULL.
    Rows and changes are stacked and scanned in one order, so neither a key with a third of all
    rows nor one with very many changes meets in one task.
    """
    known = changes.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    stacked = (known.select(key, time, F.struct(value).alias("_change"), F.lit(0).cast("long").alias("_tie"))
               # Rows that share key and time come after the change and can be split over segments.
               .unionByName(rows.withColumn("_tie", F.shiftrightunsigned(F.xxhash64(*rows.columns), 1) + 1),
                            allowMissingColumns=True))
    ranged = _in_segments(stacked, [key, time, "_tie"], buckets)
    so_far = Window.partitionBy("_seg", key).orderBy(time, "_tie").rowsBetween(Window.unboundedPreceding, 0)
    inside = ranged.withColumn("_latest", F.last("_change", ignorenulls=True).over(so_far)).where(F.col("_change").isNull())
    return (_with_value_beyond(inside, ranged, key, [time, "_tie"], F.col("_change"))
            .select(*rows.columns, F.coalesce("_latest", "_beyond").getField(value).alias(out)))
