"""Small helpers shared by the corpus operators: clash-free columns, stored steps and linked groups."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.joins import lookup_join, materialize
from martforge.session import fresh_folder

#: Bytes of text that a Python task works on at once; a longer text is a piece of its own. The arrays made for
#: a piece take many times its size, and a worker keeps part of that memory for its next tasks.
PIECE_BYTES = 1 << 20
#: Bytes of rows that Spark hands to a Python task at once, unless the session sets its own limit. Spark's default
#: of 64 MB is held several times over, by the executor and by the worker.
BATCH_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``limit`` bytes of text each, or a single row.

    They are copies: some string functions of Arrow misread a slice that starts inside a buffer.
    """
    start, size = 0, 0
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    for row, length in enumerate(lengths):
        if size and size + length > limit:
            yield batch.take(pa.array(range(start, row), pa.int64()))
            start, size = row, 0
        size += length
    if start < batch.num_rows:
        yield batch.take(pa.array(range(start, batch.num_rows), pa.int64()))


def share_package(spark: SparkSession) -> None:
    """Tell Python workers where the driver found this package, in case it isn't installed, and keep their batches small."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))
    environment, root = spark.sparkContext.environment, str(Path(__file__).resolve().parents[2])
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), root])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder and read again: compressed, and later steps read only the columns they need."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a large step that is read inside the ``with`` block only; its folder is removed after that."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions of this package."""
    share_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()  # a worker stays for the next task

    return df.mapInArrow(run, schema)


def map_texts(docs: DataFrame, columns: list[str], function: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str) -> DataFrame:
    """Apply ``function`` to slices of the named columns of ``docs``; memory stays bounded by the slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield function(piece)
    return map_batches(docs.select(*columns), run, schema)


def linked_groups(links: DataFrame) -> DataFrame:
    """Groups of ids joined by links: (``id``, ``group_id``), the group's smallest id.

    ``links`` has two columns of ids. Each pass takes over the smallest label among an id's
    neighbours and then the label of that label, so long chains need few passes. A much-linked id
    is safe: labels are reduced on the map side before they are shuffled.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b))
    pairs = materialize(pairs.select(F.col(a).alias("id"), F.col(b).alias("other"))
                        .union(pairs.select(F.col(b).alias("id"), F.col(a).alias("other"))).distinct())
    labels = materialize(pairs.groupBy("id").agg(F.least("id", F.min("other")).alias("group_id")))
    rows = labels.count()
    while True:
        known = labels.select(F.col("id").alias("other"), F.col("group_id").alias("label"))
        nearest = (lookup_join(pairs, known, "other", small_rows=rows).select("id", "label")
                   .union(labels.select("id", F.col("group_id").alias("label")))
                   .groupBy("id").agg(F.min("label").alias("other")))
        merged = materialize(lookup_join(nearest, known, "other", small_rows=rows)
                             .select("id", F.col("label").alias("group_id")))
        changed = merged.join(labels.withColumnRenamed("group_id", "before"), "id").where("group_id != before")
        if changed.isEmpty():
            return merged
        labels = merged
