"""Documents packed into training sequences of a fixed length with few unused places.

Sum-of-squares packing: open sequences are counted by the places they have left, and each piece goes
where the squares of these counts add up to the least. That keeps gaps of all sizes at hand, so most
sequences end exactly full. Pieces are dealt at random to tasks of a bounded number; what a task leaves
in unfilled sequences is packed again together with what the others left.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import map_batches, map_texts
from martforge.llm.token_ids import default_tokenizer, encoder
from martforge.operators.joins import materialize

#: Pieces that one task packs. A task keeps a few numbers for each.
TASK_PIECES = 200_000


def cut_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Pieces of the documents' token ids: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Each document's ids are closed by ``end_id``; only one with more than ``capacity`` ids is cut, into
    full pieces and a last one. A null text is empty: one piece with the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer or default_tokenizer("word_bpe_49k.json")).read_text(encoding="utf-8"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = encoder(shared.value).encode(batch.column("text"), end_id)
        pieces = -(-counts // capacity)
        rows = np.repeat(np.arange(len(counts)), pieces)
        number = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = number * capacity
        length = np.minimum(capacity, counts[rows] - start)
        raw, first = memoryview(ids.astype("<u4")).cast("B"), (np.cumsum(counts) - counts)[rows] + start
        sums = [crc32(raw[4 * a:4 * b]) for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
        return pa.record_batch([batch.column("doc_id").cast(pa.int64()).take(pa.array(rows)), pa.array(number, pa.int32()),
                                pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                               ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs, ["doc_id", "text"], cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    open_by_gap = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n = 0
    for i, size in enumerate(lengths.tolist()):
        # Change of the sum when a sequence with gap g turns into one with gap g - size; a full one leaves.
        after = 2 * open_by_gap[:capacity - size + 1] + 1
        after[0] = 0
        change = after - 2 * open_by_gap[size:] + 1
        change[open_by_gap[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = after[-1]  # a new sequence
        gap = size + int(change.argmin())
        if gap == capacity:
            bin_, n = n, n + 1
        else:
            bin_ = waiting[gap].pop()
            open_by_gap[gap] -= 1
        sequence[i], offset[i] = bin_, capacity - gap
        if gap > size:
            waiting[gap - size].append(bin_)
            open_by_gap[gap - size] += 1
    return sequence, offset


def _pack(pieces: DataFrame, capacity: int, tasks: int) -> DataFrame:
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        table = table.combine_chunks()
        lengths = table.column("length").to_numpy()
        order = np.argsort(-lengths, kind="stable")  # large pieces first: fewer sequences stay open
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        sequence[order], offset[order] = sum_of_squares(lengths[order], capacity)
        filled = np.bincount(sequence, weights=lengths).astype(np.int64)[sequence]
        task = TaskContext.get().partitionId() << 32
        for name, column in (("sequence_id", sequence + task), ("offset", offset), ("filled", filled)):
            table = table.append_column(name, pa.array(column))
        yield from table.to_batches()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, filled long"
    # Dealt by a hash of the row, so that repeated attempts see the same pieces in the same task.
    dealt = pieces.select(*names).repartition(tasks, F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.xxhash64("piece", "doc_id"))
    return materialize(map_batches(dealt, pack, schema))


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no gaps between pieces.

    Equal lengths, repeated rows and an empty table are fine; a length must lie between 1 and ``capacity``.
    """
    pieces = materialize(pieces)
    first = _pack(pieces, capacity, -(-pieces.count() // TASK_PIECES) or 1)
    full = first.where(F.col("filled") == capacity)
    rest = first.where(F.col("filled") < capacity)
    again = _pack(rest, capacity, -(-rest.count() // TASK_PIECES) or 1)
    return (full.withColumn("sequence_id", 2 * F.col("sequence_id"))
            .union(again.withColumn("sequence_id", 2 * F.col("sequence_id") + 1)).drop("filled"))
