"""How quality filters interact: what each one removes, wastes and costs in every order.

Each document is reduced to the set of filters that it fails, and each source to the number of documents
in each of these sets. All subsets of filters are then walked in Gray-code order: one filter is switched
on or off at a time, every set keeps count of the active filters it fails, and the documents of sets
without one survive. The survivors of all subsets are stored, so a step of any order is a difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import map_batches, map_texts
from martforge.llm.words import word_lists
from martforge.operators.joins import materialize

#: A: short, B: repetitive, C: many capitals, D: odd characters, E: copy of a document with a smaller id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MEASURES = ("docs", "good", "toxic")
CAPITALS = bytes(range(0x41, 0x5B))
ODD_CHARACTERS = b"#$%&*|"
#: Sources whose orders are worked out together.
SOURCES_AT_ONCE = 256


def failed_filters(text: bytes, characters: int) -> int:
    """The filters A to D that a text fails, one bit each."""
    words, distinct = 0, set()
    for part in word_lists(text):
        words += len(part)
        distinct.update(part)
    failed = (words < 200, 100 * len(distinct) < 50 * words,
              100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * characters,
              len(text.translate(None, ODD_CHARACTERS)) < len(text))
    return sum(fails << i for i, fails in enumerate(failed))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source and failed filters: ``part``, ``failed``, ``docs``, ``good``, ``toxic``.

    A null text is empty, and a null source is the same as an empty one. Of the rows with equal texts, the
    one with the smallest id (null first) is the original and the others are copies, also if ids repeat.
    A document is good or toxic if any row of ``labels`` with its id says so.
    """
    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column("text"), "")
        raw = texts.cast(pa.large_binary()).to_pylist()
        failed = [failed_filters(text, n) for text, n in zip(raw, pc.utf8_length(texts).to_pylist(), strict=True)]
        return pa.record_batch([batch.column("doc_id"), pc.fill_null(batch.column("source"), ""), pa.array(failed, pa.int32()),
                                pa.array([sha256(text).digest() for text in raw], pa.binary())],
                               ["doc_id", "part", "failed", "digest"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    checked = map_texts(docs, ["doc_id", "source", "text"], check, f"doc_id {id_type}, part string, failed int, digest binary")
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(column) == 1).cast("long")).alias(name)
                                           for column, name in (("quality", "good"), ("toxic", "toxic"))))
    checked = materialize(checked.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    # All documents count as copies at first; then the original of each text, found before any row of a
    # much-copied text is moved, changes sides.
    first = checked.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first")).select("first.*")
    as_copies = F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed")
    rows = (checked.select("part", as_copies, F.lit(1).alias("docs"), "good", "toxic")
            .union(first.select("part", as_copies, F.lit(-1), -F.col("good"), -F.col("toxic")))
            .union(first.select("part", "failed", F.lit(1), "good", "toxic")))
    return rows.groupBy("part", "failed").agg(*(F.sum(name).alias(name) for name in MEASURES))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left of ``cells`` under each subset of filters.

    The first axis of both arrays is a set of filters, one bit each: those failed, and those applied.
    """
    sets = np.arange(len(cells))
    active_failures = np.zeros(len(cells), int)
    left, active = cells.sum(axis=0), 0
    states = np.empty_like(cells)
    states[0] = left
    for step in range(1, len(cells)):
        toggled = step & -step
        active ^= toggled
        failing = (sets & toggled) > 0
        if active & toggled:
            left = left - cells[failing & (active_failures == 0)].sum(axis=0)
            active_failures[failing] += 1
        else:
            active_failures[failing] -= 1
            left = left + cells[failing & (active_failures == 0)].sum(axis=0)
        states[active] = left
    return states


def _steps(cells: np.ndarray) -> dict[str, np.ndarray]:
    """Results of every order and step, (orders * steps, sources) each, from counts (failed sets, sources, measures)."""
    states = survivors(cells)
    sets = np.arange(len(cells))
    bits = 1 << np.array(list(permutations(range(len(FILTERS)))))
    after = np.bitwise_or.accumulate(bits, axis=1)
    bits, after = bits.ravel(), after.ravel()
    removed = states[after ^ bits] - states[after]
    all_failing = {1 << i: cells[sets >> i & 1 == 1].sum(axis=0)[:, 0] for i in range(len(FILTERS))}
    over_orders = {bit: removed[bits == bit].sum(axis=0)[:, 0] for bit in all_failing}
    return {"kept": states[after][:, :, 0], "removed": removed[:, :, 0],
            "redundant": np.stack([all_failing[bit] for bit in bits.tolist()]) - removed[:, :, 0], "unique_fails": cells[bits][:, :, 0],
            "good_lost": removed[:, :, 1], "toxic_lost": removed[:, :, 2],
            "shapley": np.stack([over_orders[bit] for bit in bits.tolist()])}


def audit_orders(counts: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, for each ``part`` of :func:`failure_counts`.

    ``removed`` leave at this step and ``kept`` stay after it; ``redundant`` fail its filter, but had left
    before; ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are the removed ones
    with that label. ``shapley`` adds up what the filter removes over all orders.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SOURCES_AT_ONCE):
                parts = batch.slice(at, SOURCES_AT_ONCE)
                cells = np.zeros((1 << len(FILTERS), parts.num_rows, len(MEASURES)), np.int64)
                for i, sets in enumerate(parts.column("cells").to_pylist()):
                    for cell in sets:
                        cells[cell["failed"], i] = [cell[name] for name in MEASURES]
                found, n, steps = _steps(cells), parts.num_rows, len(FILTERS)
                yield pa.record_batch(
                    [parts.column("part").take(pa.array(np.tile(np.arange(n), len(orders) * steps))),
                     pa.array(orders).take(pa.array(np.repeat(np.arange(len(orders)), steps * n))),
                     pa.array(np.tile(np.repeat(np.arange(1, steps + 1, dtype=np.int32), n), len(orders))),
                     *(pa.array(found[name].ravel()) for name in names)], ["part", "filter_order", "step", *names])

    # At most 32 counts for each source.
    by_source = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cells"))
    return map_batches(by_source, audit, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names))
