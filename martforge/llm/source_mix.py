"""Mixing sources to target weights by repeating or leaving out whole documents.

A source's target asks for so many copies of each of its documents, usually a broken number. The whole
part is taken for certain; the rest is a probability, settled by pivotal rounding: two documents exchange
expected words, in a random direction, until one of them is certain to be taken or left out. The words
expected from both never change, so a source ends within one document, usually a small one, of its target. Documents are dealt to groups; what a group leaves undecided, one document
at most, is settled with what other groups left, level by level, as in a tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import map_texts
from martforge.llm.words import word_lists
from martforge.operators.joins import lookup_join, materialize
from martforge.plans.ids import assign_serial_ids

#: Documents, or undecided ones of groups, that are settled together.
GROUP_ROWS = 1000
#: Draws for the last documents of a source, of which the one closest to its target counts.
LAST_DRAWS = 16


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words between white space; a null text has none."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        sizes = [sum(map(len, word_lists(text or b""))) for text in texts]
        return pa.record_batch([batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())], ["doc_id", "source", "size"])

    return map_texts(docs, ["doc_id", "source", "text"], count,
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, size long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_copies: int) -> DataFrame:
    """Words to take from each source: ``source``, ``source_id``, ``documents``, ``source_size``, ``target``.

    Sources in code-point order, null last, have the given weights in turn. Together they are to give
    ``share`` times all words, each by its weight, but none more than ``most_copies`` times its own.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = assign_serial_ids(sources.orderBy(F.asc_nulls_last("source")), -1, id_col="source_id")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    sources = materialize(sources.withColumns({"weight": weight, "most": F.col("source_size") * most_copies}))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # What sources at their limit can't give is shared by the others, which may bring more to theirs.
    level, full = 0.0, -1
    while True:
        at_limit = F.col("most") <= F.col("weight") * level
        now = sources.agg(F.count_if(at_limit).alias("full"), F.sum(F.when(at_limit, F.col("most"))).alias("given"),
                          F.sum(F.when(~at_limit, F.col("weight"))).alias("open")).first()
        if now["full"] == full or not now["open"]:
            break
        full, level = now["full"], (total - (now["given"] or 0)) / now["open"]
    return sources.select("source", "source_id", "documents", "source_size",
                          F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def pivotal_rounding(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator) -> int | None:
    """Settle ``chances`` in place as 0 or 1, in the given order; returns the one that stays open, if any."""
    words = (sizes * chances).tolist()
    sizes, draws, pending = sizes.tolist(), random.random(len(sizes)).tolist(), None
    for i, draw in enumerate(draws):
        if pending is None:
            pending = i
            continue
        up = min(sizes[pending] - words[pending], words[i])  # words that can go to the pending one
        down = min(words[pending], sizes[i] - words[i])
        both = words[pending] + words[i]
        if draw * (up + down) < down:
            settled, other = (pending, i) if up == sizes[pending] - words[pending] else (i, pending)
            chances[settled] = settled == pending
        else:
            settled, other = (pending, i) if down == words[pending] else (i, pending)
            chances[settled] = settled == i
        words[other] = both - sizes[settled] * chances[settled]
        chances[other] = words[other] / sizes[other]
        pending = other
        if not 1e-9 < chances[other] < 1 - 1e-9:
            chances[other], pending = round(chances[other]), None
    return pending


def _settle(rows: DataFrame, last: bool) -> DataFrame:
    """Settle each group of each source; the ``last`` groups leave nothing open."""
    def settle(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("doc_id", "ascending")])  # the one left open is small
        sizes, wanted = group.column("size").to_numpy(), group.column("chance").to_numpy()
        random = np.random.default_rng([*(x.as_py() for x in key), last])
        draws = []
        for _ in range(LAST_DRAWS if last else 1):
            chances = wanted.copy()
            pending = pivotal_rounding(sizes, chances, random)
            if last and pending is not None:
                chances[pending] = random.random() < chances[pending]
            draws.append(chances)
        chances = min(draws, key=lambda drawn: abs(np.dot(drawn - wanted, sizes)))
        taken = chances == 1
        copies = group.column("copies").to_numpy() + taken
        return (group.set_column(group.schema.get_field_index("chance"), "chance", pa.array(np.where(taken, 0.0, chances)))
                .set_column(group.schema.get_field_index("copies"), "copies", pa.array(copies)))

    return materialize(rows.groupBy("source_id", "part").applyInArrow(settle, rows.schema))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """How often a mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    See :func:`source_targets` for the targets. The choice depends on ids and sizes alone, not on how the
    table is stored. Documents without words, also null ones, are taken as often as the whole part of
    their source's copies says. Repeated ids are documents of their own; other columns are ignored.
    """
    sizes = materialize(word_counts(docs))
    targets = materialize(source_targets(sizes, weights, share, most_copies))
    rows = lookup_join(sizes, targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    groups = F.ceil(F.col("documents") / GROUP_ROWS)
    wanted = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # The documents of group 0 wait for the last level, so that small ones are at hand to settle large ones.
    rows = materialize(rows.withColumns({"copies": F.floor(wanted), "part": F.pmod(F.xxhash64("doc_id"), groups)})
                       .withColumn("chance", F.when(F.col("size") > 0, wanted - F.col("copies")).otherwise(0.0))
                       .select("doc_id", "source", "size", "source_id", "source_size", "target", "copies", "chance", "part"))
    settled, undecided = [rows.where("chance = 0")], rows.where("chance > 0")
    highest = rows.agg(F.max("part")).first()[0] or 0
    while highest > 0:
        level = _settle(undecided.where("part > 0"), last=False)
        settled.append(level.where("chance = 0"))
        undecided = undecided.where("part = 0").union(
            level.where("chance > 0").withColumn("part", F.floor(F.col("part") / GROUP_ROWS)))
        highest //= GROUP_ROWS
    mixed = _settle(undecided, last=True)
    for part in settled:
        mixed = mixed.union(part)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies")
