"""Documents that share most of their word n-grams, found by an exact prefix-filtered join.

Two texts link when the Jaccard similarity of their sets of word runs reaches a threshold. Each set
is ordered rare-first; two sets that link must then share a member of their short prefixes. Pairs
that meet there pass length, positional and suffix filters before their whole sets are compared,
once per pair.

Large groups of near copies would meet in all their pairs. So texts are first linked to a hub: the
most ordinary text among those that share a minimum hash. Pairs that are already in one group need
no comparison, which leaves the groups as they are and keeps the work close to the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import linked_groups, map_batches, map_texts, pieces
from martforge.llm.words import NOT_SPACE, mix, shingle_sets
from martforge.operators.joins import lookup_join, materialize

#: Cells of the frequency table that orders n-grams; 4 bytes each, whatever the corpus size.
TABLE_BITS = 20
_SLICES = 16
_MINIMA = 6
_SUFFIX_BINS = 8


def _cells(members: np.ndarray) -> np.ndarray:
    return (members >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def ngram_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many texts hold an n-gram of each hash cell: never less than the n-gram's own count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.uint32)
        for batch in batches:
            for piece in pieces(batch):
                for members in shingle_sets(piece.column("text"), NOT_SPACE, width):
                    np.add.at(table, _cells(members), 1)
        parts = table.reshape(_SLICES, -1)
        yield pa.record_batch([pa.array(range(_SLICES), pa.int32()), pa.array([x.tobytes() for x in parts])],
                              ["slice", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                counts = np.frombuffer(counts.as_buffer(), np.uint32)
                sums[part] = sums[part] + counts if part in sums else counts.copy()
        for part, counts in sums.items():
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([counts.tobytes()])], ["slice", "counts"])

    schema = "slice int, counts binary"
    counted = map_batches(docs.select("text"), count, schema)
    rows = map_batches(counted.repartition(_SLICES, "slice"), add_up, schema)
    table = np.zeros((_SLICES, (1 << TABLE_BITS) // _SLICES), np.uint32)
    for row in rows.collect():
        table[row["slice"]] = np.frombuffer(row["counts"], np.uint32)
    return table.reshape(-1)


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, a digest of the set, its rare-first prefix and what the filters use."""
    table = docs.sparkSession.sparkContext.broadcast(ngram_frequencies(docs, width))

    def profile(piece: pa.RecordBatch) -> pa.RecordBatch:
        counts = table.value
        sizes, digests, common, minima, bins, prefixes, places = [], [], [], [], [], [], []
        for members in shingle_sets(piece.column("text"), NOT_SPACE, width):
            n = len(members)
            sizes.append(n)
            digests.append(blake2b(members.tobytes(), digest_size=16).digest())
            seen = counts[_cells(members)]
            common.append(float(np.log1p(seen).mean()) if n else 0.0)
            minima.append([int(mix(members ^ np.uint64(k + 1)).view(np.int64).min()) for k in range(_MINIMA)] if n else [])
            bins.append(np.bincount((members & np.uint64(_SUFFIX_BINS - 1)).astype(np.int64), minlength=_SUFFIX_BINS))
            order = np.lexsort((members, seen))[:n - -(-percent * n // 100) + 1 if n else 0]
            shared = np.flatnonzero(seen[order] > 1)  # an n-gram of one text links nothing, but keeps its place
            places.append(shared.astype(np.int32))
            prefixes.append(members[order[shared]].view(np.int64))
        lists = pa.array(np.cumsum([0, *map(len, prefixes)]), pa.int32())
        return pa.record_batch({
            "doc_id": piece.column("doc_id").cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()), "common": pa.array(common, pa.float64()),
            "minima": pa.array(minima, pa.list_(pa.int64())),
            "bins": pa.array([x.tolist() for x in bins], pa.list_(pa.int32())),
            "prefix": pa.ListArray.from_arrays(lists, np.concatenate([*prefixes, np.zeros(0, np.int64)])),
            "places": pa.ListArray.from_arrays(lists, np.concatenate([*places, np.zeros(0, np.int32)]))})

    return map_texts(docs, ["doc_id", "text"], profile,
                     "doc_id long, n_shingles long, digest binary, common double, minima array<long>, "
                     "bins array<int>, prefix array<long>, places array<int>")


def _needed(a: Column, b: Column, percent: int) -> Column:
    """Smallest common part with which sets of these sizes reach the threshold."""
    return F.ceil(percent * (a + b) / F.lit(100 + percent))


def _linked(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    def side(name: str) -> DataFrame:
        return profiles.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                               F.col("bins").alias(f"bins_{name}"))

    apart = F.aggregate(F.zip_with("bins_a", "bins_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    need = _needed(F.col("n_a"), F.col("n_b"), percent)
    pairs = materialize(pairs.join(side("a"), "a").join(side("b"), "b")
                        .where((F.least("n_a", "n_b") >= need) & (apart <= F.col("n_a") + F.col("n_b") - 2 * need))
                        .select("a", "b", "n_a", "n_b"))
    wanted = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())

    def whole(piece: pa.RecordBatch) -> pa.RecordBatch:
        sets = [x.view(np.int64) for x in shingle_sets(piece.column("text"), NOT_SPACE, width)]
        return pa.record_batch([piece.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), np.concatenate([*sets, np.zeros(0, np.int64)]))],
            ["doc_id", "members"])

    sets = materialize(map_texts(lookup_join(docs.select("doc_id", "text"), wanted, "doc_id"), ["doc_id", "text"],
                                 whole, "doc_id long, members array<long>"))
    both = (pairs.join(sets.toDF("a", "members_a"), "a").join(sets.toDF("b", "members_b"), "b")
            .withColumn("common", F.size(F.array_intersect("members_a", "members_b"))))
    return both.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, a document's own id if it has
    none. Texts with equal sets are one member of the join, so copies cost nothing. A null or
    wordless text has an empty set and links to nothing; a text of fewer than ``width`` words is one
    n-gram. Rows without a ``doc_id`` are left out. Further columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    profiles = materialize(_profiles(docs, width, percent))
    classes = profiles.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Not stored a second time: reading the profiles again costs less than a copy of all prefixes.
    members = lookup_join(profiles, materialize(classes.select("doc_id").distinct()), "doc_id")

    minima = members.select("doc_id", "common", F.posexplode("minima").alias("slot", "minimum"))
    hubs = (minima.groupBy("slot", "minimum").agg(F.max_by("doc_id", F.struct("common", "doc_id")).alias("b"),
                                                  F.count("*").alias("n")).where("n > 1").drop("n"))
    stars = (minima.join(hubs, ["slot", "minimum"]).where("doc_id != b")
             .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct())
    near = materialize(_linked(stars, members, docs, width, percent))
    groups = linked_groups(near)

    entries = (lookup_join(members, groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
               .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.col("n_shingles").alias("n"),
                       F.explode(F.arrays_zip("prefix", "places")).alias("entry"))
               .select(F.col("entry.prefix").alias("ngram"), "doc_id", "group_id", "n",
                       (F.col("n") - F.col("entry.places")).alias("rest")))
    a, b = entries.alias("a"), entries.alias("b")
    met = a.join(b, (F.col("a.ngram") == F.col("b.ngram")) & (F.col("a.doc_id") < F.col("b.doc_id"))
                 & (F.col("a.group_id") != F.col("b.group_id"))
                 & (F.least("a.rest", "b.rest") >= _needed(F.col("a.n"), F.col("b.n"), percent)))
    met = met.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    groups = linked_groups(near.union(_linked(met, members, docs, width, percent)))

    named = (classes.withColumnRenamed("doc_id", "id").join(groups, "id", "left")
             .select("digest", F.coalesce("group_id", "id").alias("component_id")))
    return (profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
