"""Phrases found in a large corpus through a positional inverted index.

Documents are dealt into segments. For every word, a segment stores the ascending positions at which
it occurs, so a phrase is found by starting from its rarest word and keeping only the positions at
which the next-rarest words stand at their distance. Nothing but the postings of the words asked for
is read or moved, and no task holds more than one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import map_batches, map_texts, pieces
from martforge.llm.words import LETTERS_AND_DIGITS, word_hashes
from martforge.operators.joins import lookup_join, materialize
from martforge.session import fresh_folder

#: Unused positions between two documents of a segment; a phrase, with its slack, must be shorter.
GAP = 1024
#: Words of the searched phrases that are held in memory at once.
BLOCK_WORDS = 1 << 20

_INDEX = "segment long, term long, places binary, doc_id long, start long, n_words long"


def build_index(docs: DataFrame) -> DataFrame:
    """Index every document's whole text; stored in the shared folder and read back.

    Rows with a ``term`` hold its ``places`` in the segment (32-bit integers); rows without one
    describe a document: where it starts and how many words it has. Null texts have no words.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch):
                words, counts = word_hashes(piece.column("text"), LETTERS_AND_DIGITS)
                starts = np.cumsum(counts + GAP) - counts - GAP
                places = (np.arange(len(words)) + np.repeat(np.arange(len(counts)) * GAP, counts)).astype(np.uint32)
                order = np.argsort(words, kind="stable")
                terms, first = np.unique(words[order], return_index=True)
                ends = pa.array(np.append(first, len(words)) * 4, pa.int32())
                blobs = pa.Array.from_buffers(pa.binary(), len(terms), [None, ends.buffers()[1], pa.py_buffer(places[order])])
                none, n = pa.nulls(len(terms), pa.int64()), len(counts)
                yield pa.record_batch([pa.array(np.full(len(terms), segment)), pa.array(terms.view(np.int64)), blobs,
                                       none, none, none], names)
                yield pa.record_batch([pa.array(np.full(n, segment)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
                                       piece.column("doc_id").cast(pa.int64()), pa.array(starts), pa.array(counts)], names)
                segment += 1

    names = [x.split()[0] for x in _INDEX.split(", ")]
    path = fresh_folder(docs.sparkSession, "phrase-index")
    map_batches(docs.select("doc_id", "text"), index, _INDEX).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def phrase_places(postings: dict[int, np.ndarray], phrase: list[int], slack: int = 0) -> np.ndarray:
    """Where a phrase starts: each word at its distance from the start, or up to ``slack`` words off."""
    if any(word not in postings for word in phrase):
        return np.zeros(0, np.int64)
    rarest_first = sorted(range(len(phrase)), key=lambda i: len(postings[phrase[i]]))
    starts = postings[phrase[rarest_first[0]]] - rarest_first[0]
    for i in rarest_first[1:]:
        if not len(starts):
            break
        places = postings[phrase[i]]
        nearest = np.searchsorted(places, starts + i - slack)
        found = nearest < len(places)
        found[found] = places[nearest[found]] <= starts[found] + i + slack
        starts = starts[found]
    return starts


def find_phrases(index: DataFrame, items: DataFrame, width: int = 13, slack: int = 0) -> DataFrame:
    """Occurrences of the items' windows: (``doc_id``, ``item_id``, ``spans``, ``exact``), one row per pair that has any.

    A window is ``width`` consecutive words of an item's text; a shorter item, but not an empty one,
    is one window. ``spans`` lists the merged word ranges (first, end) that the windows cover. With
    ``slack`` each word may also stand that many words off its place; ``exact`` lists the ranges of the windows
    that stand there word for word. Items are searched in blocks
    of a bounded number of words, so their number is free.
    """
    if width + slack > GAP:
        raise ValueError(f"width and slack together may not exceed {GAP}")

    def hashed(piece: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = word_hashes(piece.column("text"), LETTERS_AND_DIGITS)
        return pa.record_batch([piece.column("item_id").cast(pa.int64()), pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *counts]), pa.int32()), words.view(np.int64))], ["item_id", "words"])

    words = materialize(map_texts(items, ["item_id", "text"], hashed, "item_id long, words array<long>")
                        .where(F.size("words") > 0))
    total = words.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS)
    schema = "doc_id long, item_id long, spans array<struct<first:long,end:long>>, exact array<struct<first:long,end:long>>"
    found = index.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = words.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        found = found.union(_search(index, part, width, slack, schema))
    return found


def _merged(begins: np.ndarray, length: int) -> list[dict[str, int]]:
    """Ranges covered by windows of one length that begin at these ascending places."""
    if not len(begins):
        return []
    cut = np.flatnonzero(np.diff(begins) > length) + 1
    return [{"first": int(x[0]), "end": int(x[-1]) + length} for x in np.split(begins, cut)]


def _search(index: DataFrame, words: DataFrame, width: int, slack: int, schema: str) -> DataFrame:
    queries = [(row["item_id"], row["words"]) for row in words.collect()]
    terms = materialize(words.select(F.explode("words").alias("term")).distinct())

    def search(key: tuple, table: pa.Table) -> pa.Table:
        is_doc = pc.is_null(table.column("term"))
        docs, rest = table.filter(is_doc), table.filter(pc.invert(is_doc))
        docs = docs.sort_by("start")
        starts, ids = docs.column("start").to_numpy(), docs.column("doc_id").to_pylist()
        postings = {term: np.frombuffer(places, np.uint32).astype(np.int64)
                    for term, places in zip(rest.column("term").to_pylist(), rest.column("places").to_pylist(), strict=True)}
        rows = []
        for item, phrase in queries:
            length = min(width, len(phrase))
            windows = [phrase[i:i + length] for i in range(len(phrase) - length + 1)]
            near = [phrase_places(postings, window, slack) for window in windows]
            # Whatever stands word for word is among the near ones.
            exact = [phrase_places(postings, window) if slack and len(places) else places for window, places in zip(windows, near, strict=True)]
            found = [np.unique(np.concatenate(places)) for places in (near, exact)]
            # With slack, a phrase at a document's beginning may start before its first word.
            inside = [np.searchsorted(starts, places + slack, side="right") - 1 for places in found]
            for doc in np.unique(inside[0]):
                spans, word_for_word = (_merged(np.maximum(places[at == doc] - starts[doc], 0), length)
                                        for places, at in zip(found, inside, strict=True))
                rows.append({"doc_id": ids[doc], "item_id": item, "spans": spans, "exact": word_for_word})
        return pa.Table.from_pylist(rows, result)

    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    result = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("spans", pa.list_(span)), ("exact", pa.list_(span))])
    needed = lookup_join(index.where("term is not null"), terms, "term").select("segment", "term", "places", "doc_id", "start")
    docs = index.where("term is null").select("segment", "term", "places", "doc_id", "start")
    return needed.union(docs).groupBy("segment").applyInArrow(search, schema)


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, slack: int = 0) -> DataFrame:
    """How much of each document stands in a benchmark.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring window),
    ``item_ids`` (distinct items with occurring windows, sorted as text), ``spans``,
    ``contaminated``: at least a twentieth of the words are hit, and ``near_item_ids``: items with a window whose
    words stand in the document, each at most ``slack`` words off its place. Those alone contaminate nothing. Words are runs of letters and digits,
    regardless of the case of A-Z. Null and wordless texts are never contaminated; an item without an
    id counts for the hits alone. Rows without ``doc_id`` are left out, further columns are ignored.
    """
    index = build_index(docs.where("doc_id is not null"))
    found = find_phrases(index, benchmark, width, slack)
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("exact"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["first"]))).alias("n"),
                              F.greatest(s["end"], x["end"]).alias("end")))

    def sorted_ids(item: Column | str) -> Column:
        return F.array_sort(F.transform(F.collect_set(item), lambda x: x.cast("string")))

    hits = found.groupBy("doc_id").agg(
        merged["n"].alias("n_hit"), F.flatten(F.collect_list("exact")).alias("spans"),
        sorted_ids(F.when(F.size("exact") > 0, F.col("item_id"))).alias("item_ids"), sorted_ids("item_id").alias("near_item_ids"))
    n_hit, none = F.coalesce("n_hit", F.lit(0)), F.array().cast("array<string>")
    return (index.where("term is null").select("doc_id", "n_words").join(hits, "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids"), F.when(n_hit > 0, F.col("spans")).alias("spans"),
                    ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
                    F.coalesce("near_item_ids", none).alias("near_item_ids")))
