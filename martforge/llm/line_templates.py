"""Lines and passages that recur across documents, also where single fields differ, found with a log-template tree.

Every line is read whole and, if it has several, sentence by sentence, so that a passage is found wherever
its lines begin or end. A long line or sentence walks a tree of fixed depth: its number of words, then its
leading words, where a word with a digit counts as a variable. In the leaf it joins the first template that
agrees in most of the other places; differing places become variable. A short one is too little to prove a
template, so only its words with digits may differ. Whether letters from A to Z are capital doesn't count.

A passage is a run of sentences that is long altogether. It is dropped if one other document holds all of
it, in the same order; short lines are dropped only if a few documents hold them. The document with the
smallest id keeps the text, the others lose it.

Texts are parsed once, into hashes. Leaves whose lines all come from one document are set aside before
templates are sought. A leaf is dealt over several tasks, and the templates found there are joined in a
second, smaller run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import free_name, map_batches, map_texts, pieces, share_package, stored, stored_meanwhile
from martforge.llm.words import NOT_SPACE, byte_class, hash_places, mix, run_hashes, word_places
from martforge.operators.joins import lookup_join, materialize

DEPTH = 3
#: Share of the places after the leading words in which a line agrees with its template.
AGREEMENT = 0.75
#: Words that a line needs before plain words in it can be variable.
TEMPLATE_WORDS = 12
#: Words from which on a line or passage is dropped if only two documents hold it.
LONG = 30
#: Parts that a leaf is dealt into in the first run.
PARTS = 64
#: Codes of places that vary: by their digits, or because lines of the template differ there.
_DIGITS, _VARIES = 0, 1
#: The place after a sentence; white space goes with the next one.
_SENTENCE_END = re.compile(r"""(?<=[.!?])(?=\s)|(?<=[.!?]["')\]])(?=\s)""", re.ASCII)
_WORD = re.compile(r"\S", re.ASCII)
_IS_DIGIT = byte_class((0x30, 0x39))
_IS_STOP = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING = np.isin(np.arange(256), list(b"\"')]"))


def _word_codes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The runs ``words[start:end]`` as binary values of 16 bits a word; 0 stands for a word that is 0."""
    codes = np.where(words == 0, _DIGITS, (words >> np.uint64(48)) % np.uint64(65_534) + np.uint64(2)).astype(np.uint16)
    lengths = end - start
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets * 2), pa.py_buffer(codes[places])]).cast(pa.binary())


def _parse(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Lines and sentences of texts, see ``_units``."""
    data, offsets, first, last = word_places(batch.column("text"), NOT_SPACE)
    words = hash_places(data, first, last)
    text = np.searchsorted(offsets, first, side="right") - 1
    line = np.searchsorted(np.flatnonzero(data == 0x0A), first)
    digits = np.concatenate([[0], np.cumsum(_IS_DIGIT[data])])
    variable = digits[last + 1] > digits[first]
    stops = _IS_STOP[data[last]] | (_IS_CLOSING[data[last]] & (last > first) & _IS_STOP[data[last - 1]])
    begins_line = np.ones(len(first), bool)
    begins_line[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    begins = begins_line.copy()
    begins[1:] |= stops[:-1]
    sentences, lines = np.flatnonzero(begins), np.flatnonzero(begins_line)
    # A line covers the sentences from its own first one to the next line's.
    line_at = np.searchsorted(sentences, np.append(lines, len(first)))
    covered = np.diff(line_at)
    several = covered > 1
    start = np.concatenate([sentences, lines[several]])
    end = np.concatenate([np.append(sentences[1:], len(first)), np.append(lines[1:], len(first))[several]])
    at = np.concatenate([np.arange(len(sentences)), line_at[:-1][several]])
    n_sentences = np.concatenate([np.ones(len(sentences), np.int64), covered[several]])
    is_line = np.concatenate([np.repeat(~several, covered), np.ones(int(several.sum()), bool)])
    n_words = end - start
    # A line of little but numbers has no template; it keeps its words, so that only exact repeats meet.
    n_variable = np.concatenate([[0], np.cumsum(variable)])
    n_variable = n_variable[end] - n_variable[start]
    masked = (n_variable > 0) & (2 * n_variable <= n_words)
    masked_words = np.where(variable, np.uint64(0), words)
    shape = np.where(masked, run_hashes(masked_words, start, end), run_hashes(words, start, end))
    long = n_words >= TEMPLATE_WORDS
    leading = np.minimum(start + DEPTH, end)
    leaf = np.where(masked, run_hashes(masked_words, start, leading), run_hashes(words, start, leading))
    leaf = np.where(long, mix(leaf + n_words.astype(np.uint64)), shape)
    after = np.where(long, leading, end)
    # Both forms of the words lie one behind the other, so that one index reaches either.
    shift = np.where(masked, 0, len(words))
    codes = _word_codes(np.concatenate([masked_words, words]), after + shift, end + shift)
    owner = text[start]
    first_sentence = np.searchsorted(sentences, np.searchsorted(first, offsets))
    return pa.record_batch([
        *(batch.column(name).take(pa.array(owner)) for name in ("doc_id", "copy")),
        *(pa.array(x.astype(np.int32)) for x in (at - first_sentence[owner], n_sentences, n_words)), pa.array(is_line),
        pa.array(shape.view(np.int64)), pa.array(leaf.view(np.int64)), codes,
    ], ["doc_id", "copy", "at", "n_sentences", "n_words", "is_line", "shape", "leaf", "places"])


def _units(docs: DataFrame) -> DataFrame:
    """Lines and sentences: (``doc_id``, ``copy``, ``at``, ``n_sentences``, ``n_words``, ``is_line``, ``shape``, ``leaf``, ``places``).

    ``at`` numbers the sentences through the text, without blank ones. ``shape`` is a hash of the words, ``places``
    holds a code for each word after the leading ones. Short units have no places, and their leaf is their shape.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, ["doc_id", "copy", "text"], _parse, f"doc_id {doc_id}, copy long, at int, n_sentences int, n_words int, "
                     "is_line boolean, shape long, leaf long, places binary")


class _Leaf:
    """Templates of one leaf, which all have the same number of places."""

    def __init__(self, n_places: int) -> None:
        self.names: list[int] = []
        self.places = np.zeros((4, n_places), np.uint16)
        differing = int((1 - AGREEMENT) * n_places)
        # With one block more than places that may differ, a line agrees with its template in all of some block.
        self.borders = [i * n_places // (differing + 1) for i in range(differing + 2)]
        self.blocks: dict[tuple[int, bytes], list[int]] = {}

    def join(self, name: int, places: bytes) -> int:
        """Name of the first template that a line agrees with; differing places of it become variable."""
        words = np.frombuffer(places, np.uint16)
        keys = [(a, places[2 * a:2 * b]) for a, b in zip(self.borders, self.borders[1:], strict=False)]
        near = sorted({known for key in keys for known in self.blocks.get(key, ())})
        if near:
            # A place that became variable proves nothing, or templates would widen without end.
            agrees = np.flatnonzero((self.places[near] == words).sum(axis=1) >= AGREEMENT * len(words))
            if len(agrees):
                template = near[agrees[0]]
                self.places[template][self.places[template] != words] = _VARIES
                return self.names[template]
        if len(self.names) == len(self.places):
            self.places = np.concatenate([self.places, np.zeros_like(self.places)])
        self.places[len(self.names)] = words
        for key in keys:
            self.blocks.setdefault(key, []).append(len(self.names))
        self.names.append(name)
        return name


def _templates(shapes: DataFrame, parts: int) -> DataFrame:
    """Template of each distinct (``leaf``, ``shape``, ``places``), named by the shape that it began with."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, templates = None, None
        for batch in batches:
            names = []
            for leaf, part, shape, places in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if (leaf, part) != at:  # rows are sorted, so one leaf is held at a time
                    at, templates = (leaf, part), _Leaf(len(places) // 2)
                names.append(templates.join(shape, places))
            yield pa.record_batch([*(batch.column(name) for name in ("leaf", "shape", "places")), pa.array(names, pa.int64())],
                                  ["leaf", "shape", "places", "template"])

    dealt = shapes.select("leaf", F.pmod(F.xxhash64("shape"), F.lit(parts)).alias("part"), "shape", "places")
    return map_batches(dealt.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "shape"), parse,
                       "leaf long, shape long, places binary, template long")


def _with_templates(units: DataFrame) -> DataFrame:
    """The units that may recur, with ``template`` in place of their words."""
    shared = materialize(units.groupBy("leaf").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                         .where("low < high").select("leaf"))
    shapes = lookup_join(units.where(F.col("n_words") >= TEMPLATE_WORDS).select("leaf", "shape", "places"), shared, "leaf")
    first = stored(_templates(shapes.distinct(), PARTS), "line-templates")
    # The second run joins what the parts of a leaf found separately.
    second = _templates(first.where("shape = template").select("leaf", "shape", "places"), 1)
    second = materialize(second.select(F.col("shape").alias("template"), F.col("template").alias("final")).where("template != final"))
    named = lookup_join(first.select("shape", "template"), second, "template", "left")
    named = materialize(named.select("shape", F.coalesce("final", "template").alias("template")).where("shape != template"))
    units = lookup_join(units.drop("places"), shared, "leaf", "left_semi")
    return stored(lookup_join(units, named, "shape", "left")
                  .select("doc_id", "copy", "at", "n_sentences", "n_words", "is_line", F.coalesce("template", "shape").alias("template")), "line-units")


def _long_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The shortest runs of ``LONG`` words or more that begin or end with each sentence of whole, sorted texts."""
    copy, at, n_words, template = (batch.column(name).to_numpy() for name in ("copy", "at", "n_words", "template"))
    # A row that repeats another one has the same sentences again.
    new = np.ones(len(copy), bool)
    new[1:] = (copy[1:] != copy[:-1]) | (at[1:] != at[:-1])
    rows = np.flatnonzero(new)
    copy, at, n_words, template = copy[rows], at[rows], n_words[rows], template[rows].view(np.uint64)
    breaks = np.ones(len(rows) + 1, bool)
    breaks[1:-1] = (copy[1:] != copy[:-1]) | (at[1:] != at[:-1] + 1)
    stretch = np.cumsum(breaks)
    words = np.concatenate([[0], np.cumsum(n_words, dtype=np.int64)])
    each = np.arange(len(rows))
    start = np.concatenate([each, np.searchsorted(words, words[1:] - LONG, side="right") - 1])
    end = np.concatenate([np.searchsorted(words, words[:-1] + LONG), each + 1])
    inside = (start >= 0) & (end <= len(rows))
    start, end = start[inside], end[inside]
    inside = stretch[start] == stretch[end - 1]
    start, end = np.unique(np.stack([start[inside], end[inside]]), axis=1) if inside.any() else (start[:0], end[:0])
    origin = pa.array(rows[start])
    return pa.record_batch([batch.column("doc_id").take(origin), batch.column("copy").take(origin), batch.column("at").take(origin),
                            pa.array((end - start).astype(np.int32)), pa.array(run_hashes(template, start, end).view(np.int64))],
                           ["doc_id", "copy", "at", "n_sentences", "passage"])


def _passages(units: DataFrame) -> DataFrame:
    """Runs of sentences that are long altogether: (``doc_id``, ``copy``, ``at``, ``n_sentences``, ``passage``).

    Every sentence of a longer passage lies in one of its shortest long runs, so these are enough.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            copies = batch.column("copy").to_numpy()
            # The last text of a batch may go on in the next one.
            begin = int(np.flatnonzero(copies != copies[-1])[-1]) + 1 if copies[0] != copies[-1] else 0
            if waiting and (begin or waiting[-1].column("copy")[-1].as_py() != copies[0]):
                yield _long_runs(pa.concat_batches([*waiting, batch.slice(0, begin)]))
                waiting = []
            elif begin:
                yield _long_runs(batch.slice(0, begin))
            waiting.append(batch.slice(begin))
        if waiting:
            yield _long_runs(pa.concat_batches(waiting))

    sentences = units.where("n_sentences = 1").select("doc_id", "copy", "at", "n_words", "template")
    doc_id = units.schema["doc_id"].dataType.simpleString()
    return map_batches(sentences.repartition("copy").sortWithinPartitions("copy", "at"), runs,
                       f"doc_id {doc_id}, copy long, at int, n_sentences int, passage long")


def _later_than_first(places: DataFrame, key: str, least_documents: int) -> DataFrame:
    """Places whose ``key`` at least so many documents hold, but for those of the document with the smallest id."""
    if least_documents == 2:
        held = places.groupBy(key).agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("high")).where("keeper < high")
    else:
        held = (places.select(key, "doc_id").distinct().groupBy(key).agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n"))
                .where(F.col("n") >= least_documents))
    return (lookup_join(places, materialize(held.select(key, "keeper")), key).where("doc_id != keeper")
            .select("copy", "at", "n_sentences"))


def recurring_places(docs: DataFrame, least_documents: int = 3, least_words: int = 3) -> DataFrame:
    """Sentences to drop from each text: (``copy``, ``sentences``), numbered from 0 without blank ones.

    ``docs`` has ``doc_id``, ``text`` and ``copy``, a number that tells apart different texts of one id.
    ``least_documents`` holds for lines of fewer than ``LONG`` words; longer ones recur from two documents on.
    """
    # Larger than the texts themselves, and only needed until the units have their templates.
    with stored_meanwhile(_units(docs), "line-parse") as parsed:
        units = _with_templates(parsed)
    short = units.where(F.col("is_line") & F.col("n_words").between(least_words, LONG - 1))
    whole = units.where((F.col("n_sentences") > 1) & (F.col("n_words") >= LONG))
    passages = stored(_passages(units).union(whole.select("doc_id", "copy", "at", "n_sentences", F.col("template").alias("passage"))), "passages")
    lost = _later_than_first(short, "template", least_documents).union(_later_than_first(passages, "passage", 2))
    covered = F.transform(F.collect_set(F.struct("at", "n_sentences")), lambda x: F.sequence(x["at"], x["at"] + x["n_sentences"] - 1))
    return lost.groupBy("copy").agg(F.array_distinct(F.flatten(covered)).alias("sentences"))


def without_sentences(text: str, lost: set[int]) -> tuple[str, int]:
    """A text without the given sentences, and how many lines lost some. A line that loses all goes whole."""
    lines, at, changed = [], 0, 0
    for line in text.split("\n"):
        parts = [part for part in _SENTENCE_END.split(line) if _WORD.search(part)]
        kept = [part for i, part in enumerate(parts, at) if i not in lost]
        at += len(parts)
        if len(kept) == len(parts):
            lines.append(line)
            continue
        changed += 1
        if kept:
            lines.append("".join(kept).lstrip(" \t"))
    return "\n".join(lines), changed


def drop_recurring_lines(docs: DataFrame, least_documents: int = 3, least_words: int = 3) -> DataFrame:
    """The documents without recurring lines and passages, and ``dropped_lines``, the number of lines that lost text.

    All columns and rows are kept; only ``text`` changes, and a column ``dropped_lines`` that is there already is
    replaced. A line that loses all its sentences goes whole. A null or empty text stays as it is, and so do lines
    of fewer than ``least_words`` words outside of passages. Rows with a null ``doc_id`` lose nothing. Rows that
    repeat a ``doc_id`` count as one document: they don't make a line recur, and each keeps or loses its own lines.
    """
    @F.arrow_udf("text string, dropped_lines int")
    def cleaned(texts: pa.Array, lost: pa.Array) -> pa.Array:
        # A piece at a time, as texts take several times their size while they are cut.
        parts = [pa.StructArray.from_arrays([pa.array([], pa.string()), pa.array([], pa.int32())], ["text", "dropped_lines"])]
        for piece in pieces(pa.record_batch([texts, lost], ["text", "lost"])):
            rows = [(None, 0) if places is None else without_sentences(text, set(places))
                    for text, places in zip(*(column.to_pylist() for column in piece.columns), strict=True)]
            parts.append(pa.StructArray.from_arrays([pa.array([text for text, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int32())],
                                                    ["text", "dropped_lines"]))
        return pa.concat_arrays(parts)

    share_package(docs.sparkSession)
    copy, lost, result = (free_name(docs, name) for name in ("copy", "sentences", "cleaned"))
    known = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("copy"))
    places = materialize(recurring_places(known, least_documents, least_words)).toDF(copy, lost)
    joined = lookup_join(docs, places, F.xxhash64("doc_id", "text") == F.col(copy), "left")
    joined = joined.withColumn(result, cleaned(F.when(F.col(lost).isNotNull(), F.col("text")), F.col(lost)))
    return (joined.withColumn("text", F.when(F.col(lost).isNull(), F.col("text")).otherwise(F.col(f"{result}.text")))
            .withColumn("dropped_lines", F.col(f"{result}.dropped_lines")).drop(copy, lost, result))
