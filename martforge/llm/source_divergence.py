"""How the word use of each source differs from other sources and from its whole language.

Every source gives each term of its language a share, in billionths, smoothed so that none is 0. The
divergence of one source from another adds up f(p, q) = (p - q)^2 / q over all terms, with their shares
p and q. Terms that occur equally often in a source have equal shares, so the terms are stored as bitmaps,
one for each source and count. Where two bitmaps meet, AND and a bit count tell how many terms have this
pair of counts, and f is needed once for all of them. Terms that a source lacks have no bitmap: what they
add follows from the numbers of terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.tables import map_batches, pieces
from martforge.llm.words import LETTERS, word_lists
from martforge.operators.joins import lookup_join, materialize

#: Different terms that a task counts before it sends them on.
TERMS_AT_ONCE = 300_000
#: Pairs of bitmaps that are compared at once.
PAIRS_AT_ONCE = 1 << 22
_TO_TERMS = bytes((byte | 0x20 if byte < 0x80 else byte) if LETTERS[byte] else 0x20 for byte in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term, and documents with it, by ``lang``, ``source`` and ``term``.

    Terms are runs of letters and of characters beyond ASCII, A-Z as a-z. A null text, language or source
    is an empty one. Each source also has a row for the empty term, so none is lost.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        terms = 0
        for batch in (piece for batch in batches for piece in pieces(batch)):
            columns = (pc.fill_null(batch.column(name), "").to_pylist() for name in ("lang", "source"))
            for lang, source, text in zip(*columns, batch.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
                occurrences, documents = found.setdefault((lang, source), (Counter({b"": 0}), Counter()))
                before, distinct = len(occurrences), set()
                for part in word_lists((text or b"").translate(_TO_TERMS)):
                    occurrences.update(part)
                    distinct.update(part)
                documents.update(distinct)
                terms += len(occurrences) - before
            if terms > TERMS_AT_ONCE:
                yield from send(found)
                found, terms = {}, 0
        yield from send(found)

    def send(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            n = len(occurrences)
            yield pa.record_batch([pa.repeat(lang, n), pa.repeat(source, n), pa.array(occurrences, pa.binary()).cast(pa.string()),
                                   pa.array(occurrences.values(), pa.int64()), pa.array([documents[term] for term in occurrences], pa.int64())],
                                  ["lang", "source", "term", "n", "docs"])

    counted = map_batches(docs.select("lang", "source", "text"), count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, words: str) -> Column:
    """A term's smoothed share in billionths; ``words`` are all occurrences plus one for each term."""
    return F.expr(f"1 + cast({n} + 1 as decimal(20, 0)) * 1000000000 div {words}")


def _excess(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


class SourceTerms:
    """The terms of each language that at least ``least_documents`` of its documents hold, with their shares.

    ``sources`` has a row for each ``lang`` and ``source``: its number ``id`` in the language, the number of
    ``terms`` of the language, and ``none``, the share of a term that the source lacks (null without terms).
    ``shares`` has a row for each term that a source uses, with its share ``p`` there.
    """

    def __init__(self, docs: DataFrame, least_documents: int = 3) -> None:
        counts = materialize(term_counts(docs))
        kept = (counts.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"))
                .where(F.col("docs") >= least_documents))
        # Terms of similar frequency stand side by side: most words of the rare ones' bitmaps are then few.
        kept = materialize(kept.orderBy("lang", F.desc("total"), "term").select(
            "lang", "term", "total", F.monotonically_increasing_id().alias("place")))
        used = materialize(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]))
        languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("in_lang"))
        sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("in_source"))
        self.sources = materialize(
            counts.where("term = ''").select("lang", "source")
            .join(languages, "lang", "left").join(sizes, ["lang", "source"], "left").fillna(0, ["terms", "in_lang", "in_source"])
            .select("lang", "source", "terms", (F.col("in_source") + F.col("terms")).alias("words"),
                    (F.col("in_lang") + F.col("terms")).alias("lang_words"),
                    (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("id"))
            .withColumn("none", F.when(F.col("terms") > 0, _share("0", "words"))))
        known = self.sources.withColumnsRenamed({"lang": "_lang", "source": "_source"})
        self.shares = (lookup_join(used, known, (F.col("lang") == F.col("_lang")) & (F.col("source") == F.col("_source")))
                       .withColumn("p", _share("n", "words")).drop("_lang", "_source"))

    def bitmaps(self) -> DataFrame:
        """Words of the bitmaps: for 64 terms each, the ``bits`` of every source and count that has any of them."""
        words = self.shares.select("lang", "id", "p", "none", F.shiftright("place", 6).alias("word"),
                                   F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit")).repartition("lang", "word")
        return (words.groupBy("lang", "word", "id", "p", "none").agg(F.bit_or("bit").alias("bits"))
                .groupBy("lang", "word").agg(F.collect_list(F.struct("id", "p", "none", "bits")).alias("levels")))

    def pair_divergence(self) -> DataFrame:
        """Divergence of each source from each other one of its language: ``lang``, ``source``, ``item``, ``value``."""
        this = self.sources.select("lang", "id", "none", "terms")
        other = self.sources.select("lang", F.col("id").alias("other"), F.col("none").alias("other_none"))
        # First as if no term occurred in both sources ...
        counts = self.shares.groupBy("lang", "id", "p", "none").agg(F.count("*").alias("terms"))
        apart = this.join(other, "lang").selectExpr("lang", "id", "other", f"cast(terms as decimal(20, 0)) * {_excess('none', 'other_none')} as value")
        for first, second, used, lacking in (("id", "other", "p", "other_none"), ("other", "id", "other_none", "p")):
            unused = ("none", "other_none") if used == "p" else ("other_none", "none")
            change = f"cast(terms as decimal(20, 0)) * ({_excess(used, lacking)} - {_excess(*unused)})"
            apart = apart.union(counts.join(other, "lang").selectExpr("lang", f"{first} as id", f"{second} as other", f"{change} as value"))
        # ... and then what the common terms change.
        common = map_batches(self.bitmaps(), _common_terms, "lang string, id int, other int, joint long, apart long")
        apart = apart.union(common.selectExpr("lang", "id", "other", "cast(joint as decimal(20, 0)) - apart as value"))
        found = apart.where("id != other").groupBy("lang", "id", "other").agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value"))
        names = self.sources.select("lang", "id", "source")
        return (found.join(names, ["lang", "id"]).join(names.select("lang", F.col("id").alias("other"), F.col("source").alias("item")), ["lang", "other"])
                .select("lang", "source", "item", "value"))

    def typical_terms(self) -> DataFrame:
        """Terms with a larger share in a source than in its language: ``lang``, ``source``, ``item``, ``value``."""
        return (self.shares.where("n > 0").withColumn("q", _share("total", "lang_words")).where("p > q")
                .selectExpr("lang", "source", "term as item", f"{_excess('p', 'q')} as value"))


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over terms that both sources of a pair use: f of their shares, and what counts if they weren't common.

    A task keeps two numbers for each pair of sources of a language.
    """
    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        levels = batch.column("levels")
        ends = np.cumsum(pc.list_value_length(levels).to_numpy(zero_copy_only=False))
        ids, shares, none, bits = (values.to_numpy(zero_copy_only=False) for values in levels.flatten().flatten())
        bits = bits.view(np.uint64)
        for lang, start, end in zip(batch.column("lang").to_pylist(), [0, *ends[:-1]], ends, strict=True):
            at = slice(start, end)
            size = int(ids[at].max()) + 1
            total = sums.setdefault(lang, np.zeros((2, size, size), np.int64))
            if total.shape[1] < size:
                sums[lang] = total = np.pad(total, ((0, 0), *[(0, size - total.shape[1])] * 2))
            step = max(1, PAIRS_AT_ONCE // (end - start))
            for low in range(start, end, step):
                terms = np.bitwise_count(bits[low:min(low + step, end), None] & bits[None, at])
                i, j = np.nonzero(terms)
                n, i, j = terms[i, j].astype(np.int64), i + low, j + start
                apart = f(shares[i], none[j]) + f(none[i], shares[j]) - f(none[i], none[j])
                np.add.at(total[0], (ids[i], ids[j]), n * f(shares[i], shares[j]))
                np.add.at(total[1], (ids[i], ids[j]), n * apart)
    for lang, (joint, apart) in sums.items():
        i, j = np.indices(joint.shape, np.int32).reshape(2, -1)
        yield pa.record_batch([pa.repeat(lang, len(i)), pa.array(i), pa.array(j), pa.array(joint.ravel()), pa.array(apart.ravel())],
                              ["lang", "id", "other", "joint", "apart"])


def divergence_report(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """Ranked divergences of every source: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` lists all other sources of the language, part ``term`` the ``top_terms`` terms that set the
    source most apart from its language. The largest value comes first; ties go by name. A source without
    terms is compared like any other; in a language without terms all values are 0.
    """
    terms = SourceTerms(docs)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(part: str, found: DataFrame) -> DataFrame:
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked("pair", terms.pair_divergence()).union(ranked("term", terms.typical_terms()).where(F.col("rank") <= top_terms))
