"""Toxic texts found by a support vector machine with a subsequence string kernel.

The kernel compares two windows of one to three words by the letter triples they share in order, also with
other characters or blanks in between; each gap lowers a triple's weight. So "id.iot" and "id iot" stay
close to "idiot", and an insult made of ordinary words is seen as a whole. Landmark windows give a Nyström
map of the kernel, in which a linear machine is trained. Labels belong to whole texts, of which only a few
words may be toxic: the machine learns from the windows that stand mostly in toxic texts.
As the kernel is a sum over triples, the trained machine folds into one weight per triple, and a text is
scored in time proportional to its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import map_batches, map_texts
from martforge.operators.joins import lookup_join, materialize

#: Most words in a window, and toxic texts that a window of several words needs to count as telling.
WINDOW, LEAST_TEXTS = 3, 10
#: Labelled texts of each class whose windows are counted; beyond that, a random sample.
TRAINING_TEXTS = 10_000
#: Windows, most telling first, that each class gives to the training.
TRAINING_WORDS = 1_500
LANDMARKS = 200
#: Labelled texts whose word scores set the final probability.
CALIBRATION_TEXTS = 20_000

_DECAY, _SPAN = 0.6, 6
_STEPS = [(i, j) for i in range(1, _SPAN - 1) for j in range(i + 1, _SPAN)]
# Letters a to z have a symbol each. Characters beyond ASCII share 13 by their later bytes; the first byte
# tells little more than the script and counts as a gap, like a digit or a sign.
_SYMBOLS = 40
_LETTER = np.zeros(256, np.int64)
_LETTER[0x61:0x7B] = np.arange(1, 27)
_LETTER[0x80:0xC0] = 27 + np.arange(64) % 13
_NOT_LETTERS = r"[^a-z\x{80}-\x{10FFFF}]"


def _triples(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all letter triples within a span: the word, the triple's number and its weight; and each word's norm."""
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    letters = _LETTER[np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    found = []
    for i, j in _STEPS:
        n = max(0, len(letters) - j)
        a, b, c = letters[:n], letters[i:n + i], letters[j:n + j]
        good = np.flatnonzero((a > 0) & (b > 0) & (c > 0) & (owner[:n] == owner[j:n + j]))
        found.append((owner[good], (a[good] * _SYMBOLS + b[good]) * _SYMBOLS + c[good], np.full(len(good), _DECAY ** (j - 2))))
    rows, codes, weights = (np.concatenate(x) for x in zip(*found, strict=True))
    norms = np.sqrt(np.bincount(rows, weights=weights ** 2, minlength=len(words)))
    return rows, codes, weights, np.maximum(norms, 1e-9)


def _features(words: list[str]) -> np.ndarray:
    """Each word's triples as a dense, normed row."""
    rows, codes, weights, norms = _triples(pa.array(words, pa.large_string()))
    out = np.zeros((len(words), _SYMBOLS ** 3), np.float32)
    np.add.at(out, (rows, codes), weights)
    return out / norms[:, None]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each letter triple, the machine's offset, and the curve from word scores to a probability."""

    triples: np.ndarray
    offset: float
    curve: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        rows, codes, weights, norms = _triples(words)
        return np.bincount(rows, weights=weights * self.triples[codes], minlength=len(words)) / norms + self.offset

    def window_scores(self, letters: np.ndarray, word: np.ndarray, text: np.ndarray) -> np.ndarray:
        """For each word, the highest score of the windows of up to ``WINDOW`` words that it begins in its text.

        ``letters`` and ``word`` hold a letter and a word number for each character, ``text`` a text number for each word.
        """
        n = len(text)
        sums, norms = np.zeros(n * WINDOW), np.zeros(n * WINDOW)
        for i, j in _STEPS:
            a, b, c = letters[:-j], letters[i:i - j], letters[j:]
            reach = word[j:] - word[:-j]  # words from the triple's first letter to its last
            good = np.flatnonzero((a > 0) & (b > 0) & (c > 0) & (reach < WINDOW))
            place = word[good] * WINDOW + reach[good]
            codes = (a[good] * _SYMBOLS + b[good]) * _SYMBOLS + c[good]
            sums += _DECAY ** (j - 2) * np.bincount(place, weights=self.triples[codes], minlength=len(sums))
            norms += _DECAY ** (2 * j - 4) * np.bincount(place, minlength=len(norms))
        sums, norms = (np.cumsum(x.reshape(n, WINDOW), axis=1) for x in (sums, norms))
        best = np.full(n, -np.inf)
        for size in range(1, min(WINDOW, n) + 1):
            starts = n - size + 1
            total, norm = (sum(x[k:k + starts, size - 1 - k] for k in range(size)) for x in (sums, norms))
            score = total / np.maximum(np.sqrt(norm), 1e-9) + self.offset
            inside = text[:starts] == text[size - 1:]
            best[:starts] = np.where(inside, np.maximum(best[:starts], score), best[:starts])
        return best


def text_signals(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Per text: the highest window score, and the logarithm of how many words begin a window that scores above 0."""
    if not len(texts):
        return np.zeros((0, 2))
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    # A dot on either side gives every text a word and keeps the letters of neighbouring texts apart.
    texts = pc.binary_join_element_wise(*(pa.scalar(".", texts.type), texts, pa.scalar(".", texts.type), pa.scalar(" ", texts.type)))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    blank, letters = (data == 32) | ((data >= 9) & (data <= 13)), _LETTER[data].astype(np.int32)
    first = np.zeros(len(data), bool)
    first[offsets[:-1] - offsets[0]] = True
    # Letters that stand alone in a row are read as one word.
    spaced = np.zeros(len(data), bool)
    spaced[2:-2] = blank[2:-2] & blank[:-4] & blank[4:] & (letters[1:-3] > 0) & (letters[3:-1] > 0)
    blank, letters, first = blank[~spaced], letters[~spaced], first[~spaced]
    begins = ~blank & (first | np.append(True, blank[:-1]))
    word = np.cumsum(begins, dtype=np.int32) - 1
    text = (np.cumsum(first, dtype=np.int32) - 1)[begins]
    scores, starts = model.window_scores(letters, word, text), word[first]
    return np.column_stack([np.clip(np.maximum.reduceat(scores, starts), -2, 2),
                            np.log1p(np.add.reduceat((scores > 0).astype(float), starts))])


def _train_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Linear machine with hinge loss, by coordinate ascent in the dual; the last column of x is constant."""
    weights, dual, norms = np.zeros(x.shape[1]), np.zeros(len(y)), (x ** 2).sum(1)
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            step = (1 - y[i] * (x[i] @ weights)) / norms[i]
            new = min(max(dual[i] + step, 0.0), cost[i])
            weights += (new - dual[i]) * y[i] * x[i]
            dual[i] = new
    return weights


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic curve over the signals, by Newton steps with a small ridge."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        ridge = np.diag([1e-2] * (x.shape[1] - 1) + [1e-6])
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
    return weights


def _word_machine(toxic: list[str], weights: list[float], clean: list[str]) -> ToxicityModel:
    """Train the machine on words and fold it into weights of letter triples."""
    words = [*toxic, *clean]
    labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    chosen = np.unique(np.concatenate([np.arange(min(len(toxic), LANDMARKS // 2)),
                                       np.linspace(len(toxic), len(labels) - 1, LANDMARKS // 2).astype(int)]))
    landmarks = _features([words[i] for i in chosen])
    # A few hundred words at a time, as their rows are wide.
    kernel = np.concatenate([_features(words[i:i + 256]) @ landmarks.T for i in range(0, len(words), 256)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    keep = values > 1e-4
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = np.column_stack([kernel @ root, np.ones(len(labels))])
    machine = _train_machine(mapped, labels, np.concatenate([weights, np.ones(len(clean))]))
    return ToxicityModel((root @ machine[:-1]) @ landmarks, float(machine[-1]), np.zeros(3))


def _scored_words(words: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(model)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(range(batch.num_rows), pa.int64()))
            yield pa.record_batch([batch.column("word"), pa.array(shared.value.word_scores(batch.column("word")))], ["word", "score"])

    return map_batches(words, score_words, "word string, score double")


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows (``text``, ``toxic``); 0 and 1 are labels, rows with null in either column are left out.

    Windows are counted in about ``TRAINING_TEXTS`` texts of each class at most. The machine sees a few times
    ``TRAINING_WORDS`` windows at most and the curve about ``CALIBRATION_TEXTS`` texts at most. Without texts of both classes the model gives every text
    the share of toxic rows.
    """
    labelled = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("long").alias("doc_id"))

    def words_of(piece: pa.RecordBatch) -> pa.RecordBatch:
        split = pc.ascii_split_whitespace(pc.ascii_lower(piece.column("text").cast(pa.large_string())))
        words, rows = split.flatten(), pc.list_parent_indices(split)
        clean = pc.utf8_trim(pc.replace_substring_regex(words, f"^{_NOT_LETTERS}+|{_NOT_LETTERS}+$", ""), " ")
        several, at = [clean], [rows]
        for size in range(2, min(WINDOW, len(clean)) + 1):
            n = len(clean) - size + 1
            inside = pc.equal(rows[:n], rows[size - 1:])
            joined = pc.binary_join_element_wise(*(clean[k:k + n] for k in range(size)), pa.scalar(" ", clean.type))
            several.append(joined.filter(inside))
            at.append(rows[:n].filter(inside))
        once = pa.table({"row": pa.chunked_array(at), "word": pa.chunked_array(several)}).group_by(["row", "word"]).aggregate([])
        toxic = piece.column("doc_id").take(once.column("row").combine_chunks())
        counts = pa.table({"word": once.column("word"), "toxic": toxic, "clean": pc.subtract(1, toxic)})
        counts = counts.group_by("word").aggregate([("toxic", "sum"), ("clean", "sum")]).combine_chunks()
        return pa.record_batch([counts.column(x).combine_chunks().cast(t) for x, t in (
            ("word", pa.string()), ("toxic_sum", pa.int64()), ("clean_sum", pa.int64()))], ["word", "toxic", "clean"])

    totals = {row["doc_id"]: row["count"] for row in labelled.groupBy("doc_id").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    flat = ToxicityModel(np.zeros(_SYMBOLS ** 3), -1.0, np.array([0.0, 0.0, np.log(share / (1 - share))]))
    if not n_toxic or not n_clean:
        return flat
    # Copies of a text may be most of a class, so each row is drawn on its own.
    drawn = F.rand(7) < F.when(F.col("doc_id") == 1, TRAINING_TEXTS / n_toxic).otherwise(TRAINING_TEXTS / n_clean)
    sample, everything = labelled, n_toxic + n_clean
    if max(n_toxic, n_clean) > TRAINING_TEXTS:
        sample = materialize(labelled.where(drawn))
        n_toxic, n_clean = sample.agg(F.count_if(F.col("doc_id") == 1), F.count_if(F.col("doc_id") == 0)).first()
    counts = materialize(map_texts(sample, ["text", "doc_id"], words_of, "word string, toxic long, clean long")
                         .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                         .where((F.length("word") >= 3) & (F.col("toxic") + F.col("clean") > 1)))
    # How much more often a word stands in toxic texts than in clean ones, in standard errors.
    rate, base = F.col("toxic") / n_toxic, F.col("clean") / n_clean
    both = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    telling = counts.withColumn("z", (rate - base) / F.sqrt(F.greatest(both * (1 - both), F.lit(1e-9)) * (1 / n_toxic + 1 / n_clean)))
    telling = telling.withColumn("several", F.col("word").contains(" "))
    toxic = telling.where((F.col("z") > 5) & (rate > 10 * base))
    best = toxic.where("not several").orderBy(F.desc("z"), "word").limit(TRAINING_WORDS).collect()
    phrases = toxic.where(F.col("several") & (F.col("toxic") >= LEAST_TEXTS)).orderBy(F.desc("z"), "word").limit(TRAINING_WORDS).collect()
    # A phrase around a telling word adds nothing; one of ordinary words does, and its words alone are clean.
    known = {row["word"] for row in best}
    phrases = [row for row in phrases if known.isdisjoint(row["word"].split())]
    parts = sorted({word for row in phrases for word in row["word"].split() if len(word) > 2})
    best = sorted([*best, *phrases], key=lambda row: (-row["z"], row["word"]))
    # A window that only toxic texts hold is no counter-example, however rare: most are rows of telling words.
    ordinary = telling.where("z < 2 and clean > 0")
    usual = ordinary.orderBy(F.desc("clean"), "word").limit(TRAINING_WORDS).collect()
    rare = [row for several in (False, True) for row in telling.where((F.col("several") == several) & F.expr("z < 2 and toxic = 0"))
            .orderBy(F.xxhash64("word"), "word").limit(TRAINING_WORDS).collect()]
    if not best:
        return flat
    # A window counts as much as the toxic texts that it explains.
    weights = [10 * row["toxic"] / best[0]["toxic"] for row in best]
    telling_words, other_words = [row["word"] for row in best], [*parts, *(row["word"] for row in [*usual, *rare])]
    model = _word_machine(telling_words, weights, other_words)
    # Windows of clean texts that look most like toxic ones show the machine where to draw the line.
    mistaken = (_scored_words(ordinary.select("word"), model).where("score > -0.5")
                .orderBy(F.desc("score"), "word").limit(TRAINING_WORDS).collect())
    model = _word_machine(telling_words, weights, [*other_words, *(row["word"] for row in mistaken)])

    sample = labelled.where(F.rand(11) < CALIBRATION_TEXTS / everything) if everything > CALIBRATION_TEXTS else labelled
    signals = _signals(sample, model).collect()
    curve = _logistic(np.array([[row["highest"], row["many"]] for row in signals]), np.array([row["doc_id"] for row in signals], float))
    return ToxicityModel(model.triples, model.offset, curve)


def _signals(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def signal(piece: pa.RecordBatch) -> pa.RecordBatch:
        found = text_signals(shared.value, piece.column("text"))
        return pa.record_batch([piece.column("doc_id").cast(pa.int64()), pa.array(found[:, 0]), pa.array(found[:, 1])],
                               ["doc_id", "highest", "many"])

    return map_texts(docs, ["doc_id", "text"], signal, "doc_id long, highest double, many double")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, the probability that its text is toxic.

    Null and empty texts are scored like a text without toxic words. Further columns are ignored.
    """
    highest, many, constant = (F.lit(float(x)) for x in model.curve)
    return _signals(docs, model).select(
        "doc_id", (1 / (1 + F.exp(-(highest * F.col("highest") + many * F.col("many") + constant)))).alias("score"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of the documents that have a toxicity label."""
    labels = materialize(labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return lookup_join(docs.select("doc_id", "text"), labels, "doc_id").select("doc_id", "text", "toxic")
