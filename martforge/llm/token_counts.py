"""Number of tokens of each text, by merging pairs with a heap and a linked list.

The vocabulary's pieces give the merges: the adjacent pair whose joined text ranks best is merged first,
the leftmost one on a tie. The count is the number of first symbols less the number of merges, so no
token ids are made. Merges never cross certain borders, such as the start of a word, hence a text is
split there and each distinct part is counted once per worker.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from martforge.llm.tables import map_texts
from martforge.llm.token_ids import default_tokenizer

#: Distinct parts whose counts a worker keeps; beyond it, it starts afresh.
KEPT_PARTS = 1_000_000
_SPACE = "▁"


class PairMerger:
    """Counts the tokens that a byte-pair model file of ``sentencepiece`` would give."""

    def __init__(self, model: bytes) -> None:
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(source.get_piece_size())
                 if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        by_score = sorted(plain, key=lambda i: -source.get_score(i))
        ranks: dict[float, int] = {}
        self.rank = {source.id_to_piece(i): ranks.setdefault(source.get_score(i), len(ranks)) for i in by_score}
        pairs = {pair for piece in self.rank for pair in zip(piece, piece[1:])}
        if any(b == _SPACE != a for a, b in pairs):
            raise ValueError("pieces that go on after a space aren't supported")
        if any(len(piece) > 1 and not set(piece) <= self.rank.keys() for piece in self.rank):
            raise ValueError("every character of a piece must be a piece itself")
        if any("\n" in piece for piece in self.rank):
            raise ValueError("pieces with a line break aren't supported")
        # Letters and other signs can be split if no piece holds one next to the other.
        self.letters_apart = not any(_SPACE not in pair and pair[0].isalpha() != pair[1].isalpha() for pair in pairs)
        self.counts: dict[str, int] = {}

    def count(self, part: str) -> int:
        """Tokens of a part. A symbol is the text from one start to the next; ``after`` and ``before`` link them."""
        rank, n = self.rank.get, len(part)
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(part[i:i + 2])) is not None]
        tokens = n
        if heap:
            heapify(heap)
            after, before = list(range(1, n + 2)), list(range(-1, n))
            while heap:
                _, left, end = heappop(heap)
                middle = after[left]
                if not middle or after[middle] != end:
                    continue  # one of the two has been merged meanwhile
                after[left], after[middle] = end, 0
                tokens -= 1
                if end < n:
                    before[end] = left
                    follower = after[end]
                    if (r := rank(part[left:follower])) is not None:
                        heappush(heap, (r, left, follower))
                if left:
                    previous = before[left]
                    if (r := rank(part[previous:end])) is not None:
                        heappush(heap, (r, previous, end))
        if not part.isascii() or not part.isprintable():
            # A character outside the vocabulary becomes one token for each of its bytes.
            tokens += sum(len(x.encode()) - 1 for x in part if x not in self.rank)
        return tokens

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        glued = lambda *parts: pc.binary_join_element_wise(*parts, pa.scalar("", pa.large_string()))
        start = pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar("", texts.type), pa.scalar(_SPACE, texts.type))
        # Borders that no merge crosses are marked by a line break; line breaks are counted apart.
        breaks = pc.count_substring(texts, "\n").to_numpy().astype(np.int64)
        texts = pc.replace_substring(glued(start, texts), " ", _SPACE)
        texts = pc.replace_substring_regex(texts, f"([^{_SPACE}\n]){_SPACE}", f"\\1\n{_SPACE}")
        if self.letters_apart:
            texts = pc.replace_substring_regex(texts, rf"(\p{{L}})([^\p{{L}}\p{{M}}\p{{N}}{_SPACE}\n])", "\\1\n\\2")
        split = pc.split_pattern(texts, "\n")
        parts = split.flatten().dictionary_encode()
        if not len(parts):
            return breaks
        if len(self.counts) > KEPT_PARTS:
            self.counts = {}
        known, numbers = self.counts, []
        for part in parts.dictionary.to_numpy(zero_copy_only=False).tolist():
            tokens = known.get(part)
            if tokens is None:
                tokens = known[part] = self.count(part)
            numbers.append(tokens)
        sums = np.concatenate([[0], np.cumsum(np.array(numbers, np.int64)[parts.indices.to_numpy()])])
        ends = np.cumsum(pc.list_value_length(split).to_numpy().astype(np.int64))
        return np.diff(sums[ends], prepend=0) + breaks


_mergers: dict[bytes, PairMerger] = {}


def _merger(model: bytes) -> PairMerger:
    if model not in _mergers:
        _mergers.clear()
        _mergers[model] = PairMerger(model)
    return _mergers[model]


def count_tokens(docs: DataFrame, model: str | None = None, limit: int = 4096) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null text is empty and has neither bytes nor tokens. Rows keep their ``doc_id`` as it is, null and
    repeated ones too; further columns are ignored.
    """
    with open(model or default_tokenizer("piece_bpe_32k.model"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(piece: pa.RecordBatch) -> pa.RecordBatch:
        texts = piece.column("text")
        tokens = _merger(shared.value).count_texts(texts)
        size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        return pa.record_batch([piece.column("doc_id").cast(pa.int64()), size, pa.array(tokens), pa.array(tokens > limit)],
                               ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_texts(docs, ["doc_id", "text"], count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
