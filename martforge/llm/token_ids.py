"""Token ids of many texts with a tokenizer file of the ``tokenizers`` library.

A corpus repeats its words, so each distinct word is encoded once per worker and its ids are copied
wherever it occurs. That gives the ids of the whole text when the tokenizer never merges across white
space, which holds for tokenizers that drop it; others are refused.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Distinct words whose ids a worker keeps; beyond it, it starts afresh.
KEPT_WORDS = 600_000
_PLAIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word; the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str) -> None:
        steps = json.loads(definition)
        if "'s|'t|'re|'ve|'m|'ll|'d|[\\\\p{L}]+|[\\\\p{N}]|[^\\\\s\\\\p{L}\\\\p{N}]+" not in json.dumps(steps["pre_tokenizer"]):
            raise ValueError("the tokenizer must split at white space and drop it")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = {ord(x): as_bytes.pre_tokenize_str(x)[0][0] for x in _PLAIN}
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _encode(self, word: str) -> list[int]:
        # A run of plain lower-case letters is one word for the tokenizer, so its model alone decides.
        if not word.strip(_PLAIN):
            return [token.id for token in self.tokenize(word if word.isascii() else word.translate(self.bytes))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        if len(self.known) > KEPT_WORDS:
            self.known, self.ids, self.ends = {}, array("I"), array("q", [0])
        known, ids, ends = self.known, self.ids, self.ends
        numbers = np.empty(len(words), np.int64)
        for i, word in enumerate(words.tolist()):
            number = known.get(word)
            if number is None:
                ids.extend(self._encode(word))
                number = known[word] = len(ends) - 1
                ends.append(len(ids))
            numbers[i] = number
        return numbers

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text closed by ``end_id``, and the number of ids of each text. Null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # else a special token could appear or break
            # Letters end a word before any sign but an apostrophe, which may open an ending such as 's.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([\p{L}])([^\s\p{L}\p{N}\p{M}'])", r"\1 \2")
        # A last word stands for the end id.
        split = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, *(pa.scalar(x, texts.type) for x in ("|", " "))))
        words = split.flatten().dictionary_encode()
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        closing = np.cumsum(pc.list_value_length(split).to_numpy()) - 1
        numbers = self._numbers(words.dictionary.to_numpy(zero_copy_only=False))[words.indices.to_numpy()]
        ends = np.array(self.ends)
        firsts = ends[numbers]
        lengths = ends[numbers + 1] - firsts
        firsts[closing], lengths[closing] = 0, 1
        total = np.cumsum(lengths)
        ids = np.array(self.ids)[np.arange(total[-1]) + np.repeat(firsts - total + lengths, lengths)]
        last = total[closing] - 1
        ids[last] = end_id
        return ids, np.diff(last, prepend=-1)


_encoders: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder of a tokenizer definition, with the words that it has met."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]
