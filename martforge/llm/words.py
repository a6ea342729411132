"""Words of many texts at once, as 64-bit hashes computed with numpy on the raw UTF-8 bytes.

Equal words have equal hashes; two different words share one with a chance of about 2**-64. Only
one block of bytes is expanded at a time, so memory follows the text's size, not a multiple of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_JOIN = np.uint64(0xD1342543DE82EF95)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which byte values lie in the given inclusive ranges."""
    inside = np.zeros(256, dtype=bool)
    for low, high in ranges:
        inside[low:high + 1] = True
    return inside


#: Letters, digits and every character beyond ASCII.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Letters and every character beyond ASCII.
LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of splitmix64)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _letter_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[0x41:0x5B] = values[0x61:0x7B]  # A-Z count as a-z
    return values


_LETTERS = _letter_values()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, length: int) -> np.ndarray:
    if len(_powers[way]) < length:
        steps = np.full(max(length, BLOCK_BYTES), _BASE if way == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps)
    return _powers[way]


def word_places(texts: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, where each text begins and the last ends, and each word's first and last byte.

    A word is a longest run of the bytes in ``inside``. A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    is_word = inside[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    ends = is_word.copy()
    ends[:-1] &= ~is_word[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] = is_word[borders]
    ends[borders - 1] = is_word[borders - 1]
    return data, offsets, np.flatnonzero(begins), np.flatnonzero(ends)


def hash_places(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the words between the given bytes; A-Z equal a-z."""
    hashes = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        until = max(at + 1, int(np.searchsorted(first, first[at] + BLOCK_BYTES)))
        low, high = first[at], last[until - 1] + 1
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_LETTERS[data[low:high]] * _power("up", high - low)[:high - low], out=sums[1:])
        start = first[at:until] - low
        hashes[at:until] = (sums[last[at:until] - low + 1] - sums[start]) * _power("down", high - low)[start]
        at = until
    return mix(hashes)


def word_hashes(texts: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data, offsets, first, last = word_places(texts, inside)
    return hash_places(data, first, last), np.diff(np.searchsorted(first, offsets))


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[start:end]``, of any length and number, also overlapping."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values))[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", len(values) + 1)[start] + (end - start).astype(np.uint64))


def shingle_sets(texts: pa.Array, inside: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words, but not none, has its whole word sequence as its only member.
    """
    words, counts = word_hashes(texts, inside)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        runs = runs * _JOIN + words[i:i + len(runs)]
    runs = mix(runs)
    at = 0
    for count in counts:
        if count >= width:
            yield np.unique(runs[at:at + count - width + 1])
        elif count:
            whole = np.uint64(count)
            with np.errstate(over="ignore"):
                for word in words[at:at + count]:
                    whole = whole * _JOIN + word
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)
        at += count


def word_lists(text: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text between ASCII white space, in lists that cover about ``size`` bytes each."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + size)
        end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end
