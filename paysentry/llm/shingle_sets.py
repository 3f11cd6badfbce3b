"""Sets of hashed word shingles for whole batches of texts at once, with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1 << 22
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUE = np.random.default_rng(20_240_601).integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words of each text."""
    in_word = ~_IS_SPACE[data]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    at_text = offsets[:-1][np.diff(offsets) > 0]
    begins[at_text] = in_word[at_text]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    places = np.flatnonzero(in_word)
    first = np.searchsorted(places, starts)
    lengths = np.diff(np.append(first, len(places)))
    within = np.arange(len(places)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP | np.uint64(1)))
    words = mix(np.add.reduceat(_BYTE_VALUE[data[places]] * powers[within], first))
    return words, np.diff(np.searchsorted(starts, offsets))


def _shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles in order; a text with fewer words than `width` has all of them as one."""
    rolled = words.copy()
    partial = {1: rolled}
    for k in range(1, width):
        rolled = mix(rolled[:-1] * _STEP + words[k:]) if len(rolled) else rolled
        partial[k + 1] = rolled
    start = 0
    for n in counts.tolist():
        if n >= width:
            yield np.unique(partial[width][start:start + n - width + 1])
        else:
            yield mix(partial[n][start:start + 1] + np.uint64(n)) if n else words[:0]
        start += n


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's set of `width`-word shingles as sorted 64-bit hashes.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. Null
    and empty texts give empty sets.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BYTES_AT_ONCE, "right")) - 1)
        own = offsets[start:stop + 1]
        yield from _shingle_hashes(*_word_hashes(data[own[0]:own[-1]], own - own[0]), width)
        start = stop
