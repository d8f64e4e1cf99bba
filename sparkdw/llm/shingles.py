"""Hashed word shingles of many texts at a time.

Texts are taken as UTF-8 bytes in Arrow's own layout, so words are found and
hashed for a whole batch in a few NumPy steps.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time; a longer text is taken alone.
STEP_BYTES = 2 << 20

_random = np.random.default_rng(20)
_ODD = np.uint64(1)
#: A number for each byte, with A to Z as a to z, and none for white space.
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + _ODD
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
_PLACE = _random.integers(1, 2**63, dtype=np.uint64) * np.uint64(2) + _ODD


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text begins and ends.
    Null texts are empty."""
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends


def steps(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``STEP_BYTES`` each."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + STEP_BYTES, side="right")) - 1)
        yield first, last
        first = last


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread the differences of hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts, and where each text's words begin and end."""
    data, ends = data[ends[0] : ends[-1]], ends - ends[0]
    full = ~_SPACE[data]
    first = full.copy()
    first[1:] &= ~full[:-1]
    # A text's first byte begins a word even if the text before ends with one.
    at = ends[:-1][ends[:-1] < ends[1:]]
    first[at] = full[at]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.arange(len(data))
    place[starts[0] :] -= np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.full(int(place.max()) + 1, _PLACE)
    powers[0] = 1
    hashes = np.add.reduceat(_BYTE[data] * np.multiply.accumulate(powers)[place], starts)
    return mixed_bits(hashes), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its distinct ``n``-word shingles.

    A text with fewer words has one shingle, all its words; a text without
    words has none.  Capital letters A to Z count as small ones.
    """
    data, ends = text_bytes(texts)
    for first, last in steps(ends):
        words, bounds = word_hashes(data, ends[first : last + 1])
        joined = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for i in range(n):
            joined = mixed_bits(joined + words[i : i + len(joined)]) * _PLACE
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= n:
                yield np.unique(joined[a : b - n + 1])
            elif b > a:
                all_ = np.full(1, b - a, np.uint64)
                for i in range(a, b):
                    all_ = mixed_bits(all_ + words[i : i + 1]) * _PLACE
                yield all_
            else:
                yield np.zeros(0, np.uint64)
