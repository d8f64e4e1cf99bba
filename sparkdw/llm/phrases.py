"""Phrases of many texts, cut by a rolling hash that sees only their bytes.

The trigger of a position is the smallest hash of a short string within a
window that begins there (the last, of equal ones).  Consecutive positions
with one trigger are a phrase.  Where a long string is repeated, its triggers
are as well, so repeated text falls into the same phrases wherever it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sparkdw.llm.shingles import mixed_bits

#: Bytes of the hashed strings, and positions of a window.
TRIGGER_BYTES, WINDOW = 12, 128

_random = np.random.default_rng(7)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_random.integers(1, 2**61)) * 8 + 5
_UNDO = pow(_BASE, -1, 2**64)


class Rolling:
    """Hashes of any substrings of ``data``, two steps each."""

    _powers = np.ones(1, np.uint64)
    _undo = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Rolling._powers) < len(data) + 1:
            for name, base in (("_powers", _BASE), ("_undo", _UNDO)):
                row = np.full(len(data) + 1, base, np.uint64)
                row[0] = 1
                setattr(Rolling, name, np.multiply.accumulate(row))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self._powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end]; equal bytes have equal hashes."""
        return mixed_bits((self.sums[ends] - self.sums[starts]) * self._undo[starts])

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, in order."""
        n = len(self.sums) - length
        return mixed_bits((self.sums[length:] - self.sums[:n]) * self._undo[:n])


def _window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values: the suffix minimum of
    the block where a window begins and the prefix minimum of the next."""
    n = len(x) - width + 1
    blocks = -(-len(x) // width)
    padded = np.full(blocks * width, np.uint64(2**64 - 1))
    padded[: len(x)] = x
    padded = padded.reshape(blocks, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


@dataclass
class Phrases:
    """Of one or more texts: where phrases begin and end, and their triggers."""

    first: np.ndarray
    last: np.ndarray  # included
    trigger: np.ndarray


def phrases(rolling: Rolling, ends: np.ndarray, length: int) -> Phrases:
    """The phrases of all positions where a string of ``length`` bytes begins,
    within the texts that ``ends`` bound."""
    hashes = rolling.all_of(TRIGGER_BYTES)
    # The upper half is the hash; below it, later positions are smaller.
    marked = (hashes & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    where = 0xFFFFFFFF - (_window_minima(marked, WINDOW) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    usable = np.zeros(len(where), np.int8)
    for a, b in zip(ends[:-1], ends[1:]):
        usable[a : max(a, b - length + 1)] = 1
    new = np.ones(len(where), bool)
    new[1:] = (where[1:] != where[:-1]) | (usable[1:] != usable[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(where)) - 1
    keep = usable[first] == 1
    # Texts side by side never share a phrase: no string begins near a text's end.
    return Phrases(first[keep], last[keep], where[first[keep]])
