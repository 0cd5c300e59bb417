"""Hashes of any part of a byte string from one running sum, for whole batches of texts at once.

The sum adds each byte times a power of an odd number, modulo 2**64.  The
difference of two sums, divided by the power at the start, depends only on the
bytes between, so all words or all strings of a length are hashed in a few
array operations.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(maxsize=2)
def _powers_to(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, count: int) -> np.ndarray:
    return _powers_to(base, max(20, (count - 1).bit_length()))[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class RunningHash:
    """Hashes of parts of ``data``."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers(_INVERSE, len(data) + 1)

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` for each pair."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all strings of ``length`` bytes, by start."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length : length + count] - self.sums[:count]) * self.back[:count])


#: Bytes as words see them: letters in lower case, digits, anything beyond ASCII; all else is a space.
_WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in (ord(chr(b).lower()) if b < 128 else b for b in range(256)))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words in a row, and the number of words before each text (and after the last).

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.
    """
    coded = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join([b"", *coded, b""]).translate(_WORD_BYTES), np.uint8)
    inside = data != 32
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, np.flatnonzero(~inside[1:] & inside[:-1]) + 1
    bounds = np.cumsum([0, *(len(c) + 1 for c in coded)])
    return RunningHash(data).parts(starts, ends), np.searchsorted(starts, bounds)
