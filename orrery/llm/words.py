"""Words and word hashes of Arrow text columns, read as UTF-8 bytes inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

#: Maps A-Z to a-z and every other ASCII character that is no digit or letter to a
#: blank, so that ``split`` leaves runs of letters, digits and non-ASCII characters.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64, endpoint=False)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Windows:
    """Hashes of all runs of consecutive words, from prefix sums modulo 2**64."""

    def __init__(self):
        self._grow(1 << 14)

    def _grow(self, n: int) -> None:
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        self.powers = np.cumprod(np.full(n, _MULTIPLIER, np.uint64))
        self.inverses = np.cumprod(np.full(n, inverse, np.uint64))

    def of(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """One hash per start of a run of ``width`` words; empty when there are fewer words."""
        n = len(hashes)
        if n < width:
            return np.empty(0, np.uint64)
        if n > len(self.powers):
            self._grow(2 * n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * self.powers[:n], out=sums[1:])
        mixed = (sums[width:] - sums[:-width]) * self.inverses[: n - width + 1]
        return mixed ^ (mixed >> np.uint64(31))

    def of_bytes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span of ``data``, an array of bytes; much faster than hashing words one by one."""
        if len(data) > len(self.powers):
            self._grow(2 * len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[: len(data)], out=sums[1:])
        mixed = (sums[ends] - sums[starts]) * self.inverses[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_MULTIPLIER)
        return mixed ^ (mixed >> np.uint64(29))
