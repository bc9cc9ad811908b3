"""Word hashes of many texts at once, as numpy arrays.

Texts are joined into one byte buffer.  The hash of any stretch of bytes is a difference of
two prefix sums of ``byte * BASE**position`` modulo 2**64, scaled back to position 0 and
mixed, so every word costs the same however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
#: Bytes hashed at once, which takes many times their memory; a longer text is hashed alone.
CHUNK_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Bytes outside terms: ASCII characters other than letters and digits.
BETWEEN_TERMS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 0 to n."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((BASE, _INVERSE)):
            steps = np.full(max(n + 1, CHUNK_BYTES + 2), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


class Words:
    """Words (runs of bytes other than ASCII white space, or than those marked in ``between``) of several texts.

    ``start`` and ``end`` are positions in ``data``; text k has the words ``first[k]`` to
    ``first[k + 1]``.
    """

    def __init__(self, texts: list[bytes], between: np.ndarray = _SPACE):
        self.data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        space = between[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.start, self.end = edges[::2], edges[1::2]
        bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(self.start, bounds)
        up, self._down = powers(len(self.data))
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=self._sums[1:])

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Hashes of the words, or of their first ``length`` bytes where they are longer."""
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start])


def chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Split a list of texts into runs of about CHUNK_BYTES: (index of the first, texts)."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield first, texts[first:k]
            first, size = k, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]
