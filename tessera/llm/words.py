"""Word hashes of Arrow text batches, computed on whole byte buffers with numpy.

A text's words are runs of bytes of one class. Upper-case A-Z counts as lower case. Bytes of 0x80 and
above belong to multi-byte UTF-8 characters, so a class that holds all of them never cuts a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Words of letters and digits: everything but ASCII controls, spaces and punctuation.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39) | (_BYTES >= 0x41) & (_BYTES <= 0x5A)
                | (_BYTES >= 0x61) & (_BYTES <= 0x7A) | (_BYTES >= 0x80))
#: Words between white space (space, tab, line feed, vertical tab, form feed, carriage return).
SPACED = ~((_BYTES == 0x20) | (_BYTES >= 0x09) & (_BYTES <= 0x0D))

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES)
_BYTE_CODE = mix((_LOWER + 1).astype(np.uint64) * np.uint64(_BASE))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins (one more entry than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``max_bytes``; a longer text forms a range of its own."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, end
        at = end


def _powers(n: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), base, np.uint64)]))


class WordHasher:
    """Hashes words by a polynomial over their bytes; keeps the powers it needs between batches."""

    def __init__(self, word_bytes: np.ndarray):
        self.word_bytes = word_bytes
        self._up = self._down = np.zeros(0, np.uint64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash per word of all texts in order, and each text's first word (one more than texts)."""
        data, offsets = text_bytes(texts)
        n = len(data)
        if n > len(self._up):
            self._up, self._down = _powers(n, _BASE), _powers(n, pow(_BASE, -1, 1 << 64))
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        inside = np.concatenate([[False], self.word_bytes[data], [False]])
        starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
        ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * self._up[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self._down[starts])
        return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, repeats included, and each text's first one.

    A text with fewer words gives its whole sequence as one shingle; a text without words gives none.
    """
    counts = np.diff(first)
    n_shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(n_shingles)])
    at = np.repeat(first[:-1] - starts[:-1], n_shingles) + np.arange(starts[-1])
    left = np.repeat(first[1:], n_shingles) - at
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(left > k, padded[at + k], np.uint64(0))
    return mix(out + np.minimum(left, size).astype(np.uint64)), starts
