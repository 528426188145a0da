"""Splits whole texts into words and fingerprints them, a column at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Everything works on the UTF-8 bytes of an Arrow
column at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# The multiplier of the polynomial fingerprints, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Words:
    """The words of a column of texts, in order.

    ``data`` holds the bytes, ``start`` and ``end`` each word's place in them,
    ``code`` its 64-bit fingerprint. The words of text ``i`` are those from
    ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)

    def heads(self, n: int) -> np.ndarray:
        """Fingerprint of each word's first ``n`` bytes, or of the whole word if it is shorter."""
        out = np.zeros(len(self.code), np.uint64)
        for j in range(n):
            at = np.minimum(self.start + j, self.end - 1)
            out = out * np.uint64(257) + self.data[at] * (self.start + j < self.end)
        return mix(out)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint of the ``n`` words from each word on, and whether they lie in one text."""
        total = len(self.code)
        out = np.zeros(total, np.uint64)
        whole = np.zeros(total, bool)
        if total >= n:
            kept = total - n + 1
            rolled = self.code[:kept].copy()
            for j in range(1, n):
                rolled *= np.uint64(_BASE)
                rolled += self.code[j:j + kept]
            out[:kept] = mix(rolled)
            last = np.repeat(self.first[1:], self.count)
            whole[:kept] = np.arange(n, total + 1) <= last[:kept]
        return out, whole


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Splits every text of an Arrow string column; a null text has no words.

    ``lower`` turns A-Z into a-z and leaves all other characters as they are.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    # A word starts at a non-space after a space or at the start of a text.
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    starts[heads] = inside[heads + 1]
    tails = heads[1:] - 1
    ends[tails] = inside[tails + 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if len(start):
        weighted = _powers(_BASE, len(data)) * data
        weighted *= inside[1:-1]
        code = np.add.reduceat(weighted, start) * _powers(_INVERSE, len(data))[start]
        code = mix(code + (end - start).astype(np.uint64))
    else:
        code = np.zeros(0, np.uint64)
    return Words(data, start, end, code, np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0))
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def by_slices(texts: pa.Array, score, most: int = 1 << 20) -> np.ndarray:
    """Applies ``score`` (texts to an array with a row per text) to about ``most`` bytes at a time."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return np.concatenate([np.asarray(score(part.column(0))) for part in slices(iter([batch]), "text", most)])
