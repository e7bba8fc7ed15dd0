"""Words of many texts at once, as NumPy arrays over Arrow's text buffers.

A word is a run of bytes other than space and \\x09-\\x0D. Word hashes are
64-bit polynomial hashes of the word's bytes, with A-Z lower-cased unless the
caller keeps the case, so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _VALUES[_LOWER]


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Words:
    """Words of consecutive texts.

    Text ``i`` has bytes ``bounds[i]:bounds[i + 1]`` and words ``first[i]:first[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        raw = (self.sums[ends] - self.sums[self.starts]) * _power(_INVERSE, len(self.sums))[self.starts]
        return mix(raw + (ends - self.starts).astype(np.uint64))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def count_bytes(self, wanted: np.ndarray) -> np.ndarray:
        """Per text, the number of bytes for which the 256-entry table ``wanted`` is true."""
        return per_text(wanted[self.data], self.bounds)


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[bounds])


def hash_words(words: list[str], longest: int | None = None) -> np.ndarray:
    """Hashes of single words, as :meth:`Words.hashes` gives them."""
    return split_words(pa.array(words, pa.string())).hashes(longest)


def split_words(texts: pa.Array, keep_case: bool = False) -> Words:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0 or texts.buffers()[2] is None:
        data, bounds = np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    else:
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:]
    stops = inside[:-1] & (~inside[1:] | cut[1:])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_VALUES if keep_case else _LOWER_VALUES)[data] * _power(_BASE, len(data)), out=sums[1:])
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), sums)


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a piece holds about a megabyte of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            end = int(np.searchsorted(total, done + CHUNK_BYTES, side="right"))
            end = min(max(end, at + 1), at + CHUNK_ROWS)
            yield batch.slice(at, end - at)
            at = end
