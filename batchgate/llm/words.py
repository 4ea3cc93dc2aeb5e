"""Words of many texts at once, as numpy arrays, for use inside Arrow tasks.

A word is a longest run of bytes other than the space and the ASCII control
characters 9 to 13. All functions work on blocks of two megabytes, so a task's
memory does not depend on the size of its partition; one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CHUNK = 1 << 16  # words hashed at once
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTES = np.random.RandomState(11).randint(1, 1 << 63, 256, dtype=np.uint64)
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]
_powers = {_FACTOR: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between blocks."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Block:
    """The words of several texts.

    ``data`` holds the texts, each followed by a line break; ``start`` and ``end``
    are the words' byte positions in it, ``text`` is each word's text, and text
    ``t`` has the words ``first[t]`` to ``first[t + 1]``.
    """

    def __init__(self, texts: list[bytes | None]):
        texts = [t or b"" for t in texts]
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offset = np.concatenate([[0], np.cumsum(sizes + 1)])
        inside = ~_SPACE[self.data]
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edge = np.concatenate([[0], edge])
        self.start, self.end = edge[0::2], edge[1::2]
        self.first = np.searchsorted(self.start, self.offset)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` reads A-Z as a-z."""
        return self.range_hashes(self.start, self.end, lower)

    def range_hashes(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; the ranges must be in the order of their starts."""
        out = np.zeros(len(start), np.uint64)
        for i in range(0, len(start), _CHUNK):
            a, b = start[i : i + _CHUNK], end[i : i + _CHUNK]
            data = self.data[a[0] : b.max()]
            terms = (_LOWERED if lower else _BYTES)[data] * _power(_FACTOR, len(data))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
            out[i : i + _CHUNK] = mix((sums[b - a[0]] - sums[a - a[0]]) * _power(_INVERSE, len(data) + 1)[a - a[0]])
        return out

    def plain(self) -> tuple[bytes, np.ndarray]:
        """The words joined by one space each, and where each word starts there."""
        inside = ~_SPACE[self.data]
        keep = inside.copy()
        keep[1:] |= inside[:-1]
        joined = np.where(inside, self.data, 32)[keep].astype(np.uint8)
        return joined.tobytes(), np.concatenate([[0], np.cumsum(self.end - self.start + 1)])


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words (text borders are not looked at)."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for i, factor in enumerate(_power(_FACTOR, n + 1)[1:]):
        total += hashes[i : i + count] * factor
    return mix(total)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches whose texts take BLOCK_BYTES at most, or one row each."""
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        begin, total = 0, 0
        for i, size in enumerate(pc.fill_null(pc.binary_length(values), 0).to_pylist()):
            if i > begin and total + size > BLOCK_BYTES:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        if batch.num_rows > begin:
            yield batch.slice(begin)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A text column's values as UTF-8 bytes."""
    return batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).to_pylist()
