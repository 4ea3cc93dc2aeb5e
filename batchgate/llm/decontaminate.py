"""Finds passages of benchmark items in documents, also with a few words changed.

The edit distance between a window of a document and an item is turned into a Hamming
distance by the random walk of Chakraborty, Goldenberg and Koucký: both are read word by
word, and a random bit of the current word decides whether the reading moves on, so
the walks meet again soon after an edit. Equal samples of the walk's output make
a candidate; the exact edit distance decides. The items' index is broadcast in
blocks of fixed size, each held against all documents.

Items of fewer than SHORT words are too short for a walk. They are cut into one piece more than words may
change, so one of the pieces must occur unchanged, and is looked up as it is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import read
from batchgate.llm.words import Block, blocks, mix, ngrams, texts_of

ITEMS = 20_000  # items held in memory at once
EDITS = 0.2  # changed words allowed, as a share of the item's
WALKS = 6
STEPS = 18
SAMPLED = 5  # outputs of a walk that must agree
TAIL = 8  # words an item has left where its last walks start
SPAN = 12  # words a walk reads at most before its samples end, about
KNOWN = 8  # of these words, so many must occur in some item
SHORT = 15
_SAMPLES = [np.sort(np.random.RandomState(7 + w).choice(STEPS, SAMPLED, replace=False)) for w in range(WALKS)]


def walks(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """WALKS samples of the random walk over words[start:end], for each start."""
    out = np.zeros((WALKS, len(start)), np.uint64)
    words = np.append(words, np.uint64(0))  # what a walk reads past the end
    coins = [mix(words + np.uint64(1 + i)) for i in range(-(-WALKS * STEPS // 64))]  # one bit for each walk and step
    for walk, samples in enumerate(_SAMPLES):
        at = start.copy()
        for step in range(int(samples[-1]) + 1):
            if step in samples:
                out[walk] = mix(out[walk] * np.uint64(31) + words[at])
            coin, bit = divmod(STEPS * walk + step, 64)
            at += (coins[coin][at] >> np.uint64(bit) & np.uint64(1)).astype(np.int64)
            at[at >= end] = len(words) - 1
        out[walk] ^= np.uint64(walk)
    return out


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The stretch of ``text`` with the fewest word edits to ``item``: edits, first word, last word (exclusive)."""
    row = np.arange(0, 1) + np.zeros(len(text) + 1, np.int64)
    origin, place = np.arange(len(text) + 1), np.arange(len(text) + 1)
    for word in item:
        diagonal, above = row[:-1] + (text != word), row + 1
        best = above.copy()
        best[1:] = np.minimum(diagonal, above[1:])
        begin = origin.copy()
        begin[1:] = np.where(diagonal <= above[1:], origin[:-1], origin[1:])
        # a word of the text left out costs one: carry the least of (value - place) to the right
        lead = best - place
        source = np.maximum.accumulate(np.where(lead == np.minimum.accumulate(lead), place, 0))
        row, origin = best[source] + place - source, begin[source]
    last = int(np.argmin(row))
    return int(row[last]), int(origin[last]), last


class Index:
    """The walks of a block of items, from each of their words, so that one start at least has no edits near it."""

    def __init__(self, ids: list[int], texts: list[str]):
        block = Block([t.encode() for t in texts])
        self.ids, self.words, self.first = ids, block.hashes(lower=True), block.first
        self.known = np.unique(self.words)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.words >> np.uint64(42)] = True
        size = np.diff(self.first)
        self.pieces = self._pieces(size)
        starts = np.where(size > 0, np.maximum(size - TAIL, 0) + 1, 0)
        item = np.repeat(np.arange(len(size)), starts)
        skip = np.arange(len(item)) - np.repeat(np.cumsum(starts) - starts, starts)
        found = walks(self.words, self.first[item] + skip, self.first[item + 1])
        order = np.argsort(found.ravel(), kind="stable")
        self.hashes = found.ravel()[order]
        self.item, self.skip = np.tile(item, WALKS)[order], np.tile(skip, WALKS)[order]

    def _pieces(self, size: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """By length, the stretches of short items of which one must occur unchanged: hashes (sorted), item, first word."""
        found = defaultdict(list)
        for item in np.flatnonzero((size > 0) & (size < SHORT)).tolist():
            n = int(size[item])
            pieces = int(EDITS * n) + 1
            for a, b in ((n * i // pieces, n * (i + 1) // pieces) for i in range(pieces)):
                at = int(self.first[item])
                found[b - a].append((int(ngrams(self.words[at + a : at + b], b - a)[0]), item, a))
        return {n: tuple(np.array(c, t) for c, t in zip(zip(*sorted(rows), strict=True), (np.uint64, int, int), strict=True)) for n, rows in found.items()}

    def find(self, texts: list[bytes | None]) -> list[tuple[int, int, int, int, int]]:
        """(text number, item id, first word, last word, edits) of the best place of each item in each text."""
        block = Block(texts)
        words = block.hashes(lower=True)
        if not len(words) or not len(self.words):
            return []
        count = np.concatenate([[0], np.cumsum(self.seen[words >> np.uint64(42)])])
        place = np.arange(len(words))
        ends = block.first[block.text + 1]
        until = np.minimum(place + SPAN, ends)
        start = place[3 * (count[until] - count[place]) >= np.minimum(3 * KNOWN, 2 * (until - place))]
        hashes = walks(words, start, ends[start])
        left = np.searchsorted(self.hashes, hashes)
        hit = np.nonzero(self.hashes[np.minimum(left, len(self.hashes) - 1)] == hashes)
        places: dict[tuple[int, int], set[int]] = defaultdict(set)
        for at, i in zip(start[hit[1]].tolist(), left[hit].tolist(), strict=True):
            value = self.hashes[i]
            while i < len(self.hashes) and self.hashes[i] == value:
                places[int(block.text[at]), int(self.item[i])].add(at - int(self.skip[i]))
                i += 1
        for n, (pieces, items, skips) in self.pieces.items():
            grams = ngrams(words, n)
            at = np.flatnonzero((place + n <= ends)[: len(grams)] & self.seen[words[: len(grams)] >> np.uint64(42)])
            low, high = (np.searchsorted(pieces, grams[at], side) for side in ("left", "right"))
            for a, i, j in zip(*(x[high > low].tolist() for x in (at, low, high)), strict=True):
                for k in range(i, j):
                    places[int(block.text[a]), int(items[k])].add(a - int(skips[k]))
        out = []
        for (text, item), starts in places.items():
            own = self.words[self.first[item] : self.first[item + 1]]
            slack, best, done = int(EDITS * len(own)) + 2, None, -len(own)
            for at in sorted(starts):
                if at <= done:
                    continue  # within the stretch compared last
                a, b = max(at - slack, int(block.first[text])), min(at + len(own) + slack, int(block.first[text + 1]))
                if np.isin(own, words[a:b], invert=True).sum() > EDITS * len(own):
                    continue  # every word that the stretch lacks is an edit
                edits, first, last = closest(own, words[a:b])
                done = at + slack // 2
                if edits <= EDITS * len(own) and (best is None or edits < best[0]):
                    best = (edits, a + first - int(block.first[text]), a + last - int(block.first[text]))
                if edits == 0:
                    break
            if best:
                out.append((text, self.ids[item], best[1], best[2], best[0]))
        return sorted(out)


def _item_blocks(items: DataFrame, size: int) -> Iterator[Index]:
    """Indexes of ``size`` items each; items without words are left out, repeated ones count once."""
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    parts = -(-items.count() // size)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield Index([r["item_id"] for r in rows], [r["text"] for r in rows])


def find_passages(docs: DataFrame, items: DataFrame, size: int = ITEMS) -> DataFrame:
    """Where documents hold benchmark items: doc_id, item_id, first_word, last_word (exclusive), edits.

    One row for each document row and item within EDITS of it, at its best place. Rows with a null text give none.
    """
    spark, schema = docs.sparkSession, "doc_id long, item_id long, first_word long, last_word long, edits long"
    found = spark.createDataFrame([], schema)
    for index in _item_blocks(items, size):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                rows = np.array(shared.value.find(texts_of(batch)), np.int64).reshape(-1, 5)
                yield pa.record_batch([batch.column(0).take(pa.array(rows[:, 0])), *(pa.array(c) for c in rows.T[1:])], names=["doc_id", "item_id", "first_word", "last_word", "edits"])

        found = found.union(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = ITEMS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for index in _item_blocks(items, size):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[r[0] for r in shared.value.find(texts_of(batch))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that all documents hold."""
    return find_passages(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
