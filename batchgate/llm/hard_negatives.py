"""Mines hard negatives for contrastive training: rows of another label that score almost like a positive.

For each anchor the best rows of its own label are its positives. A positive's negatives are the best rows
of other labels whose score lies in a window below the positive's; closer ones may be
mislabelled, farther ones teach nothing. Scores are inner products of whole-number vectors, so they are exact.

All rows are stored along a Hilbert curve, a path through space whose neighbours are close to each other,
and cut into blocks, each in its own partition folder. A block's zone map holds the smallest and largest value of each
dimension. From these, interval arithmetic bounds the scores that any row of the block can reach, so
a window reads only blocks that can hold one of its scores. In data without clusters that may be all of them.

Anchors are a stated set of queries. They are handled in groups of a bounded size, one pass over the
blocks for each group, and every task keeps the best few rows of each anchor or window only.

* Rows without an id, a label or a vector, or with a null component, take no part. Shorter vectors are
  filled up with zeros.
* Rows that share an id are neither positives nor negatives of each other; an anchor that occurs twice is mined twice.
* An anchor without positives, and a positive without rows in its window, give no row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.llm.best import Best
from batchgate.llm.tables import materialize
from batchgate.session import fresh_name, shared_path

POSITIVES, NEGATIVES = 5, 10
WINDOW = (30, 90)  # a negative's score as a percentage of the positive's
BLOCK_ROWS = 16_384
ANCHORS = 2048  # anchors handled in one pass, unless a single block holds more
STEP = 1024  # rows compared at once
BITS = 4  # of each dimension in the place on the curve


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """A vector of floating point numbers as whole numbers; null where a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def curve_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell numbers (each of ``bits`` bits) on the Hilbert curve, as big-endian bytes.

    Follows J. Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x = cells.astype(np.uint32).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint32((1 << bit) - 1)
        for axis in x:
            far = (axis >> np.uint32(bit)) & np.uint32(1) == 1
            swap = np.where(far, 0, (x[0] ^ axis) & low).astype(np.uint32)
            axis ^= swap
            x[0] ^= np.where(far, low, swap).astype(np.uint32)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint32(bit)) & np.uint32(1) == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= turn
    planes = [(x >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two whole-number matrices, exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:  # doubles hold every sum, and multiply much faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and each box (a row of ``low`` and ``high``) the least and the highest score in the box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return inner(up, low) + inner(down, high), inner(up, high) + inner(down, low)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Blocks:
    """The stored rows (vec_id, label, vector, block) and each block's zone map (block, low, high)."""

    rows: DataFrame
    zones: DataFrame


def store_blocks(rows: DataFrame, block_rows: int) -> Blocks:
    """Stores rows (vec_id, label, vector) in blocks along the Hilbert curve."""
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    spans = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col"), F.max("col")).orderBy("pos").collect()
    least, width = (np.array(v, np.float64) for v in ([r[1] for r in spans], [r[2] - r[1] + 1 for r in spans]))
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), len(spans))), 1, max(1, len(spans)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip((_matrix(batch.column(2)) - least) / width * (1 << BITS), 0, (1 << BITS) - 1)
            places = pa.array([p.tobytes() for p in curve_place(cells, BITS)], pa.binary())
            yield pa.record_batch([*batch.columns, places], names=[*batch.schema.names, "place"])

    path = shared_path(spark, "tables", fresh_name("vector_blocks"))
    schema = "vec_id long, label long, vector array<long>"
    if spans:
        placed = rows.withColumn("vector", filled).mapInArrow(place, f"{schema}, place binary")
        count = -(-rows.count() // block_rows)
        # the id parts rows of one place, so that a very common vector fills many blocks
        cut = placed.repartitionByRange(count, "place", "vec_id").withColumn("block", F.spark_partition_id())
        cut.drop("place").write.partitionBy("block").parquet(path)
        stored = spark.read.schema(f"{schema}, block int").parquet(path)
    else:
        stored = spark.createDataFrame([], f"{schema}, block int")
    edges = stored.select("block", F.posexplode("vector")).groupBy("block", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high"))
    zones = edges.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pos", "low", "high"))).alias("z"))
    return Blocks(stored, materialize(zones.select("block", F.col("z.low").alias("low"), F.col("z.high").alias("high")), "zone_maps"))


@dataclass
class Anchors:
    """A group of anchors, and the windows of scores they look for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positive: np.ndarray | None = None  # for each anchor and window: the positive's id and score
    score: np.ndarray | None = None
    low: np.ndarray | None = None  # the window; empty (low above high) where there is no positive
    high: np.ndarray | None = None

    def wanted(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor and box whether a score in one of the anchor's windows is possible there."""
        least, most = score_bounds(self.vectors, low, high)
        some = [(self.low[:, w, None] <= most) & (self.high[:, w, None] >= least) & (self.low <= self.high)[:, w, None] for w in range(self.low.shape[1])]
        return np.any(some, axis=0)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP):
            part = batch.slice(at, STEP)
            yield part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2))


def find_positives(blocks: Blocks, anchors: Anchors, count: int) -> list:
    """The best rows of each anchor's label: (query, score, id), where the query is the anchor's number."""
    shared = blocks.rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, best = shared.value, Best(len(shared.value.ids), count)
        for ids, labels, vectors in _steps(batches):
            score = inner(own.vectors, vectors)
            good = (own.labels[:, None] == labels) & (own.ids[:, None] != ids) & (score >= best.least[:, None])
            anchor, row = np.nonzero(good)
            best.offer(anchor, score[anchor, row], ids[row])
        yield _kept(best)

    return _merged(blocks.rows.select("vec_id", "label", "vector").mapInArrow(run, _KEPT), count).collect()


_KEPT = "query int, score long, id long"


def _kept(best: Best) -> pa.RecordBatch:
    query, score, ids = best.rows()
    return pa.record_batch([pa.array(query, pa.int32()), pa.array(score), pa.array(ids)], names=["query", "score", "id"])


def _merged(kept: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def chosen_blocks(blocks: Blocks, anchors: Anchors) -> DataFrame:
    """The blocks that some window must read, by their zone maps."""
    shared = blocks.rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, STEP) for at in range(0, batch.num_rows, STEP)):
                wanted = shared.value.wanted(_matrix(part.column(1)), _matrix(part.column(2))).sum(0)
                yield pa.record_batch([part.column(0), pa.array(wanted)], names=["block", "anchors"])

    return materialize(blocks.zones.mapInArrow(run, "block int, anchors long"), "chosen_blocks").where("anchors > 0")


def find_negatives(blocks: Blocks, anchors: Anchors, count: int) -> DataFrame:
    """The best rows of other labels in each window: query, score, id, rank. The query is anchor number * windows + window."""
    shared = blocks.rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        windows = own.low.shape[1]
        best = Best(own.low.size, count)
        for ids, labels, vectors in _steps(batches):
            near = np.flatnonzero(own.wanted(vectors.min(0, keepdims=True), vectors.max(0, keepdims=True)))
            score = inner(own.vectors[near], vectors)
            other = (own.labels[near, None] != labels) & (own.ids[near, None] != ids)
            for w in range(windows):
                query = near * windows + w
                low = np.maximum(own.low[near, w], best.least[query])
                anchor, row = np.nonzero(other & (score >= low[:, None]) & (score <= own.high[near, w, None]))
                best.offer(query[anchor], score[anchor, row], ids[row])
        yield _kept(best)

    # joining on the partition column lets Spark skip the folders of all other blocks
    read = blocks.rows.join(F.broadcast(chosen_blocks(blocks, anchors)), "block", "left_semi")
    return _merged(read.select("vec_id", "label", "vector").mapInArrow(run, _KEPT), count)


def anchor_groups(blocks: Blocks, is_anchor: Column, most: int) -> Iterator[Anchors]:
    """The anchors in groups of neighbouring blocks, each read when its turn comes."""
    found = blocks.rows.where(is_anchor)
    groups: list[list[int]] = []  # first block, last block, anchors
    for block, n in sorted(map(tuple, found.groupBy("block").count().collect())):
        if groups and groups[-1][2] + n <= most:
            groups[-1][1:] = [block, groups[-1][2] + n]
        else:
            groups.append([block, block, n])
    for first, last, _ in groups:
        rows = found.where(F.col("block").between(first, last)).orderBy("vec_id").toArrow().combine_chunks().to_batches()[0]
        yield Anchors(rows.column(0).to_numpy(), rows.column(1).to_numpy(), _matrix(rows.column(2)))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    block_rows: int = BLOCK_ROWS,
    most_anchors: int = ANCHORS,
) -> DataFrame:
    """Hard negatives of each anchor and positive, from rows (vec_id, label, vector of whole numbers).

    ``is_anchor`` is a condition on vec_id or label. Returns anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Higher scores come first, equal ones by ascending id.
    """
    spark = rows.sparkSession
    blocks = store_blocks(rows, block_rows)
    path = shared_path(spark, "tables", fresh_name("hard_negatives"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    groups = 0
    for anchors in anchor_groups(blocks, is_anchor, most_anchors):
        shape = (len(anchors.ids), positives)
        anchors.positive, anchors.score = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        anchors.low, anchors.high = np.ones(shape, np.int64), np.zeros(shape, np.int64)
        for r in find_positives(blocks, anchors, positives):
            at = r["query"], r["rank"] - 1
            anchors.positive[at], anchors.score[at] = r["id"], r["score"]
            anchors.low[at], anchors.high[at] = -(-window[0] * r["score"] // 100), window[1] * r["score"] // 100
        pairs = pa.table({
            "query": pa.array(np.arange(anchors.low.size), pa.int32()), "anchor_id": np.repeat(anchors.ids, positives),
            "positive_id": anchors.positive.ravel(), "positive_score": anchors.score.ravel(),
        })
        found = find_negatives(blocks, anchors, negatives).join(F.broadcast(spark.createDataFrame(pairs)), "query")
        found = found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        found.write.parquet(f"{path}/{groups}")
        groups += 1
    if not groups:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{group}" for group in range(groups)])
