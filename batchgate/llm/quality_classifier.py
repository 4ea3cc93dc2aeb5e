"""Scores texts for quality from statistics of their characters, words and lines.

The statistics say how a text is built, not what it is about: shares of capitals, symbols and
punctuation, length and variety of words, repeated lines. Which mixtures of them are good is no
linear matter, so random Fourier features stand in for a Gaussian kernel over them: for random
directions w and phases b, the products of cos(w x + b) of two texts add up to the kernel of their
distance. On these features a ridge regression has a solution in closed form, from sums that
every partition adds up for itself. Isotonic regression then turns its values into probabilities, learnt
from values that a model without the text's own fold gave.

* A null text counts as empty; it gets a score like any other text.
* Labelled rows without a label, or whose document is missing, are not learnt from. Without
  any labelled row every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import materialize, read
from batchgate.llm.words import Block, blocks, texts_of

MAX_LABELLED = 20_000  # labelled texts used for training, chosen by a hash of their id
FEATURES = 256  # random Fourier features
WIDTH = 3.0  # distance, in standard deviations, over which texts count as alike
RIDGE = 1e-3  # for each labelled text
FOLDS = 4
GOOD = 0.3

# Character classes by byte: 0 lower case, 1 capital, 2 digit, 3 sentence mark, 4 exclamation or question
# mark, 5 other ASCII mark, 6 white space and control, 7 beyond ASCII.
_KIND = np.array([
    0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if c in b".,;:'\"()-" else 4 if c in b"!?" else 5 if 32 < c < 127
    else 6 if c < 128 else 7 for c in range(256)
], np.uint8)
N_STATISTICS = 8 + 8


def _distinct(text: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of different hashes, and how often its most frequent one occurs."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    opens = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])) if len(text) else np.zeros(0, np.int64)
    most = np.zeros(count, np.int64)
    np.maximum.at(most, text[opens], np.diff(np.append(opens, len(text))))
    return np.bincount(text[opens], minlength=count), most


def statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row of N_STATISTICS numbers for each text."""
    block, count = Block(texts), len(texts)
    size = np.diff(block.offset)  # with the line break that ends each text
    kind = _KIND[block.data]
    shares = [np.add.reduceat(kind == k, block.offset[:-1], dtype=np.int64) / size for k in range(8)]
    words = np.diff(block.first)
    some = np.maximum(words, 1)
    distinct, most = _distinct(block.text, block.hashes(), count)
    last, first = kind[block.end - 1], kind[block.start]
    mark_ends = np.bincount(block.text[(last == 4) | (last == 5)], minlength=count)
    sentence_ends = np.bincount(block.text[last == 3], minlength=count)
    no_letter = np.bincount(block.text[(first != 0) & (first != 1) & (first != 7)], minlength=count)
    ends = np.flatnonzero(block.data == 10) + 1
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    line_text = np.searchsorted(block.offset, begins, side="right") - 1
    lines = np.bincount(line_text, minlength=count)
    new_lines, _ = _distinct(line_text, block.range_hashes(begins, ends), count)
    return np.column_stack([
        *shares, np.log1p(words), np.log(1 + np.bincount(block.text, block.end - block.start, count) / some),
        np.log1p(distinct) - np.log1p(words), most / some, mark_ends / some, sentence_ends / some, no_letter / some, new_lines / lines,
    ])


@dataclass
class Model:
    """Fourier features of standardised statistics, their weights, and the points that calibrate the sum."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    points: np.ndarray  # values of the regression, ascending
    levels: np.ndarray  # their probabilities

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(fourier(x, self.mean, self.scale) @ self.weights, self.points, self.levels)


def fourier(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The random Fourier features of rows of statistics, and a constant. The random numbers are always the same."""
    rnd = np.random.RandomState(5)
    directions = rnd.normal(size=(x.shape[1], FEATURES)) / WIDTH
    phases = rnd.uniform(0, 2 * np.pi, FEATURES)
    # far outliers are pulled in, so that odd texts are compared with the strangest known ones
    z = np.clip((x - mean) / scale, -6, 6)
    return np.column_stack([np.cos(z @ directions + phases) * np.sqrt(2 / FEATURES), np.ones(len(x))])


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the labels, as the middle and the level of each step."""
    order = np.argsort(values, kind="stable")
    steps: list[list[float]] = []  # sum of labels, number of texts, sum of values
    for value, label in zip(values[order].tolist(), labels[order].tolist(), strict=True):
        steps.append([label, 1, value])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    total, number, value = np.array(steps, float).T
    return value / number, total / number


def _solve(products: np.ndarray, moments: np.ndarray, rows: float) -> np.ndarray:
    ridge = np.full(len(moments), RIDGE * max(rows, 1.0))
    ridge[-1] = 1e-9  # the constant is free
    return np.linalg.solve(products + np.diag(ridge), moments)


def fit(labelled: DataFrame) -> Model:
    """Learns from rows (text, quality); pass MAX_LABELLED of them at most.

    What leaves Spark is sums of a fixed size, and one value and label of each row for the calibration.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            x = statistics(texts_of(batch))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))
            fold = [(len(t or b"") * 31 + sum((t or b"")[:64])) % FOLDS for t in texts_of(batch)]
            yield pa.record_batch([rows, batch.column(1), pa.array(fold, pa.int32())], names=["x", "y", "fold"])

    known = labelled.where("quality is not null").select("text", F.col("quality").cast("double").alias("quality"))
    measured = materialize(known.mapInArrow(measure, "x array<double>, y double, fold int"), "text_statistics").coalesce(8)
    spread = measured.select(F.posexplode("x")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    if not spread:
        return Model(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean, scale = np.array([r[1] for r in spread]), np.array([max(r[2], 1e-3) for r in spread])

    def rows_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = batch.column(0).flatten().to_numpy().reshape(-1, N_STATISTICS)
        return fourier(x, mean, scale), batch.column(1).to_numpy(), batch.column(2).to_numpy()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z, y, fold = rows_of(batch)
            for k in range(FOLDS):
                own = z[fold == k]
                sums[k] += own.T @ np.column_stack([own, y[fold == k]])
        yield pa.record_batch([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for row in measured.mapInArrow(add_up, "sums binary").toLocalIterator():
        sums += np.frombuffer(row["sums"]).reshape(sums.shape)
    total = sums.sum(0)
    weights = _solve(total[:, :-1], total[:, -1], total[-1, -2])
    without = np.array([_solve((total - s)[:, :-1], (total - s)[:, -1], (total - s)[-1, -2]) for s in sums])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z, y, fold = rows_of(batch)
            yield pa.record_batch([pa.array((z * without[fold]).sum(1)), pa.array(y)], names=["value", "y"])

    pairs = measured.mapInArrow(predict, "value double, y double").toPandas()
    return Model(mean, scale, weights, *isotonic(pairs["value"].to_numpy(), pairs["y"].to_numpy()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` with a column quality_score (0 to 1, higher is better), which replaces one of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            values = shared.value.score(statistics(texts_of(batch)))
            yield pa.record_batch([*batch.columns, pa.array(values)], names=[*batch.schema.names, "quality_score"])

    return docs.mapInArrow(run, docs.selectExpr("*", "double(0) as quality_score").schema)


def training_rows(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """The labelled texts to learn from: at most ``most``, none of the held-out fifth (crc32 of the id, modulo 5, is 0)."""
    known = labels.where("doc_id is not null and quality is not null and crc32(cast(doc_id as string)) % 5 <> 0")
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score and verdict."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit(training_rows(docs, read(spark, sf_dir, "labels"))))
    return scored.select(
        "doc_id",
        F.expr("crc32(cast(doc_id as string)) % 5 = 0").alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD).cast("int").alias("predicted"),
    )
