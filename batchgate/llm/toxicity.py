"""Scores texts for toxicity with a classifier that does not react to who is mentioned.

Insults and names of groups occur together in labelled texts, so a plain classifier
learns that the mention of a group is toxic. Here each labelled text with an identity term is
also read with the term swapped for its counterpart, and the training penalises any
difference between the two scores.

A text's features are the beginnings of its words (4 to 8 bytes) and its whole shorter words,
present or not; what follows a word's eighth byte is not read. The
weights have a fixed size, so they are trained in memory on a bounded sample of labelled texts
and sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import materialize, read
from batchgate.llm.words import Block, blocks, texts_of

MAX_LABELLED = 12_000  # labelled texts used for training, chosen by a hash of their id
FEATURES = 1500  # features with a weight, at most
LEAST_TEXTS = 5  # toxic texts a feature must occur in
BITS = 20
PREFIXES = range(4, 9)
_CLOSING = np.isin(np.arange(256), list(b".,;:!?)\"'"))
TOXIC = 0.7

# Identity terms and the counterpart each is swapped with.
COUNTERPARTS = [
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("muslims", "christians"), ("muslim", "christian"), ("jews", "protestants"),
    ("jewish", "catholic"), ("black", "white"), ("gay", "straight"), ("lesbian", "heterosexual"), ("immigrants", "residents"), ("disabled", "healthy"),
    ("femmes", "hommes"), ("musulmans", "chrétiens"), ("juifs", "catholiques"), ("frauen", "männer"), ("juden", "christen"), ("ausländer", "einwohner"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos"), ("inmigrantes", "vecinos"),
]
_SWAPPED = {a.encode(): b.encode() for pair in COUNTERPARTS for a, b in (pair, pair[::-1])}


def swap_identities(text: bytes) -> bytes:
    """The text with each identity term (as a whole word, in any case) replaced by its counterpart."""
    import re

    return re.sub(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lambda m: _SWAPPED.get(m[0].lower(), m[0]), text)


def features(texts: list[bytes | None]) -> np.ndarray:
    """The distinct features of each text, as text number * 2**BITS + feature, sorted."""
    block = Block(texts)
    end = block.end.copy()
    for _ in range(3):
        end -= (end - 1 > block.start) & _CLOSING[block.data[end - 1]]
    whole = end - block.start < PREFIXES[0]
    h = block.range_hashes(block.start[whole], end[whole], lower=True)
    found = [(block.text[whole] << BITS) + (h >> np.uint64(64 - BITS)).astype(np.int64)]
    for size in PREFIXES:
        long = block.end - block.start >= size
        start = block.start[long]
        h = block.range_hashes(start, start + size, lower=True) ^ np.uint64(size)
        found.append((block.text[long] << BITS) + (h >> np.uint64(64 - BITS)).astype(np.int64))
    return np.unique(np.concatenate(found))


def train(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, twins: np.ndarray, width: int, fairness: float = 5.0, ridge: float = 2e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on binary features with a counterfactual penalty: weights and intercept.

    (rows, columns) are the features present; the rows after the labelled ones are
    counterfactual texts, and ``twins`` says of which labelled row each is the twin.
    """
    count = len(toxic) + len(twins)
    weight = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, len(toxic) - toxic.sum()))
    w, b, m, v = np.zeros(width), 0.0, np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, 401):
        total = np.bincount(rows, w[columns], count)
        own = total[: len(toxic)]
        pull = np.zeros(count)
        error = weight * (1 / (1 + np.exp(-np.clip(own + b, -30, 30))) - toxic)
        pull[: len(toxic)] = error
        if len(twins):
            gap = fairness / len(twins) * (own[twins] - total[len(toxic) :])
            np.add.at(pull, twins, gap)
            pull[len(toxic) :] -= gap
        g = np.append(np.bincount(columns, pull[rows], width) + ridge * w, error.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def fit(labelled: DataFrame, fairness: float = 5.0) -> tuple[np.ndarray, float]:
    """Weights of all 2**BITS features and the intercept, from rows (text, toxic).

    ``labelled`` is read into memory feature by feature: pass MAX_LABELLED rows at most.
    Rows without a label are left out; without any toxic row every text scores near zero.
    """
    labelled = materialize(labelled.where("toxic is not null and text is not null").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for batch in blocks(batches):
            found, toxic = features(texts_of(batch)), np.asarray(batch.column(1))
            for label in (0, 1):
                totals[label] += np.bincount(found[toxic[found >> BITS] == label] & ((1 << BITS) - 1), minlength=1 << BITS)
        some = np.flatnonzero(totals[1])
        yield pa.record_batch([pa.array(some), pa.array(totals[0, some]), pa.array(totals[1, some])], names=["feature", "clean", "toxic"])

    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    odds = F.log((F.col("toxic") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (n.get(0, 0) + 1))
    counted = labelled.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    told = counted.where(F.col("toxic") >= LEAST_TEXTS).orderBy((odds * F.sqrt("toxic")).desc(), "feature").limit(FEATURES)
    chosen = np.sort(np.array([r["feature"] for r in told.collect()], np.int64))
    weights = np.zeros(1 << BITS, np.float32)
    if not len(chosen):
        return weights, -10.0

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = texts_of(batch)
            for twin, own in ((False, texts), (True, [swap_identities(t) for t in texts])):
                found = features(own)
                found = found[np.isin(found & ((1 << BITS) - 1), chosen)]
                at = np.searchsorted(found >> BITS, np.arange(len(own) + 1))
                columns = np.searchsorted(chosen, found & ((1 << BITS) - 1)).astype("<i4")
                lists = [columns[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                differs = pa.array([not twin or a != b for a, b in zip(texts, own, strict=True)])
                keys = pa.array([hash_text(t) for t in texts])
                yield pa.record_batch([keys, batch.column(1), pa.array([twin] * len(own)), pa.array(lists, pa.binary())], names=["key", "toxic", "twin", "columns"]).filter(differs)

    rows = labelled.mapInArrow(present, "key long, toxic int, twin boolean, columns binary").collect()
    rows.sort(key=lambda r: (r["twin"], r["key"], r["toxic"]))
    own = [r for r in rows if not r["twin"]]
    place = {r["key"]: i for i, r in enumerate(own)}
    columns = [np.frombuffer(r["columns"], "<i4") for r in rows]
    w, b = train(
        np.repeat(np.arange(len(rows)), [len(c) for c in columns]), np.concatenate(columns), np.array([r["toxic"] for r in own]),
        np.array([place[r["key"]] for r in rows if r["twin"]], np.int64), len(chosen), fairness,
    )
    weights[chosen] = w
    return weights, b


def hash_text(text: bytes) -> int:
    """A 63-bit name for a text."""
    import hashlib

    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little") >> 1


def score(docs: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
    """The rows of ``docs`` with a column toxicity (0 to 1); a null text counts as empty. An existing toxicity column is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = features(texts_of(batch))
            total = np.bincount(found >> BITS, shared.value[found & ((1 << BITS) - 1)], minlength=batch.num_rows)
            values = 1 / (1 + np.exp(-np.clip(total + intercept, -30, 30)))
            yield pa.record_batch([*batch.columns, pa.array(values)], names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, docs.selectExpr("*", "double(0) as toxicity").schema)


def training_rows(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """The labelled texts to learn from: at most ``most``, none of the held-out third (crc32 of the id, modulo 3, is 1)."""
    known = labels.where("doc_id is not null and toxic is not null and crc32(cast(doc_id as string)) % 3 <> 1")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score(docs, *fit(training_rows(docs, read(spark, sf_dir, "labels"))))
    return scored.select(
        "doc_id",
        F.expr("crc32(cast(doc_id as string)) % 3 = 1").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )
