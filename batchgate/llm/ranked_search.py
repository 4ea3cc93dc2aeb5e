"""Ranks all documents for each of a set of queries by the words they share.

The usual search keeps an index of the documents and looks queries up in it. Here the queries are
few and known beforehand, so the search is reversed: an index of the queries' terms goes to every
task, and the documents stream through it. A document adds to the score of each query that holds one
of its terms, and every task keeps the best documents of each query only. What the tasks kept is
merged at the end.

A rare term counts more than a common one, and repeats of a term in a document count less and less,
the more so in long documents. Scores are whole numbers, so they do not depend on the order of work.

* Rows without a doc_id take no part. A null text has no terms. Rows that repeat a doc_id are
  documents of their own.
* An item without terms, or whose terms no document holds, gives no row. Equal items count once;
  different items that share an item_id are ranked separately, both under that id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.llm.best import Best
from batchgate.llm.tables import materialize, read
from batchgate.llm.words import Block, blocks, texts_of

TOP = 20
ITEM_BYTES = 8 << 20  # text of the items whose index is sent to the tasks at once; more items take more passes
STEP = 256  # documents scored at once

# Bytes that belong to a term: ASCII digits and letters (in lower case) and everything beyond ASCII.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(texts: list[bytes | None]) -> Block:
    """The terms of several texts, as a block of words."""
    return Block([t and t.translate(_TERM_BYTES) for t in texts])


@dataclass
class ItemIndex:
    """Which items hold a term, and how often: term ``t`` has the entries ``first[t]`` to ``first[t + 1]``."""

    terms: np.ndarray  # 64-bit hashes, sorted
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray
    count: int  # number of items

    @classmethod
    def build(cls, texts: list[bytes | None]) -> ItemIndex:
        block = terms_of(texts)
        terms, number = np.unique(block.hashes(), return_inverse=True)
        entries, times = np.unique(number * len(texts) + block.text, return_counts=True)
        first = np.searchsorted(entries, np.arange(len(terms) + 1) * len(texts))
        return cls(terms, first, entries % len(texts), times, len(texts))


def count_terms(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Each document's length in terms, and its terms that the index knows, with their numbers of occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(index.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in blocks(batches):
            block = terms_of(texts_of(batch))
            hashes = block.hashes()
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            found, times = np.unique(block.text[hit] * len(known) + place[hit], return_counts=True)
            edges = pa.array(np.searchsorted(found, np.arange(batch.num_rows + 1) * len(known)), pa.int32())
            lists = [pa.ListArray.from_arrays(edges, pa.array(v, pa.int32())) for v in (found % len(known), times)]
            yield pa.record_batch([batch.column(0), pa.array(np.diff(block.first)), *lists], names=["doc_id", "n", "terms", "times"])

    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def term_weights(counted: DataFrame, index: ItemIndex) -> tuple[np.ndarray, int, int]:
    """Every term's weight, the number of documents with terms, and the number of all their terms."""
    totals = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    n = totals["documents"]
    holders = np.zeros(len(index.terms), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for h in holders.tolist()]
    return np.array(weights, np.int64), n, totals["terms"] or 0


def best_documents(counted: DataFrame, index: ItemIndex, top: int) -> DataFrame:
    """The ``top`` documents of each item (by its number) with a score above zero."""
    weights, n_docs, n_terms = term_weights(counted, index)
    shared = counted.sparkSession.sparkContext.broadcast((index, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        best = Best(index.count, top)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                doc_id, length, terms, times = batch.slice(at, STEP).columns
                doc = np.repeat(np.arange(len(doc_id)), terms.value_lengths().to_numpy(zero_copy_only=False))
                term, tf = (c.flatten().to_numpy().astype(np.int64) for c in (terms, times))
                norm = 75 + 25 * length.to_numpy() * n_docs // max(1, n_terms)
                value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[doc]))
                size = index.first[term + 1] - index.first[term]
                entry = np.repeat(index.first[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
                score = np.zeros(len(doc_id) * index.count, np.int64)
                np.add.at(score, np.repeat(doc, size) * index.count + index.item[entry], np.repeat(value, size) * index.times[entry])
                score = score.reshape(-1, index.count)
                row, item = np.nonzero((score > 0) & (score >= best.least))
                best.offer(item, score[row, item], doc_id.to_numpy()[row])
        item, score, ids = best.rows()
        yield pa.record_batch([pa.array(item, pa.int32()), pa.array(ids), pa.array(score)], names=["item", "doc_id", "score"])

    kept = counted.mapInArrow(run, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (doc_id, text) of each item (item_id, text): item_id, rank, doc_id, score.

    Fewer where fewer documents share a term with the item. Equal scores go by ascending doc_id. Every
    ITEM_BYTES of items take one pass over the documents.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_BYTES
    schema = f"item int, item_id {items.schema['item_id'].dataType.simpleString()}"
    out = spark.createDataFrame([], f"{schema}, rank int, doc_id long, score long").drop("item")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = ItemIndex.build([r["text"] and r["text"].encode() for r in own])
        if not len(index.terms):
            continue
        counted = materialize(count_terms(docs, index), "term_counts")
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(own)], schema)
        found = best_documents(counted, index, top).join(F.broadcast(names), "item")
        out = out.unionByName(found.select(*out.columns))
    return out


def ranked_search_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
