"""Removes passages that also occur in an earlier document, exactly.

Every window of 13 consecutive words is compared with every other one. A window
belongs to the bucket of its minimiser, the smallest hash of its three-word runs.
Neighbouring windows mostly share their minimiser, so they travel together as one
string of words (a super-k-mer) instead of 13 words each. Each bucket sorts its
windows, checks equal hashes word for word, and reports the windows of which an
earlier document holds a copy.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import partitions, read, read_parts, text_key
from batchgate.llm.words import Block, blocks, ngrams, texts_of

WINDOW = 13
RUN = 3
PARTS = 4  # a bucket is sorted in so many parts, one after another, to save memory

_PACKED = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()), ("part", pa.int8()), ("words", pa.binary())])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def super_kmers(block: Block, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word (exclusive) and minimiser of each string of windows that share one."""
    least = sliding_min(ngrams(block.hashes(), run), window - run + 1)
    count = len(least)
    if len(block.start) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    whole = block.text[:count] == block.text[window - 1 :]
    opens = whole.copy()
    opens[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
    closes = whole.copy()
    closes[:-1] &= ~whole[1:] | (least[1:] != least[:-1])
    first = np.flatnonzero(opens)
    return first, np.flatnonzero(closes) + window, least[first]


def _pack(buckets: int, window: int, run: int):
    """Documents to one compressed message of super-k-mers for each block and bucket."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = Block(texts_of(batch))
            first, last, least = super_kmers(block, window, run)
            if not len(first):
                continue
            bucket = (least >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            first, last, least, bucket = first[order], last[order], least[order], bucket[order].astype(np.int64)
            joined, at = block.plain()
            strings = [joined[a:b] for a, b in zip(at[first].tolist(), (at[last] - 1).tolist(), strict=True)]
            text = block.text[first]
            ids, keys = (np.asarray(batch.column(c))[text] for c in ("doc_id", "text_key"))
            table = pa.record_batch(
                [pa.array(ids), pa.array(keys), pa.array((first - block.first[text]).astype(np.int32)), pa.array((least % np.uint64(PARTS)).astype(np.int8)), pa.array(strings, pa.binary())],
                schema=_PACKED,
            )
            edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
            messages = []
            for a, b in itertools.pairwise(edges.tolist()):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, _PACKED, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as writer:
                    writer.write_batch(table.slice(a, b - a))
                messages.append(sink.getvalue().to_pybytes())
            yield pa.record_batch([pa.array(bucket[edges[:-1]]), pa.array(messages, pa.binary())], names=["bucket", "packed"])

    return pack


def equal_windows(block: Block, begin: np.ndarray, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorts windows so that equal ones are neighbours: their order, and which of them open a group.

    Windows with the same hash are compared byte by byte.
    """
    order = np.argsort(hashes, kind="stable")
    same = np.concatenate([[False], hashes[order][1:] == hashes[order][:-1]])
    later = np.flatnonzero(same)
    a, b = (block.start[begin[order[later - k]]] for k in (0, 1))
    size, other = (block.end[begin[order[later - k]] + window - 1] - s for k, s in ((0, a), (1, b)))
    equal = size == other
    # eight bytes at a time; the last eight may overlap those before
    view = np.ndarray(len(block.data) - 7, "<u8", block.data, strides=(1,))
    steps, left = 0, np.flatnonzero(equal)
    while len(left):
        at = np.minimum(steps, size[left] - 8)
        equal[left[view[a[left] + at] != view[b[left] + at]]] = False
        steps += 8
        left = left[equal[left] & (size[left] > steps)]
    if not equal.all():  # different windows with one hash: let their bytes decide
        names: dict[bytes, int] = {}
        exact = np.array([names.setdefault(block.data[block.start[i] : block.end[i + window - 1]].tobytes(), len(names)) for i in begin.tolist()])
        order = np.argsort(exact, kind="stable")
        return order, np.concatenate([[True], exact[order][1:] != exact[order][:-1]])
    return order, ~same


def _repeats(packed: pa.Table, window: int) -> pa.RecordBatch:
    """The word ranges of one bucket of which an earlier document has a copy."""
    block = Block(packed["words"].to_pylist())
    hashes = ngrams(block.hashes(), window)
    begin = np.flatnonzero(block.text[: len(hashes)] == block.text[window - 1 :])
    order, opens = equal_windows(block, begin, hashes[begin], window)
    text = block.text[begin]
    ids = packed["doc_id"].to_numpy()[text]
    groups = np.flatnonzero(opens)
    earliest = np.repeat(np.minimum.reduceat(ids[order], groups), np.diff(np.append(groups, len(order))))
    later = np.zeros(len(begin), bool)
    later[order] = ids[order] > earliest
    hit = np.flatnonzero(later)
    opens_span = (np.diff(hit, prepend=-2) != 1) | (np.diff(text[hit], prepend=-1) != 0)
    a, b = hit[opens_span], hit[np.append(opens_span[1:], True)[: len(hit)]]
    place = packed["first"].to_numpy()[text] + begin - block.first[text]
    return pa.record_batch(
        [pa.array(ids[a]), pa.array(packed["text_key"].to_numpy()[text[a]]), pa.array(place[a].astype(np.int32)), pa.array((place[b] + window).astype(np.int32))],
        names=["doc_id", "text_key", "first", "last"],
    )


def repeated_spans(docs: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """Word ranges (first to last, exclusive) covered by windows that an earlier document also holds.

    Returns doc_id, text_key, first, last; ranges of one document may overlap. Rows
    without a doc_id or text take no part. Rows that share a doc_id never
    count as earlier than each other.
    """
    spark = docs.sparkSession
    buckets = 2 * partitions(spark)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((b, m) for batch in batches for b, m in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
        for _, messages in itertools.groupby(rows, lambda row: row[0]):
            for own in read_parts([m for _, m in messages], PARTS, lambda table: table["part"]):
                if len(own):
                    yield _repeats(own, window)

    return (
        docs.where("doc_id is not null and text is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
        .mapInArrow(_pack(buckets, window, run), "bucket long, packed binary")
        .repartition(partitions(spark), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare, "doc_id long, text_key long, first int, last int")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the ranges of ``_spans`` out of the texts and counts words."""
    for batch in blocks(batches):
        texts = texts_of(batch)
        block = Block(texts)
        words, removed = np.diff(block.first), np.zeros(len(texts), np.int64)
        for i, spans in enumerate(batch.column(batch.schema.get_field_index("_spans")).to_pylist()):
            if not spans:
                continue
            covered = np.zeros(words[i] + 1, np.int32)
            np.add.at(covered, [s["first"] for s in spans], 1)
            np.add.at(covered, [s["last"] for s in spans], -1)
            gone = np.cumsum(covered)[:-1] > 0
            removed[i] = gone.sum()
            # a word goes with the white space behind it; what precedes the first word stays
            edges = np.concatenate([[0], block.start[block.first[i] : block.first[i + 1]] - block.offset[i], [len(texts[i])]])
            keep = np.concatenate([[False, True], ~gone, [False]])
            runs = edges[np.flatnonzero(keep[1:] != keep[:-1])].tolist()
            texts[i] = b"".join(texts[i][a:b] for a, b in zip(runs[0::2], runs[1::2], strict=True))
        at = batch.schema.get_field_index("text")
        batch = batch.drop_columns(["_spans"]).set_column(at, "text", pa.array(texts, pa.binary()).cast(pa.string()))
        yield pa.record_batch([*batch.columns, pa.array(words), pa.array(removed)], names=[*batch.schema.names, "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words that a window shared with an earlier document covers.

    Returns all columns of ``docs`` with the text that is left (and its white space), and n_words
    and n_removed, which replace columns of these names. A null text counts as empty; texts
    without words stay as they are, and so does a row without a doc_id.
    """
    docs = docs.drop("n_words", "n_removed")
    found = repeated_spans(docs, window).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_spans")
    own = (docs["doc_id"] == found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"])
    schema = docs.selectExpr("*", "bigint(0) as n_words", "bigint(0) as n_removed").schema
    return docs.join(found, own, "left").select(*docs.columns, "_spans").mapInArrow(_cut, schema)


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the words left."""
    kept = remove_repeated_passages(read(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
