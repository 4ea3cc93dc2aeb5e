"""Packs tokenized documents into training sequences of a fixed size.

The packing is planned on the histogram of piece lengths, which has at most as many
entries as a sequence has tokens, however many documents there are. Best-fit
decreasing fills the sequences with lengths, not documents; a document's piece then
takes the planned slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.llm.tables import materialize, read
from batchgate.llm.vocabulary import tokenizer_json, word_ids
from batchgate.llm.words import Block, blocks, texts_of

SEQUENCE = 2048
DOCUMENT_END = 0
# Ranks within a length are counted in this many parts, and matched with slots in
# steps of so many ranks, so that one very common length is spread over tasks.
PARTS = 256
STEP = 4096

def tokenize_pieces(docs: DataFrame, definition: str, size: int = SEQUENCE, end: int = DOCUMENT_END) -> DataFrame:
    """The ids of each document and its end token, cut into pieces of at most ``size``.

    Returns doc_id, piece (from 0), start (ids before it), length, ids_crc32 and ids
    (little-endian unsigned 32-bit). A null text is an empty document: one end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
    last = end.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(shared.value)
        for batch in blocks(batches):
            found, at = known.encode(Block(texts_of(batch)))
            data, at = found.astype("<u4").tobytes(), (4 * at).tolist()
            rows = []
            for doc, a, b in zip(batch.column(0).to_pylist(), at[:-1], at[1:], strict=True):
                ids = data[a:b] + last
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    cut = ids[at : at + 4 * size]
                    rows.append((doc, piece, at // 4, len(cut) // 4, zlib.crc32(cut), cut))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    )


def plan_slots(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns runs (length, first rank, count, first sequence, offset): the pieces of
    that length with these ranks go one each into consecutive sequences, at the offset.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # by space left: first sequence, count
    spaces: list[int] = []  # its keys, sorted
    slots, sequences = [], 0

    def leave(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in runs:
                insort(spaces, space)
            runs.setdefault(space, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                count = -(-left // (size // length))
                leave(size, sequences, count)
                sequences += count
                continue
            space = spaces[at]
            first, count = runs[space].pop()
            if not runs[space]:
                del runs[space], spaces[at]
            taken = min(count, left)
            slots.append((length, rank, taken, first, size - space))
            leave(space - length, first, taken)
            leave(space, first + taken, count - taken)
            rank, left = rank + taken, left - taken
    return slots


def take_slots(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Adds each piece's sequence_id and offset; ``pieces`` must be a stored table with a length column.

    A column ids is carried along and decides nothing.

    Ranks are counted within (length, part) and then shifted by the sizes of the
    parts before, so no task ever holds all pieces of one length.
    """
    spark = pieces.sparkSession
    order = [c for c in pieces.columns if c != "ids"]
    parted = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    counts = parted.groupBy("length", "part").count()
    by_length = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(by_length), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(histogram, size), "slot_length long, first_rank long, count long, first_sequence long, offset long")
    last_rank = F.col("first_rank") + F.col("count") - 1
    slots = slots.withColumn("step", F.explode(F.sequence(F.floor(F.col("first_rank") / STEP), F.floor(last_rank / STEP))))
    own = Window.partitionBy("length", "part").orderBy(*order)
    ranked = (
        parted.withColumn("own_rank", F.row_number().over(own) - 1)
        .join(before, ["length", "part"])
        .withColumn("rank", F.col("own_rank") + F.col("before"))
    )
    in_slot = (
        (F.col("length") == F.col("slot_length"))
        & (F.floor(F.col("rank") / STEP) == F.col("step"))
        & F.col("rank").between(F.col("first_rank"), last_rank)
    )
    sequence = F.col("first_sequence") + F.col("rank") - F.col("first_rank")
    return ranked.join(slots, in_slot).select(*pieces.columns, sequence.alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, definition: str, size: int = SEQUENCE, end: int = DOCUMENT_END) -> DataFrame:
    """Every piece of each document with its ids and its place: the columns of ``tokenize_pieces``, sequence_id and offset.

    Only documents longer than ``size`` are cut. The offsets of a sequence have no gaps.
    """
    return take_slots(materialize(tokenize_pieces(docs, definition, size, end), "pieces"), size)


def assemble_sequences(docs: DataFrame, packed: DataFrame, definition: str, size: int = SEQUENCE, end: int = DOCUMENT_END) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens and ids (little-endian unsigned 32-bit).

    ``packed`` is what ``pack_documents`` returned for the same documents; without its ids, they are made again.
    """
    if "ids" not in packed.columns:
        key = ["doc_id", "piece", "length", "ids_crc32"]
        ids = tokenize_pieces(docs, definition, size, end).groupBy(*key).agg(F.first("ids").alias("ids"))
        packed = packed.join(ids, [packed[k].eqNullSafe(ids[k]) for k in key]).select(*(packed[c] for c in packed.columns), "ids")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    whole = packed.groupBy("sequence_id").agg(parts, F.sum("length").alias("n_tokens"))
    return whole.select("sequence_id", "n_tokens", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packing of all documents into sequences of 2048 tokens; checksums stand for the ids."""
    return pack_documents(read(spark, sf_dir, "documents"), tokenizer_json("word_bpe_49k.json")).drop("ids")
