"""Counts the tokens of each document as a byte-level BPE tokenizer gives them.

The tokenizer first splits a text into pre-tokens and then merges bytes within each.
Most pre-tokens of running text are entries of the vocabulary. Which entries come
out as exactly one token is proved once, by encoding them all; these pre-tokens
count as one without any merging, and only the others go through the merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import read
from batchgate.llm.vocabulary import Encoded, load, tokenizer_json
from batchgate.llm.words import blocks

# How byte-level BPE splits texts; \s here must not hold the separators 28 to 31.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
LIMIT = 512


def whole_tokens(tokenizer) -> frozenset[str]:
    """The vocabulary's strings that encode, alone, as exactly one token."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for i, (s, e) in enumerate(zip(strings, encoded, strict=True)) if e.ids == [i] and s not in special)


@lru_cache(maxsize=2)
def _counter(definition: str):
    """Counts the tokens of a list of texts; built once per worker."""
    tokenizer = load(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    whole, merged = whole_tokens(tokenizer), Encoded(tokenizer, len)
    split = regex.compile(PRE_TOKEN).findall

    def count(texts: list[str | None]) -> list[int]:
        out, rest, unknown = [], [], set()
        for text in texts:
            if text and any(s in text for s in special):  # the library cuts these out before it splits
                out.append(len(tokenizer.encode(text, add_special_tokens=False).ids))
                rest.append(())
                continue
            found = split(text or "")
            others = [p for p in found if p not in whole]
            out.append(len(found) - len(others))
            rest.append(others)
            unknown.update(others)
        merged.learn(unknown)
        return [n + sum(map(merged.__getitem__, others)) for n, others in zip(out, rest, strict=True)]

    return count


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each row's text; a null text counts as empty.

    ``definition`` is the text of the tokenizer's JSON file. Special strings inside
    texts count as the library counts them by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value)
        for batch in blocks(batches):
            counts = np.array(count(batch.column(2).to_pylist()), np.int64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    ).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a 512-token context."""
    counts = count_tokens(read(spark, sf_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
