from __future__ import annotations

import zlib

import corpus_pipeline
from batchgate.llm.tables import materialize
from datasets import data_dir


def test_stages_keep_the_columns_and_take_effect(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        if name != "packing":
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[1] < counts[0] and counts[2] < counts[1] and counts[3] == counts[2] and counts[4] < counts[3]
    assert docs.where("piece = 0").count() == counts[4]
    rows = docs.collect()  # the tokens themselves are there, not only their places
    assert rows and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
