"""Finds license notices in documents, word for word or slightly changed.

Texts are cut into overlapping windows as long as the notices. A window and a notice
become candidates when a band of their MinHash values agrees; then the notice's
five-word shingles are looked up exactly in the window and one step of words on both
sides of it, so that a notice starting between two windows is there as a whole.

With BANDS bands of one value each, a window that shares a part ``s`` of all distinct
shingles with a notice is found with probability 1 - (1 - s) ** BANDS. Windows start
every eighth of a notice's length, so one of them shares 0.6 at least with a notice
that keeps 0.8 of its shingles: it is found with a probability above 0.9999.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import read

SHINGLE = 5
CONTAINED = 0.8
BANDS = 12

# License notices as they are published, by their usual short names.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "Apache-2.0 warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "MIT": "Released under the MIT License",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    'files (the "Software"), to deal in the Software without restriction',
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0 notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation does not matter in notices."""
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")


def _shingles(words: Column, size: int = SHINGLE) -> Column:
    """A hash of every ``size`` words; empty for shorter texts."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<bigint>"))


def _least(shingles: Column, band: int) -> Column:
    return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(band))))


def _bands(shingles: Column) -> Column:
    """MinHash values, each with its band's number."""
    return F.array(*(F.struct(F.lit(b).alias("band"), _least(shingles, b).alias("least")) for b in range(BANDS)))


def marks(notices: dict[str, str], size: int = SHINGLE, contained: float = CONTAINED) -> list[str]:
    """Words of which every text holding enough of a notice has at least one.

    For each notice, words are added until its shingles without any of them are too few to reach ``contained``.
    """
    import re

    chosen: list[str] = []
    for notice in notices.values():
        words = re.findall(r"[^\W_]+", notice.lower())
        shingles = [set(words[i : i + size]) for i in range(len(words) - size + 1)]
        for word in sorted(set(words), key=lambda w: (w not in chosen, -len(w), w)):
            if sum(s.isdisjoint(chosen) for s in shingles) < math.ceil(contained * len(shingles)):
                break
            chosen.append(word)
    return sorted(set(chosen))


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Where documents hold a notice: doc_id, license, first_word (from 0), contained (share of its shingles).

    Each notice has five words at least. first_word is where the notice starts, or would start
    if its first words were not changed. The best place of each notice is reported once per
    document row; of equally good ones the first. Rows with a null text give nothing.
    """
    spark = docs.sparkSession
    wanted = spark.createDataFrame(list(notices.items()), "license string, notice string")
    wanted = wanted.select("license", _words(F.col("notice")).alias("w")).select("license", F.size("w").alias("length"), F.array_distinct(_shingles(F.col("w"))).alias("own"))
    lengths = sorted({r["length"] for r in wanted.select("length").distinct().collect()})
    banded = wanted.select("*", F.inline(_bands(F.col("own"))))

    lowered = F.lower("text")
    maybe = docs.where(" or ".join(f"contains(lower(text), '{m}')" for m in marks(notices)))
    # one row per window; explode keeps the words and shingles from being computed again for each
    texts = maybe.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(F.array(_words(lowered))).alias("w"))
    texts = texts.select("doc_id", "text_key", F.explode(F.array(_shingles(F.col("w")))).alias("h"))
    steps = F.array(*(F.struct(F.lit(n).alias("length"), F.lit(max(1, n // 8)).alias("step")) for n in lengths))
    last = F.greatest(F.size("h") - 1, F.lit(0))
    # the shingles from a word on to the end of the window, or ``more`` words after it
    stretch = lambda begin, more: F.slice("h", begin + 1, F.col("first_word") + F.col("length") - (SHINGLE - 1) + more - begin)
    windows = (
        texts.where(F.size("h") > 0)
        .select("*", F.inline(steps))
        .select("*", F.explode(F.sequence(F.lit(0), last, F.col("step"))).alias("first_word"))
        .withColumn("begin", F.greatest(F.col("first_word") - F.col("step"), F.lit(0)))
        .select("doc_id", "text_key", "length", "begin", stretch(F.col("first_word"), F.lit(0)).alias("own_h"), stretch(F.col("begin"), F.col("step")).alias("near"))
    )
    found = windows.select("*", F.inline(_bands(F.col("own_h")))).join(F.broadcast(banded), ["length", "band", "least"])
    kept = F.array_intersect("own", "near")
    best = found.withColumn("contained", F.size(kept) / F.size("own")).where(F.col("contained") >= CONTAINED)
    ahead = F.array_position("near", kept[0]) - F.array_position("own", kept[0])
    best = best.withColumn("first_word", F.greatest(F.col("begin") + ahead, F.lit(0)))
    order = F.struct("contained", -F.col("first_word"))
    return (
        best.groupBy("doc_id", "text_key", "license")
        .agg(F.max(order).alias("best"))
        .select("doc_id", "license", (-F.col("best.col2")).alias("first_word"), F.col("best.contained").alias("contained"))
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices in all documents."""
    return find_notices(read(spark, sf_dir, "documents"))
