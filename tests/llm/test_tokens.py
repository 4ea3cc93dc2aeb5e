from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchgate.llm import packing, token_counts
from batchgate.llm.vocabulary import load, tokenizer_json, word_ids
from batchgate.llm.words import Block

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD = [None, "", " ", "a", "it's  the\n\n end", "x<|endoftext|>y <|startoftext|>", "é é 漢字 \x1c\x85  ǅ", "ab " * 3000, "0123 !!! ...", "\U0001f600 it'S"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=30), max_size=5))
def test_counts_equal_the_library(texts):
    definition = tokenizer_json(BYTE_BPE)
    expected = [len(load(definition).encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts._counter(definition)(texts) == expected


def test_every_character_splits_as_in_the_library():
    definition = tokenizer_json(BYTE_BPE)
    texts = [f"a{chr(c)} {chr(c)}{chr(c)}1{chr(c)}!" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    expected = [len(e.ids) for e in load(definition).encode_batch(texts, add_special_tokens=False)]
    got = token_counts._counter(definition)(texts)
    assert [t for t, a, b in zip(texts, got, expected, strict=True) if a != b] == []


def test_count_tokens(spark):
    definition = tokenizer_json(BYTE_BPE)
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(None, "a b", "x"), (1, "", "y")]
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), definition).collect()
    encode = load(definition).encode
    assert sorted(map(tuple, got), key=repr) == sorted(((i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows), key=repr)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=30) | st.text("aZéß×÷.,!?' \n1;İ-\u0301", max_size=12), max_size=5))
def test_word_ids_equal_the_library(texts):
    definition = tokenizer_json(WORD_BPE)
    ids, at = word_ids(definition).encode(Block([t.encode() for t in texts]))
    expected = [load(definition).encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == expected


@pytest.mark.parametrize("seed", range(4))
def test_plan_is_gapless_and_tight(seed):
    rnd = random.Random(seed)
    histogram = {rnd.randrange(1, 101): rnd.randrange(1, 500) for _ in range(rnd.choice([1, 5, 60]))}
    filled, ranks = defaultdict(int), defaultdict(int)
    pieces = defaultdict(list)
    for length, rank, count, first, offset in packing.plan_slots(histogram, 100):
        assert rank == ranks[length]
        ranks[length] += count
        for s in range(first, first + count):
            pieces[s].append((offset, length))
    assert ranks == histogram
    for own in pieces.values():
        for offset, length in sorted(own):
            assert offset == filled[id(own)]
            filled[id(own)] += length
        assert filled[id(own)] <= 100
    total = sum(n * c for n, c in histogram.items())
    assert len(pieces) <= 11 / 9 * -(-total // 100) + 1 or min(histogram) > 33


def test_packed_sequences_hold_every_document(spark):
    rnd = random.Random(5)
    definition = tokenizer_json(WORD_BPE)
    texts = ODD + [" ".join(rnd.choice(["the", "Wörter", "x9", "abcdefg"]) for _ in range(rnd.randrange(90))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, "a"), (None, "b")], "doc_id long, text string").repartition(3)
    packed = packing.pack_documents(docs, definition, 64).cache()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.assemble_sequences(docs, packed, definition, 64).collect()}
    assert max(map(len, whole.values())) <= 64
    out = defaultdict(list)
    for r in packed.collect():
        if r.doc_id not in (None, 3):
            out[r.doc_id].append((r.piece, r.start, whole[r.sequence_id][r.offset : r.offset + r.length].tolist()))
    encode = load(definition).encode
    for i, text in enumerate(texts):
        if i != 3:
            assert sum((ids for _, _, ids in sorted(out[i])), []) == [*encode(text or "", add_special_tokens=False).ids, 0]
    assert sum(map(len, whole.values())) == packed.agg({"length": "sum"}).first()[0]
    again = packing.assemble_sequences(docs, packed.drop("ids"), definition, 64).collect()
    assert {r.sequence_id: r.ids for r in again} == {k: v.tobytes() for k, v in whole.items()}


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json(WORD_BPE)).count() == 0
