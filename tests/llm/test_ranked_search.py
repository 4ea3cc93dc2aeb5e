from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from batchgate.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return Counter(TERM.findall(lower))


def one_by_one(docs, items, top):
    """Scores every document for every item, straight from the formula."""
    docs = [(i, terms(t)) for i, t in docs if i is not None]
    with_terms = [c for _, c in docs if c]
    n, total = len(with_terms), sum(c.total() for c in with_terms)
    out = []
    for item_id, text in dict.fromkeys(items):
        scores = []
        for doc_id, counts in docs:
            norm = 75 + 25 * counts.total() * n // max(1, total)
            score = 0
            for term, times in terms(text).items():
                if tf := counts[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in with_terms) + 1)))
                    score += times * weight * (10**9 * tf // (1000 * tf + 12 * norm))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("item_bytes", [ranked_search.ITEM_BYTES, 60])
def test_equals_scoring_one_by_one(spark, monkeypatch, item_bytes):
    """Made-up texts with ties, repeated rows, nulls, one very long text and items read in several passes."""
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    rnd = random.Random(3)
    words = ["Über", "über", "to", "TO", "x1", "rare", "été", "a_b", "so-so", " ", "Δ", "end."]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 12)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, ".,;"), (None, "rare rare"), *docs[:3], (500, "to rare " * 200_000)]
    items = [(i, " ".join(rnd.choices(words, k=5))) for i in range(9)] + [(20, None), (21, "unheard"), (None, "rare"), (3, "x1 x1 to"), (3, "x1 x1 to")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as n", "3 as item").repartition(5)
    items_df = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' as rank")
    got = ranked_search.rank_documents(docs_df, items_df, top=7)
    assert sorted(map(tuple, got.collect()), key=repr) == one_by_one(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, items).count() == 1
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
