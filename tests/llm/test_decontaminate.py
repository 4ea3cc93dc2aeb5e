from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from batchgate.llm import decontaminate as dc


def edits_in_memory(item, text):
    """The fewest edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=9), st.lists(st.integers(0, 4), max_size=14))
def test_closest_equals_the_plain_recurrence(item, text):
    edits, first, last = dc.closest(np.array(item), np.array(text, np.int64))
    assert edits == edits_in_memory(item, text) == edits_in_memory(item, text[first:last])
    assert 0 <= first <= last <= len(text)


def test_recall_at_the_allowed_distance():
    """Items and texts made up for the test; as many words are changed, or missing at the beginning, as may be."""
    rnd = random.Random(6)
    new = lambda: f"n{rnd.randrange(10**9)}"
    items = [[f"w{rnd.randrange(10**6)}" for _ in range(rnd.randrange(15, 60))] for _ in range(400)]
    index = dc.Index(list(range(len(items))), [" ".join(item) for item in items])
    for missing in (False, True):
        texts = []
        for item in items:
            edits, passage = len(item) // 5, item.copy()
            for i in rnd.sample(range(len(item)), edits):
                passage[i] = new()
            passage = item[edits:] if missing else passage
            texts.append([*(new() for _ in range(rnd.randrange(40))), *passage, *(new() for _ in range(40))])
        near = {(i, i) for i, (item, text) in enumerate(zip(items, texts, strict=True)) if edits_in_memory(item, text) <= dc.EDITS * len(item)}
        found = {(text, item) for text, item, *_ in index.find([" ".join(t).encode() for t in texts])}
        assert len(near) == len(items) and found <= near and len(found) >= 0.99 * len(near)


def test_short_items_are_found_at_any_length():
    """Made-up items of 1 to 14 words: exact copies, and copies with as many words changed as may be, stand inside and at the ends of texts."""
    rnd = random.Random(9)
    new = lambda: f"n{rnd.randrange(10**9)}"
    items = [[f"w{rnd.randrange(10**6)}" for _ in range(1 + i % 14)] for i in range(700)]
    index = dc.Index(list(range(len(items))), [" ".join(item) for item in items])
    for changed in (False, True):
        texts = []
        for i, item in enumerate(items):
            passage = item.copy()
            for at in rnd.sample(range(len(item)), int(dc.EDITS * len(item)) if changed else 0):
                passage[at] = new()
            texts.append([*(new() for _ in range(20 * (i % 3 > 0))), *passage, *(new() for _ in range(20 * (i % 3 < 2)))])
        found = {(text, item) for text, item, *_ in index.find([" ".join(t).upper().encode() for t in texts])}
        for length in range(1, 15):
            own = {(i, i) for i, item in enumerate(items) if len(item) == length}
            assert own <= found, (length, changed)
        assert all(edits_in_memory(items[item], [w.lower() for w in texts[text]]) <= dc.EDITS * len(items[item]) for text, item in found)


def test_recall_and_clean_documents(spark):
    """Items and texts made up for the test; half of the planted passages have words changed, added or left out."""
    rnd = random.Random(4)
    common = [f"c{i}" for i in range(30)]
    word = lambda: rnd.choice(common) if rnd.random() < 0.4 else f"w{rnd.randrange(10**6)}"
    items = [(i, " ".join(word() for _ in range(rnd.randrange(15, 60)))) for i in range(60)]
    docs, planted = [], set()
    for d in range(400):
        text = [word() for _ in range(rnd.randrange(200))]
        if d % 2:
            item, passage = rnd.choice(items)
            passage = passage.upper().split() if d % 4 == 1 else passage.split()
            for _ in range(int(0.1 * len(passage)) if d % 4 == 3 else 0):
                i = rnd.randrange(len(passage))
                passage[i : i + 1] = rnd.choice([[], ["new"], ["new", passage[i]]])
            at = rnd.randrange(len(text) + 1)
            text[at:at] = passage
            planted.add((d, item))
        docs.append((d, " ".join(text), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (None, "a", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*items, (70, None), (71, ""), (1, items[1][1])], "item_id long, text string")
    for size in (dc.ITEMS, 25):
        found = {(r.doc_id, r.item_id) for r in dc.find_passages(table, benchmark, size).collect()}
        assert found <= planted and len(found) >= 0.95 * len(planted)
    left = dc.drop_contaminated(table, benchmark)
    assert left.columns == table.columns and left.count() == len(docs) - len({d for d, _ in found})
    assert dc.find_passages(table, benchmark.limit(0)).count() == 0
