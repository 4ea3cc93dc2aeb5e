from __future__ import annotations

import hashlib
import random
import re

from batchgate.llm import repeated_passages as rp

WORD = re.compile(r"[^ \t-\r]+")


def brute_force(rows, window=13):
    """The same result by comparing word tuples in memory."""
    first = {}
    for doc, text in rows:
        w = WORD.findall(text or "")
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        w = WORD.findall(text or "")
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < doc:
                gone.update(range(i, i + window))
        left = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_rows(seed=3):
    """Texts made up for the test, with shared passages, repeats, odd white space and empty texts."""
    rnd = random.Random(seed)
    words = ["a", "bé", "c.", "Dd", "漢字", "ee", "f g", "zz"]
    passages = [[rnd.choice(words) + str(rnd.randrange(40)) for _ in range(n)] for n in (12, 13, 14, 60)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "la " * 40), (5, "la " * 30), (5, "la " * 14)]
    for i in range(6, 60):
        text = [rnd.choice(words) + str(rnd.randrange(1000)) for _ in range(rnd.randrange(50))]
        for _ in range(rnd.randrange(3)):
            at = rnd.randrange(len(text) + 1)
            text[at:at] = rnd.choice(passages)
        rows.append((i % 50, rnd.choice(["", " ", "\n"]) + "".join(w + rnd.choice([" ", "\n", " \t "]) for w in text)))
    return rows


def run(spark, rows):
    rp_rows = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    rp_rows.createOrReplaceTempView("documents_made_up")
    kept = rp.remove_repeated_passages(rp_rows).collect()
    digest = [hashlib.sha256(" ".join(WORD.findall(r.text or "")).encode()).hexdigest() for r in kept]
    return sorted(((r.doc_id, r.n_words, r.n_removed, d) for r, d in zip(kept, digest, strict=True)), key=repr), kept


def test_equals_brute_force(spark):
    rows = made_up_rows()
    got, kept = run(spark, rows)
    assert got == brute_force(rows)
    whole = {(d, t) for d, t in rows}
    assert all((r.doc_id, r.text) in whole for r in kept if not r.n_removed and r.text)


def test_equal_hashes_are_told_apart(spark, monkeypatch):
    import numpy as np

    block = rp.Block([b"a b c d e f g h", b"a b c d e f g i", b"a b c d e f g h", b"a b c d e f g i"])
    begin = np.array([0, 8, 16, 24])
    order, opens = rp.equal_windows(block, begin, np.zeros(4, np.uint64), 8)
    assert opens.sum() == 2 and {tuple(sorted(order[:2])), tuple(sorted(order[2:]))} == {(0, 2), (1, 3)}


def test_empty_table_and_missing_ids(spark):
    assert run(spark, [])[0] == []
    text = " ".join(map(str, range(20)))
    _, kept = run(spark, [(None, text), (None, text), (1, text)])
    assert [r.n_removed for r in kept] == [0, 0, 0]
