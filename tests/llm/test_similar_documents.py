from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from batchgate.llm import similar_documents as sd


def groups_in_memory(rows):
    """The same groups by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^ \t-\r]+", text or "")]
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    part = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and part[i] != part[j]:
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    first = {p: min(rows[i][0] for i in range(len(rows)) if part[i] == p) for p in set(part)}
    return sorted((rows[i][0], len(sets[i]), first[part[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("leaders", [8, 0])
def test_equals_all_pairs(spark, monkeypatch, leaders):
    """Texts made up for the test: near copies of all degrees, boilerplate, repeats and short texts. Without leaders the lists alone must find all links."""
    if not leaders:
        monkeypatch.setattr(sd, "_follow", lambda batches: (b.select([1, 1]).rename_columns(["a", "b"]).slice(0, 0) for b in batches))
    rnd = random.Random(6)
    boilerplate = [f"b{i}" for i in range(25)]
    bases = [[f"w{rnd.randrange(3000)}" for _ in range(rnd.randrange(5, 90))] for _ in range(25)]
    texts = [None, "", " \n", "a", "A", "a b c", "a b  c", "a b c d e", "x " * 50, "x " * 70]
    for _ in range(260):
        w = list(rnd.choice(bases))
        for _ in range(rnd.randrange(4)):
            w[rnd.randrange(len(w))] = f"n{rnd.randrange(50)}"
        texts.append(" ".join(w + (boilerplate if rnd.random() < 0.3 else [])[: rnd.randrange(26)]))
    rows = [(i, t) for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    got = sd.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, got.collect())) == groups_in_memory(rows)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sd.similar_groups(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b", 1), (4, "a b", 2), (4, "c", 3), (5, "c", 4)], "doc_id long, text string, n long")
    got = sorted(map(tuple, sd.similar_groups(rows).collect()), key=repr)
    assert got == [(4, 1, 4), (4, 1, 4), (5, 1, 4), (None, 1, 4)]


def test_parity_maps_never_rule_out_a_similar_set():
    rng = np.random.default_rng(5)
    for size in (1, 4, 20, 150, 3000):
        own = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        others = []
        for share in (0, 0.05, 0.11, 0.2, 0.5):
            changed = int(share * size)
            others.append(np.unique(np.concatenate([own[changed:], rng.integers(0, 1 << 63, changed).astype(np.uint64)])))
        n = np.array([len(o) for o in others])
        maps = np.array([np.frombuffer(sd.parity_map(o), np.uint64) for o in [own, *others]])
        allowed = sd.may_be_similar(n, maps[1:], len(own), maps[0])
        assert all(a or not sd.similar(own, o) for a, o in zip(allowed, others, strict=True))
        if size == 150:
            assert not allowed[-1]


def test_leaders_do_not_miss_large_sets_at_the_very_limit():
    shingles = np.arange(1, 163, dtype=np.uint32)
    rows = [(1, 7, shingles[:146].tobytes()), (1, 3, shingles[16:].tobytes())]  # 130 of 162 are common
    batch = pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=["key", "class", "hashes"])
    (links,) = sd._follow(iter([batch]))
    assert links.to_pylist() == [{"a": 7, "b": 3}]  # the larger class first: to be compared in full


def test_two_components_get_one_link_however_many_classes_are_similar(spark):
    sets = [(i, np.sort(np.append(np.arange(40), 100 + i)).astype(np.uint64).tobytes()) for i in range(12)]
    parts = [(i, i // 6 * 6) for i in range(12)]
    links = sd._links_across(spark.createDataFrame(sets, "class long, hashes binary"), spark.createDataFrame(parts, "node long, component long"))
    assert [tuple(r) for r in links.collect()] == [(0, 6)]
