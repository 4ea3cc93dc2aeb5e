from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchgate.llm import hard_negatives as H


def one_by_one(rows, is_anchor, positives, negatives):
    """Scores every row for every anchor."""
    rows = [(i, g, [*v, 0, 0, 0][:3]) for i, g, v in rows if i is not None and g is not None and v is not None and None not in v]
    out = []
    for a, label, v in (r for r in rows if is_anchor(r[0])):
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, g) for i, g, w in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            near = [(n, t) for t, n, g in scored if g != label and 30 * -s <= 100 * -t <= 90 * -s]
            out += [(a, p, rank, n, -s, -t) for rank, (n, t) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("most", [H.ANCHORS, 10])
def test_equals_scoring_one_by_one(spark, most):
    """Made-up vectors in clusters, with ties, a very common one, short ones and nulls."""
    rnd = random.Random(4)
    centres = [(90, 0, 0), (0, 80, 10), (-50, -50, 60), (70, 60, 0)]
    rows = [(i, rnd.randrange(3), [c + rnd.randint(-9, 9) for c in rnd.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, i % 3, [70, 20, 1]) for i in range(150)]
    rows += [(2000, 1, [50]), (2001, 2, []), (2002, None, [1, 2, 3]), (2003, 1, None), (2004, 0, [1, None, 3]), (None, 1, [9, 9, 9]), (2010, 7, [9, 9, 9])]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<int>").selectExpr("*", "1 as block", "2 as score")
    got = H.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, 3, 4, block_rows=40, most_anchors=most)
    assert sorted(map(tuple, got.collect())) == one_by_one(rows, lambda i: i % 10 == 0, 3, 4)


def test_windows_skip_blocks_that_cannot_hold_their_scores(spark):
    """Two clusters made up for the test: scores between the clusters are below every window."""
    rows = [(i, i % 2, [100 + i % 5, 0] if i < 200 else [0, 100 + i % 5]) for i in range(400)]
    blocks = H.store_blocks(spark.createDataFrame(rows, "vec_id long, label int, vector array<int>"), 50)
    anchors = next(H.anchor_groups(blocks, F.col("vec_id") == 10, 9))
    anchors.low, anchors.high = np.array([[5000]]), np.array([[12000]])
    chosen = {r["block"] for r in H.chosen_blocks(blocks, anchors).collect()}
    holding = {r["block"] for r in blocks.rows.where("vec_id < 200").select("block").distinct().collect()}
    assert holding <= chosen and len(chosen) < blocks.zones.count()
    plan = H.find_negatives(blocks, anchors, 5)._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
    places = [p.tobytes() for p in H.curve_place(cells, bits)]
    assert len(set(places)) == len(cells)
    path = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_large_numbers_stay_exact():
    a, b = np.array([[2**30 + 1, 3]]), np.array([[2**30 + 1, 5]])
    assert H.inner(a, b)[0, 0] == (2**30 + 1) ** 2 + 15


def test_empty_tables_and_odd_components(spark):
    rows = spark.createDataFrame([(1, 1, [0.5, -0.001]), (2, 1, [float("nan"), 1.0]), (3, 1, [float("-inf")]), (4, 1, None), (5, 1, [None, 1.0])], "vec_id long, label int, e array<float>")
    whole = rows.select("vec_id", "label", H.whole_numbers(F.col("e")).alias("vector"))
    assert [r["vector"] for r in whole.orderBy("vec_id").collect()] == [[128, -1], None, None, None, None]
    assert H.mine_hard_negatives(whole, F.col("vec_id") > 0).count() == 0
    assert H.mine_hard_negatives(whole.limit(0), F.col("vec_id") > 0).count() == 0
