"""Commit decisions when pending batches share ids with each other.

The ids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from batchgate.plans.ingest import decide_commits, store_offenders

ORD = "batch_id long, ord struct<submitted_at:timestamp,batch_id:long>"


def _candidates(spark, ids):
    base = dt.datetime(2026, 1, 1)
    rows = [(b, (base + dt.timedelta(hours=i), b)) for i, b in enumerate(ids)]
    return spark.createDataFrame(rows, ORD)


def _decide(spark, order, holdings):
    keys = spark.createDataFrame(
        [(b, k) for b, ks in holdings.items() for k in ks], "batch_id long, normalized_id string"
    )
    out = decide_commits(_candidates(spark, order), keys)
    return {r["batch_id"]: r["committed"] for r in out.collect()}


def _greedy(order, holdings):
    taken, out = set(), {}
    for b in order:
        ks = set(holdings.get(b, ()))
        out[b] = not (ks & taken)
        if out[b]:
            taken |= ks
    return out


def test_a_chain_of_shared_ids_alternates(spark):
    order = [1, 2, 3, 4, 5]
    holdings = {1: ["a"], 2: ["a", "b"], 3: ["b", "c"], 4: ["c"], 5: []}
    got = _decide(spark, order, holdings)
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}
    assert got == _greedy(order, holdings)


def test_submission_order_not_batch_id_decides(spark):
    order = [9, 3, 7]
    holdings = {9: ["k"], 3: ["k", "m"], 7: ["m"]}
    got = _decide(spark, order, holdings)
    assert got == _greedy(order, holdings) == {9: True, 3: False, 7: True}


def test_many_holders_of_one_key(spark):
    order = list(range(1, 13))
    holdings = {b: ["hot"] + ([f"own{b}"] if b % 3 else []) for b in order}
    holdings[4] = ["own4"]
    got = _decide(spark, order, holdings)
    assert got == _greedy(order, holdings)


def test_growing_store_checks(spark):
    manifest = spark.createDataFrame(
        [
            (1, "x∆1"),
            (2, "xΔ1"),
            (3, "x∆1"),
            (3, "x∆1"),
            (4, "new"),
            (4, "NA"),
        ],
        "batch_id long, experiment_id string",
    )
    order = _candidates(spark, [1, 2, 3, 4])
    stored = spark.createDataFrame([("old",)], "experiment_id string")
    committed = spark.createDataFrame(
        [("x∆1", "xΔ1", (dt.datetime(2026, 1, 1), 1))],
        "experiment_id string, normalized_id string, c_ord struct<submitted_at:timestamp,batch_id:long>",
    )
    keys = spark.createDataFrame(
        [("x∆1", "xΔ1"), ("xΔ1", "xΔ1"), ("new", "new"), ("old", "old")],
        "experiment_id string, normalized_id string",
    )
    found = store_offenders(manifest, order, stored, committed, keys)
    new_ids = sorted((r[0], r[1]) for r in found["check_new_ids"].collect())
    ambiguous = sorted((r[0], r[1]) for r in found["check_ambiguous_ids"].collect())
    assert new_ids == [(3, "x∆1"), (3, "x∆1")]
    assert ambiguous == [(2, "xΔ1")]
