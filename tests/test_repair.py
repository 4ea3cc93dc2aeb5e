"""Repairing a store: canonical ids in a new version, and taking an ingest out again.

The ids and numbers in the small stores are made up for the test.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchgate.operators.checks import check_new_ids
from batchgate.plans import jobs
from batchgate.plans import repair as R
from batchgate.schemas import DE_RESULTS_SCHEMA, DELTA_VARIANTS, EXPERIMENTS_SCHEMA, INGEST_LOG_SCHEMA
from batchgate.sources import store as S
from compare import diff, spark_rows
from datasets import data_dir


def canonical(text):
    for variant in DELTA_VARIANTS:
        text = text and text.replace(variant, "Δ")
    return text


def small_store(spark, root, experiments, results, log):
    rows = [(*e, *[None] * (len(EXPERIMENTS_SCHEMA) - len(e))) for e in experiments]
    return S.Store(
        spark,
        root,
        {
            "experiments": spark.createDataFrame(rows, EXPERIMENTS_SCHEMA),
            "de_results": spark.createDataFrame(results, DE_RESULTS_SCHEMA),
            "ingest_log": spark.createDataFrame(log, INGEST_LOG_SCHEMA),
        },
    )


@pytest.fixture
def store(spark, scratch):
    return small_store(
        spark,
        f"{scratch}/store",
        [("a∆1", "label ∆"), ("b∆", "x"), ("bΔ", "𝚫 y"), ("c", None), ("𝞓z", "")],
        [("G1", "a∆1", 1.0, None), ("G2", "a∆1", float("inf"), 0.5), ("G1", "b∆", 2.0, 0.1), ("G1", "orphan𝛥", 3.0, 0.2)],
        [(1, 2, 3, 0, "c;𝞓z"), (2, 2, 3, 0, "a∆1;b∆"), (3, 0, 0, 4, None), (4, 0, 0, 0, ""), (7, 2, 2, 1, "bΔ;c")],
    )


def test_canonical_store_is_written_whole(spark, scratch, store):
    home = f"{scratch}/home"
    got = {tuple(r) for r in R.publish_canonical_store(store, home).collect()}
    assert got == {
        ("a∆1", "aΔ1", "rewritten", 2),
        ("b∆", "b∆", "conflict", 1),
        ("bΔ", "bΔ", "conflict", 0),
        ("c", "c", "unchanged", 0),
        ("𝞓z", "Δz", "rewritten", 0),
        ("orphan𝛥", "orphanΔ", "rewritten", 1),
    }
    new = R.current_store(spark, home, store)
    assert {(r[0], r[1]) for r in new.experiments.collect()} == {("aΔ1", "label Δ"), ("b∆", "x"), ("bΔ", "Δ y"), ("c", None), ("Δz", "")}
    assert Counter(r["experiment_id"] for r in new.de_results.collect()) == {"aΔ1": 2, "b∆": 1, "orphanΔ": 1}
    assert {r[0]: r[4] for r in new.ingest_log.collect()} == {1: "c;Δz", 2: "aΔ1;b∆", 3: None, 4: "", 7: "bΔ;c"}
    assert store.experiments.where("experiment_id = 'a∆1'").count() == 1
    again = R.publish_canonical_store(new, home)
    assert again.where("status = 'rewritten'").count() == 0 and again.count() == 6


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark, scratch, store):
    home = f"{scratch}/home"
    R.publish_canonical_store(store, home)
    first = R.current_store(spark, home, store)
    S.new_version(spark, home, {name: first.table(name).limit(0) for name in S.STORE_TABLES})  # stopped before it is shown
    assert R.current_store(spark, home, store).experiments.count() == 5
    S.show_version(spark, home, S.new_version(spark, home, {name: first.table(name).limit(1) for name in S.STORE_TABLES}))
    assert R.current_store(spark, home, store).experiments.count() == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_canonical_store_on_given_tables(spark, scratch, folder):
    path, home = data_dir(folder), f"{scratch}/home"
    got = jobs.publish_canonical_store(spark, path, home).collect()
    old = {name: spark.read.parquet(f"{path}/{name}.parquet").collect() for name in S.STORE_TABLES}
    counts = Counter(r["experiment_id"] for r in old["de_results"])
    listed = {i for r in old["ingest_log"] for i in (r["experiment_ids"] or "").split(";") if i}
    ids = {r["experiment_id"] for r in old["experiments"]} | set(counts) | listed
    shared = Counter(map(canonical, ids))
    new_id = {i: canonical(i) if shared[canonical(i)] == 1 else i for i in ids}
    status = {i: "conflict" if shared[canonical(i)] > 1 else "unchanged" if new_id[i] == i else "rewritten" for i in ids}
    assert sorted(map(tuple, got)) == sorted((i, new_id[i], status[i], counts[i]) for i in ids)
    new = S.latest_version(spark, home)
    expected = [(r[0], new_id[r[1]], *r[2:]) for r in old["de_results"]]
    assert not diff(spark_rows(new.de_results), expected)
    assert not diff(spark_rows(new.experiments), [tuple(new_id[v] if i == 0 else canonical(v) if isinstance(v, str) else v for i, v in enumerate(r)) for r in old["experiments"]])


def test_withdrawn_ingest_can_be_delivered_again(spark, store):
    got = {tuple(r) for r in R.withdraw_ingest(store).collect()}
    assert got == {("bΔ", 0)}  # the first log entry lists c too
    assert {r[0] for r in store.ingest_log.collect()} == {1, 2, 3, 4}
    assert {tuple(r) for r in R.withdraw_ingest(store, 2).collect()} == {("a∆1", 2), ("b∆", 1)}
    assert {r["experiment_id"] for r in store.experiments.collect()} == {"c", "𝞓z"}
    assert {r["experiment_id"] for r in store.de_results.collect()} == {"orphan𝛥"}
    with pytest.raises(ValueError, match="not in the log"):
        R.withdraw_ingest(store, 2)
    lines = spark.createDataFrame([(1, "a∆1"), (1, "b∆"), (1, "c")], "batch_id long, experiment_id string")
    assert [r["offender"] for r in check_new_ids(lines, store.experiments).collect()] == ["c"]
    day = F.lit(None).cast("date")
    rows = spark.createDataFrame([("a∆1", 8)], "experiment_id string, ingest_id long")
    experiments = rows.select("*", *[F.lit(None).cast("string").alias(c) for c in EXPERIMENTS_SCHEMA.names[1:-1]], day.alias("date_added"))
    results = rows.selectExpr("'G9' as gene_id", "experiment_id", "1.5D as log2fc", "0.5D as stat_value", "ingest_id")
    store.publish(experiments, results, spark.createDataFrame([(8, 1, 1, 0, "a∆1")], INGEST_LOG_SCHEMA))
    assert [r["gene_id"] for r in store.de_results.where("experiment_id = 'a∆1'").collect()] == ["G9"]
    assert store.experiments.count() == 3


def test_withdrawing_from_an_empty_store(spark, scratch):
    store = small_store(spark, f"{scratch}/store", [], [], [])
    assert R.withdraw_ingest(store).count() == 0


def test_withdrawn_experiments_of_given_tables(spark, scratch, sf001):
    got = {tuple(r) for r in jobs.withdraw_ingest(spark, sf001, store_dir=f"{scratch}/store").collect()}
    log = spark.read.parquet(f"{sf001}/ingest_log.parquet").collect()
    first = {}
    for r in sorted(log, key=lambda r: r["ingest_id"]):
        for i in (r["experiment_ids"] or "").split(";"):
            first.setdefault(i, r["ingest_id"])
    last = max(r["ingest_id"] for r in log)
    stored = {r["experiment_id"] for r in spark.read.parquet(f"{sf001}/experiments.parquet").collect()}
    counts = Counter(r["experiment_id"] for r in spark.read.parquet(f"{sf001}/de_results.parquet").collect())
    assert got and got == {(i, counts[i]) for i, n in first.items() if n == last and i in stored}
