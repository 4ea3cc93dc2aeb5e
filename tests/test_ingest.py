"""Ingest: verdicts against a growing store, publishing, resuming, one batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchgate.plans import ingest as I
from batchgate.plans import jobs
from batchgate.schemas import DECLARED_MANIFEST_HEADER, TABLE_SCHEMAS
from batchgate.sources.store import Store
from batchgate.sources.tables import BatchTables, load_tables
from compare import normalize_rows


def _as_dict(df):
    return {
        r["batch_id"]: (
            r["status"],
            r["failed_check"],
            r["ingest_id"],
            r["n_experiments"],
            r["n_results"],
            r["n_results_dropped"],
        )
        for r in df.collect()
    }


def _store(spark, folder, root):
    t = load_tables(spark, folder)
    return t, Store(spark, root, {"experiments": t.experiments, "de_results": t.de_results, "ingest_log": t.ingest_log})


def test_published_rows_and_log(spark, scratch, sf001):
    t, store = _store(spark, sf001, f"{scratch}/store")
    result = I.ingest_all_batches(t, store).where(F.col("status") == "committed").collect()
    base_exp, base_res = t.experiments.count(), t.de_results.count()
    assert store.experiments.count() == base_exp + sum(r["n_experiments"] for r in result)
    assert store.de_results.count() == base_res + sum(r["n_results"] for r in result)
    logged = {r["ingest_id"] for r in store.ingest_log.collect()}
    assert {r["ingest_id"] for r in result} <= logged
    from batchgate.operators.audit import ingest_log_consistency

    checks = ingest_log_consistency(store.ingest_log, store.experiments, store.de_results)
    new_ids = [r["ingest_id"] for r in result]
    assert all(r["consistent"] for r in checks.where(F.col("ingest_id").isin(new_ids)).collect())
    report = spark.read.parquet(f"{scratch}/store/reports/rejections")
    assert report.count() == t.batches.count() - len(result)


def test_rerun_after_a_stop_leaves_the_same_rows(spark, scratch, sf001):
    t, clean = _store(spark, sf001, f"{scratch}/clean")
    I.ingest_all_batches(t, clean, reports=False)
    t2, broken = _store(spark, sf001, f"{scratch}/broken")
    plan = I.plan_ingest(t2)
    committed = plan.where(F.col("status") == "committed").select("batch_id", "ingest_id")
    from batchgate.operators.staging import read_manifest, stage_experiments

    staged = stage_experiments(read_manifest(t2.batches, t2.manifest_lines)).join(committed, "batch_id")
    broken._write(staged.select(*[c for c in staged.columns if c != "batch_id"]), "experiments")
    assert broken.experiments.count() == t2.experiments.count()
    I.ingest_all_batches(t2, broken, reports=False)

    def rows(df):
        return normalize_rows(df.collect())

    assert rows(broken.experiments) == rows(clean.experiments)
    assert rows(broken.de_results) == rows(clean.de_results)
    assert rows(broken.ingest_log) == rows(clean.ingest_log)
    again = I.ingest_all_batches(t2, broken, reports=False)
    assert rows(broken.de_results) == rows(clean.de_results)
    assert again.count() == t2.batches.count()


def test_ingest_one_batch_then_repeat_fails(spark, scratch, sf001):
    t, store = _store(spark, sf001, f"{scratch}/store")
    batch_id = jobs.first_acceptable_batch(t)
    before = store.ingest_log.count()
    row = I.ingest_one_batch(t, store, batch_id).collect()
    assert len(row) == 1
    assert row[0]["ingest_id"] == t.ingest_log.agg(F.max("ingest_id")).first()[0] + 1
    assert store.ingest_log.count() == before + 1
    with pytest.raises(I.IngestRejected) as err:
        I.ingest_one_batch(t, store, batch_id)
    assert err.value.check_name == "check_new_ids"
    assert store.ingest_log.count() == before + 1


def test_rejected_batch_writes_nothing(spark, scratch, sf001):
    t, store = _store(spark, sf001, f"{scratch}/store")
    verdicts = jobs.batch_first_failure(spark, sf001).where(F.col("failed_check").isNotNull()).first()
    with pytest.raises(I.IngestRejected) as err:
        I.ingest_one_batch(t, store, verdicts["batch_id"])
    assert err.value.check_name == verdicts["failed_check"]
    assert err.value.n_offenders == verdicts["n_offenders"]
    assert store.ingest_log.count() == t.ingest_log.count()
    assert store.de_results.count() == t.de_results.count()


def test_one_batch_then_all_stores_each_batch_once(spark, scratch, sf001):
    t, store = _store(spark, sf001, f"{scratch}/store")
    first = jobs.first_acceptable_batch(t)
    I.ingest_one_batch(t, store, first)
    outcome = {r["batch_id"]: r for r in I.ingest_all_batches(t, store, reports=False).collect()}
    assert len(outcome) == t.batches.count()
    committed = [r for r in outcome.values() if r["status"] == "committed"]
    assert first in {r["batch_id"] for r in committed}
    assert len({r["ingest_id"] for r in committed}) == len(committed)
    assert store.de_results.count() == t.de_results.count() + sum(r["n_results"] for r in committed)
    assert store.ingest_log.count() == t.ingest_log.count() + len(committed)


def small_batches(spark, genes: dict[int, str], ids: dict[int, str] | None = None) -> BatchTables:
    """Made-up batches of one experiment and one result line each, with the given gene."""
    day = dt.datetime(2026, 1, 1)
    ids = {b: f"e{b}" for b in genes} | (ids or {})
    rows = {
        "batches": [{"batch_id": b, "submitted_at": day, "manifest_header": DECLARED_MANIFEST_HEADER, "has_results_dir": True} for b in genes],
        "manifest_lines": [{"batch_id": b, "display_label": "x", "experiment_class": "y", "data_type": "z", "experiment_id": ids[b]} for b in genes],
        "result_files": [{"batch_id": b, "file_name": f"{ids[b]}.csv", "header": "gene_id,log2fc"} for b in genes],
        "result_lines": [{"batch_id": b, "file_name": f"{ids[b]}.csv", "gene_id": g, "log2fc": "1", "n_fields": 2} for b, g in genes.items()],
        "genes": [{"gene_id": "G1"}],
    }
    made = {n: spark.createDataFrame([tuple(r.get(c) for c in TABLE_SCHEMAS[n].names) for r in rs], TABLE_SCHEMAS[n]) for n, rs in rows.items()}
    return BatchTables(spark, "", made)


def test_corrected_batch_is_judged_again_and_an_unchanged_one_is_not(spark, scratch):
    """Batch 1 names an unknown gene at first, batch 2 has no id and stays so."""
    store = Store(spark, f"{scratch}/store")
    first = _as_dict(I.ingest_all_batches(small_batches(spark, {1: "nope", 2: "G1"}, {2: "NA"}), store))
    assert first[1][:2] == ("rejected", "check_known_genes") and first[2][:2] == ("rejected", "check_required_fields")
    corrected = small_batches(spark, {1: "G1", 2: "G1"}, {2: "NA"})
    second = _as_dict(I.ingest_all_batches(corrected, store))
    assert second == {1: ("committed", None, 1, 1, 1, 0), 2: first[2]}
    assert {(r["batch_id"], r["run"]) for r in I.outcomes(store).collect()} == {(1, 2), (2, 1)}
    assert [r["gene_id"] for r in store.de_results.collect()] == ["G1"]


def test_batch_stopped_before_publishing_is_stored_after_another_one(spark, scratch):
    """A run stops once batch 1's decision is saved; then batch 2 comes alone, then all again."""
    store = Store(spark, f"{scratch}/store")
    both = small_batches(spark, {1: "G1", 2: "G1"})
    day = dt.date(2026, 2, 3)
    I.judge(I.only_batch(both, 1), store, day, ("submitted_at",))
    assert store.experiments.count() == 0
    assert I.ingest_one_batch(I.only_batch(both, 2), store, 2).first()["ingest_id"] == 2
    assert {r["experiment_id"] for r in store.experiments.collect()} == {"e2"}  # batch 1's tables were not given
    outcome = _as_dict(I.ingest_all_batches(both, store))
    assert outcome == {1: ("committed", None, 1, 1, 1, 0), 2: ("committed", None, 2, 1, 1, 0)}
    assert {(r["experiment_id"], r["date_added"] == day) for r in store.experiments.collect()} == {("e1", True), ("e2", False)}
    assert store.de_results.count() == store.ingest_log.count() == 2


def test_numbers_follow_the_order_over_many_ranges(spark):
    rows = spark.range(500).select((F.col("id") * 7919 % 1009).alias("ord")).repartition(9)
    numbered = I.numbered(rows, "ord", 40, "n")
    assert [r["n"] for r in numbered.orderBy("ord").collect()] == list(range(40, 540))
    assert "SinglePartition" not in numbered._jdf.queryExecution().toString().split("Window")[1]
