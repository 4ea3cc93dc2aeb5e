"""Writing a store as batch folders and reading it back.

The ids and numbers in the small store are made up for the test.
"""

from __future__ import annotations

import csv
import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from batchgate.plans.folders import export_store
from batchgate.schemas import DE_RESULTS_SCHEMA, EXPERIMENTS_SCHEMA, INGEST_LOG_SCHEMA, NULL_TOKENS
from batchgate.sources.batch_folders import read_listed_files
from batchgate.sources.tables import load_tables
from compare import diff, spark_rows
from datasets import data_dir


def experiment(experiment_id, **values):
    return tuple({"experiment_id": experiment_id, **values}.get(f.name) for f in EXPERIMENTS_SCHEMA)


def result(gene_id, experiment_id, log2fc, stat_value):
    values = {"gene_id": gene_id, "experiment_id": experiment_id, "log2fc": log2fc, "stat_value": stat_value}
    return tuple(values[f.name] for f in DE_RESULTS_SCHEMA)


def log_row(ingest_id, ids):
    return tuple({"ingest_id": ingest_id, "experiment_ids": ids}.get(f.name) for f in INGEST_LOG_SCHEMA)


def test_odd_texts_and_numbers_come_back(spark, tmp_path):
    long = "x" * 252
    notes = 'says "no", twice\nand leaves'
    experiments = [experiment("aΔ ,\"b\"", notes=notes, date_added=date(2024, 1, 9)), experiment("empty"), experiment("a/b"), experiment(long), experiment(long[1:])]
    values = [("G,1", 0.1 + 0.2, None), ('"G"\r\n2', math.inf, -math.inf), ("G3", 5e-324, 1.7976931348623157e308), ("G3", -0.0, 1e7), ("NA", 1.0, 2.0), (None, None, math.nan)]
    results = [result(g, "aΔ ,\"b\"", x, y) for g, x, y in values] + [result("G1", "a/b", 1.0, 1.0), result("G1", long[1:], 1.0, 1.0), result("G1", "unknown", 1.0, 1.0)]
    made = export_store(
        spark.createDataFrame(experiments, EXPERIMENTS_SCHEMA),
        spark.createDataFrame(results, DE_RESULTS_SCHEMA),
        spark.createDataFrame([log_row(3, "aΔ ,\"b\";a/b"), log_row(4, "aΔ ,\"b\"")], INGEST_LOG_SCHEMA),
        str(tmp_path / "out"),
    )
    expected = [(3, "aΔ ,\"b\"", None if g == "NA" else g, x, y) for g, x, y in values] + [(None, long[1:], "G1", 1.0, 1.0)]
    assert sorted(map(repr, map(tuple, made["results"].collect()))) == sorted(map(repr, expected))
    assert {r.experiment_id for r in made["left_out"].collect()} == {"a/b", long}
    files = {str(p.relative_to(tmp_path / "out")) for p in (tmp_path / "out").rglob("*") if p.is_file()}
    assert files == {"ingest_3/experiments.csv", "ingest_3/results/aΔ ,\"b\".csv", "without_ingest/experiments.csv", "without_ingest/results/empty.csv", f"without_ingest/results/{long[1:]}.csv"}
    with Path(tmp_path / "out/ingest_3/experiments.csv").open(newline="") as f:
        (row,) = csv.DictReader(f)
    assert (row["experiment_id"], row["notes"], row["date_added"]) == ("aΔ ,\"b\"", notes, "2024-01-09")


def test_does_not_write_into_an_existing_folder(spark, tmp_path):
    t = load_tables(spark, data_dir("odd"))
    with pytest.raises(FileExistsError):
        export_store(t.experiments, t.de_results, t.ingest_log, str(tmp_path))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_stores(spark, tmp_path, folder):
    t = load_tables(spark, data_dir(folder))
    ingest = {}
    for r in t.ingest_log.collect():
        for i in (r.experiment_ids or "").split(";"):
            ingest[i] = min(r.ingest_id, ingest.get(i, r.ingest_id))
    names = {r.experiment_id for r in t.experiments.collect() if r.experiment_id is not None and "/" not in r.experiment_id}
    clean = lambda gene: None if gene in NULL_TOKENS else gene
    expected = [(ingest.get(r.experiment_id), r.experiment_id, clean(r.gene_id), r.log2fc, r.stat_value) for r in t.de_results.collect() if r.experiment_id in names]
    got = export_store(t.experiments, t.de_results, t.ingest_log, str(tmp_path / "out"))["results"]
    assert expected and not diff(spark_rows(got), expected)


def test_listed_files_are_read_in_several_tasks(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.csv").write_text(f"gene_id\nG{i}\n")
    listing = spark.createDataFrame(
        [("a", f"results/{i}.csv", "file://", str(tmp_path / f"{i}.csv"), None) for i in range(40)],
        "folder_name string, path string, fs_root string, location string, modified_ms long",
    )
    tasks = read_listed_files(listing).select(F.spark_partition_id().alias("task"), "content").collect()
    assert len(tasks) == 40 and len({r.task for r in tasks}) > 1
