"""Streaming jobs end where the batch jobs are, and restarts repeat nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from batchgate.plans import jobs
from batchgate.plans.ingest import ingest_all_batches
from batchgate.schemas import DECLARED_MANIFEST_HEADER, TABLE_SCHEMAS
from batchgate.sources.store import Store
from batchgate.sources.tables import load_tables
from batchgate.streaming import drop_report as SD
from batchgate.streaming import ingest as SI
from batchgate.streaming import verdicts as SV
from batchgate.streaming.landing import land, landed
from compare import diff, spark_rows
from datasets import data_dir


def _write_tables(spark, like: str, src: str, tables: dict[str, list[dict]]) -> None:
    """Write made-up rows as tables with the schemas of the tables in ``like``."""
    for name, rows in tables.items():
        schema = spark.read.parquet(f"{like}/{name}.parquet").schema
        full = [tuple(row.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{src}/{name}.parquet")


def test_streaming_drop_report_counts_every_line_once(spark, scratch, sf0001):
    """Made-up lines with each cause of a drop."""
    src, work = f"{scratch}/src", f"{scratch}/drops"
    lines = [("a.csv", "G1", "1.5"), ("a.csv", "NA", "nan"), ("a.csv", "G2", ""), ("b.csv", "G1", "1"), ("a.txt", None, None)]
    _write_tables(
        spark,
        sf0001,
        src,
        {
            "manifest_lines": [{"batch_id": 1, "experiment_id": "a"}],
            "result_lines": [
                {"batch_id": 1, "file_name": f, "gene_id": g, "log2fc": v, "n_fields": 3} for f, g, v in lines
            ],
        },
    )
    expected = [(1, "a", 2, 1, 2), (1, "b", 1, 0, 0)]
    for _ in range(2):
        assert spark_rows(SD.streaming_drop_report(spark, src, work)) == expected


def test_streaming_drop_report_grows_with_late_lines(spark, scratch, sf0001):
    """A second file of lines for the same batches adds to the counts."""
    src = f"{scratch}/src"
    lines = spark.read.parquet(f"{sf0001}/result_lines.parquet")
    for name in ("batches", "manifest_lines", "result_files"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    lines.write.parquet(f"{src}/result_lines.parquet")
    work = f"{scratch}/drops"
    first = SD.streaming_drop_report(spark, src, work)
    total = first.agg(F.sum("rows_dropped")).first()[0]
    lines.write.mode("append").parquet(f"{src}/result_lines.parquet")
    second = SD.streaming_drop_report(spark, src, work)
    assert second.agg(F.sum("rows_dropped")).first()[0] == 2 * total


def test_streaming_verdicts_match_batch_verdicts(spark, scratch, sf0001):
    got = spark_rows(SV.streaming_batch_verdicts(spark, sf0001, f"{scratch}/verdicts"))
    expected = spark_rows(jobs.batch_first_failure(spark, sf0001))
    assert not diff(got, expected)


def test_streaming_ingest_matches_batch_ingest_and_resumes(spark, scratch, sf0001):
    work = f"{scratch}/ingest"
    got = spark_rows(SI.streaming_ingest(spark, sf0001, work))
    expected = spark_rows(jobs.ingest_all_batches(spark, sf0001, store_dir=f"{scratch}/store"))
    assert not diff(got, expected)
    store = SI.open_store(spark, sf0001, work)
    before = store.de_results.count()
    again = spark_rows(SI.streaming_ingest(spark, sf0001, work))
    assert not diff(again, expected)
    assert store.de_results.count() == before


def test_streaming_ingest_over_several_epochs(spark, scratch, sf0001):
    """Each table arrives as two files, one per epoch; the end state is the batch job's."""
    src = f"{scratch}/src"
    for name in ("batches", "manifest_lines", "result_files", "result_lines"):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        df.where(F.col("batch_id") % 2 == 0).coalesce(1).write.parquet(f"{src}/{name}.parquet")
        df.where(F.col("batch_id") % 2 == 1).coalesce(1).write.mode("append").parquet(f"{src}/{name}.parquet")
    for name in ("experiments", "de_results", "ingest_log", "genes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    work = f"{scratch}/ingest"
    SI.run_streaming_ingest(spark, src, work, max_files=1)
    got = spark_rows(SI.current_outcomes(spark, src, work))
    expected = spark_rows(jobs.ingest_all_batches(spark, sf0001, store_dir=f"{scratch}/store"))
    assert not diff(got, expected)


def test_any_order_of_delivery_ends_like_the_batch_job(spark, scratch, sf0001):
    """Made-up batches that share ids in a chain land latest first, over three runs."""
    for name in ("experiments", "de_results", "ingest_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/src/{name}.parquet")
    _write_tables(spark, sf0001, f"{scratch}/src", {"genes": [{"gene_id": "G1"}]})
    holdings = {1: ["a"], 2: ["a", "b"], 3: ["b", "c"], 4: ["c"], 5: ["d"]}
    for batch in (5, 4, 3, 2, 1):
        ids = holdings[batch]
        named = [{"display_label": "x", "experiment_class": "y", "data_type": "z", "experiment_id": i} for i in ids]
        day = dt.datetime(2026, 1, batch)
        tables = {
            "batches": [{"dir_name": "x", "submitted_at": day, "manifest_header": DECLARED_MANIFEST_HEADER, "has_results_dir": True}],
            "manifest_lines": named,
            "result_files": [{"file_name": f"{i}.csv", "header": "gene_id,log2fc", "modified_at": day} for i in ids],
            "result_lines": [{"file_name": f"{i}.csv", "gene_id": "G1", "log2fc": str(batch), "n_fields": 2} for i in ids],
        }
        _write_tables(spark, sf0001, f"{scratch}/src", {k: [r | {"batch_id": batch} for r in v] for k, v in tables.items()})
        if batch in (4, 2, 1):
            got = SI.streaming_ingest(spark, f"{scratch}/src", f"{scratch}/work")
    store = SI.open_store(spark, f"{scratch}/src", f"{scratch}/work")
    whole = Store(spark, f"{scratch}/whole")
    expected = ingest_all_batches(load_tables(spark, f"{scratch}/src"), whole)
    assert not diff(spark_rows(got.drop("ingest_id")), spark_rows(expected.drop("ingest_id")))
    assert {r["batch_id"] for r in expected.where("status = 'committed'").collect()} == {1, 3, 5}
    assert not diff(spark_rows(store.de_results), spark_rows(whole.de_results))
    assert store.experiments.count() == whole.experiments.count() == 4
    assert got.select("ingest_id").where("ingest_id is not null").distinct().count() == store.ingest_log.count() == 3


def test_a_batch_that_lands_in_two_halves_keeps_all_its_lines(spark, scratch, sf0001):
    src, work = f"{scratch}/src", f"{scratch}/ingest"
    whole = jobs.ingest_all_batches(spark, sf0001, store_dir=f"{scratch}/store")
    batch = whole.where("status = 'committed'").orderBy(F.desc("n_results")).first()
    for name in ("batches", "manifest_lines", "result_files", "result_lines"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet").where(F.col("batch_id") == batch["batch_id"])
        rows.write.parquet(f"{scratch}/one/{name}.parquet")
    for name in ("experiments", "de_results", "ingest_log", "genes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    stored = spark.read.parquet(f"{src}/de_results.parquet").count()
    late = F.abs(F.hash("gene_id")) % 2 == 1
    for part in (~F.coalesce(late, F.lit(False)), late):
        for name in ("batches", "manifest_lines", "result_files", "result_lines"):
            rows = spark.read.parquet(f"{scratch}/one/{name}.parquet")
            if name == "result_lines":
                rows = rows.where(part)
            elif part is late:
                continue
            rows.coalesce(1).write.mode("append").parquet(f"{src}/{name}.parquet")
        got = SI.streaming_ingest(spark, src, work).collect()
        store = SI.open_store(spark, src, work)
        assert len(got) == 1 and got[0]["status"] == "committed"
        assert store.de_results.count() == stored + got[0]["n_results"]
    assert got[0]["n_results"] == batch["n_results"]
    assert got[0]["n_experiments"] == batch["n_experiments"]


def test_landing_does_not_sort_its_rows(spark, scratch):
    rows = load_tables(spark, data_dir("sf0.001")).batches
    land(rows.withColumn("tbl", F.lit("batches")), 3, scratch)
    files = spark.read.parquet(f"{scratch}/landing").select("_metadata.file_path").distinct().collect()
    assert files and not any("tbl=" in r.file_path for r in files)  # folders by table need sorted rows
    assert landed(spark, scratch, "batches").count() == rows.count()
    assert landed(spark, scratch, "result_lines").count() == 0
    assert landed(spark, scratch, "batches").columns == TABLE_SCHEMAS["batches"].fieldNames()
