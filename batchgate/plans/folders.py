"""Ingest and diagnose raw batch folders in one call.

Both take a table of files (``folder_name``, ``path``, ``content``), as
:func:`batchgate.sources.batch_folders.list_folder_files` makes it from folders on
disk.  Filter it by ``folder_name`` to take a single folder.  The files are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import canonical_deltas
from batchgate.operators import diagnose as D
from batchgate.operators.results import ResultLines
from batchgate.operators.unicode_ids import canonicalize_manifest, canonicalize_result_lines
from batchgate.plans.ingest import PLAN_COLUMNS, drop_reports, ingest_all_batches
from batchgate.schemas import CHECK_ORDER
from batchgate.session import materialize
from batchgate.sources.batch_folders import RESULT_FIELDS, batch_tables, read_listed_files
from batchgate.sources.export_folders import cannot_name_a_file, export_folders, exported_ingest_id
from batchgate.sources.store import Store
from batchgate.sources.tables import BatchTables


def canonical_tables(files: DataFrame) -> dict[str, DataFrame]:
    """The batch tables with look-alike deltas rewritten in manifests and file names, stored.

    Two files can get the same name this way and are then read as one.  Their headers
    may differ, so lines and files are described by the columns the lines are bound
    to; ``n_fields`` keeps how far a line is from the width of its own header.
    """
    t = batch_tables(files)
    width = len(RESULT_FIELDS)
    lines = canonicalize_result_lines(t["result_lines"])
    result_files = t["result_files"].withColumn("file_name", canonical_deltas("file_name"))
    tables = {
        "batches": t["batches"],
        "manifest_lines": canonicalize_manifest(t["manifest_lines"]),
        "result_files": result_files.withColumn("header", F.lit(",".join(RESULT_FIELDS))),
        "result_lines": lines.withColumn("n_fields", F.col("n_fields") - F.col("n_columns") + width).drop("n_columns"),
    }
    return {name: materialize(table, f"folder_{name}") for name, table in tables.items()}


def ingest_folders(files: DataFrame, genes: DataFrame, store: Store, as_of=None) -> DataFrame:
    """Fix look-alike deltas, judge every folder in the order of its name, publish those that pass.

    Returns one row per folder.  ``n_results_dropped`` is also given for a folder
    that was rejected after its result lines could be read and matched.
    """
    t = BatchTables(store.spark, "", {**canonical_tables(files), "genes": genes})
    plan = ingest_all_batches(t, store, as_of, order_by=("dir_name",))
    dropped = drop_reports(store).groupBy("batch_id").agg(F.sum("rows_dropped").alias("dropped"))
    matched = F.col("failed_check").isNull() | F.col("failed_check").isin(
        *CHECK_ORDER[CHECK_ORDER.index("check_missing_files"):]
    )
    return (
        t.batches.select("batch_id", F.col("dir_name").alias("folder_name"))
        .join(plan, "batch_id")
        .join(dropped, "batch_id", "left")
        .withColumn("n_results_dropped", F.when(matched, F.coalesce("dropped", F.lit(0))))
        .select("folder_name", *PLAN_COLUMNS[1:])
    )


def diagnose_folders(files: DataFrame) -> dict[str, DataFrame]:
    """Each folder's file names against its manifest ids: the summary and the three id listings."""
    t = batch_tables(files)
    names = t["batches"].select("batch_id", F.col("dir_name").alias("folder_name"))
    result_ids = D.list_result_ids(t["result_files"])
    ids = D.read_manifest_ids(t["batches"], t["manifest_lines"])
    reports = {
        "summary": D.diagnose_batches(t["batches"], result_ids, ids),
        "unmatched_file_ids": D.unmatched_file_ids(result_ids, ids),
        "unmatched_manifest_ids": D.unmatched_manifest_ids(result_ids, ids),
        "unfixable_file_ids": D.unfixable_file_ids(result_ids, ids),
    }
    return {
        name: names.join(report, "batch_id").drop("batch_id") for name, report in reports.items()
    }


def export_store(experiments: DataFrame, de_results: DataFrame, ingest_log: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write a store as batch folders under ``root`` and read the results back from the files.

    Returns ``results`` (ingest_id, experiment_id, gene_id, log2fc, stat_value) and ``left_out``, the
    ids of experiments that no file can be named after.
    """
    t = batch_tables(read_listed_files(export_folders(experiments, de_results, ingest_log, root)))
    ids = materialize(t["batches"].withColumnRenamed("dir_name", "folder_name").select("batch_id", exported_ingest_id().alias("ingest_id")), "exported_ingests")
    lines = ResultLines(materialize(t["result_files"], "exported_headers"), materialize(t["result_lines"], "exported_lines"))
    results = lines.read().join(ids, "batch_id")
    return {
        "results": results.select("ingest_id", F.col("file_experiment_id").alias("experiment_id"), "gene_id", "log2fc", "stat_value"),
        "left_out": experiments.where(cannot_name_a_file()).select("experiment_id").distinct(),
    }
