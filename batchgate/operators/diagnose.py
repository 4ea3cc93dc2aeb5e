"""Reconcile the ids in result file names with the ids in each manifest.

Diagnosis is read-only and looks at files, not lines: a header-only or
zero-byte file counts as present.  Only the empty string is a missing manifest
id here; 'NA' and the other null tokens are ordinary ids.  Missing ids are
dropped before comparing, so one blank manifest line never hides a mismatch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import ALL_ASCII_LABEL, codepoints, file_id, is_csv
from batchgate.operators.unicode_ids import id_key_table

FIXED_LABEL = "yes -- fixed by normalization"
UNFIXED_LABEL = "NO -- still unmatched, see section 3"


def read_manifest_ids(batches: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Distinct manifest ids per batch with a manifest; '' reads as NULL."""
    with_manifest = batches.where(F.col("manifest_header").isNotNull()).select("batch_id")
    ids = manifest_lines.select(
        "batch_id",
        F.when(F.col("experiment_id") != "", F.col("experiment_id")).alias("experiment_id"),
    )
    return ids.join(with_manifest, "batch_id", "left_semi").distinct()


def list_result_ids(result_files: DataFrame) -> DataFrame:
    """Distinct ids from the '.csv' file names of each batch, files unopened."""
    return (
        result_files.where(is_csv("file_name"))
        .select("batch_id", file_id("file_name").alias("experiment_id"))
        .distinct()
    )


def match_sides(files: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both id sides with their match keys, computed once for the union."""
    manifest = ids.where(F.col("experiment_id").isNotNull())
    keys = id_key_table(files.select("experiment_id").union(manifest.select("experiment_id")))
    return files.join(keys, "experiment_id"), manifest.join(keys, "experiment_id")


def _norm_matches(file_side: DataFrame, manifest_side: DataFrame) -> DataFrame:
    """(batch_id, experiment_id) of file ids whose key matches a manifest key."""
    keys = manifest_side.select("batch_id", "normalized_id").distinct()
    return file_side.join(keys, ["batch_id", "normalized_id"], "left_semi").select(
        "batch_id", "experiment_id"
    )


def unmatched_file_ids(files: DataFrame, ids: DataFrame) -> DataFrame:
    """File ids with no exact manifest match, and whether normalization fixes them."""
    file_side, manifest_side = match_sides(files, ids)
    exact = manifest_side.select("batch_id", "experiment_id")
    unmatched = file_side.join(exact, ["batch_id", "experiment_id"], "left_anti")
    fixed = _norm_matches(file_side, manifest_side).withColumn("fixed", F.lit(True))
    return (
        unmatched.join(fixed, ["batch_id", "experiment_id"], "left")
        .select(
            "batch_id",
            F.col("experiment_id").alias("filename_id"),
            codepoints("experiment_id", ALL_ASCII_LABEL).alias("filename_codepoints"),
            F.when(F.col("fixed"), F.lit(FIXED_LABEL))
            .otherwise(F.lit(UNFIXED_LABEL))
            .alias("matches_after_normalization"),
        )
        .orderBy("batch_id", "filename_id")
    )


def unmatched_manifest_ids(files: DataFrame, ids: DataFrame) -> DataFrame:
    """Manifest ids with no exactly matching file name."""
    manifest = ids.where(F.col("experiment_id").isNotNull())
    return (
        manifest.join(files, ["batch_id", "experiment_id"], "left_anti")
        .select(
            "batch_id",
            F.col("experiment_id").alias("csv_id"),
            codepoints("experiment_id", ALL_ASCII_LABEL).alias("csv_codepoints"),
        )
        .orderBy("batch_id", "csv_id")
    )


def unfixable_file_ids(files: DataFrame, ids: DataFrame) -> DataFrame:
    """File ids still unmatched after normalizing both sides: real typos."""
    file_side, manifest_side = match_sides(files, ids)
    keys = manifest_side.select("batch_id", "normalized_id").distinct()
    return (
        file_side.join(keys, ["batch_id", "normalized_id"], "left_anti")
        .select(
            "batch_id",
            F.col("experiment_id").alias("filename_id"),
            codepoints("experiment_id", ALL_ASCII_LABEL).alias("filename_codepoints"),
        )
        .orderBy("batch_id", "filename_id")
    )


def diagnose_batches(batches: DataFrame, files: DataFrame, ids: DataFrame) -> DataFrame:
    """One summary row per batch with a manifest: file ids, manifest ids, and
    file ids matched exactly and after normalization."""
    with_manifest = batches.where(F.col("manifest_header").isNotNull()).select("batch_id")
    file_side, manifest_side = match_sides(files, ids)
    exact = files.join(
        ids.where(F.col("experiment_id").isNotNull()), ["batch_id", "experiment_id"], "left_semi"
    )
    n_files = files.groupBy("batch_id").agg(F.count(F.lit(1)).alias("results_files"))
    n_ids = ids.groupBy("batch_id").agg(
        (
            F.count_distinct("experiment_id")
            + F.max(F.col("experiment_id").isNull().cast("int"))
        ).alias("experiments_rows")
    )
    n_raw = exact.groupBy("batch_id").agg(F.count(F.lit(1)).alias("matched_raw"))
    n_norm = (
        _norm_matches(file_side, manifest_side)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("matched_normalized"))
    )
    out = with_manifest
    for part in (n_files, n_ids, n_raw, n_norm):
        out = out.join(part, "batch_id", "left")
    return out.select(
        "batch_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("results_files", "experiments_rows", "matched_raw", "matched_normalized")
        ],
    )


def match_summary(diagnosis: DataFrame) -> DataFrame:
    """Column sums of the per-batch diagnosis: exactly one row."""
    cols = ("results_files", "experiments_rows", "matched_raw", "matched_normalized")
    return diagnosis.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )
