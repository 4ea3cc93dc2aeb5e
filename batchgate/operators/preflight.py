"""Pre-flight reports over the pending batches: what would collide, what a
reader might skip, and what each batch holds.  None of them is fatal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import (
    NON_ASCII_PATTERN,
    file_id,
    header_has,
    is_csv,
    list_nonnull,
)
from batchgate.operators.staging import manifest_ids
from batchgate.operators.unicode_ids import with_normalized
from batchgate.session import deal


def cross_batch_duplicate_ids(manifest_lines: DataFrame) -> DataFrame:
    """Ids in the manifests of two or more pending batches."""
    return (
        manifest_ids(manifest_lines)
        .groupBy("experiment_id")
        .agg(F.count(F.lit(1)).alias("n_batches"), F.min("batch_id").alias("first_batch_id"))
        .where(F.col("n_batches") >= 2)
    )


def cross_batch_ambiguous_ids(manifest_lines: DataFrame) -> DataFrame:
    """Normalized ids spelled differently in different pending batches."""
    pairs = manifest_ids(manifest_lines)
    keys = with_normalized(pairs.select("experiment_id").distinct())
    return (
        pairs.join(keys, "experiment_id")
        .groupBy("normalized_id")
        .agg(
            F.count_distinct("experiment_id").alias("n_spellings"),
            F.count_distinct("batch_id").alias("n_batches"),
        )
        .where((F.col("n_spellings") >= 2) & (F.col("n_batches") >= 2))
    )


def file_name_hazards(result_files: DataFrame) -> DataFrame:
    """'.csv' names that file readers commonly skip or misread, with reasons."""
    name = F.col("file_name")
    reasons = list_nonnull(
        (name.startswith("_") | name.startswith("."), "hidden"),
        (name.contains(":"), "colon"),
        (name.contains("%"), "percent"),
        (name.contains("+"), "plus"),
        (name.rlike(r"[\[\]*?{}\\]"), "glob"),
        (name.contains(" "), "space"),
        (name.rlike(NON_ASCII_PATTERN), "non_ascii"),
    )
    return (
        result_files.where(is_csv("file_name"))
        .select("batch_id", "file_name", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
        .dropDuplicates(["batch_id", "file_name"])
    )


def late_result_files(batches: DataFrame, result_files: DataFrame) -> DataFrame:
    """Files modified after their batch was submitted, by whole seconds."""
    late = F.unix_micros("modified_at") - F.unix_micros("submitted_at")
    return (
        result_files.join(batches.select("batch_id", "submitted_at"), "batch_id")
        .where(F.col("modified_at") > F.col("submitted_at"))
        .select("batch_id", "file_name", F.floor(late / 1_000_000).cast("long").alias("late_seconds"))
        .dropDuplicates(["batch_id", "file_name"])
    )


def result_header_profile(result_files: DataFrame) -> DataFrame:
    """Each distinct result header with how often it occurs and what it names."""
    return (
        result_files.where(is_csv("file_name") & F.col("header").isNotNull())
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("n_files"), F.count_distinct("batch_id").alias("n_batches"))
        .select(
            "header",
            "n_files",
            "n_batches",
            header_has("header", "gene_id").alias("has_gene_id"),
            header_has("header", "log2fc").alias("has_log2fc"),
            header_has("header", "stat_value").alias("has_stat_value"),
        )
    )


def lines_per_file(result_lines: DataFrame) -> DataFrame:
    """(batch_id, file_name, n_lines), aggregated before any join."""
    return result_lines.groupBy("batch_id", "file_name").agg(F.count(F.lit(1)).alias("n_lines"))


def batch_inventory(
    batches: DataFrame,
    manifest_lines: DataFrame,
    result_files: DataFrame,
    result_lines: DataFrame,
) -> DataFrame:
    """One overview row per batch."""
    manifest = manifest_lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_manifest_lines"))
    per_file = lines_per_file(result_lines)
    files = result_files.join(per_file, ["batch_id", "file_name"], "left")
    csv = is_csv("file_name")
    file_stats = files.groupBy("batch_id").agg(
        F.count_if(csv).alias("n_csv_files"),
        F.count_if(~csv).alias("n_other_files"),
        F.count_if(csv & F.col("n_lines").isNull()).alias("n_empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    lines = (
        per_file.where(is_csv("file_name"))
        .groupBy("batch_id")
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    out = batches.select("batch_id")
    for part in (manifest, file_stats, lines):
        out = out.join(part, "batch_id", "left")
    cols = ("n_manifest_lines", "n_csv_files", "n_other_files", "n_empty_files", "n_lines", "total_bytes")
    return out.select(
        "batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def empty_result_files(
    manifest_lines: DataFrame, result_files: DataFrame, result_lines: DataFrame
) -> DataFrame:
    """Header-only and zero-byte '.csv' files, and whether the manifest expects them."""
    with_lines = result_lines.select("batch_id", "file_name").distinct()
    expected = manifest_ids(manifest_lines).withColumn("in_manifest", F.lit(True))
    empty = (
        result_files.where(is_csv("file_name"))
        .join(with_lines, ["batch_id", "file_name"], "left_anti")
        .select(
            "batch_id",
            "file_name",
            F.col("header").isNull().alias("zero_bytes"),
            file_id("file_name").alias("experiment_id"),
        )
        .dropDuplicates(["batch_id", "file_name"])
    )
    return empty.join(expected, ["batch_id", "experiment_id"], "left").select(
        "batch_id",
        "file_name",
        "zero_bytes",
        F.coalesce(F.col("in_manifest"), F.lit(False)).alias("in_manifest"),
    )


def repeated_result_lines(result_lines: DataFrame) -> DataFrame:
    """Result lines occurring more than once, identically, in the same file."""
    return (
        deal(result_lines, result_lines.count(), *result_lines.columns)
        .groupBy(*result_lines.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("batch_id", "file_name", "gene_id", "log2fc", "copies")
    )
