"""Staging: read a batch's manifest and result lines, resolve ids and drop
incomplete lines.

These are the steps an ingest runs before judging a batch.  They work on all
pending batches at once; every frame carries ``batch_id`` and every grouping
includes it, so one job covers any number of batches.

Result lines are the largest input; see :mod:`batchgate.operators.results`
for how they are summarized per file before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import (
    file_id,
    is_bad_date,
    is_csv,
    nullify,
    parse_manifest_date,
)
from batchgate.operators.results import ResultLines, log2fc_missing
from batchgate.schemas import (
    DECLARED_MANIFEST_HEADER,
    ID_LIST_SEPARATOR,
    MANIFEST_FIELDS,
    STORED_EXPERIMENT_FIELDS,
)


# ---------------------------------------------------------------- manifest


def nullify_tokens(manifest_lines: DataFrame, fields=MANIFEST_FIELDS) -> DataFrame:
    """Every manifest field that is exactly a null token becomes NULL."""
    return manifest_lines.select(
        *[nullify(c).alias(c) if c in fields else F.col(c) for c in manifest_lines.columns]
    )


def manifest_ids(manifest_lines: DataFrame) -> DataFrame:
    """Distinct (batch_id, experiment_id) of the manifests, null tokens removed."""
    return (
        manifest_lines.select("batch_id", nullify("experiment_id").alias("experiment_id"))
        .where(F.col("experiment_id").isNotNull())
        .distinct()
    )


def read_manifest(batches: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Manifest lines of every batch that can be read with the declared schema.

    A batch contributes only when its header is exactly the declared one and
    every present date parses; fields are bound by name, null tokens become
    NULL and ``date_added`` becomes a date.
    """
    good_header = batches.where(F.col("manifest_header") == DECLARED_MANIFEST_HEADER).select(
        "batch_id"
    )
    lines = manifest_lines.join(good_header, "batch_id", "left_semi")
    bad_dates = lines.where(is_bad_date("date_added")).select("batch_id").distinct()
    return nullify_tokens(lines.join(bad_dates, "batch_id", "left_anti")).withColumn(
        "date_added", parse_manifest_date("date_added")
    )


def stage_experiments(read: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Read manifest rows in the stored experiments layout (notes before geo_id),
    with a missing date replaced by ``as_of`` (today when ``as_of`` is None)."""
    default = F.lit(as_of) if as_of is not None else F.current_date()
    cols = [F.col(c) for c in STORED_EXPERIMENT_FIELDS[:-1]]
    return read.select(
        "batch_id", *cols, F.coalesce(F.col("date_added"), default).alias("date_added")
    )


# ---------------------------------------------------------------- results


def tag_file_ids(result_lines: DataFrame) -> DataFrame:
    """Result lines of '.csv' files with the id taken from the file name."""
    return result_lines.where(is_csv("file_name")).select(
        "batch_id",
        file_id("file_name").alias("file_experiment_id"),
        "gene_id",
        "log2fc",
        "stat_value",
    )


def read_results(result_files: DataFrame, result_lines: DataFrame) -> DataFrame:
    """Typed result lines of every batch whose lines all parse.

    Columns were aligned by each file's header when the lines were split, so a
    column the header lacks is NULL here; null tokens become NULL and numbers
    become doubles.  A batch with any unparsable number or ragged line
    contributes nothing, rather than having bad text silently turned into NULL.
    """
    return ResultLines(result_files, result_lines).read()


def is_usable() -> Column:
    """A resolved line is usable with a gene, a matched experiment and a real log2fc."""
    return (
        F.col("gene_id").isNotNull()
        & F.col("experiment_id").isNotNull()
        & F.col("log2fc").isNotNull()
        & ~F.isnan("log2fc")
    )


def drop_incomplete(resolved: DataFrame) -> DataFrame:
    """The usable lines; repeats are kept."""
    return resolved.where(is_usable()).select(
        "batch_id", "gene_id", "experiment_id", "log2fc", "stat_value"
    )


def dropped_lines(resolved: DataFrame) -> DataFrame:
    """Every dropped line with the causes that apply."""
    return resolved.where(~is_usable()).select(
        "batch_id",
        "file_experiment_id",
        "gene_id",
        F.col("gene_id").isNull().alias("no_gene"),
        log2fc_missing().alias("no_log2fc"),
        F.col("experiment_id").isNull().alias("unmatched_file"),
    )


def drop_report_of(r: ResultLines) -> DataFrame:
    """The drop report from per-file counts, without touching single lines."""
    return (
        r.readable_files.where(F.col("n_dropped") > 0)
        .select(
            "batch_id",
            F.col("file_experiment_id").alias("experiment"),
            F.col("n_dropped").alias("rows_dropped"),
            F.col("n_gene_null").alias("missing_gene_id"),
            F.col("n_log_missing").alias("missing_log2fc"),
        )
        .orderBy("batch_id", "experiment")
    )


def manifest_summary(manifest_lines: DataFrame) -> DataFrame:
    """Per batch: manifest lines and the ';'-joined ids sorted by code point.

    The id list is the log's record of the batch and holds one entry per
    manifest line, so it grows with the manifest, never with result lines.
    """
    ids = nullify("experiment_id")
    return manifest_lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_experiments"),
        F.array_sort(F.collect_list(ids)).alias("_ids"),
    ).select(
        "batch_id",
        "n_experiments",
        F.when(F.size("_ids") > 0, F.array_join("_ids", ID_LIST_SEPARATOR)).alias(
            "experiment_ids"
        ),
    )


def next_ingest_id(ingest_log: DataFrame) -> DataFrame:
    """One row: 1 + the highest logged ingest_id, or 1 for an empty log."""
    return ingest_log.agg(
        (F.coalesce(F.max("ingest_id"), F.lit(0)) + 1).alias("next_ingest_id")
    )


def batch_summary(
    batches: DataFrame,
    manifest_lines: DataFrame,
    result_files: DataFrame,
    result_lines: DataFrame,
    ingest_log: DataFrame,
) -> DataFrame:
    """The log row each readable batch would get if it were ingested now."""
    r = ResultLines(result_files, result_lines, manifest_lines)
    readable = (
        batches.where(F.col("manifest_header").isNotNull())
        .select("batch_id")
        .join(r.unreadable_batches, "batch_id", "left_anti")
    )
    return (
        readable.join(manifest_summary(manifest_lines), "batch_id", "left")
        .join(r.batch_counts, "batch_id", "left")
        .crossJoin(next_ingest_id(ingest_log))
        .select(
            "batch_id",
            "next_ingest_id",
            F.coalesce("n_experiments", F.lit(0)).cast("long").alias("n_experiments"),
            F.coalesce("n_results", F.lit(0)).cast("long").alias("n_results"),
            (F.coalesce("n_resolved", F.lit(0)) - F.coalesce("n_results", F.lit(0)))
            .cast("long")
            .alias("n_results_dropped"),
            "experiment_ids",
        )
    )
