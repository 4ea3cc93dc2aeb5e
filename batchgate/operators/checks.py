"""The ingest's fatal checks.

Every check returns ``DataFrame[batch_id, offender]`` over all pending batches;
a batch passes a check when the check gives it no row.  Checks are listed in
the order an ingest judges them (see :data:`batchgate.schemas.CHECK_ORDER`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import (
    codepoints,
    has_non_ascii,
    is_bad_date,
    is_csv,
    nullify,
)
from batchgate.operators.results import ResultLines
from batchgate.operators.staging import manifest_ids
from batchgate.operators.unicode_ids import id_key_table
from batchgate.schemas import (
    DECLARED_MANIFEST_HEADER,
    ID_LIST_SEPARATOR,
    NULL_ID_LABEL,
    REQUIRED_FIELDS,
)

OFFENDER_COLUMNS = ("batch_id", "offender")


def _id_or_label():
    return F.coalesce(nullify("experiment_id"), F.lit(NULL_ID_LABEL))


def check_batch_layout(batches: DataFrame, result_files: DataFrame) -> DataFrame:
    """Batches that cannot be ingested at all: no manifest, no results folder,
    or no '.csv' file in it (a batch may give several rows)."""
    csv_files = (
        result_files.where(is_csv("file_name"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_csv"))
    )
    b = batches.join(csv_files, "batch_id", "left")
    problems = F.array(
        F.when(F.col("manifest_header").isNull(), F.lit("missing manifest")),
        F.when(~F.coalesce(F.col("has_results_dir"), F.lit(False)), F.lit("missing results folder")),
        F.when(F.coalesce(F.col("n_csv"), F.lit(0)) == 0, F.lit("no result files")),
    )
    return (
        b.select("batch_id", F.explode(problems).alias("offender"))
        .where(F.col("offender").isNotNull())
    )


def check_manifest_header(batches: DataFrame) -> DataFrame:
    """Batches whose manifest header is not exactly the declared one."""
    return batches.where(
        F.col("manifest_header").isNotNull()
        & (F.col("manifest_header") != DECLARED_MANIFEST_HEADER)
    ).select("batch_id", F.col("manifest_header").alias("offender"))


def check_manifest_dates(manifest_lines: DataFrame) -> DataFrame:
    """Manifest lines whose date is present but not an accepted calendar date."""
    return manifest_lines.where(is_bad_date("date_added")).select(
        "batch_id", F.concat(_id_or_label(), F.lit(": "), F.col("date_added")).alias("offender")
    )


def check_required_fields(manifest_lines: DataFrame) -> DataFrame:
    """Manifest lines lacking a required field."""
    missing = None
    for f in REQUIRED_FIELDS:
        cond = nullify(f).isNull()
        missing = cond if missing is None else (missing | cond)
    return manifest_lines.where(missing).select("batch_id", _id_or_label().alias("offender"))


def check_unique_ids(manifest_lines: DataFrame) -> DataFrame:
    """Ids on more than one manifest line of the same batch."""
    return (
        manifest_lines.select("batch_id", nullify("experiment_id").alias("offender"))
        .where(F.col("offender").isNotNull())
        .groupBy("batch_id", "offender")
        .count()
        .where(F.col("count") > 1)
        .select(*OFFENDER_COLUMNS)
    )


def check_reserved_delimiter(manifest_lines: DataFrame) -> DataFrame:
    """Ids holding the ingest log's list separator."""
    ids = nullify("experiment_id")
    return manifest_lines.where(ids.contains(ID_LIST_SEPARATOR)).select(
        "batch_id", ids.alias("offender")
    )


def check_new_ids(manifest_lines: DataFrame, experiments: DataFrame) -> DataFrame:
    """Manifest lines whose id is already stored (exact, binary comparison)."""
    stored = experiments.select("experiment_id").where(F.col("experiment_id").isNotNull()).distinct()
    lines = manifest_lines.select("batch_id", nullify("experiment_id").alias("experiment_id"))
    return lines.join(stored, "experiment_id", "left_semi").select(
        "batch_id", F.col("experiment_id").alias("offender")
    )


def check_malformed_lines(r: ResultLines) -> DataFrame:
    """Result lines with an unparsable number or the wrong field count."""
    return r.problem_lines().select(
        "batch_id", F.concat(F.col("file_name"), F.lit(": "), F.col("problem")).alias("offender")
    )


def malformed_line_counts(r: ResultLines) -> DataFrame:
    """(batch_id, n_offenders) of check_malformed_lines, from per-file counts."""
    return (
        r.files.groupBy("batch_id")
        .agg(F.sum("n_problems").alias("n_offenders"))
        .where(F.col("n_offenders") > 0)
    )


def check_orphan_files(manifest_lines: DataFrame, r: ResultLines) -> DataFrame:
    """Files with lines whose id matches no manifest id of the batch; non-ASCII
    ids are followed by their code points."""
    ids = manifest_ids(manifest_lines).withColumnRenamed("experiment_id", "file_id")
    with_lines = r.files.select("batch_id", F.col("file_experiment_id").alias("file_id"))
    orphans = with_lines.join(ids, ["batch_id", "file_id"], "left_anti")
    fid = F.col("file_id")
    return orphans.select(
        "batch_id",
        F.when(
            has_non_ascii(fid), F.concat(fid, F.lit(" ("), codepoints(fid), F.lit(")"))
        ).otherwise(fid).alias("offender"),
    )


def check_missing_files(manifest_lines: DataFrame, r: ResultLines) -> DataFrame:
    """Manifest lines whose id contributed no result line (repeats each count)."""
    lines = manifest_lines.select("batch_id", nullify("experiment_id").alias("file_id")).where(
        F.col("file_id").isNotNull()
    )
    with_lines = r.files.select("batch_id", F.col("file_experiment_id").alias("file_id"))
    return lines.join(with_lines, ["batch_id", "file_id"], "left_anti").select(
        "batch_id", F.col("file_id").alias("offender")
    )


def check_usable_rows(manifest_lines: DataFrame, r: ResultLines) -> DataFrame:
    """Manifest lines whose every result line was dropped (or never read)."""
    lines = manifest_lines.select("batch_id", nullify("experiment_id").alias("experiment_id")).where(
        F.col("experiment_id").isNotNull()
    )
    return lines.join(r.usable_experiments, ["batch_id", "experiment_id"], "left_anti").select(
        "batch_id", F.col("experiment_id").alias("offender")
    )


def check_unique_pairs(r: ResultLines) -> DataFrame:
    """Gene and experiment pairs on two or more usable lines of a batch."""
    return r.pair_findings.where(F.col("n") > 1).select(
        "batch_id", F.concat_ws("/", "gene_id", "experiment_id").alias("offender")
    )


def check_known_genes(r: ResultLines) -> DataFrame:
    """Genes on usable lines that the catalog does not hold (exact match)."""
    if r.genes is None:
        raise ValueError("judging genes needs the gene catalog")
    return (
        r.pair_findings.where(~F.col("known"))
        .select("batch_id", F.col("gene_id").alias("offender"))
        .distinct()
    )


def check_ambiguous_ids(
    manifest_lines: DataFrame, experiments: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Normalized ids that two or more spellings share, at least one from the batch.

    Works without pairing batches with the store: per normalized id the store
    contributes a count of its spellings, and per batch group the spellings the
    store also holds are subtracted, so the union size is exact.  ``keys``
    (experiment_id, normalized_id) may be given when already computed.
    """
    batch_ids = manifest_ids(manifest_lines)
    stored = (
        experiments.select("experiment_id").where(F.col("experiment_id").isNotNull()).distinct()
    )
    if keys is None:
        keys = id_key_table(batch_ids.select("experiment_id").union(stored))
    in_batch = batch_ids.join(keys, "experiment_id").join(
        stored.withColumn("in_store", F.lit(True)), "experiment_id", "left"
    )
    groups = in_batch.groupBy("batch_id", "normalized_id").agg(
        F.count(F.lit(1)).alias("n_batch"),
        F.count_if(F.col("in_store").isNotNull()).alias("n_common"),
    )
    store_groups = (
        stored.join(keys, "experiment_id").groupBy("normalized_id").agg(F.count(F.lit(1)).alias("n_store"))
    )
    return (
        groups.join(store_groups, "normalized_id", "left")
        .where(
            F.col("n_batch") + F.coalesce(F.col("n_store"), F.lit(0)) - F.col("n_common") >= 2
        )
        .select("batch_id", F.col("normalized_id").alias("offender"))
    )
