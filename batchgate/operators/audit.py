"""Read-only audits of the stored tables.

The delta audit finds look-alike deltas that older loads stored; the integrity
and log audits re-run the ingest's rules over what is stored.  Nothing here
writes.  The large stored table, ``de_results``, is only ever filtered or
aggregated by key before it meets another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import codepoints, has_variant
from batchgate.operators.unicode_ids import with_normalized
from batchgate.schemas import AUDITED_EXPERIMENT_FIELDS, ID_LIST_SEPARATOR
from batchgate.sources.store import split_ids


def audit_experiments(experiments: DataFrame, fields=AUDITED_EXPERIMENT_FIELDS) -> DataFrame:
    """Stored experiments with a look-alike delta in an audited text column."""
    hit = None
    for f in fields:
        hit = has_variant(f) if hit is None else (hit | has_variant(f))
    return (
        experiments.where(hit)
        .select(
            "experiment_id",
            "strain",
            "genetic_background",
            "display_label",
            codepoints("experiment_id").alias("experiment_id_codepoints"),
        )
        .orderBy("experiment_id")
    )


def audit_results(de_results: DataFrame) -> DataFrame:
    """Stored result rows per experiment id that holds a look-alike delta."""
    return (
        de_results.where(has_variant("experiment_id"))
        .groupBy("experiment_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("experiment_id", "n_rows", codepoints("experiment_id").alias("codepoints"))
        .orderBy("experiment_id")
    )


def audit_store(experiments: DataFrame, de_results: DataFrame) -> DataFrame:
    """One row: stored experiments, those whose id needs fixing, affected result rows."""
    e = experiments.agg(
        F.count(F.lit(1)).alias("experiments_total"),
        F.count_if(has_variant("experiment_id")).alias("experiments_needing_fix"),
    )
    r = de_results.agg(F.count_if(has_variant("experiment_id")).alias("de_results_rows_affected"))
    return e.crossJoin(r)


def audit_store_reports(experiments: DataFrame, de_results: DataFrame) -> dict[str, DataFrame]:
    """The summary together with both detail reports."""
    return {
        "audit_store": audit_store(experiments, de_results),
        "audit_experiments": audit_experiments(experiments),
        "audit_results": audit_results(de_results),
    }


def store_ambiguous_ids(experiments: DataFrame) -> DataFrame:
    """Stored ids that collide with other stored ids after normalization."""
    ids = with_normalized(
        experiments.select("experiment_id").where(F.col("experiment_id").isNotNull()).distinct()
    )
    return (
        ids.groupBy("normalized_id")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.array_sort(F.collect_list("experiment_id")).alias("spellings"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def store_integrity(experiments: DataFrame, de_results: DataFrame, genes: DataFrame) -> DataFrame:
    """Violations of the ingest's integrity rules in the store, one row per rule."""
    result_ids = de_results.select("experiment_id").distinct()
    stored_ids = experiments.select("experiment_id")

    def n(name: str, frame: DataFrame) -> DataFrame:
        return frame.agg(F.count(F.lit(1)).alias("n_offenders")).select(
            F.lit(name).alias("check_name"), "n_offenders"
        )

    parts = [
        n(
            "duplicate_pair",
            de_results.groupBy("gene_id", "experiment_id").count().where(F.col("count") > 1),
        ),
        n("orphan_result", result_ids.join(stored_ids, "experiment_id", "left_anti")),
        n(
            "unknown_gene",
            de_results.select("gene_id").distinct().join(genes.select("gene_id"), "gene_id", "left_anti"),
        ),
        n(
            "experiment_without_results",
            stored_ids.join(result_ids, "experiment_id", "left_anti"),
        ),
        n("reserved_delimiter", stored_ids.where(F.col("experiment_id").contains(ID_LIST_SEPARATOR))),
        n("nan_log2fc", de_results.where(F.isnan("log2fc"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def listed_ids(ingest_log: DataFrame) -> DataFrame:
    """(ingest_id, pos, experiment_id) for each id a log row lists."""
    return ingest_log.select("ingest_id", F.posexplode(split_ids("experiment_ids")).alias("pos", "experiment_id"))


def ingest_log_consistency(ingest_log: DataFrame, experiments: DataFrame, de_results: DataFrame) -> DataFrame:
    """Each log row checked against the stored rows of the experiments it lists."""
    listed = listed_ids(ingest_log)
    stored = experiments.select("experiment_id").distinct().withColumn("found", F.lit(True))
    per_id = de_results.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("n_rows"))
    found = (
        listed.join(stored, "experiment_id", "left")
        .groupBy("ingest_id")
        .agg(F.count(F.lit(1)).alias("n_listed"), F.count_if(F.col("found").isNotNull()).alias("n_found"))
    )
    results = (
        listed.select("ingest_id", "experiment_id")
        .distinct()
        .join(per_id, "experiment_id")
        .groupBy("ingest_id")
        .agg(F.sum("n_rows").alias("results_found"))
    )
    ids = split_ids("experiment_ids")
    base = ingest_log.select(
        "ingest_id",
        "n_experiments",
        "n_results",
        (ids == F.array_sort(ids)).alias("ids_sorted"),
    )
    out = base.join(found, "ingest_id", "left").join(results, "ingest_id", "left").select(
        "ingest_id",
        F.coalesce("n_listed", F.lit(0)).cast("long").alias("n_listed"),
        F.coalesce("n_found", F.lit(0)).cast("long").alias("n_found"),
        F.coalesce("results_found", F.lit(0)).cast("long").alias("results_found"),
        "ids_sorted",
        "n_experiments",
        "n_results",
    )
    consistent = (
        (F.col("n_listed") == F.col("n_experiments"))
        & (F.col("n_found") == F.col("n_listed"))
        & (F.col("results_found") == F.col("n_results"))
        & F.col("ids_sorted")
    )
    return out.select(
        "ingest_id",
        "n_listed",
        "n_found",
        "results_found",
        "ids_sorted",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def experiment_ingest_ids(experiments: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """Each stored experiment with the earliest ingest that lists it."""
    per_id = (
        listed_ids(ingest_log)
        .groupBy("experiment_id")
        .agg(F.min("ingest_id").alias("ingest_id"), F.count_distinct("ingest_id").alias("n_log_rows"))
    )
    return experiments.select("experiment_id").join(per_id, "experiment_id", "left").select(
        "experiment_id",
        "ingest_id",
        F.coalesce("n_log_rows", F.lit(0)).cast("long").alias("n_log_rows"),
    )
