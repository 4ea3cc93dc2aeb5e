"""Compare results that are delivered again with the stored ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.operators.results import ResultLines
from batchgate.operators.staging import manifest_ids
from batchgate.operators.unicode_ids import id_key_table
from batchgate.session import materialize

PAIR = ("batch_id", "experiment_id", "stored_id")


def redelivered(manifest_lines: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """(batch_id, experiment_id, stored_id): manifest ids whose normalized form is stored, in whatever spelling."""
    ids, stored = manifest_ids(manifest_lines), stored_ids.select("experiment_id").distinct()
    keys = id_key_table(ids.select("experiment_id").union(stored))
    stored_keys = stored.join(keys, "experiment_id").select(F.col("experiment_id").alias("stored_id"), "normalized_id")
    return ids.join(keys, "experiment_id").join(stored_keys, "normalized_id").select(*PAIR)


def _spread(side: str) -> list[Column]:
    """The least and largest log2fc, and the same of the finite ones: repeated genes can have several."""
    finite = F.when(F.abs("log2fc") < float("inf"), F.col("log2fc"))
    return [
        F.min("log2fc").alias(f"{side}_low"),
        F.max("log2fc").alias(f"{side}_high"),
        F.min(finite).alias(f"{side}_low_finite"),
        F.max(finite).alias(f"{side}_high_finite"),
    ]


def compare_with_store(r: ResultLines, de_results: DataFrame) -> DataFrame:
    """For each delivered experiment and each stored spelling of it, how its genes and their log2fc differ.

    A gene is equal when all its new values are the stored one.  Both sides are reduced to the experiments in
    question and then to one row per gene, before they meet."""
    pairs = materialize(redelivered(r.manifest_lines, de_results), "redelivered")
    lines = r.usable_lines(pairs.select("batch_id").distinct()).join(pairs, ["batch_id", "experiment_id"], "left_semi")
    new = lines.groupBy("batch_id", "experiment_id", "gene_id").agg(*_spread("new")).join(pairs, ["batch_id", "experiment_id"])
    rows = de_results.withColumnRenamed("experiment_id", "stored_id").join(pairs, "stored_id", "left_semi")
    old = rows.groupBy("stored_id", "gene_id").agg(*_spread("old")).join(pairs, "stored_id")
    genes = new.join(old, [*PAIR, "gene_id"], "full")
    shared = F.col("new_low").isNotNull() & F.col("old_low").isNotNull()
    equal = shared & (F.col("new_low") == F.col("old_high")) & (F.col("new_high") == F.col("old_low"))
    difference = F.greatest(F.col("new_high_finite") - F.col("old_low_finite"), F.col("old_high_finite") - F.col("new_low_finite"))
    counts = genes.groupBy(*PAIR).agg(
        F.count_if(F.col("old_low").isNull()).alias("n_only_new"),
        F.count_if(F.col("new_low").isNull()).alias("n_only_stored"),
        F.count_if(equal).alias("n_equal"),
        F.count_if(shared & ~equal).alias("n_changed"),
        F.max(difference).alias("max_difference"),
    )
    return counts
