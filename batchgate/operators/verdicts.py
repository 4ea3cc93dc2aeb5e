"""Judge batches: every check's offenders, the first failing check, and a
readable message per failing check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchgate.operators import checks as C
from batchgate.operators.results import ResultLines
from batchgate.operators.unicode_ids import id_key_table
from batchgate.schemas import CHECK_ORDER, OFFENDER_SAMPLE_SIZE
from batchgate.session import materialize, run_together
from batchgate.sources.tables import BatchTables


def result_lines_of(t: BatchTables) -> ResultLines:
    return ResultLines(t.result_files, t.result_lines, t.manifest_lines, t.genes)


def store_independent_offenders(t: BatchTables, r: ResultLines | None = None) -> dict[str, DataFrame]:
    """Offenders of the checks that look at nothing but the batch and the catalog."""
    r = r or result_lines_of(t)
    return {
        "check_batch_layout": C.check_batch_layout(t.batches, t.result_files),
        "check_manifest_header": C.check_manifest_header(t.batches),
        "check_manifest_dates": C.check_manifest_dates(t.manifest_lines),
        "check_required_fields": C.check_required_fields(t.manifest_lines),
        "check_unique_ids": C.check_unique_ids(t.manifest_lines),
        "check_reserved_delimiter": C.check_reserved_delimiter(t.manifest_lines),
        "check_malformed_lines": C.check_malformed_lines(r),
        "check_orphan_files": C.check_orphan_files(t.manifest_lines, r),
        "check_missing_files": C.check_missing_files(t.manifest_lines, r),
        "check_usable_rows": C.check_usable_rows(t.manifest_lines, r),
        "check_unique_pairs": C.check_unique_pairs(r),
        "check_known_genes": C.check_known_genes(r),
    }


def store_dependent_offenders(t: BatchTables, keys: DataFrame | None = None) -> dict[str, DataFrame]:
    """Offenders of the checks that compare a batch with the store."""
    return {
        "check_new_ids": C.check_new_ids(t.manifest_lines, t.experiments),
        "check_ambiguous_ids": C.check_ambiguous_ids(t.manifest_lines, t.experiments, keys),
    }


def labelled(frames: dict[str, DataFrame]) -> DataFrame:
    """One frame of (check_order, check_name, batch_id, offender)."""
    out = None
    for name, frame in frames.items():
        part = frame.select(
            F.lit(CHECK_ORDER.index(name)).alias("check_order"),
            F.lit(name).alias("check_name"),
            "batch_id",
            "offender",
        )
        out = part if out is None else out.unionByName(part)
    return out


def _prepared(t: BatchTables) -> tuple[ResultLines, DataFrame]:
    """The result line summary and the id match keys, built at the same time
    since neither depends on the other."""
    r = result_lines_of(t)
    ids = C.manifest_ids(t.manifest_lines).select("experiment_id")
    stored = t.experiments.select("experiment_id")
    _, keys = run_together(lambda: r.gene_findings, lambda: id_key_table(ids.union(stored)))
    return r, keys


def check_offenders(t: BatchTables) -> DataFrame:
    """Every offender of every check, labelled with the check and its order."""
    r, keys = _prepared(t)
    frames = store_independent_offenders(t, r)
    frames.update(store_dependent_offenders(t, keys))
    return labelled({name: frames[name] for name in CHECK_ORDER})


def labelled_counts(frames: dict[str, DataFrame], r: ResultLines | None = None) -> DataFrame:
    """(batch_id, check_order, check_name, n_offenders) of the given checks.

    All checks are counted in one aggregation over their union.  Unreadable
    lines can be as many as the lines themselves, so with ``r`` their count
    comes from the per-file summary instead of from one row per line.
    """
    parts = []
    for name, frame in frames.items():
        if name == "check_malformed_lines" and r is not None:
            rows = C.malformed_line_counts(r).select("batch_id", F.col("n_offenders").alias("n"))
        else:
            rows = frame.select("batch_id", F.lit(1).cast("long").alias("n"))
        parts.append(
            rows.select(
                "batch_id",
                F.lit(CHECK_ORDER.index(name)).alias("check_order"),
                F.lit(name).alias("check_name"),
                F.col("n").cast("long").alias("n"),
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("batch_id", "check_order", "check_name").agg(
        F.sum("n").cast("long").alias("n_offenders")
    )


def check_counts(t: BatchTables) -> DataFrame:
    """Offender counts of every check per batch."""
    r, keys = _prepared(t)
    frames = store_independent_offenders(t, r)
    frames.update(store_dependent_offenders(t, keys))
    return labelled_counts(frames, r)


def first_failures(counts: DataFrame) -> DataFrame:
    """Per batch with any offender: the earliest failing check and its count."""
    return counts.groupBy("batch_id").agg(
        F.min(F.struct("check_order", "check_name", "n_offenders")).alias("first")
    ).select(
        "batch_id",
        F.col("first.check_name").alias("failed_check"),
        F.col("first.n_offenders").alias("n_offenders"),
    )


def batch_first_failure(batches: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per batch: its first failing check (NULL when all pass).

    ``counts`` is (batch_id, check_order, check_name, n_offenders), as from
    :func:`check_counts`."""
    first = first_failures(counts)
    return batches.select("batch_id").join(first, "batch_id", "left").select(
        "batch_id",
        "failed_check",
        F.coalesce(F.col("n_offenders"), F.lit(0)).cast("long").alias("n_offenders"),
    )


def summarize_offenders(offenders: DataFrame, sample: int = OFFENDER_SAMPLE_SIZE) -> DataFrame:
    """Per batch and failing check: exact offender count and the ``sample``
    smallest offenders by code point, repeats kept, joined by ', '.

    The checks run once: equal offenders are counted together and stored, and both results come
    from that.  The ranking keeps only ``sample`` rows per group before and after the
    shuffle (Spark inserts a per-partition group limit), so a check with
    millions of offenders in one batch never gathers them in one task.
    """
    group = ["batch_id", "check_name"]
    counted = materialize(offenders.groupBy(*group, "offender").agg(F.count(F.lit(1)).alias("n")), "offenders")
    w = Window.partitionBy(*group).orderBy("offender")
    repeats = F.least("n", F.lit(sample)).cast("int").alias("repeats")
    smallest = counted.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= sample)
    top = smallest.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("rn", "offender", repeats))).alias("top"))
    listed = F.flatten(F.transform("top", lambda s: F.array_repeat(s["offender"], s["repeats"])))
    counts = counted.groupBy(*group).agg(F.sum("n").alias("n_offenders"))
    return counts.join(top, group).select(*group, "n_offenders", F.array_join(F.slice(listed, 1, sample), ", ").alias("offenders"))
