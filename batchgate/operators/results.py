"""Result lines, typed once and summarized before anything is joined.

Result lines are by far the largest input, so the checks never join them with
another table.  Each line is typed in the scan (null tokens, number parsing,
problem flags; no shuffle) and then summarized twice:

* ``shapes``: per (batch, file, field count) -- how many lines, how many are
  unreadable, drop causes.  Map-side combining shrinks this to a few rows per
  file before the shuffle, and comparing the field count with the file's
  header width happens on those rows, not per line.  ``files`` rolls it up
  per file; with the manifest match and the batch's readability it becomes
  ``readable_files``, which every per-file and per-batch answer (drop report,
  usable experiments, log counts, orphan and missing files) reads.
* ``pair_findings``: per (batch, file, gene) over usable lines -- the one
  shuffle as large as the lines, needed to find repeated gene/experiment
  pairs.  Nearly every line is a pair of its own, so lines are dealt to tasks
  of a fixed size first and a task's memory does not grow with the input.
  Only pairs that repeat or name a gene outside the catalog are kept.

Both summaries are small (one row per file; one per offending pair), so they
are written to the shared folder when first used: every check of a job
then reads them instead of scanning the lines again, and a lost executor
cannot force the line scan to be redone.  No summary groups lines by less than
file and gene without combining them map-side first, so a hot batch or file
never sends all its lines to one task.  Jobs that return lines (``read`` / ``resolved``) join them only to the
exceptions: the unreadable batches and the files that match no experiment.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import file_id, header_width, is_csv, is_number, nullify, number_value, to_double
from batchgate.session import deal, materialize


def typed_lines(result_lines: DataFrame, *others: str) -> DataFrame:
    """Lines of '.csv' files with typed values and the first unreadable value; ``others`` are columns to keep."""
    lv, sv = nullify("log2fc"), nullify("stat_value")
    bad_value = F.when(lv.isNotNull() & ~is_number(lv), F.col("log2fc")).when(
        sv.isNotNull() & ~is_number(sv), F.col("stat_value")
    )
    return result_lines.where(is_csv("file_name")).select(
        "batch_id",
        "file_name",
        "n_fields",
        nullify("gene_id").alias("gene_id"),
        to_double(lv).alias("log2fc"),
        to_double(sv).alias("stat_value"),
        bad_value.alias("bad_value"),
        *others,
    )


def log2fc_missing() -> Column:
    return F.col("log2fc").isNull() | F.isnan("log2fc")


def would_be_usable() -> Column:
    """A line is usable, given its file matches the manifest, with a gene and a real log2fc."""
    return F.col("gene_id").isNotNull() & F.col("log2fc").isNotNull() & ~F.isnan("log2fc")


def file_widths(result_files: DataFrame) -> DataFrame:
    """One row per '.csv' file with its header width (copies collapse)."""
    return (
        result_files.where(is_csv("file_name"))
        .select("batch_id", "file_name", header_width("header").alias("header_width"))
        .dropDuplicates(["batch_id", "file_name"])
    )


class ResultLines:
    """The typed lines of one set of batches and their summaries.

    ``manifest_lines`` is needed to match files to experiments and ``genes`` to
    find unknown genes.  Summaries are computed once per instance.
    """

    def __init__(
        self,
        result_files: DataFrame,
        result_lines: DataFrame,
        manifest_lines: DataFrame | None = None,
        genes: DataFrame | None = None,
        with_pairs: bool | None = None,
    ):
        self.result_files = result_files
        self.result_lines = result_lines
        self.manifest_lines = manifest_lines
        self.genes = genes
        self.with_pairs = genes is not None if with_pairs is None else with_pairs

    @cached_property
    def typed(self) -> DataFrame:
        return typed_lines(self.result_lines)

    @cached_property
    def flagged(self) -> DataFrame:
        """What the summaries need of each line: its file, field count, gene and flags.

        Stored if there are gene pairs to find: reading the numbers is most of the
        work, and both summaries use them."""
        lines = self.typed.select(
            "batch_id",
            "file_name",
            "n_fields",
            "gene_id",
            F.col("bad_value").isNotNull().alias("bad"),
            log2fc_missing().alias("log_missing"),
            would_be_usable().alias("usable"),
        )
        return materialize(lines, "line_flags") if self.with_pairs else lines

    @cached_property
    def shape_counts(self) -> DataFrame:
        """Line counts per (batch_id, file_name, n_fields), stored."""
        counts = [
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if("bad").alias("n_bad"),
            F.count_if(F.col("gene_id").isNull()).alias("n_gene_null"),
            F.count_if("log_missing").alias("n_log_missing"),
            F.count_if(~F.col("usable")).alias("n_incomplete"),
        ]
        return materialize(self.flagged.groupBy("batch_id", "file_name", "n_fields").agg(*counts), "line_shapes")

    @cached_property
    def gene_findings(self) -> DataFrame:
        """(batch_id, file_name, gene_id, n, known) of usable genes that repeat in
        their file or that the catalog lacks, stored."""
        if not self.with_pairs:
            raise ValueError("gene pairs were not summarized; build ResultLines with with_pairs=True")
        pair = ["batch_id", "file_name", "gene_id"]
        usable = F.col("n_lines") - F.col("n_incomplete")
        n_usable = self.shape_counts.agg(F.coalesce(F.sum(usable), F.lit(0))).first()[0]
        lines = deal(self.flagged.where("usable").select(*pair), n_usable, *pair)
        pairs = lines.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
        if self.genes is None:
            return materialize(pairs.where("n > 1").withColumn("known", F.lit(None).cast("boolean")), "gene_findings")
        # Genes outside the catalog are few, so the pairs are joined to these and not to the catalog.
        named = self.flagged.where("usable").select("gene_id").distinct()
        unknown = materialize(named.join(self.genes.select("gene_id"), "gene_id", "left_anti"), "unknown_genes")
        found = pairs.join(unknown.withColumn("unknown", F.lit(True)), "gene_id", "left")
        return materialize(
            found.select(*pair, "n", F.col("unknown").isNull().alias("known")).where("n > 1 or not known"), "gene_findings"
        )

    @cached_property
    def shapes(self) -> DataFrame:
        """Per (batch_id, file_name, n_fields): counts, ``ragged`` and ``n_problems``."""
        ragged = F.coalesce(F.col("n_fields") != F.col("header_width"), F.lit(False))
        return (
            self.shape_counts.join(file_widths(self.result_files), ["batch_id", "file_name"], "left")
            .withColumn("ragged", ragged)
            .withColumn("n_problems", F.when(F.col("ragged"), F.col("n_lines")).otherwise(F.col("n_bad")))
        )

    @cached_property
    def files(self) -> DataFrame:
        """Per '.csv' file holding lines: line counts and problems."""
        per_file = self.shapes.groupBy("batch_id", "file_name").agg(
            *[
                F.sum(c).alias(c)
                for c in ("n_lines", "n_bad", "n_gene_null", "n_log_missing", "n_incomplete", "n_problems")
            ]
        )
        return per_file.withColumn("file_experiment_id", file_id("file_name"))

    @cached_property
    def unreadable_batches(self) -> DataFrame:
        """Distinct batch_id of batches with an unparsable number or a ragged line."""
        return self.files.where(F.col("n_problems") > 0).select("batch_id").distinct()

    @cached_property
    def readable_files(self) -> DataFrame:
        """Per file of a readable batch: counts, matched experiment_id (or NULL),
        usable and dropped lines."""
        from batchgate.operators.staging import manifest_ids

        if self.manifest_lines is None:
            raise ValueError("matching files to experiments needs the manifest lines")
        files = self.files.join(self.unreadable_batches, "batch_id", "left_anti")
        ids = manifest_ids(self.manifest_lines).withColumn("file_experiment_id", F.col("experiment_id"))
        matched = F.col("experiment_id").isNotNull()
        return files.join(ids, ["batch_id", "file_experiment_id"], "left").select(
            "batch_id",
            "file_name",
            "file_experiment_id",
            "experiment_id",
            "n_lines",
            "n_gene_null",
            "n_log_missing",
            F.when(matched, F.col("n_lines") - F.col("n_incomplete")).otherwise(F.lit(0)).alias("n_usable"),
            F.when(matched, F.col("n_incomplete")).otherwise(F.col("n_lines")).alias("n_dropped"),
        )

    @cached_property
    def pair_findings(self) -> DataFrame:
        """(batch_id, gene_id, experiment_id, n, known) for usable gene/experiment
        pairs of readable batches that repeat (n > 1) or whose gene the catalog
        lacks; ``known`` is NULL when no catalog was given."""
        matched = self.readable_files.where(F.col("experiment_id").isNotNull()).select(
            "batch_id", "file_name", "experiment_id"
        )
        return self.gene_findings.join(matched, ["batch_id", "file_name"]).select(
            "batch_id", "gene_id", "experiment_id", "n", "known"
        )

    @cached_property
    def usable_experiments(self) -> DataFrame:
        """Distinct (batch_id, experiment_id) with at least one usable line."""
        return (
            self.readable_files.where(F.col("n_usable") > 0)
            .select("batch_id", "experiment_id")
            .distinct()
        )

    @cached_property
    def batch_counts(self) -> DataFrame:
        """Per readable batch: resolved lines and usable lines."""
        return self.readable_files.groupBy("batch_id").agg(
            F.sum("n_lines").alias("n_resolved"), F.sum("n_usable").alias("n_results")
        )

    @cached_property
    def _readable_lines(self) -> DataFrame:
        lines = self.typed.where(F.col("batch_id").isNotNull()).join(self.unreadable_batches, "batch_id", "left_anti")
        return lines.withColumn("file_experiment_id", file_id("file_name"))

    def read(self) -> DataFrame:
        """Typed lines of readable batches (the rows of ``read_results``)."""
        return self._readable_lines.select("batch_id", "gene_id", "file_experiment_id", "log2fc", "stat_value")

    def resolved(self) -> DataFrame:
        """Typed lines of readable batches with the matched experiment_id, which is the file's own id or NULL."""
        unmatched = self.readable_files.where(F.col("experiment_id").isNull()).select(
            "batch_id", "file_name", F.lit(True).alias("unmatched")
        )
        return self._readable_lines.join(unmatched, ["batch_id", "file_name"], "left").select(
            "batch_id",
            "gene_id",
            F.when(F.col("unmatched").isNull(), F.col("file_experiment_id")).alias("experiment_id"),
            "file_experiment_id",
            "log2fc",
            "stat_value",
        )

    def usable_lines(self, batches: DataFrame) -> DataFrame:
        """The usable lines of ``batches`` (batch_id and any other columns, which are kept).

        Only files that give a usable line are joined to the lines.  Their batches are readable, so
        every value is a number or missing and is not checked again.  The files are stored first: with
        their size known, they are sent to the lines and not shuffled with them."""
        own = [c for c in batches.columns if c != "batch_id"]
        files = self.readable_files.where(F.col("n_usable") > 0).join(batches, "batch_id")
        files = materialize(files.select("batch_id", "file_name", "experiment_id", *own), "usable_files")
        lines = self.result_lines.where(is_csv("file_name")).select(
            "batch_id",
            "file_name",
            nullify("gene_id").alias("gene_id"),
            *[number_value(nullify(c)).alias(c) for c in ("log2fc", "stat_value")],
        )
        return (
            lines.where(would_be_usable())
            .join(files, ["batch_id", "file_name"])
            .select("batch_id", "gene_id", "experiment_id", "log2fc", "stat_value", *own)
        )

    @cached_property
    def problem_shapes(self) -> DataFrame:
        """The (batch_id, file_name, n_fields) with unreadable lines and whether they are ragged, stored."""
        return materialize(
            self.shapes.where(F.col("n_problems") > 0).select("batch_id", "file_name", "n_fields", "ragged"), "problem_shapes"
        )

    def problem_lines(self) -> DataFrame:
        """Unreadable lines with the offending text: an unparsable value first,
        else 'ragged line' (the field count differs from the header).  Only lines of a
        (file, field count) that has problems are read for their values."""
        shape = ["batch_id", "file_name", "n_fields"]
        found = self.problem_shapes.withColumnsRenamed({c: f"of_{c}" for c in shape})
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in shape]
        lines = typed_lines(self.result_lines.join(found, same), "ragged")
        return lines.where(F.col("bad_value").isNotNull() | F.col("ragged")).select(
            "batch_id", "file_name", F.coalesce(F.col("bad_value"), F.lit("ragged line")).alias("problem")
        )
