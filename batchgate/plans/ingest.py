"""Ingest: judge pending batches against the store and publish those that pass.

Batches are taken in submission order ``(submitted_at, batch_id)``.  All but
two checks look only at a batch (and the fixed gene catalog), so they are
computed once for every batch together.  The other two -- ``check_new_ids``
and ``check_ambiguous_ids`` -- compare a batch with the store, which grows as
earlier batches commit.  Which batches commit is settled without pairing
batches with each other:

* a batch that fails anything against the initial store never commits;
* among the rest (the candidates), a batch commits exactly when no earlier
  committed candidate shares one of its normalized ids.  Rounds of two
  group-bys over (normalized id) decide every candidate whose earlier
  holders are all decided; each round decides at least the earliest open
  candidate, and the small per-batch state is checkpointed between rounds;
* each normalized id then has at most one committing batch, so the store a
  batch is judged against is the initial store plus, per normalized id, at
  most one spelling with the position of the batch that added it.

Every run saves its decisions before it publishes, in one log for the whole store
(``plans/``).  Publishing then writes each committed batch's experiments and results
partitions, and its log partition as the commit mark (see
:mod:`batchgate.sources.store`).  After a stop, the next run first publishes what was
decided and not stored yet, under the same ingest ids and date.

A committed batch is never judged again while it is in the store.  A rejected one is, since
its rows or the store may have changed.  The exception is a batch that failed a check of
its own rows that comes before every comparison with the store: it keeps that verdict as long as a
fingerprint of these rows stays the same.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.functions.text import is_csv, nullify
from batchgate.operators.results import ResultLines
from batchgate.operators.staging import (
    drop_report_of,
    manifest_ids,
    manifest_summary,
    next_ingest_id,
    read_manifest,
    stage_experiments,
)
from batchgate.operators.unicode_ids import id_key_table
from batchgate.operators.verdicts import (
    first_failures,
    labelled,
    labelled_counts,
    result_lines_of,
    store_dependent_offenders,
    store_independent_offenders,
    summarize_offenders,
)
from batchgate.schemas import CHECK_ORDER
from batchgate.session import materialize, run_together
from batchgate.sources.store import Store
from batchgate.sources.tables import BatchTables

COMMITTED = "committed"
REJECTED = "rejected"

# Checks that come before any comparison with the store.  They read only the tables below.
OWN_CHECKS = CHECK_ORDER[: CHECK_ORDER.index("check_new_ids")]
OWN_TABLES = ("batches", "manifest_lines", "result_files")
BATCH_TABLES = (*OWN_TABLES, "result_lines")


class IngestRejected(Exception):
    """A batch failed a check; nothing was written."""

    def __init__(
        self, batch_id: int, check_name: str, n_offenders: int, offenders: str, drop_report: DataFrame | None = None
    ):
        self.drop_report = drop_report
        self.batch_id = batch_id
        self.check_name = check_name
        self.n_offenders = n_offenders
        self.offenders = offenders
        super().__init__(
            f"batch {batch_id} failed {check_name}: {n_offenders} offender(s): {offenders}"
        )


def submission_order(batches: DataFrame, order_by: tuple[str, ...] = ("submitted_at",)) -> DataFrame:
    """(batch_id, ord) where ``ord`` sorts batches by submission, or by other columns."""
    return batches.select("batch_id", F.struct(*order_by, "batch_id").alias("ord"))


@dataclass
class IngestRun:
    """What one ingest run shares between its steps: the tables, the result
    line summaries and the match keys of every manifest and stored id."""

    t: BatchTables
    order_by: tuple[str, ...] = ("submitted_at",)

    @cached_property
    def r(self) -> ResultLines:
        return result_lines_of(self.t)

    @cached_property
    def order(self) -> DataFrame:
        return submission_order(self.t.batches, self.order_by)

    @cached_property
    def keys(self) -> DataFrame:
        ids = manifest_ids(self.t.manifest_lines).select("experiment_id")
        return id_key_table(ids.union(self.t.experiments.select("experiment_id")))

    @cached_property
    def batch_keys(self) -> DataFrame:
        """(batch_id, experiment_id, normalized_id) over distinct manifest ids."""
        return manifest_ids(self.t.manifest_lines).join(self.keys, "experiment_id")


def decide_commits(candidates: DataFrame, keys: DataFrame) -> DataFrame:
    """Greedy commit decisions for candidates taken in ``ord`` order.

    ``candidates`` is (batch_id, ord); ``keys`` is (batch_id, normalized_id) of
    the candidates.  Returns (batch_id, ord, committed).  Each round is two
    group-bys over small tables; the state (one row per candidate) is stored
    between rounds so that the plan never grows.
    """
    has_keys = keys.select("batch_id").distinct().withColumn("has_keys", F.lit(True))
    state = materialize(
        candidates.join(has_keys, "batch_id", "left").select(
            "batch_id",
            "ord",
            F.when(F.col("has_keys").isNull(), F.lit("C")).otherwise(F.lit("U")).alias("status"),
        ),
        "commit_state",
    )
    while state.where(F.col("status") == "U").limit(1).count() > 0:
        k = keys.join(state, "batch_id")
        per_norm = k.groupBy("normalized_id").agg(
            F.min(F.when(F.col("status") == "C", F.col("ord"))).alias("c_min"),
            F.min(F.when(F.col("status") == "U", F.col("ord"))).alias("u_min"),
        )
        per_batch = (
            k.where(F.col("status") == "U")
            .join(per_norm, "normalized_id")
            .groupBy("batch_id")
            .agg(
                F.max(F.coalesce(F.col("c_min") < F.col("ord"), F.lit(False))).alias("blocked"),
                F.min(F.coalesce(F.col("u_min") == F.col("ord"), F.lit(False))).alias("first"),
            )
        )
        state = materialize(
            state.join(per_batch, "batch_id", "left").select(
                "batch_id",
                "ord",
                F.when(F.col("status") != "U", F.col("status"))
                .when(F.col("blocked"), F.lit("R"))
                .when(F.col("first"), F.lit("C"))
                .otherwise(F.lit("U"))
                .alias("status"),
            ),
            "commit_state",
        )
    return state.select("batch_id", "ord", (F.col("status") == "C").alias("committed"))


def store_offenders(
    manifest_lines: DataFrame,
    order: DataFrame,
    stored: DataFrame,
    committed_keys: DataFrame,
    keys: DataFrame,
) -> dict[str, DataFrame]:
    """``check_new_ids`` and ``check_ambiguous_ids`` against a growing store.

    The store a batch sees is ``stored`` (the initial experiments) plus every
    row of ``committed_keys`` (experiment_id, normalized_id, c_ord) whose
    ``c_ord`` comes before the batch.  Each normalized id has at most one
    committed spelling, which keeps every join one-to-one per key.  ``keys``
    holds the match key of every manifest and stored id.
    """
    base = stored.select("experiment_id").where(F.col("experiment_id").isNotNull()).distinct()
    lines = (
        manifest_lines.select("batch_id", nullify("experiment_id").alias("experiment_id"))
        .where(F.col("experiment_id").isNotNull())
        .join(order, "batch_id")
    )
    first_commit = committed_keys.groupBy("experiment_id").agg(F.min("c_ord").alias("c_ord"))
    base_flag = base.withColumn("in_base", F.lit(True))
    flagged = lines.join(base_flag, "experiment_id", "left").join(first_commit, "experiment_id", "left")
    new_ids = flagged.where(
        F.col("in_base").isNotNull() | F.coalesce(F.col("c_ord") < F.col("ord"), F.lit(False))
    ).select("batch_id", F.col("experiment_id").alias("offender"))

    batch_ids = lines.select("batch_id", "experiment_id", "ord").distinct()
    per_norm_base = (
        base.join(keys, "experiment_id").groupBy("normalized_id").agg(F.count(F.lit(1)).alias("n_base"))
    )
    per_norm_commit = (
        committed_keys.join(base_flag, "experiment_id", "left")
        .groupBy("normalized_id")
        .agg(
            F.min_by("experiment_id", "c_ord").alias("x_c"),
            F.min("c_ord").alias("x_ord"),
            F.max(F.col("in_base").isNotNull()).alias("x_in_base"),
        )
    )
    x_visible = F.coalesce(F.col("x_ord") < F.col("ord"), F.lit(False))
    bk = (
        batch_ids.join(keys, "experiment_id")
        .join(base_flag, "experiment_id", "left")
        .join(per_norm_base, "normalized_id", "left")
        .join(per_norm_commit, "normalized_id", "left")
    )
    groups = bk.groupBy("batch_id", "normalized_id").agg(
        F.count(F.lit(1)).alias("n_batch"),
        F.count_if(
            F.col("in_base").isNotNull() | (x_visible & (F.col("experiment_id") == F.col("x_c")))
        ).alias("n_common"),
        F.max(F.coalesce(F.col("n_base"), F.lit(0))).alias("n_base"),
        F.max((x_visible & ~F.coalesce(F.col("x_in_base"), F.lit(False))).cast("int")).alias("x_extra"),
    )
    ambiguous = groups.where(
        F.col("n_batch") + F.col("n_base") + F.col("x_extra") - F.col("n_common") >= 2
    ).select("batch_id", F.col("normalized_id").alias("offender"))
    return {"check_new_ids": new_ids, "check_ambiguous_ids": ambiguous}


def batch_counts(t: BatchTables, r: ResultLines | None = None) -> DataFrame:
    """Per batch: manifest lines, usable and resolved lines, sorted id list."""
    r = r or result_lines_of(t)
    return (
        t.batches.select("batch_id")
        .join(manifest_summary(t.manifest_lines), "batch_id", "left")
        .join(r.batch_counts, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("n_experiments", F.lit(0)).alias("n_experiments"),
            F.coalesce("n_results", F.lit(0)).alias("n_results"),
            (F.coalesce("n_resolved", F.lit(0)) - F.coalesce("n_results", F.lit(0))).alias(
                "n_results_dropped"
            ),
            "experiment_ids",
        )
    )


def committed_keys_of(run: IngestRun, plan: DataFrame) -> DataFrame:
    return run.batch_keys.join(
        plan.where(F.col("status") == COMMITTED).select("batch_id", "ord"), "batch_id"
    ).select("experiment_id", "normalized_id", F.col("ord").alias("c_ord"))


def numbered(rows: DataFrame, by: str, first: int, name: str) -> DataFrame:
    """Rows with a column ``name`` that counts from ``first`` in the order of ``by``.

    Each range of the order is counted by itself and starts where the ranges before it end, so
    no task sees all rows."""
    ranged = materialize(rows.repartitionByRange(by).withColumn("range", F.spark_partition_id()), "ranges")
    starts, start = [], first
    for part, n in sorted(map(tuple, ranged.groupBy("range").count().collect())):
        starts.append((part, start))
        start += n
    own = F.row_number().over(Window.partitionBy("range").orderBy(by)) - 1
    offsets = ranged.sparkSession.createDataFrame(starts, "range int, start long")
    return ranged.withColumn(name, own).join(F.broadcast(offsets), "range").select(
        *rows.columns, (F.col(name) + F.col("start")).alias(name)
    )


def plan_ingest(t: BatchTables, run: IngestRun | None = None) -> DataFrame:
    """The verdict of every batch when all are ingested in submission order.

    Columns: batch_id, ord, status, failed_check, n_offenders, ingest_id,
    n_experiments, n_results, n_results_dropped, experiment_ids.  The plan is
    small (one row per batch) and is stored, since publishing reuses it.
    """
    run = run or IngestRun(t)
    run_together(lambda: run.r.gene_findings, lambda: run.keys)
    order, r = run.order, run.r
    local_counts = materialize(
        labelled_counts(store_independent_offenders(t, r), r), "local_counts"
    )
    initial_store_counts = labelled_counts(store_dependent_offenders(t, run.keys))
    failing = local_counts.select("batch_id").union(initial_store_counts.select("batch_id")).distinct()
    candidates = materialize(order.join(failing, "batch_id", "left_anti"), "candidates")
    keys = run.batch_keys.join(candidates.select("batch_id"), "batch_id", "left_semi")
    candidate_keys = materialize(keys.select("batch_id", "normalized_id").distinct(), "candidate_keys")
    decided = decide_commits(candidates, candidate_keys)
    committed_keys = keys.join(decided.where("committed"), "batch_id").select(
        "experiment_id", "normalized_id", F.col("ord").alias("c_ord")
    )
    growing = store_offenders(t.manifest_lines, order, t.experiments, committed_keys, run.keys)
    counts = local_counts.unionByName(labelled_counts(growing))
    verdicts = materialize(order.join(first_failures(counts), "batch_id", "left"), "verdicts")
    first_id = next_ingest_id(t.ingest_log).first()[0]
    passed = verdicts.where(F.col("failed_check").isNull()).select("batch_id", "ord")
    committed = numbered(passed, "ord", first_id, "ingest_id").select("batch_id", "ingest_id")
    plan = (
        verdicts.join(committed, "batch_id", "left")
        .join(batch_counts(t, r), "batch_id", "left")
        .select(
            "batch_id",
            "ord",
            F.when(F.col("failed_check").isNull(), F.lit(COMMITTED))
            .otherwise(F.lit(REJECTED))
            .alias("status"),
            "failed_check",
            F.coalesce("n_offenders", F.lit(0)).cast("long").alias("n_offenders"),
            F.col("ingest_id").cast("long").alias("ingest_id"),
            *[
                F.when(F.col("failed_check").isNull(), F.col(c)).cast("long").alias(c)
                for c in ("n_experiments", "n_results", "n_results_dropped")
            ],
            F.when(F.col("failed_check").isNull(), F.col("experiment_ids")).alias("experiment_ids"),
        )
    )
    return materialize(plan, "ingest_plan")


def rejection_report(run: IngestRun, plan: DataFrame) -> DataFrame:
    """For each rejected batch: its failing check, offender count and message.

    Only the checks that actually rejected a batch are evaluated again (the
    plan names at most one check per batch, so this is a short list).
    """
    t = run.t
    failed = {
        row["failed_check"]
        for row in plan.where(F.col("status") == REJECTED).select("failed_check").distinct().collect()
    }
    frames = {}
    if failed - {"check_new_ids", "check_ambiguous_ids"}:
        local = store_independent_offenders(t, run.r)
        frames.update({name: frame for name, frame in local.items() if name in failed})
    if failed & {"check_new_ids", "check_ambiguous_ids"}:
        growing = store_offenders(
            t.manifest_lines, run.order, t.experiments, committed_keys_of(run, plan), run.keys
        )
        frames.update({name: frame for name, frame in growing.items() if name in failed})
    rejected = plan.where(F.col("status") == REJECTED).select(
        "batch_id", F.col("failed_check").alias("check_name")
    )
    if not frames:
        return summarize_offenders(
            labelled({"check_batch_layout": t.batches.select("batch_id", F.lit("").alias("offender"))})
        ).limit(0)
    offenders = labelled(frames).join(rejected, ["batch_id", "check_name"], "left_semi")
    return summarize_offenders(offenders)


def publish_plan(
    t: BatchTables, store: Store, plan: DataFrame, as_of=None, r: ResultLines | None = None
) -> None:
    """Publish every committed batch of ``plan`` that the store has not logged yet.

    ``r`` are the line summaries of these batches, where they exist already."""
    committed = plan.where(F.col("status") == COMMITTED).select("batch_id", "ingest_id")
    pending = materialize(committed.join(store.finished_ids(), "ingest_id", "left_anti"), "pending")
    if pending.isEmpty():
        return
    if r is None:
        t = only_batches(t, pending)
        r = ResultLines(t.result_files, t.result_lines, t.manifest_lines)
    experiments = stage_experiments(read_manifest(t.batches, t.manifest_lines), as_of).join(pending, "batch_id")
    log_rows = plan.join(pending.select("batch_id"), "batch_id", "left_semi")
    store.publish(experiments, r.usable_lines(pending), log_rows)


DROP_REPORT = "batch_id long, experiment string, rows_dropped long, missing_gene_id long, missing_log2fc long, run long"
REJECTIONS = "batch_id long, check_name string, n_offenders long, offenders string, run long"


def write_reports(run: IngestRun, plan: DataFrame, store: Store, number: int) -> None:
    """Rejection messages and the drop report of the batches that run ``number`` judged."""
    root = f"{store.root.rstrip('/')}/reports"
    run_together(
        lambda: rejection_report(run, plan).write.mode("overwrite").parquet(f"{root}/rejections/run={number}"),
        lambda: drop_report_of(run.r).write.mode("overwrite").parquet(f"{root}/drop_report/run={number}"),
    )


PLAN_COLUMNS = (
    "batch_id",
    "status",
    "failed_check",
    "ingest_id",
    "n_experiments",
    "n_results",
    "n_results_dropped",
)

SAVED_PLAN = (
    "batch_id long, status string, failed_check string, ingest_id long, n_experiments long, n_results long, "
    "n_results_dropped long, experiment_ids string, as_of date, fingerprint long, epoch int, run long"
)


def saved_plans(store: Store) -> DataFrame:
    """What every run over this store decided, with the date and the fingerprints it saw."""
    return store.read("plans", SAVED_PLAN)


def outcomes(store: Store) -> DataFrame:
    """The decision that holds for each batch: the one that put it into the store, else the latest."""
    stored = store.ingest_log.select("ingest_id").distinct().withColumn("stored", F.lit(True))
    plans = saved_plans(store).join(stored, "ingest_id", "left").withColumn("stored", F.col("stored").isNotNull())
    row = F.struct(*[c for c in plans.columns if c != "batch_id"])
    held = plans.groupBy("batch_id").agg(F.max_by(row, F.struct("stored", "run")).alias("row"))
    return held.select("batch_id", "row.*")


def drop_reports(store: Store) -> DataFrame:
    """The drop report of every batch, from the run whose decision holds."""
    return store.read("reports/drop_report", DROP_REPORT).join(outcomes(store).select("batch_id", "run"), ["batch_id", "run"], "left_semi")


def fingerprints(t: BatchTables) -> DataFrame:
    """(batch_id, fingerprint) of each batch's own rows but for its result lines, in any order.

    Files are covered by their name, header, size and time; files that are no results do not count."""
    hashes = None
    for name in OWN_TABLES:
        rows = t.table(name)
        rows = rows.where(is_csv("file_name")) if name == "result_files" else rows
        part = rows.select("batch_id", F.xxhash64(F.lit(name), *rows.columns).alias("h"))
        hashes = part if hashes is None else hashes.union(part)
    # a sum besides the exclusive or, in which equal rows would cancel each other out
    sums = F.sum(F.pmod("h", F.lit(1 << 31)))
    return hashes.groupBy("batch_id").agg(F.xxhash64(F.bit_xor("h"), sums).alias("fingerprint"))


def only_batches(t: BatchTables, batches: DataFrame) -> BatchTables:
    """The tables restricted to some batches."""
    ids = batches.select("batch_id")
    return t.replace(**{name: t.table(name).join(ids, "batch_id", "left_semi") for name in BATCH_TABLES})


def against_store(t: BatchTables, store: Store) -> BatchTables:
    """The tables with what the store holds now; ingest ids that a run has planned count as used."""
    planned = saved_plans(store).where("ingest_id is not null").select("ingest_id")
    used = store.used_log.select("ingest_id").union(planned)
    return t.replace(experiments=store.experiments, de_results=store.de_results, ingest_log=used)


def today(spark: SparkSession) -> dt.date:
    """The session's current date, asked once so that a run keeps it past midnight."""
    return spark.range(1).select(F.current_date()).first()[0]


def judge(
    t: BatchTables, store: Store, as_of: dt.date, order_by: tuple[str, ...], reports: bool = True, epoch: int | None = None
) -> tuple[DataFrame, IngestRun, int]:
    """Judge all batches of ``t`` and save the decisions, before anything is published."""
    run = IngestRun(against_store(t, store), order_by)
    plan = plan_ingest(run.t, run)
    number = (saved_plans(store).agg(F.max("run")).first()[0] or 0) + 1
    # The reports live beside the store tables.  They come before the saved plan, so
    # a run stopped here judges its batches anew and writes the same reports again.
    if reports:
        write_reports(run, plan, store, number)
    rows = plan.join(fingerprints(t), "batch_id").select(
        *PLAN_COLUMNS, "experiment_ids", F.lit(as_of).alias("as_of"), "fingerprint", F.lit(epoch).cast("int").alias("epoch")
    )
    rows.write.mode("overwrite").parquet(f"{store.root.rstrip('/')}/plans/run={number}")
    return plan, run, number


def finish_plans(t: BatchTables, store: Store) -> None:
    """Publish what a stopped run had decided and not stored, each batch with its run's date.

    Batches that ``t`` lacks wait for a run over their tables; a batch whose rows
    changed since is left to be judged again."""
    open_plans = saved_plans(store).where(F.col("status") == COMMITTED).join(store.finished_ids(), "ingest_id", "left_anti")
    if open_plans.isEmpty():
        return
    left = materialize(open_plans.join(fingerprints(t), ["batch_id", "fingerprint"], "left_semi"), "unfinished")
    for row in left.select("as_of").distinct().collect():
        publish_plan(t, store, left.where(F.col("as_of") == F.lit(row["as_of"])), row["as_of"])


def undecided(t: BatchTables, store: Store) -> DataFrame:
    """The batches to judge: all but those in the store, and those whose own rows fail as before."""
    held = outcomes(store)
    same = held.where(F.col("failed_check").isin(*OWN_CHECKS)).join(fingerprints(t), ["batch_id", "fingerprint"], "left_semi")
    settled = held.where("stored").select("batch_id").union(same.select("batch_id"))
    return materialize(t.batches.select("batch_id").join(settled, "batch_id", "left_anti"), "undecided")


def ingest_all_batches(
    t: BatchTables,
    store: Store,
    as_of=None,
    reports: bool = True,
    order_by: tuple[str, ...] = ("submitted_at",),
    epoch: int | None = None,
) -> DataFrame:
    """Validate every pending batch in submission order and publish each one
    that passes, all-or-nothing per batch.  Returns one row per batch:
    batch_id, status, failed_check, ingest_id and the three counts.

    Batches are judged against what the store holds.  Those that are in the store stay as
    they are; rejected ones are judged again, so a corrected batch can be
    delivered to the same store.  What a stopped run left unpublished is finished first.
    ``epoch`` is noted with the decisions."""
    finish_plans(t, store)
    todo = undecided(t, store)
    if not todo.isEmpty():
        as_of = as_of or today(t.spark)
        current = t if todo.count() == t.batches.count() else only_batches(t, todo)
        plan, run, _ = judge(current, store, as_of, order_by, reports, epoch)
        publish_plan(run.t, store, plan, as_of, run.r)
    return outcomes(store).join(t.batches.select("batch_id"), "batch_id", "left_semi").select(*PLAN_COLUMNS)


def run_report(t: BatchTables, store: Store) -> DataFrame:
    """One row per batch after several runs over the same store: the outcome and the run that gave it.

    ``run`` is the run that committed the batch, or the latest one while it is rejected.  ``changed_since`` tells that
    a stored batch's manifest or result files are no longer those that were judged."""
    last = saved_plans(store).agg(F.max("run")).first()[0]
    now = fingerprints(t).withColumnRenamed("fingerprint", "now")
    return outcomes(store).join(now, "batch_id").select(
        "batch_id",
        F.when(F.col("stored"), F.col("run")).otherwise(F.lit(last)).cast("int").alias("run"),
        *PLAN_COLUMNS[1:],
        (F.col("stored") & (F.col("fingerprint") != F.col("now"))).alias("changed_since"),
    )


def only_batch(t: BatchTables, batch_id: int) -> BatchTables:
    """The tables restricted to one batch; the filter reaches the Parquet scans."""
    keep: Column = F.col("batch_id") == F.lit(batch_id)
    return t.replace(**{name: t.table(name).where(keep) for name in BATCH_TABLES})


def ingest_one_batch(t: BatchTables, store: Store, batch_id: int, as_of=None) -> DataFrame:
    """Validate one batch against the current store and, if it passes, publish it.

    Raises :class:`IngestRejected` naming the first failing check (the stored tables stay as they
    are and no ingest_id is used).  Returns the log row that was appended."""
    current = only_batch(t, batch_id)
    if current.batches.isEmpty():
        raise ValueError(f"no batch {batch_id}")
    finish_plans(t, store)
    as_of = as_of or today(t.spark)
    plan, run, number = judge(current, store, as_of, ("submitted_at",))
    report = store.read("reports/drop_report", DROP_REPORT).where(F.col("run") == number).drop("run")
    report.orderBy("experiment").show(truncate=False)
    verdict = plan.first()
    if verdict["status"] == REJECTED:
        told = store.read("reports/rejections", REJECTIONS).where(F.col("run") == number).first()
        raise IngestRejected(batch_id, told["check_name"], told["n_offenders"], told["offenders"], report)
    publish_plan(run.t, store, plan, as_of, run.r)
    return store.ingest_log.where(F.col("ingest_id") == F.lit(verdict["ingest_id"]))
