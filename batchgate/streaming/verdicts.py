"""Batch verdicts that follow the batch tables as they land.

Each epoch of the tagged stream is landed (see :mod:`batchgate.streaming.landing`);
then every batch that received rows in the epoch is judged again over all of
its rows landed so far, against the whole store and catalog.  A verdict row is
appended to ``<work>/verdicts/epoch=<n>`` only when it differs from the
batch's previous verdict.  The current verdict of a batch is its latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators.verdicts import batch_first_failure, check_counts
from batchgate.sources.store import path_exists
from batchgate.sources.tables import BatchTables
from batchgate.streaming.landing import BATCH_TABLES, land, landed, landed_epoch, tagged_stream

VERDICT_COLUMNS = "batch_id long, failed_check string, n_offenders long, epoch int"


def verdict_log(spark: SparkSession, work_dir: str) -> DataFrame:
    root = f"{work_dir.rstrip('/')}/verdicts"
    if not path_exists(spark, root):
        return spark.createDataFrame([], VERDICT_COLUMNS)
    return spark.read.schema(VERDICT_COLUMNS).parquet(root)


def current_verdicts(log: DataFrame, before_epoch: int | None = None) -> DataFrame:
    """Each batch's latest verdict (optionally as of before an epoch)."""
    if before_epoch is not None:
        log = log.where(F.col("epoch") < before_epoch)
    latest = log.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
    return log.join(latest, ["batch_id", "epoch"]).select("batch_id", "failed_check", "n_offenders")


def landed_tables(spark: SparkSession, tables_dir: str, work_dir: str, upto_epoch: int) -> BatchTables:
    """The store and catalog of ``tables_dir`` with the batch tables as landed."""
    base = BatchTables(spark, tables_dir)
    return base.replace(**{name: landed(spark, work_dir, name, upto_epoch) for name in BATCH_TABLES})


def judge_epoch(spark: SparkSession, tables_dir: str, work_dir: str, epoch_id: int) -> None:
    """Re-judge the batches touched in ``epoch_id`` and log changed verdicts."""
    root = work_dir.rstrip("/")
    touched = landed_epoch(spark, root, epoch_id).select("batch_id").distinct()
    t = landed_tables(spark, tables_dir, root, epoch_id)
    t = t.replace(
        **{name: t.table(name).join(touched, "batch_id", "left_semi") for name in BATCH_TABLES}
    )
    fresh = batch_first_failure(t.batches, check_counts(t))
    previous = current_verdicts(verdict_log(spark, root), before_epoch=epoch_id)
    changed = fresh.join(
        previous,
        (fresh.batch_id == previous.batch_id)
        & fresh.failed_check.eqNullSafe(previous.failed_check)
        & (fresh.n_offenders == previous.n_offenders),
        "left_anti",
    )
    changed.write.mode("overwrite").parquet(f"{root}/verdicts/epoch={epoch_id}")


def run_streaming_verdicts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    root = work_dir.rstrip("/")
    stream = tagged_stream(spark, tables_dir, BATCH_TABLES, max_files)

    def on_epoch(df: DataFrame, epoch_id: int) -> None:
        if df.isEmpty():
            return
        land(df, epoch_id, root)
        judge_epoch(spark, tables_dir, root, epoch_id)

    writer = stream.writeStream.foreachBatch(on_epoch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_batch_verdicts(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Run the stream over everything available; the current verdict per batch."""
    run_streaming_verdicts(spark, tables_dir, work_dir)
    return current_verdicts(verdict_log(spark, work_dir))
