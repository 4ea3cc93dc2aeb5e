"""Ingest batches as their rows land.

Each run streams in what has landed since the last one, exactly once (see
:mod:`batchgate.streaming.landing`), and then judges every batch that is not in the store,
together and in submission order, exactly as the batch job does.  Run it as often as
batches should be taken in.

Batches may land in any order and in parts.  Rows of a batch that was judged before, or
of one submitted before others that are stored already, can change who comes first.  So
the stored batches that this may concern are taken back and judged again: the batch
itself, later ones that share an id with it, later ones that share an id with those, and so on.
They are stored under new ingest ids.

Decisions are saved with the last epoch they saw before anything is published (see
:mod:`batchgate.plans.ingest`).  After a stop, the next run first finishes publishing them
from the same epochs, so no row is stored unjudged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators.staging import manifest_ids
from batchgate.operators.unicode_ids import id_key_table
from batchgate.plans.ingest import (
    BATCH_TABLES,
    PLAN_COLUMNS,
    finish_plans,
    ingest_all_batches,
    outcomes,
    saved_plans,
    submission_order,
)
from batchgate.session import materialize
from batchgate.sources.store import Store
from batchgate.sources.tables import BatchTables
from batchgate.streaming.landing import land, landed, landed_since, tagged_stream


def open_store(spark: SparkSession, tables_dir: str, work_dir: str) -> Store:
    base = BatchTables(spark, tables_dir)
    return Store(
        spark,
        f"{work_dir.rstrip('/')}/store",
        {"experiments": base.experiments, "de_results": base.de_results, "ingest_log": base.ingest_log},
    )


def landed_tables(spark: SparkSession, tables_dir: str, work_dir: str, upto_epoch: int) -> BatchTables:
    base = BatchTables(spark, tables_dir)
    return base.replace(**{name: landed(spark, work_dir, name, upto_epoch) for name in BATCH_TABLES})


def concerned(t: BatchTables, touched: DataFrame) -> DataFrame:
    """The batches whose outcome may change with those in ``touched``: these, and
    all later ones that share a normalized id with one of them, directly or through others."""
    ids = manifest_ids(t.manifest_lines)
    keys = ids.join(id_key_table(ids), "experiment_id").join(submission_order(t.batches), "batch_id")
    keys = materialize(keys.select("batch_id", "ord", "normalized_id").distinct(), "batch_keys")
    found = touched
    while True:
        since = keys.join(found, "batch_id", "left_semi").groupBy("normalized_id").agg(F.min("ord").alias("since"))
        later = keys.join(since, "normalized_id").where(F.col("ord") > F.col("since")).select("batch_id").distinct()
        more = materialize(later.join(found, "batch_id", "left_anti"), "concerned")
        if more.isEmpty():
            return found
        found = materialize(found.union(more), "concerned")


def settle(spark: SparkSession, tables_dir: str, work_dir: str) -> None:
    """Finish earlier decisions, then judge and publish what the rows landed since may change."""
    root = work_dir.rstrip("/")
    store = open_store(spark, tables_dir, root)
    last = saved_plans(store).agg(F.max("epoch")).first()[0]
    if last is not None:
        finish_plans(landed_tables(spark, tables_dir, root, last), store)
    fresh = landed_since(spark, root, -1 if last is None else last)
    epoch = fresh.agg(F.max("epoch")).first()[0]
    if epoch is None:
        return
    t = landed_tables(spark, tables_dir, root, epoch)
    stored = outcomes(store).where("stored").select("batch_id", "ingest_id")
    if not stored.isEmpty():
        back = stored.join(concerned(t, fresh.select("batch_id").distinct()), "batch_id", "left_semi")
        back = materialize(back, "taken_back")
        if not back.isEmpty():
            store.withdraw(back)
    ingest_all_batches(t, store, epoch=epoch)


def run_streaming_ingest(
    spark: SparkSession, tables_dir: str, work_dir: str, max_files: int | None = None
) -> None:
    """Take in everything that has landed since the last run, then judge and publish."""
    root = work_dir.rstrip("/")

    def on_epoch(df: DataFrame, epoch_id: int) -> None:
        if not df.isEmpty():
            land(df, epoch_id, root)

    stream = tagged_stream(spark, tables_dir, BATCH_TABLES, max_files)
    writer = stream.writeStream.foreachBatch(on_epoch).option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    settle(spark, tables_dir, root)


def current_outcomes(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """One row per judged batch, as the batch job gives it."""
    return outcomes(open_store(spark, tables_dir, work_dir)).select(*PLAN_COLUMNS)


def streaming_ingest(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Run the stream over everything available; one row per judged batch."""
    run_streaming_ingest(spark, tables_dir, work_dir)
    return current_outcomes(spark, tables_dir, work_dir)
