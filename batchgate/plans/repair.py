"""Repairs of a store: canonical ids throughout, and taking an ingest back out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.functions.text import canonical_deltas
from batchgate.operators.audit import experiment_ingest_ids, listed_ids
from batchgate.session import materialize
from batchgate.sources.store import Store, join_ids, latest_version, new_version, show_version

CONFLICT, REWRITTEN, UNCHANGED = "conflict", "rewritten", "unchanged"


def canonical_ids(experiments: DataFrame, de_results: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """Every stored id with the id it gets when look-alike deltas become U+0394.

    Ids that would become the same keep their spelling: which of their results are
    right is for a person to decide."""
    per_id = de_results.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("n_results"))
    listed = listed_ids(ingest_log).select("experiment_id").where("experiment_id != ''")
    ids = experiments.select("experiment_id").union(listed).union(per_id.select("experiment_id"))
    ids = ids.where("experiment_id is not null").distinct().withColumn("canonical", canonical_deltas("experiment_id"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    status = F.when(spellings > 1, CONFLICT).when(F.col("canonical") != F.col("experiment_id"), REWRITTEN).otherwise(UNCHANGED)
    return (
        ids.withColumn("status", status)
        .join(per_id, "experiment_id", "left")
        .select(
            "experiment_id",
            F.when(F.col("status") == CONFLICT, F.col("experiment_id")).otherwise(F.col("canonical")).alias("new_experiment_id"),
            "status",
            F.coalesce("n_results", F.lit(0)).alias("n_results"),
        )
    )


def _renamed(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows with the new ids of ``changed``, in the same columns."""
    new = F.coalesce("new_experiment_id", "experiment_id").alias("experiment_id")
    return rows.join(changed, "experiment_id", "left").select(*[new if c == "experiment_id" else F.col(c) for c in rows.columns])


def canonical_tables(experiments: DataFrame, de_results: DataFrame, ingest_log: DataFrame, ids: DataFrame) -> dict[str, DataFrame]:
    """The stored tables with the new ids of ``ids``, and no look-alike delta in any other text of an experiment."""
    changed = ids.where(F.col("status") == REWRITTEN).select("experiment_id", "new_experiment_id")
    text = {c: canonical_deltas(c) for c, kind in experiments.dtypes if kind == "string" and c != "experiment_id"}
    lists = _renamed(listed_ids(ingest_log), changed).groupBy("ingest_id").agg(
        join_ids(F.array_sort(F.collect_list("experiment_id"))).alias("new_ids")
    )
    log = ingest_log.join(lists, "ingest_id", "left").withColumn("experiment_ids", F.coalesce("new_ids", "experiment_ids"))
    return {
        "experiments": _renamed(experiments.withColumns(text), changed),
        "de_results": _renamed(de_results, changed),
        "ingest_log": log.drop("new_ids"),
    }


def publish_canonical_store(store: Store, home: str) -> DataFrame:
    """Write ``store`` with canonical ids as the next version of ``home``; one row per stored id.

    The old store is only read.  Readers of ``home`` (:func:`batchgate.sources.store.latest_version`) get the new
    version once all three tables are written; after a stop before that they keep the one they had."""
    tables = store.experiments, store.de_results, store.ingest_log
    ids = materialize(canonical_ids(*tables), "canonical_ids")
    number = new_version(store.spark, home, canonical_tables(*tables, ids))
    show_version(store.spark, home, number)
    return ids


def current_store(spark: SparkSession, home: str, first: Store) -> Store:
    """The store that readers of ``home`` see: its latest complete version, or ``first`` before there is one."""
    return latest_version(spark, home) or first


def withdraw_ingest(store: Store, ingest_id: int | None = None) -> DataFrame:
    """Take an ingest (by default the latest) out of the store: its experiments, their results and its log row.

    An experiment that an earlier log entry lists too belongs to that entry and stays.  Everything goes at
    once, and nothing if ``ingest_id`` is not logged, which is an error.  Returns the withdrawn experiments with
    the number of their results.  A batch that is taken out can be corrected and ingested again."""
    log = store.ingest_log
    known = log.agg(F.max("ingest_id")) if ingest_id is None else log.where(F.col("ingest_id") == ingest_id).select("ingest_id")
    found = known.first()
    if ingest_id is not None and found is None:
        raise ValueError(f"ingest {ingest_id} is not in the log")
    gone = experiment_ingest_ids(store.experiments, log).where(F.col("ingest_id") == F.lit(found[0]).cast("long"))
    gone = gone.select("experiment_id").distinct()
    counts = store.de_results.join(gone, "experiment_id", "left_semi").groupBy("experiment_id").agg(F.count(F.lit(1)).alias("n_results"))
    report = materialize(
        gone.join(counts, "experiment_id", "left").select("experiment_id", F.coalesce("n_results", F.lit(0)).alias("n_results")),
        "withdrawn",
    )
    if found[0] is not None:
        last = store.used_log.agg(F.max("ingest_id")).first()[0]
        entry = store.spark.createDataFrame([(None, None, found[0])], "experiment_id string, upto long, log_id long")
        rows = report.select("experiment_id", F.lit(last).alias("upto"), F.lit(None).cast("long").alias("log_id"))
        none = F.lit(None).cast("long")
        store.remove(entry.union(rows).withColumns({"n_results": none, "needs": none}))
    return report
