"""Per-file drop counts kept current while result lines stream in.

Result lines are a stream; manifests are read whole (a stream-static join).
The counts are a stateful streaming aggregation keyed by (batch_id,
experiment): partial counts are combined map-side before the shuffle, the
state holds one row per file, and counts only grow as lines arrive.  Unlike
the batch report, a batch with unreadable lines is still counted -- a line
whose log2fc does not parse counts as missing its log2fc.

Each epoch's full snapshot is written to ``<work>/snapshots/epoch=<n>``, so a
replayed epoch rewrites the same folder; the checkpoint keeps source offsets
and state, so a restart neither loses nor double-counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions.text import file_id, is_csv, nullify, to_double
from batchgate.operators.staging import manifest_ids
from batchgate.sources.store import path_exists
from batchgate.sources.tables import read_table
from batchgate.streaming.landing import stream_table


def streaming_drop_counts(lines: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """The running aggregation over a stream of result lines."""
    ids = manifest_ids(manifest_lines).withColumn("file_experiment_id", F.col("experiment_id"))
    typed = lines.where(is_csv("file_name")).select(
        "batch_id",
        nullify("gene_id").alias("gene_id"),
        file_id("file_name").alias("file_experiment_id"),
        to_double(nullify("log2fc")).alias("log2fc"),
    )
    resolved = typed.join(ids, ["batch_id", "file_experiment_id"], "left")
    no_log2fc = F.col("log2fc").isNull() | F.isnan("log2fc")
    dropped = F.col("gene_id").isNull() | F.col("experiment_id").isNull() | no_log2fc
    return (
        resolved.where(dropped)
        .groupBy("batch_id", F.col("file_experiment_id").alias("experiment"))
        .agg(
            F.count(F.lit(1)).alias("rows_dropped"),
            F.count_if(F.col("gene_id").isNull()).alias("missing_gene_id"),
            F.count_if(no_log2fc).alias("missing_log2fc"),
        )
    )


def latest_snapshot(spark: SparkSession, work_dir: str) -> DataFrame:
    root = f"{work_dir.rstrip('/')}/snapshots"
    cols = "batch_id long, experiment string, rows_dropped long, missing_gene_id long, missing_log2fc long"
    if not path_exists(spark, root):
        return spark.createDataFrame([], cols)
    snaps = spark.read.parquet(root)
    last = snaps.agg(F.max("epoch").alias("epoch"))
    return snaps.join(last, "epoch", "left_semi").select(
        "batch_id", "experiment", "rows_dropped", "missing_gene_id", "missing_log2fc"
    )


def run_streaming_drop_report(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the streaming drop report.  With ``available_now`` the
    query processes what has landed and stops; otherwise it keeps running and
    the caller manages the returned query."""
    root = work_dir.rstrip("/")
    lines = stream_table(spark, tables_dir, "result_lines", max_files)
    counts = streaming_drop_counts(lines, read_table(spark, tables_dir, "manifest_lines"))

    def write_snapshot(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/snapshots/epoch={epoch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_drop_report(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Run the stream over everything available and return the current counts."""
    run_streaming_drop_report(spark, tables_dir, work_dir)
    return latest_snapshot(spark, work_dir).orderBy("batch_id", "experiment")
