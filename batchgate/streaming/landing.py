"""Stream the four batch tables as they land and keep an exactly-once copy.

The tables are read with Structured Streaming file sources and merged into one
stream of rows tagged with their table, so every micro-batch (epoch) carries a
consistent slice of all four.  Each epoch is written once to
``<work>/landing/epoch=<n>``; a replayed epoch overwrites its own
folder, so together with the query's checkpoint a restart neither loses nor
repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.schemas import TABLE_SCHEMAS
from batchgate.sources.store import path_exists

BATCH_TABLES = ("batches", "manifest_lines", "result_files", "result_lines")


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of ``<tables_dir>/<name>.parquet`` (file or folder)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(conf).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def tagged_stream(spark: SparkSession, tables_dir: str, tables=BATCH_TABLES, max_files: int | None = None) -> DataFrame:
    """All ``tables`` as one stream; ``tbl`` names each row's table."""
    out = None
    for name in tables:
        part = stream_table(spark, tables_dir, name, max_files).withColumn("tbl", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def land(micro_batch: DataFrame, epoch_id: int, work_dir: str) -> None:
    """Write one epoch of tagged rows to the landing area (idempotent).

    A task reads files of one table only, so each file it writes holds one value of ``tbl`` and readers
    skip the files of other tables by their statistics.  Folders by table would make each task
    sort all its rows first."""
    micro_batch.write.mode("overwrite").parquet(f"{work_dir.rstrip('/')}/landing/epoch={epoch_id}")


def envelope_schema(tables=BATCH_TABLES) -> T.StructType:
    """Every column of ``tables`` once, then ``tbl`` and ``epoch``."""
    fields: dict[str, T.StructField] = {}
    for name in tables:
        for f in TABLE_SCHEMAS[name].fields:
            fields.setdefault(f.name, f)
    extra = [T.StructField("tbl", T.StringType(), True), T.StructField("epoch", T.IntegerType(), True)]
    return T.StructType(list(fields.values()) + extra)


def _landing(spark: SparkSession, work_dir: str) -> DataFrame | None:
    root = f"{work_dir.rstrip('/')}/landing"
    if not path_exists(spark, root):
        return None
    return spark.read.schema(envelope_schema()).parquet(root)


def landed_epoch(spark: SparkSession, work_dir: str, epoch_id: int) -> DataFrame:
    """Tagged rows of one epoch."""
    rows = _landing(spark, work_dir)
    if rows is None:
        return spark.createDataFrame([], envelope_schema())
    return rows.where(F.col("epoch") == epoch_id)


def landed_since(spark: SparkSession, work_dir: str, epoch_id: int) -> DataFrame:
    """Tagged rows of the epochs after ``epoch_id``."""
    rows = _landing(spark, work_dir)
    if rows is None:
        return spark.createDataFrame([], envelope_schema())
    return rows.where(F.col("epoch") > epoch_id)


def landed(spark: SparkSession, work_dir: str, name: str, upto_epoch: int | None = None) -> DataFrame:
    """Rows of one table landed so far (optionally only up to an epoch)."""
    schema = TABLE_SCHEMAS[name]
    rows = _landing(spark, work_dir)
    if rows is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.col("tbl") == name)
    if upto_epoch is not None:
        rows = rows.where(F.col("epoch") <= upto_epoch)
    return rows.select(*schema.fieldNames())
