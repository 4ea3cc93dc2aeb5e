"""Read the batch and store tables from a folder of Parquet datasets.

Each table is ``<folder>/<name>.parquet`` (a file or a directory of part files).
Tables are read with their declared schema, so no job is spent on schema
inference and every later ``select`` prunes the Parquet columns that are read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from batchgate.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass
class BatchTables:
    """Lazily read tables of one folder.

    ``batches``, ``manifest_lines``, ``result_files`` and ``result_lines`` describe
    the pending batches; ``experiments``, ``de_results`` and ``ingest_log`` are the
    store; ``genes`` is the catalog.  Any table can be replaced, which is how a
    store other than the folder's own is judged against.
    """

    spark: SparkSession
    folder: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.folder, name)

    def replace(self, **tables: DataFrame) -> "BatchTables":
        merged = dict(self.overrides)
        merged.update(tables)
        return BatchTables(self.spark, self.folder, merged)

    @property
    def batches(self) -> DataFrame:
        return self.table("batches")

    @property
    def manifest_lines(self) -> DataFrame:
        return self.table("manifest_lines")

    @property
    def result_files(self) -> DataFrame:
        return self.table("result_files")

    @property
    def result_lines(self) -> DataFrame:
        return self.table("result_lines")

    @property
    def experiments(self) -> DataFrame:
        return self.table("experiments")

    @property
    def de_results(self) -> DataFrame:
        return self.table("de_results")

    @property
    def ingest_log(self) -> DataFrame:
        return self.table("ingest_log")

    @property
    def genes(self) -> DataFrame:
        return self.table("genes")


def load_tables(spark: SparkSession, folder: str) -> BatchTables:
    return BatchTables(spark, folder)
