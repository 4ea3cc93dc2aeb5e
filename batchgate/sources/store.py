"""The store: experiments, de_results and ingest_log, published batch by batch.

A store folder holds ``experiments/``, ``de_results/`` and ``ingest_log/``,
each partitioned by ``ingest_id``.  Publishing a batch writes its experiments
and results partitions first and its log partition last; the log row is the
commit mark.  Readers see only partitions whose ``ingest_id`` was logged, so a
batch interrupted half-way stays invisible and re-publishing it overwrites the
same partitions.  Rows that existed before any publish (a *base*, such as an
earlier export) are read alongside.

Stored rows are never rewritten.  What is taken out is listed in ``removed/``
and skipped by readers: the rows of an experiment up to a given ingest, and its
place in an entry of the log.  A removal that belongs to an ingest, because a new
version replaces an old one, holds from the moment that ingest is logged, so readers
see both change together.

Whole stores can follow each other as versions of one *home* folder
(:func:`new_version`, :func:`show_version`, :func:`latest_version`).

One writer at a time is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.schemas import DE_RESULTS_SCHEMA, EXPERIMENTS_SCHEMA, ID_LIST_SEPARATOR, INGEST_LOG_SCHEMA
from batchgate.sources.tables import read_table

STORE_TABLES = {
    "experiments": EXPERIMENTS_SCHEMA,
    "de_results": DE_RESULTS_SCHEMA,
    "ingest_log": INGEST_LOG_SCHEMA,
}

# Rows of ``experiment_id`` that ingests up to ``upto`` stored are gone (base rows count
# as ingest 0), and the log entry ``log_id`` no longer lists it and its ``n_results`` rows.
# Without an experiment_id, the whole log entry is gone.  With ``needs``, all of this
# holds only once that ingest is logged.
REMOVED = "experiment_id string, upto long, log_id long, n_results long, needs long"

COMPLETE = "_COMPLETE"


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return fs.exists(p)


def split_ids(ids: Column | str) -> Column:
    """The ids of a log entry's list, as an array; empty for NULL and ''."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.when(F.coalesce(ids, F.lit("")) != "", F.split(ids, ID_LIST_SEPARATOR, -1)).otherwise(
        F.array().cast("array<string>")
    )


def join_ids(ids: Column) -> Column:
    """An array of ids as a log entry's list; NULL for an empty array."""
    return F.when(F.size(ids) > 0, F.array_join(ids, ID_LIST_SEPARATOR))


def _with_ingest_id(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name != "ingest_id"]
    return T.StructType(fields + [T.StructField("ingest_id", T.LongType(), True)])


@dataclass
class Store:
    spark: SparkSession
    root: str
    base: dict[str, DataFrame] | None = None

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, name: str, schema: str | T.StructType) -> DataFrame:
        """A folder of this store as a table; empty when nothing was written there yet."""
        if not path_exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _published(self, name: str) -> DataFrame:
        """All written partitions of a table, logged or not, with ``ingest_id``."""
        return self.read(name, _with_ingest_id(STORE_TABLES[name]))

    def finished_ids(self) -> DataFrame:
        """Every ingest_id that was ever published whole, withdrawn ones included."""
        return self._published("ingest_log").select("ingest_id").distinct()

    def _removed(self) -> DataFrame | None:
        """The removals that hold now; None when there never was any."""
        if not path_exists(self.spark, self._path("removed")):
            return None
        removed = self.read("removed", REMOVED)
        done = self.finished_ids().withColumnRenamed("ingest_id", "needs")
        return removed.where("needs is null").unionByName(removed.join(done, "needs", "left_semi"))

    def remove(self, rows: DataFrame) -> None:
        """Take rows (columns of :data:`REMOVED`) out of the store, all of them at once."""
        rows.select(*self.spark.createDataFrame([], REMOVED).columns).coalesce(1).write.mode("append").parquet(
            self._path("removed")
        )

    def withdraw(self, ingest_ids: DataFrame) -> None:
        """Take whole published ingests back, all at once.  Their ids are not used again."""
        ids = ingest_ids.select("ingest_id").distinct()
        stored = self._published("experiments").select("experiment_id", "ingest_id").join(ids, "ingest_id", "left_semi")
        none = F.lit(None).cast("long")
        entries = ids.select(F.lit(None).cast("string").alias("experiment_id"), none.alias("upto"), F.col("ingest_id").alias("log_id"))
        rows = stored.select("experiment_id", F.col("ingest_id").alias("upto"), none.alias("log_id")).distinct()
        self.remove(entries.unionByName(rows).withColumns({"n_results": none, "needs": none}))

    def tagged(self, name: str) -> DataFrame:
        """The rows of experiments or de_results that readers see, with the ingest that stored them (0 for the base)."""
        cols = STORE_TABLES[name].fieldNames()
        rows = self._published(name).join(self.finished_ids(), "ingest_id", "left_semi").select(*cols, "ingest_id")
        if self.base and name in self.base:
            rows = self.base[name].select(*cols, F.lit(0).cast("long").alias("ingest_id")).unionByName(rows)
        removed = self._removed()
        if removed is None:
            return rows
        gone = removed.where("experiment_id is not null").groupBy(F.col("experiment_id").alias("gone_id")).agg(F.max("upto").alias("upto"))
        return rows.join(gone, (F.col("experiment_id") == F.col("gone_id")) & (F.col("ingest_id") <= F.col("upto")), "left_anti")

    def table(self, name: str) -> DataFrame:
        """The rows of a stored table that readers see."""
        return self.ingest_log if name == "ingest_log" else self.tagged(name).drop("ingest_id")

    @property
    def experiments(self) -> DataFrame:
        return self.table("experiments")

    @property
    def de_results(self) -> DataFrame:
        return self.table("de_results")

    @property
    def used_log(self) -> DataFrame:
        """The ingest log as it was written, withdrawn entries included."""
        cols = STORE_TABLES["ingest_log"].fieldNames()
        rows = self._published("ingest_log").select(*cols)
        if self.base and "ingest_log" in self.base:
            rows = self.base["ingest_log"].select(*cols).unionByName(rows)
        return rows

    @property
    def ingest_log(self) -> DataFrame:
        """The log without withdrawn entries, and without experiments that a later ingest replaced."""
        removed = self._removed()
        if removed is None:
            return self.used_log
        removed = removed.where("log_id is not null").withColumnRenamed("log_id", "ingest_id")
        whole = removed.where("experiment_id is null").select("ingest_id")
        cut = removed.where("experiment_id is not null").groupBy("ingest_id").agg(
            F.collect_set("experiment_id").alias("gone"), F.sum("n_results").alias("gone_results")
        )
        log = self.used_log.join(whole, "ingest_id", "left_anti").join(cut, "ingest_id", "left")
        left = F.filter(split_ids("experiment_ids"), lambda i: ~F.array_contains("gone", i))
        changed = F.col("gone").isNotNull()
        return log.select(
            "ingest_id",
            F.when(changed, F.size(left).cast("long")).otherwise(F.col("n_experiments")).alias("n_experiments"),
            (F.col("n_results") - F.coalesce("gone_results", F.lit(0))).alias("n_results"),
            "n_results_dropped",
            F.when(changed, join_ids(left)).otherwise(F.col("experiment_ids")).alias("experiment_ids"),
        )

    def publish(self, experiments: DataFrame, results: DataFrame, log_rows: DataFrame) -> None:
        """Write the three tables' partitions, the log last.

        Every frame carries ``ingest_id``; each partition is replaced whole, so
        re-running an interrupted publish leaves the same rows as one clean run.
        """
        for name, frame in (
            ("experiments", experiments),
            ("de_results", results),
            ("ingest_log", log_rows),
        ):
            cols = [c for c in STORE_TABLES[name].fieldNames() if c != "ingest_id"]
            self._write(frame.select(*cols, "ingest_id"), name)

    def _write(self, frame: DataFrame, name: str) -> None:
        # Rebalancing keeps each ingest_id's rows together where they fit one
        # task and splits a large batch over several, so a big backfill does
        # not become one straggling writer.
        (
            frame.hint("rebalance", "ingest_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_id")
            .parquet(self._path(name))
        )


def _versions(spark: SparkSession, home: str) -> list[tuple[int, bool]]:
    """The number of every version of a home folder, and whether it is complete."""
    root, fs = _path(spark, home)
    found = fs.globStatus(_path(spark, f"{home.rstrip('/')}/version=*")[0]) if fs.exists(root) else None
    paths = [str(s.getPath().toString()) for s in found or ()]
    return sorted((int(p.rsplit("=", 1)[1]), path_exists(spark, f"{p}/{COMPLETE}")) for p in paths)


def new_version(spark: SparkSession, home: str, tables: dict[str, DataFrame]) -> int:
    """Write whole stored tables as the next version of ``home``.  Readers do not see it yet."""
    number = max((n for n, _ in _versions(spark, home)), default=0) + 1
    for name in STORE_TABLES:
        tables[name].select(*STORE_TABLES[name].fieldNames()).write.parquet(f"{home.rstrip('/')}/version={number}/{name}.parquet")
    return number


def show_version(spark: SparkSession, home: str, number: int) -> None:
    """Make a version the one that readers open: one empty file, created last and at once."""
    p, fs = _path(spark, f"{home.rstrip('/')}/version={number}/{COMPLETE}")
    fs.create(p, False).close()


def latest_version(spark: SparkSession, home: str) -> Store | None:
    """The newest complete version of ``home``, as a store that further batches can be published into."""
    complete = [n for n, done in _versions(spark, home) if done]
    if not complete:
        return None
    folder = f"{home.rstrip('/')}/version={complete[-1]}"
    return Store(spark, f"{folder}/published", {name: read_table(spark, folder, name) for name in STORE_TABLES})
