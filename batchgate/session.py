"""Spark session settings and the shared folder jobs write intermediate tables to."""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions and reads
# timestamps in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "batchgate",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system; a machine-local
    folder is only chosen when the session runs in local mode and nothing is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="batchgate-")
    log.warning("spark.checkpoint.dir unset in local mode; using %s", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared folder."""
    return "/".join([shared_dir(spark).rstrip("/"), *parts])


def stable_name(*values: str) -> str:
    """A short name derived from ``values`` that is the same on every run."""
    digest = hashlib.sha1("\x1f".join(values).encode("utf-8")).hexdigest()
    return digest[:16]


def fresh_name(prefix: str) -> str:
    """A name no earlier run has used."""
    return f"{prefix}-{os.getpid()}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a small intermediate table to the shared folder and read it back.

    This cuts the lineage (a lost executor does not send Spark back to the
    inputs), lets every later use read the table instead of recomputing it,
    and gives the optimizer the table's real size for its join choices.
    """
    spark = df.sparkSession
    path = shared_path(spark, "tables", fresh_name(name))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


ROWS_PER_TASK = 500_000


def deal(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """The rows spread by ``keys`` over as many tasks as ``n_rows`` rows need.

    For grouping rows that are nearly all different: adding them up before a shuffle would fill
    a task's memory with the whole of its input split and save nothing."""
    return df.repartition(max(1, -(-n_rows // ROWS_PER_TASK)), *keys)


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent Spark steps from separate threads so that their jobs
    share the cluster instead of waiting for each other; returns their results."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
