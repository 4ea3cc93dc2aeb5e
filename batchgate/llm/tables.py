"""Small helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.session import materialize

__all__ = ["materialize", "partitions", "read", "read_parts", "text_key"]


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in a folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which follows the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_key():
    """Tells rows apart that repeat a doc_id with another text."""
    return F.xxhash64("text")


def read_parts(messages: list[pa.Scalar], parts: int, part_of: Callable[[pa.Table], pa.Array]) -> Iterator[pa.Table]:
    """The rows of many packed messages, one part after another; ``part_of`` tells the part of each row.

    The messages stay packed in memory. Each is unpacked once for every part, so no more than one part
    and one message are there in full.
    """
    for part in range(parts):
        tables = (pa.ipc.open_stream(m.as_buffer()).read_all() for m in messages)
        yield pa.concat_tables(t.filter(pc.equal(part_of(t), part)) for t in tables).combine_chunks()
        pa.default_memory_pool().release_unused()
