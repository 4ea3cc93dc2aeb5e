"""Read raw batch folders into the four batch tables.

A batch is a folder holding ``experiments.csv`` (the manifest) and
``results/<experiment_id>.csv``, one file per experiment.  The input is a table
of files (``folder_name``, ``path`` within the folder, ``content``), which
:func:`list_folder_files` makes from folders on disk.

Files are split into records and fields by Spark's regular expressions, so a
line never passes through Python and no file is joined to its own header:

* A field in double quotes may hold commas, line breaks and doubled quotes.
  Lines end in LF or CRLF; a byte-order mark and empty lines are ignored.
* Fields are bound to names by each file's own header, so column order and extra
  columns do not matter.  A field is NULL when the header lacks its name or the
  record ends before it.

``batch_id`` is a 64-bit hash of the folder name, so it is the same on every read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.schemas import MANIFEST_FIELDS

MANIFEST_NAME = "experiments.csv"
RESULT_PATH = r"^results/[^/]*\.csv\z"
RESULT_FIELDS = ("gene_id", "log2fc", "stat_value")

# Quotes open a field only at its start.  All repeats are possessive, so that Java's
# matcher loops instead of recursing on long texts.
QUOTED = r'"(?:[^"]++|"")*+"'
RECORD = rf'(?:(?<![^,\n]){QUOTED}|[^"\r\n,]++|,|"|\r(?!\n))++'
FIELD = rf",({QUOTED}[^,]*+|[^,]*+)"


def _text() -> Column:
    return F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")


def _fields(record: Column) -> Column:
    """The unquoted fields of one record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(rf"^{QUOTED}\z"), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


def _header() -> Column:
    """The names in a file's first record; NULL for a file without one."""
    first = F.regexp_extract(_text(), RECORD, 0)
    return F.when(first != "", _fields(first))


def _records(files: DataFrame) -> DataFrame:
    """One row per data record: folder_name, path, header and fields."""
    lines = files.select(
        "folder_name", "path", F.regexp_extract_all(_text(), F.lit(RECORD), F.lit(0)).alias("records")
    ).where(F.size("records") > 1)
    # The header is read before the explode, so that no record carries all others of its file along.
    split = lines.select(
        "folder_name",
        "path",
        _fields(F.get("records", F.lit(0))).alias("header"),
        F.slice("records", F.lit(2), F.size("records")).alias("records"),
    )
    data = split.select("folder_name", "path", "header", F.explode("records").alias("record"))
    return data.select("folder_name", "path", "header", _fields(F.col("record")).alias("fields"))


def _bound(name: str) -> Column:
    return F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int")).alias(name)


def is_manifest() -> Column:
    return F.col("path") == MANIFEST_NAME


def is_result_file() -> Column:
    return F.col("path").rlike(RESULT_PATH)


def read_manifests(files: DataFrame) -> DataFrame:
    """folder_name and the 21 manifest fields of every manifest record."""
    return _records(files.where(is_manifest())).select("folder_name", *[_bound(f) for f in MANIFEST_FIELDS])


def read_result_lines(files: DataFrame) -> DataFrame:
    """Every data record of the result files.

    ``extra`` holds the fields of all other columns in file order; ``n_fields``
    counts the record's fields and ``n_columns`` the header's.
    """
    others = F.filter(
        F.transform("header", lambda name, i: F.when(~name.isin(*RESULT_FIELDS), i)), lambda i: i.isNotNull()
    )
    return _records(files.where(is_result_file())).select(
        "folder_name",
        F.substring_index("path", "/", -1).alias("file_name"),
        *[_bound(f) for f in RESULT_FIELDS],
        F.transform(others, lambda i: F.get("fields", i)).alias("extra"),
        F.size("fields").alias("n_fields"),
        F.size("header").alias("n_columns"),
    )


def batch_tables(files: DataFrame) -> dict[str, DataFrame]:
    """The tables ``batches``, ``manifest_lines``, ``result_files`` and ``result_lines``.

    Times are NULL when ``files`` has no ``modified_at``.
    """
    if "modified_at" not in files.columns:
        files = files.withColumn("modified_at", F.lit(None).cast("timestamp"))
    batch_id = F.xxhash64("folder_name").alias("batch_id")
    in_manifest = F.when(is_manifest(), F.array_join(_header(), ","))
    batches = files.groupBy("folder_name").agg(
        F.max("modified_at").alias("submitted_at"),
        # A manifest without a single character has an empty header, not a missing one.
        F.max(F.when(is_manifest(), F.coalesce(in_manifest, F.lit("")))).alias("manifest_header"),
        F.coalesce(F.max(F.when(is_manifest(), F.col("content").cast("string").startswith("\ufeff"))), F.lit(False)).alias(
            "manifest_bom"
        ),
        F.when(F.max(is_manifest() & _text().rlike(r"^[^\n]*\r\n")), "CRLF").otherwise("LF").alias("line_ending"),
        F.coalesce(F.max(F.col("path").startswith("results/")), F.lit(False)).alias("has_results_dir"),
    )
    in_results = F.col("path").rlike("^results/[^/]+\\z")
    return {
        "batches": batches.select(
            batch_id,
            F.col("folder_name").alias("dir_name"),
            "submitted_at",
            F.lit(None).cast("string").alias("submitter"),
            "manifest_header",
            "manifest_bom",
            "line_ending",
            "has_results_dir",
        ),
        "manifest_lines": read_manifests(files).select(batch_id, *MANIFEST_FIELDS),
        "result_files": files.where(in_results).select(
            batch_id,
            F.substring_index("path", "/", -1).alias("file_name"),
            F.array_join(_header(), ",").alias("header"),
            F.octet_length("content").cast("long").alias("size_bytes"),
            "modified_at",
        ),
        "result_lines": read_result_lines(files).select(
            batch_id, "file_name", *RESULT_FIELDS, F.array_join("extra", ",").alias("extra"), "n_fields", "n_columns"
        ),
    }


def file_system(fs_root: str):
    """The file system of a root such as 'file://' or 'hdfs://host:port', for use in tasks."""
    import pyarrow.fs as pafs

    return pafs.LocalFileSystem() if fs_root.startswith("file:") else pafs.FileSystem.from_uri(fs_root + "/")[0]


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The listed files with their bytes, one at a time."""
    for listing in batches:
        for row in listing.itertuples(index=False):
            content = None
            if row.location is not None:
                with file_system(row.fs_root).open_input_stream(row.location) as stream:
                    content = stream.read()
            yield pd.DataFrame(
                {"folder_name": [row.folder_name], "path": [row.path], "modified_ms": [row.modified_ms], "content": [content]}
            )


def read_listed_files(listing: DataFrame) -> DataFrame:
    """Files by folder_name, path, fs_root, location and modified_ms, with their content.

    A listing is small however large its files are, so the number of tasks is given; by the
    listing's size, adaptive execution would read all files in one."""
    tasks = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = listing.repartition(tasks, "folder_name", "path").mapInPandas(
        _read_files, "folder_name string, path string, modified_ms long, content binary"
    )
    return files.select("folder_name", "path", F.timestamp_millis("modified_ms").alias("modified_at"), "content")


def list_folder_files(spark: SparkSession, root: str) -> DataFrame:
    """The files of every batch folder under ``root``: folder_name, path, modified_at, content.

    Spark's file sources skip names that start with ``_`` or ``.``, so the names come
    from the Hadoop file system and tasks read the bytes.  A folder also gives a row
    without a path, so that one without files is seen.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for depth, pattern in ((0, "*"), (1, f"*/{MANIFEST_NAME}"), (2, "*/results/*")):
        for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, pattern)) or ():
            uri = status.getPath().toUri()
            parts = uri.getPath().split("/")
            if depth == 0 and status.isDirectory():
                rows.append((parts[-1], None, None, None, status.getModificationTime()))
            elif depth and status.isFile():
                fs_root = f"{uri.getScheme() or 'file'}://{uri.getAuthority() or ''}"
                inner = "/".join(parts[-depth:])
                rows.append((parts[-depth - 1], inner, fs_root, uri.getPath(), status.getModificationTime()))
    listing = spark.createDataFrame(
        rows, "folder_name string, path string, fs_root string, location string, modified_ms long"
    )
    return read_listed_files(listing)


def read_batch_folders(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four batch tables of every batch folder under ``root``."""
    return batch_tables(list_folder_files(spark, root))
