"""Write stored experiments and results as batch folders, for another database to ingest.

Lines are put together by Spark and sorted by file, so a task writes one file after another
and holds no more than one batch of lines, however large a file is.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.operators.audit import experiment_ingest_ids
from batchgate.schemas import DECLARED_MANIFEST_HEADER, MANIFEST_FIELDS
from batchgate.session import materialize
from batchgate.sources.batch_folders import MANIFEST_NAME, RESULT_FIELDS, file_system

NAME_BYTES = 255 - len(".csv")
WITHOUT_INGEST = "without_ingest"
LISTING = "folder_name string, path string, fs_root string, location string, modified_ms long"


def cannot_name_a_file() -> Column:
    """An id that no file can be named after: missing, too long, or with a slash or a zero character."""
    c = F.col("experiment_id")
    return c.isNull() | c.contains("/") | c.contains("\0") | (F.octet_length(c) > NAME_BYTES)


def _field(name: str, kind: str) -> Column:
    """A value as CSV text, in quotes where needed; NULL is an empty field.

    NaN is written 'nan', because 'NaN' reads as a missing value."""
    c = F.col(name)
    if kind == "double":
        c = F.when(F.isnan(c), "nan").otherwise(c.cast("string"))
    elif kind in ("date", "timestamp"):
        c = F.date_format(c, "yyyy-MM-dd")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(c.rlike('[",\r\n]'), quoted).otherwise(c), F.lit(""))


def _line(rows: DataFrame, fields: tuple[str, ...]) -> Column:
    kinds = dict(rows.dtypes)
    return F.concat_ws(",", *[_field(f, kinds[f]) for f in fields])


def _file_lines(experiments: DataFrame, de_results: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """folder_name, path, line_no (0 for the header, else 1) and line of all files."""
    folder = F.coalesce(F.concat(F.lit("ingest_"), F.col("ingest_id").cast("string")), F.lit(WITHOUT_INGEST))
    named = experiments.where(~cannot_name_a_file())
    ids = experiment_ingest_ids(named, ingest_log).select("experiment_id", folder.alias("folder_name")).distinct()
    result_path = F.concat(F.lit("results/"), F.col("experiment_id"), F.lit(".csv"))

    def lines(rows: DataFrame, path: Column, number: int, line: Column) -> DataFrame:
        return rows.select("folder_name", path.alias("path"), F.lit(number).alias("line_no"), line.alias("line"))

    parts = [
        lines(ids.select("folder_name").distinct(), F.lit(MANIFEST_NAME), 0, F.lit(DECLARED_MANIFEST_HEADER)),
        lines(named.join(ids, "experiment_id"), F.lit(MANIFEST_NAME), 1, _line(named, MANIFEST_FIELDS)),
        lines(ids, result_path, 0, F.lit(",".join(RESULT_FIELDS))),
        lines(de_results.join(ids, "experiment_id"), result_path, 1, _line(de_results, RESULT_FIELDS)),
    ]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def export_folders(experiments: DataFrame, de_results: DataFrame, ingest_log: DataFrame, root: str) -> DataFrame:
    """Write one folder per ingest under ``root``, which must not exist yet, and list the files.

    Each folder gets a manifest and a results file for every experiment, also for one without results;
    experiments that no log row names go to the folder 'without_ingest'.  Those whose id cannot name a file
    (see :func:`cannot_name_a_file`) are left out.  A file gets its name once it is complete, so a task that
    is run again leaves no half file.
    """
    spark = experiments.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    hadoop_fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if hadoop_fs.exists(path):
        raise FileExistsError(f"{root} exists; export into a new folder")
    uri = hadoop_fs.makeQualified(path).toUri()
    fs_root, base = f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs = file_system(fs_root)
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for (folder, name), lines in itertools.groupby(rows, lambda row: row[:2]):
            location = f"{base}/{folder}/{name}"
            fs.create_dir(location.rpartition("/")[0], recursive=True)
            unfinished = f"{base}/{folder}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(unfinished) as out:
                for *_, line in lines:
                    out.write(f"{line}\n".encode())
            fs.move(unfinished, location)
            yield pd.DataFrame([(folder, name, fs_root, location, None)], columns=["folder_name", "path", "fs_root", "location", "modified_ms"])

    lines = _file_lines(experiments, de_results, ingest_log).repartition("folder_name", "path")
    return materialize(lines.sortWithinPartitions("folder_name", "path", "line_no").mapInPandas(write, LISTING), "exported_files")


def exported_ingest_id() -> Column:
    """The ingest that a folder was written for; NULL for experiments without one."""
    return F.when(F.col("folder_name") != WITHOUT_INGEST, F.substring_index("folder_name", "_", -1).cast("long"))
