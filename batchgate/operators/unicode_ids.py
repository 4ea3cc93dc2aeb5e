"""Look-alike delta handling: match keys, code point listings and rewrites.

Ids can hold U+0394 or one of six characters that look the same, and an
accented letter may be precomposed or decomposed.  The match key maps the
look-alikes to U+0394 and then applies Unicode NFC.  NFC needs Python, so the
key is computed once per distinct id and joined back, never per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.text import (
    canonical_deltas,
    codepoints,
    file_id,
    has_non_ascii,
    has_variant,
    is_csv,
    list_nonnull,
    normalized_id,
)
from batchgate.session import materialize
from batchgate.schemas import MANIFEST_FIELDS


def id_key_table(ids: DataFrame, col: str = "experiment_id", out: str = "normalized_id") -> DataFrame:
    """(col, out): the match key of every distinct non-null value of ``col``.

    An all-ASCII id is its own key, so only ids with other characters go
    through Python, once each; the small result is stored in the shared
    folder so that every join of the job reads the same keys.
    """
    distinct = ids.select(col).where(F.col(col).isNotNull()).distinct()
    plain = distinct.where(~has_non_ascii(col)).withColumn(out, F.col(col))
    other = distinct.where(has_non_ascii(col)).withColumn(out, normalized_id(col))
    return materialize(plain.unionByName(other), "id_keys")


def with_normalized(ids: DataFrame, col: str = "experiment_id", out: str = "normalized_id") -> DataFrame:
    """Add the match key of ``col`` (NULL for a NULL id)."""
    return ids.join(id_key_table(ids, col, out), col, "left")


def seen_ids(manifest_lines: DataFrame, result_files: DataFrame, experiments: DataFrame) -> DataFrame:
    """Distinct non-empty ids from manifests, '.csv' file names and the store."""
    manifest = manifest_lines.select("experiment_id")
    files = result_files.where(is_csv("file_name")).select(
        file_id("file_name").alias("experiment_id")
    )
    stored = experiments.select("experiment_id")
    return (
        manifest.union(files)
        .union(stored)
        .where(F.col("experiment_id").isNotNull() & (F.col("experiment_id") != ""))
        .distinct()
    )


def normalize_ids(manifest_lines: DataFrame, result_files: DataFrame, experiments: DataFrame) -> DataFrame:
    """The match key of every id seen anywhere."""
    return with_normalized(seen_ids(manifest_lines, result_files, experiments))


def annotate_codepoints(manifest_lines: DataFrame, result_files: DataFrame, experiments: DataFrame) -> DataFrame:
    """The non-ASCII characters of every id seen anywhere, spelled out."""
    return seen_ids(manifest_lines, result_files, experiments).select(
        "experiment_id", codepoints("experiment_id").alias("codepoints")
    )


def find_variant_rows(manifest_lines: DataFrame, fields=MANIFEST_FIELDS) -> DataFrame:
    """Manifest lines with a look-alike delta in any field, naming those fields."""
    hits = list_nonnull(*[(has_variant(f), f) for f in fields])
    return (
        manifest_lines.select("batch_id", "experiment_id", hits.alias("fields"))
        .where(F.size("fields") > 0)
    )


def canonicalize_manifest(manifest_lines: DataFrame, fields=MANIFEST_FIELDS) -> DataFrame:
    """Every manifest field with look-alike deltas rewritten to U+0394."""
    return manifest_lines.select(
        *[canonical_deltas(c).alias(c) if c in fields else F.col(c) for c in manifest_lines.columns]
    )


def rename_result_files(result_files: DataFrame) -> DataFrame:
    """Each result file's name with look-alike deltas rewritten, and whether it changed."""
    new = canonical_deltas("file_name")
    return result_files.select(
        "batch_id",
        "file_name",
        new.alias("new_file_name"),
        (new != F.col("file_name")).alias("renamed"),
    )


def canonicalize_result_lines(result_lines: DataFrame) -> DataFrame:
    """Result lines pointing at the canonical file names."""
    return result_lines.withColumn("file_name", canonical_deltas("file_name"))


def canonicalize_batches(
    manifest_lines: DataFrame,
    result_files: DataFrame,
    result_lines: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write canonical copies of the manifest lines, result files and result
    lines under ``out_dir`` and return the file renaming.  Inputs are only read."""
    out = out_dir.rstrip("/")
    canonicalize_manifest(manifest_lines).write.mode("overwrite").parquet(f"{out}/manifest_lines.parquet")
    result_files.withColumn("file_name", canonical_deltas("file_name")).write.mode("overwrite").parquet(
        f"{out}/result_files.parquet"
    )
    canonicalize_result_lines(result_lines).write.mode("overwrite").parquet(
        f"{out}/result_lines.parquet"
    )
    return rename_result_files(result_files)
