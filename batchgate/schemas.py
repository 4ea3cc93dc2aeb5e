"""Column names, schemas and the fixed value sets every job agrees on.

A batch arrives as a manifest (one line per experiment) and one result file per
experiment.  Its contents are held in four tables -- ``batches``,
``manifest_lines``, ``result_files`` and ``result_lines`` -- and the store that
batches are published into holds ``experiments``, ``de_results`` and
``ingest_log``, with the fixed gene catalog ``genes`` beside it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field values that mean "no value" in a manifest or result file.  They are
# matched whole and case-sensitively: 'NA1000', ' NA' and 'nan' are ordinary text.
NULL_TOKENS = ("", "NA", "NaN", "N/A", "na", "n/a", "NULL", "null")

# The canonical delta, U+0394 GREEK CAPITAL LETTER DELTA.
CANONICAL_DELTA = "Δ"

# Look-alike deltas that are rewritten to the canonical one, in this order:
# U+2206 INCREMENT, then the mathematical capital deltas U+1D6AB bold,
# U+1D6E5 italic, U+1D71F bold italic, U+1D759 sans-serif bold and
# U+1D793 sans-serif bold italic.  Lowercase delta is not among them.
DELTA_VARIANTS = ("∆", "𝚫", "𝛥", "𝜟", "𝝙", "𝞓")

# The manifest's 21 fields in file order; the declared header is these names
# joined by commas.
MANIFEST_FIELDS = (
    "experiment_id",
    "display_label",
    "experiment_class",
    "data_type",
    "strain",
    "genetic_background",
    "treatment",
    "treatment_level",
    "growth_phase",
    "media",
    "ref_strain",
    "ref_treatment",
    "ref_treatment_level",
    "ref_growth_phase",
    "ref_media",
    "stat_method",
    "lab_group",
    "doi",
    "geo_id",
    "notes",
    "date_added",
)
DECLARED_MANIFEST_HEADER = ",".join(MANIFEST_FIELDS)

# Fields a manifest line must carry.
REQUIRED_FIELDS = ("experiment_id", "display_label", "experiment_class", "data_type")

# The stored experiments layout: as the manifest, but notes before geo_id.
STORED_EXPERIMENT_FIELDS = MANIFEST_FIELDS[:18] + ("notes", "geo_id", "date_added")

# Text columns of stored experiments that the delta audit inspects.
AUDITED_EXPERIMENT_FIELDS = (
    "experiment_id",
    "strain",
    "genetic_background",
    "display_label",
    "ref_strain",
    "treatment",
    "ref_treatment",
)

# Separator of the id list kept in ingest_log.experiment_ids.
ID_LIST_SEPARATOR = ";"

# Placeholder shown for a manifest line whose experiment_id is missing.
NULL_ID_LABEL = "<null id>"

# The ingest's checks, in the order they are judged; the first that fails names
# the batch's verdict.
CHECK_ORDER = (
    "check_batch_layout",
    "check_manifest_header",
    "check_manifest_dates",
    "check_required_fields",
    "check_unique_ids",
    "check_reserved_delimiter",
    "check_new_ids",
    "check_malformed_lines",
    "check_orphan_files",
    "check_missing_files",
    "check_usable_rows",
    "check_unique_pairs",
    "check_known_genes",
    "check_ambiguous_ids",
)

# How many offender strings a rejection message quotes.
OFFENDER_SAMPLE_SIZE = 100


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("dir_name", T.StringType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("submitter", T.StringType(), True),
        T.StructField("manifest_header", T.StringType(), True),
        T.StructField("manifest_bom", T.BooleanType(), True),
        T.StructField("line_ending", T.StringType(), True),
        T.StructField("has_results_dir", T.BooleanType(), True),
    ]
)

MANIFEST_LINES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), True)] + _strings(*MANIFEST_FIELDS)
)

RESULT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("header", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
    ]
)

RESULT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("gene_id", T.StringType(), True),
        T.StructField("log2fc", T.StringType(), True),
        T.StructField("stat_value", T.StringType(), True),
        T.StructField("extra", T.StringType(), True),
        T.StructField("n_fields", T.IntegerType(), True),
    ]
)

EXPERIMENTS_SCHEMA = T.StructType(
    _strings(*STORED_EXPERIMENT_FIELDS[:-1]) + [T.StructField("date_added", T.DateType(), True)]
)

DE_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("gene_id", T.StringType(), True),
        T.StructField("experiment_id", T.StringType(), True),
        T.StructField("log2fc", T.DoubleType(), True),
        T.StructField("stat_value", T.DoubleType(), True),
    ]
)

INGEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ingest_id", T.LongType(), True),
        T.StructField("n_experiments", T.LongType(), True),
        T.StructField("n_results", T.LongType(), True),
        T.StructField("n_results_dropped", T.LongType(), True),
        T.StructField("experiment_ids", T.StringType(), True),
    ]
)

GENES_SCHEMA = T.StructType(
    [
        T.StructField("gene_id", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("replicon", T.StringType(), True),
        T.StructField("start_pos", T.LongType(), True),
        T.StructField("end_pos", T.LongType(), True),
        T.StructField("strand", T.StringType(), True),
        T.StructField("feature_type", T.StringType(), True),
    ]
)

FOLDER_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("folder_name", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

TABLE_SCHEMAS = {
    "batches": BATCHES_SCHEMA,
    "manifest_lines": MANIFEST_LINES_SCHEMA,
    "result_files": RESULT_FILES_SCHEMA,
    "result_lines": RESULT_LINES_SCHEMA,
    "experiments": EXPERIMENTS_SCHEMA,
    "de_results": DE_RESULTS_SCHEMA,
    "ingest_log": INGEST_LOG_SCHEMA,
    "genes": GENES_SCHEMA,
    "folder_files": FOLDER_FILES_SCHEMA,
}
