"""Runnable jobs: each takes a Spark session and the folder holding the batch
and store tables, and returns the job's result as a DataFrame.

Jobs that write (ingest, canonical copies) take an output folder; when it is
not given they use a folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators import audit as A
from batchgate.operators import checks as C
from batchgate.operators import diagnose as D
from batchgate.operators import preflight as P
from batchgate.operators import staging as S
from batchgate.operators import unicode_ids as U
from batchgate.operators import verdicts as V
from batchgate.operators.redelivery import compare_with_store as compare_deliveries
from batchgate.operators.renames import suggest_renames as nearest_ids
from batchgate.operators.results import ResultLines
from batchgate.plans import folders
from batchgate.plans import ingest as I
from batchgate.plans import repair as R
from batchgate.schemas import INGEST_LOG_SCHEMA
from batchgate.session import fresh_name, materialize, shared_path, stable_name
from batchgate.sources import batch_folders
from batchgate.sources.store import Store
from batchgate.sources.tables import BatchTables, load_tables, read_table


# The staging report fills a missing date_added with this fixed date, so that
# its output does not change from day to day.
STAGING_DATE = dt.date(2027, 1, 1)


def _t(spark: SparkSession, tables_dir: str) -> BatchTables:
    return load_tables(spark, tables_dir)


def _lines(t: BatchTables, pairs: bool = False) -> ResultLines:
    """Result line summaries; gene pairs are summarized only when a job needs them."""
    if pairs:
        return V.result_lines_of(t)
    return ResultLines(t.result_files, t.result_lines, t.manifest_lines)


def _resolved(t: BatchTables) -> DataFrame:
    return _lines(t).resolved()


# ------------------------------------------------------------------ checks


def check_batch_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.check_batch_layout(t.batches, t.result_files)


def check_manifest_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_manifest_header(_t(spark, tables_dir).batches)


def check_manifest_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_manifest_dates(_t(spark, tables_dir).manifest_lines)


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_required_fields(_t(spark, tables_dir).manifest_lines)


def check_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_unique_ids(_t(spark, tables_dir).manifest_lines)


def check_reserved_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_reserved_delimiter(_t(spark, tables_dir).manifest_lines)


def check_new_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.check_new_ids(t.manifest_lines, t.experiments)


def check_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.check_malformed_lines(_lines(t))


def check_orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.check_orphan_files(t.manifest_lines, _lines(t))


def check_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.check_missing_files(t.manifest_lines, _lines(t))


def check_usable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.check_usable_rows(t.manifest_lines, _lines(t))


def check_unique_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_unique_pairs(_lines(_t(spark, tables_dir), pairs=True))


def check_known_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.check_known_genes(_lines(t, pairs=True))


def check_ambiguous_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.check_ambiguous_ids(t.manifest_lines, t.experiments)


def batch_first_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return V.batch_first_failure(t.batches, V.check_counts(t))


def summarize_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.summarize_offenders(V.check_offenders(_t(spark, tables_dir)))


# ------------------------------------------------------------------ staging


def nullify_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.nullify_tokens(_t(spark, tables_dir).manifest_lines)


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.read_manifest(t.batches, t.manifest_lines)


def stage_experiments(spark: SparkSession, tables_dir: str, as_of: dt.date = STAGING_DATE) -> DataFrame:
    """Read manifests in the stored layout; a missing date becomes ``as_of``."""
    t = _t(spark, tables_dir)
    return S.stage_experiments(S.read_manifest(t.batches, t.manifest_lines), as_of)


def tag_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.tag_file_ids(_t(spark, tables_dir).result_lines)


def read_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.read_results(t.result_files, t.result_lines)


def resolve_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _resolved(_t(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drop_incomplete(_resolved(_t(spark, tables_dir)))


def drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drop_report_of(_lines(_t(spark, tables_dir)))


def dropped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dropped_lines(_resolved(_t(spark, tables_dir)))


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.batch_summary(t.batches, t.manifest_lines, t.result_files, t.result_lines, t.ingest_log)


# ------------------------------------------------------------------ diagnose


def read_manifest_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return D.read_manifest_ids(t.batches, t.manifest_lines)


def list_result_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.list_result_ids(_t(spark, tables_dir).result_files)


def _diagnosis_inputs(t: BatchTables) -> tuple[DataFrame, DataFrame]:
    return D.list_result_ids(t.result_files), D.read_manifest_ids(t.batches, t.manifest_lines)


def unmatched_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.unmatched_file_ids(*_diagnosis_inputs(_t(spark, tables_dir)))


def unmatched_manifest_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.unmatched_manifest_ids(*_diagnosis_inputs(_t(spark, tables_dir)))


def unfixable_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.unfixable_file_ids(*_diagnosis_inputs(_t(spark, tables_dir)))


def suggest_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each result file that matches no manifest id, the id it was most likely meant for."""
    return nearest_ids(*_diagnosis_inputs(_t(spark, tables_dir)))


def diagnose_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return D.diagnose_batches(t.batches, *_diagnosis_inputs(t))


def diagnose_reports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The per-batch summary together with the three id listings."""
    t = _t(spark, tables_dir)
    files, ids = _diagnosis_inputs(t)
    return {
        "diagnose_batches": D.diagnose_batches(t.batches, files, ids),
        "unmatched_file_ids": D.unmatched_file_ids(files, ids),
        "unmatched_manifest_ids": D.unmatched_manifest_ids(files, ids),
        "unfixable_file_ids": D.unfixable_file_ids(files, ids),
    }


def match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.match_summary(diagnose_batches(spark, tables_dir))


# ------------------------------------------------------------------ audit


def audit_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_experiments(_t(spark, tables_dir).experiments)


def audit_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_results(_t(spark, tables_dir).de_results)


def audit_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.audit_store(t.experiments, t.de_results)


def audit_store_reports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = _t(spark, tables_dir)
    return A.audit_store_reports(t.experiments, t.de_results)


def store_ambiguous_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.store_ambiguous_ids(_t(spark, tables_dir).experiments)


def store_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.store_integrity(t.experiments, t.de_results, t.genes)


def ingest_log_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.ingest_log_consistency(t.ingest_log, t.experiments, t.de_results)


def experiment_ingest_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return A.experiment_ingest_ids(t.experiments, t.ingest_log)


# ------------------------------------------------------------------ unicode


def normalize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return U.normalize_ids(t.manifest_lines, t.result_files, t.experiments)


def annotate_codepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return U.annotate_codepoints(t.manifest_lines, t.result_files, t.experiments)


def find_variant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.find_variant_rows(_t(spark, tables_dir).manifest_lines)


def canonicalize_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.canonicalize_manifest(_t(spark, tables_dir).manifest_lines)


def canonicalize_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write canonical copies of the batch tables and return the file renaming."""
    t = _t(spark, tables_dir)
    out = out_dir or shared_path(spark, "canonical", stable_name(tables_dir))
    return U.canonicalize_batches(t.manifest_lines, t.result_files, t.result_lines, out)


# ------------------------------------------------------------------ pre-flight


def cross_batch_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cross_batch_duplicate_ids(_t(spark, tables_dir).manifest_lines)


def cross_batch_ambiguous_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cross_batch_ambiguous_ids(_t(spark, tables_dir).manifest_lines)


def file_name_hazards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.file_name_hazards(_t(spark, tables_dir).result_files)


def late_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.late_result_files(t.batches, t.result_files)


def result_header_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.result_header_profile(_t(spark, tables_dir).result_files)


def batch_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.batch_inventory(t.batches, t.manifest_lines, t.result_files, t.result_lines)


def empty_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return P.empty_result_files(t.manifest_lines, t.result_files, t.result_lines)


def repeated_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.repeated_result_lines(_t(spark, tables_dir).result_lines)


# ------------------------------------------------------------------ ingest


def _store(spark: SparkSession, t: BatchTables, store_dir: str) -> Store:
    base = {"experiments": t.experiments, "de_results": t.de_results, "ingest_log": t.ingest_log}
    return Store(spark, store_dir, base)


def ingest_all_batches(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest every pending batch in submission order into ``store_dir``.

    The store starts from the folder's own experiments, de_results and
    ingest_log.  Pass the same ``store_dir`` again to resume an interrupted
    run; without it a new store folder is made in the shared folder.
    """
    t = _t(spark, tables_dir)
    root = store_dir or shared_path(spark, "store", fresh_name("all"))
    return I.ingest_all_batches(t, _store(spark, t, root))


def first_acceptable_batch(t: BatchTables) -> int | None:
    """The earliest submitted batch that passes every check against the store."""
    verdicts = V.batch_first_failure(t.batches, V.check_counts(t))
    row = (
        verdicts.where(F.col("failed_check").isNull())
        .join(I.submission_order(t.batches), "batch_id")
        .orderBy("ord")
        .select("batch_id")
        .first()
    )
    return None if row is None else row["batch_id"]


def ingest_one_batch(
    spark: SparkSession,
    tables_dir: str,
    batch_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Validate one batch and publish it if it passes; returns its log row.

    Without ``batch_id`` the earliest submitted batch the store would accept is
    taken (no row when there is none); without ``store_dir`` a new store folder
    is made in the shared folder.
    """
    t = _t(spark, tables_dir)
    if batch_id is None:
        batch_id = first_acceptable_batch(t)
        if batch_id is None:
            return spark.createDataFrame([], INGEST_LOG_SCHEMA)
    root = store_dir or shared_path(spark, "store", fresh_name("one"))
    return I.ingest_one_batch(t, _store(spark, t, root), batch_id)


def as_submitted(t: BatchTables) -> BatchTables:
    """The batch tables without the result files that were changed or added after their batch was submitted."""
    # stored, so that the few late files are sent to the lines and not shuffled with them
    late = materialize(P.late_result_files(t.batches, t.result_files).select("batch_id", "file_name"), "late_files")
    return t.replace(**{name: t.table(name).join(late, ["batch_id", "file_name"], "left_anti") for name in ("result_files", "result_lines")})


def ingest_corrected_batches(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest every batch as it was submitted, then again with the files that came later.

    Batches that were rejected for want of these files get a second chance; those stored already stay as they
    are, and ``changed_since`` marks the ones whose files have changed."""
    t = _t(spark, tables_dir)
    store = _store(spark, t, store_dir or shared_path(spark, "store", fresh_name("corrected")))
    for tables in (as_submitted(t), t):
        I.ingest_all_batches(tables, store)
    return I.run_report(t, store)


def publish_canonical_store(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Write the store with canonical ids as the next version of the folder ``home``; the new id of every stored one.

    Run again on the same ``home`` it starts from the version before."""
    home = home or shared_path(spark, "canonical_store", fresh_name("home"))
    first = _store(spark, _t(spark, tables_dir), f"{home}/first")
    return R.publish_canonical_store(R.current_store(spark, home, first), home)


def withdraw_ingest(spark: SparkSession, tables_dir: str, ingest_id: int | None = None, store_dir: str | None = None) -> DataFrame:
    """Take an ingest (by default the latest) out of the store; returns its experiments."""
    root = store_dir or shared_path(spark, "store", fresh_name("withdraw"))
    return R.withdraw_ingest(_store(spark, _t(spark, tables_dir), root), ingest_id)


def compare_with_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the results of experiments that are delivered again differ from the stored ones."""
    t = _t(spark, tables_dir)
    return compare_deliveries(_lines(t), t.de_results)


# ------------------------------------------------------------------ streaming


def _work_dir(spark: SparkSession, kind: str, work_dir: str | None) -> str:
    return work_dir or shared_path(spark, "streams", fresh_name(kind))


def streaming_drop_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the result lines and return the drop counts once all have been read.

    Pass the same ``work_dir`` again to resume; without it a new one is made.
    """
    from batchgate.streaming.drop_report import streaming_drop_report as run

    return run(spark, tables_dir, _work_dir(spark, "drops", work_dir))


def streaming_batch_verdicts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the batch tables and return each batch's current verdict."""
    from batchgate.streaming.verdicts import streaming_batch_verdicts as run

    return run(spark, tables_dir, _work_dir(spark, "verdicts", work_dir))


def streaming_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the batch tables, ingesting batches as they complete."""
    from batchgate.streaming.ingest import streaming_ingest as run

    return run(spark, tables_dir, _work_dir(spark, "ingest", work_dir))


# ------------------------------------------------------------------ raw folders


def read_batch_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the result files in raw batch folders, bound by each file's header."""
    return batch_folders.read_result_lines(read_table(spark, tables_dir, "folder_files")).drop("n_columns")


def read_folder_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest line of raw batch folders, whatever its quoting and line ends."""
    return batch_folders.read_manifests(read_table(spark, tables_dir, "folder_files"))


def diagnose_batch_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw folder's file names against its manifest ids, before it is ingested."""
    return folders.diagnose_folders(read_table(spark, tables_dir, "folder_files"))["summary"]


def ingest_batch_folders(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fix, validate and publish raw batch folders into ``store_dir``; one row per folder."""
    t = _t(spark, tables_dir)
    store = _store(spark, t, store_dir or shared_path(spark, "store", fresh_name("folders")))
    return folders.ingest_folders(read_table(spark, tables_dir, "folder_files"), t.genes, store)


def export_batch_folders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the store as batch folders into the new folder ``out_dir``; the results as read back from the files.

    Without ``out_dir`` a folder is made in the shared folder."""
    t = _t(spark, tables_dir)
    root = out_dir or shared_path(spark, "exports", fresh_name("store"))
    return folders.export_store(t.experiments, t.de_results, t.ingest_log, root)["results"]
