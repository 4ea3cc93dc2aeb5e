"""Each check and report on one small made-up batch with every fault, against rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from batchgate.plans import jobs
from batchgate.schemas import DECLARED_MANIFEST_HEADER, TABLE_SCHEMAS
from compare import diff, spark_rows

IDS = ["a", "a", "b;c", "noline", "dropped", "d∆"]
LINES = {
    "a": [("G1", "1.0"), ("G1", "2.0"), ("G2", "NA")],
    "b;c": [("G9x", "1")],
    "dropped": [("G1", "NA"), ("NA", "3"), ("", "nan")],
    "d∆": [("G1", "-1.5")],
    "orphané": [("G1", "1")],
}
DAY = dt.datetime(2026, 1, 1)
TABLES = {
    "batches": [{"batch_id": 1, "submitted_at": DAY, "manifest_header": DECLARED_MANIFEST_HEADER, "has_results_dir": True}],
    "manifest_lines": [{"batch_id": 1, "experiment_id": i, "display_label": "x", "experiment_class": "y", "data_type": "z"} for i in IDS],
    "result_files": [{"batch_id": 1, "file_name": f"{f}.csv", "header": "gene_id,log2fc"} for f in LINES],
    "result_lines": [{"batch_id": 1, "file_name": f"{f}.csv", "gene_id": g, "log2fc": v, "n_fields": 2} for f, rows in LINES.items() for g, v in rows],
    "genes": [{"gene_id": "G1"}, {"gene_id": "G2"}],
    "experiments": [{"experiment_id": "x∆", "display_label": "one"}, {"experiment_id": "y", "treatment": "𝚫z"}, {"experiment_id": "zΔ"}],
    "de_results": [{"gene_id": g, "experiment_id": e, "log2fc": 1.0} for g, e in [("G1", "x∆"), ("G2", "x∆"), ("G1", "y")]],
    "ingest_log": [{"ingest_id": 4, "n_experiments": 1, "n_results": 1, "n_results_dropped": 0, "experiment_ids": "y"}],
}

EXPECTED = {
    "check_unique_ids": [(1, "a")],
    "check_reserved_delimiter": [(1, "b;c")],
    "check_orphan_files": [(1, "orphané (é=U+00E9)")],
    "check_missing_files": [(1, "noline")],
    "check_usable_rows": [(1, "noline"), (1, "dropped")],
    "check_unique_pairs": [(1, "G1/a")],
    "check_known_genes": [(1, "G9x")],
    "drop_report": [(1, "a", 1, 0, 1), (1, "dropped", 3, 2, 2), (1, "orphané", 1, 0, 0)],
    "summarize_offenders": [
        (1, "check_unique_ids", 1, "a"),
        (1, "check_reserved_delimiter", 1, "b;c"),
        (1, "check_orphan_files", 1, "orphané (é=U+00E9)"),
        (1, "check_missing_files", 1, "noline"),
        (1, "check_usable_rows", 2, "dropped, noline"),
        (1, "check_unique_pairs", 1, "G1/a"),
        (1, "check_known_genes", 1, "G9x"),
    ],
    "batch_summary": [(1, 5, 6, 4, 5, "a;a;b;c;dropped;d∆;noline")],
    "find_variant_rows": [(1, "d∆", ["experiment_id"])],
    "unmatched_manifest_ids": [(1, "noline", "(all ASCII)")],
    "unfixable_file_ids": [(1, "orphané", "é=U+00E9")],
    "audit_experiments": [("x∆", None, None, "one", "∆=U+2206"), ("y", None, None, None, "")],
    "audit_results": [("x∆", 2, "∆=U+2206")],
    "audit_store": [(3, 1, 2)],
    "suggest_renames": [(1, "orphané", "noline", 6)],
    "experiment_ingest_ids": [("x∆", None, 0), ("y", 4, 1), ("zΔ", None, 0)],
    "batch_first_failure": [(1, "check_unique_ids", 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        schema = TABLE_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name", EXPECTED)
def test_expected_rows(spark, folder, name):
    assert not diff(spark_rows(getattr(jobs, name)(spark, folder)), EXPECTED[name])
