"""Reading batch folders from disk, on folders the test writes.

The experiment ids, genes and numbers below are made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from batchgate.schemas import DECLARED_MANIFEST_HEADER, MANIFEST_FIELDS
from batchgate.plans.folders import diagnose_folders, ingest_folders
from batchgate.plans import jobs
from batchgate.sources.batch_folders import list_folder_files, read_batch_folders, read_manifests, read_result_lines
from batchgate.sources.store import Store
from compare import diff, spark_rows

SWAPPED_HEADER = DECLARED_MANIFEST_HEADER.replace("geo_id,notes", "notes,geo_id")


def _manifest_line(values: dict) -> str:
    return ",".join(values.get(f, "") for f in MANIFEST_FIELDS)


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _build(root: str) -> None:
    line1 = _manifest_line(
        {
            "experiment_id": "a b+c",
            "display_label": '"says ""hi"", twice"',
            "experiment_class": "de_comparison",
            "data_type": "rnaseq",
            "strain": "NA1000",
            "ref_strain": " wildtype",
            "notes": '"first line\r\nsecond line"',
            "geo_id": "NA",
            "date_added": "7/19/26",
        }
    )
    line2 = _manifest_line({"experiment_id": "_hidden", "display_label": "x", "date_added": ""})
    manifest = DECLARED_MANIFEST_HEADER + "\r\n" + line1 + "\r\n" + line2
    _write(f"{root}/b1/experiments.csv", b"\xef\xbb\xbf" + manifest.encode("utf-8"))
    _write(f"{root}/b1/results/a b+c.csv", b"gene_id,log2fc,stat_value\nG1,1.5,0.01\nG2,NA,nan\n")
    _write(f"{root}/b1/results/_hidden.csv", b"gene_id,base_mean,log2fc,stat_value\r\nG1,12.5,-2,1e-3\r\n")
    _write(f"{root}/b1/results/s[1].csv", b"stat_value,log2fc,gene_id\n0.5,Inf,G3\n0.2,1\n")
    _write(f"{root}/b1/results/empty.csv", b"")
    _write(f"{root}/b1/results/head.csv", b"gene_id,log2fc\n")
    _write(f"{root}/b1/results/README.txt", b"notes\n")
    _write(f"{root}/b2/experiments.csv", SWAPPED_HEADER.encode("utf-8") + b"\n")
    _write(f"{root}/b3/results/ké.csv", "gene_id,log2fc\nG9,0.25\n".encode("utf-8"))


def test_batch_folders_become_the_batch_tables(spark, scratch):
    root = f"{scratch}/incoming"
    _build(root)
    t = read_batch_folders(spark, root)

    batches = {r["dir_name"]: r for r in t["batches"].collect()}
    assert set(batches) == {"b1", "b2", "b3"}
    assert batches["b1"]["manifest_header"] == DECLARED_MANIFEST_HEADER
    assert batches["b1"]["manifest_bom"] and batches["b1"]["line_ending"] == "CRLF"
    assert batches["b1"]["has_results_dir"]
    assert batches["b2"]["manifest_header"] == SWAPPED_HEADER
    assert not batches["b2"]["has_results_dir"] and batches["b2"]["line_ending"] == "LF"
    assert batches["b3"]["manifest_header"] is None
    ids = {name: row["batch_id"] for name, row in batches.items()}

    lines = t["manifest_lines"].orderBy("experiment_id").collect()
    assert [r["batch_id"] for r in lines] == [ids["b1"], ids["b1"]]
    first = lines[1] if lines[0]["experiment_id"] == "_hidden" else lines[0]
    assert first["experiment_id"] == "a b+c"
    assert first["display_label"] == 'says "hi", twice'
    assert first["notes"] == "first line\r\nsecond line"
    assert first["ref_strain"] == " wildtype" and first["strain"] == "NA1000"
    assert first["geo_id"] == "NA" and first["treatment"] == ""

    files = {r["file_name"]: r for r in t["result_files"].collect()}
    assert set(files) == {"a b+c.csv", "_hidden.csv", "s[1].csv", "empty.csv", "head.csv", "README.txt", "ké.csv"}
    assert files["empty.csv"]["header"] is None and files["empty.csv"]["size_bytes"] == 0
    assert files["_hidden.csv"]["header"] == "gene_id,base_mean,log2fc,stat_value"

    rows = {
        (r["file_name"], r["gene_id"]): r
        for r in t["result_lines"].where(F.col("batch_id") == ids["b1"]).collect()
    }
    assert rows[("a b+c.csv", "G2")]["log2fc"] == "NA" and rows[("a b+c.csv", "G2")]["stat_value"] == "nan"
    hidden = rows[("_hidden.csv", "G1")]
    assert (hidden["log2fc"], hidden["stat_value"], hidden["extra"], hidden["n_fields"]) == ("-2", "1e-3", "12.5", 4)
    swapped = rows[("s[1].csv", "G3")]
    assert (swapped["log2fc"], swapped["stat_value"], swapped["n_fields"]) == ("Inf", "0.5", 3)
    ragged = [r for (name, _), r in rows.items() if name == "s[1].csv" and r["n_fields"] == 2]
    assert len(ragged) == 1 and ragged[0]["gene_id"] is None
    assert not any(name in ("head.csv", "empty.csv") for name, _ in rows)
    assert t["result_lines"].count() == 6


def test_folder_tables_feed_the_checks(spark, scratch):
    from batchgate.operators import verdicts as V
    from batchgate.sources.tables import BatchTables

    root = f"{scratch}/incoming"
    _build(root)
    folders = read_batch_folders(spark, root)
    empty_store = spark.createDataFrame([], "experiment_id string")
    t = BatchTables(spark, root, dict(folders)).replace(
        experiments=empty_store, genes=spark.createDataFrame([("G1",), ("G2",), ("G3",)], "gene_id string")
    )
    verdicts = {
        r["batch_id"]: r["failed_check"]
        for r in V.batch_first_failure(t.batches, V.check_counts(t)).collect()
    }
    names = {r["batch_id"]: r["dir_name"] for r in t.batches.collect()}
    by_name = {names[k]: v for k, v in verdicts.items()}
    assert by_name["b2"] == "check_batch_layout"
    assert by_name["b3"] == "check_batch_layout"
    assert by_name["b1"] == "check_required_fields"


def _csv_rows(content: bytes) -> list[list[str]]:
    text = content.decode("utf-8-sig")
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def test_files_read_as_a_csv_library_reads_them(spark, sf0001):
    """Every record of the raw folders, against Python's csv module."""
    manifests, lines = [], []
    for f in spark.read.parquet(f"{sf0001}/folder_files.parquet").collect():
        rows = _csv_rows(f["content"]) if f["path"].endswith(".csv") else []
        for row in rows[1:]:
            named = dict(zip(rows[0], row))
            if f["path"] == "experiments.csv":
                manifests.append((f["folder_name"], *[named.get(c) for c in MANIFEST_FIELDS]))
            elif f["path"].startswith("results/") and f["path"].count("/") == 1:
                known = ("gene_id", "log2fc", "stat_value")
                extra = [row[i] if i < len(row) else None for i, c in enumerate(rows[0]) if c not in known]
                name = f["path"].removeprefix("results/")
                lines.append((f["folder_name"], name, *[named.get(c) for c in known], extra, len(row)))
    assert manifests and lines
    assert not diff(spark_rows(jobs.read_folder_manifests(spark, sf0001)), manifests)
    assert not diff(spark_rows(jobs.read_batch_folders(spark, sf0001)), lines)


def test_quotes_line_ends_and_odd_files(spark):
    """Made-up files with the quoting that spreadsheets and R write."""
    files = spark.createDataFrame(
        [
            ("f", "results/a.csv", b'"","gene_id","log2fc"\r\n"1","G1","1.5"\r\n\r\n"2","G,""2""\n","NA"\r\n'),
            ("f", "results/b.csv", b'\xef\xbb\xbfgene_id,log2fc\n,\nG1\nG2,5" x,7'),
            ("f", "results/c.csv", b'gene_id\n"never closed\n'),
            ("f", "results/d.csv", b""),
            ("f", "results/e.csv", None),
            ("f", "results/old/f.csv", b"gene_id\nG1\n"),
            ("f", "experiments.csv", b"experiment_id\n" + b'"' + b"x" * 300_000 + b'"\n'),
        ],
        "folder_name string, path string, content binary",
    )
    got = {tuple(r) for r in read_result_lines(files).selectExpr(
        "file_name", "gene_id", "log2fc", "array_join(extra, '|')", "n_fields", "n_columns").collect()}
    assert got == {
        ("a.csv", "G1", "1.5", "1", 3, 3),
        ("a.csv", 'G,"2"\n', "NA", "2", 3, 3),
        ("b.csv", "", "", "", 2, 2),
        ("b.csv", "G1", None, "", 1, 2),
        ("b.csv", "G2", '5" x', "", 3, 2),
        ("c.csv", '"never closed', None, "", 1, 1),
    }
    assert len(read_manifests(files).first()["experiment_id"]) == 300_000


def _good_folder(root: str, name: str, file_delta: str = "Δ") -> None:
    """A made-up batch that passes every check, with quoted result files."""
    values = {"experiment_id": "kΔx", "display_label": "k", "experiment_class": "de", "data_type": "rnaseq"}
    _write(f"{root}/{name}/experiments.csv", f"{DECLARED_MANIFEST_HEADER}\n{_manifest_line(values)}\n".encode())
    text = '"","gene_id","log2fc","stat_value"\n"1","G1","1.5","0.01"\n"2","G2","NA","0.5"\n'
    _write(f"{root}/{name}/results/k{file_delta}x.csv", text.encode())


def test_folders_go_from_disk_to_the_store(spark, scratch, sf0001):
    root = f"{scratch}/incoming"
    _good_folder(root, "a", file_delta="\u2206")
    _good_folder(root, "b")
    os.makedirs(f"{root}/c")
    files = list_folder_files(spark, root)
    base = {n: spark.read.parquet(f"{sf0001}/{n}.parquet").limit(0) for n in ("experiments", "de_results", "ingest_log")}
    store = Store(spark, f"{scratch}/store", base)
    genes = spark.createDataFrame([("G1",), ("G2",)], "gene_id string")
    day = dt.date(2026, 3, 1)
    expected = {
        ("a", "committed", None, 1, 1, 1, 1),
        ("b", "rejected", "check_new_ids", None, None, None, None),
        ("c", "rejected", "check_batch_layout", None, None, None, None),
    }
    assert set(spark_rows(ingest_folders(files, genes, store, day))) == expected
    assert spark_rows(store.de_results) == [("G1", "kΔx", 1.5, 0.01)]
    assert store.experiments.first()["date_added"] == day
    assert set(spark_rows(ingest_folders(files, genes, store))) == expected
    assert store.de_results.count() == 1

    reports = diagnose_folders(files)
    assert set(spark_rows(reports["summary"])) == {("a", 1, 1, 0, 1), ("b", 1, 1, 1, 1)}
    assert [r["folder_name"] for r in reports["unmatched_file_ids"].collect()] == ["a"]


def test_given_folders_are_ingested_and_diagnosed(spark, scratch, sf0001):
    got = jobs.ingest_batch_folders(spark, sf0001, f"{scratch}/store").collect()
    names = spark.read.parquet(f"{sf0001}/folder_files.parquet").select("folder_name").distinct()
    assert sorted(r["folder_name"] for r in got) == sorted(r[0] for r in names.collect())
    assert any(r["status"] == "committed" for r in got)
    for r in jobs.diagnose_batch_folders(spark, sf0001).collect():
        assert r["matched_raw"] <= r["matched_normalized"] <= r["results_files"]
