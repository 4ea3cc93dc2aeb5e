"""A brute-force ingest: judge batches one at a time in DuckDB, growing the store.

It follows the ingest's rule literally -- each batch, in submission order, is
judged alone by the reference SQL against the stored experiments plus those of
every batch committed before it -- so it needs no cleverness to be right.
"""

from __future__ import annotations
from compare import TABLES

BATCH_TABLES = ("batches", "manifest_lines", "result_files", "result_lines")

# Files that came or changed after their batch was submitted.
LATE_FILES = """
    SELECT f.batch_id, f.file_name FROM all_result_files f JOIN all_batches b USING (batch_id)
    WHERE f.modified_at > b.submitted_at"""


def _own_tables(con) -> None:
    for t in TABLES:
        con.execute(f"CREATE TABLE all_{t} AS SELECT * FROM {t}")
        con.execute(f"DROP VIEW {t}")
    for t in ("de_results", "ingest_log", "genes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM all_{t}")
    con.execute("CREATE TABLE experiments AS SELECT * FROM all_experiments")
    con.execute(f"CREATE TABLE late AS {LATE_FILES}")


def _first_id(con) -> int:
    return con.execute("SELECT coalesce(max(ingest_id), 0) + 1 FROM all_ingest_log").fetchone()[0]
