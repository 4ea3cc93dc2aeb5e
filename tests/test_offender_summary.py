"""The summary of offenders counts all of them and lists the smallest, repeats kept."""

from __future__ import annotations

from batchgate.operators.verdicts import summarize_offenders


def test_counts_all_and_lists_the_smallest_with_repeats(spark):
    rows = [(1, "check_unique_ids", x) for x in ["b", "a", "c", "a", "B", "b"]] + [(1, "check_new_ids", "x")] * 5 + [(2, "check_new_ids", "é")]
    offenders = spark.createDataFrame(rows, "batch_id long, check_name string, offender string")
    got = {tuple(r) for r in summarize_offenders(offenders, sample=4).collect()}
    assert got == {(1, "check_unique_ids", 6, "B, a, a, b"), (1, "check_new_ids", 5, "x, x, x, x"), (2, "check_new_ids", 1, "é")}
    assert summarize_offenders(offenders.limit(0)).isEmpty()
