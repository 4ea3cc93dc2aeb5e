"""Comparing delivered results with stored ones, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from batchgate.operators.redelivery import compare_with_store
from batchgate.operators.results import ResultLines
from batchgate.operators.staging import drop_incomplete, manifest_ids
from batchgate.sources.tables import load_tables
from compare import diff, spark_rows
from datasets import data_dir
from test_renames import key


def one_by_one(ids, usable, stored):
    new, old = defaultdict(lambda: defaultdict(list)), defaultdict(lambda: defaultdict(list))
    for batch, gene, experiment, value, _ in usable:
        new[batch, experiment][gene].append(value)
    for gene, experiment, value, _ in stored:
        old[experiment][gene].append(value)
    by_key = defaultdict(list)
    for experiment in old:
        by_key[key(experiment)].append(experiment)
    out = []
    for batch, experiment in ids:
        for other in by_key[key(experiment)]:
            a, b = new[batch, experiment], old[other]
            shared = set(a) & set(b)
            equal = sum(all(x == y for x in a[g] for y in b[g]) for g in shared)
            gaps = [abs(x - y) for g in shared for x in a[g] for y in b[g] if math.isfinite(x) and math.isfinite(y)]
            out.append((batch, experiment, other, len(set(a) - shared), len(set(b) - shared), equal, len(shared) - equal, max(gaps, default=None)))
    return out


def test_infinities_and_repeated_genes(spark):
    """Made-up lines: equal, changed, repeated, infinite and missing values, and other spellings of the id."""
    lines = [("a∆", "G1", "1.5"), ("a∆", "G2", "Inf"), ("a∆", "G3", "1"), ("a∆", "G3", "2"), ("a∆", "G4", "-inf"), ("a∆", "G5", "0"), ("a∆", "G6", "NA"), ("b", "G1", "nan")]
    result_lines = spark.createDataFrame(
        [(1, f"{e}.csv", g, v, None, None, 2) for e, g, v in lines],
        "batch_id long, file_name string, gene_id string, log2fc string, stat_value string, extra string, n_fields int",
    )
    result_files = spark.createDataFrame([(1, "a∆.csv", "gene_id,log2fc"), (1, "b.csv", "gene_id,log2fc")], "batch_id long, file_name string, header string")
    manifest = spark.createDataFrame([(1, "a∆"), (1, "a∆"), (1, "b"), (1, "NA"), (2, "aΔ"), (1, "new")], "batch_id long, experiment_id string")
    inf = math.inf
    stored = [("G1", "aΔ", 1.5, None), ("G2", "aΔ", inf, None), ("G3", "aΔ", 1.0, None), ("G4", "aΔ", 4.0, None), ("G5", "aΔ", -0.0, None), ("G7", "aΔ", 1.0, None), ("G1", "a∆", 3.0, None), ("G1", "b", 2.0, None)]
    de_results = spark.createDataFrame(stored, "gene_id string, experiment_id string, log2fc double, stat_value double")
    got = {tuple(r) for r in compare_with_store(ResultLines(result_files, result_lines, manifest), de_results).collect()}
    assert got == {
        (1, "a∆", "aΔ", 0, 1, 3, 2, 1.0),
        (1, "a∆", "a∆", 4, 0, 0, 1, 1.5),
        (1, "b", "b", 0, 1, 0, 0, None),
        (2, "aΔ", "aΔ", 0, 6, 0, 0, None),
        (2, "aΔ", "a∆", 0, 1, 0, 0, None),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_given_tables(spark, folder):
    t = load_tables(spark, data_dir(folder))
    r = ResultLines(t.result_files, t.result_lines, t.manifest_lines)
    expected = one_by_one(spark_rows(manifest_ids(t.manifest_lines)), spark_rows(drop_incomplete(r.resolved())), spark_rows(t.de_results))
    got = spark_rows(compare_with_store(r, t.de_results))
    assert expected and not diff(got, expected)
