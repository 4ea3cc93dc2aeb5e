"""Suggested renames against comparing every file with every id."""

from __future__ import annotations

import random
import unicodedata

import pytest

from batchgate.operators.diagnose import list_result_ids, read_manifest_ids
from batchgate.operators.renames import suggest_renames
from batchgate.schemas import DELTA_VARIANTS
from batchgate.sources.tables import load_tables
from datasets import data_dir


def key(text):
    return unicodedata.normalize("NFC", "".join("Δ" if c in DELTA_VARIANTS else c for c in text))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def one_by_one(files, ids):
    ids = {(b, i) for b, i in ids if i is not None}
    out = []
    for batch, name in files:
        named = {key(i) for b, i in ids if b == batch}
        if key(name) in named:
            continue
        taken = {key(f) for b, f in files if b == batch}
        near = sorted((distance(key(name), key(i)), i) for b, i in ids if b == batch and key(i) not in taken)
        out.append((batch, name, near[0][1] if near else None, near[0][0] if near else None))
    return sorted(out)


def test_made_up_typos(spark):
    """Typos of every size, ties, short names, repeated ids and a batch without free ids."""
    rnd = random.Random(6)
    ids, files = set(), set()
    for batch in (1, 2):
        for _ in range(60):
            name = "".join(rnd.choices("abΔé_", k=rnd.choice([2, 5, 30, 45]))) + rnd.choice(["_vs_wt", ""])
            ids.add((batch, name))
            typo = list(name)
            for _ in range(rnd.choice([0, 1, 2, 5, 12])):
                at = rnd.randrange(len(typo) + 1)
                typo[at : at + rnd.randrange(2)] = rnd.choice(["x", "Δ", ""])
            files.add((batch, "".join(typo)))
    ids |= {(3, "same"), (3, None), (4, "ét∆"), (4, "étΔ"), (4, "it")}
    files |= {(3, "same"), (3, "other"), (4, "ét"), (5, "alone")}
    frames = [spark.createDataFrame(list(rows), "batch_id long, experiment_id string") for rows in (files, ids)]
    got = sorted(map(tuple, suggest_renames(*frames).collect()))
    assert got == one_by_one(files, ids)
    assert (5, "alone", None, None) in got


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_given_tables(spark, folder):
    t = load_tables(spark, data_dir(folder))
    files, ids = list_result_ids(t.result_files), read_manifest_ids(t.batches, t.manifest_lines)
    got = sorted(map(tuple, suggest_renames(files, ids).collect()))
    assert got and got == one_by_one([tuple(r) for r in files.collect()], [tuple(r) for r in ids.collect()])
