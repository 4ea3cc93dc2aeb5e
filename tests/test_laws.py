"""Laws the jobs promise, checked on generated text and on the test tables."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchgate.functions import text as X
from batchgate.plans import jobs
from batchgate.schemas import DELTA_VARIANTS, NULL_TOKENS

ALPHABET = st.sampled_from(
    list("abcXYZ09_-+.; ") + list(DELTA_VARIANTS) + ["Δ", "δ", "é", "é", "µ", "Å", "Å", "ñ"]
)
TEXT = st.lists(ALPHABET, max_size=12).map("".join)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_match_key_is_idempotent_and_matches_python(spark, values):
    keys = _apply(spark, values, X.normalized_id)
    table = {ord(v): "Δ" for v in DELTA_VARIANTS}
    assert keys == [unicodedata.normalize("NFC", v.translate(table)) for v in values]
    assert _apply(spark, keys, X.normalized_id) == keys


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_canonical_rewrite_leaves_no_variant(spark, values):
    once = _apply(spark, values, X.canonical_deltas)
    assert not any(_apply(spark, once, X.has_variant))
    assert _apply(spark, once, X.canonical_deltas) == once


@SETTINGS
@given(st.lists(st.one_of(st.sampled_from(NULL_TOKENS), TEXT), min_size=1, max_size=20))
def test_nullify_twice_is_nullify_once(spark, values):
    once = _apply(spark, values, X.nullify)
    assert once == [None if v in NULL_TOKENS else v for v in values]
    assert _apply(spark, once, X.nullify) == once


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_codepoints_lists_non_ascii_in_order(spark, values):
    got = _apply(spark, values, X.codepoints)
    expected = [" ".join(f"{c}=U+{ord(c):04X}" for c in v if ord(c) > 127) for v in values]
    assert got == expected


def test_usable_plus_dropped_is_every_resolved_line(spark, sf0001):
    resolved = jobs.resolve_results(spark, sf0001).count()
    usable = jobs.drop_incomplete(spark, sf0001).count()
    dropped = jobs.dropped_lines(spark, sf0001).count()
    assert usable + dropped == resolved


def test_match_counts_are_ordered(spark, odd):
    for r in jobs.diagnose_batches(spark, odd).collect():
        assert r["matched_raw"] <= r["matched_normalized"] <= r["results_files"]


def test_unfixable_ids_are_the_unmatched_ones_marked_no(spark, odd):
    unfixable = {(r[0], r[1]) for r in jobs.unfixable_file_ids(spark, odd).collect()}
    unmatched_no = {
        (r["batch_id"], r["filename_id"])
        for r in jobs.unmatched_file_ids(spark, odd).collect()
        if r["matches_after_normalization"].startswith("NO")
    }
    assert unfixable == unmatched_no


def test_first_failure_names_the_earliest_summarized_check(spark, sf0001):
    from batchgate.schemas import CHECK_ORDER

    first = {r["batch_id"]: r["failed_check"] for r in jobs.batch_first_failure(spark, sf0001).collect()}
    earliest = {}
    for r in jobs.summarize_offenders(spark, sf0001).collect():
        b, name = r["batch_id"], r["check_name"]
        if b not in earliest or CHECK_ORDER.index(name) < CHECK_ORDER.index(earliest[b]):
            earliest[b] = name
    assert {b: c for b, c in first.items() if c is not None} == earliest
