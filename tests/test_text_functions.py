"""Column rules on small hand-made rows, odd values included."""

from __future__ import annotations

import math
import unicodedata

from pyspark.sql import functions as F

from batchgate.functions import text as X
from batchgate.schemas import DELTA_VARIANTS


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_nullify_is_exact_and_case_sensitive(spark):
    values = ["", "NA", "NaN", "N/A", "na", "n/a", "NULL", "null", "Na", " NA", "NA1000", "nan", None, "x"]
    got = _one(spark, values, X.nullify)
    assert got == [None] * 8 + ["Na", " NA", "NA1000", "nan", None, "x"]


def test_number_pattern_and_parsing(spark):
    good = ["1", "-1.5", "+.5", "1.", "1e5", "1.25E-3", "nan", "NaN", "-nan", "Inf", "-Infinity", "INF"]
    bad = ["abc", "1,25", "1d", "0x1p3", ".", "1e", "e5", "1.2.3", " 1", "--1"]
    assert all(_one(spark, good, X.is_number))
    assert not any(_one(spark, bad, X.is_number))
    parsed = _one(spark, ["1.25", "-3", "Inf", "-inf", "nan", "-NaN", "1e2", "1d", "abc", None], X.to_double)
    assert parsed[:2] == [1.25, -3.0]
    assert parsed[2] == math.inf and parsed[3] == -math.inf
    assert math.isnan(parsed[4]) and math.isnan(parsed[5])
    assert parsed[6] == 100.0
    assert parsed[7:] == [None, None, None]


def test_manifest_dates(spark):
    values = ["2026-07-19", "7/19/26", "07/09/26", "2026", "2/30/26", "7/19/2026", "19.07.2026", "2026-02-30", "NA", None]
    parsed = _one(spark, values, X.parse_manifest_date)
    assert str(parsed[0]) == "2026-07-19" and str(parsed[1]) == "2026-07-19"
    assert str(parsed[2]) == "2026-07-09"
    assert parsed[3:8] == [None] * 5
    bad = _one(spark, values, X.is_bad_date)
    assert bad == [False, False, False, True, True, True, True, True, False, False]


def test_codepoints_lists_every_non_ascii_character(spark):
    values = ["aΔb∆", "𝚫𝚫", "plain", "", None, "é"]
    got = _one(spark, values, lambda c: X.codepoints(c, "(all ASCII)"))
    assert got[0] == "Δ=U+0394 ∆=U+2206"
    assert got[1] == "𝚫=U+1D6AB 𝚫=U+1D6AB"
    assert got[2:5] == ["(all ASCII)"] * 3
    assert got[5] == "́=U+0301"


def test_normalized_id_maps_variants_then_nfc(spark):
    values = [f"x{v}y" for v in DELTA_VARIANTS] + ["café", "δ", "µ", "ΔkdpE", None]
    got = _one(spark, values, X.normalized_id)
    assert got[: len(DELTA_VARIANTS)] == ["xΔy"] * len(DELTA_VARIANTS)
    rest = got[len(DELTA_VARIANTS):]
    assert rest[0] == unicodedata.normalize("NFC", "café") == "café"
    assert rest[1:4] == ["δ", "µ", "ΔkdpE"]
    assert rest[4] is None
    again = _one(spark, got[:-1], X.normalized_id)
    assert again == got[:-1]


def test_variants_and_canonical_rewrite(spark):
    values = ["∆", "𝞓x", "Δ", "δ", "", None]
    assert _one(spark, values, X.has_variant) == [True, True, False, False, False, False]
    assert _one(spark, values, X.canonical_deltas) == ["Δ", "Δx", "Δ", "δ", "", None]


def test_file_ids_keep_everything_before_the_last_suffix(spark):
    values = ["a b+c.csv", "p%20q.csv", "s[1].csv", "v1.2.csv", "x.csv.csv", "README.txt", "Y.CSV"]
    got = _one(spark, values, X.file_id)
    assert got == ["a b+c", "p%20q", "s[1]", "v1.2", "x.csv", None, None]


def test_header_width(spark):
    got = _one(spark, ["gene_id,log2fc", "a,b,c,", None], X.header_width)
    assert got == [2, 4, None]
