"""Cleans documents line by line and rejects those that lose too much of their text.

Rules look at one line at a time: navigation bars, shouting, symbol noise,
boilerplate phrases, and lines without the punctuation of a sentence. What fails is
removed; a document of which too little is left is rejected as a whole. Everything is
a column expression on the document's own row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import read

MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of words in repeated windows
REPEAT_WINDOW = 8
MIN_LEFT = 0.5

SPACES = "[\\x20\\x09-\\x0D]+"
HAS_WORD = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"

# A line fails when one of these matches it.
LINE_RULES = {
    "navigation": "[|»›•][^|»›•]*[|»›•]",
    "shouting": "!!|\\?\\?|^[^\\p{Ll}]*\\p{Lu}[^\\p{Ll}]*\\p{Lu}[^\\p{Ll}]{18,}$",
    "symbols": "(?:[#*$%&<>{}\\\\][^#*$%&<>{}\\\\]{0,12}){4}|[#*$%&<>]{3}",
    "boilerplate": "(?i)lorem ipsum|cookies? policy|privacy policy|terms of (?:use|service)|all rights reserved"
    "|enable javascript|click here|sign up now|subscribe to|share (?:this|on)|log ?in|read more",
}
# The end of a sentence, a clause or a list item, with closing quotes or brackets behind it.
SENTENCE_END = "[.!?…:;,。！？][\\p{Pe}\\p{Pf}\"'”]*\\s*$"
SHORT_LINE = 40  # a line without it that is shorter than this is no prose


def _line_fails(line: Column) -> Column:
    fails = (F.length(line) < SHORT_LINE) & ~line.rlike(SENTENCE_END)
    for rule in LINE_RULES.values():
        fails = fails | line.rlike(rule)
    return fails & line.rlike(HAS_WORD)


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that later expressions can use many times and that is computed once.

    The optimizer may copy a plain projection into each use, inside loops over an array too.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def clean_lines(docs: DataFrame, min_left: float = MIN_LEFT) -> DataFrame:
    """Adds to doc_id and text what the rules find.

    clean_text: the lines that pass; left: their share of the text's characters (0 for
    a text without words); word counts n_words, word_chars, n_symbols, n_dup_lines (lines
    equal to an earlier line) and n_repeat_words (words in eight-word windows that occur
    again in the text); base_failed: too short or too repetitive; kept: the
    document passes both. A null text has no words and fails. Each input row gives one row.
    """
    text = F.coalesce("text", F.lit(""))
    df = _once(docs.select("doc_id", "text"), "_w", F.array_remove(F.split(text, SPACES), ""))
    windows = F.when(
        F.size("_w") >= REPEAT_WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("_w") - (REPEAT_WINDOW - 1)), lambda i: F.xxhash64(F.slice("_w", i, REPEAT_WINDOW))),
    )
    df = _once(df, "_h", windows)
    # only texts that repeat a window have their windows sorted
    repeats = F.size(F.array_distinct("_h")) < F.size("_h")
    df = _once(df, "_s", F.when(repeats, F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.filter("_s", lambda s, j: (s["h"] == F.get("_s", j - 1)["h"]) | F.coalesce(s["h"] == F.get("_s", j + 1)["h"], F.lit(False)))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-REPEAT_WINDOW).alias("at"))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda s: s["i"])),
        start,
        lambda a, i: F.struct((a["n"] + F.least(F.lit(REPEAT_WINDOW), i - a["at"])).alias("n"), i.alias("at")),
    )["n"]
    lines = F.split(text, "\n")
    with_words = F.filter(lines, lambda line: line.rlike(HAS_WORD))
    df = df.select(
        "doc_id",
        "text",
        F.size("_w").cast("long").alias("n_words"),
        F.aggregate("_w", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(with_words) - F.size(F.array_distinct(with_words))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter(lines, lambda line: ~_line_fails(line)), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.when(F.col("n_words") > 0, F.length("clean_text") / F.length("text")).otherwise(0.0)
    df = df.withColumns({"left": left, "base_failed": failed})
    return df.withColumn("kept", ~F.col("base_failed") & (F.col("left") >= min_left))


def line_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the line rules, with the counts behind it."""
    return clean_lines(read(spark, sf_dir, "documents")).drop("text", "clean_text")
