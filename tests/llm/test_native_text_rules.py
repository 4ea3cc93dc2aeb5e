from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from batchgate.llm import license_scan, line_quality


def counts(text):
    """The word counts of a text, computed in memory."""
    text = text or ""
    w = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    often = Counter(windows)
    covered = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_those_in_memory(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n ", "\n\n", "a", "la " * 50, "x y z\nx y z\n x y z", "漢字 é\x0b😀 | $"]
    for _ in range(80):
        w = [rnd.choice("abcdé") * rnd.randrange(1, 3) for _ in range(rnd.randrange(60))]
        texts.append("".join(x + rnd.choice([" ", "\n", "\t "]) for x in w * rnd.randrange(1, 3)))
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, left long")
    got = {r.doc_id: r for r in line_quality.clean_lines(rows).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


PROSE = "\n".join(
    [
        "The reports of the committee were read, and nobody had an objection to them.",
        "In the afternoon a small boat left the harbour with two passengers and a dog.",
        "Most of the letters had been lost long before anyone thought of collecting them.",
        "She measured the depth of the well twice and wrote both figures on the wall.",
    ]
)


@pytest.mark.parametrize(
    "line",
    ["Home | News | Sport | Weather", "BUY NOW!! BUY NOW!! THE BEST PRICES IN TOWN!!", "We use cookies, see our privacy policy.", "### $$$ &&& %%%", "Contact us"],
)
def test_bad_lines_go_and_reject_only_when_they_prevail(spark, line):
    rows = [(1, f"{PROSE}\n{line}"), (2, "\n".join([line + f" {i}" for i in range(60)]) + "\nOne sentence is left here."), (3, PROSE)]
    one, two, three = line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert one.clean_text == PROSE and one.kept and three.kept and three.left == 1
    assert not two.kept


def test_notices_are_found(spark):
    filler = " ".join(f"w{i}" for i in range(150))
    changed = license_scan.NOTICES["BSD"].replace("are met", "are fulfilled")
    rows = [(i, f"{filler}\n{text}.\n{filler}") for i, text in enumerate(license_scan.NOTICES.values())]
    rows += [(50, filler), (51, None), (52, ""), (53, "license"), (54, changed), (54, changed), (None, "Licensed under CC BY-NC 4.0!")]
    got = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = list(license_scan.NOTICES)
    assert {(i, n) for i, n in enumerate(names)} <= {(r.doc_id, r.license) for r in got}
    assert {(r.doc_id, r.license) for r in got if r.doc_id is None or r.doc_id >= 50} == {(54, "BSD"), (None, "CC-BY-NC-4.0")}
    assert all(r.first_word == 150 for r in got if r.doc_id in range(len(names)) and r.license == names[r.doc_id] and r.contained == 1)


def test_changed_notices_are_found_wherever_they_start(spark):
    """Notices with a word changed in the middle, which keeps just enough of them, after 0 to 8 other words."""
    rows, wanted = [], set()
    for name in ("Apache-2.0 warranty", "MIT permission", "GPL-3.0 notice"):
        words = re.findall(r"[^\W_]+", license_scan.NOTICES[name])
        words[len(words) // 2] = "changed"
        for before in range(9):
            wanted.add((len(rows), name, before, round(1 - 5 / (len(words) - 4), 6)))
            rows.append((len(rows), " ".join([*(f"w{i}" for i in range(before)), *words, *(f"v{i}" for i in range(50))])))
    got = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.first_word, round(r.contained, 6)) for r in got} == wanted


def test_every_notice_has_a_mark_in_each_large_part():
    found = license_scan.marks(license_scan.NOTICES)
    for notice in license_scan.NOTICES.values():
        w = re.findall(r"[^\W_]+", notice.lower())
        shingles = [w[i : i + 5] for i in range(len(w) - 4)]
        assert sum(not set(s) & set(found) for s in shingles) < 0.8 * len(shingles)
