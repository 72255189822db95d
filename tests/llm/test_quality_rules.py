"""Quality counts against plain Python, and the bound on rejected good documents."""

from __future__ import annotations

import math
import re
from collections import Counter

from snapshot_ledger.llm.quality_rules import CUTOFFS, RULES, choose_cutoffs, judge_quality, quality_plan, rejection_bound

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_of_odd_texts(spark):
    texts = [None, "", "\n\n", "a\nb\na\n", "a\n a\na", "é|ж <b>\r\né|ж <b>\r\n", "w " * 30, " ".join(map(str, range(40))) + " # ", "x\n" * 9 + "y"]
    docs = spark.createDataFrame([(i, t, "en", 7) for i, t in enumerate(texts)], "doc_id long, text string, lang string, N_WORDS int").coalesce(1)
    labels = spark.createDataFrame([(7, 1), (8, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert {i: tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for i in rows} == {i: counts(t) for i, t in enumerate(texts)}
    assert [i for i in rows if rows[i].kept] == [7]
    assert judge_quality(docs.limit(0), labels).collect() == []


def test_rejection_bound():
    assert math.isclose(rejection_bound(0, 100, 0.05), 1 - 0.05 ** (1 / 100), rel_tol=1e-6)
    p = rejection_bound(3, 50, 0.01)
    assert math.isclose(sum(math.comb(50, k) * p**k * (1 - p) ** (50 - k) for k in range(4)), 0.01, rel_tol=1e-5)


def test_few_good_documents_suffice_for_cutoffs(spark):
    sizes = {"de": 230, "en": 2000, "es": 230, "fr": 100}
    # One English document in ten has many marks, which must not keep the later rules from a cutoff.
    rows = [(lang, 0.0, 0.3 if lang == "en" and i % 10 == 0 else 0.0, 0.0, 0.0, 0.0) for lang, n in sizes.items() for i in range(n)]
    cutoffs = choose_cutoffs(spark.createDataFrame(rows, ["stratum", *RULES]))
    strictest = {(lang, rule): CUTOFFS[-1] for lang in ("de", "en", "es") for rule in RULES}
    assert cutoffs == strictest | {("en", "mark_share"): 0.5}


def test_whole_table(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    good = {r.doc_id for r in spark.read.parquet(f"{tables}/labels.parquet").filter("quality = 1").collect()}
    rows = quality_plan(spark, tables).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    passed = [r for r in rows if r.doc_id in good and not r.base_failed]
    assert sum(not r.kept for r in passed) <= 0.02 * len(passed)
