"""Near words and their forms equal a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from snapshot_ledger.llm.spelling import document_variants, frequent_words, letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    # Words one edit apart are equal once each has lost at most one letter.
    shorter = defaultdict(set)
    for word in counts:
        for i in range(len(word) + 1):
            shorter[word[:i] + word[i + 1 :]].add(word)
    forms, near = {}, {}
    for w in counts:
        met = set().union(*(shorter[w[:i] + w[i + 1 :]] for i in range(len(w) + 1)))
        near[w] = [v for v in met if one_edit(w, v)]
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def made_up_words(seed: int) -> dict[str, int]:
    """Words of few letters, many one or two edits apart, with ties in their numbers."""
    pick = random.Random(seed)
    words = {"".join(pick.choices("aabcé", k=pick.choice((6, 7, 8)))) for _ in range(400)}
    return {w: pick.choice((5, 5, 6, 26, 30, 130, 700, 4000)) for w in words}


def test_equals_all_pairs(spark):
    for seed in (1, 2):
        counts = made_up_words(seed)
        words = spark.createDataFrame(list(counts.items()), "word string, n long")
        assert {tuple(r) for r in spelling_variants(words).collect()} == expected(counts)


def test_shorter_words(spark):
    """With a least length of two, words are joined on one letter at either end."""
    words = ["ab", "abc", "cb", "ba", "bé", "xbc"]
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), least_length=2).collect()
    assert {(r.word, r.near) for r in found} == {(a, b) for a in words for b in words if one_edit(a, b)} and len(found) == len({tuple(r) for r in found})


def test_words_of_texts(spark):
    rows = [("Letters letterS, LETTERS-letters", 1), ("letters×lettErs élan Éléphant", 1), (None, 1), ("", 1), ("lettersß", 2)]
    docs = spark.createDataFrame(rows, "text string, N int")
    assert {tuple(r) for r in frequent_words(docs.select(letter_runs(F.col("text")).alias("runs")), 6, 1).collect()} == {("letters", 4), ("letters×letters", 1), ("Éléphant", 1), ("lettersß", 1)}
    assert document_variants(docs.limit(0)).collect() == []


def test_whole_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = {tuple(r) for r in document_variants(docs).collect()}
    assert rows == expected({r[0]: r[3] for r in rows}) and len(rows) > 1000
