"""Passage removal against a brute-force search over small built documents."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from snapshot_ledger.llm.substring_dedup import passage_dedup_plan, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, list[str]]]:
    """Words kept of each text, by looking up every window in all smaller documents."""
    seen: dict[tuple, int] = {}
    kept = {}
    for doc, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = set()
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for i, w in enumerate(windows):
            if seen.get(w, doc) < doc:
                gone.update(range(i, i + window))
        for w in windows:
            seen.setdefault(w, doc)
        kept[doc] = (len(words), [w for i, w in enumerate(words) if i not in gone])
    return kept


def built_texts() -> dict[int, str | None]:
    """Made-up texts: shared passages in varying surroundings, copies, edits and odd rows."""
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 3)
    passage = [word() for _ in range(40)]
    base = [word() for _ in range(120)]
    texts: dict[int, str | None] = {}
    for i in range(60):
        words = [word() for _ in range(rng.randint(0, 30))] + passage[rng.randint(0, 9) :] + [word() for _ in range(rng.randint(0, 30))]
        if i % 3 == 0:
            words = list(base)
            words[rng.randrange(120)] = "edited"
        if i % 10 == 0:
            words = list(base)
        texts[i * 7] = rng.choice([" ", "\n", "\t "]).join(words) + " " * (i % 2)
    return texts | {1000: None, 1001: "", 1002: " \n", 1003: "x " * 3000, 1004: "x " * 50, 1005: "é ß " * 70, 1006: "é ß " * 20}


@pytest.mark.parametrize("window, seed", [(20, 5), (12, 3)])
def test_equals_brute_force(spark, window, seed):
    texts = built_texts()
    docs = spark.createDataFrame([(k, v, k % 5) for k, v in texts.items()], "doc_id long, text string, N_Words int").repartition(5)
    found = {r.doc_id: r for r in remove_repeated_passages(docs, window, seed).collect()}
    for doc, (n, kept) in brute_force(texts, window).items():
        assert (found[doc].n_words, WORD.findall(found[doc].text or "")) == (n, kept)
        assert found[doc].n_removed == n - len(kept) == sum(p.end - p.start for p in found[doc].removed_passages)
        assert all(p.end - p.start >= window for p in found[doc].removed_passages)
    assert found[1000].text is None and found[1002].text == " \n"


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_passages(docs).collect()) == [("1", 0), ("1", 0), ("2", 80), ("None", 0)]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_whole_table(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passage_dedup_plan(spark, tables).collect()}
    assert found == {d: (n, n - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest()) for d, (n, kept) in brute_force(texts, 50).items()}
