"""Removal of repeated strings against a brute-force search."""

from __future__ import annotations

import hashlib

from snapshot_ledger.llm.byte_dedup import remove_repeated_strings, string_dedup_plan
from tests.llm.test_substring_dedup import built_texts


def brute_force(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, int, bytes]]:
    """Size, removed bytes, removed runs and kept bytes of each text."""
    seen, found = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if (w := data[i : i + window]) in seen:
                gone[i : i + window] = b"\1" * window
            seen.add(w)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found[doc] = len(data), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept
    return found


def test_equals_brute_force(spark):
    texts = built_texts() | {2000: "ab" * 500, 2001: "ba" * 30, 2002: "abc" * 200 + "x" + "abc" * 100}
    docs = spark.createDataFrame([(k, v, b"1") for k, v in texts.items()], "doc_id long, text string, Kept binary").repartition(5)
    for window, seed in ((30, 6), (40, 12)):
        found = {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in remove_repeated_strings(docs, window, seed).collect()}
        assert found == brute_force(texts, window)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "x" * 99), (None, "x" * 200), (1, "x" * 99)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_strings(docs).collect()] == [0, 0, 0]
    assert remove_repeated_strings(docs.limit(0)).collect() == []


def test_whole_table(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in string_dedup_plan(spark, tables).collect()}
    assert found == {d: (*n, hashlib.sha256(kept).hexdigest()) for d, (*n, kept) in brute_force(texts, 100).items()}
