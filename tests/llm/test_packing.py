"""Sequences hold every word once, within capacity and without conflicts."""

from __future__ import annotations

from collections import defaultdict

from snapshot_ledger.llm.packing import pack, pack_documents, packing_plan


def test_tightest_compatible_sequence():
    # The 5 fits the sequence of the 5 exactly, but is its near copy, and so goes to the 4.
    assert pack([6, 5, 5, 4], [None, 1, 1, None], ["a", "b", "c", "d"], 10) == [(0, 0), (1, 0), (2, 0), (0, 6)]
    assert pack([], [], [], 10) == []


def test_whole_table(spark, tables):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    covered, sequences = defaultdict(list), defaultdict(list)
    for r in packing_plan(spark, tables).collect():
        covered[r.doc_id].append((r.first_word, r.n_words))
        sequences[r.sequence].append((r.offset, r.n_words, docs[r.doc_id].text.lower()))
    for doc, row in docs.items():
        at = 0
        for first, n in sorted(covered[doc]):
            assert first == at
            at += n
        assert at == len(row.text.encode().split())
    for pieces in sequences.values():
        at = 0
        for offset, n, _ in sorted(pieces):
            assert offset == at
            at += n
        assert at <= 2048 and len({t for _, _, t in pieces}) == len(pieces)
    words = sum(n for held in covered.values() for _, n in held)
    assert words > 0.9 * 2048 * len(sequences)


def test_near_copies_stay_apart(spark, workdir):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text, "a"), (2, text.replace("word99", "other"), "b"), (3, text.replace(" ", "  "), "c"), (4, "something else", "d")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{workdir}/documents.parquet")
    placed = {r.doc_id: r.sequence for r in packing_plan(spark, workdir).collect()}
    assert len({placed[i] for i in (1, 2, 3)}) == 3 and len(placed) == 4


def test_odd_rows(spark):
    rows = [(1, None, "a", None), (2, " ", None, None), (None, "x y", None, None), (4, "x y", None, None), (4, "x y", None, None), (5, "w " * 5000, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cluster string")
    assert sorted(str(r.doc_id) for r in pack_documents(docs).collect()) == ["4", "4", "5", "5", "5", "None"]
    assert pack_documents(docs.limit(0)).collect() == []
