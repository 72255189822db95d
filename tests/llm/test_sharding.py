"""Shards are near equal, keep equal texts together and number their rows without gaps."""

from __future__ import annotations

from collections import Counter, defaultdict

from snapshot_ledger.llm.sharding import best_fit, pack_classes, shard_documents, shard_plan


def test_best_fit_takes_the_tightest_shard():
    assert best_fit([(6, 1), (5, 1), (4, 2), (3, 1)], 10, 3) == [(6, 0, 1), (5, 1, 1), (4, 0, 1), (4, 1, 1), (3, 2, 1)]
    assert best_fit([(6, 3)], 10, 2) is None
    assert sum(taken for _, _, taken in pack_classes([(7, 100), (3, 50), (1, 9)], 4)) == 159


def test_whole_table(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = shard_plan(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    homes, sizes, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in rows:
        assert r.size == len(texts[r.doc_id].encode()) + 16
        homes[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_hot_group_and_odd_rows(spark):
    docs = spark.createDataFrame([(i, "same text " * 20) for i in range(400)] + [(i, str(i) * 50) for i in range(400, 800)] + [(1, None), (None, ""), (5, "x")], "doc_id long, text string")
    rows = shard_documents(docs, 8).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert len(rows) == 803 and max(sizes.values()) < 1.15 * min(sizes.values())
    assert shard_documents(docs.limit(0)).collect() == []
