"""Mined negatives equal a comparison of all vectors."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapshot_ledger.llm import hard_negatives as module
from snapshot_ledger.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows: list[tuple], every: int) -> Counter:
    usable = [(i, [math.floor(256 * x) for x in np.float32(v).astype(float).tolist()], k) for i, v, k in rows if None not in (i, v, k) and v and all(x is not None and math.isfinite(x) for x in v)]
    found = Counter()
    for at, (anchor, a, label) in enumerate(usable):
        if anchor % every:
            continue
        scored = [(-sum(x * y for x, y in zip(a, v)), i, k == label) for j, (i, v, k) in enumerate(usable) if j != at and len(v) == len(a)]
        scored.sort()
        for minus, positive, _ in [s for s in scored if s[2]][:5]:
            fitting = [s for s in scored if not s[2] and -80 * minus <= -100 * s[0] <= -100 * minus][:5]
            found.update((anchor, positive, rank + 1, i, -minus, -s) for rank, (s, i, _) in enumerate(fitting))
    return found


def mined(spark, rows, every=10) -> Counter:
    return Counter(map(tuple, hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("blocks", [(8192, 16384), (50, 7)])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    """Clustered vectors of uneven norms, over one cell or many."""
    monkeypatch.setattr(module, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(module, "ANCHOR_BLOCK", blocks[1])
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 8))
    rows = [(i, ((centres[i % 6] + rng.standard_normal(8) * 0.3) * rng.choice([0.1, 1, 3])).tolist(), int(rng.integers(4))) for i in range(400)]
    result = mined(spark, rows)
    assert result == expected(rows, 10) and len(result) > 300


def test_odd_rows(spark):
    """Nulls, non-finite and zero vectors, ties, repeated ids, other lengths, huge numbers."""
    rows = [(0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.5], 2), (3, [0.9, 0.5], 2), (10, [0.0, 0.0], 1), (4, [0.0, 0.0], 3)]
    rows += [(5, None, 1), (6, [], 1), (7, [1.0, None], 2), (8, [1.0, float("nan")], 2), (9, [float("inf"), 1.0], 2), (11, [1.0, 1.0], None), (None, [1.0, 1.0], 2)]
    rows += [(20, [1.0], 1), (21, [1.0], 1), (22, [0.95], 4), (30, [-1.0, -1.0], 5), (31, [1.0, 0.9], 5)]
    assert mined(spark, rows) == expected(rows, 10)
    assert mined(spark, [*rows, (40, [1e30, 1.0], 1)]) == expected(rows, 10)
    large = [(0, [3e5, 7e5], 1), (1, [3e5, 7e5], 1), (2, [299999.0, 7e5], 2)]
    assert mined(spark, large) == expected(large, 10)
    assert not mined(spark, [])


def test_whole_table(spark, tables):
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").withColumn("Norm", F.lit(1))
    result = Counter(map(tuple, hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()))
    assert result == expected([(r.vec_id, r.embedding, r.label) for r in vectors.collect()], 20) and result
