"""Vector links against brute force over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from snapshot_ledger.llm import embedding_dedup
from snapshot_ledger.llm.embedding_dedup import near_vector_plan, near_vectors
from tests.llm.test_jaccard_join import smallest


def brute_force(rows) -> dict:
    """(links, component) of each vector, by its id."""
    links = []
    for label in {r[2] for r in rows if r[2] is not None}:
        mine = [(i, np.array(v, float)) for i, v, lab in rows if lab == label and v and None not in v and np.isfinite(v).all() and any(v)]
        for length in {len(v) for _, v in mine}:
            ids = [i for i, v in mine if len(v) == length]
            m = np.array([v for _, v in mine if len(v) == length])
            m /= np.linalg.norm(m, axis=1, keepdims=True)
            links += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(m @ m.T >= 0.98, 1)))]
    label = smallest([r[0] for r in rows], links)
    count = {r[0]: 0 for r in rows}
    for a, b in links:
        count[a] += 1
        count[b] += 1
    return {i: (count[i], label[i], label[i] == i) for i in count}


@pytest.mark.parametrize("bucket_rows, block_rows", [(500, 2000), (100, 30)])
def test_equals_brute_force(spark, monkeypatch, bucket_rows, block_rows):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    rows, base = [], rng.standard_normal((12, 32))
    for i in range(600):
        v = base[i % 12 if i % 2 else 0] + rng.standard_normal(32) * (0.0, 0.05, 0.15)[i % 3]
        rows.append((i, [float(np.float32(x)) for x in v], i % 2))
    nan, inf = float("nan"), float("inf")
    rows += [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 32, 1), (1003, [nan] * 32, 1), (1004, [inf] * 32, 1), (1005, rows[0][1], None), (1006, [None] * 32, 0), (1007, [1.0, 2.0], 0), (1008, [2.0, 4.0], 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == brute_force(rows)


def test_repeated_ids_are_further_vectors(spark):
    """An id under two labels, or with two vectors, loses no link."""
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [1.0, 0.02], 0), (4, [0.0, 1.0], 0), (4, [0.7, 0.0], 0), (5, [0.01, 1.0], 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1), (4, 1, 4), (4, 2, 1), (5, 1, 4)]


def test_doubles_stay_doubles(spark):
    """A pair whose cosine falls below the threshold only beyond single precision."""
    angle = math.acos(0.98)
    rows = [(1, [1.0, 0.0], 0), (2, [math.cos(angle + 1e-9), math.sin(angle + 1e-9)], 0), (3, [math.cos(angle - 1e-9), -math.sin(angle - 1e-9)], 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in found} == {1: 1, 2: 0, 3: 1}


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_whole_table(spark, tables):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_plan(spark, tables).collect()} == brute_force(rows)
