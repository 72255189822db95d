"""Texts built so that plain polynomial hashes of them collide."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from snapshot_ledger.llm.jaccard_join import near_duplicates
from snapshot_ledger.llm.quality_rules import measure
from snapshot_ledger.llm.substring_dedup import remove_repeated_passages
from snapshot_ledger.llm.text_arrays import Stretches, Texts, Words


def balanced(a: str, b: str, size: int) -> str:
    """a and b by the parity of each place's binary digits."""
    return "".join(b if i.bit_count() % 2 else a for i in range(size))


ONE, OTHER = balanced("a", "b", 2048), balanced("b", "a", 2048)


def test_long_words_and_stretches_differ():
    hashes = Words(Texts(pa.array([ONE, OTHER, f"x {ONE}"]))).hashes
    assert hashes[0] != hashes[1] and hashes[0] == hashes[3]
    codes = np.array([7 if c == "a" else 9 for c in ONE + OTHER], np.uint64)
    found = Stretches(codes).hash(np.array([0, 2048]), np.array([2048, 4096]))
    assert found[0] != found[1]


def test_operators_tell_them_apart(spark):
    docs = spark.createDataFrame([(1, ONE), (2, OTHER), (3, " ".join([ONE] * 60)), (4, " ".join([OTHER] * 60))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {i: i for i in (1, 2, 3, 4)}
    assert {r.n_removed for r in remove_repeated_passages(docs).collect()} == {0}


def test_lines_differ():
    assert measure(pa.array([f"{ONE}\n{OTHER}\n{ONE}"]))["n_dup_lines"].tolist() == [1]
