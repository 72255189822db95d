"""The mix meets its targets, and labelled documents get fitting rates."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapshot_ledger.llm import mixing
from snapshot_ledger.llm.mixing import fit_rates, mix_to_targets, mixing_plan


def test_rates_meet_targets(spark):
    docs = spark.createDataFrame([(i, ("the red fox ran off %d" if i % 4 else "ein roter fuchs lief %d") % i, 3.0) for i in range(400)], "doc_id long, text string, Rate double")
    labelled = docs.select("text", F.when(F.col("doc_id") % 4 == 0, "de").otherwise("en").alias("domain"))
    rows = mix_to_targets(docs, labelled, {"de": 3, "en": 1}).collect()
    words = {True: 0.0, False: 0.0}
    for r in rows:
        assert r.rate >= 0
        words[r.doc_id % 4 == 0] += r.rate * len(r.text.split())
    assert len(rows) == 400 and words[True] / sum(words.values()) == pytest.approx(0.75, abs=0.03)


# Words of texts that are good, poor and toxic with these probabilities.
UNCERTAIN = [(0.98, 0.01, 0.01, 3000.0), (0.93, 0.01, 0.06, 2000.0), (0.89, 0.01, 0.1, 3000.0), (0.55, 0.05, 0.4, 600.0), (0.1, 0.8, 0.1, 300.0), (0.05, 0.01, 0.94, 1100.0)]


def scores(spark, cells):
    return spark.createDataFrame([((float(w), [float(x) for x in p]),) for *p, w in cells], "s struct<tokens: double, chances: array<double>>")


def shares(rows) -> list[float]:
    words = [sum(r.s.tokens * r.rate * r.s.chances[i] for r in rows) for i in range(len(rows[0].s.chances))]
    return [w / sum(words) for w in words]


@pytest.mark.parametrize("keep", [None, 0])
def test_uncertain_texts_meet_targets(spark, keep):
    cells, targets = scores(spark, UNCERTAIN), [0.92, 0.03, 0.05]
    rate, reached = fit_rates(cells, "s", targets, keep, most=4.0)
    rows = cells.withColumn("rate", rate).collect()
    assert shares(rows) == pytest.approx(reached) and reached == pytest.approx(targets, abs=0.0021)
    assert all(0 <= r.rate <= 4 for r in rows)
    assert keep is None or all(r.rate >= 1 for r in rows if r.s.chances[0] > 0.5)


def test_unreachable_targets_are_reported(spark, caplog):
    rate, reached = fit_rates(scores(spark, [(0.5, 0.5, 10), (0.6, 0.4, 10)]), "s", [0.9, 0.1])
    assert "are not reached" in caplog.text and 0.5 <= reached[0] <= 0.6


def test_fit_is_the_nearest_mix(spark, monkeypatch):
    """With free rates the steps end where a direct least-squares projection does."""
    monkeypatch.setattr(mixing, "TOLERANCE", 1e-5)
    p = np.array([c[:3] for c in UNCERTAIN])
    w = np.array([c[3] for c in UNCERTAIN])
    targets = np.array([0.86, 0.04, 0.10])
    off = p - targets
    expected = 1 - off @ np.linalg.pinv((off * w[:, None]).T @ off) @ (w @ off)
    rows = (cells := scores(spark, UNCERTAIN)).withColumn("rate", fit_rates(cells, "s", targets.tolist())[0]).collect()
    assert [r.rate for r in rows] == pytest.approx(expected.tolist(), abs=0.01)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (3, "a b"), (3, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([(None, "a"), ("x", None)], "text string, domain string")
    assert len(mix_to_targets(docs, none, {"a": 1, "b": 1}).collect()) == 4
    assert mix_to_targets(docs.limit(0), none, {"a": 1}).collect() == []


def test_whole_table(spark, tables):
    rates = mixing_plan(spark, tables)
    assert rates.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    mean = {(r.quality, r.toxic): r.rate for r in rates.join(labels, "doc_id").groupBy("quality", "toxic").agg(F.avg("rate").alias("rate")).collect()}
    assert mean[1, 0] > 0.9 and max(mean[0, 0], mean[1, 1]) < 0.6
