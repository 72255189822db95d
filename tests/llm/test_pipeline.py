"""Stages keep the table's columns and clean documents, and take odd rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def run_stages(spark, docs, tables, folder):
    """Every stage's result, each written and read again before the next."""
    results = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        results.append(docs)
    return results


def test_stages(spark, tables, workdir):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    results = run_stages(spark, docs, tables, workdir)
    kept = [r.count() for r in results]
    assert all(r.dtypes == docs.dtypes for r in results[:-1])
    assert 1000 >= kept[0] >= kept[1] >= kept[2] >= kept[3] > 700
    # Mixing repeats nothing and drops hardly any document labelled good and not toxic.
    good = spark.read.parquet(f"{tables}/labels.parquet").filter("quality = 1 AND toxic = 0").select("doc_id")
    before, after = (r.join(good, "doc_id").count() for r in results[2:4])
    assert after > 0.97 * before and results[3].groupBy("doc_id").count().filter("count > 1").isEmpty()


def test_odd_rows(spark, tables, workdir):
    """Nulls, empty texts, repeated rows and extra columns pass; documents without words go."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(60)
    odd = spark.createDataFrame([(None, "the cat was on the mat and it sat there", None, None, None), (-1, None, "en", "s", 0), (-2, "", None, None, 0), (-3, " \n", "en", None, 2)], docs.schema)
    named = ["rate", "score", "component_id", "n_removed", "lang_pred"]
    docs = docs.union(docs.limit(5)).union(odd).withColumns({c: F.lit(c) for c in named})
    results = run_stages(spark, docs, tables, workdir)
    assert all(r.columns == docs.columns for r in results[:-1])
    assert {-1, -2, -3}.isdisjoint(r.doc_id for r in results[0].select("doc_id").collect())
    assert results[-1].count() > 0


def test_empty_table(spark, tables, workdir):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    assert all(r.isEmpty() for r in run_stages(spark, docs, tables, workdir))
