"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

from snapshot_ledger.llm.language_id import identify_languages, language_plan, learn_languages


def test_held_out_accuracy(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = language_plan(spark, tables).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    judged = [r for r in rows if r.held_out and r.lang]
    assert sum(r.lang_pred == r.lang for r in judged) / len(judged) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    known = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("le chat", None)]
    model = learn_languages(spark.createDataFrame(known, "text string, lang string"))
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "123 !?", 5), (4, "THE DOG", 5), (5, "Hund", 5), (6, "ж", 5), (7, "the cat " * 300000, 5)], "doc_id long, text string, Score int")
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5, 7)] == ["und", "und", "und", "en", "de", "en"]
    assert found[6].lang_pred in ("en", "de") and found[6].score == 0
    assert identify_languages(docs.limit(0), model).collect() == []
    empty = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}
