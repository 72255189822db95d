"""Field reads: bodies parsed by Spark where its parser and the loader's agree."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from snapshot_ledger.functions.json_text import inspect_text, parsers_agree, spark_value
from snapshot_ledger.operators.documents import json_type, payload_decode, with_value

# Made-up bodies: ordinary ones first, then those on which JSON parsers differ.
ORDINARY = ['{"a": 1, "b": [1.5, null, "x"], "c": {}}', ' [1, 2]\n', '"text"', "null", "true", "-12.50", '{"é": "\\u00e9 ü"}', "{}", "[]", '{"": {"a": []}}']
DIFFERENT = [
    '{"a": 1, "a": 2}',
    '{"a": NaN}',
    "[Infinity, -Infinity]",
    '{"a": "\\ud83d"}',
    '"end of text"',
    '{"a": 1} x',
    '{"a": 1}]',
    '1,"end of text"] x',
    '1, 2',
    '1,"end of text"',
    "",
    "  ",
    "{",
    "{'a': 1}",
    '"a\nb"',
    "﻿{}",
    "01",
    "[1,]",
    "// note\n1",
    "[" * 1500 + "]" * 1500,
    "9" * 5000,
    "9" * 60,
    "1e999",
]


def test_values_are_the_loaders(spark):
    texts = [*ORDINARY, *DIFFERENT, None]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, body string").repartition(3)
    read = with_value(frame).select("id", "json.parsed", F.col("json.value").isNotNull().alias("found"), json_type(F.col("json.value")).alias("type"), F.to_json("json.value").alias("text"))
    for r in read.collect():
        parsed, kind, _, _, doc = inspect_text(texts[r.id])
        assert (r.parsed, r.found, r.type) == (parsed, parsed, kind), texts[r.id]
        if parsed and texts[r.id] != "1e999":
            assert json.loads(r.text) == json.loads(doc.encode("utf-16", "surrogatepass").decode("utf-16", "replace")) or "\\ud83d" in doc


def test_only_differing_bodies_need_python(spark):
    frame = spark.createDataFrame([(t, t in ORDINARY) for t in [*ORDINARY, *DIFFERENT[:12]]], "body string, ordinary boolean")
    agree = parsers_agree(F.col("body"), spark_value(F.col("body")))
    assert [r.body for r in frame.filter(agree != F.col("ordinary")).collect()] == []


def test_copies_of_a_log_line_count_once(spark):
    frame = spark.createDataFrame([(1, 200, "{}"), (1, 200, "{}"), (2, 200, "[")], "attempt_id long, http_status int, body string")
    found = sorted(map(tuple, payload_decode(frame).collect()))
    assert found == [(1, 200, True, "object", 0), (2, 200, False, None, None)]
