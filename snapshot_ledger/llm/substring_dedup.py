"""Removal of passages that repeat across documents, by seed and extend.

A passage of at least ``window`` words that also stands in a document with a smaller id is
removed. The search runs in three steps, none of which lists pairs of documents:

1. Seed. Each window elects a short seed (see ``seeds``); documents are joined on seeds
   that occur in more than one document.
2. Extend. Where whole runs of windows around a seed are equal, one comparison of their
   content hash extends the match over the run. Where texts around a shared seed differ,
   the match is extended window by window on both sides of the seed, and the smallest
   document that holds each extension is kept.
3. Keep maximal repeats. Overlapping and touching extensions of one document are merged
   into the longest repeated passages, which are cut out of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.seeds import elected_seeds, seed_runs
from snapshot_ledger.llm.text_arrays import (
    Stretches,
    Texts,
    Words,
    free_name,
    signed,
    slices,
    stored,
    with_fields,
    without,
)

WINDOW_WORDS = 50
SEED_WORDS = 10

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def word_runs(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """Runs of windows with one seed, of every document: where a repeat could lie."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(Texts(batch["text"]))
            seeds, content, owner, first, count = seed_runs(Stretches(words.hashes), words.offsets, window, seed)
            yield pa.RecordBatch.from_arrays(
                [signed(seeds), signed(content), batch["doc_id"].take(pa.array(owner)), pa.array(first), pa.array(count)],
                ["seed", "content", "doc_id", "first", "windows"],
            )

    return docs.mapInArrow(find, "seed long, content long, doc_id long, first long, windows long")


def extensions(docs: DataFrame, wanted: DataFrame, window: int, seed: int) -> DataFrame:
    """Every window of the wanted runs, with the hash of its words."""
    runs = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(Texts(batch["text"]))
            stretches = Stretches(words.hashes)
            runs = batch["runs"]
            owner = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
            flat = runs.flatten()
            first, count = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            owner, first = np.repeat(owner, count), np.repeat(first, count)
            first = first + np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
            start = words.offsets[owner] + first
            yield pa.RecordBatch.from_arrays(
                [
                    signed(elected_seeds(stretches, window, seed)[start]),
                    signed(stretches.hash(start, start + window)),
                    batch["doc_id"].take(pa.array(owner)),
                    pa.array(first),
                ],
                ["seed", "content", "doc_id", "first"],
            )

    return docs.join(runs, "doc_id").mapInArrow(extend, "seed long, content long, doc_id long, first long")


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Stretches of words (doc_id, start, end) that also stand in a smaller document.

    ``docs`` has doc_id BIGINT and text. Stretches of one document may overlap; together
    they cover exactly the words to remove. A null doc_id takes no part.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    runs = word_runs(docs, window, seed)
    shared = stored(
        runs.groupBy("seed")
        .agg(
            F.min("doc_id").alias("least"),
            F.max("doc_id").alias("most"),
            (F.min("content") != F.max("content")).alias("differs"),
        )
        .filter("least < most")
        .select("seed", "differs"),
        "shared-seeds",
    )
    met = stored(runs.join(shared, "seed"), "seed-matches")
    leaders = stored(met.groupBy("seed", "content", "differs").agg(F.min("doc_id").alias("leader")), "run-leaders")
    judged = met.join(leaders.drop("differs"), ["seed", "content"])
    whole = judged.filter("doc_id > leader").select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("windows") + (window - 1)).alias("end"))
    wanted = judged.filter("differs and doc_id = leader").select("doc_id", "first", "windows")
    grown = stored(extensions(docs, wanted, window, seed), "extensions")
    earliest = stored(
        grown.groupBy("seed", "content").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("most")).filter("leader < most").drop("most"),
        "extension-leaders",
    )
    partly = (
        grown.join(earliest, ["seed", "content"])
        .filter("doc_id > leader")
        .select("doc_id", F.col("first").alias("start"), (F.col("first") + window).alias("end"))
    )
    return whole.unionByName(partly)


def covered(offsets: np.ndarray, owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which units (words or bytes) the stretches of their texts cover."""
    size = offsets[owner + 1] - offsets[owner]
    begin = offsets[owner] + np.minimum(start, size)
    change = np.bincount(begin, minlength=offsets[-1] + 1) - np.bincount(offsets[owner] + np.minimum(end, size), minlength=offsets[-1] + 1)
    return np.cumsum(change)[:-1] > 0


def runs_of(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true flags within each text: (start, end, runs per text)."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(flags & (edge[:-1] | ~np.concatenate(([False], flags[:-1])))) if len(flags) else np.zeros(0, np.int64)
    end = np.flatnonzero(flags & (edge[1:] | ~np.concatenate((flags[1:], [False])))) + 1 if len(flags) else np.zeros(0, np.int64)
    return start, end, np.diff(np.searchsorted(start, offsets))


def span_lists(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every stretch in a column of stretch lists (null: none)."""
    lengths = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = batch.flatten()
    return np.repeat(np.arange(len(batch)), lengths), *(flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Documents without the passages that a document with a smaller id also holds.

    Keeps the columns of ``docs`` (doc_id BIGINT, text, any others) with the repeated
    words cut out of ``text`` and the rest as it was, and adds ``n_words`` of the input,
    ``n_removed`` and ``removed_passages`` (word positions of the maximal repeats). Input
    columns with these names are replaced. Windows are judged on the input texts.

    A null text stays null and counts no words. Rows with a null doc_id stay whole. Rows
    that repeat a doc_id are one document: none of them removes words of another. An
    empty table gives an empty result.
    """
    docs = without(docs, ["n_words", "n_removed", "removed_passages"])
    column = free_name(docs, "passages")
    spans = (
        repeated_passages(docs, window, seed)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias(column))
    )
    schema = with_fields(docs.schema, ("n_words", T.LongType()), ("n_removed", T.LongType()), ("removed_passages", SPANS))
    names, result = docs.columns, schema.names
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch["text"])
            words = Words(texts)
            owner, start, end = span_lists(batch[column])
            gone = covered(words.offsets, owner, start, end)
            first, last, passages = runs_of(gone, words.offsets)
            columns = [batch[c] for c in names]
            if len(first):
                drop = covered(np.array([0, len(texts.data)]), np.zeros(len(first), np.int64), words.starts[first], words.ends[last - 1])
                left = np.concatenate(([0], np.cumsum(~drop)))[texts.offsets]
                kept = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(left), pa.py_buffer(texts.data[~drop].tobytes()))
                columns[place] = pa.compute.if_else(batch["text"].is_valid(), kept.cast(pa.string()), None)
            base = np.repeat(words.offsets[:-1], passages)
            spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], ["start", "end"])
            totals = np.concatenate(([0], np.cumsum(gone)))[words.offsets]
            columns += [
                pa.array(np.diff(words.offsets)),
                pa.array(np.diff(totals)),
                pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(passages))).astype(np.int32)), spans),
            ]
            yield pa.RecordBatch.from_arrays(columns, result)

    joined = docs.join(spans, "doc_id", "left").select(*[F.col(f"`{c}`") for c in [*names, column]])
    return joined.mapInArrow(cut, schema)


def passage_dedup_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Words kept of every document after removing passages of earlier documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "removed_passages")
