"""Removal of byte strings that occurred before, within a document or in an earlier one.

Finds every string of ``window`` bytes that also starts earlier (in a document with a
smaller id, or earlier in the same one). Neighbouring strings are compared together, in
ranges that elect one seed (see ``seeds``), and finer only where that leaves a doubt:

1. Ranges with one short seed meet. Of equal ranges the first leads and the others are
   repeats as a whole. A leader goes on only if its seed also has other contents.
2. Leaders are cut into the short ranges that elect one long seed. Strings that hold an
   edit mostly elect a seed that occurs nowhere else, and are done.
3. What is left is compared string by string.

Every comparison is an aggregation of hashes, so a string with millions of occurrences
needs neither one task nor pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.seeds import elected_seeds, runs_at
from snapshot_ledger.llm.substring_dedup import SPANS, covered, runs_of, span_lists
from snapshot_ledger.llm.text_arrays import BYTE_CODES, Stretches, Texts, free_name, signed, slices, stored, window_starts, with_fields, without

WINDOW_BYTES = 100
SEED_BYTES = 32
LONG_SEED_SHARE = 0.88

RANGES = "seed long, content long, doc_id long, first long, windows long, recurs boolean"


def string_ranges(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """Ranges of strings with one seed, and whether a range can hold one string twice.

    With a column ``runs`` (lists of first string and number of strings), only those
    strings of a text are taken. A seed as long as the string puts each in its own range.
    """
    chosen = "runs" in docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch["text"])
            stretches = Stretches(BYTE_CODES[texts.data])
            if chosen:
                owner, first, count = span_lists(batch["runs"])
                owner, first = np.repeat(owner, count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                starts = texts.offsets[owner] + first
            else:
                starts, owner = window_starts(texts.offsets, window)
            if seed < window:
                elected = elected_seeds(stretches, window, seed)
                begin, owner, count = runs_at(elected, starts, owner)
                # A string can recur within its range only if that goes on past its own seed.
                passed = np.concatenate(([0], np.cumsum(stretches.hash_all(seed)[: len(elected)] == elected)))
                seeds, recurs = elected[begin], passed[begin + count - 1] > passed[begin]
            else:
                begin, count, recurs = starts, np.ones(len(starts), np.int64), np.zeros(len(starts), bool)
                seeds = stretches.hash(begin, begin + window // 2)
            yield pa.RecordBatch.from_arrays(
                [
                    signed(seeds),
                    signed(stretches.hash(begin, begin + count + window - 1)),
                    batch["doc_id"].take(pa.array(owner)),
                    pa.array(begin - texts.offsets[owner]),
                    pa.array(count),
                    pa.array(recurs),
                ],
                ["seed", "content", "doc_id", "first", "windows", "recurs"],
            )

    return docs.mapInArrow(find, RANGES)


def judged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges with repeats (doc_id, first, windows): those that are ``whole`` repeats of an
    earlier range, and those in which single strings may still be."""
    shared = (
        ranges.groupBy("seed")
        .agg(F.count(F.lit(1)).alias("n"), F.max("recurs").alias("any"), (F.min("content") != F.max("content")).alias("differs"))
        .filter("n > 1 or any")
        .select("seed", "differs")
    )
    met = stored(ranges.join(stored(shared, "shared-seeds"), "seed"), "seed-matches")
    leaders = met.groupBy("seed", "content").agg(F.min(F.struct("doc_id", "first")).alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    whole = F.coalesce(F.struct("doc_id", "first") > F.col("leader"), F.lit(False))
    judged = met.join(stored(leaders, "range-leaders"), ["seed", "content"], "left").withColumn("whole", whole)
    return stored(judged.filter("whole or differs or recurs").select("doc_id", "first", "windows", "whole"), "judged-ranges")


def repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """Stretches of bytes (doc_id, start, end) made of strings that also start earlier."""
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    chosen, found = docs, []
    for length in (seed, max(seed, int(window * LONG_SEED_SHARE)), window):
        ranges = string_ranges(chosen, window, length)
        judged = judged_ranges(ranges if chosen is docs else stored(ranges, "string-ranges"))
        found.append(judged.filter("whole").select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("windows") + (window - 1)).alias("end")))
        runs = judged.filter("not whole").groupBy("doc_id").agg(F.collect_set(F.struct("first", "windows")).alias("runs"))
        chosen = docs.join(runs, "doc_id")
    return found[0].unionByName(found[1]).unionByName(found[2])


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """Documents as bytes, without the strings that occurred before.

    Keeps the columns of ``docs`` (doc_id BIGINT, text, any others) but for text, and adds
    ``n_bytes`` of the input, ``n_removed``, ``removed`` (byte positions of the maximal
    removed runs) and ``kept`` (the bytes left, which may cut characters). Input columns
    with these names are replaced. A null text is an empty one. Rows with a null doc_id
    stay whole; rows that repeat a doc_id are one document. An empty table gives an empty
    result.
    """
    docs = without(docs, ["n_bytes", "n_removed", "removed", "kept"])
    column = free_name(docs, "repeats")
    spans = repeated_strings(docs, window, seed).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias(column))
    names = [c for c in docs.columns if c != "text"]
    schema = with_fields(
        T.StructType([docs.schema[c] for c in names]), ("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("removed", SPANS), ("kept", T.BinaryType())
    )
    result = schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch["text"])
            gone = covered(texts.offsets, *span_lists(batch[column]))
            start, end, runs = runs_of(gone, texts.offsets)
            base = np.repeat(texts.offsets[:-1], runs)
            spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["start", "end"])
            left = np.concatenate(([0], np.cumsum(~gone)))[texts.offsets]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(left), pa.py_buffer(texts.data[~gone].tobytes())])
            size = np.diff(texts.offsets)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(runs))).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(size), pa.array(size - np.diff(left)), lists, kept.cast(pa.binary())], result)

    return docs.join(spans, "doc_id", "left").select(*[F.col(f"`{c}`") for c in [*names, "text", column]]).mapInArrow(cut, schema)


def string_dedup_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes kept of every document after removing hundred-byte strings seen before."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
