"""Quality rules whose cutoffs bound the share of good documents they reject.

Each rule measures one share of a text (symbols, repeated words, ...) and rejects documents
above a cutoff. Cutoffs come from labelled documents: for every language the rules are
tightened in one fixed order, a cutoff at a time from the loosest on, as long as an exact
binomial (Clopper-Pearson) bound keeps the share of good documents that all rules so far
reject together within the limit. A rule stops at its first cutoff that fails, and the next
rule goes on. Each test rejects more than the one before, so a search without failures needs
no correction for the number of tests and gets most of the error probability; the rest is
divided among the ways in which rules can have failed before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.substring_dedup import covered
from snapshot_ledger.llm.text_arrays import SPACE, Stretches, Texts, Words, slices, stored, window_starts, with_fields, without

REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
# All rules together may reject this share of a language's good documents, but for a
# probability of ERROR that this fails for any language.
FALSE_REJECTION = 0.02
ERROR = 0.05
CUTOFFS = [2.0**-i for i in range(13)]
# Share of the error probability for the search that follows a failure.
AFTER_FAILURE = 0.1
RULES = ["symbol_share", "mark_share", "capital_share", "line_share", "repeat_share"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def byte_set(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


SYMBOLS = byte_set("#*$%&|<>")
MARKS = byte_set("!?=_~^+@\\{}[]/")
CAPITALS = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true flags in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur again in their text, and which occurred before."""
    order = np.lexsort((np.arange(len(owner)), hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again, before = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
    again[order[:-1][same]] = True
    before[order[1:][same]] = True
    return again, before


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts and rule shares of every text."""
    texts = Texts(column)
    words = Words(texts)
    solid = ~SPACE[texts.data]
    n_words = np.diff(words.offsets)
    chars = per_text(solid & CHARACTER_STARTS[texts.data], texts.offsets)

    starts, owner = window_starts(words.offsets, REPEAT_WORDS)
    again, before = repeated(owner, Stretches(words.hashes).hash(starts, starts + REPEAT_WORDS))
    twice = again | before
    begin = starts[twice] - words.offsets[owner[twice]]
    in_repeats = per_text(covered(words.offsets, owner[twice], begin, begin + REPEAT_WORDS), words.offsets)

    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    edge[1:] |= texts.data == 10
    line = np.flatnonzero(edge)
    start, end = line[:-1], line[1:] - (texts.data[line[1:] - 1] == 10)
    worded = np.diff(np.searchsorted(words.starts, line)) > 0
    start, end = start[worded], end[worded]
    owner = np.searchsorted(texts.offsets, start, side="right") - 1
    _, copies = repeated(owner, Stretches(texts.data.astype(np.uint64) + np.uint64(1)).hash(start, end))
    lines = np.bincount(owner, minlength=len(texts))
    dup_lines = np.bincount(owner[copies], minlength=len(texts))

    symbols = per_text(SYMBOLS[texts.data], texts.offsets)
    share = lambda part, whole: part / np.maximum(whole, 1)
    return {
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": symbols,
        "n_dup_lines": dup_lines,
        "n_repeat_words": in_repeats,
        "symbol_share": share(symbols, chars),
        "mark_share": share(per_text(MARKS[texts.data], texts.offsets), chars),
        "capital_share": share(per_text(CAPITALS[texts.data], texts.offsets), chars),
        "line_share": share(dup_lines, lines),
        "repeat_share": share(in_repeats, n_words),
    }


def measured(docs: DataFrame) -> DataFrame:
    """Documents without their text, with the counts and rule shares of the whole text."""
    docs = without(docs, [*COUNTS, *RULES])
    names = [c for c in docs.columns if c != "text"]
    schema = with_fields(
        T.StructType([docs.schema[c] for c in names]), *((c, T.LongType()) for c in COUNTS), *((r, T.DoubleType()) for r in RULES)
    )
    result = schema.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], *map(pa.array, measure(batch["text"]).values())], result)

    return docs.mapInArrow(read, schema)


def rejection_bound(rejected: int, of: int, error: float) -> float:
    """Clopper-Pearson upper bound on a share after seeing ``rejected`` of ``of``."""
    if rejected >= of:
        return 1.0
    choose = [math.lgamma(of + 1) - math.lgamma(k + 1) - math.lgamma(of - k + 1) for k in range(rejected + 1)]
    low, high = rejected / of, 1.0
    for _ in range(40):
        p = (low + high) / 2
        chance = sum(math.exp(c + k * math.log(p) + (of - k) * math.log1p(-p)) for k, c in enumerate(choose)) if 0 < p < 1 else float(p <= 0)
        low, high = (p, high) if chance > error else (low, p)
    return high


def error_share(failures: int) -> float:
    """Part of the error probability for tests after so many rules have failed.

    Each of them failed at one cutoff of one rule, so there are at most
    (rules * cutoffs) ** failures ways to get there, and all parts sum to 1 at most.
    """
    if not failures:
        return 1 - AFTER_FAILURE
    return AFTER_FAILURE / (len(RULES) - 1) / (len(RULES) * len(CUTOFFS)) ** failures


def rejected(cutoffs: dict[tuple[str, str], float]) -> Column:
    """Whether a measured document with a ``stratum`` is above any of its cutoffs."""
    found = F.lit(False)
    for (stratum, rule), cutoff in cutoffs.items():
        found = found | ((F.col("stratum") == stratum) & (F.col(rule) > cutoff))
    return found


def choose_cutoffs(good: DataFrame, limit: float = FALSE_REJECTION, error: float = ERROR) -> dict[tuple[str, str], float]:
    """Cutoff of each (stratum, rule) from measured good documents with a ``stratum``.

    Only counts per stratum and cutoff reach the driver. A stratum with too few good
    documents for a bound (about 220 among four strata) gets no cutoff, and its documents
    are not rejected.
    """
    good = stored(good.select("stratum", *RULES), "good-shares")
    sizes = {r.stratum: r.n for r in good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    failures = dict.fromkeys(sizes, 0)
    cutoffs = {}
    for rule in RULES:
        above = [F.count_if(F.col(rule) > cutoff).alias(f"above_{i}") for i, cutoff in enumerate(CUTOFFS)]
        for row in good.filter(~rejected(cutoffs)).groupBy("stratum").agg(F.count(F.lit(1)).alias("left"), *above).collect():
            size = sizes[row["stratum"]]
            allowed = error / len(sizes) * error_share(failures[row["stratum"]])
            for i, cutoff in enumerate(CUTOFFS):
                if rejection_bound(size - row["left"] + row[f"above_{i}"], size, allowed) > limit:
                    failures[row["stratum"]] += 1
                    break
                cutoffs[row["stratum"], rule] = cutoff
    return cutoffs


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every document and whether the quality rules keep it.

    ``docs`` has doc_id, text and lang (the stratum; null is one of its own); ``labels``
    has doc_id and quality (1: good; rows with null are left out). Adds base_failed (fewer
    than 20 words, or over 30 percent of them in repeated passages) and kept. A null or
    empty text has no words and so fails. Repeated rows are judged one by one.
    """
    rows = measured(docs).withColumn("stratum", F.coalesce("lang", F.lit("")))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    good = rows.join(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi").filter(~base_failed)
    return rows.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~rejected(choose_cutoffs(good))).drop("stratum")


def quality_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    judged = judge_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", *RULES)
