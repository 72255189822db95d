"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Their letter multisets, seen as binary vectors with one place per letter and occurrence (the
second ``e`` is a place of its own), then differ in at most two places. Every word's vector is
cut into PARTS parts. Of these, two near words have all but two in common, so a signature is
made of every choice of PARTS - 2 parts, and near words meet in an equi-join on signatures.

One edit also leaves the first or the last few letters as they are, so each signature is made
once with either end. This splits the signatures that many anagrams share. What meets is
verified letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.llm.text_arrays import stored

PARTS = 5
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word is a variant of a near word that is this many times as frequent.
RATIO = 5
LETTERS = "[A-Za-zÀ-ÿ]"
_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column, least_length: int = LEAST_LENGTH) -> Column:
    """Maximal runs of so many letters or more, of which only A to Z are lower-cased."""
    return F.regexp_extract_all(F.translate(text, _ASCII, _ASCII.lower()), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))


def frequent_words(runs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words with their number of occurrences: word, n. ``runs`` has an array of words per row."""
    words = runs.select(F.explode("runs").alias("word")).filter(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


@lru_cache(maxsize=1 << 16)
def place(letter: str, occurrence: int) -> tuple[int, int]:
    """Part that a letter's occurrence belongs to, and its random code."""
    code = xxhash.xxh64_intdigest(f"{letter}{occurrence}")
    return code % PARTS, code


def signatures(word: str, end: int) -> list[int]:
    """Signatures of a word; near words share one if neither is shorter than twice ``end``."""
    parts, seen = [0] * PARTS, {}
    for letter in word:
        seen[letter] = seen.get(letter, 0) + 1
        part, code = place(letter, seen[letter])
        parts[part] ^= code
    ends = word[:end], f"~{word[-end:]}"
    return [
        xxhash.xxh64_intdigest(f"{chosen}{[parts[p] for p in chosen]}{e}") - (1 << 63)
        for chosen in combinations(range(PARTS), PARTS - 2)
        for e in ends
    ]


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """All pairs of near words, each once in both directions: word, near, near_n.

    ``words`` has distinct values of word with their number n, none shorter than
    ``least_length`` (2 or more).
    """
    end = least_length // 2

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(w, end) for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], ["word", "n", "signatures"])

    signed = stored(words.select("word", "n").mapInArrow(read, "word string, n long, signatures array<long>"), "word-signatures")
    left = signed.select("word", "n", F.explode("signatures").alias("signature"))
    right = left.toDF("near", "near_n", "signature")
    close = (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = stored(left.join(right, "signature").filter(close).select("word", "n", "near", "near_n").distinct(), "near-words")
    return pairs.select("word", "near", "near_n").unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the chain of forms from each word ends: word, root.

    ``forms`` maps each word to a more frequent one, so chains end. Every pass doubles the
    number of steps a row has gone.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.toDF("root", "further")
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, ratio: int = RATIO) -> DataFrame:
    """The usual form of every word, and the root that forms lead to.

    ``words`` has distinct values of word with their number n. A word's form is its most
    frequent near word (of equals the first in code-point order), if that occurs at least
    ``ratio`` (more than 1) times as often. Returns word, form, root (the word itself if it
    has no form), n, n_near (number of near words) and form_n. Rows with a null or too short
    word are left out.
    """
    words = stored(words.select("word", "n").filter(F.length("word") >= least_length), "words")
    best = near_words(words, least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("usual", -F.col("best.less") >= ratio * F.col("n"))
    formed = stored(
        judged.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("usual"), F.col("best.near")).alias("form"), F.when(F.col("usual"), -F.col("best.less")).alias("form_n")
        ),
        "word-forms",
    )
    roots = last_forms(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants of the frequent words of the column text.

    Null and empty texts hold no words; repeated rows count again; other columns don't
    matter. An empty table gives no rows.
    """
    return spelling_variants(frequent_words(docs.select(letter_runs(F.col("text")).alias("runs"))))
