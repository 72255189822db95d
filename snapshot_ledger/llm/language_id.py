"""Language identification with one filter for all languages.

A bit-sliced Bloom filter maps an n-gram to a bit mask of all languages that use it: each
of its slots holds one bit per language, and an n-gram's mask is the AND of its slots. The
share of a text's n-grams that a language knows, corrected for the filter's false
positives in that language, decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.text_arrays import BYTE_CODES, Stretches, Texts, free_name, signed, slices, with_fields, without

GRAM_BYTES = 4
# The filter learns from about this many texts, and keeps this many n-grams per language.
TRAINING_TEXTS = 20_000
GRAMS_PER_LANGUAGE = 30_000
# A language counts as using an n-gram when the n-gram is at least this often in it,
# compared with the language that uses it most. Borrowed sentences fall below.
RELATIVE_USE = 0.2
SLOT_BITS = 20
MAX_LANGUAGES = 63

# Bytes of ASCII characters that are no letters all count as a space.
GRAM_CODES = BYTE_CODES.copy()
GRAM_CODES[[b for b in range(128) if not chr(b).isalpha()]] = BYTE_CODES[32]


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams within the texts, and each text's bounds among them."""
    hashes = Stretches(GRAM_CODES[texts.data]).hash_all(GRAM_BYTES)
    bounds = np.stack([texts.offsets[:-1], np.maximum(texts.offsets[1:] - GRAM_BYTES + 1, texts.offsets[:-1])])
    return hashes, np.minimum(bounds, len(hashes))


def padded(text: str):
    """Lower-case text with spaces around it, so that short words have n-grams too."""
    return F.concat(F.lit("  "), F.lower(text), F.lit("  "))


class LanguageFilter:
    """Slots of language bits, with the false-positive rate of each language."""

    def __init__(self, languages: list[str], hashes: np.ndarray, members: np.ndarray):
        self.languages = languages
        self.slots = np.zeros(1 << SLOT_BITS, np.uint8 if len(languages) <= 8 else np.uint64)
        bits = (np.uint64(1) << members.astype(np.uint64)).astype(self.slots.dtype)
        for at in self.places(hashes):
            np.bitwise_or.at(self.slots, at, bits)
        full = [((self.slots >> self.slots.dtype.type(i)) & self.slots.dtype.type(1)).mean() for i in range(len(languages))]
        self.false_rate = np.array(full) ** 2

    @staticmethod
    def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> np.uint64(64 - SLOT_BITS), (hashes >> np.uint64(8)) & np.uint64((1 << SLOT_BITS) - 1)

    def shares(self, texts: Texts) -> np.ndarray:
        """Corrected share of each text's n-grams that each language knows."""
        hashes, (start, end) = grams(texts)
        first, second = self.places(hashes)
        masks = self.slots[first] & self.slots[second]
        shares = np.zeros((len(texts), len(self.languages)))
        for i, false_rate in enumerate(self.false_rate):
            known = np.concatenate(([0], np.cumsum((masks >> masks.dtype.type(i)) & masks.dtype.type(1), dtype=np.int64)))
            share = (known[end] - known[start]) / np.maximum(end - start, 1)
            shares[:, i] = (share - false_rate) / (1 - false_rate)
        return np.clip(shares, 0, 1)


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """Fit the filter on texts with a known language (columns text and lang).

    Of more than TRAINING_TEXTS texts, a sample of about that size is read. Texts or
    languages that are null are left out.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang")
    share = TRAINING_TEXTS / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs = batch["lang"].dictionary_encode()
            hashes, (start, end) = grams(Texts(batch["text"]))
            owner = np.repeat(langs.indices.to_numpy(), end - start)
            place = np.arange(len(owner)) + np.repeat(start - np.cumsum(end - start) + (end - start), end - start)
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                values, counts = np.unique(hashes[place[owner == i]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), signed(values), pa.array(counts)], ["lang", "gram", "n"])

    counts = labelled.select(padded("text").alias("text"), "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    use = counts.withColumn("use", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    own = use.withColumn("most", F.max("use").over(Window.partitionBy("gram"))).filter(F.col("use") >= F.col("most") * RELATIVE_USE)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    model = own.withColumn("rank", rank).filter(F.col("rank") <= GRAMS_PER_LANGUAGE).select("lang", "gram").toPandas()
    languages = sorted(model["lang"].unique())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can share a filter, found {len(languages)}")
    return LanguageFilter(languages, model["gram"].to_numpy(np.int64).view(np.uint64), model["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64))


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents, from the whole of ``text`` alone.

    ``und`` with score 0 stands for a null text, one without a letter, and any text if the
    model knows no language. A tie goes to the first language by name. Input columns named
    lang_pred or score are replaced.
    """
    docs = without(docs, ["lang_pred", "score"])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column, names = free_name(docs, "padded"), docs.columns
    schema = with_fields(docs.schema, ("lang_pred", T.StringType()), ("score", T.DoubleType()))
    result = schema.names

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, column):
            real = batch[column].is_valid().to_numpy(zero_copy_only=False)
            if known.languages:
                shares = known.shares(Texts(batch[column]))
                best, score = shares.argmax(axis=1), np.where(real, shares.max(axis=1), 0.0)
                pred = np.where(real, np.array(known.languages, object)[best], "und")
            else:
                pred, score = np.full(len(real), "und", object), np.zeros(len(real))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(pred, pa.string()), pa.array(score)], result)

    return docs.withColumn(column, F.when(F.col("text").rlike(r"\p{L}"), padded("text"))).mapInArrow(predict, schema)


def language_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
