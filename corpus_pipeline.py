"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as written to Parquet, and
returns documents again; the last returns the place of every document's words in the
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.llm.jaccard_join import near_duplicates
from snapshot_ledger.llm.language_id import identify_languages, learn_languages
from snapshot_ledger.llm.mixing import TARGETS, labelled_domains, mix_to_targets
from snapshot_ledger.llm.packing import pack_documents
from snapshot_ledger.llm.substring_dedup import remove_repeated_passages
from snapshot_ledger.llm.text_arrays import stored

# Below this share of known n-grams a text is in none of the learnt languages.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language the corpus labels; a missing lang is filled in."""
    found = identify_languages(docs, learn_languages(docs)).filter((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of every group of near copies."""
    first = near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of earlier documents; those left without words go."""
    cut = remove_repeated_passages(docs).filter("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents chosen so that good, poor and toxic words have their target shares.

    Documents that are most likely good all stay, and none is repeated; of the others, each
    stays with its rate as probability. The choice depends on the document's id alone, so a
    rerun takes the same documents; a null id counts as one more id.
    """
    labelled = labelled_domains(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return mix_to_targets(docs, labelled, TARGETS, keep="good", most=1.0).filter(chance < F.col("rate")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place of every document's words in the training sequences; equal texts stay apart."""
    return pack_documents(docs.withColumn("cluster", F.xxhash64("text")))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
