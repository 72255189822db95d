"""Packing documents into training sequences of fixed length.

Best-fit decreasing: pieces of documents, longest first, each go into the sequence with the
least room that takes them, unless that sequence already holds a near copy of the document
or its share of the document's source. Sequences carry two bit maps for this, one of
duplicate clusters and one of sources; the search moves on through the sequences in order of
room until it finds the tightest compatible one.

Documents are dealt into lots of bounded size at random, and every lot is packed in a task
of its own, so no task grows with the input.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.llm.jaccard_join import near_duplicates
from snapshot_ledger.llm.text_arrays import stored

SEQUENCE_WORDS = 2048
LOT_PIECES = 5000
WORD = r"[^ \t\n\x0B\f\r]+"


def bits_of(values: list, allowed: dict) -> list[int]:
    """One bit per value for the bit maps, 0 for null and for values that occur once.

    A value of which a sequence may hold n pieces takes turns between n bits.
    """
    count, seen, first = Counter(v for v in values if v is not None), Counter(), {}
    free, bits = 0, []
    for value in values:
        if count[value] < 2:
            bits.append(0)
            continue
        if value not in first:
            first[value], free = free, free + allowed.get(value, 1)
        bits.append(1 << (first[value] + seen[value] % allowed.get(value, 1)))
        seen[value] += 1
    return bits


def pack(sizes: list[int], clusters: list, sources: list, capacity: int) -> list[tuple[int, int]]:
    """Sequence and offset of each piece; no piece is larger than the capacity."""
    least = max(1, -(-sum(sizes) // capacity))
    often = {s: -(-n // least) for s, n in Counter(sources).items()}
    cluster_bits, source_bits = bits_of(clusters, {}), bits_of(sources, often)
    room: list[tuple[int, int]] = []
    held: list[list[int]] = []
    places = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        while at < len(room) and (held[room[at][1]][0] & cluster_bits[i] or held[room[at][1]][1] & source_bits[i]):
            at += 1
        left, sequence = room.pop(at) if at < len(room) else (capacity, len(held))
        if sequence == len(held):
            held.append([0, 0])
        held[sequence][0] |= cluster_bits[i]
        held[sequence][1] |= source_bits[i]
        places[i] = (sequence, capacity - left)
        if left > sizes[i]:
            insort(room, (left - sizes[i], sequence))
    return places


def counted(docs: DataFrame) -> DataFrame:
    """Documents with their number of words in place of their text."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return docs.withColumn("words", words).drop("text")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Place of every document's words in sequences of ``capacity`` words.

    ``docs`` has doc_id, text, source and cluster (any type; equal values mark near copies,
    null none). Returns one row per piece: doc_id, first_word, n_words, sequence and offset
    within it. A document longer than a sequence fills whole sequences with its first
    pieces. Repeated rows are packed one by one; a document without words (null, empty or
    blank text) takes no room and has no row.
    """
    return pack_counted(counted(docs.select("doc_id", "text", "source", "cluster")), capacity)


def pack_counted(docs: DataFrame, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Like pack_documents, for documents with a number of words in place of the text."""
    sized = stored(docs.select("doc_id", F.col("source").cast("string"), F.col("cluster").cast("string"), "words").filter("words > 0"), "counted-documents")
    pieces = sized.withColumn("first_word", F.explode(F.sequence(F.lit(0).cast("long"), F.col("words") - 1, F.lit(capacity).cast("long"))))
    pieces = pieces.withColumn("n_words", F.least(F.col("words") - F.col("first_word"), F.lit(capacity))).drop("words")
    total = sized.agg(F.sum(F.ceil(F.col("words") / capacity))).first()[0] or 0
    lots = max(1, total // LOT_PIECES)
    # Repeated rows are spread too, so that no lot gathers the copies of one document.
    row = F.monotonically_increasing_id()
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "first_word", row), F.lit(lots)))

    def fill(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by([("doc_id", "ascending"), ("first_word", "ascending")])
        columns = [lot[c].to_pylist() for c in ("n_words", "cluster", "source")]
        places = pack(*columns, capacity)
        number = lot["lot"][0].as_py() << 32
        return pa.table(
            {
                "doc_id": lot["doc_id"],
                "first_word": lot["first_word"],
                "n_words": lot["n_words"],
                "sequence": pa.array([number + s for s, _ in places], pa.int64()),
                "offset": pa.array([o for _, o in places], pa.int64()),
            }
        )

    placed = stored(dealt, "dealt-pieces")
    return placed.groupBy("lot").applyInArrow(fill, "doc_id long, first_word long, n_words long, sequence long, offset long")


def packing_plan(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences; near copies stay apart."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    clusters = near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("cluster"))
    # Texts are counted before the join, so that it shuffles none.
    return pack_counted(counted(docs).join(clusters, "doc_id", "left"))
