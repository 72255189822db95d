"""Exact similarity join of documents on their word shingles, by grouped prefixes.

Two shingle sets of Jaccard similarity s or more must share a shingle within the first
``(1 - s) * size + 1`` shingles of each, in any order common to all documents. The order
used here puts frequent shingles last, so that common lines and passages rarely bring
documents together. The join then works on as few rows as it can:

1. Documents with identical prefixes and size form one group; groups are joined on the
   shingles of their prefixes, and groups that meet no other are done.
2. Groups expand into their distinct shingle sets (exact copies stay collapsed).
3. In every bucket of sets that share a prefix shingle, each set is verified against the
   bucket's leader, the set with the fewest rare shingles. In a large family of near copies
   this links nearly all members with one comparison each.
4. Sets that are not yet connected with their bucket's leader are verified against all
   sets of the bucket in other components that the size and position bounds allow. After
   this no link between two components can exist.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_ledger.llm.components import components
from snapshot_ledger.llm.text_arrays import Stretches, Texts, Words, mix, signed, slices, stored

SHINGLE_WORDS = 5
PERCENT = 80

# At most this many shingles count as frequent; the list goes to every task (8 bytes each).
FREQUENT_SHINGLES = 200_000
# Shingles are counted over stretches of about this many; the rest of the count drops
# shingles that a stretch holds fewer than FREQUENT_LOCALLY times.
COUNTED_TOGETHER = 4_000_000
FREQUENT_LOCALLY = 2

OTHER = ["other_place", "other_node", "other_size"]
SKETCH = "doc_id long, n_shingles long, content long, family long, prefix array<long>"


class Shingles:
    """Distinct shingles of every text in a common order.

    ``owner`` (text) and ``token`` (48-bit fingerprint; frequent shingles are largest) are
    sorted by text, then token. A text with fewer words than a shingle has one shingle of
    all its words; a text without words has none.
    """

    def __init__(self, column: pa.Array, length: int, frequent: tuple | None = None):
        words = Words(Texts(column), lower=True)
        sizes = np.diff(words.offsets)
        counts = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
        owner = np.repeat(np.arange(len(sizes)), counts)
        start = words.offsets[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        token = Stretches(words.hashes).hash(start, start + np.minimum(sizes, length)[owner]) >> np.uint64(1)
        if frequent:
            token = rank_frequent(token, *frequent)
        # One sort brings equal shingles of a text together: the text's number takes the
        # key's top bits, as few as this slice needs, and the shingle the others.
        bits = np.uint64(max(1, int(len(sizes)).bit_length()))
        key = np.sort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (token >> (bits - np.uint64(1))))
        if len(key):
            key = key[np.concatenate(([True], key[1:] != key[:-1]))]
        self.owner = (key >> (np.uint64(64) - bits)).astype(np.int64)
        self.token = (key << bits) >> np.uint64(16)
        self.counts = np.bincount(self.owner, minlength=len(sizes))
        self.offsets = np.concatenate(([0], np.cumsum(self.counts)))


def frequent_index(frequent: np.ndarray) -> tuple | None:
    """Sorted frequent shingles, their frequency ranks, and a table to rule out the others."""
    if not len(frequent):
        return None
    order = np.argsort(frequent)
    known = np.zeros(1 << 22, bool)
    known[frequent >> np.uint64(26)] = True
    return frequent[order], order.astype(np.uint64), known


def rank_frequent(token: np.ndarray, values: np.ndarray, ranks: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Move frequent shingles (48-bit) behind all others, the most frequent to the end."""
    short = token >> np.uint64(15)
    maybe = np.flatnonzero(known[short >> np.uint64(26)])
    at = np.minimum(np.searchsorted(values, short[maybe]), len(values) - 1)
    hit = values[at] == short[maybe]
    token = token >> np.uint64(1)
    token[maybe[hit]] = np.uint64(1 << 62) + (ranks[at[hit]] << np.uint64(40))
    return token


def frequent_shingles(docs: DataFrame, length: int, most: int) -> np.ndarray:
    """The shingles found in most documents, rarest first, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= FREQUENT_LOCALLY
            return pa.RecordBatch.from_arrays([signed(values[often]), pa.array(counts[often])], ["token", "n"])

        for batch in slices(batches, "text"):
            held.append(Shingles(batch["text"], length).token)
            if sum(map(len, held)) >= COUNTED_TOGETHER:
                yield counted()
                held.clear()
        if held:
            yield counted()

    counts = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # The driver gets no more than ``most`` shingles: a histogram over steps of the count tells
    # from which step on there are so few.
    counts = stored(counts.withColumn("step", F.floor(16 * F.log2("n")).cast("int")), "shingle-counts")
    least, above = None, 0
    for step, n in sorted(counts.groupBy("step").count().collect(), reverse=True):
        above += n
        if above > most:
            break
        least = step
    if least is None:
        return np.zeros(0, np.uint64)
    top = sorted((r.n, -r.token) for r in counts.filter(F.col("step") >= least).select("token", "n").collect())
    return np.array([-token for _, token in top], np.int64).view(np.uint64)


def sketch(docs: DataFrame, length: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Size, content hash, group and prefix of every document's shingle set.

    A task gives the prefix of each group once, at the group's first document with an id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        index = frequent_index(shared.value)
        for batch in slices(batches, "text"):
            sets = Shingles(batch["text"], length, index)
            sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(sets.token))))
            content = sums[sets.offsets[1:]] - sums[sets.offsets[:-1]]
            size = sets.counts
            keep = np.where(size > 0, size - -(-size * percent // 100) + 1, 0)
            family = mix(sums[sets.offsets[:-1] + keep] - sums[sets.offsets[:-1]] + size.astype(np.uint64))
            new = np.zeros(len(size), bool)
            named = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            for i in np.flatnonzero((size > 0) & named).tolist():
                if (group := int(family[i])) not in given:
                    given.add(group)
                    new[i] = True
            ends = np.cumsum(np.where(new, keep, 0))
            place = np.arange(len(sets.token)) - sets.offsets[:-1][sets.owner]
            prefix = sets.token[new[sets.owner] & (place < keep[sets.owner])]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), signed(prefix))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size), signed(content), signed(family), lists],
                ["doc_id", "n_shingles", "content", "family", "prefix"],
            )

    return docs.select("doc_id", "text").mapInArrow(read, SKETCH)


def reaches(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes a and b with this overlap reach the similarity."""
    return overlap * (100 + percent) >= (a + b) * percent


def promising(pairs: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can reach the similarity, judged by their prefixes.

    ``met`` has each set's shared prefix shingles. Two sets have at most these in common
    and, beyond the prefixes, what is left of the larger one.
    """
    left, right = (met.select(*[F.col(c).alias(f"{side}_{c}") for c in ("node", "family", "size", "tokens")]).withColumnRenamed(f"{side}_node", side) for side in "ab")
    rest = F.ceil(F.greatest("a_size", "b_size") * percent / 100) - 1
    possible = reaches(F.size(F.array_intersect("a_tokens", "b_tokens")) + rest, F.col("a_size"), F.col("b_size"), percent)
    return pairs.join(left, "a").join(right, "b").filter((F.col("a_family") == F.col("b_family")) | possible).select("a", "b")


def verified(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose shingle sets reach the similarity."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = Shingles(batch["text"], length)
            lists = pa.ListArray.from_arrays(pa.array(sets.offsets.astype(np.int32)), signed(sets.token))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["node", "shingles"])

    pairs = stored(pairs, "candidate-pairs")
    ids = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "verified-ids")
    chosen = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    sets = stored(chosen.mapInArrow(read, "node long, shingles array<long>"), "verified-sets")
    left, right = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    overlap = F.size(F.array_intersect("a_set", "b_set"))
    near = pairs.join(left, "a").join(right, "b").filter(reaches(overlap, F.size("a_set"), F.size("b_set"), percent))
    return stored(near.select("a", "b"), "verified-links")


def candidates(some: DataFrame, others: DataFrame, percent: int, condition: Column | None = None) -> DataFrame:
    """Pairs (a, b) that meet in a bucket and can reach the similarity.

    Sets whose first common shingle stands at places i and j share at most the shingles
    from there on, which rules out most pairs of a bucket without reading their texts.
    """
    room = F.least(F.col("n_shingles") - F.col("place"), F.col("other_size") - F.col("other_place"))
    possible = (F.col("node") != F.col("other_node")) & reaches(room, F.col("n_shingles"), F.col("other_size"), percent)
    if condition is not None:
        possible = possible & condition
    return (
        some.join(others, "token")
        .filter(possible)
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Size of each document's shingle set, and its component of similar documents.

    ``docs`` has doc_id BIGINT and text. Returns one row per input row: doc_id, n_shingles
    and component_id, the smallest doc_id reachable over links between documents whose
    sets have a Jaccard similarity of ``percent`` or more. A document without words (null,
    empty or blank text) is linked with nothing. Rows that repeat a doc_id with the same
    text are one document; a row with a null doc_id has itself, null, as component and
    links nothing.
    """
    frequent = frequent_shingles(docs, length, FREQUENT_SHINGLES)
    sketches = stored(sketch(docs, length, percent, frequent), "shingle-sketches")
    known = sketches.filter("doc_id is not null and n_shingles > 0")
    sets = stored(known.groupBy("family", "content", "n_shingles").agg(F.min("doc_id").alias("node")), "shingle-sets")

    rows = known.select("family", F.posexplode("prefix").alias("place", "token"))
    bucket = Window.partitionBy("token")
    met = (
        rows.withColumn("least", F.min("family").over(bucket))
        .withColumn("most", F.max("family").over(bucket))
        .filter("least <> most")
        .select("token", "family", "place")
        .distinct()
    )
    alone = sets.groupBy("family").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.col("family").alias("token"), "family", F.lit(0).alias("place"))
    buckets = stored(met.unionByName(alone).join(sets.select("family", "node", "n_shingles"), "family"), "buckets")
    shared = stored(
        buckets.groupBy("node", "family", F.col("n_shingles").alias("size")).agg(F.collect_list("token").alias("tokens")), "shared-shingles"
    )
    buckets = buckets.drop("family")

    leaders = stored(
        buckets.groupBy("token").agg(F.min(F.struct("place", "node", "n_shingles")).alias("leader")).select("token", "leader.*").toDF("token", *OTHER),
        "bucket-leaders",
    )
    links = verified(promising(candidates(buckets, leaders, percent), shared, percent), docs, length, percent)
    joined = components(links)

    placed = stored(buckets.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed-buckets")
    heads = leaders.join(joined.toDF("other_node", "head"), "other_node", "left").select("token", F.coalesce("head", "other_node").alias("head"))
    outside = placed.join(heads, "token").filter("component <> head").drop("head")
    others = placed.select("token", "place", "node", "n_shingles", "component").toDF("token", *OTHER, "other_component")
    rest = candidates(outside, others, percent, F.col("component") != F.col("other_component"))
    more = verified(promising(rest, shared, percent), docs, length, percent)
    final = components(links.unionByName(more))

    classes = sets.join(final, "node", "left").select("family", "content", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (
        sketches.drop("prefix")
        .join(classes, ["family", "content", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )


def near_duplicate_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share four fifths of their five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
