"""Dealing documents into shards of near-equal size, equal texts together.

Groups of equal texts are indivisible items. Best-fit decreasing puts the largest first,
each into the shard with the least room that still takes it; the capacity is the smallest
at which the wanted number of shards suffices. Items of one size class are interchangeable,
so the packing itself needs only the number of items in each class, of which there are at
most some tens of thousands however many documents there are. Spark counts the classes and
hands every document its place.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_ledger.llm.text_arrays import stored

SHARDS = 40
# A document's size is its text's UTF-8 bytes and this overhead.
ROW_BYTES = 16
# Sizes above 2^PRECISION are rounded up to so many significant bits.
PRECISION = 11
ROWS_NUMBERED_TOGETHER = 1000


def best_fit(classes: list[tuple[int, int]], capacity: int, shards: int) -> list[tuple[int, int, int]] | None:
    """Pack (size, count) classes into shards: (size, shard, items); None if they don't fit.

    Shards wait in order of their remaining room. An item goes to the first that has room
    for it, and so do its equals until that shard is full for them.
    """
    room = [(capacity, shard) for shard in range(shards)]
    plan = []
    for size, count in sorted(classes, reverse=True):
        while count:
            at = bisect_left(room, (size, -1))
            if at == len(room):
                return None
            left, shard = room.pop(at)
            taken = min(count, left // size)
            plan.append((size, shard, taken))
            insort(room, (left - taken * size, shard))
            count -= taken
    return plan


def pack_classes(classes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Best fit at the smallest capacity (to a ten-thousandth) at which the shards suffice."""
    total = sum(size * count for size, count in classes)
    low = max(math.ceil(total / shards), max((size for size, _ in classes), default=1))
    high, plan = low, best_fit(classes, low, shards)
    while plan is None:
        low, high = high, high + max(1, high // 50)
        plan = best_fit(classes, high, shards)
    while high - low > max(1, high // 10_000):
        middle = (low + high) // 2
        if (tighter := best_fit(classes, middle, shards)) is None:
            low = middle
        else:
            high, plan = middle, tighter
    return plan


def numbered(rows: DataFrame, key: str, spread: Column, chunks: int, name: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps, however many a key has.

    Each key's rows are numbered in ``chunks`` parts, in parallel; a part starts where the
    one before it ends.
    """
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(spread), F.lit(chunks)))
    before = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "chunk").agg(F.count(F.lit(1)).alias("n")).select(key, "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(key, "chunk").orderBy(spread))
    return rows.withColumn("within", within).join(stored(starts, "chunk-starts"), [key, "chunk"]).withColumn(name, F.col("start") + F.col("within") - 1).drop("chunk", "start", "within")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document: doc_id, size, text_crc32, shard, slot.

    ``docs`` has doc_id and text. Documents with equal texts share a shard, except that a
    group larger than an average shard is cut into parts that fit one. Slots count each
    shard's documents from 0. A null text counts as an empty one and shares its group;
    repeated rows are documents of their own. An empty table gives no shards.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sized-documents",
    )
    rows, total = sized.agg(F.count(F.lit(1)), F.sum("size")).first()
    average = max(1, (total or 0) // shards)
    group = ["content", "text_crc32", "size"]
    # Fewer groups than shards can be larger than an average shard.
    large = sized.groupBy(*group).agg((F.count(F.lit(1)) * F.col("size")).alias("bytes")).filter(F.col("bytes") > average)
    parts = F.broadcast(large.select(*group, F.ceil(F.col("bytes") * 2 / average).alias("parts")))
    dealt = sized.join(parts, group, "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0))).drop("parts")

    items = dealt.groupBy(*group, "part").agg((F.count(F.lit(1)) * F.col("size")).alias("bytes"))
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2("bytes")) - PRECISION, F.lit(0)))
    items = stored(items.withColumn("class", (F.ceil(F.col("bytes") / step) * step).cast("long")), "shard-items")
    classes = [(r["class"], r["n"]) for r in items.groupBy("class").agg(F.count(F.lit(1)).alias("n")).collect()]
    ends: dict[int, tuple[list[int], list[int]]] = {}
    for size, shard, taken in pack_classes(classes, shards):
        upto, into = ends.setdefault(size, ([], []))
        upto.append(taken + (upto[-1] if upto else 0))
        into.append(shard)
    spark = docs.sparkSession
    plan = spark.createDataFrame([(size, *lists) for size, lists in ends.items()], "class long, upto array<long>, into array<int>")

    chunks = max(1, rows // (shards * ROWS_NUMBERED_TOGETHER))
    ranked = numbered(items, "class", F.struct("content", "part"), chunks, "rank")
    place = F.size(F.filter("upto", lambda end: end <= F.col("rank")))
    homes = stored(ranked.join(F.broadcast(plan), "class").select(*group, "part", F.get("into", place).alias("shard")), "item-shards")
    housed = dealt.join(homes, [*group, "part"])
    return numbered(housed, "shard", F.col("row"), chunks, "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def shard_plan(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in forty shards of near-equal bytes."""
    sharded = shard_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
