"""Near-duplicate vectors, found with randomly rotated binary codes.

A vector's code holds the signs of its randomly rotated coordinates. Together with one
stored factor (how well the code points the vector's way) it gives an unbiased estimate of
the vector's inner product with any other, and a bound on the estimate's error. Only pairs
whose estimate plus bound reaches the threshold are computed exactly.

Pairs are looked for within buckets of equal leading code bits, under several rotations.
The number of bits follows the number of vectors, so that buckets keep their size, and the
number of rotations follows the bits, so that a pair just at the threshold is missed with a
probability of at most MISSED. Larger buckets (families of near copies) are cut into blocks
that are compared two by two, each pair of blocks in a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.components import components
from snapshot_ledger.llm.text_arrays import stored

COSINE = 0.98
BUCKET_ROWS = 500
BLOCK_ROWS = 2000
MISSED = 0.001
# Width of the estimate's confidence interval in standard errors.
CONFIDENCE = 4.0


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation, the same wherever it is made."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of a column of lists of one length."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def bucket_codes(unit: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """For each row and table, ``bits`` signs of rotated coordinates as one number."""
    size = unit.shape[1]
    signs = np.hstack([unit @ rotation(size, 1 + i).T > 0 for i in range(-(-tables * bits // size))]) if bits else np.zeros((len(unit), 0), bool)
    weights = 1 << np.arange(bits, dtype=np.int64)
    return signs[:, : tables * bits].reshape(len(unit), tables, bits) @ weights


def linked_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a and b whose cosine reaches the threshold."""
    size = a.shape[1]
    turn = rotation(size, 0).T
    rotated = b @ turn
    code = np.where(rotated > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (rotated * code).sum(axis=1)
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(size - 1, 1))
    i, j = np.nonzero(((a @ turn) @ code.T) / factor + error >= cosine)
    near = np.zeros(len(i), bool)
    for start in range(0, len(i), 1 << 16):
        part = slice(start, start + (1 << 16))
        near[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= cosine
    return i[near], j[near]


def spanning_links(i: np.ndarray, j: np.ndarray, rows: int) -> np.ndarray:
    """Smallest row that each row reaches over the given links."""
    label = np.arange(rows)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of each vector to near-equal vectors with the same label.

    ``vectors`` has vec_id BIGINT, embedding (array of numbers) and label. Returns one row
    per input row: vec_id, n_links (other vectors of cosine ``cosine`` or more), the
    component_id (smallest vec_id reachable over links) and kept (the component's first).
    A vector that is null, empty, zero or holds a null or non-finite number links with
    nothing, nor does one with a null label or vec_id; vectors of different lengths don't
    link. Rows that repeat a vec_id count as further vectors.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select("vec_id", "label", "embedding")
    content = F.xxhash64("embedding"), F.hash("embedding")
    copies = stored(
        usable.withColumns({"h1": content[0], "h2": content[1]})
        .groupBy("label", "h1", "h2", F.size("embedding").alias("length"))
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        # Every distinct vector has a key of its own, as ids may repeat.
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-copies",
    )
    largest = copies.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 1
    bits = max(0, math.ceil(math.log2(largest / BUCKET_ROWS)))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    tables = math.ceil(math.log(MISSED) / math.log(1 - meet)) if bits else 1

    hashed = usable.withColumns({"h1": content[0], "h2": content[1], "length": F.size("embedding")})
    chosen = hashed.join(copies.withColumnRenamed("first_id", "vec_id"), ["vec_id", "label", "h1", "h2", "length"]).dropDuplicates(["node"])

    def encode(batches):
        for batch in batches:
            length = batch["length"].to_numpy()
            for size in np.unique(length):
                part = batch.filter(pa.array(length == size))
                codes = bucket_codes(matrix(part["embedding"]), tables, bits)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, tables, dtype=np.int32)), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "codes"])

    kind = "array<float>" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    columns = f"node long, label string, embedding {kind}, length int, copies long"
    coded = stored(
        chosen.select("node", F.col("label").cast("string"), F.col("embedding").cast(kind), "length", "copies")
        .mapInArrow(encode, columns + ", codes array<long>"),
        "vector-codes",
    )
    placed = coded.select("*", F.posexplode("codes").alias("tab", "code"))
    bucket = ["label", "length", "tab", "code"]
    blocks = placed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (
        placed.join(stored(blocks, "vector-buckets"), bucket)
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
        .drop("other", "blocks", "code")
        .withColumn("code", F.element_at("codes", F.col("tab") + 1))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, low, high = (table[c].to_numpy() for c in ("mine", "low", "high"))
        unit = matrix(table["embedding"].combine_chunks())
        codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(len(unit), -1)
        tab = table["tab"][0].as_py()
        left, right = np.flatnonzero(block == low[0]), np.flatnonzero(block == high[0])
        i, j = linked_pairs(unit[left], unit[right], cosine)
        i, j = left[i], right[j]
        # Each pair counts once: in the first table, and on a block's own rows one way round.
        once = ~(codes[i, :tab] == codes[j, :tab]).any(axis=1)
        once &= (i < j) if low[0] == high[0] else True
        i, j = i[once], j[once]
        weight = table["copies"].to_numpy()
        links = np.bincount(i, weight[j], len(unit)) + np.bincount(j, weight[i], len(unit))
        node = table["node"].to_numpy()
        some = links > 0
        return pa.table({"a": node[some], "b": node[spanning_links(i, j, len(unit))][some], "links": links[some].astype(np.int64)})

    found = stored(cells.groupBy(*bucket, "low", "high").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    joined = components(found).withColumnRenamed("component", "group")
    classes = stored(
        copies.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
        .join(joined, "node", "left")
        .select("label", "h1", "h2", "length", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "node").alias("group")),
        "vector-classes",
    )
    named = classes.join(classes.groupBy("group").agg(F.min("first_id").alias("component")), "group").drop("group", "first_id")
    keyed = vectors.select("vec_id", F.when(sound & F.col("vec_id").isNotNull(), F.col("label")).alias("label"), content[0].alias("h1"), content[1].alias("h2"), F.size("embedding").alias("length"))
    component = F.coalesce("component", "vec_id")
    return keyed.join(stored(named, "vector-components"), ["label", "h1", "h2", "length"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def near_vector_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings with equal labels, and one vector kept of each component."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
