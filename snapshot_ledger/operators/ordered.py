"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task. With
six API keys, or one company watched in every run, that is a handful of tasks holding the
whole log. These helpers split each key's rows into time buckets (a monotone function of
the leading order column), run the window inside ``(key, bucket)`` partitions, and carry
the per-bucket result into later buckets through a small table of one row per
``(key, bucket)``. The answer equals the single-partition window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def time_bucket(ts: Column, bucket_seconds: int = DAY_SECONDS) -> Column:
    """Monotone bucket number of a timestamp (floor of epoch micros over the bucket)."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def _up_to(window, include_current: bool):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)


def carry(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: Column,
    out: str,
    how: str = "max",
    include_current: bool = False,
) -> DataFrame:
    """Add ``out``: the max (or min) of ``value`` over the key's rows before each row in
    ``order``, ``bucket`` being non-decreasing in that order."""
    agg = F.max if how == "max" else F.min
    pick = F.greatest if how == "max" else F.least
    staged = df.withColumn("_bkt", bucket).withColumn("_val", value)
    local = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    staged = staged.withColumn("_local", agg("_val").over(_up_to(local, include_current)))
    per_bucket = staged.groupBy(*keys, "_bkt").agg(agg("_val").alias("_bval"))
    across = Window.partitionBy(*keys).orderBy("_bkt")
    carried = per_bucket.withColumn("_carried", agg("_bval").over(_up_to(across, False))).drop("_bval")
    joined = staged.join(carried, [*keys, "_bkt"], "left")
    return joined.withColumn(out, pick("_local", "_carried")).drop("_bkt", "_val", "_local", "_carried")


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: 1-based position of each row within its key in ``order``, gap-free
    (``row_number``), with ``bucket`` non-decreasing in that order."""
    staged = df.withColumn("_bkt", bucket)
    local = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    staged = staged.withColumn("_local", F.row_number().over(local))
    per_bucket = staged.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    across = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(across), F.lit(0))).drop("_n")
    joined = staged.join(offsets, [*keys, "_bkt"], "left")
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("long")).drop("_bkt", "_local", "_offset")


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    carry_cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each carried column (the previous row's value within the key in
    ``order_cols`` ascending, which must be unique per key) and ``prefix + 'exists'``.

    The previous row is the greatest ``(order_cols..., carry_cols...)`` struct among
    earlier rows, so this is ``lag`` computed with :func:`carry`.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in carry_cols])
    order = [F.col(c) for c in order_cols]
    marked = carry(df, keys, order, bucket, packed, "_prev", how="max")
    cols = [F.col(f"_prev.{c}").alias(f"{prefix}{c}") for c in carry_cols]
    return marked.select("*", *cols, F.col("_prev").isNotNull().alias(f"{prefix}exists")).drop("_prev")


def next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    carry_cols: Sequence[str],
    bucket: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Like :func:`previous_row` for the following row (``lead``).

    Rows are scanned from the last to the first, since a window frame that starts at the
    partition's edge grows by one row at a time.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in carry_cols])
    order = [F.col(c).desc() for c in order_cols]
    marked = carry(df, keys, order, -bucket, packed, "_next", how="min")
    cols = [F.col(f"_next.{c}").alias(f"{prefix}{c}") for c in carry_cols]
    return marked.select("*", *cols, F.col("_next").isNotNull().alias(f"{prefix}exists")).drop("_next")


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    flag: str,
    bucket: Column,
) -> DataFrame:
    """Rows with ``flag`` true, each tagged ``_run``: the order position of the last row
    before it with ``flag`` false (NULL before the first). Consecutive true rows share a
    tag, so grouping by ``(keys, _run)`` gives the maximal runs (gaps and islands)."""
    breaker = F.when(~F.col(flag), F.struct(*[F.col(c) for c in order_cols]))
    order = [F.col(c) for c in order_cols]
    tagged = carry(df, keys, order, bucket, breaker, "_run", how="max", include_current=True)
    return tagged.filter(F.col(flag))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    weight: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the key's rows up to and including each row
    in ``order``, with ``bucket`` non-decreasing in that order."""
    staged = df.withColumn("_bkt", bucket).withColumn("_w", weight)
    local = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_local", F.sum("_w").over(local))
    per_bucket = staged.groupBy(*keys, "_bkt").agg(F.sum("_w").alias("_n"))
    across = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(across), F.lit(0))).drop("_n")
    joined = staged.join(offsets, [*keys, "_bkt"], "left")
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("long")).drop("_bkt", "_w", "_local", "_offset")


def rank_lookup(points: DataFrame, probes: DataFrame, value: str, strict: bool, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """For each probe ``(probe_id, value)``, the number of points with ``value`` below it
    (``strict``) or at most it. Points and probes are merged into one time-bucketed
    running sum, so no task sees more than one bucket of rows."""
    tagged = points.select(F.col(value).alias("_v"), F.lit(1).alias("_pt"), F.lit(None).cast("long").alias("probe_id"))
    asks = probes.select(F.col(value).alias("_v"), F.lit(0).alias("_pt"), "probe_id")
    both = tagged.unionByName(asks).withColumn("_all", F.lit(0))
    # At equal values a strict probe sorts before the points, an inclusive one after them.
    tie = F.col("_pt") if strict else -F.col("_pt")
    summed = running_sum(both, ["_all"], [F.col("_v"), tie], time_bucket(F.col("_v"), bucket_seconds), F.col("_pt"), "_n")
    return summed.filter(F.col("_pt") == 0).select("probe_id", F.col("_n").alias("rank"))
