"""Request-quota, cooldown and key-usage audits over the attempt log.

The fetching client paced itself with a blocking limiter; here its rules are checked on
the landed log. An API key is a very coarse partition key (a handful of keys carry the
whole log), so no window here is partitioned by key alone:

* The trailing-window count cuts each key's time line into buckets one window wide. An
  attempt's window ``(t - W, t]`` then touches only its own bucket and the previous one,
  so each ``(key, bucket)`` partition gets its own rows plus a copy of the previous
  bucket's rows, and the count is exact with integer microseconds, for any ``W`` per key.
* Carried deadlines and episode boundaries use the bucketed scans of :mod:`ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.functions.columns import decimal_integer, finite_decimal, header_value
from snapshot_ledger.operators.ordered import DAY_SECONDS, carry, rank_lookup, running_count, running_sum, runs, time_bucket
from snapshot_ledger.operators.responses import REQUEST, resolve_requests, retry_delay, with_status_class

DEFAULT_MAX_REQUESTS = 600
DEFAULT_WINDOW_SECONDS = 300.0
DEFAULT_SAFETY_MARGIN = 1
ORDER = ["requested_at", "attempt_id"]
# Counts over the whole log, all keys together, are cut finer than those of one key.
MINUTE_SECONDS = 60


def trailing_window_count(attempts: DataFrame, window_us: Column) -> DataFrame:
    """Add ``window_count``: attempts of the same key at or before each attempt in
    ``(requested_at, attempt_id)`` order with ``requested_at`` in ``(t - W, t]``.

    ``window_us`` is the window in whole microseconds (a column, so it may differ per
    key). With ``q = t div W`` and ``r = t mod W``, rows of bucket ``q - 1`` fall in the
    window exactly when their remainder exceeds ``r``; earlier buckets never do.
    """
    ts = F.unix_micros("requested_at")
    staged = attempts.withColumn("_w", window_us.cast("long")).withColumn("_ts", ts)
    staged = staged.withColumn("_r", F.pmod(F.col("_ts"), F.col("_w"))).withColumn(
        "_q", ((F.col("_ts") - F.col("_r")) / F.col("_w")).cast("long")
    )
    own = staged.select("*", F.lit(1).alias("_own"))
    context = staged.select(
        "api_key_id", "_w", (F.col("_q") + 1).alias("_q"), "_r", "_ts", "attempt_id", F.lit(0).alias("_own")
    )
    both = own.unionByName(context, allowMissingColumns=True)
    part = Window.partitionBy("api_key_id", "_w", "_q")
    in_bucket = F.sum("_own").over(part.orderBy("_ts", "attempt_id").rowsBetween(Window.unboundedPreceding, 0))
    from_previous = F.sum(1 - F.col("_own")).over(
        part.orderBy(F.desc("_r"), F.desc("_own")).rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = both.withColumn("window_count", (in_bucket + from_previous).cast("long")).filter(F.col("_own") == 1)
    return counted.drop("_w", "_ts", "_r", "_q", "_own")


def quota_window(
    attempts: DataFrame,
    max_requests: int = DEFAULT_MAX_REQUESTS,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
) -> DataFrame:
    """Trailing-window load per attempt: ``attempt_id, api_key_id, requested_at,
    window_count, over_quota``."""
    window_us = F.lit(int(round(window_seconds * 1_000_000)))
    counted = trailing_window_count(attempts.select("attempt_id", "api_key_id", "requested_at"), window_us)
    return counted.select(
        "attempt_id", "api_key_id", "requested_at", "window_count", (F.col("window_count") > max_requests).alias("over_quota")
    )


def quota_window_configured(attempts: DataFrame, api_keys: DataFrame) -> DataFrame:
    """As :func:`quota_window` with each key's configured limit and window (defaults for
    keys not configured). ``api_keys`` is a settings table of one row per key; the join
    is left to the planner, which broadcasts it when its measured size is small."""
    settings = api_keys.select("api_key_id", "max_requests", "window_seconds")
    joined = attempts.select("attempt_id", "api_key_id", "requested_at").join(settings, "api_key_id", "left")
    joined = joined.withColumn("max_requests", F.coalesce("max_requests", F.lit(DEFAULT_MAX_REQUESTS))).withColumn(
        "window_seconds", F.coalesce("window_seconds", F.lit(DEFAULT_WINDOW_SECONDS))
    )
    window_us = F.round(F.col("window_seconds") * 1_000_000)
    counted = trailing_window_count(joined, window_us)
    return counted.select(
        "attempt_id",
        "api_key_id",
        "requested_at",
        "max_requests",
        "window_seconds",
        "window_count",
        (F.col("window_count") > F.col("max_requests")).alias("over_quota"),
    )


# The last second that a timestamp can hold everywhere (end of the year 9999).
LAST_SECOND = 253_402_300_799


def cooldown_audit(
    attempts: DataFrame, safety_margin: int = DEFAULT_SAFETY_MARGIN, bucket_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Server-imposed cooldowns carried forward per key: ``attempt_id, api_key_id,
    requested_at, cooldown_until, in_cooldown``.

    An attempt sets a deadline at ``x-ratelimit-reset`` when both rate headers parse,
    the remaining count is at most ``safety_margin`` and the reset lies after its
    response; error responses count. A reset beyond the year 9999 counts as its end. Each attempt sees the furthest deadline set by
    strictly earlier attempts of its key, so a later header never shortens it.
    """
    remain = decimal_integer(header_value(F.col("headers"), "x-ratelimit-remain"))
    reset = finite_decimal(header_value(F.col("headers"), "x-ratelimit-reset"))
    within = F.greatest(F.least(reset, F.lit(LAST_SECOND)), F.lit(0))
    reset_ts = F.timestamp_micros(F.round(within * 1_000_000).cast("long"))
    deadline = F.when(
        remain.isNotNull() & reset.isNotNull() & (remain <= safety_margin) & (reset_ts > F.col("responded_at")), reset_ts
    )
    rows = attempts.select("attempt_id", "api_key_id", "requested_at", deadline.alias("_deadline"))
    carried = carry(
        rows,
        ["api_key_id"],
        [F.col(c) for c in ORDER],
        time_bucket(F.col("requested_at"), bucket_seconds),
        F.col("_deadline"),
        "cooldown_until",
    )
    return carried.select(
        "attempt_id",
        "api_key_id",
        "requested_at",
        "cooldown_until",
        F.coalesce(F.col("requested_at") < F.col("cooldown_until"), F.lit(False)).alias("in_cooldown"),
    )


def _episodes(flagged: DataFrame, flag: str, bucket_seconds: int) -> DataFrame:
    tagged = runs(flagged, ["api_key_id"], ORDER, flag, time_bucket(F.col("requested_at"), bucket_seconds))
    return tagged.groupBy("api_key_id", "_run")


def quota_violation_episodes(quota: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Maximal runs of consecutive over-quota attempts per key: ``api_key_id,
    first_attempt_id, started_at, ended_at, attempts, peak_count``."""
    grouped = _episodes(quota, "over_quota", bucket_seconds).agg(
        F.min(F.struct(*ORDER)).alias("_first"),
        F.max("requested_at").alias("ended_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("window_count").alias("peak_count"),
    )
    return grouped.select(
        "api_key_id",
        F.col("_first.attempt_id").alias("first_attempt_id"),
        F.col("_first.requested_at").alias("started_at"),
        "ended_at",
        "attempts",
        "peak_count",
    )


def cooldown_episodes(cooldowns: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Maximal runs of consecutive attempts sent during a cooldown per key:
    ``api_key_id, first_attempt_id, started_at, ended_at, attempts, cooldown_until``."""
    grouped = _episodes(cooldowns, "in_cooldown", bucket_seconds).agg(
        F.min(F.struct(*ORDER)).alias("_first"),
        F.max("requested_at").alias("ended_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("cooldown_until").alias("cooldown_until"),
    )
    return grouped.select(
        "api_key_id",
        F.col("_first.attempt_id").alias("first_attempt_id"),
        F.col("_first.requested_at").alias("started_at"),
        "ended_at",
        "attempts",
        "cooldown_until",
    )


def api_key_daily_usage(attempts: DataFrame, quota: DataFrame) -> DataFrame:
    """Daily use of each key: attempts, requests, throttling, errors and peak quota load."""
    status = F.col("http_status")
    joined = attempts.select("attempt_id", "api_key_id", "requested_at", "batch_id", "company_number", "http_status").join(
        quota.select("attempt_id", "window_count", "over_quota"), "attempt_id"
    )
    return joined.groupBy("api_key_id", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("batch_id", "company_number").alias("requests"),
        F.count_if(status == 429).alias("throttled"),
        F.count_if(status >= 500).alias("server_errors"),
        F.count_if(status.isNull()).alias("transport"),
        F.max("window_count").alias("peak_window_count"),
        F.count_if(F.col("over_quota")).alias("over_quota"),
    )


def api_key_lifecycle_violations(attempts: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Attempts with an unknown key, before the key existed, or at or after its revocation."""
    keys = api_keys.select("api_key_id", "created_at", "revoked_at", F.lit(True).alias("_known"))
    joined = attempts.select("attempt_id", "api_key_id", "requested_at").join(keys, "api_key_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_key")
        .when(F.col("requested_at") < F.col("created_at"), "before_created")
        .when(F.col("revoked_at").isNotNull() & (F.col("requested_at") >= F.col("revoked_at")), "after_revoked")
    )
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "attempt_id", "api_key_id", "requested_at", "reason"
    )


def request_wait_budget(attempts: DataFrame, max_attempts: int = 5) -> DataFrame:
    """Per request, the wait the retry rule owed before its deciding attempt against the
    time actually taken: ``batch_id, company_number, waits, wait_low, wait_high,
    elapsed_seconds, underwaited``."""
    narrow = attempts.select(*REQUEST, "attempt_id", "attempt_no", "http_status", "requested_at")
    decided = resolve_requests(narrow, max_attempts).select(
        *REQUEST, F.col("attempt_no").alias("_dno"), F.col("attempt_id").alias("_did"), F.col("requested_at").alias("_dat")
    )
    delays = retry_delay(attempts.select("attempt_id", "attempt_no", "http_status", "headers"), max_attempts).select(
        "attempt_id", "delay_low", "delay_high"
    )
    considered = with_status_class(narrow).filter(F.col("attempt_no") <= max_attempts).join(decided, REQUEST)
    considered = considered.filter(F.col("attempt_no") <= F.col("_dno")).join(delays, "attempt_id", "left")
    before = F.col("attempt_no") < F.col("_dno")
    owed = before & F.col("delay_low").isNotNull()
    per_request = considered.groupBy(*REQUEST).agg(
        F.count_if(owed).alias("waits"),
        F.coalesce(F.sum(F.when(owed, F.col("delay_low"))), F.lit(0.0)).alias("wait_low"),
        F.coalesce(F.sum(F.when(owed, F.col("delay_high"))), F.lit(0.0)).alias("wait_high"),
        F.min("requested_at").alias("_first_at"),
        F.first("_dat").alias("_dat"),
    )
    elapsed = (F.unix_micros("_dat") - F.unix_micros("_first_at")) / 1_000_000
    return per_request.select(
        *REQUEST,
        "waits",
        "wait_low",
        "wait_high",
        elapsed.alias("elapsed_seconds"),
        (elapsed < F.col("wait_low")).alias("underwaited"),
    )


def attempt_audit(attempts: DataFrame, max_attempts: int = 5) -> DataFrame:
    """One audit row per attempt combining class, quota, cooldown and owed delay."""
    classes = with_status_class(attempts.select("attempt_id", "http_status")).select("attempt_id", "status_class")
    quota = quota_window(attempts).select("attempt_id", "api_key_id", "requested_at", "window_count", "over_quota")
    cool = cooldown_audit(attempts).select("attempt_id", "cooldown_until", "in_cooldown")
    delays = retry_delay(attempts, max_attempts).select("attempt_id", "delay_low", "delay_high")
    return (
        quota.join(classes, "attempt_id")
        .join(cool, "attempt_id")
        .join(delays, "attempt_id", "left")
        .select(
            "attempt_id",
            "api_key_id",
            "requested_at",
            "status_class",
            "window_count",
            "over_quota",
            "cooldown_until",
            "in_cooldown",
            "delay_low",
            "delay_high",
        )
    )


def response_latency_daily(attempts: DataFrame, latency_bucket_ms: float = 100.0) -> DataFrame:
    """Exact nearest-rank daily latency percentiles per key (milliseconds).

    A percentile p is the smallest latency ``L`` of the group with at least
    ``ceil(p * n)`` latencies at most ``L``. Latencies are first counted per distinct
    value (a partial aggregate), then cumulated per ``(key, day)`` in latency order with
    a bucketed running sum, so even a key-day holding most of the log is spread over
    many tasks; each percentile is then the least value whose cumulative count reaches
    its target, one more aggregation.
    """
    lat_us = F.unix_micros("responded_at") - F.unix_micros("requested_at")
    rows = attempts.filter(F.col("responded_at").isNotNull()).select(
        "api_key_id", F.to_date("requested_at").alias("day"), lat_us.alias("us"), (lat_us / 1000.0).alias("ms")
    )
    group = ["api_key_id", "day"]
    # The mean is taken over whole microseconds, so it does not depend on summation order.
    stats = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("responses"),
        (F.sum("us") / F.count(F.lit(1)) / 1000.0).alias("mean_ms"),
        F.max("ms").alias("max_ms"),
    )
    values = rows.groupBy(*group, "ms").agg(F.count(F.lit(1)).alias("_n"))
    cumulated = running_sum(
        values, group, [F.col("ms")], F.floor(F.col("ms") / latency_bucket_ms).cast("long"), F.col("_n"), "_cum"
    )
    with_n = cumulated.join(stats.select(*group, "responses"), group)
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.lit(p) * F.col("responses")), F.col("ms"))).alias(name)
        for p, name in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]
    ]
    percentiles = with_n.groupBy(*group).agg(*picks)
    return stats.join(percentiles, group).select(
        "api_key_id", "day", "responses", "mean_ms", "p50_ms", "p95_ms", "p99_ms", "max_ms"
    )


def late_landings(attempts: DataFrame, max_lag: str, bucket_seconds: int = MINUTE_SECONDS) -> DataFrame:
    """Attempts whose log line landed more than ``max_lag`` after the response (or the
    request, when no response came), with ``behind``: distinct attempts requested later
    that landed earlier.

    ``behind`` is a two-dimensional count computed without forming pairs. With ``r`` the
    request time and ``l`` the landing time of the late attempt ``i``:

        behind_i = #{l_j < l_i} - #{r_j <= r_i} + #{r_j <= r_i and l_j >= l_i}

    (inclusion-exclusion). The first two terms are rank lookups in one sorted pass each.
    The last counts attempts whose whole span encloses ``i``'s; such an attempt is at
    least as late as ``i``, so only the few attempts with ``l - r`` at least the smallest
    late span take part, and their count is a Fenwick-style decomposition: each enclosing
    candidate is placed in one block per level of the request-order ranks, each query
    asks the ``O(log n)`` blocks covering its prefix, and each block answers by a running
    count ordered by landing time.
    """
    base = attempts.select("attempt_id", "batch_id", "company_number", "requested_at", "responded_at", "landed_at")
    ref = F.coalesce("responded_at", "requested_at")
    late = base.filter(F.col("landed_at") - ref > F.expr(f"INTERVAL {max_lag}")).withColumn(
        "lag_seconds", (F.unix_micros("landed_at") - F.unix_micros(ref)) / 1_000_000
    )
    late = late.checkpoint(eager=True)
    result = late.select("attempt_id", "batch_id", "company_number", "requested_at", "landed_at", "lag_seconds")
    if late.limit(1).count() == 0:
        return result.withColumn("behind", F.lit(0).cast("long"))
    probes = late.select(F.col("attempt_id").alias("probe_id"), "requested_at", "landed_at")
    landed_before = rank_lookup(base, probes, "landed_at", strict=True, bucket_seconds=bucket_seconds)
    requested_by = rank_lookup(base, probes, "requested_at", strict=False, bucket_seconds=bucket_seconds)
    enclosing = _enclosing_counts(base, late, bucket_seconds)
    counts = (
        landed_before.withColumnRenamed("rank", "_lb")
        .join(requested_by.withColumnRenamed("rank", "_rb"), "probe_id")
        .join(enclosing, "probe_id", "left")
        .select(
            F.col("probe_id").alias("attempt_id"),
            (F.col("_lb") - F.col("_rb") + F.coalesce("_enc", F.lit(0))).cast("long").alias("behind"),
        )
    )
    return result.join(counts, "attempt_id")


def _enclosing_counts(base: DataFrame, late: DataFrame, bucket_seconds: int) -> DataFrame:
    """``#{j: r_j <= r_i and l_j >= l_i}`` for every late attempt ``i``."""
    span = F.unix_micros("landed_at") - F.unix_micros("requested_at")
    shortest = late.agg(F.min(span)).first()[0]
    cand = base.filter(span >= shortest).select("attempt_id", "requested_at", "landed_at").withColumn("_all", F.lit(0))
    cand = running_count(cand, ["_all"], [F.col("requested_at"), F.col("attempt_id")], time_bucket(F.col("requested_at"), bucket_seconds), "rank")
    # Ties on request time: a query's prefix reaches the last candidate at its request time.
    upto = cand.groupBy("requested_at").agg(F.max("rank").alias("upto"))
    cand = cand.checkpoint(eager=True)
    size = cand.count()
    levels = max(1, size.bit_length())
    queries = cand.join(late.select("attempt_id"), "attempt_id", "left_semi").join(upto, "requested_at")
    level_list = F.array(*[F.lit(lv) for lv in range(levels + 1)])
    point_rows = cand.select(
        F.explode(level_list).alias("level"), "rank", "landed_at"
    ).select(
        "level",
        (F.expr("shiftright(rank - 1, level)") + 1).alias("block"),
        "landed_at",
        F.lit(1).alias("_pt"),
        F.lit(None).cast("long").alias("probe_id"),
    )
    query_rows = queries.select(
        F.col("attempt_id").alias("probe_id"), "landed_at", "upto", F.explode(level_list).alias("level")
    ).filter(F.expr("shiftright(upto, level) % 2 = 1")).select(
        "level", F.expr("shiftright(upto, level)").alias("block"), "landed_at", F.lit(0).alias("_pt"), "probe_id"
    )
    both = point_rows.unionByName(query_rows)
    # Points at or after the query's landing time: order by landing time descending, points
    # before probes at equal times, and count the points seen so far.
    # The upper levels' blocks hold much of all candidates, so they are cut by landing time.
    order = [F.desc("landed_at"), F.desc("_pt")]
    buckets = -time_bucket(F.col("landed_at"), bucket_seconds)
    counted = running_sum(both, ["level", "block"], order, buckets, F.col("_pt"), "_seen").filter(F.col("_pt") == 0)
    return counted.groupBy("probe_id").agg(F.sum("_seen").alias("_enc"))


def duplicate_log_lines(raw_attempts: DataFrame) -> DataFrame:
    """Attempt ids that landed in two or more log lines, and whether the copies agree in
    every column (NULLs equal, headers element by element).

    Only ``attempt_id`` and two independent 64-bit and 32-bit row hashes (plus the
    column null pattern) cross the network, never the bodies.
    """
    # Spark's hashes skip NULLs inside arrays, so arrays are hashed as JSON text with them.
    cols = [
        F.to_json(c.name, {"ignoreNullFields": "false"}) if isinstance(c.dataType, T.ArrayType) else F.col(c.name)
        for c in raw_attempts.schema
    ]
    nulls = F.array(*[c.isNull() for c in cols])
    fingerprint = F.struct(F.xxhash64(*cols, nulls).alias("h1"), F.hash(*cols, nulls).alias("h2"))
    rows = raw_attempts.select("attempt_id", fingerprint.alias("fp"))
    return (
        rows.groupBy("attempt_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("fp").alias("_variants"))
        .filter(F.col("copies") > 1)
        .select("attempt_id", "copies", (F.col("_variants") == 1).alias("identical"))
    )
