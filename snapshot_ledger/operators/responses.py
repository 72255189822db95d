"""HTTP attempt log: status classes, retry resolution, owed waits and the key lookup.

The fetching client retried inside its HTTP call; here the retry rule is applied to the
landed attempt log, one request ``(batch_id, company_number)`` at a time. Requests are
small groups (a handful of attempts), so windows partitioned by request never concentrate
a hot company: its rows are spread over the runs that requested it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_ledger.functions.columns import finite_decimal, header_value

DEFAULT_MAX_ATTEMPTS = 5
REQUEST = ["batch_id", "company_number"]


def status_class(status: Column) -> Column:
    """The client's error class for an HTTP status (NULL status = transport failure)."""
    return (
        F.when(status.isNull(), "transport")
        .when(status == 404, "not_found")
        .when(status == 401, "auth_error")
        .when((status == 429) | (status >= 500), "retriable")
        .when(status >= 400, "api_error")
        .otherwise("pass")
    )


def with_status_class(attempts: DataFrame) -> DataFrame:
    """Add ``status_class`` and ``is_retriable`` (transport failures and retriable statuses)."""
    cls = status_class(F.col("http_status"))
    return attempts.withColumn("status_class", cls).withColumn(
        "is_retriable", F.col("status_class").isin("transport", "retriable")
    )


def status_classify(attempts: DataFrame) -> DataFrame:
    """One row per distinct attempt with its status class and whether it is retried."""
    return with_status_class(attempts).select(
        "attempt_id", "batch_id", "company_number", "attempt_no", "http_status", "status_class", "is_retriable"
    )


def resolve_requests(attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Each request's deciding attempt, with every column of that attempt kept.

    Among attempts with ``attempt_no <= max_attempts`` the deciding one is the lowest
    non-retriable ``(attempt_no, attempt_id)``; when all are retriable, the highest
    ``attempt_no`` (smallest ``attempt_id`` on ties). ``attempts`` counts considered
    attempts up to the deciding ``attempt_no``; ``final`` is false only for a retriable
    deciding attempt below the limit (the run stopped mid-retry).
    """
    classified = with_status_class(attempts).filter(F.col("attempt_no") <= max_attempts)
    req = Window.partitionBy(*REQUEST)
    first_final = F.min(F.when(~F.col("is_retriable"), F.struct("attempt_no", "attempt_id"))).over(req)
    last_any = F.max(F.struct(F.col("attempt_no"), (-F.col("attempt_id")).alias("neg_id"))).over(req)
    deciding = F.coalesce(
        first_final,
        F.struct(last_any["attempt_no"].alias("attempt_no"), (-last_any["neg_id"]).alias("attempt_id")),
    )
    marked = classified.withColumn("_deciding", deciding).withColumn(
        "attempts",
        F.count(F.when(F.col("attempt_no") <= F.col("_deciding.attempt_no"), 1)).over(req),
    )
    chosen = marked.filter(F.col("attempt_id") == F.col("_deciding.attempt_id")).drop("_deciding")
    return chosen.withColumn(
        "final", ~(F.col("is_retriable") & (F.col("attempt_no") < max_attempts))
    )


def retry_resolve(attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Deciding attempt per request: ``batch_id, company_number, attempt_id, attempt_no,
    http_status, status_class, attempts, final``."""
    return resolve_requests(attempts, max_attempts).select(
        "batch_id", "company_number", "attempt_id", "attempt_no", "http_status", "status_class", "attempts", "final"
    )


def retry_delay(attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """The wait owed after each retriable attempt below the limit.

    A numeric ``Retry-After`` on a 429 or 5xx wins, uncapped and floored at 0; otherwise
    the bounds of capped exponential backoff after attempt n: ``[min(2^(n-1), 30),
    min(2^(n-1) + 1, 30)]`` seconds (the jitter is reported as an interval, not drawn).
    """
    retried = with_status_class(attempts).filter(
        F.col("is_retriable") & (F.col("attempt_no") < max_attempts)
    )
    status = F.col("http_status")
    retry_after = F.when(
        (status == 429) | (status >= 500), finite_decimal(header_value(F.col("headers"), "retry-after"))
    )
    backoff = F.pow(F.lit(2.0), F.col("attempt_no") - 1)
    return (
        retried.withColumn("retry_after", retry_after)
        .withColumn(
            "delay_low",
            F.when(F.col("retry_after").isNotNull(), F.greatest("retry_after", F.lit(0.0))).otherwise(
                F.least(backoff, F.lit(30.0))
            ),
        )
        .withColumn(
            "delay_high",
            F.when(F.col("retry_after").isNotNull(), F.greatest("retry_after", F.lit(0.0))).otherwise(
                F.least(backoff + 1, F.lit(30.0))
            ),
        )
        .select("attempt_id", "attempt_no", "http_status", "retry_after", "delay_low", "delay_high")
    )


def profile_lookup(keys: DataFrame, attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Attach each key line's deciding response; keys never fetched keep NULL response columns.

    ``keys`` is ``key_list_scan`` output; ``attempts`` distinct attempts with at least
    the request columns, ``attempt_no``, ``http_status``, ``url`` and ``body``. Two
    listings of one key in a batch share one response. The deciding attempts are unique
    per request, so the left join never multiplies key lines.
    """
    return keys.join(decided_responses(attempts, max_attempts).hint("merge"), REQUEST, "left")


def decided_responses(attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Deciding attempt of every request with its body.

    The retry rule runs on narrow columns only; bodies are joined back by ``attempt_id``
    afterwards, so the heavy column crosses the network once (in the copy removal that
    already partitions it by ``attempt_id``) and never through the request window. They are
    never broadcast: compressed bodies look small, and are many times larger in memory.
    """
    narrow = attempts.select(*REQUEST, "attempt_id", "attempt_no", "http_status", "url")
    decided = resolve_requests(narrow, max_attempts).select(
        *REQUEST, "attempt_id", "attempt_no", "http_status", "url", "status_class", "final"
    )
    bodies = attempts.select("attempt_id", "body")
    return decided.join(bodies.hint("merge"), "attempt_id", "left")
