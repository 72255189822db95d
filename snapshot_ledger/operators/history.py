"""Reads over the snapshot log: versions, latest rows, status changes and field drift.

The log is an irregular time series per company. Per-company order-dependent reads (lag,
lead, version rank) use the bucketed scans in :mod:`ordered`, so a company holding a large
share of the log is still spread over many tasks; "newest row" reads are aggregations
(``max_by``), which combine map-side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_ledger.functions.columns import json_kind, json_string, strict_iso_date
from snapshot_ledger.functions.json_text import comparable_fields
from snapshot_ledger.operators.documents import profile_violations, with_value
from snapshot_ledger.operators.ordered import DAY_SECONDS, next_row, previous_row, running_count, time_bucket

COMPANY = ["company_number"]


def with_doc(snapshots: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_doc``: the payload as a VARIANT, read with the loader's JSON rules (NULL if unreadable)."""
    return with_value(snapshots, payload, "_json").withColumn("_doc", F.col("_json.value")).drop("_json")


def with_status(snapshots: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``status``: the payload's top-level ``company_status`` when a JSON string."""
    return with_doc(snapshots, payload).withColumn(
        "status", json_string(F.col("_doc"), "$.company_status")
    ).drop("_doc")


def decoded_once(rows: DataFrame) -> DataFrame:
    """Materialise narrow decoded rows before an ordered scan.

    The bucketed scans read their input twice (rows and per-bucket summaries); cutting
    the lineage here keeps the JSON decode upstream to one pass over the payloads. The
    checkpoint lands in the shared folder named by ``spark.checkpoint.dir``.
    """
    from snapshot_ledger.session import checkpoint_root

    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def snapshot_count(snapshots: DataFrame) -> DataFrame:
    """Stored versions per company (exact text): ``company_number, versions``."""
    return snapshots.groupBy("company_number").agg(F.count(F.lit(1)).alias("versions"))


def latest_rows(snapshots: DataFrame, columns: Iterable[str], order: Iterable[str] = ("fetched_at", "id")) -> DataFrame:
    """The newest row per company by ``order`` (descending), keeping ``columns``."""
    cols = list(dict.fromkeys(["company_number", *columns]))
    pick = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return snapshots.groupBy("company_number").agg(pick.alias("_r")).select("_r.*")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Newest stored row of each company: ``id, company_number, fetched_at, payload, payload_hash``."""
    return latest_rows(snapshots, ["id", "fetched_at", "payload", "payload_hash"]).select(
        "id", "company_number", "fetched_at", "payload", "payload_hash"
    )


def snapshot_history(
    snapshots: DataFrame,
    keys: Iterable[str] | DataFrame | None = None,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Stored versions of the given companies (all when ``keys`` is None), newest first.

    ``keys`` is a collection of company numbers or a DataFrame with a ``company_number``
    column (semi-joined, so a long list never passes through the driver).
    """
    rows = snapshots
    if isinstance(keys, DataFrame):
        rows = rows.join(keys.select("company_number").distinct(), "company_number", "left_semi")
    elif keys is not None:
        rows = rows.filter(F.col("company_number").isin(list(keys)))
    ranked = running_count(
        rows,
        COMPANY,
        [F.desc("fetched_at"), F.desc("id")],
        -time_bucket(F.col("fetched_at"), bucket_seconds),
        "version_rank",
    )
    return ranked.select("id", "company_number", "fetched_at", "payload", "payload_hash", F.col("version_rank").cast("int"))


def status_changes(snapshots: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Rows where a company's status changed (the first observation counts):
    ``company_number, id, fetched_at, previous_status, status, is_first``."""
    rows = decoded_once(with_status(snapshots.select("id", "company_number", "fetched_at", "payload")).drop("payload"))
    marked = previous_row(rows, COMPANY, ["fetched_at", "id"], ["status"], time_bucket(F.col("fetched_at"), bucket_seconds))
    changed = marked.filter(~F.col("prev_exists") | ~F.col("status").eqNullSafe(F.col("prev_status")))
    return changed.select(
        "company_number",
        "id",
        "fetched_at",
        F.col("prev_status").alias("previous_status"),
        "status",
        (~F.col("prev_exists")).alias("is_first"),
    )


def status_timeline(changes: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Validity interval of each status change: ``company_number, status, valid_from,
    valid_to, change_id`` (``valid_to`` NULL for the current status)."""
    nxt = next_row(changes, COMPANY, ["fetched_at", "id"], ["fetched_at"], time_bucket(F.col("fetched_at"), bucket_seconds))
    return nxt.select(
        "company_number",
        "status",
        F.col("fetched_at").alias("valid_from"),
        F.col("next_fetched_at").alias("valid_to"),
        F.col("id").alias("change_id"),
    )


def status_as_of(snapshots: DataFrame, at) -> DataFrame:
    """Each company's status as the log knew it at instant ``at``: ``company_number,
    snapshot_id, fetched_at, status``."""
    known = snapshots.filter(F.col("fetched_at") <= F.lit(at).cast("timestamp"))
    latest = latest_rows(known, ["id", "fetched_at", "payload"])
    return with_status(latest).select(
        "company_number", F.col("id").alias("snapshot_id"), "fetched_at", "status"
    )


def status_transition_counts(changes: DataFrame) -> DataFrame:
    """How often each status turned into each other: ``previous_status, status,
    transitions, companies``."""
    return (
        changes.filter(~F.col("is_first"))
        .groupBy("previous_status", "status")
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("company_number").alias("companies"))
    )


def status_daily_counts(timeline: DataFrame, first_day, last_day) -> DataFrame:
    """Companies per status at the end of every day from ``first_day`` to ``last_day``.

    A status interval ``[valid_from, valid_to)`` holds at the end of the days
    ``date(valid_from) .. date(valid_to) - 1``. Intervals become +1/-1 deltas per
    ``(status, day)``, pre-aggregated, then summed along the days of each status: the
    work after the first aggregation is proportional to statuses x days, not companies.
    """
    start = F.to_date("valid_from")
    end = F.coalesce(F.date_sub(F.to_date("valid_to"), 1), F.lit(last_day).cast("date"))
    spans = timeline.select("status", start.alias("d0"), end.alias("d1")).filter(F.col("d0") <= F.col("d1"))
    deltas = spans.select("status", F.col("d0").alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.select("status", F.date_add("d1", 1).alias("day"), F.lit(-1).alias("delta"))
    )
    per_day = deltas.groupBy("status", "day").agg(F.sum("delta").alias("delta"))
    along = Window.partitionBy("status").orderBy("day")
    levels = per_day.withColumn("companies", F.sum("delta").over(along)).withColumn(
        "next_day", F.lead("day").over(along)
    )
    upper = F.least(F.coalesce(F.date_sub("next_day", 1), F.lit(last_day).cast("date")), F.lit(last_day).cast("date"))
    lower = F.greatest(F.col("day"), F.lit(first_day).cast("date"))
    filled = levels.filter((F.col("companies") > 0) & (lower <= upper)).select(
        F.explode(F.sequence(lower, upper)).alias("day"), "status", F.col("companies").cast("bigint")
    )
    return filled.select("day", "status", "companies")


def snapshot_field_changes(snapshots: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Top-level fields that changed between consecutive versions of each company:
    ``company_number, id, previous_id, fetched_at, field, change``."""
    rows = snapshots.select("id", "company_number", "fetched_at", "payload")
    linked = previous_row(
        rows.drop("payload"), COMPANY, ["fetched_at", "id"], ["id"], time_bucket(F.col("fetched_at"), bucket_seconds)
    ).filter(F.col("prev_exists"))
    texts = decoded_once(rows.select("id", comparable_fields(F.col("payload")).alias("fields")))
    now = linked.join(texts, "id")
    before = texts.select(F.col("id").alias("prev_id"), F.col("fields").alias("prev_fields"))
    pairs = now.join(before, "prev_id")
    cur = F.coalesce(F.col("fields"), F.create_map().cast("map<string,string>"))
    old = F.coalesce(F.col("prev_fields"), F.create_map().cast("map<string,string>"))
    keys = F.array_union(F.map_keys(cur), F.map_keys(old))
    exploded = pairs.select(
        "company_number", "id", "prev_id", "fetched_at", cur.alias("cur"), old.alias("old"), F.explode(keys).alias("field")
    )
    a = F.col("cur")[F.col("field")]
    b = F.col("old")[F.col("field")]
    change = (
        F.when(b.isNull() & a.isNotNull(), "added")
        .when(a.isNull() & b.isNotNull(), "removed")
        .when(a != b, "changed")
    )
    return exploded.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "company_number", "id", F.col("prev_id").alias("previous_id"), "fetched_at", "field", "change"
    )


def payload_field_coverage(snapshots: DataFrame) -> DataFrame:
    """Monthly presence of each top-level field: ``month, field, payloads, present, null_valued``."""
    rows = snapshots.select(F.trunc("fetched_at", "month").alias("month"), comparable_fields(F.col("payload")).alias("fields"))
    totals = rows.groupBy("month").agg(F.count(F.lit(1)).alias("payloads"))
    fields = rows.select("month", F.explode("fields").alias("field", "text"))
    counts = fields.groupBy("month", "field").agg(
        F.count_if(F.col("text") != "null").alias("present"),
        F.count_if(F.col("text") == "null").alias("null_valued"),
    )
    return counts.join(totals, "month").select("month", "field", "payloads", "present", "null_valued")


def latest_sic_codes(snapshots: DataFrame) -> DataFrame:
    """Industry codes of each company's newest profile, one row per array element:
    ``company_number, position, sic_code`` (non-string elements give NULL codes)."""
    latest = latest_rows(snapshots, ["id", "fetched_at", "payload"])
    codes = F.try_variant_get("_doc", "$.sic_codes", "array<variant>")
    exploded = with_doc(latest).select("company_number", F.posexplode(codes).alias("position", "code"))
    return exploded.select(
        "company_number",
        F.col("position").cast("int"),
        F.when(F.schema_of_variant("code") == "STRING", F.try_variant_get("code", "$", "string")).alias("sic_code"),
    )


def profile_staging(snapshots: DataFrame) -> DataFrame:
    """Typed view of each company's newest stored profile."""
    latest = latest_rows(snapshots, ["id", "fetched_at", "payload"])
    doc = F.col("_doc")
    staged = with_doc(latest)
    sic = F.try_variant_get(doc, "$.sic_codes", "array<variant>")
    return staged.select(
        "company_number",
        F.col("id").alias("snapshot_id"),
        "fetched_at",
        json_string(doc, "$.company_name").alias("company_name"),
        json_string(doc, "$.company_status").alias("company_status"),
        json_string(doc, "$.type").alias("company_type"),
        json_string(doc, "$.jurisdiction").alias("jurisdiction"),
        json_string(doc, "$.registered_office_address.locality").alias("locality"),
        json_string(doc, "$.registered_office_address.postal_code").alias("postal_code"),
        F.when(json_kind(doc, "$.date_of_creation") == "STRING", strict_iso_date(json_string(doc, "$.date_of_creation"))).alias(
            "date_of_creation"
        ),
        F.coalesce(F.size(sic), F.lit(0)).cast("int").alias("sic_code_count"),
        F.coalesce(F.size(profile_violations(doc)) == 0, F.lit(False)).alias("contract_ok"),
    )


def company_freshness(snapshots: DataFrame, projected: DataFrame, as_of, max_age: str) -> DataFrame:
    """Last stored and last successful fetch per company, and whether the newer is older
    than ``as_of - max_age`` (``max_age`` an interval literal such as ``'30 days'``)."""
    stored = snapshots.groupBy("company_number").agg(F.max("fetched_at").alias("last_stored_at"))
    fetched = projected.groupBy("company_number").agg(F.max("fetched_at").alias("last_ok_at"))
    both = stored.join(fetched, "company_number", "full_outer")
    seen = F.greatest("last_stored_at", "last_ok_at")
    limit = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {max_age}")
    return both.select(
        "company_number", "last_stored_at", "last_ok_at", seen.alias("last_seen_at"), (seen < limit).alias("stale")
    )


def snapshot_volume_anomaly(snapshots: DataFrame, first_day, last_day, low: float, high: float) -> DataFrame:
    """Days whose snapshot count leaves ``[low, high] x`` the mean of the up to seven
    preceding days. The per-day table has one row per calendar day, so the trailing
    window over it is small whatever the log size."""
    daily = snapshots.groupBy(F.to_date("fetched_at").alias("day")).agg(F.count(F.lit(1)).alias("snapshots"))
    spark = snapshots.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day")
    )
    filled = days.join(daily, "day", "left").fillna(0, ["snapshots"])
    trailing = Window.orderBy("day").rowsBetween(-7, -1)
    with_base = filled.withColumn("baseline", F.avg("snapshots").over(trailing))
    ratio = F.when(F.col("baseline") != 0, F.col("snapshots") / F.col("baseline"))
    anomaly = F.coalesce(
        F.col("baseline").isNotNull()
        & ((F.col("snapshots") < low * F.col("baseline")) | (F.col("snapshots") > high * F.col("baseline"))),
        F.lit(False),
    )
    return with_base.select("day", F.col("snapshots").cast("bigint"), "baseline", ratio.alias("ratio"), anomaly.alias("anomaly"))


def load_status_changes(snapshots: DataFrame, projected: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Status changes over stored history plus every accepted fetch of a load before
    dedup (which shows reversions dedup hides): ``company_number, source, row_id,
    fetched_at, previous_status, status``."""
    stored = with_status(snapshots.select("company_number", "id", "fetched_at", "payload")).drop("payload")
    accepted = with_status(projected.select("company_number", "attempt_id", "fetched_at", "payload")).drop("payload")
    return status_changes_of(stored, accepted, bucket_seconds)


def status_changes_of(stored: DataFrame, accepted: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Status changes over stored rows (``company_number, id, fetched_at, status``) and
    accepted fetches (``company_number, attempt_id, fetched_at, status``), ordered by
    fetch time, then stored before fetched, then id."""
    log_rows = stored.select(
        "company_number", F.lit("log").alias("source"), F.lit(0).alias("_src"), F.col("id").alias("row_id"), "fetched_at", "status"
    )
    load_rows = accepted.select(
        "company_number", F.lit("load").alias("source"), F.lit(1).alias("_src"), F.col("attempt_id").alias("row_id"), "fetched_at", "status"
    )
    obs = decoded_once(log_rows.unionByName(load_rows))
    marked = previous_row(
        obs, COMPANY, ["fetched_at", "_src", "row_id"], ["status"], time_bucket(F.col("fetched_at"), bucket_seconds)
    )
    changed = marked.filter(~F.col("prev_exists") | ~F.col("status").eqNullSafe(F.col("prev_status")))
    return changed.select(
        "company_number", "source", "row_id", "fetched_at", F.col("prev_status").alias("previous_status"), "status"
    )


def current_rows(rows: DataFrame, source: str, tie: str) -> DataFrame:
    """Newest row per company of one source, decoded into the current-state columns plus
    the ordering keys ``_src`` (0 for the log, 1 for a load) and ``_tie``."""
    latest = latest_rows(
        rows.withColumn("_tie", F.col(tie)), ["fetched_at", "payload", "payload_hash", "_src", "_tie"],
        order=("fetched_at", "_src", "_tie"),
    )
    doc = F.col("_doc")
    return with_doc(latest).select(
        "company_number",
        "fetched_at",
        json_string(doc, "$.company_name").alias("company_name"),
        json_string(doc, "$.company_status").alias("company_status"),
        "payload_hash",
        F.lit(source).alias("source"),
        "_src",
        "_tie",
    )


def newest_current(rows: DataFrame) -> DataFrame:
    """One current-state row per company: greatest ``(fetched_at, _src, _tie)``."""
    cols = ["fetched_at", "company_name", "company_status", "payload_hash", "source", "_src", "_tie"]
    return latest_rows(rows, cols, order=("fetched_at", "_src", "_tie")).select("company_number", *cols)


def current_profiles(snapshots: DataFrame, appended: DataFrame) -> DataFrame:
    """Latest known profile per company from the log plus a load's appended rows; ties on
    ``fetched_at`` go to the load, then to the greater id or attempt id."""
    log_rows = current_rows(snapshots.withColumn("_src", F.lit(0)), "log", "id")
    load_rows = current_rows(appended.withColumn("_src", F.lit(1)), "load", "attempt_id")
    return newest_current(log_rows.unionByName(load_rows)).drop("_src", "_tie")
