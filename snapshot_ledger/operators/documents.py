"""Response bodies: decoding, the profile and search-item contracts, and content digests.

Where digests are needed, a body is read once per plan by ``inspect_json`` (the loader's
JSON rules, Arrow-batched). Where only its fields are, Spark parses it, and ``inspect_json``
reads just the bodies on which the two parsers may differ. The contract checks then run as
built-in VARIANT expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.functions.columns import (
    is_json_object,
    json_kind,
    json_string,
    strict_iso_date,
    string_or_null,
)
from snapshot_ledger.functions.json_text import inspect_json, parsers_agree, spark_value, variant_of

# Profile contract: required string fields, then optional string fields, in check order.
PROFILE_REQUIRED = ["company_number", "company_name"]
PROFILE_OPTIONAL = ["company_status", "type"]
# Search-result contract: required and optional string fields, in check order.
SEARCH_REQUIRED = ["company_number", "title"]
SEARCH_OPTIONAL = ["company_status", "company_type"]


def with_decoded(df: DataFrame, body: str = "body", out: str = "json") -> DataFrame:
    """Add the struct ``out`` = (parsed, json_type, top_keys, digest, doc) for ``body``.

    Decoding runs in the tasks that read the bodies; ``spark.sql.files.maxPartitionBytes``
    sets how finely files are split over them.
    """
    return df.withColumn(out, inspect_json(F.col(body)))


def with_value(df: DataFrame, body: str = "body", out: str = "json") -> DataFrame:
    """Add the struct ``out`` = (parsed, value) for ``body``: whether the loader accepts it,
    and the VARIANT it reads there.

    Only bodies on which Spark's parser may differ are sent to Python.
    """
    text = F.col(body)
    read = df.withColumn("_spark", spark_value(text)).withColumn("_agree", parsers_agree(text, F.col("_spark")))
    read = read.withColumn("_loader", inspect_json(F.when(~F.col("_agree"), text)))
    value = F.when(F.col("_agree"), F.try_variant_get("_spark", "$[0]", "variant")).otherwise(variant_of(F.col("_loader.doc")))
    parsed = F.col("_agree") | F.col("_loader.parsed")
    return read.withColumn(out, F.struct(parsed.alias("parsed"), value.alias("value"))).drop("_spark", "_agree", "_loader")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT: object, array, string, boolean, null or number."""
    # One lookup, so that the schema is derived once.
    names = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kind = F.substring_index(F.schema_of_variant(value), "<", 1)
    named = F.try_element_at(F.create_map(*[F.lit(text) for pair in names.items() for text in pair]), kind)
    return F.when(value.isNotNull(), F.coalesce(named, F.lit("number")))


def payload_decode(attempts: DataFrame) -> DataFrame:
    """Parse each non-null body as the loader does: ``attempt_id, http_status, parsed,
    json_type, top_keys``. Log lines that landed twice count once."""
    read = with_value(attempts.filter(F.col("body").isNotNull()).select("attempt_id", "http_status", "body"))
    keys = F.size(F.try_variant_get("json.value", "$", "map<string,variant>"))
    described = read.select("attempt_id", "http_status", "json.parsed", json_type(F.col("json.value")).alias("json_type"), keys.alias("top_keys"))
    return described.dropDuplicates(["attempt_id"])


def _violations(checks: list[tuple[str, Column]], is_object: Column) -> Column:
    found = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))
    return F.when(~is_object, F.array(F.lit("not_object"))).otherwise(found)


def profile_violations(doc: Column) -> Column:
    """Ordered contract violations of a profile document (VARIANT)."""
    checks = [(name, ~F.coalesce(json_kind(doc, f"$.{name}") == "STRING", F.lit(False))) for name in PROFILE_REQUIRED]
    checks += [(name, ~string_or_null(json_kind(doc, f"$.{name}"))) for name in PROFILE_OPTIONAL]
    date_kind = json_kind(doc, "$.date_of_creation")
    date_ok = (
        date_kind.isNull()
        | (date_kind == "VOID")
        | ((date_kind == "STRING") & strict_iso_date(json_string(doc, "$.date_of_creation")).isNotNull())
    )
    checks.append(("date_of_creation", ~date_ok))
    return _violations(checks, is_json_object(doc))


def profile_fields(doc: Column, valid: Column, prefix: str = "") -> list[Column]:
    """Typed contract fields, NULL unless the document is valid."""
    return [
        F.when(valid, json_string(doc, "$.company_number")).alias(f"{prefix}company_number"),
        F.when(valid, json_string(doc, "$.company_name")).alias(f"{prefix}company_name"),
        F.when(valid, json_string(doc, "$.company_status")).alias(f"{prefix}company_status"),
        F.when(valid, json_string(doc, "$.type")).alias(f"{prefix}company_type"),
        F.when(valid, strict_iso_date(json_string(doc, "$.date_of_creation"))).alias(f"{prefix}date_of_creation"),
    ]


def with_profile_contract(decoded: DataFrame, json_col: str = "json", prefix: str = "") -> DataFrame:
    """Add ``valid``, ``violations`` and the typed fields (named with ``prefix``) to rows
    already read by :func:`with_decoded` or :func:`with_value`. Rows whose body did not
    parse get ``valid`` NULL: the contract does not apply to them.
    """
    has_value = "value" in decoded.schema[json_col].dataType.names
    doc = F.col(f"{json_col}.value") if has_value else variant_of(F.col(f"{json_col}.doc"))
    staged = decoded.withColumn("_doc", doc).withColumn(
        "violations", F.when(F.col(f"{json_col}.parsed"), profile_violations(F.col("_doc")))
    )
    staged = staged.withColumn("valid", F.size("violations") == 0)
    return staged.select("*", *profile_fields(F.col("_doc"), F.col("valid"), prefix)).drop("_doc")


def profile_contract(attempts: DataFrame) -> DataFrame:
    """Contract check of every parsed body: ``attempt_id, valid, violations`` and the typed
    ``company_number, company_name, company_status, company_type, date_of_creation``.
    Log lines that landed twice count once."""
    read = with_value(attempts.filter(F.col("body").isNotNull()).select("attempt_id", "body"))
    checked = with_profile_contract(read.filter(F.col("json.parsed")))
    fields = checked.select(
        "attempt_id",
        "valid",
        "violations",
        "company_number",
        "company_name",
        "company_status",
        "company_type",
        "date_of_creation",
    )
    return fields.dropDuplicates(["attempt_id"])


def native_digest(body: Column) -> Column:
    """JVM-only content digest: SHA-256 of Spark's JSON text of the parsed VARIANT.

    Key order and white space do not change it, but it is not the stored digest: numbers
    are compared by value (``1`` equals ``1.0``) and text is not ASCII-escaped. Use it
    only for a log that has never held the compatible digest, and never mix the two.
    """
    doc = F.try_parse_json(body)
    return F.when(F.schema_of_variant(doc).startswith("OBJECT"), F.sha2(F.to_json(doc), 256))


def payload_hash(attempts: DataFrame, mode: str = "compat") -> DataFrame:
    """Key-order and white-space independent digest of each object body: ``attempt_id,
    payload_hash``. ``compat`` (the default) is the digest the snapshot log stores;
    ``native`` is :func:`native_digest`, computed without Python. Log lines that landed twice
    count once."""
    bodies = attempts.filter(F.col("body").isNotNull()).select("attempt_id", "body")
    if mode == "native":
        return bodies.select("attempt_id", native_digest(F.col("body")).alias("payload_hash")).filter(
            F.col("payload_hash").isNotNull()
        ).dropDuplicates(["attempt_id"])
    decoded = with_decoded(bodies)
    return decoded.filter(F.col("json.parsed") & (F.col("json.json_type") == "object")).select(
        "attempt_id", F.col("json.digest").alias("payload_hash")
    ).dropDuplicates(["attempt_id"])


def search_item_violations(item: Column) -> Column:
    """Ordered contract violations of one search item (VARIANT element)."""
    checks = [(name, ~F.coalesce(json_kind(item, f"$.{name}") == "STRING", F.lit(False))) for name in SEARCH_REQUIRED]
    checks += [(name, ~string_or_null(json_kind(item, f"$.{name}"))) for name in SEARCH_OPTIONAL]
    return _violations(checks, is_json_object(item))


def list_item_violations(item: Column, required: list[str], dates: list[str], lists: list[str]) -> Column:
    """Ordered contract violations of an item of a company's list (VARIANT element).

    ``required`` fields are strings; ``dates`` and ``lists`` may be absent or null.
    """
    checks = [(name, ~F.coalesce(json_kind(item, f"$.{name}") == "STRING", F.lit(False))) for name in required]
    for name in dates:
        kind = json_kind(item, f"$.{name}")
        dated = (kind == "STRING") & strict_iso_date(json_string(item, f"$.{name}")).isNotNull()
        checks.append((name, ~(kind.isNull() | (kind == "VOID") | dated)))
    for name in lists:
        kind = json_kind(item, f"$.{name}")
        checks.append((name, ~(kind.isNull() | (kind == "VOID") | kind.startswith("ARRAY"))))
    return F.array_distinct(_violations(checks, is_json_object(item)))
