"""Company lists as landed page by page: officers, persons with control, filing history.

All lists go through one decoder. What differs between them (the name of the reported total,
required fields, dates) is stated in ``ENDPOINTS``, so another list needs an entry there and
no code. Pages are kept as a search's are: from offset 0, each at the offset that the items
before it reach, up to the last page.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_ledger.functions.columns import is_json_object, json_kind, json_string, strict_iso_date
from snapshot_ledger.operators.documents import list_item_violations, with_value
from snapshot_ledger.operators.search import PAGE, follow_chain, mark_last
from snapshot_ledger.session import checkpoint_root

READING = ["endpoint", "company_number", "list_id"]


@dataclass(frozen=True)
class Endpoint:
    """How a list's pages and items read: the fields that fill the common columns."""

    total: str
    label: str
    kind: str
    started_on: str
    ended_on: str | None = None
    required: list[str] = field(default_factory=list)
    lists: list[str] = field(default_factory=list)

    @property
    def dates(self) -> list[str]:
        return [d for d in (self.started_on, self.ended_on) if d]


ENDPOINTS = {
    "officers": Endpoint("total_results", "name", "officer_role", "appointed_on", "resigned_on", ["name", "officer_role"]),
    "persons-with-significant-control": Endpoint("total_results", "name", "kind", "notified_on", "ceased_on", ["name", "kind"], ["natures_of_control"]),
    "filing-history": Endpoint("total_count", "transaction_id", "type", "date", None, ["transaction_id", "type", "date"]),
}

ITEM_COLUMNS = [*READING, "start_index", "position", "item_id", "label", "kind", "started_on", "ended_on", "digest", "new_version", "violations"]


def by_endpoint(value) -> Column:
    """``value(contract)`` of the row's own endpoint; NULL for an unknown one."""
    return F.coalesce(*[F.when(F.col("endpoint") == name, value(contract)) for name, contract in ENDPOINTS.items()])


def decoded_pages(pages: DataFrame) -> DataFrame:
    """One copy of every landed page (the earliest; ties to the smaller body), decoded.

    Adds items, item_count, total, is_last and ``broken``: why the page's items can't be
    trusted (unknown_endpoint, malformed_json, not_object, items_not_array), or NULL.
    """
    first = (
        pages.groupBy(*READING, "start_index")
        .agg(F.min_by(F.struct("page_size", "fetched_at", "body"), F.struct("fetched_at", "body")).alias("page"))
        .select(*READING, "start_index", "page.*")
    )
    read = with_value(first).withColumn("doc", F.col("json.value"))
    items = F.try_variant_get("doc", "$.items", "array<variant>")
    kind = json_kind(F.col("doc"), "$.items")
    broken = (
        F.when(~F.col("endpoint").isin(list(ENDPOINTS)), "unknown_endpoint")
        .when(~F.coalesce(F.col("json.parsed"), F.lit(False)), "malformed_json")
        .when(~is_json_object(F.col("doc")), "not_object")
        .when(kind.isNotNull() & ~kind.startswith("ARRAY"), "items_not_array")
    )
    whole = lambda c: F.when(json_kind(F.col("doc"), f"$.{c.total}").isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get("doc", f"$.{c.total}", "bigint"))
    return mark_last(
        read.select(
            F.struct(*READING).alias("search_id"), "start_index", "page_size", "fetched_at", items.alias("items"),
            F.coalesce(F.size(items), F.lit(0)).cast("int").alias("item_count"), by_endpoint(whole).alias("total"), broken.alias("broken"),
        )
    )


def reading_gaps(pages: DataFrame, kept: DataFrame) -> DataFrame:
    """Where each incomplete reading breaks off: search_id, start_index of the missing page."""
    last = kept.groupBy("search_id").agg(F.max_by(F.struct("is_last", (F.col("start_index") + F.col("item_count")).alias("next")), "page_no").alias("end"))
    ends = pages.select("search_id").distinct().join(last, "search_id", "left")
    return ends.filter(~F.coalesce("end.is_last", F.lit(False))).select("search_id", F.coalesce("end.next", F.lit(0)).alias("start_index"))


def company_list_items(pages: DataFrame) -> DataFrame:
    """Typed items of all kept pages, and a named violation for whatever is wrong.

    ``pages`` has the columns of ``endpoint_pages``. An item's row has its position in the
    list, the common columns (label, kind, started_on, ended_on), its content's digest and
    whether this reading was the first to show that content (new_version). Fields that break
    the contract are named in violations and are NULL. Further rows, without position, name
    what is wrong with a page (also ``unreachable`` for a page with items that the paging
    never reaches) or with a reading (``missing_page``, at the offset where it breaks off).
    """
    checkpoint_root(pages.sparkSession)
    decoded = decoded_pages(pages).checkpoint(eager=True)
    kept = decoded.join(follow_chain(decoded), PAGE)
    item = F.col("item")
    exploded = kept.filter("broken IS NULL").select("search_id.*", "start_index", "fetched_at", F.posexplode("items").alias("place", "item"))
    day = lambda name: strict_iso_date(json_string(item, f"$.{name}")) if name else F.lit(None).cast("date")
    typed = exploded.select(
        *READING,
        "start_index",
        "fetched_at",
        (F.col("start_index") + F.col("place")).alias("position"),
        json_string(item, "$.links.self").alias("item_id"),
        by_endpoint(lambda c: json_string(item, f"$.{c.label}")).alias("label"),
        by_endpoint(lambda c: json_string(item, f"$.{c.kind}")).alias("kind"),
        by_endpoint(lambda c: day(c.started_on)).alias("started_on"),
        by_endpoint(lambda c: day(c.ended_on)).alias("ended_on"),
        F.sha2(F.to_json(item), 256).alias("digest"),
        by_endpoint(lambda c: list_item_violations(item, c.required, c.dates, c.lists)).alias("violations"),
    )
    seen = Window.partitionBy("endpoint", "company_number", "item_id", "digest").orderBy("fetched_at", "list_id", "position")
    items = typed.withColumn("new_version", F.col("item_id").isNotNull() & (F.row_number().over(seen) == 1))

    unreached = decoded.join(kept.select(*PAGE), PAGE, "left_anti").filter("broken IS NULL AND item_count > 0").select(*PAGE, F.lit("unreachable").alias("problem"))
    problems = (
        decoded.filter("broken IS NOT NULL").select(*PAGE, F.col("broken").alias("problem"))
        .unionByName(unreached)
        .unionByName(reading_gaps(decoded, kept).withColumn("problem", F.lit("missing_page")))
        .select("search_id.*", "start_index", F.array("problem").alias("violations"))
    )
    return items.select(*ITEM_COLUMNS).unionByName(problems, allowMissingColumns=True)
