"""Search result pages: copy removal, the paging cut-off, item explosion and reports.

The search crawler requested pages one after another, each at the offset reached by the
items received so far, and stopped after a page that was empty, short, or reached the
reported total. On landed pages that rule is a linked list: each page points to the page
at ``start_index + item_count``. The kept pages are the list reachable from offset 0.
It is followed here by pointer doubling (``log2`` of the longest chain in joins on
``(search_id, start_index)``), so even a search with a very long page chain is spread
over all tasks instead of being walked in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.functions.columns import collapse_spaces, json_string
from snapshot_ledger.operators.documents import search_item_violations, with_value
from snapshot_ledger.session import checkpoint_root

PAGE = ["search_id", "start_index"]
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def counted_pages(pages: DataFrame) -> DataFrame:
    """One copy per ``(search_id, start_index)``: the earliest fetched, ties to the smaller
    body text, decoded once: ``items`` (the VARIANT elements of an ``items`` array),
    ``item_count`` (their number, else 0) and ``total`` (``total_results`` when a JSON
    integer). The raw body is not carried further."""
    cols = ["query", "page_size", "fetched_at", "body"]
    first = (
        pages.groupBy(*PAGE)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct("fetched_at", "body")).alias("_p"))
        .select(*PAGE, "_p.*")
    )
    staged = with_value(first).withColumn("_doc", F.col("json.value"))
    items = F.try_variant_get(F.col("_doc"), "$.items", "array<variant>")
    total_kind = F.schema_of_variant(F.try_variant_get(F.col("_doc"), "$.total_results", "variant"))
    # Integer literals parse to the integer kinds; any literal with a fraction or an
    # exponent (5.0, 1e2) parses to a decimal or double and is not a JSON integer.
    is_integer = total_kind.isin(*_INTEGER_KINDS)
    return staged.select(
        *PAGE,
        "query",
        "page_size",
        "fetched_at",
        items.alias("items"),
        F.coalesce(F.size(items), F.lit(0)).cast("int").alias("item_count"),
        F.when(is_integer, F.try_variant_get(F.col("_doc"), "$.total_results", "bigint")).alias("total"),
    )


def mark_last(pages: DataFrame) -> DataFrame:
    """Add ``is_last``: the page is empty, short or reaches the reported total."""
    last = (
        (F.col("item_count") == 0)
        | (F.col("item_count") < F.col("page_size"))
        | (F.col("total").isNotNull() & (F.col("start_index") + F.col("item_count") >= F.col("total")))
    )
    return pages.withColumn("is_last", last)


def follow_chain(pages: DataFrame) -> DataFrame:
    """Pages reachable from offset 0 along ``start_index + item_count`` links, stopping at
    a last page. ``pages`` holds one row per page with ``item_count`` and ``is_last``.
    Returns ``search_id, start_index, page_no``.

    Jump tables ``J_k(v) = next^(2^k)(v)`` are built by self-joins until no page has a
    successor ``2^k`` steps on; the chain from each head is then marked from the longest
    jump down, each step adding the pages ``2^k`` further on. Every step is an equi-join
    on the page key, and the loop runs ``O(log chain length)`` times.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    nodes = pages.select(*PAGE, "item_count", "is_last").checkpoint(eager=True)
    succ = nodes.filter(~F.col("is_last") & (F.col("item_count") > 0)).select(
        "search_id", F.col("start_index").alias("src"), (F.col("start_index") + F.col("item_count")).alias("dst")
    )
    targets = nodes.select(F.col("search_id").alias("t_search"), F.col("start_index").alias("t_start"))
    jump = succ.join(
        targets, (succ["search_id"] == targets["t_search"]) & (succ["dst"] == targets["t_start"]), "left_semi"
    ).checkpoint(eager=True)
    tables = [jump]
    while tables[-1].limit(1).count() > 0:
        first = tables[-1].select(F.col("search_id").alias("s1"), F.col("src").alias("a1"), F.col("dst").alias("b1"))
        second = tables[-1].select(F.col("search_id").alias("s2"), F.col("src").alias("a2"), F.col("dst").alias("b2"))
        doubled = first.join(second, (F.col("s1") == F.col("s2")) & (F.col("b1") == F.col("a2"))).select(
            F.col("s1").alias("search_id"), F.col("a1").alias("src"), F.col("b2").alias("dst")
        )
        tables.append(doubled.checkpoint(eager=True))
    marked = nodes.filter(F.col("start_index") == 0).select(
        "search_id", F.col("start_index").alias("node"), F.lit(0).cast("long").alias("dist")
    )
    for k in range(len(tables) - 2, -1, -1):
        hop = tables[k].select(F.col("search_id").alias("h_search"), F.col("src").alias("h_src"), F.col("dst").alias("h_dst"))
        step = marked.join(hop, (F.col("search_id") == F.col("h_search")) & (F.col("node") == F.col("h_src"))).select(
            "search_id", F.col("h_dst").alias("node"), (F.col("dist") + (1 << k)).alias("dist")
        )
        marked = marked.unionByName(step).checkpoint(eager=True)
    return marked.select("search_id", F.col("node").alias("start_index"), (F.col("dist") + 1).cast("int").alias("page_no"))


def page_cutoff_pages(pages: DataFrame) -> DataFrame:
    """Kept pages with every counted-copy column (``items`` as VARIANT array)."""
    counted = mark_last(counted_pages(pages)).checkpoint(eager=True)
    kept = follow_chain(counted)
    return counted.join(kept, PAGE)


def page_cutoff(pages: DataFrame) -> DataFrame:
    """Kept pages: ``search_id, start_index, page_no, item_count, total_results,
    fetched_at, is_last``."""
    return page_cutoff_pages(pages).select(
        *PAGE, "page_no", "item_count", F.col("total").alias("total_results"), "fetched_at", "is_last"
    )


def harvest(kept: DataFrame) -> DataFrame:
    """One row per item of the kept pages with the contract checked."""
    exploded = kept.select("search_id", "query", "start_index", "page_no", "fetched_at", F.posexplode("items").alias("pos", "item"))
    item = F.col("item")
    violations = search_item_violations(item)
    return exploded.select(
        "search_id",
        "query",
        (F.col("start_index") + F.col("pos")).alias("position"),
        "page_no",
        "fetched_at",
        json_string(item, "$.company_number").alias("company_number"),
        json_string(item, "$.title").alias("title"),
        json_string(item, "$.company_status").alias("company_status"),
        json_string(item, "$.company_type").alias("company_type"),
        (F.size(violations) == 0).alias("valid"),
        violations.alias("violations"),
    )


def search_flatten(kept: DataFrame) -> DataFrame:
    """``search_id, position, page_no, company_number, title`` per item of kept pages."""
    return harvest(kept).select("search_id", "position", "page_no", "company_number", "title")


def search_contract(kept: DataFrame) -> DataFrame:
    """``search_id, position, valid, violations`` per item of kept pages."""
    return harvest(kept).select("search_id", "position", "valid", "violations")


def search_harvest(kept: DataFrame) -> DataFrame:
    """Validated items: ``search_id, query, position, company_number, title,
    company_status, company_type, valid, violations``."""
    return harvest(kept).select(
        "search_id", "query", "position", "company_number", "title", "company_status", "company_type", "valid", "violations"
    )


def search_relanded_pages(pages: DataFrame) -> DataFrame:
    """Pages landed more than once and whether all copies carry the same body."""
    return (
        pages.groupBy(*PAGE)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            (F.count_distinct(F.sha2(F.col("body"), 256)) == 1).alias("same_body"),
        )
        .filter(F.col("copies") > 1)
    )


def search_progress(pages: DataFrame, kept: DataFrame) -> DataFrame:
    """Per landed search: query, kept pages, items seen, whether a last page was kept,
    landed offsets and the first kept page's total."""
    landed = pages.groupBy("search_id").agg(
        F.min("query").alias("query"), F.count_distinct("start_index").alias("landed_offsets")
    )
    per_kept = kept.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("kept_pages"),
        F.sum("item_count").alias("items_seen"),
        F.max(F.col("is_last").cast("int")).alias("_done"),
        F.max(F.when(F.col("start_index") == 0, F.col("total"))).alias("reported_total"),
        F.max("start_index").alias("_max_kept"),
    )
    landed_max = pages.groupBy("search_id").agg(F.max("start_index").alias("_max_landed"))
    return (
        landed.join(per_kept, "search_id", "left")
        .join(landed_max, "search_id")
        .select(
            "search_id",
            "query",
            F.coalesce("kept_pages", F.lit(0)).cast("bigint").alias("kept_pages"),
            F.coalesce("items_seen", F.lit(0)).cast("bigint").alias("items_seen"),
            F.coalesce(F.col("_done") == 1, F.lit(False)).alias("complete"),
            "landed_offsets",
            "reported_total",
            "_max_landed",
        )
    )


def search_gaps(progress: DataFrame) -> DataFrame:
    """Searches that never reach a last page, as 'gap' (a landed page lies beyond the items
    seen) or 'unfinished'."""
    reason = F.when(F.col("_max_landed") > F.col("items_seen"), "gap").otherwise("unfinished")
    return progress.filter(~F.col("complete")).select(
        "search_id", "query", "kept_pages", "items_seen", "landed_offsets", reason.alias("reason")
    )


def search_total_mismatch(progress: DataFrame) -> DataFrame:
    """Completed searches whose first page's total differs from the items collected."""
    return progress.filter(
        F.col("complete") & (F.col("reported_total").isNull() | (F.col("reported_total") != F.col("items_seen")))
    ).select("search_id", "query", "items_seen", "reported_total")


def search_query_summary(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Per normalised query text (trimmed, inner spaces collapsed, lower case, accents
    kept): searches, items, valid items and distinct valid companies."""
    key = F.lower(collapse_spaces(F.col("query")))
    searches = pages.select("search_id", key.alias("query_key")).distinct()
    per_search = searches.groupBy("query_key").agg(F.count(F.lit(1)).alias("searches"))
    keyed = items.select("search_id", "company_number", "valid").join(searches, "search_id")
    per_items = keyed.groupBy("query_key").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("valid")).alias("valid_items"),
        F.count_distinct(F.when(F.col("valid"), F.col("company_number"))).alias("companies"),
    )
    return per_search.join(per_items, "query_key", "left").select(
        "query_key",
        "searches",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("valid_items", F.lit(0)).cast("bigint").alias("valid_items"),
        F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies"),
    )


def search_unfetched_companies(items: DataFrame, snapshots: DataFrame, projected: DataFrame) -> DataFrame:
    """Companies surfaced by valid search items that were never stored or fetched ok."""
    valid = items.filter(F.col("valid"))
    known = snapshots.select("company_number").unionByName(projected.select("company_number"))
    fresh = valid.join(known, "company_number", "left_anti")
    return fresh.groupBy("company_number").agg(
        F.count_distinct("search_id").alias("searches"), F.min("fetched_at").alias("first_seen_at")
    )


def top_searched_companies(items: DataFrame, k: int) -> DataFrame:
    """The ``k`` companies most often in valid search items (ties by company_number)."""
    from snapshot_ledger.operators.ingest import top_k

    per_company = items.filter(F.col("valid")).groupBy("company_number").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("search_id").alias("searches")
    )
    ranked = top_k(per_company, k, [F.desc("hits"), F.asc("company_number")])
    return ranked.select(F.col("rank").cast("int"), "company_number", "hits", "searches")
