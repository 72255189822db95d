"""Named plans over a folder of landed tables: search result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_ledger.operators import ingest, search
from snapshot_ledger.plans.loads import outcome_inputs
from snapshot_ledger.sources.tables import read_table

TOP_K = 10


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_pages")


def kept_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.page_cutoff_pages(pages(spark, tables_dir))


def page_cutoff_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages each search keeps under the paging rule."""
    return search.page_cutoff(pages(spark, tables_dir))


def search_flatten_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of the kept pages."""
    return search.search_flatten(kept_pages(spark, tables_dir))


def search_contract_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract check of every kept item."""
    return search.search_contract(kept_pages(spark, tables_dir))


def search_harvest_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated items of every search."""
    return search.search_harvest(kept_pages(spark, tables_dir))


def search_relanded_pages_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages landed more than once."""
    return search.search_relanded_pages(pages(spark, tables_dir))


def search_gaps_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches that never reach their last page."""
    landed = pages(spark, tables_dir)
    return search.search_gaps(search.search_progress(landed, search.page_cutoff_pages(landed)))


def search_total_mismatch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed searches whose reported total is off."""
    landed = pages(spark, tables_dir)
    return search.search_total_mismatch(search.search_progress(landed, search.page_cutoff_pages(landed)))


def search_query_summary_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches, items and companies per normalised query."""
    landed = pages(spark, tables_dir)
    return search.search_query_summary(landed, search.harvest(search.page_cutoff_pages(landed)))


def search_unfetched_companies_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies surfaced by searches but never stored or fetched."""
    items = search.harvest(kept_pages(spark, tables_dir))
    projected = ingest.snapshot_project(*outcome_inputs(spark, tables_dir))
    return search.search_unfetched_companies(items, read_table(spark, tables_dir, "profile_snapshots"), projected)


def top_searched_companies_plan(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The companies most often found by searches."""
    return search.top_searched_companies(search.harvest(kept_pages(spark, tables_dir)), k)


# --- expected-result SQL (DuckDB dialect) over the landed tables, for tests ---------

SEARCH_RELANDED_PAGES_SQL = """
SELECT search_id, start_index, count(*)::BIGINT AS copies, min(fetched_at) AS first_fetched_at,
  max(fetched_at) AS last_fetched_at, count(DISTINCT body) = 1 AS same_body
FROM search_pages GROUP BY search_id, start_index HAVING count(*) > 1
"""
