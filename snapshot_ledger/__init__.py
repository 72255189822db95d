"""Snapshot ledger: landed company-register API responses as an auditable history.

The package turns the landed output of a company-register loader (key files, an HTTP
attempt log with raw bodies, search result pages, PSC records and the snapshot log the
loader appends to) into DataFrame operators: retry resolution, per-key outcomes, JSON
contracts, content-addressed snapshot deduplication and append, history reads, search
paging, request-quota and cooldown audits, and ownership-graph reports.

Every operator takes and returns DataFrames; the modules under ``plans`` bind them to
table folders and ``streaming`` runs the incremental variants with Structured Streaming.
"""

__all__ = ["session"]
