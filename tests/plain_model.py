"""A plain-Python model of the load and read rules, used as a brute-force check.

It reads the Parquet tables with pyarrow and applies each rule row by row with the
standard json and hashlib modules: slow, obviously sequential, and independent of the
Spark plans it checks.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

WS = re.compile(r"^\s+|\s+$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def strip(text: str) -> str:
    return WS.sub("", text)


def distinct_attempts(folder: str) -> dict[int, dict]:
    out = {}
    for row in table(folder, "fetch_attempts"):
        out.setdefault(row["attempt_id"], row)
    return out


def status_class(status):
    if status is None:
        return "transport"
    if status == 404:
        return "not_found"
    if status == 401:
        return "auth_error"
    if status == 429 or status >= 500:
        return "retriable"
    if status >= 400:
        return "api_error"
    return "pass"


def retriable(status) -> bool:
    return status_class(status) in ("transport", "retriable")


def loads(text):
    try:
        return True, json.loads(text)
    except (ValueError, TypeError, RecursionError):
        return False, None


def digest(value) -> str:
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode("utf-8")).hexdigest()


def _is_date(text: str) -> bool:
    import datetime as dt

    if not ISO.match(text):
        return False
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def violations(doc) -> list[str]:
    if not isinstance(doc, dict):
        return ["not_object"]
    found = []
    for name in ("company_number", "company_name"):
        if not isinstance(doc.get(name), str):
            found.append(name)
    for name in ("company_status", "type"):
        if name in doc and doc[name] is not None and not isinstance(doc[name], str):
            found.append(name)
    if "date_of_creation" in doc:
        value = doc["date_of_creation"]
        if value is not None and not (isinstance(value, str) and _is_date(value)):
            found.append("date_of_creation")
    return found


def deciding(attempts: dict[int, dict], max_attempts: int = 5) -> dict[tuple, dict]:
    by_request = defaultdict(list)
    for a in attempts.values():
        if a["attempt_no"] <= max_attempts:
            by_request[(a["batch_id"], a["company_number"])].append(a)
    out = {}
    for request, rows in by_request.items():
        finals = sorted((r for r in rows if not retriable(r["http_status"])), key=lambda r: (r["attempt_no"], r["attempt_id"]))
        if finals:
            pick = finals[0]
        else:
            top = max(r["attempt_no"] for r in rows)
            pick = min((r for r in rows if r["attempt_no"] == top), key=lambda r: r["attempt_id"])
        out[request] = pick
    return out


def request_outcome(pick: dict | None, max_attempts: int = 5) -> tuple[str, object]:
    """(outcome, parsed document or None)."""
    if pick is None:
        return "not_fetched", None
    cls = status_class(pick["http_status"])
    if cls in ("not_found", "auth_error", "api_error"):
        return cls, None
    if cls in ("retriable", "transport"):
        if pick["attempt_no"] < max_attempts:
            return "incomplete", None
        return ("transport_error" if cls == "transport" else "retries_exhausted"), None
    ok, doc = loads(pick["body"])
    if not ok:
        return "malformed_json", None
    if violations(doc):
        return "contract_violation", None
    return "ok", doc


def key_lines(folder: str) -> list[dict]:
    rows = []
    for row in table(folder, "key_lines"):
        key = strip(row["line"])
        if key:
            rows.append({"batch_id": row["batch_id"], "line_no": row["line_no"], "company_number": key})
    return rows


def ingest_outcomes(folder: str) -> list[tuple]:
    picks = deciding(distinct_attempts(folder))
    out = []
    for k in key_lines(folder):
        outcome, _ = request_outcome(picks.get((k["batch_id"], k["company_number"])))
        out.append((k["batch_id"], k["line_no"], k["company_number"], outcome, outcome == "ok"))
    return out


def snapshot_project(folder: str) -> list[dict]:
    picks = deciding(distinct_attempts(folder))
    listed = {(k["batch_id"], k["company_number"]) for k in key_lines(folder)}
    rows = []
    for request in sorted(listed):
        pick = picks.get(request)
        outcome, doc = request_outcome(pick)
        if outcome == "ok":
            rows.append(
                {
                    "batch_id": request[0],
                    "company_number": request[1],
                    "attempt_id": pick["attempt_id"],
                    "fetched_at": pick["responded_at"] or pick["requested_at"],
                    "payload_hash": digest(doc),
                }
            )
    return rows


def snapshot_dedup(folder: str) -> list[tuple]:
    stored = {(r["company_number"], r["payload_hash"]) for r in table(folder, "profile_snapshots") if r["payload_hash"]}
    first = {}
    for row in snapshot_project(folder):
        key = (row["company_number"], row["payload_hash"])
        if key not in first or (row["fetched_at"], row["attempt_id"]) < (first[key]["fetched_at"], first[key]["attempt_id"]):
            first[key] = row
    return sorted((k[0], k[1], v["attempt_id"]) for k, v in first.items() if k not in stored)


def status_changes(folder: str) -> list[tuple]:
    by_company = defaultdict(list)
    for row in table(folder, "profile_snapshots"):
        ok, doc = loads(row["payload"])
        status = doc.get("company_status") if ok and isinstance(doc, dict) else None
        by_company[row["company_number"]].append((row["fetched_at"], row["id"], status if isinstance(status, str) else None))
    out = []
    for company, rows in by_company.items():
        rows.sort()
        previous = object()
        for i, (_, ident, status) in enumerate(rows):
            if i == 0 or status != previous:
                out.append((company, ident, None if i == 0 else previous, status, i == 0))
            previous = status
    return out


def page_cutoff(folder: str) -> list[tuple]:
    pages = {}
    for row in table(folder, "search_pages"):
        key = (row["search_id"], row["start_index"])
        if key not in pages or (row["fetched_at"], row["body"]) < (pages[key]["fetched_at"], pages[key]["body"]):
            pages[key] = row
    by_search = defaultdict(dict)
    for (search, start), row in pages.items():
        ok, doc = loads(row["body"])
        items = doc.get("items") if ok and isinstance(doc, dict) else None
        count = len(items) if isinstance(items, list) else 0
        total = doc.get("total_results") if ok and isinstance(doc, dict) else None
        total = total if isinstance(total, int) and not isinstance(total, bool) else None
        by_search[search][start] = (count, total, row["page_size"])
    kept = []
    for search, starts in by_search.items():
        expected, page_no = 0, 1
        while expected in starts:
            count, total, size = starts[expected]
            last = count == 0 or count < size or (total is not None and expected + count >= total)
            kept.append((search, expected, page_no, count, total, last))
            if last:
                break
            expected += count
            page_no += 1
    return kept


def psc_graph(folder: str):
    """(edges, directly exposed companies, all companies) from the PSC statements."""
    latest = {}
    companies = set()
    for row in table(folder, "psc_records"):
        companies.add(row["company_number"])
        verified = row["verification_status"] is not None and strip(row["verification_status"]).lower() == "verified"
        rank = (row["fetched_at"], row["ceased_on"] is not None, row["ceased_on"] or dt_min(), verified)
        if row["psc_id"] not in latest or rank > latest[row["psc_id"]][0]:
            latest[row["psc_id"]] = (rank, row, verified)
    edges = defaultdict(set)
    unverified = set()
    for _, row, verified in latest.values():
        if row["ceased_on"] is not None:
            continue
        if not verified:
            unverified.add(row["company_number"])
        if row["kind"] == "corporate-entity-person-with-significant-control" and row["owner_company_number"] is not None:
            owner = strip(row["owner_company_number"])
            owner = "".join(c.upper() if "a" <= c <= "z" else c for c in owner)
            edges[row["company_number"]].add(owner)
    return edges, unverified, companies


def dt_min():
    import datetime as dt

    return dt.date.min


def exposure(folder: str) -> set[tuple]:
    edges, unverified, companies = psc_graph(folder)
    out = set()
    for start in companies:
        seen, frontier, dist, found = {start}, [start], 0, None
        while frontier and found is None:
            hits = sorted(c for c in frontier if c in unverified)
            if hits:
                found = hits[0]
                break
            nxt = []
            for c in frontier:
                for o in edges.get(c, ()):
                    if o not in seen:
                        seen.add(o)
                        nxt.append(o)
            frontier, dist = nxt, dist + 1
        out.add((start, found is not None, dist if found is not None else None, found))
    return out


def ultimate_owners(folder: str) -> set[tuple]:
    edges, _, _ = psc_graph(folder)
    out = set()
    for start in edges:
        seen, frontier, dist = {start}, [start], 0
        while frontier:
            nxt = []
            for c in frontier:
                for o in edges.get(c, ()):
                    if o not in seen:
                        seen.add(o)
                        nxt.append(o)
                        if not edges.get(o):
                            out.add((start, o, dist + 1))
            frontier, dist = nxt, dist + 1
    return out


def cycles(folder: str) -> set[tuple]:
    edges, _, _ = psc_graph(folder)
    nodes = set(edges) | {o for os_ in edges.values() for o in os_}
    index, low, stack, on, groups, counter = {}, {}, [], set(), [], [0]

    def visit(v):
        index[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on.add(v)
        for w in edges.get(v, ()):
            if w not in index:
                visit(w)
                low[v] = min(low[v], low[w])
            elif w in on:
                low[v] = min(low[v], index[w])
        if low[v] == index[v]:
            group = []
            while True:
                w = stack.pop()
                on.discard(w)
                group.append(w)
                if w == v:
                    break
            groups.append(group)

    import sys

    sys.setrecursionlimit(100000)
    for v in sorted(nodes):
        if v not in index:
            visit(v)
    out = set()
    for group in groups:
        if len(group) >= 2 or group[0] in edges.get(group[0], ()):
            for member in group:
                out.add((member, min(group), len(group)))
    return out


def json_type(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def payload_decode(folder: str) -> set[tuple]:
    out = set()
    for a in distinct_attempts(folder).values():
        if a["body"] is None:
            continue
        ok, doc = loads(a["body"])
        out.add((a["attempt_id"], a["http_status"], ok, json_type(doc) if ok else None, len(doc) if ok and isinstance(doc, dict) else None))
    return out


def profile_contract(folder: str) -> set[tuple]:
    import datetime as dt

    out = set()
    for a in distinct_attempts(folder).values():
        ok, doc = loads(a["body"]) if a["body"] is not None else (False, None)
        if not ok:
            continue
        v = violations(doc)
        if v:
            out.add((a["attempt_id"], False, tuple(v), None, None, None, None, None))
        else:
            date = doc.get("date_of_creation")
            out.add(
                (
                    a["attempt_id"], True, (), doc["company_number"], doc["company_name"], doc.get("company_status"),
                    doc.get("type"), dt.date.fromisoformat(date) if isinstance(date, str) else None,
                )
            )
    return out


def _snapshot_rows(folder: str):
    by_company = defaultdict(list)
    for row in table(folder, "profile_snapshots"):
        ok, doc = loads(row["payload"])
        by_company[row["company_number"]].append((row["fetched_at"], row["id"], doc if ok else None))
    for rows in by_company.values():
        rows.sort(key=lambda r: (r[0], r[1]))
    return by_company


def status_of(doc):
    value = doc.get("company_status") if isinstance(doc, dict) else None
    return value if isinstance(value, str) else None


def status_timeline(folder: str) -> set[tuple]:
    out = set()
    for company, rows in _snapshot_rows(folder).items():
        changes = []
        for i, (t, ident, doc) in enumerate(rows):
            s = status_of(doc)
            if i == 0 or s != status_of(rows[i - 1][2]):
                changes.append((t, ident, s))
        for i, (t, ident, s) in enumerate(changes):
            out.add((company, s, t, changes[i + 1][0] if i + 1 < len(changes) else None, ident))
    return out


def status_daily_counts(folder: str) -> set[tuple]:
    import datetime as dt

    rows = _snapshot_rows(folder)
    all_times = [t for r in rows.values() for t, _, _ in r]
    day, last = min(all_times).date(), max(all_times).date()
    counts = defaultdict(int)
    while day <= last:
        edge = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        for company, r in rows.items():
            known = [x for x in r if x[0] < edge]
            if known:
                counts[(day, status_of(known[-1][2]))] += 1
        day += dt.timedelta(days=1)
    return {(d, s, n) for (d, s), n in counts.items()}


def _canon(value):
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return json.dumps(value)
    if isinstance(value, (int, float)):
        return repr(float(value)) if not float(value).is_integer() else str(int(value))
    if isinstance(value, list):
        return "[" + ",".join(_canon(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k) + ":" + _canon(value[k]) for k in sorted(value)) + "}"


def snapshot_field_changes(folder: str) -> set[tuple]:
    out = set()
    for company, rows in _snapshot_rows(folder).items():
        for (pt, pid, pdoc), (t, ident, doc) in zip(rows, rows[1:]):
            a = doc if isinstance(doc, dict) else {}
            b = pdoc if isinstance(pdoc, dict) else {}
            for key in set(a) | set(b):
                if key not in b:
                    out.add((company, ident, pid, t, key, "added"))
                elif key not in a:
                    out.add((company, ident, pid, t, key, "removed"))
                elif _canon(a[key]) != _canon(b[key]):
                    out.add((company, ident, pid, t, key, "changed"))
    return out


def payload_field_coverage(folder: str) -> set[tuple]:
    per_month = defaultdict(int)
    present = defaultdict(int)
    nulls = defaultdict(int)
    for row in table(folder, "profile_snapshots"):
        month = row["fetched_at"].date().replace(day=1)
        per_month[month] += 1
        ok, doc = loads(row["payload"])
        if ok and isinstance(doc, dict):
            for key, value in doc.items():
                if value is None:
                    nulls[(month, key)] += 1
                else:
                    present[(month, key)] += 1
    keys = set(present) | set(nulls)
    return {(m, k, per_month[m], present[(m, k)], nulls[(m, k)]) for m, k in keys}


def search_reports(folder: str):
    """(gaps, total mismatches) from the same paging model as page_cutoff."""
    kept = page_cutoff(folder)
    landed = defaultdict(set)
    query = {}
    for row in table(folder, "search_pages"):
        landed[row["search_id"]].add(row["start_index"])
        query[row["search_id"]] = row["query"]
    per = defaultdict(list)
    for row in kept:
        per[row[0]].append(row)
    gaps, mismatches = set(), set()
    for search_id, offsets in landed.items():
        pages = per.get(search_id, [])
        seen = sum(p[3] for p in pages)
        done = any(p[5] for p in pages)
        if not done:
            reason = "gap" if max(offsets) > seen else "unfinished"
            gaps.add((search_id, query[search_id], len(pages), seen, len(offsets), reason))
        else:
            first = [p for p in pages if p[1] == 0]
            reported = first[0][4] if first else None
            if reported is None or reported != seen:
                mismatches.add((search_id, query[search_id], seen, reported))
    return gaps, mismatches


def psc_verification_monthly(folder: str) -> set[tuple]:
    import datetime as dt

    rows = table(folder, "psc_records")
    months = sorted({r["fetched_at"].date().replace(day=1) for r in rows})
    first, last = months[0], months[-1]
    out = set()
    month = first
    while month <= last:
        end_date = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        end = dt.datetime.combine(end_date, dt.time(), tzinfo=dt.timezone.utc)
        best = {}
        for r in rows:
            if r["fetched_at"] >= end:
                continue
            verified = r["verification_status"] is not None and strip(r["verification_status"]).lower() == "verified"
            rank = (r["fetched_at"], r["ceased_on"] is not None, r["ceased_on"] or dt.date.min, verified)
            if r["psc_id"] not in best or rank > best[r["psc_id"]][0]:
                best[r["psc_id"]] = (rank, r, verified)
        active = [(r, v) for _, r, v in best.values() if r["ceased_on"] is None or r["ceased_on"] >= end_date]
        verified = sum(1 for _, v in active if v)
        out.add((month, len(active), verified, len(active) - verified, verified / len(active) if active else None))
        month = end_date
    return out


def request_wait_budget(folder: str) -> set[tuple]:
    attempts = distinct_attempts(folder)
    picks = deciding(attempts)
    by_request = defaultdict(list)
    for a in attempts.values():
        if a["attempt_no"] <= 5:
            by_request[(a["batch_id"], a["company_number"])].append(a)
    out = set()
    for request, pick in picks.items():
        rows = [a for a in by_request[request] if a["attempt_no"] <= pick["attempt_no"]]
        waits, low, high = 0, 0.0, 0.0
        for a in rows:
            if a["attempt_no"] < pick["attempt_no"] and retriable(a["http_status"]) and a["attempt_no"] < 5:
                ra = None
                if a["http_status"] is not None and (a["http_status"] == 429 or a["http_status"] >= 500):
                    for h in a["headers"] or []:
                        if h["name"].lower() == "retry-after":
                            text = strip(h["value"] or "")
                            if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
                                value = float(text)
                                ra = value if value == value and abs(value) != float("inf") else None
                            break
                if ra is not None:
                    lo = hi = max(ra, 0.0)
                else:
                    lo, hi = min(2.0 ** (a["attempt_no"] - 1), 30.0), min(2.0 ** (a["attempt_no"] - 1) + 1, 30.0)
                waits, low, high = waits + 1, low + lo, high + hi
        first = min(a["requested_at"] for a in rows)
        elapsed = (pick["requested_at"] - first).total_seconds()
        out.add((request[0], request[1], waits, round(low, 6), round(high, 6), round(elapsed, 6), elapsed < low))
    return out


def contract_violation_report(folder: str) -> set[tuple]:
    counts = defaultdict(int)
    companies = defaultdict(set)
    for a in distinct_attempts(folder).values():
        if status_class(a["http_status"]) != "pass":
            continue
        ok, doc = loads(a["body"]) if a["body"] is not None else (False, None)
        kinds = ["malformed_json"] if not ok else violations(doc)
        month = a["requested_at"].date().replace(day=1)
        for kind in kinds:
            counts[(month, kind)] += 1
            companies[(month, kind)].add(a["company_number"])
    return {(m, k, n, len(companies[(m, k)])) for (m, k), n in counts.items()}


def snapshot_volume_anomaly(folder: str, low: float, high: float) -> set[tuple]:
    import datetime as dt

    per_day = defaultdict(int)
    for row in table(folder, "profile_snapshots"):
        per_day[row["fetched_at"].date()] += 1
    day, last = min(per_day), max(per_day)
    days = []
    while day <= last:
        days.append(day)
        day += dt.timedelta(days=1)
    out = set()
    for i, d in enumerate(days):
        before = [per_day.get(x, 0) for x in days[max(0, i - 7): i]]
        base = sum(before) / len(before) if before else None
        n = per_day.get(d, 0)
        ratio = n / base if base else None
        anomaly = base is not None and (n < low * base or n > high * base)
        out.add((d, n, None if base is None else round(base, 6), None if ratio is None else round(ratio, 6), anomaly))
    return out


def search_items(folder: str) -> set[tuple]:
    pages = {}
    for row in table(folder, "search_pages"):
        key = (row["search_id"], row["start_index"])
        if key not in pages or (row["fetched_at"], row["body"]) < (pages[key]["fetched_at"], pages[key]["body"]):
            pages[key] = row
    out = set()
    for search_id, start, *_ in page_cutoff(folder):
        row = pages[(search_id, start)]
        ok, doc = loads(row["body"])
        items = doc.get("items") if ok and isinstance(doc, dict) else None
        for i, item in enumerate(items if isinstance(items, list) else []):
            get = (lambda k: item.get(k) if isinstance(item.get(k), str) else None) if isinstance(item, dict) else (lambda k: None)
            if not isinstance(item, dict):
                v = ["not_object"]
            else:
                v = [k for k in ("company_number", "title") if not isinstance(item.get(k), str)]
                v += [k for k in ("company_status", "company_type") if k in item and item[k] is not None and not isinstance(item[k], str)]
            out.add((search_id, row["query"], start + i, get("company_number"), get("title"), get("company_status"),
                     get("company_type"), not v, tuple(v)))
    return out


def ingest_outcome_daily(folder: str) -> set[tuple]:
    picks = deciding(distinct_attempts(folder))
    lines = defaultdict(int)
    companies = defaultdict(set)
    for k in key_lines(folder):
        pick = picks.get((k["batch_id"], k["company_number"]))
        outcome, _ = request_outcome(pick)
        if pick is None:
            continue
        key = (pick["requested_at"].date(), outcome)
        lines[key] += 1
        companies[key].add(k["company_number"])
    return {(d, o, n, len(companies[(d, o)])) for (d, o), n in lines.items()}


def payload_key_mismatch(folder: str) -> set[tuple]:
    picks = deciding(distinct_attempts(folder))
    out = set()
    for request in {(k["batch_id"], k["company_number"]) for k in key_lines(folder)}:
        pick = picks.get(request)
        outcome, doc = request_outcome(pick)
        if outcome == "ok" and doc["company_number"] != request[1]:
            out.add((request[0], request[1], doc["company_number"], pick["attempt_id"]))
    return out


def latest_docs(folder: str, before=None) -> dict:
    best = {}
    for row in table(folder, "profile_snapshots"):
        if before is not None and row["fetched_at"] > before:
            continue
        key = (row["fetched_at"], row["id"])
        if row["company_number"] not in best or key > best[row["company_number"]][0]:
            best[row["company_number"]] = (key, row)
    return {c: row for c, (_, row) in best.items()}


def status_as_of(folder: str, at) -> set[tuple]:
    out = set()
    for company, row in latest_docs(folder, at).items():
        ok, doc = loads(row["payload"])
        out.add((company, row["id"], row["fetched_at"], status_of(doc) if ok else None))
    return out


def status_transition_counts(folder: str) -> set[tuple]:
    counts, companies = defaultdict(int), defaultdict(set)
    for company, _, previous, status, first in status_changes(folder):
        if not first:
            counts[(previous, status)] += 1
            companies[(previous, status)].add(company)
    return {(p, s, n, len(companies[(p, s)])) for (p, s), n in counts.items()}


def latest_sic_codes(folder: str) -> set[tuple]:
    out = set()
    for company, row in latest_docs(folder).items():
        ok, doc = loads(row["payload"])
        codes = doc.get("sic_codes") if ok and isinstance(doc, dict) else None
        if isinstance(codes, list):
            for i, code in enumerate(codes):
                out.add((company, i, code if isinstance(code, str) else None))
    return out


def stored_hash_audit(folder: str) -> set[tuple]:
    out = set()
    for row in table(folder, "profile_snapshots"):
        if row["payload_hash"] is None:
            continue
        ok, doc = loads(row["payload"])
        computed = digest(doc) if ok else None
        if computed != row["payload_hash"]:
            out.add((row["id"], row["company_number"], row["payload_hash"], computed))
    return out


def refetch_key_list(folder: str) -> set[tuple]:
    definite = {"ok", "not_found", "auth_error", "api_error", "malformed_json", "contract_violation"}
    listings, batches, settled = defaultdict(int), defaultdict(set), set()
    for batch, _, company, outcome, _ in ingest_outcomes(folder):
        listings[company] += 1
        batches[company].add(batch)
        if outcome in definite:
            settled.add(company)
    return {(c, n, len(batches[c])) for c, n in listings.items() if c not in settled}


def search_summaries(folder: str, k: int):
    items = search_items(folder)
    valid = [i for i in items if i[7]]
    hits, searches = defaultdict(int), defaultdict(set)
    for i in valid:
        hits[i[3]] += 1
        searches[i[3]].add(i[0])
    ranked = sorted(hits, key=lambda c: (-hits[c], c))[:k]
    top = {(r + 1, c, hits[c], len(searches[c])) for r, c in enumerate(ranked)}
    def norm(q):
        return re.sub(r"\s+", " ", strip(q)).lower()

    by_key = defaultdict(set)
    for row in table(folder, "search_pages"):
        by_key[norm(row["query"])].add(row["search_id"])
    summary = set()
    for key, ids in by_key.items():
        mine = [i for i in items if i[0] in ids]
        good = [i for i in mine if i[7]]
        summary.add((key, len(ids), len(mine), len(good), len({i[3] for i in good})))
    return top, summary


def profile_staging(folder: str) -> set[tuple]:
    import datetime as dt

    out = set()
    for company, row in latest_docs(folder).items():
        ok, doc = loads(row["payload"])
        doc = doc if ok and isinstance(doc, dict) else {}
        def text(d, k):
            return d.get(k) if isinstance(d.get(k), str) else None

        address = doc.get("registered_office_address") if isinstance(doc.get("registered_office_address"), dict) else {}
        date = text(doc, "date_of_creation")
        date = dt.date.fromisoformat(date) if date and _is_date(date) else None
        codes = doc.get("sic_codes")
        ok_contract = ok and not violations(loads(row["payload"])[1])
        out.add((company, row["id"], text(doc, "company_name"), text(doc, "company_status"), text(doc, "type"),
                 text(doc, "jurisdiction"), text(address, "locality"), text(address, "postal_code"), date,
                 len(codes) if isinstance(codes, list) else 0, ok_contract))
    return out


def company_freshness(folder: str, as_of, max_age) -> set[tuple]:
    stored, fetched = {}, {}
    for row in table(folder, "profile_snapshots"):
        c = row["company_number"]
        stored[c] = max(stored.get(c, row["fetched_at"]), row["fetched_at"])
    for row in snapshot_project(folder):
        c = row["company_number"]
        fetched[c] = max(fetched.get(c, row["fetched_at"]), row["fetched_at"])
    out = set()
    for c in set(stored) | set(fetched):
        seen = max(t for t in (stored.get(c), fetched.get(c)) if t is not None)
        out.add((c, stored.get(c), fetched.get(c), seen, seen < as_of - max_age))
    return out


def search_unfetched(folder: str) -> set[tuple]:
    known = {r["company_number"] for r in table(folder, "profile_snapshots")} | {r["company_number"] for r in snapshot_project(folder)}
    pages = {}
    for row in table(folder, "search_pages"):
        key = (row["search_id"], row["start_index"])
        if key not in pages or (row["fetched_at"], row["body"]) < (pages[key]["fetched_at"], pages[key]["body"]):
            pages[key] = row
    page_of = {}
    for search_id, start, *_ in page_cutoff(folder):
        page_of[search_id, start] = pages[(search_id, start)]["fetched_at"]
    searches, first = defaultdict(set), {}
    for search_id, _, position, company, *_, valid, _ in search_items(folder):
        if not valid or company in known:
            continue
        start = max(s for (sid, s) in page_of if sid == search_id and s <= position)
        searches[company].add(search_id)
        t = page_of[(search_id, start)]
        first[company] = min(first.get(company, t), t)
    return {(c, len(s), first[c]) for c, s in searches.items()}
