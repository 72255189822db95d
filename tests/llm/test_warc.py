"""Pages come back from the archives as they went in."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from pathlib import Path

from snapshot_ledger.llm import warc


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected(pages: list[tuple], least: int = 0) -> set[tuple]:
    """What the archives must hold of (page_id, html) rows with distinct ids."""
    largest = {}
    for page_id, html in pages:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    rows = set()
    for page_id, html in pages:
        size, holder = len((html or "").encode()), largest[html or ""]
        revisit = holder != page_id and size >= least
        rows.add((page_id, "revisit" if revisit else "response", holder if revisit else None, size, digest(html)))
    return rows


# Made-up pages: shared payloads, one that looks like a record, and other odd ones.
PAGES = [(1, "<p>a"), (2, None), (3, ""), (4, "<p>a"), (5, "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (6, "x" * 300_000), (7, "<p>a"), (-8, "\n\n"), (9, "x" * 300_000), (10, "퟿\U0001f600")]


def test_round_trip(spark, workdir):
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://e/{i}\r\nX: ü", html, 1) for i, html in PAGES], "page_id long, url string, html string, Archive int")
    for least, size in ((0, 1 << 20), (3, 1000)):
        index = warc.write_archives(pages, f"{workdir}/{least}", least, size)
        rows = warc.read_records(index, f"{workdir}/{least}").collect()
        assert {tuple(r)[:5] for r in rows} == expected(PAGES, least) and len(rows) == len(PAGES)
        texts = dict(PAGES)
        assert all(r.payload.decode() == (texts[r.page_id] or "") for r in rows if r.record_type == "response")
        assert {(r.page_id, r.url) for r in index.collect()} == {(r.page_id, r.url) for r in pages.collect()}


def test_chosen_records_only(spark, workdir, monkeypatch):
    pages = spark.createDataFrame([(i, "u", f"page {i}" * 50) for i in range(200)], "page_id long, url string, html string")
    index = warc.write_archives(pages, workdir + "/w")
    rows = warc.read_records(index.filter("page_id % 50 = 7"), workdir + "/w").collect()
    assert {r.page_id: r.payload.decode() for r in rows} == {i: f"page {i}" * 50 for i in (7, 57, 107, 157)}


def test_neighbouring_ranges_are_read_at_once(tmp_path, monkeypatch):
    import pyarrow as pa

    (tmp_path / "x").write_bytes(bytes(range(100)))
    reads = []

    class Counted:
        def __init__(self, file):
            self.file, self.seek = file, file.seek

        def read(self, n):
            reads.append(n)
            return self.file.read(n)

    monkeypatch.setattr(warc, "GAP_BYTES", 5)
    with pa.OSFile(str(tmp_path / "x")) as file:
        found = list(warc.fetched(Counted(file), [(0, 3), (3, 2), (9, 1), (50, 2)]))
    assert found == [bytes([0, 1, 2]), bytes([3, 4]), bytes([9]), bytes([50, 51])] and reads == [10, 2]


def test_odd_tables(spark, workdir):
    schema = "page_id long, url string, html string"
    rows = [(None, None, "a"), (None, "u", "a"), (1, "u", "a"), (1, "u", "a"), (0, "u", "a")]
    index = warc.write_archives(spark.createDataFrame(rows, schema), workdir + "/odd")
    found = [(r.page_id, r.record_type, r.refers_to) for r in warc.read_records(index, workdir + "/odd").collect()]
    assert sorted(found, key=str) == sorted([(None, "response", None)] * 2 + [(1, "response", None)] * 2 + [(0, "revisit", 1)], key=str)
    empty = warc.write_archives(spark.createDataFrame([], schema), workdir + "/empty")
    assert warc.read_records(empty, workdir + "/empty").collect() == []


def test_whole_table(spark, tables):
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{tables}/pages.parquet").collect()]
    assert {tuple(r) for r in warc.archive_plan(spark, tables).collect()} == expected(pages)


def test_archives_are_compressed_record_by_record(spark, workdir):
    html = [f"<p>{i}</p>" + "<div class='row'></div>" * 200 for i in range(50)]
    pages = spark.createDataFrame([(i, f"http://e/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.write_archives(pages, workdir + "/w", archive_bytes=100_000).collect()
    archives = {p.name: p.read_bytes() for p in Path(workdir, "w/archives").glob("*.warc.gz")}
    assert len(archives) > 1 and sum(map(len, archives.values())) == sum(r.length for r in index) < sum(map(len, html)) / 4
    for r in index:
        record = gzip.decompress(archives[r.archive][r.offset : r.offset + r.length]).decode()
        assert record.startswith("WARC/1.1\r\n") and record.endswith(f"\r\n\r\n{html[r.page_id]}\r\n\r\n")
    assert sum(gzip.decompress(data).count(b"WARC/1.1\r\n") for data in archives.values()) == len(html)


def test_relative_folder(spark, workdir):
    folder = os.path.relpath(workdir) + "/a b%20c"
    index = warc.write_archives(spark.createDataFrame([(1, "u", "<p>a")], "page_id long, url string, html string"), folder)
    assert [r.payload for r in warc.read_records(index, folder).collect()] == [b"<p>a"]
    assert len(list(Path(folder, "archives").iterdir())) == 1
