"""Web pages as WARC archives with an index, and reads of chosen records by byte range.

Pages are dealt into archives of bounded size, where they lie in a fixed order. Every record
is a gzip member of its own, as usual in .warc.gz files, so it can be read without those
before it. Records are compressed before they are dealt out; the task that writes an archive
returns its part of the index (archive, offset, length, URL, digest). A payload that several
pages share is stored once, in the response with the largest page_id; the others become
revisits that refer to it.

Records are read through the index. Chosen rows are sorted by archive and offset, and
neighbouring byte ranges are fetched together.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_ledger.llm.text_arrays import stored
from snapshot_ledger.session import fresh_work_dir, full_uri

ARCHIVE_BYTES = 32 << 20
# Ranges this close are fetched together, up to about this many bytes at once.
GAP_BYTES = 64 << 10
FETCH_BYTES = 8 << 20
# A task reads about this much, compressed.
TASK_BYTES = 16 << 20
# Pages that share a payload are spread over this many tasks to find their response.
SPREAD = 16
BREAK = "\r\n"
END = BREAK * 2
# Digits of Spark's base 32 numbers, and those of RFC 4648.
COUNTING, LETTERED = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

PAGE = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
INDEX = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, offset long, length long"
RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
FIELD = re.compile(rb"^([\w-]+): ?(.*?)\r?$", re.M)


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32: every five hexadecimal digits are four letters."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), COUNTING, LETTERED)


def measured(pages: DataFrame) -> DataFrame:
    """Pages with the size and digest of their payloads; a null html is an empty payload."""
    html = F.coalesce("html", F.lit(""))
    size, digest = F.octet_length(html).cast("long"), base32_sha1(F.encode(html, "UTF-8"))
    return pages.select("page_id", "url", html.alias("html"), size.alias("payload_bytes"), digest.alias("payload_digest"))


def shared_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Payloads of several pages, and the page whose record holds them, once for each part."""
    return (
        pages.filter((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .select("payload_digest", "holder", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    )


def with_places(pages: DataFrame, shared: DataFrame, archives: int) -> DataFrame:
    """Add each page's archive, record_type and refers_to."""
    part = F.pmod(F.hash("page_id"), F.lit(SPREAD))
    refers = F.when(F.col("page_id") < F.col("holder"), F.col("holder"))
    joined = pages.withColumn("part", part).join(shared, ["payload_digest", "part"], "left").withColumn("refers_to", refers)
    archive = F.pmod(F.xxhash64("page_id", "payload_digest"), F.lit(archives)).cast("int")
    kind = F.when(refers.isNotNull(), "revisit").otherwise("response")
    return joined.withColumns({"record_type": kind, "archive": archive}).drop("part", "holder")


def stored_bytes() -> Column:
    """Bytes of the payload within the record itself: none in a revisit."""
    return F.when(F.col("record_type") == "revisit", 0).otherwise(F.col("payload_bytes"))


def record_head() -> Column:
    """All of a record before its payload: WARC fields, then the HTTP header."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("payload_bytes"), F.lit(END))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    revisit = F.col("record_type") == "revisit"
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">")),
        "WARC-Date": now,
        # A line break or another control character in a URL would end the field.
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        "WARC-Refers-To": F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http) + stored_bytes()).cast("string"),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit("")) for name, value in fields.items()]
    return F.concat(F.lit(f"WARC/1.1{BREAK}"), *lines, F.lit(BREAK), http)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page as a record and return the index.

    ``pages`` has page_id BIGINT, url and html; the payload is the html in UTF-8 (null:
    empty). Of pages with equal payloads of ``least_bytes`` or more, the largest page_id is
    the response and the others revisit it. Rows that repeat that page_id are responses too,
    and so are pages with a null page_id. A null url has no field in the record. Extra
    columns are left out. ``path`` must be a new folder on storage that all executors reach,
    with Spark and with pyarrow; it gets the folders index and archives. An empty table
    gives an empty index.
    """
    spark = pages.sparkSession
    sizes = stored(measured(pages).drop("html"), "page-payloads")
    shared = stored(shared_payloads(sizes, least_bytes), "shared-payloads")
    archives = max(1, -(-(sizes.agg(F.sum("payload_bytes")).first()[0] or 0) // archive_bytes))

    folder_uri = full_uri(spark, f"{path}/archives")
    # A revisit's payload isn't moved, as its record doesn't hold it.
    payload = F.when(F.col("record_type") == "revisit", "").otherwise(F.col("html"))
    record = F.concat(record_head(), payload, F.lit(END)).cast("binary")
    # Without Arrow, a worker gets few records at a time, however large they are.
    member = F.udf(lambda data: gzip.compress(data, 6, mtime=0), "binary", useArrow=False)
    records = with_places(measured(pages), shared, archives).select(*PAGE, "archive", member(record).alias("member"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        system, folder = located(folder_uri)
        system.create_dir(folder)
        # A task that runs again writes another file; the index names only the one that counts.
        name, end = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as file:
            for batch in chain([first], batches):
                places = []
                for data in batch["member"]:
                    file.write(data.as_buffer())
                    places.append((name, end, len(data.as_buffer())))
                    end += places[-1][2]
                columns = [pa.array(c, k) for c, k in zip(zip(*places), (pa.string(), pa.int64(), pa.int64()))]
                if places:
                    yield pa.RecordBatch.from_arrays([*[batch[c] for c in PAGE], *columns], [*PAGE, "archive", "offset", "length"])

    # Every archive is written by a task of its own.
    dealt = records.repartitionById(archives, F.col("archive")).sortWithinPartitions("page_id", "payload_digest", "url")
    dealt.select(*PAGE, "member").mapInArrow(write, INDEX).write.parquet(f"{path}/index")
    return spark.read.schema(INDEX).parquet(f"{path}/index")


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def fetched(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """The bytes of sorted (offset, length) ranges, neighbours read at once."""
    start = 0
    while start < len(ranges):
        first, stop = ranges[start][0], start + 1
        end = first + ranges[start][1]
        while stop < len(ranges) and ranges[stop][0] - end <= GAP_BYTES and sum(ranges[stop]) - first <= FETCH_BYTES:
            end = max(end, sum(ranges[stop]))
            stop += 1
        file.seek(first)
        data = file.read(end - first)
        for offset, length in ranges[start:stop]:
            yield data[offset - first : offset - first + length]
        start = stop


def parsed(record: bytes) -> tuple:
    """A record's values in the order of RECORD; the payload's digest is computed anew."""
    head, _, block = record.partition(END.encode())
    fields = {name.lower(): value.decode() for name, value in FIELD.findall(head)}
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:none>") != "<urn:page:none>" else None
    http, _, payload = block[: int(fields[b"content-length"])].partition(END.encode())
    if fields[b"warc-type"] == "revisit":
        size = int(dict(FIELD.findall(http))[b"Content-Length"])
        return number(b"warc-record-id"), "revisit", number(b"warc-refers-to"), size, fields[b"warc-payload-digest"].removeprefix("sha1:"), None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return number(b"warc-record-id"), fields[b"warc-type"], None, len(payload), digest, payload


def read_records(index: DataFrame, path: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` names (all or any rows of it), read from the archives.

    Columns: page_id, record_type, refers_to, payload_bytes and payload_digest of the full
    payload, and the payload (null in revisits, or if ``payloads`` is false).
    """
    chosen = index.select("archive", "offset", "length")
    folder_uri = full_uri(index.sparkSession, f"{path}/archives")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["archive"].to_pylist()
            ranges = list(zip(batch["offset"].to_pylist(), batch["length"].to_pylist()))
            for name in dict.fromkeys(names):
                system, place = located(f"{folder_uri}/{name}")
                rows, held = [], 0
                with system.open_input_file(place) as file:
                    for data in map(gzip.decompress, fetched(file, [r for r, n in zip(ranges, names) if n == name])):
                        rows.append(parsed(data) if payloads else (*parsed(data)[:-1], None))
                        held += len(data) if payloads else 0
                        if held > FETCH_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                yield batch_of(rows)

    # The index is small beside what it points to, so the bytes to read set the number of tasks.
    tasks = max(1, -(-(chosen.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES))
    return chosen.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in RECORD.split(", ")])


def archive_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and read every record back."""
    path = fresh_work_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_records(index, path, payloads=False).drop("payload")
