"""Web archives: write pages as WARC records, read them back, and index the captures.

Tasks write archives to the session's shared storage, one gzip member a record.  A payload that
occurs more than once is stored once; the other captures are revisit records that refer to it.

Each archive that is read gives a run of captures, sorted by URL key and time.  The runs are dealt
into key ranges, and in each range a loser tree merges them, so that all captures end up in one
global order, which keeps each URL's history together.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.llm.storage import stored
from lightmaps.session import new_work_dir

#: Least payload, in bytes, that is worth a revisit record.
REVISIT_BYTES = 1000
#: An archive is closed when it has reached this size in bytes.
ARCHIVE_BYTES = 64 << 20
#: Captures merged in one task, about.
MERGED = 200_000

CAPTURE = ("archive string, position long, url_key string, captured_at timestamp, page_id long, url string, "
           "record_type string, refers_to long, payload_bytes long, payload_digest string")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def url_key(url: str | None) -> str:
    """The host's parts from the right, then path and query: captures of one page share it.

    Scheme, port, a leading ``www.``, letter case of the host and fragments don't matter.
    """
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # no valid URL, such as an unclosed IPv6 address
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record(page_id: int, url: str | None, at: datetime, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with the payload, or a revisit without it."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = head + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {target}")
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; Spark's names for S3 are understood."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record under ``folder``; the archives' paths.

    Null pages have an empty payload.  Of equal payloads of at least ``REVISIT_BYTES`` that with the
    largest page_id is the response.  ``captured_at`` gives the time of a capture; where that column
    is missing or null, it is the start of 1970.  Repeated rows are captures of their own.  A task that runs again writes new files, and
    only those of the run that counts are returned.  ``folder`` is a path or URI that pyarrow can write to.
    """
    at = F.col("captured_at").cast("timestamp") if "captured_at" in pages.columns else F.lit(None).cast("timestamp")
    source = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
                          F.coalesce(at, F.timestamp_seconds(F.lit(0))).alias("captured_at"))
    source = source.withColumn("digest", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha1("payload")))
    keys = source.where("digest IS NOT NULL").select("page_id", "digest")
    latest = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(latest, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        store.create_dir(root, recursive=True)
        written, out, size = [], None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    written.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(written[-1], compression=None), 0
                payload = row["payload"]
                size += out.write(gzip.compress(record(row["page_id"], row["url"], row["captured_at"], payload,
                                                       hashlib.sha1(payload).hexdigest(), row["refers_to"]), 2, mtime=0))
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(written, pa.string())], ["archive"])

    return stored(source.join(revisits, ["page_id", "digest"], "left").mapInArrow(write, "archive string"), "archives")


def records(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """(position, content) of each gzip member of an archive that arrives in chunks."""
    position, member, parts = 0, zlib.decompressobj(31), []
    begin = 0
    for chunk in chunks:
        while chunk:
            parts.append(member.decompress(chunk))
            rest = member.unused_data
            position += len(chunk) - len(rest)
            chunk = rest
            if member.eof:
                yield begin, b"".join(parts)
                begin, member, parts = position, zlib.decompressobj(31), []


def parse(content: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields, by lower-case name, and its payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    block = rest[: int(fields["content-length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The captures in archives (archive), each archive's sorted by URL key, time and page_id.

    Payloads of responses are checked against the digest they were written with.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = opened(folder)
        for archive in (path for batch in batches for path in batch.column(0).to_pylist()):
            run = []
            with store.open_input_stream(archive, compression=None) as source:
                for position, content in records(iter(lambda: source.read(1 << 20), b"")):
                    fields, payload = parse(content)
                    number = lambda name: int(fields[name][10:-1]) if name in fields else None
                    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                    size = int(fields["x-payload-length"])
                    if kind == "response" and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
                        raise ValueError(f"{archive} is damaged at byte {position}")
                    url = fields.get("warc-target-uri")
                    at = datetime.strptime(fields["warc-date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
                    run.append((archive, position, url_key(url), at, number("warc-record-id"), url, kind, number("warc-refers-to"), size, digest))
            run.sort(key=capture_order)
            yield _captures(run)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, CAPTURE)


def capture_order(row: tuple) -> tuple:
    """URL key, time and page_id of a capture, then its place."""
    return row[2], row[3], row[4], row[0], row[1]


_ARROW = [("archive", pa.string()), ("position", pa.int64()), ("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")),
          ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
          ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, _ARROW)], [name for name, _ in _ARROW])


def merged(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of captures with a loser tree.

    Each inner node keeps the run that lost there, so replacing the least capture costs one comparison
    for each level.
    """
    sources = [iter(run) for run in runs]
    n = len(sources)
    heads: list[tuple | None] = [next(s, None) for s in sources]
    keys = [capture_order(h) if h else None for h in heads]

    def before(a: int, b: int) -> bool:
        """Ended runs come last."""
        return keys[b] is None or keys[a] is not None and keys[a] <= keys[b]

    losers = [-1] * max(1, n)

    def climb(run: int) -> int:
        """Play a run against the losers on its way up; the winner, or -1 where an opponent is missing yet."""
        node = (run + n) // 2
        while node:
            if losers[node] == -1:
                losers[node] = run
                return -1
            if not before(run, losers[node]):
                run, losers[node] = losers[node], run
            node //= 2
        return run

    winner = -1
    for run in range(n):
        winner = max(winner, climb(run))
    while n and keys[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        keys[winner] = capture_order(heads[winner]) if heads[winner] else None
        winner = climb(winner)


def capture_history(captures: DataFrame) -> DataFrame:
    """All captures in one order, by URL key, time and page_id, over the partitions of the result."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(row[0], []).append(row)
        # A run may arrive in several parts; sorting what is nearly in order costs little.
        rows: list[tuple] = []
        for row in merged([sorted(run, key=capture_order) for run in runs.values()]):
            rows.append(row)
            if len(rows) == 10_000:
                yield _captures(rows)
                rows = []
        yield _captures(rows)

    ranges = 1 + captures.count() // MERGED
    return captures.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURE)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives on the session's shared storage, read them back and order the captures."""
    folder = new_work_dir(pages.sparkSession, "warc")
    return capture_history(stored(read_archives(write_archives(pages, folder), folder), "capture-runs"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How every page is kept in the archives: as a response, or as a revisit of an equal one."""
    return archive_pages(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
