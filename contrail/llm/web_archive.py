"""Web archives (WARC) written with an index first, and read back by byte ranges.

Every page becomes one gzip member of an archive file.  The index holds, per
record, its archive, offset, length, URL and payload digest; it is stored as
Parquet, so records are selected by plain DataFrame filters.  Reading sorts
the selected records by place and joins nearby ones into one range request.

Files are written and read with ``pyarrow.fs``, which reaches local folders,
HDFS and object stores by URI.  An archive's name is new for every task
attempt and only finished attempts enter the index, so a lost executor never
damages an archive that is in use.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 1 << 30  # an archive is closed once it is this large
JOIN_GAP = 64 << 10  # records at most this far apart are read in one request ...
JOIN_BYTES = 8 << 20  # ... of at most about this size
TASK_BYTES = 128 << 20  # records read by one task, or fewer if there are more task slots than that needs
INDEX = "page_id long, url string, record_type string, refers_to long, digest string, archive string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"

_SALTS = 32
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = re.compile(r"<urn:page:(-?\d+)>")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit that points to an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]+', lambda m: ''.join(f'%{ord(c):02X}' for c in m[0]), url or 'about:blank')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int, str, str, int, int, str, bytes | None]:
    """page id, URL, type, page referred to (itself for a response), payload length, payload digest and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page_id = int(_PAGE.match(fields["WARC-Record-ID"])[1])
    if fields["WARC-Type"] == "revisit":
        size = int(http.rsplit(b"Content-Length: ", 1)[1])
        refers_to = int(_PAGE.match(fields["WARC-Refers-To"])[1])
        return page_id, fields["WARC-Target-URI"], "revisit", refers_to, size, fields["WARC-Payload-Digest"][5:], None
    return page_id, fields["WARC-Target-URI"], "response", page_id, len(payload), payload_digest(payload), payload


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if re.match(r"\w+:", folder) else f"file://{folder}")


def _write(folder: str, date: str, archive_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                index = []
                for page_id, url, refers_to, payload in zip(batch["page_id"], batch["url"], batch["refers_to"], batch["payload"]):
                    if out is None or offset >= archive_bytes:
                        if out is not None:
                            out.close()
                        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    target = None if refers_to == page_id else refers_to
                    digest = payload_digest(payload)
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    member = packer.compress(build_record(page_id, url, payload, digest, target, date)) + packer.flush()
                    out.write(member)
                    kind = "response" if target is None else "revisit"
                    index.append((page_id, url, kind, refers_to, digest, name, offset, len(member)))
                    offset += len(member)
                yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    return run


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_from_bytes: int = 0,
    captured_at: dt.datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page below ``folder`` and return the index, stored there as ``index``.

    Of pages with equal payloads of at least ``revisit_from_bytes`` bytes, the
    smallest id is a response and the others are revisits of it.  A NULL
    payload is written as an empty one and a NULL URL as ``about:blank``.
    Pages need an integer id: rows without one are left out, and rows that
    repeat an id are all written, whether their payloads are equal or not.
    """
    spark = pages.sparkSession
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("key", F.sha2("payload", 256))
    # Which pages revisit which is found on ids and digests alone.  A digest
    # may belong to a large share of all pages, so its one row is repeated
    # for every salt and the pages are spread over the salts.
    keys = rows.where(F.octet_length("payload") >= revisit_from_bytes).select("page_id", "key")
    groups = keys.groupBy("key").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    salted = keys.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int"))
    revisits = (
        salted.join(groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))), ["key", "salt"])
        .where("page_id > first")
        .groupBy("page_id", "key")
        .agg(F.min("first").alias("refers_to"))
    )
    _create_folder(pages, folder)
    targets = rows.join(revisits, ["page_id", "key"], "left").withColumn("refers_to", F.coalesce("refers_to", "page_id"))
    index = _without_self(targets.mapInPandas(_write(folder, date, archive_bytes), INDEX))
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _without_self(records: DataFrame) -> DataFrame:
    """Responses refer to no page.  Python sides carry a page's own id instead: NULLs would turn ids into floats."""
    return records.withColumn("refers_to", F.when(F.col("refers_to") != F.col("page_id"), F.col("refers_to")))


def _create_folder(pages: DataFrame, folder: str) -> None:
    jvm = pages.sparkSession.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(pages.sparkSession.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def join_ranges(places: list[tuple[int, int]], gap: int = JOIN_GAP, most: int = JOIN_BYTES) -> list[tuple[int, int, int]]:
    """Requests (offset, length, records) that cover sorted (offset, length) places of one archive."""
    requests: list[list[int]] = []
    for offset, length in places:
        if requests and offset - sum(requests[-1][:2]) <= gap and offset + length - requests[-1][0] <= most:
            requests[-1][1] = max(requests[-1][1], offset + length - requests[-1][0])
            requests[-1][2] += 1
        else:
            requests.append([offset, length, 1])
    return [tuple(r) for r in requests]


def _read(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for name, part in batch.groupby("archive", sort=True):
                places = sorted(zip(part["offset"].tolist(), part["length"].tolist()))
                with store.open_input_file(f"{root}/{name}") as archive:
                    at = 0
                    for start, size, count in join_ranges(places):
                        data = archive.read_at(size, start)
                        records = [
                            parse_record(zlib.decompress(data[a - start : a - start + n], 31)) for a, n in places[at : at + count]
                        ]
                        at += count
                        yield pd.DataFrame(records, columns=columns)

    return run


def read_archives(selected: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """The records of the selected index rows, read from the archives below ``folder``.

    Returns page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload (NULL for a revisit).  Length and digest are
    those of the full payload: computed from the bytes read for a response,
    taken from the record for a revisit.
    """
    by_place = [F.col("archive"), F.col("offset")]
    placed = selected.select("archive", "offset", "length")
    if partitions is None:  # the index is small, so Spark would plan too few tasks from its size
        total = placed.agg(F.sum("length")).first()[0] or 0
        slots = placed.sparkSession.sparkContext.defaultParallelism
        partitions = max(-(-total // TASK_BYTES), min(slots, total >> 20), 1)
    spread = placed.repartitionByRange(partitions, *by_place)
    return _without_self(spread.sortWithinPartitions(*by_place).mapInPandas(_read(folder), RECORDS))
