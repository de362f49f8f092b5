"""Web archives: pages written as WARC records, read back, and indexed in global order of URL and time."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from manyfold.session import checkpoint_dir

RECORDS_PER_ARCHIVE = 5000
INDEX_ROWS_PER_TASK = 200_000
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: every five hexadecimal digits make four of base 32."""
    hexed = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: Column, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0) -> None:
    """Write one WARC record per row to compressed archives in the new folder ``path``.

    Of records whose payloads are equal and have at least ``least_bytes`` bytes, the one with the smallest id is a response
    and holds the payload; the others are revisits that refer to it. Null pages count as empty. Rows that repeat an id are
    records of the same kind. White space in a URL is written as %20, and a null URL as an empty one. ``captured_at`` is a
    timestamp in the session's time zone. Other columns are not read.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"[\x00-\x20]+", "%20")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), url.alias("url"), payload.alias("payload"), captured_at.alias("at"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload"))).withColumn("size", F.octet_length("payload"))
    shared = (rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    rows = rows.join(shared, "digest", "left")
    again = (F.col("size") >= least_bytes) & (F.col("first") < F.col("id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    block = F.concat(F.lit(_HTTP), F.col("size").cast("string"), F.lit(_END))
    block = F.when(again, block).otherwise(F.concat(block, F.col("payload")))
    lines = [F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))), F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
             F.concat(F.lit("WARC-Date: "), F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
             F.when(again, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
             F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)
    # Every record ends with two line ends, which is what the writer puts after each row.
    (rows.select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
     .option("lineSep", _END).option("compression", "gzip").text(path))


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """(offset, record header, HTTP header, payload) of every record, found by its stated length."""
    at, fields = 0, lambda head: {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    while at < len(data):
        start = data.index(b"\r\n\r\n", at) + 4
        header = fields(data[at:start - 4])
        end = start + int(header["content-length"])
        http, _, payload = data[start:end].partition(b"\r\n\r\n")
        yield at, header, fields(http), payload
        if data[end:end + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where its length says")
        at = end + 4


def url_key(url: str) -> str:
    """The host's parts from the top down, then path and query, in lower case, so that pages of a domain sort together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives in a folder, with digests computed anew from the payloads that were read.

    Each archive's rows come sorted by URL key, time and page.
    """
    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for offset, header, http, payload in parse_records(zlib.decompress(content.as_py(), 47)):
                    digest, revisit = header["warc-payload-digest"].removeprefix("sha1:"), header["warc-type"] == "revisit"
                    if not revisit and digest != (digest := base64.b32encode(hashlib.sha1(payload).digest()).decode()):
                        raise ValueError(f"{name}: the payload at byte {offset} does not match its digest")
                    number = lambda field: int(re.search(r"\d+|-\d+", header[field].rpartition(":")[2])[0])
                    url = header["warc-target-uri"]
                    rows.append((url_key(url), header["warc-date"], number("warc-record-id"), url,
                                 int(http["content-length"]) if revisit else len(payload), digest, header["warc-type"],
                                 number("warc-refers-to") if revisit else None, name.rpartition("/")[2], offset))
                rows.sort(key=lambda r: r[:3])
                yield pa.RecordBatch.from_pylist([dict(zip(_INDEX.names, r)) for r in rows], _INDEX)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(read, "url_key string, captured_at string, page_id long, url string, payload_bytes long, "
                                  "payload_digest string, record_type string, refers_to long, archive string, offset long")


_INDEX = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64())])


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All entries of sorted runs in order, by a loser tree: each entry costs one match per level.

    Inner nodes keep the run that lost there, so that only the path from the winner's leaf to the root is played again.
    """
    k = len(runs)
    heads, places = [run[0] if run else None for run in runs], [0] * k
    beats = lambda a, b: heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)
    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        places[winner] += 1
        heads[winner] = runs[winner][places[winner]] if places[winner] < len(runs[winner]) else None
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def merged_index(records: DataFrame, parts: int = 1) -> DataFrame:
    """The records in global order of URL key, time and page, in ``parts`` ranges of about equal size.

    A range gets its piece of every archive's sorted run and merges them. Ranges are cut within a URL's history too, so a host
    or URL with many captures takes several tasks. An empty table gives an empty index.
    """
    order = ["url_key", "captured_at", "page_id"]

    def merge(batches):
        table = pa.Table.from_batches(list(batches), _INDEX)
        keys = list(zip(*(table.column(c).to_pylist() for c in order), range(len(table))))
        archives, runs = table.column("archive").to_pylist(), []
        for i, key in enumerate(keys):
            if not i or archives[i] != archives[i - 1]:
                runs.append([])
            runs[-1].append(key)
        yield from table.take(pa.array([key[-1] for key in merge_runs(runs)], pa.int64())).to_batches(10_000)

    ranges = records.repartitionByRange(parts, *order).sortWithinPartitions("archive", *order)
    return ranges.mapInArrow(merge, records.schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder beside the checkpoints, read the archives back, and return their merged index.

    The pages carry no capture time, so they count as fetched one a second, in order of their ids.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(pages, path, F.timestamp_seconds(F.lit(1_767_225_600) + F.col("page_id")))
    index = merged_index(read_archives(spark, path), math.ceil((pages.count() + 1) / INDEX_ROWS_PER_TASK))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")
