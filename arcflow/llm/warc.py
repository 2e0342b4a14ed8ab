"""Web archives (WARC) with a two-level capture index.

Pages are written as gzipped records, repeated payloads as revisits of the page
that holds them. Captures are then sorted by URL key, with the host reversed so
that a site stays together, and stored in compressed blocks. A sparse directory
holds the first key of each block. To find a URL, a binary search in the
directory names its blocks, and the lines of a block name the byte ranges of
the records: nothing else is read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_BLOCK = 2000
#: The directory stays small enough to send to every task.
MAX_BLOCKS = 100_000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "<urn:x-page:{}>"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """``http://www.example.com/a?b`` -> ``com,example,www)/a?b``, without
    white space; a text that is no URL is its own key."""
    text = re.sub(r"\s", "%20", url or "")
    try:
        parts = urlsplit(text)
        host, port = parts.hostname, parts.port
    except ValueError:
        return text
    if not host:
        return text
    place = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return f"{place}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


@lru_cache(maxsize=64)
def _place(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a Hadoop-style URI."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One gzipped record: a response, or a revisit of page ``refers_to``."""
    block = HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {PAGE.format(page_id)}",
        "WARC-Target-URI: " + re.sub(r"\s", "%20", url or "urn:x-none"),
        f"WARC-Date: {captured}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: {PAGE.format(refers_to)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, in lower case, and HTTP payload of one gzipped record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    headers = {k.lower(): v for k, v in fields.items()}
    block = rest[: int(headers["content-length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, captured: str, min_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) into WARC files under ``folder``,
    which all executors share, and returns where each capture lies: key,
    page_id, file, offset, length.

    Of pages with one payload of at least ``min_bytes`` bytes, that with the
    largest page_id is a response and the others revisit it. A null html is an
    empty payload. A task that is tried again writes a new file; captures only
    name files that were finished.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    holders = keyed.groupBy("sha1").agg(F.max("page_id").alias("holder"))
    revisits = (F.length("payload") >= min_bytes) & (F.col("page_id") != F.col("holder"))
    typed = keyed.join(holders, "sha1").select("page_id", "url", "payload", F.when(revisits, F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, offset = f"{folder}/archive/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                if out is None:
                    files, path = _place(name)
                    files.create_dir(path.rpartition("/")[0], recursive=True)
                    out = files.open_output_stream(path, compression=None)
                data = record_bytes(page_id, url, payload, None if pd.isna(refers_to) else int(refers_to), captured)
                out.write(data)
                rows.append((url_key(url), page_id, name, offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return typed.mapInPandas(write, "key string, page_id long, file string, offset long, length long").checkpoint()


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sorts ``captures`` by key into compressed blocks under ``folder`` and
    returns their directory: first_key, last_key, file, offset, length. It is
    also stored, in ``folder``/directory."""
    per_block = max(LINES_PER_BLOCK, -(-captures.count() // MAX_BLOCKS))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, offset, waiting = f"{folder}/index/{uuid.uuid4().hex}.cdxj.gz", None, 0, []

        def put(lines: list[tuple]) -> tuple:
            nonlocal out, offset
            if out is None:
                files, path = _place(name)
                files.create_dir(path.rpartition("/")[0], recursive=True)
                out = files.open_output_stream(path, compression=None)
            text = "".join(f"{key} {json.dumps(rest)}\n" for key, *rest in lines)
            data = gzip.compress(text.encode("utf-8", "surrogatepass"), mtime=0)
            out.write(data)
            offset += len(data)
            return lines[0][0], lines[-1][0], name, offset - len(data), len(data)

        columns = ["first_key", "last_key", "file", "offset", "length"]
        for batch in batches:
            waiting += batch.itertuples(index=False, name=None)
            full = len(waiting) // per_block * per_block
            yield pd.DataFrame([put(waiting[k : k + per_block]) for k in range(0, full, per_block)], columns=columns)
            waiting = waiting[full:]
        if waiting:
            yield pd.DataFrame([put(waiting)], columns=columns)
        if out is not None:
            out.close()

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    schema = "first_key string, last_key string, file string, offset long, length long"
    ordered.mapInPandas(write, schema).write.parquet(f"{folder}/directory")
    return captures.sparkSession.read.parquet(f"{folder}/directory")


class RangeReader:
    """Reads byte ranges; the files last used stay open."""

    def __init__(self) -> None:
        self.open = lru_cache(maxsize=64)(lambda name: _place(name)[0].open_input_file(_place(name)[1]))

    def read(self, name: str, offset: int, length: int) -> bytes:
        return self.open(name).read_at(length, offset)

    def lines(self, name: str, offset: int, length: int) -> Iterator[tuple]:
        """The captures of an index block: key, page_id, file, offset, length."""
        for line in gzip.decompress(self.read(name, offset, length)).decode("utf-8", "surrogatepass").split("\n")[:-1]:
            key, _, rest = line.partition(" ")
            yield key, *json.loads(rest)

    def records(self, captures: Iterable[tuple]) -> Iterator[tuple]:
        for _, page_id, name, offset, length in sorted(captures, key=lambda c: c[2:4]):
            headers, payload = parse_record(self.read(name, offset, length))
            target = re.search(r"(-?\d+)>$", headers.get("warc-refers-to", ""))
            whole = target is None
            digest = headers["warc-payload-digest"].removeprefix("sha1:")
            if whole and digest != _digest(payload):
                raise ValueError(f"page {page_id} in {name} does not match its digest")
            yield page_id, len(payload) if whole else None, digest, headers["warc-type"], None if whole else int(target[1]), payload if whole else None


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64", "refers_to": "Int64"})


def read_archives(directory: DataFrame) -> DataFrame:
    """All records that the index names, block by block."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = RangeReader()
        for batch in batches:
            for block in batch[["file", "offset", "length"]].itertuples(index=False):
                captures = list(reader.lines(*block))
                for at in range(0, len(captures), 256):
                    yield _frame(list(reader.records(captures[at : at + 256])))

    spread = directory.repartition(max(1, directory.sparkSession.sparkContext.defaultParallelism), "file", "offset")
    return spread.mapInPandas(read, RECORD)


def find_captures(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """The records of each URL in ``urls`` (url), with that URL; one without a
    capture has no row. Searches the directory, then reads only byte ranges."""
    blocks = spark.read.parquet(f"{folder}/directory").orderBy("first_key", "last_key").collect()
    sent = spark.sparkContext.broadcast([tuple(b) for b in blocks])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, blocks = RangeReader(), sent.value
        firsts, lasts = [b[0] for b in blocks], [b[1] for b in blocks]
        for batch in batches:
            for url in batch["url"]:
                key = url_key(url)
                near = blocks[bisect_left(lasts, key) : bisect_right(firsts, key)]
                for block in near:
                    found = [c for c in reader.lines(*block[2:]) if c[0] == key]
                    yield _frame(list(reader.records(found))).assign(url=url)

    return urls.select("url").mapInPandas(find, RECORD + ", url string")


def archive_pages(pages: DataFrame, folder: str, captured: str) -> DataFrame:
    """Archives ``pages``, indexes them and reads every capture back through the
    index: page_id, payload_bytes and payload_digest of the full payload,
    record_type and refers_to. Repeated rows are captured as often as they
    occur."""
    directory = write_index(write_archives(pages, folder, captured), folder)
    records = read_archives(directory).drop("payload").checkpoint()
    sizes = records.where("refers_to IS NULL").groupBy(F.col("page_id").alias("refers_to")).agg(F.max("payload_bytes").alias("_bytes"))
    return records.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
