"""Web pages as WARC records, and a two-level index of captures that finds and reads them by address.

Each record is a gzip member of its own, so a byte range of an archive file is enough to read it. A payload
that several pages share is stored once; the others are revisits that refer to it. The index sorts captures
by the address with its host reversed (``com,example)/page``) and packs them into compressed blocks. The
directory holds the first key of each block and is searched by bisection before any range is read.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import new_path, read_table, stored

#: Payloads of fewer bytes are stored with every page.
SHARED_BYTES = 100
#: Captures in an index block at least. Larger indexes have larger blocks, so that the directory keeps to MOST_BLOCKS.
BLOCK, MOST_BLOCKS = 3000, 50_000
#: Characters of a key in the directory.
KEY_CHARS = 200
#: Bytes of an archive file that one read covers at most, unless a record is larger.
RANGE_BYTES = 8 << 20

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELD = re.compile(rb"([^:\r\n]+): *([^\r\n]*)\r\n")


def url_key(url: Column) -> Column:
    """The address with its host reversed, without scheme, port and fragment. Null: empty."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.coalesce(F.when(url.rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))).otherwise(url), F.lit(""))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    body = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'\s', '%20', url or '')}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        fields[4:4] = [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archive(pages: DataFrame) -> DataFrame:
    """Write a record per row of ``pages`` and return where each lies: page_id, key, file, offset, length.

    ``pages`` has page_id, url and html; other columns are ignored and a null html is empty. Of the pages
    with equal payloads of SHARED_BYTES or more, the one with the smallest page_id holds it. Every attempt
    of a task writes a file of its own, and only files of attempts that succeeded are listed.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digests = pages.filter(F.octet_length("payload") >= SHARED_BYTES).select("page_id", F.sha2("payload", 256).alias("digest"))
    digests = stored(digests, "payload-digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1")
    revisits = digests.join(firsts, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    roles = pages.withColumn("digest", F.sha2("payload", 256)).join(revisits, ["page_id", "digest"], "left").drop("digest")
    folder = new_path(pages.sparkSession, "archive")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                lengths = []
                for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                    record = _record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)
                    lengths.append(out.write(gzip.compress(record, 6, mtime=0)))
                *starts, offset = accumulate(lengths, initial=offset)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("key"), pa.array([f"{folder}/{name}"] * len(lengths), pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["page_id", "key", "file", "offset", "length"],
                )

    captures = roles.withColumn("key", url_key(F.col("url"))).mapInArrow(write, CAPTURE)
    return stored(captures, "captures")


CAPTURE = "page_id long, key string, file string, offset long, length long"


class CaptureIndex(NamedTuple):
    #: (block, first_key, data): compressed runs of captures in the order of their keys.
    blocks: DataFrame
    #: First key and number of each block, in order: at most MOST_BLOCKS and one more for each partition.
    directory: list[tuple[str, int]]


def build_index(captures: DataFrame) -> CaptureIndex:
    """Sort what write_archive returned by key and pack it into blocks."""
    size = max(BLOCK, captures.count() // MOST_BLOCKS + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list = []

        def block(rows: list) -> pa.RecordBatch:
            data = zlib.compress(json.dumps(rows).encode())
            return pa.RecordBatch.from_arrays([pa.array([rows[0][1]]), pa.array([data], pa.binary())], names=["first_key", "data"])

        for batch in batches:
            rows += zip(*(column.to_pylist() for column in batch.columns), strict=True)
            while len(rows) >= size:
                yield block(rows[:size])
                rows = rows[size:]
        if rows:
            yield block(rows)

    packed = (
        captures.repartitionByRange("key", "page_id")
        .sortWithinPartitions("key", "page_id")
        .mapInArrow(pack, "first_key string, data binary")
        .select(F.monotonically_increasing_id().alias("block"), "first_key", "data")
    )
    blocks = stored(packed, "capture-index")
    directory = blocks.select(F.substring("first_key", 1, KEY_CHARS), "block").collect()
    return CaptureIndex(blocks, sorted(map(tuple, directory), key=lambda entry: entry[1]))


def blocks_of(key: str, directory: list[tuple[str, int]]) -> list[int]:
    """Numbers of the blocks that may hold a key, by bisection."""
    key = key[:KEY_CHARS]
    first = max(0, bisect_left(directory, key, key=lambda entry: entry[0]) - 1)
    return [block for _, block in directory[first : bisect_right(directory, key, key=lambda entry: entry[0])]]


def find_captures(index: CaptureIndex, urls: DataFrame) -> DataFrame:
    """The captures of every address in ``urls`` (column url); unknown addresses have none, repeated ones count once."""
    directory = urls.sparkSession.sparkContext.broadcast(index.directory)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {block for key in batch.column("key").to_pylist() for block in blocks_of(key, directory.value)}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["block"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                columns = zip(*json.loads(zlib.decompress(data.as_py())), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["page_id", "key", "file", "offset", "length"])

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    needed = keys.mapInArrow(search, "block long").distinct()
    captures = index.blocks.join(needed, "block", "left_semi").select("data").mapInArrow(unpack, CAPTURE)
    return captures.join(keys, "key", "left_semi")


def parse_record(member: bytes) -> dict:
    """The page, type, reference and payload of one gzip member of an archive."""
    record = gzip.decompress(member)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.decode().lower(): value.decode() for name, value in _FIELD.findall(head + b"\r\n")}
    payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    return {
        "page_id": page("warc-record-id"),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "payload": payload,
    }


def read_captures(captures: DataFrame) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload) of captures, by range reads; neighbours are read at once."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges: list[list] = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                last = ranges[-1] if ranges else None
                if last and last[0] == file and last[2] == offset and offset + length - last[1] <= RANGE_BYTES:
                    last[2] += length
                    last[3].append(length)
                else:
                    ranges.append([file, offset, offset + length, [length]])
            for file, start, end, lengths in ranges:
                files, path = fs.FileSystem.from_uri(file)
                with files.open_input_file(path) as archive:
                    data = archive.read_at(end - start, start)
                at, records = 0, []
                for length in lengths:
                    records.append(parse_record(data[at : at + length]))
                    at += length
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    part = F.floor(F.col("offset") / (8 * RANGE_BYTES))
    ordered = captures.repartition("file", part).sortWithinPartitions("file", "offset").select("file", "offset", "length")
    return ordered.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload binary")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, look all their addresses up in the index and report each record as read back."""
    pages = read_table(spark, folder, "pages")
    index = build_index(write_archive(pages))
    records = stored(
        read_captures(find_captures(index, pages)).select(
            "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
        ),
        "records-read",
    )
    whole = records.filter("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    sources = whole.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    revisits = records.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(sources, "refers_to")
    return whole.unionByName(revisits)
