"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip members of archive files in the shared folder.  The
index sorts captures by reversed-host address keys into compressed blocks and
keeps a sparse directory with the first key of each block.  A lookup searches
the directory, reads one block, searches it, and reads only the record's range.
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

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.shared import read_table, written
from orderpulse.llm.url_filter import host_and_path
from orderpulse.session import scratch_path

#: Shorter payloads are always stored in full.
LEAST_REVISIT = 100
#: Captures per index block, at least, and index blocks, at most.
BLOCK_CAPTURES, MOST_BLOCKS = 3000, 100_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "key string, file string, start long, size long"
RECORDS = "key string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def address_key(url: Column) -> Column:
    """Sort key of an address: host labels in reverse, then path and query."""
    host, path = host_and_path(url)
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1), F.lit(""))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path, query)


def record(page: dict, date: str) -> bytes:
    """One WARC record.  A revisit has no payload and names the page it repeats."""
    refers = page["refers_to"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (page["payload"] if refers is None else b"")
    fields = {"WARC-Type": "response" if refers is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank"),
              "WARC-Payload-Digest": f"sha256:{page['digest']}", "X-Payload-Length": str(len(page["payload"])),
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) to archive files
    in ``folder``, and return where each capture lies: key, file, start, size.

    Of equal payloads of at least 100 bytes, the one with the smallest page_id is
    stored, the others become revisits of it.  A null html is an empty payload.
    A task that runs again writes new files; the result names only the files of
    tasks that ended, so leftovers are never read.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = rows.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1") \
        .select("digest", "first")
    rows = rows.join(repeated, "digest", "left").select(
        _capture_key(address_key(F.col("url")), F.col("page_id")).alias("key"), "page_id", "url", "payload", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(folder)
        name, out, start = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            places = []
            for page in (r for i in range(0, len(batch), 64) for r in batch.slice(i, 64).to_pylist()):
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                data = gzip.compress(record(page, date), 3, mtime=0)
                out.write(data)
                places.append((page["key"], name, start, len(data)))
                start += len(data)
            if places:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*places))), ["key", "file", "start", "size"])
        if out:
            out.close()

    _make(folder)
    return written(rows.mapInArrow(write, CAPTURES), "captures")


def _make(folder: str) -> None:
    system, path = _opened(folder)
    system.create_dir(path, recursive=True)


def _capture_key(key: Column, page_id: Column) -> Column:
    """An address key with the capture's number, so that captures of one address
    are told apart and a frequent address spreads over many blocks."""
    return F.concat_ws(" ", key, F.lpad(F.coalesce(page_id.cast("string"), F.lit("")), 20, "0"))


def _filled(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``size`` rows; the last may be shorter."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        while len(held) >= size:
            yield held.slice(0, size)
            held = held.slice(size)
    if held:
        yield held


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into compressed blocks in ``folder``; returns the directory:
    first (key), file, start, size of each block.  It has at most ``MOST_BLOCKS``
    rows, and one more for each shuffle partition."""
    size = max(BLOCK_CAPTURES, -(-captures.count() // MOST_BLOCKS))
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = captures.repartitionByRange(parts, "key", "file", "start").sortWithinPartitions("key", "file", "start")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(folder)
        name, out, start = f"index-{uuid.uuid4().hex}.z", None, 0
        for rows in _filled(batches, size):
            out = out or system.open_output_stream(f"{path}/{name}", compression=None)
            data = zlib.compress(json.dumps([c.to_pylist() for c in rows.columns]).encode())
            out.write(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) for v in (rows.column(0)[0].as_py(), name, start, len(data))],
                ["key", "file", "start", "size"])
            start += len(data)
        if out:
            out.close()

    _make(folder)
    return written(in_order.mapInArrow(write, CAPTURES), "index-directory")


def look_up(keys: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Read the records of the capture keys in the one-column frame ``keys``.

    Returns one row per capture found: key, page_id, payload_bytes,
    payload_digest, record_type and refers_to.  Length and digest are taken from
    the payload that was read; for a revisit, from its header.  The directory has
    a bounded number of rows, so every task can search it.
    """
    blocks = sorted(directory.collect())
    firsts = [b.key for b in blocks]
    wanted = keys.toDF("key").where("key IS NOT NULL").distinct()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, b) for k in batch.column(0).to_pylist()
                     for b in range(max(0, bisect_left(firsts, k) - 1), bisect_right(firsts, k))]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()),
                                              pa.array([b for _, b in found], pa.int64())], ["key", "block"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(folder)
        number, block, files = -1, [], {}

        def part(name: str, start: int, size: int) -> bytes:
            if name not in files:
                if len(files) > 64:
                    files.popitem()[1].close()
                files[name] = system.open_input_file(f"{path}/{name}")
            return files[name].read_at(size, start)

        for batch in batches:
            rows = []
            for key, wanted_block in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted_block != number:
                    number = wanted_block
                    block = json.loads(zlib.decompress(part(*blocks[number][1:])))
                for i in range(bisect_left(block[0], key), bisect_right(block[0], key)):
                    fields, payload = parsed(gzip.decompress(part(*(c[i] for c in block[1:]))))
                    page = lambda name: None if (v := fields[name][10:-1]) == "None" else int(v)
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append((key, page("WARC-Record-ID"), int(fields["X-Payload-Length"]) if revisit else len(payload),
                                 fields["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(payload).hexdigest(),
                                 fields["WARC-Type"], page("WARC-Refers-To") if revisit else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        for file in files.values():
            file.close()

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in RECORDS.split(", ")]
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return wanted.mapInArrow(find, "key string, block long") \
        .repartitionByRange(parts, "block", "key").sortWithinPartitions("block", "key").mapInArrow(read, RECORDS)


def archived(pages: DataFrame) -> DataFrame:
    """Archive every page in the shared folder, then look all of them up again."""
    folder = scratch_path(pages.sparkSession, "archive")
    directory = write_index(write_archive(pages, folder), folder)
    keys = pages.select(_capture_key(address_key(F.col("url")), F.col("page_id")).alias("key"))
    return look_up(keys, directory, folder)


def pages_archived(spark: SparkSession, base: str) -> DataFrame:
    """What the archive of the whole pages table returns for each page."""
    return archived(read_table(spark, base, "pages")).drop("key")
