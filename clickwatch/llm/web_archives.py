"""Web archives packaged as ZIP files: writing pages into them and reading records back.

A package holds stored (uncompressed) members: ``archive/data.warc.gz`` with one
gzip member per WARC record, and ``indexes/index.cdxj`` with the place of each
record. So a record can be read by its byte range, without extracting anything.

Writing: of pages with equal payloads, the one with the largest page_id becomes
a response record, the others revisit records that refer to it. Each task writes
packages of bounded size under a hidden name and renames them when complete, so
a task that is run again replaces its own packages.

Reading: the central directory of each package (ZIP64 included) gives the places
of its members, the index members are read in blocks by many tasks, and the
records are then fetched in ranges, neighbours together. Folders must be reachable from
the executors under the same path.

* A null html counts as an empty payload.
* A page without url is filed under its record id; one without page_id gets a
  random record id, and stays the response only if no equal page has a page_id.
* Of repeated rows, one is the response and the others revisit it.
* No pages give no packages, and no packages no records.
* A compressed archive member, a record that is not where the index says, and a
  payload that differs from its digest raise ``ValueError``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm.tables import located, stored
from clickwatch.sources.tables import read_table
from clickwatch.workspace import new_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES, PACKAGE_RECORDS = 256 << 20, 100_000
#: Index bytes that a task reads, and record bytes that are fetched together.
INDEX_BLOCK, READ_BLOCK = 16 << 20, 4 << 20
RANGE_BYTES = 16 << 20
#: Equal payloads meet their response in this many tasks.
SALTS = 32

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"

RECORD_SCHEMA = ("package string, record_id string, record_type string, url string, date string, payload binary, "
                 "payload_bytes bigint, payload_digest string, refers_to string")


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


# ------------------------------------------------------------------ writing


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> tuple[bytes, dict]:
    """A WARC record of a page and what the index says of it, its place aside."""
    own = f"{PAGE_ID}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url or own)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{own}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head["WARC-Profile"] = REVISIT_PROFILE
        if refers_to is not None:
            head["WARC-Refers-To"] = f"<{PAGE_ID}{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", {"url": url, "digest": digest}


def sort_key(url: str) -> str:
    """The host reversed, then the path, so that an index keeps the pages of a site together."""
    try:
        parts = urlsplit(url)
        host = parts.hostname
    except ValueError:  # not a valid address
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") if host else url


class _Package:
    """One package while it is written."""

    def __init__(self, folder: str, name: str):
        self.files, path = filesystem(folder)
        self.files.create_dir(path, recursive=True)
        self.draft, self.path, self.name = f"{path}/_{uuid.uuid4().hex}", f"{path}/{name}", f"{folder}/{name}"
        self.zip = zipfile.ZipFile(self.files.open_output_stream(self.draft), "w")
        self.sink = self.zip.fp
        self.data = self.zip.open(DATA, "w", force_zip64=True)
        self.size, self.lines = 0, []

    def add(self, text: bytes, entry: dict, date: str) -> None:
        packed = gzip.compress(text, mtime=0)
        self.data.write(packed)
        entry |= {"filename": DATA.split("/")[1], "offset": self.size, "length": len(packed)}
        self.lines.append(f"{sort_key(entry['url'])} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n")
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.data.close()
        with self.zip.open(INDEX, "w", force_zip64=True) as index:
            index.write("".join(sorted(self.lines)).encode())
        self.zip.close()
        getattr(self.sink, "fp", self.sink).close()
        self.files.move(self.draft, self.path)
        return self.name, len(self.lines)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, revisit and refers_to.

    Payloads of fewer than ``min_bytes`` bytes are never revisits.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = located(pages.select("page_id", "url", "html")).withColumn("payload", payload).drop("html")
    rows = rows.withColumn("content", F.sha2("payload", 256))
    held = F.max(F.struct("page_id", "row_file", "row_at")).alias("held")
    equal = rows.where(F.octet_length("payload") >= min_bytes).groupBy("content").agg(held, F.count("*").alias("hits"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    equal = equal.where("hits > 1").select("content", "held", salts)
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("row_file", "row_at"), F.lit(SALTS)).cast("int"))
    same = (F.col("held.row_file") == F.col("row_file")) & (F.col("held.row_at") == F.col("row_at"))
    return rows.join(equal, ["content", "salt"], "left").select(
        "page_id", "url", "payload", F.coalesce(~same, F.lit(False)).alias("revisit"), F.col("held.page_id").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as packages into ``folder``; return their path and number of records."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, package = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for row in batch.to_pylist():
                if package is None:
                    package = _Package(folder, f"pages-{part:05d}-{len(done):03d}.wacz")
                text, entry = record(row["page_id"], row["url"], row["payload"], row["refers_to"], row["revisit"], date)
                package.add(text, entry, date)
                if package.size >= PACKAGE_BYTES or len(package.lines) >= PACKAGE_RECORDS:
                    done, package = [*done, package.close()], None
        if package is not None:
            done.append(package.close())
        yield pa.RecordBatch.from_pylist([{"path": path, "records": n} for path, n in done],
                                         pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return stored(with_revisits(pages, min_bytes).mapInArrow(write, "path string, records bigint"), "written-packages")


# ------------------------------------------------------------------ reading


def packages_in(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of all packages in a folder; only their names are read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder).select("path")


def zip_directory(file: io.BufferedIOBase, size: int) -> Iterator[tuple[str, int, int, int]]:
    """Name, compression method, place of the local header and stored size of each member of a ZIP file."""
    file.seek(max(size - 65_557, 0))
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)  # these bytes lie inside the archive's comment
    if end < 0:
        raise ValueError("not a complete ZIP file: it has no end of central directory")
    count, _, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, _, at = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(at)
    for _ in range(count):
        head = file.read(46)
        if head[:4] != b"PK\x01\x02":
            raise ValueError("the central directory of the ZIP file is damaged")
        flags, method = struct.unpack_from("<HH", head, 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", head, 20)
        place = struct.unpack_from("<I", head, 42)[0]
        name, extra = file.read(name_size), file.read(extra_size)
        file.read(comment_size)
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full, packed, place = [next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, place)]
            extra = extra[4 + length :]
        yield name.decode("utf-8" if flags & 0x800 else "cp437"), method, place, packed


def _opened(path: str) -> io.BufferedReader:
    files, inner = filesystem(path)
    return io.BufferedReader(files.open_input_file(inner), 1 << 20)


def members(packages: DataFrame) -> DataFrame:
    """Archive and index members of ``packages`` (path): path, member, stored, at (first byte of the data), size."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with _opened(path) as file:
                    size = file.seek(0, io.SEEK_END)
                    found = [m for m in zip_directory(file, size) if m[0].startswith(("archive/", "indexes/")) and m[0][-1] != "/"]
                    rows = []
                    for name, method, place, packed in found:
                        file.seek(place)  # names and extra fields may differ from those in the directory
                        name_size, extra_size = struct.unpack_from("<HH", file.read(30), 26)
                        rows.append((path, name, method == 0, place + 30 + name_size + extra_size, packed))
                yield pd.DataFrame(rows, columns=["path", "member", "stored", "at", "size"])

    return packages.select("path").mapInPandas(look, "path string, member string, stored boolean, at bigint, size bigint")


def index_lines(parts: DataFrame) -> DataFrame:
    """Lines of the index members among ``parts``: path and line. Large plain indexes are read in blocks."""
    indexes = parts.where(F.col("member").rlike(r"^indexes/.*\.cdxj?(\.gz)?$"))
    packed = F.col("member").endswith(".gz")
    blocks = F.when(packed, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(INDEX_BLOCK).cast("bigint")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if not row.stored:
                    raise ValueError(f"{row.path}: the index {row.member} is compressed inside the package")
                with _opened(row.path) as file:
                    if row.packed:
                        file.seek(row.at)
                        lines = gzip.decompress(file.read(row.size)).splitlines()
                    else:
                        lines = _lines_from(file, row.at, row.first, min(row.first + INDEX_BLOCK, row.size))
                    texts = [line.decode() for line in lines]
                if texts:
                    yield pd.DataFrame({"path": row.path, "line": texts})

    each = indexes.select("path", "member", "stored", "at", "size", packed.alias("packed"), F.explode(blocks).alias("first"))
    # A given number of tasks, since Spark would join tasks by the size of these few rows, not of what they read.
    return each.repartition(_tasks(indexes, INDEX_BLOCK), "path", "member", "first").mapInPandas(read, "path string, line string")


def _tasks(parts: DataFrame, size: int) -> int:
    """How many tasks read ``parts`` when each takes about ``size`` bytes."""
    return 1 + (parts.agg(F.sum("size")).first()[0] or 0) // size


def _lines_from(file: io.BufferedReader, at: int, first: int, last: int) -> list[bytes]:
    """Lines of a member that begin at its bytes ``first`` to ``last``."""
    lines = []
    file.seek(at + first)
    if first:  # the line before this block ends here or further on
        file.seek(at + first - 1)
        file.readline()
    while file.tell() < at + last:
        lines.append(file.readline().rstrip(b"\r\n"))
    return lines


def parse_record(data: bytes) -> dict:
    """Headers and payload of one WARC record, gzipped or plain."""
    text = zlib.decompress(data, wbits=31) if data[:2] == b"\x1f\x8b" else data
    head, _, body = text.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not first.startswith("WARC/"):
        raise ValueError("the index points to a place where no WARC record begins")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    block = body[: int(fields["content-length"])]
    http = {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n"))}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = fields["warc-type"] == "revisit"
    if not revisit:
        own = base64.b32encode(hashlib.sha1(block).digest()).decode()
        if digest not in (None, own):
            raise ValueError(f"the payload of {fields.get('warc-record-id')} differs from its digest")
        digest = own
    size = int(http["content-length"]) if revisit and "content-length" in http else None if revisit else len(block)
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "payload": None if revisit else block,
        "payload_bytes": size, "payload_digest": digest, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
    }


def _ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Neighbouring records of a package, fetched together: path, first byte and (offset, length) of each."""
    path, first, group = None, 0, []
    for own, at, size in places:
        if group and (own != path or at + size > first + READ_BLOCK or at > first + sum(group[-1]) + 4096):
            yield path, first, group
            group = []
        if not group:
            path, first = own, at
        group.append((at - first, size))
    if group:
        yield path, first, group


def read_archives(packages: DataFrame) -> DataFrame:
    """Every indexed record of ``packages`` (path).

    Returns package, record_id, record_type, url, date, payload (null for a
    revisit), payload_bytes and payload_digest (base32 SHA-1) of the full payload,
    and refers_to, the record that a revisit repeats.
    """
    parts = stored(members(packages), "package-members")
    entry = F.from_json(F.regexp_extract("line", r"^\S+ \S+ (\{.*)$", 1), "filename string, offset string, length string")
    index = index_lines(parts).select("path", entry.alias("entry"))
    index = index.select("path", F.concat(F.lit("archive/"), "entry.filename").alias("member"),
                         F.col("entry.offset").cast("bigint").alias("offset"), F.col("entry.length").cast("bigint").alias("length"))
    places = index.join(parts.select("path", "member", "stored", "at"), ["path", "member"]).select(
        "path", "member", "stored", (F.col("at") + F.col("offset")).alias("at"), "length")
    data = parts.where(F.col("member").startswith("archive/"))
    near = places.repartition(_tasks(data, RANGE_BYTES), "path", F.floor(F.col("at") / RANGE_BYTES)).sortWithinPartitions("path", "at")
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not batch["stored"].all():
                raise ValueError(f"{batch['path'][0]}: archive members must be stored, not compressed")
            for path, first, group in _ranges(zip(batch["path"], batch["at"].tolist(), batch["length"].tolist())):
                files, inner = filesystem(path)
                with files.open_input_file(inner) as file:
                    data = file.read_at(sum(group[-1]), first)
                yield pd.DataFrame([{"package": path} | parse_record(data[a : a + n]) for a, n in group], columns=names)

    return near.mapInPandas(fetch, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pages written to packages and read back: one row per record, by page_id."""
    packages = write_archives(read_table(spark, data_dir, "pages"), f"{new_folder(spark, 'web-archives')}/packages")

    def page(name: str) -> F.Column:
        return F.when(F.col(name).startswith(PAGE_ID), F.substring(name, len(PAGE_ID) + 1, 20)).cast("bigint")

    return read_archives(packages).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
