"""Web archives: WARC records in ZIP packages, read by byte ranges.

An archive is a ZIP file with two stored (uncompressed) members: the records,
each a gzip stream of its own, and an index that gives the place of every
record.  A reader needs only the ZIP directory at the end of the file, the
index and the ranges of the records it wants; nothing is unpacked to disk.

Pages with equal contents are stored once: the one with the largest id is a
response, the others are revisits that refer to it.  Null contents count as
empty, pages without an id are revisits of any page with an id, and pages that
share an id and contents are all responses.  An empty table gives no archives.

URLs are archived as they are, but for characters that no URL may hold, which are
percent-encoded; a null URL is archived as about:blank and read as null.  Archives
made elsewhere can be read too: with several record files, plain or compressed
indexes whose lines start with a sort key and a date, and unlisted records between
the listed ones.
"""

import base64
import gzip
import hashlib
import json
import struct
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote
from zipfile import ZIP_STORED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.files import locate, new_file, settle
from crimescope.llm.words import blocks
from crimescope.session import new_work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Contents smaller than this are always stored again.
REVISIT_BYTES = 0
ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
PAGE_URN = "urn:page:"
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"


def find_revisits(pages: DataFrame, key: str = "page_id", url: str = "url", contents: str = "html", least: int = REVISIT_BYTES) -> DataFrame:
    """``page``, ``url``, ``payload``, its ``digest`` and the page it ``refers_to`` (null: none)."""
    payload = F.coalesce(F.col(f"`{contents}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{key}`").alias("page"), F.col(f"`{url}`").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = rows.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.max("page").alias("first"), F.count("*").alias("n"))
    found = rows.join(shared.where("n > 1").select("digest", "first"), "digest", "left")
    return found.select("page", "url", "payload", "digest", F.expr("if(not first <=> page, first, null)").alias("refers_to"))


def record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{quote(page or '')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or NO_URL, safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{PAGE_URN}{quote(refers_to)}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def write_archives(found: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write the pages of ``find_revisits`` as archives under ``folder``; one row per archive."""
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        """Write rows into one archive until it is full."""
        row = next(rows, None)
        if row is None:
            return
        uri = new_file(f"{folder}/archives", ".wacz")
        fs, path = locate(uri)
        at, index = 0, []
        with fs.open_output_stream(path) as out, ZipFile(out, "w", ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                while row is not None:
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    stored = gzip.compress(record(row["page"], row["url"], row["payload"], digest, row["refers_to"], date), 6, mtime=0)
                    records.write(stored)
                    index.append(json.dumps({"url": row["url"], "digest": digest, "filename": RECORDS.split("/")[1], "offset": at, "length": len(stored)}))
                    at += len(stored)
                    row = next(rows, None) if at < ARCHIVE_BYTES else None
            with package.open(INDEX, "w", force_zip64=True) as lines:
                lines.write("".join(f"{line}\n" for line in index).encode())
        yield pa.RecordBatch.from_pylist([{"archive": uri, "n_records": len(index)}])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for start, stop in blocks(b.column(2)) for row in b.slice(start, stop - start).to_pylist())
        while made := list(archive(rows)):
            yield from made

    text = found.withColumns({c: F.col(c).cast("string") for c in ("page", "refers_to")})
    return settle(text.mapInArrow(written, "archive string, n_records long"), f"{folder}/list")


def members(read_at: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """Name, offset and size of the stored members of a ZIP file, from its directory.

    ``read_at(n, offset)`` reads ``n`` bytes; ``size`` is the file's size."""
    tail = read_at(min(size, 22 + 0xFFFF), max(0, size - 22 - 0xFFFF))
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if (count == 0xFFFF or 0xFFFFFFFF in (length, start)) and tail[max(0, at - 20) : at].startswith(b"PK\x06\x07"):
        (large,) = struct.unpack_from("<Q", tail, at - 12)
        length, start = struct.unpack_from("<QQ", read_at(56, large), 40)
    directory, at, found = read_at(length, start), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name, extra, note = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        title = directory[at + 46 : at + 46 + name].decode()
        field, end = at + 46 + name, at + 46 + name + extra
        while field + 4 <= end:
            kind, width = struct.unpack_from("<HH", directory, field)
            if kind == 1:  # 64-bit values, in this order, of those that don't fit above
                wide = iter(struct.unpack_from(f"<{width // 8}Q", directory, field + 4))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            field += 4 + width
        if method == ZIP_STORED:
            local_name, local_extra = struct.unpack_from("<HH", read_at(30, header), 26)
            found[title] = (header + 30 + local_name + local_extra, packed)
        at = end + note
    return found


def list_records(read_at: Callable[[int, int], bytes], size: int) -> list[tuple[int, int]]:
    """Offset and length of every record that the indexes of an archive list, in file order."""
    inside, places = members(read_at, size), set()
    for name, (at, length) in inside.items():
        if not name.startswith("indexes/") or not name.endswith((".cdxj", ".cdx", ".cdx.gz", ".cdxj.gz")):
            continue
        lines = read_at(length, at)
        for line in (gzip.decompress(lines) if name.endswith(".gz") else lines).splitlines():
            if b"{" in line:  # a sort key and a date may stand before the entry
                place = json.loads(line[line.index(b"{") :])
                base, _ = inside["archive/" + place["filename"]]
                places.add((base + int(place["offset"]), int(place["length"])))
    return sorted(places)


def list_ranges(archives: DataFrame) -> DataFrame:
    """Byte ranges of some megabytes from the indexes of the archives: ``start``, and the places of whole records in them."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                fs, path = locate(uri)
                with fs.open_input_file(path) as f:
                    places = list_records(f.read_at, f.size())
                ranges = []
                for at, length in places:
                    if not ranges or at + length - ranges[-1]["start"] > RANGE_BYTES:
                        ranges.append({"archive": uri, "start": at, "offsets": [], "lengths": []})
                    ranges[-1]["offsets"].append(at - ranges[-1]["start"])
                    ranges[-1]["lengths"].append(length)
                yield pa.RecordBatch.from_pylist(ranges, schema)

    numbers = pa.list_(pa.int64())
    schema = pa.schema({"archive": pa.string(), "start": pa.int64(), "offsets": numbers, "lengths": numbers})
    return archives.select("archive").mapInArrow(listed, "archive string, start long, offsets array<long>, lengths array<long>")


def _fields(head: bytes) -> dict[str, str]:
    """The header lines after the first, names in lower case."""
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(name: str | None) -> str | None:
    return unquote(name.strip("<>").removeprefix(PAGE_URN)) or None if name else None


def parse(stored: bytes) -> dict:
    """A compressed record, with the columns of ``RECORD_SCHEMA``."""
    head, _, body = gzip.decompress(stored).partition(b"\r\n\r\n")
    fields, http = _fields(head), {}
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(lines)
    kind, digest, url = fields["warc-type"], fields.get("warc-payload-digest"), fields.get("warc-target-uri", NO_URL).strip("<>")
    if kind == "response" and digest and digest.startswith("sha1:") and "transfer-encoding" not in http:
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest.removeprefix("sha1:"):
            raise ValueError(f"damaged record {fields['warc-record-id']}")
    return {
        "page_id": _page(fields["warc-record-id"]),
        "record_type": kind,
        "refers_to": _page(fields.get("warc-refers-to")),
        "url": None if url == NO_URL else url,
        "payload_bytes": int(http.get("content-length", 0)) if kind == "revisit" else len(payload),
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload": None if kind == "revisit" else payload,
    }


def read_records(archives: DataFrame, payload: bool = True) -> DataFrame:
    """All records of the archives; without their payloads if these aren't wanted."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                fs, path = locate(part["archive"])
                places = list(zip(part["offsets"], part["lengths"], strict=True))
                with fs.open_input_file(path) as f:
                    stored = f.read_at(sum(places[-1]), part["start"])
                rows = (parse(stored[at : at + length]) for at, length in places)
                yield pa.RecordBatch.from_pylist([r if payload else r | {"payload": None} for r in rows], schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema({"page_id": text, "record_type": text, "refers_to": text, "url": text, "payload_bytes": number, "payload_digest": text, "payload": pa.binary()})
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return list_ranges(archives).repartition(tasks, "archive", "start").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records as the archives hold them."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    records = read_records(write_archives(find_revisits(pages), new_work_dir(spark, "archives")), payload=False)
    return records.select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"), "url"
    )
