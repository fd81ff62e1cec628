"""Web archives against the plain rule and Python's own ZIP reader; all pages are made up for the tests."""

import base64
import gzip
import hashlib
import io
import zipfile

import pytest

from crimescope.llm import archives
from crimescope.llm.files import locate


def plain(rows):
    largest = {}
    for r in rows:
        largest[r.html or ""] = max(largest.get(r.html or "", -1), r.page_id)
    for r in rows:
        raw, first = (r.html or "").encode(), largest[r.html or ""]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        yield (r.page_id, len(raw), digest, *(("response", None) if first == r.page_id else ("revisit", first)))


def test_whole_table(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").collect()
    assert sorted(tuple(r)[:5] for r in archives.archive_pages(spark, odd_dir).collect()) == sorted(plain(pages))


def test_records_come_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 500)
    rows = [(1, "http://a/ä b\r\n?q=1%20", "x\r\n\r\ny"), (2, None, None), (3, "http://c", "é" * 3000), (4, "http://d", ""), (None, "http://e", ""), (5, "u", "x\r\n\r\ny")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string")
    files = archives.write_archives(archives.find_revisits(pages).coalesce(1), str(tmp_path / "out"))
    found = {r.page_id: r for r in archives.read_records(files).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        "1": ("revisit", "5"), "2": ("revisit", "4"), "3": ("response", None), "4": ("response", None), None: ("revisit", "4"), "5": ("response", None),
    }
    assert found["3"].payload.decode() == "é" * 3000 and found["5"].payload == b"x\r\n\r\ny" and found["1"].payload_bytes == 6
    assert [found[k].url for k in "123"] == ["http://a/%C3%A4%20b%0D%0A?q=1%20", None, "http://c"]
    uri = files.collect()[0].archive
    fs, path = locate(uri)
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        assert gzip.decompress(package.read(archives.RECORDS)).count(b"WARC/1.1") == 6
    kept = archives.find_revisits(pages, least=1).where("page in (2, 4)").collect()
    assert [r.refers_to for r in kept] == [None, None]
    assert archives.write_archives(archives.find_revisits(pages.limit(0)), str(tmp_path / "none")).count() == 0


def test_archive_made_elsewhere(spark, tmp_path):
    """Two record files, a compressed index with sort keys and dates, and a record that it doesn't list."""

    def stored(kind, name, body, more=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Target-URI: http://x.org/{name}?a=%20b\r\n{more}Content-Length: {len(body)}\r\n\r\n"
        return gzip.compress(head.encode() + body + b"\r\n\r\n")

    http = "Content-Type: application/http;msgtype=response\r\n"
    page = stored("response", "a", b"HTTP/1.1 200 OK\r\nserver:none\r\n\r\nhello", http)
    request = stored("request", "r", b"GET / HTTP/1.1\r\n\r\n", http)
    image = stored("resource", "b", b"\x00\r\n\r\n\x01")
    index = "".join(
        f'org,x)/{n} 20240102030405 {{"url": "http://x.org/{n}", "filename": "{f}", "offset": "{at}", "length": "{size}"}}\n'
        for n, f, at, size in [("a", "2.warc.gz", len(request), len(page)), ("b", "1.warc.gz", 0, len(image))]
    )
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as z:
        z.writestr("archive/1.warc.gz", image)
        z.writestr("archive/2.warc.gz", request + page)
        z.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
    files = spark.createDataFrame([(str(tmp_path / "other.wacz"),)], "archive string")
    assert sorted((r.page_id, r.record_type, r.url, bytes(r.payload)) for r in archives.read_records(files).collect()) == [
        ("urn:uuid:a", "response", "http://x.org/a?a=%20b", b"hello"),
        ("urn:uuid:b", "resource", "http://x.org/b?a=%20b", b"\x00\r\n\r\n\x01"),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_zip_directory(large, monkeypatch):
    if large:  # lower limits make the writer use the 64-bit forms
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as z:
        z.writestr("a.txt", b"first member")
        z.writestr("b/c.bin", bytes(100))
        z.writestr("packed", b"z" * 99, zipfile.ZIP_DEFLATED)
        z.comment = b"a note"
    data = raw.getvalue()
    found = archives.members(lambda n, at: data[at : at + n], len(data))
    assert {k: data[a : a + n] for k, (a, n) in found.items()} == {"a.txt": b"first member", "b/c.bin": bytes(100)}
    with pytest.raises(ValueError):
        archives.members(lambda n, at: b"no"[at : at + n], 2)
