"""Web archives: round trips, and ZIP files as other programs write them. All pages are made up here."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pytest

from clickwatch.llm import web_archives as w

SCHEMA = "page_id long, url string, html string, content string, salt int, payload string"


def sha(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_of_odd_pages(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://[bad", "long " * 300_000), (4, "", None),
             (5, "b\r\nWARC-Type: fake", ""), (6, "http://c.example", "\r\n\r\n"), (7, "u", "same"), (7, "u", "same"), (None, "v", "same"),
             (None, "v", "only")]
    rows = [(*p, "x", 1, "y") for p in pages]
    written = w.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "packages"))
    assert sum(r.records for r in written.collect()) == len(pages)
    for packages in (written, w.packages_in(spark, str(tmp_path / "packages"))):
        got = w.read_archives(packages).collect()
        assert sorted((r.payload_bytes, r.payload_digest) for r in got) == sorted(
            (len((h or "").encode()), sha((h or "").encode())) for _, _, h in pages)
        by_id = {r.record_id: r for r in got}
        html = {f"urn:page:{i}": (h or "").encode() for i, _, h in pages}
        assert all(bytes(r.payload) == html.get(r.record_id, b"only") for r in got if r.record_type == "response")
        assert (by_id["urn:page:1"].record_type, by_id["urn:page:1"].refers_to) == ("revisit", "urn:page:2")
        assert (by_id["urn:page:4"].record_type, by_id["urn:page:4"].refers_to) == ("revisit", "urn:page:5")
        assert sorted(r.record_type for r in got if r.payload_digest == sha(b"same")) == ["response", "revisit", "revisit"]
        assert {r.refers_to for r in got if r.payload_digest == sha(b"same")} == {None, "urn:page:7"}


def test_small_payloads_are_never_revisits(spark, tmp_path):
    rows = [(i, "u", text, None, None, None) for i, text in enumerate(["abc", "abc", "abcdef", "abcdef"])]
    written = w.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "p"), min_bytes=4)
    assert sorted(r.record_type for r in w.read_archives(written).collect()) == ["response"] * 3 + ["revisit"]


def test_many_packages_and_index_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(w, "INDEX_BLOCK", 100)
    rows = [(i, f"http://h{i % 7}.example/{i}", f"page {i}", None, None, None) for i in range(60)]
    got = w.read_archives(w.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "p"))).collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in got) == sorted((f"urn:page:{i}", f"page {i}".encode()) for i in range(60))


def test_nothing_to_archive(spark, tmp_path):
    written = w.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "p"))
    assert written.count() == 0 and w.read_archives(written).count() == 0


def foreign_package(path, compress=zipfile.ZIP_STORED, payload=b"hello", extra_members=0):
    """A package with plain and gzipped records, a gzipped index and a comment, as another program may write it."""
    plain, _ = w.record(1, "http://x.example/", payload, None, False, "2026-03-02T00:00:00Z")
    packed = gzip.compress(w.record(2, "http://y.example/", b"two", None, False, "2026-03-02T00:00:00Z")[0])
    lines = [f'x 20260302 {json.dumps({"filename": "some.warc", "offset": str(at), "length": str(n)})}'
             for at, n in ((0, len(plain)), (len(plain), len(packed)))]
    with zipfile.ZipFile(path, "w") as out:
        for i in range(extra_members):
            out.writestr(f"pages/{i}", b"")
        out.writestr("archive/some.warc", plain + packed, compress_type=compress)
        out.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()))
        out.comment = b"PK\x05\x06 looks like an end of the directory"


def test_packages_of_other_programs(spark, tmp_path):
    foreign_package(tmp_path / "a.wacz", extra_members=70_000)  # more members than the old directory can count
    got = w.read_archives(w.packages_in(spark, str(tmp_path))).collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in got) == [("urn:page:1", b"hello"), ("urn:page:2", b"two")]


def test_directory_equals_the_standard_library():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as out:
        for i in range(50):
            with out.open(f"archive/é{i}", "w", force_zip64=True) as member:
                member.write(b"x" * i)
    want = [(m.filename, m.compress_type, m.header_offset, m.compress_size) for m in zipfile.ZipFile(data).infolist()]
    assert list(w.zip_directory(data, len(data.getvalue()))) == want
    with pytest.raises(ValueError):
        list(w.zip_directory(io.BytesIO(b"no archive"), 10))


def test_compressed_archives_are_refused(spark, tmp_path):
    foreign_package(tmp_path / "a.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(Exception, match="must be stored"):
        w.read_archives(w.packages_in(spark, str(tmp_path))).collect()


def test_damaged_payload_is_refused():
    text, _ = w.record(1, "u", b"payload", None, False, "2026-03-02T00:00:00Z")
    assert w.parse_record(text)["payload"] == b"payload"
    with pytest.raises(ValueError):
        w.parse_record(text.replace(b"\r\n\r\npayload", b"\r\n\r\npayLoad"))
    with pytest.raises(ValueError):
        w.parse_record(text[3:])
