"""Pages make an exact round trip through the archives, and equal payloads are kept once."""

import base64
import hashlib
import zipfile

import pytest

from graphdocs.llm import warc

PAGES = [
    (5, "http://a.example/x y\r\nz", "<p>é</p>\r\n\r\n"), (3, "http://b.example/", "<p>é</p>\r\n\r\n"), (9, None, "<p>é</p>\r\n\r\n"),
    (1, "u", None), (2, "u", ""), (4, "u", "x" * 3_000_000), (7, "u", "unique"), (7, "u", "unique"),
]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id BIGINT, url STRING, html STRING, payload STRING")


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, monkeypatch, least):
    got = warc.archived(pages(spark), least).collect()
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = min(p for p, _, h in PAGES if (h or "") == (html or "")) if len(payload) >= least else page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = first != page_id
        want.append((page_id, None if revisit else payload, len(payload), digest, "revisit" if revisit else "response", first if revisit else None))
    key = lambda r: (r[0], r[4])
    rows = [(r.page_id, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got]
    assert sorted(rows, key=key) == sorted(want, key=key)


def test_packages_are_plain_archives(spark, scratch):
    package = warc.write_packages(warc.with_first_copies(pages(spark)), scratch).first().package
    with zipfile.ZipFile(package) as z:
        assert {i.filename: i.compress_type for i in z.infolist()} == {warc.RECORDS: 0, warc.INDEX: 0}
        records = [fields for fields, _ in warc.unpacked(z.read(warc.RECORDS))]
    assert records and all(r["WARC-Date"].endswith("Z") for r in records)


def test_empty_table(spark):
    assert warc.archived(pages(spark, [])).count() == 0
