from __future__ import annotations

import gzip

import pytest

from fundlens.llm.warc import arc_records, convert, digest


def record(head: bytes, block: bytes) -> bytes:
    return b"%s %d\n%s\n" % (head, len(block), block)


# Archives made up for the test.
FIRST = record(
    b"filedesc://a.arc 0.0.0.0 19990101000000 text/plain",
    b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n",
)
SECOND = record(
    b"filedesc://b.arc 0.0.0.0 20010101000000 text/plain",
    b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n",
)
TRAP = b"line\r\n\r\nWARC/1.0\r\n\r\n\xff\x00 end\n"
REPLY = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n%s"


def test_versions_name_their_fields():
    one = FIRST + record(b"http://x/1 1.2.3.4 19990203040506 text/html", TRAP)
    two = SECOND + record(b"http://x/2 1.2.3.4 20010203040506 image/gif 200 - - 0 b.arc", b"")
    (a,), (b,) = arc_records("a", one), arc_records("b", gzip.compress(two))
    assert a[1:] == ("http://x/1", "1.2.3.4", "1999-02-03T04:05:06Z", "text/html", TRAP, len(TRAP), digest(TRAP))
    assert b[1:5] == ("http://x/2", "1.2.3.4", "2001-02-03T04:05:06Z", "image/gif") and b[6] == 0
    with pytest.raises(ValueError):
        list(arc_records("a", b"no header here"))


def test_payloads_come_back(spark, tmp_path):
    same = REPLY % (len(TRAP), TRAP)
    one = FIRST + record(b"http://x/1 - 19990203040506 text/html", same) + record(b"http://x/2 - bad text/html", same)
    two = SECOND + record(b"http://x/3 - 20010203040506 text/plain 200 - - 0 -", b"") + record(b"http://x/4 - 20010203040506 text/html 200 - - 9 -", same)
    archives = spark.createDataFrame([("a", one), ("b", two), ("empty", b"")], "path string, content binary")
    rows = {r.uri[-1]: r for r in convert(archives, str(tmp_path / "warc")).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {"1": "revisit", "2": "revisit", "3": "response", "4": "response"}
    assert rows["4"].payload == TRAP and rows["3"].payload == b"" and all(r.intact for r in rows.values())
    for k in "12":
        assert (rows[k].payload_bytes, rows[k].payload_digest) == (len(TRAP), digest(TRAP))
        assert (rows[k].refers_to, rows[k].refers_to_uri) == (rows["4"].record_id, "http://x/4")
    assert convert(archives.limit(0), str(tmp_path / "none")).count() == 0
