"""Archives: exact round trip, and chains that survive archives inside payloads."""

import base64
import hashlib

import pytest

from headway.llm.warc import may_be_among, read_warc, write_warc


def page_rows():
    # Made-up pages; some hold text that looks like archive records.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = ["<p>a</p>", None, "", "<p>a</p>", inner, f"x{inner * 3}y", "é" * 3000, "WARC/1.1\r\n", "\r\n\r\n", "line\nline", inner, "z" * 20000]
    return [(i, f"http://h/{i}\r\nX: y", h, "extra") for i, h in enumerate(html)] + [(None, None, "no id", None)]


@pytest.mark.parametrize("range_bytes, filter_bytes", [(64, 1), (1000, 4), (1 << 20, 32 << 20)])
def test_round_trip(spark, tmp_path, range_bytes, filter_bytes):
    rows = page_rows()
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").coalesce(2), str(tmp_path / "w"), 0, filter_bytes)
    got = {r.page_id: r for r in read_warc(spark, str(tmp_path / "w"), range_bytes).collect()}
    assert len(got) == len(rows)
    first = {}
    for i, _, html, _ in rows:
        data = (html or "").encode()
        response = first.setdefault(data, i)
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if response == i else ("revisit", response))
        assert bytes(r.payload) == (data if response == i else b"")


def test_filter_misses_no_member_and_rules_most_others_out(spark):
    hashes = spark.range(4000).selectExpr("id", "xxhash64(id) h")
    rows = may_be_among(hashes, "h", hashes.where("id % 40 = 0").select("h"), 4096).collect()
    assert len(rows) == 4000 and all(r.maybe for r in rows if r.id % 40 == 0)
    assert sum(r.maybe for r in rows) < 150


def test_small_payloads_are_always_stored(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id long, url string, html string")
    write_warc(pages, str(tmp_path / "w"), min_revisit_bytes=5)
    assert {r.page_id: r.record_type for r in read_warc(spark, str(tmp_path / "w")).collect()} == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_a_cut_archive_is_an_error(spark, tmp_path):
    # A made-up archive that ends inside its payload.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 500\r\n\r\nshort")
    with pytest.raises(ValueError, match="do not lead to their end"):
        read_warc(spark, str(tmp_path))


def test_no_pages(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert read_warc(spark, str(tmp_path / "w")).count() == 0
