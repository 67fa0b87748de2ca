"""Pages come back from archives as they went in; lookups find just their URL."""

import gzip
import hashlib

import pytest

from nearvote.llm import warc


def test_url_keys():
    assert warc.url_key("https://www.Example.org:443/A?b=1") == "org,example,www)/A?b=1"
    assert warc.url_key("http://u@a.b:8080") == "b,a:8080)/"
    assert warc.url_key("not a url") == "not%20a%20url" and warc.url_key(None) == ""


@pytest.mark.parametrize("per_block", [1, 3, 3000])
def test_round_trip(spark, tmp_path, monkeypatch, per_block):
    monkeypatch.setattr(warc, "CAPTURES_PER_BLOCK", per_block)
    long, short = "é" * 500, "x" * 999
    pages = [(1, "http://a.org/1", long), (7, "http://a.org/2", long), (None, "http://a.org/3", long), (7, "http://b.org/", long),
             (2, "http://a.org/1", short), (3, "http://c.org/\r\nX: y z", short), (4, None, None), (5, "", ""), (6, "bad url", "\r\n\r\n" * 600),
             *((100 + i, "http://hot.org/", f"page {i}") for i in range(8))]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    warc.write_archives(df, f"{tmp_path}/w")
    stream = b"".join(gzip.decompress(p.read_bytes()) for p in sorted((tmp_path / "w").glob("part-*")))
    assert stream.count(b"WARC/1.1\r\n") == len(pages) and stream.endswith(b"\r\n\r\n")
    for part in (tmp_path / "w").glob("part-*"):  # each record is one gzip member, as archive readers expect
        with part.open("rb") as f:
            assert all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for _, _, m in warc.members(f))
    warc.write_index(spark, f"{tmp_path}/w", f"{tmp_path}/i")
    urls = [u for _, u, _ in pages] + ["http://none.org/"]
    got = warc.look_up(spark, f"{tmp_path}/i", spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        target = 7 if html == long and i != 7 else None
        want.append((i, "revisit" if target else "response", target, len(data), hashlib.sha1(data).hexdigest(), None if target else data))
    rows = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(rows, key=str) == sorted(want, key=str)
    one = warc.look_up(spark, f"{tmp_path}/i", spark.createDataFrame([("https://HOT.org",)], "url string"))
    assert sorted(r.page_id for r in one.collect()) == list(range(100, 108))


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archives(none, f"{tmp_path}/w")
    warc.write_index(spark, f"{tmp_path}/w", f"{tmp_path}/i")
    assert warc.look_up(spark, f"{tmp_path}/i", none).count() == 0


def test_large_records_and_returned_columns(spark, tmp_path):
    texts = {1: "a" * (1 << 24), 2: "short", 3: None, 4: "b" * 2000, 9: "b" * 2000}
    spark.createDataFrame([(i, f"http://a.org/{i}", x) for i, x in texts.items()], "page_id bigint, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    got = {tuple(r) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    data = {i: (x or "").encode() for i, x in texts.items()}
    assert got == {(i, len(x), hashlib.sha1(x).hexdigest(), "revisit" if i == 4 else "response", 9 if i == 4 else None) for i, x in data.items()}
