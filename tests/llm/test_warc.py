"""Pages survive the way through archives unchanged, whatever they hold."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from comptoir.llm.warc import archived_pages_job, read_archives, write_archives

# invented pages, some with text that looks like archive syntax
BIG = "é<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 400
PAGES = [(1, "u", BIG), (9, "u\r\nX: y", BIG), (4, None, BIG), (2, "u", "small"), (3, "u", "small"), (5, "u", None),
         (6, "u", ""), (7, "u", "x" * 999), (8, "u", "x" * 999), (10, "u", "y" * 1000), (11, "u", "y" * 1000), (12, "u", "\r\n")]


def test_round_trip_in_small_pieces(spark, scratch):
    pages = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, digest string")
    write_archives(pages, f"{scratch}/warc", piece_chars=1000, file_bytes=20_000)
    rows = read_archives(spark, f"{scratch}/warc", chunk_bytes=300).collect()
    assert max(len(row.data) for row in rows) <= 300
    found = {}
    for row in sorted(rows, key=lambda row: row.chunk):
        data = found[row.record_id] = found.get(row.record_id, b"") + row.data
        assert (row.bytes_so_far, row.digest_so_far) == (len(data), hashlib.sha1(data).hexdigest())
    revisits = {1: 9, 4: 9, 10: 11}
    assert found == {f"<urn:page:{i}>": b"" if i in revisits else (html or "").encode() for i, _, html in PAGES}
    assert {row.record_id: row.refers_to for row in rows if row.record_type == "revisit"} == \
        {f"<urn:page:{a}>": f"<urn:page:{b}>" for a, b in revisits.items()}
    assert sum(row.last for row in rows) == len(PAGES)
    text = b"".join(gzip.decompress(path.read_bytes()) for path in Path(f"{scratch}/warc").glob("*.gz"))
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")


def test_given_pages(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    got = archived_pages_job(spark, odd_dir).toPandas()
    payload = F.coalesce("html", F.lit(""))
    want = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")).toPandas()
    assert sorted(zip(got["page_id"], got["payload_digest"], got["payload_bytes"])) == \
        sorted(zip(want["page_id"], want["digest"], want["bytes"]))
    last = want[want["bytes"] >= 1000].groupby("digest")["page_id"].max()
    target = {row.page_id: int(last[row.digest]) for row in want.itertuples() if row.bytes >= 1000 and last[row.digest] != row.page_id}
    assert {row.page_id: row.refers_to for row in got.itertuples() if row.record_type == "revisit"} == target
    assert got.loc[got["record_type"] == "response", "refers_to"].isna().all()


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_a_page_of_many_pieces_and_a_record_beyond_any_piece(spark, scratch):
    html = "<p>é, a long page</p>\n" * 1_000_000
    write_archives(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string"), f"{scratch}/warc")
    # an archive from elsewhere, with the same payload in one record
    payload = html.encode()
    Path(f"{scratch}/other").mkdir()
    with gzip.open(f"{scratch}/other/a.warc.gz", "wb") as archive:
        archive.write(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: %d\r\n\r\n" % len(payload))
        archive.write(payload + b"\r\n\r\n")
    for folder in ("warc", "other"):
        rows = read_archives(spark, f"{scratch}/{folder}", chunk_bytes=1 << 20, keep_data=False).collect()
        assert len(rows) > 20 and [row.chunk for row in rows] == list(range(len(rows)))
        assert [(row.bytes_so_far, row.digest_so_far) for row in rows if row.last] == [(len(payload), hashlib.sha1(payload).hexdigest())]
