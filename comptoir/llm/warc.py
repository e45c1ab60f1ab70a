"""Web pages to WARC archives and back, in bounded pieces.

A payload larger than a piece is written as the segments that WARC 1.1 defines
for long records: the first carries the record's headers and the others follow
as continuations. Reading gives a table of chunks, one row per record id and
chunk number, each with the digest of the payload up to its end. Archives are
read as streams, so a record of any size takes the memory of one chunk. Writing
holds the page that Spark hands over, and cuts it in one pass.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.joins import skew_aware_join
from comptoir.session import new_run_dir, stored

_LENGTH = re.compile(rb"(?im)^Content-Length: *(\d+)")
CHUNKS = ("record_id string, record_type string, refers_to string, payload_digest string, payload_length long, chunk int, "
          "last boolean, data binary, bytes_so_far long, digest_so_far string")


def plan_records(pages: DataFrame, least_revisit_bytes: int = 1000) -> DataFrame:
    """Decide for each page whether its record holds the payload or points to an equal one.

    ``pages`` has ``page_id``, ``digest`` and ``bytes``. Of equal payloads of at
    least ``least_revisit_bytes`` the largest ``page_id`` is the ``response``;
    the result lists only the pages that revisit it.
    """
    large = pages.where((F.col("bytes") >= least_revisit_bytes) & F.col("page_id").isNotNull())
    responses = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("other"))
    return (skew_aware_join(large, responses.where("refers_to != other"), "digest", "inner").where("page_id != refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def _header(fields: list[tuple[str, Column | str]], length: Column) -> Column:
    """A record's header block; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))
             for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(line, F.lit("")) for line in lines),
                    F.lit("Content-Length: "), length.cast("string"), F.lit("\r\n\r\n"))


def write_archives(pages: DataFrame, path: str, piece_chars: int = 1 << 18, file_bytes: int = 64 << 20) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` as gzip files under ``path``.

    Null payloads are empty. Null and repeated ids are written like others.
    All pieces of a record are neighbours in one file of about ``file_bytes``
    before compression.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"),
                         F.octet_length(payload).cast("long").alias("bytes"))
    summary = stored(pages.select("page_id", "digest", "bytes"), "page_digests")
    files = (summary.agg(F.sum("bytes")).first()[0] or 0) // file_bytes + 1
    # both sides are dealt by the join's keys, so pages move once
    revisits = (plan_records(summary).withColumnsRenamed({"page_id": "of", "digest": "of_digest"})
                .repartition(files, "of", "of_digest"))
    planned = (pages.repartition(files, "page_id", "digest")
               .join(revisits, (F.col("page_id") == F.col("of")) & (F.col("digest") == F.col("of_digest")), "left"))
    revisit = F.col("refers_to").isNotNull()
    html = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    urn = lambda name: F.concat(F.lit("<urn:page:"), F.col(name).cast("string"), F.lit(">"))
    segmented = lambda value: F.when(F.col("pieces") > 1, value)
    pieces = F.when(html == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(html, F.lit(f"(?s).{{1,{piece_chars}}}+"), F.lit(0)))
    cut = (planned.withColumn("all_pieces", pieces).withColumn("pieces", F.size("all_pieces"))
           .select("page_id", "url", "digest", "bytes", "refers_to", "pieces", F.posexplode("all_pieces").alias("place", "data"))
           .withColumn("piece", F.col("place") + 1))
    length = F.octet_length("data")
    first = _header([("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
                     ("WARC-Record-ID", F.coalesce(urn("page_id"), F.lit("<urn:page:>"))),
                     ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
                     ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                     ("WARC-Refers-To", urn("refers_to")),
                     # a revisit has no payload of its own to measure
                     ("X-Payload-Length", F.when(revisit, F.col("bytes").cast("string"))),
                     ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                     ("WARC-Segment-Number", segmented("1"))], length)
    later = _header([("WARC-Type", "continuation"),
                     ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                                 F.lit(":"), F.col("piece").cast("string"), F.lit(">"))),
                     ("WARC-Segment-Origin-ID", F.coalesce(urn("page_id"), F.lit("<urn:page:>"))),
                     ("WARC-Segment-Number", F.col("piece").cast("string")),
                     ("WARC-Segment-Total-Length", F.when(F.col("piece") == F.col("pieces"), F.col("bytes").cast("string")))],
                    length)
    record = F.concat(F.when(F.col("piece") == 1, first).otherwise(later), "data", F.lit("\r\n"))
    # the writer ends every record with the second line end that the format asks for
    (cut.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", 0).text(path))


def _records(archive: BinaryIO, chunk_bytes: int) -> Iterator[tuple[dict[str, str], bool, bytes]]:
    """Headers, whether it is the last one, and bytes of every chunk of a gzip archive's records."""
    stream, buffer = zlib.decompressobj(31), bytearray()

    def fill(size: int) -> bool:
        nonlocal stream
        while len(buffer) < size:
            waiting = stream.unconsumed_tail
            if stream.eof:
                waiting, stream = stream.unused_data, zlib.decompressobj(31)
            if not waiting and not (waiting := archive.read(1 << 16)):
                return False
            buffer.extend(stream.decompress(waiting, 1 << 20))
        return True

    while fill(1):
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if not fill(len(buffer) + 1):
                raise ValueError("archive ends within a record header")
        head = bytes(buffer[:end])
        del buffer[:end + 4]
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
        left = int(_LENGTH.search(head)[1])
        while True:
            size = min(left, chunk_bytes)
            if not fill(size):
                raise ValueError("archive ends within a record")
            left -= size
            yield fields, not left, bytes(buffer[:size])
            del buffer[:size]
            if not left:
                break
        fill(4)
        del buffer[:4]


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20, keep_data: bool = True) -> DataFrame:
    """All records of the gzip archives under ``path`` as a table of chunks (see ``CHUNKS``).

    Segments of a record count on as one record. ``digest_so_far`` is the SHA-1
    of the payload up to the end of the chunk, so the ``last`` chunk's is that
    of the whole. ``payload_length`` is what a revisit says of the payload it
    points to. ``keep_data=False`` leaves ``data`` null. Tasks open the archives
    by their path, which must be on storage that all of them reach.
    """
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in CHUNKS.split(", ")]
        for batch in batches:
            for place in batch["path"]:
                system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", place))
                with system.open_input_stream(name, compression=None) as archive:
                    rows, size, held = [], 0, None
                    for fields, ended, data in _records(archive, chunk_bytes):
                        if fields["WARC-Type"] != "continuation" and (held is None or held["last"] or held["fields"] is not fields):
                            held = {"fields": fields, "chunk": 0, "sha1": hashlib.sha1(), "bytes": 0, "last": False}
                        held["sha1"].update(data)
                        held["bytes"] += len(data)
                        segment = "WARC-Segment-Number" in fields
                        held["last"] = ended and (not segment or "WARC-Segment-Total-Length" in fields)
                        top = held["fields"]
                        rows.append((top["WARC-Record-ID"], top["WARC-Type"], top.get("WARC-Refers-To"), top.get("WARC-Payload-Digest"),
                                     int(top["X-Payload-Length"]) if "X-Payload-Length" in top else None, held["chunk"], held["last"],
                                     data if keep_data else None, held["bytes"], held["sha1"].copy().hexdigest()))
                        held["chunk"] += 1
                        size += len(data) if keep_data else 100
                        if size > 4 << 20:
                            yield pd.DataFrame(rows, columns=names).astype({"payload_length": "Int64"})
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=names).astype({"payload_length": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path")
    return files.mapInPandas(chunks, CHUNKS)


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list what each record says."""
    path = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '<urn:page:([^:>]*)>', 1) as bigint)")
    is_revisit = F.col("record_type") == "revisit"
    return read_archives(spark, path, keep_data=False).where("last").select(
        page("record_id").alias("page_id"), F.when(is_revisit, F.col("payload_length")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(is_revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
