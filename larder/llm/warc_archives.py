"""Web archives of pages: writing segmented WARC records and reassembling them.

A response's block is an HTTP message with a chunked body.  Blocks longer than a
segment are continued in further records, as the format foresees for large
payloads.  Reading groups continuations by the record they continue, orders
them by segment number, checks the total length and removes the chunk framing.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Characters of a chunk of the HTTP body.
CHUNK = 8192
#: Characters of a segment; with the record limit it bounds the size of an archive file.
SEGMENT = 16384
RECORDS_PER_FILE = 4000
#: Payloads below this many bytes are always stored.
LEAST_REVISIT = 1000

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD = "page_id bigint, url string, type string, record_id string, segment int, total_length bigint, digest string, length bigint, refers_to bigint, block binary"


def _record(kind: str, block: str, fields: dict[str, object]) -> str:
    head = {"WARC-Type": kind} | fields | {"Content-Length": len(block.encode())}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None) + "\r\n" + block


def _records(page: pd.Series) -> Iterator[str]:
    """The WARC records of one page."""
    ids = {"WARC-Record-ID": f"<urn:uuid:{page.record_id}>", "WARC-Date": "1970-01-01T00:00:00Z"}
    about = {
        "WARC-Target-URI": page.url and "".join(page.url.split()),
        "WARC-Payload-Digest": f"sha1:{page.digest}",
        "Page-ID": page.page_id,
        "Payload-Length": page.length,
    }
    if page.refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", "", ids | about | {"WARC-Profile": profile, "Refers-To-Page-ID": page.refers_to})
        return
    parts = (page.html[at : at + CHUNK] for at in range(0, len(page.html), CHUNK))
    block = HTTP_HEAD + "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + "0\r\n\r\n"
    if len(block) <= SEGMENT:
        yield _record("response", block, ids | about)
        return
    pieces = [block[at : at + SEGMENT] for at in range(0, len(block), SEGMENT)]
    yield _record("response", pieces[0], ids | about | {"WARC-Segment-Number": 1})
    for number, piece in enumerate(pieces[1:], 2):
        yield _record(
            "continuation",
            piece,
            {
                "WARC-Record-ID": f"<urn:uuid:{page.record_id}-{number}>",
                "WARC-Date": ids["WARC-Date"],
                "WARC-Segment-Number": number,
                "WARC-Segment-Origin-ID": ids["WARC-Record-ID"],
                "WARC-Segment-Total-Length": len(block.encode()) if number == len(pieces) else None,
            },
        )


def _all_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        for at in range(0, len(pages), 256):
            part = pages.iloc[at : at + 256].astype(object)
            part = part.where(part.notna(), None)
            yield pd.DataFrame({"value": [r for page in part.itertuples(index=False) for r in _records(page)]})


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the pages (``page_id, url, html``) as gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one
    with the largest ``page_id`` is stored and the others refer to it; repeated
    rows of that page are all stored.  A NULL payload is an empty one.  A page
    without ``page_id`` is stored and nothing refers to it.  The records are
    written by Spark's text writer, whose line end is the one between records,
    so only committed files are seen.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).cast("long").alias("length"),
    )
    large = known.filter(F.col("length") >= LEAST_REVISIT)
    stored_pages = large.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1")
    revisit = F.when(F.col("page_id") != F.col("stored"), F.col("stored"))
    (
        known.join(stored_pages.drop("n"), "digest", "left")
        .select(
            # As text, since pandas would turn numbers with gaps into floats.
            F.col("page_id").cast("string").alias("page_id"),
            "url",
            F.when(revisit.isNull(), F.col("html")).alias("html"),
            "digest",
            "length",
            revisit.cast("string").alias("refers_to"),
            F.expr("uuid()").alias("record_id"),
        )
        .mapInPandas(_all_records, "value string")
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with lower-case names, and block of every record of an uncompressed archive."""
    at = 0
    while (head := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:head].decode("utf-8").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        begin = head + 4
        at = begin + int(fields["content-length"])
        yield fields, archive[begin:at]
        at += 4


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def _reader(segmented: bool):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for files in batches:
            for content in files["content"]:
                rows = []
                for f, block in parse_records(gzip.decompress(content)):
                    if ("warc-segment-number" in f) != segmented:
                        continue
                    rows.append(
                        (
                            _number(f.get("page-id")),
                            f.get("warc-target-uri"),
                            f["warc-type"],
                            f.get("warc-segment-origin-id", f["warc-record-id"]),
                            _number(f.get("warc-segment-number")) or 1,
                            _number(f.get("warc-segment-total-length")),
                            f.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                            _number(f.get("payload-length")),
                            _number(f.get("refers-to-page-id")),
                            block,
                        )
                    )
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows = []
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    return read


def dechunked(message: bytes) -> bytes | None:
    """Body of an HTTP message in chunked transfer coding; None if its framing is damaged."""
    at, body = message.find(b"\r\n\r\n") + 4, []
    while at >= 4:
        line = message.find(b"\r\n", at)
        try:
            size = int(message[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(body)
        body.append(message[line + 2 : line + 2 + size])
        at = line + 4 + size
        if message[at - 2 : at] != b"\r\n":
            return None
    return None


@F.pandas_udf(BinaryType())
def _payload(blocks: pd.Series) -> pd.Series:
    return blocks.map(lambda parts: None if parts is None else dechunked(b"".join(parts)))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the WARC files under ``path``: ``page_id, url, type, digest, length, refers_to, payload``.

    ``payload`` is NULL for revisits, and for responses that cannot be rebuilt
    because a segment is missing or a length or the framing is wrong.  Only
    segmented records are shuffled, each with the segments of one page.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    single = files.mapInPandas(_reader(False), RECORD)
    segments = files.mapInPandas(_reader(True), RECORD)
    ordered = F.sort_array(F.collect_list(F.struct("segment", "block")))
    first = [F.max_by(c, -F.col("segment")).alias(c) for c in ("page_id", "url", "type", "digest", "length", "refers_to")]
    grouped = segments.groupBy("record_id").agg(
        *first, F.max("total_length").alias("total_length"), F.max("segment").alias("last"), ordered.alias("parts")
    )
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + F.octet_length(part.block))
    complete = (F.size("parts") == F.col("last")) & (length == F.col("total_length"))
    columns = ["page_id", "url", "type", "digest", "length", "refers_to"]
    blocks = single.select(*columns, F.when(F.col("type") == "response", F.array("block")).alias("blocks")).unionByName(
        grouped.select(*columns, F.when(complete, F.col("parts.block")).alias("blocks"))
    )
    return blocks.select(*columns, _payload("blocks").alias("payload"))
