"""Converting legacy ARC archives to WARC.

An ARC file starts with a version block that names the fields of the header lines
behind it. Each record is such a line and as many bytes as its last field
declares. Conversion keeps the bytes and makes up what only WARC has: record ids,
ISO timestamps, record types and digests. Where several records have the same
payload, all but the first become revisits that refer to it.

Archives are written by Spark's text sink with the record separator as its line
end. They are unpacked and parsed as streams, record by record.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import hinted
from vitrine.session import saved

REVISIT_BYTES = 100
FRAME_BYTES = 8 << 20  # of records that a task hands on at once
_END = b"\r\n\r\n"
# Header fields of both versions, by the names that version blocks use.
FIELDS = {"URL": "url", "IP-address": "ip", "Archive-date": "date", "Content-type": "mime",
          "Result-code": "status"}
ARC_SCHEMA = ("archive string, start long, url string, ip string, date string, mime string, "
              "status string, http binary, payload binary")
WARC_SCHEMA = ("record_id string, type string, url string, date string, refers_to string, "
               "payload_digest string, http_headers string, payload binary")


def _opened(data: bytes) -> io.BufferedReader:
    """A stream of a file's bytes, unpacked if it consists of gzip members."""
    raw = io.BytesIO(data)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if data[:2] == b"\x1f\x8b" else raw)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers of a block, with the empty line, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(_END)
    return head + gap, payload


def arc_records(data: bytes) -> Iterator[dict]:
    """The records of an ARC file after its version block.

    Fields may be quoted nowhere, so the first one, the URL, takes what spaces the
    others leave. Empty lines between records are skipped. A record cut off by the
    end of the file keeps the bytes that are there.
    """
    stream, fields, at = _opened(data), None, 0
    while head := stream.readline():
        start, at = at, at + len(head)
        if not head.strip(b"\r\n"):
            continue
        line = head.decode("utf-8", "replace").rstrip("\r\n")
        names = fields or ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
        if not fields and len(line.split(" ")) > 5:  # the version block of version 2 has more
            values = line.rsplit(" ", 9)
            names = [*names[:4], "Result-code", "Checksum", "Location", "Offset", "Filename",
                     "Archive-length"]
        else:
            values = line.rsplit(" ", len(names) - 1)
        found = dict(zip(names, values, strict=False))
        if not found.get("Archive-length", "").isdigit():
            raise ValueError(f"not an ARC header line at byte {start}: {line[:200]!r}")
        block = stream.read(int(found["Archive-length"]))
        at += len(block)
        if fields is None:
            fields = block.decode("utf-8", "replace").split("\n")[1].strip().split(" ")
        else:
            http, payload = split_http(block)
            yield {"start": start, "http": http, "payload": payload} | {
                ours: found.get(theirs) for theirs, ours in FIELDS.items()}


def _frames(records: Iterable[dict], schema: str) -> Iterator[pd.DataFrame]:
    """Records as frames of about FRAME_BYTES each, however long or short they are."""
    columns, rows, size = re.findall(r"(\w+) \w+", schema), [], 0
    for record in records:
        rows.append(record)
        size += len(record["payload"]) + 500
        if size >= FRAME_BYTES:
            yield pd.DataFrame(rows, columns=columns)
            rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all ARC files in a folder, gzipped or not. HTTP headers and
    payloads are apart."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(({"archive": archive, **record} for batch in batches
                        for archive, content in zip(batch["path"], batch["content"], strict=True)
                        for record in arc_records(content)), ARC_SCHEMA)

    return spark.read.format("binaryFile").load(path).select("path", "content") \
        .mapInPandas(parse, ARC_SCHEMA)


def _record_id(archive: str, start: int) -> str:
    """The same id for the same record of the same file, however often it is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{archive}#{start}')}>"


def _iso(date: str | None) -> str:
    """An ARC date (up to 14 digits) as a WARC one; missing parts are the first."""
    digits = re.sub(r"\D", "", date or "")[:14]
    digits += "19700101000000"[len(digits):]
    y, m, d, h, i, s = digits[:4], *(digits[k:k + 2] for k in range(4, 14, 2))
    return f"{y}-{m}-{d}T{h}:{i}:{s}Z"


def _warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in headers.items() if v]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode("utf-8", "replace") + _END + block


def write_warc(records: DataFrame, path: str, first: Column | None = None) -> None:
    """Write ARC rows as gzipped WARC files into a new folder.

    Of records with equal payloads of at least REVISIT_BYTES bytes, the one with
    the smallest ``first`` (by default the earliest date) is a response and the
    others are revisits without payload.
    """
    order = F.struct("date") if first is None else F.struct(first)
    # Saved, so that archives are parsed once.
    rows = saved(records.select("*", F.sha2("payload", 256).alias("sha"), order.alias("order"),
                                (F.octet_length("payload") >= REVISIT_BYTES).alias("long")))
    groups = saved(rows.where("long").groupBy("sha").agg(
        F.min(F.struct("order", "archive", "start", "url", "date")).alias("response"),
        F.count("*").alias("copies")).where("copies > 1")
        .select(F.lit(True).alias("long"), "sha", *[F.col(f"response.{c}").alias(f"response_{c}")
                                                    for c in ("archive", "start", "url", "date")]))
    joined = rows.drop("order").join(hinted(groups, groups.count()), ["long", "sha"], "left")

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, size = [], 0
            for r in batch.itertuples(index=False):
                source = pd.notna(r.response_start) and (r.response_archive, int(r.response_start))
                revisit = source and source != (r.archive, r.start)
                headers = {
                    "WARC-Type": "revisit" if revisit else "response" if r.http or r.url.startswith("http")
                                 else "resource",
                    "WARC-Record-ID": _record_id(r.archive, r.start), "WARC-Date": _iso(r.date),
                    "WARC-Target-URI": r.url, "WARC-IP-Address": r.ip if r.ip != "0.0.0.0" else None,
                    "WARC-Payload-Digest": f"sha256:{r.sha}",
                    "Content-Type": "application/http; msgtype=response" if r.http else r.mime}
                if revisit:
                    headers |= {
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        "WARC-Refers-To": _record_id(*source),
                        "WARC-Refers-To-Target-URI": r.response_url,
                        "WARC-Refers-To-Date": _iso(r.response_date)}
                out.append(_warc_record(headers, r.http if revisit else r.http + r.payload))
                size += len(out[-1])
                if size >= FRAME_BYTES:
                    yield pd.DataFrame({"record": out})
                    out, size = [], 0
            yield pd.DataFrame({"record": out})

    # The sink writes a string's bytes as they are, whatever their encoding.
    joined.mapInPandas(convert, "record binary").select(F.col("record").cast("string")) \
        .write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


def warc_records(data: bytes) -> Iterator[dict]:
    """The records of a WARC file, by their declared lengths."""
    stream = _opened(data)
    while version := stream.readline():
        if not version.strip(b"\r\n"):
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:200]!r}")
        lines = iter(lambda: stream.readline().decode("utf-8", "replace").strip("\r\n"), "")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        http, payload = split_http(stream.read(int(headers["content-length"])))
        yield {"record_id": headers.get("warc-record-id"), "type": headers.get("warc-type"),
               "url": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
               "refers_to": headers.get("warc-refers-to"),
               "payload_digest": headers.get("warc-payload-digest"),
               "http_headers": http.decode("utf-8", "replace"), "payload": payload}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all WARC files in a folder, gzipped or not."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames((record for batch in batches for content in batch["content"]
                        for record in warc_records(content)), WARC_SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, WARC_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """WARC records without their payloads, but with the ``payload_bytes`` and the SHA-256
    (``payload_sha256``) of each one's full payload.

    ``records`` has the columns of ``read_warc`` and any others. A revisit takes both from
    the record it refers to, and all columns of that one as the struct ``response``.
    """
    measured = saved(records.select(
        *[c for c in records.columns if c != "payload"], F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_sha256")))
    revisit = F.col("type") == "revisit"
    responses = measured.where(~revisit).select(F.col("record_id").alias("_id"), F.struct("*").alias("response"))
    full = [F.when(revisit, F.col(f"response.{c}")).otherwise(F.col(c)).alias(c) for c in ("payload_bytes", "payload_sha256")]
    return measured.join(responses, F.when(revisit, F.col("refers_to")) == F.col("_id"), "left").select(
        *[c for c in measured.columns if not c.startswith("payload_") or c == "payload_digest"], *full, "response")
