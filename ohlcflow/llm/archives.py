"""Convert legacy ARC web archives to WARC, and read WARC archives.

ARC files name the fields of their record lines in a version block of their
own. Records are cut by the lengths they declare, and get what WARC asks for
beyond that: identifiers, ISO timestamps, record types and payload digests.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.llm.staging import Staging

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARC_SCHEMA = (
    "record_id string, type string, target string, date string, ip string, content_type string, "
    "http_header binary, payload binary, payload_digest string"
)
#: Fields of a version 1 record line, for files whose version block doesn't name them.
ARC_FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
WARC_SCHEMA = (
    "record_id string, type string, target string, date string, refers_to string, http_header string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def _plain(data: bytes) -> bytes:
    """The uncompressed data, of a damaged file as far as it can be read."""
    if data[:2] != b"\x1f\x8b":
        return data
    parts, stream = [], gzip.GzipFile(fileobj=io.BytesIO(data))
    try:
        while part := stream.read1(1 << 20):
            parts.append(part)
    except (EOFError, OSError, zlib.error):
        pass
    return b"".join(parts)


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and content of each record of an ARC file, its version block first.

    The block's third line names the fields: five in version 1, ten in version
    2. A url may hold spaces, so fields are counted from the right. A line that
    is no record line is passed over, and so is a record that the end of the file cuts short.
    """
    data, at, names = _plain(data), 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line, at = data[at:end].decode("utf-8", "replace").strip("\r"), end + 1
        fields = line.rsplit(" ", len(names) - 1 if names else 4)
        if not fields[-1].isdigit() or names and len(fields) != len(names) or not names and len(fields) != 5:
            continue
        content, at = data[at : at + int(fields[-1])], at + int(fields[-1])
        if at > len(data):
            return
        if line.startswith("filedesc:"):
            described = content.decode("utf-8", "replace").split("\n")[1:2]
            names = described[0].split() if described and len(described[0].split()) >= 5 else ARC_FIELDS
            yield {"URL": fields[0], "Archive-date": fields[2], "IP-address": fields[1], "Content-type": fields[3]}, content
        elif names:
            yield dict(zip(names, fields, strict=True)), content


def as_warc(fields: dict[str, str], content: bytes) -> tuple:
    """What a WARC record says about an ARC record, in the order of ARC_SCHEMA."""
    url, stamp = fields["URL"], fields["Archive-date"].ljust(14, "0")[:14]
    date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:]}Z"
    header, payload, kind = b"", content, "resource"
    if url.startswith("filedesc:"):
        kind = "warcinfo"
    elif content.startswith(b"HTTP/"):
        kind, (header, _, payload) = "response", content.partition(b"\r\n\r\n")
    digest = hashlib.sha256(payload).hexdigest()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {stamp} {hashlib.sha256(content).hexdigest()}")
    return f"<urn:uuid:{name}>", kind, url, date, fields["IP-address"], fields["Content-type"], header, payload, digest


def warc_records(data: bytes) -> Iterator[tuple]:
    """The records of a WARC file in the order of WARC_SCHEMA.

    A revisit has no payload of its own; its size and digest are those that it declares.
    Records without a length or cut short by the end of the file are passed over.
    """
    data, at = _plain(data), 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        if not fields.get("content-length", "").isdigit():
            at = end + 4
            continue
        at = end + 4 + int(fields["content-length"])
        if at > len(data):
            return
        content, header = data[end + 4 : at], b""
        if fields.get("content-type", "").startswith("application/http"):
            header, _, content = content.partition(b"\r\n\r\n")
        size, digest = len(content), hashlib.sha256(content).hexdigest()
        if fields.get("warc-type") == "revisit":
            declared = re.search(rb"(?im)^content-length: *(\d+)", header)
            size, digest = int(declared[1]) if declared else None, fields.get("warc-payload-digest", "").removeprefix("sha256:")
        yield (
            fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-date"),
            fields.get("warc-refers-to"), header.decode("utf-8", "replace"), content, size, digest,
        )


def _read(spark: SparkSession, path: str, schema: str, parse) -> DataFrame:
    names = [field.split()[0] for field in schema.split(",")]

    def parsed(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def batch_of(rows: list[tuple]):
            kinds = [pa.binary() if " binary" in f else pa.int64() if " long" in f else pa.string() for f in schema.split(",")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            for k in range(batch.num_rows):
                rows = []
                for row in parse(batch.column(0)[k].as_py()):
                    rows.append(row)
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files in a folder, described as WARC records. A file is read by one task."""
    return _read(spark, path, ARC_SCHEMA, lambda data: (as_warc(*record) for record in arc_records(data)))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder. A file is read by one task."""
    return _read(spark, path, WARC_SCHEMA, warc_records)


def write_warc(records: DataFrame, path: str, order: Column, least_bytes: int = 100, records_per_file: int = 5000) -> None:
    """Write records as compressed WARC files to a new folder.

    Of responses with equal payloads of at least ``least_bytes``, the first in
    ``order`` is written whole; the others become revisits that refer to it.
    Equal rows keep their number.
    """
    staging = Staging(records.sparkSession, "warc")
    large = (F.col("type") == "response") & (F.length("payload") >= least_bytes)
    records = records.withColumn("_order", order)
    firsts = staging.keep(
        records.where(large)
        .groupBy("payload_digest")
        .agg(F.min(F.struct("_order", "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("payload_digest", "first")
    )
    joined = records.join(firsts, "payload_digest", "left")
    revisit = large & F.col("first").isNotNull() & (F.struct("_order", "record_id") > F.col("first"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.length("http_header") > 0
    head = F.when(http, F.concat("http_header", F.lit(b"\r\n\r\n"))).otherwise(F.lit(b""))
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.col("type"))),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("target"))),
        line("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        line("WARC-Refers-To", F.when(revisit, F.col("first.record_id"))),
        line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        line("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer adds the last line feed and leaves all other bytes as they are.
    record = F.concat(F.encode(header, "UTF-8"), block, F.lit(b"\r\n\r")).cast("string")
    joined.select(record.alias("value")).write.option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file
    ).text(path)
