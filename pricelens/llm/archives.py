"""Web archives: pages written as WARC files, whole-file gzip streams made seekable, and records read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"
INDEX = "offset bigint, length bigint, record_id string"


def _file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, local or remote, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def base32_sha1(data) -> F.Column:
    """The SHA-1 digest in base32, as archives write it: 8 groups of 20 bits give 4 characters each."""
    digest = F.sha1(data)
    groups = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda g: F.conv(F.substring(digest, g * 5 + 1, F.lit(5)), 16, 10).cast("int"))
    letter = lambda x, bits: F.substring(F.lit(BASE32), F.shiftright(x, bits).bitwiseAND(F.lit(31)) + 1, F.lit(1))
    return F.array_join(F.transform(groups, lambda x: F.concat(*(letter(x, bits) for bits in (15, 10, 5, 0)))), "")


def write_archives(pages: DataFrame, path: str, written_at: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0) -> None:
    """Writes a WARC record for each page, into gzip files that each are one stream.

    Of pages with equal ``html`` of at least ``revisit_bytes`` bytes, the one with the smallest ``page_id`` is a
    response and the others are revisits that refer to it. A null ``html`` is an empty payload; a null ``url`` is an
    empty one. Pages with a null id are revisits if another page of their payload has one, else responses.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1"))
    equal = pages.where(F.octet_length("payload") >= revisit_bytes).groupBy("sha1").agg(F.count("*").alias("n"), F.min("page_id").alias("first_id"))
    equal = stored(equal.where("n > 1").drop("n"), "revisits")
    name = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(CRLF * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: "), name(F.col("page_id")), F.lit(f"{CRLF}WARC-Date: {written_at}{CRLF}WARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " "),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload").cast("binary")),
        F.when(revisit, F.concat(F.lit(f"{CRLF}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{CRLF}WARC-Refers-To: "),
                                 name(F.col("first_id")))).otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http;msgtype=response{CRLF}Content-Length: "), F.octet_length(block).cast("string"),
        F.lit(CRLF * 2), block)
    # The blank lines that end a record are the writer's line separator, so the text writer makes valid archives.
    pages.join(equal, "sha1", "left").select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def read_head(stream) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as it is written, and its fields by lower-case name; None at the end.

    Of a repeated field, the last value is in the fields. Lines that start with a blank continue the one before.
    """
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    lines, fields, name = [line], {}, ""
    while (line := stream.readline()).strip():
        lines.append(line)
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not line or not fields.get("content-length", "").isdecimal():
        raise ValueError(f"record {fields.get('warc-record-id')} has no whole header")
    return b"".join([*lines, line]), fields


def read_block(stream, fields: dict[str, str], piece: int = 1 << 20) -> Iterator[bytes]:
    """The block that follows a header, in pieces."""
    left = int(fields["content-length"])
    while left:
        data = stream.read(min(left, piece))
        if not data:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        left -= len(data)
        yield data


def normalise_archives(spark: SparkSession, path: str, out: str, level: int = 6) -> None:
    """Makes archives seekable: each record becomes a gzip member of its own.

    Each ``.gz`` file under ``path`` is inflated once, as a stream, a piece of a record in memory at a time. Headers
    and blocks stay as they are, byte for byte, whatever the type and version of a record. The rewritten file goes to ``out`` under the same name, with an index of tab-separated offset, length and record id beside it
    (``.index``). Files appear under their names only when complete, so a task that is lost can run again.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path").distinct()
    _file(out)[0].create_dir(_file(out)[1])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                system, target = _file(posixpath.join(out, posixpath.basename(source)))
                part = f"{target}.{uuid.uuid4().hex}.part"
                origin, place = _file(source)
                offset, index = 0, []
                with origin.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream, \
                        system.open_output_stream(part, compression=None) as sink:
                    while found := read_head(stream):
                        head, fields = found
                        packer = zlib.compressobj(level, wbits=31)
                        size = sink.write(packer.compress(head))
                        for data in read_block(stream, fields):
                            size += sink.write(packer.compress(data))
                        size += sink.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        index.append(f"{offset}\t{size}\t{fields.get('warc-record-id', '')}\n")
                        offset += size
                with system.open_output_stream(f"{part}.index", compression=None) as sink:
                    sink.write("".join(index).encode())
                system.move(part, target)
                system.move(f"{part}.index", f"{target}.index")
                yield pa.RecordBatch.from_arrays([pa.array([len(index)], pa.int64())], ["records"])

    count = max(1, files.count())
    files.repartition(count, "path").mapInArrow(rewrite, "records bigint").agg(F.sum("records")).collect()


def _payload(fields: dict[str, str], block: bytes) -> tuple[int | None, str | None, bytes | None]:
    """Size, digest and bytes of a record's payload: what follows the HTTP header if there is one, else the block."""
    digest = fields.get("warc-payload-digest")
    http, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        return int(size[1]) if size else None, digest and digest.removeprefix("sha1:"), None
    own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    encoded = re.search(rb"(?i)\r\ntransfer-encoding:", http)  # digests of these may be of the decoded payload
    if digest and re.fullmatch(r"sha1:[A-Z2-7]{32}", digest) and digest[5:] != own and not encoded:
        raise ValueError(f"payload of {fields.get('warc-record-id')} doesn't match its digest")
    return len(payload), own, payload


def read_archives(spark: SparkSession, path: str, task_bytes: int = 32 << 20) -> DataFrame:
    """Reads seekable archives through their indexes, about ``task_bytes`` compressed bytes in a task.

    Returns a row for each record of any type: ``record_id``, ``url``, ``record_type``, ``refers_to_record``,
    ``payload_bytes``, ``payload_digest`` (bare base32 SHA-1) and ``payload``. A revisit has no payload; its size and
    digest come from its headers, and are null without them. ``page_id`` and ``refers_to`` are the pages' numbers in
    records of ``write_archives``, else null. A payload that doesn't have the SHA-1 digest of its header raises an error.
    """
    index = spark.read.schema(INDEX).option("sep", "\t").option("pathGlobFilter", "*.index").csv(path)
    index = index.select(F.regexp_replace(F.input_file_name(), r"\.index$", "").alias("file"), "offset", "length")
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil((index.agg(F.sum("length")).first()[0] or 0) / task_bytes))
    index = index.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    kinds = {"record_id": pa.string(), "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to_record": pa.string(),
             "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def number(name: str | None) -> int | None:
        page = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
        return int(page[1]) if page else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, source = None, None
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                for file, offset, length in zip(*(c.to_pylist() for c in batch.slice(first, 500).columns), strict=True):
                    if file != last:
                        system, place = _file(file)
                        last, source = file, system.open_input_file(place)
                    with gzip.GzipFile(fileobj=pa.BufferReader(source.read_at(length, offset))) as stream:
                        _, fields = read_head(stream)
                        payload = _payload(fields, b"".join(read_block(stream, fields)))
                    name, refers_to = fields.get("warc-record-id"), fields.get("warc-refers-to")
                    rows.append((name, number(name), fields.get("warc-target-uri"), fields.get("warc-type"), refers_to, number(refers_to), *payload))
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds.values())], list(kinds))

    return index.mapInArrow(read, "record_id string, page_id bigint, url string, record_type string, refers_to_record string, refers_to bigint,"
                                  " payload_bytes bigint, payload_digest string, payload binary")
