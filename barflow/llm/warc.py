"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

The writer stores each distinct payload once; later copies become revisit
records. The reader checks every record. After one that fails it searches for
the next version line (or compressed member), goes on from there, and reports
the bytes between as a gap. Good records in a damaged member are kept.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.corpus import shared_folder, stored

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
START = re.compile(rb"WARC/1\.[01]\r\n")
CUT_SHORT = "compressed member is cut short"
MEMBER = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes unpacked at a time.
UNPACKED = 1 << 16
#: Records a file holds at most, so that one archive fits a task's memory.
FILE_RECORDS = 2_000
DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_SCHEMA = ("archive string, position long, length long, problem string, record_id string, record_type string, "
                 "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def base32_sha1(text: str):
    """SHA-1 of a text column in base 32: five bits a digit, cut from the hexadecimal form."""
    digest = F.sha1(F.col(text))
    digit = lambda i: F.substring(F.lit(DIGITS), F.pmod(F.shiftright(F.conv(F.substring(digest, i // 4 * 5 + 1, 5), 16, 10).cast("int"),
                                                                      15 - i % 4 * 5), F.lit(32)) + 1, F.lit(1))
    return F.concat(*(digit(i) for i in range(32)))


def write(df: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
          min_revisit_bytes: int = 0) -> None:
    """Write one record per row below ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest key is stored as a response and the others refer to it. A null payload
    is empty; a null url is left out; a null key never becomes the one referred to
    while another exists. Line ends in a url are dropped, so headers stay whole.
    """
    rows = df.select(F.col(key).cast("string").alias("id"), F.col(key).alias("rank"), F.regexp_replace(F.col(url), "[\r\n]", "").alias("url"),
                     F.coalesce(F.col(payload), F.lit("")).alias("body")).withColumn("digest", base32_sha1("body"))
    groups = rows.filter(F.octet_length("body") >= min_revisit_bytes).groupBy("digest").agg(F.max("rank").alias("first"), F.count("*").alias("n"))
    # Only repeated payloads go into the join. From the table's size Spark decides whether to send it to the pages.
    joined = rows.join(stored(groups.filter("n > 1").drop("n"), "repeated-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("rank"), F.col("first").isNotNull() & F.col("rank").isNull())
    urn = lambda name: F.concat(F.lit("<urn:page:"), F.col(name).cast("string"), F.lit(">"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit(VERSION.decode()),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(urn("id"), F.lit("<urn:page:>"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("X-Payload-Length", F.octet_length("body").cast("string")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("first")), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Length", F.when(revisit, "0").otherwise(F.octet_length("body").cast("string"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("body")))
    joined.select(record.alias("value")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def payloads(headers: dict[str, str], block: bytes) -> Iterator[bytes]:
    """What a payload digest may cover: the block, or an HTTP message's body, as sent and with its chunks joined."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        yield block
        return
    head, _, body = block.partition(b"\r\n\r\n")
    yield body
    if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        parts, at = [], 0
        while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
            at = size.end() + int(size[1], 16) + 2
            parts.append(body[size.end():at - 2])
        yield b"".join(parts)


def parse(data: bytes, at: int, intact: bool = True) -> tuple[dict[str, str], bytes, int]:
    """The record that begins at a position: headers, block and end. Raises ValueError if it fails a check.

    In data that is not ``intact`` only a digest shows that a record is good.
    """
    version = START.match(data, at)
    end = data.find(b"\r\n\r\n", at)
    if not version or end < 0:
        raise ValueError("no version line" if not version else "headers do not end")
    headers = {}
    for line in data[version.end():end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("broken header line")
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no content length")
    stop = end + 4 + int(length)
    block = data[end + 4:stop]
    if data[stop:stop + 4] != RECORD_END.encode():
        raise ValueError("record does not end where its length says")
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and digest.startswith("sha1:"):
        if all(base64.b32encode(hashlib.sha1(p).digest()).decode() != digest[5:] for p in payloads(headers, block)):
            raise ValueError("payload digest differs")
    elif not intact:
        raise ValueError("no digest in a damaged member")
    return headers, block, stop + 4


def next_start(data: bytes, at: int) -> int:
    """Where the next version line or compressed member begins, or the data's end."""
    version, member = START.search(data, at), data.find(MEMBER, at)
    return min([x for x in (version and version.start(), member) if x is not None and x >= 0], default=len(data))


def unpacked(data: bytes, at: int, stop: int) -> tuple[bytes, int, str | None]:
    """A member's content as far as it can be read, its end, and what is wrong with it."""
    unpack, parts, step = zlib.decompressobj(wbits=31), [], UNPACKED
    while at < stop:
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(data[at:min(at + step, stop)]))
        except zlib.error as problem:
            if step == 1:
                return b"".join(parts), at, str(problem)
            unpack, step = before, 1  # byte by byte up to the damage
            continue
        at = min(at + step, stop)
        if unpack.eof:
            return b"".join(parts), at - len(unpack.unused_data), None
    return b"".join(parts), stop, CUT_SHORT


def good_records(plain: bytes, intact: bool) -> tuple[list[tuple[dict[str, str], bytes]], str | None]:
    """The records in a member's content that pass their checks, and the first problem of the others."""
    found, why, at = [], None, 0
    while at < len(plain):
        try:
            headers, block, at = parse(plain, at, intact)
            found.append((headers, block))
        except ValueError as problem:
            why = why or str(problem)
            version = START.search(plain, at + 1)
            at = version.start() if version else len(plain)
    return found, why


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Records of an archive, and its gaps: position, length, problem (null for a record), headers, block.

    Plain records and gzip members may be mixed. For what a member holds, position and
    length are those of the member's bytes; a gap there may come with good records.
    """
    at, lost, why = 0, None, ""
    while at < len(data):
        problem = gap = None
        if data.startswith(MEMBER, at):
            plain, stop, problem = unpacked(data, at, len(data))
            if problem:
                stop = next_start(data, at + 1)
                part = unpacked(data, at, stop)
                if part[2] == CUT_SHORT:  # what follows it belongs to others
                    plain, problem = part[0], CUT_SHORT
            found, gap = good_records(plain, problem in (None, CUT_SHORT))
        else:
            try:
                headers, block, stop = parse(data, at)
                found = [(headers, block)]
            except ValueError as error:
                found, stop, problem = [], next_start(data, at + 1), str(error)
        if lost is not None and (found or not problem):
            yield lost, at - lost, why, {}, b""
            lost = None
        for headers, block in found:
            yield at, stop - at, None, headers, block
        if problem and lost is None:
            lost, why = at, problem
        elif gap and not problem:
            yield at, stop - at, gap, {}, b""
        at = stop
    if lost is not None:
        yield lost, len(data) - lost, why, {}, b""


def read(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path`` and, as rows with a ``problem``, the byte ranges where something is lost.

    ``payload`` is a record's whole block, HTTP headers included.
    """
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for position, length, problem, head, block in salvage(content.as_py()):
                    digest = head.get("warc-payload-digest")
                    size = head.get("x-payload-length", "")
                    rows.append((archive, position, length, problem, head.get("warc-record-id"), head.get("warc-type"),
                                 head.get("warc-target-uri"), head.get("warc-refers-to"), digest and digest.removeprefix("sha1:"),
                                 None if problem else int(size) if size.isdigit() else len(block), block))
                    if len(rows) == 500:
                        yield as_batch(rows)
                        rows = []
                if rows:
                    yield as_batch(rows)

    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives, read them back and describe each page's record."""
    path = f"{shared_folder(spark)}/corpus/archives-{uuid.uuid4().hex[:12]}"
    write(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    page = lambda name: F.regexp_extract(name, "<urn:page:(.*)>", 1).try_cast("long")
    return read(spark, path).filter("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
