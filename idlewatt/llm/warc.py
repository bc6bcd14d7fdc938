"""Write WARC archives, convert them to splittable gzip, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
:func:`normalise_archives` decompresses it once and writes each record as a separate gzip member,
with a sidecar offset index. This allows parallel, random access to the records.

Tasks open files directly through PyArrow, so folders must be on storage shared by all executors.
Files only get their final name once fully written, which makes task retries idempotent.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from idlewatt.llm import storage, warc_format
from idlewatt.llm.arrays import iter_slices
from idlewatt.llm.frames import broadcast_if_small, prepare_workers, text_column
from idlewatt.llm.warc_format import INDEX_SUFFIX, RECORD_END, MemberWriter, Record
from idlewatt.operators.joins import join_aggregate
from idlewatt.session import materialize
from idlewatt.sources.filesystem import Location

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Gzip members that start in the same byte range of this size are fetched in a single request.
RANGE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20

ARCHIVE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "source": pa.string(),
        "error": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "stated_sha1": pa.string(),
        "stated_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    whole_file: bool = False,
    min_revisit_bytes: int = 1000,
    level: int = 6,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a new folder, one WARC file per partition.

    Returns each file's ``path``, ``records`` and ``bytes``. Each record has the ID
    ``<urn:page:ID>`` and the page's UTF-8 HTML as its payload. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as a response,
    and the others as revisit records that refer to it. Files are indexed, with one gzip member per
    record. ``whole_file`` writes a single gzip stream instead, which is smaller but not splittable.

    Null HTML becomes an empty payload, and a null URL omits the target URI. Rows with a null ID and
    rows tied for the highest ID are always responses. Other columns are ignored, and empty input
    produces no files.
    """
    folder = _create_output_folder(pages.sparkSession, folder)
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_column("html").cast("binary").alias("payload"),
    ).withColumn("sha1", unhex(F.sha1("payload")))
    candidates = pages.where(
        (F.length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
    )
    candidates = materialize(candidates.select("page_id", "sha1"))
    latest = candidates.groupBy("sha1").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")
    )
    revisits = join_aggregate(candidates, latest.where("n > 1").drop("n"), ["sha1"])
    revisits = materialize(revisits.where("page_id < refers_to").distinct())

    date = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_pages, folder=folder, date=date, whole_file=whole_file, level=level
    )
    pages_with_refs = pages.join(
        broadcast_if_small(revisits), ["page_id", "sha1"], "left"
    )
    manifest = pages_with_refs.mapInArrow(
        write_partition, from_arrow_schema(ARCHIVE_SCHEMA)
    )
    return materialize(manifest.select("path", "records", "bytes"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc`` and ``.warc.gz`` file without opening it."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the archives at ``path`` to a new folder, indexed, with one gzip member per record.

    Returns each output file's ``path``, ``records``, ``bytes``, ``source`` and ``error``. Sources
    may be single-stream gzip, multi-member gzip or uncompressed. Each is read once, and a task
    buffers only one compressed record at a time. Headers and blocks are preserved byte for byte.

    If a source is corrupt, the complete records before the corruption are kept and ``error``
    describes the failure. An empty source produces an empty file. Null paths are skipped, paths
    are deduplicated, other columns are ignored, and empty input produces no files.
    """
    folder = _create_output_folder(archives.sparkSession, folder)
    sources = archives.select(col("path").cast("string")).dropna().distinct()
    partitioned = sources.repartition(max(sources.count(), 1))
    normalise_partition = partial(_normalise_batches, folder=folder, level=level)
    return materialize(
        partitioned.mapInArrow(normalise_partition, from_arrow_schema(ARCHIVE_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive indexes in a folder, returning one row per record.

    Columns are ``path``, the gzip member's ``offset`` and ``length``, ``content_length``,
    ``record_id``, ``record_type`` and ``target_uri``. Filter the result to select records to read.
    """
    folder = Location(spark, folder).path
    entries = spark.read.json(
        folder, warc_format.INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return entries.withColumn("path", concat(lit(f"{folder}/"), "archive")).drop(
        "archive"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the distinct records referenced by :func:`read_index` rows, using ``RECORD_SCHEMA``.

    ``payload`` is the content block without any HTTP header, so it is empty for revisit records.
    ``stated_sha1`` (hex) and ``stated_bytes`` are the digest and size of the full payload as
    declared in the headers, or null.

    Rows with a null ``path``, ``offset`` or ``length`` are skipped. Other columns are ignored, and
    empty input returns no records.
    """
    spark = index.sparkSession
    prepare_workers(spark)
    index = index.select("path", "offset", "length").dropna()
    ranges = index.groupBy(
        "path", expr(f"offset div {RANGE_BYTES}").alias("stretch")
    ).agg(sort_array(collect_set(array("offset", "length"))).alias("members"))
    # These rows are small but expensive to process, so Spark must not coalesce their partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(num_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    location = Location(spark, folder)
    if location.holds_data():
        raise FileExistsError(f"{location.path} is not empty")
    prepare_workers(spark)
    storage.make_folder(location.path)
    return location.path


@contextmanager
def _open_indexed_writer(path: str, level: int) -> Iterator[MemberWriter]:
    """Open a writer that commits the index last, so every indexed record is readable."""
    with storage.created(path + INDEX_SUFFIX) as index, storage.created(
        path
    ) as archive:
        yield MemberWriter(archive, index, posixpath.basename(path), level)


def _write_pages(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    whole_file: bool,
    level: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
    )
    records = (
        _make_page_record(date=date, **page)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    if (first_record := next(records, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    count = 0
    if whole_file:
        with storage.created(path) as archive:
            with gzip.GzipFile("", "wb", level, archive, mtime=0) as stream:
                for count, record in enumerate(chain([first_record], records), 1):
                    stream.write(b"".join(record.chunks))
            size = archive.tell()
    else:
        with _open_indexed_writer(path, level) as writer:
            for record in chain([first_record], records):
                writer.add(record)
        count, size = writer.records, writer.bytes
    yield pa.RecordBatch.from_pylist(
        [{"path": path, "records": count, "bytes": size}], ARCHIVE_SCHEMA
    )


def _make_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    refers_to: int | None,
    date: str,
) -> Record:
    is_revisit = refers_to is not None
    record_id = (
        f"<urn:sha1:{sha1.hex()}>" if page_id is None else f"<urn:page:{page_id}>"
    )
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if is_revisit else None,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_format.make_record(
        fields, http_header if is_revisit else http_header + payload
    )


def _normalise_batches(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _normalise_archive(source, folder, level)
            for source in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, ARCHIVE_SCHEMA)


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    # Append a hash of the source path, since files in different folders can share a name.
    stem = re.sub(
        r"[^A-Za-z0-9]+", "-", posixpath.basename(source).partition(".warc")[0]
    )
    path = f"{folder}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    error = None
    with storage.open_stream(source) as raw_stream, _open_indexed_writer(
        path, level
    ) as writer:
        stream = io.BufferedReader(raw_stream)
        if stream.peek(2).startswith(warc_format.GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            for record in warc_format.split_records(stream):
                writer.add(record)
        except (
            warc_format.DamagedArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as exc:
            error = str(exc)
    file_stats = {"path": path, "records": writer.records, "bytes": writer.bytes}
    return file_stats | {"source": source, "error": error}


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, members in zip(batch["path"].to_pylist(), batch["members"]):
            for row in _read_members(path, members.as_py()):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + 1000
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_members(path: str, members: list[list[int]]) -> Iterator[dict]:
    start, end = members[0][0], sum(members[-1])
    compressed = memoryview(storage.read_range(path, start, end - start))
    for offset, length in members:
        content = zlib.decompress(
            compressed[offset - start :][:length], warc_format.GZIP_WBITS
        )
        fields, chunks = next(warc_format.split_records(io.BytesIO(content)))
        payload = b"".join(list(chunks)[1:-1])
        http_fields = {}
        if fields.get("content-type", "").startswith("application/http"):
            http_header, _, payload = payload.partition(RECORD_END)
            http_fields = warc_format.parse_fields(http_header)
        length_match = re.fullmatch(
            r"[0-9]{1,18}", http_fields.get("content-length", "")
        )
        yield {
            "path": path,
            "offset": offset,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"),
            "stated_sha1": _sha1_to_hex(fields.get("warc-payload-digest", "")),
            "stated_bytes": length_match and int(length_match[0]),
            "payload": payload,
        }


def _sha1_to_hex(digest: str) -> str | None:
    match = re.fullmatch(r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", digest.lower())
    return match and (match[2] or base64.b32decode(match[1], casefold=True).hex())
