"""Exact round-trip tests for WARC archives, using synthetic pages and corrupt files."""

import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from idlewatt.llm import warc
from tests.builders import collect_sorted
from tests.llm.corpus import add_conflicting_columns

FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
LARGE_HTML = "é" * 500
PAGES = [
    (1, "http://a.example/1", LARGE_HTML),
    (9, "http://a.example/9", LARGE_HTML),
    (4, None, LARGE_HTML),
    (4, None, LARGE_HTML),
    (None, "http://a.example/none", LARGE_HTML),
    (2, "http://a.example/a b\r\nWARC-Type: forged", "x" * 999),
    (3, "", "x" * 999),
    (5, "http://ü.example/", None),
    (6, "http://a.example/6", ""),
    (7, "http://a.example/7", FAKE_WARC_HEADER),
    (8, "http://a.example/8", random.Random(0).randbytes(1_500_000).hex()),
]


def make_external_record(record_number, payload):
    fields = (
        f"warc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_number}>\r\n"
    )
    header = f"WARC/1.0\r\n{fields}Content-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


RECORDS = [
    make_external_record(n, random.Random(n).randbytes(n * 200)) for n in range(40)
]
WARC_BYTES = b"".join(RECORDS)


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(2)


def read_gzip_members(path):
    archive = Path(path.removeprefix("file:"))
    index = map(json.loads, Path(f"{archive}.index.jsonl").read_text().splitlines())
    content = archive.read_bytes()
    members = [content[entry["offset"] :][: entry["length"]] for entry in index]
    assert b"".join(members) == content
    return [gzip.decompress(member) for member in members]


@pytest.mark.parametrize("whole_file", [False, True])
def test_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, monkeypatch, whole_file
):
    monkeypatch.setattr(warc, "RANGE_BYTES", 500)
    pages_df = add_conflicting_columns(make_pages_df(spark, PAGES), "payload", "sha1")
    out_dir = str(tmp_path / "written")
    files_df = warc.write_archives(pages_df, out_dir, whole_file)
    if whole_file:
        files_df = warc.normalise_archives(
            files_df, out_dir := str(tmp_path / "normal")
        )
    assert sum(row.records for row in files_df.collect()) == len(PAGES)

    def build_expected_record(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = page_id in (1, 4)
        digest = hashlib.sha1(payload).hexdigest()
        record_id = f"<urn:page:{page_id}>" if page_id else f"<urn:sha1:{digest}>"
        target_uri = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        type_fields = (
            ("revisit", "<urn:page:9>", b"")
            if is_revisit
            else ("response", None, payload)
        )
        return (record_id, target_uri, digest, len(payload), *type_fields)

    columns = "record_id target_uri stated_sha1 stated_bytes record_type refers_to payload".split()
    records_df = warc.read_records(warc.read_index(spark, out_dir))
    assert collect_sorted(records_df.select(columns)) == collect_sorted(
        build_expected_record(*page) for page in PAGES
    )


def test_normalise_writes_one_gzip_member_per_record_for_any_layout(spark, tmp_path):
    layouts = {
        "a b+c%41/same.warc.gz": gzip.compress(WARC_BYTES),
        "split/same.warc.gz": gzip.compress(WARC_BYTES[:999])
        + gzip.compress(WARC_BYTES[999:]),
        "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
        "plain.warc": WARC_BYTES,
    }
    for name, content in layouts.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    paths_df = warc.list_archives(spark, str(tmp_path / "in"))
    dirty_paths_df = paths_df.union(paths_df).union(
        spark.createDataFrame([(None,)], "path string")
    )
    files = warc.normalise_archives(
        add_conflicting_columns(dirty_paths_df, "source"), str(tmp_path / "o ut")
    ).collect()
    assert [(row.error, read_gzip_members(row.path)) for row in files] == [
        (None, RECORDS)
    ] * 4

    filtered_index_df = warc.read_index(spark, str(tmp_path / "o ut")).filter(
        "record_id = '<urn:test:7>'"
    )
    payloads = [row.payload for row in warc.read_records(filtered_index_df).collect()]
    assert payloads == [random.Random(7).randbytes(1400)] * 4


def test_normalise_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    corrupt_archives = {
        "cut.warc.gz": gzip.compress(WARC_BYTES)[:-3000],
        "empty.warc.gz": b"",
        "endless.warc": RECORDS[0] + b"WARC/1.0\r\nWARC-Type: resp",
        "junk.warc.gz": gzip.compress(b"".join(RECORDS[:3]) + b"junk\r\n"),
        "short.warc": WARC_BYTES[:-10],
        "unsized.warc": b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in corrupt_archives.items():
        (tmp_path / "in" / name).write_bytes(content)
    paths_df = spark.createDataFrame(
        [(str(tmp_path / "in" / name),) for name in corrupt_archives], ["path"]
    )
    files = (
        warc.normalise_archives(paths_df, str(tmp_path / "out"))
        .orderBy("source")
        .collect()
    )
    assert [row.records for row in files] == [39, 0, 1, 3, 39, 0]
    assert [bool(row.error) for row in files] == [True, False, True, True, True, True]
    assert all(read_gzip_members(row.path) == RECORDS[: row.records] for row in files)


def test_empty_input_produces_no_records(spark, tmp_path):
    files_df = warc.write_archives(
        make_pages_df(spark, []), str(tmp_path / "whole"), whole_file=True
    )
    assert warc.normalise_archives(files_df, str(tmp_path / "out")).isEmpty()
    assert warc.read_records(warc.read_index(spark, str(tmp_path / "out"))).isEmpty()


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, PAGES[:1]), str(tmp_path))


def test_read_skips_duplicate_index_rows_and_null_locations(spark, tmp_path):
    out_dir = str(tmp_path / "written")
    warc.write_archives(make_pages_df(spark, PAGES[:1]), out_dir)
    entry_df = warc.read_index(spark, out_dir)
    index_df = entry_df.union(entry_df)
    for column in ("path", "offset", "length"):
        index_df = index_df.union(entry_df.withColumn(column, lit(None)))
    records_df = warc.read_records(
        add_conflicting_columns(index_df, "members", "stretch")
    )
    assert [row.payload for row in records_df.collect()] == [LARGE_HTML.encode()]
