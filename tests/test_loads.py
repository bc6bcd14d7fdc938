"""Tests for the load jobs: stored output, error reporting and idempotency."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

import idlewatt
from idlewatt.feeds import FEEDS
from idlewatt.jobs.loads import MalformedDateError
from idlewatt.jobs.loads_sql import INCREMENTAL_REFRESH
from idlewatt.jobs.revisions_sql import UPSERT_REVISIONS
from idlewatt.sources.table import MissingTableError
from idlewatt.sources.warehouse import Warehouse
from idlewatt.streaming.unit_records_sql import UNIT_STREAKS
from tests.builders import (
    NOON,
    collect_sorted,
    day,
    make_raw_row,
    make_page_body,
    make_record,
    make_response,
    collect_tuples,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

STORED_NATIONAL_ROW = (day("2026-03-18"), 800.0, 200.0, 25.0)


def make_national_page(response_id, *days, **overrides):
    records = [make_record(f"2026-03-{n}", **overrides) for n in days]
    return make_response(response_id, "us", make_page_body(records))


def collect_days_of_month(df):
    return sorted(str(row.period)[-2:] for row in df.collect())


def test_extract_resumes_from_last_stored_day_and_reports_failures(
    spark, tmp_path, caplog
):
    pages = [
        make_national_page(1, 17, 18, 19, 21),
        make_national_page(2, 18, outage="200.0"),
        make_national_page(3, 19, capacity=None),
        make_response(4, "us", None, http_status=None, attempt=3),
        make_response(
            5,
            "facility",
            make_page_body([make_record("2026-03-14"), make_record("2026-03-15")]),
        ),
    ]
    existing_rows = [
        make_raw_row("2026-03-18"),
        make_raw_row("2026-13-01"),
        make_raw_row("unknown"),
    ]
    data_dir = write_tables(tmp_path, feed_pages=pages, raw_national=existing_rows)
    options = {"out_dir": data_dir, "first_day": "2026-03-15", "end": "2026-03-20"}

    appended_df = idlewatt.incremental_extract(spark, data_dir, **options)
    assert collect_sorted(appended_df.select("feed", "period", "outage")) == [
        ("facility", "2026-03-15", "200"),
        ("us", "2026-03-18", "200.0"),
        ("us", "2026-03-19", "200"),
    ]
    warehouse = Warehouse(spark, data_dir)
    assert warehouse.read("raw_national").count() == 5
    assert not (tmp_path / "raw_units").exists()
    assert collect_tuples(
        warehouse.output("failed_pages").read().select("pull_id", "attempts")
    ) == [(4, 3)]
    assert (
        warehouse.output("page_quarantine").read().first().missing_fields == "capacity"
    )
    assert (
        "1 us records set aside" in caplog.text
        and "1 pages never succeeded" in caplog.text
    )

    assert idlewatt.incremental_extract(spark, data_dir, **options).isEmpty()


@pytest.mark.parametrize(
    "load", [idlewatt.incremental_extract, idlewatt.incremental_refresh]
)
def test_rerun_skips_processed_files_and_loads_late_arrivals(spark, tmp_path, load):
    data_dir = write_tables(tmp_path, feed_pages=[make_national_page(1, 17, 18)])
    assert collect_days_of_month(load(spark, data_dir, out_dir=data_dir)) == [
        "17",
        "18",
    ]

    # Deliberately corrupt the processed file so that reading it again would fail.
    (processed_file,) = (tmp_path / "feed_pages.parquet").iterdir()
    original_stat = processed_file.stat()
    processed_file.write_bytes(b"?" * original_stat.st_size)
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    late_page = make_national_page(2, 19) | {
        "fetched_at": NOON - dt.timedelta(days=400)
    }
    write_tables(tmp_path, feed_pages=[late_page])
    assert collect_days_of_month(load(spark, data_dir, out_dir=data_dir)) == ["19"]


def test_pages_are_reprocessed_for_skipped_or_deleted_days(spark, tmp_path):
    pages = [make_national_page(1, 18, 19, 20, outage="1")]
    data_dir = write_tables(
        tmp_path, feed_pages=pages, national_days=[STORED_NATIONAL_ROW]
    )

    def run_load(load, **options):
        return collect_days_of_month(load(spark, data_dir, out_dir=data_dir, **options))

    assert run_load(idlewatt.incremental_extract, fetched_since="2027-01-01") == []
    assert run_load(idlewatt.incremental_extract, end="2026-03-18") == ["18"]
    assert run_load(idlewatt.incremental_extract) == ["19", "20"]
    assert run_load(idlewatt.incremental_refresh) == ["19", "20"]
    table = Warehouse(spark, data_dir).table("us")
    table.replace(table.read(end="2026-03-19"))
    assert run_load(idlewatt.incremental_refresh) == ["20"]


def test_failures_are_reported_until_resolved(spark, tmp_path):
    def extract_and_count_failures(*pages, **options):
        data_dir = write_tables(tmp_path, feed_pages=pages)
        idlewatt.incremental_extract(spark, data_dir, out_dir=data_dir, **options)
        warehouse = Warehouse(spark, data_dir)
        return [
            warehouse.output(name).read().count()
            for name in ("failed_pages", "page_quarantine")
        ]

    def make_failed_response(response_id, pull_id):
        return make_response(response_id, "us", None, http_status=503, pull_id=pull_id)

    assert extract_and_count_failures(
        make_failed_response(1, 1), make_national_page(2, 18, outage=None)
    ) == [1, 1]
    assert extract_and_count_failures(
        make_failed_response(3, 2), fetched_since="2027-01-01"
    ) == [1, 1]
    assert extract_and_count_failures(make_national_page(4, 19) | {"pull_id": 1}) == [
        0,
        1,
    ]


def test_materialized_monthly_means_reflect_changes_from_other_jobs(spark, tmp_path):
    existing_rows = [
        ("12", "Alder Point", day(f"2026-0{n}-01"), 800.0, 100.0, 1.0)
        for n in (1, 2, 3)
    ]
    body = make_page_body(
        [make_record("2026-03-25", outage="600"), make_record("2026-04-01")]
    )
    data_dir = write_tables(
        tmp_path,
        plant_days=existing_rows,
        raw_plants=[make_raw_row()],
        feed_pages=[make_response(1, "facility", body)],
    )
    job_kwargs = {"spark": spark, "data_dir": data_dir, "out_dir": data_dir}

    def refresh_and_check_means():
        idlewatt.monthly_avg_upkeep(**job_kwargs)
        stored_means = (
            Warehouse(spark, data_dir).output("monthly_plant_means").read().collect()
        )
        actual = [(name, f"{month:%Y-%m}", mean) for name, month, mean in stored_means]
        assert collect_sorted(actual) == collect_sorted(
            idlewatt.monthly_avg(spark, data_dir)
        )

    refresh_and_check_means()
    idlewatt.incremental_refresh(**job_kwargs)
    refresh_and_check_means()
    write_tables(tmp_path, raw_plants=[make_raw_row("2026-01-09")])
    idlewatt.append_dedup(**job_kwargs, table="facility")
    refresh_and_check_means()
    idlewatt.backfill_date_range(**job_kwargs, start="2026-02-01", end="2026-02-28")
    refresh_and_check_means()
    write_tables(
        tmp_path, plant_days=[("9", "Birch", day("2025-05-05"), 1.0, 1.0, 1.0)]
    )
    refresh_and_check_means()


def test_refresh_includes_last_stored_day_only_when_requested(spark, tmp_path):
    pages = [make_national_page(1, 17, 18, 19), make_national_page(2, 18, outage="1")]
    data_dir = write_tables(
        tmp_path, feed_pages=pages, national_days=[STORED_NATIONAL_ROW]
    )
    inclusive_df = idlewatt.incremental_refresh(spark, data_dir, include_last_day=True)
    assert collect_days_of_month(inclusive_df) == ["18", "19"]
    assert collect_days_of_month(
        idlewatt.incremental_refresh(spark, data_dir, out_dir=data_dir)
    ) == ["19"]
    assert idlewatt.incremental_refresh(spark, data_dir, out_dir=data_dir).isEmpty()
    assert not Warehouse(spark, data_dir).table("facility").exists


def test_incremental_refreshes_match_full_load(spark, tmp_path):
    for response_id, days in enumerate([(10, 11), (11, 12)]):
        data_dir = write_tables(
            tmp_path, feed_pages=[make_national_page(response_id, *days)]
        )
        idlewatt.incremental_refresh(spark, data_dir, out_dir=data_dir)
    refreshed_df = Warehouse(spark, data_dir).national()
    assert collect_days_of_month(refreshed_df) == ["10", "11", "12"]
    assert collect_sorted(refreshed_df) == collect_sorted(
        idlewatt.full_load(spark, data_dir).select(*refreshed_df.columns)
    )


def test_build_accounts_for_every_record_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run_rows = collect_sorted(
        idlewatt.build_model(spark, awkward_dir, out_dir=str(tmp_path))
    )
    assert (
        collect_sorted(idlewatt.build_model(spark, awkward_dir, out_dir=str(tmp_path)))
        == first_run_rows
    )
    warehouse = Warehouse(spark, awkward_dir, str(tmp_path))
    quarantined_count = warehouse.output("model_quarantine").read().count()
    assert len(first_run_rows) + quarantined_count == sum(
        warehouse.read(feed.raw_table).count() for feed in FEEDS
    )


def test_failed_build_leaves_typed_tables_unchanged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_plants=[make_raw_row("someday")],
        raw_national=[make_raw_row()],
        national_days=[STORED_NATIONAL_ROW],
    )
    with pytest.raises(MissingTableError, match="raw_units"):
        idlewatt.build_model(spark, data_dir, out_dir=data_dir)

    write_tables(tmp_path, raw_units=[make_raw_row("")])
    with pytest.raises(MalformedDateError, match="dates in facility;"):
        idlewatt.build_model(spark, data_dir, out_dir=data_dir, strict=True)

    # Deliberately add a corrupt Parquet file.
    (tmp_path / "raw_units.parquet" / "torn.parquet").write_text("this is not Parquet")
    with pytest.raises(Exception, match="torn.parquet"):
        idlewatt.build_model(spark, data_dir, out_dir=data_dir)
    assert collect_tuples(Warehouse(spark, data_dir).national()) == [
        STORED_NATIONAL_ROW
    ]


def test_resumed_refresh_matches_uninterrupted_run(spark, awkward_dir):
    uninterrupted_rows = collect_sorted(
        idlewatt.refresh_after_stop(spark, awkward_dir, stop_after=0)
    )
    assert (
        collect_sorted(idlewatt.refresh_after_stop(spark, awkward_dir, stop_after=2))
        == uninterrupted_rows
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (idlewatt.incremental_refresh, INCREMENTAL_REFRESH),
        (idlewatt.upsert_revisions, UPSERT_REVISIONS),
        (idlewatt.stream_streaks, UNIT_STREAKS),
    ],
    ids=["refresh", "upsert", "stream"],
)
def test_jobs_recover_from_cache_eviction(spark, awkward_dir, monkeypatch, job, sql):
    original_write = DataFrameWriter.parquet
    evicted_rdds = []

    def evict_cache_and_write(writer, *args, **kwargs):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted_rdds.append(cached_rdd.unpersist(True))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", evict_cache_and_write)
    assert_same_rows(job(spark, awkward_dir), run_sql(sql, awkward_dir))
    assert evicted_rdds
