"""Tests for table storage and batch merge operations."""

import datetime as dt
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_format, lit, raise_error

import idlewatt
from idlewatt.feeds import UNITS
from idlewatt.jobs.maintenance import replace_days
from idlewatt.jobs.revisions_sql import REVISION_HISTORY
from idlewatt.operators import joins
from idlewatt.operators.merge import append_new, replace_keys, union_without_repeats
from idlewatt.sources.table import ConcurrentWriteError, Table
from idlewatt.sources.warehouse import Warehouse
from tests.builders import (
    NAN,
    NOON,
    collect_sorted,
    day,
    make_raw_row,
    make_df,
    collect_tuples,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

OLD_ROW = ("1", 1, day("2025-06-01"), 9.0, 0.0, 0.0)
RECENT_ROW = ("1", 1, day("2026-03-19"), 9.0, 3.0, 33.3)
NEW_ROW = ("1", 1, day("2026-03-20"), 9.0, None, None)
NULL_DATE_ROW = ("1", None, None, None, None, None)


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, UNITS.table, records)


def list_files(folder):
    return sorted(path for path in folder.rglob("*") if path.is_file())


def test_append_creates_and_extends_table_idempotently(store, rows):
    append_new(store.table("generator"), rows(RECENT_ROW, RECENT_ROW, NULL_DATE_ROW))
    append_new(store.table("generator"), rows(RECENT_ROW, NEW_ROW, OLD_ROW))
    append_new(store.table("generator"), rows(OLD_ROW, NEW_ROW, NULL_DATE_ROW))
    assert collect_sorted(store.units()) == collect_sorted(
        [OLD_ROW, RECENT_ROW, NEW_ROW, NULL_DATE_ROW]
    )
    assert store.table("generator").version == 2
    assert store.table("generator").last_day() == NEW_ROW[2]


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_FINGERPRINTS])
def test_append_treats_nan_as_null_and_keeps_revisions(
    store, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    write_tables(store.data_dir, unit_days=[(*NEW_ROW[:4], NAN, None)])
    revised_row = (*NEW_ROW[:4], 1.0, None)
    append_new(store.table("generator"), rows((*NEW_ROW[:4], None, NAN), revised_row))
    assert collect_sorted(store.units()) == collect_sorted([NEW_ROW, revised_row])


def test_append_distinguishes_identical_readings_by_date(store, rows):
    days = [
        None,
        day("1969-12-31"),
        *(day("2024-01-01") + dt.timedelta(n) for n in range(92)),
    ]
    readings = [("1", None, period, 9.0, None, 0.0) for period in days]
    append_new(store.table("generator"), rows(*readings[1::2]))
    previous_snapshot = store.table("generator")
    append_new(store.table("generator"), rows(*readings[:-1], *readings[:40]))
    assert collect_sorted(
        store.table("generator").read_since(previous_snapshot)
    ) == collect_sorted(readings[::2])
    assert collect_sorted(store.units()) == collect_sorted(readings)


def test_empty_batch_writes_nothing(store, rows, tmp_path):
    append_new(store.table("generator"), rows())
    assert not list(tmp_path.iterdir())
    assert store.table("generator").last_day() is None


@pytest.mark.parametrize(
    "write",
    [
        Table.append,
        Table.replace,
        Table.correct,
        append_new,
        lambda table, batch_df: replace_keys(table, batch_df, UNITS.key),
        lambda table, batch_df: replace_days(
            table, batch_df, "2026-03-01", "2026-03-31"
        ),
    ],
    ids=["append", "replace", "correct", "append_new", "replace_keys", "replace_days"],
)
def test_failed_write_preserves_existing_rows(store, rows, write):
    store.table("generator").replace(rows(OLD_ROW, RECENT_ROW))
    failing_expr = coalesce("outage", raise_error(lit("disk on fire")))
    batch_df = (
        rows(RECENT_ROW, NEW_ROW).repartition(2).withColumn("outage", failing_expr)
    )
    with pytest.raises(Exception, match="disk on fire"):
        write(store.table("generator"), batch_df)
    assert collect_sorted(store.units()) == collect_sorted([OLD_ROW, RECENT_ROW])


def test_uncommitted_files_are_not_read(store, rows, monkeypatch):
    store.table("generator").replace(rows(OLD_ROW))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_publish", lambda *_: None)
        store.table("generator").append(rows(NEW_ROW))
    assert collect_tuples(store.units()) == [OLD_ROW]
    (unused_folder,) = store.table("generator").unused_folders()
    assert unused_folder.endswith("year=2026/month_no=3")


def test_second_concurrent_writer_is_rejected(store, rows):
    first_writer = store.table("generator")
    second_writer = store.table("generator")
    first_writer.append(rows(OLD_ROW))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(rows(OLD_ROW))
    assert collect_tuples(store.units()) == [OLD_ROW]


def test_snapshot_remains_readable_after_replace(store, rows):
    store.table("generator").replace(rows(OLD_ROW))
    snapshot_df = store.units()
    store.table("generator").replace(rows())
    assert store.units().isEmpty()
    assert collect_tuples(snapshot_df) == [OLD_ROW]


def test_date_range_read_prunes_month_partitions(store, rows):
    store.table("generator").replace(rows(OLD_ROW, RECENT_ROW, NEW_ROW, NULL_DATE_ROW))
    recent_df = store.units("2026-01-01", "2026-03-19")
    assert collect_tuples(recent_df) == [RECENT_ROW]
    assert ["year=2026/month_no=3" in file for file in recent_df.inputFiles()] == [True]


def test_warehouse_can_be_copied(spark, rows, tmp_path):
    original_store = Warehouse(
        spark, write_tables(tmp_path / "original", unit_days=[OLD_ROW])
    )
    original_store.table("generator").append(rows(NEW_ROW))
    shutil.copytree(original_store.data_dir, tmp_path / "a copy")
    copied_df = Warehouse(spark, tmp_path / "a copy").units()
    assert collect_sorted(copied_df) == collect_sorted([OLD_ROW, NEW_ROW])
    assert not any("original" in file for file in copied_df.inputFiles())


def test_job_created_raw_table_reads_externally_added_files(spark, store):
    store.table("raw_units").append(make_df(spark, "raw_units", [make_raw_row()]))
    write_tables(store.data_dir, raw_units=[make_raw_row()])
    assert store.read("raw_units").count() == 2


def test_separate_out_dir_leaves_source_unchanged(spark, rows, tmp_path):
    source_store = Warehouse(spark, tmp_path / "source")
    source_store.table("generator").replace(rows(OLD_ROW))
    files_before = list_files(tmp_path / "source")
    branch_store = Warehouse(spark, source_store.data_dir, tmp_path / "branch")
    append_new(branch_store.table("generator"), rows(OLD_ROW, NEW_ROW))
    assert collect_sorted(branch_store.units()) == collect_sorted([OLD_ROW, NEW_ROW])
    assert list_files(tmp_path / "source") == files_before


def test_empty_table_is_readable_with_separate_out_dir(spark, store, rows, tmp_path):
    store.table("generator").replace(rows())
    assert Warehouse(spark, store.data_dir, tmp_path / "branch").units().isEmpty()


def test_union_matches_columns_by_name(spark):
    left_df = spark.createDataFrame([(1, NAN), (1, NAN), (2, 1.0)], "n int, x double")
    right_df = spark.createDataFrame(
        [(None, 1, None), (1.0, 2, "new")], "x double, n int, t string"
    )
    union_df = union_without_repeats(left_df, right_df)
    assert collect_sorted(union_df) == collect_sorted(
        [(1, None, None), (2, 1.0, None), (2, 1.0, "new")]
    )


def test_backfill_can_empty_partition_without_rewriting_others(store, rows):
    store.table("generator").replace(rows(OLD_ROW, OLD_ROW, RECENT_ROW, NULL_DATE_ROW))
    files_before = store.units(end="2025-12-31").inputFiles()
    replace_days(store.table("generator"), rows(NEW_ROW), "2026-03-01", "2026-03-19")
    assert collect_sorted(store.units()) == collect_sorted(
        [OLD_ROW, OLD_ROW, NULL_DATE_ROW]
    )
    assert store.units(end="2025-12-31").inputFiles() == files_before


def test_backfill_of_unpartitioned_table_writes_only_affected_months(
    store, rows, tmp_path
):
    write_tables(
        store.data_dir, unit_days=[OLD_ROW, RECENT_ROW, NEW_ROW, NULL_DATE_ROW]
    )
    replace_days(store.table("generator"), rows(), "2026-03-01", "2026-03-19")
    assert collect_sorted(store.units()) == collect_sorted(
        [OLD_ROW, NEW_ROW, NULL_DATE_ROW]
    )
    written_files = (tmp_path / "unit_days").rglob("*.parquet")
    assert [file.parent.name for file in written_files] == ["month_no=3"]

    replace_days(store.table("generator"), rows(), "2026-03-20", "2026-03-20")
    assert store.table("generator").last_day() == OLD_ROW[2]
    append_new(store.table("generator"), rows(OLD_ROW, RECENT_ROW))
    assert collect_sorted(store.units()) == collect_sorted(
        [OLD_ROW, RECENT_ROW, NULL_DATE_ROW]
    )


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_FINGERPRINTS])
def test_merge_handles_hash_collisions(store, rows, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(columns[0]).cast("long"))
    other_unit_row = ("1", 2, *RECENT_ROW[2:])
    revised_row = (*RECENT_ROW[:4], 1.0, 1.0)
    store.table("generator").replace(rows(RECENT_ROW))
    append_new(store.table("generator"), rows(RECENT_ROW, other_unit_row))
    replace_keys(store.table("generator"), rows(revised_row), UNITS.key)
    assert collect_sorted(store.units()) == collect_sorted(
        [revised_row, other_unit_row]
    )


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, store):
    def make_stored_row(period, outage):
        return ("12", 1, day(period), 800.0, outage, 25.0)

    unchanged_row = make_stored_row("2026-03-01", 200.0)
    updated_row = make_stored_row("2026-03-02", 200.0)
    write_tables(
        store.data_dir,
        unit_days=[
            OLD_ROW,
            OLD_ROW,
            NULL_DATE_ROW,
            unchanged_row,
            unchanged_row,
            updated_row,
            make_stored_row("2026-03-02", 1.0),
        ],
        raw_units=[
            make_raw_row("2026-03-01"),
            make_raw_row("2026-03-02"),
            make_raw_row("2026-04-01", outage="?"),
        ],
    )
    merged_df = idlewatt.upsert_revisions(spark, store.data_dir, out_dir=store.data_dir)
    outcomes = [row.outcome for row in merged_df.orderBy("period").collect()]
    assert outcomes == ["unchanged", "update", "insert"]
    assert collect_sorted(store.units()) == collect_sorted(
        [
            OLD_ROW,
            OLD_ROW,
            NULL_DATE_ROW,
            unchanged_row,
            updated_row,
            make_stored_row("2026-04-01", None),
        ]
    )

    rerun_df = idlewatt.upsert_revisions(spark, store.data_dir, out_dir=store.data_dir)
    assert collect_sorted(rerun_df.select("outcome")) == [("unchanged",)] * 3
    assert store.table("generator").version == 1


def test_corrections_supersede_only_earlier_rows_and_are_compacted(
    store, rows, monkeypatch
):
    monkeypatch.setattr("idlewatt.sources.table.CORRECTIONS_PER_MONTH", 3)
    write_tables(
        store.data_dir, unit_days=[OLD_ROW, RECENT_ROW, RECENT_ROW, NULL_DATE_ROW]
    )
    revised_row = (*RECENT_ROW[:4], 1.0, 1.0)
    revised_old_row = (*OLD_ROW[:4], 2.0, 2.0)

    store.table("generator").correct(rows(revised_row))
    store.table("generator").append(rows(RECENT_ROW, OLD_ROW))
    store.table("generator").correct(rows(NEW_ROW, revised_old_row))
    assert collect_sorted(store.units()) == collect_sorted(
        [revised_old_row, revised_row, RECENT_ROW, NEW_ROW, NULL_DATE_ROW]
    )
    assert collect_sorted(store.units("2026-03-19", "2026-03-19")) == collect_sorted(
        [revised_row, RECENT_ROW]
    )

    store.table("generator").correct(rows(RECENT_ROW))
    assert collect_sorted(store.units()) == collect_sorted(
        [revised_old_row, RECENT_ROW, NEW_ROW, NULL_DATE_ROW]
    )
    assert (
        sum("year=2026" in folder for folder in store.table("generator").folders) == 1
    )
    idlewatt.compact_history(store.spark, store.data_dir, out_dir=store.data_dir)
    assert not any(
        "/corrections-" in folder for folder in store.table("generator").folders
    )
    assert collect_sorted(store.units()) == collect_sorted(
        [revised_old_row, RECENT_ROW, NEW_ROW, NULL_DATE_ROW]
    )


def test_revision_history_tracks_hot_key_versions_across_hours(spark, tmp_path):
    rng = random.Random(8)
    fetch_times = [NOON + dt.timedelta(minutes=rng.randrange(3000)) for _ in range(300)]
    records = [
        make_raw_row(at=fetched_at, outage=rng.choice(["1"] * 6 + ["2", "?"]))
        for fetched_at in fetch_times
    ]
    data_dir = write_tables(tmp_path, raw_units=records)
    history_df = idlewatt.revision_history(spark, data_dir)
    assert_same_rows(history_df, run_sql(REVISION_HISTORY, data_dir))


def test_compaction_sorts_files_by_key_within_year_partitions(
    spark, awkward_dir, tmp_path
):
    idlewatt.compact_history(spark, awkward_dir, out_dir=str(tmp_path))
    files = list(tmp_path.rglob("*.parquet"))
    assert files
    for file in files:
        file_keys = pq.ParquetFile(file).read().select(UNITS.key)
        years = {
            period.year if period else 0 for period in file_keys["period"].to_pylist()
        }
        assert [f"year={year}" for year in years] == [file.parent.parent.name]
        assert file_keys.equals(
            file_keys.sort_by([(name, "ascending") for name in UNITS.key])
        )

    rerun_df = idlewatt.compact_history(spark, awkward_dir, out_dir=str(tmp_path))
    assert rerun_df.filter("rows_before <> rows_after").isEmpty()


def test_incremental_monthly_means_match_full_recompute_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def refresh_monthly_means():
        return idlewatt.monthly_avg_upkeep(spark, awkward_dir, out_dir=str(tmp_path))

    def crash(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "append", crash)
        refresh_monthly_means()
    assert not refresh_monthly_means().isEmpty()
    assert refresh_monthly_means().isEmpty()

    stored_means_df = Warehouse(spark, tmp_path).output("monthly_plant_means").read()
    formatted_df = stored_means_df.withColumn("month", date_format("month", "yyyy-MM"))
    assert collect_sorted(formatted_df) == collect_sorted(
        idlewatt.monthly_avg(spark, str(tmp_path))
    )
