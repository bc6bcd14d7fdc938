"""Tests for the record browser, table status and exports."""

import gzip
import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import idlewatt
from idlewatt.common_sql import PLANT_ROWS, UNIT_ROWS
from idlewatt.feeds import PLANTS, UNITS
from idlewatt.operators import paging
from idlewatt.operators.paging import ROWS_BEFORE_PAGE, with_row_numbers, get_page
from idlewatt.sources.table import MissingTableError
from idlewatt.sources.warehouse import Warehouse
from tests.builders import collect_sorted, collect_tuples, write_tables
from tests.comparison import run_sql


def test_pagination_returns_each_row_exactly_once(spark, fleet_dir):
    pages = [
        idlewatt.browse_page(
            spark, fleet_dir, table="generator", page=page, page_size=8
        ).collect()
        for page in (1, 2, 3, 4)
    ]
    rows = [row for page in pages for row in page]
    assert [len(page) for page in pages] == [8, 8, 4, 0]
    assert [row.row_no for row in rows] == list(range(1, 21))
    assert [row[1:4] for row in rows] == sorted({row[1:4] for row in rows})
    assert {(row.total_records, row.total_pages) for row in rows} == {(20, 3)}


@pytest.mark.parametrize(
    ("options", "records"),
    [
        ({"facility": "46"}, 5),
        ({"facility": 46}, 5),
        ({"facility": "046"}, 0),
        ({"facility": ""}, 15),
        ({"start": "2026-01-01"}, 9),
        ({"end": "2026-01-01"}, 9),
        ({"start": "2026-01-01", "end": "2026-01-01"}, 3),
    ],
)
def test_filters_are_optional_exact_and_inclusive(spark, fleet_dir, options, records):
    assert (
        idlewatt.browse_page(spark, fleet_dir, table="facility", **options).count()
        == records
    )
    totals_df = idlewatt.page_totals(spark, fleet_dir, tables=["facility"], **options)
    assert collect_tuples(totals_df) == [("facility", records, 1)]


@pytest.mark.parametrize(
    "options",
    [
        {"table": "weather"},
        {"table": "us", "facility": "46"},
        {"table": "us", "page": 0},
        {"table": "us", "page_size": 0},
        {"table": "us", "page_size": 1001},
        {"table": "us", "end": "soon"},
    ],
)
def test_invalid_requests_are_rejected(spark, fleet_dir, options):
    with pytest.raises(ValueError):
        idlewatt.browse_page(spark, fleet_dir, **options)
    with pytest.raises(ValueError):
        idlewatt.sort_records(spark, fleet_dir, column="outage", **options)


def test_scans_fail_on_missing_tables_and_unknown_columns(spark, fleet_dir):
    with pytest.raises(MissingTableError):
        idlewatt.scan_table(spark, fleet_dir, table="raw_units")
    with pytest.raises(ValueError, match="colour"):
        idlewatt.scan_table(spark, fleet_dir, table="us", columns=["colour"])


def test_scanning_an_unreadable_table_fails(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "unit_days.parquet").write_text("this is not Parquet")
    with pytest.raises(Exception, match="unit_days.parquet"):
        idlewatt.scan_table(spark, str(tmp_path), table="generator").collect()


def test_sort_order_respects_column_type(spark, fleet_dir):
    def get_first_value(column, descending):
        options = {
            "table": "facility",
            "column": column,
            "descending": descending,
            "page_size": 1,
        }
        return idlewatt.sort_records(spark, fleet_dir, **options).first()[column]

    assert (get_first_value("capacity", False), get_first_value("capacity", True)) == (
        800,
        2000,
    )
    assert (get_first_value("facility", False), get_first_value("facility", True)) == (
        "204",
        "7",
    )


def test_deep_pagination_matches_full_sort(spark, sample_dir):
    page = ROWS_BEFORE_PAGE // 100 * 7
    page_df = idlewatt.browse_page(spark, sample_dir, table="generator", page=page)
    expected = run_sql(
        f"""SELECT * REPLACE (period::VARCHAR AS period) FROM {UNIT_ROWS}
            ORDER BY ALL LIMIT 100 OFFSET {(page - 1) * 100}""",
        sample_dir,
    )
    assert page_df.select(*UNITS.columns).toArrow().to_pylist() == expected.to_pylist()


@pytest.mark.parametrize("descending", [False, True])
def test_page_range_narrowing_handles_nulls_ties_and_duplicates(
    spark, monkeypatch, descending
):
    monkeypatch.setattr(paging, "ROWS_BEFORE_PAGE", 15)
    monkeypatch.setattr(paging, "BOUNDS_PER_STEP", 6)
    sizes = (None, -1.5, 0.0, 7.0, math.inf)
    names = (None, "", 'a"\\', "\U0001f50c", "\uffee")
    rows = [(size, name, n) for size in sizes for name in names for n in range(8)]
    rows += [(0.0, "", 3)] * 100
    df = (
        spark.createDataFrame(rows, "size double, name string, n int")
        .coalesce(2)
        .cache()
    )
    sign = -1 if descending else 1
    rows.sort(
        key=lambda row: (row[0] is None, sign * (row[0] or 0), row[1] is None, *row[1:])
    )
    expected = [(row_no, *row) for row_no, row in enumerate(rows, 1)]
    for page in (2, 3, 5, 6):
        page_df = get_page(df, df.columns, page, 70, descending)
        assert collect_tuples(page_df) == expected[(page - 1) * 70 : page * 70]
    df.unpersist()


def test_page_totals_exclude_national_table_when_filtered_by_plant(spark, fleet_dir):
    totals_df = idlewatt.page_totals(spark, fleet_dir, facility="46", page_size=4)
    assert collect_sorted(totals_df) == [("facility", 5, 2), ("generator", 10, 3)]


def test_row_numbers_are_contiguous_when_most_rows_are_duplicates(spark, monkeypatch):
    monkeypatch.setattr(paging, "COPIES_PER_BATCH", 1000)
    skewed_df = spark.range(9000, numPartitions=9).select(
        expr("IF(id % 3 = 0, id, 4000) AS value")
    )
    numbered_rows = sorted(collect_tuples(with_row_numbers(skewed_df, ["value"])))
    assert numbered_rows == list(
        enumerate(sorted(value for (value,) in skewed_df.collect()), 1)
    )


def test_status_isolates_errors_per_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, plant_days=[])
    # Simulate a corrupt Parquet file.
    (tmp_path / "unit_days.parquet").write_text("this is not Parquet")
    plant_status, unit_status, national_status = idlewatt.table_status(
        spark, data_dir
    ).collect()
    assert tuple(plant_status) == ("facility", True, 0, None, None, None)
    assert (
        unit_status.table_exists
        and unit_status.records is None
        and unit_status.error_text
    )
    assert tuple(national_status) == ("us", False, None, None, None, None)


def test_status_covers_derived_tables(spark, fleet_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    plants_df = Warehouse(spark, fleet_dir).plants()
    warehouse.save("dated", plants_df.withColumnRenamed("period", "seen"), day="seen")
    warehouse.save("undated", plants_df.select("facility"))
    assert collect_tuples(
        idlewatt.table_status(spark, warehouse.data_dir, tables=["dated", "undated"])
    ) == [
        ("dated", True, 15, "2025-12-30", "2026-01-04", None),
        ("undated", True, 15, None, None, None),
    ]


def test_high_water_mark_is_null_for_missing_tables(spark, tmp_path):
    high_water_marks_df = idlewatt.high_water_mark(spark, str(tmp_path))
    assert collect_sorted(high_water_marks_df) == [
        ("facility", None),
        ("generator", None),
        ("us", None),
    ]


def test_json_lines_export_round_trips(spark, awkward_dir, tmp_path):
    exported_rows = idlewatt.json_records(
        spark, awkward_dir, out_dir=str(tmp_path)
    ).collect()
    records = [
        json.loads(row.record_json, parse_constant=pytest.fail) for row in exported_rows
    ]
    expected = run_sql(
        f"SELECT * REPLACE (period::VARCHAR AS period) FROM {PLANT_ROWS}", awkward_dir
    )

    assert {tuple(record) for record in records} == {PLANTS.columns}
    assert sorted(records, key=repr) == sorted(expected.to_pylist(), key=repr)
    keys = [
        (row.facility, row.period and row.period.isoformat()) for row in exported_rows
    ]
    assert keys == [(record["facility"], record["period"]) for record in records]
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("part-*.json.gz")
    ]
    assert len(
        [json.loads(line) for content in contents for line in content.splitlines()]
    ) == len(records)


def test_analytics_export_matches_report_results(spark, fleet_dir, tmp_path):
    options = {"limit": 2, "end": "2026-01-03"}
    summary_df = idlewatt.analytics_export(
        spark, fleet_dir, out_dir=str(tmp_path), threshold=25, **options
    )
    counts = dict(summary_df.collect())
    (run_dir,) = (tmp_path / "analytics").iterdir()
    assert len(counts) == 13
    assert counts == {
        folder.name: len(_read_json_lines(folder)) for folder in run_dir.iterdir()
    }

    spikes_df = idlewatt.spike_contributors(spark, fleet_dir, threshold=25, **options)
    assert _read_json_lines(run_dir / "spike_contributors") == [
        row.asDict() for row in spikes_df.collect()
    ]
    assert (
        _read_json_lines(run_dir / "contribution_by_date")[0]["national_outage_mw"]
        == 1300
    )


@pytest.mark.parametrize(
    "options", [{"limit": 0}, {"threshold": 101}, {"date": "x"}, {"end": "x"}]
)
def test_analytics_export_validates_options_before_writing(
    spark, fleet_dir, tmp_path, options
):
    with pytest.raises(ValueError):
        idlewatt.analytics_export(spark, fleet_dir, out_dir=str(tmp_path), **options)
    assert not list(tmp_path.iterdir())


def test_paged_export_writes_every_row_with_page_number(spark, fleet_dir, tmp_path):
    index_df = idlewatt.paged_export(
        spark, fleet_dir, out_dir=str(tmp_path), page_size=8
    )
    (run_dir,) = (tmp_path / "unit_days_pages").iterdir()
    exported_table = pq.read_table(run_dir).sort_by(
        [(name, "ascending") for name in UNITS.key]
    )
    assert exported_table["page"].to_pylist() == [1] * 8 + [2] * 8 + [3] * 4
    assert collect_sorted(index_df.select("page", "records")) == [
        (1, 8),
        (2, 8),
        (3, 4),
    ]


def _read_json_lines(folder: Path) -> list[dict]:
    files = sorted(folder.rglob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
