"""Tests for audited publishing and unit history repair, using hand-computed expected results."""

import datetime as dt
import math

import pytest

import idlewatt
from idlewatt.operators.day_masks import compute_partial_key_counts
from idlewatt.sources.table import Table
from idlewatt.sources.warehouse import Warehouse
from tests.builders import (
    NAN,
    collect_sorted,
    day,
    make_raw_row,
    make_df,
    collect_tuples,
    write_tables,
)

DAY = day("2026-03-01")
# Per day: plant count, unit count and whether a national record was delivered.
DELIVERIES = {
    "2026-01-01": (9, 9, True),
    "2026-01-02": (10, 10, False),
    "2026-01-03": (8, 10, True),
    "2026-01-04": (10, 8, True),
    "2026-01-11": (1, 1, True),
    "2026-01-12": (1, 1, True),
}
EXPECTED_STATUSES = [
    "published",
    "no_national",
    "incomplete",
    "incomplete",
    "incomplete",
    "published",
]


@pytest.fixture
def delivered(tmp_path):
    def make_feed_rows(feed_index):
        return [
            make_raw_row(period, facility=str(n))
            for period, counts in DELIVERIES.items()
            for n in range(counts[feed_index])
        ]

    previous_day = day("2025-12-31")
    return write_tables(
        tmp_path,
        plant_days=[(str(n), "Name", previous_day, 1.0, 0.0, 0.0) for n in range(10)],
        unit_days=[("0", 1, day("2026-01-01"), 800.0, 200.0, 25.0)],
        national_days=[],
        raw_plants=make_feed_rows(0) * 2,
        raw_units=[
            *make_feed_rows(1),
            make_raw_row("2026-01-04", generator="U1"),
            make_raw_row("2026-02-30"),
        ],
        raw_national=make_feed_rows(2),
    )


def collect_distinct_days(df):
    return sorted({row.period.day for row in df.collect()})


def test_only_complete_days_are_published(spark, delivered):
    audit_df = idlewatt.audited_publish(spark, delivered, out_dir=delivered).orderBy(
        "period"
    )
    assert collect_tuples(audit_df) == [
        (day(period), plant_count, unit_count, status, new_row_count)
        for (period, (plant_count, unit_count, _)), status, new_row_count in zip(
            DELIVERIES.items(), EXPECTED_STATUSES, (18, 20, 19, 20, 3, 3)
        )
    ]
    warehouse = Warehouse(spark, delivered)
    assert (
        collect_distinct_days(warehouse.units())
        == collect_distinct_days(warehouse.national())
        == [1, 12]
    )
    assert collect_distinct_days(warehouse.output("plant_days_held").read()) == [
        2,
        3,
        4,
        11,
    ]

    rerun_df = idlewatt.audited_publish(spark, delivered, out_dir=delivered).orderBy(
        "period"
    )
    assert collect_tuples(rerun_df.select("verdict", "new_rows")) == [
        *zip(EXPECTED_STATUSES, (0, 20, 19, 20, 3, 0))
    ]
    assert warehouse.table("generator").version == 1


@pytest.mark.parametrize("key", [(), ("facility",), ("facility", "generator")])
def test_partial_key_counts_sum_to_daily_distinct_counts_over_long_history(spark, key):
    days = [None, *(day("1968-07-01") + dt.timedelta(n) for n in range(1100))]
    units_by_step = {2: ("1", 1), 3: ("1", 2), 5: ("2", 1), 7: ("3", None)}
    readings = [
        (*unit, period, 9.0, 0.0, 0.0)
        for step, unit in units_by_step.items()
        for period in days[::step]
    ]
    other_plant_readings = [("4", *reading[1:]) for reading in readings]
    df = make_df(spark, "unit_days", readings * 2 + other_plant_readings)
    expected_df = (
        df.select(*key, "period").dropna().distinct().groupBy("period").count()
    )
    assert collect_sorted(
        compute_partial_key_counts(df, key).groupBy("period").sum("keys")
    ) == collect_sorted(expected_df)


def test_rerun_completes_failed_publish_and_releases_held_day(
    spark, delivered, monkeypatch
):
    original_append = Table.append

    def fail_unit_append(table, rows):
        if table.location.path.endswith("unit_days"):
            raise OSError("power cut")
        original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "append", fail_unit_append)
        idlewatt.audited_publish(spark, delivered, out_dir=delivered)
    write_tables(delivered, raw_national=[make_raw_row("2026-01-02")])
    idlewatt.audited_publish(spark, delivered, out_dir=delivered)
    warehouse = Warehouse(spark, delivered)
    assert (
        warehouse.plants().count(),
        warehouse.units().count(),
        warehouse.national().count(),
    ) == (30, 20, 3)
    assert collect_distinct_days(warehouse.output("unit_days_held").read()) == [
        3,
        4,
        11,
    ]


def test_repair_marks_outages_as_reported_derived_or_unknown(spark, tmp_path):
    # Per case: plant rows as (capacity, outage), unit 1 outages and the expected (outage, source).
    # Each plant also has a unit 2 with an outage of 30.1, and both units have a capacity of 100.
    cases = {
        "repeated": ([(200, 99)], [5, 5], (5, "reported")),
        "one fits": ([(200, 99)], [-1, 5, 101, math.inf], (5, "reported")),
        "unreadable": ([(200, 50.3)] * 2, [NAN], (20.2, "derived")),
        "conflict": ([(200.05, 30.1), (200, 900)], [5, 6, 101], (0, "derived")),
        "other units": ([(200.06, 50)], [None], (None, "unknown")),
        "too much left": ([(200, 130.2)], [-1], (None, "unknown")),
        "too little left": ([(200, 30)], [101], (None, "unknown")),
        "plant in conflict": ([(200, 50), (200, 60)], [None], (None, "unknown")),
        "no plant": ([], [None], (None, "unknown")),
        "two doubtful": ([(300, 50)], [None], (None, "unknown")),
    }
    null_key_rows = [
        ("unreadable", None, DAY, 1.0, 1.0, 1.0),
        ("unreadable", 1, None, 1.0, 1.0, 1.0),
    ]
    unit_rows = [
        (name, 1, DAY, 100.0, outage, None)
        for name in cases
        for outage in cases[name][1]
    ]
    unit_rows += [(name, 2, DAY, 100.0, 30.1, None) for name in cases]
    data_dir = write_tables(
        tmp_path,
        unit_days=[
            *unit_rows,
            *null_key_rows,
            ("two doubtful", 3, DAY, 100.0, None, None),
        ],
        plant_days=[
            (name, name, DAY, *row, None) for name in cases for row in cases[name][0]
        ],
    )
    repaired_rows = idlewatt.repair_unit_history(
        spark, data_dir, out_dir=data_dir
    ).collect()
    assert len(repaired_rows) == 2 * len(cases) + 1
    actual = {
        row.facility: (row.outage, row.source)
        for row in repaired_rows
        if row.generator == 1
    }
    assert actual == {name: expected for name, (_, _, expected) in cases.items()}
    warehouse = Warehouse(spark, data_dir)
    assert collect_sorted(
        warehouse.output("repair_quarantine").read()
    ) == collect_sorted(null_key_rows)
    assert warehouse.table("generator").version == 0
