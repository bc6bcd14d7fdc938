"""Test dashboard reports against hand-calculated results."""

import pytest

import idlewatt
from tests.builders import NAN, collect_sorted, day, collect_tuples, write_tables

FIRST = day("2026-01-01")
SECOND = day("2026-01-02")
THIRD = day("2026-01-03")

WORKED_EXAMPLES = [
    (
        idlewatt.plant_summary,
        {},
        [
            ("46", "Alpha", 2000, 2000, 35, 4, 1, "2025-12-30", 1000, 50),
            ("204", "Beta", 800, 820, 25, 2, 3, "2026-01-03", 800, 100),
            ("7", "Gamma", 1200, 1200, 0, 0, 5, "2025-12-30", 0, 0),
        ],
    ),
    (
        idlewatt.plant_summary,
        {"limit": 1, "start": "2026-01-03"},
        [("204", "Beta", 800, 820, 50, 1, 1, "2026-01-03", 800, 100)],
    ),
    (
        idlewatt.monthly_avg,
        {},
        [
            ("Alpha", "2025-12", 1000),
            ("Alpha", "2026-01", 500),
            ("Beta", "2025-12", 100),
            ("Beta", "2026-01", 266.67),
            ("Gamma", "2025-12", 0),
            ("Gamma", "2026-01", 0),
        ],
    ),
    (
        idlewatt.generator_failures,
        {},
        [("Alpha", 1, 4), ("Beta", 1, 2), ("Alpha", 2, 1)],
    ),
    (idlewatt.generator_failures, {"end": "2025-12-30"}, [("Alpha", 1, 1)]),
    (idlewatt.longest_streak, {}, [("Alpha", 1, 4), ("Beta", 1, 1), ("Alpha", 2, 1)]),
    (
        idlewatt.generator_contribution,
        {},
        [("Beta", 1, 100), ("Alpha", 1, 87.5), ("Alpha", 2, 12.5)],
    ),
    (idlewatt.single_generator_outage, {}, [("Beta", 1, 100)]),
    (
        idlewatt.generator_capacity,
        {},
        [
            ("Gamma", 1, 1200, 0),
            ("Alpha", 1, 1000, 4),
            ("Alpha", 2, 1000, 1),
            ("Beta", 1, 820, 2),
        ],
    ),
    (idlewatt.national_by_month, {}, [("Jan", 19.17), ("Dec", 27.5)]),
    (idlewatt.national_by_year, {}, [(2025, 1100, 27.5), (2026, 766.67, 19.17)]),
    (
        idlewatt.contribution_by_date,
        {"date": "2026-01-03"},
        [
            ("Beta", 800, 61.54, 1300),
            ("Alpha", 500, 38.46, 1300),
            ("Gamma", 0, 0, 1300),
        ],
    ),
    (
        idlewatt.contribution_by_date,
        {"date": "2026-01-04"},
        [("Beta", 0, 0, 0), ("Alpha", 0, 0, 0), ("Gamma", 0, 0, 0)],
    ),
    (idlewatt.contribution_by_date, {"date": "2026-01-02"}, []),
    (idlewatt.contribution_by_date, {"date": "2026-01-03", "end": "2026-01-01"}, []),
    (idlewatt.avg_contribution, {}, [("Alpha", 80.45), ("Beta", 19.55), ("Gamma", 0)]),
    (
        idlewatt.peak_national_days,
        {"limit": 2},
        [
            ("2026-01-03", 1300, 32.5, "Beta", 800),
            ("2026-01-03", 1300, 32.5, "Alpha", 500),
            ("2025-12-31", 1200, 30, "Beta", 200),
            ("2025-12-31", 1200, 30, "Alpha", 1000),
        ],
    ),
    (
        idlewatt.peak_national_days,
        {"start": "2026-01-04"},
        [("2026-01-04", 0, 0, None, None)],
    ),
    (
        idlewatt.spike_contributors,
        {"threshold": 25},
        [("Alpha", 60.895), ("Beta", 39.105), ("Gamma", 0)],
    ),
    (idlewatt.spike_contributors, {"threshold": 100}, []),
]

TOP_K_QUERIES = [
    idlewatt.plant_summary,
    idlewatt.generator_failures,
    idlewatt.longest_streak,
    idlewatt.generator_contribution,
    idlewatt.single_generator_outage,
    idlewatt.generator_capacity,
    idlewatt.avg_contribution,
    idlewatt.peak_national_days,
    idlewatt.spike_contributors,
]


@pytest.mark.parametrize(("report", "options", "expected"), WORKED_EXAMPLES)
def test_report_returns_expected_rows(spark, fleet_dir, report, options, expected):
    assert collect_tuples(report(spark, fleet_dir, **options)) == expected


@pytest.mark.parametrize("report", TOP_K_QUERIES)
def test_invalid_limits_and_dates_are_rejected(spark, fleet_dir, report):
    for name, value in (("limit", 0), ("limit", 101), ("start", "01/02/2026")):
        with pytest.raises(ValueError, match=name):
            report(spark, fleet_dir, **{name: value})


@pytest.mark.parametrize("threshold", [-1, 100.5, NAN, "10"])
def test_invalid_thresholds_are_rejected(spark, fleet_dir, threshold):
    with pytest.raises(ValueError, match="threshold"):
        idlewatt.spike_contributors(spark, fleet_dir, threshold=threshold)


@pytest.mark.parametrize("date", [None, "", "2026-02-30"])
def test_contribution_by_date_requires_valid_date(spark, fleet_dir, date):
    with pytest.raises(ValueError, match="date"):
        idlewatt.contribution_by_date(spark, fleet_dir, date=date)


def test_plant_name_lookup_ignores_date_filter(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        plant_days=[("1", "Old", FIRST, 9, 1, 1), ("1", "New", SECOND, 9, 3, 1)],
        unit_days=[("1", 1, SECOND, 9, 3, 1), ("2", 1, SECOND, 9, 3, 1)],
    )
    failures_df = idlewatt.generator_failures(spark, data_dir, start=SECOND)
    assert collect_tuples(failures_df) == [("Old", 1, 1), (None, 1, 1)]
    assert collect_tuples(
        idlewatt.generator_capacity(spark, data_dir, start=SECOND)
    ) == [("Old", 1, 9, 1)]

    new_name_row, old_name_row = collect_tuples(idlewatt.plant_summary(spark, data_dir))
    assert (new_name_row[1], old_name_row[1]) == ("New", "Old")
    assert new_name_row[2:] == old_name_row[2:]


def test_unit_with_null_number_counts_only_toward_plant_total(spark, tmp_path):
    units = [
        ("1", 1, FIRST, 9, 95, 1),
        ("1", None, FIRST, 9, 5, 1),
        ("2", 1, FIRST, 9, 90, 1),
    ]
    data_dir = write_tables(
        tmp_path, plant_days=[], unit_days=[*units, ("2", 2, FIRST, 9, 10, 1)]
    )
    assert collect_tuples(idlewatt.single_generator_outage(spark, data_dir)) == [
        (None, 1, 95)
    ]


def test_nan_outage_breaks_streak(spark, tmp_path):
    rows = [
        ("1", "A", period, 9, mw, 1)
        for period, mw in ((FIRST, 5), (SECOND, NAN), (THIRD, 5))
    ]
    data_dir = write_tables(tmp_path, plant_days=rows)
    assert collect_tuples(idlewatt.compute_streaks(spark, data_dir)) == [("1", 1)]


def test_streaks_support_custom_grouping_keys(spark, fleet_dir):
    streaks_df = idlewatt.compute_streaks(
        spark, fleet_dir, table="generator", group_by=["generator"]
    )
    assert collect_sorted(streaks_df) == [(1, 2), (2, 1)]
