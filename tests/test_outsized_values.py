"""Tests that aggregations handle any double value. The extreme readings are synthetic."""

import datetime as dt
import math

import pytest

import idlewatt
from idlewatt.functions.numeric import exact_mean, exact_sum_or_zero
from tests.builders import (
    NOON,
    collect_sorted,
    day,
    make_raw_row,
    collect_tuples,
    write_tables,
)

FIRST = day("2026-03-01")
SECOND = day("2026-03-02")


def make_plant_row(name, period, outage):
    return (name, name, period, 100.0, outage, outage)


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([1e30, 10.0], 1e30, 5e29),
        ([1e30, 0.1, 0.2, -1e30], 0.3, 0.08),
        ([math.inf, 10.0], math.inf, math.inf),
        ([math.inf, -math.inf], None, None),
        ([1e-30, 1e-30], 2e-30, 0.0),
        ([1e308, 0.0], 1e308, 5e307),
    ],
)
def test_exact_sum_and_mean_handle_extreme_values(spark, values, total, mean):
    df = spark.createDataFrame([(value,) for value in values], "value double")
    assert collect_tuples(df.agg(exact_sum_or_zero("value"), exact_mean("value"))) == [
        (total, mean)
    ]


@pytest.mark.parametrize("huge", [1e30, math.inf])
def test_reports_rank_and_average_extreme_outages(spark, tmp_path, huge):
    data_dir = write_tables(
        tmp_path,
        plant_days=[
            make_plant_row("a", FIRST, 20.0),
            make_plant_row("b", FIRST, huge),
            make_plant_row("b", SECOND, 10.0),
        ],
        unit_days=[
            ("b", 1, FIRST, 100.0, huge, 1.0),
            ("b", 1, SECOND, 100.0, 1.0, 1.0),
        ],
        national_days=[(FIRST, 100.0, huge, huge)],
        raw_plants=[],
    )

    def collect_column(query, col_name, **options):
        return [row[col_name] for row in query(spark, data_dir, **options).collect()]

    assert collect_column(idlewatt.plant_summary, "facility") == ["b", "a"]
    assert collect_column(idlewatt.monthly_avg, "avg_outage_mw") == [20, huge / 2]
    assert sorted(collect_column(idlewatt.year_over_year, "avg_outage_mw")) == [
        20,
        huge / 2,
    ]
    assert collect_column(idlewatt.national_by_month, "avg_pct_outage") == [huge]
    assert collect_column(idlewatt.national_by_year, "avg_outage_mw") == [huge]
    assert collect_column(idlewatt.single_generator_outage, "share_pct") == [100]
    assert collect_column(idlewatt.outage_concentration, "plants_for_half") == [1, 1]
    assert collect_column(idlewatt.compact_history, "outage_mw") == [huge]
    assert (
        max(
            collect_column(
                idlewatt.backfill_date_range, "outage_mw", start=SECOND, end=SECOND
            )
        )
        == huge
    )


def test_daily_totals_recover_after_extreme_value_is_corrected(spark, tmp_path):
    def ingest_and_get_total(*records):
        data_dir = write_tables(tmp_path, raw_units=records)
        return (
            idlewatt.stream_daily_totals(spark, data_dir, out_dir=data_dir)
            .first()
            .outage_mw
        )

    corrected_at = NOON + dt.timedelta(hours=1)
    outages = {"1": "1e30", "2": "3e13", "3": "0.1"}
    assert (
        ingest_and_get_total(
            *(make_raw_row(generator=n, outage=outages[n]) for n in outages)
        )
        == 1e30
    )
    assert (
        ingest_and_get_total(make_raw_row(at=corrected_at, outage="0.2")) == 3e13 + 0.3
    )
    assert (
        ingest_and_get_total(make_raw_row(at=corrected_at, generator="2", outage="0"))
        == 0.3
    )


@pytest.mark.parametrize(
    ("outages", "needed"),
    [
        ([1000, 999.9999, 0.0002], 2),
        ([1000, 999.9999, 0.0001], 1),
        ([0.1] * 7, 4),
        ([0.3, 0.1, 0.2], 1),
    ],
)
def test_outage_concentration_threshold_has_no_rounding_error(
    spark, tmp_path, outages, needed
):
    rows = [
        make_plant_row(str(n), FIRST, float(outage)) for n, outage in enumerate(outages)
    ]
    concentration_df = idlewatt.outage_concentration(
        spark, write_tables(tmp_path, plant_days=rows)
    )
    assert collect_sorted(concentration_df.select("plants_for_half")) == [(needed,)]
