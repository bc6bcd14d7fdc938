"""Tests for column expressions and argument validation."""

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from idlewatt import parameters
from idlewatt.functions.numeric import (
    exact_mean,
    exact_sum,
    exact_sum_or_zero,
    round_scaled,
)
from idlewatt.functions.parsing import parse_day, parse_number, parse_whole
from idlewatt.functions.readings import severity
from idlewatt.operators.filters import with_severity_bands
from tests.builders import NAN, day, collect_tuples


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn("value")).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_parse_number_accepts_only_finite_decimals(any_mode):
    valid = {
        "812.3": 812.3,
        " 812.300 ": 812.3,
        "+8.123e+02": 812.3,
        "-.5": -0.5,
        "5.": 5.0,
    }
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "3d",
        "1f",
        "0x1p3",
        "1,204.5",
        "1e999",
        "5\n",
        "٣",
    ]
    assert evaluate(any_mode, parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_whole_accepts_only_integer_values(any_mode):
    cases = {
        "1": 1,
        "1.0": 1,
        "01": 1,
        " 2": 2,
        "1e1": 10,
        "9007199254740993": 9007199254740993,
    }
    cases |= dict.fromkeys(["1.5", "U1", "", "1e30", None])
    assert evaluate(any_mode, parse_whole, cases) == list(cases.values())


def test_parse_day_accepts_only_valid_yyyy_mm_dd_dates(any_mode):
    invalid = [
        "2026-02-30",
        "2026-3-1",
        "2026-03",
        "03/04/2026",
        "",
        " 2026-03-01",
        "2026-03-01\n",
    ]
    parsed = evaluate(any_mode, parse_day, ["2024-02-29", "0000-01-01", *invalid])
    assert parsed == [day("2024-02-29"), None, *[None] * len(invalid)]


def test_rounding_matches_numpy(spark):
    df = spark.range(-20_000, 20_000).select((col("id") / 1000).alias("value"))
    result = df.select("value", round_scaled("value", 2).alias("rounded")).toArrow()
    assert np.array_equal(result["rounded"], np.round(result["value"].to_numpy(), 2))


def test_exact_mean_matches_decimal_half_even_rounding(spark):
    rng = random.Random(3)
    sizes = {n: rng.choice((2, 4)) for n in range(400)}
    groups = {
        n: [rng.randrange(-50, 999) / 100 for _ in range(sizes[n])] for n in sizes
    }
    df = spark.createDataFrame(
        [(n, v) for n in groups for v in groups[n]], "n int, value double"
    )

    def decimal_mean(values):
        total = sum(Decimal(str(value)) for value in values)
        return float((total / len(values)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))

    means_df = df.repartition(7).groupBy("n").agg(exact_mean("value"))
    assert dict(means_df.collect()) == {
        n: decimal_mean(values) for n, values in groups.items()
    }


def test_sums_cancel_exactly_and_distinguish_zero_from_null(spark):
    rows = [(1, 0.1), (1, 0.2), (1, -0.3), (2, None), (3, 0.0)]
    df = spark.createDataFrame(rows, "n int, value double")
    sums_df = df.groupBy("n").agg(
        exact_sum_or_zero("value"), exact_sum("value"), exact_mean("value")
    )
    assert collect_tuples(sums_df.orderBy("n")) == [
        (1, 0, 0, 0.0),
        (2, 0, None, None),
        (3, 0, 0, 0.0),
    ]


def test_severity_band_lower_bounds_are_inclusive(spark):
    percents = [-1.0, 0.0, 9.99, 10.0, 49.99, 50.0, 130.0, NAN, None]
    bands = [None, "lo", "lo", "mid", "mid", "hi", "hi", None, None]
    assert evaluate(spark, severity, percents, "double") == bands


def test_adds_severity_band_for_each_percent_column(spark):
    columns = ["outage", "percentOutage", "worst_day_pct", "contribution"]
    banded_df = with_severity_bands(
        spark.createDataFrame([(70.0, 70.0, 20.0, 1.0)], columns)
    )
    assert banded_df.columns == [*columns, *(f"{name}_band" for name in columns[1:])]
    assert banded_df.first()[4:] == ("hi", "mid", "lo")


@pytest.mark.parametrize(
    "value", ["2026-13-01", "20260301", "2026-W10-1", "tomorrow", 20260301]
)
def test_malformed_dates_are_rejected(value):
    with pytest.raises(ValueError, match="start"):
        parameters.parse_optional_date(value, "start")


def test_parse_optional_date_accepts_strings_dates_and_missing_values():
    inputs = ["2026-03-01", day("2026-03-01"), dt.datetime(2026, 3, 1, 9), "", None]
    parsed = [parameters.parse_optional_date(value, "end") for value in inputs]
    assert parsed == [*[day("2026-03-01")] * 3, None, None]
