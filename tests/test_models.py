"""Tests for the ML models: holdout accuracy, data leakage and detection of synthetic patterns."""

import datetime as dt
import random
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import idlewatt
from idlewatt import presets
from idlewatt.common_sql import NATIONAL_DAYS, PLANT_DAYS, UNIT_DAYS
from idlewatt.plans.reliability.episodes_sql import OUTAGE_EPISODES
from idlewatt.session import run_concurrently
from tests.builders import NAN, day, write_tables
from tests.comparison import assert_same_rows, run_sql

CUTOFF = presets.BACKTEST_CUTOFF
FIRST_DAY = day("2023-01-01")

PLANT_MONTHS_SQL = f"""(
    SELECT facility, strftime(period, '%Y-%m') AS month, avg(percentOutage) AS actual_pct
    FROM {PLANT_DAYS} WHERE percentOutage IS NOT NULL GROUP BY 1, 2)"""

# The rows and actual values each backtest must return, excluding the prediction column.
ACTUALS_SQL = {
    presets.national_backtest: f"""
        SELECT period, percentOutage AS actual_pct FROM {NATIONAL_DAYS}
        WHERE period >= '{CUTOFF}' AND percentOutage IS NOT NULL""",
    presets.plant_backtest: f"""
        SELECT * FROM {PLANT_MONTHS_SQL}
        QUALIFY month >= '{CUTOFF[:7]}'
            AND min(month) OVER (PARTITION BY facility) < '{CUTOFF[:7]}'""",
    presets.risk_backtest: f"""
        SELECT facility, generator, period, coalesce(max(percentOutage) OVER (
            PARTITION BY facility, generator ORDER BY period
            RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 7 DAYS FOLLOWING) >= 50, false)
            AS went_down
        FROM {UNIT_DAYS}
        QUALIFY outage = 0
            AND period BETWEEN '{CUTOFF}' AND (SELECT max(period) - 7 FROM unit_days)""",
    presets.recovery_backtest: f"""
        SELECT facility, generator, end_day - actual_days AS period, actual_days
        FROM (SELECT *, CAST(unnest(range(days)) AS INTEGER) AS actual_days
              FROM ({OUTAGE_EPISODES}))
        WHERE ending = 'recovered' AND period >= '{CUTOFF}'""",
}
UPPER_BOUNDS = {"forecast_pct": 100, "risk": 1, "predicted_days": np.inf}


def to_pandas(df):
    return df.toArrow().to_pandas()


def run_backtests(spark, data_dir):
    results = run_concurrently(
        spark, (partial(backtest, spark, data_dir) for backtest in ACTUALS_SQL)
    )
    return dict(zip(ACTUALS_SQL, results))


@pytest.fixture(scope="module")
def backtests(spark, sample_dir):
    return run_backtests(spark, sample_dir)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def backtests_on_any_tables(spark, request, backtests):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, (
        backtests if request.param == "sample_dir" else run_backtests(spark, data_dir)
    )


@pytest.mark.parametrize(
    "backtest", ACTUALS_SQL, ids=lambda backtest: backtest.__name__
)
def test_every_example_gets_a_prediction_in_range(backtests_on_any_tables, backtest):
    data_dir, results = backtests_on_any_tables
    result = results[backtest]
    prediction_col = result.columns[-1]
    assert_same_rows(
        result.drop(prediction_col), run_sql(ACTUALS_SQL[backtest], data_dir)
    )
    assert (
        to_pandas(result)[prediction_col].between(0, UPPER_BOUNDS[prediction_col]).all()
    )


@pytest.mark.parametrize(
    ("backtest", "table", "changed_from"),
    [
        (presets.national_backtest, "national_days", CUTOFF),
        (presets.plant_backtest, "plant_days", CUTOFF),
        (presets.risk_backtest, "unit_days", "2025-07-03"),
        (presets.recovery_backtest, "unit_days", "2025-07-03"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_dir, backtests, tmp_path, backtest, table, changed_from
):
    noise = "CAST(hash(period, capacity) % 2 * 100 AS DOUBLE)"
    perturbed_sql = f"""
        SELECT * FROM {table} WHERE period < '{changed_from}' UNION ALL
        SELECT * REPLACE ({noise} AS outage, {noise} AS percentOutage) FROM {table}
        WHERE period >= '{changed_from}'"""
    pq.write_table(
        run_sql(perturbed_sql, sample_dir), Path(tmp_path, f"{table}.parquet")
    )

    baseline = to_pandas(backtests[backtest])
    perturbed = to_pandas(backtest(spark, str(tmp_path)))
    *join_keys, _, prediction_col = baseline.columns
    joined = baseline.merge(perturbed, on=join_keys)
    if changed_from > CUTOFF:
        joined = joined[joined.period < day(changed_from)]
    assert len(joined) > 20
    np.testing.assert_allclose(
        joined[f"{prediction_col}_x"], joined[f"{prediction_col}_y"], atol=2e-6
    )


def test_national_forecast_mae_is_within_tolerance_of_monthly_mean_baseline(
    backtests, sample_dir
):
    result = to_pandas(backtests[presets.national_backtest])
    monthly_means = run_sql(
        f"""SELECT avg(percentOutage) AS mean FROM {NATIONAL_DAYS} WHERE period < '{CUTOFF}'
            GROUP BY month(period) ORDER BY month(period)""",
        sample_dir,
    )["mean"].to_numpy()
    baseline = monthly_means[[period.month - 1 for period in result.period]]
    mae = (result.forecast_pct - result.actual_pct).abs().mean()
    assert mae <= 1.05 * (baseline - result.actual_pct).abs().mean()


def test_plant_forecast_outperforms_per_plant_mean_baseline(backtests, sample_dir):
    plant_means = run_sql(
        f"""SELECT facility, avg(actual_pct) AS mean_pct FROM {PLANT_MONTHS_SQL}
            WHERE month < '{CUTOFF[:7]}' GROUP BY 1""",
        sample_dir,
    )
    result = to_pandas(backtests[presets.plant_backtest]).merge(plant_means.to_pandas())
    l2_error = np.linalg.norm(result.forecast_pct - result.actual_pct)
    assert l2_error <= 0.85 * np.linalg.norm(result.mean_pct - result.actual_pct)


def test_risk_model_meets_auc_threshold_and_is_calibrated(backtests):
    result = to_pandas(backtests[presets.risk_backtest])
    n_pos = result.went_down.sum()
    n_neg = (~result.went_down).sum()
    auc = (result.risk.rank()[result.went_down].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.63
    assert result.risk.mean() == pytest.approx(result.went_down.mean(), rel=0.25)


def test_recovery_model_outperforms_median_baseline(backtests):
    result = to_pandas(backtests[presets.recovery_backtest])
    mae = (result.predicted_days - result.actual_days).abs().mean()
    assert mae <= 0.85 * (result.actual_days.median() - result.actual_days).abs().mean()


def test_models_predict_future_periods_and_pending_outcomes(spark, fleet_dir):
    forecast_options = {"cutoff": "2026-02-01", "until": "2026-03-01"}
    national_forecast = to_pandas(
        idlewatt.national_forecast(spark, fleet_dir, **forecast_options)
    )
    plant_forecast = to_pandas(
        idlewatt.plant_monthly_forecast(spark, fleet_dir, **forecast_options)
    )
    assert (len(national_forecast), len(plant_forecast)) == (29, 3 * 2)
    assert (
        national_forecast.forecast_pct.notna().all()
        and plant_forecast.forecast_pct.notna().all()
    )

    pending_options = {"cutoff": "2026-01-01", "include_pending": True}
    risks = to_pandas(idlewatt.unit_outage_risk(spark, fleet_dir, **pending_options))
    assert len(risks) == 8 and risks.went_down.isna().all() and risks.risk.notna().all()
    outages = to_pandas(idlewatt.return_to_service(spark, fleet_dir, **pending_options))
    assert (len(outages), outages.actual_days.isna().sum()) == (4, 2)


def test_national_forecast_is_empty_without_training_data(spark, fleet_dir):
    assert idlewatt.national_forecast(spark, fleet_dir, cutoff="2020-01-01").isEmpty()


def test_season_clusters_are_compact_and_converged(spark, sample_dir):
    profiles = run_sql(
        f"""SELECT facility, list(mean ORDER BY month_no) AS profile FROM (
                SELECT facility, month(period) AS month_no, avg(percentOutage) AS mean
                FROM {PLANT_DAYS} WHERE percentOutage IS NOT NULL GROUP BY 1, 2)
            GROUP BY 1 HAVING count(*) = 12""",
        sample_dir,
    ).to_pandas()
    result = to_pandas(idlewatt.plant_season_clusters(spark, sample_dir))
    assert sorted(result.facility) == sorted(profiles.facility)
    assert set(result.cluster_no) <= set(range(6))

    result = result.merge(profiles)
    points = np.stack(result.profile)
    centroids = {
        n: points[result.cluster_no == n].mean(axis=0) for n in set(result.cluster_no)
    }
    assigned_dist = np.linalg.norm(
        points - np.stack(result.cluster_no.map(centroids)), axis=1
    )
    nearest_dist = np.min(
        [np.linalg.norm(points - c, axis=1) for c in centroids.values()], axis=0
    )
    np.testing.assert_allclose(result.distance, assigned_dist, atol=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.95
    assert (assigned_dist**2).sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_synthetic_outages_are_classified_by_kind(spark, tmp_path):
    rng = random.Random(4)
    ranges_by_kind = {
        "planned_maintenance": ((70, 100), (25, 40), (100, 100)),
        "weather_reduction": ((185, 215), (5, 12), (5, 15)),
        "other_reduction": ((275, 300), (1, 1), (1, 8)),
        "sudden_trip": ((305, 420), (1, 5), (100, 100)),
    }
    rows = [("0", None, None, 100.0, NAN, None)]
    expected_kinds = {}
    for unit in range(60):
        for kind, (start_range, duration_range, pct_range) in ranges_by_kind.items():
            start = FIRST_DAY + dt.timedelta(rng.randint(*start_range))
            outage_pct = rng.uniform(*pct_range)
            expected_kinds[str(unit), start] = kind
            for n in range(rng.randint(*duration_range)):
                rows.append(
                    (
                        str(unit),
                        1,
                        start + dt.timedelta(n),
                        100.0,
                        outage_pct,
                        outage_pct,
                    )
                )
    data_dir = write_tables(tmp_path, unit_days=rows, national_days=[])
    outages = idlewatt.outage_kinds(spark, data_dir).collect()
    assert {
        (row.facility, row.start_day): row.kind for row in outages
    } == expected_kinds


def test_predicted_causes_match_reports_for_held_out_plants(
    spark, sample_dir, empty_dir
):
    outages = to_pandas(idlewatt.outage_causes(spark, sample_dir))
    assert len(outages) == idlewatt.outage_episodes(spark, sample_dir).count()
    holdout = outages[outages.held_out & outages.reported_cause.notna()]
    assert (
        len(holdout) > 50
        and (holdout.likely_cause == holdout.reported_cause).mean() > 0.75
    )
    assert idlewatt.outage_causes(spark, empty_dir).isEmpty()


def test_reported_cause_is_latest_non_null_cause_within_outage(spark, tmp_path):
    def make_report(report_id, period, cause, hour):
        return (report_id, "1", 1, day(period), cause, dt.datetime(2026, 3, 1, hour))

    offline_days = ["2026-01-31", "2026-02-01", "2026-02-05"]
    data_dir = write_tables(
        tmp_path,
        unit_days=[
            ("1", 1, day(period), 100.0, 100.0, 100.0) for period in offline_days
        ],
        national_days=[],
        outage_reports=[
            make_report(9, "2026-01-31", "planned", 1),
            make_report(1, "2026-02-01", "trip", 2),
            make_report(2, "2026-02-01", None, 3),
            make_report(3, "2026-02-04", "grid", 4),
        ],
    )
    outages = idlewatt.outage_causes(spark, data_dir).orderBy("start_day").collect()
    assert [(row.days, row.reported_cause) for row in outages] == [
        (2, "trip"),
        (1, None),
    ]


def test_detects_regime_changes_and_ignores_seasonality_and_overhauls(spark, tmp_path):
    rng = random.Random(6)
    change_day = day("2024-07-01")
    outage_probs = {
        "worse": (0.02, 0.4),
        "better": (0.5, 0.03),
        **{str(n): (0.1, 0.1) for n in range(20)},
    }
    rows = []
    for plant, (prob_before, prob_after) in outage_probs.items():
        overhaul_offset = rng.randrange(540)
        for n in range(1095):
            period = FIRST_DAY + dt.timedelta(n)
            outage_prob = (prob_before if period < change_day else prob_after) + 0.4 * (
                period.month == 8
            )
            outage_pct = (
                100.0
                if (n - overhaul_offset) % 540 < 40
                else 10.0 * (rng.random() < outage_prob)
            )
            rows.append(
                (
                    plant,
                    plant,
                    period,
                    100.0,
                    outage_pct,
                    NAN if n % 97 == 0 else outage_pct,
                )
            )
    change_points = idlewatt.regime_changes(
        spark, write_tables(tmp_path, plant_days=rows)
    ).collect()
    directions = sorted((row.facility, row.direction) for row in change_points)
    assert directions == [("better", "better"), ("worse", "worse")]
    assert all(abs(row.change_day - change_day).days <= 62 for row in change_points)


def test_detects_regime_changes_in_severity_only(spark, tmp_path):
    rng = random.Random(7)
    change_day = day("2024-07-01")
    # Per plant: daily outage probability, and outage percentage before and after the change point.
    plant_params = {
        "derated": (1, 2, 60),
        "deeper": (0.1, 5, 100),
        "milder": (0.1, 100, 5),
    }
    plant_params |= {str(n): (0.1, 30, 30) for n in range(8)}
    rows = []
    for plant, (outage_prob, pct_before, pct_after) in plant_params.items():
        for period in (FIRST_DAY + dt.timedelta(n) for n in range(1095)):
            outage_pct = float(pct_before if period < change_day else pct_after) * (
                rng.random() < outage_prob
            )
            rows.append((plant, plant, period, 100.0, outage_pct, outage_pct))
    change_points = idlewatt.regime_changes(
        spark, write_tables(tmp_path, plant_days=rows)
    ).collect()
    directions = sorted((row.facility, row.direction) for row in change_points)
    assert directions == [
        ("deeper", "worse"),
        ("derated", "worse"),
        ("milder", "better"),
    ]
    assert all(
        abs(row.change_day - change_day).days <= 62 and row.signal != "frequency"
        for row in change_points
    )
