"""Test graph, similarity and sketch queries against brute-force reference implementations."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import idlewatt
from idlewatt.common_sql import PLANT_DAYS, PLANT_ROWS, UNIT_ROWS
from idlewatt.operators.components import group_by_shared_tokens
from tests.builders import NAN, collect_sorted, day, write_tables
from tests.comparison import run_sql


def find_connected_components(edges):
    labels = {member: member for member, _ in edges}
    while True:
        labels_by_token = defaultdict(list)
        for member, token in edges:
            labels_by_token[token].append(labels[member])
        previous_labels = dict(labels)
        for member, token in edges:
            if token is not None:
                labels[member] = min(labels[member], *labels_by_token[token])
        if labels == previous_labels:
            sizes = Counter(labels.values())
            return [(member, label, sizes[label]) for member, label in labels.items()]


def test_connected_components_handle_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        (f"c{m}", f"link{i + step}") for i, m in enumerate(chain) for step in (0, 1)
    ]
    edges += [(f"h{member}", "hub") for member in range(300)]
    edges += [(f"r{rng.randrange(300)}", f"t{rng.randrange(300)}") for _ in range(330)]
    edges += [("alone", None), ("also alone", None)]
    edges_df = spark.createDataFrame(edges, "member string, token string")
    assert collect_sorted(
        group_by_shared_tokens(edges_df, "member", "token")
    ) == collect_sorted(find_connected_components(edges))


def test_single_shared_outage_does_not_link_plants(spark, tmp_path):
    outage_days = {
        "a": (1, 3),
        "b": (1, 3, 5, 7),
        "c": (5, 7),
        "d": (1, 9),
        "e": (9, 5),
    }
    rows = [
        (p, p, dt.date(2026, 1, n), 1.0, 1.0, 100.0)
        for p in outage_days
        for n in outage_days[p]
    ]
    groups_df = idlewatt.common_cause_groups(
        spark, write_tables(tmp_path, plant_days=rows)
    )
    assert collect_sorted(groups_df) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


@pytest.fixture
def crowded_dir(tmp_path):
    """Write many plants with identical, near-duplicate or overlapping outage schedules."""
    rng = random.Random(9)
    schedules = [range(40)] * 100 + [
        rng.sample(range(100, 160), 50) for _ in range(100)
    ]
    for _ in range(300):
        starts = [rng.randrange(60) + 200 * n for n in range(3)]
        schedules.append(
            [start + n for start in starts for n in range(rng.randrange(15, 40))]
        )
    rows = [
        (str(plant), "Name", day("2024-01-01") + dt.timedelta(n), 9.0, outage, 1.0)
        for plant, schedule in enumerate(schedules)
        for n, outage in [*((n, 1.0) for n in schedule), (700, NAN), (701, 0.0)]
    ]
    return write_tables(tmp_path, plant_days=rows)


@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"]
)
def test_matches_have_exact_jaccard_scores_and_are_mostly_near_optimal(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    reference_table = run_sql(
        f"""SELECT facility, list(period) AS days FROM {PLANT_ROWS}
            WHERE outage > 0 AND period IS NOT NULL GROUP BY 1""",
        data_dir,
    )
    outage_days = {
        row["facility"]: set(row["days"]) for row in reference_table.to_pylist()
    }

    def jaccard(a, b):
        return len(outage_days[a] & outage_days[b]) / len(
            outage_days[a] | outage_days[b]
        )

    matches = idlewatt.similar_outage_plants(spark, data_dir).collect()
    actual_scores = {plant: similarity for plant, _, similarity in matches}
    assert len(actual_scores) == len(matches)
    assert all(
        a != b and similarity == jaccard(a, b) >= 0.5 for a, b, similarity in matches
    )

    best_scores = {
        a: max((jaccard(a, b) for b in outage_days if b != a), default=0)
        for a in outage_days
    }
    near_optimal = [
        actual_scores.get(plant, 0) >= score - 0.05
        for plant, score in best_scores.items()
        if score >= 0.5
    ]
    assert sum(near_optimal) >= 0.95 * len(near_optimal)


def test_matches_do_not_depend_on_partitioning(spark, crowded_dir):
    def collect_matches(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return collect_sorted(
            idlewatt.similar_outage_plants(
                session, crowded_dir, orderings=1, neighbours=1
            )
        )

    assert collect_matches(1) == collect_matches(20)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    reference_table = run_sql(
        f"""SELECT span, list(outage) AS outages FROM (
                SELECT outage,
                    unnest([strftime(period, '%Y-%m'), strftime(period, '%Y'), 'all']) AS span
                FROM {UNIT_ROWS} WHERE outage > 0 AND period IS NOT NULL)
            GROUP BY 1""",
        data_dir,
    )
    outages_by_span = {
        row["span"]: np.array(row["outages"]) for row in reference_table.to_pylist()
    }
    result = idlewatt.approx_outage_quantiles(spark, data_dir).collect()
    assert sorted(row.span for row in result) == sorted(outages_by_span)
    for span, count, *estimates in result:
        assert count == len(outages_by_span[span])
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in outages_by_span[span]
            assert np.mean(outages_by_span[span] < estimate) <= probability + 0.005
            assert np.mean(outages_by_span[span] <= estimate) >= probability - 0.005


def test_trend_slopes_match_least_squares_regression(spark, sample_dir):
    plant_days = run_sql(
        f"SELECT * FROM {PLANT_DAYS} WHERE percentOutage IS NOT NULL", sample_dir
    )
    plant_groups = plant_days.to_pandas().groupby("facility")
    for facility, _, slope in idlewatt.plant_outage_trend(spark, sample_dir).collect():
        plant_pdf = plant_groups.get_group(facility)
        design_matrix = [
            [p.toordinal() / 365.25 - 2024, *np.eye(12)[p.month - 1]]
            for p in plant_pdf.period
        ]
        coefficients, *_ = np.linalg.lstsq(
            np.array(design_matrix), plant_pdf.percentOutage
        )
        assert slope == pytest.approx(coefficients[0], abs=1e-8)
