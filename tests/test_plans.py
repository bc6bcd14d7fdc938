"""Tests for the physical plan properties that let reports scale to large tables."""

import inspect
import re
from functools import partial

import pytest
from pyspark.sql.functions import col

import idlewatt
from idlewatt import presets
from idlewatt.session import run_concurrently
from idlewatt.streaming.plant_records import match_unit_contributions
from tests.executions import watched


def needs_no_options(query):
    params = list(inspect.signature(query).parameters.values())[2:]
    return all(param.default is not param.empty for param in params)


# Paginated queries number rows with an unpartitioned window, but only over a small top-k result.
PAGE_QUERIES = [presets.watched_plant_page, presets.largest_outages_page]
QUERIES = [
    *filter(needs_no_options, (getattr(idlewatt, name) for name in idlewatt.__all__)),
    *(
        query
        for _, query in inspect.getmembers(presets, inspect.isfunction)
        if query not in PAGE_QUERIES
    ),
]


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query, **options):
        query(spark, awkward_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("part", range(12))
def test_plans_have_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, awkward_dir, part
):
    def get_result_plan(query):
        return query(spark, awkward_dir)._jdf.queryExecution().executedPlan().toString()

    with watched(spark, count_rows=False) as executions:
        result_plans = run_concurrently(
            spark, [partial(get_result_plan, query) for query in QUERIES[part::12]]
        )
    assert executions.plans
    for plan in executions.plans + result_plans:
        assert not re.search(
            "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
        )
        assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC) ", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    filters = {"facility": "46", "start": "2025-01-01"}
    plan = plan_of(
        idlewatt.scan_table, table="generator", columns=["outage"], **filters
    )
    assert (
        "GreaterThanOrEqual(period,2025-01-01)" in plan
        and "EqualTo(facility,46)" in plan
    )
    assert "ReadSchema: struct<facility:string,period:date,outage:double>" in plan


def test_peak_days_are_pushed_down_to_the_plant_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(period", plan_of(idlewatt.peak_national_days)
    )


@pytest.mark.parametrize("page", PAGE_QUERIES)
def test_early_pages_use_top_k_instead_of_global_sort(plan_of, page):
    plan = plan_of(page)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_skewed_plant_day_join_is_salted_by_unit_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    observations_df = session.range(20_001).selectExpr(
        "if(id = 0, 'facility', 'generator') AS feed",
        "string(id div 100000) AS facility",
        "nullif(id, 0) AS generator",
        "date_add(DATE '2026-01-01', int(id div 100000)) AS period",
        "double(id + 1) AS outage",
        "sign(id) AS span",
        "TIMESTAMP_NTZ '2026-01-02' AS first",
        "TIMESTAMP_NTZ '2026-01-02' AS last",
    )
    matches_df = match_unit_contributions(
        observations_df.withColumn("span", col("span").cast("long"))
    )
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"Join \[facility#\d+, period#\d+, span#\d+L, unit_group#\d+\]", plan
    )
    assert matches_df.count() == 20_000


def test_page_bodies_are_never_shuffled(plan_of):
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(idlewatt.pull_audit))
    assert exchange_inputs and not any(
        "body#" in columns for columns in exchange_inputs
    )
