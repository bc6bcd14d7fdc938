"""Compare every SQL-expressible query with DuckDB on realistic, edge-case and empty tables."""

from functools import partial

import pytest

import idlewatt
from idlewatt import presets, presets_sql
from idlewatt.jobs import (
    exports_sql,
    intake_sql,
    loads_sql,
    maintenance_sql,
    publishing_sql,
    repairs_sql,
    revisions_sql,
)
from idlewatt.plans import browse_sql, typed_sql
from idlewatt.plans.dashboard import national_sql, plants_sql, units_sql
from idlewatt.plans.fleet import groups_sql, rankings_sql, trends_sql
from idlewatt.plans.quality import deliveries_sql
from idlewatt.plans.reliability import episodes_sql, history_sql, transitions_sql
from idlewatt.streaming import plant_records_sql, responses_sql, unit_records_sql
from tests.comparison import assert_same_rows, run_sql
from tests.parallel import start_cases

REFERENCE_SQL = {
    presets.extract_load_window: presets_sql.EXTRACT_LOAD_WINDOW,
    idlewatt.build_model: loads_sql.BUILD_MODEL,
    idlewatt.full_load: loads_sql.FULL_LOAD,
    idlewatt.incremental_refresh: loads_sql.INCREMENTAL_REFRESH,
    idlewatt.refresh_after_stop: loads_sql.REFRESH_AFTER_STOP,
    presets.unit_feed_window: presets_sql.UNIT_FEED_WINDOW,
    idlewatt.unnest_envelope: deliveries_sql.UNNEST_ENVELOPE,
    idlewatt.validate_records: intake_sql.VALIDATION_COUNTS,
    idlewatt.validation_report: intake_sql.VALIDATION_REPORT,
    idlewatt.build_facility: typed_sql.TYPED_PLANTS,
    idlewatt.build_generator: typed_sql.TYPED_UNITS,
    idlewatt.build_national: typed_sql.TYPED_NATIONAL,
    idlewatt.build_counts: typed_sql.BUILD_COUNTS,
    idlewatt.audited_publish: publishing_sql.AUDITED_DAYS,
    idlewatt.repair_unit_history: repairs_sql.REPAIRED_UNIT_DAYS,
    idlewatt.union_distinct: typed_sql.STORED_AND_FETCHED_PLANTS,
    idlewatt.write_table: maintenance_sql.REWRITTEN_PLANTS,
    idlewatt.append_dedup: maintenance_sql.APPEND_DEDUP,
    presets.reload_plant_window: presets_sql.RELOAD_PLANT_WINDOW,
    idlewatt.compact_history: maintenance_sql.COMPACT_HISTORY,
    idlewatt.upsert_revisions: revisions_sql.UPSERT_REVISIONS,
    idlewatt.revision_history: revisions_sql.REVISION_HISTORY,
    idlewatt.monthly_avg_upkeep: revisions_sql.MONTHLY_AVG_UPKEEP,
    presets.winter_unit_outages: presets_sql.WINTER_UNIT_OUTAGES,
    presets.plant_rows_of_year: presets_sql.PLANT_ROWS_OF_YEAR,
    presets.watched_plant_units: presets_sql.WATCHED_PLANT_UNITS,
    presets.watched_plant_page: presets_sql.WATCHED_PLANT_PAGE,
    presets.watched_plant_totals: presets_sql.WATCHED_PLANT_TOTALS,
    idlewatt.page_totals: browse_sql.PAGE_TOTALS,
    presets.largest_outages_page: presets_sql.LARGEST_OUTAGES_PAGE,
    idlewatt.severity_band: browse_sql.SEVERITY_BAND,
    idlewatt.high_water_mark: browse_sql.HIGH_WATER_MARK,
    presets.status_with_archive: presets_sql.STATUS_WITH_ARCHIVE,
    idlewatt.plant_summary: plants_sql.PLANT_SUMMARY,
    idlewatt.monthly_avg: plants_sql.MONTHLY_AVG,
    idlewatt.plant_names: plants_sql.PLANT_NAMES,
    idlewatt.compute_streaks: plants_sql.PLANT_STREAKS,
    idlewatt.generator_failures: units_sql.GENERATOR_FAILURES,
    idlewatt.longest_streak: units_sql.LONGEST_STREAK,
    idlewatt.generator_contribution: units_sql.GENERATOR_CONTRIBUTION,
    idlewatt.single_generator_outage: units_sql.SINGLE_GENERATOR_OUTAGE,
    idlewatt.generator_capacity: units_sql.GENERATOR_CAPACITY,
    idlewatt.unit_scorecard: units_sql.UNIT_SCORECARD,
    idlewatt.national_by_month: national_sql.NATIONAL_BY_MONTH,
    idlewatt.national_by_year: national_sql.NATIONAL_BY_YEAR,
    presets.autumn_day_contributions: presets_sql.AUTUMN_DAY_CONTRIBUTIONS,
    idlewatt.avg_contribution: national_sql.AVG_CONTRIBUTION,
    idlewatt.peak_national_days: national_sql.PEAK_NATIONAL_DAYS,
    idlewatt.spike_contributors: national_sql.SPIKE_CONTRIBUTORS,
    idlewatt.daily_bulletin: exports_sql.DAILY_BULLETIN,
    idlewatt.paged_export: exports_sql.PAGE_INDEX,
    idlewatt.pull_audit: deliveries_sql.PULL_AUDIT,
    idlewatt.feed_field_drift: deliveries_sql.FEED_FIELD_DRIFT,
    idlewatt.coercion_losses: deliveries_sql.COERCION_LOSSES,
    idlewatt.delivery_lag: deliveries_sql.DELIVERY_LAG,
    idlewatt.revision_impact: deliveries_sql.REVISION_IMPACT,
    idlewatt.outage_episodes: episodes_sql.OUTAGE_EPISODES,
    idlewatt.outage_survival: episodes_sql.OUTAGE_SURVIVAL,
    idlewatt.plant_blackouts: episodes_sql.PLANT_BLACKOUTS,
    idlewatt.spike_episodes: episodes_sql.SPIKE_EPISODES,
    idlewatt.unit_reliability: transitions_sql.UNIT_RELIABILITY,
    idlewatt.severity_transitions: transitions_sql.SEVERITY_TRANSITIONS,
    idlewatt.severity_outlook: transitions_sql.SEVERITY_OUTLOOK,
    idlewatt.capacity_changes: history_sql.CAPACITY_CHANGES,
    idlewatt.plant_name_history: history_sql.PLANT_NAME_HISTORY,
    idlewatt.fleet_changes: history_sql.FLEET_CHANGES,
    idlewatt.gap_filled_series: trends_sql.GAP_FILLED_SERIES,
    idlewatt.rolling_outage: trends_sql.ROLLING_OUTAGE,
    idlewatt.year_over_year: trends_sql.YEAR_OVER_YEAR,
    idlewatt.lost_energy_rollup: trends_sql.LOST_ENERGY_ROLLUP,
    idlewatt.plant_national_correlation: trends_sql.PLANT_NATIONAL_CORRELATION,
    idlewatt.plant_outage_trend: trends_sql.PLANT_OUTAGE_TREND,
    idlewatt.monthly_plant_ranking: rankings_sql.MONTHLY_PLANT_RANKING,
    idlewatt.outage_concentration: rankings_sql.OUTAGE_CONCENTRATION,
    idlewatt.approx_offline_units: rankings_sql.RECENTLY_OFFLINE,
    idlewatt.plant_identity_groups: groups_sql.PLANT_IDENTITY_GROUPS,
    idlewatt.common_cause_groups: groups_sql.COMMON_CAUSE_GROUPS,
    idlewatt.stream_refresh: responses_sql.STREAM_REFRESH,
    idlewatt.stream_feed_health: responses_sql.FEED_HEALTH,
    idlewatt.stream_unit_status: unit_records_sql.UNIT_STATUS,
    idlewatt.stream_daily_totals: unit_records_sql.DAILY_TOTALS,
    idlewatt.stream_streaks: unit_records_sql.UNIT_STREAKS,
    idlewatt.stream_outage_alerts: plant_records_sql.OUTAGE_ALERTS,
    idlewatt.stream_unit_contribution: plant_records_sql.UNIT_CONTRIBUTIONS,
}

ORDERED_QUERIES = {
    presets.watched_plant_page,
    presets.largest_outages_page,
    presets.autumn_day_contributions,
    idlewatt.build_facility,
    idlewatt.build_generator,
    idlewatt.build_national,
    idlewatt.plant_summary,
    idlewatt.monthly_avg,
    idlewatt.generator_failures,
    idlewatt.longest_streak,
    idlewatt.generator_contribution,
    idlewatt.single_generator_outage,
    idlewatt.generator_capacity,
    idlewatt.national_by_month,
    idlewatt.national_by_year,
    idlewatt.avg_contribution,
    idlewatt.spike_contributors,
}


def compare(spark, query, data_dir, may_be_empty):
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert expected.num_rows or may_be_empty
    assert_same_rows(query(spark, data_dir), expected, ordered=query in ORDERED_QUERIES)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    def make_check(tables, query):
        data_dir = request.getfixturevalue(tables)
        return partial(
            compare, spark, query, data_dir, may_be_empty=tables == "empty_dir"
        )

    yield from start_cases(request, make_check)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, request, tables, query):
    comparisons[request.node.nodeid].result()
