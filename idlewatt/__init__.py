"""PySpark ETL jobs, reports, streaming queries and models for daily power-plant outage readings.

Every function exported here is called as ``name(spark, data_dir, **options)`` and returns a
DataFrame. ``python -m idlewatt`` exposes each one as a subcommand of the same name.
"""

from idlewatt.jobs.exports import (
    analytics_export,
    daily_bulletin,
    json_records,
    paged_export,
)
from idlewatt.jobs.intake import (
    fetch_feed,
    paged_source,
    validate_records,
    validation_report,
)
from idlewatt.jobs.loads import (
    build_model,
    full_load,
    incremental_extract,
    incremental_refresh,
    refresh_after_stop,
)
from idlewatt.jobs.maintenance import (
    append_dedup,
    backfill_date_range,
    compact_history,
    write_table,
)
from idlewatt.jobs.publishing import audited_publish
from idlewatt.jobs.repairs import repair_unit_history
from idlewatt.jobs.revisions import (
    monthly_avg_upkeep,
    revision_history,
    upsert_revisions,
)
from idlewatt.models.causes import outage_causes
from idlewatt.models.clusters import outage_kinds, plant_season_clusters
from idlewatt.models.forecasts import national_forecast, plant_monthly_forecast
from idlewatt.models.recovery import return_to_service
from idlewatt.models.regimes import regime_changes
from idlewatt.models.risk import unit_outage_risk
from idlewatt.plans.browse import (
    browse_page,
    high_water_mark,
    page_totals,
    scan_table,
    severity_band,
    sort_records,
    table_status,
)
from idlewatt.plans.dashboard.national import (
    avg_contribution,
    contribution_by_date,
    national_by_month,
    national_by_year,
    peak_national_days,
    spike_contributors,
)
from idlewatt.plans.dashboard.plants import (
    compute_streaks,
    monthly_avg,
    plant_names,
    plant_summary,
)
from idlewatt.plans.dashboard.units import (
    generator_capacity,
    generator_contribution,
    generator_failures,
    longest_streak,
    single_generator_outage,
    unit_scorecard,
)
from idlewatt.plans.fleet.groups import common_cause_groups, plant_identity_groups
from idlewatt.plans.fleet.rankings import (
    approx_offline_units,
    approx_outage_quantiles,
    monthly_plant_ranking,
    outage_concentration,
)
from idlewatt.plans.fleet.similarity import similar_outage_plants
from idlewatt.plans.fleet.trends import (
    gap_filled_series,
    lost_energy_rollup,
    plant_national_correlation,
    plant_outage_trend,
    rolling_outage,
    year_over_year,
)
from idlewatt.plans.quality.deliveries import (
    coercion_losses,
    delivery_lag,
    feed_field_drift,
    pull_audit,
    revision_impact,
    unnest_envelope,
)
from idlewatt.plans.reliability.episodes import (
    outage_episodes,
    outage_survival,
    plant_blackouts,
    spike_episodes,
)
from idlewatt.plans.reliability.history import (
    capacity_changes,
    fleet_changes,
    plant_name_history,
)
from idlewatt.plans.reliability.transitions import (
    severity_outlook,
    severity_transitions,
    unit_reliability,
)
from idlewatt.plans.typed import (
    build_counts,
    build_facility,
    build_generator,
    build_national,
    union_distinct,
)
from idlewatt.streaming.plant_records import (
    stream_outage_alerts,
    stream_unit_contribution,
)
from idlewatt.streaming.responses import stream_feed_health, stream_refresh
from idlewatt.streaming.unit_records import (
    stream_daily_totals,
    stream_streaks,
    stream_unit_status,
)

__all__ = [
    "analytics_export",
    "append_dedup",
    "approx_offline_units",
    "approx_outage_quantiles",
    "audited_publish",
    "avg_contribution",
    "backfill_date_range",
    "browse_page",
    "build_counts",
    "build_facility",
    "build_generator",
    "build_model",
    "build_national",
    "capacity_changes",
    "coercion_losses",
    "common_cause_groups",
    "compact_history",
    "compute_streaks",
    "contribution_by_date",
    "daily_bulletin",
    "delivery_lag",
    "feed_field_drift",
    "fetch_feed",
    "fleet_changes",
    "full_load",
    "gap_filled_series",
    "generator_capacity",
    "generator_contribution",
    "generator_failures",
    "high_water_mark",
    "incremental_extract",
    "incremental_refresh",
    "json_records",
    "longest_streak",
    "lost_energy_rollup",
    "monthly_avg",
    "monthly_avg_upkeep",
    "monthly_plant_ranking",
    "national_by_month",
    "national_by_year",
    "national_forecast",
    "outage_causes",
    "outage_concentration",
    "outage_episodes",
    "outage_kinds",
    "outage_survival",
    "page_totals",
    "paged_export",
    "paged_source",
    "peak_national_days",
    "plant_blackouts",
    "plant_identity_groups",
    "plant_monthly_forecast",
    "plant_name_history",
    "plant_names",
    "plant_national_correlation",
    "plant_outage_trend",
    "plant_season_clusters",
    "plant_summary",
    "pull_audit",
    "refresh_after_stop",
    "regime_changes",
    "repair_unit_history",
    "return_to_service",
    "revision_history",
    "revision_impact",
    "rolling_outage",
    "scan_table",
    "severity_band",
    "severity_outlook",
    "severity_transitions",
    "similar_outage_plants",
    "single_generator_outage",
    "sort_records",
    "spike_contributors",
    "spike_episodes",
    "stream_daily_totals",
    "stream_feed_health",
    "stream_outage_alerts",
    "stream_refresh",
    "stream_streaks",
    "stream_unit_contribution",
    "stream_unit_status",
    "table_status",
    "union_distinct",
    "unit_outage_risk",
    "unit_reliability",
    "unit_scorecard",
    "unnest_envelope",
    "upsert_revisions",
    "validate_records",
    "validation_report",
    "write_table",
    "year_over_year",
]
