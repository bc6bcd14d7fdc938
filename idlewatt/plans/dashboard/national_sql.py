"""DuckDB reference SQL for the national reports."""

from idlewatt.common_sql import NATIONAL_ROWS, PLANT_ROWS, exact_mean, round_scaled

_PLANT_NATIONAL_JOIN = (
    f"{PLANT_ROWS} AS plant JOIN {NATIONAL_ROWS} AS nation USING (period)"
)

NATIONAL_BY_MONTH = f"""
SELECT strftime(period, '%b') AS month, {exact_mean("percentOutage")} AS avg_pct_outage
FROM {NATIONAL_ROWS} WHERE period IS NOT NULL GROUP BY 1 ORDER BY min(month(period))
"""

NATIONAL_BY_YEAR = f"""
SELECT CAST(year(period) AS INTEGER) AS year, {exact_mean("outage")} AS avg_outage_mw,
    {exact_mean("percentOutage")} AS avg_pct_outage
FROM {NATIONAL_ROWS} WHERE period IS NOT NULL GROUP BY 1 ORDER BY 1
"""

AVG_CONTRIBUTION = f"""
SELECT facilityName, {exact_mean("share")} AS avg_contribution_pct
FROM (
    SELECT facilityName, {round_scaled("plant.outage / nation.outage * 100", 4)} AS share
    FROM {_PLANT_NATIONAL_JOIN} WHERE nation.outage > 0)
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10
"""

SPIKE_CONTRIBUTORS = f"""
SELECT facilityName, sum(points) / (count(points) * 100) AS contribution_pct
FROM (
    SELECT facilityName, round_even(plant.outage / nation.outage * 100 * 100, 0) AS points
    FROM {_PLANT_NATIONAL_JOIN} WHERE nation.outage > 0 AND nation.percentOutage > 10)
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10
"""

PEAK_NATIONAL_DAYS = f"""
SELECT CAST(peak.period AS VARCHAR) AS period, peak.outage AS national_outage_mw,
    peak.percentOutage, plant.facilityName, plant.outage AS facility_outage_mw
FROM (
    SELECT * FROM {NATIONAL_ROWS} WHERE outage IS NOT NULL
    ORDER BY outage DESC, period NULLS LAST, percentOutage NULLS LAST LIMIT 10) AS peak
LEFT JOIN {PLANT_ROWS} AS plant ON plant.period = peak.period AND plant.outage > 0
ORDER BY peak.outage DESC, peak.period, plant.facility, plant.outage
"""
