"""DuckDB SQL equivalent of the unit history repair job."""

from idlewatt.common_sql import PLANT_ROWS, UNIT_ROWS, as_decimal, all_not_null


def _trusted_readings(relation: str, *key_cols: str) -> str:
    return f"""(
        SELECT {", ".join(key_cols)}, rating AS capacity,
            CASE WHEN min(fitting) = max(fitting) THEN min(fitting) END AS outage
        FROM (
            SELECT *, CASE WHEN outage BETWEEN 0 AND rating THEN outage END AS fitting FROM (
                SELECT *, max(capacity) FILTER (WHERE isfinite(capacity))
                    OVER (PARTITION BY {", ".join(key_cols)}) AS rating
                FROM {relation} WHERE {all_not_null(*key_cols)}))
        GROUP BY ALL)"""


REPAIRED_UNIT_DAYS = f"""
WITH days AS (
    SELECT unit.*, CASE
        WHEN count(*) OVER day - count(unit.outage) OVER day = 1
            AND abs(sum({as_decimal("unit.capacity")}) OVER day - {as_decimal("plant.capacity")}) <= 0.05
        THEN round({as_decimal("plant.outage")} - coalesce(sum({as_decimal("unit.outage")}) OVER day, 0), 3)
        END::DOUBLE AS remainder
    FROM {_trusted_readings(UNIT_ROWS, "facility", "generator", "period")} AS unit
    LEFT JOIN {_trusted_readings(PLANT_ROWS, "facility", "period")} AS plant USING (facility, period)
    WINDOW day AS (PARTITION BY facility, period))
SELECT facility, generator, period, capacity,
    coalesce(outage, CASE WHEN remainder BETWEEN 0 AND capacity THEN remainder END) AS outage,
    CASE WHEN outage IS NOT NULL THEN 'reported'
        WHEN remainder BETWEEN 0 AND capacity THEN 'derived' ELSE 'unknown' END AS source
FROM days
"""
