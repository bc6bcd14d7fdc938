"""Plain Python reference implementations of the reports, independent of Spark and SQL.

Each public function takes :class:`Tables` and yields the rows of the query with the same name.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from functools import cached_property
from itertools import groupby, pairwise
from statistics import correlation, fmean
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from idlewatt.feeds import FEEDS, MEASURES, NATIONAL, PLANTS, RECORD_FIELDS, UNITS

ONE_DAY = dt.timedelta(1)
BANDS = ("lo", "mid", "hi")


class Tables:
    """Reader for the plain Parquet tables in a directory. Converts NaN to ``None``."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, table_name):
        records = pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        return [
            SimpleNamespace(**{k: v if v == v else None for k, v in row.items()})
            for row in records
        ]

    def series(self, feed):
        """Return ``{plant or unit: {day: max of each measure}}`` in date order."""
        series_by_key = defaultdict(dict)
        for (*key, day), rows in sorted(
            _group_by_feed_key(self.rows(feed.table), feed).items()
        ):
            max_measures = {
                m: max(_drop_nulls(getattr(r, m) for r in rows), default=None)
                for m in MEASURES
            }
            series_by_key[tuple(key)][day] = SimpleNamespace(**max_measures)
        return series_by_key

    def complete(self, feed):
        return [
            r
            for r in self.rows(feed.raw_table)
            if None not in _get_values(r, feed.required)
        ]

    def typed(self, feed):
        rows = (
            {k: _FIELD_PARSERS.get(k, lambda v: v)(v) for k, v in vars(r).items()}
            for r in self.complete(feed)
        )
        return [SimpleNamespace(**row) for row in rows if row["period"]]

    @cached_property
    def responses(self):
        rows = self.rows("feed_pages")
        for row in rows:
            try:
                parsed, row.usable = json.loads(row.body), row.http_status == 200
            except (TypeError, ValueError):
                parsed, row.usable = None, False
            payload = parsed.get("response") or {} if isinstance(parsed, dict) else {}
            row.total, row.entries = payload.get("total"), payload.get("data") or []
        return rows


def _parse_date(text):
    try:
        return dt.date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", text)[0])
    except (TypeError, ValueError):
        return None


def _parse_float(text):
    match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
    return float(text) if match and math.isfinite(float(text)) else None


def _parse_int(text):
    number = _parse_float(text)
    return int(number) if number is not None and number.is_integer() else None


_FIELD_PARSERS = {
    "period": _parse_date,
    "generator": _parse_int,
    **dict.fromkeys(MEASURES, _parse_float),
}


def _get_values(row, columns):
    return tuple(getattr(row, column, None) for column in columns)


def _group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[_get_values(row, columns)].append(row)
    return groups


def _group_by_feed_key(rows, feed):
    return {
        key: group
        for key, group in _group_by(rows, *feed.key).items()
        if None not in key
    }


def _drop_nulls(values):
    return [value for value in values if value is not None]


def _decimal_sum(values):
    return sum((Decimal(str(value)) for value in _drop_nulls(values)), Decimal())


def _sum(values):
    non_null = _drop_nulls(values)
    return float(_decimal_sum(non_null)) if non_null else None


def _mean(values):
    return fmean(values) if values else None


def _is_offline(reading):
    return reading is not None and (reading.outage or 0) > 0


def _band(reading):
    percent = reading.percentOutage
    return (
        None
        if percent is None or percent < 0
        else BANDS[(percent >= 10) + (percent >= 50)]
    )


def _group_consecutive_days(days):
    runs = groupby(enumerate(sorted(days)), lambda item: item[1] - item[0] * ONE_DAY)
    return [[day for _, day in run] for _, run in runs]


def _date_range(first, last):
    return [first + n * ONE_DAY for n in range((last - first).days + 1)]


def _get_band_transitions(series):
    transitions = (
        (day, _band(series[day]), _band(series[day + ONE_DAY]))
        for day in series
        if day + ONE_DAY in series
    )
    return [transition for transition in transitions if None not in transition]


def _get_latest_row(rows):
    tiebreakers = ("outage", "capacity", "percentOutage")
    return max(
        rows,
        key=lambda r: (
            r.fetched_at,
            [(v is not None, v) for v in _get_values(r, tiebreakers)],
        ),
    )


def outage_episodes(tables):
    for unit, series in tables.series(UNITS).items():
        for run in _group_consecutive_days(
            day for day in series if _is_offline(series[day])
        ):
            outages = [series[day].outage for day in run]
            next_reading = series.get(run[-1] + ONE_DAY)
            end_status = "open" if run[-1] == max(series) else "unknown"
            end_status = (
                "recovered"
                if next_reading and next_reading.outage is not None
                else end_status
            )
            yield *unit, run[0], run[-1], len(run), max(outages), 24 * _sum(
                outages
            ), end_status


def outage_survival(tables):
    episodes_by_quarter = defaultdict(list)
    for _, _, start, _, duration, *_, end_status in outage_episodes(tables):
        episodes_by_quarter[(start.month + 2) // 3].append(
            (duration, end_status == "recovered")
        )
    for quarter, episodes in episodes_by_quarter.items():
        survival = 1.0
        for duration in sorted({duration for duration, _ in episodes}):
            at_risk = sum(n >= duration for n, _ in episodes)
            recovered = episodes.count((duration, True))
            survival *= 1 - recovered / at_risk
            yield quarter, duration, at_risk, recovered, episodes.count(
                (duration, False)
            ), survival


def plant_blackouts(tables):
    readings_by_plant = defaultdict(lambda: defaultdict(list))
    for (plant, _), series in tables.series(UNITS).items():
        for day, reading in series.items():
            readings_by_plant[plant][day].append(reading)
    for plant, series in readings_by_plant.items():
        full_outage_days = (
            day
            for day in series
            if all((u.percentOutage or 0) >= 100 for u in series[day])
        )
        for run in _group_consecutive_days(
            day for day in full_outage_days if len(series[day]) > 1
        ):
            lost_mwh = float(
                24 * _decimal_sum(unit.outage for day in run for unit in series[day])
            )
            yield plant, run[0], run[-1], len(run), max(
                len(series[day]) for day in run
            ), lost_mwh


def spike_episodes(tables):
    national = tables.series(NATIONAL)[()]
    plants = tables.series(PLANTS)
    for run in _group_consecutive_days(
        day for day in national if (national[day].percentOutage or 0) > 10
    ):
        outage_by_plant = {
            plant: _decimal_sum(
                series[day].outage for day in run if _is_offline(series.get(day))
            )
            for (plant,), series in plants.items()
        }
        ranking = sorted(
            (-total, plant) for plant, total in outage_by_plant.items() if total
        )
        top_contributor = (
            (ranking[0][1], float(-24 * ranking[0][0])) if ranking else (None, None)
        )
        yield run[0], run[-1], max(national[day].percentOutage for day in run), len(
            ranking
        ), *top_contributor


def unit_reliability(tables):
    for unit, series in tables.series(UNITS).items():
        online_days = {day for day in series if series[day].outage == 0}
        for year in {day.year for day in series}:
            offline_days = [
                day for day in series if day.year == year and _is_offline(series[day])
            ]
            uptime = sum(d.year == year for d in online_days)
            failures = sum(d - ONE_DAY in online_days for d in offline_days)
            mtbf_and_mttr = (
                (uptime / failures, len(offline_days) / failures)
                if failures
                else (None, None)
            )
            yield *unit, year, len(offline_days), uptime, failures, *mtbf_and_mttr


def severity_transitions(tables):
    units = tables.series(UNITS).values()
    transitions = Counter(
        (day.month, old, new)
        for series in units
        for day, old, new in _get_band_transitions(series)
    )
    for (month, old, new), count in transitions.items():
        yield month, old, new, count, count / sum(
            transitions[month, old, band] for band in BANDS
        )


def severity_outlook(tables):
    for (plant,), series in tables.series(PLANTS).items():
        transitions = Counter(
            transition[1:] for transition in _get_band_transitions(series)
        )
        counts = np.array(
            [[transitions[old, new] for new in BANDS] for old in BANDS], float
        )
        counts += np.diag(counts.sum(axis=1) == 0)
        forecast = np.linalg.matrix_power(
            counts / counts.sum(axis=1, keepdims=True), 30
        )
        if last_day := max((day for day in series if _band(series[day])), default=None):
            yield plant, last_day, _band(series[last_day]), *forecast[
                BANDS.index(_band(series[last_day]))
            ].tolist()


def capacity_changes(tables):
    for unit, series in tables.series(UNITS).items():
        capacities = [
            (day, r.capacity) for day, r in series.items() if r.capacity is not None
        ]
        for (previous_day, old), (day, new) in pairwise(capacities):
            if old != new:
                yield *unit, day, previous_day, old, new, "up" if new > old else "down"


def plant_name_history(tables):
    daily_names = sorted(
        (*key, min(row.facilityName for row in rows))
        for key, rows in _group_by_feed_key(tables.rows(PLANTS.table), PLANTS).items()
    )
    for plant, plant_rows in groupby(daily_names, lambda row: row[0]):
        versions = [
            list(version) for _, version in groupby(plant_rows, lambda row: row[2])
        ]
        for number, version in enumerate(versions, 1):
            yield plant, number, version[0][2], version[0][1], version[-1][
                1
            ], number == len(versions)


def fleet_changes(tables):
    units = tables.series(UNITS)
    all_days = {day for series in units.values() for day in series}
    for unit, series in units.items():
        capacity = max(
            _drop_nulls(reading.capacity for reading in series.values()), default=None
        )
        for change, get_boundary in (("joined", min), ("left", max)):
            if abs(get_boundary(series) - get_boundary(all_days)).days > 30:
                yield *unit, change, get_boundary(series), capacity


def pull_audit(tables):
    for pull, rows in _group_by(tables.responses, "pull_id", "feed").items():
        usable_pages = _group_by(
            (row for row in rows if row.usable), "page_offset"
        ).values()
        first_responses = [
            min(page, key=lambda row: (row.attempt, row.response_id))
            for page in usable_pages
        ]
        page_count = len({r.page_offset for r in rows})
        received = sum(len(response.entries) for response in first_responses)
        expected = max(
            map(int, _drop_nulls(response.total for response in first_responses)),
            default=None,
        )
        statuses = [row.http_status for row in rows]
        pull_status = (
            "complete"
            if (len(first_responses), received) == (page_count, expected)
            else "incomplete"
        )
        counts = (
            len(rows),
            len(rows) - statuses.count(200),
            page_count,
            len(first_responses),
            received,
        )
        yield *pull, *counts, expected, "denied" if 401 in statuses else pull_status


def feed_field_drift(tables):
    fields = defaultdict(list)
    for row in tables.responses:
        for entry in row.entries if row.usable else ():
            for name, value in entry.items() if isinstance(entry, dict) else ():
                fields[row.feed, name].append((value, row.fetched_at))
    for (feed, name), occurrences in fields.items():
        values, fetch_times = zip(*occurrences)
        counts = (
            len(occurrences),
            values.count(None),
            sum(not isinstance(v, str) for v in _drop_nulls(values)),
        )
        yield feed, name, *counts, min(fetch_times), max(
            fetch_times
        ), name in RECORD_FIELDS


def coercion_losses(tables):
    for feed in FEEDS:
        for name in set(_FIELD_PARSERS) & set(feed.required):
            for (text,), rows in _group_by(tables.complete(feed), name).items():
                if _FIELD_PARSERS[name](text) is None:
                    yield feed.name, name, text, len(rows), min(
                        row.fetched_at for row in rows
                    )


def delivery_lag(tables):
    for feed in FEEDS:
        arrivals = [(row.fetched_at.date(), row.period) for row in tables.typed(feed)]
        for day in {day for day, _ in arrivals}:
            periods = [period for fetch_date, period in arrivals if fetch_date == day]
            watermark = max(
                (period for fetch_date, period in arrivals if fetch_date < day),
                default=None,
            )
            lags = [(day - period).days for period in periods]
            late_periods = [
                period for period in periods if watermark and period <= watermark
            ]
            metrics = len(lags), fmean(lags), max(lags), watermark
            yield feed.name, day, *metrics, len(late_periods), len(
                late_periods
            ) - late_periods.count(watermark)


def revision_impact(tables):
    for feed in FEEDS:
        outage_pairs_by_day = defaultdict(list)
        for key, rows in _group_by_feed_key(tables.typed(feed), feed).items():
            first_fetch = min(_group_by(rows, "fetched_at").items())[1]
            outage_pairs_by_day[key[-1]].append(
                (_get_latest_row(first_fetch).outage, _get_latest_row(rows).outage)
            )
        for day, pairs in outage_pairs_by_day.items():
            totals = (float(_decimal_sum(outages)) for outages in zip(*pairs))
            yield feed.name, day, len(pairs), sum(a != b for a, b in pairs), *totals


def key_conflicts(tables):
    for feed in FEEDS:
        for rows in _group_by_feed_key(tables.rows(feed.table), feed).values():
            outages = _drop_nulls(row.outage for row in rows)
            if len(rows) > 1:
                counts = len(rows), len(_group_by(rows, *feed.columns))
                outage_range = min(outages, default=None), max(outages, default=None)
                yield feed.name, *_get_values(
                    rows[0], UNITS.key
                ), *counts, *outage_range


def missing_day_gaps(tables):
    for unit, series in tables.series(UNITS).items():
        for run in _group_consecutive_days(
            set(_date_range(min(series), max(series))) - set(series)
        ):
            yield *unit, run[0], run[-1], len(run)


def measure_checks(tables):
    checks = {
        "missing_measure": lambda r: None in _get_values(r, MEASURES),
        "no_capacity": lambda r: r.capacity <= 0,
        "negative_outage": lambda r: r.outage < 0,
        "over_capacity": lambda r: r.outage > r.capacity,
        "percent_mismatch": lambda r: abs(r.outage / r.capacity * 100 - r.percentOutage)
        > 0.01,
    }
    for feed in FEEDS:
        for row in tables.rows(feed.table):
            if failed_check := next(
                (name for name, predicate in checks.items() if predicate(row)), None
            ):
                yield feed.name, *_get_values(row, UNITS.columns), failed_check


def unit_plant_reconciliation(tables):
    units = _group_by_feed_key(tables.rows(UNITS.table), PLANTS)
    plants = tables.series(PLANTS)
    for plant, day in {
        *units,
        *((plant, day) for (plant,), series in plants.items() for day in series),
    }:
        unit_groups = _group_by(units.get((plant, day), ()), "generator").values()
        unit_total = _sum(
            max(_drop_nulls(row.outage for row in rows), default=None)
            for rows in unit_groups
        )
        plant_reading = plants.get((plant,), {}).get(day)
        plant_outage = plant_reading and plant_reading.outage
        findings = {
            "no_plant_row": not plant_reading,
            "no_unit_rows": not unit_groups,
            "unknown": None in (unit_total, plant_outage),
            "mismatch": abs(_decimal_sum([unit_total]) - _decimal_sum([plant_outage]))
            > Decimal("0.05"),
        }
        if finding := next((name for name in findings if findings[name]), None):
            yield plant, day, len(unit_groups), unit_total, plant_outage, finding


def plant_national_reconciliation(tables):
    plants = tables.series(PLANTS).values()
    national = tables.series(NATIONAL)[()]
    for day in set(national).union(*plants):
        readings = [series[day] for series in plants if day in series]
        totals = _sum(r.capacity for r in readings), _sum(r.outage for r in readings)
        is_comparable = totals[1] is not None and _is_offline(national.get(day))
        share = totals[1] / national[day].outage * 100 if is_comparable else None
        yield day, len(readings), *totals, *_get_values(
            national.get(day), MEASURES[:2]
        ), share


def unit_scorecard(tables):
    rows = tables.rows(UNITS.table)
    plants = _group_by(tables.rows(PLANTS.table), "facility")
    totals = {
        key: _sum(r.outage for r in day_rows) or 0
        for key, day_rows in _group_by_feed_key(rows, PLANTS).items()
    }
    for (plant, generator), unit_rows in _group_by(
        rows, "facility", "generator"
    ).items():
        unit_rows.sort(
            key=lambda r: (r.period or dt.date.max, r.outage is None, r.outage)
        )
        names = ((r.period or dt.date.max, r.facilityName) for r in plants[(plant,)])
        streak_lengths = [
            len(list(run))
            for offline, run in groupby(unit_rows, _is_offline)
            if offline
        ]
        outage_pairs = (
            (r.outage, totals.get((plant, r.period), 0))
            for r in unit_rows
            if r.outage is not None
        )
        share = _mean(
            [100 * outage / total for outage, total in outage_pairs if total > 0]
        )
        capacity = max(_drop_nulls(row.capacity for row in unit_rows), default=None)
        if generator is not None:
            name = min(names, default=[None])[-1]
            yield plant, generator, name, capacity, sum(streak_lengths), max(
                streak_lengths, default=0
            ), share


def daily_bulletin(tables):
    national = {
        key: _get_latest_row(rows)
        for key, rows in _group_by_feed_key(tables.typed(NATIONAL), NATIONAL).items()
    }
    latest_rows = map(
        _get_latest_row, _group_by_feed_key(tables.typed(PLANTS), PLANTS).values()
    )
    for day, rows in _group_by(filter(_is_offline, latest_rows), "period").items():
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r.outage, r.facility))[:10], 1
        ):
            has_national_outage = _is_offline(national.get(day))
            share = (
                round(row.outage / national[day].outage * 100 * 100) / 100
                if has_national_outage
                else None
            )
            yield *day, rank, row.facility, row.outage, share, _band(row)


def gap_filled_series(tables):
    for (plant,), series in tables.series(PLANTS).items():
        observed_days = [day for day in series if series[day].outage is not None]
        for day, next_day in pairwise(
            [*observed_days, *(last_day + ONE_DAY for last_day in observed_days[-1:])]
        ):
            for fill_offset in range((next_day - day).days):
                yield plant, day + fill_offset * ONE_DAY, series[
                    day
                ].outage, fill_offset


def rolling_outage(tables):
    for (plant,), series in tables.series(PLANTS).items():
        for day in series:
            window_7d, window_30d = (
                _drop_nulls(
                    series[d].outage
                    for d in _date_range(day - lookback * ONE_DAY, day)
                    if d in series
                )
                for lookback in (6, 29)
            )
            yield plant, day, _mean(window_7d), _mean(window_30d), max(
                window_30d, default=None
            ), len(window_30d)


def year_over_year(tables):
    for (plant,), series in tables.series(PLANTS).items():
        means = {}
        for month, month_days in groupby(series, lambda day: (day.year, day.month)):
            if outages := _drop_nulls(series[day].outage for day in month_days):
                means[month] = (_decimal_sum(outages) / len(outages)).quantize(
                    Decimal("0.01"), ROUND_HALF_EVEN
                )
        for (year, month), mean in means.items():
            prior_mean = means.get((year - 1, month))
            yoy_metrics = (
                (None, None)
                if prior_mean is None
                else (float(prior_mean), float(mean - prior_mean))
            )
            yield plant, f"{year}-{month:02d}", float(mean), *yoy_metrics


def lost_energy_rollup(tables):
    groups = defaultdict(list)
    for (plant,), series in tables.series(PLANTS).items():
        for day, reading in series.items():
            if (reading.capacity or 0) > 0 and reading.outage is not None:
                for time_bucket in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
                    groups["plant", plant, time_bucket].append(reading)
                    groups["fleet", "", time_bucket].append(reading)
    for key, readings in groups.items():
        total_outage = _sum(reading.outage for reading in readings)
        yield *key, len(readings), 24 * total_outage, 100 * total_outage / _sum(
            r.capacity for r in readings
        )


def plant_national_correlation(tables):
    national = tables.series(NATIONAL)[()]
    for (plant,), series in tables.series(PLANTS).items():
        pairs = [
            (series[d].percentOutage, national[d].percentOutage)
            for d in series
            if d in national
        ]
        if samples := list(zip(*(pair for pair in pairs if None not in pair))):
            has_variance = all(len(set(sample)) > 1 for sample in samples)
            yield plant, len(samples[0]), (
                correlation(*samples) if has_variance else None
            )


def monthly_plant_ranking(tables):
    monthly_outage = defaultdict(lambda: defaultdict(Decimal))
    for (plant,), series in tables.series(PLANTS).items():
        for day in filter(lambda day: _is_offline(series[day]), series):
            monthly_outage[day.replace(day=1)][plant] += _decimal_sum(
                [series[day].outage]
            )
    rankings = {
        month: sorted(totals, key=lambda p: (-totals[p], p))
        for month, totals in monthly_outage.items()
    }
    for month, plants in rankings.items():
        previous_ranking = rankings.get((month - ONE_DAY).replace(day=1), [])
        for rank, plant in enumerate(plants[:10], 1):
            previous_rank = (
                previous_ranking.index(plant) + 1 if plant in previous_ranking else None
            )
            yield f"{month:%Y-%m}", rank, plant, float(
                24 * monthly_outage[month][plant]
            ), previous_rank


def outage_concentration(tables):
    plants = tables.series(PLANTS).values()
    for day in set().union(*plants):
        if outages := sorted(
            (series[day].outage for series in plants if _is_offline(series.get(day))),
            reverse=True,
        ):
            total = _sum(outages)
            plants_for_half = next(
                n
                for n in range(len(outages) + 1)
                if 2 * _decimal_sum(outages[:n]) >= _decimal_sum(outages)
            )
            shares = [outage / total for outage in outages]
            yield day, len(outages), total, 100 * sum(shares[:10]), sum(
                s * s for s in shares
            ), plants_for_half


def approx_offline_units(tables):
    units = tables.series(UNITS)
    for day in set(_drop_nulls(row.period for row in tables.rows(UNITS.table))):
        window_days = _date_range(day - 29 * ONE_DAY, day)
        offline_units = [
            unit
            for unit, series in units.items()
            if any(map(_is_offline, map(series.get, window_days)))
        ]
        yield day, len(offline_units), len({plant for plant, _ in offline_units})
