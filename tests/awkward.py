"""Generate random tables with frequent edge cases. Names and malformed data are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections.abc import Iterator

from idlewatt.feeds import CAUSES, FEEDS, Feed
from tests.builders import NAN, day, make_page_body, make_response

PLANTS = (
    "7310",
    "07310",
    "46",
    "204",
    "9",
    "10",
    "é1",
    "",
    "55",
    "56",
    "57",
    "58",
    "59",
    "60",
)
NAMES = ("Alder", "alder", "Alder ", "", "Cedaŕ", 'Say "when", \\', "\U0001f50c", "￮")
OUTAGES = (
    None,
    NAN,
    0.0,
    -0.1,
    -40.0,
    0.1,
    0.125,
    0.2,
    12.5,
    50.0,
    50.0,
    100.0,
    100.0,
    130.0,
)
CAPACITIES = (None, NAN, 0.0, -5.0, 90.0, 100.0, 110.0)
INVALID_NUMBER_STRINGS = (
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "3d",
    "1,204.5",
    "0x10",
    "1e999",
    "5\n",
)
VALID_NUMBER_STRINGS = (
    "0",
    "0.0",
    "-3",
    "12.5",
    " 12.5 ",
    "+12.50",
    "1.25e1",
    "50",
    "50.",
    "100",
    ".5",
)
UNIT_ID_STRINGS = ("1", "1", "2", "2", "1.0", "01", " 2", "1.5", "U1", "", "1e0", None)
INVALID_DATE_STRINGS = (
    None,
    "",
    "2026-02-30",
    "03/04/2026",
    "2026-3-1",
    " 2026-03-01",
    "2026-03-01T00",
)
BODIES_WITHOUT_DATA = (
    None,
    "",
    "{}",
    "[]",
    "<html>",
    '{"response": null}',
    '{"response": {"total": 3}}',
)


def _date_range(start_date: str, num_days: int) -> list[dt.date]:
    return [day(start_date) + dt.timedelta(offset) for offset in range(num_days)]


# Date ranges spanning a leap day, month ends and a year end, with whole months missing between them.
STORED_DAYS = [
    *_date_range("2024-02-20", 15),
    *_date_range("2024-12-20", 75),
    *_date_range("2025-10-10", 25),
    *_date_range("2026-01-28", 22),
]
FETCHED_DAYS = (
    _date_range("2025-01-30", 4)
    + _date_range("2026-01-29", 6)
    + _date_range("2026-02-12", 20)
)
PAGE_DAYS = (
    _date_range("2026-02-16", 5)
    + _date_range("2026-03-02", 3)
    + _date_range("2026-03-14", 8)
)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    unit_rows = [
        (plant, generator, *reading)
        for plant in (*PLANTS[:6], "unnamed")
        for generator in (
            (1, 2, 3, None) if plant == "7310" else (1, 2)[: rng.randint(1, 2)]
        )
        for reading in _generate_series(rng)
    ]
    plant_rows = []
    for plant in PLANTS[:5] + PLANTS[6:]:
        names = [
            rng.choice(NAMES) if rng.random() < 0.4 else f"{plant} {n}"
            for n in range(2)
        ]
        for reading in _generate_series(rng):
            if rng.random() < 0.05:
                names.reverse()
            plant_rows.append((plant, names[0], *reading))
    plant_rows += [
        ("silent", "Silent", period, 10.0, NAN, None) for period in STORED_DAYS[:3]
    ]
    plant_rows.append(("undated", "Undated", None, 10.0, 99999.0, 1.25))
    plant_rows += [
        ("veteran", "Veteran", period, 100.0, 1.0, rng.choice(OUTAGES))
        for period in _date_range("2023-06-01", 950)
    ]
    unit_rows += [
        (plant, 1, *reading)
        for plant in ("55", "lone")
        for reading in _generate_series(rng)
    ]
    unit_rows += [("veteran", 1, period, 100.0, 1.0, 1.0) for period in STORED_DAYS]
    unit_rows += [("brief", 1, period, NAN, 0.0, 0.0) for period in STORED_DAYS[40:50]]
    return {
        "unit_days": unit_rows,
        "plant_days": plant_rows,
        "national_days": [
            *_generate_series(rng),
            (day("2025-10-16"), -9.0, 80.0, 20.0),
        ],
        **{feed.raw_table: list(_generate_raw_rows(rng, feed)) for feed in FEEDS},
        "feed_pages": list(_generate_responses(rng)),
        "outage_reports": [
            (
                report_id,
                *rng.choice(unit_rows)[:3],
                rng.choice((*CAUSES, "?", None)),
                _random_fetch_time(rng),
            )
            for report_id in range(300)
        ],
    }


def _generate_series(rng: random.Random) -> Iterator[tuple]:
    """Yield runs of equal readings with gaps, duplicates, revisions and some fleet-wide outages."""
    outage, capacity = 0.0, 100.0
    fleet_outage_blocks = {
        index // 12 for index in range(len(STORED_DAYS)) if rng.random() < 0.03
    }
    for index, period in enumerate([*STORED_DAYS, None, None, None]):
        if rng.random() < 0.25:
            outage = rng.choice((0.0, rng.choice(OUTAGES)))
        if rng.random() < 0.05:
            capacity = rng.choice(CAPACITIES)
        in_fleet_outage = index // 12 in fleet_outage_blocks and index % 12 < 6
        value = (100.0, 100.0, 0.0)[index % 3] if in_fleet_outage else outage
        for _ in range(rng.choice((0, 2, 3, *[1] * 15))):
            yield period, capacity, value, value
        if rng.random() < 0.1:
            yield period, rng.choice(CAPACITIES), rng.choice(OUTAGES), rng.choice(
                OUTAGES
            )


def _random_record(rng: random.Random, feed: Feed, days: list[dt.date]) -> dict:
    def maybe_corrupt(edge_cases: tuple, default: str) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    outage = rng.choice(VALID_NUMBER_STRINGS)
    fields = {
        "period": maybe_corrupt(INVALID_DATE_STRINGS, rng.choice(days).isoformat()),
        "facility": maybe_corrupt((None, "46 ", ""), rng.choice(PLANTS[:3])),
        "facilityName": maybe_corrupt((None, *NAMES), "46 0"),
        "generator": rng.choice(UNIT_ID_STRINGS),
        "capacity": maybe_corrupt(
            INVALID_NUMBER_STRINGS, rng.choice(("100", "100.0", "90"))
        ),
        "outage": maybe_corrupt(INVALID_NUMBER_STRINGS, outage),
        "percentOutage": maybe_corrupt(
            INVALID_NUMBER_STRINGS + VALID_NUMBER_STRINGS, outage
        ),
    }
    return {name: fields[name] for name in feed.required}


def _random_fetch_time(rng: random.Random) -> dt.datetime:
    """Pick from a small set of timestamps so that ties and gaps of exactly 48 hours occur."""
    delay = dt.timedelta(
        hours=12 * rng.randrange(14), microseconds=rng.choice((0, 0, 1))
    )
    return dt.datetime(2026, 3, 5, 2, 30) + delay


def _generate_raw_rows(rng: random.Random, feed: Feed) -> Iterator[dict]:
    for _ in range(70 * len(feed.key) ** 2):
        fields = _random_record(rng, feed, FETCHED_DAYS)
        for _ in range(rng.choice((1, 1, 2, 3))):
            yield {
                **fields,
                "remark": rng.choice((None, "a\nb")),
                "fetched_at": _random_fetch_time(rng),
            }


def _random_page_entry(rng: random.Random, feed: Feed):
    if rng.random() < 0.03:
        return rng.choice((None, 7, "text", [1]))
    fields = _random_record(rng, feed, PAGE_DAYS)
    if rng.random() < 0.2:
        fields["outage"] = rng.choice((0, 12.5, -3, 12345678.9))
    if rng.random() < 0.2:
        fields[rng.choice(("Outage", "meter", "a.b"))] = rng.choice(
            (None, True, {"n": 1}, [], "x")
        )
    if rng.random() < 0.05:
        del fields["capacity"]
    return fields


def _generate_responses(rng: random.Random) -> Iterator[dict]:
    response_ids = itertools.count(1)
    for pull_id in range(90):
        feed = rng.choice(FEEDS)
        feed_name = feed.name if pull_id else "weather"
        entries = [_random_page_entry(rng, feed) for _ in range(rng.randrange(16))]
        for offset in range(0, max(len(entries), 1), 5):
            valid_body = make_page_body(entries[offset : offset + 5], len(entries))
            short_page_body = make_page_body(entries[offset : offset + 2], len(entries))
            truncated_bodies = (valid_body[:-1], valid_body[: len(valid_body) // 2])
            invalid_bodies = (
                *BODIES_WITHOUT_DATA,
                *truncated_bodies,
                valid_body + " x",
                short_page_body,
                json.dumps(valid_body),
            )
            for attempt in range(1, rng.choice((1, *[5] * 20))):
                status = rng.choice((*[200] * 20, 401, *[None, 429, 503] * 3))
                for _ in range(rng.choice((2, *[1] * 8))):
                    body = (
                        rng.choice(invalid_bodies)
                        if rng.random() < 0.12
                        else valid_body
                    )
                    page_fields = {
                        "pull_id": pull_id,
                        "page_offset": offset,
                        "page_length": 5,
                    }
                    attempt_fields = {
                        "attempt": attempt,
                        "fetched_at": _random_fetch_time(rng),
                    }
                    yield make_response(
                        next(response_ids),
                        feed_name,
                        body,
                        http_status=status,
                        **page_fields,
                        **attempt_fields,
                    )
                if status == 200 and rng.random() < 0.9:
                    break
