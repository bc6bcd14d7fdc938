"""Streams must end where the batch SQL does, whatever the arrival order, batches and failures."""

import datetime as dt
import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

import idlewatt
from idlewatt.sources.filesystem import Location
from idlewatt.sources.table import ConcurrentWriteError, Table
from idlewatt.sources.warehouse import Warehouse
from idlewatt.streaming import plant_records_sql, responses_sql, unit_records_sql
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    NOON,
    day,
    make_raw_row,
    make_df,
    make_page_body,
    make_record,
    make_response,
    make_small_fleet,
    collect_tuples,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.parallel import start_cases

STREAMS = {
    idlewatt.stream_feed_health: (responses_sql.FEED_HEALTH, ["feed_pages"]),
    idlewatt.stream_unit_status: (unit_records_sql.UNIT_STATUS, ["raw_units"]),
    idlewatt.stream_daily_totals: (unit_records_sql.DAILY_TOTALS, ["raw_units"]),
    idlewatt.stream_streaks: (unit_records_sql.UNIT_STREAKS, ["raw_units"]),
    idlewatt.stream_outage_alerts: (plant_records_sql.OUTAGE_ALERTS, ["raw_plants"]),
    idlewatt.stream_unit_contribution: (
        plant_records_sql.UNIT_CONTRIBUTIONS,
        ["raw_units", "raw_plants"],
    ),
}
LATER = NOON + dt.timedelta(days=1)


def make_micro_batches(names, parts):
    """The awkward rows of some tables, shuffled and dealt into parts."""
    tables = generate_edge_case_tables(seed=2)
    for name in names:
        random.Random(name).shuffle(tables[name])
    return [
        {name: tables[name][part::parts] for name in names} for part in range(parts)
    ]


@pytest.fixture(scope="module")
def crash():
    """Start a stream and fail its batch once that has changed a table, so that it is replayed."""
    publish, doomed = Table._publish, set()

    def publish_then_crash(table, *state):
        publish(table, *state)
        if Path(table.location.path).parent.name in doomed:
            raise OSError("power cut")

    def start_and_crash(start, data_dir):
        doomed.add(Path(data_dir).name)
        with pytest.raises(StreamingQueryException, match="power cut"):
            start()
        doomed.remove(Path(data_dir).name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_publish", publish_then_crash)
        yield start_and_crash


def arrive_in_disorder(spark, stream, data_dir, crash):
    sql, names = STREAMS[stream]
    first, second, third = make_micro_batches(names, 3)

    def start():
        return stream(spark, data_dir, out_dir=data_dir)

    write_tables(data_dir, **first)
    assert_same_rows(start(), run_sql(sql, data_dir))
    write_tables(data_dir, **second)
    crash(start, data_dir)
    write_tables(data_dir, **third)
    assert_same_rows(start(), run_sql(sql, data_dir))


@pytest.fixture(scope="module")
def arrivals(spark, request, tmp_path_factory, crash):
    def prepare(stream):
        data_dir = str(tmp_path_factory.mktemp(stream.__name__))
        return partial(arrive_in_disorder, spark, stream, data_dir, crash)

    yield from start_cases(request, prepare)


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_disorder_restarts_and_replays_do_not_matter(arrivals, request, stream):
    arrivals[request.node.nodeid].result()


def test_refresh_stores_each_row_once_across_a_crash(spark, tmp_path, crash):
    data_dir = str(tmp_path)
    late = make_record("2020-01-01")
    usual = make_record()

    def start():
        return idlewatt.stream_refresh(spark, data_dir, out_dir=data_dir)

    write_tables(
        data_dir, feed_pages=[make_response(1, "generator", make_page_body([usual]))]
    )
    assert start().count() == 1
    pages = [
        make_response(
            2,
            "generator",
            make_page_body(
                [usual, late, make_record("never"), make_record(outage=None)]
            ),
        ),
        make_response(3, "generator", make_page_body([usual])[:-5]),
    ]
    write_tables(data_dir, feed_pages=pages)
    crash(start, data_dir)
    assert start().isEmpty()

    store = Warehouse(spark, data_dir)
    stored = sorted(row.period for row in store.units().collect())
    assert stored == [day("2020-01-01"), day("2026-03-20")]
    assert store.output("stream_quarantine").read().count() == 2
    assert collect_tuples(
        store.output("malformed_pages").read().select("response_id")
    ) == [(3,)]


def test_an_alert_is_moved_and_then_withdrawn_by_late_records(spark, tmp_path):
    def alerts_after(*records):
        data_dir = write_tables(tmp_path, raw_plants=records)
        alerts = idlewatt.stream_outage_alerts(spark, data_dir, out_dir=data_dir)
        return [(str(row.previous_day), str(row.period)) for row in alerts.collect()]

    calm = make_raw_row("2025-11-30", percentOutage="5")
    high = make_raw_row("2026-03-02", percentOutage="80")
    assert alerts_after(calm, high) == [("2025-11-30", "2026-03-02")]
    assert alerts_after(make_raw_row("2026-01-15", percentOutage="50")) == [
        ("2025-11-30", "2026-01-15")
    ]
    assert alerts_after(make_raw_row("2025-11-30", LATER, percentOutage="n/a")) == []


def test_streams_see_what_the_extract_job_appends(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_pages=[make_response(1, "generator", make_page_body([make_record()]))],
    )
    idlewatt.incremental_extract(spark, data_dir, out_dir=data_dir)
    assert idlewatt.stream_unit_status(spark, data_dir).first().unit_state == "offline"


def test_streams_count_only_what_was_published(spark, tmp_path, monkeypatch):
    store = Warehouse(spark, str(tmp_path))

    def append(table, response_id):
        table.append(
            make_df(spark, "feed_pages", [make_response(response_id, "us", "{}")])
        )

    def append_but_die_in(step, response_id):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(Location, step, lambda *_: 1 / 0)
            append(store.table("feed_pages"), response_id)

    def streamed():
        health = idlewatt.stream_feed_health(
            spark, store.data_dir, out_dir=store.data_dir
        )
        return health.first().responses

    first = store.table("feed_pages")
    second = store.table("feed_pages")
    append(first, 1)
    with pytest.raises(ConcurrentWriteError):
        append(second, 2)
    append_but_die_in("create_text", 3)
    assert streamed() == store.responses().count() == 1
    append_but_die_in("move_to", 4)
    assert streamed() == store.responses().count() == 2
    assert len(store.table("feed_pages").unused_folders()) == 2


def test_streams_and_reports_see_through_another_out_dir(spark, tmp_path):
    pages = [make_response(1, "generator", make_page_body([make_record("2026-03-21")]))]
    source = write_tables(
        tmp_path / "source",
        feed_pages=pages,
        raw_units=[make_raw_row()],
        **make_small_fleet(),
    )
    branch = str(tmp_path / "branch")
    idlewatt.incremental_extract(spark, source, out_dir=branch)
    idlewatt.append_dedup(spark, source, out_dir=branch)

    assert (
        idlewatt.stream_unit_status(spark, source, out_dir=branch).first().period.day
        == 21
    )
    assert idlewatt.stream_unit_status(spark, source).first().period.day == 20
    assert [
        idlewatt.generator_failures(spark, d).count() for d in (source, branch)
    ] == [3, 4]


def test_streaks_grow_month_by_month_and_are_split_by_a_late_record(spark, tmp_path):
    def streaks_after(**outages):
        records = [
            make_raw_row(f"2026-{d[1:3]}-{d[3:]}", outage=outage)
            for d, outage in outages.items()
        ]
        data_dir = write_tables(tmp_path, raw_units=records)
        return idlewatt.stream_streaks(spark, data_dir, out_dir=data_dir).first()[-2:]

    assert streaks_after(
        d0101="1", d0102="1", d0103="1", d0104="0", d0131="1", d0201="1"
    ) == (2, 3)
    assert streaks_after(d0202="1", d0401="1") == (4, 4)
    assert streaks_after(d0501="0", d0502="1") == (1, 4)
    assert streaks_after(d0215="0") == (1, 3)
