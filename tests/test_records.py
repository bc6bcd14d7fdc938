"""Tests for page parsing, record validation and type casting."""

import json

import pytest

import idlewatt
from idlewatt.feeds import FEEDS, PLANTS
from idlewatt.operators.records import (
    MalformedDateError,
    filter_accepted_records,
    get_quarantined_records,
    filter_rejected_records,
    parse_records,
)
from idlewatt.plans.quality.deliveries import profile_fields
from idlewatt.sources.pages import summarize_responses, extract_ok_records, unnest
from idlewatt.sources.warehouse import Warehouse
from tests.builders import (
    collect_sorted,
    make_raw_row,
    make_df,
    make_page_body,
    make_record,
    make_response,
    collect_tuples,
    write_tables,
)


def make_feed_pages_df(spark, *bodies):
    return make_df(
        spark,
        "feed_pages",
        [make_response(n, "us", body) for n, body in enumerate(bodies)],
    )


def test_validation_rejects_only_nulls(spark):
    rows = [
        make_raw_row(outage="0"),
        make_raw_row(outage=""),
        make_raw_row(capacity=None, facility=None),
    ]
    raw_df = make_df(spark, "raw_plants", rows)
    assert collect_sorted(
        filter_accepted_records(raw_df, "facility").select("outage")
    ) == [("",), ("0",)]
    assert (
        filter_rejected_records(raw_df, "facility").first().missing_fields
        == "facility,capacity"
    )


def test_missing_column_fails_validation_and_unknown_feed_has_no_required_fields(spark):
    raw_df = make_df(
        spark, "raw_plants", [make_raw_row(), make_raw_row(period=None)]
    ).drop("outage")
    assert filter_accepted_records(raw_df, "facility").isEmpty()
    assert parse_records(raw_df, PLANTS).isEmpty()
    missing_fields_df = filter_rejected_records(raw_df, "facility").select(
        "missing_fields"
    )
    assert collect_sorted(missing_fields_df) == [("outage",), ("period,outage",)]
    assert filter_accepted_records(raw_df, "weather").count() == 2


@pytest.mark.parametrize("allow_undated", [False, True])
def test_every_record_is_either_parsed_or_quarantined(
    spark, awkward_dir, allow_undated
):
    for feed in FEEDS:
        raw_df = Warehouse(spark, awkward_dir).read(feed.raw_table)
        parsed_count = parse_records(raw_df, feed, allow_undated=allow_undated).count()
        quarantined_count = get_quarantined_records(
            raw_df, feed, allow_undated=allow_undated
        ).count()
        assert (
            parsed_count
            and quarantined_count
            and parsed_count + quarantined_count == raw_df.count()
        )


def test_accepted_records_are_written_unchanged(spark, tmp_path):
    valid_row = make_raw_row(outage=" 1.50 ", remark="as sent")
    data_dir = write_tables(
        tmp_path,
        raw_plants=[valid_row, valid_row, make_raw_row(outage=None)],
        raw_units=[],
        raw_national=[],
    )
    idlewatt.validate_records(spark, data_dir, out_dir=data_dir)
    written_df = Warehouse(spark, data_dir).output("accepted_facility").read()
    assert collect_tuples(written_df) == collect_tuples(
        make_df(spark, "raw_plants", [valid_row, valid_row])
    )


def test_unquoted_numbers_preserve_original_formatting(spark):
    entry = (
        '{"capacity": 12345678.90, "outage":1e2, "percentOutage" :\n-0 , "facility": 7}'
    )
    row = unnest(
        make_feed_pages_df(spark, '{"response": {"total": 1, "data": [%s]}}' % entry)
    ).first()
    assert (row.capacity, row.outage, row.percentOutage) == ("12345678.90", "1e2", "-0")
    assert (row.total, row.facility, row.period) == (1, "7", None)


def test_json_like_strings_are_preserved(spark):
    names = ['a":5,', ":5,", '{"outage":1.50}', "back\\", "é\n\U0001f50c"]
    pages_df = make_feed_pages_df(
        spark, make_page_body([make_record(facilityName=name) for name in names])
    )
    assert [row.facilityName for row in unnest(pages_df).collect()] == names


def test_only_valid_json_bodies_yield_records(spark):
    valid_body = make_page_body([make_record()])
    # Deliberately malformed synthetic response bodies.
    malformed_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
        valid_body + ',"more":1',
        valid_body.replace('"', "'"),
        valid_body.replace('"200"', "NaN"),
        valid_body.replace('"200"', "0200"),
        valid_body.replace("}]", "},]"),
    ]
    assert collect_sorted(
        unnest(make_feed_pages_df(spark, valid_body, *malformed_bodies)).select(
            "response_id"
        )
    ) == [(0,)]
    usable_df = summarize_responses(
        make_feed_pages_df(spark, valid_body, *malformed_bodies)
    ).filter("usable")
    assert collect_sorted(usable_df.select("response_id", "total", "entries")) == [
        (0, 1, 1)
    ]


def test_non_object_entries_preserve_record_positions(spark):
    records_df = unnest(
        make_feed_pages_df(
            spark,
            make_page_body([make_record(outage="1"), 5, None, make_record(outage="2")]),
        )
    )
    indexed_outages = collect_tuples(records_df.select("record_no", "outage"))
    assert indexed_outages == [(0, "1"), (1, None), (2, None), (3, "2")]


def test_duplicate_json_keys_do_not_drop_records(spark):
    entries = [
        '{"outage": "1", "m": {"a": 1, "a": 2}}',
        json.dumps('{"outage": "forged"}'),
        '{"x": "1", "x": 2, "outage": null}',
    ]
    pages_df = make_feed_pages_df(
        spark, f'{{"response": {{"total": 3, "data": [{", ".join(entries)}]}}}}'
    )
    assert collect_tuples(unnest(pages_df).select("record_no", "outage")) == [
        (0, "1"),
        (1, None),
        (2, None),
    ]
    profile_df = profile_fields(pages_df).select(
        "field_name", "records", "null_values", "non_text_values"
    )
    assert collect_sorted(profile_df) == [
        ("m", 1, 0, 1),
        ("outage", 2, 1, 0),
        ("x", 1, 0, 1),
    ]


def test_numbers_preserve_formatting_after_arbitrary_whitespace(spark):
    body = make_page_body([make_record()]).replace(
        '"outage": "200"', f'"outage"{" " * 500}:\n 812.30'
    )
    assert unnest(make_feed_pages_df(spark, body)).first().outage == "812.30"


def test_builders_count_dropped_records_or_raise_in_strict_mode(spark, tmp_path):
    records = [
        make_raw_row("2026-03-02", outage="3d"),
        make_raw_row(""),
        make_raw_row("2026-03-01"),
    ]
    records += [make_raw_row("someday", outage=None)]
    data_dir = write_tables(
        tmp_path, raw_national=records, raw_plants=records, raw_units=records
    )
    national_rows = idlewatt.build_national(spark, data_dir, strict=True).collect()
    assert [(str(row.period), row.outage) for row in national_rows] == [
        ("2026-03-01", 200),
        ("2026-03-02", None),
        ("None", 200),
    ]

    malformed_rows = [make_raw_row("2026-02-30")] * 2
    write_tables(
        tmp_path,
        raw_national=malformed_rows,
        raw_plants=malformed_rows,
        raw_units=malformed_rows,
    )
    assert {row[1:] for row in idlewatt.build_counts(spark, data_dir).collect()} == {
        (3, 1, 2)
    }
    for build in (
        idlewatt.build_facility,
        idlewatt.build_generator,
        idlewatt.build_national,
    ):
        assert build(spark, data_dir).count() == 3
        with pytest.raises(MalformedDateError, match="2 malformed"):
            build(spark, data_dir, strict=True)


def test_error_responses_are_excluded_from_loads(spark):
    body = make_page_body([make_record()])
    pages = [
        make_response(n, "us", body, http_status=status)
        for n, status in enumerate((200, 502, None))
    ]
    assert extract_ok_records(make_df(spark, "feed_pages", pages)).count() == 1


def test_failed_pulls_are_reported_and_yield_no_rows(spark, tmp_path):
    full_page = make_page_body([make_record()] * 2, 3)
    last_page = make_page_body([make_record()], 3)
    attempts_by_pull = {
        1: [
            (0, 1, 503, None),
            (0, 2, None, None),
            (0, 3, 200, full_page),
            (2, 1, 200, last_page),
        ],
        2: [(0, 1, 200, full_page), (2, 1, 401, None), (2, 2, 200, last_page)],
        3: [(0, 1, 200, full_page), (2, 4, 200, last_page)],
        4: [(0, 1, 200, full_page)],
        5: [(0, 1, 200, last_page), (2, 1, 200, last_page)],
        6: [(0, 1, 200, "{}")],
    }
    columns = ("page_offset", "attempt", "http_status")
    pages = [
        make_response(
            pull_id * 10 + n, "us", body, pull_id=pull_id, **dict(zip(columns, values))
        )
        for pull_id, attempts in attempts_by_pull.items()
        for n, (*values, body) in enumerate(attempts)
    ]
    data_dir = write_tables(tmp_path, feed_pages=pages)
    records_df = idlewatt.paged_source(spark, data_dir, feed="us", out_dir=data_dir)
    positions = collect_sorted(records_df.select("pull_id", "page_offset", "record_no"))
    assert positions == [(1, 0, 0), (1, 0, 1), (1, 2, 0)]
    failed_pulls_df = Warehouse(spark, data_dir).output("failed_pulls").read()
    assert dict(failed_pulls_df.select("pull_id", "failure").collect()) == {
        2: "denied",
        3: "page_unanswered",
        4: "page_skipped",
        5: "wrong_count",
        6: "no_total",
    }
