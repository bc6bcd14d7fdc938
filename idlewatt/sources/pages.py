"""Parse landed responses, whose bodies are ``{"response": {"total": ..., "data": [...]}}``.

Bodies are parsed in the scan stage and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    lit,
    map_entries,
    posexplode,
    posexplode_outer,
    regexp_replace,
    reverse,
    substr,
    when,
    zeroifnull,
    zip_with,
)

from idlewatt.feeds import RECORD_FIELDS
from idlewatt.functions import ColumnOrName
from idlewatt.functions.parsing import parse_whole

HTTP_OK = 200
HTTP_UNAUTHORIZED = 401

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
RECORD_TYPE = (
    f"struct<{', '.join(f'{name}: string' for name in (*RECORD_FIELDS, 'remark'))}>"
)

# Match numeric JSON field values. The lookbehind works because only a closing quote can follow a
# word character.
JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
UNQUOTED_NUMBER = r'"(?<=\w")\s*+:\s*+(' + JSON_NUMBER + r")(?=\s*[,}])"
JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
STRING_MARKER = "_"


def is_ok() -> Column:
    """Check for HTTP status 200. Evaluates to false rather than null for a timed-out request."""
    return col("http_status").eqNullSafe(HTTP_OK)


def is_well_formed(body: ColumnOrName) -> Column:
    """Check that the entire body is exactly one valid JSON value.

    Spark's parsers stop after the first value and ignore trailing content. Only a single value is
    valid both as a field value and as array content, so the body is wrapped in both positions. The
    parser reaches the sentinel field at the end only if the body is well-formed.
    """
    wrapped_body = concat(
        lit('{"a":'), body, lit(',"b":['), body, lit('],"end_of_frame":true}')
    )
    return from_json(wrapped_body, "end_of_frame boolean", STRICT_JSON)[
        "end_of_frame"
    ].isNotNull()


def summarize_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each response body with summary columns.

    ``usable`` is true for a well-formed body with status 200. For usable responses, ``total`` is
    the pull's reported record count and ``entries`` is the number of records on the page.
    """
    validated_df = responses_df.withColumn("usable", is_ok() & is_well_formed("body"))
    parsed_df = validated_df.withColumn(
        "response", when(col("usable"), _parse_envelope("body", "string"))
    )
    return parsed_df.withColumns(
        {
            "total": parse_whole("response.total"),
            "entries": zeroifnull(array_size("response.data")),
        }
    ).drop("body", "response")


def unnest(responses_df: DataFrame) -> DataFrame:
    """Return one row per record, with the response's columns, ``total`` and ``record_no``.

    Fields keep their original text. A malformed body yields no rows, and a non-object entry yields
    a row of nulls. For duplicate JSON keys, the last value is used.
    """
    validated_df = responses_df.withColumn("usable", is_well_formed("body"))
    return _explode_records(validated_df, posexplode).drop("usable")


def extract_ok_records(responses_df: DataFrame) -> DataFrame:
    """Extract records from HTTP 200 responses only, since an error body can look like data."""
    return unnest(responses_df.filter(col("http_status") == HTTP_OK))


def extract_records_with_status(responses_df: DataFrame) -> DataFrame:
    """Return the :func:`extract_ok_records` rows and each response's ``usable`` flag in one pass.

    A response with no loadable records yields one row with a null ``record_no``.
    """
    validated_df = responses_df.withColumn("usable", is_ok() & is_well_formed("body"))
    return _explode_records(validated_df, posexplode_outer)


def extract_record_fields(responses_df: DataFrame) -> DataFrame:
    """Return ``field_name`` and ``is_text`` per distinct field of each record in usable responses.

    ``is_text`` is null for a JSON null. For duplicate JSON keys, the last value is used.
    """
    usable_df = responses_df.filter(
        (col("http_status") == HTTP_OK) & is_well_formed("body")
    )
    entries_df = usable_df.withColumn("entry", explode(_parse_marked_entries("body")))
    record_map = from_json(
        when(_is_object(col("entry")), col("entry")), "map<string, string>"
    )
    metadata_cols = [name for name in responses_df.columns if name != "body"]
    return (
        entries_df.select(
            *metadata_cols, reverse(map_entries(record_map)).alias("members")
        )
        .select(
            *metadata_cols,
            col("members.key").alias("names"),
            posexplode_outer("members"),
        )
        .filter("array_position(names, col.key) = pos + 1")
        .select(
            *metadata_cols,
            substr("col.key", lit(len(STRING_MARKER) + 1)).alias("field_name"),
            col("col.value").startswith(STRING_MARKER).alias("is_text"),
        )
    )


def _explode_records(
    validated_df: DataFrame, explode_func: Callable[[Column], Column]
) -> DataFrame:
    """Parse usable bodies and explode them into records.

    Numbers are quoted first because Spark would otherwise normalize ``812.30`` to ``812.3``.
    """
    metadata_cols = [name for name in validated_df.columns if name != "body"]
    quoted_body = regexp_replace("body", UNQUOTED_NUMBER, '":"$1"')
    parsed_df = (
        validated_df.withColumn("body", when(col("usable"), quoted_body))
        .withColumn("response", _parse_envelope("body", RECORD_TYPE))
        .withColumn("total", parse_whole("response.total"))
    )
    entries = coalesce("response.data", _parse_entries_individually("body"))
    records_df = parsed_df.select(
        *metadata_cols, "total", explode_func(entries).alias("record_no", "record")
    )
    return records_df.select(*metadata_cols, "total", "record_no", "record.*")


def _parse_envelope(body: ColumnOrName, entry_type: str) -> Column:
    schema = f"response struct<total: string, data: array<{entry_type}>>"
    return from_json(body, schema, STRICT_JSON)["response"]


def _parse_entries_individually(body: ColumnOrName) -> Column:
    """Parse each entry separately: a slow fallback for when a non-object nulls the typed array."""

    def parse_entry(entry: Column, marked_entry: Column) -> Column:
        return from_json(when(_is_object(marked_entry), entry), RECORD_TYPE)

    return zip_with(
        _parse_envelope(body, "string")["data"],
        _parse_marked_entries(body),
        parse_entry,
    )


def _parse_marked_entries(body: ColumnOrName) -> Column:
    """Return the entries as text, with ``STRING_MARKER`` prefixed to every JSON string and key.

    Spark can read any value as a string, so the marker is needed to distinguish ``"1"`` from ``1``.
    """
    marked_body = regexp_replace(body, JSON_STRING, f'"{STRING_MARKER}$1"')
    response_key = f"{STRING_MARKER}response"
    data_key = f"{STRING_MARKER}data"
    return from_json(marked_body, f"{response_key} struct<{data_key}: array<string>>")[
        response_key
    ][data_key]


def _is_object(marked_entry: Column) -> Column:
    return marked_entry.startswith("{")
