"""Definitions of the three outage feeds and the schemas of the tables that store their records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MEASURES = ("capacity", "outage", "percentOutage")
PLANT_KEY = ("facility",)
UNIT = ("facility", "generator")

# All fields required by at least one feed, in report column order.
RECORD_FIELDS = ("period", "facility", "facilityName", "generator", *MEASURES)

COLUMN_TYPES = {
    "facility": StringType(),
    "facilityName": StringType(),
    "generator": LongType(),
    "period": DateType(),
    "capacity": DoubleType(),
    "outage": DoubleType(),
    "percentOutage": DoubleType(),
}

RESPONSES_TABLE = "feed_pages"
RESPONSE_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("pull_id", LongType()),
        StructField("feed", StringType()),
        StructField("page_offset", LongType()),
        StructField("page_length", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

# Allowed values of ``cause`` in the outage reports filed by plant operators.
CAUSES = ("derate", "trip", "planned", "weather", "grid", "extended")
REPORTS_TABLE = "outage_reports"
REPORT_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        *(StructField(name, COLUMN_TYPES[name]) for name in (*UNIT, "period")),
        StructField("cause", StringType()),
        StructField("filed_at", TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Feed:
    """Definition of a daily feed: its table names, required fields, columns and key."""

    name: str
    table: str
    raw_table: str
    required: tuple[str, ...]
    columns: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """Schema of the typed table."""
        return StructType(
            [StructField(name, COLUMN_TYPES[name]) for name in self.columns]
        )

    @property
    def raw_schema(self) -> StructType:
        """Schema of the raw table: every field as an unparsed string, plus the fetch timestamp."""
        fields = [
            StructField(name, StringType()) for name in (*self.required, "remark")
        ]
        return StructType([*fields, StructField("fetched_at", TimestampNTZType())])

    @property
    def row_order(self) -> tuple[str, ...]:
        """Sort columns: the key, then all other columns to break ties between duplicate keys."""
        return (*self.key, *(name for name in self.columns if name not in self.key))


PLANTS = Feed(
    name="facility",
    table="plant_days",
    raw_table="raw_plants",
    required=("period", "facility", "facilityName", *MEASURES),
    columns=("facility", "facilityName", "period", *MEASURES),
    key=(*PLANT_KEY, "period"),
)
UNITS = Feed(
    name="generator",
    table="unit_days",
    raw_table="raw_units",
    required=RECORD_FIELDS,
    columns=("facility", "generator", "period", *MEASURES),
    key=(*UNIT, "period"),
)
NATIONAL = Feed(
    name="us",
    table="national_days",
    raw_table="raw_national",
    required=("period", *MEASURES),
    columns=("period", *MEASURES),
    key=("period",),
)

FEEDS = (PLANTS, UNITS, NATIONAL)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def feed_of(name: str) -> Feed:
    """Look up a feed by feed name or typed table name."""
    for feed in FEEDS:
        if name in (feed.name, feed.table):
            return feed
    choices = ", ".join(f"{feed.table} ({feed.name})" for feed in FEEDS)
    raise ValueError(f"unknown table or feed {name!r}; choose from {choices}")
