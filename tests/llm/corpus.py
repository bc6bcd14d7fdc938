"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung berg keit pf ach tz ver".split(),
    "cc": "ж ра ло вы чё ну ди ст".split(),
}
BLANK_TEXTS = [None, "", " \t\r\n"]


def generate_words(count: int, seed: object = 0, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object = 0, language: str = "aa") -> str:
    return " ".join(generate_words(count, seed, language))


def table(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a two-partition DataFrame from (id, text) tuples."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(
        arrow_table, f"{id_col} long, text string"
    ).repartition(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts))


def collect_sorted_by_doc_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with output or intermediate columns, or need quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.na`me")})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
