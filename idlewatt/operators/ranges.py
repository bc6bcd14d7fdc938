"""Split rows into key ranges of known size without sorting or shuffling them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

RANGE_COLUMN = "_range"


class Ranges(NamedTuple):
    """Input ``rows`` and distinct ``bounds``, each tagged with a range id in ``RANGE_COLUMN``.

    Odd ranges contain rows equal to a boundary; even ranges contain rows between two boundaries.
    ``starts[n]`` is the number of rows before range ``n``, and the last entry is the total count.
    """

    rows: DataFrame
    bounds: DataFrame
    starts: list[int]


def split_into_ranges(
    df: DataFrame, sort_cols: Sequence[str], num_bounds: int, descending: bool = False
) -> Ranges:
    """Sample about ``num_bounds`` range boundaries and count the rows in each range.

    ``sort_cols`` must list all columns. Nulls sort last, and ``descending`` applies only to the
    first column. Boundaries are inlined as literals, so range ids are stable on recomputation.
    """
    leading_sort = desc_nulls_last if descending else asc_nulls_last
    order = [leading_sort(sort_cols[0]), *map(asc_nulls_last, sort_cols[1:])]
    sort_key = struct(
        *(
            field
            for name in sort_cols
            for field in (isnull(name).alias(f"_no_{name}"), name)
        )
    )
    keyed_df = df.withColumn("_key", sort_key)
    sample_df = (
        df.sample(min(num_bounds / max(df.count(), 1), 1.0))
        .orderBy(*order)
        .limit(2 * num_bounds)
    )
    json_bounds = list(
        dict.fromkeys(
            bound for (bound,) in sample_df.select(to_json(sort_key)).collect()
        )
    )
    key_array_type = ArrayType(keyed_df.schema["_key"].dataType)

    def to_array_literal(json_keys: Sequence[str]) -> Column:
        return from_json(lit(f"[{','.join(json_keys)}]"), key_array_type)

    def precedes_row(bound: Column) -> Column:
        is_smaller = bound < col("_key")
        first_col_differs = (bound[sort_cols[0]] != col(sort_cols[0])).eqNullSafe(True)
        return is_smaller != first_col_differs if descending else is_smaller

    # Binary search for the number of boundaries before each row, one bit per step. Plain column
    # expressions use codegen, whereas Spark would interpret a lambda for every row.
    bound_index = col("_passed")
    search_df = keyed_df.withColumn("_passed", lit(0))
    for step in (
        1 << power for power in reversed(range(len(json_bounds).bit_length()))
    ):
        midpoint = get(to_array_literal(json_bounds[step - 1 :: 2 * step]), bound_index)
        bit = when(precedes_row(midpoint), 1).otherwise(0)
        search_df = search_df.withColumn("_passed", 2 * bound_index + bit)
    bound_keys = to_array_literal(json_bounds)
    range_id = 2 * bound_index + get(bound_keys, bound_index).eqNullSafe(
        col("_key")
    ).cast("int")
    # The explode blocks predicate pushdown, so downstream filters do not repeat the binary search.
    ranged_df = search_df.withColumn(RANGE_COLUMN, explode(array(range_id))).drop(
        "_key", "_passed"
    )
    sizes = dict(ranged_df.groupBy(RANGE_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(2 * len(json_bounds) + 1)), initial=0
    )
    exploded_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(bound_keys)
    )
    bounds_df = exploded_df.selectExpr(
        "col.*", f"2 * pos + 1 AS {RANGE_COLUMN}"
    ).select(*ranged_df.columns)
    return Ranges(ranged_df, bounds_df, list(offsets))
