"""I-Match fingerprints with randomised lexicons, with built-in functions only.

The lexicon holds the terms whose inverse document frequency lies in a band: neither stop words nor
one-offs. A signature is the hash of a text's sorted distinct terms within some subset of the
lexicon (Chowdhury et al., 2002; Kołcz, Chowdhury and Alspector, 2004). There are two sorts of
subset.

- Broad ones, the whole lexicon and a few random two-thirds of it, survive a changed word or two.
  Texts that agree on one are near duplicates, so their signatures serve as grouping keys.
- Thin ones partition the lexicon at random into ever smaller parts. Whatever a text's length, some
  dozens of them hold just one or two of its terms, so likeness fades gradually as a text is edited.

A fingerprint lists ``subset=signature`` for each subset in which the text has a term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from idlewatt.llm.frames import broadcast_if_small, let, text_column, temp_column_name
from idlewatt.session import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
BROAD_SUBSETS = "ABCD"
# Each thin subset is a little smaller than the one before, and half as large after this many.
NARROW_SUBSETS_PER_HALVING = 16
# The subset that stands for all words of a text that has no term of the lexicon.
NO_LEXICON = "Z"


def build_lexicon(
    docs: DataFrame, band: tuple[float, float] = (0.2, 0.85)
) -> DataFrame:
    """The ``term`` hashes, with their ``documents``, whose normalised IDF lies within ``band``.

    That is ``log(N / documents) / log(N)`` over all ``N`` rows: 0 for a term in every text and 1
    for a term in only one. Terms are runs of letters and digits, in lower case. Null and empty
    texts count as rows without terms, repeated rows count each time, and no rows give no terms.
    """
    low, high = band
    if not 0 <= low <= high <= 1:
        raise ValueError(
            f"band must be two ascending numbers from 0 to 1, not {band!r}"
        )
    rows = docs.count()
    frequencies = (
        docs.select(explode(_term_hashes(text_column())).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("documents"))
    )
    in_band = col("documents").between(rows ** (1 - high), rows ** (1 - low))
    return materialize(frequencies.filter(in_band))


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """One row for each value of ``keys``, with the ``fingerprint`` of its whole ``text``.

    Equal texts have equal fingerprints under the same lexicon and ``seed``, and word order, case
    and punctuation do not matter. A text without a term of the lexicon is hashed by all of its
    words instead, so that such texts do not all match; null and empty texts match each other. Rows
    that share their keys, null or not, are one document with the terms of all. Other columns are
    ignored, and no rows give no rows.
    """
    term = temp_column_name()
    rest = temp_column_name()
    known = temp_column_name()

    def with_summary(terms: Column) -> Column:
        return concat(array(xxhash64(sort_array(terms))), terms)

    exploded = docs.select(
        *keys,
        posexplode(let(_term_hashes(text_column()), with_summary)).alias(rest, term),
    )
    entries = broadcast_if_small(lexicon.select(col("term").alias(known)))
    joined = exploded.join(entries, col(term) == col(known), "left")
    summary = col(rest) == 0
    # The randomised hash is both a term's place in the sort and its lot for the subsets.
    lot = shiftrightunsigned(xxhash64(lit(seed), known), 1)
    grouped = (
        joined.filter(summary | col(known).isNotNull())
        .groupBy(*keys)
        .agg(
            collect_list(when(~summary, lot)).alias(term),
            F.min(when(summary, col(term))).alias(rest),
        )
    )
    signatures = let(sort_array(array_distinct(term)), _signatures)
    fallback = _format_signature(lit(NO_LEXICON), col(rest))
    fingerprint = when(size(term) > 0, array_join(signatures, " ")).otherwise(fallback)
    return grouped.select(*keys, fingerprint.alias("fingerprint"))


def duplicate_keys(fingerprint: Column) -> Column:
    """The broad signatures in a fingerprint. Texts that share one are near duplicates."""
    return regexp_extract_all(fingerprint, lit(r"\b[A-Z]=\w+"), 0)


def likeness(first: Column, second: Column) -> Column:
    """Of the subsets in either fingerprint, the share with the same signature in both: 0 to 1."""

    def subsets(fingerprint: Column) -> Column:
        return transform(split(fingerprint, " "), lambda e: substring_index(e, "=", 1))

    agreeing = array_intersect(split(first, " "), split(second, " "))
    return array_size(agreeing) / array_size(
        array_union(subsets(first), subsets(second))
    )


def _term_hashes(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _format_signature(subset: Column, signature: Column) -> Column:
    return concat(subset.cast("string"), lit("="), F.hex(signature))


def _signatures(terms: Column) -> Column:
    def broad(name: str) -> Column:
        def signed(kept: Column) -> Column:
            return when(size(kept) > 0, _format_signature(lit(name), xxhash64(kept)))

        if name == BROAD_SUBSETS[0]:
            return signed(terms)
        return let(
            F.filter(terms, lambda term: xxhash64(term, lit(ord(name))) % 3 != 0),
            signed,
        )

    def thin(subsets: Column) -> Column:
        """Thin subsets are ranges of the lot, so each is one slice of the sorted terms."""

        def signed(ends: Column) -> Column:
            def entry(end: Column, index: Column) -> Column:
                start = coalesce(get(ends, index - 1), lit(0))
                signature = xxhash64(F.slice(terms, start + 1, end - start))
                return _format_signature(
                    subsets[start], shiftrightunsigned(signature, 36)
                )

            return transform(ends, entry)

        places = sequence(lit(1), size(terms))
        return let(
            F.filter(places, lambda n: ~subsets[n - 1].eqNullSafe(get(subsets, n))),
            signed,
        )

    def thin_subset(term: Column) -> Column:
        return ((63 - log2(term + 1.0)) * NARROW_SUBSETS_PER_HALVING).cast("int")

    return concat(
        array(*map(broad, BROAD_SUBSETS)), let(transform(terms, thin_subset), thin)
    )
