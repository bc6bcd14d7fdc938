"""Finding licences by the Dice coefficient of word bigrams, with built-in functions only.

A licence is usually a small part of a document, so passages are compared and not whole texts. A
text is cut into sentences and lines. Those that mostly consist of the templates' bigrams form runs,
and every range of consecutive sentences in a run is a passage. That finds a long licence however
it is wrapped or commented, and each of several that follow one another.
Everything happens within the row: there is no join and no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_sort,
    array_union,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from idlewatt.llm.frames import let, text_column, with_struct_fields
from idlewatt.llm.license_templates import TEMPLATES

WORD_PATTERN = r"[\p{L}\p{N}]+"
SENTENCE_END_PATTERN = r"(?:\n|[.!?]\s)[^\p{L}\p{N}]*"
# Spellings that licence texts use interchangeably.
SPELLING_REPLACEMENTS = {"licenc": "licens", "https:": "http:"}
# A run of licence wording may be interrupted by this many other sentences, such as a clause number.
MAX_SENTENCE_GAP = 2
_EPSILON = 1e-9
# Finds are filed under each block of sentences that they touch, to look up overlaps quickly.
_BLOCK_SENTENCES = 64
_PASSAGES_TYPE = "array<struct<first: int, size_before: int, bigrams: array<string>>>"
_MATCHES_TYPE = (
    "array<struct<rank: double, license: string, dice: double, common: int, template: int, "
    "first: int, last: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """Add ``license``, ``dice`` and ``licenses`` to each row.

    ``templates`` are pairs of identifier and wording. Case, punctuation and layout are ignored.
    Each passage gets the template with the highest Dice coefficient, if that reaches
    ``threshold``. Of overlapping passages that match much the same wording, the closest counts.
    ``licenses`` lists the identifiers found, sorted. ``license`` and ``dice`` describe the find
    with the most bigrams in common, so a full text outweighs a stray notice. Ties go to the
    identifier that sorts first.

    A null or empty text, or one without a find, gets null, 0 and an empty list. Texts are scanned
    to their end. Repeated rows stay repeated, other columns may be null, columns with the result's
    names are replaced, and no rows give no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold!r}")
    known = [
        {"number": number, "license": name, "bigrams": _template_bigrams(text)}
        for number, (name, text) in enumerate(templates)
    ]
    if not known or not all(template["bigrams"] for template in known):
        raise ValueError("there must be a template, and each needs at least two words")
    catalogue = from_json(
        lit(json.dumps(known)),
        "array<struct<number: int, license: string, bigrams: array<string>>>",
    )
    wording = sorted({bigram for template in known for bigram in template["bigrams"]})
    # Two sets reach the threshold only if each has at least this share in the other.
    least_share = threshold / (2 - threshold) - _EPSILON
    largest = max(len(template["bigrams"]) for template in known) / least_share

    def best_template(passage: Column, last: Column) -> Column:
        closest = _best_template_match(passage, last, catalogue, least_share)
        return let(closest, lambda find: when(find.dice >= threshold, find))

    def finds_in(run: Column) -> Column:
        return _suppress_overlapping_matches(
            _matches(run, largest, best_template), F.size(run), catalogue
        )

    runs = let(
        _tokenise_sentences(text_column()),
        lambda parts: _candidate_runs(parts, wording, least_share),
    )
    finds = flatten(transform(runs, finds_in))
    return with_struct_fields(docs, let(finds, _summarise_matches))


def _template_bigrams(text: str) -> list[str]:
    text = text.lower()
    for variant, usual in SPELLING_REPLACEMENTS.items():
        text = text.replace(variant, usual)
    return sorted(
        {" ".join(pair) for pair in pairwise(regex.findall(WORD_PATTERN, text))}
    )


def _tokenise_sentences(text: Column) -> Column:
    """The normalised words of each sentence or line."""
    text = lower(text)
    for variant, usual in SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(usual))
    return transform(
        split(text, SENTENCE_END_PATTERN),
        lambda part: regexp_extract_all(part, lit(WORD_PATTERN), 0),
    )


def _bigrams(words: Column) -> Column:
    seconds = F.slice(words, 2, F.size(words))
    return transform(seconds, lambda word, place: concat(words[place], lit(" "), word))


def _candidate_runs(
    sentences: Column, wording: list[str], least_share: float
) -> Column:
    """The distinct runs, as lists of sentences. No sentence that could match alone is left out."""

    def sounds_like_licence(bigrams: Column) -> Column:
        shared = array_distinct(F.filter(bigrams, lambda bigram: bigram.isin(wording)))
        distinct = F.size(array_distinct(bigrams))
        return let(
            F.size(shared), lambda n: (n > 0) & (n >= min(least_share, 0.5) * distinct)
        )

    def as_texts(places: Column) -> Column:
        def apart(step: int) -> Column:
            def is_edge(place: Column, index: Column) -> Column:
                distance = F.abs(get(places, index + step) - place)
                return coalesce(distance > MAX_SENTENCE_GAP + 1, lit(True))

            return F.filter(places, is_edge)

        def run(first: Column, last: Column) -> Column:
            members = F.slice(sentences, first + 1, last - first + 1)
            return array_join(
                transform(members, lambda words: array_join(words, " ")), "\n"
            )

        return zip_with(apart(-1), apart(1), run)

    def as_sentences(text: Column) -> Column:
        return transform(split(text, "\n"), lambda sentence: split(sentence, " "))

    marked = transform(
        sentences,
        lambda words, place: when(let(_bigrams(words), sounds_like_licence), place),
    )
    texts = let(F.filter(marked, lambda place: place.isNotNull()), as_texts)
    return transform(array_distinct(texts), as_sentences)


def _matches(
    run: Column, largest: float, match: Callable[[Column, Column], Column]
) -> Column:
    """What ``match`` finds in the passages of a run, which are grown a sentence at a time.

    A passage with more than ``largest`` bigrams cannot match, and one with the same bigrams as a
    shorter one inside it adds nothing. That bounds the comparisons per sentence in any run.
    """

    def grown(passages: Column, place: Column) -> Column:
        def passage(first: Column, size_before: Column, bigrams: Column) -> Column:
            return struct(
                first.alias("first"),
                size_before.alias("size_before"),
                bigrams.alias("bigrams"),
            )

        def extended(added: Column) -> Column:
            return transform(
                passages,
                lambda p: passage(
                    p.first, F.size(p.bigrams), array_union(p.bigrams, added)
                ),
            )

        from_word_before = concat(F.slice(get(run, place - 1), -1, 1), run[place])
        alone = passage(place, lit(0), array_distinct(_bigrams(run[place])))
        return concat(let(let(from_word_before, _bigrams), extended), array(alone))

    def promising(passages: Column) -> Column:
        def may_match(passage: Column, index: Column) -> Column:
            size = F.size(passage.bigrams)
            shorter = get(passages, index + 1)
            return (size <= largest) & ~size.eqNullSafe(F.size(shorter.bigrams))

        return F.filter(passages, may_match)

    def step(state: Column, place: Column) -> Column:
        def compared(passages: Column) -> Column:
            changed = F.filter(passages, lambda p: F.size(p.bigrams) > p.size_before)
            found = transform(changed, lambda passage: match(passage, place))
            finds = concat(state.finds, F.filter(found, lambda find: find.isNotNull()))
            return struct(passages.alias("passages"), finds.alias("finds"))

        return let(let(grown(state.passages, place), promising), compared)

    nothing = struct(
        array().cast(_PASSAGES_TYPE).alias("passages"),
        array().cast(_MATCHES_TYPE).alias("finds"),
    )
    return aggregate(sequence(lit(0), F.size(run) - 1), nothing, step)["finds"]


def _best_template_match(
    passage: Column, last: Column, catalogue: Column, least_share: float
) -> Column:
    """The best of the templates whose size allows a match, or null if there is none."""
    size = F.size(passage.bigrams)

    def comparable(template: Column) -> Column:
        return F.size(template.bigrams).between(size * least_share, size / least_share)

    def compare(template: Column) -> Column:
        def scored(common: Column) -> Column:
            dice = 2 * common / (size + F.size(template.bigrams))
            return struct(
                (-dice).alias("rank"),
                template.license.alias("license"),
                dice.alias("dice"),
                common.alias("common"),
                template.number.alias("template"),
                passage.first.alias("first"),
                last.alias("last"),
            )

        return let(F.size(array_intersect(passage.bigrams, template.bigrams)), scored)

    return array_min(transform(F.filter(catalogue, comparable), compare))


def _suppress_overlapping_matches(
    finds: Column, n_sentences: Column, catalogue: Column
) -> Column:
    """Keep a find unless closer ones that overlap it account for most of its template.

    A notice in the middle of another licence's text therefore counts, and so does that text.
    """

    def by_closeness(find: Column) -> Column:
        return struct(
            find.rank.alias("rank"), (-find.common).alias("tie"), find.alias("find")
        )

    def admit(blocks: Column, find: Column) -> Column:
        start = _block_index(find.first)
        end = _block_index(find.last) + 1
        near = F.slice(blocks, start + 1, end - start)
        rivals = F.filter(
            flatten(near),
            lambda kept: (kept.last >= find.first) & (kept.first <= find.last),
        )
        claimed = flatten(
            transform(rivals, lambda rival: catalogue[rival.template].bigrams)
        )
        own = catalogue[find.template].bigrams
        is_new = 2 * F.size(array_intersect(own, claimed)) <= F.size(own)
        filed = transform(near, lambda block: concat(block, array(find)))
        before = F.slice(blocks, 1, start)
        after = F.slice(blocks, end + 1, F.size(blocks))
        return when(is_new, concat(before, filed, after)).otherwise(blocks)

    ranked = sort_array(transform(finds, by_closeness))["find"]
    empty = array_repeat(array().cast(_MATCHES_TYPE), _block_index(n_sentences) + 1)
    return flatten(aggregate(ranked, empty, admit))


def _block_index(place: Column) -> Column:
    return (place / _BLOCK_SENTENCES).cast("int")


def _summarise_matches(finds: Column) -> Column:
    def by_evidence(find: Column) -> Column:
        return struct((-find.common).alias("rank"), find.alias("find"))

    main = array_min(transform(finds, by_evidence))["find"]
    return struct(
        main.license.alias("license"),
        coalesce(main.dice, lit(0.0)).alias("dice"),
        array_sort(array_distinct(finds.license)).alias("licenses"),
    )
