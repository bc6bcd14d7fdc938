"""Column expressions for detecting personally identifiable information (PII) in text.

Each mention is split into an identifying ``core``, a prefix ``lead`` and a suffix ``tail``. The
prefix and suffix only indicate the entity type (a country code, a top-level domain, ``token =``).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_join,
    coalesce,
    concat,
    conv,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from idlewatt.llm.frames import let
from idlewatt.llm.names import GENDERED_ENDINGS, GIVEN_NAMES, TITLES

ALPHANUMERIC = r"[\p{L}\p{N}]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_CAPITALISED = r"\p{Lu}[\p{L}\p{M}]{1,63}+"
_HEXTET = r"\p{XDigit}{1,4}"
# IBAN country codes and English street address suffixes.
IBAN_COUNTRIES = """
    AE AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IL IS IT LI LT LU LV NL PL PT RO RS SA SE
    SI SK TR UA
""".split()
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street".split()


class EntityPattern(NamedTuple):
    """The Java regex fragments that match one format of an entity type."""

    kind: str
    lead: str
    core: str
    tail: str = ""


# Listed in order of precedence. Every match contains a digit or an at sign.
ENTITY_PATTERNS = (
    EntityPattern(
        "email", "", r"[\p{L}\p{N}._%+-]{1,128}+@[\p{L}\p{N}.-]{1,255}", r"\.\p{L}{2,}"
    ),
    EntityPattern(
        "secret",
        r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_ -]?key)["']? ?[:=] ?["']?""",
        r"(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}+",
    ),
    EntityPattern(
        "secret", r"AKIA|gh[pousr]_|sk[-_]|xox[abp]-", r"(?=[A-Za-z_-]*+\d)[\w-]{16,}+"
    ),
    EntityPattern(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?={'|'.join(IBAN_COUNTRIES)})",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?![A-Z]{4})[A-Z\d]{4}){2,5}(?: ?\d{1,3})?",
    ),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern(
        "phone", r"\+(?:\d{1,3}[ .-]|[17]|\d\d)", r"\(?\d(?:[ .()-]{0,2}\d){6,11}"
    ),
    EntityPattern(
        "card",
        r"(?<!\d\.)(?=[2-6])",
        r"\d{13,19}|\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    ),
    EntityPattern("ipv4", r"(?<!\d\.)", rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityPattern("ipv6", "", rf"(?:{_HEXTET}:){{7}}{_HEXTET}"),
    EntityPattern(
        "ipv6",
        r"(?=[23]\p{XDigit}{3}:)",
        rf"(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
    ),
    EntityPattern(
        "street",
        "",
        rf"\d{{1,5}}+(?: {_CAPITALISED}){{1,3}}",
        f" (?:{'|'.join(STREET_SUFFIXES)})",
    ),
)

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_FORMATTED_ENTITY_PATTERN = "|".join(
    f"(?:{spec.lead})(?:{spec.core}){spec.tail}" for spec in ENTITY_PATTERNS
)
# Match a title or known given name, followed by up to three names that do not just repeat it.
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?<!{ALPHANUMERIC})"
    rf"((?:{'|'.join(TITLES)})\.?|{'|'.join(_ALL_GIVEN_NAMES)}) "
    rf"(?!\1(?!\p{{L}}))(?:\p{{Lu}}['’.] ?)?{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}}"
)


def with_mentions(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return ``func(mentions, gaps)``, or null if the text has no candidate PII.

    ``mentions`` holds structs of ``kind``, ``lead``, ``core`` and ``tail`` in text order, and
    ``gaps`` holds the surrounding text segments. ``kind`` is null for false positives, such as a
    long number with an invalid check digit. If a person appears with a full name or a title, every
    occurrence of any part of that name in the same text is a mention.
    """

    def scan_text(person_names: Column) -> Column:
        def process_matches(pattern: Column) -> Column:
            matches = regexp_extract_all(text, pattern, 0)
            mentions = transform(
                matches, lambda match: _classify_mention(match, person_names)
            )
            return let(
                mentions,
                lambda items: _when_non_empty(items, func(items, split(text, pattern))),
            )

        pattern = when(
            size(person_names) > 0,
            _whole_words(f"{_FORMATTED_ENTITY_PATTERN}|{_CAPITALISED}"),
        )
        return let(
            pattern.when(text.rlike("[0-9@]"), _whole_words(_FORMATTED_ENTITY_PATTERN)),
            process_matches,
        )

    return let(_extract_person_names(text), scan_text)


def canonicalise_mention(mention: Column) -> Column:
    """Return the entity's canonical key: its lowercased core without separators (except IPv4)."""
    normalised = regexp_replace(lower(mention.core), r"[^\p{L}\p{N}]", "")
    return when(mention.kind == "ipv4", mention.core).otherwise(normalised)


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def weight_digit(char: Column, index: Column) -> Column:
        product = (F.ascii(char) - ord("0")) * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(regexp_extract_all(reverse(digits), lit(r"\d"), 0), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two IBAN check digits for a country code and account (ISO 7064, modulo 97)."""

    def mod97_step(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    chars = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    return lpad((98 - aggregate(chars, lit(0), mod97_step)).cast("string"), 2, "0")


def _when_non_empty(items: Column, value: Column) -> Column:
    return when(size(items) > 0, value)


def _whole_words(pattern: str) -> str:
    return f"(?<!{ALPHANUMERIC})(?:{pattern})(?!{ALPHANUMERIC})"


def _extract_person_names(text: Column) -> Column:
    joined_names = lower(
        array_join(regexp_extract_all(text, lit(_PERSON_PATTERN), 0), " ")
    )
    words = regexp_extract_all(joined_names, lit(r"[\p{L}\p{M}]{2,}"), 0)
    return array_except(words, lit([title.lower() for title in TITLES]))


def _classify_mention(match: Column, person_names: Column) -> Column:
    def build_mention(kind: str | None, pattern: str) -> Column:
        groups = enumerate(("lead", "core", "tail"), 1)
        fields = [
            regexp_extract(match, pattern, group).alias(name) for group, name in groups
        ]
        return struct(lit(kind).cast("string").alias("kind"), *fields)

    def try_parse(spec: EntityPattern) -> Column:
        pattern = f"^({spec.lead})({spec.core})({spec.tail})$"
        is_valid = match.rlike(pattern)
        if spec.kind == "card":
            is_valid &= luhn_remainder(match) == 0
        return when(is_valid, build_mention(spec.kind, pattern))

    core_only_pattern = "^()(.*)()$"
    inflected_pattern = f"^()(.{{2,}}?)({'|'.join(GENDERED_ENDINGS)}|)$"
    is_person_name = array_contains(person_names, lower(match))
    is_given_name = lower(match).isin([name.lower() for name in _ALL_GIVEN_NAMES])
    return coalesce(
        *map(try_parse, ENTITY_PATTERNS),
        when(
            is_person_name & is_given_name,
            build_mention("given_name", core_only_pattern),
        ),
        when(is_person_name, build_mention("family_name", f"(?iu){inflected_pattern}")),
        build_mention(None, core_only_pattern),
    )
