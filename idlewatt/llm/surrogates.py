"""Replacing personal data by keyed surrogates, with built-in functions only.

An entity is known by an HMAC of its kind and canonical value, and its surrogate is drawn from that
HMAC and the number of an attempt. A first pass over the texts finds the entities whose first
attempt collides. Only those few travel back to their documents, so the second pass needs no table
of all entities, and neither pass stores an original value.
"""

from __future__ import annotations

import hashlib
import hmac
import json
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    from_json,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    overlay,
    pmod,
    regexp_extract_all,
    repeat,
    right,
    sha2,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from idlewatt.llm.entities import (
    ALPHANUMERIC,
    canonicalise_mention,
    iban_check_digits,
    luhn_remainder,
    with_mentions,
)
from idlewatt.llm.frames import (
    MAX_BROADCAST_ROWS,
    let,
    text_column,
    temp_column_name,
    with_struct_fields,
)
from idlewatt.llm.names import GIVEN_NAMES
from idlewatt.session import materialize

# A character is replaced by one from the first alphabet whose pattern it matches. Vowels stay
# vowels, so that names can be pronounced.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αεηιουωάέήίόύώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    ("[աեէըիոօ]", "աեիո"),
    (r"\p{IsArmenian}", "բգդզթլկհմնպսվտր"),
    (r"\p{IsHebrew}", "אבגדהוזחטילסעקרשת"),
    (r"\p{IsArabic}", "ابتجحدرزسعفقكلمنهوي"),
    (r"\p{IsDevanagari}", "कखगचजतदनपबमयरलवसह"),
    (r"\p{IsThai}", "กขคงจชดตทนบปพมยรลวส"),
    (r"\p{IsHangul}", "김이박최정강조윤장임한오서신권"),
    (r"\p{IsHiragana}", "あいうかきこさしたちなのはひまみやゆらり"),
    (r"\p{IsKatakana}", "アイウカキコサシタチナノハヒマミヤユラリ"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林"),
    (".", "bcdfghjklmnprstvwz"),
)
# In keys and addresses, hexadecimal stays hexadecimal.
CODE_ALPHABETS = (
    (r"\d", "0123456789"),
    ("[a-f]", "abcdef"),
    (".", "ghijklmnopqrstuvwxyz"),
)
# After this many collisions a format is taken to be crowded, and a surrogate gains a character.
ATTEMPTS_PER_LENGTH = 4


def replace_personal_data(docs: DataFrame, key: str, report: bool = True) -> DataFrame:
    """Rewrite ``text``. With ``report``, add ``n_entities`` and ``entities`` (kind, surrogate).

    E-mail, IP and street addresses, phone, card, bank account and social security numbers, secrets
    and names of people are replaced by others of the same kind, script, case and layout; a script
    that ``ALPHABETS`` lacks becomes Latin. Cards keep their first digit and accounts their country,
    and both get valid check digits. Given names are permuted among those of their gender and
    script, and family names keep an ending that shows gender.

    Throughout ``docs``, all mentions of an entity get one surrogate, each in its own format, and
    different entities get different ones. Apart from given names, no surrogate is a value that
    ``docs`` contains. If two entities draw the same one, the smaller HMAC keeps it. The same
    ``key`` and documents give the same result. The key can be read from query plans.

    A null text stays null, and a text without personal data is unchanged; both have no entities.
    Texts are rewritten to their end. Repeated rows stay repeated, other columns may be null,
    columns with the result's names are replaced, and no rows give no rows.
    """
    if not key:
        raise ValueError("key must not be empty")
    secret = hashlib.sha256(key.encode()).digest()
    document = xxhash64("doc_id", text_column())
    mentions = materialize(
        docs.select(document.alias("document"), inline(_collision_candidates(secret)))
    )
    redrawn = materialize(
        mentions.join(_resolve_collisions(mentions, secret), "entity").drop(
            "kind", "shape"
        )
    )

    owner = temp_column_name()
    attempts = temp_column_name()
    by_document = redrawn.groupBy(col("document").alias(owner)).agg(
        map_from_entries(collect_set(struct("entity", "attempt"))).alias(attempts)
    )
    strategy = "broadcast" if redrawn.count() <= MAX_BROADCAST_ROWS else "merge"
    joined = docs.join(by_document.hint(strategy), document == col(owner), "left")
    rewritten = _replace_mentions(col(attempts), secret)
    result = (
        with_struct_fields(joined, rewritten)
        if report
        else joined.withColumn("text", rewritten.text)
    )
    return result.drop(owner, attempts)


def _collision_candidates(secret: bytes) -> Column:
    """A text's entities that could collide. ``shape`` is a made-up value of the same format."""

    def describe(mention: Column) -> Column:
        value = canonicalise_mention(mention)
        return struct(
            _entity_hmac(mention.kind, value, secret).alias("entity"),
            mention.kind.alias("kind"),
            _generate_surrogate(mention.kind, value, lit(b""), lit(0)).alias("shape"),
        )

    def drawn(mentions: Column, gaps: Column) -> Column:
        return transform(
            F.filter(mentions, lambda one: one.kind != "given_name"), describe
        )

    return with_mentions(text_column(), drawn)


def _resolve_collisions(mentions: DataFrame, secret: bytes) -> DataFrame:
    """The ``attempt`` that gives each ``entity`` a free surrogate, where that is not the first."""
    pending = materialize(mentions.select("entity", "kind", "shape").distinct())
    originals = pending.selectExpr("entity AS claim")
    settled = []
    for attempt in count():
        surrogate = _generate_surrogate(
            col("kind"), col("shape"), col("entity"), lit(attempt)
        )
        claim = _entity_hmac(col("kind"), surrogate, secret)
        claims = materialize(
            pending.select("entity", "kind", "shape", claim.alias("claim"))
        )
        taken = reduce(
            DataFrame.union, [won.select("claim") for won in settled], originals
        )
        free = claims.join(taken.join(claims, "claim", "semi"), "claim", "anti")
        winners = free.groupBy("claim").agg(F.min("entity").alias("entity"))
        settled.append(materialize(winners).withColumn("attempt", lit(attempt)))
        if settled[-1].count() == claims.count():
            return reduce(DataFrame.union, settled).filter("attempt > 0").drop("claim")
        pending = claims.join(settled[-1], "entity", "anti")


def _replace_mentions(attempts: Column, secret: bytes) -> Column:
    given_names = from_json(
        lit(json.dumps(_given_name_cycle(secret))), "map<string, string>"
    )

    def surrogate(mention: Column) -> Column:
        value = canonicalise_mention(mention)

        def drawn(entity: Column) -> Column:
            attempt = coalesce(try_element_at(attempts, entity), lit(0))
            return _generate_surrogate(mention.kind, value, entity, attempt)

        bare = when(mention.kind == "given_name", try_element_at(given_names, value))
        bare = bare.otherwise(let(_entity_hmac(mention.kind, value, secret), drawn))
        core = when(mention.kind.isNull(), mention.core).otherwise(
            let(bare, lambda new: _apply_mention_format(new, mention))
        )
        written = concat(mention.lead, core, mention.tail)
        return struct(mention.kind.alias("kind"), written.alias("surrogate"))

    def outcome(text: Column, entities: Column) -> Column:
        size = F.size(entities).cast("long")
        return struct(
            text.alias("text"), size.alias("n_entities"), entities.alias("entities")
        )

    def spliced(mentions: Column, gaps: Column) -> Column:
        def joined(written: Column) -> Column:
            pieces = zip_with(
                gaps, written.surrogate, lambda gap, new: concat_ws("", gap, new)
            )
            entities = F.filter(written, lambda one: one.kind.isNotNull())
            return outcome(array_join(pieces, ""), entities)

        return let(transform(mentions, surrogate), joined)

    none = array().cast("array<struct<kind: string, surrogate: string>>")
    return coalesce(
        with_mentions(text_column(), spliced), outcome(col("text").cast("string"), none)
    )


def _entity_hmac(kind: Column, value: Column, secret: bytes) -> Column:
    """The first 128 bits of the HMAC-SHA-256 of an entity."""
    digest = concat_ws(":", kind, value).cast("binary")
    for pad in (0x36, 0x5C):
        padded_key = bytes(byte ^ pad for byte in secret.ljust(64, b"\0"))
        digest = unhex(sha2(concat(lit(padded_key), digest), 256))
    return substring(digest, 1, 16)


def _generate_surrogate(
    kind: Column, shape: Column, entity: Column, attempt: Column
) -> Column:
    """A canonical surrogate. It depends on ``shape`` only through what a surrogate preserves."""

    def lot(place: Column | int, choices: Column | int) -> Column:
        return pmod(xxhash64(entity, attempt, lit(place)), lit(choices))

    def alphabet_of(
        character: Column, alphabets: tuple[tuple[str, str], ...]
    ) -> Column:
        return coalesce(
            *(when(character.rlike(fits), letters) for fits, letters in alphabets)
        )

    def other_character(character: Column, place: Column) -> Column:
        alphabet = when(
            kind.isin("secret", "ipv6"), alphabet_of(character, CODE_ALPHABETS)
        )
        return let(
            alphabet.otherwise(alphabet_of(character, ALPHABETS)),
            lambda letters: substring(
                letters, lot(place, length(letters)).cast("int") + 1, 1
            ),
        )

    def other_octet(octet: Column, place: Column) -> Column:
        lowest = F.pow(10, length(octet) - 1).cast("long")
        return lowest + lot(place, when(lowest == 100, 224 - 100).otherwise(9 * lowest))

    def well_formed(drawn: Column) -> Column:
        card = concat(substring(shape, 1, 1), substring(drawn, 3, length(drawn)))
        check_digit = (10 - luhn_remainder(concat(card, lit("0")))) % 10
        leading = (
            when(shape.startswith("0"), 0).otherwise(2 + lot(-1, 7)).cast("string")
        )
        country = substring(shape, 1, 2)
        account = substring(drawn, 5, length(drawn))
        return (
            when(kind == "card", concat(card, check_digit.cast("string")))
            .when(
                kind == "iban",
                concat(country, iban_check_digits(country, account), account),
            )
            .when(kind.isin("phone", "ssn", "street"), overlay(drawn, leading, 1))
            .otherwise(drawn)
        )

    last = right(concat(lit("0"), shape), lit(1))
    grown = concat(shape, repeat(last, (attempt / ATTEMPTS_PER_LENGTH).cast("int")))
    octets = transform(split(grown, r"\."), other_octet).cast("array<string>")
    characters = array_join(transform(_alphanumeric_chars(grown), other_character), "")
    return when(kind == "ipv4", array_join(octets, ".")).otherwise(
        let(characters, well_formed)
    )


def _apply_mention_format(surrogate: Column, mention: Column) -> Column:
    """Give a canonical surrogate the case and the separators of the mention that it replaces."""
    core = mention.core
    shouted = core == upper(core)

    def cased(old: Column, new: Column) -> Column:
        return when(coalesce(old != lower(old), shouted), upper(new)).otherwise(new)

    characters = zip_with(
        _alphanumeric_chars(core), _alphanumeric_chars(surrogate), cased
    )
    pieces = zip_with(
        split(core, ALPHANUMERIC), characters, lambda a, b: concat_ws("", a, b)
    )
    return when(mention.kind == "ipv4", surrogate).otherwise(array_join(pieces, ""))


def _alphanumeric_chars(value: Column) -> Column:
    return regexp_extract_all(value, lit(ALPHANUMERIC), 0)


def _given_name_cycle(secret: bytes) -> dict[str, str]:
    """Each name's successor in a keyed order of its group. No name gets itself or shares one."""
    successors = {}
    for names in GIVEN_NAMES.values():
        order = sorted(
            map(str.lower, names),
            key=lambda n: hmac.digest(secret, n.encode(), "sha256"),
        )
        successors.update(zip(order, [*order[1:], order[0]]))
    return successors
