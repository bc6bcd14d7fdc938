"""Normalise texts into templates by replacing numbers, names and units with typed placeholders.

"Mary buys 12 kg of rice" and "Omar Haddad buys twenty-five pounds of rice" both become
``NAME buys NUMBER UNIT of rice``. Each slot retains a hash of the value it replaces.
"""

from __future__ import annotations

from collections.abc import Iterable
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idlewatt.llm import arrays
from idlewatt.llm.arrays import CharClass, Words
from idlewatt.llm.names import GIVEN_NAMES

# English number words and units of measure. Unit words only match directly after a number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_NOUNS = """
    second minute hour day week month year millimeter centimeter meter metre kilometer kilometre
    yard mile gram kilogram ounce pound ton tonne liter litre cup pint gallon acre hectare degree
    watt volt joule calorie cent dollar euro rupee
""".split()
OTHER_UNITS = """
    s sec min h hr mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l mph kph kw mw kwh
    percent yen usd eur
""".split()
UNIT_SIGNS = "$€£¥₹%°"
# Words that are never treated as names, even when capitalised.
FUNCTION_WORDS = (
    "a an and how i if in it of the then there this what when which who why".split()
)
# Substituting a name can change its pronouns, so all of these are normalised to one value.
PRONOUNS = "he she him her his hers himself herself".split()
# Kana and Han are written without spaces, so each character is a separate token.
UNSPACED_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF))
SENTENCE_BREAKS = '.!?:"“\n'
NUMBER_JOINERS = ".,/:"
# Longer runs of names or number words are treated as headings or lists, with one slot per word.
MAX_VALUE_TOKENS = 4

_APART, _LETTER, _DIGIT, _SINGLE = range(4)


class SlotType(IntEnum):
    """The type of a placeholder."""

    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


class SymbolSequences(NamedTuple):
    """Texts encoded as ``symbols`` for matching: word hashes, or placeholders for ``values``.

    Text ``i`` starts at symbol offset ``bounds[i]``, and symbol ``j`` at token offset ``edges[j]``.
    """

    symbols: np.ndarray
    values: np.ndarray
    is_slot: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray


class Tokens(NamedTuple):
    """A batch of tokenised texts, with each token's case-insensitive hash and :class:`SlotType`.

    ``continues`` marks the tokens after the first in a multi-word value such as "twenty five".
    """

    values: np.ndarray
    slots: np.ndarray
    continues: np.ndarray
    bounds: np.ndarray

    def as_written(self) -> SymbolSequences:
        """Return one symbol per token, without placeholders."""
        no_slots = np.zeros(len(self.values), bool)
        edges = np.arange(len(self.values) + 1)
        return SymbolSequences(self.values, self.values, no_slots, self.bounds, edges)

    def as_template(self) -> SymbolSequences:
        """Return symbols with the tokens of each slot value collapsed into one placeholder."""
        edges = np.flatnonzero(np.append(~self.continues, True))
        values = self.values[edges[:-1]]
        slots = self.slots[edges[:-1]]
        continuations = np.flatnonzero(self.continues)
        slot_indices = np.searchsorted(edges, continuations) - 1
        weights = (2 * (continuations - edges[slot_indices]) + 1).astype(np.uint64)
        np.add.at(values, slot_indices, self.values[continuations] * weights)
        is_slot = slots != SlotType.NONE
        bounds = np.searchsorted(edges, self.bounds)
        return SymbolSequences(
            np.where(is_slot, slots, values), values, is_slot, bounds, edges
        )


def canonicalise(texts: pa.Array) -> Tokens:
    """Tokenise texts into words, numbers and unit signs, drop punctuation and assign slot types.

    A capitalised word is a name if it is a known given name, or if it appears capitalised
    mid-sentence in the same text.
    """
    code_points, offsets = arrays.code_points(texts)
    words, starts, is_digits = _tokenise(texts, code_points, offsets)

    def matches_any(terms: Iterable[str]) -> np.ndarray:
        value_set = pa.array(
            [term.lower().encode("utf-32-le") for term in terms], pa.large_binary()
        )
        return pc.is_in(words.distinct, value_set).to_numpy(zero_copy_only=False)[
            words.codes
        ]

    text_ids = arrays.segment_ids(words.bounds)
    is_first = np.diff(text_ids, prepend=-1) > 0
    is_number = is_digits | matches_any(NUMBER_WORDS)
    is_unit_word = matches_any(
        [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *OTHER_UNITS]
    )
    is_unit = matches_any(UNIT_SIGNS) | (
        is_unit_word & np.roll(is_number, 1) & ~is_first
    )

    starts_sentence = np.append(is_first, True)
    starts_sentence[
        np.searchsorted(
            starts, np.flatnonzero(_build_char_mask(SENTENCE_BREAKS)[code_points])
        )
    ] = True
    capitalised = (
        arrays.character_kinds()[code_points[starts]] == CharClass.UPPER
    ) & ~matches_any(FUNCTION_WORDS + PRONOUNS)
    is_confirmed = (~starts_sentence[:-1] | matches_any(sum(GIVEN_NAMES.values(), [])))[
        capitalised
    ]
    text_word_keys = text_ids[capitalised] << 32 | words.codes[capitalised]
    is_name = capitalised.copy()
    is_name[capitalised] = np.isin(text_word_keys, text_word_keys[is_confirmed])

    slots = np.zeros(len(starts), np.uint8)
    slots[is_name], slots[is_unit], slots[is_number] = (
        SlotType.NAME,
        SlotType.UNIT,
        SlotType.NUMBER,
    )
    mergeable = (is_name | is_number) & ~is_digits
    continues = _filter_short_runs(
        mergeable & (slots == np.roll(slots, 1)) & ~starts_sentence[:-1]
    )
    values = np.where(matches_any(PRONOUNS), np.uint64(0), words.hashes())
    return Tokens(values, slots, continues, words.bounds)


def _filter_short_runs(continues: np.ndarray) -> np.ndarray:
    run_ids = np.cumsum(~continues)
    return continues & (np.bincount(run_ids) <= MAX_VALUE_TOKENS)[run_ids]


def _tokenise(
    texts: pa.Array, code_points: np.ndarray, offsets: np.ndarray
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return lower-case UTF-32 tokens, their start offsets and a mask of digit tokens."""
    kinds = _token_kind_table()[code_points]
    is_start = np.zeros(len(code_points) + 1, bool)
    is_start[offsets] = True
    after_digit = np.flatnonzero(kinds[:-2] == _DIGIT) + 1
    infixes = after_digit[
        (kinds[after_digit + 1] == _DIGIT) & ~is_start[after_digit + 1]
    ]
    kinds[
        infixes[
            _build_char_mask(NUMBER_JOINERS)[code_points[infixes]] & ~is_start[infixes]
        ]
    ] = _DIGIT

    in_token = kinds != _APART
    is_start = in_token & (
        is_start[:-1] | (kinds == _SINGLE) | (kinds != np.roll(kinds, 1))
    )
    starts = np.flatnonzero(is_start)
    lowered = arrays.code_points(pc.utf8_lower(texts))[0][in_token]
    tokens = arrays.binary_from_offsets(
        lowered, np.flatnonzero(np.append(is_start[in_token], True))
    )
    return (
        Words.of(tokens, np.searchsorted(starts, offsets)),
        starts,
        kinds[starts] == _DIGIT,
    )


@cache
def _token_kind_table() -> np.ndarray:
    """Build a lookup table from code point to token kind."""
    char_kinds = arrays.character_kinds()
    token_kinds = np.full(len(char_kinds), _APART, np.uint8)
    token_kinds[(char_kinds == CharClass.UPPER) | (char_kinds == CharClass.LOWER)] = (
        _LETTER
    )
    token_kinds[char_kinds == CharClass.DIGIT] = _DIGIT
    token_kinds[_build_char_mask(UNIT_SIGNS)] = _SINGLE
    for low, high in UNSPACED_RANGES:
        token_kinds[low : high + 1] = _SINGLE
    return token_kinds


@cache
def _build_char_mask(characters: str) -> np.ndarray:
    mask = np.zeros(len(arrays.character_kinds()), bool)
    mask[list(map(ord, characters))] = True
    return mask
