"""Tests for benchmark decontamination. The questions are synthetic, not from any real benchmark."""

import re

import pyarrow as pa
import pytest

from idlewatt.llm import decontamination, queries
from idlewatt.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from idlewatt.llm.templates import SlotType, canonicalise
from tests.builders import collect_sorted
from tests.llm.corpus import (
    BLANK_TEXTS,
    add_conflicting_columns,
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    table,
)

QUESTION_TEMPLATE = (
    "{a} buys {n} {unit} of rice and gives {m} {unit} to {b}. Then {c} sells {k} {other} of {own} "
    "rice back to {d}. How much of the {j} {unit} does {e} still have?"
)
ORIGINAL_VALUES = {
    "a": "Mary",
    "b": "John",
    "c": "John",
    "d": "Mary",
    "e": "Mary",
    "own": "his",
}
ORIGINAL_VALUES |= {
    "n": "12",
    "j": "12",
    "m": "5",
    "k": "2",
    "unit": "kg",
    "other": "kg",
}
CONSISTENT_SUBSTITUTIONS = {
    "a": "Zofka",
    "b": "Priya",
    "c": "Priya",
    "d": "Zofka",
    "e": "Zofka",
    "own": "her",
}
CONSISTENT_SUBSTITUTIONS |= {
    "n": "1,200",
    "j": "1,200",
    "m": "7.5",
    "k": "three",
    "unit": "lbs",
    "other": "lbs",
}
INCONSISTENT_SUBSTITUTIONS = CONSISTENT_SUBSTITUTIONS | {
    "a": "Jane",
    "c": "Omar",
    "d": "Luis",
    "e": "Emma",
    "j": "9",
    "other": "cups",
}

ITEM = QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)
PASSAGE = generate_text(40, "item")
SHORT = "name the seventh ocean now"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ITEM),
        (7, ITEM),
        (2, PASSAGE),
        (None, SHORT),
        (4, "too short"),
        (5, None),
        (6, ""),
    ]
    return add_conflicting_columns(table(spark, items, "item_id"), "hash", "doc_id")


def test_numbers_names_and_units_become_slots():
    texts = [
        "Today Zofka paid $1,200.50 for 3kg. Zofka said so, in m",
        "",
        "m 4.",
        "5 你好",
    ]
    tokens = canonicalise(pa.array(texts))
    symbols = {
        SlotType.NONE: "-",
        SlotType.NUMBER: "9",
        SlotType.NAME: "N",
        SlotType.UNIT: "u",
    }
    assert "".join(map(symbols.get, tokens.slots)) == "-N-u9-9uN----" + "-9" + "9--"
    assert tokens.bounds.tolist() == [0, 13, 13, 15, 18]


@pytest.mark.parametrize("filter_bits", [64, decontamination.MAX_FILTER_BITS])
def test_detects_copies_and_consistent_variants(
    spark, benchmark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    texts = [
        f"{generate_text(50)}\n{ITEM} {generate_text(50, 1)}",
        ITEM.upper().replace(" ", " | "),
        f"{generate_text(50)}. {QUESTION_TEMPLATE.format(**CONSISTENT_SUBSTITUTIONS)}",
        f"{generate_text(60_000)} {PASSAGE}",
        " ".join(PASSAGE.split()[10:30]),
        f"Please {SHORT}!",
        QUESTION_TEMPLATE.format(**INCONSISTENT_SUBSTITUTIONS),
        " ".join(PASSAGE.split()[:9]),
        "far too short",
        " ".join(map(str, range(100))),
    ]
    leaks = find_leaks(documents(spark, texts), benchmark).drop("matched_tokens")
    assert collect_sorted(leaks) == [
        (0, 1, 1, False),
        (1, 1, 1, False),
        (2, 1, 1, True),
        (3, 2, 1, False),
        (4, 2, 0.5, False),
        (5, None, 1, False),
    ]


def test_inconsistent_variant_matches_when_consistency_check_is_disabled(
    spark, benchmark
):
    docs = documents(spark, [QUESTION_TEMPLATE.format(**INCONSISTENT_SUBSTITUTIONS)])
    assert find_leaks(docs, benchmark, min_consistency=0).first().coverage == 1


def test_multiword_value_fills_one_slot(spark):
    multiword = (
        CONSISTENT_SUBSTITUTIONS
        | dict.fromkeys("ade", "Anna Maria Novak")
        | dict.fromkeys("bc", "Omar Haddad")
    )
    multiword |= dict.fromkeys("nj", "two hundred forty") | {
        "m": "twenty-five",
        "k": "3 dozen",
    }
    inconsistent = multiword | {
        "c": "Omar Okafor",
        "d": "Anna Novak",
        "j": "forty two hundred",
    }
    texts = [
        ITEM,
        QUESTION_TEMPLATE.format(**multiword),
        QUESTION_TEMPLATE.format(**inconsistent),
    ]
    leaks = find_leaks(
        documents(spark, texts), table(spark, enumerate(texts[:2]), "item_id")
    )
    assert collect_sorted(leaks.select("doc_id", "item_id", "reparameterised")) == [
        (0, 0, False),
        (0, 1, True),
        (1, 0, True),
        (1, 1, False),
        # The inconsistent text is not a variant of either item, but copies most of item 1 verbatim.
        (2, 1, False),
    ]


def test_slot_dense_spans_match_next_to_an_anchor(spark):
    item = "Mary has 12 kg, John has 5 kg and Tom has 3 kg. How many in all?"
    variant = "Priya has 40 lbs, Omar has 9 lbs and Luis has 7 lbs. How many in all?"
    rows = [
        (0, variant),
        (None, f"Set by Anna Maria Novak. {generate_text(30)}. {variant}"),
        (2, "Priya has 9 cups, Priya has 9 miles and Luis has 7 lbs. How many in all?"),
        (3, variant.removesuffix("How many in all?")),
        (4, variant.replace("How", f"{generate_text(9)}. How")),
    ]
    leaks = find_leaks(table(spark, rows), table(spark, [(1, item)], "item_id"))
    assert [tuple(row) for row in collect_sorted_by_doc_id(leaks)] == [
        (0, 1, 17, 1, True),
        (None, 1, 17, 1, True),
    ]


def test_literal_tokens_anchor_slot_dense_span_across_an_edit(spark):
    item = f"{generate_text(8)} first 1 kg 2 kg 3 kg 4 kg"
    text = f"Set by Anna Maria Novak. {generate_text(8)} next 5 lbs 6 lbs 7 lbs 8 lbs"
    leaks = find_leaks(documents(spark, [text]), table(spark, [(1, item)], "item_id"))
    assert collect_sorted(leaks.select("matched_tokens", "reparameterised")) == [
        (16, True)
    ]


def test_variant_of_slot_dense_item_requires_full_match_and_literal_token(spark):
    items = ["Add 12 kg, 5 kg, 8 kg and 3 kg.", "1 2 3 4 5 6 7 8 20 30 40 50 60 70"]
    texts = [
        "Add 40 lbs, 9 lbs, 2 lbs and 7 lbs.",
        "Add 40 lbs, 9 lbs, 2 lbs and stir well.",
        " ".join(map(str, range(100))),
        items[1],
    ]
    leaks = find_leaks(
        documents(spark, texts), table(spark, enumerate(items), "item_id")
    )
    assert collect_sorted(leaks.drop("matched_tokens")) == [
        (0, 0, 1, True),
        (3, 1, 1, False),
    ]


def test_headings_lists_and_sentences_are_not_merged_into_values():
    texts = [
        "by Mary Jones. Tom",
        "Tom",
        "see Some Very Long Loud Heading",
        "1 2 twenty",
        "five",
    ]
    continuation_flags = canonicalise(pa.array(texts)).continues
    merged = [
        word
        for word, flag in zip(" ".join(texts).split(), continuation_flags, strict=True)
        if flag
    ]
    assert merged == ["Jones.", "twenty"]


def test_detects_short_items_when_minimum_length_is_lowered(spark, benchmark):
    docs = documents(spark, ["far too short", "too long"])
    assert collect_sorted(
        find_leaks(docs, benchmark, shortest_item=1).select("doc_id", "item_id")
    ) == [(0, 4)]


def test_windows_do_not_cross_document_boundaries(spark, benchmark):
    chunks = [" ".join(PASSAGE.split()[start : start + 5]) for start in range(0, 40, 5)]
    assert find_leaks(
        documents(spark, chunks).coalesce(1).orderBy("doc_id"), benchmark
    ).isEmpty()


def test_handles_edge_case_rows(spark, benchmark):
    rows = [
        *enumerate(BLANK_TEXTS),
        (0, None),
        (8, ITEM),
        (8, ITEM),
        (None, f"{ITEM} {PASSAGE}"),
    ]
    docs = add_conflicting_columns(table(spark, rows), "contaminated", "leaky")
    report = collect_sorted_by_doc_id(contamination_report(docs, benchmark))
    assert [row[1:] for row in report[:4]] == [(False, 0, 0, False)] * 4
    assert [row[1:] for row in report[4:]] == [(True, 1, 1, False)] * 2 + [
        (True, 2, 1, False)
    ]
    assert collect_sorted(drop_contaminated(docs, benchmark)) == collect_sorted(
        docs.filter("doc_id < 8")
    )


def test_empty_tables_have_no_leaks(spark, benchmark):
    assert find_leaks(documents(spark, []), benchmark).isEmpty()
    assert find_leaks(documents(spark, [ITEM]), table(spark, [], "item_id")).isEmpty()


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def load_normalised_texts(table_name):
        rows = queries.read_table(spark, sample_dir, table_name).collect()
        return {
            row[0]: " {} ".format(" ".join(re.findall(r"\w+", row.text.lower())))
            for row in rows
        }

    items = load_normalised_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in load_normalised_texts("documents").items()
        if any(item in text for item in items)
    }
    report = queries.benchmark_contamination(spark, sample_dir).collect()
    assert (
        expected_ids
        and {row.doc_id for row in report if row.coverage == 1} == expected_ids
    )
    assert sum(row.contaminated for row in report) <= 1.1 * len(expected_ids)
