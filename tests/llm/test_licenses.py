"""Tests for license detection, validated against a brute-force comparison with every template."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from idlewatt.llm import license_templates, queries
from idlewatt.llm.license_templates import TEMPLATES
from idlewatt.llm.licenses import scan_licenses
from tests.llm.corpus import (
    BLANK_TEXTS,
    add_conflicting_columns,
    documents,
    collect_sorted_by_doc_id,
    get_executed_plan,
    generate_text,
    table,
)


def run_license_scan(spark, texts, **options):
    return collect_sorted_by_doc_id(scan_licenses(documents(spark, texts), **options))


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("https:", "http:")))
    )


def test_detects_every_template_embedded_in_a_source_comment(spark):
    def make_source_file(template):
        comment = textwrap.indent(
            textwrap.fill(template, 76, break_on_hyphens=False), " * "
        )
        return f"{generate_text(40)}\n/* Copyright 2020 Nobody\n *\n{comment}\n */\n{generate_text(40, 1)}"

    results = run_license_scan(
        spark, [make_source_file(template) for _, template in TEMPLATES]
    )
    assert [row.license for row in results] == [
        license_id for license_id, _ in TEMPLATES
    ]
    assert min(row.dice for row in results) > 0.9


def test_length_filter_has_no_false_negatives(spark):
    rng, texts = random.Random(2), []
    for _, template in TEMPLATES * 2:
        tokens = re.findall(r"\w+", template.replace("https", "http"))
        tokens = tokens[: max(2, int(len(tokens) * rng.uniform(0.5, 1.3)))]
        texts.append(
            " ".join(tokens + [f"x{n}" for n in range(rng.randrange(len(tokens)))])
        )

    def compute_best_dice(text):
        text_bigrams = bigrams(text)
        template_bigrams = (bigrams(template) for _, template in TEMPLATES)
        best = max(
            2 * len(text_bigrams & candidate) / (len(text_bigrams) + len(candidate))
            for candidate in template_bigrams
        )
        return best if best >= 0.75 else 0

    expected = list(map(compute_best_dice, texts))
    assert 20 < expected.count(0) < len(texts) - 20
    assert [row.dice for row in run_license_scan(spark, texts)] == pytest.approx(
        expected
    )


def test_prefers_full_text_over_notice_and_lists_all_matches(spark):
    text = f"All rights reserved.\n{license_templates.ISC}\nRELEASED UNDER THE MIT LICENCE!"
    (row,) = run_license_scan(spark, [text])
    assert (row.license, row.licenses) == (
        "ISC",
        ["ISC", "LicenseRef-Proprietary", "MIT"],
    )


def test_detects_all_concatenated_licenses(spark):
    templates_by_id = dict(reversed(TEMPLATES))
    licenses_per_file = [
        ["MIT", "BSD-3-Clause"],
        ["MIT", "ISC", "BSD-3-Clause"],
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["GPL-2.0", "LGPL-3.0", "Apache-2.0", "MPL-2.0"],
        ["BSD-3-Clause", "ISC"] * 5,
    ]
    texts = [
        "\nThird party\n".join(map(templates_by_id.get, ids))
        for ids in licenses_per_file
    ]
    results = run_license_scan(
        spark, [*texts, *(" ".join(text.split()) for text in texts)]
    )
    assert [row.licenses for row in results] == [
        sorted(set(ids)) for ids in licenses_per_file
    ] * 2
    assert min(row.dice for row in results) > 0.95


def test_detects_license_with_adjacent_or_embedded_notice(spark):
    def embed_in_mit_license(notice):
        return license_templates.MIT.replace(
            "THE SOFTWARE IS", f"{notice}\nTHE SOFTWARE IS"
        )

    wrapped_notice = (
        "Licensed under a Creative\nCommons Attribution 4.0\nInternational License."
    )
    texts = [
        license_templates.MIT + wrapped_notice,
        embed_in_mit_license(wrapped_notice),
        embed_in_mit_license("Pictures licensed under CC BY 4.0."),
    ]
    results = [(row.license, row.licenses) for row in run_license_scan(spark, texts)]
    assert results == [("MIT", ["CC-BY-4.0", "MIT"])] * 3


def test_scans_long_passage_without_truncation(spark):
    text = (
        "All rights reserved.\n" * 5000 + license_templates.MIT + license_templates.ISC
    )
    assert run_license_scan(spark, [text])[0].licenses == [
        "ISC",
        "LicenseRef-Proprietary",
        "MIT",
    ]


def test_breaks_ties_alphabetically_by_license_id(spark):
    templates = [("B", "free for all"), ("A", "Free, for all")]
    assert run_license_scan(spark, ["free for all"], templates=templates)[
        0
    ].licenses == ["A"]


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(100_000)}. Licensed under CC BY-NC 4.0."
    rows = [*enumerate([*BLANK_TEXTS, "of the", "The license of the work is unknown."])]
    docs = add_conflicting_columns(
        table(spark, [*rows, (None, long_text), (None, long_text)]), "license", "Dice"
    )
    results = [
        (row.license, row.dice, row.licenses)
        for row in collect_sorted_by_doc_id(scan_licenses(docs))
    ]
    assert results == [(None, 0, [])] * 5 + [("CC-BY-NC-4.0", 1, ["CC-BY-NC-4.0"])] * 2
    assert run_license_scan(spark, []) == []


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"templates": []}, {"templates": [("A", "a")]}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), **options)


def test_sample_scan_runs_in_jvm_without_shuffle(spark, sample_dir):
    licenses_df = queries.document_licenses(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(licenses_df))
    docs = queries.read_table(spark, sample_dir, "documents")
    expected_ids = {
        row.doc_id for row in docs.filter("text RLIKE '(?i)license|rights'").collect()
    }
    assert (
        expected_ids
        and {row.doc_id for row in licenses_df.collect() if row.license} == expected_ids
    )
