"""Tests for language identification: proportions on synthetic languages and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from idlewatt.llm import language, queries
from idlewatt.llm.language import (
    fit_languages,
    identify_languages,
    infer_mixture,
    filter_known_languages,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    BLANK_TEXTS,
    SYLLABLES,
    add_conflicting_columns,
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    table,
)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(300, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return fit_languages(
        make_labelled_df(
            spark, [*rows, (None, "aa"), ("12", "dd"), (generate_text(9), None)]
        )
    )


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_recovers_language_proportions_without_truncating_long_texts(spark, model):
    mixtures = [{"bb": 80}, {"aa": 70, "cc": 30}, {"cc": 20, "aa": 50, "bb": 30}]
    mixtures.append({"aa": 60_000, "bb": 90_000})
    texts = [
        "\n".join(generate_text(n, "new", lang) for lang, n in word_counts.items())
        for word_counts in mixtures
    ]
    for row, word_counts in zip(
        collect_sorted_by_doc_id(identify_languages(documents(spark, texts), model)),
        mixtures,
    ):
        proportions = {
            lang: n / sum(word_counts.values()) for lang, n in word_counts.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.01)
        assert row.lang_pred == max(word_counts, key=word_counts.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.01)


def test_penalty_controls_whether_one_foreign_word_adds_a_language(spark, model):
    docs = documents(spark, [f"{generate_text(100, 'new')} schungberg"])
    assert len(identify_languages(docs, model).first().languages) == 1
    assert len(identify_languages(docs, model, penalty=0).first().languages) == 2


def test_proportions_match_maximum_likelihood_grid_search():
    rng = np.random.default_rng(3)
    likelihood = rng.random((50, 2)) ** 6 + 1e-4
    counts = rng.integers(1, 9, 50).astype(float)
    selected, proportions = infer_mixture(likelihood, counts, first=0, penalty=1)
    grid = np.linspace(0, 1, 2001)
    expected = grid[np.argmax(counts @ np.log(likelihood @ np.stack([grid, 1 - grid])))]
    assert selected == [0, 1] and proportions[0] == pytest.approx(expected, abs=2e-3)


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate([*BLANK_TEXTS, "12 !? ́"]),
        *[(7, "kalomi schungberg")] * 2,
        (None, "你好世界"),
    ]
    result = collect_sorted_by_doc_id(
        identify_languages(
            add_conflicting_columns(table(spark, rows), "SCORE", "lang"), model
        )
    )
    assert [(row.lang_pred, row.score, row.languages) for row in result[:4]] == [
        ("und", 0, [])
    ] * 4
    assert [(row.lang_pred, round(row.score, 6)) for row in result[4:6]] == [
        ("aa", 0.5)
    ] * 2
    assert result[6].lang_pred in model.languages and result[6].score == 0
    assert (
        {row["odd.na`me"] for row in result} == {row.lang for row in result} == {"mine"}
    )


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    texts = [
        generate_text(30),
        f"{generate_text(30)} {generate_text(30, 0, 'bb')}",
        None,
        "404",
        "你好 世界",
    ]
    docs = add_conflicting_columns(documents(spark, texts), "score")
    assert collect_sorted(filter_known_languages(docs, model)) == collect_sorted(
        docs.filter("doc_id < 2")
    )


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = fit_languages(make_labelled_df(spark, []))
    docs = documents(spark, ["word", "1"])
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert collect_sorted(filter_known_languages(docs, empty_model)) == [(0, "word")]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(make_labelled_df(spark, [("a", "aa"), ("b", "bb")]))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth = queries.read_table(spark, sample_dir, "documents")
    held_out = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    count, accuracy = held_out.agg(
        F.count("*"), expr("avg(int(lang = lang_pred))")
    ).first()
    assert count > 200 and accuracy >= 0.99
