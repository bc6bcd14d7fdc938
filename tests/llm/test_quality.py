"""Test the linear-chain CRF against brute-force enumeration and quality scores on held-out data."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from idlewatt.llm import quality, queries
from idlewatt.llm.crf import LinearChainCRF, fit_field
from idlewatt.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    BLANK_TEXTS,
    add_conflicting_columns,
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    table,
    generate_words,
)

RNG = np.random.default_rng(5)
FEATURES = RNG.normal(size=(8, 3))
PARAMETERS = RNG.normal(size=7)
STARTS = np.array([1, 0, 0, 0, 1, 1, 0, 0], bool)
LABELS = np.array([1, 1, 0, 1, 0, 0, 0, 1])


def make_chain_field(parameters):
    return LinearChainCRF(parameters[:3], parameters[3:].reshape(2, 2))


def good_line(seed):
    return generate_text(12 + seed % 20, seed).capitalize() + "."


def bad_line(seed):
    # Synthetic text that is intentionally low quality.
    return "!! ".join(generate_words(12 + seed % 20, seed)).upper()


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training(spark):
    line_factories = (bad_line, good_line)
    texts = [
        "\n".join(line_factories[n % 2](9 * n + i) for i in range(1 + n % 5))
        for n in range(200)
    ]
    labels = [
        *((n, n % 2) for n in range(203)),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
    ]
    return documents(spark, [*texts, *BLANK_TEXTS]), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def field(training):
    docs, labels = training
    return fit_quality_model(
        add_conflicting_columns(docs, "label", "lines"),
        add_conflicting_columns(labels, "text"),
    )


def test_marginals_and_loss_match_brute_force():
    crf = make_chain_field(PARAMETERS)
    label_sequences = np.array(list(product((0, 1), repeat=8)))
    transition_scores = [
        [crf.transitions[pair] for pair in pairwise(labels)]
        for labels in label_sequences
    ]
    potentials = np.exp(
        label_sequences @ FEATURES @ crf.weights
        + np.array(transition_scores) @ ~STARTS[1:]
    )
    probabilities = potentials / potentials.sum()
    assert crf.marginals(FEATURES, STARTS) == pytest.approx(
        probabilities @ label_sequences
    )
    (likelihood,) = probabilities[(label_sequences == LABELS).all(axis=1)]
    assert crf.loss(FEATURES, STARTS, LABELS)[0] == pytest.approx(-np.log(likelihood))


def test_gradient_matches_finite_differences_and_is_zero_at_optimum():
    def loss(parameters):
        return make_chain_field(parameters).loss(FEATURES, STARTS, LABELS)

    numerical_gradient = [
        (loss(PARAMETERS + h)[0] - loss(PARAMETERS - h)[0]) / 2e-6
        for h in np.eye(7) * 1e-6
    ]
    assert loss(PARAMETERS)[1] == pytest.approx(numerical_gradient, abs=1e-6)
    crf = fit_field(FEATURES, STARTS, LABELS, ridge=1.0)
    fitted_parameters = np.concatenate([crf.weights, crf.transitions.ravel()])
    assert loss(fitted_parameters)[1] + fitted_parameters == pytest.approx(
        np.zeros(7), abs=0.01
    )


def test_score_is_weighted_by_line_length(spark, field):
    lines = [*map(good_line, range(3)), *map(bad_line, range(10, 13))]
    row = score_quality(documents(spark, ["\n\n".join(lines)]), field).first()
    assert min(row.line_scores[:2]) > 0.9 and max(row.line_scores[-2:]) < 0.1
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[*map(len, lines)])
    )


def test_line_score_depends_on_adjacent_lines_but_not_other_documents(spark, field):
    ambiguous_line = "Kalo MINE! suta"
    texts = [
        f"{make_line(1)}\n{ambiguous_line}\n{make_line(2)}"
        for make_line in (good_line, bad_line)
    ]
    docs = (
        documents(spark, [*texts, ambiguous_line, texts[0], ambiguous_line])
        .coalesce(1)
        .orderBy("doc_id")
    )
    good_context, bad_context, isolated, _, isolated_copy = collect_sorted_by_doc_id(
        score_quality(docs, field)
    )
    assert good_context.line_scores[1] > isolated.score > bad_context.line_scores[1]
    assert isolated.score == pytest.approx(isolated_copy.score)


def test_handles_edge_case_rows(spark, field):
    long_text = "\n".join([*map(good_line, range(2000)), *map(bad_line, range(8000))])
    docs = add_conflicting_columns(
        table(spark, [*enumerate(BLANK_TEXTS), (None, long_text), (None, long_text)]),
        "score",
    )
    *blank_rows, first, second = collect_sorted_by_doc_id(score_quality(docs, field))
    assert [(row.score, row.n_lines, row.line_scores) for row in blank_rows] == [
        (0, 0, [])
    ] * 3
    assert first.n_lines == second.n_lines == 10_000 and 0.1 < first.score < 0.2
    assert score_quality(documents(spark, []), field).isEmpty()
    assert score_quality(documents(spark, [None]), field).first().score == 0


def test_model_trained_without_labels_returns_neutral_score(spark):
    docs = documents(spark, [good_line(1)])
    assert (
        score_quality(docs, fit_quality_model(docs, make_labels_df(spark, [])))
        .first()
        .score
        == 0.5
    )


def test_training_sample_size_is_bounded(training, monkeypatch):
    monkeypatch.setattr(quality, "fit_field", lambda features, *_: len(features))
    assert 8 <= fit_quality_model(*training, max_documents=10, max_lines=2) <= 20


def test_training_documents_are_not_truncated(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_field", lambda features, *_: len(features))
    docs = documents(
        spark, ["\n".join(map(good_line, range(n))) for n in (250, 7, 400, 30)]
    )
    labels = make_labels_df(spark, [(n, 1) for n in range(4)])
    assert fit_quality_model(docs, labels) == 687
    assert fit_quality_model(docs, labels, max_documents=4, max_lines=10) == 37


def test_recall_on_held_out_documents(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    held_out = (
        queries.document_quality(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    recall = dict(
        held_out.groupBy("quality").agg(expr("avg(int(predicted = quality))")).collect()
    )
    assert recall[0] >= 0.9 and recall[1] >= 0.97
