"""Tests for language identification: inference against brute force, and accuracy on held-out texts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from shelfwise.llm import language_id
from tests.llm.texts import COMMON_WORDS, documents, generate_prose
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(120, n, lang), lang)
        for lang in COMMON_WORDS
        for n in range(40)
    ]
    edge_case_rows = [
        (None, None, "en"),
        (1, "", "de"),
        (2, generate_prose(50, 1), None),
        (3, "12 34", "digits"),
        *rows[:1] * 50,
    ]
    return language_id.fit(
        documents(spark, rows + edge_case_rows, "pos", "n"), runs_per_language=100
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 3])
    transitions = rng.random((3, 3))
    potentials = rng.random((6, 3))
    codes = rng.integers(6, size=lengths.sum())
    marginals = np.zeros((len(codes), 3))
    transition_counts = np.zeros((3, 3))
    for positions in filter(len, np.split(np.arange(len(codes)), np.cumsum(lengths))):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        weights = potentials[codes[positions], paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = language_id.forward_backward(
        potentials, codes, lengths, transitions, count_moves=True
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_identifies_language_of_held_out_texts(spark, model):
    examples = [
        (generate_prose(3 + n, 500 + n, lang), lang)
        for lang in COMMON_WORDS
        for n in range(40)
    ]
    predictions = collect_rows(
        model.identify(
            documents(
                spark, [(n, text, "wrong") for n, (text, _) in enumerate(examples)]
            )
        )
    )
    assert model.languages == ["de", "en", "es"]
    assert all(
        lang == examples[n][1] and 0.5 < score <= 1 for n, lang, score, _ in predictions
    )


def test_detects_code_switching_anywhere_in_long_text(spark, model):
    text = f"{generate_prose(20_000, 1)} 42 {generate_prose(30, 2, 'es')} {generate_prose(10_000, 3, 'de')}"
    [(_, lang, score, spans)] = collect_rows(
        model.identify(documents(spark, [(1, text)]))
    )
    assert lang == "en" and score == pytest.approx(2 / 3, abs=0.02)
    assert [tuple(span.values()) for span in spans] == [
        (0, 20_000, "en"),
        (20_000, 30, "es"),
        (20_030, 10_000, "de"),
    ]


def test_fit_is_robust_to_large_mislabeled_document(spark):
    rows = [
        (n, generate_prose(120, n, lang), lang)
        for lang in COMMON_WORDS
        for n in range(40)
    ]
    model = language_id.fit(
        documents(spark, [*rows, (99, generate_prose(60_000, 99, "es"), "de")])
    )
    examples = [
        (generate_prose(20, 500 + n, lang), lang)
        for lang in COMMON_WORDS
        for n in range(10)
    ]
    predictions = collect_rows(
        model.identify(
            documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
        )
    )
    assert all(lang == examples[n][1] for n, lang, _, _ in predictions)


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + 3 😀 ́"), *[(None, "der die und")] * 2]
    result_df = model.identify(documents(spark, rows, "score", "lang_pred", "spans"))
    assert_rows_equal(
        result_df.select("doc_id", "lang_pred"),
        [(1, "und"), (2, "und"), (3, "und"), (None, "de"), (None, "de")],
    )
    assert (
        collect_rows(model.identify(documents(spark, [(1, "日本語")])))[0][1]
        in model.languages
    )
    assert collect_rows(model.identify(documents(spark, []))) == []


def test_empty_training_set_predicts_undetermined(spark):
    result_df = language_id.fit(documents(spark, [])).identify(
        documents(spark, [(1, "words")])
    )
    assert_rows_equal(result_df.drop("spans"), [(1, "und", 0.0)])
