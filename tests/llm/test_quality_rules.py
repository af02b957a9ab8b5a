"""Tests for the quality rules, using a brute-force reference and synthetic low-quality texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from shelfwise.llm import quality_rules
from shelfwise.llm.quality_rules import LanguageReference
from tests.llm.texts import (
    COMMON_WORDS,
    ODD_TEXTS,
    documents,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

CLEAN_TEXTS = [
    (generate_prose(50 + 9 * n, n, lang), lang)
    for lang in ("en", "de")
    for n in range(30)
]
SAMPLE_WORDS = generate_prose(300, 99).split()

# Deliberately corrupted texts that should fail the quality rules when labeled as English.
LOW_QUALITY_TEXTS = [
    " ".join(f"{word}###" for word in SAMPLE_WORDS),
    " ".join(SAMPLE_WORDS).upper(),
    " ".join(word for word in SAMPLE_WORDS if word.lower() not in COMMON_WORDS["en"]),
    " ".join(str(n * 7919) for n in range(200)),
    generate_prose(300, 98, "de"),
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def jensen_shannon_distance(counts, reference):
    probabilities = [count / sum(counts) for count in counts]
    pairs = [*zip(probabilities, reference), *zip(reference, probabilities)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (n, text, lang)
        for n, (text, lang) in enumerate(
            CLEAN_TEXTS + [(text, "en") for text in LOW_QUALITY_TEXTS]
        )
    ]
    return quality_rules.fit_references(
        documents(spark, [*rows, (-1, generate_prose(60, 1), None)], "words", "counts")
    )


def test_base_metrics_match_brute_force(spark, references):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "<c>\n", " \n", "\r"], k=n * 7))
        for n in range(25)
    ]
    half_repeated = " ".join([*["x"] * 25, *map(str, range(25))])
    texts = [
        *ODD_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        half_repeated,
        f"x {half_repeated}",
        generate_prose(40_000, 1),
    ]
    rows = [*enumerate(texts), (None, half_repeated), (None, half_repeated)]
    quality_df = quality_rules.evaluate_quality(
        documents(spark, rows, "verdict", "kept", "n_words"), references=references
    )
    assert_rows_equal(
        [row[:7] for row in collect_rows(quality_df)],
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )
    assert "Exchange" not in get_physical_plan(
        quality_df
    ) and "Python" not in get_physical_plan(quality_df)


def test_references_contain_most_common_words(references):
    assert [reference.lang for reference in references] == ["en", "de"]
    for reference in references:
        assert set(reference.words[:10]) == set(COMMON_WORDS[reference.lang])
        assert sum(reference.classes) == pytest.approx(1) and sum(
            reference.shares
        ) == pytest.approx(1)


def test_filter_drops_low_quality_text_and_keeps_prose_with_known_or_unknown_language(
    spark, references
):
    clean_rows = [
        *CLEAN_TEXTS,
        (generate_prose(200, 50, "de"), None),
        (generate_prose(200, 51), "unheard-of"),
    ]
    low_quality_rows = [
        (text, "en") for text in [*LOW_QUALITY_TEXTS, *ODD_TEXTS, "buy it now " * 40]
    ]
    docs_df = documents(
        spark,
        [(n, *row) for n, row in enumerate(clean_rows + low_quality_rows)],
        "verdict",
    )
    filtered_df = quality_rules.filter_by_quality(docs_df, references=references)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "verdict"),
        [(n, "extra") for n in range(len(clean_rows))],
    )


@pytest.mark.parametrize(
    "flood",
    [
        ["buy it now " * 300] * 30,
        [f"{'buy it now ' * 300}offer{n}" for n in range(30)],
        ["the spam " * 50_000],
    ],
    ids=["copies", "near_copies", "one_huge_text"],
)
def test_high_volume_spam_does_not_skew_reference(spark, flood):
    clean_texts = [generate_prose(200, n) for n in range(60)]
    filtered_df = quality_rules.filter_by_quality(
        documents(spark, enumerate(clean_texts + flood))
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), [(n,) for n in range(len(clean_texts))]
    )


def test_fits_separate_reference_for_null_language(spark):
    [reference] = quality_rules.fit_references(
        documents(spark, [(n, generate_prose(200, n), None) for n in range(30)])
    )
    assert reference.lang is None and set(reference.words[:10]) == set(
        COMMON_WORDS["en"]
    )


def test_distances_match_jensen_shannon_distance(spark):
    reference = LanguageReference(
        "en", [0.2, 0.7, 0.05, 0.05, 0.0], ["the", "of"], [0.2, 0.1, 0.7]
    )
    quality_df = quality_rules.evaluate_quality(
        documents(spark, [(1, "the Cät, 42 #")]), references=[reference]
    )
    expected = jensen_shannon_distance(
        [3, 7, 1, 1, 1], reference.classes
    ), jensen_shannon_distance([1, 0, 3], reference.shares)
    assert_rows_equal(quality_df.select("class_distance", "word_distance"), [expected])


def test_falls_back_to_base_rules_without_references(spark):
    assert collect_rows(quality_rules.evaluate_quality(documents(spark, []))) == []
    quality_df = quality_rules.evaluate_quality(
        documents(spark, [(1, LOW_QUALITY_TEXTS[1]), (2, "short")])
    )
    assert_rows_equal(
        quality_df.select("doc_id", "kept", "class_distance"),
        [(1, True, None), (2, False, None)],
    )
