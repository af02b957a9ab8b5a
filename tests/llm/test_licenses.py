"""Tests for the license scan and its similarity join, checked against brute force."""

from __future__ import annotations

import random
import re

import pytest

from shelfwise.llm import licenses
from tests.llm.texts import ODD_TEXTS, ascii_lower, documents, generate_prose
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

# Maps each input text to its expected labels and score.
LICENSE_CASES = {
    "Released under the MIT License.": ("mit", 1.0),
    "MIT\n\nlicense, Apache-License and general_public_license; mit license": (
        "apache,gpl,mit",
        0.0,
    ),
    "mit licenses, ämit license, MİT LICENSE, mit license": ("", 0.0),
    "Licensed under CC BY-NC 4.0.": ("cc-by-nc", 1.0),
    "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.": ("cc-by,cc-by-nc", 1.0),
    "All.\nRights reserved.": ("", 0.0),
    "This is free and unencumbered\n// software put into the public domain.": (
        "unlicense",
        10 / 11,
    ),
    f"{generate_prose(30_000, 1)}.\nAll rights reserved. An Apache License": (
        "all-rights-reserved,apache",
        1.0,
    ),
    **dict.fromkeys(ODD_TEXTS, ("", 0.0)),
}


def compute_expected_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in licenses.LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_scan_returns_expected_features_labels_and_scores(spark):
    rows = [
        *enumerate(LICENSE_CASES),
        *[(None, "Licensed under CC BY-NC 4.0.")] * 2,
        (0, "one"),
    ]
    result_df = licenses.scan_licenses(
        documents(spark, rows, "row", "labels", "words", "block")
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, *compute_expected_features(text), *LICENSE_CASES[text])
            for doc_id, text in rows
        ],
    )
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(result_df))


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(25)]

    def generate_text(min_words, max_words):
        return " ".join(
            rng.choices(vocabulary, range(1, 26), k=rng.randint(min_words, max_words))
        )

    templates = [(f"t{n}", generate_text(4, 12)) for n in range(12)]
    doc_blocks = [[generate_text(1, 30) for _ in range(4)] for _ in range(40)]
    expected = [
        (
            doc_id,
            block_idx,
            template_idx,
            len(set(template.split()) & set(block.split()))
            / len(set(template.split())),
        )
        for doc_id, blocks in enumerate(doc_blocks)
        for block_idx, block in enumerate(blocks)
        for template_idx, (_, template) in enumerate(templates)
        if 100 * len(set(template.split()) & set(block.split()))
        >= percent * len(set(template.split()))
    ]
    matches_df = licenses.find_matching_blocks(
        documents(spark, enumerate(map("\n\n".join, doc_blocks))), templates, percent
    )
    assert expected
    assert_rows_equal(
        matches_df.select("doc_id", "block", "template", "containment"), expected
    )


def test_handles_empty_input(spark):
    assert collect_rows(licenses.scan_licenses(documents(spark, []))) == []
