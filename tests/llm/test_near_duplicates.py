"""Tests for set sketches, connected components and near-duplicate grouping, checked against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import near_duplicates, setsketch
from shelfwise.llm.components import connected_components
from tests.llm.texts import (
    ODD_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_expected_groups(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = itertools.combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    roots = find_connected_components(
        sets,
        [
            (a, b)
            for a, b in pairs
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
        ],
    )
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in sets
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_random_hashes(size, seed):
    return np.random.default_rng(seed).integers(2**64, size=size, dtype=np.uint64)


def test_shingle_hashes_preserve_intersection_sizes():
    texts = [
        *ODD_TEXTS,
        "A b",
        "a  B",
        "b a",
        "a b c d e",
        "a b c d e a b c d e",
        "Ä b",
        "ä b",
        generate_prose(300, 1),
    ]
    hash_sets = [
        set(hashes.tolist())
        for hashes in setsketch.build_shingle_sets(pa.array(texts), 5)
    ]
    for (shingles_a, hashes_a), (shingles_b, hashes_b) in itertools.product(
        zip(map(shingles, texts), hash_sets), repeat=2
    ):
        assert len(shingles_a & shingles_b) == len(hashes_a & hashes_b)


def test_union_sketch_equals_elementwise_maximum():
    a = make_random_hashes(3, 1)
    b = make_random_hashes(4000, 2)
    left, right, union, empty = setsketch.compute_registers(
        [a, b, np.concatenate([b, a]), a[:0]], 240
    )
    assert (
        np.array_equal(np.maximum(left, right), union)
        and left.min() > 0
        and not empty.any()
    )


@pytest.mark.parametrize(
    ("common", "only_a", "only_b"),
    [(0, 500, 500), (400, 300, 300), (750, 250, 0), (9, 1, 0)],
)
def test_likelihood_estimate_approximates_jaccard_similarity(common, only_a, only_b):
    shared = make_random_hashes(common, 1)
    a = np.concatenate([shared, make_random_hashes(only_a, 2)])
    b = np.concatenate([shared, make_random_hashes(only_b, 3)])
    registers = setsketch.compute_registers([a, b], 2048)
    [estimate], [evidence] = setsketch.estimate_similarity(
        registers[0], len(a), registers[1:], np.array([len(b)]), 0.75
    )
    jaccard = common / (common + only_a + only_b)
    assert estimate == pytest.approx(jaccard, abs=0.04)
    assert (evidence < near_duplicates.DECISIVE_EVIDENCE) == (jaccard >= 0.75)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path_nodes = rng.sample(range(-20, 0), 20)
    star_edges = [(99, n) for n in range(40)]
    random_edges = [rng.sample(range(100, 160), 2) for _ in range(40)]
    edges = [*itertools.pairwise(path_nodes), *star_edges, *random_edges]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_df(
            spark,
            [sorted(edge, reverse=True) for edge in edges * 2],
            "high bigint, low bigint",
        )
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_groups_match_brute_force_when_candidates_exceed_shingle_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "ROOM_SHINGLES", 15_000)
    base_text = generate_prose(150, 1)
    shared_prefix = generate_prose(90, 2)
    long_text = generate_prose(30_000, 3)
    word_stream = generate_prose(400, 4).split()
    unique_words = [f"w{n}" for n in range(104)]
    texts = [
        *ODD_TEXTS * 2,
        *[generate_prose(80, 5)] * 60,
        *(apply_random_edits(base_text, 1 + n % 7, n) for n in range(120)),
        *(f"{shared_prefix} {generate_prose(5 + n, 100 + n)}" for n in range(60)),
        *(" ".join(word_stream[n : n + 100]) for n in range(0, 300, 12)),
        *(generate_prose(60, 200 + n) for n in range(20)),
        long_text,
        apply_random_edits(long_text, 300, 1).upper(),
        long_text[: len(long_text) // 2],
        # Boundary cases: exactly at the Jaccard threshold, and one shingle below it.
        " ".join(unique_words),
        " ".join(unique_words[:79]),
        " ".join(unique_words[26:]),
    ]
    texts = dict(zip(random.Random(2).sample(range(-500, 500), len(texts)), texts))
    docs_df = documents(spark, texts.items(), "version", "component", "buckets", "kept")
    assert_rows_equal(
        near_duplicates.find_duplicate_groups(docs_df), compute_expected_groups(texts)
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    text = generate_prose(80, 1)
    rows = [
        (3, text),
        (3, text),
        (3, "a shorter text"),
        (4, text.upper()),
        (None, "no id"),
        (5, None),
        (6, None),
    ]
    deduplicated_df = near_duplicates.deduplicate_documents(
        documents(spark, rows, "version")
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "version"),
        [(3, text, "extra"), (5, None, "extra"), (6, None, "extra")],
    )


def test_handles_empty_input(spark):
    groups_df = near_duplicates.find_duplicate_groups(documents(spark, []))
    assert (
        groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and collect_rows(groups_df) == []
    )
