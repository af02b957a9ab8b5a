"""Tests for source mixing, checked against a reference that allocates one block at a time."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfwise.llm.mixing import Mixture, MixConfig, apportion
from tests.llm.texts import documents, split_words
from tests.support import assert_rows_equal, create_df, collect_rows

RECIPE = MixConfig((5, 2, 1), volume=1.5, block_words=16, shard_blocks=300)
SOURCES = ["B", "a", "hot", "z", "～", "😀", None]
RNG = random.Random(1)
ROWS = [
    *(
        (n, "w " * RNG.randint(1, 60), "en", RNG.choice(SOURCES + ["hot"] * 4))
        for n in range(400)
    ),
    (400, "w " * 9000, "en", "a"),
    (401, None, "en", "a"),
    (402, "", None, None),
    (None, "no id", "en", "B"),
]


def allocate_by_highest_quotient(weights, n_blocks):
    allocation = dict.fromkeys(weights, 0)
    for _ in range(n_blocks):
        allocation[
            max(
                weights,
                key=lambda source: weights[source] / (2 * allocation[source] + 1),
            )
        ] += 1
    return allocation


def count_words_by_source():
    return {
        source: sum(len(split_words(row[1])) for row in ROWS if row[3] == source)
        for source in SOURCES
    }


def compute_expected_targets():
    sizes, capped = count_words_by_source(), {}
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(SOURCES)}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 2.0 * sizes[s]
            for s in SOURCES
            if s not in capped and scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source])
                for source in SOURCES
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def mixture(spark):
    return Mixture(
        documents(spark, ROWS + ROWS[:1] * 200, "lot", "copies", "size", "row"), RECIPE
    )


@pytest.fixture(scope="module")
def mixed(mixture):
    return collect_rows(mixture.documents())


def test_apportion_uses_highest_quotient_and_breaks_ties_by_key(spark):
    weights = dict(
        enumerate([0.0, 30.0, 30.0, 30.0, 10.0, 10.0, 90.0, 1.0, 5000.0, *[10.0] * 20])
    )
    allocation_df = apportion(
        create_df(spark, weights.items(), "party int, votes double"),
        "party",
        "votes",
        20,
    )
    assert_rows_equal(
        allocation_df.select("party", "n_blocks"),
        allocate_by_highest_quotient(
            weights, round(sum(weights.values()) / 20)
        ).items(),
    )


def test_sampled_words_match_block_allocation_per_source(mixed):
    sizes = count_words_by_source()
    targets = compute_expected_targets()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, _, source in ROWS
    ]
    assert_rows_equal([row[:4] for row in mixed], expected)
    assert all(
        0 <= n_sampled <= 2 * n_words for _, n_words, _, _, n_sampled, *_ in mixed
    )
    for source, n_blocks in allocate_by_highest_quotient(
        targets, round(sum(targets.values()) / 16)
    ).items():
        assert sum(row[4] for row in mixed if row[5] == source) == min(
            16 * n_blocks, 2 * sizes[source]
        )


def test_pieces_fill_shard_quotas(mixture, mixed):
    block_sizes = Counter()
    sampled_words = Counter()
    first_shards = {}
    for shard, source, block, doc_id, _, n_words in collect_rows(mixture.pieces()):
        block_sizes[shard, source, block] += n_words
        sampled_words[doc_id] += n_words
        first_shards[doc_id] = min(shard, first_shards.get(doc_id, shard))
    assert all(row[6] == first_shards.get(row[0]) for row in mixed)
    assert sampled_words == Counter({row[0]: row[4] for row in mixed})
    assert max(block_sizes.values()) == 16 and sum(
        size < 16 for size in block_sizes.values()
    ) <= len(SOURCES)
    quotas = Counter(block_key[:2] for block_key in block_sizes)
    assert_rows_equal(
        mixture.quotas(), [(*quota_key, n) for quota_key, n in quotas.items()]
    )
    n_shards = len({shard for shard, _ in quotas})
    assert n_shards > 3 and all(
        abs(n - compute_expected_targets()[source] / 16 / n_shards) < 2
        for (_, source), n in quotas.items()
    )


def test_rows_repeat_whole_documents(mixture, mixed):
    copies = {
        doc_id: int(n_sampled / n_words + 0.5)
        for doc_id, n_words, _, _, n_sampled, *_ in mixed
        if n_words
    }
    expected = [(*row, "extra") for row in ROWS for _ in range(copies.get(row[0], 0))]
    assert_rows_equal(
        mixture.rows().select("doc_id", "text", "lang", "source", "lot"), expected
    )


def test_mixture_is_independent_of_row_order_and_query_plan(spark, mixed, cramped):
    assert_rows_equal(
        Mixture(documents(spark, ROWS[::-1]).repartition(3), RECIPE).documents(), mixed
    )


def test_accepts_weights_keyed_by_source_name(spark):
    rows = [(n, "w " * 8, "en", ("a", "b", None)[n % 3]) for n in range(30)]
    config = MixConfig(
        {"a": 1, None: 3}, volume=0.5, max_epochs=1, block_words=8, shard_blocks=2
    )
    mix = Mixture(documents(spark, rows), config)
    assert_rows_equal(
        mix.quotas().groupBy("source").sum("n_blocks"), [("a", 5), (None, 10)]
    )
    assert_rows_equal(
        mix.documents().groupBy("source").sum("taken"),
        [("a", 40), ("b", 0), (None, 80)],
    )


def test_handles_empty_input(spark):
    assert collect_rows(Mixture(documents(spark, []), RECIPE).documents()) == []
