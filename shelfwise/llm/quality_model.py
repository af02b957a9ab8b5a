"""Text quality classifier: a support vector machine on naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented by its set of word and word-shape n-grams. Each n-gram's indicator is scaled
by its log-count ratio between good and bad texts. A linear model with hinge loss is then fitted by dual
coordinate descent (Hsieh et al., ICML 2008), and a sigmoid converts its margins into scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from shelfwise.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    hash_strings,
    segment_sums,
    mix_hash64,
    split_words,
    slice_text_batches,
)
from shelfwise.plans.workspace import ScratchScope, materialize_with_metrics, stage

# With 2,048 rows per batch slice, a row index and a feature index fit together in 32 bits.
FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
LONGEST_WORD_GRAM = 2
LONGEST_SHAPE_GRAM = 4

# A word shape collapses each run of uppercase letters, other letters or digits to a single symbol.
SHAPE_MARKS = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"\p{N}+", "0"),
)

# One in this many examples is held out from training, so scores are calibrated on unseen margins.
CALIBRATE_ONE_IN = 6
ENTRIES_PER_SHARD = 4_000_000
MAX_EPOCHS = 50
TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, the ``bias``, and the sigmoid's ``slope`` and ``intercept``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: pa.Array) -> np.ndarray:
        """Compute SVM margins. Feature vectors are L2-normalized so that long and short texts are comparable."""
        indices = features.flatten().to_numpy()
        counts = pc.list_value_length(features).to_numpy()
        values = self.ratios[indices]
        norms = np.sqrt(segment_sums(values * values, counts))
        return (
            segment_sums(values * self.weights[indices], counts)
            / np.maximum(norms, 1e-12)
            + self.bias
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for each ``doc_id, text`` row, where ``score`` is the probability of label 1.

        Null and empty texts have no features, so their score depends only on the bias. Texts are never
        truncated. Every input row produces an output row, including duplicates and rows with null or
        repeated ids. Other columns are ignored, and empty input gives an empty result.
        """
        # Safe to broadcast: the model size does not depend on the corpus.
        broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(self))

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = QualityModel(**broadcast_params.value)
            for batch in slice_text_batches(batches):
                scores = _sigmoid(
                    model.slope * model.margins(extract_features(batch["text"]))
                    + model.intercept
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        id_type = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text").mapInArrow(
            score_batches, f"doc_id {id_type}, score double"
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    cost: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train a model on ``doc_id, text`` and ``doc_id, label``, where 1 marks good texts and 0 bad ones.

    At most ``max_examples`` labelled documents are sampled using a seeded hash. This limit allows their
    ids to be broadcast, so no text is shuffled. Null ids and other labels are ignored, and identical texts
    with the same label are deduplicated. With no training examples, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(xxhash64(lit(seed), "doc_id"), "label")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.drop_columns("text").append_column(
                "features", extract_features(batch["text"])
            )

    examples = texts.select(xxhash64(lit(seed), "text").alias("lot"), "label", "text")
    examples = examples.mapInArrow(
        featurize, "lot bigint, label int, features array<int>"
    )
    examples = examples.dropDuplicates(["lot", "label"])
    with ScratchScope():
        examples, metrics = materialize_with_metrics(
            examples, stage, n_entries=F.sum(F.size("features"))
        )
        is_holdout = pmod("lot", CALIBRATE_ONE_IN) == 0
        ratios = _log_count_ratios(examples.where(~is_holdout))
        n_shards = math.ceil((metrics["n_entries"] or 1) / ENTRIES_PER_SHARD)
        weights = _fit_shards(examples.where(~is_holdout), ratios, n_shards, cost, seed)
        model = QualityModel(ratios, weights[:-1], float(weights[-1]))
        return QualityModel(
            ratios,
            model.weights,
            model.bias,
            *_calibrate(examples.where(is_holdout), model),
        )


def extract_features(texts: pa.Array) -> pa.Array:
    """Return each text's distinct hashed n-grams. A word that repeats the previous word gets a special shape."""
    words = split_words(texts)
    shapes = words.distinct
    for pattern, symbol in SHAPE_MARKS:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, words.counts
    )
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    shape_hashes = hash_strings(shapes)[words.codes]
    shape_hashes[1:][
        (words.codes[1:] == words.codes[:-1]) & (row_bits[1:] == row_bits[:-1])
    ] = 0

    entry_arrays = []
    for hashes, max_n in (
        (word_hashes, LONGEST_WORD_GRAM),
        (~shape_hashes, LONGEST_SHAPE_GRAM),
    ):
        ngram_hashes = hashes
        for offset in range(max_n):
            entries = row_bits[offset:] | (ngram_hashes >> (64 - FEATURE_BITS)).astype(
                np.uint32
            )
            entry_arrays.append(
                entries[row_bits[offset:] == row_bits[: len(ngram_hashes)]]
            )
            ngram_hashes = mix_hash64(
                ngram_hashes[:-1] * GOLDEN_RATIO_64 + hashes[offset + 1 :]
            )
    entries = np.sort(np.concatenate(entry_arrays))
    entries = entries[np.diff(entries, prepend=~entries[:1]) != 0]
    counts = np.bincount(entries >> FEATURE_BITS, minlength=len(texts))
    return to_list_array((entries & (N_FEATURES - 1)).view(np.int32), counts)


def fit_linear_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    size: int,
    cost: float,
    seed: int,
) -> np.ndarray:
    """Return the weights that minimise ``|w|^2 / 2 + cost * sum(hinge)`` over sparse ``(indices, values)`` vectors.

    Each step solves exactly for one example's dual variable, which lies between 0 and ``cost``.
    """
    weights = np.zeros(size)
    duals = np.zeros(len(vectors))
    squared_norms = [float(values @ values) for _, values in vectors]
    rng = np.random.default_rng(seed)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[i]
            gradient = signs[i] * (weights[indices] @ values) - 1
            dual = min(max(duals[i] - gradient / squared_norms[i], 0.0), cost)
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * signs[i] * values
                duals[i], max_violation = dual, max(max_violation, abs(gradient))
        if max_violation < TOLERANCE:
            break
    return weights


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute the log ratio of each feature's frequency in good versus bad examples, or 0 for unseen features."""
    entries = examples.select(
        "label", explode(array_append("features", N_FEATURES)).alias("feature")
    )
    counts = (
        entries.groupBy("feature")
        .agg(F.sum("label").alias("good"), expr("sum(1 - label) AS bad"))
        .toArrow()
    )
    good = np.zeros(N_FEATURES + 1)
    bad = np.zeros(N_FEATURES + 1)
    good[counts["feature"].to_numpy()], bad[counts["feature"].to_numpy()] = (
        counts["good"],
        counts["bad"],
    )
    # Smooth in proportion to class size so that rare features do not favour the minority class.
    n_good, n_bad = good[-1] + 1, bad[-1] + 1
    prior = 1 / min(n_good, n_bad)
    return np.log((good[:-1] / n_good + prior) / (bad[:-1] / n_bad + prior)).astype(
        np.float32
    )


def _fit_shards(
    examples: DataFrame, ratios: np.ndarray, n_shards: int, cost: float, seed: int
) -> np.ndarray:
    """Fit an SVM to each shard of the examples and return the averaged weights, with the bias last."""
    broadcast_ratios = examples.sparkSession.sparkContext.broadcast(ratios)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("label", "ascending")])
        vectors = []
        for features in shard["features"].to_numpy():
            values = broadcast_ratios.value[features]
            normalized = values / max(np.linalg.norm(values), 1e-12)
            vectors.append(
                (
                    np.append(features, np.int32(N_FEATURES)),
                    np.append(normalized, np.float32(1)),
                )
            )
        weights = fit_linear_svm(
            vectors,
            2.0 * shard["label"].to_numpy() - 1,
            N_FEATURES + 1,
            cost * n_shards,
            seed,
        )
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices] / n_shards}
        )

    sharded = examples.withColumn("shard", pmod(xxhash64("lot"), n_shards).cast("int"))
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    shard_weights = by_shard.applyInArrow(fit_shard, "feature bigint, weight double")
    summed_weights = (
        shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(N_FEATURES + 1, np.float32)
    weights[summed_weights["feature"].to_numpy()] = summed_weights["weight"]
    return weights


def _calibrate(examples: DataFrame, model: QualityModel) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method, with a prior that dominates when there are few examples."""
    broadcast_params = examples.sparkSession.sparkContext.broadcast(vars(model))

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = QualityModel(**broadcast_params.value).margins(batch["features"])
            yield pa.record_batch({"label": batch["label"], "margin": margins})

    holdout = (
        examples.mapInArrow(compute_margins, "label int, margin double")
        .toArrow()
        .sort_by("margin")
    )
    inputs = np.column_stack([holdout["margin"].to_numpy(), np.ones(len(holdout))])
    coefficients = prior = np.array([4.0, 0.0])
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (probabilities - holdout["label"].to_numpy()) + (
            coefficients - prior
        )
        step = np.linalg.solve(
            inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2),
            gradient,
        )
        coefficients = coefficients - step / max(1.0, np.linalg.norm(step))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
