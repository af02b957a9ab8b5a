"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, byte trigrams and lexicon entry, and learned transition
scores model language switches. Forward-backward computes per-word marginal probabilities, which yield
language spans for code-switched texts. Each document is assigned the language of most of its words.

Labels are only available at document level, so the model is trained on synthetic sequences built by
concatenating runs of consecutive words from documents in different languages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat_ws,
    desc,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from shelfwise.llm.batches import (
    GOLDEN_RATIO_64,
    EncodedWords,
    to_list_array,
    hash_strings,
    counts_to_offsets,
    segment_sums,
    split_words,
    expand_ranges,
    slice_text_batches,
)
from shelfwise.llm.columns import WORD_PATTERN, nested_literal, let, extract_matches
from shelfwise.plans.ordering import get_top_k_per_group

UNDETERMINED = "und"

FEATURE_BITS = 17
AFFIX_BYTES = (1, 3, 4)
LEXICON_MIN_COUNT = 3

RUN_WORDS = 32
RUNS_PER_SEQUENCE = 3
SEQUENCES_PER_STEP = 32
MIN_STEPS = 60
EPOCHS = 4
LEARNING_RATE = 0.1

# Size budget per inference batch, measured as bytes of text times the number of languages.
SLICE_CELLS = 16 << 20

SPANS_SCHEMA = "array<struct<first_word: bigint, n_words: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF with feature-by-language ``weights`` and language-by-language ``transitions``.

    ``lexicon`` maps each frequent word to the names of the languages in which it is frequent.
    """

    languages: list[str]
    lexicon: dict[str, str]
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each ``doc_id, text`` row and return ``doc_id, lang_pred, score, spans``.

        ``score`` is the expected fraction of words in the predicted language; ties are broken by language name.
        ``spans`` lists the single-language spans. Their offsets and lengths count only words containing a letter.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model had no
        training data. Texts are never truncated. Each input row produces one output row, including duplicate
        rows and null or duplicate ids. Other columns are ignored, and empty input returns an empty result.
        """
        # Safe to broadcast: the limits in ``fit`` bound the model size.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = LanguageModel(**broadcast_model.value)
            for batch in slice_text_batches(
                batches, SLICE_CELLS // max(4, len(model.languages)), n_rows=10_000
            ):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **model._describe(batch["text"])}
                )

        id_type = docs.schema["doc_id"].dataType.simpleString()
        schema = (
            f"doc_id {id_type}, lang_pred string, score double, spans {SPANS_SCHEMA}"
        )
        return docs.select("doc_id", "text").mapInArrow(predict_batches, schema)

    def _describe(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        words = _extract_normalized_words(texts)
        features, n_features = _features(words.distinct, self.lexicon)
        potentials = _stable_exp(
            segment_sums(self.weights.take(features, axis=0), n_features, np.float32)
        )
        marginals, _ = forward_backward(
            potentials, words.codes, words.counts, np.exp(self.transitions)
        )
        lang_fractions = (
            segment_sums(marginals, words.counts) / np.maximum(words.counts, 1)[:, None]
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=1)
        doc_offsets = counts_to_offsets(words.counts)
        span_starts = np.union1d(
            np.flatnonzero(np.diff(labels)) + 1, doc_offsets[:-1][words.counts > 0]
        )
        doc_indices = np.searchsorted(doc_offsets, span_starts, "right") - 1
        spans = [
            span_starts - doc_offsets[doc_indices],
            np.diff(span_starts, append=doc_offsets[-1]),
            lang_names.take(labels[span_starts]),
        ]
        spans = pa.StructArray.from_arrays(spans, ["first_word", "n_words", "lang"])
        return {
            "lang_pred": lang_names.take(
                np.where(
                    words.counts > 0, lang_fractions.argmax(axis=1), len(self.languages)
                )
            ),
            "score": np.minimum(
                lang_fractions.max(axis=1), float(self.languages != [UNDETERMINED])
            ),
            "spans": to_list_array(
                spans, np.bincount(doc_indices, minlength=len(texts))
            ),
        }


def fit(
    docs: DataFrame,
    runs_per_language: int = 1000,
    runs_per_document: int = 20,
    max_languages: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows where both ``text`` and ``lang`` are non-null.

    The training sample is bounded. For each of the ``max_languages`` most frequent languages, a seeded hash
    samples up to ``runs_per_language`` distinct 32-word runs from anywhere in about as many documents. Runs are
    taken round-robin across documents, at most ``runs_per_document`` from each, so one huge mislabelled text
    cannot dominate the sample.
    """
    labelled_df = docs.select(col("lang").cast("string"), "text").dropna()
    text_counts = labelled_df.groupBy("lang").agg(
        approx_count_distinct(xxhash64("text")).alias("n")
    )
    text_counts = dict(text_counts.orderBy(desc("n"), "lang").take(max_languages))
    n_texts = try_element_at(nested_literal(text_counts, "map<string, bigint>"), "lang")
    sampled_df = labelled_df.where(
        pmod(xxhash64(lit(seed), "text"), n_texts) < runs_per_language
    )

    def build_shuffled_runs(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words), lit(1)), lit(RUN_WORDS))
        runs = transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, RUN_WORDS))
        )
        runs = F.filter(runs, lambda run: run.rlike(r"\p{L}"))
        hashed_runs = transform(
            runs,
            lambda run: struct(xxhash64(lit(seed), run).alias("lot"), run.alias("run")),
        )
        return sort_array(hashed_runs)["run"]

    runs_df = sampled_df.select(
        "lang",
        posexplode(
            let(extract_matches(col("text"), WORD_PATTERN), build_shuffled_runs)
        ).alias("turn", "text"),
    )
    runs_df = (
        runs_df.where(col("turn") < runs_per_document)
        .groupBy("lang", "text")
        .agg(F.min("turn").alias("turn"))
    )
    sort_keys = ["turn", xxhash64(lit(seed), "text"), "text"]
    sample = get_top_k_per_group(
        runs_df, ["lang"], sort_keys, runs_per_language
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("pos", "ascending")])
    return _train(sample["text"].combine_chunks(), sample["lang"].to_pylist(), seed)


def forward_backward(
    potentials: np.ndarray,
    codes: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    count_moves: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word marginals and expected transition counts (zeros unless ``count_moves`` is set).

    ``potentials[codes]`` gives the per-word potentials of the concatenated sequences. The sequences are
    processed as a batch: they are packed by position, longest first, so each time step is one contiguous slice.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = counts_to_offsets(batch_sizes)
    packed_indices = step_offsets[
        expand_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(np.argsort(longest_first), lengths)
    packed_codes = np.empty_like(codes)
    packed_codes[packed_indices] = codes
    forward = potentials.take(packed_codes, axis=0)
    backward = forward.copy()

    ones = np.ones((len(transitions), len(transitions)), forward.dtype)
    adjacent_steps = zip(
        step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist()
    )
    slices = [
        (slice(prev, prev + n), slice(curr, curr + n))
        for prev, curr, n in adjacent_steps
    ]
    for prev, curr in slices:
        unnormalized = (forward[prev] @ transitions) * forward[curr]
        np.divide(unnormalized, unnormalized @ ones, out=forward[curr])

    # Backward pass: ``forward`` becomes the marginals in place, and ``backward`` accumulates later steps' potentials.
    expected_counts = np.zeros(transitions.shape)
    for prev, curr in reversed(slices):
        normalized_backward = backward[curr] / (backward[curr] @ ones)
        message = normalized_backward @ transitions.T
        if count_moves:
            expected_counts += (
                (forward[prev] / ((forward[prev] * message) @ ones)).T
                @ normalized_backward
                * transitions
            )
        backward[prev] *= message
        forward[prev] *= message
    forward /= forward @ ones
    return forward.take(packed_indices, axis=0), expected_counts


def _stable_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def _extract_normalized_words(texts: pa.Array) -> EncodedWords:
    """Return the words that contain a letter, lower-cased and stripped of everything but letters and marks."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\p{L}\p{M}]+", ""
    )
    has_letter = pc.match_substring_regex(normalized, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    return EncodedWords(normalized, words.codes, words.counts).where(has_letter)


def _features(
    words: pa.Array, lexicon: dict[str, str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature indices of all words as a flat array, and the feature count per word."""
    padded = pc.binary_join_element_wise("^^^^", words.cast(pa.string()), "$$$$", "")
    byte_lengths = pc.binary_length(words).to_numpy()
    starts = counts_to_offsets(byte_lengths + 8)[:-1] + 4
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)

    def encode_ngrams(
        positions: np.ndarray, n_bytes: int, feature_type: int
    ) -> np.ndarray:
        value = np.full(len(positions), feature_type, np.uint64)
        for i in range(n_bytes):
            value = value << 8 | data[positions + i]
        return value

    lexicon_indices = (
        pc.index_in(words, pa.array(lexicon, words.type))
        .fill_null(len(lexicon))
        .to_numpy()
    )
    word_hashes, lang_hashes = (
        hash_strings(pa.array([*values, ""])) for values in (lexicon, lexicon.values())
    )
    fixed_features = [word_hashes[lexicon_indices], ~lang_hashes[lexicon_indices]]
    for n_bytes in AFFIX_BYTES:
        fixed_features += [
            encode_ngrams(starts, n_bytes, 1),
            encode_ngrams(starts + byte_lengths - n_bytes, n_bytes, 2),
        ]

    counts = byte_lengths + len(fixed_features)
    offsets = counts_to_offsets(counts)
    values = np.empty(offsets[-1], np.uint64)
    values[expand_ranges(offsets[:-1] + len(fixed_features), byte_lengths)] = (
        encode_ngrams(expand_ranges(starts - 1, byte_lengths), 3, 3)
    )
    for i, column in enumerate(fixed_features):
        values[offsets[:-1] + i] = column
    return (values * GOLDEN_RATIO_64 >> (64 - FEATURE_BITS)).view(np.int64), counts


def _train(runs: pa.Array, run_languages: list[str], seed: int) -> LanguageModel:
    """Train the CRF with AdaGrad, maximising the conditional likelihood of concatenated runs."""
    languages = sorted(set(run_languages)) or [UNDETERMINED]
    n_langs = len(languages)
    weights = np.zeros((1 << FEATURE_BITS, n_langs), np.float32)
    transitions = np.zeros((n_langs, n_langs), np.float32)
    if n_langs == 1:
        return LanguageModel(languages, {}, weights, transitions)

    words = _extract_normalized_words(runs)
    run_offsets = counts_to_offsets(words.counts)
    labels = np.repeat(
        [languages.index(language) for language in run_languages], words.counts
    )
    languages_by_word = defaultdict(list)
    for (word, label), count in Counter(
        zip(words.distinct.take(words.codes).to_pylist(), labels.tolist())
    ).items():
        if count >= LEXICON_MIN_COUNT:
            languages_by_word[word].append(languages[label])
    lexicon = {
        word: " ".join(lang_names) for word, lang_names in languages_by_word.items()
    }
    features, n_features = _features(words.distinct, lexicon)
    feature_offsets = counts_to_offsets(n_features)

    rng = np.random.default_rng(seed)
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(transitions)
    n_runs = SEQUENCES_PER_STEP * RUNS_PER_SEQUENCE
    for _ in range(max(MIN_STEPS, 2 * EPOCHS * len(runs) // n_runs)):
        # Sample spans of every length, down to one word, so the model does not rely on neighbouring words alone.
        run_indices = rng.integers(len(runs), size=n_runs)
        span_lengths = np.ceil(words.counts[run_indices] * rng.random(n_runs)).astype(
            np.int64
        )
        positions = expand_ranges(
            run_offsets[run_indices]
            + rng.integers(words.counts[run_indices] - span_lengths + 1),
            span_lengths,
        )
        seq_lengths = span_lengths.reshape(-1, RUNS_PER_SEQUENCE).sum(axis=1)
        codes = words.codes[positions]
        targets = labels[positions]
        active_features = features[
            expand_ranges(feature_offsets[codes], n_features[codes])
        ]
        potentials = _stable_exp(
            segment_sums(weights[active_features], n_features[codes])
        )
        marginals, expected_counts = forward_backward(
            potentials, np.arange(len(codes)), seq_lengths, np.exp(transitions), True
        )

        unique_features, inverse_indices = np.unique(
            active_features, return_inverse=True
        )
        errors = np.repeat(
            np.eye(n_langs)[targets] - marginals, n_features[codes], axis=0
        )
        gradient = np.column_stack(
            [
                np.bincount(inverse_indices, column, len(unique_features))
                for column in errors.T
            ]
        )
        weight_sq_grads[unique_features] += gradient**2
        weights[unique_features] += (
            LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[unique_features])
        )

        next_positions = expand_ranges(
            counts_to_offsets(seq_lengths)[:-1] + 1, np.maximum(seq_lengths - 1, 0)
        )
        gradient = (
            np.bincount(
                targets[next_positions - 1] * n_langs + targets[next_positions],
                minlength=n_langs * n_langs,
            ).reshape(n_langs, n_langs)
            - expected_counts
        )
        transition_sq_grads += gradient**2
        transitions += 3 * LEARNING_RATE * gradient / np.sqrt(transition_sq_grads)
    return LanguageModel(languages, lexicon, weights, transitions)
