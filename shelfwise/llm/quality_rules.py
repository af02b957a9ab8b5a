"""Rule-based text quality filters, implemented with built-in Spark functions and without shuffling document text.

Two base rules reject short and repetitive documents. The others compare a document's character class and
common word histograms with the reference for its language, using Jensen-Shannon distance.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    rint,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shelfwise.llm.columns import (
    WORD_PATTERN,
    nested_literal,
    unique_column_name,
    let,
    extract_matches,
    text_or_empty,
    total,
    with_column_once,
)
from shelfwise.plans.ordering import get_top_k_per_group
from shelfwise.plans.workspace import ScratchScope, materialize

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

# The histogram bins are whitespace, plain characters, the two marked classes, and everything else. Digits count
# as plain, like lowercase letters: numbers are normal in prose, and numeric tables already lack the common words.
PLAIN_CHARS_PATTERN = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}\p{N}]+"
MARKED_CHAR_CLASSES = {
    "capital": r"\p{Lu}\p{Lt}",
    "punctuation": r""".,;:!?'"()\-–—‘’“”«»¿¡。，、""",
}
N_CHAR_CLASSES = len(MARKED_CHAR_CLASSES) + 3

# These characters make up most of a text. Strip them first so the slower Unicode classes only scan the remainder.
COMMON_CHARS_PATTERN = "[ abcdefghijklmnopqrstuvwxyz]+"

# Shares are quantized to this many steps to keep the aggregation state of an exact median small.
SHARE_STEPS = 2000

# Words are counted in this many groups of documents. The median is robust to up to three contaminated groups.
N_SAMPLE_GROUPS = 7

REFERENCES_SCHEMA = "array<struct<lang: string, classes: array<double>, words: array<string>, shares: array<double>>>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Distances are in bits and range from 0 to 1.

    A histogram is only checked if the text has at least ``min_chars`` or ``min_words``. To allow for sampling
    noise in short texts, ``chance_allowance`` times the expected divergence at that length is tolerated.
    A language gets a reference if it is among the ``max_languages`` most frequent and has at least
    ``min_reference_chars``. Its common words are its ``n_common_words`` most frequent words of at most
    ``max_common_letters`` letters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars: int = 200
    max_class_distance: float = 0.16
    max_word_distance: float = 0.22
    chance_allowance: float = 1.5
    n_common_words: int = 16
    max_common_letters: int = 5
    min_reference_chars: int = 10_000
    max_languages: int = 500


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language: median shares of the character ``classes``, and its common ``words``.

    ``shares`` has one entry per common word and a final entry for all other words.
    """

    lang: str | None
    classes: list[float]
    words: list[str]
    shares: list[float]


def fit_references(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> list[LanguageReference]:
    """Fit per-language references from the ``text, lang`` of all documents with at least ``min_chars``.

    All shares are medians, so neither a large group of duplicates nor one very long text skews a reference.
    Documents with a null language form a reference only if no language has one. Frequency ties between words,
    and between languages, are broken lexicographically.
    """
    texts = docs.select(col("lang").cast("string").alias("lang"), "text")
    texts = texts.where(length("text") >= max(1, thresholds.min_chars))

    text = col("text")
    with_counts = with_column_once(
        texts,
        "counts",
        let(
            _strip_common_chars(text),
            lambda stripped: _char_class_counts(text, stripped),
        ),
    )
    counts = [col("counts")[i] for i in range(N_CHAR_CLASSES)]
    medians = (F.median(rint(count / sum(counts) * SHARE_STEPS)) for count in counts)
    lang_stats = with_counts.groupBy("lang").agg(
        F.sum(sum(counts)).alias("n"), array(*medians).alias("medians")
    )
    lang_stats = lang_stats.where(col("n") >= thresholds.min_reference_chars)
    top_langs = lang_stats.orderBy(desc("n"), "lang").take(thresholds.max_languages)
    top_langs = [row for row in top_langs if row.lang is not None] or top_langs
    if not top_langs:
        return []

    lang_codes = [row.lang for row in top_langs]
    texts = texts.where(
        col("lang").isNull() if lang_codes == [None] else col("lang").isin(lang_codes)
    )
    with ScratchScope():
        top_words = get_top_k_per_group(
            _median_word_shares(texts, thresholds),
            ["lang"],
            [desc("share"), "word"],
            thresholds.n_common_words,
        )
        top_words = sorted(top_words.collect(), key=lambda row: row.pos)

    references = []
    for lang, _, medians in top_langs:
        word_shares = {row.word: row.share for row in top_words if row.lang == lang}
        class_shares = [
            (median + 1) / (sum(medians) + N_CHAR_CLASSES) for median in medians
        ]
        shares = [*word_shares.values(), max(0.0, 1 - sum(word_shares.values()))]
        references.append(
            LanguageReference(
                lang,
                class_shares,
                list(word_shares),
                [share / sum(shares) for share in shares],
            )
        )
    return references


def _median_word_shares(texts: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return ``lang, word, share`` for each candidate common word, using its median share across sample groups.

    A document's group (``panel``) is derived from the MinHash of its bigrams, so its exact duplicates and most near
    duplicates land in one group, while unrelated documents are distributed evenly. Its words are weighted by the
    percentage of its bigrams that are distinct, so repetitive spam has almost no weight in any group.
    """
    words = col("words")
    tokenized = texts.select(
        "lang", extract_matches(col("text"), WORD_PATTERN).alias("words")
    )
    tokenized = tokenized.withColumn(
        "pairs", transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
    )
    distinct_percent = ceil(
        100 * try_divide(size(array_distinct("pairs")), size("pairs"))
    )
    tokenized = tokenized.withColumns(
        {"panel": pmod(array_min("pairs"), N_SAMPLE_GROUPS), "weight": distinct_percent}
    )
    occurrences = tokenized.select(
        "lang", "panel", "weight", explode_outer(words).alias("word")
    )
    # Words that are too long to be common words are counted together under a null key.
    short_word = when(
        length("word") <= thresholds.max_common_letters, col("word")
    ).alias("word")
    frequencies = materialize(
        occurrences.groupBy("lang", "panel", short_word).agg(
            F.sum("weight").alias("count")
        )
    )

    counts_by_group = array(
        *(
            expr(f"sum(if(panel = {panel}, count, 0))")
            for panel in range(N_SAMPLE_GROUPS)
        )
    )
    alphabetic_words = frequencies.where(col("word").rlike(r"^[\p{L}\p{M}]+\z"))
    word_counts = alphabetic_words.groupBy("lang", "word").agg(
        counts_by_group.alias("counts")
    )
    # Safe to broadcast: one row per language, so at most ``max_languages`` rows.
    group_totals = broadcast(
        frequencies.groupBy(col("lang").alias("sized_lang")).agg(
            counts_by_group.alias("sizes")
        )
    )

    def median_of_sorted(values: Column) -> Column:
        return (
            values[shiftright(size(values) - 1, 1)]
            + values[shiftright(size(values), 1)]
        ) / 2

    shares = sort_array(array_compact(zip_with("counts", "sizes", try_divide)))
    with_totals = word_counts.join(
        group_totals, col("lang").eqNullSafe(col("sized_lang"))
    )
    return with_totals.select(
        "lang", "word", let(shares, median_of_sorted).alias("share")
    ).where("share > 0")


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    references: list[LanguageReference] | None = None,
) -> DataFrame:
    """Return the id, quality metrics and ``kept`` flag for each row of ``doc_id, text, lang``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` (words inside three-word windows that occur more than once),
    ``base_failed``, and after ``kept`` the ``class_distance`` and ``word_distance`` to the reference of
    ``reference_lang``. References are fitted on ``docs`` unless provided.

    A document whose language is null or has no reference is compared with the nearest reference. If there are no
    references, the distances are null and only the base rules apply. A null text is treated as empty and fails
    them. Texts are never truncated. Null ids and duplicate ids or rows are evaluated like any other row,
    extra columns are ignored, and empty input gives an empty result.
    """
    evaluated = _with_quality_result(
        docs.select("doc_id", "text", "lang"), "verdict", thresholds, references
    )
    return evaluated.select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    references: list[LanguageReference] | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    result_col = unique_column_name(docs, "verdict")
    return (
        _with_quality_result(docs, result_col, thresholds, references)
        .where(col(result_col)["kept"])
        .drop(result_col)
    )


def _with_quality_result(
    docs: DataFrame,
    result_col: str,
    thresholds: QualityThresholds,
    references: list[LanguageReference] | None,
) -> DataFrame:
    references = fit_references(docs, thresholds) if references is None else references
    all_refs = nested_literal(
        [dataclasses.asdict(reference) for reference in references], REFERENCES_SCHEMA
    )
    lang_refs = F.filter(
        all_refs, lambda reference: reference["lang"] == col("lang").cast("string")
    )
    candidate_refs = let(
        lang_refs, lambda matches: when(size(matches) > 0, matches).otherwise(all_refs)
    )
    all_common_words = {word for reference in references for word in reference.words}

    # Use separate columns because they get code generation, unlike the arguments of higher-order array functions.
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    windows_col = unique_column_name(docs, "windows")
    tokenized = docs.withColumn(
        words_col, extract_matches(text, WORD_PATTERN)
    ).withColumn(windows_col, _sorted_window_hashes(col(words_col)))
    metrics = _compute_metrics(text, col(words_col), col(windows_col), all_common_words)
    return with_column_once(
        tokenized,
        result_col,
        let(metrics, lambda m: _apply_rules(m, candidate_refs, thresholds)),
    ).drop(words_col, windows_col)


def _compute_metrics(
    text: Column, words: Column, windows: Column, all_common_words: set[str]
) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\x0b\x0c\r")) != ""
    )
    return let(
        _strip_common_chars(text),
        lambda stripped: struct(
            size(words).cast("bigint").alias("n_words"),
            length(regexp_replace(stripped, f"[^{SYMBOLS}]+", ""))
            .cast("bigint")
            .alias("n_symbols"),
            let(lines, lambda arr: size(arr) - size(array_distinct(arr)))
            .cast("bigint")
            .alias("n_dup_lines"),
            _count_repeated_words(words, windows).alias("n_repeat_words"),
            _char_class_counts(text, stripped).alias("classes"),
            F.filter(words, lambda word: word.isin(*all_common_words)).alias("common"),
        ),
    )


def _apply_rules(
    metrics: Column, references: Column, thresholds: QualityThresholds
) -> Column:
    n_words = metrics["n_words"]
    n_chars = total(metrics["classes"])
    base_failed = (n_words < thresholds.min_words) | (
        100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
    )

    def compare_to_reference(reference: Column) -> Column:
        word_counts = _word_counts(metrics["common"], n_words, reference["words"])
        divergences = struct(
            _js_divergence(metrics["classes"], reference["classes"]).alias("classes"),
            _js_divergence(word_counts, reference["shares"]).alias("words"),
        )
        lang = reference["lang"].alias("lang")
        return let(
            divergences,
            lambda div: struct(
                (div["classes"] + div["words"]).alias("sum"), div.alias("of"), lang
            ),
        )

    def is_outlier(
        divergence: Column,
        max_distance: float,
        sample_size: Column,
        min_sample_size: int,
        n_bins: int,
    ) -> Column:
        expected_divergence = (n_bins - 1) / (
            8 * math.log(2) * greatest(sample_size, lit(1))
        )
        return coalesce(
            (sample_size >= min_sample_size)
            & (
                divergence
                > max_distance**2 + thresholds.chance_allowance * expected_divergence
            ),
            lit(False),
        )

    def build_result(nearest: Column) -> Column:
        class_divergence = nearest["of"]["classes"]
        word_divergence = nearest["of"]["words"]
        classes_failed = is_outlier(
            class_divergence,
            thresholds.max_class_distance,
            n_chars,
            thresholds.min_chars,
            N_CHAR_CLASSES,
        )
        words_failed = is_outlier(
            word_divergence,
            thresholds.max_word_distance,
            n_words,
            thresholds.min_words,
            thresholds.n_common_words + 1,
        )
        return struct(
            n_words.alias("n_words"),
            (n_chars - metrics["classes"][0]).alias("word_chars"),
            *(
                metrics[name].alias(name)
                for name in ("n_symbols", "n_dup_lines", "n_repeat_words")
            ),
            base_failed.alias("base_failed"),
            (~(base_failed | classes_failed | words_failed)).alias("kept"),
            sqrt(class_divergence).alias("class_distance"),
            sqrt(word_divergence).alias("word_distance"),
            nearest["lang"].alias("reference_lang"),
        )

    return let(array_min(transform(references, compare_to_reference)), build_result)


def _slice_from(values: Column, start: int) -> Column:
    return F.slice(values, start + 1, size(values))


def _sorted_window_hashes(words: Column) -> Column:
    """Return one sorted long per word window, with its hash in the upper 32 bits and its start index in the lower 32."""

    def pack_window(word: Column, start: Column) -> Column:
        next_words = (get(words, start + offset) for offset in range(1, WINDOW_WORDS))
        return shiftleft(xxhash64(word, *next_words), 32).bitwiseOR(start)

    return sort_array(transform(words, pack_window))


def _count_repeated_words(words: Column, sorted_windows: Column) -> Column:
    """Count the words covered by repeated windows. Only windows with equal hashes are compared by text."""

    def pair_if_same_hash(left: Column, right: Column) -> Column:
        return when(
            shiftright(left.bitwiseXOR(right), 32) == 0, array(left, right)
        ).otherwise(array())

    def get_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def starts_if_same_text(left: Column, right: Column) -> Column:
        starts = array(left["start"], right["start"])
        return when(left["words"] == right["words"], starts).otherwise(array())

    def match_adjacent(
        sorted_values: Column, match_fn: Callable[[Column, Column], Column]
    ) -> Column:
        return let(
            sorted_values,
            lambda arr: array_distinct(
                flatten(zip_with(arr, _slice_from(arr, 1), match_fn))
            ),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = zip_with(
            starts,
            _slice_from(starts, 1),
            lambda start, next_start: least(next_start - start, lit(WINDOW_WORDS)),
        )
        return total(gaps)

    hash_matches = match_adjacent(sorted_windows, pair_if_same_hash)
    candidate_starts = transform(
        hash_matches, lambda window: window.bitwiseAND(2**32 - 1).cast("int")
    )
    return let(
        sort_array(
            match_adjacent(
                sort_array(transform(candidate_starts, get_window)), starts_if_same_text
            )
        ),
        count_covered_words,
    )


def _strip_common_chars(text: Column) -> Column:
    return regexp_replace(text, COMMON_CHARS_PATTERN, "")


def _char_class_counts(text: Column, stripped: Column) -> Column:
    """Return the character class histogram of ``text``. ``stripped`` is the same text without the common characters."""
    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    n_whitespace = n_spaces + length(regexp_replace(stripped, WORD_PATTERN, ""))

    def build_histogram(non_plain: Column) -> Column:
        classes = MARKED_CHAR_CLASSES.values()
        patterns = [
            *(f"[^{char_class}]+" for char_class in classes),
            f"[{''.join(classes)}]+",
        ]
        counts = [
            length(regexp_replace(non_plain, pattern, "")) for pattern in patterns
        ]
        return let(
            n_whitespace,
            lambda n: array(n, length(text) - n - length(non_plain), *counts),
        )

    return let(regexp_replace(stripped, PLAIN_CHARS_PATTERN, ""), build_histogram).cast(
        "array<bigint>"
    )


def _word_counts(words: Column, n_words: Column, common_words: Column) -> Column:
    counts = transform(
        common_words,
        lambda word: (size(words) - size(array_remove(words, word))).cast("bigint"),
    )
    return let(counts, lambda arr: array_append(arr, n_words - total(arr)))


def _js_divergence(counts: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon divergence (the squared distance), or null for an empty histogram."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_divergence(histogram: Column, n: Column) -> Column:
        terms = zip_with(
            histogram,
            reference,
            lambda count, share: kl_term(count / n, share) + kl_term(share, count / n),
        )
        return when(n > 0, greatest(total(terms, "double") / 2, lit(0.0)))

    return let(
        counts,
        lambda histogram: let(
            total(histogram), lambda n: compute_divergence(histogram, n)
        ),
    )
