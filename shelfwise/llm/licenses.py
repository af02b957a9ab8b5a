"""Licence notice detection using built-in Spark functions, without shuffling document text.

Each text is split into blocks, and a block matches a template if it contains enough of the template's
distinct words. This is an exact set-similarity join: with words sorted by ascending corpus frequency,
the prefix, length and positional filters (Xiao et al., WWW 2008) produce no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfwise.llm.columns import (
    nested_literal,
    let,
    extract_matches,
    text_or_empty,
    with_column_once,
)
from shelfwise.plans.frames import create_small_df

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters. The delimiters are listed individually
# because Java matches listed characters with a lookup table, which is much faster than testing ranges.
WORD_PATTERN = "[^{}]+".format(
    "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Split on a line break only after the end of a sentence or before a blank line, so wrapped notices stay in one block.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"

# Phrases that identify a licence anywhere in a text, mapped to their labels.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, text) pairs for common notices and the opening sentences of common licences.
LICENSE_TEMPLATES = (
    ("agpl", "under the GNU Affero General Public License"),
    ("agpl", "SPDX-License-Identifier: AGPL"),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl", "under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "under the GNU Lesser General Public License"),
    ("lgpl", "SPDX-License-Identifier: LGPL"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

Templates = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: Templates = LICENSE_TEMPLATES,
    threshold_pct: int = 90,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
) -> DataFrame:
    """Find licence phrase mentions and template matches in each ``doc_id, text`` row.

    Returns ``doc_id, n_words`` and:

    - ``n_base``: the number of phrase mentions.
    - ``first_word``, ``last_word``: the word offsets at which the first and last mentions start.
    - ``base_labels``: the labels of the mentioned phrases.
    - ``labels``: ``base_labels`` plus the labels of the matching templates.
    - ``score``: the highest containment of any matching template, or 0 if none match.

    Within a block, a template's label is suppressed if another template matches a strict superset of its
    matched words, so "CC BY-NC" suppresses "CC BY". Templates that match the same words all keep their labels.

    Null text is treated as empty, with no words, labels or mentions. Texts are never truncated. Each input
    row produces one output row, including duplicate rows and null or duplicate ids. Other columns are
    ignored, and empty input returns an empty result.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    row_key = struct("doc_id", xxhash64("text").alias("version"))
    matches_df = find_matching_blocks(
        texts_df.select(row_key.alias("doc_id"), "text"), templates, threshold_pct
    )
    blocks_df = matches_df.groupBy(col("doc_id").alias("row"), "block").agg(
        collect_set(struct("label", "shared")).alias("matches"),
        F.max("containment").alias("score"),
    )

    def is_most_specific(candidate: Column) -> Column:
        def is_strict_superset(other: Column) -> Column:
            is_superset = size(array_except(candidate["shared"], other["shared"])) == 0
            return is_superset & (size(other["shared"]) > size(candidate["shared"]))

        return ~exists("matches", is_strict_superset)

    block_labels_df = blocks_df.select(
        "row",
        "score",
        explode(F.filter("matches", is_most_specific)["label"]).alias("label"),
    )
    doc_labels_df = block_labels_df.groupBy("row").agg(
        collect_set("label").alias("found"), F.max("score").alias("score")
    )

    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("bigint")
    mentions = _find_mentions(col("text"), phrases)
    mentions_df = texts_df.select(
        row_key.alias("row"), n_words.alias("n_words"), mentions.alias("base")
    )
    base_labels = col("base.labels")
    return mentions_df.join(doc_labels_df, "row", "left").select(
        "row.doc_id",
        "n_words",
        "base.n_base",
        "base.first_word",
        "base.last_word",
        concat_ws(",", base_labels).alias("base_labels"),
        concat_ws(
            ",", sort_array(array_union(base_labels, coalesce("found", array())))
        ).alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame, templates: Templates = LICENSE_TEMPLATES, threshold_pct: int = 90
) -> DataFrame:
    """Match blocks of ``doc_id, text`` to templates with at least ``threshold_pct`` percent word containment.

    Returns one row per pair: ``doc_id``, the zero-based ``block`` and ``template`` indices, the template's
    ``label``, the ``containment`` (fraction of its distinct words found in the block) and the ``shared`` words.
    """
    word_sets = [
        set(re.findall(WORD_PATTERN, template_text.lower()))
        for _, template_text in templates
    ]
    if not word_sets or not all(word_sets) or not 0 < threshold_pct <= 100:
        raise ValueError("templates must have words, and percent must be from 1 to 100")
    vocabulary = _sort_words_by_frequency(docs, set().union(*word_sets))
    rank = {word: position for position, word in enumerate(vocabulary)}

    # Prefix filter: a matching block must contain a word from the template's prefix, so only prefixes are indexed.
    entries = []
    for template_id, ((label, _), words) in enumerate(zip(templates, word_sets)):
        sorted_words, required_overlap = sorted(words, key=rank.get), -(
            -threshold_pct * len(words) // 100
        )
        prefix = sorted_words[: len(sorted_words) - required_overlap + 1]
        entries += [
            (word, position, template_id, label, sorted_words, required_overlap)
            for position, word in enumerate(prefix)
        ]
    schema = "word string, template_place int, template int, label string, template_words array<string>, needed int"
    index_df = broadcast(create_small_df(docs.sparkSession, entries, schema))
    indexed_words = {entry[0] for entry in entries}
    min_overlap = min(entry[-1] for entry in entries)

    def get_sorted_vocab_words(words: Column) -> Column:
        has_indexed_word = exists(words, lambda word: word.isin(*indexed_words))
        return when(
            has_indexed_word,
            array_intersect(nested_literal(vocabulary, "array<string>"), words),
        )

    blocks_df = docs.select(
        "doc_id",
        posexplode(split(lower("text"), BLOCK_END_PATTERN)).alias("block", "text"),
    )
    blocks_df = with_column_once(
        blocks_df,
        "words",
        let(extract_matches(col("text"), WORD_PATTERN), get_sorted_vocab_words),
    ).drop("text")
    blocks_df = blocks_df.where(size("words") >= min_overlap)
    block_prefix = F.slice("words", 1, size("words") - min_overlap + 1)
    probes_df = blocks_df.select("*", posexplode(block_prefix).alias("place", "word"))

    is_long_enough = size("words") >= col("needed")
    overlap_upper_bound = least(
        size("words") - col("place"), size("template_words") - col("template_place")
    )
    candidates_df = probes_df.join(index_df, "word").where(
        is_long_enough & (overlap_upper_bound >= col("needed"))
    )
    verified_df = with_column_once(
        candidates_df, "shared", array_intersect("words", "template_words")
    )
    # The join emits a pair once per shared prefix word; deduplicate by keeping only the first shared word's row.
    verified_df = verified_df.where(
        (col("shared")[0] == col("word")) & (size("shared") >= col("needed"))
    )
    containment = size("shared") / size("template_words")
    return verified_df.select(
        "doc_id",
        "block",
        "template",
        "label",
        containment.alias("containment"),
        "shared",
    )


def _sort_words_by_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency. Other words cannot contribute to a match."""
    words_df = docs.select(
        explode(extract_matches(lower("text"), WORD_PATTERN)).alias("word")
    )
    counts = dict(
        words_df.where(col("word").isin(*vocabulary)).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _find_mentions(text: Column, phrases: Mapping[str, str]) -> Column:
    """Return a struct with the count, first and last word offsets, and labels of the phrase matches in ``text``."""
    tokenized_phrases = [
        (re.findall(WORD_PATTERN, phrase.lower()), label)
        for phrase, label in phrases.items()
    ]

    def find_phrase(words: Column, phrase: list[str], label: str) -> Column:
        def match_at(word: Column, start: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, start + 1, len(phrase)) == lit(phrase)
            )
            return when(
                is_match,
                struct(start.cast("bigint").alias("start"), lit(label).alias("label")),
            )

        return array_compact(transform(words, match_at))

    def summarize(mentions: Column) -> Column:
        return struct(
            size(mentions).cast("bigint").alias("n_base"),
            array_min(mentions["start"]).alias("first_word"),
            array_max(mentions["start"]).alias("last_word"),
            sort_array(array_distinct(mentions["label"])).alias("labels"),
        )

    # Skip tokenization for texts that do not contain the last word of any phrase.
    may_contain_phrase = text.rlike(
        "(?i)" + "|".join(sorted({phrase[-1] for phrase, _ in tokenized_phrases}))
    )
    words = when(
        may_contain_phrase,
        extract_matches(
            translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower()), WORD_PATTERN
        ),
    ).otherwise(array())
    return let(
        let(
            words,
            lambda tokens: concat(
                *(find_phrase(tokens, *entry) for entry in tokenized_phrases)
            ),
        ),
        summarize,
    )
