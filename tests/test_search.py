"""Tests for TF-IDF weights, keyword search and the saved index."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from shelfwise.jobs import search as jobs
from shelfwise.operators import search, terms, tfidf
from shelfwise.operators.postings import build_posting_blocks
from shelfwise.operators.saved_index import SavedIndex
from shelfwise.operators.terms import TermSet
from shelfwise.queries import search as queries
from shelfwise.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_rows,
    stopping_at,
    write_lines,
    write_parquet,
    read_output_lines,
)

DOCUMENTS = [
    ("d-1", "Red red fox."),
    ("d-2", "The fox_hunt"),
    ("d-3", "Blue sky"),
    ("d-4", "The..."),
]
STOPWORDS = TermSet.of(["the"])
QUERY = TermSet.of(["red", "fox"])
EXPECTED_SCORES = [("d-1", 0.913704), ("d-2", 0.316228), ("d-3", 0.0)]


def documents(spark, rows=DOCUMENTS):
    return create_df(spark, rows, "doc_id string, text string")


def create_updates_df(spark, *rows):
    timestamped_rows = [
        (doc_id, text, datetime(2024, 1, day), day) for doc_id, text, day in rows
    ]
    return create_df(
        spark,
        timestamped_rows,
        "doc_id string, text string, received_at timestamp_ntz, line_id bigint",
    )


def rebuild_index_rows(spark, rows):
    unit_weights_df = tfidf.unit_weights(
        tfidf.compute_tfidf_weights(documents(spark, rows), STOPWORDS)
    )
    return collect_rows(
        unit_weights_df.select("doc_id", "term", "tf", "df", "weight", "unit_weight")
    )


@pytest.fixture
def files(tmp_path):
    reviews = [
        json.dumps({"reviewerID": "d", "asin": doc_id[-1], "reviewText": text})
        for doc_id, text in DOCUMENTS
    ]
    # Synthetic invalid records that must be skipped: a numeric reviewer ID, a missing product ID and truncated JSON.
    reviews += ['{"reviewerID": 7, "asin": "8", "summary": "red"}']
    reviews += [
        '{"reviewerID": "d", "summary": "red"}',
        '{"reviewerID": "d", "asin": "9", "summary": "re',
    ]
    return (
        write_lines(tmp_path / "reviews.json", reviews),
        write_lines(tmp_path / "query.txt", ["RED fox", "red"]),
        write_lines(tmp_path / "stop.txt", ["The"]),
    )


def test_weights_and_scores_match_hand_computed_values(spark):
    weights_df = tfidf.compute_tfidf_weights(documents(spark), STOPWORDS)
    expected = [
        ("d-1", "red", 2, 1, 0.783298, 0.933441),
        ("d-1", "fox", 1, 2, 0.301030, 0.358731),
    ]
    assert_rows_equal(
        tfidf.unit_weights(weights_df).where("doc_id = 'd-1'"), expected, 1e-6
    )
    assert_rows_equal(
        search.compute_cosine_scores(weights_df, QUERY), EXPECTED_SCORES, 1e-6
    )
    oov_scores = [("d-1", 0.746036), ("d-2", 0.258199)]
    assert_rows_equal(
        search.compute_cosine_scores(
            weights_df, QUERY.plus("unknown"), only_matches=True
        ),
        oov_scores,
        1e-6,
    )
    assert_rows_equal(
        search.compute_cosine_scores(weights_df, TermSet.of([])),
        [(doc_id, 0.0) for doc_id, _ in EXPECTED_SCORES],
    )


def test_document_with_only_zero_idf_terms_scores_zero(spark):
    weights_df = tfidf.compute_tfidf_weights(
        documents(spark, [("a", "red"), ("b", "red fox")]), STOPWORDS
    )
    assert_rows_equal(
        search.compute_cosine_scores(weights_df, QUERY), [("a", 0.0), ("b", 0.5**0.5)]
    )


def test_trailing_punctuation_adds_empty_query_term(spark):
    lines_df = create_df(spark, [("Red fox,",), ("red",)], "line string")
    assert TermSet.from_lines(lines_df).members == ("", "fox", "red")
    assert TermSet.from_lines(lines_df, keep_empty=False) == QUERY


def test_term_sets_over_inline_limit_fall_back_to_join(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(terms, "MAX_INLINE_TERMS", 1)
    assert_matches_sql(
        queries.search_explain(spark, odd_dir), odd_dir, queries.SEARCH_EXPLAIN_SQL
    )
    stopwords = TermSet.from_lines(
        create_df(spark, [("the red",)], "line string")
    ).plus("sky")
    term_sets_df = terms.with_term_sets(documents(spark), stopwords).selectExpr(
        "doc_id", "sort_array(terms)"
    )
    assert_rows_equal(
        term_sets_df,
        [("d-1", ["fox"]), ("d-2", ["fox", "hunt"]), ("d-3", ["blue"]), ("d-4", [])],
    )


def test_count_terms_explodes_once_with_no_downstream_shuffle(spark):
    plan = get_physical_plan(tfidf.count_terms(documents(spark), STOPWORDS).table)
    assert plan.count("Generate") == 1
    assert "Exchange" not in plan.partition("Generate")[0]


def test_count_terms_avoids_shuffle_for_unique_ids(spark):
    documents_df = documents(spark, [*DOCUMENTS, ("null", None), ("empty", "")])
    term_counts = tfidf.count_terms(documents_df, STOPWORDS, unique_ids=True)
    assert (
        "Exchange" not in get_physical_plan(term_counts.table)
        and term_counts.n_rows == 6
    )
    assert_rows_equal(
        term_counts.table,
        collect_rows(tfidf.count_terms(documents_df, STOPWORDS).table),
    )


def test_query_expansion_stops_when_no_new_terms_remain(spark):
    added_terms_df = search.expand_query(
        tfidf.compute_tfidf_weights(documents(spark), STOPWORDS), TermSet.of(["red"])
    )
    assert_rows_equal(
        added_terms_df, [(1, "fox", 0.358731), (2, "hunt", 0.894427)], 1e-6
    )


def test_posting_blocks_are_consecutive(spark, either_plan):
    counts = [(f"d{n:02}", "common", n) for n in range(25)] + [("d07", "rare", 1)]
    blocks_df = build_posting_blocks(
        create_df(spark, counts[::-1], "doc_id string, term string, tf bigint"),
        block_size=10,
    )
    spans = [range(10), range(10, 20), range(20, 25)]
    expected = [
        ("common", block_id, [f"d{n:02}" for n in span], list(span))
        for block_id, span in enumerate(spans)
    ]
    assert_rows_equal(blocks_df, [*expected, ("rare", 0, ["d07"], [1])])


def test_search_job_writes_ranked_results_and_logs_invalid_lines(
    spark, tmp_path, files, caplog
):
    ranked_df = jobs.search_reviews(spark, *files, str(tmp_path / "out"))
    assert "1 malformed lines and 2 without ids" in caplog.text
    assert_rows_equal(
        ranked_df, [(pos, *row) for pos, row in enumerate(EXPECTED_SCORES, 1)], 1e-6
    )
    assert read_output_lines(tmp_path / "out") == [
        f"{doc_id},{score}" for _, doc_id, score in sorted(collect_rows(ranked_df))
    ]


def test_interrupted_build_resumes_from_completed_stages(spark, tmp_path, files):
    reviews_path, query_path, stopwords_path = files
    index_path = str(tmp_path / "index")
    with stopping_at("/weights", 0):
        jobs.build_index(spark, reviews_path, stopwords_path, index_path)
    with pytest.raises(FileNotFoundError):
        jobs.search_index(spark, index_path, query_path, str(tmp_path / "early"))

    write_lines(tmp_path / "reviews.json", [])
    index_df = jobs.build_index(spark, reviews_path, stopwords_path, index_path)
    assert_rows_equal(
        index_df, [(*row[:3], *row[4:]) for row in rebuild_index_rows(spark, DOCUMENTS)]
    )
    assert_rows_equal(
        jobs.search_index(spark, index_path, query_path, str(tmp_path / "scores")),
        EXPECTED_SCORES,
        1e-6,
    )
    assert "PushedFilters: [In(term" in get_physical_plan(
        SavedIndex(spark, index_path).scores(QUERY)
    )
    assert ("fox", 0, ["d-1", "d-2"], [1, 1]) in collect_rows(
        jobs.export_postings(spark, index_path, str(tmp_path / "blocks"))
    )


def test_incremental_merge_matches_full_rebuild_after_failures_and_reruns(
    spark, tmp_path
):
    index = SavedIndex(spark, str(tmp_path))
    index.build(documents(spark, [*DOCUMENTS, ("d-1", "again")]), STOPWORDS)
    initial_rows = collect_rows(index.read())
    with stopping_at("lengths", 1):
        index.merge(create_updates_df(spark, ("d-3", "abandoned edit", 9)))
    assert_rows_equal(index.read(), initial_rows)

    updates_df = create_updates_df(
        spark,
        ("d-1", "old news", 2),
        ("d-1", "blue hunt", 3),
        ("d-2", "the", 2),
        ("d-5", "red sky", 2),
    )
    index.merge(updates_df)
    version = index.lengths.latest()
    index.merge(updates_df.union(create_updates_df(spark, ("d-1", "stale", 1))))
    assert index.lengths.latest() == version
    assert index.counts.read(
        version
    ).count() == 4 and index.weights.numbers() == index.unit_weights.numbers() == [0]
    merged_rows = [
        ("d-1", "blue hunt"),
        ("d-2", "the"),
        *DOCUMENTS[2:],
        ("d-5", "red sky"),
    ]
    assert_rows_equal(index.read(), rebuild_index_rows(spark, merged_rows))

    index.merge(create_updates_df(spark, ("d-5", "fox", 4)))
    weights_df = tfidf.compute_tfidf_weights(
        documents(spark, [*merged_rows[:-1], ("d-5", "fox")]), STOPWORDS
    )
    assert_rows_equal(
        index.scores(QUERY),
        collect_rows(search.compute_cosine_scores(weights_df, QUERY)),
    )


def test_update_job_reuses_stopwords_from_initial_build(spark, tmp_path, files):
    reviews_path, _, stopwords_path = files
    jobs.build_index(spark, reviews_path, stopwords_path, str(tmp_path / "index"))
    line = json.dumps({"reviewerID": "d", "asin": "3", "summary": "The end"})
    write_parquet(
        tmp_path / "lines.parquet",
        [(1, datetime(2024, 1, 1), line)],
        TABLE_SCHEMAS["review_json_lines"],
    )
    updated_df = jobs.update_index(
        spark, str(tmp_path / "lines.parquet"), str(tmp_path / "index")
    )
    assert_rows_equal(
        updated_df.where("doc_id = 'd-3'").select("term", "unit_weight"), [("end", 1.0)]
    )


def test_phrase_search_matches_within_one_field_and_reuses_index(
    spark, tmp_path, either_plan
):
    rows = [
        ("1", "La la, LA! the end", "of it"),
        ("1", "la_la", "la_la"),
        ("1", "la_la", None),
        ("2", "end the", ""),
    ]
    lines = [
        json.dumps(dict(zip(("asin", "reviewText", "summary"), row), reviewerID="d"))
        for row in rows
    ]
    reviews_path = write_lines(tmp_path / "reviews.json", lines)
    searches_path = tmp_path / "searches.parquet"
    phrases = ["la la", "The end.", "end of", "the", "la unknown", "...", None]
    write_parquet(searches_path, enumerate(phrases), TABLE_SCHEMAS["saved_searches"])
    for path, output in ((reviews_path, "first"), ("gone", "second")):
        matches_df = jobs.search_phrases(
            spark,
            path,
            str(searches_path),
            str(tmp_path / "index"),
            str(tmp_path / output),
        )
        assert_rows_equal(
            matches_df, [(0, "d-1", 5), (1, "d-1", 1), (3, "d-1", 1), (3, "d-2", 1)]
        )


def test_term_count_partition_size_stays_bounded_as_corpus_grows(spark):
    def get_max_partition_size(n_texts):
        texts_df = spark.range(n_texts).selectExpr("id AS doc_id", "'red fox' AS text")
        counts_df = tfidf.count_terms(texts_df, STOPWORDS).table
        return max(
            n
            for _, n in collect_rows(
                counts_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        )

    n_texts = 20_000 * spark.sparkContext.defaultParallelism
    assert get_max_partition_size(3 * n_texts) < 1.5 * get_max_partition_size(n_texts)
