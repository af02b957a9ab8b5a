"""Tests that search parallelism scales with the input, so no task processes a fixed fraction of the corpus."""

from __future__ import annotations

import json
from datetime import datetime

from shelfwise.operators import search, tfidf
from shelfwise.operators.terms import TermSet
from shelfwise.streaming.text import SearchAlerts
from tests.support import create_df, collect_rows, stage_metrics

TEXTS = [(n, f"word{n % 2} other{n}") for n in range(120)]
SEARCHES = [(0, "word0"), (1, "word1")]


def build_weights_and_searches(spark):
    weights_df = tfidf.compute_tfidf_weights(
        create_df(spark, TEXTS, "doc_id bigint, text string"), TermSet.of([])
    )
    return weights_df, search.SavedSearches(
        create_df(spark, SEARCHES, "search_id bigint, query_text string")
    )


def test_search_alerts_task_count_scales_with_batch_size(spark, tmp_path, monkeypatch):
    weights_df, searches = build_weights_and_searches(spark)
    job = SearchAlerts(
        spark,
        str(tmp_path),
        tfidf.Weighting.fit(weights_df, len(TEXTS)),
        searches,
        threshold=0.0,
    )
    lines = [
        (n, datetime(2024, 1, 1), json.dumps({"reviewText": text})) for n, text in TEXTS
    ]
    monkeypatch.setattr(tfidf, "MERGED_TEXTS_PER_TASK", 3)
    with stage_metrics(spark) as stages:
        job.apply(job.prepare(create_df(spark, lines, "review_json_lines")), 0)
    assert sorted(row[:2] for row in collect_rows(job.read())) == [
        (n, n % 2) for n, _ in TEXTS
    ]
    assert max(stage.numTasks() for stage in stages) >= len(TEXTS) / 3


def test_coverage_task_count_scales_with_match_count(spark, monkeypatch):
    weights_df, searches = build_weights_and_searches(spark)
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 3)
    with stage_metrics(spark) as stages:
        assert sorted(collect_rows(searches.coverage(weights_df))) == [
            (0, 1, 0, 60, 60),
            (1, 1, 0, 60, 60),
        ]
    assert max(stage.numTasks() for stage in stages) >= len(TEXTS) / 3


def test_scoring_task_count_scales_with_match_count(spark, monkeypatch):
    weights_df, searches = build_weights_and_searches(spark)
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 3)
    with stage_metrics(spark) as stages:
        assert sorted(
            row[:3] for row in collect_rows(searches.best_documents(weights_df, 1))
        ) == [(0, 1, 0), (1, 1, 1)]
    assert max(stage.numTasks() for stage in stages) >= len(TEXTS) / 3
