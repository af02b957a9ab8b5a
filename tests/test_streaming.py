"""Tests that streaming jobs produce correct output when restarted after a failure in the second micro-batch."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest

from shelfwise.operators import lists, tfidf
from shelfwise.operators.factor_model import AlsParams, FactorModel
from shelfwise.operators.search import SavedSearches
from shelfwise.operators.terms import TermSet
from shelfwise.plans.workspace import materialize, stage
from shelfwise.sources.readers import stream_table
from shelfwise.sources.schemas import TABLE_SCHEMAS
from shelfwise.streaming import ratings, recommender, text
from shelfwise.streaming.base import StreamJob
from tests.linear_algebra import (
    assert_top_k_lists,
    assert_vectors_close,
    solve_least_squares,
    collect_vectors,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    list_scratch_folders,
    stopping_at,
    write_parquet,
)

WEEK = ratings.WEEK_SECONDS
LOADED_AT = datetime(1970, 1, 15, 0, 0, 0, 999_999)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that streams batches through a job, injects a failure and resumes with a new instance.

    The first instance fails once ``table`` reaches ``version``. If no table is given, it fails after the
    second micro-batch is fully written but before Spark commits it to the checkpoint.
    """

    def run_with_restart(make_job, batches, table=None, version=1):
        job = make_job(spark, str(tmp_path / "job"))
        for batch_id, rows in enumerate(batches):
            write_parquet(
                tmp_path / "inbox" / f"{batch_id}.parquet",
                rows,
                TABLE_SCHEMAS[job.source],
            )
            os.utime(
                tmp_path / "inbox" / f"{batch_id}.parquet",
                (1e9 + batch_id, 1e9 + batch_id),
            )
        stream_df = stream_table(
            spark, str(tmp_path / "inbox"), job.source, files_per_batch=1
        )

        def apply_then_fail(batch_df, batch_id, original_apply=job.apply):
            original_apply(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

        if not table:
            job.apply = apply_then_fail
        with stopping_at(table, version):
            job.catch_up(stream_df)
        restarted_job = make_job(spark, str(tmp_path / "job"))
        initial_folders = list_scratch_folders(spark)
        restarted_job.catch_up(stream_df)
        assert list_scratch_folders(spark) <= initial_folders
        return restarted_job

    return run_with_restart


def make_raw_ratings(*rows):
    return [
        (user, item, str(rating), str(ts), "toys", LOADED_AT)
        for user, item, rating, ts in rows
    ]


def make_received_rows(first_id, *lines):
    return [(first_id + n, LOADED_AT, line) for n, line in enumerate(lines)]


def test_word_counts(run):
    batches = [[("f", n, line)] for n, line in enumerate(["a b a", "b, c.", ""])]
    assert_rows_equal(
        run(text.WordCounts, batches).read(), [("a", 2), ("b", 2), ("c", 1), ("", 2)]
    )


def test_running_job_processes_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = text.WordCounts(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path / "inbox"), job.source),
        every="100 milliseconds",
    )
    try:
        assert_rows_equal(job.read(), [])
        write_parquet(
            tmp_path / "draft.parquet",
            [("f", 1, "late late")],
            TABLE_SCHEMAS[job.source],
        )
        (tmp_path / "draft.parquet").rename(tmp_path / "inbox" / "1.parquet")
        query.processAllAvailable()
        assert_rows_equal(job.read(), [("late", 2)])
    finally:
        query.stop()


@pytest.mark.parametrize("table", [None, "changes"])
def test_vocabulary_counts_each_document_once(run, table):
    def make_reviews(*rows):
        return [
            (author, "p", None, None, body, None, None, None, LOADED_AT)
            for author, body in rows
        ]

    batches = [
        make_reviews(("a", "red Red the"), (None, "lost")),
        make_reviews(("b", "red"), ("b", "red"), ("a", "fox")),
        make_reviews(("a", "red fox")),
    ]
    job = run(lambda *args: text.Vocabulary(*args, TermSet.of(["the"])), batches, table)
    assert_rows_equal(job.read(), [("red", 2, 5), ("fox", 1, 2)])


def test_search_alerts(spark, run):
    corpus_df = create_df(spark, enumerate(["red the", "fox the", "sky"]), "documents")
    weighting = tfidf.fit_corpus_weighting(corpus_df, TermSet.of(["the"]))
    long_query = " ".join(["red", *(f"w{n}" for n in range(30))])
    searches = SavedSearches(
        create_df(
            spark,
            [(1, "red"), (2, "fox the"), (3, None), (4, long_query)],
            "saved_searches",
        )
    )
    batches = [
        make_received_rows(10, '{"reviewText": "red unknown the"}', "red"),
        make_received_rows(20, '{"reviewText": "red", "summary": "fox"}'),
        make_received_rows(30, '{"summary": "sky"}'),
    ]
    job = run(lambda *args: text.SearchAlerts(*args, weighting, searches), batches)
    assert_rows_equal(job.read(), [(10, 1, 1.0), (20, 1, 0.5**0.5), (20, 2, 0.5)])


def test_encoded_ratings_are_deduplicated_with_stable_codes(run):
    batches = [
        make_received_rows(10, "m,x,4.0,1", "m,x,4,1", "broken"),
        make_received_rows(20, "a,x,2.0,2", "m,b,0.0,3"),
        make_received_rows(30, '"m",x, 4.00,01', "m,b,-0.0,3", "a,b,five,1"),
    ]
    job = run(ratings.EncodedRatings, batches, "job/ratings")
    assert_rows_equal(
        job.read(),
        [("m", "x", 4.0, 1, 0, 0), ("a", "x", 2.0, 2, 1, 0), ("m", "b", 0.0, 3, 0, 1)],
    )
    rejected = [
        (12, LOADED_AT, "broken", "bad_shape"),
        (32, LOADED_AT, "a,b,five,1", "bad_rating"),
    ]
    assert_rows_equal(job.quarantine.read_all(), rejected)


def test_buffered_ratings_are_emitted_when_user_reaches_three_ratings(run, either_plan):
    slow_user_rows = [
        ("slow", "x", 1.0, 1),
        ("slow", "x", 1.0, 1),
        ("slow", "y", 2.0, 0),
    ]
    bulk_user_rows = [("bulk", "x", 5.0, 7)] * 8
    batches = [
        make_raw_ratings(slow_user_rows[0], ("rare", "x", 3.0, 1), *bulk_user_rows),
        make_raw_ratings(
            slow_user_rows[1], ("rare", "x", "bad", 1), ("bulk", "z", 4.0, 8)
        ),
        make_raw_ratings(slow_user_rows[2], ("rare", "y", 3.0, 1)),
    ]
    job = run(ratings.ActiveUserRatings, batches, "users/changes")
    for batch_id, expected in enumerate(
        [bulk_user_rows, [("bulk", "z", 4.0, 8)], slow_user_rows]
    ):
        assert_rows_equal(job.passed.read(batch_id), expected)


def test_activity_distribution_removes_users_from_previous_bucket(run):
    batches = [
        make_raw_ratings(*((user, None, "bad", "") for user in users))
        for users in ("aab", ["b", "c", "", None], "ab")
    ]
    assert_rows_equal(
        run(ratings.ActivityDistribution, batches, "counts").read(), [(1, 1), (3, 2)]
    )


def test_late_ratings_update_their_event_time_week(run):
    batches = [
        make_raw_ratings(("a", "x", 4, WEEK), ("a", "x", 1, -1)),
        make_raw_ratings(("b", "x", 5, 2 * WEEK)),
        make_raw_ratings(("c", "x", 1, 2 * WEEK - 1)),
    ]
    expected = [
        ("x", -WEEK, 1, 1.0, 1),
        ("x", WEEK, 2, 2.5, 0),
        ("x", 2 * WEEK, 1, 5.0, 0),
    ]
    assert_rows_equal(
        run(ratings.WeeklyItemRatings, batches, "changes").read(), expected
    )


def test_recent_history_is_ordered_by_event_time(run):
    batches = [
        make_raw_ratings(
            ("u", "a", 1, 5), ("u", "b", 1, 6), ("u", "c", 1, 7), ("v", "a", 2, 1)
        ),
        make_raw_ratings(("u", "a", 2, 9), ("u", "c", 5, 1)),
        make_raw_ratings(("u", "a", 1, 9), ("u", "b", 4, 7), ("u", "c", 3, 7)),
    ]
    job = run(lambda *args: ratings.RecentHistory(*args, k=2), batches)
    assert_rows_equal(
        job.read(),
        [("u", 1, "a", 2.0, 9), ("u", 2, "c", 3.0, 7), ("v", 1, "a", 2.0, 1)],
    )


def test_conversion_counts_each_user_once_at_best_rank(spark, run):
    recs_df = create_df(
        spark,
        [(user, pos, 10 + pos, 0.0) for user in (1, 2) for pos in (1, 2, 3)],
        "saved_recs",
    )
    train_df = create_df(spark, [(2, 11, None)], "ratings_train")
    batches = [
        [(1, 12, 5.0), (2, 11, 5.0)],
        [(1, 11, None), (3, 11, 5.0)],
        [(1, 13, 5.0), (2, 13, 1.0), (4, 1, 1.0)],
    ]
    job = run(
        lambda *args: recommender.ConversionTracker(*args, recs_df, train_df, max_k=2),
        batches,
        "rates",
    )
    assert_rows_equal(job.rates.read(0), [(1, 0, 2, 0.0), (2, 1, 2, 0.5)])
    assert_rows_equal(job.read(), [(1, 1, 4, 0.25), (2, 2, 4, 0.5)])


def test_predictions_flag_cold_start_pairs(spark, run):
    schema = "id bigint, n_ratings bigint, features array<float>"
    users_df, items_df = (
        create_df(spark, [(1, 1, vector)], schema) for vector in ([1, 2], [3, 4])
    )
    model = FactorModel.of(users_df, items_df, AlsParams(rank=2))
    batches = [[(1, 1, 5.0)], [(1, 1, 5.0), (2, 1, None)], [(1, 2, 3.0)]]
    expected = [(1, 1, 5.0, False, 11.0)] * 2 + [
        (2, 1, None, True, None),
        (1, 2, 3.0, True, None),
    ]
    assert_rows_equal(
        run(lambda *args: recommender.RatingPredictions(*args, model), batches).read(),
        expected,
    )


def test_recommender_refresh_is_up_to_date_after_each_batch(spark, tmp_path, run):
    params = AlsParams(rank=2, iterations=3, penalty=0.1)
    history = [
        (f"u{u}", f"p{i}", float((u * i) % 5 + 1), 1)
        for u in range(60)
        for i in range(12)
        if (u + i) % 3 == 1
    ]
    history += [(f"u{u}", "popular", 4.0, 1) for u in range(10, 60)]

    def make_job(*args):
        job = recommender.RecommenderRefresh(*args, params, k=2)
        job.initialize(
            create_df(
                spark,
                history,
                "user_id string, item_id string, rating double, ts bigint",
            )
        )
        return job

    with stopping_at("items/changes", 0):
        make_job(spark, str(tmp_path / "job"))
    updates = [
        {("u0", "p0"): 5.0, ("new", "fresh"): 9.0},
        {("u0", "p1"): 5.0, ("u1", "fresh"): 2.0, ("u2", "popular"): 1.0},
        {("u3", "dull"): 0.1},
        {},
    ]
    stale_and_invalid = ["u2,p2,1,0", "bad"]
    csv_batches = [
        [f"{user},{item},{rating},2" for (user, item), rating in batch.items()]
        for batch in updates
    ]
    job = run(
        make_job,
        [
            make_received_rows(10 * n, *lines, *stale_and_invalid)
            for n, lines in enumerate(csv_batches)
        ],
        "items/changes",
        2,
    )

    current_ratings = {row[:2]: row[2] for row in history}
    for version, batch in enumerate(updates, 1):
        current_ratings |= batch
        user_factors, item_factors = (
            collect_vectors(table.read(version)) for table in (job.users, job.items)
        )
        for key_index, table in enumerate((job.users, job.items)):
            assert_rows_equal(
                table.read(version).drop("features"),
                Counter(pair[key_index] for pair in current_ratings).items(),
            )
        updated_items = {item for _, item in batch}
        affected_ratings = [
            (item, user, rating)
            for (user, item), rating in current_ratings.items()
            if item in updated_items
        ]
        assert_vectors_close(
            collect_vectors(job.items.changes.read(version)),
            solve_least_squares(affected_ratings, user_factors, params.penalty),
        )
        assert_top_k_lists(
            collect_rows(lists.explode_recommendations(job.lists.read(version))),
            user_factors,
            item_factors,
            2,
            set(current_ratings),
        )
    assert job.lists.changes.read(3).count() < len(user_factors) / 2


def test_long_running_stream_cleans_up_scratch_data(spark, tmp_path):
    class CopyJob(StreamJob):
        source, held = "stopword_lines", []

        def prepare(self, stream):
            return stream

        def apply(self, batch_df, batch_id):
            materialize(stage(batch_df, reader=spark))
            self.held.append(len(list_scratch_folders(spark) - initial_folders))

        def read(self):
            raise NotImplementedError

    for batch_id in range(20):
        write_parquet(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            [("line",)],
            TABLE_SCHEMAS[CopyJob.source],
        )
    initial_folders = list_scratch_folders(spark)
    CopyJob(spark, str(tmp_path / "job")).catch_up(
        stream_table(spark, str(tmp_path / "inbox"), CopyJob.source, 1)
    )
    assert (
        len(CopyJob.held) == 20
        and max(CopyJob.held) == 2
        and list_scratch_folders(spark) <= initial_folders
    )
