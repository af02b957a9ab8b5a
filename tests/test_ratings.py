"""Tests for preparing, storing and profiling ratings."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import rand
from shelfwise.operators import estimates, profiles, ratings
from shelfwise.queries import profiles as queries
from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    create_df,
    collect_rows,
    run_sql,
    write_lines,
    read_output_lines,
)

TYPED_RATING_SCHEMA = "user_id string, item_id string, rating double, ts bigint"
HEADER = "userId,itemId,rating"
RATINGS_PER_USER = {
    "one": 1,
    "two": 2,
    "three": 3,
    "nine": 9,
    "ten": 10,
    "nineteen": 19,
    "twenty": 20,
}
VALID_RATINGS = [
    (user, f"p{n}", float(n % 5 + 1), n)
    for user, count in RATINGS_PER_USER.items()
    for n in range(count)
]

# Synthetic malformed lines; none of them may count toward the user's minimum activity threshold.
INVALID_LINES = {
    "two,p7,five,1": "bad_rating",
    "two,p7,4.0,": "bad_ts",
    "two,,4.0,1": "bad_id",
    "two,p7,4.0,1,x": "bad_shape",
}


@pytest.fixture
def export(tmp_path):
    return write_lines(
        tmp_path / "export.csv",
        [",".join(map(str, row)) for row in VALID_RATINGS] + list(INVALID_LINES),
    )


def read_data_lines(output_dir):
    for part_file in output_dir.glob("part-*"):
        assert part_file.read_text().startswith(HEADER)
    return sorted(line for line in read_output_lines(output_dir) if line != HEADER)


def test_user_histories_preserve_order_across_pages(spark, either_plan):
    rows = [("bulk", f"p{n % 50:02}", float(n % 3), n // 100) for n in range(2500)]
    sorted_rows = sorted(rows, key=lambda row: (row[3], row[1], row[2]), reverse=True)
    expected = [
        ("bulk", [row[1] for row in sorted_rows], [row[2] for row in sorted_rows])
    ]
    assert_rows_equal(
        ratings.build_user_histories(
            create_df(spark, [*rows, ("rare", "p", 1.0, 1)], TYPED_RATING_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("distribution", "filled"),
    [
        ([(1, 4), (200, 9)], [("all", 50, 1.0, 1.01, 4, 100.0)]),
        ([(200, 1)], []),
        (
            [(1, 1), (199, 1)],
            [
                ("all", 0, 1.0, 2.98, 1, 1 / 3.96),
                ("all", 99, 197.02, 199.0, 1, 1 / 3.96),
                ("repeat", 50, 199.0, 199.01, 1, 100.0),
            ],
        ),
    ],
)
def test_histogram_bin_boundaries(spark, distribution, filled):
    bins = collect_rows(
        profiles.activity_histograms(
            create_df(spark, distribution, "n_ratings bigint, n_users bigint")
        )
    )
    assert len(bins) == 100 * len({row[0] for row in filled})
    assert_rows_equal([row for row in bins if row[4]], filled)


def test_estimated_reach_is_within_tolerance_and_ignores_duplicates(spark):
    rng = random.Random(8)
    counts_by_ts = {
        datetime(2023, 1, 31, 23, 59): 20_000,
        datetime(2023, 2, 1): 300,
        datetime(2023, 4, 9): 0,
    }
    ts_by_month = {f"{ts:%Y-%m}": ts for ts in counts_by_ts}
    counts_by_month = {month: counts_by_ts[ts] for month, ts in ts_by_month.items()}
    pairs = {
        month: [
            (f"u{rng.randrange(30_000)}", f"p{rng.randrange(900)}") for _ in range(n)
        ]
        for month, n in counts_by_month.items()
    }
    rows = [
        (*pair, None, None, "toys", ts_by_month[month])
        for month in ts_by_month
        for pair in [*pairs[month], ("", None)]
    ]
    raw_df = create_df(spark, rows, "ratings_raw")

    actual = sorted(collect_rows(estimates.estimate_monthly_reach(raw_df.coalesce(1))))
    assert [row[1:3] for row in actual] == [
        (month, n + 1) for month, n in counts_by_month.items()
    ]
    cumulative_users = set()
    for _, month, _, *approx_counts in actual:
        users = {user for user, _ in pairs[month]}
        cumulative_users |= users
        for approx, exact in zip(
            approx_counts,
            (
                len(users),
                len({item for _, item in pairs[month]}),
                len(cumulative_users),
            ),
        ):
            assert abs(approx - exact) <= max(3, 0.05 * exact)
    reach_with_duplicates = estimates.estimate_monthly_reach(
        raw_df.union(raw_df).orderBy(rand(1)).repartition(5)
    )
    assert [row[3:] for row in sorted(collect_rows(reach_with_duplicates))] == [
        row[3:] for row in actual
    ]


def test_approx_quantiles_are_within_rank_error_tolerance(spark):
    quantiles = collect_rows(
        queries.approx_activity_quantiles(spark, get_dataset_path("sf0.01"))
    )
    assert len(quantiles) == 10
    for side, permille, value in quantiles:
        [(fraction_below, fraction_at_or_below)] = run_sql(
            get_dataset_path("sf0.01"),
            f"""SELECT avg((n < {value})::INT), avg((n <= {value})::INT)
                FROM (SELECT count(*) AS n FROM ratings_raw WHERE {side}_id <> '' GROUP BY {side}_id)""",
        )
        assert (
            fraction_below < fraction_at_or_below
            and fraction_below - 0.0005
            <= permille / 1000
            <= fraction_at_or_below + 0.0005
        )
