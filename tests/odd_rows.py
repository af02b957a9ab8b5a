"""A small edge-case dataset. All rows are synthetic, including the corrupt lines.

Each large table is skewed, with one key holding about a third of the rows, and contains exact duplicates.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

WORDS = "red fox Blue sky the AND hunt tree 42 lamp desk cord amp drum reed bow capo pick".split()
EDGE_CASE_TEXTS = [
    "",
    "   ",
    " lead  double trail  ",
    "tab\tsplit no\N{NO-BREAK SPACE}break",
    "fox_hunt it's caf\N{LATIN SMALL LETTER E WITH ACUTE} cafe\N{COMBINING ACUTE ACCENT}s",
    "\N{KELVIN SIGN}ey x\N{SUPERSCRIPT TWO} \N{GRINNING FACE}fox \N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "?!",
    "The the THE",
    'say "red", (fox,1) back\\slash 100%',
]
SEARCHES = [None, "", "?!", "red fox", "red fox", "sky the", "nothing", " ".join(WORDS)]
EDGE_CASE_IDS = [
    None,
    "",
    " u1",
    "U1",
    "007",
    "7",
    "a,b",
    'q"t',
    "#x",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH DIGIT ONE}",
]
EDGE_CASE_RATINGS = [
    None,
    "",
    "4",
    " 4.0 ",
    "4,0",
    "NaN",
    "1e1",
    "10.0",
    "-1.5",
    "4.",
    "4.0\n",
    "\t4",
    "1234567890",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "0",
    "-1",
    "-604801",
    " 5 ",
    "5.0",
    "2023-01-01",
    "9" * 18,
    "9" * 19,
]
LARGE_ID = 2**40


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    return {
        "text_lines": [
            ("a.txt", n, line)
            for n, line in enumerate(
                EDGE_CASE_TEXTS * 2 + [_random_text(rng) for _ in range(20)]
            )
        ],
        "documents": list(
            enumerate(
                [
                    None,
                    "orre ment",
                    "orre ment",
                    "the",
                    *EDGE_CASE_TEXTS,
                    "Thatin ment ment fox",
                ]
            )
        ),
        "stopword_lines": [("The",), ("",), (" and, it's",), ("fox_hunt",), ("the",)],
        "query_lines": [("Red fox,",), ("the RED unknown",)],
        "saved_searches": list(enumerate(SEARCHES)),
        "reviews": _make_reviews(rng),
        "review_json_lines": _make_received_rows(rng, _make_review_lines(rng)),
        "ratings_raw": _make_raw_ratings(rng),
        "rating_csv_lines": _make_received_rows(rng, _make_rating_lines(rng)),
        "ratings_train": _make_encoded_ratings(rng, 260, users=16, items=24),
        "ratings_test": _make_encoded_ratings(rng, 70, users=20, items=27),
        "saved_recs": _make_saved_recs(rng),
    }


def _random_text(rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2022, 10, 1) + timedelta(
        days=rng.randrange(150), microseconds=rng.choice([0, 999_999])
    )


def _random_skewed_key(rng: random.Random, n_keys: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(n_keys)


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _make_reviews(rng: random.Random) -> list[tuple]:
    def make_review(
        reviewer_id: str | None, product_id: str | None, text: str | None
    ) -> tuple:
        rating = _maybe_edge_case(
            rng, float(rng.randint(1, 5)), [None, 0.0, 7.0, math.nan, 2.5]
        )
        return (
            reviewer_id,
            product_id,
            None,
            [],
            text,
            rating,
            rng.choice([None, "", "red", "Sky!"]),
            None,
            _random_timestamp(rng),
        )

    rows = [
        make_review(
            _maybe_edge_case(rng, f"u{rng.randrange(25)}", EDGE_CASE_IDS),
            _maybe_edge_case(rng, f"p{_random_skewed_key(rng, 14)}", EDGE_CASE_IDS),
            _maybe_edge_case(
                rng, _random_text(rng), [None, "two\nlines", *EDGE_CASE_TEXTS]
            ),
        )
        for _ in range(70)
    ]
    doc_id_collisions = [
        make_review("a-b", "c", "drum reed"),
        make_review("a", "b-c", "drum bow"),
    ]
    return rows + doc_id_collisions + [make_review("u0", "p0", "red lamp red")] * 30


def _make_review_lines(rng: random.Random) -> list[str]:
    valid_lines = [
        json.dumps(
            {
                "reviewerID": f"u{_random_skewed_key(rng, 25)}",
                "asin": f"p{_random_skewed_key(rng, 4)}",
                "reviewText": _random_text(rng),
            }
        )
        for _ in range(20)
    ]
    edge_cases = [
        '{"asin": "p1", "reviewerID": "u1", "summary": "only \\u00e9 fox", "overall": 4, "unixReviewTime": 17}',
        '{"reviewerID": "u2", "asin": "p2", "reviewText": 5, "overall": "4", "unixReviewTime": 1.5}',
        '{"reviewerID": 3, "asin": "p2", "reviewText": "red fox"}',
        '{"inner": {"reviewerID": "u1", "asin": "p1"}, "summary": "sky"}',
        '{"reviewerID": "u1", "asin": "p1", "reviewText": "cut',
        '{"reviewerID": "u1", "asin": "p1"} red',
        '[{"reviewerID": "u1", "asin": "p1"}]',
        "null",
        " \t",
        "",
    ]
    return valid_lines + valid_lines[:3] + edge_cases


def _make_raw_fields(rng: random.Random) -> tuple:
    return (
        _maybe_edge_case(rng, f"u{_random_skewed_key(rng, 70)}", EDGE_CASE_IDS),
        _maybe_edge_case(rng, f"p{_random_skewed_key(rng, 14)}", EDGE_CASE_IDS),
        _maybe_edge_case(rng, f"{rng.randint(1, 5)}.0", EDGE_CASE_RATINGS),
        _maybe_edge_case(
            rng,
            str(1_664_582_400 + 86_400 * rng.randrange(0, 150, 10)),
            EDGE_CASE_TIMESTAMPS,
        ),
    )


def _make_raw_ratings(rng: random.Random) -> list[tuple]:
    rows = [
        (
            *_make_raw_fields(rng),
            rng.choice(["toys", "Toys", "tools"]),
            _random_timestamp(rng),
        )
        for _ in range(260)
    ]
    duplicates = [("u0", "p1", "5.0", "1700000000", "toys", datetime(2023, 1, 1))] * 40
    multiline_rows = [
        ("two\nlines", item, "3.0", "5", "toys", datetime(2023, 1, 1))
        for item in ("p1", "p\r\n2", "p\r3")
    ]
    return rows + duplicates + multiline_rows


def _make_rating_lines(rng: random.Random) -> list[str]:
    lines = [
        ",".join(field or "" for field in _make_raw_fields(rng)).replace("\n", "")
        for _ in range(60)
    ]
    edge_cases = [
        '"u1","p""1","4.0","9"',
        '"u,1",p1, 4 ,9',
        '"u1,p1,4,9',
        '"u1"x,p1,4,9',
        "u1;p1;4;9",
        "u1,p1,4,9,",
    ]
    return (
        lines
        + lines[:5]
        + edge_cases
        + ["userId,itemId,rating,timestamp", '"",p1,4,9', ",,,", ""]
    )


def _make_received_rows(rng: random.Random, lines: list[str]) -> list[tuple]:
    return [
        (n, datetime(2024, 1, rng.randint(1, 3)), line) for n, line in enumerate(lines)
    ]


def _to_sparse_id(index: int) -> int:
    """Map an index to a non-contiguous ID, covering negative IDs and 64-bit IDs whose low 32 bits collide."""
    return [index, -index, index * LARGE_ID][index % 3]


def _make_encoded_ratings(
    rng: random.Random, n_rows: int, users: int, items: int
) -> list[tuple]:
    invalid_ratings = [None, math.nan, math.inf, -math.inf]
    rows = [
        (
            _to_sparse_id(_random_skewed_key(rng, users)),
            _to_sparse_id(_random_skewed_key(rng, items)),
            _maybe_edge_case(rng, float(rng.randint(1, 5)), invalid_ratings),
        )
        for _ in range(n_rows)
    ]
    return [*rows, (500, 600, None)]


def _make_saved_recs(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _to_sparse_id(user),
            2 * position + 1,
            _to_sparse_id(rng.randrange(30)),
            round(rng.random(), 1),
        )
        for user in [*range(13), 30]
        for position in range(90 if user == 0 else rng.choice([2, 12, 25]))
    ]
    return rows + rows[80:110]
