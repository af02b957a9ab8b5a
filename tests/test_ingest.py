"""Tests for strict parsing of raw input lines. All lines are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest

from shelfwise.jobs import ingest
from shelfwise.operators.ratings import parse_rating_lines
from shelfwise.operators.reviews import parse_review_lines
from tests.support import assert_rows_equal, create_df, write_lines

JSON_ID_FIELDS = '"reviewerID": "u", "asin": "p"'
NULL_FIELDS = (None,) * 4

JSON_CASES = {
    "": ("blank", *NULL_FIELDS),
    " \t ": ("blank", *NULL_FIELDS),
    "\N{NO-BREAK SPACE}": ("malformed", *NULL_FIELDS),
    "null": ("malformed", *NULL_FIELDS),
    f"[{{{JSON_ID_FIELDS}}}]": ("malformed", *NULL_FIELDS),
    f"{{{JSON_ID_FIELDS}": ("malformed", *NULL_FIELDS),
    f"{{{JSON_ID_FIELDS},}}": ("malformed", *NULL_FIELDS),
    f"{{{JSON_ID_FIELDS}}} x": ("malformed", *NULL_FIELDS),
    f"{{{JSON_ID_FIELDS}}}]": ("malformed", *NULL_FIELDS),
    f"{{{JSON_ID_FIELDS}}},{{}}": ("malformed", *NULL_FIELDS),
    f"{{{JSON_ID_FIELDS}}}{{}}": ("malformed", *NULL_FIELDS),
    f'{{{JSON_ID_FIELDS}, "overall": NaN}}': ("malformed", *NULL_FIELDS),
    f'{{{JSON_ID_FIELDS}, "overall": 04}}': ("malformed", *NULL_FIELDS),
    f'{{{JSON_ID_FIELDS}, "summary": "a\\q, "x": 1}}': ("malformed", *NULL_FIELDS),
    f'{{{JSON_ID_FIELDS}, "other": "raw\ttab"}}': ("malformed", *NULL_FIELDS),
    "{'reviewerID': 'u', 'asin': 'p'}": ("malformed", *NULL_FIELDS),
    "{}": ("missing_id", *NULL_FIELDS),
    '{"reviewerID": 7, "asin": "p"}': ("missing_id", *NULL_FIELDS),
    '{"reviewerid": "u", "asin": "p"}': ("missing_id", *NULL_FIELDS),
    f'{{"inner": {{{JSON_ID_FIELDS}}}}}': ("missing_id", *NULL_FIELDS),
    f'{{{JSON_ID_FIELDS}, "asin": null}}': ("missing_id", *NULL_FIELDS),
    f" {{{JSON_ID_FIELDS}}}\t": ("ok", "u-p", "", None, None),
    '{"reviewerID": "", "asin": ""}': ("ok", "-", "", None, None),
    f'{{{JSON_ID_FIELDS}, "\\u0061sin": "q"}}': ("ok", "u-q", "", None, None),
    f'{{{JSON_ID_FIELDS}, "reviewText": " A\\n\\u00e9", "summary": ""}}': (
        "ok",
        "u-p",
        " A\n\xe9 ",
        None,
        None,
    ),
    f'{{{JSON_ID_FIELDS}, "reviewText": {{"a": 1, "a": 2}}, "summary": "s"}}': (
        "ok",
        "u-p",
        "s",
        None,
        None,
    ),
    f'{{{JSON_ID_FIELDS}, "reviewText": [{{"a": 1, "a": 2}}, 3], "summary": "s"}}': (
        "ok",
        "u-p",
        "s",
        None,
        None,
    ),
    f'{{{JSON_ID_FIELDS}, "overall": 4, "unixReviewTime": -5}}': (
        "ok",
        "u-p",
        "",
        4.0,
        -5,
    ),
    f'{{{JSON_ID_FIELDS}, "overall": 45e-1, "unixReviewTime": 5.0}}': (
        "ok",
        "u-p",
        "",
        4.5,
        None,
    ),
    f'{{{JSON_ID_FIELDS}, "overall": "4", "unixReviewTime": {2**63}}}': (
        "ok",
        "u-p",
        "",
        None,
        None,
    ),
    f'{{{JSON_ID_FIELDS}, "overall": true, "unixReviewTime": {2**63 - 1}}}': (
        "ok",
        "u-p",
        "",
        None,
        2**63 - 1,
    ),
}

CSV_CASES = {
    "": ("bad_shape", *NULL_FIELDS),
    "u,p,4": ("bad_shape", *NULL_FIELDS),
    "u,p,4,5,": ("bad_shape", *NULL_FIELDS),
    '"u,p,4,5': ("bad_shape", *NULL_FIELDS),
    'u"x,p,4,5': ("bad_shape", *NULL_FIELDS),
    '"u" ,p,4,5': ("bad_shape", *NULL_FIELDS),
    '"",p,x,5': ("bad_id", *NULL_FIELDS),
    "userId,itemId,rating,timestamp": ("bad_rating", *NULL_FIELDS),
    'u,p,"4,0",5': ("bad_rating", *NULL_FIELDS),
    "u,p,\t4,5": ("bad_rating", *NULL_FIELDS),
    "u,p,\N{ARABIC-INDIC DIGIT FOUR},5": ("bad_rating", *NULL_FIELDS),
    "u,p,4,5.0": ("bad_ts", *NULL_FIELDS),
    "u,p,4,5\N{LINE SEPARATOR}": ("bad_ts", *NULL_FIELDS),
    " u,007, -10.50 , -1 ": ("ok", " u", "007", -10.5, -1),
    '"a,""b""","""","4","5"': ("ok", 'a,"b"', '"', 4.0, 5),
    '"' + 'x""' * 20_000 + '",p,4,5': ("ok", 'x"' * 20_000, "p", 4.0, 5),
}


@pytest.mark.parametrize(
    ("job", "cases"),
    [(ingest.ingest_review_lines, JSON_CASES), (ingest.ingest_rating_lines, CSV_CASES)],
)
def test_every_line_is_accepted_or_quarantined_unchanged(spark, tmp_path, job, cases):
    expected = [
        (line_id, line, *outcome)
        for line_id, (line, outcome) in enumerate(cases.items())
    ]
    result_df = job(
        create_df(spark, enumerate(cases), "line_id bigint, line string"), str(tmp_path)
    )
    assert_rows_equal(
        result_df, [(line_id, *outcome) for line_id, _, *outcome in expected]
    )
    accepted = [
        (line_id, *fields) for line_id, _, status, *fields in expected if status == "ok"
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "accepted")), accepted)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [row[:3] for row in expected if row[2] != "ok"],
    )


def test_fuzzed_json_parsing_matches_stdlib(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_with_stdlib(line):
        try:
            value = json.loads(line, parse_constant=reject_constant)
        except ValueError:
            return line, False, None, None, None
        fields = value if isinstance(value, dict) else {}
        field_types = {
            "asin": (str,),
            "overall": (int, float),
            "unixReviewTime": (int,),
        }
        typed_values = [
            fields[name] if type(fields.get(name)) in allowed else None
            for name, allowed in field_types.items()
        ]
        return line, isinstance(value, dict), *typed_values

    rng = random.Random(9)
    valid_line = '{"asin": "p\\n\\"", "x": [1.5e3, {"a": null}, true], "overall": -4.25, "unixReviewTime": 107, "y": {}}'
    lines = set()
    for _ in range(20_000):
        line = valid_line
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *"{}[]\",:\\ \t\x0b\x0001.e-+/'u"])
                + line[pos + rng.randint(0, 2) :]
            )
        lines.add(line)
    parsed_df = parse_review_lines(create_df(spark, zip(lines), "line string"))
    result_df = parsed_df.selectExpr(
        "line", "status != 'malformed'", "asin", "overall", "unix_review_time"
    )
    assert_rows_equal(result_df, map(parse_with_stdlib, lines))


def test_csv_round_trip_preserves_ids(spark):
    rng = random.Random(2)
    rows = [
        (
            *("".join(rng.choices('a ,"\\#\xe9', k=rng.randint(1, 5))) for _ in "ui"),
            4.0,
            n,
        )
        for n in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines_df = create_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert_rows_equal(parse_rating_lines(lines_df).drop("line", "status"), rows)


def test_strict_mode_fails_before_writing(spark, tmp_path):
    invalid_path = write_lines(tmp_path / "bad.csv", ["u,p,4,1", "u,p,five,1"])
    with pytest.raises(ingest.BadLineError, match="bad_rating: 'u,p,five,1'"):
        ingest.ingest_ratings(spark, invalid_path, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()
    valid_path = write_lines(tmp_path / "good.json", [f"{{{JSON_ID_FIELDS}}}"])
    assert_rows_equal(
        ingest.ingest_reviews(spark, valid_path, str(tmp_path / "out"), strict=True),
        [("ok", "u-p", "", None, None)],
    )
