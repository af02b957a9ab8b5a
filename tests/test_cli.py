"""Tests for running jobs, queries and streams from the CLI."""

from __future__ import annotations

import pytest

from shelfwise import cli
from shelfwise.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    write_lines,
    write_parquet,
    read_output_lines,
)


def run(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_job_rejects_non_empty_output_dir(spark, tmp_path, capsys):
    command = [
        "job",
        "count-initials",
        write_lines(tmp_path / "in.txt", ["be bold, act"]),
        str(tmp_path / "out"),
    ]
    cli.main(command)
    assert "|initial|" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="already holds files"):
        cli.main(command)
    assert read_output_lines(tmp_path / "out") == ["(a,1)", "(b,2)"]


def test_query_saves_result(spark, tmp_path):
    run(
        spark,
        "query",
        "ratings-profile",
        get_dataset_path("sf0.001"),
        "--save-to",
        tmp_path,
    )
    assert spark.read.parquet(str(tmp_path)).first().n_ratings > 0


def test_stream_resumes_with_new_files(spark, tmp_path):
    for batch_id in range(2):
        write_parquet(
            tmp_path / "in" / f"{batch_id}.parquet",
            [("f", batch_id, "again")],
            TABLE_SCHEMAS["text_lines"],
        )
        result_df = run(
            spark, "stream", "word-counts", tmp_path / "job", "--input", tmp_path / "in"
        )
        assert_rows_equal(result_df, [("again", batch_id + 1)])


def test_options_match_job_signatures():
    parse_args = cli.build_parser().parse_args
    sweep_args = parse_args(
        "job sweep-parameters a b --ranks 10 50 --penalties 0.5".split()
    )
    assert (sweep_args.ranks, sweep_args.penalties, sweep_args.iterations) == (
        [10, 50],
        [0.5],
        20,
    )
    save_args = parse_args("job save-recommendations a b c --rank 8".split())
    assert (save_args.rank, save_args.penalty, save_args.candidates) == (8, 0.01, 180)
