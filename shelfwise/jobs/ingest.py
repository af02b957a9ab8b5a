"""Parse raw lines into typed tables and quarantine invalid lines with a rejection reason.

Each job writes ``accepted`` and ``quarantine`` under its output directory and returns one row per input line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfwise.operators.ratings import parse_rating_lines
from shelfwise.operators.reviews import document_id, parse_review_lines, review_text
from shelfwise.plans.workspace import stage
from shelfwise.sources import readers, writers


class BadLineError(ValueError):
    """Raised when strict ingestion encounters an invalid line."""


def ingest_review_lines(
    lines: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Parse JSON lines into search documents: ``doc_id, doc_text, overall, unix_review_time``."""
    fields = {
        "doc_id": document_id(),
        "doc_text": review_text(),
        "overall": col("overall"),
        "unix_review_time": col("unix_review_time"),
    }
    accepted_columns = [
        when(col("status") == "ok", value).alias(name) for name, value in fields.items()
    ]
    parsed_df = parse_review_lines(lines).select(
        *lines.columns, "status", *accepted_columns
    )
    return _validate_and_write(parsed_df, lines.columns, output_path, strict)


def ingest_rating_lines(
    lines: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Parse CSV lines into typed ratings: ``user_id, item_id, rating, ts``."""
    return _validate_and_write(
        parse_rating_lines(lines), lines.columns, output_path, strict
    )


def ingest_reviews(
    spark: SparkSession, text_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Parse JSON Lines review files and quarantine invalid lines, or raise on one if ``strict``."""
    return ingest_review_lines(
        readers.read_lines(spark, text_path), output_path, strict
    )


def ingest_ratings(
    spark: SparkSession, text_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Parse CSV rating files and quarantine invalid lines, or raise on one if ``strict``."""
    return ingest_rating_lines(
        readers.read_lines(spark, text_path), output_path, strict
    )


def _validate_and_write(
    parsed_df: DataFrame, line_columns: list[str], output_path: str, strict: bool
) -> DataFrame:
    """Write the accepted and quarantined rows. In strict mode, an invalid line raises before any output is written."""
    writers.require_empty_dir(parsed_df.sparkSession, output_path)
    is_ok = col("status") == "ok"
    parsed_df = stage(parsed_df.withColumn("line", when(~is_ok, col("line"))))
    rejected_df = parsed_df.where(~is_ok).select(*line_columns, "status")
    if strict and (invalid_row := rejected_df.first()):
        raise BadLineError(f"{invalid_row.status}: {invalid_row.line!r}")
    writers.write_table(
        parsed_df.where(is_ok).drop("line", "status"), f"{output_path}/accepted"
    )
    writers.write_table(rejected_df, f"{output_path}/quarantine")
    return parsed_df.drop("line")
