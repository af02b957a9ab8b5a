"""Writers for job outputs. They require a new or empty directory and never overwrite data."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import format_string

from shelfwise.sources import schemas
from shelfwise.sources.filesystem import Folder

# Line formats for (key, count) pairs.
PLAIN_PAIR_FORMAT = "(%s,%d)"
QUOTED_PAIR_FORMAT = "('%s', %d)"


def require_empty_dir(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless the directory is missing or empty."""
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} already holds files; choose a new output folder")


def _create_writer(df: DataFrame, path: str) -> DataFrameWriter:
    require_empty_dir(df.sparkSession, path)
    return df.write.mode("append")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    _create_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_pairs(
    pairs: DataFrame, path: str, line_format: str = PLAIN_PAIR_FORMAT
) -> None:
    """Write (key, count) rows as text lines. Part file names preserve the order of sorted input."""
    _create_writer(pairs.select(format_string(line_format, *pairs.columns)), path).text(
        path
    )


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write RFC 4180 CSV, preserving leading and trailing whitespace."""
    _create_writer(df, path).csv(
        path,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_split(ratings: DataFrame, path: str) -> None:
    """Write (user, item, rating) rows as a train or test CSV."""
    write_csv(ratings.toDF(*schemas.SPLIT_CSV_SCHEMA.names), path, header=True)
