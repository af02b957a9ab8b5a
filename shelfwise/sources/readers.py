"""Readers for all inputs. Schemas are explicit, which avoids a scan for schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.sources import schemas

FILES_PER_BATCH = 1000

# RFC 4180 quoting. Without charToEscapeQuoteEscaping, the parser drops NUL characters.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a dataset directory."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of ``table_name``."""
    return (
        spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files with one ``line`` per row."""
    return spark.read.text(path).toDF("line")


def read_raw_ratings(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read headerless rating CSV exports as string columns.

    ``broken_line`` holds the raw line of any record without exactly four fields. ``multiline`` allows
    line breaks inside quoted fields; records must then be LF-terminated. A quick scan finds the files
    that contain such line breaks. Only those are read as one task per file; the rest stay splittable.
    """
    schema = StructType(
        [*schemas.RAW_RATING_CSV_SCHEMA, StructField("broken_line", StringType())]
    )

    def read_csv(**options: object) -> DataFrame:
        return spark.read.csv(
            path,
            schema,
            columnNameOfCorruptRecord="broken_line",
            **CSV_QUOTE_OPTIONS,
            **options,
        )

    if not multiline:
        return read_csv()
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    unbalanced_lines = spark.read.text(path, lineSep="\n").where(n_quotes % 2 == 1)
    file_path = col("_metadata.file_path")
    multiline_files = [
        name for (name,) in unbalanced_lines.select(file_path).distinct().collect()
    ]
    single_line_df = read_csv(lineSep="\n")
    if not multiline_files:
        return single_line_df
    multiline_df = read_csv(lineSep="\n", multiLine=True).where(
        file_path.isin(multiline_files)
    )
    return single_line_df.where(~file_path.isin(multiline_files)).union(multiline_df)


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """Read a train or test CSV with a header as ``user_id, item_id, rating``. Malformed records fail the job."""
    df = spark.read.csv(path, schemas.SPLIT_CSV_SCHEMA, header=True, mode="FAILFAST")
    return df.toDF("user_id", "item_id", "rating")
