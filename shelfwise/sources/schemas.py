"""Schemas for job inputs and outputs."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The subset of review JSON fields that the jobs use.
REVIEW_JSON_SCHEMA = StructType(
    [
        StructField("reviewerID", StringType()),
        StructField("asin", StringType()),
        StructField("reviewText", StringType()),
        StructField("summary", StringType()),
        StructField("overall", DoubleType()),
        StructField("unixReviewTime", LongType()),
    ]
)

# Maps JSON field names to table column names.
REVIEW_COLUMN_MAPPING = {
    "reviewerID": "reviewer_id",
    "asin": "asin",
    "reviewText": "review_text",
    "summary": "summary",
    "overall": "overall",
    "unixReviewTime": "unix_review_time",
}

# Rating exports have no header. Fields remain strings until they have been validated.
RAW_RATING_CSV_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("user_id", "item_id", "rating", "ts")]
)

# Train and test files. Field names match the CSV header.
SPLIT_CSV_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("itemId", LongType()),
        StructField("rating", DoubleType()),
    ]
)

RECOMMENDATION_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("score", DoubleType()),
    ]
)

# One record per user, with the top-ranked recommendation first.
RECOMMENDATION_LISTS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("recommendations", ArrayType(RECOMMENDATION_SCHEMA)),
    ]
)

# Parquet table schemas for a dataset directory, limited to what the jobs read. Timestamps are UTC.
TABLE_SCHEMAS = {
    "text_lines": "file_name string, line_no bigint, line string",
    "documents": "doc_id bigint, text string",
    "reviews": (
        "reviewer_id string, asin string, reviewer_name string, helpful array<bigint>, review_text string, "
        "overall double, summary string, unix_review_time bigint, loaded_at timestamp_ntz"
    ),
    "review_json_lines": "line_id bigint, received_at timestamp_ntz, line string",
    "stopword_lines": "line string",
    "query_lines": "line string",
    "saved_searches": "search_id bigint, query_text string",
    "ratings_raw": "user_id string, item_id string, rating string, ts string, category string, loaded_at timestamp_ntz",
    "rating_csv_lines": "line_id bigint, received_at timestamp_ntz, line string",
    "ratings_train": "user_id bigint, item_id bigint, rating double",
    "ratings_test": "user_id bigint, item_id bigint, rating double",
    "saved_recs": "user_id bigint, list_pos int, item_id bigint, score double",
}
