"""Shared query inputs derived from a dataset directory, as Spark loaders and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.operators import ratings, reviews, tfidf
from shelfwise.operators.terms import TermSet
from shelfwise.sources.readers import read_table

# Rows loaded before this cutoff are the historical data used to initialize dictionaries and text models.
HISTORY_CUTOFF = "2023-01-01 00:00:00"
IS_HISTORY_SQL = f"loaded_at < TIMESTAMP_NTZ '{HISTORY_CUTOFF}'"


def stopwords(spark: SparkSession, data_dir: str) -> TermSet:
    return TermSet.from_lines(read_table(spark, data_dir, "stopword_lines"))


def load_query(spark: SparkSession, data_dir: str) -> TermSet:
    return TermSet.from_lines(read_table(spark, data_dir, "query_lines"))


def load_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.build_review_documents(read_table(spark, data_dir, "reviews"))


def load_review_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.compute_tfidf_weights(
        load_review_documents(spark, data_dir), stopwords(spark, data_dir)
    )


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.filter_valid_ratings(
        read_table(spark, data_dir, "ratings_raw")
    ).select(*ratings.PAIR_KEY, "rating", "ts")


def load_received_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = ratings.parse_rating_lines(
        read_table(spark, data_dir, "rating_csv_lines")
    )
    return parsed_df.where(col("status") == "ok").select(
        *ratings.PAIR_KEY, "rating", "ts"
    )


def load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings_train"), read_table(
        spark, data_dir, "ratings_test"
    )


def load_recs_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_table(spark, data_dir, "saved_recs"), *load_train_test(spark, data_dir)


QUERY_TERM_TEMPLATE = r"lower(unnest(regexp_split_to_array({}, '[^\pL\pN_]+')))"
TEXT_TERMS_TEMPLATE = (
    "list_transform(regexp_extract_all({}, '[a-zA-Z0-9]+'), lambda run: lower(run))"
)
REVIEW_TEXT_SQL = "concat_ws(' ', review_text, summary)"

STOPWORDS_CTE = f"stopwords AS (SELECT DISTINCT {QUERY_TERM_TEMPLATE.format('line')} AS term FROM stopword_lines)"
QUERY_CTE = f"query AS (SELECT DISTINCT {QUERY_TERM_TEMPLATE.format('line')} AS term FROM query_lines)"
SEARCH_TERMS_CTE = f"""search_terms AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS n_terms
    FROM (SELECT DISTINCT search_id, {QUERY_TERM_TEMPLATE.format("query_text")} AS term FROM saved_searches))"""

REVIEW_DOCUMENTS_SELECT = f"""
SELECT reviewer_id || '-' || asin AS doc_id, {REVIEW_TEXT_SQL} AS text
FROM reviews WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL
"""

# Requires the ``docs`` and ``stopwords`` CTEs. The row count of ``docs`` is the corpus size used for IDF.
WEIGHTS_CTE = f"""counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({TEXT_TERMS_TEMPLATE.format("text")}) AS term FROM docs) ANTI JOIN stopwords USING (term)
    GROUP BY ALL),
raw_weights AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df, log10((SELECT count(*) FROM docs) / df) AS idf
    FROM counts),
weights AS (
    SELECT *, coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)), 0), 0) AS unit_weight
    FROM (SELECT *, (1 + log10(tf)) * idf AS weight FROM raw_weights))"""

REVIEW_WEIGHTS_CTE = (
    f"{STOPWORDS_CTE}, docs AS ({REVIEW_DOCUMENTS_SELECT}), {WEIGHTS_CTE}"
)
PRODUCT_WEIGHTS_CTE = f"""{STOPWORDS_CTE},
docs AS (
    SELECT asin AS doc_id, string_agg({REVIEW_TEXT_SQL}, ' ') AS text FROM reviews WHERE asin IS NOT NULL GROUP BY asin),
{WEIGHTS_CTE}"""

# Requires the ``weights`` and ``query`` CTEs.
SCORES_CTE = """scores AS (
    SELECT doc_id, count(query.term) > 0 AS matches,
           sum(if(query.term IS NULL, 0, unit_weight)) / sqrt(greatest((SELECT count(*) FROM query), 1)) AS score
    FROM weights LEFT JOIN query ON weights.term = query.term GROUP BY doc_id)"""

PARSED_REVIEW_LINES_CTE = r"""json_objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*[{]') THEN line END AS object
    FROM review_json_lines),
parsed_lines AS (
    SELECT line_id, received_at, line, object IS NOT NULL AS is_object,
           if(json_type(object, '$.reviewerID') = 'VARCHAR', object ->> '$.reviewerID', NULL) AS reviewer_id,
           if(json_type(object, '$.asin') = 'VARCHAR', object ->> '$.asin', NULL) AS asin,
           if(json_type(object, '$.reviewText') = 'VARCHAR', object ->> '$.reviewText', NULL) AS review_text,
           if(json_type(object, '$.summary') = 'VARCHAR', object ->> '$.summary', NULL) AS summary,
           if(json_type(object, '$.overall') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(object ->> '$.overall' AS DOUBLE), NULL) AS overall,
           if(json_type(object, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT'),
              try_cast(object ->> '$.unixReviewTime' AS BIGINT), NULL) AS unix_review_time
    FROM json_objects)"""

HAS_VALID_IDS_SQL = "coalesce(user_id <> '' AND item_id <> '', false)"
HAS_VALID_RATING_SQL = (
    "coalesce(regexp_full_match(rating, ' *-?[0-9]{1,9}([.][0-9]+)? *'), false)"
)
HAS_VALID_TS_SQL = "coalesce(regexp_full_match(ts, ' *-?[0-9]{1,18} *'), false)"
CAST_NUMERIC_SQL = (
    "* REPLACE (try_cast(rating AS DOUBLE) AS rating, try_cast(ts AS BIGINT) AS ts)"
)

VALID_RATINGS_CTE = f"valid AS (SELECT {CAST_NUMERIC_SQL} FROM ratings_raw WHERE {HAS_VALID_IDS_SQL} AND {HAS_VALID_RATING_SQL} AND {HAS_VALID_TS_SQL})"

CSV_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4) + "$"
PARSED_RATING_LINES_CTE = rf"""csv_fields AS (
    SELECT line_id, regexp_matches(line, '{CSV_RECORD_PATTERN}') AS has_shape,
           unnest(regexp_extract(line, '{CSV_RECORD_PATTERN}', ['user_id', 'item_id', 'rating', 'ts']))
    FROM rating_csv_lines),
unquoted AS (
    SELECT line_id, has_shape,
           replace(regexp_replace(COLUMNS('user_id|item_id|rating|^ts$'), '^"(.*)"$', '\1'), '""', '"')
    FROM csv_fields),
parsed_lines AS (
    SELECT {CAST_NUMERIC_SQL},
           CASE WHEN NOT has_shape THEN 'bad_shape' WHEN NOT {HAS_VALID_IDS_SQL} THEN 'bad_id'
                WHEN NOT {HAS_VALID_RATING_SQL} THEN 'bad_rating' WHEN NOT {HAS_VALID_TS_SQL} THEN 'bad_ts' ELSE 'ok' END AS status
    FROM unquoted)"""
