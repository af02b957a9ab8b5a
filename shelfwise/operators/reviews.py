"""Review parsing, conversion to search documents, and star rating checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    when,
)

from shelfwise.functions import records
from shelfwise.operators.terms import TermSet, explode_terms
from shelfwise.plans.lookup import build_distinct_key_lookup
from shelfwise.sources import schemas

MIN_STARS = 1
MAX_STARS = 5


def review_text() -> Column:
    """Concatenate the review body and summary, skipping nulls."""
    return concat_ws(" ", "review_text", "summary").alias("text")


def document_id() -> Column:
    """Concatenate ``reviewer_id`` and ``asin`` with a hyphen; the result is null if either is null."""
    return concat("reviewer_id", lit("-"), "asin").alias("doc_id")


def has_ids() -> Column:
    return col("reviewer_id").isNotNull() & col("asin").isNotNull()


def has_valid_stars() -> Column:
    return col("overall").between(MIN_STARS, MAX_STARS)


def build_review_documents(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc_id, text`` and ``extra_cols`` for each review that has both ids."""
    return reviews.where(has_ids()).select(document_id(), review_text(), *extra_cols)


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON ``line`` column, adding the review columns and a ``status``.

    The status is 'blank', 'malformed', 'missing_id' or 'ok'. A field is null if it is absent or
    its JSON type does not match the schema.
    """
    line = col("line")
    # Use a generator so that later filters are not pushed below the parse, which would re-evaluate it.
    validated = lines.select(
        "*", explode(array(records.is_json_object(line))).alias("_is_object")
    )
    values = when(
        col("_is_object"), records.parse_json_fields(line, schemas.REVIEW_JSON_SCHEMA)
    )
    parsed = validated.select("*", explode(array(values)).alias("_values"))
    typed_cols = {
        schemas.REVIEW_COLUMN_MAPPING[field.name]: records.cast_json_value(
            col("_values")[field.name], field.dataType
        )
        for field in schemas.REVIEW_JSON_SCHEMA
    }
    status = (
        when(line.rlike(r"\A[ \t]*\z"), "blank")
        .when(~col("_is_object"), "malformed")
        .when(~has_ids(), "missing_id")
        .otherwise("ok")
    )
    return parsed.withColumns(typed_cols).select(
        *lines.columns, *typed_cols, status.alias("status")
    )


def reconcile_with_ratings(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Check whether the stars of each reviewed user-item pair match the typed ``ratings``.

    The status is 'unrated', 'no_stars', 'agree' or 'differ'. The sources are unioned and counted
    per pair and star value rather than joined, so duplicates cannot cause join fan-out.
    """
    key_cols = ["reviewer_id", "asin"]
    review_rows = reviews.where(has_ids()).select(
        *key_cols, "overall", lit(True).alias("is_review")
    )
    rating_rows = ratings.select("user_id", "item_id", "rating", lit(False)).toDF(
        *review_rows.columns
    )
    in_reviews = col("reviews") > 0
    in_ratings = col("ratings") > 0
    status = (
        when(~bool_or(in_ratings), "unrated")
        .when(~bool_or(in_reviews & col("overall").isNotNull()), "no_stars")
        .when(bool_or(in_reviews & in_ratings), "agree")
        .otherwise("differ")
    )
    return (
        review_rows.unionByName(
            build_distinct_key_lookup(review_rows, *key_cols).keep(rating_rows)
        )
        .groupBy(*key_cols, "overall")
        .agg(
            count_if("is_review").alias("reviews"),
            count_if(~col("is_review")).alias("ratings"),
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("reviews").alias("n_reviews"),
            F.sum("ratings").alias("n_ratings"),
            status.alias("status"),
        )
        .where(col("n_reviews") > 0)
    )


def aggregate_stars_by_term(
    reviews: DataFrame, stopwords: TermSet, low: float = 2, high: float = 4
) -> DataFrame:
    """Aggregate rated reviews per term: review count, low- and high-star counts, and mean stars."""
    rated_reviews = reviews.where(has_valid_stars()).select("overall", review_text())
    return (
        explode_terms(rated_reviews, stopwords, once_per_row=True)
        .groupBy("term")
        .agg(
            count("*").alias("n_reviews"),
            count_if(col("overall") <= low).alias("n_low"),
            count_if(col("overall") >= high).alias("n_high"),
            avg("overall").alias("mean_stars"),
        )
    )
