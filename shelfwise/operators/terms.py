"""Term sets for queries and stop-word lists, and term extraction from text."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
)

from shelfwise.functions import text
from shelfwise.plans.frames import create_small_df
from shelfwise.plans.lookup import Lookup
from shelfwise.plans.workspace import stage

# Sets up to this size become an IN filter, which avoids a join and is pushed down to Parquet scans.
MAX_INLINE_TERMS = 1000


@dataclass(frozen=True)
class TermSet:
    """A set of query terms or stop words, applied to DataFrames with a ``term`` column."""

    members: tuple[str, ...] | Lookup

    @classmethod
    def of(cls, terms: Iterable[str]) -> TermSet:
        return cls(tuple(sorted({term.lower() for term in terms})))

    @classmethod
    def from_lines(cls, lines: DataFrame, keep_empty: bool = True) -> TermSet:
        """Build a set from the distinct lowercased tokens of a ``line`` column.

        Leading or trailing punctuation produces an empty token. It matches nothing but counts
        towards a query's size, unless ``keep_empty`` is False.
        """
        terms = extract_query_terms(lines, "line")
        return cls.from_table(terms if keep_empty else terms.where(col("term") != ""))

    @classmethod
    def from_table(cls, terms: DataFrame) -> TermSet:
        """Build a set from a ``term`` column, which must already be deduplicated."""
        head_rows = terms.take(MAX_INLINE_TERMS + 1)
        if len(head_rows) > MAX_INLINE_TERMS:
            return cls(Lookup(terms, "term"))
        return cls(tuple(sorted(row.term for row in head_rows)))

    @property
    def size(self) -> int:
        return (
            self.members.n_rows
            if isinstance(self.members, Lookup)
            else len(self.members)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.members, Lookup):
            return self.members.table
        return create_small_df(spark, [(term,) for term in self.members], "term string")

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether the row's term is in the set."""
        if isinstance(self.members, Lookup):
            return self.members.join(
                rows, lit(True).alias(flag_col), how="left"
            ).fillna({flag_col: False})
        return rows.withColumn(flag_col, col("term").isin(*self.members))

    def keep(self, rows: DataFrame) -> DataFrame:
        return self.mark(rows, "_listed").where("_listed").drop("_listed")

    def drop(self, rows: DataFrame) -> DataFrame:
        return self.mark(rows, "_listed").where("NOT _listed").drop("_listed")

    def plus(self, term: str) -> TermSet:
        if isinstance(self.members, Lookup):
            table = self.members.table
            new_term_df = create_small_df(table.sparkSession, [(term,)], "term string")
            return TermSet(Lookup(table.union(new_term_df).distinct(), "term"))
        return TermSet(tuple(sorted({*self.members, term})))


def extract_query_terms(rows: DataFrame, text_col: str, *keys: str) -> DataFrame:
    """Tokenize the query text in ``text_col`` into distinct lowercased ``term`` values per ``keys``."""
    tokens = rows.select(*keys, explode(text.word_pieces(col(text_col))).alias("term"))
    return tokens.withColumn("term", lower("term")).distinct()


def explode_terms(
    rows: DataFrame, stopwords: TermSet, once_per_row: bool = False
) -> DataFrame:
    """Explode the ``text`` column into one ``term`` row per occurrence, excluding stop words."""
    other_cols = [name for name in rows.columns if name != "text"]
    tokenize = text.distinct_terms if once_per_row else text.term_runs
    tokens = rows.select(*other_cols, explode(tokenize(col("text"))).alias("term"))
    return stopwords.drop(tokens.withColumn("term", lower("term")))


def with_term_sets(rows: DataFrame, stopwords: TermSet) -> DataFrame:
    """Replace the ``text`` column with ``terms``, an array of the row's distinct terms excluding stop words."""
    if not isinstance(stopwords.members, Lookup):
        excluded = lit(list(stopwords.members)).cast("array<string>")
        return rows.withColumn(
            "terms", array_except(text.distinct_terms(col("text")), excluded)
        ).drop("text")
    numbered = stage(rows.withColumn("_row", monotonically_increasing_id()))
    occurrences = explode_terms(
        numbered.select("_row", "text"), stopwords, once_per_row=True
    )
    term_sets = occurrences.groupBy("_row").agg(collect_list("term").alias("terms"))
    return (
        numbered.join(term_sets, "_row", "left")
        .withColumn("terms", coalesce("terms", array()))
        .drop("_row", "text")
    )
