"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    explode_outer,
    from_json,
    lit,
    regexp_extract_all,
    transform,
)

# Words are delimited by ASCII whitespace, the only whitespace that Java regexes recognize by default.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is a single query plan node regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def total(numbers: Column, data_type: str = "bigint") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so that the optimizer cannot inline it into downstream filters."""
    return df.withColumn(name, explode_outer(array(value)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
