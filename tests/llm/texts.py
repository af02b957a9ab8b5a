"""Helpers for generating synthetic prose and edge-case test rows."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.llm.tables import TABLE_SCHEMAS
from tests.support import create_df

COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit sich auf".split(),
    "es": "de la que el en y los se del las".split(),
}
SYLLABLES = {
    "en": "th ing wh ea sh ly ed ou ble st".split(),
    "de": "sch ung keit pf tz ü ö ver lich ach".split(),
    "es": "ción ñ rr ado ez ja ue mente í os".split(),
}

# Edge cases: null, empty, blank, a single word, and non-ASCII text with Unicode whitespace that is not a word delimiter.
ODD_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", "İKK ß x  y\x00z 😀 é\x1f.\n"]


def generate_prose(n_words: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    words = []
    for n in range(n_words):
        rare_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else rare_word
        words.append(
            (word.capitalize() if n % 12 == 0 else word)
            + (".\n" if n % 36 == 35 else " ")
        )
    return "".join(words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) rows, adding `extra_columns` to test name collisions."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_df(spark, full_rows, TABLE_SCHEMAS["documents"]).withColumns(
        {name: lit("extra") for name in extra_columns}
    )
