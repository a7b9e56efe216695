"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

_SYLLABLES = "ka to mi re su na lö vé".split()
VOCABULARY = [
    "".join(word) for n in range(1, 5) for word in product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE école École ONE one",
    "no\u00a0break\u2003here \x00nul\x00 \U0001f600 e\u0301\u2028\x85",
    "\n\nblank\r\nlines\n\nblank\r\n",
    "same " * 40,
    "x" * 3000,
)

# Names that collide with the operators' internal columns and variables.
CONFLICTING_COLUMNS = "block carried score spans kept host line place rank slot stream own body _route".split()


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.sample(VOCABULARY, rng.randint(0, 1))
    return " ".join(words)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )
