"""Synthetic text generators for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources.tables import create_local_table

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ou", "ly", "sh", "ea"],
    "de": ["sch", "ung", "keit", "ä", "ß", "zu", "pf", "ei"],
    "ru": ["ст", "но", "ть", "пр", "ый", "ка", "ж", "ов"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00\x00",
    "\ufeff😀 é\u00a0漢字",
    "12 345 !?",
]


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate `num_words` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete up to `num_edits` words."""
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def create_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame in three partitions, adding `extra_columns` to test name collisions."""
    df = create_local_table(spark, rows, "doc_id long, text string").repartition(
        3, "doc_id"
    )
    return df.selectExpr("*", *[f"'theirs' as `{name}`" for name in extra_columns])
