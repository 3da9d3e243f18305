"""Synthetic text and edge-case rows for testing the corpus operators."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉCOLE école \U0001f600",
    "a\x00b",
    "x" * 70_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row id key node size target score shard slot count tile place spans host digest".split()


def random_words(rng: random.Random, n: int) -> list[str]:
    """Generate ``n`` random pseudo-words with few duplicates."""
    syllables = ["ka", "lo", "mi", "ne", "pu", "ra", "se", "ti", "vo", "zu", "äh", "ço"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def lowered_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase the ASCII letters in ``text`` and return all matches of ``pattern``."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan requires Python workers on the executors."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
