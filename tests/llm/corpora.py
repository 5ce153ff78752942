"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwatch.llm.corpus import TABLE_SCHEMAS

SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vé", "zü", "an", "or")

# Column names used internally by the operators.
CLASHING_COLUMNS = (
    "key row size rows copies weight target node due lot fingerprint hashes root parent spans hidden form score "
    "features label quality toxic terms fold kept words lines severity n_words length ids piece shard offset doc "
    "variant bytes count group span serial first repeat place rest stratum"
).split()


def prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [16, 1, 1, 1])[0] for word in words
    ).strip()


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows with nulls, blanks, a very long text, and duplicate rows and IDs."""
    return [
        (1, prose(1), "en", "a"),
        (1, prose(1), "en", "a"),
        (1, prose(2), "en", "b"),
        (2, None, "en", "a"),
        (3, "", None, None),
        (4, " \t\n\x0b\x0c\r ", "de", ""),
        (5, "Ünï cödé 😀 İSTANBUL ΟΔΟΣ x\x00y", "fr", "é"),
        (6, prose(3, 30_000), "en", "b"),
        (7, prose(1), None, None),
        (8, "one", "en", "a"),
        (-9, "Two WORDS", "en", "a"),
        (2**62, "again " * 40, "en", "b"),
        (None, prose(4), "en", "a"),
        (None, prose(2), "en", None),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        TABLE_SCHEMAS["documents"],
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TABLE_SCHEMAS["labels"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
