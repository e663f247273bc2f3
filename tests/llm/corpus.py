"""Synthetic test texts and edge cases that every operator must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an el ir os un".split()

# Synthetic cases: unusual whitespace, mixed scripts, control characters and special-token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n and\ttabs \r\n ",
    "it's we'll I'M don't 'tis 3.14 1,000,000",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>\n <s> </s> <unk>",
    "▁marks▁ ▁ ▁▁x",
    "nbsp   x  y　 z   \x85 \x1c\x1f \x00 end",
    "Ünïcödé ÆØÅ ǅ ﬁ İ ß, привет мир. 你好，世界！ 한국어 नमस्ते 👩‍👩‍👧 é \U00011f00 Ɤ",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa ========== ................ !!!???",
    "x" * 30_000,
    " " * 3_000,
]


def words(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(seed, num_words, syllables))


def create_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_df(spark, DOCS_SCHEMA, enumerate(texts))


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` ordered by `doc_id`, as scalars for one column or tuples for several."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
