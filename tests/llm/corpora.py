"""Small synthetic corpora for tests."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Internal and output column names used by the operators, plus some names that are awkward in SQL.
CONFLICTING_COLUMN_NAMES = (
    "row_key bucket block content count id kept length lines part position removed score secrets "
    "size slot start _0 _1 _slice a.b"
).split()


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi tu re sé na vo"
) -> str:
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate IDs, null, empty and very long texts, and duplicate rows."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 120)
    long_text = "\n".join(generate_text(rng, 40) for _ in range(1500))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (None, None),
        (None, generate_text(rng, 30)),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, generate_text(rng, 20)),
        (9005, generate_text(rng, 25)),
        (9006, long_text),
        (-(2**63), "naïve 😀 \x00 текст und 漢字"),
        (2**63 - 1, "x"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, the ``extra_schema`` columns and all conflicting columns."""
    docs = spark.createDataFrame(
        rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    )
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def encode_reference_tokens(name: str, text: str | None) -> list[int]:
    return [*plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]
