"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.sources.scratch import stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Été ÉTÉ été İstanbul ΟΔΟΣ",
    "no break spaces\x1c\x85stay inside\x00words",
    "😀 漢字 é ́accent",
    "a b a b a b a b a b",
    "same line\r\nsame line\nsame line\n\n\n same line",
    "x" * 8 + " " + "x" * 9 + " " + "x" * 32 + " " + "x" * 33 + " " + "x" * 5000,
    "tab\tseparated\vwords\fend\n",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_id document key count size rank copies score predicted digest line line_nos step "
    "language stratum secrets piece length ids measured turn target label removed_lines a.b"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, fold: bool = True) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_TABLE) if fold else text
    )


def random_text(rng: random.Random, n_words: int, vocab_size: int = 2000) -> str:
    """Generate text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randint(0, 1)] = [
            f"e{rng.randrange(40)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts, ids=None, langs=None, sources=None
) -> DataFrame:
    n = len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    columns = (
        ids or range(n),
        texts,
        langs or ["en"] * n,
        sources or ["web"] * n,
        lengths,
    )
    return create_df(spark, list(zip(*columns)), DOCUMENT_SCHEMA)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with a few partitions, materialized so that repeated reads are cheap."""
    return stage(spark.createDataFrame(rows, schema).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)
