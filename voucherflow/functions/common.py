"""Shared helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITE_SPACE = " \t\r\n"
MONEY_TOTAL = "decimal(28,2)"


def first_matching_label(
    rules: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose SQL condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return F.expr(f"CASE {branches} ELSE {fallback} END")


def map_code(code: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a code in ``mapping``, returning null if it is missing."""
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), code)


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check for null or the empty string. The ledger uses both for missing values."""
    return null_to_empty(text) == ""


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts as an exact decimal, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def sum_money_columns(*col_names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [sum_money(name).alias(name) for name in col_names]


def fingerprint_columns(content: ColumnOrName) -> list[Column]:
    """Return the n_bytes and sha256 columns, which identify a file without storing its content."""
    return [
        F.octet_length(content).cast("long").alias("n_bytes"),
        F.sha2(content, 256).alias("sha256"),
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate a value once and pass it to ``func``.

    Spark re-evaluates an expression inside an array lambda for every element, which makes
    iterating over a computed array quadratic.
    """
    return F.get(F.transform(F.array(value), func), 0)
