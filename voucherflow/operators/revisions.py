"""Compare two ledger snapshots by voucher and by tax totals.

The totals are additive, so they can be updated incrementally by applying a delta: the current
contribution of a set of vouchers minus their previous contribution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.sources.schemas import TAX_MONTH_KEY, VOUCHER_COLUMNS


def diff_vouchers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return id, ``change``, changed_columns and the old and new structs for vouchers that differ.

    ``change`` is added, removed or changed. changed_columns is sorted alphabetically and lists the
    non-null columns of an added or removed voucher. An empty string is distinct from null.
    """
    old = before.select("id", F.struct(*VOUCHER_COLUMNS).alias("old"))
    new = after.select("id", F.struct(*VOUCHER_COLUMNS).alias("new"))
    diff_exprs = (
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in VOUCHER_COLUMNS
    )
    return (
        old.join(new, "id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "id",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change",
            f"sort_array(array_compact(array({', '.join(diff_exprs)}))) AS changed_columns",
            "old",
            "new",
        )
    )


def subtract_totals(totals: DataFrame, previous: DataFrame) -> DataFrame:
    """Subtract ``previous`` from the monthly ``totals``, omitting unchanged months."""
    metrics = _metric_columns(totals)
    negated = previous.withColumns({name: -F.col(name) for name in metrics})
    return add_totals(totals, negated).filter(
        " OR ".join(f"{name} != 0" for name in metrics)
    )


def add_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the monthly ``totals``, preserving the column types of ``totals``."""
    sums = [
        F.sum(name).cast(totals.schema[name].dataType).alias(name)
        for name in _metric_columns(totals)
    ]
    return totals.unionByName(deltas).groupBy(*TAX_MONTH_KEY).agg(*sums)


def _metric_columns(totals: DataFrame) -> list[str]:
    return totals.drop(*TAX_MONTH_KEY).columns
