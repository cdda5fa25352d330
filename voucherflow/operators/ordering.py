"""Skew-resistant window operations over groups of any size.

A window over ``partitionBy(issuer)`` sends all of a large issuer's rows to one task. These
operators range-partition by the group and order columns instead, which splits a large group into
partition-sized slices. Each slice is processed independently, and a summary table with one row
per group and slice supplies the state carried over from the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voucherflow.functions.common import ColumnOrName
from voucherflow.sources.scratch import stage

_SLICE_KEY = ["_group", "_slice"]


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    sliced = _slice_by_range(df, group_by, order_by)
    slice_stats = sliced.groupBy(*_SLICE_KEY).agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    rows_before = F.coalesce(F.sum("_size").over(_preceding_slices_window()), F.lit(0))
    offsets = slice_stats.select(
        *_SLICE_KEY, (rows_before + 1 - F.col("_first")).alias("_shift")
    )
    # Stage the offsets so Spark knows their size and broadcasts them unless there are too many groups.
    return sliced.join(stage(offsets), _SLICE_KEY).select(
        *df.columns, F.expr("_place + _shift").alias(output_col)
    )


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Add each column's last non-null value from the preceding rows of its group.

    ``aliases`` maps each source column to the output column for its previous value.
    """
    sliced = _slice_by_range(df, group_by, order_by)
    last_values = sliced.groupBy(*_SLICE_KEY).agg(
        *[
            F.max_by(c, F.when(F.isnotnull(c), F.col("_place"))).alias(c)
            for c in aliases
        ]
    )
    carried_values = last_values.select(
        *_SLICE_KEY,
        *[
            F.last(c, True).over(_preceding_slices_window()).alias(alias)
            for c, alias in aliases.items()
        ],
    )
    preceding_rows_window = (
        Window.partitionBy(*_SLICE_KEY)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_cols = [
        F.coalesce(F.last(column, True).over(preceding_rows_window), alias).alias(alias)
        for column, alias in aliases.items()
    ]
    return sliced.join(carried_values, _SLICE_KEY).select(*df.columns, *previous_cols)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``output_col``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in every task before the shuffle,
    so a plain window is safe from skew.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        row_number = F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*order_by)
        )
        numbered = df.withColumn(output_col, row_number)
    else:
        numbered = number_rows(df, group_by, order_by, output_col)
    return numbered.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def _slice_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows, adding the partition id and an increasing position within it.

    Range boundaries are sampled, so the result is staged to keep recomputation from changing them.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    position_cols = {
        "_table": F.lit(0),
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Wrap the group key in a struct so it works as a join key even if it is empty or has nulls.
    return stage(partitioned.withColumns(position_cols)).withColumn(
        "_group", F.struct("_table", *group_by)
    )


def _preceding_slices_window() -> WindowSpec:
    """Return a window over a group's preceding slices, at most one row per shuffle partition."""
    return (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
