"""Join and repartitioning helpers that keep partitions balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum rows (16 bytes each) in a Bloom filter table. It is selective up to about 50 million keys.
BLOOM_FILTER_WORDS = 2**22


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. It silently skips the optimization when a side was just
    aggregated by the join key, or when the result is grouped by it. Adding a hash of the key to the
    join keys forces dedicated shuffles that cannot be shared. A small side is still broadcast.

    An inner join may have hot keys on either side. For other join types Spark can split only the
    left side, so reduce the right side to one row per key first.
    """
    key_hash = F.xxhash64(*on)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``."""
    return skew_join(left, right.select(*on).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame | None, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right`` (None if it doesn't exist yet)."""
    if right is None:
        return left
    return skew_join(left, right.select(*on).distinct(), on, "left_anti")


def flag_bloom_matches(
    left: DataFrame, right: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a column that is true if the row's key is in ``right``, with rare false positives.

    ``left`` is not shuffled, so wide rows can be pre-filtered before an exact join. The keys of
    ``right`` are aggregated into a Bloom filter, whose 64-bit words are broadcast as a table of
    bounded size.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = F.expr(f"pmod({key_hash}, {BLOOM_FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (32, 40, 48)
        )
    )
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = left.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return probed.select(
        *left.columns, mask.eqNullSafe(mask.bitwiseAND(F.col("_bits"))).alias(flag_col)
    )


def bloom_filter_rows(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``left`` to keys in ``right``, plus a few false positives, without shuffling it."""
    return (
        flag_bloom_matches(left, right, on, "_is_likely")
        .filter("_is_likely")
        .drop("_is_likely")
    )


def bloom_semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run ``semi_join`` for a ``left`` that is much larger than ``right``, which is read twice.

    When there are too many keys to broadcast, a plain join would shuffle all of ``left``. The Bloom
    filter limits the join to rows that are likely to match.
    """
    return semi_join(bloom_filter_rows(left, right, on), right, on)


def bloom_anti_join(
    left: DataFrame, right: DataFrame | None, on: Sequence[str]
) -> DataFrame:
    """Run ``anti_join`` without fully shuffling a much larger ``right``. Reads ``left`` twice."""
    if right is None:
        return left
    return anti_join(left, bloom_filter_rows(right, left, on), on)


def flag_key_exists(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a column indicating whether the row's key is in ``keys``, which must be unique."""
    flagged = skew_join(
        df, keys.withColumn(flag_col, F.lit(True)), keys.columns, "left"
    )
    return flagged.withColumn(flag_col, F.isnotnull(flag_col))


def repartition_evenly(df: DataFrame, unique_key: str) -> DataFrame:
    """Distribute rows across all shuffle partitions ahead of compute-heavy work.

    AQE sizes partitions by bytes, so it would otherwise run such work in too few tasks.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, unique_key)


def repartition_by_key_range(df: DataFrame, key: str) -> DataFrame:
    """Like ``repartition_evenly``, but range-partition by ``key``."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n_partitions, key)
