"""Approximate aggregates using mergeable sketches, which shuffle only a few kilobytes per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.operators.joins import skew_join

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Amounts below this limit round-trip through a double without losing cent precision.
_MAX_EXACT_DOUBLE = 10**13

# A frequent-items sketch of this size overcounts by less than 0.03% of all rows.
TRACKED_CUSTOMERS = 10_000
_SKETCH_MERGE_PARTITIONS = 64


def distinct_customers(vouchers: DataFrame) -> DataFrame:
    """Estimate distinct identified customers per issuer, for each month and for period 'all'.

    The monthly sketches are merged for 'all', so a returning customer is counted once.
    """
    identified = vouchers.filter(
        f"tipo_documento_cliente != '{codes.ANONYMOUS_CUSTOMER}' AND documento_cliente != ''"
        " AND fecha_emision IS NOT NULL"
    )
    customer_hash = F.xxhash64("tipo_documento_cliente", "documento_cliente")
    month = F.trunc(F.to_date("fecha_emision"), "month").alias("month")
    monthly = identified.groupBy("empresa_id", month).agg(
        F.count("*").alias("n_vouchers"),
        F.hll_sketch_agg(customer_hash, HLL_PRECISION).alias("sketch"),
    )
    period = "explode(array(date_format(month, 'yyyy-MM'), 'all'))"
    return (
        monthly.withColumn("period", F.expr(period))
        .groupBy("empresa_id", "period")
        .agg(
            F.sum("n_vouchers").alias("n_vouchers"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_customers"),
        )
    )


def total_quantiles(vouchers: DataFrame) -> DataFrame:
    """Compute count, min, max and approximate quantiles of totals per issuer and document type.

    Every estimate is an actual total from the input. The sketch stores doubles, so estimates large
    enough to lose precision are recovered in a second scan. Parquet statistics let that scan skip
    nearly all of the data.
    """
    group_cols = ["empresa_id", "tipo"]
    totals = vouchers.dropna(subset=["tipo", "total"])
    quantiles = F.percentile_approx(
        F.col("total").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    stats = totals.groupBy(*group_cols).agg(
        F.count("*").alias("n_vouchers"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        quantiles.alias("estimates"),
    )
    large_totals = totals.filter(
        f"total >= {_MAX_EXACT_DOUBLE} OR total <= -{_MAX_EXACT_DOUBLE}"
    )
    decimal_estimates = (
        skew_join(large_totals, stats, group_cols)
        .groupBy(*group_cols)
        .agg(
            *[
                F.expr(
                    f"min(if(double(total) = estimates[{i}], total, NULL)) AS {name}"
                )
                for i, name in enumerate(QUANTILES)
            ]
        )
    )
    return stats.join(decimal_estimates, group_cols, "left").selectExpr(
        *stats.columns[:-1],
        *[
            f"coalesce({name}, try_cast(estimates[{i}] AS decimal(18,2))) AS {name}"
            for i, name in enumerate(QUANTILES)
        ],
    )


def frequent_customers(vouchers: DataFrame, min_share: float) -> DataFrame:
    """Return customer numbers on at least ``min_share`` of the vouchers, with estimated counts.

    The sketch never undercounts, so there are no false negatives, but customers slightly below
    the threshold may be included.
    """
    if min_share * TRACKED_CUSTOMERS < 5:
        raise ValueError(
            f"a share of {min_share} is within the sketch's margin of error"
        )
    # Merge the per-task sketches in two stages so that no single task has to merge them all.
    merged = (
        vouchers.filter("documento_cliente != ''")
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"approx_top_k_accumulate(documento_cliente, {TRACKED_CUSTOMERS}) AS sketch"
            ),
        )
        # Use a grouping key so that an empty ledger yields no rows rather than an empty sketch.
        .groupBy(F.col("n") > 0)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_CUSTOMERS}) AS sketch"),
        )
    )
    return (
        merged.selectExpr(
            "n", f"inline(approx_top_k_estimate(sketch, {TRACKED_CUSTOMERS}))"
        )
        .filter(f"count >= {min_share} * n")
        .selectExpr("item AS documento_cliente", "count AS n_vouchers")
    )
