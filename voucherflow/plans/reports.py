"""Reports on issuers: their sales, failures and customers."""

from pyspark.sql import DataFrame, SparkSession

from voucherflow.operators import estimates, reports
from voucherflow.plans.inputs import load_ledger_with_issuers
from voucherflow.sources.warehouse import open_tables


def monthly_tax_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate filed sales and VAT by issuer and month, net of credit notes."""
    tables = open_tables(spark, source)
    return reports.monthly_tax_totals(
        load_ledger_with_issuers(tables), tables["amounts"]
    )


def top_failure_reasons(spark: SparkSession, source: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` reasons for each issuer's rejected and failed vouchers."""
    return reports.top_failure_reasons(
        load_ledger_with_issuers(open_tables(spark, source)), n
    )


def rolling_void_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute each issuer's rolling 7-day void rate to detect misuse or faulty POS terminals."""
    return reports.rolling_void_rate(open_tables(spark, source)["vouchers"])


def approx_distinct_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each issuer's distinct customer count, per month and overall."""
    return estimates.distinct_customers(open_tables(spark, source)["vouchers"])


def approx_total_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of totals per issuer and type, as thresholds for mistyped amounts."""
    return estimates.total_quantiles(open_tables(spark, source)["vouchers"])


def approx_frequent_customers(
    spark: SparkSession, source: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate the most frequent customer IDs across issuers (large buyers and placeholders)."""
    return estimates.frequent_customers(
        open_tables(spark, source)["vouchers"], min_share
    )
