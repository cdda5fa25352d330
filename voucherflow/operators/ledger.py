"""Build the ledger by enriching vouchers with issuer, amount and file data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.common import first_matching_label, sum_money_columns
from voucherflow.functions.markup import clean
from voucherflow.operators.joins import flag_key_exists, bloom_semi_join, skew_join
from voucherflow.sources.schemas import (
    ADDRESS_COLUMNS,
    AMOUNT_COLUMNS,
    DOCUMENT_KEY,
    NAME_COLUMNS,
)

# Address fields that are the same on every document: no neighbourhood, and the head office code.
FIXED_ADDRESS = {"urbanizacion": "-", "cod_local": "0000"}


def issuer_channel() -> Column:
    """Return the issuer's configured channel, or null if it has none."""
    return first_matching_label(
        {name: f"tipo_empresa_id = {code}" for code, name in codes.CHANNELS.items()}
    )


def issuer_keys(issuers: DataFrame) -> DataFrame:
    """Return (empresa_id, ruc, channel) for each issuer."""
    return issuers.select(
        F.col("id").alias("empresa_id"), "ruc", issuer_channel().alias("channel")
    )


def join_issuers(
    vouchers: DataFrame, issuers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ruc and channel to vouchers. Other operators refer to the result as a ledger."""
    return skew_join(vouchers, issuer_keys(issuers), ["empresa_id"], how)


def issuer_profiles(issuers: DataFrame) -> DataFrame:
    """Return each issuer's names and address as printed on its documents."""
    profile_cols = [clean(name).alias(name) for name in NAME_COLUMNS + ADDRESS_COLUMNS]
    constant_cols = [F.lit(value).alias(name) for name, value in FIXED_ADDRESS.items()]
    return issuers.select("ruc", *profile_cols, *constant_cols)


def amount_totals(amounts: DataFrame) -> DataFrame:
    """Aggregate amounts per voucher id into n_amounts and the sum of each amount column."""
    return amounts.groupBy(F.col("comprobante_id").alias("id")).agg(
        F.count("*").alias("n_amounts"), *sum_money_columns(*AMOUNT_COLUMNS)
    )


def with_amount_totals(vouchers: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add n_amounts and the four tax totals, defaulting to 0 for vouchers without amounts."""
    totals = {
        name: F.coalesce(name, F.lit(0)) for name in ("n_amounts", *AMOUNT_COLUMNS)
    }
    return vouchers.join(amount_totals(amounts), "id", "left").withColumns(totals)


def flag_amounts(vouchers: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add has_amounts, indicating whether the voucher has any rows in ``amounts``."""
    voucher_ids = (
        amounts.selectExpr("comprobante_id AS id")
        .distinct()
        .withColumn("found", F.lit(True))
    )
    flagged = vouchers.join(voucher_ids, "id", "left")
    return flagged.withColumn("has_amounts", F.isnotnull("found")).drop("found")


def flag_stored_files(vouchers: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Add has_file, indicating whether ruta_xml exists in the store. No file content is read."""
    return flag_key_exists(
        vouchers, artifacts.selectExpr("path AS ruta_xml"), "has_file"
    )


def lookup_vouchers(df: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Add a ``voucher`` struct: the lowest-id voucher matching the row's document key, or null.

    The ledger is filtered to the requested documents first, so it is scanned but never shuffled
    in full.
    """
    first_vouchers = (
        bloom_semi_join(vouchers, df, DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min_by(F.struct(*vouchers.columns), "id").alias("voucher"))
    )
    return skew_join(df, first_vouchers, DOCUMENT_KEY, "left")
