"""Predict the probability that the tax authority rejects an invoice.

The model is a logistic regression on a few binary features, plus a per-issuer offset. Invoices
are aggregated by issuer and features before training, so the solver's input stays small
regardless of ledger size. The model is stored as a table of (term, empresa_id, weight) rows.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.common import first_matching_label
from voucherflow.operators.joins import skew_join
from voucherflow.operators.ledger import amount_totals
from voucherflow.sources.schemas import AMOUNT_COLUMNS
from voucherflow.sources.scratch import stage

VAT_RATE = "0.18"

_AMOUNT_SUM_SQL = " + ".join(AMOUNT_COLUMNS)

# Binary features: validation failures that can be detected before an invoice is sent.
CHECKS = {
    "customer_not_a_company": f"NOT tipo_documento_cliente <=> '{codes.COMPANY_CUSTOMER}'",
    "customer_number_invalid": (
        "(length(documento_cliente) = 11 AND documento_cliente RLIKE '[0-9]{11}') IS NOT TRUE"
    ),
    "no_amounts": "n_amounts IS NULL",
    "several_amounts": "n_amounts > 1",
    "parts_differ_from_total": f"n_amounts = 1 AND abs({_AMOUNT_SUM_SQL} - total) > 0.01",
    "vat_off_rate": f"total_gravada > 0 AND abs(total_igv - {VAT_RATE} * total_gravada) > 0.02",
    "total_not_positive": "(total > 0) IS NOT TRUE",
    "undated": "fecha_emision IS NULL",
}
INTERCEPT = "intercept"
ISSUER = "issuer"

# Regularization strength for issuer offsets: the precision of their zero-mean normal prior.
ISSUER_SHRINKAGE = 5.0


def build_invoice_examples(
    ledger: DataFrame, amounts: DataFrame, test_from: datetime
) -> DataFrame:
    """Build the features, label and split (train, test or pending) for direct invoices."""
    invoices = ledger.filter(
        f"channel = '{codes.DIRECT}' AND tipo = {codes.INVOICE}"
        f" AND estado_id IN ({codes.PENDING}, {codes.REJECTED}, {codes.SENT})"
    )
    is_pending = f"estado_id = {codes.PENDING}"
    split = first_matching_label(
        {
            "pending": is_pending,
            "test": f"fecha_emision >= TIMESTAMP_NTZ '{test_from}'",
        },
        "train",
    )
    return invoices.join(amount_totals(amounts), "id", "left").select(
        "id",
        "empresa_id",
        split.alias("split"),
        F.expr(f"if({is_pending}, NULL, int(estado_id = {codes.REJECTED})) AS label"),
        *[
            F.expr(f"double(({check}) IS TRUE) AS {name}")
            for name, check in CHECKS.items()
        ],
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit the model on the train split."""
    counts = stage(
        examples.filter("split = 'train'")
        .groupBy("empresa_id", "label", *CHECKS)
        .count()
    )
    weights = _fit_check_weights(counts)
    # Take one Newton step from 0 on each issuer's log-likelihood, regularized by the prior.
    newton_step = (
        f"sum(count * (label - p)) / (sum(count * p * (1 - p)) + {ISSUER_SHRINKAGE})"
    )
    offsets = (
        counts.withColumn("p", _probability(_log_odds(weights)))
        .groupBy(F.lit(ISSUER).alias("term"), "empresa_id")
        .agg(F.expr(newton_step).alias("weight"))
    )
    terms = F.arrays_zip(F.lit(list(weights)), F.lit(list(weights.values())))
    global_terms = examples.sparkSession.range(1).select(
        F.inline(terms).alias("term", "weight")
    )
    return offsets.unionByName(global_terms, allowMissingColumns=True)


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return (id, split, label, risk) for every example. Unseen issuers get a zero offset."""
    global_terms = model.filter(F.col("term").isin(INTERCEPT, *CHECKS))
    weights = {row.term: row.weight for row in global_terms.collect()}
    offsets = model.filter(F.col("term") == ISSUER).select("empresa_id", "weight")
    risk = _probability(_log_odds(weights) + F.coalesce("weight", F.lit(0.0)))
    return skew_join(examples, offsets, ["empresa_id"], "left").select(
        "id", "split", "label", risk.alias("risk")
    )


def _fit_check_weights(counts: DataFrame) -> dict[str, float]:
    n_total, n_rejected = counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()
    if n_rejected in (0, n_total):
        # With a single class or no training data, only a smoothed base rate can be learned.
        return {INTERCEPT: math.log((n_rejected + 1) / (n_total - n_rejected + 1))}
    train_df = counts.groupBy("label", *CHECKS).agg(F.sum("count").alias("count"))
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / n_total, standardization=False, tol=1e-4
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*CHECKS)))
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(CHECKS, map(float, model.coefficients))),
    }


def _log_odds(weights: dict[str, float]) -> Column:
    terms = [F.col(name) * weights[name] for name in CHECKS if name in weights]
    return sum(terms, F.lit(weights[INTERCEPT]))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
