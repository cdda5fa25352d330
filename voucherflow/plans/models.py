"""Invoice rejection prediction and voucher volume forecasting."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from voucherflow.operators import forecast, rejection_model
from voucherflow.plans.inputs import load_ledger_with_issuers
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.tables import Tables
from voucherflow.sources.warehouse import Changes, Warehouse, open_tables

# By default, the second half of October 2024 is held out to evaluate the model.
TEST_FROM = datetime(2024, 10, 16)


def score_invoices(tables: Tables, test_from: datetime = TEST_FROM) -> DataFrame:
    """Score direct invoices with the model stored in the warehouse, without retraining."""
    return rejection_model.score(
        _build_invoice_examples(tables, test_from), tables["rejection_model"]
    )


def predict_invoice_rejection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train a rejection model on the historical outcomes of direct invoices, and save it.

    Returns the rejection risk of every labelled or pending invoice. Invoices issued on or after
    ``test_from`` are excluded from training.
    """

    def train(tables: Tables) -> Changes:
        model = rejection_model.train(_build_invoice_examples(tables, test_from))
        return Changes(replace={"rejection_model": model})

    run_id = settings.run_id(f"train_rejection_until_{test_from:%Y%m%dT%H%M%S}")
    return score_invoices(
        Warehouse(spark, source, output).run(run_id, train), test_from
    )


def _build_invoice_examples(tables: Tables, test_from: datetime) -> DataFrame:
    return rejection_model.build_invoice_examples(
        load_ledger_with_issuers(tables), tables["amounts"], test_from
    )


def forecast_daily_volume(
    spark: SparkSession,
    source: str,
    first_day: date = date(2024, 9, 1),
    last_day: date = date(2024, 10, 24),
    horizon: int = 7,
) -> DataFrame:
    """Forecast daily voucher volume per issuer after ``last_day``, to plan runs and batch limits."""
    vouchers = open_tables(spark, source)["vouchers"]
    return forecast.forecast_volume(vouchers, first_day, last_day, horizon)
