"""Reports on the worker queues and their backlog."""

from pyspark.sql import DataFrame, SparkSession

from voucherflow.operators import queues
from voucherflow.plans.inputs import load_ledger_with_issuers
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.scratch import staged_result
from voucherflow.sources.warehouse import open_tables


def work_queues(
    spark: SparkSession, source: str, settings: Settings = OCTOBER_CLOSE
) -> DataFrame:
    """List every voucher in each worker's queue, ignoring the intermediary (OSE) batch limit."""
    ledger = load_ledger_with_issuers(open_tables(spark, source))
    queued = queues.explode_queues(ledger, queues.REPORTED_QUEUES, settings.ose_cutoff)
    return queued.select("queue", "id", "empresa_id", "ruc", "ruta_xml", "n_ticket")


def issuers_with_work(spark: SparkSession, source: str) -> DataFrame:
    """List the issuers that each worker must process, with their queued voucher counts."""
    return queues.issuers_with_work(
        load_ledger_with_issuers(open_tables(spark, source))
    )


@staged_result
def dispatch_order(spark: SparkSession, source: str) -> DataFrame:
    """Number the vouchers in the three ordered direct queues by processing order."""
    return queues.dispatch_order(load_ledger_with_issuers(open_tables(spark, source)))


def backlog_ageing(
    spark: SparkSession, source: str, settings: Settings = OCTOBER_CLOSE
) -> DataFrame:
    """Report the backlog's voucher count, total amount and age per queue and issuer."""
    return queues.backlog_ageing(
        load_ledger_with_issuers(open_tables(spark, source)), settings
    )


def next_ose_batch(
    spark: SparkSession, source: str, settings: Settings = OCTOBER_CLOSE
) -> DataFrame:
    """Preview the OSE worker's next size-limited batch and each issuer's remaining backlog."""
    return queues.next_metered_batch(
        load_ledger_with_issuers(open_tables(spark, source)), settings
    )
