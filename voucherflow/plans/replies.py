"""Reports on the remote services' replies."""

from pyspark.sql import DataFrame, SparkSession

from voucherflow.operators import faults, replies, reports
from voucherflow.sources.scratch import staged_result
from voucherflow.sources.warehouse import open_tables


def parse_ose_replies(spark: SparkSession, source: str) -> DataFrame:
    """Extract the fault, message, ticket and acknowledgement from OSE (intermediary) replies."""
    return replies.parse_ose_replies(open_tables(spark, source)["responses"])


def decode_acknowledgements(spark: SparkSession, source: str) -> DataFrame:
    """Decode the Base64 acknowledgements in OSE replies and flag empty or malformed ones."""
    return replies.decode_acknowledgements(open_tables(spark, source)["responses"])


def latest_replies(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest parseable reply and the attempt count for each call."""
    return replies.summarise_call_history(open_tables(spark, source)["responses"])


def ticket_turnaround(spark: SparkSession, source: str) -> DataFrame:
    """Measure the latency from ticket creation to confirmation, per channel and day."""
    return reports.ticket_turnaround(open_tables(spark, source)["responses"])


@staged_result
def service_outages(
    spark: SparkSession, source: str, min_replies: int = reports.MIN_REPLIES
) -> DataFrame:
    """Detect remote service outages and count the issuers affected by each."""
    return reports.service_outages(open_tables(spark, source)["responses"], min_replies)


@staged_result
def cluster_fault_texts(
    spark: SparkSession, source: str, min_similarity: float = 0.6
) -> DataFrame:
    """Cluster free-text OSE fault messages by similarity to identify shared root causes."""
    return faults.summarise_fault_causes(
        open_tables(spark, source)["responses"], min_similarity
    )
