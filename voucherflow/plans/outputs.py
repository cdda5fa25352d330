"""Shared helpers for the tables that jobs publish."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.operators import lifecycle
from voucherflow.operators.requests import ACCEPTED
from voucherflow.settings import Settings
from voucherflow.sources.schemas import SCHEMAS
from voucherflow.sources.warehouse import Changes


def add_run_timestamp(df: DataFrame, settings: Settings) -> DataFrame:
    """Add a run_at column, for log tables that multiple runs append to."""
    return df.withColumn(
        "run_at", F.expr(f"TIMESTAMP_LTZ '{settings.run_at.isoformat()}'")
    )


def get_rejected_requests(decisions: DataFrame, settings: Settings) -> DataFrame:
    """Return rejected requests with their original columns and the reason, to allow replay."""
    rejected = decisions.filter(F.col("outcome") != ACCEPTED)
    return add_run_timestamp(
        rejected.selectExpr(*SCHEMAS["requests"].names, "outcome AS reason"), settings
    )


def quarantine_replies(parsed_replies: DataFrame) -> Changes:
    """Quarantine unparseable replies, deduplicated by response_id across runs."""
    responses = parsed_replies.filter("unreadable IS NOT NULL").select("unreadable.*")
    return Changes(
        upsert={"unreadable_replies": responses.dropDuplicates(["response_id"])}
    )


def store_acknowledgements(acknowledged: DataFrame) -> Changes:
    """Store the replies' acknowledgements at their cdr_path, and quarantine undecodable ones."""
    files = lifecycle.acknowledgement_files(acknowledged)
    return Changes(
        upsert={
            "artifacts": files.drop("ruc", "response_id"),
            "acknowledgements": files.drop("content"),
            "undecodable_acknowledgements": lifecycle.undecodable_acknowledgements(
                acknowledged
            ),
        }
    )
