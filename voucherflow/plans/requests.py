"""Inspect raw requests without ingesting them into the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.functions import payloads
from voucherflow.operators import notes, requests
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.scratch import staged_result
from voucherflow.sources.tables import Tables
from voucherflow.sources.warehouse import Changes, Warehouse, open_tables


def route_requests(spark: SparkSession, source: str) -> DataFrame:
    """Validate each request's HTTP method and route the request to a document type."""
    return requests.route_requests(open_tables(spark, source)["requests"])


def check_request_issuers(spark: SparkSession, source: str) -> DataFrame:
    """Flag unknown issuers, cross-tenant file names and channel mismatches."""
    tables = open_tables(spark, source)
    return requests.validate_issuers(tables["requests"], tables["issuers"])


def parse_request_names(spark: SparkSession, source: str) -> DataFrame:
    """Validate each request's file name and parse it into issuer, type, series and number."""
    return requests.parse_names(open_tables(spark, source)["requests"])


def normalize_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Decode each request's payload bytes to text using its endpoint's normalization rules."""
    return requests.normalize_payloads(open_tables(spark, source)["requests"])


def parse_payload_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Explode each payload into ordered key-value pairs, preserving duplicate keys."""
    return requests.explode_payload_pairs(open_tables(spark, source)["requests"])


def conflicting_resends(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate document requests and distinguish retries from conflicting payloads."""
    return requests.find_conflicting_resends(open_tables(spark, source)["requests"])


@staged_result
def resolve_note_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each incoming note's reference chain to the root voucher it amends."""
    note_chains_df = _resolve_note_references(open_tables(spark, source))
    return note_chains_df.selectExpr(
        "request_id", "status", "root.id AS root_id", "depth"
    )


@staged_result
def over_credited_vouchers(spark: SparkSession, source: str) -> DataFrame:
    """Find vouchers whose net credit from incoming notes would exceed the voucher total."""
    return notes.find_over_credited(
        _resolve_note_references(open_tables(spark, source))
    )


def _resolve_note_references(tables: Tables) -> DataFrame:
    return notes.trace_notes(tables["requests"], tables["issuers"], tables["vouchers"])


def instalment_schedule(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate credit sale instalments by issuer and due month."""
    tables = open_tables(spark, source)
    return requests.instalment_schedule(tables["requests"], tables["issuers"])


def stage_payload_json(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Store each valid request's payload as a JSON object under its issuer and staging path.

    Returns the stored objects, read back as one row per path and field.
    """

    def build_payload_upsert(tables: Tables) -> Changes:
        payload_files_df = requests.first_payload_files(
            tables["requests"], tables["issuers"]
        )
        return Changes(upsert={"payloads": payload_files_df})

    published = Warehouse(spark, source, output).run(
        settings.run_id("stage_payloads"), build_payload_upsert
    )
    fields = F.inline(payloads.parse_json_pairs("json")).alias(
        "field_key", "field_value"
    )
    return published.written("payloads").select("path", fields, "request_id")
