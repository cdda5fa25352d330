"""Data quality audits: reports that return only the records that fail a check."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voucherflow.operators import file_audits, ledger_audits
from voucherflow.plans.inputs import load_ledger_with_issuers, read_stored_files
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.scratch import staged_result
from voucherflow.sources.warehouse import open_tables


def stranded_vouchers(
    spark: SparkSession, source: str, settings: Settings = OCTOBER_CLOSE
) -> DataFrame:
    """Find stuck vouchers that no worker will ever process, with the reason for each."""
    tables = open_tables(spark, source)
    return ledger_audits.find_stuck_vouchers(
        tables["vouchers"],
        tables["issuers"],
        tables["amounts"],
        tables["artifacts"],
        settings.ose_cutoff,
    )


@staged_result
def numbering_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the ranges of numbers missing from each issuer's document series."""
    return ledger_audits.find_numbering_gaps(open_tables(spark, source)["vouchers"])


def duplicate_vouchers(spark: SparkSession, source: str) -> DataFrame:
    """Find reused document numbers, distinguishing duplicate entries from different documents."""
    return ledger_audits.find_duplicate_vouchers(open_tables(spark, source)["vouchers"])


def amount_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each voucher's total with its tax amounts before they are filed."""
    tables = open_tables(spark, source)
    return ledger_audits.find_amount_mismatches(tables["vouchers"], tables["amounts"])


def void_failure_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Find other vouchers that would fail if a void were rejected, because they share its file."""
    return ledger_audits.void_failure_exposure(
        load_ledger_with_issuers(open_tables(spark, source))
    )


@staged_result
def linked_voucher_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group vouchers that share files or tickets and so must be repaired or resent together."""
    return ledger_audits.find_linked_groups(open_tables(spark, source)["vouchers"])


def invoice_status_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find finalized direct invoices whose status differs from the tax authority's latest reply."""
    tables = open_tables(spark, source)
    return ledger_audits.find_invoice_status_drift(
        load_ledger_with_issuers(tables), tables["responses"]
    )


def unmatched_replies(spark: SparkSession, source: str) -> DataFrame:
    """Find replies with no matching voucher in the ledger, with the reason for each."""
    tables = open_tables(spark, source)
    return ledger_audits.find_unmatched_replies(
        tables["responses"], tables["vouchers"], tables["issuers"]
    )


def late_filings(
    spark: SparkSession,
    source: str,
    settings: Settings = OCTOBER_CLOSE,
    deadline_days: int = 3,
) -> DataFrame:
    """Find invoices that were sent after the filing deadline or are overdue as of the run date."""
    tables = open_tables(spark, source)
    return ledger_audits.find_late_filings(
        load_ledger_with_issuers(tables),
        tables["responses"],
        settings.run_date,
        deadline_days,
    )


def file_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find referenced files that are missing or empty, and orphaned files."""
    tables = open_tables(spark, source)
    return file_audits.find_unmatched_paths(
        tables["vouchers"], read_stored_files(tables)
    )


def stored_document_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate the document number and total in each voucher's stored file against the ledger.

    The signed formats are treated as readable only if the warehouse has signed documents.
    """
    tables = open_tables(spark, source)
    vouchers = tables["vouchers"]
    signed = "signed_documents" in tables
    reader = partial(file_audits.read_own_documents, vouchers, signed=signed)
    return file_audits.find_document_mismatches(
        vouchers, tables.narrowed("artifacts", reader)
    )


def stored_summary_audit(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the lines of every stored summary with the receipts that reference it.

    The signed format is treated as readable only if the warehouse has signed documents.
    """
    tables = open_tables(spark, source)
    signed = "signed_documents" in tables
    return file_audits.reconcile_summaries(
        tables["vouchers"], read_stored_files(tables), signed
    )


def hidden_ose_rejections(spark: SparkSession, source: str) -> DataFrame:
    """Find vouchers sent through the OSE that are incorrectly recorded as accepted."""
    tables = open_tables(spark, source)
    unverified = file_audits.unverified_acceptances(load_ledger_with_issuers(tables))
    cdr_results = tables.narrowed(
        "artifacts", partial(file_audits.objections, unverified)
    )
    return file_audits.find_hidden_rejections(unverified, cdr_results)
