"""Data quality checks that reconcile the ledger with itself, its amounts and the reply log."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.codes import ERROR, PENDING, REJECTED, SENT, VOID_REQUESTED, VOIDING
from voucherflow.functions import soap
from voucherflow.functions.clock import to_lima_time
from voucherflow.functions.common import MONEY_TOTAL, first_matching_label, sum_money
from voucherflow.operators import replies
from voucherflow.operators.graphs import connected_components
from voucherflow.operators.joins import flag_key_exists, skew_join
from voucherflow.operators.ledger import (
    amount_totals,
    flag_amounts,
    flag_stored_files,
    issuer_keys,
    join_issuers,
)
from voucherflow.operators.ordering import with_previous
from voucherflow.operators.queues import SUMMARY_BUILD, VOID_BUILD
from voucherflow.sources.schemas import AMOUNT_COLUMNS, DOCUMENT_KEY
from voucherflow.sources.scratch import stage

# Totals may differ from the sum of their components by one cent.
AMOUNT_TOLERANCE = "0.01"

LINKING_COLUMNS = ("ruta_xml", "n_ticket", "ruta_cdr")


def find_stuck_vouchers(
    vouchers: DataFrame,
    issuers: DataFrame,
    amounts: DataFrame,
    artifacts: DataFrame,
    ose_cutoff: datetime,
) -> DataFrame:
    """Return unfinished vouchers that no worker will advance, with the first matching reason."""
    is_finished = f"""estado_id <=> {SENT} AND NOT mensaje_error <=> '{codes.SUMMARY_SENT}'
        OR estado_id <=> {VOIDING} AND mensaje_error <=> '{codes.VOID_ACCEPTED}'"""
    is_pending_on = f"estado_id = {PENDING} AND channel = '{{}}'".format
    reason = first_matching_label(
        {
            "no_issuer": "ruc IS NULL",
            "no_channel": "channel IS NULL",
            "rejected": f"estado_id = {REJECTED}",
            "error": f"estado_id = {ERROR}",
            "unknown_state": f"""(estado_id IN {tuple(codes.STATE_TRANSITIONS)}) IS NOT TRUE
                OR estado_id = {VOIDING} AND NOT mensaje_error <=> '{codes.VOID_SENT}'
                OR estado_id = {SENT} AND channel = '{codes.OSE}'""",
            "before_cutoff": f"""{is_pending_on(codes.OSE)}
                AND (fecha_emision >= TIMESTAMP_NTZ '{ose_cutoff}') IS NOT TRUE""",
            "unsent_type": f"""{is_pending_on(codes.DIRECT)}
                AND (tipo IN ({codes.INVOICE}, {codes.RECEIPT})) IS NOT TRUE""",
            "no_lines": f"{SUMMARY_BUILD.holds()} AND (fecha_emision IS NULL OR NOT has_amounts)",
            "no_ticket": f"estado_id IN ({SENT}, {VOIDING}) AND coalesce(n_ticket, '') = ''",
            # Exclude the two build queues, whose workers generate the missing file.
            "missing_file": f"""estado_id IN ({PENDING}, {VOID_REQUESTED}) AND NOT has_file
                AND ({SUMMARY_BUILD.holds()} OR {VOID_BUILD.holds()}) IS NOT TRUE""",
        }
    )
    unfinished = join_issuers(vouchers.filter(f"NOT ({is_finished})"), issuers, "left")
    return (
        flag_stored_files(flag_amounts(unfinished, amounts), artifacts)
        .select("id", "empresa_id", "estado_id", "total", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_numbering_gaps(vouchers: DataFrame) -> DataFrame:
    """Return the ranges of missing sequence numbers within each series."""
    series_key = DOCUMENT_KEY[:-1]
    used_numbers = vouchers.select(*DOCUMENT_KEY).dropna().distinct()
    return (
        with_previous(
            used_numbers, series_key, ["correlativo"], {"correlativo": "previous"}
        )
        .filter("previous + 1 < correlativo")
        .selectExpr(
            *series_key,
            "previous + 1 AS gap_from",
            "correlativo - 1 AS gap_to",
            "try_subtract(correlativo - 1, previous) AS n_missing",
        )
    )


def find_duplicate_vouchers(vouchers: DataFrame) -> DataFrame:
    """Return vouchers with a duplicate document key, compared with the original (lowest id)."""
    keyed_vouchers = vouchers.dropna(subset=DOCUMENT_KEY).selectExpr(
        *DOCUMENT_KEY,
        "id",
        "struct(fecha_emision, documento_cliente, total) AS content",
        f"estado_id <=> {SENT} AS is_sent",
    )
    duplicate_groups = (
        keyed_vouchers.groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("count(*) AS group_size"),
            F.expr("min_by(struct(id, content, is_sent), id) AS original"),
        )
        .filter("group_size > 1")
    )
    return (
        skew_join(keyed_vouchers, duplicate_groups, DOCUMENT_KEY)
        .filter("id != original.id")
        .selectExpr(
            "id",
            "empresa_id",
            "original.id AS original_id",
            "group_size",
            "content <=> original.content AS same_content",
            "is_sent AND original.is_sent AS both_sent",
        )
    )


def find_amount_mismatches(vouchers: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return voucher ids whose total and tax amounts don't reconcile, or where either is missing."""
    amount_sums = amount_totals(amounts).selectExpr(
        "id",
        "n_amounts",
        f"cast({' + '.join(AMOUNT_COLUMNS)} AS {MONEY_TOTAL}) AS amounts_sum",
    )
    problem = first_matching_label(
        {
            "no_voucher": "in_ledger IS NULL",
            "no_amounts": "n_amounts IS NULL",
            "no_total": "total IS NULL",
            "mismatch": f"abs(total - amounts_sum) > {AMOUNT_TOLERANCE}",
        }
    )
    return (
        vouchers.selectExpr("id", "total", "true AS in_ledger")
        .join(amount_sums, "id", "full")
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .selectExpr(
            "id AS voucher_id",
            "problem",
            "coalesce(n_amounts, 0) AS n_amounts",
            "total",
            "amounts_sum",
            f"cast(total - amounts_sum AS {MONEY_TOTAL}) AS difference",
        )
    )


def void_failure_exposure(ledger: DataFrame) -> DataFrame:
    """Aggregate, per file with a queued void, the other vouchers a refusal would set to ERROR."""
    is_queued = f"estado_id <=> {VOID_REQUESTED}"
    return (
        ledger.filter("channel IS NOT NULL AND ruta_xml != ''")
        .groupBy("empresa_id", "ruta_xml")
        .agg(
            F.expr(f"count_if({is_queued}) AS n_queued"),
            F.expr(f"count_if(NOT {is_queued}) AS n_bystanders"),
            F.expr(f"count_if(estado_id = {SENT}) AS n_accepted"),
            sum_money(F.expr(f"if({is_queued}, NULL, total)")).alias("bystander_total"),
        )
        .filter("n_queued > 0 AND n_bystanders > 0")
    )


def find_linked_groups(vouchers: DataFrame) -> DataFrame:
    """Group each issuer's vouchers into connected components linked by shared files or tickets.

    Each voucher gets an edge to the lowest id with the same value, which yields the same
    components as generating all pairwise edges.
    """
    link_key = ["empresa_id", "kind", "value"]
    link_values = vouchers.select(
        "id",
        "empresa_id",
        F.posexplode(F.array(*LINKING_COLUMNS)).alias("kind", "value"),
    ).filter("value != ''")
    id_bounds = link_values.groupBy(*link_key).agg(
        F.min("id").alias("b"), F.max("id").alias("last")
    )
    edges = skew_join(link_values, id_bounds.filter("b < last"), link_key).selectExpr(
        "id AS a", "b"
    )
    members = stage(
        connected_components(edges)
        .selectExpr("node AS id", "component AS group_id")
        .join(vouchers.selectExpr("id", "nullif(ruta_xml, '') AS file"), "id")
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.count_distinct("file").alias("n_files")
    )
    return skew_join(members, group_stats, ["group_id"]).select(
        "id", *group_stats.columns
    )


def find_invoice_status_drift(ledger: DataFrame, responses: DataFrame) -> DataFrame:
    """Return settled direct invoices whose state differs from the tax authority's latest reply."""
    reply_state = F.when(
        F.col("success"), soap.ack_code_to_state("cdr_code")
    ).otherwise(ERROR)
    latest_states = (
        responses.filter(
            f"channel = '{codes.DIRECT}' AND operation = '{codes.SEND_BILL}'"
        )
        .filter("success IS NOT NULL")
        .withColumn("reply_state", reply_state)
        .groupBy("ruc", "ruta_xml")
        .agg(
            F.max(F.struct(*replies.REPLY_ORDER, "reply_state")).alias("latest"),
            F.expr(f"bool_or(reply_state = {SENT}) AS ever_accepted"),
        )
    )
    settled_invoices = ledger.filter(
        f"channel = '{codes.DIRECT}' AND tipo = {codes.INVOICE} AND fecha_anulacion IS NULL"
        f" AND estado_id IN ({REJECTED}, {SENT}, {ERROR})"
    )
    return (
        skew_join(settled_invoices, latest_states, ["ruc", "ruta_xml"], "left")
        .filter("NOT latest.reply_state <=> estado_id")
        .selectExpr(
            "id",
            "estado_id",
            "latest.response_id",
            "latest.reply_state",
            "coalesce(ever_accepted, false) AS ever_accepted",
        )
    )


def find_unmatched_replies(
    responses: DataFrame, vouchers: DataFrame, issuers: DataFrame
) -> DataFrame:
    """Return replies that match no voucher, with the first applicable reason."""
    voucher_subjects = vouchers.selectExpr(
        "empresa_id", "stack(2, false, ruta_xml, true, n_ticket) AS (is_poll, subject)"
    ).filter("subject != ''")
    distinct_replies = responses.select(
        "response_id", "ruc", "channel", "operation", replies.subject().alias("subject")
    ).distinct()
    issuer_lookup = issuer_keys(issuers).withColumnRenamed("channel", "own_channel")
    calls = skew_join(distinct_replies, issuer_lookup, ["ruc"], "left").withColumn(
        "is_poll", F.col("operation") == codes.GET_STATUS
    )
    reason = first_matching_label(
        {
            "unknown_issuer": "empresa_id IS NULL",
            "other_channel": "NOT channel <=> own_channel",
            "no_subject": "coalesce(subject, '') = ''",
            "no_voucher": "NOT is_held",
        }
    )
    return (
        flag_key_exists(calls, voucher_subjects.distinct(), "is_held")
        .select("response_id", "ruc", "operation", "subject", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_late_filings(
    ledger: DataFrame, responses: DataFrame, today: date, deadline_days: int
) -> DataFrame:
    """Return invoices that were filed after the deadline, or are still pending and overdue.

    The filing date is the date of the first successful submission, in Lima time.
    """
    filings = (
        replies.normalize_replies(
            responses.filter(F.col("operation") == codes.SEND_BILL)
        )
        .filter("succeeded")
        .groupBy("ruc", "channel", "ruta_xml")
        .agg(F.to_date(to_lima_time(F.min("received_at"))).alias("filed_on"))
    )
    invoices = ledger.filter(f"tipo = {codes.INVOICE} AND channel IS NOT NULL")
    days_late = (
        f"datediff(coalesce(filed_on, DATE '{today}'), issue_date) - {deadline_days}"
    )
    return (
        skew_join(invoices, filings, ["ruc", "channel", "ruta_xml"], "left")
        .filter(f"filed_on IS NOT NULL OR estado_id = {PENDING}")
        .selectExpr(
            "id", "ruc", "to_date(fecha_emision) AS issue_date", "filed_on", "total"
        )
        .withColumn("days_late", F.expr(days_late))
        .filter("days_late > 0")
    )
