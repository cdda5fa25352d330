"""Recovery from the reply log: requeue retryable calls and restore missing acknowledgements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.codes import GET_STATUS, SEND_BILL, SEND_SUMMARY
from voucherflow.functions import paths
from voucherflow.functions.common import first_matching_label
from voucherflow.operators import replies, reports
from voucherflow.operators.joins import (
    flag_key_exists,
    semi_join,
    bloom_filter_rows,
    skew_join,
)
from voucherflow.sources.schemas import VOUCHER_COLUMNS

# The direct channel's error code for a call that never reached the service.
TRANSPORT_ERROR = "HTTP"

_IS_POLL = f"operation = '{GET_STATUS}'"
_IS_VOID = f"(channel = '{codes.OSE}' OR contains(ruta_xml, '/{paths.VOID_FOLDER}/'))"

# Maps a failed call to the (estado_id, message, ticket) that returns the voucher to its queue.
_REQUEUE_RULES = {
    f"operation = '{SEND_BILL}'": (codes.PENDING, "", "n_ticket"),
    f"operation = '{SEND_SUMMARY}' AND {_IS_VOID}": (
        codes.VOID_REQUESTED,
        "",
        "n_ticket",
    ),
    f"operation = '{SEND_SUMMARY}'": (codes.SENT, "", "''"),
    _IS_VOID: (codes.VOIDING, codes.VOID_SENT, "n_ticket"),
    "true": (codes.SENT, codes.SUMMARY_SENT, "n_ticket"),
}


def _related_replies(vouchers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the call, time and result of replies that may match the vouchers' files or tickets."""
    subject_keys = vouchers.selectExpr(
        "ruc", "channel", "explode(array(ruta_xml, n_ticket)) AS subject"
    )
    keyed_responses = responses.withColumn("subject", replies.subject())
    return replies.normalize_replies(
        bloom_filter_rows(keyed_responses, subject_keys, subject_keys.columns)
    ).select(
        "ruc",
        "channel",
        "operation",
        "subject",
        *replies.REPLY_ORDER,
        "succeeded",
        F.expr(
            f"channel = '{codes.DIRECT}' AND error_code <=> '{TRANSPORT_ERROR}' AS unreached"
        ),
    )


def with_failure(failed_vouchers: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the response_id, time, operation and ``unreached`` flag of each voucher's failed call.

    The failed call is the latest submission of its file if none succeeded, otherwise the latest
    poll of its ticket if that failed. This ensures that a delivered file is never resubmitted.
    """
    latest_call = "max(struct(received_at, response_id, operation, unreached, succeeded)) AS latest"
    failed_calls = (
        _related_replies(failed_vouchers, responses)
        .filter("succeeded IS NOT NULL AND subject != ''")
        .groupBy("ruc", "channel", "subject", F.expr(f"{_IS_POLL} AS is_poll"))
        .agg(F.expr(latest_call), F.bool_or("succeeded").alias("delivered"))
        .filter("NOT if(is_poll, latest.succeeded, delivered)")
    )
    for key, predicate in {"ruta_xml": "NOT is_poll", "n_ticket": "is_poll"}.items():
        keyed_calls = failed_calls.filter(predicate).selectExpr(
            "ruc", "channel", f"subject {key}", f"latest {key}_call"
        )
        failed_vouchers = skew_join(
            failed_vouchers, keyed_calls, ["ruc", "channel", key], "left"
        )
    failures = failed_vouchers.withColumn(
        "failure", F.coalesce("ruta_xml_call", "n_ticket_call")
    )
    return failures.select(*VOUCHER_COLUMNS, "channel", "failure.*")


def flag_retryable(failures: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``retryable``: true for polls, and for submissions that hit a transport error or outage."""
    outage_hours = reports.outage_hours_for_failures(
        failures.filter(f"NOT ({_IS_POLL} OR unreached)"), responses
    )
    with_hour = failures.withColumn("hour", reports.reply_hour())
    return flag_key_exists(with_hour, outage_hours, "in_outage").selectExpr(
        *VOUCHER_COLUMNS,
        "channel",
        "response_id",
        "operation",
        f"({_IS_POLL} OR unreached OR in_outage) IS TRUE AS retryable",
    )


def requeue_retried(failures: DataFrame) -> DataFrame:
    """Requeue the vouchers flagged ``retried``, keeping the old message in ``former_message``."""
    when_clauses = " ".join(
        f"WHEN {predicate} THEN struct({state} AS estado_id, '{message}' AS mensaje_error,"
        f" {ticket} AS n_ticket)"
        for predicate, (state, message, ticket) in _REQUEUE_RULES.items()
    )
    updates = {
        name: F.expr(f"if(retried, back.{name}, {name})")
        for name in ("estado_id", "mensaje_error", "n_ticket")
    }
    return (
        failures.withColumn("former_message", F.col("mensaje_error"))
        .withColumn("back", F.expr(f"CASE {when_clauses} END"))
        .withColumns(updates)
        .drop("back")
    )


def lost_acknowledgements(ledger: DataFrame, stored_parts: DataFrame) -> DataFrame:
    """Return (path, ruc, channel, n_vouchers) of referenced but missing or empty acknowledgements."""
    references = ledger.filter(
        "channel IS NOT NULL AND startswith(ruta_cdr, concat(ruc, '/'))"
    )
    by_path = references.groupBy(F.col("ruta_cdr").alias("path"), "ruc", "channel")
    stored_paths = stored_parts.filter(
        "part_no = 1 AND octet_length(content) > 0"
    ).select("path")
    return by_path.agg(F.count("*").alias("n_vouchers")).join(
        stored_paths, "path", "left_anti"
    )


def recover_acknowledgements(missing: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the recovery outcome to each missing path and, if restored, its response_id and content.

    An acknowledgement is named after the submitted file. It is found in the reply to that file's
    sendBill, or to a poll of the ticket that its sendSummary returned. The latest non-empty one is
    used. Replies are Bloom-filtered so that only possible matches are parsed and shuffled.
    """
    file_key = ["ruc", "channel", "stem"]
    missing = missing.withColumn("stem", paths.stem("path"))

    def get_successful_replies(
        operation: str, lookup: DataFrame, join_key: list[str]
    ) -> DataFrame:
        calls = responses.filter(F.col("operation") == operation)
        calls = calls.withColumn("stem", F.concat(F.lit("R-"), paths.stem("ruta_xml")))
        return replies.normalize_replies(
            bloom_filter_rows(calls, lookup, join_key)
        ).filter("succeeded")

    issued_tickets = get_successful_replies(SEND_SUMMARY, missing, file_key).selectExpr(
        *file_key, "ticket AS n_ticket"
    )
    tickets = semi_join(
        issued_tickets.filter("n_ticket != ''").distinct(), missing, file_key
    )
    ticket_key = ["ruc", "channel", "n_ticket"]
    # Reduce to one reply per ticket first to avoid a many-to-many join between replies and files.
    latest_cdr = F.expr(
        "max(if(octet_length(cdr) > 0, struct(received_at, response_id, cdr), NULL)) best"
    )
    polls = (
        get_successful_replies(GET_STATUS, tickets, ticket_key)
        .groupBy(*ticket_key)
        .agg(latest_cdr)
    )
    bills = (
        get_successful_replies(SEND_BILL, missing, file_key)
        .groupBy(*file_key)
        .agg(latest_cdr)
    )
    candidates = (
        skew_join(tickets, polls, ticket_key).drop("n_ticket").unionByName(bills)
    )
    latest_per_file = candidates.groupBy(*file_key).agg(
        F.max("best").alias("best"), F.lit(True).alias("replied")
    )
    outcome = first_matching_label(
        {"no_reply": "replied IS NULL", "no_bytes": "best IS NULL"}, "restored"
    )
    return missing.join(latest_per_file, file_key, "left").select(
        "path",
        "ruc",
        "n_vouchers",
        outcome.alias("outcome"),
        "best.response_id",
        F.col("best.cdr").alias("content"),
    )
