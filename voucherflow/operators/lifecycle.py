"""Voucher state transitions triggered by replies, shared by the batch and streaming jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.codes import ERROR, REJECTED, SENT, VOIDING
from voucherflow.functions import paths, soap
from voucherflow.functions.clock import MICROS_PER_HOUR, period_start_micros
from voucherflow.functions.common import first_matching_label
from voucherflow.operators.joins import (
    flag_key_exists,
    semi_join,
    anti_join,
    bloom_filter_rows,
    skew_join,
)
from voucherflow.operators.ledger import flag_stored_files
from voucherflow.operators.queues import VOID_SUBMISSIONS
from voucherflow.sources.schemas import CALL_KEY, VOUCHER_COLUMNS

# SQL predicates that identify a voucher's pending call.
_AWAITS_BILL = f"operation = '{codes.SEND_BILL}'"
_AWAITS_SUMMARY = f"operation = '{codes.SEND_SUMMARY}' AND estado_id = {SENT}"
_AWAITS_VOID = (
    f"operation = '{codes.SEND_SUMMARY}' AND estado_id = {codes.VOID_REQUESTED}"
)
_AWAITS_SUMMARY_POLL = f"operation = '{codes.GET_STATUS}' AND estado_id = {SENT}"
_AWAITS_VOID_POLL = f"operation = '{codes.GET_STATUS}' AND estado_id = {VOIDING}"

_SUCCEEDED = "reply.succeeded"
_IS_OSE = f"channel = '{codes.OSE}'"
_CLEARED = "''"


class Transition(NamedTuple):
    """A state transition: ``call`` and ``reply`` predicates and the new column values, as SQL."""

    call: str
    reply: str
    estado_id: int
    mensaje_error: str
    n_ticket: str = "n_ticket"
    ruta_cdr: str = "ruta_cdr"


# The first matching rule applies. A refused summary matches none, so it stays queued for retry.
TRANSITIONS = (
    Transition(
        _AWAITS_BILL, f"NOT {_SUCCEEDED}", ERROR, "reply.error_text", ruta_cdr=_CLEARED
    ),
    # The OSE (intermediary) acknowledgement is stored without checking its response code.
    Transition(_AWAITS_BILL, _IS_OSE, SENT, _CLEARED, ruta_cdr="cdr_path"),
    Transition(
        _AWAITS_BILL,
        f"verdict = {SENT}",
        SENT,
        f"coalesce(reply.notes, '{codes.INVOICE_ACCEPTED}')",
        ruta_cdr="cdr_path",
    ),
    Transition(
        _AWAITS_BILL,
        f"verdict = {REJECTED}",
        REJECTED,
        "coalesce(reply.notes, reply.cdr_code)",
        ruta_cdr="cdr_path",
    ),
    Transition(
        _AWAITS_BILL,
        _SUCCEEDED,
        ERROR,
        f"'{codes.UNKNOWN_VERDICT}'",
        ruta_cdr="cdr_path",
    ),
    Transition(
        _AWAITS_SUMMARY,
        f"{_SUCCEEDED} AND reply.ticket != ''",
        SENT,
        f"'{codes.SUMMARY_SENT}'",
        "reply.ticket",
    ),
    Transition(
        _AWAITS_SUMMARY_POLL,
        _SUCCEEDED,
        SENT,
        f"'{codes.SUMMARY_ACCEPTED}'",
        ruta_cdr="cdr_path",
    ),
    Transition(
        _AWAITS_SUMMARY_POLL, f"NOT {_SUCCEEDED}", ERROR, f"'{codes.POLL_FAILED}'"
    ),
    Transition(
        _AWAITS_VOID, _SUCCEEDED, VOIDING, f"'{codes.VOID_SENT}'", "reply.ticket"
    ),
    Transition(_AWAITS_VOID, f"NOT {_SUCCEEDED}", ERROR, "reply.error_text"),
    Transition(
        _AWAITS_VOID_POLL,
        _SUCCEEDED,
        VOIDING,
        f"'{codes.VOID_ACCEPTED}'",
        ruta_cdr="cdr_path",
    ),
    Transition(
        _AWAITS_VOID_POLL, _IS_OSE, ERROR, "reply.error_text", ruta_cdr=_CLEARED
    ),
    Transition(
        _AWAITS_VOID_POLL,
        f"NOT {_SUCCEEDED}",
        ERROR,
        f"'{codes.POLL_FAILED}'",
        ruta_cdr=_CLEARED,
    ),
)

REPLY_COLUMNS = Transition._fields[2:]
SHARED_FILE_KEY = ("empresa_id", "ruta_xml")


def match_replies(pending_calls: DataFrame, effective_replies: DataFrame) -> DataFrame:
    """Add ``reply``: the effective reply to each voucher's pending call, or null if none."""
    joinable_replies = effective_replies.filter(
        f"operation != '{codes.GET_STATUS}' OR subject != ''"
    )
    return skew_join(pending_calls, joinable_replies, CALL_KEY, "left")


def apply_replies(matched: DataFrame) -> DataFrame:
    """Apply the state transitions to each voucher. ``is_settled`` is true if a rule matched."""
    when_clauses = " ".join(
        f"WHEN {rule.call} AND {rule.reply} THEN struct("
        + ", ".join(f"{getattr(rule, name)} AS {name}" for name in REPLY_COLUMNS)
        + ")"
        for rule in TRANSITIONS
    )
    updates = {
        name: F.expr(f"if(is_settled, next.{name}, {name})") for name in REPLY_COLUMNS
    }
    return (
        matched.withColumn("verdict", soap.ack_code_to_state("reply.cdr_code"))
        .withColumn("cdr_path", paths.acknowledgement_path())
        .withColumn(
            "next", F.expr(f"CASE WHEN reply IS NULL THEN NULL {when_clauses} END")
        )
        .withColumn("is_settled", F.isnotnull("next"))
        .withColumns(updates)
        .drop("verdict", "next")
    )


def process_due_vouchers(
    due_vouchers: DataFrame,
    effective_replies: DataFrame,
    artifacts: DataFrame | None = None,
    applied_replies: DataFrame | None = None,
) -> DataFrame:
    """Process the due vouchers of one worker run and return them updated, with their outcome.

    Pass ``artifacts`` for submissions, where a voucher with a missing file is not sent and gets no
    reply. ``applied_replies`` holds the (id, response_id) pairs from earlier runs, so that a
    requeued voucher waits for a new reply instead of reapplying a stale one.
    """
    if artifacts is None:
        flagged = due_vouchers.withColumn("has_file", F.lit(True))
    else:
        flagged = flag_stored_files(due_vouchers, artifacts)
    matched = match_replies(flagged, effective_replies).withColumn(
        "response_id", F.col("reply.response_id")
    )
    if applied_replies is None:
        matched = matched.withColumn("is_stale", F.lit(False))
    else:
        matched = flag_key_exists(
            matched, applied_replies.select("id", "response_id").distinct(), "is_stale"
        )
    outcome = first_matching_label(
        {
            "missing_file": "NOT has_file",
            "no_ticket": f"operation = '{codes.GET_STATUS}' AND coalesce(subject, '') = ''",
            "unanswered": "reply IS NULL",
            "refused": "NOT is_settled",
            "sent": _AWAITS_SUMMARY,
        },
        otherwise="answered",
    )
    with_valid_reply = matched.withColumn(
        "reply", F.expr("if(has_file AND NOT is_stale, reply, NULL)")
    )
    processed = apply_replies(with_valid_reply).withColumn("outcome", outcome)
    return processed.select(
        *due_vouchers.columns, "has_file", "reply", "cdr_path", "outcome", "is_settled"
    )


def refused_voids(processed: DataFrame) -> DataFrame:
    """Return the processed vouchers whose void was refused, with their file key and reply."""
    is_void = F.col("queue").isin([queue.name for queue in VOID_SUBMISSIONS])
    return (
        processed.filter(is_void)
        .filter(f"NOT {_SUCCEEDED}")
        .select("id", *SHARED_FILE_KEY, "queue", "reply")
    )


def exclude_refused_voids(vouchers: DataFrame, refused: DataFrame) -> DataFrame:
    """Filter out sent voids that share a refused file, since they fail before being polled."""
    excluded_keys = refused.withColumn("estado_id", F.lit(VOIDING))
    return anti_join(vouchers, excluded_keys, [*SHARED_FILE_KEY, "estado_id"])


def propagate_void_failures(refused: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Return the other vouchers that share a file with a refused void, set to ERROR."""
    refused_files = refused.drop("id").distinct()
    error_updates = {
        "estado_id": F.lit(ERROR),
        "mensaje_error": F.col("reply.error_text"),
        "outcome": F.lit("shared_file"),
        "is_settled": F.lit(True),
    }
    matched = skew_join(
        bloom_filter_rows(vouchers, refused, SHARED_FILE_KEY),
        refused_files,
        SHARED_FILE_KEY,
    )
    affected = matched.join(refused.select("id"), "id", "left_anti").withColumns(
        error_updates
    )
    return affected.select(*VOUCHER_COLUMNS, "queue", "reply", "outcome", "is_settled")


def acknowledged_paths(vouchers: DataFrame, effective_replies: DataFrame) -> DataFrame:
    """Return the vouchers' distinct (call key, cdr_path) pairs with the acknowledging reply.

    Rejections are acknowledged too. Failed calls and calls that only return a ticket are not.
    """
    call_paths = vouchers.filter(f"operation != '{codes.SEND_SUMMARY}'").select(
        *CALL_KEY, "cdr_path"
    )
    return match_replies(call_paths.distinct(), effective_replies).filter(_SUCCEEDED)


def acknowledgement_files(acknowledged: DataFrame) -> DataFrame:
    """Return (ruc, path, response_id, content) to store, from the latest non-empty reply per path."""
    latest = F.max_by(
        F.struct("ruc", "reply.response_id", F.col("reply.cdr").alias("content")),
        F.struct("reply.received_at", "reply.response_id"),
    )
    return (
        acknowledged.filter("octet_length(reply.cdr) > 0")
        .groupBy(F.col("cdr_path").alias("path"))
        .agg(latest.alias("latest"))
        .select("latest.ruc", "path", "latest.response_id", "latest.content")
    )


def undecodable_acknowledgements(acknowledged: DataFrame) -> DataFrame:
    """Return the effective replies whose acknowledgement is corrupt and must be requested again."""
    return (
        acknowledged.filter("reply.cdr IS NULL")
        .select("reply.response_id", *CALL_KEY)
        .distinct()
    )


def failed_submissions(ledger: DataFrame) -> DataFrame:
    """Return vouchers in ERROR that were never summarised or voided, with their submission call."""
    failed = ledger.filter(
        f"estado_id = {ERROR} AND fecha_anulacion IS NULL AND coalesce(n_ticket, '') = ''"
    )
    return failed.withColumns(
        {"operation": F.lit(codes.SEND_BILL), "subject": F.col("ruta_xml")}
    )


def requeue_outage_failures(matched: DataFrame, outage_hours: DataFrame) -> DataFrame:
    """Return the vouchers whose call failed during a service outage, reset to PENDING."""
    failures = matched.filter(f"NOT {_SUCCEEDED}").withColumn(
        "hour", period_start_micros("reply.received_at", MICROS_PER_HOUR)
    )
    requeue_updates = {
        "estado_id": F.lit(codes.PENDING),
        "mensaje_error": F.lit(""),
        "queue": F.lit("retry"),
        "outcome": F.lit("requeued"),
        "is_settled": F.lit(True),
    }
    return semi_join(failures, outage_hours, ["channel", "hour"]).withColumns(
        requeue_updates
    )
