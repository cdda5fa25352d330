"""Parse and aggregate the log of replies from the remote services."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.codes import (
    DIRECT,
    GET_STATUS,
    OPERATIONS,
    OSE,
    SEND_BILL,
    SEND_SUMMARY,
)
from voucherflow.functions import soap
from voucherflow.functions.common import fingerprint_columns, first_matching_label
from voucherflow.operators.joins import flag_bloom_matches, skew_join
from voucherflow.operators.queues import Queue
from voucherflow.sources.schemas import CALL_KEY, TICKET_KEY

REPLY_ORDER = ("received_at", "response_id")

# The channel-independent reply fields that workers need.
REPLY_FIELDS = (
    *REPLY_ORDER,
    "succeeded",
    "error_text",
    "ticket",
    "cdr_code",
    "notes",
    "cdr",
)

_IS_DIRECT = f"channel = '{DIRECT}'"


def filter_for_queues(responses: DataFrame, queues: Sequence[Queue]) -> DataFrame:
    """Filter responses to the (channel, operation) pairs that the queues consume."""
    call_types = sorted({(queue.channel, queue.operation) for queue in queues})
    predicates = [
        f"channel = '{channel}' AND operation = '{name}'"
        for channel, name in call_types
    ]
    return responses.filter(" OR ".join(predicates))


def subject() -> Column:
    """Return a response's subject: the ticket for a status poll, otherwise the file path."""
    return F.expr(f"if(operation = '{GET_STATUS}', n_ticket, ruta_xml)")


def with_soap_elements(responses: DataFrame) -> DataFrame:
    """Flag SOAP bodies as ``complete`` and parse fault, message, ose_ticket and cdr_b64 if so."""

    def extract_text(name: str) -> Column:
        return F.when(F.col("complete"), soap.extract_element_text("body", name))

    is_poll = F.col("operation") == GET_STATUS
    return responses.withColumn(
        "complete", soap.is_complete_envelope("body")
    ).withColumns(
        {
            "fault": extract_text("faultstring"),
            "message": extract_text("message"),
            "ose_ticket": extract_text("ticket"),
            "cdr_b64": F.when(is_poll, extract_text("content")).otherwise(
                extract_text("applicationResponse")
            ),
        }
    )


def is_readable() -> Column:
    """Check that a response has a known operation and a success flag or complete SOAP envelope."""
    has_result = (
        F.when(F.expr(_IS_DIRECT), F.isnotnull("success"))
        .when(F.col("channel") == OSE, soap.is_complete_envelope("body"))
        .otherwise(False)
    )
    return F.expr(f"operation IN {OPERATIONS}") & has_result


def normalize_replies(responses: DataFrame) -> DataFrame:
    """Normalize replies from both channels to a common schema.

    Adds subject, readable and the REPLY_FIELDS. ``succeeded`` is null for an unreadable reply.
    ``cdr`` holds the acknowledgement: empty if there is none, null if it can't be decoded.
    """
    succeeded = f"""CASE
        WHEN NOT readable THEN NULL
        WHEN {_IS_DIRECT} THEN success
        WHEN operation = '{SEND_BILL}' THEN fault IS NULL
        WHEN operation = '{SEND_SUMMARY}' THEN ose_ticket IS NOT NULL
        ELSE cdr_b64 IS NOT NULL END"""
    error_text = f"""coalesce(CASE
        WHEN {_IS_DIRECT} THEN error_code
        WHEN operation = '{SEND_BILL}' THEN fault
        ELSE message END, '')"""
    notes = "if(array_size(array_compact(cdr_notes)) > 0, array_join(cdr_notes, '; '), NULL)"
    cdr = F.when(F.expr(_IS_DIRECT), F.expr("coalesce(cdr_zip, X'')")).otherwise(
        soap.from_base64(F.expr("coalesce(cdr_b64, '')"))
    )
    return (
        with_soap_elements(responses)
        .withColumns({"subject": subject(), "readable": is_readable()})
        .withColumns(
            {
                "succeeded": F.expr(succeeded),
                "error_text": F.expr(error_text),
                "ticket": F.expr(
                    f"coalesce(if({_IS_DIRECT}, reply_ticket, ose_ticket), '')"
                ),
                "notes": F.expr(notes),
                "cdr": cdr,
            }
        )
    )


def select_usable_replies(parsed: DataFrame) -> DataFrame:
    """Select the call key and ``reply`` of parsed replies that are readable and have a subject."""
    return parsed.filter("reply IS NOT NULL AND subject IS NOT NULL").select(
        *CALL_KEY, "reply"
    )


def prefilter_replies(responses: DataFrame, calls: DataFrame) -> DataFrame:
    """Bloom-filter and parse the reply log in a single scan, without shuffling response bodies.

    Replies that may match ``calls`` are returned with their call key and ``reply``. Unreadable
    rows are preserved in ``unreadable``. The rest, most of the log, are dropped before parsing.
    """
    flagged = flag_bloom_matches(
        responses.withColumn("subject", subject()), calls, CALL_KEY, "awaited"
    )
    candidates = flagged.filter(F.col("awaited") | ~is_readable())
    return parse_replies(candidates.select(*responses.columns))


def parse_replies(responses: DataFrame) -> DataFrame:
    """Return each reply's call key with its parsed ``reply``, or its raw row as ``unreadable``."""
    return normalize_replies(responses).select(
        *CALL_KEY,
        F.when(F.col("readable"), F.struct(*REPLY_FIELDS)).alias("reply"),
        F.when(~F.col("readable"), F.struct(*responses.columns)).alias("unreadable"),
    )


def drop_cdr_bytes(replies: DataFrame) -> DataFrame:
    """Drop ``reply.cdr`` to avoid copying an acknowledgement onto possibly millions of receipts."""
    return replies.withColumn("reply", F.col("reply").dropFields("cdr"))


def deciding_replies(replies: DataFrame) -> DataFrame:
    """Reduce readable replies to the latest per call, even if it is a failure after a success."""
    sort_key = F.struct(*[f"reply.{name}" for name in REPLY_ORDER])
    return replies.groupBy(*CALL_KEY).agg(F.max_by("reply", sort_key).alias("reply"))


def ticket_events(responses: DataFrame) -> DataFrame:
    """Extract ticket events (issued, confirmed or failed) from replies, keeping duplicates."""
    event = first_matching_label(
        {
            "issued": f"operation = '{SEND_SUMMARY}' AND succeeded",
            "confirmed": f"operation = '{GET_STATUS}' AND succeeded",
            "failed": f"operation = '{GET_STATUS}' AND NOT succeeded",
        }
    )
    ticket = F.expr(f"if(operation = '{GET_STATUS}', n_ticket, ticket)")
    return (
        normalize_replies(
            responses.filter(F.col("operation").isin(SEND_SUMMARY, GET_STATUS))
        )
        .withColumns({"event": event, "n_ticket": ticket})
        .filter("event IS NOT NULL AND n_ticket != ''")
        .select(*TICKET_KEY, *REPLY_ORDER, "event")
    )


def with_issue_time(events: DataFrame) -> DataFrame:
    """Add issued_at, each ticket's earliest issue time. Tickets never issued are dropped."""
    issued = events.filter("event = 'issued'").groupBy(*TICKET_KEY)
    return skew_join(
        events, issued.agg(F.min("received_at").alias("issued_at")), TICKET_KEY
    )


def parse_ose_replies(responses: DataFrame) -> DataFrame:
    """Return the completeness flag and SOAP element values for each distinct OSE reply."""
    deduplicated = responses.filter(F.col("channel") == OSE).dropDuplicates(
        ["response_id"]
    )
    return with_soap_elements(deduplicated).selectExpr(
        "response_id",
        "complete",
        "fault",
        "message",
        "ose_ticket AS reply_ticket",
        "cdr_b64",
    )


def decode_acknowledgements(responses: DataFrame) -> DataFrame:
    """Decode each OSE acknowledgement and return its decoding status and content fingerprint."""
    cdr_responses = responses.filter(
        f"channel = '{OSE}' AND operation IN {(SEND_BILL, GET_STATUS)}"
    )
    decoded = (
        with_soap_elements(cdr_responses)
        .filter("cdr_b64 IS NOT NULL")
        .withColumn("cdr", soap.from_base64("cdr_b64"))
    )
    status = first_matching_label(
        {"bad_base64": "cdr IS NULL", "empty": "cdr = X''"}, otherwise="ok"
    )
    return decoded.select(
        "response_id",
        status.alias("status"),
        *fingerprint_columns(F.expr("nullif(cdr, X'')")),
    ).distinct()


def summarise_call_history(responses: DataFrame) -> DataFrame:
    """Return the attempt counts and the latest readable reply for each call."""
    replies = normalize_replies(responses).filter("subject IS NOT NULL")
    readable_reply = (
        "if(succeeded IS NULL, NULL, struct(received_at, response_id, succeeded))"
    )
    metric_columns = ("n_replies", "n_failed", "n_unreadable", "first_at")
    return (
        replies.select(*CALL_KEY, *REPLY_ORDER, "succeeded")
        .distinct()
        .groupBy(*CALL_KEY)
        .agg(
            F.expr("count(*) AS n_replies"),
            F.expr("count_if(NOT succeeded) AS n_failed"),
            F.expr("count_if(succeeded IS NULL) AS n_unreadable"),
            F.expr("min(received_at) AS first_at"),
            F.expr(f"max({readable_reply}) AS latest"),
        )
        .selectExpr(
            *CALL_KEY,
            *metric_columns,
            "latest.response_id",
            "latest.received_at AS decided_at",
            "latest.succeeded",
        )
    )
