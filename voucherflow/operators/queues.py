"""Work queues. A voucher's state and message determine which worker processes it next."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.codes import DIRECT, GET_STATUS, OSE, SEND_BILL, SEND_SUMMARY
from voucherflow.functions.common import sum_money
from voucherflow.operators.joins import skew_join
from voucherflow.operators.ledger import issuer_keys
from voucherflow.operators.ordering import top_n_per_group, number_rows
from voucherflow.settings import Settings


class Queue(NamedTuple):
    """A work queue, defined as the vouchers of one channel that match a SQL predicate.

    ``operation`` is their pending remote call, if any. A ``metered`` queue is subject to the
    OSE (intermediary) cutoff date and per-issuer cap.
    """

    name: str
    channel: str
    condition: str
    operation: str | None = None
    metered: bool = False

    def holds(self, cutoff: datetime | None = None) -> str:
        """Return the SQL predicate that matches the ledger rows in this queue."""
        condition = f"channel = '{self.channel}' AND {self.condition}"
        if self.metered and cutoff:
            condition += f" AND fecha_emision >= TIMESTAMP_NTZ '{cutoff}'"
        return f"({condition})"


def _in_state(state: int, message: str | None = None) -> str:
    return f"estado_id = {state}" + (
        f" AND mensaje_error = '{message}'" if message else ""
    )


_PENDING = _in_state(codes.PENDING)
_VOID_REQUESTED = _in_state(codes.VOID_REQUESTED)
_VOID_SENT = _in_state(codes.VOIDING, codes.VOID_SENT)
_IN_UNSENT_SUMMARY = (
    f"estado_id = {codes.SENT} AND tipo = {codes.RECEIPT}"
    " AND coalesce(mensaje_error, '') = '' AND coalesce(n_ticket, '') = ''"
)

DIRECT_INVOICES = Queue(
    "direct_invoices", DIRECT, f"{_PENDING} AND tipo = {codes.INVOICE}", SEND_BILL
)
SUMMARY_BUILD = Queue("summary_build", DIRECT, f"{_PENDING} AND tipo = {codes.RECEIPT}")
SUMMARY_SEND = Queue("summary_send", DIRECT, _IN_UNSENT_SUMMARY, SEND_SUMMARY)
SUMMARY_POLL = Queue(
    "summary_poll", DIRECT, _in_state(codes.SENT, codes.SUMMARY_SENT), GET_STATUS
)
VOID_BUILD = Queue(
    "void_build", DIRECT, _in_state(codes.VOID_REQUESTED, codes.SUMMARY_ACCEPTED)
)
DIRECT_VOID_SUBMIT = Queue("direct_void_submit", DIRECT, _VOID_REQUESTED, SEND_SUMMARY)
DIRECT_VOID_POLL = Queue("direct_void_poll", DIRECT, _VOID_SENT, GET_STATUS)
OSE_SUBMIT = Queue("ose_submit", OSE, _PENDING, SEND_BILL, metered=True)
OSE_VOID_SUBMIT = Queue("ose_void_submit", OSE, _VOID_REQUESTED, SEND_SUMMARY)
OSE_VOID_POLL = Queue("ose_void_poll", OSE, _VOID_SENT, GET_STATUS)

# Queues covered by the backlog reports. SUMMARY_SEND is excluded because summaries are normally
# sent right after they are built.
REPORTED_QUEUES = (
    DIRECT_INVOICES,
    SUMMARY_BUILD,
    SUMMARY_POLL,
    VOID_BUILD,
    DIRECT_VOID_SUBMIT,
    DIRECT_VOID_POLL,
    OSE_SUBMIT,
    OSE_VOID_SUBMIT,
    OSE_VOID_POLL,
)
VOUCHER_SUBMISSIONS = (DIRECT_INVOICES, OSE_SUBMIT)
VOID_SUBMISSIONS = (DIRECT_VOID_SUBMIT, OSE_VOID_SUBMIT)
SUBMISSIONS = (*VOUCHER_SUBMISSIONS, SUMMARY_SEND, *VOID_SUBMISSIONS)
VOID_POLLS = (DIRECT_VOID_POLL, OSE_VOID_POLL)
POLLS = (SUMMARY_POLL, *VOID_POLLS)


def in_any_queue_sql(queues: Sequence[Queue], cutoff: datetime | None) -> str:
    """Return a SQL predicate that matches ledger rows in at least one of the queues."""
    return "(" + " OR ".join(queue.holds(cutoff) for queue in queues) + ")"


def queued_vouchers(
    vouchers: DataFrame,
    issuers: DataFrame,
    queues: Sequence[Queue],
    cutoff: datetime | None,
) -> DataFrame:
    """Filter to the vouchers in at least one of the queues, leaving the schema unchanged."""
    channels = issuer_keys(issuers).selectExpr("empresa_id AS issuer_id", "channel")
    is_queued = F.expr(f"empresa_id = issuer_id AND {in_any_queue_sql(queues, cutoff)}")
    return vouchers.join(channels, is_queued, "left_semi")


def explode_queues(
    ledger: DataFrame, queues: Sequence[Queue], cutoff: datetime | None
) -> DataFrame:
    """Return one row per voucher and matching queue, using a single scan."""
    queue_labels = ", ".join(
        f"if({queue.holds(cutoff)}, '{queue.name}', NULL)" for queue in queues
    )
    return (
        ledger.filter(in_any_queue_sql(queues, cutoff))
        .withColumn("queue", F.expr(f"explode(array({queue_labels}))"))
        .filter("queue IS NOT NULL")
    )


def with_pending_call(
    ledger: DataFrame, queues: Sequence[Queue], cutoff: datetime
) -> DataFrame:
    """Add the queue, operation and subject columns that describe each voucher's pending call.

    A voucher has at most one pending call. The columns are null if it is in none of the queues.
    """
    when_clauses = " ".join(
        f"WHEN {queue.holds(cutoff)} THEN struct('{queue.name}' AS queue,"
        f" '{queue.operation}' AS operation,"
        f" {'n_ticket' if queue.operation == GET_STATUS else 'ruta_xml'} AS subject)"
        for queue in queues
    )
    call = F.expr(f"CASE {when_clauses} END")
    return ledger.withColumn("call", call).select(*ledger.columns, "call.*")


def filter_awaiting_calls(
    ledger: DataFrame, queues: Sequence[Queue], cutoff: datetime
) -> DataFrame:
    """Filter to the vouchers in the queues and add their pending call."""
    return with_pending_call(
        ledger.filter(in_any_queue_sql(queues, cutoff)), queues, cutoff
    )


def cap_per_issuer(queued: DataFrame, cap: int) -> DataFrame:
    """Return each issuer's oldest ``cap`` rows by id, with their row number in ``place``."""
    return top_n_per_group(queued, ["empresa_id"], ["id"], cap, "place")


def select_due_vouchers(
    ledger: DataFrame, queues: Sequence[Queue], settings: Settings
) -> DataFrame:
    """Select the queued vouchers for one run, applying the per-issuer cap to metered queues."""
    batches = [
        cap_per_issuer(
            filter_awaiting_calls(ledger, [queue], settings.ose_cutoff),
            settings.ose_cap,
        )
        for queue in queues
        if queue.metered
    ]
    if unmetered := [queue for queue in queues if not queue.metered]:
        batches.append(filter_awaiting_calls(ledger, unmetered, settings.ose_cutoff))
    return reduce(DataFrame.unionByName, [batch.drop("place") for batch in batches])


def issuers_with_work(ledger: DataFrame) -> DataFrame:
    """Count queued vouchers per queue and issuer, including those issued before the cutoff."""
    queued = explode_queues(ledger, REPORTED_QUEUES, cutoff=None)
    return queued.groupBy("queue", "empresa_id", "ruc").agg(
        F.count("*").alias("n_vouchers")
    )


def dispatch_order(ledger: DataFrame) -> DataFrame:
    """Assign sequence numbers within the three order-sensitive direct queues.

    Invoices are sorted by issuer and id, summary polls by issuer and ticket, and receipts to
    summarise by issuer (descending) and day.
    """
    is_build = f"queue = '{SUMMARY_BUILD.name}'"
    queued = explode_queues(
        ledger, (DIRECT_INVOICES, SUMMARY_BUILD, SUMMARY_POLL), None
    ).selectExpr(
        "id",
        "queue",
        "empresa_id",
        f"if({is_build}, to_date(fecha_emision), NULL) AS day",
        f"if(queue = '{SUMMARY_POLL.name}', n_ticket, NULL) AS ticket",
    )
    group_key = ["queue", "empresa_id"]
    numbered = number_rows(queued, group_key, ["day", "ticket", "id"], "issuer_seq")

    # Compute offsets on one row per issuer and queue to avoid a queue-wide sort of the vouchers.
    queue_window = Window.partitionBy("queue").orderBy(
        F.expr(f"if({is_build}, ~empresa_id, empresa_id)")
    )
    issuer_offsets = (
        numbered.groupBy(*group_key)
        .count()
        .select(
            *group_key,
            F.row_number().over(queue_window).cast("long").alias("issuer_rank"),
            (F.sum("count").over(queue_window) - F.col("count")).alias("n_ahead"),
        )
    )
    return skew_join(numbered, issuer_offsets, group_key).selectExpr(
        "id",
        *group_key,
        "issuer_rank",
        "issuer_seq",
        "n_ahead + issuer_seq AS queue_seq",
    )


def backlog_ageing(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the backlog per queue and issuer: voucher counts by age bucket and total amount.

    Age is measured in days from the void request for voids, and from the issue date otherwise.
    """
    is_void = f"estado_id IN ({codes.VOID_REQUESTED}, {codes.VOIDING})"
    queued = (
        explode_queues(ledger, REPORTED_QUEUES, settings.ose_cutoff)
        .withColumn("since", F.expr(f"if({is_void}, fecha_anulacion, fecha_emision)"))
        .withColumn("age", F.datediff(F.lit(settings.run_date), F.to_date("since")))
    )
    return queued.groupBy("queue", "empresa_id").agg(
        F.expr("count(*) AS n_vouchers"),
        F.expr("count_if(age <= 1) AS n_fresh"),
        F.expr("count_if(age BETWEEN 2 AND 7) AS n_week"),
        F.expr("count_if(age > 7) AS n_older"),
        F.expr("count_if(age IS NULL) AS n_undated"),
        F.expr("min(since) AS oldest"),
        sum_money("total").alias("total"),
    )


def next_metered_batch(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return the vouchers in the next OSE batch, with each issuer's remaining backlog count."""
    queued = ledger.filter(OSE_SUBMIT.holds(settings.ose_cutoff))
    n_remaining = F.greatest(F.count("*") - settings.ose_cap, F.lit(0)).alias(
        "n_left_waiting"
    )
    return (
        cap_per_issuer(queued, settings.ose_cap)
        .join(queued.groupBy("empresa_id").agg(n_remaining), "empresa_id")
        .select("id", "empresa_id", "ruc", "place", "ruta_xml", "n_left_waiting")
    )
