"""Worker jobs that submit vouchers to the remote services and poll their status.

Workers make no network calls. They write requests to an outbox and settle vouchers using the
replies that the transport has logged in ``responses``. A voucher without a reply stays queued.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions import paths
from voucherflow.functions.common import (
    fingerprint_columns,
    first_matching_label,
    is_null_or_empty,
)
from voucherflow.operators import backlog, lifecycle, outbox, queues, replies, reports
from voucherflow.operators.joins import anti_join, bloom_semi_join
from voucherflow.operators.ledger import flag_stored_files
from voucherflow.operators.queues import Queue
from voucherflow.plans.inbox import replies_to, ingest_replies_and_run
from voucherflow.plans.inputs import read_submission_files, load_ledger_with_issuers
from voucherflow.plans.outputs import (
    quarantine_replies,
    add_run_timestamp,
    store_acknowledgements,
)
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.parallel import run_in_parallel
from voucherflow.sources.schemas import CALL_KEY, VOUCHER_COLUMNS
from voucherflow.sources.scratch import stage
from voucherflow.sources.tables import Tables
from voucherflow.sources.warehouse import Changes, Warehouse


class _SettlementResult(NamedTuple):
    """Due vouchers with their outcomes, plus the replies and files fetched for them."""

    settled: DataFrame
    sifted: DataFrame
    files: DataFrame | None


def submit(tables: Tables, settings: Settings, taken: Sequence[Queue]) -> Changes:
    """Enqueue submissions for the given queues and settle every voucher affected by a reply."""
    changes, refused_voids = send_and_settle(tables, settings, taken)
    if any(queue in queues.VOID_SUBMISSIONS for queue in taken):
        changes += fail_vouchers_sharing_files(tables, settings, refused_voids)
    return changes


def send_and_settle(
    tables: Tables, settings: Settings, taken: Sequence[Queue]
) -> tuple[Changes, DataFrame]:
    """Submit and settle only the queued vouchers. Return the changes and the refused voids."""
    results, screened_replies, files = _fetch_and_settle(
        _get_due_vouchers(tables, settings, taken), tables, taken
    )
    changes = enqueue_submissions(results, files, settings) + record_worker_results(
        results, settings
    )
    changes += quarantine_replies(screened_replies)
    if any(queue.operation == codes.SEND_BILL for queue in taken):
        changes += archive_replies(results.filter("is_settled"), screened_replies)
    return changes, lifecycle.refused_voids(results)


def fail_vouchers_sharing_files(
    tables: Tables, settings: Settings, refused: DataFrame
) -> Changes:
    """Mark vouchers as failed if they share a file with a refused void."""
    return record_worker_results(
        stage(lifecycle.propagate_void_failures(refused, tables["vouchers"])), settings
    )


def poll(tables: Tables, settings: Settings, taken: Sequence[Queue]) -> Changes:
    """Enqueue ticket polls for the given queues and settle the vouchers that have a reply."""
    results, screened_replies, _ = _fetch_and_settle(
        queues.select_due_vouchers(load_ledger_with_issuers(tables), taken, settings),
        tables,
        taken,
    )
    return (
        enqueue_polls(results, settings)
        + record_worker_results(results, settings)
        + quarantine_replies(screened_replies)
        + archive_replies(results.filter("is_settled"), screened_replies)
    )


def get_sendable_vouchers(tables: Tables) -> DataFrame:
    """Return the ledger, excluding vouchers whose draft is known to be unsignable."""
    return anti_join(
        load_ledger_with_issuers(tables), tables.get("unsigned_documents"), ["ruta_xml"]
    )


def _get_due_vouchers(
    tables: Tables, settings: Settings, taken: Sequence[Queue]
) -> DataFrame:
    return queues.select_due_vouchers(get_sendable_vouchers(tables), taken, settings)


def _fetch_and_settle(
    due_vouchers: DataFrame, tables: Tables, taken: Sequence[Queue]
) -> _SettlementResult:
    """Fetch the due vouchers' replies and files, and apply the replies.

    Replies, files and the worker log hold the full history, of which a queue is a small part. Each
    is filtered to the queued vouchers before any parsing or shuffle.
    """
    due_vouchers = stage(due_vouchers)
    fetch_tasks = [partial(replies_to, tables, due_vouchers, taken)]
    if any(queue.operation != codes.GET_STATUS for queue in taken):
        fetch_tasks.append(lambda: stage(read_submission_files(tables, due_vouchers)))
    screened_replies, files, *_ = *run_in_parallel(tables.spark, fetch_tasks), None
    return _SettlementResult(
        settle_due_vouchers(tables, due_vouchers, screened_replies, files),
        screened_replies,
        files,
    )


def settle_due_vouchers(
    tables: Tables,
    due_vouchers: DataFrame,
    screened_replies: DataFrame,
    files: DataFrame | None,
) -> DataFrame:
    """Return the due vouchers with their replies applied. Only paths are read from ``files``."""
    stored_files = None if files is None else files.filter("part_no = 1")
    applied_replies = None
    if "worker_log" in tables:
        applied_replies = bloom_semi_join(
            tables["worker_log"].filter("is_settled"), due_vouchers, ["id"]
        )
    deciding_replies = replies.deciding_replies(
        replies.drop_cdr_bytes(replies.select_usable_replies(screened_replies))
    )
    return stage(
        lifecycle.process_due_vouchers(
            due_vouchers, deciding_replies, stored_files, applied_replies
        )
    )


def _get_deciding_replies(screened_replies: DataFrame) -> DataFrame:
    return replies.deciding_replies(replies.select_usable_replies(screened_replies))


def enqueue_submissions(
    flagged_vouchers: DataFrame, files: DataFrame, settings: Settings
) -> Changes:
    """Append submission requests to the outbox and report vouchers with a missing file."""
    requests = outbox.submissions(
        outbox.calls(flagged_vouchers.filter("has_file")), files
    )
    missing_files = flagged_vouchers.filter("NOT has_file").select(
        "queue", "id", "ruc", "ruta_xml"
    )
    return Changes(
        append={
            "submission_outbox": add_run_timestamp(requests, settings),
            "missing_files": add_run_timestamp(missing_files, settings),
        }
    )


def enqueue_polls(due_vouchers: DataFrame, settings: Settings) -> Changes:
    """Append status requests to the outbox and report vouchers with a missing ticket."""
    missing_tickets = due_vouchers.filter(is_null_or_empty("subject")).select(
        "queue", "id", "ruc"
    )
    return Changes(
        append={
            "poll_outbox": add_run_timestamp(outbox.polls(due_vouchers), settings),
            "missing_tickets": add_run_timestamp(missing_tickets, settings),
        }
    )


def log_outcomes(results: DataFrame, settings: Settings) -> Changes:
    """Append each voucher's outcome to the worker log."""
    log = results.select(
        "queue",
        "id",
        "outcome",
        "is_settled",
        "reply.response_id",
        *lifecycle.REPLY_COLUMNS,
    )
    return Changes(append={"worker_log": add_run_timestamp(log, settings)})


def record_worker_results(results: DataFrame, settings: Settings) -> Changes:
    """Log a worker's outcomes and upsert the settled vouchers into the ledger."""
    settled_vouchers = results.filter("is_settled").select(*VOUCHER_COLUMNS)
    return log_outcomes(results, settings) + Changes(
        upsert={"vouchers": settled_vouchers}
    )


def archive_replies(vouchers: DataFrame, screened_replies: DataFrame) -> Changes:
    """Store the acknowledgements contained in the replies to these vouchers."""
    return store_acknowledgements(
        lifecycle.acknowledged_paths(vouchers, _get_deciding_replies(screened_replies))
    )


def _run_worker(warehouse: Warehouse, settings: Settings, queue: Queue) -> DataFrame:
    """Run one queue's worker and return the resulting state of each processed voucher."""
    worker_fn = poll if queue.operation == codes.GET_STATUS else submit
    job = partial(worker_fn, settings=settings, taken=[queue])
    published = ingest_replies_and_run(
        warehouse, settings.run_id(queue.name), {"work": job}
    )
    log = published.written("worker_log")
    result_column = "n_ticket" if queue.operation == codes.SEND_SUMMARY else "ruta_cdr"
    return log.select("id", "outcome", "estado_id", "mensaje_error", result_column)


def submit_direct_invoices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Send pending invoices to the tax authority; record each as accepted, rejected or failed."""
    return _run_worker(
        Warehouse(spark, source, output), settings, queues.DIRECT_INVOICES
    )


def submit_ose_vouchers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Send each issuer's oldest pending vouchers to the intermediary, up to its cap per run."""
    return _run_worker(Warehouse(spark, source, output), settings, queues.OSE_SUBMIT)


def send_daily_summaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Send the generated daily summaries and store each summary's ticket on its receipts."""
    return _run_worker(Warehouse(spark, source, output), settings, queues.SUMMARY_SEND)


def poll_summary_tickets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Poll the status of each submitted summary and mark its receipts as confirmed or failed."""
    return _run_worker(Warehouse(spark, source, output), settings, queues.SUMMARY_POLL)


def submit_direct_voids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Send voids to the tax authority. A refusal fails every voucher that shares the file."""
    return _run_worker(
        Warehouse(spark, source, output), settings, queues.DIRECT_VOID_SUBMIT
    )


def submit_ose_voids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Send voids to the intermediary. A refusal fails every voucher that shares the file."""
    return _run_worker(
        Warehouse(spark, source, output), settings, queues.OSE_VOID_SUBMIT
    )


def poll_direct_voids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Poll the tax authority for each submitted void and mark it as confirmed or failed."""
    return _run_worker(
        Warehouse(spark, source, output), settings, queues.DIRECT_VOID_POLL
    )


def poll_ose_voids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Poll the intermediary for each submitted void and mark it as confirmed or failed."""
    return _run_worker(Warehouse(spark, source, output), settings, queues.OSE_VOID_POLL)


def drain_ose_backlog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Drain an outage backlog by simulating capped intermediary runs until no progress is made.

    Returns each queued voucher as settled, blocking (selected but never settled) or starved (queued
    behind a full batch of blocking vouchers), with the first run that selected it.
    """

    def drain_backlog(tables: Tables) -> Changes:
        selected_queues = [queues.OSE_SUBMIT]
        pending_vouchers = queues.filter_awaiting_calls(
            get_sendable_vouchers(tables), selected_queues, settings.ose_cutoff
        )
        candidate_results, screened_replies, files = _fetch_and_settle(
            pending_vouchers, tables, selected_queues
        )
        queue = candidate_results.selectExpr(
            "empresa_id", "id", "is_settled AS settles"
        )
        run_plan = stage(
            backlog.plan_runs(queue, settings.ose_cap).select("id", "first_run")
        )
        planned_results = candidate_results.join(run_plan, "id")
        outcome = first_matching_label(
            {"starved": "first_run IS NULL", "settled": "is_settled"}, "blocking"
        )
        state = F.expr(
            f"if(first_run IS NULL, {codes.PENDING}, estado_id) AS estado_id"
        )
        report = planned_results.select(
            "id", "empresa_id", outcome.alias("outcome"), "first_run", state
        )
        results = planned_results.filter("first_run IS NOT NULL")
        return (
            enqueue_submissions(results, files, settings)
            + record_worker_results(results, settings)
            + quarantine_replies(screened_replies)
            + archive_replies(results.filter("is_settled"), screened_replies)
            + Changes(replace={"ose_backlog": report})
        )

    warehouse = Warehouse(spark, source, output)
    run_id = settings.run_id("drain_ose_backlog")
    return ingest_replies_and_run(warehouse, run_id, {"drain": drain_backlog})[
        "ose_backlog"
    ]


def retry_outage_failures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Requeue vouchers whose submission failed during a service outage.

    Workers skip vouchers in the error state, so these would otherwise never be retried. Returns
    each requeued voucher with its failed reply, which will not be reapplied.
    """

    def requeue_failures(tables: Tables) -> Changes:
        selected_queues = queues.VOUCHER_SUBMISSIONS
        failed_vouchers = stage(
            lifecycle.failed_submissions(load_ledger_with_issuers(tables))
        )
        screened_replies = replies_to(tables, failed_vouchers, selected_queues)
        matched_vouchers = stage(
            lifecycle.match_replies(
                failed_vouchers,
                replies.drop_cdr_bytes(_get_deciding_replies(screened_replies)),
            )
        )
        failures = matched_vouchers.select("channel", "reply.received_at")
        outage_hours = reports.outage_hours_for_failures(failures, tables["responses"])
        queue_predicate = queues.in_any_queue_sql(selected_queues, settings.ose_cutoff)
        requeued_vouchers = stage(
            lifecycle.requeue_outage_failures(matched_vouchers, outage_hours).filter(
                queue_predicate
            )
        )
        return record_worker_results(requeued_vouchers, settings) + quarantine_replies(
            screened_replies
        )

    published = Warehouse(spark, source, output).run(
        settings.run_id("retry_failures"), requeue_failures
    )
    return published.written("worker_log").select("id", "response_id", "estado_id")


def _get_unsettled_vouchers(
    tables: Tables, settings: Settings, taken: Sequence[Queue]
) -> DataFrame:
    return _get_due_vouchers(tables, settings, taken).withColumn(
        "is_settled", F.lit(False)
    )


def build_submission_outbox(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Write one request per due voucher or void file on either channel, without settling vouchers.

    Returns one row per request part. Concatenated in part_no order, the content_b64 values form
    the file and the body values form the request.
    """

    def build_requests(tables: Tables) -> Changes:
        selected_queues = queues.VOUCHER_SUBMISSIONS + queues.VOID_SUBMISSIONS
        due_vouchers = stage(_get_unsettled_vouchers(tables, settings, selected_queues))
        files = stage(read_submission_files(tables, due_vouchers))
        flagged_vouchers = flag_stored_files(due_vouchers, files.filter("part_no = 1"))
        return enqueue_submissions(flagged_vouchers, files, settings)

    published = Warehouse(spark, source, output).run(
        settings.run_id("submission_outbox"), build_requests
    )
    return published.written("submission_outbox").drop(
        "empresa_id", "is_settled", "run_at"
    )


def build_poll_outbox(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Write one status request per open ticket and return each with its pending voucher ids."""
    get_due_polls = partial(
        _get_unsettled_vouchers, settings=settings, taken=queues.POLLS
    )
    published = Warehouse(spark, source, output).run(
        settings.run_id("poll_outbox"),
        lambda tables: enqueue_polls(get_due_polls(tables), settings),
    )
    return outbox.with_voucher_ids(
        published.written("poll_outbox"), get_due_polls(published)
    ).select(
        "ruc", "n_ticket", "channel", "operation", "voucher_ids", "poll_no", "body"
    )


def archive_acknowledgements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Store the acknowledgements received for pending vouchers, without settling the vouchers.

    Returns the size and digest of each stored file, and the reply it came from.
    """

    def archive(tables: Tables) -> Changes:
        selected_queues = queues.VOUCHER_SUBMISSIONS + queues.POLLS
        vouchers_with_path = load_ledger_with_issuers(tables).filter("ruta_xml != ''")
        pending_vouchers = queues.filter_awaiting_calls(
            vouchers_with_path, selected_queues, settings.ose_cutoff
        )
        cdr_paths = pending_vouchers.select(
            *CALL_KEY, paths.acknowledgement_path().alias("cdr_path")
        )
        cdr_paths = stage(cdr_paths.distinct())
        return archive_replies(
            cdr_paths, replies_to(tables, cdr_paths, selected_queues)
        )

    warehouse = Warehouse(spark, source, output)
    published = ingest_replies_and_run(
        warehouse, settings.run_id("archive"), {"archive": archive}
    )
    stored_files = published.written("artifacts").select(
        "path", *fingerprint_columns("content")
    )
    return (
        published.written("acknowledgements")
        .select("path", "response_id")
        .join(stored_files, "path")
    )
