"""Test that job cost scales with new data, not with historical vouchers, files and replies."""

import random
from datetime import timedelta

import pytest

from tests.builders import (
    NOON,
    amount,
    receipt,
    reply,
    request,
    collect_sorted_rows,
    artifact_row,
    void_request,
    voucher,
    write,
    write_tables,
)
from tests.event_log import labelled, get_task_metrics
from voucherflow.plans import ledger, recovery, workers

N_OLD_FILES, N_OLD_REPLIES = 10_000, 1_000

# Counts of vouchers settled before the warehouse was created and during its first run.
N_OLD_VOUCHERS, N_SETTLED_FIRST = 40_000, 2_000
# Each of these IDs starts a separate ID range.
EARLIER, NEW = 10**8, 10**9
SECOND_RUNS = {
    "submit_direct_invoices": 1,
    "stream_acknowledgements": N_SETTLED_FIRST + 1,
    "stream_request_bursts": N_SETTLED_FIRST + 2,
}


@pytest.fixture(scope="module")
def long_history(tmp_path_factory):
    rng = random.Random(1)
    artifacts = [
        artifact_row(f"old/{n}.xml", rng.randbytes(1_000)) for n in range(N_OLD_FILES)
    ]
    replies = [
        reply(
            n, ruta_xml=f"old/{n}.xml", n_ticket=str(n), cdr_zip=rng.randbytes(10_000)
        )
        | {"operation": ("sendBill", "sendSummary", "getStatus")[n % 3]}
        for n in range(2, N_OLD_REPLIES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        vouchers=[
            voucher(1),
            voucher(2, estado_id=6, mensaje_error="Anulando", n_ticket="2"),
        ],
        artifacts=[*artifacts, artifact_row(voucher(1)["ruta_xml"])],
        responses=[*replies, reply(1)],
    )


@pytest.mark.parametrize(
    ("job", "n_store_scans", "n_reply_scans"),
    # A cycle also scans artifact paths (but not contents) to find summary numbers already in use.
    [(workers.submit_direct_invoices, 1, 1)],
)
def test_history_is_scanned_but_not_shuffled(
    spark, configure, long_history, job, n_store_scans, n_reply_scans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with labelled(spark, f"history of {job.__name__}"):
        assert collect_sorted_rows(job(spark, long_history), "id", "estado_id")[0] == (
            1,
            3,
        )
    tasks = get_task_metrics(spark)[f"history of {job.__name__}"]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        < 200_000
    )
    n_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    assert (
        N_OLD_FILES
        < n_read
        < n_store_scans * N_OLD_FILES + (n_reply_scans + 0.5) * N_OLD_REPLIES
    )


def create_settled_ledger(folder) -> str:
    """Write a large settled ledger with a few pending records of each kind.

    One voucher has a rejected void request and shares its XML file with a historical voucher.
    """
    shared_xml_path = voucher(9)["ruta_xml"]
    new_vouchers = [
        voucher(NEW),
        receipt(NEW + 1),
        voucher(NEW + 2, estado_id=5, ruta_xml=shared_xml_path),
    ]
    return write_tables(
        folder,
        vouchers=[
            *[voucher(id, estado_id=3) for id in range(N_OLD_VOUCHERS)],
            *new_vouchers,
        ],
        amounts=[*map(amount, range(N_OLD_VOUCHERS)), amount(NEW + 1)],
        artifacts=[artifact_row(row["ruta_xml"]) for row in new_vouchers],
        requests=[
            request(1, "01-F001-7"),
            request(2, "01-F002-1"),
            void_request(3, "01-F001-8"),
        ],
        responses=[
            reply(1, operation="sendSummary", ruta_xml=shared_xml_path, success=False)
        ],
        voucher_updates=[write(1, NEW, mensaje_error="")],
    )


def add_initial_batch(folder) -> None:
    """Write invoices with replies, and requests spaced too far apart to fall in the same burst."""
    invoices = [voucher(EARLIER + n) for n in range(N_SETTLED_FIRST)]
    write_tables(
        folder,
        vouchers=invoices,
        artifacts=[artifact_row(row["ruta_xml"]) for row in invoices],
        responses=[reply(row["id"], ruta_xml=row["ruta_xml"]) for row in invoices],
        requests=[
            request(EARLIER + n, received_at=NOON - timedelta(hours=1 + n))
            for n in range(N_SETTLED_FIRST)
        ],
    )


def count_shuffled_rows(spark, label: str) -> int:
    tasks = get_task_metrics(spark)[label]
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


@pytest.mark.parametrize(
    "job", [recovery.retry_failed_calls, workers.retry_outage_failures]
)
def test_retry_shuffles_only_replies_near_a_failure(spark, configure, source, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    old_replies = [
        reply(n, ruta_xml=f"old/{n}.xml", received_at=NOON - timedelta(minutes=n))
        for n in range(4, N_OLD_REPLIES)
    ]
    outage_replies = [reply(n, success=False, error_code="0109") for n in (1, 2, 3)]
    failed_voucher = voucher(1, estado_id=4, mensaje_error="0109")
    folder = source(
        vouchers=[failed_voucher], responses=[*old_replies, *outage_replies]
    )
    with labelled(spark, f"one failure in {job.__name__}"):
        retried_df = job(spark, folder)
    assert collect_sorted_rows(retried_df, "id", "response_id", "estado_id") == [
        (1, 3, 1)
    ]
    assert (
        0
        < count_shuffled_rows(spark, f"one failure in {job.__name__}")
        < N_OLD_REPLIES / 10
    )
