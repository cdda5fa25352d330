import base64
from datetime import datetime
from xml.etree import ElementTree

from tests.builders import (
    DIRECT_RUC,
    OSE_ID,
    OSE_RUC,
    settings_after,
    ose_reply,
    reply,
    collect_sorted_rows,
    artifact_row,
    voucher,
    write,
)
from voucherflow import Warehouse, open_tables
from voucherflow.plans import workers
from voucherflow.plans.ledger import apply_voucher_updates


def path(id: int) -> str:
    return voucher(id)["ruta_xml"]


def test_direct_invoice_submission_handles_every_reply_outcome(spark, source, output):
    overrides_by_id = {
        1: {"success": False, "error_code": "0109"},
        2: {"cdr_code": "000", "cdr_notes": [None]},
        3: {"cdr_notes": ["a", None, "b"]},
        4: {"cdr_code": "02000"},
        5: {"cdr_code": "4000", "cdr_notes": ["a"]},
        6: {"cdr_code": "abc", "cdr_zip": b""},
        7: {"success": None},
        8: {},
    }
    source_dir = source(
        vouchers=[*map(voucher, overrides_by_id), voucher(9, estado_id=3)],
        responses=[
            reply(id, ruta_xml=path(id), **overrides)
            for id, overrides in overrides_by_id.items()
        ],
        artifacts=[artifact_row(path(id)) for id in range(1, 8)],
    )
    workers.submit_direct_invoices(spark, source_dir, output)

    tables = open_tables(spark, output)
    assert collect_sorted_rows(
        tables["vouchers"], "id", "estado_id", "mensaje_error"
    ) == [
        (1, 4, "0109"),
        (2, 3, "Aceptado"),
        (3, 3, "a; b"),
        (4, 2, "02000"),
        (5, 4, "Excepcion"),
        (6, 4, "Excepcion"),
        (7, 1, None),
        (8, 1, None),
        (9, 3, None),
    ]
    assert collect_sorted_rows(tables.written("artifacts"), "path", "content") == [
        (f"{DIRECT_RUC}/R-{id}.zip", b"acknowledged") for id in (2, 3, 4, 5)
    ]
    outbox_rows = collect_sorted_rows(
        tables["submission_outbox"], "ruta_xml", "is_settled"
    )
    assert outbox_rows == [(path(id), id != 7) for id in range(1, 8)]
    assert collect_sorted_rows(tables["unreadable_replies"], "response_id") == [(7,)]
    assert collect_sorted_rows(tables["missing_files"], "id") == [(8,)]


def test_ose_submission_respects_cap_and_inclusive_cutoff(spark, source, output):
    issue_times = [datetime(2024, 10, 9, 23, 59, 59), *[datetime(2024, 10, 10)] * 4]
    xml_fragments = {
        2: "<applicationResponse>UE\r\ns=</applicationResponse>",
        3: "<applicationResponse>UEs</applicationResponse>",
        4: "<faultstring>a &amp; b</faultstring><applicationResponse>UEs=</applicationResponse>",
    }
    source_dir = source(
        vouchers=[
            voucher(id, empresa_id=OSE_ID, fecha_emision=issued_at)
            for id, issued_at in enumerate(issue_times, 1)
        ],
        responses=[
            ose_reply(id, fragment, ruta_xml=path(id))
            for id, fragment in xml_fragments.items()
        ],
        artifacts=[artifact_row(path(id)) for id in range(1, 6)],
    )
    settings = settings_after(0, ose_cap=3, ose_cutoff=datetime(2024, 10, 10))
    result = workers.submit_ose_vouchers(spark, source_dir, output, settings)

    expected = [(2, 3, ""), (3, 3, ""), (4, 4, "a &amp; b")]
    assert collect_sorted_rows(result, "id", "estado_id", "mensaje_error") == expected
    tables = open_tables(spark, output)
    archived_rows = collect_sorted_rows(tables.written("artifacts"), "path", "content")
    assert archived_rows == [(f"{OSE_RUC}/R-2.xml", b"PK")]
    assert collect_sorted_rows(
        tables["undecodable_acknowledgements"], "response_id"
    ) == [(3,)]


def test_rejected_void_fails_vouchers_with_same_issuer_and_file(spark, source, output):
    issuer_state_pairs = [
        (OSE_ID, 5),
        (OSE_ID, 5),
        (OSE_ID, 3),
        (OSE_ID, None),
        (99, 3),
    ]
    source_dir = source(
        vouchers=[
            voucher(id, empresa_id=issuer_id, estado_id=state, ruta_xml=path(1))
            for id, (issuer_id, state) in enumerate(issuer_state_pairs)
        ],
        responses=[
            ose_reply(1, "<message>no ticket</message>", operation="sendSummary")
        ],
        artifacts=[artifact_row(path(1))],
    )
    workers.submit_ose_voids(spark, source_dir, output)
    ledger_rows = collect_sorted_rows(
        open_tables(spark, output)["vouchers"], "id", "estado_id", "mensaje_error"
    )
    assert ledger_rows == [*[(id, 4, "no ticket") for id in range(4)], (4, 3, None)]


def test_summary_is_polled_and_archived_once_for_all_its_receipts(
    spark, source, output
):
    sent_fields = {
        "estado_id": 3,
        "mensaje_error": "Resumen_Enviado",
        "ruta_xml": path(1),
    }
    tickets = ["9", "9", "10", ""]
    source_dir = source(
        vouchers=[
            voucher(id, n_ticket=ticket, **sent_fields)
            for id, ticket in enumerate(tickets)
        ],
        responses=[reply(1, operation="getStatus", n_ticket="9")],
    )
    workers.poll_summary_tickets(spark, source_dir, output)
    tables = open_tables(spark, output)
    poll_rows = collect_sorted_rows(
        tables["poll_outbox"], "poll_no", "n_ticket", "n_vouchers"
    )
    assert poll_rows == [(1, "10", 1), (2, "9", 2)]
    assert collect_sorted_rows(tables["artifacts"], "path") == [
        (f"{DIRECT_RUC}/R-1.zip",)
    ]
    assert collect_sorted_rows(tables["missing_tickets"], "id") == [(3,)]


def test_outbox_body_is_well_formed_xml_with_full_file_content(spark, source):
    artifact = artifact_row(f"{DIRECT_RUC}/a&<b>.zip", bytes(range(256)))
    source_dir = source(
        vouchers=[voucher(1, ruta_xml=artifact["path"])], artifacts=[artifact]
    )
    [(body,)] = collect_sorted_rows(
        workers.build_submission_outbox(spark, source_dir), "body"
    )
    send_bill_element = ElementTree.fromstring(body).find(".//{*}sendBill")
    assert send_bill_element.findtext("fileName") == "a&<b>.zip"
    assert (
        base64.b64decode(send_bill_element.findtext("contentFile"), validate=True)
        == artifact["content"]
    )


def test_requeued_voucher_stays_pending_until_new_reply(spark, source, output):
    outage_replies = [reply(id, success=False, error_code="0109") for id in (1, 2, 3)]
    source_dir = source(
        vouchers=[voucher(1)],
        responses=outage_replies,
        artifacts=[artifact_row(path(1))],
    )

    def submit(minutes: int) -> list[tuple]:
        result = workers.submit_direct_invoices(
            spark, source_dir, output, settings_after(minutes)
        )
        return collect_sorted_rows(result, "outcome", "estado_id")

    assert submit(0) == submit(0) == [("answered", 4)]
    assert collect_sorted_rows(
        workers.retry_outage_failures(spark, source_dir, output), "response_id"
    ) == [(3,)]
    assert submit(1) == [("unanswered", 1)]
    source(responses=[reply(4)])
    assert submit(2) == [("answered", 3)]


def test_draining_backlog_leaves_starved_vouchers_pending(spark, source, output):
    source_dir = source(
        vouchers=[voucher(id, empresa_id=OSE_ID) for id in range(1, 6)],
        responses=[ose_reply(id, "", ruta_xml=path(id)) for id in (2, 3, 5)],
        artifacts=[artifact_row(path(id)) for id in range(1, 6)],
    )
    drained_df = workers.drain_ose_backlog(
        spark, source_dir, output, settings_after(0, ose_cap=2)
    )
    assert collect_sorted_rows(drained_df, "id", "outcome", "first_run") == [
        (1, "blocking", 1),
        (2, "settled", 1),
        (3, "settled", 2),
        (4, "blocking", 3),
        (5, "starved", None),
    ]
    ledger_df = open_tables(spark, output)["vouchers"]
    assert collect_sorted_rows(ledger_df, "id", "estado_id") == collect_sorted_rows(
        drained_df, "id", "estado_id"
    )


def test_replaying_update_feed_does_not_overwrite_later_changes(spark, source, output):
    source_dir = source(
        vouchers=[voucher(1, estado_id=4)],
        voucher_updates=[
            write(1, 1, estado_id=1),
            *[write(2, 1, empresa_id=99, estado_id=6)] * 2,
        ],
        responses=[reply(1)],
        artifacts=[artifact_row(path(1))],
    )
    apply_voucher_updates(spark, source_dir, output)
    workers.submit_direct_invoices(spark, source_dir, output)
    apply_voucher_updates(spark, source_dir, output, settings_after(5))

    warehouse = Warehouse(spark, source_dir, output)
    states_by_version = [
        collect_sorted_rows(warehouse.version(n)["vouchers"], "estado_id")
        for n in range(4)
    ]
    assert states_by_version == [[(4,)], [(1,)], [(3,)], [(3,)]]
    assert collect_sorted_rows(warehouse.latest()["unmatched_writes"], "seq") == [(2,)]
