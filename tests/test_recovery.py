from datetime import timedelta

from tests.builders import (
    DIRECT_RUC,
    NOON,
    OSE_ID,
    OSE_RUC,
    settings_after,
    ose_reply,
    reply,
    collect_sorted_rows,
    artifact_row,
    voucher,
)
from voucherflow import open_tables
from voucherflow.plans import recovery, workers

VOID_FILE = f"{DIRECT_RUC}/anulaciones/v.xml"


def path(id: int) -> str:
    return voucher(id)["ruta_xml"]


def test_failed_calls_are_requeued_once_by_operation(spark, source, output):
    def failed_voucher(id: int, **overrides) -> dict:
        return voucher(
            id, estado_id=4, mensaje_error="old", n_ticket=f"T{id}", **overrides
        )

    def failed_reply(id: int, **overrides) -> dict:
        """Build a failed reply, using a different hour per ID to avoid outage detection."""
        call = {
            "ruta_xml": path(id),
            "n_ticket": f"T{id}",
            "received_at": NOON + timedelta(hours=id),
        }
        return reply(id, **call | {"success": False, "error_code": "HTTP"} | overrides)

    outage_fields = {"operation": "sendSummary", "ruta_xml": path(8)}
    source_dir = source(
        vouchers=[
            *map(failed_voucher, (1, 2, 3, 6, 7, 9)),
            *[failed_voucher(id, ruta_xml=f"{VOID_FILE}{id}") for id in (4, 5)],
            failed_voucher(8, empresa_id=OSE_ID),
            failed_voucher(10, empresa_id=99),
        ],
        responses=[
            failed_reply(1),
            failed_reply(2, operation="sendSummary"),
            failed_reply(3, operation="getStatus", error_code="0127"),
            failed_reply(4, operation="sendSummary", ruta_xml=f"{VOID_FILE}4"),
            failed_reply(5, operation="getStatus"),
            failed_reply(6, error_code="2800"),
            failed_reply(7),
            reply(70, ruta_xml=path(7)),
            *[
                ose_reply(id, "<message>down</message>", **outage_fields)
                for id in (80, 81, 82)
            ],
        ],
        artifacts=[artifact_row(path(1))],
    )
    result = recovery.retry_failed_calls(spark, source_dir, output)
    assert collect_sorted_rows(result, *result.columns) == [
        (1, 1, "sendBill", True, 1, "", "T1"),
        (2, 2, "sendSummary", True, 3, "", ""),
        (3, 3, "getStatus", True, 3, "Resumen_Enviado", "T3"),
        (4, 4, "sendSummary", True, 5, "", "T4"),
        (5, 5, "getStatus", True, 6, "Anulando", "T5"),
        (6, 6, "sendBill", False, 4, "old", "T6"),
        (7, None, None, False, 4, "old", "T7"),
        (8, 82, "sendSummary", True, 5, "", "T8"),
        (9, None, None, False, 4, "old", "T9"),
    ]
    tables = open_tables(spark, output)
    assert collect_sorted_rows(tables["vouchers"], "id", "estado_id")[
        :9
    ] == collect_sorted_rows(result, "id", "estado_id")
    assert (
        collect_sorted_rows(tables["failed_calls"].filter("retried"), "former_message")
        == [("old",)] * 6
    )

    resubmitted_df = workers.submit_direct_invoices(spark, source_dir, output)
    assert collect_sorted_rows(resubmitted_df, "id", "outcome") == [(1, "unanswered")]
    assert (
        recovery.retry_failed_calls(spark, source_dir, output, settings_after(1))
        .filter("retried")
        .isEmpty()
    )


def test_restores_lost_acknowledgements_from_reply_log(spark, source, output):
    def voucher_with_cdr(id: int, file_name: str, **overrides) -> dict:
        return voucher(
            id,
            **{"ruta_cdr": f"{DIRECT_RUC}/{file_name}", "ruta_xml": None} | overrides,
        )

    ose_path = f"{OSE_RUC}/anulaciones/R-v.xml"
    source_dir = source(
        vouchers=[
            *[voucher_with_cdr(id, f"R-{id}.zip") for id in (1, 2, 3, 4)],
            voucher_with_cdr(5, "R-1.zip"),
            voucher_with_cdr(6, "", empresa_id=OSE_ID, ruta_cdr=ose_path),
            voucher_with_cdr(7, "R-7.zip", empresa_id=OSE_ID),
        ],
        artifacts=[
            artifact_row(f"{DIRECT_RUC}/R-1.zip", b""),
            artifact_row(f"{DIRECT_RUC}/R-4.zip", b"kept"),
        ],
        responses=[
            reply(1, cdr_zip=b"older"),
            reply(2, cdr_zip=b"newer"),
            reply(3, cdr_zip=None),
            reply(4, ruta_xml=path(2), cdr_zip=b""),
            reply(5, ruta_xml=path(3), success=False),
            reply(6, ruta_xml=path(4)),
            ose_reply(
                7, "<ticket>T</ticket>", operation="sendSummary", ruta_xml=VOID_FILE
            ),
            ose_reply(
                8, "<content>UEs=</content>", operation="getStatus", n_ticket="T"
            ),
        ],
    )
    result = recovery.restore_lost_acknowledgements(spark, source_dir, output)
    expected = [
        (f"{DIRECT_RUC}/R-1.zip", 2, "restored", 2, 5),
        (f"{DIRECT_RUC}/R-2.zip", 1, "no_bytes", None, None),
        (f"{DIRECT_RUC}/R-3.zip", 1, "no_reply", None, None),
        (ose_path, 1, "restored", 8, 2),
    ]
    assert collect_sorted_rows(result, *result.columns[:-1]) == expected
    rerun_result = recovery.restore_lost_acknowledgements(
        spark, source_dir, output, settings_after(1)
    )
    assert collect_sorted_rows(rerun_result, *result.columns[:-1]) == expected[1:3]
    contents = collect_sorted_rows(open_tables(spark, output)["artifacts"], "content")
    assert contents == [(b"PK",), (b"kept",), (b"newer",)]
