"""Test request routing against a hand-written table of expected routes."""

from decimal import Decimal
from itertools import product

from tests.builders import DIRECT_RUC, request, collect_sorted_rows, voucher
from voucherflow.plans.requests import over_credited_vouchers, route_requests

# Expected document kind for type codes 1 to 4, keyed by (channel, endpoint).
EXPECTED_KINDS = {
    ("direct", "issue"): ("invoice", "receipt", "credit_note", None),
    ("ose", "issue"): ("invoice", "receipt", "credit_note", "debit_note"),
    ("direct", "credit_sale"): ("credit_invoice", "receipt", None, None),
    ("ose", "credit_sale"): ("credit_invoice", None, None, None),
    ("direct", "void"): ("void_invoice", "void_receipt", None, None),
    ("ose", "void"): ("void_invoice", "void_receipt", None, None),
    ("direct", "void_portal"): ("void_invoice", None, "void_receipt", None),
    ("ose", "void_portal"): ("void_invoice", None, "void_receipt", None),
}
# Acknowledgement returned to the sender per channel, as (document ack, void ack).
EXPECTED_ACKS = {
    "direct": ("Proceso-Aceptado", "Por Anular"),
    "ose": ("Procesando OSE", "Anulado OSE"),
}


def test_routes_every_channel_endpoint_and_type_combination(spark, source):
    requests = [request(1, method="post", nombre="bad"), request(2, nombre="bad")]
    expected = [
        (1, "wrong_method", None, False, "ERROR METODO DE ENVIO INCORRECTO"),
        (2, "bad_name", None, False, None),
    ]
    for id, ((channel, endpoint), type_code) in enumerate(
        product(EXPECTED_KINDS, range(1, 5)), 3
    ):
        is_void = endpoint.startswith("void")
        file_name = f"{'A-' * is_void}{DIRECT_RUC}-0{type_code}-F001-1.txt"
        requests.append(
            request(id, channel=channel, endpoint=endpoint, nombre=file_name)
        )
        if doc_kind := EXPECTED_KINDS[channel, endpoint][type_code - 1]:
            wants_pdf = not is_void and (channel, doc_kind) != (
                "direct",
                "credit_invoice",
            )
            expected.append(
                (id, None, doc_kind, wants_pdf, EXPECTED_ACKS[channel][is_void])
            )
        else:
            expected.append((id, "unsupported_type", None, False, None))

    routed_df = route_requests(spark, source(requests=requests * 2))
    assert (
        collect_sorted_rows(
            routed_df, "request_id", "reject_reason", "doc_kind", "wants_pdf", "ack"
        )
        == expected
    )


def test_unroutable_debit_note_does_not_offset_credit_note(spark, source):
    notes = [
        request(1, "03-FC01-1", texto=b"referencia|01-F001-1|total|150.00|"),
        request(2, "04-FD01-1", texto=b"referencia|01-F001-1|total|60.00|"),
    ]
    over_credited_df = over_credited_vouchers(
        spark, source(vouchers=[voucher(1)], requests=notes)
    )
    assert collect_sorted_rows(over_credited_df, "id", "n_notes", "excess") == [
        (1, 1, Decimal("32.00"))
    ]
