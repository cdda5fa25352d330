"""Test the file content audits against plain Python reference implementations."""

import io
import re
import zipfile
from decimal import Decimal
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from tests.builders import collect_sorted_rows
from voucherflow.plans import audits


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward_tables, sample_tables):
    return (
        awkward_tables if request.param == "awkward" else sample_tables(request.param)
    )


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def load_artifacts(folder: str) -> dict[str, bytes]:
    return {row["path"]: row["content"] for row in load(folder, "artifacts")}


def parse(path: str, content: bytes, root_tag: str) -> minidom.Element | None:
    try:
        if path.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            content = archive.read(
                next(n for n in archive.namelist() if n.endswith(".xml"))
            )
        element = minidom.parseString(content).documentElement
    except Exception:
        return None
    return element if element.tagName == root_tag else None


def children(element: minidom.Element, tag: str) -> list[minidom.Element]:
    return [child for child in element.childNodes if child.nodeName == tag]


def get_child_texts(element: minidom.Element, tag: str) -> list[str]:
    return [
        child.firstChild.data if child.firstChild else ""
        for child in children(element, tag)
    ]


def parse_number_and_total(
    element: minidom.Element,
) -> tuple[str | None, Decimal | None]:
    number, total = (
        next(iter(get_child_texts(element, tag)), "") for tag in ("Numero", "Total")
    )
    is_valid_amount = re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", total)
    return number or None, Decimal(total) if is_valid_amount else None


def matches_document_number(voucher: dict, number: str | None) -> bool:
    parts = (voucher["serie"], voucher["correlativo"])
    return None not in parts and number == "{}-{}".format(*parts)


def assert_rows_equal(result_df, expected: list[tuple]) -> None:
    assert expected and collect_sorted_rows(result_df, *result_df.columns) == sorted(
        expected
    )


def test_stored_document_audit_matches_reference(spark, folder):
    artifacts, expected = load_artifacts(folder), []
    for voucher in load(folder, "vouchers"):
        path = voucher["ruta_xml"]
        if path not in artifacts or "/anulaciones/" in path or "-RC-" in path:
            continue
        document = parse(path, artifacts[path], "Documento")
        number, total = parse_number_and_total(document) if document else (None, None)
        problems = {
            "unreadable": document is None,
            "wrong_number": not matches_document_number(voucher, number),
            "wrong_total": total is None or total != voucher["total"],
        }
        if problem := next((name for name in problems if problems[name]), None):
            expected.append(
                (voucher["id"], path, problem, number, total, voucher["total"])
            )
    assert_rows_equal(audits.stored_document_audit(spark, folder), expected)


def test_stored_summary_audit_matches_reference(spark, folder):
    ledger, expected = load(folder, "vouchers"), []
    for path, content in load_artifacts(folder).items():
        if not re.fullmatch(r"([0-9]{11})/\1-RC-[0-9]{8}-[0-9]{1,9}\.xml", path):
            continue
        vouchers = [voucher for voucher in ledger if voucher["ruta_xml"] == path]
        document = parse(path, content, "Resumen")
        findings = [None] * 5
        if document:
            lines = [
                parse_number_and_total(line) for line in children(document, "Linea")
            ]
            ledger_totals = [
                [v["total"] for v in vouchers if matches_document_number(v, n)]
                for n, _ in lines
            ]
            findings = [
                len(lines),
                sum(total or 0 for _, total in lines),
                sum(
                    not any(matches_document_number(v, n) for n, _ in lines)
                    for v in vouchers
                ),
                ledger_totals.count([]),
                sum(
                    t is None or t not in matches
                    for (_, t), matches in zip(lines, ledger_totals)
                    if matches
                ),
            ]
        expected.append((path, len(vouchers), bool(document), *findings))
    assert_rows_equal(audits.stored_summary_audit(spark, folder), expected)


def test_hidden_ose_rejections_match_reference(spark, folder):
    artifacts, expected = load_artifacts(folder), []
    ose_issuer_ids = {
        row["id"] for row in load(folder, "issuers") if row["tipo_empresa_id"] == 1
    }
    for voucher in load(folder, "vouchers"):
        path = voucher["ruta_cdr"]
        key = (voucher["id"], voucher["empresa_id"])
        if (
            voucher["estado_id"] != 3
            or voucher["empresa_id"] not in ose_issuer_ids
            or path not in artifacts
        ):
            continue
        document = parse(path, artifacts[path], "Constancia")
        if document is None:
            expected.append((*key, "unreadable", None, None))
            continue
        code = next(iter(get_child_texts(document, "Codigo")), "")
        numeric_code = int(code) if re.fullmatch("[0-9]+", code) else -1
        if numeric_code != 0:
            verdict = "rejected" if 2000 <= numeric_code <= 3999 else "exception"
            expected.append((*key, verdict, code, get_child_texts(document, "Nota")))
    assert_rows_equal(audits.hidden_ose_rejections(spark, folder), expected)
