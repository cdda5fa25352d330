"""Test data builders. Each row builder returns a valid row and accepts field overrides."""

import io
import os
import zipfile
from collections.abc import Iterable
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.schemas import SCHEMAS

DIRECT_ID, DIRECT_RUC = 1, "20000000001"
OSE_ID, OSE_RUC = 2, "20000000002"
NOON = datetime(2024, 10, 20, 17, tzinfo=UTC)


def settings_after(minutes: int, **changes) -> Settings:
    """Return the default settings with ``run_at`` advanced by ``minutes``."""
    run_at = OCTOBER_CLOSE.run_at + timedelta(minutes=minutes)
    return replace(OCTOBER_CLOSE, run_at=run_at, **changes)


def issuer(id: int, ruc: str, tipo_empresa_id: int | None, **changes) -> dict:
    base_fields = {"id": id, "ruc": ruc, "tipo_empresa_id": tipo_empresa_id}
    return base_fields | {"razon_social": "ÑU & CO"} | changes


ISSUERS = [issuer(DIRECT_ID, DIRECT_RUC, 2), issuer(OSE_ID, OSE_RUC, 1)]


def voucher(id: int, **changes) -> dict:
    """Build a pending invoice for the direct issuer."""
    return {
        "id": id,
        "empresa_id": DIRECT_ID,
        "tipo": 1,
        "serie": "F001",
        "correlativo": id,
        "fecha_emision": datetime(2024, 10, 20, 12),
        "total": Decimal("118.00"),
        "estado_id": 1,
        "ruta_xml": f"{DIRECT_RUC}/{id}.xml",
    } | changes


def receipt(id: int, **changes) -> dict:
    return voucher(id, **{"tipo": 3, "serie": "B001"} | changes)


def amount(comprobante_id: int, **changes) -> dict:
    totals = {"total_gravada": Decimal("100.00"), "total_igv": Decimal("18.00")}
    return {"comprobante_id": comprobante_id} | totals | changes


def request(request_id: int, document: str = "01-F001-1", **changes) -> dict:
    """Build a request from the direct issuer to issue a document."""
    return {
        "request_id": request_id,
        "received_at": NOON + timedelta(seconds=request_id),
        "channel": "direct",
        "endpoint": "issue",
        "method": "POST",
        "ruc": DIRECT_RUC,
        "nombre": f"{DIRECT_RUC}-{document}.txt",
        "texto": b"fecha_emision|2024-10-20 12:00:00|total|118.00|total_igv|18|",
    } | changes


def void_request(request_id: int, document: str, **changes) -> dict:
    void_fields = {"endpoint": "void", "nombre": f"A-{DIRECT_RUC}-{document}.txt"}
    return request(
        request_id, **void_fields | {"texto": b"motivo_de_baja|Error|"} | changes
    )


def reply(response_id: int, **changes) -> dict:
    """Build a tax authority response accepting the direct issuer's voucher 1."""
    return {
        "response_id": response_id,
        "received_at": NOON + timedelta(seconds=response_id),
        "ruc": DIRECT_RUC,
        "channel": "direct",
        "operation": "sendBill",
        "ruta_xml": f"{DIRECT_RUC}/1.xml",
        "success": True,
        "cdr_code": "0",
        "cdr_zip": b"acknowledged",
    } | changes


def soap_envelope(fragment: str) -> str:
    return f'<S:Envelope xmlns:S="urn:example"><S:Body>{fragment}</S:Body></S:Envelope>'


def ose_reply(response_id: int, fragment: str, **changes) -> dict:
    ose_fields = {"ruc": OSE_RUC, "channel": "ose", "body": soap_envelope(fragment)}
    return reply(
        response_id,
        **ose_fields | dict.fromkeys(["success", "cdr_code", "cdr_zip"]) | changes,
    )


def artifact_row(path: str, content: bytes = b"<Documento/>") -> dict:
    return {"path": path, "content": content}


def write(seq: int, id: int, **changes) -> dict:
    written_at = NOON + timedelta(days=12, seconds=seq)
    return {
        "seq": seq,
        "written_at": written_at,
        "empresa_id": DIRECT_ID,
        "id": id,
    } | changes


def build_zip(compression: int = zipfile.ZIP_STORED, **entries: bytes) -> bytes:
    """Build an in-memory ZIP archive. Underscores in entry names are replaced with dots."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in entries.items():
            archive.writestr(name.replace("_", "."), content)
    return buffer.getvalue()


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Append a Parquet file to each given table and return the source directory.

    Missing required tables are created empty, except ``issuers``, which defaults to ``ISSUERS``.
    """
    for table, schema in SCHEMAS.items():
        table_dir = folder / f"{table}.parquet"
        if table in rows or not (table_dir.exists() or table == "certificates"):
            table_dir.mkdir(parents=True, exist_ok=True)
            part_index = len(list(table_dir.iterdir()))
            records = list(rows.get(table, ISSUERS if table == "issuers" else []))
            part_path = table_dir / f"part-{part_index:03d}.parquet"
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)), part_path
            )
            # Streaming file sources process files in order of modification time.
            os.utime(part_path, (NOON.timestamp() + part_index,) * 2)
    return str(folder)


def create_source_df(
    spark: SparkSession, table: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given source table."""
    schema = SCHEMAS[table]
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as tuples, sorted in ascending order."""
    selected_df = df.selectExpr(*columns).toDF(*[f"c{i}" for i in range(len(columns))])
    table = selected_df.orderBy(*selected_df.columns).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))
