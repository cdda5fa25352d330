"""Source table schemas and partition keys."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BYTES = BinaryType()
MONEY = DecimalType(18, 2)
UTC_TIMESTAMP = TimestampType()
LIMA_TIMESTAMP = TimestampNTZType()

NAME_COLUMNS = ("razon_social", "nombre_comercial")
ADDRESS_COLUMNS = ("ubigeo", "departamento", "provincia", "distrito", "direccion")
AMOUNT_COLUMNS = ("total_gravada", "total_exonerada", "total_inafecta", "total_igv")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # The stored table also has service credentials, omitted here so that they are never read.
    "issuers": _build_schema(
        id=LONG,
        ruc=TEXT,
        tipo_empresa_id=INT,
        **dict.fromkeys(NAME_COLUMNS + ADDRESS_COLUMNS, TEXT),
    ),
    "void_counters": _build_schema(ruc=TEXT, last_no=LONG),
    "vouchers": _build_schema(
        id=LONG,
        empresa_id=LONG,
        tipo=INT,
        serie=TEXT,
        correlativo=LONG,
        fecha_emision=LIMA_TIMESTAMP,
        fecha_anulacion=LIMA_TIMESTAMP,
        tipo_documento_cliente=TEXT,
        documento_cliente=TEXT,
        total=MONEY,
        estado_id=INT,
        mensaje_error=TEXT,
        n_ticket=TEXT,
        ruta_xml=TEXT,
        ruta_cdr=TEXT,
    ),
    "amounts": _build_schema(
        comprobante_id=LONG, **dict.fromkeys(AMOUNT_COLUMNS, MONEY)
    ),
    "requests": _build_schema(
        request_id=LONG,
        received_at=UTC_TIMESTAMP,
        channel=TEXT,
        endpoint=TEXT,
        method=TEXT,
        ruc=TEXT,
        nombre=TEXT,
        texto=BYTES,
        texto_2=BYTES,
        motivo_anulacion=TEXT,
    ),
    "responses": _build_schema(
        response_id=LONG,
        received_at=UTC_TIMESTAMP,
        ruc=TEXT,
        channel=TEXT,
        operation=TEXT,
        ruta_xml=TEXT,
        n_ticket=TEXT,
        body=TEXT,
        success=BooleanType(),
        error_code=TEXT,
        reply_ticket=TEXT,
        cdr_code=TEXT,
        cdr_notes=ArrayType(TEXT),
        cdr_zip=BYTES,
    ),
    "artifacts": _build_schema(path=TEXT, content=BYTES),
    "certificates": _build_schema(ruc=TEXT, pem=TEXT),
    "voucher_updates": _build_schema(
        seq=LONG,
        written_at=UTC_TIMESTAMP,
        empresa_id=LONG,
        id=LONG,
        estado_id=INT,
        mensaje_error=TEXT,
        n_ticket=TEXT,
        ruta_xml=TEXT,
        ruta_cdr=TEXT,
        fecha_anulacion=LIMA_TIMESTAMP,
    ),
}

VOUCHER_COLUMNS = tuple(SCHEMAS["vouchers"].names)

# Voucher columns that can change after issuance.
STATE_COLUMNS = (
    "estado_id",
    "mensaje_error",
    "n_ticket",
    "ruta_xml",
    "ruta_cdr",
    "fecha_anulacion",
)

# Composite keys for tax documents, remote service calls, tickets, archives and tax months.
DOCUMENT_KEY = ("empresa_id", "tipo", "serie", "correlativo")
CALL_KEY = ("ruc", "channel", "operation", "subject")
TICKET_KEY = ("ruc", "channel", "n_ticket")
ARCHIVE_KEY = ("ruc", "issue_month")
TAX_MONTH_KEY = ("empresa_id", "issue_month")

# Partition keys of the tables in which jobs update or look up rows.
TABLE_KEYS = {
    "vouchers": ("id",),
    "amounts": ("comprobante_id",),
    "write_marks": ("id",),
    "stopped_vouchers": ("id",),
    "followed_replies": ("id",),
    "followed_submissions": ("id",),
    "followed_tickets": ("id",),
    "named_in_replies": ("name",),
    "named_in_submissions": ("name",),
    "named_in_tickets": ("name",),
    "call_vouchers": ("id",),
    "requests": ("request_id",),
    "request_origins": ("request_id",),
    "document_requests": ("request_id",),
    "void_requests": ("request_id",),
    "seen_by_request_bursts": ("request_id",),
    "unreadable_replies": ("response_id",),
    "undecodable_acknowledgements": ("response_id",),
    "seen_by_reply_health": ("response_id",),
    "seen_by_overdue_tickets": ("response_id",),
    "applied_writes": ("seq",),
    "unmatched_writes": ("seq",),
    "judged_writes": ("seq",),
    "artifacts": ("path",),
    "artifact_parts": ("path",),
    "payloads": ("path",),
    "acknowledgements": ("path",),
    "calls": CALL_KEY,
    "call_replies": CALL_KEY,
    "deciding_submissions": CALL_KEY,
    "deciding_tickets": CALL_KEY,
    "deciding_replies": CALL_KEY,
    "request_bursts": ("ruc", "burst_start"),
    "ticket_events": TICKET_KEY,
    "ticket_watch": TICKET_KEY,
    "archive_volumes": ARCHIVE_KEY,
    "tax_totals": TAX_MONTH_KEY,
}

# Key columns that increase monotonically in arrival order.
MONOTONIC_ID_COLUMNS = ("id", "comprobante_id", "request_id", "response_id", "seq")

# Sort order within each bucket for tables bucketed by voucher id. The ledger is sorted by
# state, so that queue scans can skip rows in other states.
BUCKET_SORT_COLUMNS = {"vouchers": ("estado_id", "id"), "amounts": ("comprobante_id",)}

# Voucher id logs that keep running control totals, like the ledger, for reconciliation against it.
CHECKSUMMED_LOGS = ("taken_vouchers",)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def check_schema(
    table: str, expected_schema: StructType, actual_schema: StructType
) -> None:
    """Raise SchemaMismatchError listing any expected columns that are missing or mistyped."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"table {table}: {'; '.join(errors)}")
