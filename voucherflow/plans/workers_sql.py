"""DuckDB SQL equivalents of the worker jobs."""

from voucherflow.plans.replies_sql import SERVICE_OUTAGES
from voucherflow.plans.shared_sql import LEDGER, REPLIES

_XML_FILE_EXISTS = "coalesce(v.ruta_xml IN (SELECT path FROM artifacts), false)"
_OSE_PENDING = (
    "channel = 'ose' AND estado_id = 1 AND fecha_emision >= TIMESTAMP '2024-10-02'"
)
_ISSUER_BATCH_LIMIT = (
    "QUALIFY row_number() OVER (PARTITION BY empresa_id ORDER BY id) <= 80"
)
_AWAITING_POLL = """(channel IS NOT NULL AND estado_id = 6 AND mensaje_error = 'Anulando'
    OR channel = 'direct' AND estado_id = 3 AND mensaje_error = 'Resumen_Enviado')"""
_POLL_FAILED_MESSAGE = "'No se pudo consultar el ticket'"


def _build_worker_query(
    queue_filter: str, operation: str, answered: str = "'answered'", **new_values: str
) -> str:
    """Build a worker's query over ``current``, aliasing the voucher ``v`` and its reply ``r``."""
    if operation == "getStatus":
        subject_column = "n_ticket"
        ready_predicate = "coalesce(v.n_ticket, '') <> ''"
        not_ready_outcome = "no_ticket"
    else:
        subject_column = "ruta_xml"
        ready_predicate = _XML_FILE_EXISTS
        not_ready_outcome = "missing_file"
    columns = ", ".join(
        f"if(r.response_id IS NULL, v.{name}, {new_values.get(name, f'v.{name}')}) AS {name}"
        for name in ("estado_id", "mensaje_error", "n_ticket", "ruta_cdr")
    )
    return f"""
    SELECT v.id, CASE WHEN NOT v.ready THEN '{not_ready_outcome}'
                      WHEN r.response_id IS NULL THEN 'unanswered' ELSE {answered} END AS outcome,
           {columns}
    FROM (SELECT *, {ready_predicate} AS ready FROM current v WHERE {queue_filter}) v
    LEFT JOIN latest r ON r.ruc = v.ruc AND r.channel = v.channel AND r.operation = '{operation}'
        AND r.subject = if(v.ready, v.{subject_column}, NULL)"""


def _build_void_worker_query(channel: str) -> str:
    void_query = _build_worker_query(
        f"channel = '{channel}' AND estado_id = 5",
        "sendSummary",
        estado_id="if(succeeded, 6, 4)",
        mensaje_error="if(succeeded, 'Anulando', error_text)",
        n_ticket="if(succeeded, ticket, v.n_ticket)",
    )
    return f"""{void_query}
    UNION ALL
    SELECT DISTINCT other.id, 'shared_file', 4, q.mensaje_error, other.n_ticket, other.ruta_cdr
    FROM ({void_query}) q JOIN current own USING (id)
    JOIN current other ON other.empresa_id = own.empresa_id AND other.ruta_xml = own.ruta_xml
    WHERE q.estado_id = 4 AND other.estado_id IS DISTINCT FROM 5"""


# Listed in execution order within a cycle.
WORKER_QUERIES = {
    "direct_invoices": _build_worker_query(
        "channel = 'direct' AND estado_id = 1 AND tipo = 1",
        "sendBill",
        estado_id="bill_state",
        mensaje_error="""CASE
            WHEN NOT succeeded THEN error_text
            WHEN bill_state = 4 THEN 'Excepcion'
            WHEN list_count(cdr_notes) > 0 THEN array_to_string(cdr_notes, '; ')
            WHEN bill_state = 3 THEN 'Aceptado' ELSE cdr_code END""",
        ruta_cdr="if(succeeded, v.ruc || '/R-' || file_stem || '.zip', '')",
    ),
    "ose_vouchers": _build_worker_query(
        f"{_OSE_PENDING} {_ISSUER_BATCH_LIMIT}",
        "sendBill",
        estado_id="bill_state",
        mensaje_error="coalesce(fault, '')",
        ruta_cdr="if(succeeded, v.ruc || '/R-' || file_name, '')",
    ),
    "summary_sends": _build_worker_query(
        """channel = 'direct' AND estado_id = 3 AND tipo = 3
            AND concat(mensaje_error, n_ticket) = ''""",
        "sendSummary",
        answered="if(succeeded AND ticket <> '', 'sent', 'refused')",
        mensaje_error="if(succeeded AND ticket <> '', 'Resumen_Enviado', v.mensaje_error)",
        n_ticket="if(succeeded AND ticket <> '', ticket, v.n_ticket)",
    ),
    "summary_polls": _build_worker_query(
        "channel = 'direct' AND estado_id = 3 AND mensaje_error = 'Resumen_Enviado'",
        "getStatus",
        estado_id="if(succeeded, 3, 4)",
        mensaje_error=f"if(succeeded, 'Resumen Aceptado', {_POLL_FAILED_MESSAGE})",
        ruta_cdr="if(succeeded, v.ruc || '/R-' || file_stem || '.zip', v.ruta_cdr)",
    ),
    "direct_voids": _build_void_worker_query("direct"),
    "ose_voids": _build_void_worker_query("ose"),
    "direct_void_polls": _build_worker_query(
        "channel = 'direct' AND estado_id = 6 AND mensaje_error = 'Anulando'",
        "getStatus",
        estado_id="if(succeeded, 6, 4)",
        mensaje_error=f"if(succeeded, 'Anulacion Aceptada', {_POLL_FAILED_MESSAGE})",
        ruta_cdr="if(succeeded, v.ruc || '/anulaciones/R-' || file_stem || '.zip', '')",
    ),
    "ose_void_polls": _build_worker_query(
        "channel = 'ose' AND estado_id = 6 AND mensaje_error = 'Anulando'",
        "getStatus",
        estado_id="if(succeeded, 6, 4)",
        mensaje_error="if(succeeded, 'Anulacion Aceptada', error_text)",
        ruta_cdr="if(succeeded, v.ruc || '/anulaciones/R-' || file_name, '')",
    ),
}


def _build_standalone_query(worker: str, excluded_column: str) -> str:
    return f"""
WITH {LEDGER}, {REPLIES}, current AS (SELECT * FROM ledger)
SELECT * EXCLUDE ({excluded_column}) FROM ({WORKER_QUERIES[worker]})"""


SUBMIT_DIRECT_INVOICES = _build_standalone_query("direct_invoices", "n_ticket")
SUBMIT_OSE_VOUCHERS = _build_standalone_query("ose_vouchers", "n_ticket")
SEND_DAILY_SUMMARIES = _build_standalone_query("summary_sends", "ruta_cdr")
POLL_SUMMARY_TICKETS = _build_standalone_query("summary_polls", "n_ticket")
SUBMIT_DIRECT_VOIDS = _build_standalone_query("direct_voids", "ruta_cdr")
SUBMIT_OSE_VOIDS = _build_standalone_query("ose_voids", "ruta_cdr")
POLL_DIRECT_VOIDS = _build_standalone_query("direct_void_polls", "n_ticket")
POLL_OSE_VOIDS = _build_standalone_query("ose_void_polls", "n_ticket")

DRAIN_OSE_BACKLOG = f"""
WITH RECURSIVE {LEDGER}, {REPLIES},
queued AS (
    SELECT v.id, v.empresa_id, r.bill_state, r.response_id IS NOT NULL AND {_XML_FILE_EXISTS} AS settles,
           row_number() OVER (PARTITION BY v.empresa_id ORDER BY v.id) AS place
    FROM (SELECT * FROM ledger WHERE {_OSE_PENDING}) v
    LEFT JOIN latest r ON r.ruc = v.ruc AND r.channel = 'ose' AND r.operation = 'sendBill'
        AND r.subject = v.ruta_xml
),
runs(empresa_id, run, after, upto) AS (
    SELECT DISTINCT empresa_id, 1, 0::BIGINT, 80::BIGINT FROM queued
    UNION ALL
    SELECT empresa_id, run + 1, upto, upto + count(*)
    FROM runs JOIN queued USING (empresa_id)
    WHERE settles AND place > after AND place <= upto GROUP BY empresa_id, run, upto
)
SELECT id, q.empresa_id,
       CASE WHEN run IS NULL THEN 'starved' WHEN settles THEN 'settled' ELSE 'blocking' END outcome,
       run AS first_run, if(outcome = 'settled', bill_state, 1) AS estado_id
FROM queued q LEFT JOIN runs r ON r.empresa_id = q.empresa_id AND place > after AND place <= upto"""


def _escape_xml_sql(text_expr: str) -> str:
    sanitized_expr = (
        rf"regexp_replace({text_expr}, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g')"
    )
    escaped_expr = f"replace(replace(replace({sanitized_expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    return f"replace({escaped_expr}, chr(13), '&#xD;')"


def _soap_envelope_sql(arguments: str) -> str:
    return f"""concat(
        '<env:Envelope xmlns:env="http://schemas.xmlsoap.org/soap/envelope/"><env:Body><bill:',
        operation, ' xmlns:bill="http://service.sunat.gob.pe">', {arguments},
        '</bill:', operation, '></env:Body></env:Envelope>')"""


_FILE_ARGUMENTS = f"""'<fileName>', {_escape_xml_sql("file_name")}, '</fileName>',
    '<contentFile>', to_base64(content), '</contentFile>'"""

BUILD_SUBMISSION_OUTBOX = f"""
WITH {LEDGER},
due AS (
    SELECT *, 'sendBill' AS operation FROM ledger
    WHERE channel = 'direct' AND estado_id = 1 AND tipo = 1
    UNION ALL (SELECT *, 'sendBill' FROM ledger WHERE {_OSE_PENDING} {_ISSUER_BATCH_LIMIT})
    UNION ALL SELECT *, 'sendSummary' FROM ledger WHERE channel IS NOT NULL AND estado_id = 5
)
SELECT ruc, operation, ruta_xml, channel, count(*) AS n_vouchers,
       1::BIGINT AS part_no, 1::BIGINT AS n_parts, file_name,
       to_base64(content) AS content_b64, {_soap_envelope_sql(_FILE_ARGUMENTS)} AS body
FROM due JOIN artifacts ON path = ruta_xml GROUP BY ALL"""

BUILD_POLL_OUTBOX = f"""
WITH {LEDGER}
SELECT ruc, n_ticket, channel, operation, list(id ORDER BY id) AS voucher_ids,
       row_number() OVER (PARTITION BY ruc ORDER BY n_ticket) AS poll_no,
       {_soap_envelope_sql(f"'<ticket>', {_escape_xml_sql('n_ticket')}, '</ticket>'")} AS body
FROM (SELECT *, 'getStatus' AS operation FROM ledger WHERE {_AWAITING_POLL} AND n_ticket <> '')
GROUP BY ruc, n_ticket, channel, operation"""

ARCHIVE_ACKNOWLEDGEMENTS = f"""
WITH {LEDGER}, {REPLIES},
waiting AS (
    SELECT *, 'sendBill' AS operation, ruta_xml AS subject FROM ledger
    WHERE channel = 'direct' AND estado_id = 1 AND tipo = 1 OR {_OSE_PENDING}
    UNION ALL SELECT *, 'getStatus', n_ticket FROM ledger WHERE {_AWAITING_POLL} AND n_ticket <> ''
),
files AS (
    SELECT concat(ruc, if(estado_id = 6, '/anulaciones/R-', '/R-'),
                  if(channel = 'direct', file_stem || '.zip', file_name)) AS path,
           response_id, received_at,
           if(channel = 'direct', cdr_zip, from_base64(if(is_base64, packed, NULL))) AS bytes
    FROM waiting w JOIN latest USING (ruc, channel, operation, subject)
    WHERE succeeded AND w.ruta_xml <> ''
)
SELECT path, response_id, octet_length(bytes) AS n_bytes, sha256(bytes) AS sha256
FROM files WHERE octet_length(bytes) > 0
QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, response_id DESC) = 1"""

RETRY_OUTAGE_FAILURES = f"""
WITH {LEDGER}, {REPLIES}
SELECT id, response_id, 1 AS estado_id
FROM ledger v JOIN latest r USING (ruc, channel, ruta_xml) JOIN ({SERVICE_OUTAGES}) USING (channel)
WHERE v.estado_id = 4 AND fecha_anulacion IS NULL AND coalesce(v.n_ticket, '') = ''
  AND if(channel = 'direct', tipo = 1, fecha_emision >= TIMESTAMP '2024-10-02')
  AND operation = 'sendBill' AND NOT succeeded
  AND received_at >= outage_start AND received_at < outage_end"""
