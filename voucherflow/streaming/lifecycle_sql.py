"""DuckDB SQL equivalents of the voucher lifecycle streams' final results."""

from voucherflow.plans.shared_sql import LEDGER, REPLIES

STREAM_SUBMISSION_STATUS = f"""
WITH {LEDGER}, {REPLIES}
SELECT id, response_id, coalesce(bill_state, 1) AS estado_id, CASE
    WHEN response_id IS NULL THEN ruta_cdr WHEN NOT succeeded THEN ''
    ELSE v.ruc || '/R-' || if(v.channel = 'ose', file_name, file_stem || '.zip') END AS ruta_cdr
FROM ledger v LEFT JOIN latest r ON r.ruc = v.ruc AND r.channel = v.channel
    AND operation = 'sendBill' AND subject = v.ruta_xml
WHERE v.estado_id = 1 AND (v.channel = 'direct' AND tipo = 1
    OR v.channel = 'ose' AND fecha_emision >= TIMESTAMP '2024-10-02')"""

STREAM_TICKET_LIFECYCLE = f"""
WITH {LEDGER}, {REPLIES},
submitted AS (
    SELECT id, v.ruc, v.channel,
           CASE succeeded WHEN true THEN 6 WHEN false THEN 4 ELSE estado_id END AS state,
           CASE succeeded WHEN true THEN 'Anulando' WHEN false THEN error_text
               ELSE mensaje_error END AS sub_state,
           if(succeeded, ticket, v.n_ticket) AS n_ticket
    FROM ledger v LEFT JOIN latest r ON r.ruc = v.ruc AND r.channel = v.channel
        AND operation = 'sendSummary' AND subject = if(estado_id = 5, v.ruta_xml, NULL)
    WHERE v.channel IS NOT NULL AND (
        estado_id = 5 AND mensaje_error IS DISTINCT FROM 'Resumen Aceptado'
        OR estado_id = 6 AND mensaje_error = 'Anulando'
        OR estado_id = 3 AND mensaje_error = 'Resumen_Enviado' AND v.channel = 'direct')
)
SELECT id, if(NOT succeeded, 4, state) AS estado_id, CASE succeeded
    WHEN true THEN if(state = 6, 'Anulacion Aceptada', 'Resumen Aceptado')
    WHEN false THEN if(v.channel = 'direct', 'No se pudo consultar el ticket', error_text)
    ELSE sub_state END AS mensaje_error, v.n_ticket
FROM submitted v LEFT JOIN latest r ON r.ruc = v.ruc AND r.channel = v.channel
    AND operation = 'getStatus' AND subject = if(state IN (3, 6), nullif(v.n_ticket, ''), NULL)"""

STREAM_ACKNOWLEDGEMENTS = f"""
WITH {LEDGER}, {REPLIES},
calls AS (
    SELECT id, s.estado_id, 'sendBill' AS operation, ruta_xml AS subject
    FROM ({STREAM_SUBMISSION_STATUS}) s JOIN ledger USING (id)
    UNION ALL
    SELECT id, estado_id, 'getStatus', n_ticket FROM ({STREAM_TICKET_LIFECYCLE})
    WHERE estado_id IN (3, 6) AND mensaje_error IN ('Anulacion Aceptada', 'Resumen Aceptado')
),
acknowledged AS (
    SELECT id, response_id, received_at, c.estado_id,
           concat(ruc, if(c.estado_id = 6, '/anulaciones/R-', '/R-'),
                  if(channel = 'direct', file_stem || '.zip', file_name)) AS path,
           if(channel = 'direct', cdr_zip, from_base64(if(is_base64, packed, NULL))) AS bytes
    FROM calls c JOIN ledger USING (id) JOIN latest USING (ruc, channel, operation, subject)
    WHERE succeeded
),
files AS (
    SELECT path, arg_max(bytes, (received_at, response_id)) AS content
    FROM acknowledged WHERE octet_length(bytes) > 0 GROUP BY path
)
SELECT id, response_id, estado_id, path AS ruta_cdr, octet_length(content) AS n_bytes,
       sha256(content) AS sha256
FROM acknowledged LEFT JOIN files USING (path)"""
