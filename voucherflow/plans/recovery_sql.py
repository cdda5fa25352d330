"""DuckDB reference queries for the recovery jobs."""

from voucherflow.plans.replies_sql import SERVICE_OUTAGES
from voucherflow.plans.shared_sql import LEDGER, REPLIES

RETRY_FAILED_CALLS = f"""
WITH {LEDGER}, {REPLIES},
failed AS (SELECT * FROM ledger WHERE estado_id = 4 AND channel IS NOT NULL),
own AS (
    SELECT id, r.* FROM failed v JOIN replies r ON r.ruc = v.ruc AND r.channel = v.channel
        AND subject = if(operation = 'getStatus', v.n_ticket, v.ruta_xml)
    WHERE succeeded IS NOT NULL AND subject <> ''
    WINDOW kind AS (PARTITION BY id, operation = 'getStatus')
    QUALIFY row_number() OVER (kind ORDER BY received_at DESC, response_id DESC) = 1
        AND NOT if(operation = 'getStatus', succeeded, bool_or(succeeded) OVER kind)
),
failures AS (
    SELECT id, response_id, operation,
           operation = 'getStatus' OR own.channel = 'direct' AND error_code = 'HTTP' OR EXISTS (
               FROM ({SERVICE_OUTAGES}) o WHERE o.channel = own.channel
                 AND own.received_at >= outage_start AND own.received_at < outage_end) AS passing
    FROM own QUALIFY row_number() OVER (PARTITION BY id ORDER BY operation = 'getStatus') = 1
),
judged AS (
    SELECT *, coalesce(passing, false) AS retried,
           coalesce(channel = 'ose' OR contains(ruta_xml, '/anulaciones/'), false) AS is_void
    FROM failed LEFT JOIN failures USING (id)
)
SELECT id, response_id, operation, retried,
       CASE WHEN NOT retried THEN 4 WHEN operation = 'sendBill' THEN 1 WHEN NOT is_void THEN 3
            WHEN operation = 'sendSummary' THEN 5 ELSE 6 END AS estado_id,
       CASE WHEN NOT retried THEN mensaje_error WHEN operation <> 'getStatus' THEN ''
            WHEN is_void THEN 'Anulando' ELSE 'Resumen_Enviado' END AS mensaje_error,
       if(retried AND operation = 'sendSummary' AND NOT is_void, '', n_ticket) AS n_ticket
FROM judged"""


def _file_stem_sql(path: str) -> str:
    return f"regexp_replace(regexp_extract(coalesce({path}, ''), '[^/]*$'), '[.][^.]*$', '')"


RESTORE_LOST_ACKNOWLEDGEMENTS = f"""
WITH {LEDGER}, {REPLIES},
lost AS (
    SELECT ruta_cdr AS path, ruc, channel, count(*) AS n_vouchers FROM ledger
    WHERE channel IS NOT NULL AND starts_with(ruta_cdr, ruc || '/')
      AND ruta_cdr NOT IN (SELECT path FROM artifacts WHERE octet_length(content) > 0)
    GROUP BY ALL
),
fitting AS (
    SELECT path, r.* FROM lost l JOIN replies r ON r.ruc = l.ruc AND r.channel = l.channel
        AND 'R-' || {_file_stem_sql("ruta_xml")} = {_file_stem_sql("path")}
    WHERE succeeded
),
candidates AS (
    SELECT *, nullif(if(channel = 'direct', cdr_zip, from_base64(if(is_base64, packed, NULL))),
                     ''::BLOB) AS bytes
    FROM (
        FROM fitting WHERE operation = 'sendBill'
        UNION ALL
        SELECT path, r.* FROM fitting f JOIN replies r
            ON r.ruc = f.ruc AND r.channel = f.channel AND r.n_ticket = nullif(f.ticket, '')
        WHERE f.operation = 'sendSummary' AND r.operation = 'getStatus' AND r.succeeded
    )
    QUALIFY row_number() OVER (
        PARTITION BY path ORDER BY bytes IS NULL, received_at DESC, response_id DESC) = 1
)
SELECT path, n_vouchers,
       CASE WHEN c.response_id IS NULL THEN 'no_reply' WHEN bytes IS NULL THEN 'no_bytes'
            ELSE 'restored' END AS outcome,
       if(bytes IS NULL, NULL, c.response_id) AS response_id,
       octet_length(bytes) AS n_bytes, sha256(bytes) AS sha256
FROM lost LEFT JOIN candidates c USING (path)"""
