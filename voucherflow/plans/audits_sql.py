"""DuckDB reference queries for the audits that do not parse file contents."""

from voucherflow.plans.shared_sql import LEDGER, REPLIES, total

STRANDED_VOUCHERS = """
SELECT v.id, empresa_id, estado_id, total, CASE
    WHEN i.id IS NULL THEN 'no_issuer'
    WHEN coalesce(tipo_empresa_id, 0) NOT IN (1, 2) THEN 'no_channel'
    WHEN state = 2 THEN 'rejected'
    WHEN state = 4 THEN 'error'
    WHEN state NOT BETWEEN 1 AND 6 OR state = 6 AND message <> 'Anulando'
        OR state = 3 AND tipo_empresa_id = 1 THEN 'unknown_state'
    WHEN tipo_empresa_id = 1 AND state = 1
        AND (fecha_emision IS NULL OR fecha_emision < TIMESTAMP '2024-10-02') THEN 'before_cutoff'
    WHEN tipo_empresa_id = 2 AND state = 1 AND kind NOT IN (1, 3) THEN 'unsent_type'
    WHEN tipo_empresa_id = 2 AND state = 1 AND kind = 3 THEN if(
        fecha_emision IS NULL OR v.id NOT IN (SELECT comprobante_id FROM amounts), 'no_lines', NULL)
    WHEN state IN (3, 6) AND coalesce(n_ticket, '') = '' THEN 'no_ticket'
    WHEN tipo_empresa_id = 2 AND state = 5 AND message = 'Resumen Aceptado' THEN NULL
    WHEN state IN (1, 5) AND (ruta_xml IS NULL OR ruta_xml NOT IN (SELECT path FROM artifacts))
        THEN 'missing_file' END AS reason
FROM (
    SELECT *, coalesce(estado_id, 0) AS state, coalesce(mensaje_error, '') AS message,
           coalesce(tipo, 0) AS kind
    FROM vouchers
) v LEFT JOIN issuers i ON i.id = v.empresa_id
WHERE NOT (state = 3 AND message <> 'Resumen_Enviado')
  AND NOT (state = 6 AND message = 'Anulacion Aceptada') AND reason IS NOT NULL"""

_NUMBERED = "tipo IS NOT NULL AND serie IS NOT NULL AND correlativo IS NOT NULL"

NUMBERING_GAPS = f"""
SELECT empresa_id, tipo, serie, correlativo + 1 AS gap_from, next_used - 1 AS gap_to,
       next_used - 1 - correlativo AS n_missing
FROM (
    SELECT *, lead(correlativo) OVER (
        PARTITION BY empresa_id, tipo, serie ORDER BY correlativo) AS next_used
    FROM vouchers WHERE {_NUMBERED}
)
WHERE next_used::HUGEINT - correlativo > 1"""

DUPLICATE_VOUCHERS = f"""
SELECT v.id, v.empresa_id, original_id, group_size,
       v.fecha_emision IS NOT DISTINCT FROM o.fecha_emision
           AND v.documento_cliente IS NOT DISTINCT FROM o.documento_cliente
           AND v.total IS NOT DISTINCT FROM o.total AS same_content,
       coalesce(v.estado_id = 3 AND o.estado_id = 3, false) AS both_sent
FROM (
    SELECT *, min(id) OVER same AS original_id, count(*) OVER same AS group_size
    FROM vouchers WHERE {_NUMBERED}
    WINDOW same AS (PARTITION BY empresa_id, tipo, serie, correlativo)
) v JOIN vouchers o ON o.id = original_id
WHERE v.id <> original_id"""

AMOUNT_MISMATCHES = """
SELECT id AS voucher_id,
       CASE WHEN empresa_id IS NULL THEN 'no_voucher' WHEN n IS NULL THEN 'no_amounts'
            WHEN total IS NULL THEN 'no_total'
            WHEN abs(total - amounts_sum) > 0.01 THEN 'mismatch' END AS problem,
       coalesce(n, 0) AS n_amounts, total, amounts_sum,
       (total - amounts_sum)::DECIMAL(28,2) AS difference
FROM vouchers FULL JOIN (
    SELECT comprobante_id AS id, count(*) AS n, coalesce(sum(list_sum(
        [total_gravada, total_exonerada, total_inafecta, total_igv])), 0)::DECIMAL(28,2) amounts_sum
    FROM amounts GROUP BY ALL
) USING (id)
WHERE problem IS NOT NULL"""

VOID_FAILURE_EXPOSURE = f"""
WITH {LEDGER}
SELECT empresa_id, ruta_xml, n_queued, count(*) AS n_bystanders,
       count(*) FILTER (estado_id = 3) AS n_accepted, {total("total")} AS bystander_total
FROM ledger JOIN (
    SELECT empresa_id, ruta_xml, count(*) AS n_queued FROM ledger
    WHERE estado_id = 5 AND channel IS NOT NULL AND ruta_xml <> '' GROUP BY ALL
) USING (empresa_id, ruta_xml)
WHERE estado_id IS DISTINCT FROM 5 GROUP BY ALL"""

LINKED_VOUCHER_GROUPS = """
WITH RECURSIVE holdings AS (
    SELECT id, empresa_id, unnest(['x' || nullif(ruta_xml, ''), 't' || nullif(n_ticket, ''),
                                   'c' || nullif(ruta_cdr, '')]) AS held
    FROM vouchers
),
links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM holdings a JOIN holdings b USING (empresa_id, held)
),
reached(origin, id) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a AND count(*) > 1
    UNION
    SELECT origin, b FROM reached JOIN links ON a = id
),
members AS (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)
SELECT id, group_id, count(*) OVER whole AS group_size,
       count(DISTINCT nullif(ruta_xml, '')) OVER whole AS n_files
FROM members JOIN vouchers USING (id) WINDOW whole AS (PARTITION BY group_id)"""

INVOICE_STATUS_DRIFT = f"""
WITH {LEDGER}, {REPLIES}
SELECT id, estado_id, r.response_id, r.bill_state AS reply_state,
       EXISTS (
           SELECT 1 FROM replies e
           WHERE e.channel = 'direct' AND e.operation = 'sendBill' AND e.ruc = v.ruc
             AND e.subject = v.ruta_xml AND e.succeeded AND e.bill_state = 3
       ) AS ever_accepted
FROM ledger v
LEFT JOIN latest r ON r.channel = 'direct' AND r.operation = 'sendBill' AND r.ruc = v.ruc
    AND r.subject = v.ruta_xml
WHERE v.channel = 'direct' AND tipo = 1 AND estado_id IN (2, 3, 4) AND fecha_anulacion IS NULL
  AND r.bill_state IS DISTINCT FROM estado_id"""

UNMATCHED_REPLIES = f"""
WITH {REPLIES}
SELECT * FROM (
    SELECT response_id, ruc, operation, subject, CASE
        WHEN i.id IS NULL THEN 'unknown_issuer'
        WHEN concat(channel, '/', tipo_empresa_id) NOT IN ('ose/1', 'direct/2') THEN 'other_channel'
        WHEN subject IS NULL OR subject = '' THEN 'no_subject'
        WHEN operation = 'getStatus' AND NOT EXISTS (
            SELECT 1 FROM vouchers v WHERE v.empresa_id = i.id AND v.n_ticket = subject)
          OR operation <> 'getStatus' AND NOT EXISTS (
            SELECT 1 FROM vouchers v WHERE v.empresa_id = i.id AND v.ruta_xml = subject)
            THEN 'no_voucher' END AS reason
    FROM replies LEFT JOIN issuers i USING (ruc)
)
WHERE reason IS NOT NULL"""

FILE_REFERENCE_AUDIT = """
SELECT path,
       CASE WHEN content IS NULL THEN 'missing' WHEN x.n IS NULL AND c.n IS NULL THEN 'orphan'
            WHEN octet_length(content) = 0 THEN 'empty' END AS problem,
       coalesce(x.n, 0) AS n_xml_refs, coalesce(c.n, 0) AS n_cdr_refs,
       least(x.lowest, c.lowest) AS first_voucher_id, octet_length(content) AS n_bytes
FROM artifacts
FULL JOIN (
    SELECT ruta_xml AS path, count(*) AS n, min(id) AS lowest
    FROM vouchers WHERE ruta_xml <> '' GROUP BY ALL
) x USING (path)
FULL JOIN (
    SELECT ruta_cdr AS path, count(*) AS n, min(id) AS lowest
    FROM vouchers WHERE ruta_cdr <> '' GROUP BY ALL
) c USING (path)
WHERE problem IS NOT NULL"""

LATE_FILINGS = f"""
WITH {LEDGER}, {REPLIES},
invoices AS (
    SELECT *, fecha_emision::DATE AS issue_date, (
        SELECT make_timestamp(epoch_us(min(received_at)) - 5 * 3600000000)::DATE FROM replies r
        WHERE r.ruc = v.ruc AND r.channel = v.channel AND r.subject = v.ruta_xml
          AND operation = 'sendBill' AND succeeded
    ) AS filed_on
    FROM ledger v WHERE tipo = 1 AND channel IS NOT NULL
)
SELECT id, ruc, issue_date, filed_on, total,
       (coalesce(filed_on, if(estado_id = 1, DATE '2024-10-31', NULL)) - issue_date - 3)::INTEGER
           AS days_late
FROM invoices WHERE days_late > 0"""
