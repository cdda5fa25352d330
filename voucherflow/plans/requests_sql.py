"""DuckDB reference queries for the request reports."""

from voucherflow.plans.shared_sql import (
    NAMED_REQUESTS,
    PAYLOAD_FIELDS,
    PAYLOAD_PAIRS,
    PAYLOAD_TEXTS,
    parse_money_sql,
    total,
)

ROUTE_REQUESTS = f"""
WITH {NAMED_REQUESTS},
routed AS (
    SELECT *, CASE WHEN method = 'POST' AND channel IN ('direct', 'ose') THEN (CASE endpoint
        WHEN 'issue' THEN
            ['invoice', 'receipt', 'credit_note', if(channel = 'ose', 'debit_note', NULL)]
        WHEN 'credit_sale' THEN ['credit_invoice', if(channel = 'direct', 'receipt', NULL)]
        WHEN 'void' THEN ['void_invoice', 'void_receipt']
        WHEN 'void_portal' THEN ['void_invoice', NULL, 'void_receipt']
        END)[type_code] END AS doc_kind
    FROM named
)
SELECT request_id,
       CASE WHEN method <> 'POST' THEN 'wrong_method' WHEN name_ruc IS NULL THEN 'bad_name'
            WHEN doc_kind IS NULL THEN 'unsupported_type' END AS reject_reason,
       doc_kind,
       coalesce(doc_kind NOT LIKE 'void%' AND (doc_kind <> 'credit_invoice' OR channel = 'ose'),
                false) AS wants_pdf,
       CASE WHEN method <> 'POST' THEN 'ERROR METODO DE ENVIO INCORRECTO'
            WHEN doc_kind LIKE 'void%' THEN if(channel = 'direct', 'Por Anular', 'Anulado OSE')
            WHEN doc_kind IS NOT NULL
                THEN if(channel = 'direct', 'Proceso-Aceptado', 'Procesando OSE') END AS ack
FROM routed"""

CHECK_REQUEST_ISSUERS = f"""
WITH {NAMED_REQUESTS}
SELECT request_id, id AS empresa_id, razon_social, name_ruc, CASE
    WHEN id IS NULL THEN 'unknown_issuer'
    WHEN name_ruc IS NULL THEN 'bad_name'
    WHEN name_ruc NOT IN (SELECT ruc FROM issuers) THEN 'unknown_name_issuer'
    WHEN name_ruc <> ruc THEN 'other_issuer'
    WHEN channel = 'ose' AND tipo_empresa_id = 1 OR channel = 'direct' AND tipo_empresa_id = 2
        THEN 'ok'
    ELSE 'other_channel' END AS status
FROM named LEFT JOIN issuers USING (ruc)"""

PARSE_REQUEST_NAMES = f"""
WITH {NAMED_REQUESTS}
SELECT request_id,
       CASE WHEN nombre IS NULL OR nombre = '' THEN 'missing'
            WHEN NOT ends_with(nombre, '.txt') THEN 'bad_extension'
            WHEN name_ruc IS NULL THEN 'bad_shape' ELSE 'ok' END AS status,
       if(status = 'ok', nombre[:-5], NULL) AS stem, name_ruc, type_code, serie, correlativo
FROM named"""

NORMALIZE_PAYLOADS = f"WITH {PAYLOAD_TEXTS} SELECT * FROM texts"

PARSE_PAYLOAD_PAIRS = f"WITH {PAYLOAD_PAIRS} SELECT * FROM pairs"

STAGE_PAYLOAD_JSON = f"""
WITH {NAMED_REQUESTS}, {PAYLOAD_PAIRS},
staged AS (
    SELECT request_id,
           concat(ruc, if(endpoint LIKE 'void%', '/anulaciones/', '/'), nombre[:-5], '.json') path
    FROM named SEMI JOIN issuers USING (ruc) WHERE method = 'POST' AND name_ruc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at, request_id) = 1
)
SELECT path, pair_key AS field_key, pair_value AS field_value, request_id
FROM staged JOIN pairs USING (request_id) WHERE is_last"""

CONFLICTING_RESENDS = f"""
WITH {NAMED_REQUESTS}
SELECT ruc, type_code, serie, correlativo, count(*) AS n_requests,
       first(request_id ORDER BY received_at, request_id) AS first_request_id,
       min(received_at) AS first_at, max(received_at) AS last_at,
       count(DISTINCT concat(hex(texto), hex(texto_2))) AS n_payloads
FROM named
WHERE method = 'POST' AND endpoint IN ('issue', 'credit_sale')
  AND ruc IS NOT NULL AND name_ruc IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

_NOTE_CHAIN_CTES = f"""RECURSIVE {NAMED_REQUESTS}, {PAYLOAD_FIELDS},
notes AS (
    SELECT request_id, id AS empresa_id, type_code, serie, correlativo, total,
           regexp_extract(referencia, '^([0-9]{{1,2}})-([A-Za-z0-9]+)-([0-9]{{1,18}})$',
                          ['t', 's', 'n']) AS amends
    FROM named JOIN issuers USING (ruc) LEFT JOIN fields USING (request_id)
    WHERE method = 'POST' AND endpoint = 'issue' AND type_code IN (3, 4)
    QUALIFY row_number() OVER (
        PARTITION BY ruc, type_code, serie, correlativo ORDER BY received_at, request_id) = 1
),
pointers AS (
    SELECT n.request_id, other.request_id AS next_id, min(v.id) AS voucher_id
    FROM notes n
    LEFT JOIN notes other ON other.empresa_id = n.empresa_id AND other.serie = n.amends.s
        AND other.type_code = try_cast(n.amends.t AS INTEGER)
        AND other.correlativo = try_cast(n.amends.n AS BIGINT)
    LEFT JOIN vouchers v ON v.empresa_id = n.empresa_id AND v.serie = n.amends.s
        AND v.tipo = [1, 3, 7, 8][try_cast(n.amends.t AS INTEGER)]
        AND v.correlativo = try_cast(n.amends.n AS BIGINT)
    GROUP BY ALL
),
ended(request_id, root_id, depth) AS (
    SELECT request_id, voucher_id, 1 FROM pointers WHERE next_id IS NULL
    UNION ALL
    SELECT p.request_id, root_id, depth + 1 FROM pointers p JOIN ended e ON p.next_id = e.request_id
)"""

RESOLVE_NOTE_CHAINS = f"""
WITH {_NOTE_CHAIN_CTES}
SELECT request_id,
       CASE WHEN e.depth IS NULL THEN 'circular' WHEN root_id IS NULL THEN 'dangling'
            ELSE 'resolved' END AS status,
       root_id, if(root_id IS NULL, NULL, e.depth) AS depth
FROM notes LEFT JOIN ended e USING (request_id)"""

OVER_CREDITED_VOUCHERS = f"""
WITH {_NOTE_CHAIN_CTES}
SELECT v.id, v.empresa_id, v.total AS voucher_total, count(*) AS n_notes,
       {total("if(type_code = 3, n.total, 0)")} AS credit_total,
       {total("if(type_code = 4, n.total, 0)")} AS debit_total,
       (credit_total - debit_total - v.total)::DECIMAL(28,2) AS excess
FROM (
    SELECT id AS empresa_id, type_code, serie, correlativo, total
    FROM named JOIN issuers USING (ruc) LEFT JOIN fields USING (request_id)
    WHERE method = 'POST' AND endpoint = 'issue'
      AND (channel, type_code) IN (('direct', 3), ('ose', 3), ('ose', 4))
    QUALIFY row_number() OVER (
        PARTITION BY ruc, type_code, serie, correlativo ORDER BY received_at, request_id) = 1
) n
JOIN notes USING (empresa_id, type_code, serie, correlativo) JOIN ended USING (request_id)
JOIN vouchers v ON v.id = root_id
GROUP BY v.id, v.empresa_id, v.total HAVING excess > 0"""

INSTALMENT_SCHEDULE = f"""
WITH {NAMED_REQUESTS}, {PAYLOAD_PAIRS},
sales AS (
    SELECT * FROM named SEMI JOIN issuers USING (ruc)
    WHERE method = 'POST' AND endpoint = 'credit_sale'
      AND channel || type_code IN ('direct1', 'direct2', 'ose1')
    QUALIFY row_number() OVER (
        PARTITION BY ruc, type_code, serie, correlativo ORDER BY received_at, request_id) = 1
),
instalments AS (
    SELECT ruc, request_id, regexp_extract(pair_value, '(?s);(.*)', 1) AS amount,
           try_cast(regexp_extract(pair_value, '^([0-9]{{4}}-[0-9][0-9]-[0-9][0-9])(;|$)', 1)
                    AS DATE) AS due_date
    FROM sales JOIN pairs USING (request_id) WHERE pair_key = 'cuota' AND pair_value IS NOT NULL
)
SELECT ruc, date_trunc('month', due_date)::DATE AS due_month, count(DISTINCT request_id) AS n_sales,
       count(*) AS n_instalments, {total(parse_money_sql("amount"))} AS amount_due
FROM instalments GROUP BY ALL"""
