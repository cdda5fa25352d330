"""DuckDB reference queries for the summary jobs and reports."""

from voucherflow.plans.intake_sql import build_decision_ctes
from voucherflow.plans.shared_sql import LEDGER, WHITE_SPACE, total
from voucherflow.plans.shared_sql import SUMMARY_LINES as _LINES

_PREFIX = "ruc || '/' || ruc || '-RC-20241031-'"
_PATH = f"""{_PREFIX} || coalesce((
    SELECT '0' || arg_max(rest, length(rest)) FROM (
        SELECT path[37:] AS rest FROM (SELECT path FROM artifacts UNION SELECT ruta_xml FROM vouchers)
        WHERE path[:36] = {_PREFIX})
    WHERE ltrim(rest, '0') = summary_no || '.xml' AND length(rest) <= 13
), summary_no || '.xml')"""

BUILD_DAILY_SUMMARIES = f"""
WITH {_LINES}
SELECT ruc, issue_date, summary_no, DATE '2024-10-31' AS run_date,
       count(DISTINCT id) AS n_receipts, count(*) AS n_lines, {total("total")} AS total,
       {total("total_gravada")} AS total_gravada, {total("total_exonerada")} AS total_exonerada,
       {total("total_inafecta")} AS total_inafecta, {total("total_igv")} AS total_igv,
       {_PATH} AS ruta_xml
FROM lines GROUP BY ruc, issue_date, summary_no"""

_ISSUER_PROFILE_SQL = ", ".join(
    rf"""nullif(trim(regexp_replace({name}, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', '',
        'g'), {WHITE_SPACE}), '') AS {name}"""
    for name in (
        "razon_social nombre_comercial ubigeo departamento provincia distrito direccion".split()
    )
)

WRITE_SUMMARY_DOCUMENTS = f"""
SELECT ruc, issue_date, summary_no, run_date, {_ISSUER_PROFILE_SQL},
       '-' AS urbanizacion, '0000' AS cod_local, n_lines, total, total_igv
FROM ({BUILD_DAILY_SUMMARIES}) JOIN issuers USING (ruc)"""

SUMMARIZE_CHOSEN_DAYS = f"""
WITH {_LINES},
chosen AS (
    SELECT DISTINCT id, issue_date,
           (29 + dense_rank() OVER (PARTITION BY ruc ORDER BY issue_date))::INTEGER AS summary_no
    FROM lines WHERE issue_date BETWEEN DATE '2024-09-01' AND DATE '2024-10-01'
)
SELECT id, empresa_id, if(summary_no IS NULL, 1, 3) AS estado_id, summary_no, {_PATH} summary_path
FROM ledger l LEFT JOIN chosen USING (id)
WHERE channel = 'direct' AND tipo = 3 AND l.estado_id = 1"""

INTAKE_TO_SUMMARIES = f"""
WITH {_LINES}, {build_decision_ctes("'issue', 'credit_sale'")},
all_lines AS (
    SELECT ruc, issue_date, total, total_igv, false AS is_new FROM lines
    UNION ALL
    SELECT ruc, fecha_emision::DATE, total, total_igv, true
    FROM decisions JOIN issuers ON id = empresa_id
    WHERE tipo = 3 AND tipo_empresa_id = 2 AND fecha_emision IS NOT NULL
)
SELECT ruc, issue_date,
       (29 + row_number() OVER (PARTITION BY ruc ORDER BY issue_date))::INTEGER AS summary_no,
       count(*) AS n_lines, count(*) FILTER (is_new) AS n_new,
       {total("total")} AS total, {total("total_igv")} AS total_igv
FROM all_lines GROUP BY ruc, issue_date"""

PENDING_SUMMARY_DAYS = f"""
WITH {LEDGER}
SELECT empresa_id, fecha_emision::DATE AS issue_date, count(*) AS n_receipts,
       count(*) FILTER (id NOT IN (SELECT comprobante_id FROM amounts)) AS n_without_amounts
FROM ledger WHERE channel = 'direct' AND tipo = 3 AND estado_id = 1 AND fecha_emision IS NOT NULL
GROUP BY ALL"""

SUMMARY_LINES = f"""
WITH {_LINES}
SELECT ruc, issue_date, summary_no, id AS voucher_id, '03' AS doc_type,
       concat(serie, '-', correlativo) AS serie_nro, '1' AS line_status,
       tipo_documento_cliente, documento_cliente, total, total_gravada, total_exonerada,
       coalesce(total_inafecta, 0) AS total_inafecta, total_igv, 0::DECIMAL(18,2) AS total_isc
FROM lines"""

CONTINUE_SUMMARY_NUMBERS = f"""
WITH {_LINES},
used AS (
    SELECT ruc, max(regexp_extract(path, '([0-9]+)[.]xml$', 1)::INTEGER) AS last_used
    FROM (SELECT path, split_part(path, '/', 1) AS ruc FROM artifacts)
    WHERE regexp_matches(path, '-[0-9]{{1,9}}[.]xml$')
      AND regexp_replace(path, '[0-9]+[.]xml$', '') = concat(ruc, '/', ruc, '-RC-20241031-')
    GROUP BY ruc
)
SELECT *, concat(ruc, '/', ruc, '-RC-20241031-', summary_no, '.xml') AS ruta_xml
FROM (
    SELECT DISTINCT ruc, issue_date, last_used, summary_no - 29 + greatest(last_used, 29) summary_no
    FROM lines LEFT JOIN used USING (ruc)
)"""
