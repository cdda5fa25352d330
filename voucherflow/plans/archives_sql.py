"""DuckDB reference SQL that derives the expected monthly archive contents from source tables."""

from voucherflow.plans.shared_sql import LEDGER

_SAFE_PATH_REGEX = "[0-9]{11}/(anulaciones/)?[A-Za-z0-9][A-Za-z0-9.-]{0,199}"


def _file_status_sql(kind: str) -> str:
    return f"""CASE
        WHEN coalesce(ruta_{kind}, '') = '' THEN 'none'
        WHEN NOT (starts_with(ruta_{kind}, ruc || '/') AND contains(ruta_{kind}, '.')
            AND regexp_full_match(ruta_{kind}, '{_SAFE_PATH_REGEX}')) THEN 'refused'
        WHEN octet_length({kind}.content) > 0 THEN 'packed' ELSE 'missing' END AS {kind}_status,
    if({kind}_status = 'packed', sha256({kind}.content), NULL) AS {kind}_sha256"""


EXPORT_MONTHLY_ARCHIVES = f"""
WITH {LEDGER}
SELECT id, ruc, date_trunc('month', fecha_emision)::DATE AS issue_month, tipo, serie, correlativo,
    fecha_emision, documento_cliente, total, estado_id, {_file_status_sql("xml")}, {_file_status_sql("cdr")}
FROM ledger LEFT JOIN artifacts xml ON xml.path = ruta_xml
LEFT JOIN artifacts cdr ON cdr.path = ruta_cdr
WHERE fecha_emision IS NOT NULL"""
