"""DuckDB reference queries for the document intake jobs."""

from voucherflow.plans.shared_sql import NAMED_REQUESTS, PAYLOAD_FIELDS


def build_decision_ctes(endpoints: str, order: str = "received_at, request_id") -> str:
    """Build CTEs ending in ``decisions``, which has the outcome of each request to ``endpoints``."""
    return f"""{NAMED_REQUESTS}, {PAYLOAD_FIELDS},
screened AS (
    SELECT n.*, i.id AS empresa_id, [1, 3, 7, 8][type_code] AS tipo, CASE
        WHEN method <> 'POST' THEN 'wrong_method'
        WHEN i.id IS NULL THEN 'unknown_issuer'
        WHEN name_ruc IS NULL THEN 'bad_name'
        WHEN type_code NOT BETWEEN 1 AND CASE channel || '/' || endpoint
            WHEN 'direct/issue' THEN 3 WHEN 'ose/issue' THEN 4
            WHEN 'direct/credit_sale' THEN 2 WHEN 'ose/credit_sale' THEN 1 ELSE 0 END
            THEN 'unsupported_type' END AS rejection
    FROM named n LEFT JOIN issuers i USING (ruc) WHERE endpoint IN ({endpoints})
),
accepted AS (
    SELECT * FROM screened ANTI JOIN vouchers USING (empresa_id, tipo, serie, correlativo)
    WHERE rejection IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY empresa_id, tipo, serie, correlativo ORDER BY {order}) = 1
),
decisions AS (
    SELECT s.request_id,
           coalesce(s.rejection, if(a.request_id IS NULL, 'repeated', 'accepted')) AS outcome,
           CASE a.channel WHEN 'direct' THEN 'Proceso-Aceptado' WHEN 'ose' THEN 'Procesando OSE'
               END AS ack,
           NOT (a.endpoint = 'credit_sale' AND a.channel = 'direct' AND a.tipo = 1) AS wants_pdf,
           a.empresa_id, a.tipo, a.serie, a.correlativo,
           f.* EXCLUDE (request_id, motivo_de_baja, referencia)
    FROM screened s
    LEFT JOIN accepted a ON a.request_id = s.request_id
    LEFT JOIN fields f ON f.request_id = a.request_id
)"""


INTAKE_ISSUE_REQUESTS = f"""
WITH {build_decision_ctes("'issue'")} SELECT * EXCLUDE (wants_pdf) FROM decisions"""

INTAKE_CREDIT_SALES = (
    f"""WITH {build_decision_ctes("'credit_sale'")} SELECT * FROM decisions"""
)
