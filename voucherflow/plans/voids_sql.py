"""DuckDB reference queries for the void jobs."""

from voucherflow.plans.shared_sql import LEDGER, NAMED_REQUESTS, PAYLOAD_FIELDS


def build_accepted_void_ctes(
    endpoints: str, order: str = "received_at, request_id"
) -> str:
    """Build CTEs ending in ``numbered``, which holds the endpoints' accepted void requests."""
    return f"""{NAMED_REQUESTS},
targets AS (
    SELECT * FROM vouchers
    QUALIFY row_number() OVER (PARTITION BY empresa_id, tipo, serie, correlativo ORDER BY id) = 1
),
typed AS (
    SELECT *, CASE WHEN channel NOT IN ('direct', 'ose') THEN NULL WHEN type_code = 1 THEN 1
                   WHEN type_code = if(endpoint = 'void', 2, 3) THEN 3 END AS tipo
    FROM named WHERE endpoint IN ({endpoints})
),
screened AS (
    SELECT n.*, t.id AS voucher_id, CASE
        WHEN method <> 'POST' THEN 'wrong_method'
        WHEN sender.id IS NULL THEN 'unknown_issuer'
        WHEN name_ruc IS NULL THEN 'bad_name'
        WHEN holder.id IS NULL THEN 'unknown_name_issuer'
        WHEN n.tipo IS NULL THEN 'unsupported_type'
        WHEN t.id IS NULL THEN 'no_target'
        WHEN t.estado_id IN (5, 6) THEN 'repeated' END AS rejection
    FROM typed n
    LEFT JOIN issuers sender ON sender.ruc = n.ruc
    LEFT JOIN issuers holder ON holder.ruc = n.name_ruc
    LEFT JOIN targets t ON t.empresa_id = holder.id AND t.tipo = n.tipo AND t.serie = n.serie
        AND t.correlativo = n.correlativo
),
accepted AS (
    SELECT * FROM screened WHERE rejection IS NULL
    QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY {order}) = 1
),
numbered AS (
    SELECT *, coalesce(last_no, 0) + row_number() OVER (PARTITION BY ruc ORDER BY {order}) void_no
    FROM accepted LEFT JOIN void_counters USING (ruc)
)"""


def _build_void_intake_query(endpoint: str) -> str:
    return f"""
WITH {build_accepted_void_ctes(f"'{endpoint}'")}, {PAYLOAD_FIELDS}
SELECT s.request_id,
       coalesce(s.rejection, if(n.request_id IS NULL, 'repeated', 'accepted')) AS outcome,
       n.voucher_id,
       CASE n.channel WHEN 'direct' THEN 'Por Anular' WHEN 'ose' THEN 'Anulado OSE' END AS ack,
       f.motivo_de_baja AS reason, n.void_no
FROM screened s
LEFT JOIN numbered n ON n.request_id = s.request_id
LEFT JOIN fields f ON f.request_id = n.request_id"""


INTAKE_HEADER_VOIDS = _build_void_intake_query("void")

INTAKE_PORTAL_VOIDS = _build_void_intake_query("void_portal")

_PENDING_VOID_CTES = f"""{LEDGER},
waiting AS (
    SELECT * FROM ledger
    WHERE channel = 'direct' AND estado_id = 5 AND mensaje_error = 'Resumen Aceptado'
)"""

BUILD_RECEIPT_VOIDS = f"""
WITH {_PENDING_VOID_CTES}
SELECT id, ruc, serie, correlativo, fecha_emision, fecha_anulacion,
       coalesce(last_no, 0) + row_number() OVER (
           PARTITION BY ruc ORDER BY fecha_anulacion NULLS LAST, id) AS void_no,
       5 AS estado_id, '' AS mensaje_error,
       concat(ruc, '/anulaciones/', ruc, '-RA-20241031-', void_no, '-', id, '.xml') AS ruta_xml
FROM waiting LEFT JOIN void_counters USING (ruc)"""

NUMBER_ALL_VOIDS = f"""
WITH {_PENDING_VOID_CTES}, {build_accepted_void_ctes("'void', 'void_portal'")},
voids AS (
    SELECT 1 AS turn, id AS voucher_id, 'worker' AS source, ruc, fecha_anulacion FROM waiting
    UNION ALL BY NAME
    SELECT 2 AS turn, voucher_id, endpoint AS source, ruc, received_at, request_id FROM accepted
)
SELECT voucher_id, source, request_id, ruc,
       coalesce(last_no, 0) + row_number() OVER (PARTITION BY ruc
           ORDER BY turn, fecha_anulacion NULLS LAST, received_at, request_id, voucher_id) void_no
FROM voids LEFT JOIN void_counters USING (ruc)"""

ADVANCE_VOID_COUNTERS = f"""
WITH {_PENDING_VOID_CTES}
SELECT ruc, coalesce(c.last_no, 0) AS previous_no, coalesce(n, 0) AS n_voids,
       previous_no + n_voids AS last_no
FROM void_counters c FULL JOIN (SELECT ruc, count(*) AS n FROM waiting GROUP BY ruc) USING (ruc)"""

FOREIGN_VOID_REQUESTS = f"""
WITH {build_accepted_void_ctes("'void', 'void_portal'")}
SELECT request_id, received_at, ruc, name_ruc AS holder_ruc, voucher_id, total
FROM screened JOIN vouchers ON id = voucher_id WHERE rejection IS NULL AND ruc <> name_ruc"""
