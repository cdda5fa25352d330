"""DuckDB reference query for a worker cycle, which runs the eight workers in sequence."""

from voucherflow.plans.shared_sql import LEDGER, REPLIES
from voucherflow.plans.workers_sql import WORKER_QUERIES

_COLUMNS = ("estado_id", "mensaje_error", "n_ticket", "ruta_cdr")
_UPDATED_COLUMNS_SQL = ", ".join(
    f"if(w.id IS NULL, v.{name}, w.{name}) AS {name}" for name in _COLUMNS
)

_STEPS = ", ".join(f"""
after_{step + 1} AS MATERIALIZED (
    WITH current AS (SELECT * FROM after_{step})
    SELECT v.* REPLACE ({_UPDATED_COLUMNS_SQL}) FROM current v LEFT JOIN ({worker_query}) w ON w.id = v.id
)""" for step, worker_query in enumerate(WORKER_QUERIES.values()))

RUN_WORKER_CYCLE = f"""
WITH {LEDGER}, {REPLIES},
built AS (
    SELECT id, 5 AS estado_id, '' AS mensaje_error, n_ticket, ruta_cdr FROM ledger v
    WHERE channel = 'direct' AND v.estado_id = 5 AND v.mensaje_error = 'Resumen Aceptado'
    UNION ALL
    SELECT id, 3, mensaje_error, n_ticket, ruta_cdr FROM ledger
    WHERE channel = 'direct' AND estado_id = 1 AND tipo = 3 AND fecha_emision IS NOT NULL
      AND id IN (SELECT comprobante_id FROM amounts)
),
after_0 AS (SELECT * FROM ledger ANTI JOIN built USING (id)), {_STEPS}
SELECT * FROM built
UNION ALL SELECT id, {", ".join(_COLUMNS)} FROM after_{len(WORKER_QUERIES)}
UNION ALL SELECT id, {", ".join(_COLUMNS)} FROM vouchers ANTI JOIN ledger USING (id)"""
