"""DuckDB reference queries for the queue reports."""

from voucherflow.plans.shared_sql import LEDGER, total

_QUEUED = f"""{LEDGER},
queued AS (
    SELECT q.queue, l.*,
           q.queue <> 'ose_submit' OR fecha_emision >= TIMESTAMP '2024-10-02' AS after_cutoff
    FROM ledger l JOIN (VALUES
        ('direct_invoices', 'direct', 1, 1, NULL),
        ('summary_build', 'direct', 1, 3, NULL),
        ('summary_poll', 'direct', 3, NULL, 'Resumen_Enviado'),
        ('void_build', 'direct', 5, NULL, 'Resumen Aceptado'),
        ('direct_void_submit', 'direct', 5, NULL, NULL),
        ('direct_void_poll', 'direct', 6, NULL, 'Anulando'),
        ('ose_submit', 'ose', 1, NULL, NULL),
        ('ose_void_submit', 'ose', 5, NULL, NULL),
        ('ose_void_poll', 'ose', 6, NULL, 'Anulando')
    ) q(queue, channel, estado_id, tipo, message) USING (channel, estado_id)
    WHERE (q.tipo IS NULL OR q.tipo = l.tipo) AND (message IS NULL OR message = mensaje_error)
)"""

WORK_QUEUES = f"""
WITH {_QUEUED}
SELECT queue, id, empresa_id, ruc, ruta_xml, n_ticket FROM queued WHERE after_cutoff"""

ISSUERS_WITH_WORK = f"""
WITH {_QUEUED} SELECT queue, empresa_id, ruc, count(*) AS n_vouchers FROM queued GROUP BY ALL"""

DISPATCH_ORDER = f"""
WITH {_QUEUED}
SELECT *, row_number() OVER (PARTITION BY queue ORDER BY issuer_rank, issuer_seq) AS queue_seq
FROM (
    SELECT id, queue, empresa_id,
           dense_rank() OVER (PARTITION BY queue
               ORDER BY if(queue = 'summary_build', -empresa_id, empresa_id)) AS issuer_rank,
           row_number() OVER (PARTITION BY queue, empresa_id ORDER BY
               if(queue = 'summary_build', fecha_emision::DATE, NULL) NULLS FIRST,
               if(queue = 'summary_poll', n_ticket, NULL) NULLS FIRST, id) AS issuer_seq
    FROM queued WHERE queue IN ('direct_invoices', 'summary_build', 'summary_poll')
)"""

BACKLOG_AGEING = f"""
WITH {_QUEUED}
SELECT queue, empresa_id, count(*) AS n_vouchers, count(*) FILTER (age < 2) AS n_fresh,
       count(*) FILTER (age >= 2 AND age < 8) AS n_week, count(*) FILTER (age >= 8) AS n_older,
       count(*) - count(age) AS n_undated, min(since) AS oldest, {total("total")} AS total
FROM (
    SELECT *, if(estado_id >= 5, fecha_anulacion, fecha_emision) AS since,
           DATE '2024-10-31' - since::DATE AS age
    FROM queued WHERE after_cutoff
)
GROUP BY ALL"""

NEXT_OSE_BATCH = f"""
WITH {_QUEUED}
SELECT id, empresa_id, ruc, (rank() OVER (PARTITION BY empresa_id ORDER BY id))::INTEGER AS place,
       ruta_xml, greatest(count(*) OVER (PARTITION BY empresa_id) - 80, 0) AS n_left_waiting
FROM queued WHERE queue = 'ose_submit' AND after_cutoff QUALIFY place <= 80"""
