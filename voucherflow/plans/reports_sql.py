"""DuckDB reference queries for the exact (non-approximate) issuer reports."""

from voucherflow.plans.shared_sql import LEDGER, total


def _net_amount_sql(column: str) -> str:
    return (
        total(f"sign * (SELECT sum({column}) FROM amounts WHERE comprobante_id = id)")
        + f" {column}"
    )


MONTHLY_TAX_TOTALS = f"""
WITH {LEDGER}
SELECT ruc, date_trunc('month', fecha_emision)::DATE AS issue_month, count(*) AS n_vouchers,
       {total("if(tipo = 1, total, 0)")} AS invoice_total,
       {total("if(tipo = 3, total, 0)")} AS receipt_total,
       {total("if(tipo = 7, total, 0)")} AS credit_total,
       {total("if(tipo = 8, total, 0)")} AS debit_total,
       (invoice_total + receipt_total + debit_total - credit_total)::DECIMAL(28,2) AS net_total,
       {_net_amount_sql("total_gravada")}, {_net_amount_sql("total_exonerada")},
       {_net_amount_sql("total_inafecta")}, {_net_amount_sql("total_igv")}
FROM (SELECT *, if(tipo = 7, -1, 1) AS sign FROM ledger)
WHERE estado_id = 3 AND tipo IN (1, 3, 7, 8) AND fecha_emision IS NOT NULL
GROUP BY ruc, issue_month"""

TOP_FAILURE_REASONS = f"""
WITH {LEDGER},
failures AS (
    SELECT ruc, translate(regexp_replace(coalesce(mensaje_error, ''), '^ +| +$', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
           if(regexp_full_match(text, '[0-9]+'), text, regexp_replace(text, '[0-9]+', '#', 'g'))
               AS reason
    FROM ledger WHERE estado_id IN (2, 4)
)
SELECT ruc, (row_number() OVER (PARTITION BY ruc ORDER BY count(*) DESC, reason))::INTEGER AS place,
       reason, count(*) AS n_vouchers, count(*) / sum(count(*)) OVER (PARTITION BY ruc) AS share
FROM failures GROUP BY ruc, reason QUALIFY place <= 3"""

ROLLING_VOID_RATE = """
WITH daily AS (
    SELECT empresa_id, fecha_emision::DATE AS issue_date, count(*) AS n_issued,
           count(*) FILTER (estado_id IN (5, 6)) AS n_voided
    FROM vouchers WHERE tipo IN (1, 3) AND fecha_emision IS NOT NULL GROUP BY ALL
)
SELECT d.*, sum(w.n_issued)::BIGINT AS n_issued_7d, sum(w.n_voided)::BIGINT AS n_voided_7d,
       sum(w.n_voided) / sum(w.n_issued) AS void_rate_7d
FROM daily d JOIN daily w ON w.empresa_id = d.empresa_id
    AND d.issue_date - w.issue_date BETWEEN 0 AND 6
GROUP BY ALL"""
