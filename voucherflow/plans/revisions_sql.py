"""DuckDB reference queries that fully recompute the materialized and restated tax totals."""

from voucherflow.plans.ledger_sql import APPLY_VOUCHER_UPDATES
from voucherflow.plans.reports_sql import MONTHLY_TAX_TOTALS
from voucherflow.plans.shared_sql import LEDGER, total

REFRESH_TAX_TOTALS = MONTHLY_TAX_TOTALS

_TAX_MEASURES = {
    "invoice_total": "if(tipo = 1, total, 0)",
    "receipt_total": "if(tipo = 3, total, 0)",
    "credit_total": "if(tipo = 7, total, 0)",
    "debit_total": "if(tipo = 8, total, 0)",
    "net_total": "sign * total",
} | {
    name: f"sign * (SELECT sum({name}) FROM amounts WHERE comprobante_id = id)"
    for name in ("total_gravada", "total_exonerada", "total_inafecta", "total_igv")
}

RESTATE_TAX_MONTHS = f"""
WITH {LEDGER},
moved AS (
    SELECT v.*, if(tipo = 7, -1, 1) AS sign,
           if(updated.estado_id = 3, 1, 0) - if(v.estado_id = 3, 1, 0) AS gain
    FROM ledger v JOIN ({APPLY_VOUCHER_UPDATES}) updated USING (id)
    WHERE tipo IN (1, 3, 7, 8) AND fecha_emision IS NOT NULL
),
months AS (
    SELECT ruc, date_trunc('month', fecha_emision)::DATE AS issue_month,
           sum(gain)::BIGINT AS n_vouchers,
           {", ".join(f"{total(f'gain * {expr}')} AS {name}" for name, expr in _TAX_MEASURES.items())}
    FROM moved GROUP BY ruc, issue_month
)
SELECT * FROM months WHERE n_vouchers != 0 OR {" OR ".join(f"{name} != 0" for name in _TAX_MEASURES)}"""
