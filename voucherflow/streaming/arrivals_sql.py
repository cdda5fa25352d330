"""DuckDB SQL equivalents of the ledger ingestion streams' final results."""

from voucherflow.plans.intake_sql import build_decision_ctes
from voucherflow.plans.ledger_sql import LAST_WRITTEN_VALUES
from voucherflow.plans.summaries_sql import BUILD_DAILY_SUMMARIES
from voucherflow.plans.voids_sql import build_accepted_void_ctes

STREAM_ISSUE_INTAKE = f"""
WITH {build_decision_ctes("'issue', 'credit_sale'", order="request_id")}
SELECT request_id, outcome, empresa_id, tipo, serie, correlativo, total FROM decisions"""

STREAM_VOID_INTAKE = f"""
WITH {build_accepted_void_ctes("'void', 'void_portal'", order="request_id")}
SELECT voucher_id, request_id, ruc, void_no FROM numbered"""

# n_summaries is 1 only if all receipts arrive in one micro-batch.
STREAM_DAILY_SUMMARIES = f"""
SELECT ruc, issue_date, 1::BIGINT AS n_summaries, n_receipts, n_lines, total, total_igv
FROM ({BUILD_DAILY_SUMMARIES})"""

STREAM_LEDGER_UPSERTS = f"""
SELECT id, {LAST_WRITTEN_VALUES}, max(seq) AS last_seq
FROM vouchers v JOIN voucher_updates u USING (empresa_id, id) GROUP BY id"""
