"""Electronic tax documents on Spark: intake, daily summaries, submission, voids and audits."""

from voucherflow.settings import Settings
from voucherflow.sources.changes import Changes
from voucherflow.sources.tally import FailedCheck
from voucherflow.sources.warehouse import Warehouse, open_tables

__all__ = ["Changes", "FailedCheck", "Settings", "Warehouse", "open_tables"]
