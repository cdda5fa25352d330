"""Time expressions for Lima local time, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherflow.functions.common import ColumnOrName
from voucherflow.settings import LIMA_TZ

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def to_lima_time(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to Lima local time as a TIMESTAMP_NTZ."""
    epoch = F.expr(
        f"TIMESTAMP_NTZ '{datetime.fromtimestamp(0, LIMA_TZ):%Y-%m-%d %H:%M:%S}'"
    )
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def period_start_micros(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Floor a timestamp to the start of its fixed-length period, in Unix microseconds."""
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, F.lit(period_micros))
