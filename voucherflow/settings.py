"""Run configuration."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta, timezone

LIMA_TZ = timezone(timedelta(hours=-5))


@dataclass(frozen=True)
class Settings:
    """Configuration for a job run.

    Attributes:
        run_at: Logical timestamp of the run. Jobs never read the system clock, and a job that has
            already completed for this timestamp is skipped.
        ose_cutoff: Vouchers issued before this Lima time are not sent to the intermediary.
        ose_cap: Maximum number of vouchers sent to the intermediary per issuer per run.
        first_summary_no: Sequence number of an issuer's first summary on a run date.
        lines_per_part: Maximum number of document lines per row in the store or the outbox.
        first_intake_id: Lowest voucher id that intake can assign. If the source also adds
            vouchers, set it above any id the source may use, to avoid collisions.
        files_per_batch: Maximum input files per micro-batch; None reads all available files.
        state_seconds: TTL of a key in Spark's streaming state. It does not affect results:
            records that arrive after expiry are checked against the warehouse.
    """

    run_at: datetime
    ose_cutoff: datetime = datetime(2024, 10, 2)
    ose_cap: int = 80
    first_summary_no: int = 30
    lines_per_part: int = 1000
    first_intake_id: int = 1
    files_per_batch: int | None = None
    state_seconds: float = 3600.0

    def __post_init__(self) -> None:
        if self.run_at.tzinfo is None:
            raise ValueError("run_at is an instant and needs a time zone")
        if self.ose_cutoff.tzinfo is not None:
            raise ValueError(
                "ose_cutoff is Lima wall-clock time and takes no time zone"
            )
        if self.ose_cap < 1 or self.lines_per_part < 1:
            raise ValueError("ose_cap and lines_per_part must be at least 1")
        if self.state_seconds < 0.001:
            raise ValueError("state_seconds must be at least a millisecond")

    @property
    def run_date(self) -> date:
        """The date in Lima at the time of the run."""
        return self.run_at.astimezone(LIMA_TZ).date()

    def run_id(self, job: str) -> str:
        """Return the id that the warehouse uses to track this run of a job."""
        return f"{job}-{self.run_at.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"


# The nightly run that closes October 2024, at 23:50 Lima time. Entry points default to it so that
# calls without settings are reproducible; scheduled runs pass their own timestamp.
OCTOBER_CLOSE = Settings(run_at=datetime(2024, 11, 1, 4, 50, tzinfo=UTC))
