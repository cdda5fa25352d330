"""Control totals collected on write, used to reject runs that drop or duplicate vouchers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class FailedCheck(RuntimeError):
    """Raised when a run's output fails validation. None of the output is published."""


class Tally(NamedTuple):
    """Control totals: the voucher count and an order-independent checksum of the voucher ids."""

    n_vouchers: int = 0
    checksum: int = 0

    def plus(self, other: "Tally") -> "Tally":
        return Tally(self.n_vouchers + other.n_vouchers, self.checksum ^ other.checksum)


def observe_control_totals(
    vouchers_df: DataFrame,
) -> tuple[DataFrame, Callable[[], Tally]]:
    """Return the observed DataFrame and a function that gets its control totals after the write.

    Apply this after the last shuffle: Spark counts each task in the final stage only once, even
    if it is retried.
    """
    observation = Observation()
    return vouchers_df.observe(
        observation, *_control_total_aggregates()
    ), lambda: Tally(**get_observed_metrics(observation))


def get_observed_metrics(observation: Observation) -> dict:
    """Return the metrics, or an empty dict if Spark pruned the observation due to empty input."""
    return observation.get if observation._jo.getRow().size() else {}


def compute_control_totals(vouchers_df: DataFrame) -> Tally:
    """Compute control totals with a separate id scan, for rows that no other action reads."""
    return Tally(*vouchers_df.agg(*_control_total_aggregates()).first())


def check_ledger_totals(expected: Tally, written: Tally) -> None:
    if written != expected:
        raise FailedCheck(
            f"the run would lose, double or invent vouchers: it wrote {written.n_vouchers} in place"
            f" of {expected.n_vouchers}, with other ids"
        )


def check_no_rows(message: str, invalid_df: DataFrame) -> None:
    """Raise FailedCheck with an example row if the DataFrame is not empty."""
    if (example := invalid_df.first()) is not None:
        raise FailedCheck(f"{message}, such as {example.asDict()}")


def _control_total_aggregates() -> list[Column]:
    checksum = F.coalesce(F.bit_xor(F.xxhash64("id")), F.lit(0))
    return [F.count(F.lit(1)).alias("n_vouchers"), checksum.alias("checksum")]
