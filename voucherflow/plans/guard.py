"""Apply the update feed with per-write validation, a journal and a consistency check."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.operators import guard
from voucherflow.operators.joins import anti_join, skew_join
from voucherflow.plans.outputs import add_run_timestamp
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.increments import read_increment
from voucherflow.sources.scratch import stage
from voucherflow.sources.tables import Tables
from voucherflow.sources.tally import check_no_rows
from voucherflow.sources.warehouse import Changes, Warehouse

_VERDICT = ("seq", "id", "outcome", "changed_columns", "state_before")


def guard_writes(
    tables: Tables, settings: Settings, release: Collection[int] = ()
) -> Changes:
    """Validate the writes that earlier runs have not processed, and apply the valid ones."""
    feed, watermark_changes = read_increment(tables, "voucher_updates", "seq", "guard")
    if "judged_writes" in tables:
        feed = stage(anti_join(feed, tables.near("judged_writes", feed), ["seq"]))
    blocked = tables.near("stopped_vouchers", feed)
    removals = {}
    if blocked is not None and release:
        is_released = F.col("id").isin(*release)
        blocked = blocked.filter(~is_released)
        removals = {"stopped_vouchers": tables["stopped_vouchers"].filter(is_released)}
    validated = stage(
        guard.validate_writes(tables.near("vouchers", feed), feed, blocked)
    )

    def check_ledger_matches_journal(updated_tables: Tables) -> None:
        journal = updated_tables.written("write_journal")
        ids = (
            updated_tables.written("vouchers").select("id").union(journal.select("id"))
        )
        before = tables.near("vouchers", ids)
        after = updated_tables.near("vouchers", ids)
        check_no_rows(
            "ledger and journal disagree",
            guard.find_unjournaled_changes(before, after, journal),
        )

    rejected = validated.filter(~F.col("outcome").isin(guard.APPLIED, guard.UNCHANGED))
    quarantined = rejected.selectExpr(
        *tables["voucher_updates"].columns, "outcome AS reason"
    )
    results = validated.withColumn("state_before", F.col("old.estado_id"))
    newly_blocked = validated.filter(F.col("outcome") == guard.FORBIDDEN).select(
        "id", "seq"
    )
    return (watermark_changes or Changes()) + Changes(
        append={
            "judged_writes": results.select(*_VERDICT),
            "write_journal": add_run_timestamp(
                guard.build_journal(validated), settings
            ),
            "quarantined_writes": add_run_timestamp(quarantined, settings),
        },
        upsert={
            "vouchers": guard.revised_vouchers(validated),
            "stopped_vouchers": newly_blocked,
        },
        remove=removals,
        checks=[check_ledger_matches_journal],
    )


def guard_ledger_writes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
    release: Collection[int] = (),
) -> DataFrame:
    """Apply the update feed, blocking each voucher at its first forbidden state transition.

    A transition is allowed if the lifecycle defines it or it retries a voucher in error. Later
    writes to a blocked voucher are held, across feeds, until its id is passed in ``release``.
    Applied writes go to write_journal; unmatched, forbidden and held ones to quarantined_writes.
    Nothing is published unless the updated ledger is consistent with the journal.

    Returns every write validated so far, with its outcome, the columns it changed, the previous
    state, and its voucher's published state and message.
    """
    job = partial(guard_writes, settings=settings, release=release)
    published = Warehouse(spark, source, output).run(
        settings.run_id("guard_writes"), job
    )
    results = published["judged_writes"]
    vouchers = published["vouchers"].join(
        results.select("id").distinct(), "id", "left_semi"
    )
    return skew_join(results, vouchers, ["id"], "left").selectExpr(
        *_VERDICT,
        f"if(outcome IN {guard.UNMATCHED}, NULL, estado_id) AS published_state",
        f"if(outcome IN {guard.UNMATCHED}, NULL, mensaje_error) AS published_message",
    )
