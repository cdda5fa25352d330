"""Validate writes before they are applied to the ledger, to block forbidden state transitions.

Each write is checked against the voucher state produced by the previously applied writes. No
iteration is needed: all writes before a voucher's first forbidden write apply, and none after it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.common import first_matching_label
from voucherflow.operators.joins import flag_key_exists, skew_join
from voucherflow.operators.ordering import with_previous
from voucherflow.sources.schemas import STATE_COLUMNS, VOUCHER_COLUMNS
from voucherflow.sources.scratch import stage

APPLIED = "applied"
UNCHANGED = "unchanged"
FORBIDDEN = "forbidden"
HELD = "held"
NO_VOUCHER, WRONG_ISSUER = UNMATCHED = ("no_voucher", "wrong_issuer")

_IS_ALLOWED = " OR ".join(
    f"old.estado_id = {state} AND estado_id IN {next_states}"
    for state, next_states in [
        *codes.STATE_TRANSITIONS.items(),
        (codes.ERROR, codes.RETRY_STATES),
    ]
)
_IS_FORBIDDEN = f"NOT new.estado_id <=> old.estado_id AND ({_IS_ALLOWED}) IS NOT TRUE"


def validate_writes(
    vouchers: DataFrame, writes: DataFrame, blocked_ids: DataFrame | None
) -> DataFrame:
    """Return each distinct write with its outcome, changed_columns and three struct columns.

    ``voucher`` is the ledger row, ``old`` is the state before the write and ``new`` is the
    requested state. All three are null for an unmatched write. ``blocked_ids`` holds the ids of
    vouchers that had a forbidden write in an earlier feed.
    """
    affected_vouchers = vouchers.join(writes.select("id").distinct(), "id", "left_semi")
    targets = affected_vouchers.select(
        "id", F.struct(*VOUCHER_COLUMNS).alias("voucher")
    )
    if blocked_ids is None:
        targets = targets.withColumn("was_stopped", F.lit(False))
    else:
        targets = flag_key_exists(targets, blocked_ids.select("id"), "was_stopped")
    joined = stage(skew_join(writes.distinct(), targets, ["id"], "left"))
    is_matched = F.expr("empresa_id <=> voucher.empresa_id")
    unmatched = joined.filter(~is_matched).select(
        *writes.columns,
        first_matching_label({NO_VOUCHER: "voucher IS NULL"}, WRONG_ISSUER).alias(
            "outcome"
        ),
    )
    matched = _apply_writes_in_order(joined.filter(is_matched))
    validated = matched.select(*writes.columns, "outcome", "voucher", "old", "new")
    changed_cols = [
        F.expr(
            f"if(outcome = '{APPLIED}' AND NOT old.{name} <=> new.{name}, '{name}', NULL)"
        )
        for name in sorted(STATE_COLUMNS)
    ]
    return validated.unionByName(unmatched, allowMissingColumns=True).withColumn(
        "changed_columns", F.array_compact(F.array(*changed_cols))
    )


def _apply_writes_in_order(writes: DataFrame) -> DataFrame:
    """Evaluate each write assuming all earlier ones applied; hold those after a forbidden one."""
    previous_cols = {name: f"earlier_{name}" for name in STATE_COLUMNS}
    transitions = (
        with_previous(writes, ["id"], ["seq"], previous_cols)
        .withColumn("old", _state_struct("coalesce(earlier_{0}, voucher.{0})"))
        .withColumn("new", _state_struct("coalesce({0}, old.{0})"))
    )
    first_forbidden = F.min_by(F.struct("seq", "old"), "seq").alias("stop")
    first_violations = (
        transitions.filter(_IS_FORBIDDEN).groupBy("id").agg(first_forbidden)
    )
    rejection_rules = {
        HELD: "was_stopped OR seq > stop.seq",
        FORBIDDEN: "seq = stop.seq",
    }
    outcome = first_matching_label(
        rejection_rules | {UNCHANGED: "old = new"}, otherwise=APPLIED
    )
    old_state = F.when(F.col("was_stopped"), _state_struct("voucher.{0}")).otherwise(
        F.expr("if(seq > stop.seq, stop.old, old)")
    )
    return skew_join(transitions, first_violations, ["id"], "left").withColumns(
        {"outcome": outcome, "old": old_state}
    )


def revised_vouchers(judged: DataFrame) -> DataFrame:
    """Return each updated voucher with its state after the latest applied write."""
    latest_write = F.max_by(F.struct("voucher", "new"), "seq").alias("last")
    columns = [
        f"last.{'new' if c in STATE_COLUMNS else 'voucher'}.{c}"
        for c in VOUCHER_COLUMNS
    ]
    return (
        judged.filter(F.col("outcome") == APPLIED)
        .groupBy("id")
        .agg(latest_write)
        .select(*columns)
    )


def build_journal(judged: DataFrame) -> DataFrame:
    """Return the applied writes, each with the old and new state of its voucher."""
    applied = judged.filter(F.col("outcome") == APPLIED)
    return applied.select(
        "seq", "written_at", "empresa_id", "id", "changed_columns", "old", "new"
    )


def find_unjournaled_changes(
    before: DataFrame, after: DataFrame, journal: DataFrame
) -> DataFrame:
    """Return the ids of vouchers whose states in two ledger snapshots do not match the journal."""
    journal_states = journal.groupBy("id").agg(
        F.min_by("old", "seq").alias("told_before"),
        F.max_by("new", "seq").alias("told_after"),
    )
    ledger_states = before.select("id", _state_struct("{0}").alias("before")).join(
        after.select("id", _state_struct("{0}").alias("after")), "id"
    )
    is_consistent = "before = coalesce(told_before, before) AND after = coalesce(told_after, before)"
    return (
        ledger_states.join(journal_states, "id", "full")
        .filter(f"({is_consistent}) IS NOT TRUE")
        .select("id")
    )


def _state_struct(value: str) -> Column:
    """Build a struct of the state columns. ``value`` is a SQL template; {0} is the column name."""
    return F.struct(*[F.expr(value.format(name)).alias(name) for name in STATE_COLUMNS])
