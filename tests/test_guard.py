import pytest
from pyspark.sql import functions as F

from tests.builders import settings_after, collect_sorted_rows, voucher, write
from voucherflow import FailedCheck, open_tables
from voucherflow.operators import guard
from voucherflow.plans.guard import guard_ledger_writes


def test_validates_each_write_against_state_after_applied_writes(
    spark, source, output, many_partitions
):
    updates = [
        write(1, 1, estado_id=4, mensaje_error="down"),
        write(2, 1, estado_id=1, mensaje_error=""),
        write(3, 1, estado_id=1, mensaje_error=""),
        write(4, 1, estado_id=6, mensaje_error="jump"),
        write(5, 1, estado_id=4),
        write(6, 2, estado_id=1),
        write(7, 3, n_ticket="T", empresa_id=9),
        write(8, 9, estado_id=3),
    ]
    ledger = [voucher(1), voucher(2, estado_id=None), voucher(3)]
    outcomes_df = guard_ledger_writes(
        spark, source(vouchers=ledger, voucher_updates=updates[::-1] * 2), output
    )
    changed_columns = ["estado_id", "mensaje_error"]
    assert collect_sorted_rows(outcomes_df, *outcomes_df.columns) == [
        (1, 1, "applied", changed_columns, 1, 1, ""),
        (2, 1, "applied", changed_columns, 4, 1, ""),
        (3, 1, "unchanged", [], 1, 1, ""),
        (4, 1, "forbidden", [], 1, 1, ""),
        (5, 1, "held", [], 1, 1, ""),
        (6, 2, "forbidden", [], None, None, None),
        (7, 3, "wrong_issuer", [], None, None, None),
        (8, 9, "no_voucher", [], None, None, None),
    ]
    tables = open_tables(spark, output)
    journal = collect_sorted_rows(
        tables["write_journal"], "seq", "old.mensaje_error", "new.mensaje_error"
    )
    assert journal == [(1, None, "down"), (2, "down", "")]
    assert collect_sorted_rows(tables["quarantined_writes"], "seq") == [
        (seq,) for seq in range(4, 9)
    ]


def test_incremental_updates_are_validated_once_and_rewrite_only_affected_partitions(
    spark, source, output
):
    def run_guard(minutes: int, *updates: dict, **options) -> list[str]:
        outcomes_df = guard_ledger_writes(
            spark,
            source(voucher_updates=updates),
            output,
            settings_after(minutes),
            **options
        )
        return [
            outcome for _, outcome in collect_sorted_rows(outcomes_df, "seq", "outcome")
        ]

    source(vouchers=map(voucher, range(200)))
    assert run_guard(0, write(1, 1, estado_id=6), write(2, 2, estado_id=3)) == [
        "forbidden",
        "applied",
    ]
    folders_before = set(open_tables(spark, output).layouts["vouchers"].folders)
    later_updates = (
        write(2, 2, estado_id=3),
        write(3, 1, estado_id=3),
        write(4, 2, estado_id=5),
    )
    assert run_guard(1, *later_updates)[1:] == ["applied", "held", "applied"]
    assert (
        len(
            folders_before - set(open_tables(spark, output).layouts["vouchers"].folders)
        )
        == 1
    )
    assert run_guard(2, write(5, 1, estado_id=3), release=[1])[2:] == [
        "held",
        "applied",
        "applied",
    ]
    assert open_tables(spark, output)["stopped_vouchers"].isEmpty()
    assert guard_ledger_writes(spark, source(), output, settings_after(3)).count() == 5


def test_ledger_journal_mismatch_blocks_publish(spark, source, output, monkeypatch):
    def corrupt_revised_vouchers(outcomes_df, original_fn=guard.revised_vouchers):
        return original_fn(outcomes_df).withColumn("n_ticket", F.lit("stray"))

    monkeypatch.setattr(guard, "revised_vouchers", corrupt_revised_vouchers)
    folder = source(vouchers=[voucher(1)], voucher_updates=[write(1, 1, estado_id=3)])
    with pytest.raises(FailedCheck, match="ledger and journal disagree"):
        guard_ledger_writes(spark, folder, output)
    assert open_tables(spark, output).version == 0
