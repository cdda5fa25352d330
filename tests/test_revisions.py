"""Tests for diffs between ledger versions and the incremental tax total refresh that uses them."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    DIRECT_RUC,
    amount,
    create_source_df,
    issuer,
    settings_after,
    collect_sorted_rows,
    voucher,
    write,
)
from tests.comparison import assert_same_table
from tests.event_log import labelled, get_task_metrics
from voucherflow import Changes, Warehouse, open_tables
from voucherflow.plans.ledger import apply_voucher_updates, bucket_ledger
from voucherflow.plans.reports import monthly_tax_totals
from voucherflow.plans.revisions import (
    ledger_changes,
    refresh_tax_totals,
    restate_tax_months,
)
from voucherflow.sources.partitions import SHARDS_OPTION

SEPTEMBER = date(2024, 9, 1)
OCTOBER = date(2024, 10, 1)
TOTALS_COLUMNS = ("issue_month", "n_vouchers", "net_total", "total_igv")


def refresh_and_verify_totals(
    spark, source_dir: str, output: str, minutes: int
) -> list[tuple]:
    """Refresh the tax totals, assert that they match a full recompute and return the rows."""
    totals_df = refresh_tax_totals(spark, source_dir, output, settings_after(minutes))
    assert_same_table(totals_df.toArrow(), monthly_tax_totals(spark, output).toArrow())
    return collect_sorted_rows(totals_df, *TOTALS_COLUMNS)


def test_ledger_changes_returns_per_run_and_net_changes(spark, source, output):
    updates = [
        write(1, 1, estado_id=3),
        write(2, 2, mensaje_error=""),
        write(3, 3, estado_id=1),
    ]
    source_dir = source(vouchers=map(voucher, range(1, 5)), voucher_updates=updates)
    apply_voucher_updates(spark, source_dir, output)
    source(
        vouchers=[{"id": 9, "empresa_id": 1}],
        voucher_updates=[write(4, 1, estado_id=1)],
    )
    apply_voucher_updates(spark, source_dir, output, settings_after(1))

    def collect_changes(**version_range: int) -> list[tuple]:
        changes_df = ledger_changes(spark, output, **version_range)
        return collect_sorted_rows(
            changes_df,
            "id",
            "change",
            "changed_columns",
            "old.estado_id",
            "new.estado_id",
        )

    assert collect_changes() == [
        (1, "changed", ["estado_id"], 3, 1),
        (9, "added", ["empresa_id", "id"], None, None),
    ]
    assert collect_changes(since=0) == [(2, "changed", ["mensaje_error"], 1, 1)]
    assert collect_changes(since=2) == []
    with pytest.raises(ValueError, match="its last is 2"):
        collect_changes(until=3)


def test_update_feed_restates_issue_months_of_updated_vouchers(spark, source, output):
    september_fields = {"fecha_emision": datetime(2024, 9, 30, 23, 59)}
    source_dir = source(
        vouchers=[
            voucher(1, estado_id=3, **september_fields),
            voucher(2, tipo=7, total=Decimal(59)),
            voucher(3, estado_id=3),
            voucher(4, fecha_emision=None),
            voucher(5, estado_id=3, fecha_emision=datetime(2024, 8, 1)),
        ],
        amounts=[amount(1), amount(1), amount(2, total_igv=Decimal(9))],
        voucher_updates=[
            write(1, 1, estado_id=5),
            *[write(2, 2, estado_id=3)] * 2,
            write(3, 4, estado_id=3),
            write(4, 5, mensaje_error="Aceptado"),
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            restate_tax_months(spark, source_dir, output), "ruc", *TOTALS_COLUMNS
        ) == [
            (DIRECT_RUC, SEPTEMBER, -1, -118, -36),
            (DIRECT_RUC, OCTOBER, 1, -59, -9),
        ]
    totals_df = open_tables(spark, output)["tax_totals"]
    assert collect_sorted_rows(totals_df, *TOTALS_COLUMNS) == [
        (date(2024, 8, 1), 1, 118, 0),
        (OCTOBER, 2, 59, -9),
    ]


def test_totals_include_late_arriving_vouchers_amounts_and_issuers(
    spark, source, output
):
    source_dir = source(
        vouchers=[voucher(1, estado_id=3), voucher(2, estado_id=3, empresa_id=7)]
    )
    assert refresh_and_verify_totals(spark, source_dir, output, 0) == [
        (OCTOBER, 1, 118, 0)
    ]
    source(
        vouchers=[voucher(3, estado_id=3, total=None)],
        amounts=[amount(1)],
        issuers=[issuer(7, "20000000007", None)],
    )
    assert refresh_and_verify_totals(spark, source_dir, output, 1) == [
        (OCTOBER, 1, 118, 0),
        (OCTOBER, 2, 118, 18),
    ]
    from_warehouse_df = refresh_tax_totals(spark, output, settings=settings_after(2))
    assert collect_sorted_rows(from_warehouse_df, *TOTALS_COLUMNS) == [
        (OCTOBER, 1, 118, 0),
        (OCTOBER, 2, 118, 18),
    ]


def test_single_change_scans_one_partition_without_shuffling_vouchers(
    spark, source, output, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", SHARDS_OPTION: "16"})
    ids = range(8_000)
    source_dir = source(
        vouchers=[voucher(id, estado_id=3) for id in ids], amounts=map(amount, ids)
    )
    refresh_tax_totals(spark, source_dir, output)
    voided_df = create_source_df(spark, "vouchers", [voucher(7, estado_id=5)])
    Warehouse(spark, source_dir, output).run(
        "void", lambda _: Changes(upsert={"vouchers": voided_df})
    )

    with labelled(spark, "one revised voucher"):
        assert [row.id for row in ledger_changes(spark, output).collect()] == [7]
        totals_df = refresh_tax_totals(spark, source_dir, output, settings_after(1))
    assert collect_sorted_rows(totals_df, "n_vouchers") == [(7_999,)]
    tasks = get_task_metrics(spark)["one revised voucher"]
    # Expect reads of 1 of 16 partitions: old and new vouchers twice each, plus their amounts.
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks) < 7 * len(ids) / 16
    )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 50
    )

    configure({SHARDS_OPTION: "2"})
    bucket_ledger(spark, source_dir, output)
    assert refresh_and_verify_totals(spark, source_dir, output, 2) == [
        (OCTOBER, 7_999, 7_999 * 118, 7_999 * 18)
    ]
    assert open_tables(spark, output).written("tax_restatements").isEmpty()
