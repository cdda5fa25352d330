"""Test that jobs sharing a warehouse ingest all new source rows and preserve earlier results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    amount,
    settings_after,
    receipt,
    collect_sorted_rows,
    voucher,
    write,
)
from tests.event_log import labelled, get_task_metrics
from voucherflow import Changes, FailedCheck, Warehouse, open_tables
from voucherflow.plans.ledger import compact_warehouse
from voucherflow.plans.nights import run_night
from voucherflow.sources.tally import compute_control_totals
from voucherflow.streaming import arrivals

MINUTES_PER_DAY = 24 * 60
FIRST = date(2024, 10, 31)
SECOND = date(2024, 11, 1)


def test_nightly_run_ingests_new_rows_and_preserves_earlier_results(
    spark, source, output
):
    folder = source(
        vouchers=[receipt(1), receipt(2, estado_id=4), receipt(3)],
        amounts=map(amount, range(1, 6)),
        voucher_updates=[
            write(5, 2, estado_id=1),
            write(6, 3, estado_id=1),
            write(7, 5, estado_id=4),
        ],
    )
    run_night(spark, folder, output)
    assert collect_sorted_rows(
        open_tables(spark, output)["unmatched_writes"], "seq"
    ) == [(7,)]

    late_duplicate = write(5, 2, estado_id=1)
    state_reset = write(1, 3, estado_id=1)
    source(
        vouchers=[receipt(4), receipt(5)], voucher_updates=[late_duplicate, state_reset]
    )
    second_run_df = run_night(spark, folder, output, settings_after(MINUTES_PER_DAY))
    expected = [
        (1, FIRST, 3, 1, FIRST, 30),
        (2, FIRST, 3, 1, FIRST, 30),
        (3, FIRST, 3, 2, SECOND, 30),
        (4, SECOND, 3, 1, SECOND, 30),
        (5, SECOND, 4, 0, None, None),
    ]
    assert collect_sorted_rows(second_run_df, *second_run_df.columns) == expected
    assert (
        collect_sorted_rows(
            run_night(spark, folder, output, settings_after(2 * MINUTES_PER_DAY)),
            *second_run_df.columns
        )
        == expected
    )
    tables = open_tables(spark, output)
    assert (
        tables.version,
        tables["artifact_parts"].select("path").distinct().count(),
    ) == (3, 2)


def test_nightly_run_does_not_shuffle_amounts_of_settled_receipts(
    spark, source, output, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settled = [receipt(id, estado_id=3) for id in range(5000)]
    folder = source(vouchers=settled, amounts=map(amount, range(5000)))
    run_night(spark, folder, output)
    source(voucher_updates=[write(1, 7, estado_id=1)])
    with labelled(spark, "quiet night"):
        result_df = run_night(spark, folder, output, settings_after(MINUTES_PER_DAY))
    assert collect_sorted_rows(result_df.filter("n_summaries = 1"), "id") == [(7,)]
    tasks = get_task_metrics(spark)["quiet night"]
    n_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert n_shuffled < 1.1 * len(settled)


def test_nightly_run_writes_ledger_once_and_skips_old_source_files(
    spark, source, output
):
    settled = [receipt(id, estado_id=3) for id in range(5000)]
    new_ids = range(5000, 5010)
    folder = source(vouchers=settled, amounts=map(amount, new_ids))
    run_night(spark, folder, output)
    source(
        vouchers=map(receipt, new_ids), voucher_updates=[write(1, 5000, estado_id=4)]
    )
    with labelled(spark, "night with arrivals"):
        result_df = run_night(spark, folder, output, settings_after(MINUTES_PER_DAY))
    ingested_rows = collect_sorted_rows(
        result_df.filter(result_df.taken_on == SECOND), "id", "estado_id"
    )
    assert ingested_rows == [(5000, 4), *[(id, 3) for id in new_ids[1:]]]
    tasks = get_task_metrics(spark)["night with arrivals"]
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) < 1.1 * len(
        settled
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 6 * len(
        settled
    )


def test_nightly_run_ingests_dirty_vouchers_and_those_added_by_other_jobs(
    spark, source, output
):
    folder = source(vouchers=[receipt(1)], amounts=map(amount, range(1, 5)))
    run_night(spark, folder, output)
    source(vouchers=[receipt(2)])
    Warehouse(spark, folder, output).run("other", lambda tables: Changes())
    undated_receipt = receipt(4, fecha_emision=None, ruta_xml=None)
    source(
        vouchers=[
            receipt(1),
            receipt(3),
            receipt(3),
            undated_receipt,
            receipt(5, empresa_id=None),
        ]
    )
    result_df = run_night(spark, folder, output, settings_after(MINUTES_PER_DAY))
    expected = [(1, FIRST), *[(id, SECOND) for id in (2, 3, 4, 5)]]
    assert collect_sorted_rows(result_df.distinct(), "id", "taken_on") == expected
    states = collect_sorted_rows(
        open_tables(spark, output)["vouchers"], "id", "estado_id"
    )
    assert states == [(1, 3), (2, 3), (3, 3), (3, 3), (4, 1), (5, 1)]


def test_deferred_new_rows_survive_interruption_without_duplicates(
    spark, source, output
):
    def accept_all(tables) -> Changes:
        return Changes(
            upsert={"vouchers": tables["vouchers"].withColumn("estado_id", F.lit(3))}
        )

    def interrupt(tables):
        raise InterruptedError

    warehouse = Warehouse(spark, source(vouchers=[voucher(1)]), output)
    warehouse.run("first", accept_all)
    source(vouchers=[voucher(2)])
    with pytest.raises(InterruptedError):
        warehouse.run_steps(
            "second", {"a": accept_all, "b": interrupt}, holds_arrivals=True
        )
    source(vouchers=[voucher(2), voucher(3)])
    steps = {"a": interrupt, "b": lambda tables: Changes()}
    resumed_tables = warehouse.run_steps("second", steps, holds_arrivals=True)
    assert collect_sorted_rows(resumed_tables["vouchers"], "id", "estado_id") == [
        (1, 3),
        (2, 3),
        (3, 1),
    ]

    source(vouchers=[voucher(4), voucher(4)])
    with pytest.raises(FailedCheck):
        warehouse.run_steps("third", {"a": accept_all}, holds_arrivals=True)


def test_nightly_run_does_not_reread_ingested_ids(spark, source, output):
    settled = [receipt(id, estado_id=3) for id in range(5000)]
    folder = source(vouchers=settled)
    run_night(spark, folder, output)
    with labelled(spark, "night without news"):
        result_df = run_night(spark, folder, output, settings_after(MINUTES_PER_DAY))
    assert collect_sorted_rows(
        result_df.groupBy("taken_on").count(), "taken_on", "count"
    ) == [(FIRST, 5000)]
    tasks = get_task_metrics(spark)["night without news"]
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 1.5 * len(
        settled
    )


def test_ingested_id_control_totals_match_after_dirty_rows_and_compaction(
    spark, source, output
):
    dirty_rows = [
        voucher(1),
        voucher(1),
        receipt(2, empresa_id=None, fecha_emision=None, ruta_xml=None),
    ]
    folder = source(vouchers=dirty_rows)
    run_night(spark, folder, output)
    compact_warehouse(spark, output, min_folders=1)
    source(vouchers=[voucher(3)])
    result_df = run_night(spark, folder, output, settings_after(MINUTES_PER_DAY))
    assert collect_sorted_rows(result_df.distinct(), "id", "taken_on") == [
        (1, FIRST),
        (2, FIRST),
        (3, SECOND),
    ]
    tables = open_tables(spark, output)
    assert collect_sorted_rows(tables["taken_vouchers"], "id") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert tables.layout("taken_vouchers").tally == list(
        compute_control_totals(tables["vouchers"])
    )
