"""Test that runs read the reply log incrementally and send each call only once."""

import hashlib
import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    NOON,
    create_source_df,
    settings_after,
    reply,
    collect_sorted_rows,
    artifact_row,
    voucher,
)
from voucherflow import Warehouse, open_tables
from voucherflow.plans.workers import submit_direct_invoices
from voucherflow.sources.increments import read_increment


def voucher_reply(response_id: int, voucher_id: int, **overrides) -> dict:
    return reply(response_id, ruta_xml=voucher(voucher_id)["ruta_xml"], **overrides)


def voucher_artifacts(*voucher_ids: int) -> list[dict]:
    return [
        artifact_row(voucher(id)["ruta_xml"], b"file %d" % id) for id in voucher_ids
    ]


def corrupt_data_pages(path: Path) -> None:
    """Make a Parquet file's rows unreadable while preserving its size, timestamps and footer."""
    file_stat = path.stat()
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(content[-footer_size:].rjust(len(content), b"\xff"))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_incremental_read_picks_up_new_appended_and_late_rows(spark, source, output):
    warehouse = Warehouse(spark, source(responses=[reply(1), reply(5)]), output)
    first_file = Path(
        warehouse.latest().source.removeprefix("file:"), "responses.parquet"
    )
    first_file = next(first_file.iterdir())

    def read_new_ids(publish: bool = True) -> list[int]:
        increment_df, checkpoint = read_increment(
            warehouse.latest(), "responses", "response_id", "test"
        )
        if checkpoint and publish:
            warehouse.run(
                f"run-{warehouse.latest().version}", lambda tables: checkpoint
            )
        return [id for (id,) in collect_sorted_rows(increment_df, "response_id")]

    def overwrite_first_file(*ids: int) -> None:
        pq.write_table(
            create_source_df(spark, "responses", map(reply, ids)).toArrow(), first_file
        )

    assert (read_new_ids(publish=False), read_new_ids(), read_new_ids()) == (
        [1, 5],
        [1, 5],
        [],
    )
    overwrite_first_file(1, 5, 6)
    source(responses=[])
    assert read_new_ids() == [6]
    source(responses=[reply(2), reply(7)])
    assert read_new_ids() == [2, 7]
    overwrite_first_file(1, 3, 5, 6)
    assert (read_new_ids(), read_new_ids()) == ([1, 3, 5, 6], [])


def test_second_run_uses_earlier_replies_without_rereading_source_files(
    spark, source, output
):
    early_failure = voucher_reply(4, 3, success=False)
    folder = source(
        vouchers=map(voucher, (1, 2)),
        artifacts=voucher_artifacts(1, 2, 3),
        responses=[
            voucher_reply(3, 1),
            early_failure,
            voucher_reply(5, 1, success=None),
        ],
    )
    first_run_df = submit_direct_invoices(spark, folder, output)
    assert collect_sorted_rows(first_run_df, "id", "estado_id") == [(1, 3), (2, 1)]

    corrupt_data_pages(Path(folder, "responses.parquet", "part-000.parquet"))
    stale_reply = voucher_reply(6, 3, received_at=NOON - timedelta(days=1))
    source(vouchers=[voucher(3)], responses=[voucher_reply(1, 2), stale_reply])
    second_run_df = submit_direct_invoices(spark, folder, output, settings_after(1))
    assert collect_sorted_rows(second_run_df, "id", "estado_id") == [(2, 3), (3, 4)]
    assert collect_sorted_rows(
        open_tables(spark, output)["unreadable_replies"], "response_id"
    ) == [(5,)]
