"""Test that write and lookup costs scale with the affected partitions, not with table size."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    amount,
    create_source_df,
    settings_after,
    receipt,
    collect_sorted_rows,
    artifact_row,
    voucher,
    write,
)
from tests.event_log import labelled, get_task_metrics
from voucherflow import Changes, Warehouse
from voucherflow.operators.ledger import with_amount_totals
from voucherflow.plans.ledger import bucket_ledger, compact_warehouse
from voucherflow.plans.workers import build_submission_outbox
from voucherflow.sources import changes, partitions

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def shards_by_size(configure):
    configure({partitions.SHARDS_OPTION: ""})


def random_artifacts(voucher_ids: range) -> list[dict]:
    rng = random.Random(voucher_ids.start)
    return [
        artifact_row(voucher(n)["ruta_xml"], rng.randbytes(1_000)) for n in voucher_ids
    ]


def publish_and_diff_partitions(
    warehouse: Warehouse, table: str, **rows_by_operation: list[dict]
) -> tuple[set[str], set[str]]:
    """Publish changes to one table and return the removed and added partition folders."""
    before = warehouse.latest()
    dfs_by_operation = {
        op: {table: create_source_df(warehouse.spark, table, rows)}
        for op, rows in rows_by_operation.items()
    }
    after = warehouse.run(
        f"run-{before.version}", lambda tables: Changes(**dfs_by_operation)
    )
    old_folders = (
        set(before.layouts[table].folders) if table in before.layouts else set()
    )
    return (
        old_folders - set(after.layouts[table].folders),
        set(after.layouts[table].folders) - old_folders,
    )


def total(spark, label: str, metric_group: str, metric: str) -> int:
    return sum(task[metric_group][metric] for task in get_task_metrics(spark)[label])


def test_single_voucher_upsert_rewrites_one_partition_as_one_file(
    spark, source, output
):
    warehouse = Warehouse(spark, source(vouchers=map(voucher, range(1_000))), output)
    _, initial_folders = publish_and_diff_partitions(warehouse, "vouchers", upsert=[])
    assert len(initial_folders) == partitions.MIN_SHARDS
    for state in (3, 5):
        [_], [new_folder] = publish_and_diff_partitions(
            warehouse, "vouchers", upsert=[voucher(7, estado_id=state)]
        )
        assert len(spark.read.parquet(new_folder).inputFiles()) == 1
    state_counts_df = (
        warehouse.latest()["vouchers"].groupBy("estado_id").agg(F.count("*").alias("n"))
    )
    assert collect_sorted_rows(state_counts_df, "estado_id", "n") == [(1, 999), (5, 1)]
    assert publish_and_diff_partitions(warehouse, "vouchers", upsert=[]) == (
        set(),
        set(),
    )


def test_appending_vouchers_does_not_rewrite_older_id_ranges(
    spark, source, output, monkeypatch, configure
):
    monkeypatch.setattr(partitions, "IDS_PER_PARTITION", 10)
    configure({partitions.SHARDS_OPTION: "2"})
    boundary_vouchers = [voucher(id) for id in (-(2**63), -1, 2**63 - 1)]
    warehouse = Warehouse(
        spark, source(vouchers=[*map(voucher, range(50)), *boundary_vouchers]), output
    )
    publish_and_diff_partitions(warehouse, "vouchers", upsert=boundary_vouchers)
    removed, added = publish_and_diff_partitions(
        warehouse, "vouchers", append=[voucher(id) for id in range(50, 70)]
    )
    assert sorted(map(partitions.number_of, removed)) == [4, 5]
    assert sorted(map(partitions.number_of, added)) == [4, 5, 6, 7]
    assert warehouse.latest()["vouchers"].count() == 73


def test_deleting_one_artifact_rewrites_one_partition(spark, source, output, configure):
    configure(NO_BROADCAST_CONF)
    warehouse = Warehouse(
        spark, source(artifacts=random_artifacts(range(10_000))), output
    )
    warehouse_artifacts = random_artifacts(range(10_000, 20_000))
    publish_and_diff_partitions(warehouse, "artifacts", upsert=warehouse_artifacts)
    with labelled(spark, "withdrawal"):
        [_], [new_folder] = publish_and_diff_partitions(
            warehouse, "artifacts", remove=warehouse_artifacts[:1]
        )
    n_rewritten = spark.read.parquet(new_folder).count()
    assert n_rewritten < 1.2 * len(warehouse_artifacts) / partitions.MIN_SHARDS
    n_shuffled = total(
        spark, "withdrawal", "Shuffle Write Metrics", "Shuffle Records Written"
    )
    assert n_shuffled < 2.1 * n_rewritten
    assert warehouse.latest()["artifacts"].count() == 19_999


def test_full_folder_is_rewritten_only_when_its_rows_change(
    spark, source, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(changes, "FULL_FOLDER_BYTES", 20_000)
    configure({partitions.SHARDS_OPTION: "1"})
    warehouse = Warehouse(spark, source(), str(tmp_path / "it's %41 a warehouse"))
    old_rows = random_artifacts(range(30))
    new_rows = random_artifacts(range(30, 32))
    _, full_folders = publish_and_diff_partitions(
        warehouse, "artifacts", upsert=old_rows
    )
    first_removed, first_added = publish_and_diff_partitions(
        warehouse, "artifacts", upsert=new_rows[:1]
    )
    second_removed, second_added = publish_and_diff_partitions(
        warehouse, "artifacts", upsert=new_rows[1:]
    )
    assert (first_removed, second_removed) == (set(), first_added)
    assert (
        collect_sorted_rows(
            compact_warehouse(spark, warehouse.root, min_folders=3), "table"
        )
        == []
    )
    removed, _ = publish_and_diff_partitions(
        warehouse,
        "artifacts",
        upsert=[old_rows[0] | {"content": b"new"}],
        remove=old_rows[1:],
    )
    assert removed == full_folders | second_added
    assert collect_sorted_rows(warehouse.latest()["artifacts"], "length(content)") == [
        (3,),
        (1000,),
        (1000,),
    ]
    publish_and_diff_partitions(warehouse, "vouchers", append=[voucher(1)])
    assert collect_sorted_rows(warehouse.latest()["vouchers"], "id") == [(1,)]


def test_bulk_upsert_writes_artifacts_once_and_replaces_existing_rows(
    spark, source, output, configure
):
    configure({partitions.SHARDS_OPTION: "1"})
    warehouse = Warehouse(spark, source(), output)
    seed_rows, first_batch, second_batch = (
        random_artifacts(range(*bounds)) for bounds in [(3,), (3, 2500), (2500, 5000)]
    )
    _, initial_folders = publish_and_diff_partitions(
        warehouse, "artifacts", upsert=seed_rows
    )
    with labelled(spark, "many documents"):
        removed, _ = publish_and_diff_partitions(
            warehouse, "artifacts", upsert=first_batch
        )
    assert total(spark, "many documents", "Output Metrics", "Records Written") == len(
        first_batch
    )
    assert removed == set()

    updated_row = seed_rows[0] | {"content": b"new"}
    removed, _ = publish_and_diff_partitions(
        warehouse,
        "artifacts",
        upsert=[*second_batch, updated_row],
        remove=seed_rows[1:2],
    )
    assert removed == initial_folders
    expected = [
        (row["path"], row["content"])
        for row in [updated_row, seed_rows[2], *first_batch, *second_batch]
    ]
    assert collect_sorted_rows(
        warehouse.latest()["artifacts"], "path", "content"
    ) == sorted(expected)
    assert warehouse.latest().written("artifacts").count() == len(second_batch) + 1


def test_random_upserts_and_deletes_match_dict_reference(spark, source, output):
    rng, source_files, warehouse_files = (
        random.Random(3),
        {"0": b"given", "1": b"given"},
        {},
    )
    warehouse = Warehouse(
        spark,
        source(artifacts=[artifact_row(*item) for item in source_files.items()]),
        output,
    )
    expected = [dict(source_files)]
    for step in range(4):
        deletes, upserts = (
            {str(rng.randrange(12)): bytes([step]) for _ in range(5)} for _ in range(2)
        )
        change_rows = [
            [artifact_row(*item) for item in batch.items()]
            for batch in (deletes, upserts)
        ]
        publish_and_diff_partitions(
            warehouse, "artifacts", remove=change_rows[0], upsert=change_rows[1]
        )
        warehouse_files = {
            path: warehouse_files[path]
            for path in warehouse_files.keys() - deletes.keys()
        } | upserts
        expected.append(source_files | warehouse_files)
    snapshots = [warehouse.version(version)["artifacts"] for version in range(5)]
    assert [
        dict(collect_sorted_rows(df, "path", "content")) for df in snapshots
    ] == expected


def test_submission_prunes_unneeded_artifact_partitions(spark, source, output):
    artifacts = random_artifacts(range(200))
    warehouse = Warehouse(spark, source(vouchers=[voucher(7)]), output)
    _, folders = publish_and_diff_partitions(warehouse, "artifacts", upsert=artifacts)
    pending_df = spark.read.parquet(*folders).filter(
        F.col("path") == artifacts[7]["path"]
    )
    [(required_path,)] = collect_sorted_rows(pending_df, "_metadata.file_path")
    # Corrupt every other partition so that reading any of them fails.
    for file in Path(output).rglob("*.parquet"):
        if not required_path.endswith(str(file)):
            file.write_bytes(b"not Parquet")
    outbox_df = build_submission_outbox(spark, output)
    assert collect_sorted_rows(outbox_df, "unbase64(content_b64)") == [
        (artifacts[7]["content"],)
    ]


def test_bytes_read_from_unpartitioned_store_scale_with_pending_artifacts(
    spark, source, configure
):
    # Disable vectored I/O because Spark's metrics miss bytes that Parquet reads on other threads.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})
    for start_id in range(0, 10_000, 1_000):
        folder = source(artifacts=random_artifacts(range(start_id, start_id + 1_000)))
    bytes_read = []
    for pending_ids in ([0], [1_000, 2_000, 3_000]):
        source(vouchers=map(voucher, pending_ids))
        with labelled(spark, f"sending {pending_ids}"):
            build_submission_outbox(spark, folder)
        bytes_read.append(
            total(spark, f"sending {pending_ids}", "Input Metrics", "Bytes Read")
        )
    # Of the 10 MB stored, each pending artifact requires reading only the 1 MB that contains it.
    # The remaining bytes read are the path column and Parquet footers.
    assert bytes_read[0] < 2e6 and 3e6 < bytes_read[1] - bytes_read[0] < 3.5e6


def test_late_arriving_amounts_are_added_to_their_buckets(
    spark, source, output, configure
):
    folder = source(vouchers=[receipt(1)], amounts=[amount(1)])
    bucket_ledger(spark, folder, output)
    source(vouchers=[receipt(2)], amounts=[amount(1), amount(2)])
    configure({partitions.SHARDS_OPTION: "3"})
    bucket_ledger(spark, folder, output, settings_after(1))
    source(amounts=[amount(2)])
    tables = Warehouse(spark, folder, output).run("idle", lambda tables: Changes())
    totals_df = with_amount_totals(tables["vouchers"], tables["amounts"])
    assert collect_sorted_rows(totals_df, "id", "n_amounts") == [(1, 2), (2, 2)]
    assert [tables.layouts[name].n_shards for name in ("vouchers", "amounts")] == [3, 3]


@pytest.mark.parametrize(
    ("gigabytes", "n_shards"), [(0, 8), (1, 16), (3, 32), (100, 1024), (1e5, 4096)]
)
def test_shard_count_scales_with_data_size(spark, gigabytes, n_shards):
    assert partitions.compute_shard_count(spark, int(gigabytes * 2**30)) == n_shards
