from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import amount, settings_after, collect_sorted_rows, voucher
from voucherflow import Changes, Warehouse, open_tables
from voucherflow.plans.ledger import compact_warehouse, load_ledger
from voucherflow.sources import scratch, tables
from voucherflow.sources.schemas import SchemaMismatchError
from voucherflow.sources.warehouse import ConcurrentRunError


@pytest.fixture
def warehouse(spark, source, output):
    return Warehouse(spark, source(vouchers=[voucher(1), voucher(2)]), output)


def make_set_state_job(id: int, state: int):
    def job(now):
        updated_df = (
            now["vouchers"]
            .filter(F.col("id") == id)
            .withColumn("estado_id", F.lit(state))
        )
        return Changes(
            append={"log": updated_df.select("id")}, upsert={"vouchers": updated_df}
        )

    return job


def never(now):
    raise AssertionError("a finished job ran again")


def states(snapshot) -> list[int]:
    return [
        state
        for _, state in collect_sorted_rows(snapshot["vouchers"], "id", "estado_id")
    ]


def test_latest_upsert_wins_and_earlier_versions_stay_readable(spark, warehouse):
    for run_no, (id, state) in enumerate([(1, 3), (2, 4), (1, 5)]):
        warehouse.run(f"run-{run_no}", make_set_state_job(id, state))
    assert [states(warehouse.version(n)) for n in range(4)] == [
        [1, 1],
        [3, 1],
        [3, 4],
        [5, 4],
    ]
    latest = open_tables(spark, warehouse.root)
    assert collect_sorted_rows(latest["log"], "id") == [(1,), (1,), (2,)]
    assert collect_sorted_rows(latest.written("vouchers"), "id", "estado_id") == [
        (1, 5)
    ]


def test_completed_run_is_not_repeated(warehouse):
    warehouse.run("first", make_set_state_job(1, 3))
    warehouse.run("second", make_set_state_job(1, 5))
    assert warehouse.run("first", never).version == 1
    assert warehouse.latest().version == 2


def test_failed_write_publishes_nothing(warehouse):
    def partially_failing_job(now):
        failing_df = now["vouchers"].select(
            F.raise_error("disk full").cast("int").alias("x")
        )
        return make_set_state_job(1, 3)(now) + Changes(replace={"broken": failing_df})

    with pytest.raises(Exception, match="disk full"):
        warehouse.run("run", partially_failing_job)
    assert warehouse.latest().version == 0
    assert collect_sorted_rows(
        warehouse.run("run", make_set_state_job(1, 3))["log"], "id"
    ) == [(1,)]


def test_slower_concurrent_run_fails_and_can_be_retried(warehouse):
    def conflicting_job(now):
        warehouse.run("faster", make_set_state_job(2, 4))
        return make_set_state_job(1, 3)(now)

    with pytest.raises(ConcurrentRunError):
        warehouse.run("slower", conflicting_job)
    assert states(warehouse.latest()) == [1, 4]
    assert states(warehouse.run("slower", make_set_state_job(1, 3))) == [3, 4]


def test_steps_publish_atomically_and_resume_after_interruption(warehouse):
    def interrupted_job(now):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        warehouse.run_steps(
            "day", {"a": make_set_state_job(1, 3), "b": interrupted_job}
        )
    assert warehouse.latest().version == 0
    published = warehouse.run_steps("day", {"a": never, "b": make_set_state_job(2, 4)})
    assert (published.version, states(published)) == (1, [3, 4])
    assert collect_sorted_rows(published.written("log"), "id") == [(1,), (2,)]


def test_compaction_preserves_rows(spark, warehouse):
    warehouse.run("a", make_set_state_job(1, 3))
    warehouse.run("b", make_set_state_job(1, 5))
    compacted_df = compact_warehouse(
        spark, warehouse.root, settings_after(1), min_folders=2
    )
    assert collect_sorted_rows(compacted_df, "table") == [("log",)]
    assert states(warehouse.latest()) == [5, 1]
    assert collect_sorted_rows(warehouse.latest()["log"], "id") == [(1,), (1,)]
    assert len(warehouse.latest().layouts["log"].folders) == 1


def test_rejects_write_with_mismatched_schema(warehouse):
    missing_total_df = warehouse.latest()["vouchers"].drop("total")
    with pytest.raises(SchemaMismatchError, match="column total is missing"):
        warehouse.run("run", lambda now: Changes(append={"vouchers": missing_total_df}))


def test_missing_or_mistyped_source_column_raises_schema_mismatch(spark, source):
    source_dir = source()
    parquet_file = next(Path(source_dir, "amounts.parquet").iterdir())
    pq.write_table(pa.table({"comprobante_id": ["1"]}), parquet_file)
    message = "table amounts: column comprobante_id is string, not bigint; column total_gravada is"
    with pytest.raises(SchemaMismatchError, match=message):
        load_ledger(spark, source_dir)


def test_credentials_are_never_read(spark, sample_tables):
    issuers_df = open_tables(spark, sample_tables("sf0.001"))["issuers"]
    assert not [
        name for name in issuers_df.columns if name.startswith(("usuario", "clave"))
    ]


def test_vouchers_with_unknown_issuers_are_quarantined(spark, source, output):
    source_dir = source(
        vouchers=[voucher(1), voucher(2, empresa_id=99)], amounts=[amount(1)] * 2
    )
    assert collect_sorted_rows(
        load_ledger(spark, source_dir, output), "id", "total_igv"
    ) == [(1, 36)]
    assert collect_sorted_rows(open_tables(spark, output)["orphan_vouchers"], "id") == [
        (2,)
    ]


def test_issuers_are_broadcast_only_below_size_threshold(
    spark, source, monkeypatch, capsys
):
    def has_broadcast_hint() -> bool:
        open_tables(spark, source())["issuers"].explain(extended=True)
        return "strategy=broadcast" in capsys.readouterr().out

    assert has_broadcast_hint()
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 10)
    assert not has_broadcast_hint()


def test_run_stages_in_checkpoint_dir_and_cleans_up(spark, warehouse):
    staged_files = []

    def job(now):
        staged_df = scratch.stage(now["vouchers"])
        staged_files.extend(
            file.removeprefix("file://") for file in staged_df.inputFiles()
        )
        return Changes(replace={"copy": staged_df})

    assert warehouse.run("run", job)["copy"].count() == 2
    assert staged_files[0].startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(staged_files[0]).exists()


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
