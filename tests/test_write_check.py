"""Test that a run publishes nothing if it leaves missing, duplicate or unexpected vouchers."""

import pytest

from tests.builders import create_source_df, collect_sorted_rows, voucher, write_tables
from tests.event_log import labelled, get_task_metrics
from voucherflow import Changes, FailedCheck, Warehouse

N_VOUCHERS = 2_000

FAULTY_WRITES = {
    "loses one": ("replace", range(1, N_VOUCHERS)),
    "loses one and doubles another": ("replace", [1, *range(1, N_VOUCHERS)]),
    "removes one": ("remove", [1]),
    "updates one twice": ("upsert", [1, 1]),
    "updates one that is not there": ("upsert", [N_VOUCHERS]),
    "adds one that is there": ("append", [1]),
}


@pytest.fixture(scope="module")
def given(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("checked"), vouchers=map(voucher, range(N_VOUCHERS))
    )


@pytest.fixture(scope="module")
def laid_out(spark, given):
    warehouse = Warehouse(spark, given)
    warehouse.run("lay out", job(spark, "upsert", []))
    return warehouse


def job(spark, write_mode: str, ids):
    vouchers_df = create_source_df(
        spark, "vouchers", [voucher(id, estado_id=3) for id in ids]
    )
    return lambda tables: Changes(**{write_mode: {"vouchers": vouchers_df}})


@pytest.mark.parametrize("fault", FAULTY_WRITES)
def test_failed_check_preserves_previous_version(spark, laid_out, fault):
    with pytest.raises(FailedCheck):
        laid_out.run(fault, job(spark, *FAULTY_WRITES[fault]))
    assert laid_out.latest().version == 1
    assert collect_sorted_rows(
        laid_out.latest()["vouchers"], "count(*)", "max(estado_id)"
    ) == [(N_VOUCHERS, 1)]


def test_check_applies_to_first_run_and_individual_steps(spark, given):
    warehouse = Warehouse(spark, given)
    with pytest.raises(FailedCheck, match=f"{N_VOUCHERS - 1} in place of {N_VOUCHERS}"):
        warehouse.run("first", job(spark, *FAULTY_WRITES["loses one"]))
    steps = {"sound": job(spark, "upsert", [2]), "faulty": job(spark, "upsert", [1, 1])}
    with pytest.raises(FailedCheck):
        warehouse.run_steps("steps", steps)
    assert warehouse.latest().version == 0


def test_check_requires_no_extra_scan(spark, given):
    with labelled(spark, "checked write"):
        Warehouse(spark, given).run("run", job(spark, "upsert", [1]))
    tasks = get_task_metrics(spark)["checked write"]
    records_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    assert N_VOUCHERS < records_read < N_VOUCHERS + 9
