"""Test the physical plan properties that determine how reports scale to large tables."""

import re

import pytest

from voucherflow.plans import audits, queues, requests


@pytest.fixture
def plan_of(spark, sample_tables, configure, capsys):
    def explain(report_fn) -> str:
        report_fn(spark, sample_tables("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return explain


def count_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_work_queues_use_one_scan_and_no_shuffle(plan_of):
    plan = plan_of(queues.work_queues)
    assert (plan.count("vouchers.parquet"), count_operators(plan, "Exchange")) == (1, 0)


def test_file_existence_check_prunes_content_column(plan_of):
    assert "ReadSchema: struct<path:string>" in plan_of(audits.stranded_vouchers)


def test_batch_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 80, Partial" in plan_of(queues.next_ose_batch)


def test_payloads_are_shuffled_once_and_split_once(plan_of):
    plan = plan_of(requests.parse_payload_pairs)
    assert (count_operators(plan, "Exchange"), plan.count("split(")) == (1, 1)


@pytest.mark.parametrize(
    "audit",
    [
        audits.stored_document_audit,
        audits.stored_summary_audit,
        audits.hidden_ose_rejections,
    ],
)
def test_files_are_parsed_once_with_arrow_udf(plan_of, audit):
    plan = plan_of(audit)
    assert (
        count_operators(plan, "ArrowEvalPython"),
        count_operators(plan, "BatchEvalPython"),
    ) == (1, 0)
