"""Test that streaming results do not depend on micro-batch boundaries or restarts."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import generate_edge_case_rows
from tests.builders import (
    NOON,
    settings_after,
    reply,
    request,
    collect_sorted_rows,
    artifact_row,
    voucher,
    write_tables,
)
from tests.comparison import (
    assert_matches_sql,
    submit_selected_tests,
    run_sql,
    get_reference_sql,
)
from voucherflow import Warehouse, open_tables
from voucherflow.streaming import arrivals, lifecycle, monitors

STREAMED_TABLES = {
    arrivals.stream_issue_intake: "requests",
    arrivals.stream_void_intake: "requests",
    arrivals.stream_daily_summaries: "vouchers",
    arrivals.stream_ledger_upserts: "voucher_updates",
    lifecycle.stream_submission_status: "responses",
    lifecycle.stream_ticket_lifecycle: "responses",
    lifecycle.stream_acknowledgements: "responses",
    monitors.stream_reply_health: "responses",
    monitors.stream_request_bursts: "requests",
    monitors.stream_overdue_tickets: "responses",
}
REQUEST_ORDERED_STREAMS = (arrivals.stream_issue_intake, arrivals.stream_void_intake)


def run_in_three_batches(spark, stream, base_dir: Path) -> None:
    tables = generate_edge_case_rows(seed=2)
    streamed_table = STREAMED_TABLES[stream]
    rows = tables.pop(streamed_table)
    if stream in REQUEST_ORDERED_STREAMS:
        rows.sort(key=lambda row: row["request_id"])
    batch_size = len(rows) // 3
    late_duplicates = [] if streamed_table == "vouchers" else rows[: 2 * batch_size : 5]
    source_dir = write_tables(base_dir / "source", **tables)
    output = str(base_dir / "warehouse")

    def run_batch(batch: list[dict]):
        write_tables(base_dir / "source", **{streamed_table: batch})
        return stream(spark, source_dir, output)

    run_batch(rows[:batch_size])
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_batch(rows[batch_size : 2 * batch_size])
    result = run_batch(rows[2 * batch_size :] + late_duplicates)
    sql = get_reference_sql(stream)

    if stream is arrivals.stream_daily_summaries:
        assert result.filter(
            "n_summaries NOT BETWEEN 1 AND least(n_receipts, 3)"
        ).isEmpty()
        result = result.drop("n_summaries")
        sql = f"SELECT * EXCLUDE (n_summaries) FROM ({sql})"
    assert_matches_sql(result, sql, source_dir)
    assert open_tables(spark, output).version == 3

    if stream in (
        lifecycle.stream_submission_status,
        lifecycle.stream_ticket_lifecycle,
    ):
        ack_paths_sql = f"""
            SELECT ruta_cdr FROM ({get_reference_sql(lifecycle.stream_acknowledgements)})
            WHERE n_bytes > 0 GROUP BY ALL HAVING bool_and(id IN (SELECT id FROM ({sql})))"""
        expected_paths = set(run_sql(ack_paths_sql, source_dir)["ruta_cdr"].to_pylist())
        tables = open_tables(spark, output)
        ack_files_df = tables["artifacts"].join(tables["acknowledgements"], "path")
        assert expected_paths and expected_paths <= {
            path for (path,) in collect_sorted_rows(ack_files_df, "path")
        }


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    crashed_roots = set()

    def crash_after_second_version(
        warehouse, *args, original_run=Warehouse.run, **kwargs
    ):
        published = original_run(warehouse, *args, **kwargs)
        if published.version == 2 and warehouse.root not in crashed_roots:
            crashed_roots.add(warehouse.root)
            raise InterruptedError("stopped before the stream recorded its progress")
        return published

    base_dir = tmp_path_factory.mktemp("streams")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "run", crash_after_second_version)
        return submit_selected_tests(
            request,
            lambda stream: run_in_three_batches(
                spark, stream, base_dir / stream.__name__
            ),
        )


@pytest.mark.parametrize("stream", STREAMED_TABLES, ids=lambda stream: stream.__name__)
def test_recovers_from_crash_after_second_of_three_batches(
    interrupted_runs, request, stream
):
    interrupted_runs[request.node].result()


def test_can_process_one_file_per_batch(spark, source, output):
    source(responses=[reply(1)])
    source_dir = source(responses=[reply(1), reply(2, success=False)])
    health_df = monitors.stream_reply_health(
        spark, source_dir, output, settings_after(0, files_per_batch=1)
    )
    assert (
        collect_sorted_rows(health_df, "n_replies", "n_succeeded", "n_failed")
        == [(2, 1, 1)] * 4
    )
    assert open_tables(spark, output).version == 2


def test_state_is_stored_on_disk_without_changing_session_config(spark, source, output):
    spark = spark.newSession()
    monitors.stream_reply_health(spark, source(responses=[reply(1)]), output)
    assert list(Path(output, "checkpoints").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def count_state_keys(spark, output: str, stream_name: str) -> int:
    return (
        spark.read.format("statestore")
        .load(f"{output}/checkpoints/{stream_name}")
        .count()
    )


def test_late_duplicate_is_dropped_after_state_expires(spark, source, output):
    for ids in (range(100), [100], [101], [0, 102]):
        source_dir = source(responses=map(reply, ids))
    short_ttl_settings = settings_after(0, files_per_batch=1, state_seconds=0.001)
    health_df = monitors.stream_reply_health(
        spark, source_dir, output, short_ttl_settings
    )
    assert collect_sorted_rows(health_df, "n_replies") == [(103,)] * 4
    assert count_state_keys(spark, output, "reply_health") <= 3


def test_intake_deduplicates_requests_after_state_expires(spark, source, output):
    for ids in (range(20), [20], [0, 21]):
        source_dir = source(requests=[request(id, f"01-F001-{id}") for id in ids])
    short_ttl_settings = settings_after(0, files_per_batch=1, state_seconds=0.001)
    outcomes_df = arrivals.stream_issue_intake(
        spark, source_dir, output, short_ttl_settings
    )
    assert collect_sorted_rows(outcomes_df, "request_id", "outcome") == [
        (id, "accepted") for id in range(22)
    ]
    assert count_state_keys(spark, output, "issue_intake") <= 3


def test_state_holds_latest_reply_per_key_and_file_count_stays_constant(
    spark, source, output
):
    def count_files(version: int) -> int:
        tables = Warehouse(spark, None, output).version(version)
        return sum(len(tables[name].inputFiles()) for name in tables.layouts)

    vouchers = [voucher(id) for id in range(40)]
    for batch_no in (1, 2, 3, 0):
        replies = [
            reply(40 * batch_no + row["id"], ruta_xml=row["ruta_xml"])
            for row in vouchers
        ]
        source(responses=replies)
    long_ttl_settings = settings_after(0, files_per_batch=1, state_seconds=1e9)
    status_df = lifecycle.stream_submission_status(
        spark, source(vouchers=vouchers), output, long_ttl_settings
    )
    assert collect_sorted_rows(status_df, "id", "response_id") == [
        (id, 120 + id) for id in range(40)
    ]
    assert count_files(1) == count_files(2) == count_files(4)
    assert count_state_keys(spark, output, "submissions") == 40
    # The stateful operator filtered out the stale replies before they reached the warehouse.
    assert open_tables(spark, output).written("deciding_submissions").isEmpty()


def test_stale_reply_is_ignored_after_state_expires(spark, source, output):
    source(vouchers=[voucher(1)], responses=[reply(2)])
    source_dir = source(responses=[reply(1, success=False)])
    short_ttl_settings = settings_after(0, files_per_batch=1, state_seconds=0.001)
    status_df = lifecycle.stream_acknowledgements(
        spark, source_dir, output, short_ttl_settings
    )
    assert collect_sorted_rows(status_df, "response_id", "estado_id", "n_bytes") == [
        (2, 3, 12)
    ]


def test_poll_reply_is_deferred_until_its_ticket_arrives(spark, source, output):
    def run_and_collect_messages() -> list[tuple]:
        return collect_sorted_rows(
            lifecycle.stream_ticket_lifecycle(spark, source_dir, output),
            "mensaje_error",
        )

    poll_reply = reply(2, operation="getStatus", n_ticket="T")
    unreadable_reply = poll_reply | {"response_id": 3, "success": None}
    source_dir = source(
        vouchers=[voucher(1, estado_id=5)], responses=[poll_reply, unreadable_reply]
    )
    assert run_and_collect_messages() == [(None,)]
    source(responses=[reply(1, operation="sendSummary", reply_ticket="T")])
    assert run_and_collect_messages() == [("Anulacion Aceptada",)]
    assert collect_sorted_rows(
        open_tables(spark, output)["unreadable_replies"], "response_id"
    ) == [(3,)]
    assert collect_sorted_rows(open_tables(spark, output)["artifacts"], "content") == [
        (b"acknowledged",)
    ]


def test_removes_acknowledgement_of_superseded_reply(spark, source, output):
    def run_and_collect_artifacts(**reply_overrides) -> list[tuple]:
        lifecycle.stream_submission_status(
            spark, source(responses=[reply(**reply_overrides)]), output
        )
        return collect_sorted_rows(open_tables(spark, output)["artifacts"], "content")

    source(vouchers=[voucher(1)])
    assert run_and_collect_artifacts(response_id=2, cdr_zip=b"first") == [(b"first",)]
    assert run_and_collect_artifacts(response_id=3, success=False) == []
    assert run_and_collect_artifacts(response_id=4, cdr_zip=b"newest") == [(b"newest",)]


def test_shared_path_falls_back_to_acknowledgement_from_earlier_batch(
    spark, source, output
):
    same_stem_path = voucher(1)["ruta_xml"].replace(".xml", ".zip")
    vouchers = [voucher(1), voucher(2, ruta_xml=same_stem_path)]
    source(vouchers=vouchers, responses=[reply(1, cdr_zip=b"1")])
    source(responses=[reply(2, ruta_xml=same_stem_path, cdr_zip=b"2")])
    source_dir = source(responses=[reply(3, ruta_xml=same_stem_path, success=False)])
    status_df = lifecycle.stream_submission_status(
        spark, source_dir, output, settings_after(0, files_per_batch=1)
    )
    assert collect_sorted_rows(status_df, "id", "estado_id") == [(1, 3), (2, 4)]
    snapshots = map(Warehouse(spark, None, output).version, (1, 2, 3))
    contents = [
        collect_sorted_rows(tables["artifacts"], "content") for tables in snapshots
    ]
    assert contents == [[(b"1",)], [(b"2",)], [(b"1",)]]
    assert open_tables(spark, output)["named_in_submissions"].count() == 4


def test_removing_acknowledgement_does_not_hide_source_artifacts(spark, source, output):
    def run_and_collect_artifacts(**reply_overrides) -> list[tuple]:
        source_dir = source(responses=[reply(**reply_overrides)])
        lifecycle.stream_submission_status(spark, source_dir, output)
        return collect_sorted_rows(open_tables(spark, output)["artifacts"], "content")

    source(vouchers=[voucher(1)], artifacts=[artifact_row("early.xml", b"early")])
    assert run_and_collect_artifacts(response_id=2, cdr_zip=b"first") == [
        (b"early",),
        (b"first",),
    ]
    [(path,)] = collect_sorted_rows(
        open_tables(spark, output)["acknowledgements"], "path"
    )
    assert run_and_collect_artifacts(response_id=3, success=False) == [(b"early",)]
    assert open_tables(spark, output)["acknowledgements"].isEmpty()

    source(artifacts=[artifact_row(path, b"given"), artifact_row("late.xml", b"late")])
    contents = collect_sorted_rows(open_tables(spark, output)["artifacts"], "content")
    assert contents == [(b"early",), (b"given",), (b"late",)]
    assert run_and_collect_artifacts(response_id=4, cdr_zip=b"newest") == [
        (b"early",),
        (b"late",),
        (b"newest",),
    ]


def test_late_request_merges_two_bursts(spark, source, output):
    def request_at(minutes: int) -> dict:
        return request(minutes, received_at=NOON + timedelta(minutes=minutes))

    def run_and_collect_bursts() -> list[tuple]:
        result = monitors.stream_request_bursts(spark, source_dir, output)
        return collect_sorted_rows(result, "n_requests", "n_names")

    source_dir = source(requests=[request_at(0), request_at(10)])
    assert run_and_collect_bursts() == [(1, 1), (1, 1)]
    source(requests=[request_at(5)])
    assert run_and_collect_bursts() == [(3, 1)]

    layout = open_tables(spark, output).layout("request_bursts")
    assert collect_sorted_rows(spark.read.parquet(*layout.folders), "n_requests") == [
        (3,)
    ]
    source(requests=[request_at(30)])
    assert run_and_collect_bursts() == [(1, 1), (3, 1)]
    assert collect_sorted_rows(
        open_tables(spark, output).written("request_bursts"), "n_requests"
    ) == [(1,)]


def test_late_arriving_confirmation_within_deadline_clears_alert(spark, source, output):
    source_dir = source(responses=[reply(0, operation="sendSummary", reply_ticket="T")])
    assert collect_sorted_rows(
        monitors.stream_overdue_tickets(spark, source_dir, output), "n_ticket"
    ) == [("T",)]
    deadline = NOON + timedelta(hours=1)
    assert monitors.overdue_tickets(
        open_tables(spark, output), as_of=deadline
    ).isEmpty()

    source(
        responses=[reply(1, operation="getStatus", n_ticket="T", received_at=deadline)]
    )
    assert monitors.stream_overdue_tickets(spark, source_dir, output).isEmpty()
