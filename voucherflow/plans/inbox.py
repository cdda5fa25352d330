"""The inbox stores the latest reply per call, so runs do not rescan the full reply log.

A reply may be logged before the run that needs it, so the ``call_replies`` table covers all calls.
It is partitioned by call key, and a worker reads only the partitions for the calls that are due.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from voucherflow.operators import replies
from voucherflow.operators.joins import semi_join
from voucherflow.operators.queues import Queue
from voucherflow.plans.outputs import quarantine_replies
from voucherflow.sources.increments import read_increment
from voucherflow.sources.schemas import CALL_KEY
from voucherflow.sources.scratch import stage
from voucherflow.sources.tables import Tables
from voucherflow.sources.warehouse import Changes, Job, Warehouse

INBOX_TABLE = "call_replies"


def take_in_replies(tables: Tables) -> Changes:
    """Ingest new replies, upserting the latest per call and quarantining unparseable ones."""
    responses, watermark_changes = read_increment(
        tables, "responses", "response_id", "inbox"
    )
    if watermark_changes is None:
        return Changes()
    parsed = stage(replies.parse_replies(responses))
    latest = get_latest_replies_with_history(
        tables, INBOX_TABLE, replies.select_usable_replies(parsed)
    )
    return (
        watermark_changes
        + quarantine_replies(parsed)
        + Changes(upsert={INBOX_TABLE: latest})
    )


def get_latest_replies_with_history(
    tables: Tables, table_name: str, batch: DataFrame
) -> DataFrame:
    """Return the latest reply per call in the batch. Late arrivals never override newer replies."""
    if table_name in tables:
        batch = batch.unionByName(
            semi_join(tables.look_up(table_name, batch), batch, CALL_KEY)
        )
    return replies.deciding_replies(batch)


def replies_to(tables: Tables, calls: DataFrame, taken: Sequence[Queue]) -> DataFrame:
    """Return candidate replies for the queues' calls, plus any new unparseable replies.

    Reads both the inbox and the part of the reply log that has not been ingested yet.
    """
    if INBOX_TABLE not in tables:
        return stage(
            replies.prefilter_replies(
                replies.filter_for_queues(tables["responses"], taken), calls
            )
        )
    responses = read_increment(tables, "responses", "response_id", "inbox").rows
    candidates = replies.prefilter_replies(
        replies.filter_for_queues(responses, taken), calls
    )
    return stage(
        candidates.unionByName(
            tables.look_up(INBOX_TABLE, calls), allowMissingColumns=True
        )
    )


def ingest_replies_and_run(
    warehouse: Warehouse, run_id: str, steps: Mapping[str, Job]
) -> Tables:
    """Ingest new replies, run the steps, and publish all changes as one version.

    No later run builds on a trial run, so a trial only filters the log and skips inbox ingestion.
    """
    if not warehouse.is_trial:
        steps = {"take_in_replies": take_in_replies, **steps}
    if len(steps) == 1:
        return warehouse.run(run_id, *steps.values())
    return warehouse.run_steps(run_id, steps)
