"""Streams that update voucher states from replies, which may arrive out of order.

Only the latest reply to a call applies, so a newer reply can change an earlier outcome. The state
store holds the latest reply for each recent call and emits only newer ones. It is backed by two
partitioned tables, of which a batch reads only the partitions containing its keys. One permanently
stores the latest reply per call, including polls whose ticket isn't known yet. The other tracks the
initial and last-written state of each updated voucher. A voucher that still matches its
last-written state is recomputed from its initial state; one that another job has since modified is
processed from its current state.

Replies reference files and tickets, whereas the ledger is keyed by id. To avoid a full ledger scan
per batch, pending vouchers are filtered by state, and previously updated ones are looked up in a
third table that indexes them by subject.

Acknowledgements are committed in the same version as the ledger change that references them. When a
reply is superseded its file is replaced or deleted, so stored files don't depend on batch
boundaries.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.common import fingerprint_columns
from voucherflow.operators import lifecycle, queues, replies
from voucherflow.operators.joins import semi_join, skew_join
from voucherflow.operators.ledger import join_issuers
from voucherflow.operators.lifecycle import REPLY_COLUMNS
from voucherflow.operators.queues import Queue
from voucherflow.plans.inbox import get_latest_replies_with_history
from voucherflow.plans.inputs import load_ledger_with_issuers
from voucherflow.plans.outputs import quarantine_replies, store_acknowledgements
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.schemas import CALL_KEY, VOUCHER_COLUMNS
from voucherflow.sources.scratch import stage
from voucherflow.sources.tables import Tables, upsert_rows
from voucherflow.sources.warehouse import Changes, Warehouse
from voucherflow.streaming.runner import drain, deduplicate_stream, read_stream

# Takes rows with call keys and returns (those rows, the latest replies to their calls).
type _Fetch = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

# A voucher's lookup keys for later batches: its XML path, ticket and acknowledgement path.
_NAMES = "array_compact(array(ruta_xml, nullif(n_ticket, ''), acknowledged.cdr_path)) AS names"


class _LifecycleFlow(NamedTuple):
    """The queues tracked by a stream, in voucher lifecycle order."""

    name: str
    steps: Sequence[Sequence[Queue]]

    @property
    def queues(self) -> list[Queue]:
        return [queue for step in self.steps for queue in step]

    @property
    def deciding_table(self) -> str:
        return f"deciding_{self.name}"

    @property
    def followed_table(self) -> str:
        return f"followed_{self.name}"

    @property
    def names_table(self) -> str:
        return f"named_in_{self.name}"

    def watches(self, settings: Settings) -> str:
        """Return the SQL predicate for entering this flow. A void's document must already exist."""
        is_queued = queues.in_any_queue_sql(self.queues, settings.ose_cutoff)
        return f"{is_queued} AND ({queues.VOID_BUILD.condition}) IS NOT TRUE"


_SUBMISSIONS = _LifecycleFlow("submissions", [queues.VOUCHER_SUBMISSIONS])
_TICKETS = _LifecycleFlow("tickets", [queues.VOID_SUBMISSIONS, queues.POLLS])
_REPLIES = _LifecycleFlow(
    "replies", [queues.VOUCHER_SUBMISSIONS + queues.VOID_SUBMISSIONS, queues.POLLS]
)


def _process_reply_batch(
    flow: _LifecycleFlow, tables: Tables, batch: DataFrame, settings: Settings
) -> Changes:
    reply_updates, previous_state, is_pending = (
        replies.select_usable_replies(batch),
        None,
        flow.watches(settings),
    )
    pending = load_ledger_with_issuers(tables).filter(is_pending)
    if flow.followed_table in tables:
        reply_updates = stage(
            get_latest_replies_with_history(tables, flow.deciding_table, reply_updates)
        )
        resolved = _find_previously_updated_vouchers(
            flow, tables, reply_updates
        ).filter(f"({is_pending}) IS NOT TRUE")
        vouchers = stage(
            _find_affected_vouchers(flow, pending.unionByName(resolved), reply_updates)
        )
        previous_state = stage(tables.look_up(flow.followed_table, vouchers))
        vouchers = _reset_to_initial_state(vouchers, previous_state)
    else:
        vouchers = _find_affected_vouchers(flow, pending, reply_updates)

    def fetch_replies(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
        if previous_state is None:
            return calls, reply_updates
        calls = stage(calls)
        return calls, upsert_rows(
            tables.look_up(flow.deciding_table, calls), reply_updates, CALL_KEY
        )

    updated = stage(_apply_replies(flow, vouchers, fetch_replies, settings))
    end_state = F.struct(*REPLY_COLUMNS).alias("left")
    new_state = updated.select(
        "id", "response_id", "start", end_state, "acknowledged", F.expr(_NAMES)
    )
    changes = Changes(
        append={flow.names_table: _find_new_subjects(new_state, previous_state)},
        upsert={
            "vouchers": updated.select(*VOUCHER_COLUMNS),
            flow.followed_table: new_state,
            flow.deciding_table: reply_updates,
        },
    )
    ack_calls = _get_ack_paths(new_state)
    if previous_state is not None:
        # A voucher that has since entered voiding keeps its original document's acknowledgement.
        reprocessed = stage(
            previous_state.join(
                new_state.select("id", "start"), ["id", "start"], "left_semi"
            )
        )
        ack_calls = _find_calls_for_ack_paths(
            flow, tables, new_state, ack_calls.union(_get_ack_paths(reprocessed))
        )
        changes += _remove_superseded_files(tables, reprocessed)
    file_changes = store_acknowledgements(
        lifecycle.acknowledged_paths(*fetch_replies(ack_calls))
    )
    return quarantine_replies(batch) + changes + file_changes


def _find_new_subjects(
    new_state: DataFrame, previous_state: DataFrame | None
) -> DataFrame:
    """Return (name, id) for each lookup key a voucher has gained since its previous update."""
    if previous_state is not None:
        joined = new_state.join(
            previous_state.selectExpr("id", "names AS known"), "id", "left"
        )
        new_state = joined.withColumn(
            "names", F.coalesce(F.array_except("names", "known"), "names")
        )
    return new_state.select(F.explode("names").alias("name"), "id")


def _find_ids_by_subject(
    flow: _LifecycleFlow, tables: Tables, subjects: DataFrame
) -> DataFrame:
    """Return the ids of vouchers that earlier batches indexed under any of the given subjects."""
    subjects = subjects.toDF("name")
    entries = semi_join(tables.look_up(flow.names_table, subjects), subjects, ["name"])
    return stage(entries.select("id").distinct())


def _find_previously_updated_vouchers(
    flow: _LifecycleFlow, tables: Tables, reply_updates: DataFrame
) -> DataFrame:
    """Look up by id the ledger rows that earlier replies for these subjects may have updated."""
    ids = _find_ids_by_subject(flow, tables, reply_updates.select("subject"))
    vouchers = tables.near("vouchers", ids).join(ids, "id", "left_semi")
    return join_issuers(vouchers, tables["issuers"])


def _find_calls_for_ack_paths(
    flow: _LifecycleFlow, tables: Tables, new_state: DataFrame, paths: DataFrame
) -> DataFrame:
    """Return all calls currently mapped to these acknowledgement paths. Calls can share a path."""
    voucher_ids = _find_ids_by_subject(flow, tables, paths.select("cdr_path"))
    current_state = upsert_rows(
        tables.look_up(flow.followed_table, voucher_ids), new_state, ["id"]
    )
    return semi_join(_get_ack_paths(current_state), paths, ["cdr_path"])


def _apply_replies(
    flow: _LifecycleFlow, vouchers: DataFrame, fetch_replies: _Fetch, settings: Settings
) -> DataFrame:
    """Apply replies and return the updated vouchers with their initial state and last response id.

    ``acknowledged`` holds the reply's call key and ``cdr_path`` if it includes an acknowledgement.
    """
    ack_struct = f"struct({', '.join(CALL_KEY)}, cdr_path)"
    null_ack = (
        f"cast(NULL AS struct<{': string, '.join(CALL_KEY)}: string, cdr_path: string>)"
    )
    has_ack = f"reply.succeeded AND operation != '{codes.SEND_SUMMARY}'"
    vouchers = vouchers.filter(flow.watches(settings)).selectExpr(
        "*",
        f"struct({', '.join(REPLY_COLUMNS)}) AS start",
        "bigint(NULL) AS response_id",
        f"{null_ack} AS acknowledged",
    )
    for step in flow.steps:
        pending, latest_replies = fetch_replies(
            queues.with_pending_call(vouchers, step, settings.ose_cutoff)
        )
        matched = lifecycle.match_replies(
            pending, replies.drop_cdr_bytes(latest_replies)
        )
        vouchers = (
            lifecycle.apply_replies(matched)
            .withColumn("response_id", F.coalesce("reply.response_id", "response_id"))
            .withColumn(
                "acknowledged", F.expr(f"if({has_ack}, {ack_struct}, acknowledged)")
            )
            .select(*vouchers.columns)
        )
    return vouchers.filter("response_id IS NOT NULL")


def _get_ack_paths(voucher_state: DataFrame) -> DataFrame:
    """Return the call key and acknowledgement path of each acknowledged voucher."""
    return voucher_state.filter("acknowledged IS NOT NULL").select("acknowledged.*")


def _remove_superseded_files(tables: Tables, reprocessed: DataFrame) -> Changes:
    """Remove the files stored for these vouchers' earlier replies. The batch may write new ones."""
    old_files = reprocessed.filter("acknowledged IS NOT NULL").selectExpr(
        "acknowledged.cdr_path AS path", "response_id"
    )
    stored_acks = tables.look_up("acknowledgements", old_files)
    stale_paths = stage(
        semi_join(stored_acks, old_files, old_files.columns).select("path")
    )
    return Changes(remove={"acknowledgements": stale_paths, "artifacts": stale_paths})


def _find_affected_vouchers(
    flow: _LifecycleFlow, ledger: DataFrame, reply_updates: DataFrame
) -> DataFrame:
    """Return the ledger rows whose XML path or ticket matches the subject of an updated reply."""
    is_poll = F.col("operation") == codes.GET_STATUS
    files = reply_updates.filter(~is_poll).selectExpr("ruc", "subject AS ruta_xml")
    file_matches = semi_join(ledger, files, ["ruc", "ruta_xml"])
    if all(queue.operation != codes.GET_STATUS for queue in flow.queues):
        return file_matches
    tickets = reply_updates.filter(is_poll).selectExpr("ruc", "subject AS n_ticket")
    return file_matches.unionByName(
        semi_join(ledger, tickets, ["ruc", "n_ticket"])
    ).distinct()


def _reset_to_initial_state(
    vouchers: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Revert this stream's earlier updates to vouchers that no other job has modified since."""
    is_unchanged = f"struct({', '.join(REPLY_COLUMNS)}) = left"
    restored_columns = {
        name: F.expr(f"if({is_unchanged}, start.{name}, {name})")
        for name in REPLY_COLUMNS
    }
    return (
        vouchers.join(previous_state, "id", "left")
        .withColumns(restored_columns)
        .select(*vouchers.columns)
    )


def _drain_reply_stream(
    flow: _LifecycleFlow, warehouse: Warehouse, settings: Settings
) -> Tables:
    responses = replies.filter_for_queues(
        read_stream(warehouse, "responses", settings), flow.queues
    )
    # Unparseable replies must not supersede others, so each gets its own deduplication key.
    dedup_key = [*CALL_KEY, "unreadable.response_id"]
    order_by = [f"reply.{name}" for name in replies.REPLY_ORDER]
    latest_replies = deduplicate_stream(
        replies.parse_replies(responses), dedup_key, settings, order_by
    )
    return drain(
        warehouse,
        flow.name,
        latest_replies,
        partial(_process_reply_batch, flow, settings=settings),
    )


def _run_lifecycle_stream(
    flow: _LifecycleFlow, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Process available replies and return updated or pending vouchers with ``response_id``."""
    tables = _drain_reply_stream(flow, warehouse, settings)
    response_ids = tables[flow.followed_table].select("id", "response_id")
    return (
        load_ledger_with_issuers(tables)
        .join(response_ids, "id", "left")
        .filter(f"response_id IS NOT NULL OR {flow.watches(settings)}")
    )


def stream_submission_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Update pending vouchers on both channels as their submission replies arrive.

    Returns each voucher's state and the id of the reply that determined it.
    """
    vouchers = _run_lifecycle_stream(
        _SUBMISSIONS, Warehouse(spark, source, output), settings
    )
    return vouchers.select("id", "response_id", "estado_id", "ruta_cdr")


def stream_ticket_lifecycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Advance voids (requested, ticketed, confirmed) and confirm summaries as replies arrive.

    Returns the state, message and ticket of each voucher in this flow.
    """
    vouchers = _run_lifecycle_stream(
        _TICKETS, Warehouse(spark, source, output), settings
    )
    return vouchers.select("id", "estado_id", "mensaje_error", "n_ticket")


def stream_acknowledgements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Track submissions, summaries and voids in one stream, and store each acknowledgement.

    Returns each voucher whose latest reply has an acknowledgement, including rejections, with the
    size and digest of the acknowledgement file stored at its ``ruta_cdr``.
    """
    tables = _drain_reply_stream(_REPLIES, Warehouse(spark, source, output), settings)
    acknowledged = tables[_REPLIES.followed_table].filter("acknowledged IS NOT NULL")
    vouchers = acknowledged.select(
        "id", "response_id", "left.estado_id", "left.ruta_cdr"
    )
    files = tables.held("artifacts").select("path", *fingerprint_columns("content"))
    files = semi_join(files, tables["acknowledgements"], ["path"])
    fingerprints = files.withColumnRenamed("path", "ruta_cdr")
    enriched = skew_join(vouchers, fingerprints, ["ruta_cdr"], "left")
    return enriched.select(*vouchers.columns, "n_bytes", "sha256")
