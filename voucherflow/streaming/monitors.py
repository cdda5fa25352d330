"""Streams that monitor the endpoints and remote services.

Duplicates are dropped no matter how late they arrive. Each micro-batch then updates only the
windows, senders or tickets affected by its new rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    period_start_micros,
)
from voucherflow.operators import replies
from voucherflow.operators.joins import semi_join, skew_join
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.schemas import TICKET_KEY
from voucherflow.sources.scratch import stage
from voucherflow.sources.tables import Tables
from voucherflow.sources.warehouse import Changes, Warehouse
from voucherflow.streaming.runner import drain_deduplicated, read_stream

HEALTH_WINDOW = "1 hour"
HEALTH_SLIDE = "15 minutes"

# Session gap: a longer interval between a sender's consecutive requests ends the burst.
BURST_PAUSE = 5 * MICROS_PER_MINUTE

# Maximum time from issue to confirmation before a ticket is overdue.
TICKET_DEADLINE = MICROS_PER_HOUR


def _update_reply_health(tables: Tables, batch: DataFrame) -> Changes:
    count_conditions = {
        "n_replies": "true",
        "n_succeeded": "succeeded",
        "n_failed": "NOT succeeded",
        "n_unreadable": "succeeded IS NULL",
    }
    group_key = ["window_start", "channel", "operation"]
    metrics = (
        batch.withColumn(
            "window_start", F.window("received_at", HEALTH_WINDOW, HEALTH_SLIDE).start
        )
        .groupBy(*group_key)
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ]
        )
    )
    if "reply_health" in tables:
        combined = metrics.unionByName(tables["reply_health"])
        metrics = combined.groupBy(*group_key).agg(
            *[F.sum(name).alias(name) for name in count_conditions]
        )
    return Changes(replace={"reply_health": metrics})


def stream_reply_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Count reply outcomes per channel and operation over a one-hour sliding window."""
    warehouse = Warehouse(spark, source, output)
    outcomes = replies.normalize_replies(
        read_stream(warehouse, "responses", settings)
    ).select("response_id", "received_at", "channel", "operation", "succeeded")
    tables = drain_deduplicated(
        warehouse, "reply_health", outcomes, _update_reply_health, settings
    )
    return tables["reply_health"]


def _sessionize_bursts(activity: DataFrame) -> DataFrame:
    """Sessionize each sender's time slots into bursts.

    A slot is as long as the session gap, so all its requests belong to the same burst. Only slots
    are sorted, so the window partition stays bounded even when a sender floods the endpoints.
    """
    sender_window = Window.partitionBy("ruc").orderBy("slot")
    gap = F.col("first_at") - F.lag("last_at").over(sender_window)
    slots = (
        activity.groupBy("ruc", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("starts_burst", gap > BURST_PAUSE)
        .select(
            "ruc", "slot", F.count_if("starts_burst").over(sender_window).alias("burst")
        )
    )
    return (
        skew_join(activity, slots, ["ruc", "slot"])
        .groupBy("ruc", "burst")
        .agg(
            F.expr("timestamp_micros(min(first_at)) AS burst_start"),
            F.expr("timestamp_micros(max(last_at)) AS burst_end"),
            F.expr("sum(n_requests) AS n_requests"),
            F.expr("count(DISTINCT nombre) AS n_names"),
            F.expr("sum(n_voids) AS n_voids"),
        )
        .drop("burst")
    )


def _update_request_bursts(tables: Tables, batch: DataFrame) -> Changes:
    slot = period_start_micros("received_at", BURST_PAUSE).alias("slot")
    activity = batch.groupBy("ruc", slot, "nombre").agg(
        F.expr("unix_micros(min(received_at)) AS first_at"),
        F.expr("unix_micros(max(received_at)) AS last_at"),
        F.expr("count(*) AS n_requests"),
        F.expr(f"count_if(endpoint IN {codes.VOID_ENDPOINTS}) AS n_voids"),
    )
    if "request_bursts" not in tables:
        return Changes(
            {"request_bursts": _sessionize_bursts(activity)},
            {"request_activity": activity},
        )

    # Bursts that ended over one session gap before the sender's first new request are unaffected.
    cutoffs = activity.groupBy("ruc").agg(
        (F.min("first_at") - BURST_PAUSE).alias("reach")
    )
    min_cutoff = F.lit(cutoffs.select(F.min("reach")).first()[0])
    candidate_bursts = tables["request_bursts"].filter(
        F.unix_micros("burst_end") >= min_cutoff
    )
    reopened = skew_join(candidate_bursts, cutoffs, ["ruc"])
    reopened = stage(
        reopened.filter("unix_micros(burst_end) >= reach").select("ruc", "burst_start")
    )
    start_times = reopened.groupBy("ruc").agg(
        F.expr("unix_micros(min(burst_start)) AS since")
    )
    affected_activity = activity
    if (min_start := start_times.select(F.min("since")).first()[0]) is not None:
        # A literal bound enables predicate pushdown, so the scan skips files from older batches.
        recent_activity = tables["request_activity"].filter(
            F.col("first_at") >= min_start
        )
        prior_activity = (
            skew_join(recent_activity, start_times, ["ruc"])
            .filter("first_at >= since")
            .drop("since")
        )
        affected_activity = activity.unionByName(prior_activity)
    return Changes(
        append={"request_activity": activity},
        upsert={"request_bursts": _sessionize_bursts(affected_activity)},
        remove={"request_bursts": reopened},
    )


def stream_request_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Group each sender's requests into bursts to detect floods or retry loops from POS terminals.

    Late requests are still counted and may merge two bursts.
    """
    warehouse = Warehouse(spark, source, output)
    requests = read_stream(warehouse, "requests", settings).filter("ruc IS NOT NULL")
    events = requests.select("request_id", "received_at", "ruc", "endpoint", "nombre")
    tables = drain_deduplicated(
        warehouse, "request_bursts", events, _update_request_bursts, settings
    )
    return tables["request_bursts"]


def _update_ticket_watch(tables: Tables, batch: DataFrame) -> Changes:
    events = batch
    if "ticket_events" in tables:
        prior_events = tables.look_up("ticket_events", batch)
        events = batch.unionByName(semi_join(prior_events, batch, TICKET_KEY))
    within_deadline = f"unix_micros(received_at) - unix_micros(issued_at) BETWEEN 0 AND {TICKET_DEADLINE}"
    ticket_status = (
        replies.with_issue_time(events)
        .groupBy(*TICKET_KEY, "issued_at")
        .agg(
            F.expr(
                f"count_if(event = 'failed' AND {within_deadline}) AS n_failed_polls"
            ),
            F.expr(f"bool_or(event = 'confirmed' AND {within_deadline}) AS confirmed"),
        )
    )
    return Changes(
        append={"ticket_events": batch}, upsert={"ticket_watch": ticket_status}
    )


def overdue_tickets(tables: Tables, as_of: datetime | None = None) -> DataFrame:
    """Return the active alerts. Pass ``as_of`` to exclude tickets still within their deadline."""
    alerts = tables["ticket_watch"].filter("NOT confirmed").drop("confirmed")
    if as_of is None:
        return alerts
    return alerts.filter(
        F.unix_micros("issued_at") + TICKET_DEADLINE < F.unix_micros(F.lit(as_of))
    )


def stream_overdue_tickets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Raise an alert for each ticket that isn't confirmed within an hour.

    A late-arriving confirmation clears the alert if its event time is within the deadline.
    """
    warehouse = Warehouse(spark, source, output)
    events = replies.ticket_events(read_stream(warehouse, "responses", settings))
    tables = drain_deduplicated(
        warehouse, "overdue_tickets", events, _update_ticket_watch, settings
    )
    return overdue_tickets(tables)
