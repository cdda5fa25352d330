"""Metrics for issuers and the remote services.

Every window function here runs over rows pre-aggregated by day, hour or second, so its partition
size depends on the time range rather than the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    to_lima_time,
    period_start_micros,
)
from voucherflow.functions.common import full_match, sum_money, null_to_empty
from voucherflow.operators import replies
from voucherflow.operators.joins import bloom_filter_rows, skew_join
from voucherflow.operators.ledger import amount_totals
from voucherflow.operators.ordering import top_n_per_group
from voucherflow.sources.schemas import AMOUNT_COLUMNS, TICKET_KEY
from voucherflow.sources.scratch import stage

# Minimum number of replies in an hour required to classify it as an outage.
MIN_REPLIES = 3

_TOTAL_OF_TIPO = {
    codes.INVOICE: "invoice_total",
    codes.RECEIPT: "receipt_total",
    codes.CREDIT_NOTE: "credit_total",
    codes.DEBIT_NOTE: "debit_total",
}
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def monthly_tax_totals(
    ledger: DataFrame, amounts: DataFrame, issuer: str = "ruc"
) -> DataFrame:
    """Aggregate filed sales and VAT by month and ``issuer`` column, net of credit notes."""

    def sum_net(column: str) -> Column:
        return sum_money(F.expr(f"if(tipo = {codes.CREDIT_NOTE}, -{column}, {column})"))

    filed = ledger.filter(
        f"estado_id = {codes.SENT} AND tipo IN {tuple(_TOTAL_OF_TIPO)}"
    )
    return (
        filed.filter("fecha_emision IS NOT NULL")
        .join(amount_totals(amounts), "id", "left")
        .groupBy(
            issuer, F.trunc(F.to_date("fecha_emision"), "month").alias("issue_month")
        )
        .agg(
            F.count("*").alias("n_vouchers"),
            *[
                sum_money(F.expr(f"if(tipo = {tipo}, total, NULL)")).alias(name)
                for tipo, name in _TOTAL_OF_TIPO.items()
            ],
            sum_net("total").alias("net_total"),
            *[sum_net(name).alias(name) for name in AMOUNT_COLUMNS],
        )
    )


def top_failure_reasons(ledger: DataFrame, n: int) -> DataFrame:
    """Return each issuer's ``n`` most common reasons for rejected and failed vouchers.

    Messages are normalized by lowercasing ASCII letters and masking numbers. Purely numeric
    error codes are left unchanged.
    """
    text = F.translate(F.trim(null_to_empty("mensaje_error")), _UPPER, _UPPER.lower())
    reason = F.when(full_match(text, "[0-9]+"), text).otherwise(
        F.regexp_replace(text, "[0-9]+", "#")
    )
    failed = ledger.filter(F.col("estado_id").isin(codes.REJECTED, codes.ERROR))
    counts = failed.groupBy("ruc", reason.alias("reason")).agg(
        F.count("*").alias("n_vouchers")
    )
    totals = counts.groupBy("ruc").agg(F.sum("n_vouchers").alias("n_failed"))
    return (
        top_n_per_group(counts, ["ruc"], [F.desc("n_vouchers"), "reason"], n, "place")
        .join(totals, "ruc")
        .selectExpr(
            "ruc", "place", "reason", "n_vouchers", "n_vouchers / n_failed AS share"
        )
    )


def rolling_void_rate(vouchers: DataFrame) -> DataFrame:
    """Compute the rolling 7-day share of invoices and receipts now voided, per issuer and day."""
    daily = (
        vouchers.filter(
            f"tipo IN ({codes.INVOICE}, {codes.RECEIPT}) AND fecha_emision IS NOT NULL"
        )
        .groupBy("empresa_id", F.to_date("fecha_emision").alias("issue_date"))
        .agg(
            F.expr("count(*) AS n_issued"),
            F.expr(
                f"count_if(estado_id IN ({codes.VOID_REQUESTED}, {codes.VOIDING})) AS n_voided"
            ),
        )
    )
    window = (
        Window.partitionBy("empresa_id")
        .orderBy(F.unix_date("issue_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumns(
        {
            "n_issued_7d": F.sum("n_issued").over(window),
            "n_voided_7d": F.sum("n_voided").over(window),
        }
    ).withColumn("void_rate_7d", F.expr("n_voided_7d / n_issued_7d"))


def ticket_wait_times(responses: DataFrame) -> DataFrame:
    """Return each ticket's issued_at and the whole seconds until its first confirmation, if any."""
    elapsed = (
        f"(unix_micros(received_at) - unix_micros(issued_at)) div {MICROS_PER_SECOND}"
    )
    is_confirmation = "event = 'confirmed' AND received_at >= issued_at"
    return (
        replies.with_issue_time(replies.ticket_events(responses))
        .groupBy(*TICKET_KEY, "issued_at")
        .agg(F.expr(f"min(if({is_confirmation}, {elapsed}, NULL)) AS wait"))
    )


def ticket_turnaround(responses: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum wait per channel and ticket date (Lima time).

    Percentiles come from a histogram of wait times, to avoid shuffling a day's tickets to one task.
    """
    group_keys = ["channel", "ticket_date"]
    histogram = (
        ticket_wait_times(responses)
        .groupBy(
            "channel", F.to_date(to_lima_time("issued_at")).alias("ticket_date"), "wait"
        )
        .agg(F.count("*").alias("n_tickets"), F.count("wait").alias("n_confirmed"))
    )
    day_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "n_within": F.sum("n_confirmed").over(day_window.orderBy("wait")),
            "n_all": F.sum("n_confirmed").over(day_window),
        }
    )
    return cumulative.groupBy(*group_keys).agg(
        F.expr("sum(n_tickets) AS n_tickets"),
        F.expr("sum(n_confirmed) AS n_confirmed"),
        F.expr("min(if(100 * n_within >= 50 * n_all, wait, NULL)) AS median_seconds"),
        F.expr("min(if(100 * n_within >= 95 * n_all, wait, NULL)) AS p95_seconds"),
        F.expr("max(wait) AS max_seconds"),
    )


def reply_hour() -> Column:
    return period_start_micros("received_at", MICROS_PER_HOUR)


def hourly_replies(responses: DataFrame) -> DataFrame:
    """Count all replies (n_replies) and unsuccessful ones (n_bad) per channel, hour and ruc."""
    return (
        replies.normalize_replies(responses)
        .select(
            "response_id",
            "channel",
            "ruc",
            reply_hour().alias("hour"),
            F.expr("succeeded IS NOT TRUE AS is_bad"),
        )
        .distinct()
        .groupBy("channel", "hour", "ruc")
        .agg(F.count("*").alias("n_replies"), F.count_if("is_bad").alias("n_bad"))
    )


def find_outage_hours(hourly: DataFrame, min_replies: int = MIN_REPLIES) -> DataFrame:
    """Return each (channel, hour) with at least ``min_replies`` replies, over half unsuccessful."""
    return (
        hourly.groupBy("channel", "hour")
        .agg(F.sum("n_replies").alias("n_replies"), F.sum("n_bad").alias("n_bad"))
        .filter(f"n_replies >= {min_replies} AND 2 * n_bad > n_replies")
        .select("channel", "hour")
    )


def outage_hours_for_failures(failures: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the outage hours that contain any of the failures (channel, received_at).

    The Bloom filter may admit a few extra hours, but keeps or drops an hour's replies together,
    so hourly counts are complete. Dropped replies are neither parsed nor shuffled.
    """
    hours = failures.select("channel", reply_hour().alias("hour"))
    candidates = bloom_filter_rows(
        responses.withColumn("hour", reply_hour()), hours, hours.columns
    )
    return find_outage_hours(hourly_replies(candidates))


def service_outages(responses: DataFrame, min_replies: int = MIN_REPLIES) -> DataFrame:
    """Merge each channel's consecutive outage hours and count the replies and affected issuers."""
    hourly = stage(hourly_replies(responses))
    # Gaps and islands: the hour minus its row number is constant across consecutive outage hours.
    row_number = F.row_number().over(Window.partitionBy("channel").orderBy("hour"))
    outage_hours = find_outage_hours(hourly, min_replies).withColumn(
        "outage", F.col("hour") - row_number * MICROS_PER_HOUR
    )
    return (
        skew_join(hourly, outage_hours, ["channel", "hour"])
        .groupBy("channel", "outage")
        .agg(
            F.expr("timestamp_micros(min(hour)) AS outage_start"),
            F.expr(f"timestamp_micros(max(hour) + {MICROS_PER_HOUR}) AS outage_end"),
            F.expr("sum(n_replies) AS n_replies"),
            F.expr("sum(n_bad) AS n_bad"),
            F.expr("count(DISTINCT if(n_bad > 0, ruc, NULL)) AS n_issuers"),
        )
        .drop("outage")
    )
