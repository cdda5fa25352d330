"""Nightly incremental summary job, for a ledger that other writers also insert into and update."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.operators.queues import SUMMARY_BUILD, queued_vouchers
from voucherflow.plans.ledger import merge_updates
from voucherflow.plans.summaries import summarize_receipts
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.arrivals import mark_initial_vouchers_read
from voucherflow.sources.scratch import stage
from voucherflow.sources.tables import Tables
from voucherflow.sources.tally import Tally
from voucherflow.sources.warehouse import (
    STAGED_ARRIVALS_TABLE,
    Changes,
    Warehouse,
    without_draft_changes,
)


def run_night(
    spark: SparkSession, source: str, output: str, settings: Settings = OCTOBER_CLOSE
) -> DataFrame:
    """Ingest new vouchers and writes from the source, then summarize the pending receipts.

    New rows are detected automatically, and previously ingested rows never overwrite later
    changes. A write whose voucher has not arrived yet is deferred until it does.

    Returns every voucher with its nightly ingestion date, its state, the number of summaries in
    this warehouse that contain it, and the date and number of the latest one.
    """
    steps = {
        "take_in": partial(_ingest_source_changes, settings=settings),
        "build_summaries": partial(_summarize_pending_receipts, settings=settings),
    }
    warehouse = Warehouse(spark, source, output)
    tables = warehouse.run_steps(settings.run_id("night"), steps, holds_arrivals=True)
    summary_stats = (
        tables["summary_lines"]
        .selectExpr("voucher_id AS id", "struct(run_date, summary_no) AS summary")
        .groupBy("id")
        .agg(F.count_distinct("summary").alias("n"), F.max("summary").alias("last"))
    )
    return (
        tables["vouchers"]
        .join(tables["taken_vouchers"], "id", "left")
        .join(summary_stats, "id", "left")
        .selectExpr(
            "id",
            "taken_on",
            "estado_id",
            "coalesce(n, 0) AS n_summaries",
            "last.run_date",
            "last.summary_no",
        )
    )


def _ingest_source_changes(tables: Tables, settings: Settings) -> Changes:
    newly_ingested = _find_uningested_ids(tables).withColumn(
        "taken_on", F.lit(settings.run_date)
    )
    merged = merge_updates(
        without_draft_changes(tables),
        only_new=True,
        arrived=tables.get(STAGED_ARRIVALS_TABLE),
    )
    return (
        mark_initial_vouchers_read(tables)
        + merged
        + Changes(append={"taken_vouchers": newly_ingested})
    )


def _find_uningested_ids(tables: Tables) -> DataFrame:
    """Return voucher ids no nightly run has ingested: new arrivals and any added by other jobs."""
    ids = tables["vouchers"].select("id")
    if "taken_vouchers" not in tables:
        return ids
    stored_tally = tables.layout("vouchers").tally
    ingested_tally = tables.layout("taken_vouchers").tally
    if (
        stored_tally
        and ingested_tally
        and Tally(*stored_tally) == Tally(*ingested_tally)
    ):
        # The stored ledger matches what earlier runs ingested, so neither table needs a scan.
        return (
            tables[STAGED_ARRIVALS_TABLE].select("id")
            if STAGED_ARRIVALS_TABLE in tables
            else ids.limit(0)
        )
    # The join key is not skewed, and a plain join preserves the ledger's bucketing.
    return ids.join(tables["taken_vouchers"], "id", "left_anti")


def _summarize_pending_receipts(tables: Tables, settings: Settings) -> Changes:
    """Summarize pending receipts, staged because both the amounts lookup and join read them."""
    pending = queued_vouchers(
        tables["vouchers"], tables["issuers"], [SUMMARY_BUILD], cutoff=None
    )
    return summarize_receipts(tables, settings, among=stage(pending))
