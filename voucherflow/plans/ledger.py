"""Jobs that publish the ledger, and apply and audit its update feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.operators import updates
from voucherflow.operators.joins import semi_join, anti_join
from voucherflow.operators.ledger import join_issuers, with_amount_totals
from voucherflow.plans.inputs import load_ledger_with_issuers
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.partitions import (
    PARTITION,
    TableLayout,
    number_of,
    partition_id_expr,
)
from voucherflow.sources.schemas import (
    AMOUNT_COLUMNS,
    BUCKET_SORT_COLUMNS,
    STATE_COLUMNS,
    VOUCHER_COLUMNS,
)
from voucherflow.sources.scratch import stage, staged_result
from voucherflow.sources.tables import Tables
from voucherflow.sources.warehouse import Changes, Warehouse, open_tables


def join_ledger(tables: Tables) -> Changes:
    """Build the ``ledger`` table and quarantine vouchers with an unknown issuer."""
    ledger = with_amount_totals(
        load_ledger_with_issuers(tables), tables["amounts"]
    ).select(
        "id",
        "empresa_id",
        "ruc",
        "channel",
        "tipo",
        "serie",
        "correlativo",
        "fecha_emision",
        "total",
        "estado_id",
        "mensaje_error",
        "n_amounts",
        *AMOUNT_COLUMNS,
    )
    orphans = join_issuers(tables["vouchers"], tables["issuers"], "left_anti")
    return Changes(
        replace={"ledger": ledger, "orphan_vouchers": orphans.select(*VOUCHER_COLUMNS)}
    )


def merge_updates(
    tables: Tables, only_new: bool = False, arrived: DataFrame | None = None
) -> Changes:
    """Apply the update feed, tracking the applied writes and the last write to each column.

    With ``only_new``, writes that have not been applied yet are processed as a separate feed. They
    take effect even if an earlier run has applied a write with a higher seq. ``arrived`` contains
    new vouchers that are not in the ledger yet; the writes are applied to them too.
    """
    feed = tables["voucher_updates"]
    new_writes = anti_join(feed, tables.near("applied_writes", feed), ["seq"])
    feed = stage(new_writes) if only_new else feed
    vouchers = tables.near("vouchers", feed)
    watermarks = tables.near("write_marks", feed)
    merged = updates.merge_writes(vouchers, feed, watermarks, override=only_new)
    if arrived is not None:
        # Merge separately, because a union before the join would lose the ledger's bucketing.
        merged = merged.unionByName(
            updates.merge_writes(arrived, feed, watermarks, override=only_new)
        )
    merged = stage(merged)
    applied = semi_join(feed if only_new else new_writes, merged, updates.WRITE_KEY)
    return Changes(
        append={"applied_writes": applied.select("seq").distinct()},
        upsert={
            "vouchers": merged.select(*VOUCHER_COLUMNS),
            "write_marks": merged.select("id", "n_writes", *updates.MARK_COLUMNS),
            "unmatched_writes": updates.unmatched_writes(feed, merged),
        },
    )


def load_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Publish and return one table of vouchers with their issuer, channel and tax totals."""
    warehouse = Warehouse(spark, source, output)
    return warehouse.run(settings.run_id("load_ledger"), join_ledger)["ledger"]


def apply_voucher_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Merge the update feed into a new ledger version, using last-write-wins per column.

    Returns every voucher in that version with the number of writes it received.
    """
    published = Warehouse(spark, source, output).run(
        settings.run_id("updates"), merge_updates
    )
    write_counts = published.written("write_marks").select("id", "n_writes")
    return (
        published["vouchers"]
        .join(write_counts, "id", "left")
        .selectExpr(
            "id", "empresa_id", *STATE_COLUMNS, "coalesce(n_writes, 0) AS n_writes"
        )
    )


@staged_result
def voucher_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Build each voucher's state history from the update feed, with validity periods (SCD2)."""
    tables = open_tables(spark, source)
    return updates.status_history(tables["vouchers"], tables["voucher_updates"])


@staged_result
def transition_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count state transitions in the update feed, and flag those the lifecycle doesn't allow."""
    tables = open_tables(spark, source)
    return updates.transition_counts(tables["vouchers"], tables["voucher_updates"])


def daily_state_counts(
    spark: SparkSession,
    source: str,
    first_day: date = date(2024, 11, 1),
    n_days: int = 7,
) -> DataFrame:
    """Reconstruct end-of-day voucher counts per issuer and state from the update feed."""
    tables = open_tables(spark, source)
    return updates.daily_state_counts(
        tables["vouchers"], tables["voucher_updates"], first_day, n_days
    )


def bucket_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Bucket vouchers and amounts by voucher id, so later jobs can join them without a shuffle.

    Run it on a new warehouse, and again when the ledger has outgrown its bucket count. Returns
    the voucher count and the matching amounts row count for each partition.
    """

    def bucket_tables(tables: Tables) -> Changes:
        return Changes(replace={name: tables[name] for name in BUCKET_SORT_COLUMNS})

    published = Warehouse(spark, source, output).run(
        settings.run_id("bucket_ledger"), bucket_tables
    )
    partition = partition_id_expr(
        "vouchers", published.layout("vouchers").n_shards
    ).alias(PARTITION)
    return (
        with_amount_totals(published["vouchers"], published["amounts"])
        .groupBy(partition)
        .agg(F.count("*").alias("n_vouchers"), F.sum("n_amounts").alias("n_amounts"))
    )


def compact_warehouse(
    spark: SparkSession,
    root: str,
    settings: Settings = OCTOBER_CLOSE,
    min_folders: int = 16,
) -> DataFrame:
    """Compact the logs and tables that average at least ``min_folders`` folders per partition.

    Partitioned tables are repartitioned to suit their current size. Nothing is deleted, so
    earlier versions stay readable. Returns the names of the rewritten tables.
    """

    def is_fragmented(layout: TableLayout) -> bool:
        n_partitions = (
            len(set(map(number_of, layout.folders))) if layout.n_shards else 1
        )
        return len(layout.folders) >= min_folders * max(n_partitions, 1)

    def compact(tables: Tables) -> Changes:
        fragmented = [
            name for name, layout in tables.layouts.items() if is_fragmented(layout)
        ]
        return Changes(replace={name: tables.held(name) for name in fragmented})

    published = Warehouse(spark, None, root).run(settings.run_id("compact"), compact)
    return spark.createDataFrame(
        [(name,) for name in published.outputs], "table string"
    )
