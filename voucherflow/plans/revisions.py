"""Track voucher changes between ledger versions and their effect on tax totals.

A run overwrites only the partitions it modifies, so only those need to be compared. Both snapshots
and the amounts table are bucketed by voucher ID, so Spark joins them without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.operators import reports, revisions
from voucherflow.operators.joins import semi_join
from voucherflow.operators.ledger import join_issuers
from voucherflow.plans.ledger import merge_updates
from voucherflow.plans.outputs import add_run_timestamp
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.partitions import number_of, read_table
from voucherflow.sources.schemas import BUCKET_SORT_COLUMNS, TAX_MONTH_KEY
from voucherflow.sources.scratch import stage
from voucherflow.sources.tables import Tables
from voucherflow.sources.warehouse import Changes, Warehouse

TOTALS = "tax_totals"
RESTATEMENTS = "tax_restatements"
# Single-row watermark table holding the ledger version that the totals reflect.
_TOTALLED = "tax_totals_version"


def prune_to_changed_partitions(
    before: Tables, after: Tables, *table_names: str
) -> tuple[Tables, Tables]:
    """Prune the named bucketed tables in both snapshots to partitions where any of them changed.

    Skips pruning if any table is still read from the source or the bucket counts differ.
    """
    shard_counts = {
        tables.layout(name).n_shards
        for tables in (before, after)
        for name in table_names
    }
    if len(shard_counts) > 1 or None in shard_counts:
        return before, after
    changed_partitions = {
        number_of(folder)
        for name in table_names
        for folder in set(before.layout(name).folders) ^ set(after.layout(name).folders)
    }

    def prune_snapshot(tables: Tables) -> Tables:
        return tables.substituting(
            **{
                name: read_table(
                    tables.spark, name, tables.layout(name), changed_partitions
                )
                for name in table_names
            }
        )

    return prune_snapshot(before), prune_snapshot(after)


def ledger_changes(
    spark: SparkSession, root: str, since: int | None = None, until: int | None = None
) -> DataFrame:
    """Return vouchers inserted or updated by the warehouse's latest run, with old and new values.

    Pass the versions ``since`` and ``until`` to get the net changes across several runs. Version 0
    is the current state of the source.
    """
    warehouse = Warehouse(spark, None, root)
    latest = warehouse.latest()
    until = latest.version if until is None else until
    since = until - 1 if since is None else since
    if not 0 <= since <= until <= latest.version:
        raise ValueError(
            f"{root} has no versions {since} to {until}; its last is {latest.version}"
        )
    warehouse = Warehouse(spark, latest.source, root)
    before, after = prune_to_changed_partitions(
        warehouse.version(since), warehouse.version(until), "vouchers"
    )
    return revisions.diff_vouchers(before["vouchers"], after["vouchers"])


def refresh_tax_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Incrementally refresh the materialized monthly tax totals for each issuer.

    The first run aggregates the full ledger. Later runs compare only the partitions overwritten
    since the previous refresh and append the deltas to tax_restatements. Returns the same rows as
    monthly_tax_totals.
    """
    published = _run_totals_refresh(
        Warehouse(spark, source, output), settings, "tax_totals"
    )
    return _replace_issuer_id_with_ruc(published[TOTALS], published)


def restate_tax_months(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Apply the update feed and report the changes to each issuer's monthly tax totals.

    Late acceptances and voids apply to the voucher's issue month, whose tax return may already be
    filed. Returns the deltas for months in which any measure changed. A restarted job resumes
    and returns the same rows unless another job has modified the ledger in the meantime.
    """
    warehouse = Warehouse(spark, source, output)
    _run_totals_refresh(warehouse, settings, "tax_totals_before_feed")
    warehouse.run(settings.run_id("restating_feed"), merge_updates)
    published = _run_totals_refresh(warehouse, settings, "tax_totals_after_feed")
    return _replace_issuer_id_with_ruc(
        published.written(RESTATEMENTS).drop("run_at"), published
    )


def _run_totals_refresh(warehouse: Warehouse, settings: Settings, name: str) -> Tables:
    def build_refresh_changes(tables: Tables) -> Changes:
        version_df = tables.spark.range(0, 1, 1, 1).select(
            F.lit(tables.version + 1).alias("version")
        )
        watermark_update = Changes(replace={_TOTALLED: version_df})
        if _TOTALLED not in tables or _is_inherited(tables, warehouse):
            return watermark_update + _initialize_totals(tables)
        baseline_tables = warehouse.version(tables[_TOTALLED].first().version)
        return watermark_update + _build_restatement_changes(
            baseline_tables, tables, settings
        )

    return warehouse.run(settings.run_id(name), build_refresh_changes)


def _is_inherited(tables: Tables, warehouse: Warehouse) -> bool:
    """Check whether the totals come from an upstream warehouse and so use its version numbers."""
    return tables.layouts[_TOTALLED] == warehouse.version(0).layouts.get(_TOTALLED)


def _initialize_totals(tables: Tables) -> Changes:
    """Compute full totals and copy their inputs into the warehouse, as source files may change."""
    tables_to_copy = {
        name: tables[name] for name in BUCKET_SORT_COLUMNS if name not in tables.layouts
    }
    return Changes(replace={TOTALS: _compute_tax_totals(tables), **tables_to_copy})


def _build_restatement_changes(
    baseline_tables: Tables, tables: Tables, settings: Settings
) -> Changes:
    before, after = prune_to_changed_partitions(
        baseline_tables, tables, *BUCKET_SORT_COLUMNS
    )
    deltas_df = stage(
        revisions.subtract_totals(
            _compute_tax_totals(after), _compute_tax_totals(before)
        )
    )
    stored_totals_df = semi_join(
        tables.near(TOTALS, deltas_df), deltas_df, TAX_MONTH_KEY
    )
    updated_totals_df = stage(revisions.add_totals(deltas_df, stored_totals_df))
    return Changes(
        append={RESTATEMENTS: add_run_timestamp(deltas_df, settings)},
        upsert={TOTALS: updated_totals_df.filter("n_vouchers > 0")},
        remove={TOTALS: updated_totals_df.filter("n_vouchers = 0")},
    )


def _compute_tax_totals(tables: Tables) -> DataFrame:
    """Compute monthly totals by issuer ID so they stay valid if one is registered or renamed."""
    return reports.monthly_tax_totals(
        tables["vouchers"], tables["amounts"], issuer="empresa_id"
    )


def _replace_issuer_id_with_ruc(totals_df: DataFrame, tables: Tables) -> DataFrame:
    return join_issuers(totals_df, tables["issuers"]).select(
        "ruc", *totals_df.drop("empresa_id").columns
    )
