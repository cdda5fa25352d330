"""Incremental ingestion of vouchers and amounts added to the source after the initial load."""

from dataclasses import replace

from pyspark.sql import DataFrame

from voucherflow.operators.joins import semi_join, anti_join, bloom_filter_rows
from voucherflow.sources.changes import LEDGER, Changes, write_changes
from voucherflow.sources.files import Location
from voucherflow.sources.increments import read_increment
from voucherflow.sources.schemas import DOCUMENT_KEY, TABLE_KEYS
from voucherflow.sources.tables import Tables


class IdCollisionError(RuntimeError):
    """Raised when a new source voucher has an id that intake assigned to a different voucher."""


def ingest_new_vouchers(
    tables: Tables, folder: str, staging_table: str | None = None
) -> Tables:
    """Return the tables with new source vouchers and amounts, writing any changes to ``folder``.

    Only unseen voucher ids are ingested, so previously loaded rows cannot overwrite job updates.
    No data is read if the source files are unchanged. New vouchers are appended to the ledger, or
    to ``staging_table`` if one is given.
    """
    source_stamps, changes = {}, Changes()
    for name, find_new_rows in {
        "vouchers": _find_new_vouchers,
        "amounts": _find_new_amounts,
    }.items():
        if not tables.in_source(name):
            continue
        source_stamps[name] = Location(
            tables.spark, f"{tables.source}/{name}.parquet"
        ).stamp()
        if name in tables.layouts and source_stamps[name] != tables.source_stamps.get(
            name
        ):
            rows, checkpoint_changes = read_increment(
                tables, name, TABLE_KEYS[name][0], "ledger"
            )
            if checkpoint_changes:
                changes += checkpoint_changes + Changes(
                    append={name: find_new_rows(rows, tables)}
                )
    if staging_table and LEDGER in changes.append:
        appends = dict(changes.append)
        appends[staging_table] = anti_join(
            appends.pop(LEDGER), tables.get(staging_table), ["id"]
        )
        changes = replace(changes, append=appends)
    return replace(write_changes(tables, changes, folder), source_stamps=source_stamps)


def mark_initial_vouchers_read(tables: Tables) -> Changes:
    """Mark the source vouchers as read for the run that performs the ledger's initial load.

    Without this checkpoint, the next run to find a new file compares the entire source with the
    ledger.
    """
    if LEDGER in tables.layouts:
        return Changes()
    return read_increment(tables, LEDGER, "id", "ledger").marks or Changes()


def _find_new_vouchers(arrived: DataFrame, tables: Tables) -> DataFrame:
    if "document_requests" in tables:
        document_key_expr = f"struct({', '.join(DOCUMENT_KEY)})"
        assigned_ids = tables["document_requests"].selectExpr(
            "voucher_id AS id", f"{document_key_expr} AS issued"
        )
        assigned_ids = bloom_filter_rows(assigned_ids, arrived, ["id"])
        if (
            collision := arrived.join(assigned_ids, "id")
            .filter(f"{document_key_expr} != issued")
            .first()
        ):
            raise IdCollisionError(
                f"voucher {collision.id} of the source is not the one that intake gave this id; "
                "renumber it in the source, and keep the two apart with first_intake_id"
            )
    return arrived.join(tables.near("vouchers", arrived), "id", "left_anti")


def _find_new_amounts(arrived: DataFrame, tables: Tables) -> DataFrame:
    """Return source amounts not yet stored, as a multiset difference since duplicates are valid."""
    key_columns = TABLE_KEYS["amounts"]
    source_amounts = bloom_filter_rows(
        Tables(tables.spark, tables.source)["amounts"], arrived, key_columns
    )
    stored_amounts = tables.near("amounts", arrived)
    return semi_join(source_amounts, arrived, key_columns).exceptAll(
        semi_join(stored_amounts, arrived, key_columns)
    )
