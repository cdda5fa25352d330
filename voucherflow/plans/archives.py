"""Export issuers' records as one archive per issuer and month."""

import hashlib
from collections.abc import Callable, Sequence
from contextvars import copy_context
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.functions.common import first_matching_label
from voucherflow.operators import archives
from voucherflow.operators.ledger import join_issuers
from voucherflow.operators.parts import as_single_parts
from voucherflow.plans.inputs import read_stored_files
from voucherflow.plans.outputs import add_run_timestamp
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources import artifact_folders
from voucherflow.sources.schemas import ARCHIVE_KEY
from voucherflow.sources.scratch import stage
from voucherflow.sources.tables import Tables
from voucherflow.sources.tally import (
    check_ledger_totals,
    check_no_rows,
    observe_control_totals,
    compute_control_totals,
)
from voucherflow.sources.warehouse import Changes, Warehouse, open_tables

VOLUMES = "archive_volumes"


def build_archives(
    tables: Tables,
    settings: Settings,
    ruc: str | None = None,
    month: date | None = None,
    unpack: Callable[[DataFrame], Sequence[DataFrame]] = archives.read_volumes,
) -> Changes:
    """Rebuild the archives, optionally filtered by issuer, month or both.

    ``unpack`` reads the written volumes back for validation.
    """
    is_selected = F.lit(True) if ruc is None else F.col("ruc") == ruc
    if month is not None:
        is_selected &= F.col("issue_month") == month.replace(day=1)
    ledger = archives.with_issue_month(
        join_issuers(tables["vouchers"], tables["issuers"], "left")
    )
    reason = first_matching_label(
        {"unknown_issuer": "ruc IS NULL", "undated": "issue_month IS NULL"}
    )
    selected = ledger.filter(is_selected).withColumn("reason", reason)
    selected, expected_totals = observe_control_totals(
        selected.select(*archives.ARCHIVED_COLUMNS, "empresa_id", "reason")
    )
    selected = stage(selected)
    vouchers = selected.filter("reason IS NULL")
    excluded, excluded_totals = observe_control_totals(
        selected.filter("reason IS NOT NULL")
    )
    files = read_stored_files(tables, archives.referenced_paths(vouchers))
    register = stage(archives.build_register(vouchers, files))

    def validate_archives(output_tables: Tables) -> None:
        register_rows, extracted = unpack(output_tables.written(VOLUMES))
        check_ledger_totals(
            expected_totals(),
            compute_control_totals(register_rows).plus(excluded_totals()),
        )
        check_no_rows(
            "archive and register disagree",
            archives.find_mismatched_files(register_rows, extracted),
        )

    is_unarchived = F.col("status").isin(archives.MISSING, archives.REFUSED)
    unarchived_files = (
        archives.explode_register_files(register).filter(is_unarchived).drop("sha256")
    )
    keys_to_remove = {}
    if VOLUMES in tables:
        keys_to_remove[VOLUMES] = stage(
            tables[VOLUMES].filter(is_selected).select(*ARCHIVE_KEY).distinct()
        )
    return Changes(
        append={
            "unarchived_files": add_run_timestamp(unarchived_files, settings),
            "unarchived_vouchers": add_run_timestamp(
                excluded.select("id", "empresa_id", "reason"), settings
            ),
        },
        upsert={VOLUMES: archives.pack_volumes(register, files)},
        remove=keys_to_remove,
        checks=[validate_archives],
    )


def export_monthly_archives(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
    ruc: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Pack each issuer's vouchers, documents and acknowledgements into monthly ZIP files.

    Pass ``ruc``, ``month`` or both to rebuild only those archives; the others are unchanged.
    Files that are missing, unsafe or in another issuer's folder are listed in unarchived_files, and
    vouchers without an issuer or a date in unarchived_vouchers. An archive is published only after
    it has been unpacked and validated against its register.

    Returns the vouchers read back from the newly built archives, with the status and digest of
    their files.
    """
    caller_context = copy_context()
    cached_contents = []

    def unpack_once(volumes: DataFrame) -> Sequence[DataFrame]:
        """Cache the unpacked volumes outside the job's workspace so the result can reuse them."""
        if not cached_contents:
            cached_contents.extend(caller_context.run(archives.read_volumes, volumes))
        return cached_contents

    filter_hash = hashlib.sha256(f"{ruc} {month}".encode()).hexdigest()[:12]
    job = partial(
        build_archives, settings=settings, ruc=ruc, month=month, unpack=unpack_once
    )
    published = Warehouse(spark, source, output).run(
        settings.run_id(f"archives_{filter_hash}"), job
    )
    # An already published run skips validation, so the cache is still empty in that case.
    is_validated = bool(cached_contents)
    return archives.archived_vouchers(
        *unpack_once(published.written(VOLUMES)), is_validated
    )


def deliver_monthly_archives(
    spark: SparkSession, source: str, output: str, ruc: str | None = None
) -> DataFrame:
    """Write a warehouse's archives as ZIP files to a new folder, with one subfolder per issuer.

    Returns each volume's issuer, month and path, with a ``problem`` if it could not be written.
    """
    volumes = open_tables(spark, source)[VOLUMES]
    selected = volumes if ruc is None else volumes.filter(F.col("ruc") == ruc)
    artifact_folders.write_artifact_folders(as_single_parts(selected), output)
    return artifact_folders.with_export_problem(selected).drop("content")
