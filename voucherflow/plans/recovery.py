"""Jobs that repair the ledger and the file store from the reply log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.common import fingerprint_columns
from voucherflow.operators import recovery
from voucherflow.operators.joins import flag_key_exists
from voucherflow.plans.inputs import load_ledger_with_issuers, read_stored_files
from voucherflow.plans.outputs import add_run_timestamp
from voucherflow.plans.workers import record_worker_results
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.scratch import stage
from voucherflow.sources.tables import Tables
from voucherflow.sources.warehouse import Changes, Warehouse

_FAILURE = (
    "id",
    "response_id",
    "operation",
    "retried",
    "estado_id",
    "mensaje_error",
    "n_ticket",
)


def retry_failed_calls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Requeue vouchers, summaries, voids and polls that failed with a transient error.

    Workers skip vouchers in the error state. Each failure is retried once, after which workers wait
    for a newer reply. Returns every voucher that was in error, with its failure and its state after
    the run. The failed_calls table also records its previous message.
    """

    def retry(tables: Tables) -> Changes:
        failed = load_ledger_with_issuers(tables).filter(
            f"estado_id = {codes.ERROR} AND channel IS NOT NULL"
        )
        failures = stage(recovery.with_failure(failed, tables["responses"]))
        failures = recovery.flag_retryable(failures, tables["responses"])
        should_retry = F.col("retryable")
        if "worker_log" in tables:
            prior_retries = (
                tables["worker_log"]
                .filter("outcome = 'requeued'")
                .select("id", "response_id")
            )
            failures = flag_key_exists(
                failures, prior_retries.distinct(), "was_retried"
            )
            should_retry &= ~F.col("was_retried")
        results = stage(
            recovery.requeue_retried(failures.withColumn("retried", should_retry))
        )
        requeued = results.filter("retried").selectExpr(
            "*",
            "'retry' AS queue",
            "'requeued' AS outcome",
            "true AS is_settled",
            "struct(response_id) AS reply",
        )
        report = add_run_timestamp(
            results.select(*_FAILURE, "former_message"), settings
        )
        return record_worker_results(requeued, settings) + Changes(
            append={"failed_calls": report}
        )

    published = Warehouse(spark, source, output).run(
        settings.run_id("retry_failed_calls"), retry
    )
    return published.written("failed_calls").select(*_FAILURE)


def restore_lost_acknowledgements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Recover acknowledgements that the ledger references but that are missing or empty.

    Returns each affected path, either as restored, with the size and digest of the stored file, or
    with the reason it could not be restored: no_reply or no_bytes.
    """

    def restore(tables: Tables) -> Changes:
        missing = stage(
            recovery.lost_acknowledgements(
                load_ledger_with_issuers(tables), read_stored_files(tables)
            )
        )
        results = stage(recovery.recover_acknowledgements(missing, tables["responses"]))
        restored = results.filter("content IS NOT NULL")
        return Changes(
            replace={"lost_acknowledgements": results.drop("ruc", "content")},
            upsert={
                "artifacts": restored.select("path", "content"),
                "acknowledgements": restored.select("ruc", "path", "response_id"),
            },
        )

    published = Warehouse(spark, source, output).run(
        settings.run_id("restore"), restore
    )
    fingerprints = published.written("artifacts").select(
        "path", *fingerprint_columns("content")
    )
    return published["lost_acknowledgements"].join(fingerprints, "path", "left")
