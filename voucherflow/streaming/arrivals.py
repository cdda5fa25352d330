"""Ledger ingestion streams. Each micro-batch runs the corresponding batch job on the new rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.common import sum_money_columns
from voucherflow.operators.joins import semi_join, anti_join, bloom_semi_join
from voucherflow.operators.summaries import SUMMARY_KEY
from voucherflow.plans.intake import take_in_documents
from voucherflow.plans.ledger import merge_updates
from voucherflow.plans.summaries import has_receipts_to_summarize, summarize_receipts
from voucherflow.plans.voids import take_in_voids
from voucherflow.settings import OCTOBER_CLOSE, Settings
from voucherflow.sources.schemas import DOCUMENT_KEY, STATE_COLUMNS
from voucherflow.sources.tables import Tables
from voucherflow.sources.warehouse import Changes, Warehouse
from voucherflow.streaming.runner import drain, deduplicate_stream, read_stream

# Streams process requests in arrival order, since they can't wait for earlier-timestamped ones.
_STREAM_ORDER = ("request_id",)

_PENDING_RECEIPT = f"tipo = {codes.RECEIPT} AND estado_id = {codes.PENDING}"


def _read_request_stream(
    endpoints: tuple[str, ...], warehouse: Warehouse, settings: Settings
) -> DataFrame:
    requests = read_stream(warehouse, "requests", settings)
    endpoint_requests = requests.filter(F.col("endpoint").isin(*endpoints))
    return deduplicate_stream(endpoint_requests, ["request_id"], settings)


def stream_issue_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Ingest issue and credit-sale requests as they arrive.

    Recent duplicates are dropped by the state store, and older ones by checking the request
    decision log. Returns the outcome of every request processed so far.
    """

    def ingest_batch(tables: Tables, batch: DataFrame) -> Changes:
        return take_in_documents(
            tables.substituting(requests=batch), settings, order=_STREAM_ORDER
        )

    warehouse = Warehouse(spark, source, output)
    documents = _read_request_stream(codes.DOCUMENT_ENDPOINTS, warehouse, settings)
    decisions = drain(warehouse, "issue_intake", documents, ingest_batch)[
        "document_requests"
    ]
    return decisions.select("request_id", "outcome", *DOCUMENT_KEY, "total")


def stream_void_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Ingest void requests as they arrive, assigning unique, gapless sequence numbers.

    Returns every voucher voided by a request so far.
    """

    def ingest_batch(tables: Tables, batch: DataFrame) -> Changes:
        return take_in_voids(
            tables.substituting(requests=batch), settings, order=_STREAM_ORDER
        )

    warehouse = Warehouse(spark, source, output)
    void_requests = _read_request_stream(codes.VOID_ENDPOINTS, warehouse, settings)
    voids = drain(warehouse, "void_intake", void_requests, ingest_batch)["voids"]
    return voids.filter("request_id IS NOT NULL").selectExpr(
        "id AS voucher_id", "request_id", "ruc", "void_no"
    )


def stream_daily_summaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Summarize receipts as they arrive. Late receipts get an additional summary for their day.

    Incoming rows only supply receipt ids. Eligibility is based on the current ledger state, so
    receipts voided in the meantime are skipped. Receipts that other jobs marked as pending in the
    warehouse are summarized last. Returns the totals per issuer and day across all summaries.
    """

    def get_unreported_receipts(tables: Tables) -> DataFrame:
        pending = tables["vouchers"].filter(_PENDING_RECEIPT)
        if "summary_lines" not in tables:
            return pending
        reported = tables["summary_lines"].selectExpr("voucher_id AS id")
        return anti_join(pending, bloom_semi_join(reported, pending, ["id"]), ["id"])

    def summarize(tables: Tables, batch: DataFrame | None = None) -> Changes:
        unreported = get_unreported_receipts(tables)
        candidates = (
            unreported if batch is None else semi_join(unreported, batch, ["id"])
        )
        return summarize_receipts(tables, settings, among=candidates)

    warehouse = Warehouse(spark, source, output)
    has_history = warehouse.latest().version > 0
    receipts = (
        read_stream(warehouse, "vouchers", settings)
        .filter(_PENDING_RECEIPT)
        .select("id")
    )
    tables = drain(warehouse, "daily_summaries", receipts, summarize)
    if has_history and has_receipts_to_summarize(
        tables, get_unreported_receipts(tables)
    ):
        tables = warehouse.run(f"daily_summaries-after-{tables.version}", summarize)
    by_day = tables["summaries"].groupBy(*SUMMARY_KEY)
    return by_day.agg(
        F.count("*").alias("n_summaries"),
        F.sum("n_receipts").alias("n_receipts"),
        F.sum("n_lines").alias("n_lines"),
        *sum_money_columns("total", "total_igv"),
    )


def stream_ledger_upserts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = OCTOBER_CLOSE,
) -> DataFrame:
    """Upsert the update feed into the ledger. Late or duplicate updates never overwrite newer ones.

    Returns every updated voucher with its highest ``seq``.
    """

    def merge_batch(tables: Tables, batch: DataFrame) -> Changes:
        return merge_updates(tables.substituting(voucher_updates=batch))

    warehouse = Warehouse(spark, source, output)
    updates = read_stream(warehouse, "voucher_updates", settings)
    tables = drain(warehouse, "ledger_upserts", updates, merge_batch)
    updated_vouchers = tables["vouchers"].join(tables["write_marks"], "id")
    return updated_vouchers.select("id", *STATE_COLUMNS, "last_seq")
