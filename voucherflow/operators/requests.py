"""Validate, route and parse requests to the intake endpoints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions import names, paths, payloads
from voucherflow.functions.common import first_matching_label, sum_money
from voucherflow.operators.joins import skew_join
from voucherflow.operators.ledger import issuer_channel

ACCEPTED = "accepted"
ARRIVAL_ORDER = ("received_at", "request_id")

# Rules that reject a request before any ledger lookup. The first matching rule is reported.
REJECTION_RULES = {
    "wrong_method": "method != 'POST'",
    "unknown_issuer": "empresa_id IS NULL",
    "bad_name": "stem IS NULL",
    "unknown_name_issuer": "name_empresa_id IS NULL",
    "unsupported_type": "route IS NULL",
}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by request_id. Duplicates are combined map-side, before the shuffle."""
    return requests.dropDuplicates(["request_id"])


def earliest(
    requests: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first request per key, aggregating to avoid sorting a key's rows in one task."""
    first_row = F.min_by(F.struct(*requests.columns), F.struct(*order_by))
    return requests.groupBy(*keys).agg(first_row.alias("first")).select("first.*")


def with_name_parts(requests: DataFrame) -> DataFrame:
    """Add stem, name_ruc, type_code, serie and correlativo; all null for a malformed file name."""
    return requests.withColumn("stem", names.extract_valid_stem()).withColumns(
        {"name_ruc": names.name_ruc("stem"), **names.parse_document_id("stem")}
    )


def with_route(requests: DataFrame) -> DataFrame:
    """Add the route struct (doc_kind, tipo, wants_pdf, ack); null if the type is unsupported."""
    routes = ", ".join(
        f"'{route.channel} {route.endpoint} {route.type_code}', struct("
        f"'{route.doc_kind}' AS doc_kind, {route.tipo} AS tipo,"
        f" {route.wants_pdf} AS wants_pdf, '{route.ack}' AS ack)"
        for route in codes.ROUTES
    )
    route_key = "concat(channel, ' ', endpoint, ' ', type_code)"
    return requests.withColumn(
        "route", F.expr(f"try_element_at(map({routes}), {route_key})")
    )


def with_issuer(requests: DataFrame, issuers: DataFrame, prefix: str = "") -> DataFrame:
    """Look up ``{prefix}ruc`` and add ``{prefix}empresa_id``; null for an unknown issuer."""
    issuer_ids = issuers.selectExpr(f"ruc AS {prefix}ruc", f"id AS {prefix}empresa_id")
    return skew_join(requests, issuer_ids, [f"{prefix}ruc"], "left")


def with_payload_pairs(requests: DataFrame, condition: str = "true") -> DataFrame:
    """Add ``pairs``, the payload's ordered key-value pairs; null unless ``condition`` holds."""
    text = F.when(F.expr(condition), payloads.payload_text())
    # Each step references its input several times, so use a column to avoid re-evaluating it.
    return (
        requests.withColumn("pairs", payloads.pieces(text))
        .withColumn("pairs", payloads.drop_trailing_empty("pairs"))
        .withColumn("pairs", payloads.pairs("pairs"))
    )


def rejection_reason(*reasons: str) -> Column:
    """Return the first of the given rejection reasons whose rule matches, or null."""
    return first_matching_label({reason: REJECTION_RULES[reason] for reason in reasons})


def filter_valid_posts(requests: DataFrame, issuers: DataFrame) -> DataFrame:
    """Filter to POST requests with a valid file name and a known issuer, keeping duplicates."""
    posts = with_name_parts(requests.filter("method = 'POST'")).filter(
        "stem IS NOT NULL"
    )
    return with_issuer(posts, issuers).filter("empresa_id IS NOT NULL")


def route_requests(requests: DataFrame) -> DataFrame:
    """Return each request's rejection reason or document kind, and the ack for the caller."""
    routed = with_route(with_name_parts(deduplicate_requests(requests))).withColumn(
        "reject_reason",
        rejection_reason("wrong_method", "bad_name", "unsupported_type"),
    )
    return routed.selectExpr(
        "request_id",
        "reject_reason",
        "if(reject_reason IS NULL, route.doc_kind, NULL) AS doc_kind",
        "reject_reason IS NULL AND route.wants_pdf AS wants_pdf",
        f"if(reject_reason = 'wrong_method', '{codes.WRONG_METHOD_ACK}', route.ack) AS ack",
    )


def validate_issuers(requests: DataFrame, issuers: DataFrame) -> DataFrame:
    """Check that each request's sender is a known issuer matching the file name and channel."""
    senders = issuers.select(
        "ruc",
        F.expr("id AS empresa_id"),
        "razon_social",
        issuer_channel().alias("own_channel"),
    )
    parsed = with_issuer(
        with_name_parts(deduplicate_requests(requests)), issuers, "name_"
    )
    status = F.coalesce(
        rejection_reason("unknown_issuer", "bad_name", "unknown_name_issuer"),
        first_matching_label(
            {
                "other_issuer": "name_ruc != ruc",
                "other_channel": "NOT channel <=> own_channel",
            },
            otherwise="ok",
        ),
    )
    return skew_join(parsed, senders, ["ruc"], "left").select(
        "request_id", "empresa_id", "razon_social", "name_ruc", status.alias("status")
    )


def parse_names(requests: DataFrame) -> DataFrame:
    """Parse each request's file name into a validation status and, if valid, its components."""
    status = first_matching_label(
        {
            "missing": "coalesce(nombre, '') = ''",
            "bad_extension": f"NOT endswith(nombre, '{names.REQUEST_EXTENSION}')",
            "bad_shape": "stem IS NULL",
        },
        otherwise="ok",
    )
    name_columns = ("stem", "name_ruc", "type_code", "serie", "correlativo")
    parsed = with_name_parts(deduplicate_requests(requests))
    return parsed.select("request_id", status.alias("status"), *name_columns)


def normalize_payloads(requests: DataFrame) -> DataFrame:
    """Return each request's payload text, normalized for its endpoint."""
    text = payloads.payload_text().alias("payload_text")
    return deduplicate_requests(requests).select("request_id", text)


def explode_payload_pairs(requests: DataFrame) -> DataFrame:
    """Explode payloads to one row per key-value pair. is_last flags each key's effective value."""
    # A non-outer explode would make Spark parse each payload again to filter out empty arrays.
    parsed = with_payload_pairs(deduplicate_requests(requests))
    exploded = parsed.select("request_id", F.posexplode_outer("pairs")).filter(
        "pos IS NOT NULL"
    )
    pairs = exploded.selectExpr(
        "request_id",
        "pos + 1 AS pair_no",
        "col.key AS pair_key",
        "col.value AS pair_value",
    )
    # Deduplication already partitioned the rows by request_id, so this window adds no shuffle.
    last_pair_no = F.max("pair_no").over(Window.partitionBy("request_id", "pair_key"))
    return pairs.withColumn("is_last", F.col("pair_no") == last_pair_no)


def payload_files(parsed: DataFrame) -> DataFrame:
    """Select each request's ``json`` payload with its issuer and staging path."""
    return parsed.select(
        "ruc", paths.request_path("json").alias("path"), "request_id", "json"
    )


def first_payload_files(requests: DataFrame, issuers: DataFrame) -> DataFrame:
    """Return the JSON payload of the first valid request for each staging path."""
    candidates = filter_valid_posts(requests, issuers).select(
        *requests.columns, paths.request_path("json").alias("path")
    )
    first_requests = with_payload_pairs(earliest(candidates, ["path"], ARRIVAL_ORDER))
    return payload_files(
        first_requests.withColumn("json", F.to_json(payloads.fields("pairs")))
    )


def find_conflicting_resends(requests: DataFrame) -> DataFrame:
    """Find documents requested more than once. n_payloads > 1 indicates a conflicting resend."""
    document_key = ["ruc", "type_code", "serie", "correlativo"]
    posts = requests.filter(
        f"method = 'POST' AND ruc IS NOT NULL AND endpoint IN {codes.DOCUMENT_ENDPOINTS}"
    )
    # Compare payloads by digest to avoid shuffling their bytes.
    digest = "sha2(concat(coalesce(texto, X''), coalesce(texto_2, X'')), 256) AS digest"
    valid_posts = with_name_parts(posts).filter("stem IS NOT NULL")
    return (
        valid_posts.selectExpr(*document_key, *ARRIVAL_ORDER, digest)
        .distinct()
        .groupBy(*document_key)
        .agg(
            F.count("*").alias("n_requests"),
            F.min_by("request_id", F.struct(*ARRIVAL_ORDER)).alias("first_request_id"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count_distinct("digest").alias("n_payloads"),
        )
        .filter("n_requests > 1")
    )


def instalment_schedule(requests: DataFrame, issuers: DataFrame) -> DataFrame:
    """Aggregate the instalments in credit sale requests by issuer and due month.

    Only the first request for each sale counts. Instalments without a valid date get a null month.
    """
    posts = filter_valid_posts(
        requests.filter(F.col("endpoint") == codes.CREDIT_SALE), issuers
    )
    sales = earliest(
        with_route(posts).filter("route IS NOT NULL"),
        ["ruc", "type_code", "serie", "correlativo"],
        ARRIVAL_ORDER,
    )
    return (
        with_payload_pairs(sales)
        .select("ruc", "request_id", F.inline(payloads.parse_instalments("pairs")))
        .groupBy("ruc", F.trunc("due_date", "month").alias("due_month"))
        .agg(
            F.count_distinct("request_id").alias("n_sales"),
            F.count("*").alias("n_instalments"),
            sum_money("amount").alias("amount_due"),
        )
    )
