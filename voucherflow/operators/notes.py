"""Credit and debit notes, which amend a voucher or another note."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions import names, payloads
from voucherflow.functions.common import (
    MONEY_TOTAL,
    first_matching_label,
    full_match,
    sum_money,
    map_code,
)
from voucherflow.operators import requests as rq
from voucherflow.operators.graphs import resolve_pointer_chains
from voucherflow.operators.joins import skew_join
from voucherflow.operators.ledger import lookup_vouchers
from voucherflow.sources.schemas import DOCUMENT_KEY
from voucherflow.sources.scratch import stage


def trace_notes(
    requests: DataFrame, issuers: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Resolve each incoming note's reference chain to its ``root`` voucher and ``depth``.

    ``referencia`` matches another incoming note of the same issuer first, otherwise a voucher.
    ``total`` comes from the request that intake would accept; ``has_route`` is true if one exists.
    ``status`` is resolved, circular (the chain has a cycle) or dangling (a reference is unmatched).
    """
    notes = stage(_deduplicate_notes(requests, issuers))
    references = (
        notes.select("request_id", "empresa_id", "amends")
        .withColumns(names.parse_document_id("amends"))
        .withColumn("tipo", map_code("type_code", codes.TYPE_CODE_TO_TIPO))
    )
    note_lookup = notes.selectExpr(*DOCUMENT_KEY, "request_id AS target")
    links = skew_join(references, note_lookup, DOCUMENT_KEY, "left")

    pointers = links.filter("target IS NOT NULL").selectExpr(
        "request_id AS node", "target"
    )
    terminal_notes = links.filter("target IS NULL")
    chains = resolve_pointer_chains(pointers).unionByName(
        terminal_notes.selectExpr(
            "request_id AS node", "request_id AS target", "0L AS hops"
        )
    )
    roots = lookup_vouchers(
        terminal_notes, vouchers.select("id", "total", *DOCUMENT_KEY)
    ).selectExpr("request_id AS target", "voucher AS root")
    status = first_matching_label(
        {"circular": "target IS NULL", "dangling": "root IS NULL"}, "resolved"
    )
    return (
        skew_join(chains, roots, ["target"], "left")
        .select(
            F.col("node").alias("request_id"),
            status.alias("status"),
            "root",
            F.expr("if(root IS NULL, NULL, int(hops + 1)) AS depth"),
        )
        .join(notes.select("request_id", "tipo", "has_route", "total"), "request_id")
    )


def find_over_credited(traced_notes: DataFrame) -> DataFrame:
    """Return vouchers whose credit notes exceed their total plus debit notes, with the excess.

    Notes that intake rejects, such as debit notes on the direct channel, are excluded.
    """

    def sum_by_type(tipo: int) -> Column:
        return sum_money(F.expr(f"if(tipo = {tipo}, total, NULL)"))

    excess = f"cast(credit_total - debit_total - voucher_total AS {MONEY_TOTAL})"
    return (
        traced_notes.filter("root IS NOT NULL AND has_route")
        .groupBy(
            "root.id", "root.empresa_id", F.col("root.total").alias("voucher_total")
        )
        .agg(
            F.count("*").alias("n_notes"),
            sum_by_type(codes.CREDIT_NOTE).alias("credit_total"),
            sum_by_type(codes.DEBIT_NOTE).alias("debit_total"),
        )
        .withColumn("excess", F.expr(excess))
        .filter("excess > 0")
    )


def _deduplicate_notes(requests: DataFrame, issuers: DataFrame) -> DataFrame:
    """Keep the earliest request per note, with its total and ``amends`` (null if malformed)."""
    posts = rq.filter_valid_posts(
        requests.filter(F.col("endpoint") == codes.ISSUE), issuers
    )
    typed_posts = posts.withColumn(
        "tipo", map_code("type_code", codes.TYPE_CODE_TO_TIPO)
    )
    notes = typed_posts.filter(F.col("tipo").isin(codes.CREDIT_NOTE, codes.DEBIT_NOTE))
    parsed = rq.with_payload_pairs(rq.with_route(notes)).select(
        *DOCUMENT_KEY,
        *rq.ARRIVAL_ORDER,
        F.isnotnull("route").alias("has_route"),
        payloads.get_field("pairs", "referencia").alias("amends"),
        payloads.get_field("pairs", "total").alias("total"),
    )
    arrival_order = F.struct(*rq.ARRIVAL_ORDER)
    deduplicated = parsed.groupBy(*DOCUMENT_KEY).agg(
        F.min_by("request_id", arrival_order).alias("request_id"),
        F.min_by("amends", arrival_order).alias("amends"),
        F.bool_or("has_route").alias("has_route"),
        F.min_by("total", F.when(F.col("has_route"), arrival_order)).alias("total"),
    )
    return deduplicated.withColumns(
        {
            "amends": F.when(
                full_match("amends", names.DOCUMENT_ID_PATTERN), F.col("amends")
            ),
            "total": payloads.parse_money(F.col("total")),
        }
    )
