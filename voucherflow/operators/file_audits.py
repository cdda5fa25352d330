"""Audit the file store against the ledger. Each file is parsed once, in the task that reads it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions import paths, soap
from voucherflow.functions.common import (
    MONEY_TOTAL,
    first_matching_label,
    null_to_empty,
)
from voucherflow.functions.payloads import parse_money
from voucherflow.functions.stored_xml import read_document
from voucherflow.operators.joins import bloom_filter_rows, skew_join
from voucherflow.operators.summaries import as_documents

# Unlike the printed document number, this is null if either part is null, so it never matches.
_LEDGER_NUMBER = "concat(serie, '-', correlativo)"
_HAS_OWN_FILE = (
    f"NOT (contains(ruta_xml, '/{paths.VOID_FOLDER}/') OR contains(ruta_xml, '-RC-'))"
)


def find_unmatched_paths(vouchers: DataFrame, store: DataFrame) -> DataFrame:
    """Return paths that are referenced but missing or empty, or stored but not referenced."""
    file_refs = vouchers.selectExpr(
        "id", "stack(2, ruta_xml, true, ruta_cdr, false) AS (path, is_xml)"
    ).filter("path != ''")
    sizes = store.selectExpr("path", "bigint(octet_length(content)) AS n_bytes")
    path_stats = (
        file_refs.unionByName(sizes, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.expr("count_if(is_xml) AS n_xml_refs"),
            F.expr("count_if(NOT is_xml) AS n_cdr_refs"),
            F.expr("min(id) AS first_voucher_id"),
            F.expr("sum(n_bytes) AS n_bytes"),
        )
    )
    problem = first_matching_label(
        {
            "missing": "n_bytes IS NULL",
            "orphan": "first_voucher_id IS NULL",
            "empty": "n_bytes = 0",
        }
    )
    return path_stats.select(
        "path", problem.alias("problem"), *path_stats.columns[1:]
    ).filter("problem IS NOT NULL")


def read_own_documents(
    vouchers: DataFrame, artifacts: DataFrame, signed: bool
) -> DataFrame:
    """Parse the number and total from each voucher's own XML file (not a void or a summary)."""
    xml_paths = vouchers.filter(_HAS_OWN_FILE).selectExpr("ruta_xml AS path")
    xml = read_document("Documento", ["Numero", "Total"], signed=signed)
    return (
        bloom_filter_rows(artifacts, xml_paths, ["path"])
        .withColumn("xml", xml)
        .select(
            "path",
            F.isnotnull("xml").alias("readable"),
            F.expr("nullif(xml.Numero, '') AS file_number"),
            parse_money(F.col("xml.Total")).alias("file_total"),
        )
    )


def find_document_mismatches(
    vouchers: DataFrame, parsed_documents: DataFrame
) -> DataFrame:
    """Return vouchers whose stored document is unreadable or has a different number or total."""
    problem = first_matching_label(
        {
            "unreadable": "NOT readable",
            "wrong_number": f"(file_number = {_LEDGER_NUMBER}) IS NOT TRUE",
            "wrong_total": "(file_total = total) IS NOT TRUE",
        }
    )
    documents = parsed_documents.withColumnRenamed("path", "ruta_xml")
    return (
        skew_join(vouchers.filter(_HAS_OWN_FILE), documents, ["ruta_xml"])
        .select(
            "id",
            "ruta_xml",
            problem.alias("problem"),
            "file_number",
            "file_total",
            "total",
        )
        .filter("problem IS NOT NULL")
    )


def reconcile_summaries(
    vouchers: DataFrame, store: DataFrame, signed: bool
) -> DataFrame:
    """Reconcile the lines of each stored summary with the vouchers that reference it.

    n_unlisted counts vouchers without a line, n_unlinked counts lines without a voucher, and
    n_wrong_total counts lines whose vouchers all have a different total. Lines and vouchers are
    unioned and aggregated rather than joined, so duplicate numbers cannot cause a row explosion.
    """
    is_summary = F.col("path").rlike(paths.summary_path_pattern())
    xml = read_document(
        "Resumen", records={"Linea": ["Numero", "Total"]}, signed=signed
    )
    lines = (
        as_documents(store.filter(is_summary))
        .select("path", xml.alias("xml"))
        .selectExpr(
            "path", "xml IS NOT NULL AS readable", "explode_outer(xml.Linea) AS line"
        )
        .select(
            "path",
            F.col("line.Numero").alias("number"),
            parse_money(F.col("line.Total")).alias("total"),
            "readable",
            F.isnotnull("line").alias("is_line"),
        )
    )
    linked_vouchers = vouchers.selectExpr(
        "ruta_xml AS path", f"{_LEDGER_NUMBER} AS number", "total", "true AS is_voucher"
    ).filter(is_summary)

    def aggregate_by(df: DataFrame, keys: list[str], *agg_exprs: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *map(F.expr, ("bool_and(readable) AS readable", *agg_exprs))
        )

    per_total = aggregate_by(
        lines.unionByName(linked_vouchers, allowMissingColumns=True),
        ["path", "number", "total"],
        "count_if(is_voucher) AS n_vouchers",
        "count_if(is_line) AS n_lines",
        "sum(if(is_line, total, NULL)) AS file_total",
    )
    per_number = aggregate_by(
        per_total,
        ["path", "number"],
        "sum(n_vouchers) AS n_vouchers",
        "sum(n_lines) AS n_lines",
        "sum(file_total) AS file_total",
        "sum(if(total IS NOT NULL AND n_vouchers > 0, 0, n_lines)) AS n_other_total",
    ).withColumn(
        "matched", F.expr("number IS NOT NULL AND n_vouchers > 0 AND n_lines > 0")
    )
    metrics = {
        "n_lines": "sum(n_lines)",
        "file_total": f"cast(coalesce(sum(file_total), 0) AS {MONEY_TOTAL})",
        "n_unlisted": "sum(if(matched, 0, n_vouchers))",
        "n_unlinked": "sum(if(matched, 0, n_lines))",
        "n_wrong_total": "sum(if(matched, n_other_total, 0))",
    }
    per_file = aggregate_by(
        per_number,
        ["path"],
        "sum(n_vouchers) AS n_vouchers",
        *[
            f"if(bool_and(readable), {expr}, NULL) AS {name}"
            for name, expr in metrics.items()
        ],
    )
    stored_summaries = per_file.filter("readable IS NOT NULL")
    return stored_summaries.select("path", "n_vouchers", "readable", *metrics)


def unverified_acceptances(ledger: DataFrame) -> DataFrame:
    """Return vouchers marked accepted based only on the OSE reply, with their CDR path."""
    unverified = ledger.filter(f"channel = '{codes.OSE}' AND estado_id = {codes.SENT}")
    return unverified.selectExpr("id", "empresa_id", "ruta_cdr AS path")


def objections(trusted: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Parse the vouchers' acknowledgements (CDRs). ``verdict`` is null if no problem is found."""
    verdict = first_matching_label(
        {
            "unreadable": "xml IS NULL",
            "rejected": f"state = {codes.REJECTED}",
            "exception": f"state = {codes.ERROR}",
        }
    )
    return (
        bloom_filter_rows(artifacts, trusted, ["path"])
        .select(
            "path", read_document("Constancia", ["Codigo"], every=["Nota"]).alias("xml")
        )
        .withColumn("cdr_code", F.when(F.isnotnull("xml"), null_to_empty("xml.Codigo")))
        .withColumn("state", soap.ack_code_to_state("cdr_code"))
        .select(
            "path",
            verdict.alias("verdict"),
            "cdr_code",
            F.col("xml.Nota").alias("notes"),
        )
    )


def find_hidden_rejections(trusted: DataFrame, parsed_acks: DataFrame) -> DataFrame:
    """Return vouchers marked accepted whose acknowledgement does not confirm the acceptance."""
    return skew_join(trusted, parsed_acks.filter("verdict IS NOT NULL"), ["path"]).drop(
        "path"
    )
