"""File store paths: one folder per issuer, with a subfolder for voids."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.common import ColumnOrName, full_match, null_to_empty

VOID_FOLDER = "anulaciones"

# A tax ID, an optional void folder, and a plain file name with an extension.
_SAFE_PATH_PATTERN = (
    rf"[0-9]{{11}}/(?:{VOID_FOLDER}/)?(?=[^.]*\.)[A-Za-z0-9][A-Za-z0-9.-]{{0,199}}"
)


def is_safe_path(path: ColumnOrName) -> Column:
    """Check that a path cannot escape its root or be treated as hidden by file systems or readers."""
    return full_match(path, _SAFE_PATH_PATTERN)


def file_name(path: ColumnOrName) -> Column:
    """Return the last path component, or an empty string for a null path."""
    return F.substring_index(null_to_empty(path), "/", -1)


def stem(path: ColumnOrName) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def document_number() -> Column:
    """Format a voucher's printed number, such as B001-42. Null parts are left empty."""
    return F.concat(
        null_to_empty("serie"),
        F.lit("-"),
        null_to_empty(F.col("correlativo").cast("string")),
    )


def voucher_path() -> Column:
    """Build the XML document path for a newly issued voucher."""
    prefix = F.expr("concat(ruc, '/', ruc, '-', lpad(tipo, 2, '0'), '-')")
    return F.concat(prefix, document_number(), F.lit(".xml"))


def void_path(run_date: date) -> Column:
    """Build a void document's path. The voucher ID keeps it unique even if a counter was lost."""
    pattern = f"%1$s/{VOID_FOLDER}/%1$s-RA-{run_date:%Y%m%d}-%2$d-%3$d.xml"
    return F.format_string(pattern, "ruc", "void_no", "id")


def summary_path(run_date: date, summary_no: ColumnOrName = "summary_no") -> Column:
    """Build a daily summary's path."""
    return F.format_string(
        f"%1$s/%1$s-RC-{run_date:%Y%m%d}-%2$s.xml", "ruc", summary_no
    )


def summary_path_pattern(run_date: date | None = None) -> str:
    """Return a regex for summary paths of one or any run date, capturing the ruc and the number."""
    date_pattern = f"{run_date:%Y%m%d}" if run_date else "[0-9]{8}"
    return rf"\A([0-9]{{11}})/\1-RC-{date_pattern}-([0-9]{{1,9}})\.xml\z"


def request_path(extension: str) -> Column:
    """Build the path of a file derived from a request, using its stem and the given extension."""
    is_void = F.col("endpoint").isin(*codes.VOID_ENDPOINTS)
    return F.concat(_folder_prefix(is_void), stem("nombre"), F.lit(f".{extension}"))


def acknowledgement_path() -> Column:
    """Build the path for a voucher's pending acknowledgement.

    The direct channel always uses .zip; the intermediary keeps the sent file's extension.
    """
    name = F.when(
        F.col("channel") == codes.DIRECT, F.concat(stem("ruta_xml"), F.lit(".zip"))
    ).otherwise(file_name("ruta_xml"))
    return F.concat(
        _folder_prefix(F.col("estado_id") == codes.VOIDING), F.lit("R-"), name
    )


def _folder_prefix(is_void: Column) -> Column:
    return F.concat("ruc", F.when(is_void, f"/{VOID_FOLDER}/").otherwise("/"))
