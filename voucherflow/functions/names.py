"""Validation and parsing of request file names.

A document is named RUC-TYPE-SERIE-NUMBER.txt, and a void has an additional prefix. A note
references the document it amends as TYPE-SERIE-NUMBER.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.common import ColumnOrName, full_match

REQUEST_EXTENSION = ".txt"

_ALPHANUMERIC_PATTERN = "[A-Za-z0-9]+"
DOCUMENT_ID_PATTERN = rf"[0-9]{{1,2}}-{_ALPHANUMERIC_PATTERN}-[0-9]{{1,18}}"
_DOCUMENT_NAME_PATTERN = rf"[0-9]{{11}}-{DOCUMENT_ID_PATTERN}\.txt"
_VOID_NAME_PATTERN = rf"{_ALPHANUMERIC_PATTERN}-{_DOCUMENT_NAME_PATTERN}"


def extract_valid_stem() -> Column:
    """Return the request name without its extension, or null if it is invalid for the endpoint."""
    endpoint = F.col("endpoint")
    is_document = endpoint.isin(*codes.DOCUMENT_ENDPOINTS) & full_match(
        "nombre", _DOCUMENT_NAME_PATTERN
    )
    is_void = endpoint.isin(*codes.VOID_ENDPOINTS) & full_match(
        "nombre", _VOID_NAME_PATTERN
    )
    return F.when(is_document | is_void, F.substring_index("nombre", ".", 1))


def name_ruc(stem: ColumnOrName) -> Column:
    return _part_from_end(stem, 4)


def parse_document_id(text: ColumnOrName) -> dict[str, Column]:
    """Parse type_code, serie and correlativo from a string that ends in a valid document ID."""
    return {
        "type_code": _part_from_end(text, 3).try_cast("int"),
        "serie": _part_from_end(text, 2),
        "correlativo": _part_from_end(text, 1).try_cast("long"),
    }


def _part_from_end(text: ColumnOrName, position: int) -> Column:
    return F.substring_index(F.substring_index(text, "-", -position), "-", 1)
