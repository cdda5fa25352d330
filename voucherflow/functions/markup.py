"""Writing XML from templates, entirely in generated JVM code."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherflow.functions.common import ColumnOrName, strip

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

_INVALID_XML_CHARS = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"

# The escapes of canonical XML text, so that a digest of the output is a digest of the document.
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#xD;"}


def clean(text: ColumnOrName) -> Column:
    """The text without outer white space or characters that XML forbids; null if none is left."""
    return F.nullif(strip(F.regexp_replace(text, _INVALID_XML_CHARS, "")), F.lit(""))


def escape_xml(text: ColumnOrName) -> Column:
    """Any text as the content of an element."""
    escaped = F.regexp_replace(text, _INVALID_XML_CHARS, "")
    for character, entity in _XML_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped


def render_xml(template: str, **values: Column) -> Column:
    """Fill an XML template. Its line breaks and indentation are dropped.

    ``{name}`` stands for the escaped text of the keyword argument, or else the column, of that
    name. ``{name:raw}`` is for numbers, dates and finished markup. Nulls leave nothing.
    """
    pieces = []
    for literal, name, style, _ in Formatter().parse(re.sub(r"\n *", "", template)):
        pieces.append(F.lit(literal))
        if name:
            value = values[name] if name in values else F.col(name)
            pieces.append(value if style == "raw" else escape_xml(value))
    return F.concat_ws("", *pieces)
