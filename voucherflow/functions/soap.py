"""SOAP request rendering and response parsing for the remote services.

Responses are often truncated or not XML at all, so they are searched with regexes, which cannot
fail on malformed input, instead of an XML parser.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.common import WHITE_SPACE, ColumnOrName, full_match
from voucherflow.functions.markup import render_xml

_NAMESPACE_PREFIX_PATTERN = r"(?:[^\s<>/:!?]++:)?"

# The outbox consumer adds the security header, so credentials are never stored in a table.
_ENVELOPE_START_TEMPLATE = """
    <env:Envelope xmlns:env="http://schemas.xmlsoap.org/soap/envelope/">
      <env:Body>
        <bill:{operation:raw} xmlns:bill="http://service.sunat.gob.pe">"""
_ENVELOPE_END_TEMPLATE = """
        </bill:{operation:raw}>
      </env:Body>
    </env:Envelope>"""


def render_envelope_start() -> Column:
    """Render the opening envelope tags for the row's operation, up to its arguments."""
    return render_xml(_ENVELOPE_START_TEMPLATE)


def render_envelope_end() -> Column:
    return render_xml(_ENVELOPE_END_TEMPLATE)


def render_envelope(args_template: str) -> Column:
    """Render the SOAP request for the row's operation, given a template for its arguments."""
    return F.concat(
        render_envelope_start(), render_xml(args_template), render_envelope_end()
    )


def is_complete_envelope(body: ColumnOrName) -> Column:
    """Check whether a response ends with a closing Envelope tag. Only the last tag is inspected."""
    has_end_tag = full_match(
        F.substring_index(body, "<", -1),
        f"/{_NAMESPACE_PREFIX_PATTERN}Envelope>[{WHITE_SPACE}]*+",
    )
    return F.coalesce(has_end_tag & F.contains(body, F.lit("<")), F.lit(False))


def extract_element_text(body: ColumnOrName, tag: str) -> Column:
    """Extract the raw text of the first element with this tag name, or null if there is none.

    Self-closing tags, longer tag names and occurrences in text content are ignored. Most responses
    lack most elements, so a cheaper substring check short-circuits the regex.
    """
    pattern = rf"<{_NAMESPACE_PREFIX_PATTERN}{tag}(?:\s[^>]*+)?(?<!/)>([^<]*+(?:<(?!/)[^<]*+)*+)</"
    text = F.get(F.regexp_extract_all(body, F.lit(pattern), 1), 0)
    return F.when(F.contains(body, F.lit(tag)), text)


def to_base64(content: ColumnOrName) -> Column:
    """Encode as standard base64 without line breaks."""
    return F.replace(F.base64(content), F.lit("\r\n"))


def from_base64(text: ColumnOrName) -> Column:
    """Decode strictly valid, optionally line-wrapped base64, returning null for anything else."""
    stripped = F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")
    is_valid = (F.octet_length(stripped) % 4 == 0) & full_match(
        stripped, r"[\p{Alnum}+/]*+={0,2}"
    )
    return F.unbase64(F.when(is_valid, stripped))


def ack_code_to_state(code: ColumnOrName) -> Column:
    """Map an acknowledgement code to a state: 0 is SENT, 2000 to 3999 REJECTED, otherwise ERROR."""
    return (
        F.when(full_match(code, "0+"), codes.SENT)
        .when(full_match(code, "0*[23][0-9]{3}"), codes.REJECTED)
        .otherwise(codes.ERROR)
    )
