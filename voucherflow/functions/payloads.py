"""Request payload parsing: raw bytes to ``key|value|`` text, key-value pairs and typed fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.functions.common import (
    ColumnOrName,
    evaluate_once,
    full_match,
    null_to_empty,
    strip,
)

VOID_REASON_KEY = "motivo_de_baja"

_MONEY_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"


def payload_text() -> Column:
    """Decode a request's payload according to its endpoint. The result is never null.

    The issue endpoint uses Latin-1, the others UTF-8. A direct credit sale may overflow into
    texto_2 mid-character, so its bytes are concatenated before decoding. Apostrophes are removed
    from credit sales, and portal voids get the user-entered reason appended as an extra pair.
    """
    utf8_sql = "make_valid_utf8(string(coalesce(texto, X'')))"
    concat_utf8_sql = (
        "make_valid_utf8(string(concat(coalesce(texto, X''), coalesce(texto_2, X''))))"
    )
    is_direct = f"channel = '{codes.DIRECT}'"
    return F.expr(f"""
        CASE endpoint
            WHEN '{codes.ISSUE}' THEN decode(coalesce(texto, X''), 'ISO-8859-1')
            WHEN '{codes.CREDIT_SALE}' THEN replace(if({is_direct}, {concat_utf8_sql}, {utf8_sql}), chr(39))
            WHEN '{codes.VOID_PORTAL}' THEN concat_ws(
                '', {utf8_sql}, if({is_direct}, ' ', ''), '{VOID_REASON_KEY}|', motivo_anulacion, '|')
            ELSE {utf8_sql}
        END""")


def pieces(text: ColumnOrName) -> Column:
    """Split pipe-delimited text into trimmed tokens. The format has no escaping."""
    return F.transform(F.split(text, r"\|"), strip)


def drop_trailing_empty(cut: ColumnOrName) -> Column:
    """Drop the empty last token produced by a trailing delimiter."""
    return F.slice(cut, 1, F.size(cut) - (F.element_at(cut, -1) == "").cast("int"))


def pairs(cut: ColumnOrName) -> Column:
    """Group tokens into ordered (key, value) pairs. An unpaired last key gets a null value."""
    key_tokens = F.filter(cut, lambda _, i: i.bitwiseAND(1) == 0)
    value_tokens = F.filter(cut, lambda _, i: i.bitwiseAND(1) == 1)
    return F.arrays_zip(key_tokens.alias("key"), value_tokens.alias("value"))


def values(payload_pairs: ColumnOrName, key: str) -> Column:
    """Return all values of a repeatable key, such as item, in order."""
    return F.filter(payload_pairs, lambda pair: pair["key"] == key)["value"]


def get_field(payload_pairs: ColumnOrName, key: str) -> Column:
    """Return the last value of a key, or null if the key is absent."""
    return F.try_element_at(values(payload_pairs, key), F.lit(-1))


def fields(payload_pairs: ColumnOrName) -> Column:
    """Map each key to its last value. Sort-based deduplication keeps long payloads cheap."""

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(entries, i + 1)["key"]),
        )

    entries = F.transform(
        payload_pairs,
        lambda pair, i: F.struct(pair["key"].alias("key"), i, pair.alias("pair")),
    )
    return F.map_from_entries(
        evaluate_once(F.sort_array(entries), keep_last_per_key)["pair"]
    )


def parse_json_pairs(json: ColumnOrName) -> Column:
    """Parse a JSON-serialised ``fields`` map into (key, value) pairs.

    Spark's parser rejects keys of over 50,000 characters, which can occur when a payload's keys and
    values are misaligned. Such an object is parsed as a flat array of keys and values instead.
    """
    json_tokens = F.regexp_extract_all(json, F.lit(r'"(?:[^"\\]++|\\.)*+"|null'), 0)
    tokens = F.from_json(
        F.format_string("[%s]", F.array_join(json_tokens, ",")), "array<string>"
    )
    return F.coalesce(
        F.map_entries(F.from_json(json, "map<string,string>")),
        evaluate_once(tokens, pairs),
    )


def parse_money(text: Column) -> Column:
    """Parse a plain number with up to two decimal places, returning null for any other format."""
    return F.when(full_match(text, _MONEY_PATTERN), text.try_cast("decimal(18,2)"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd HH:mm:ss timestamp, returning null for anything else."""
    return F.when(full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, returning null for anything else."""
    return F.when(full_match(text, _DATE_PATTERN), text.try_cast("date"))


def items(payload_pairs: ColumnOrName) -> Column:
    """Parse a sale's line items, each formatted as description;quantity;amount.

    An item in any other format keeps its full text as the description.
    """
    suffix_pattern = r";([0-9]{1,9}(?:\.[0-9]{1,3})?);([^;]*)\z"
    return F.transform(
        values(payload_pairs, "item"),
        lambda item: F.struct(
            F.regexp_replace(null_to_empty(item), suffix_pattern, "").alias(
                "description"
            ),
            F.regexp_extract(item, suffix_pattern, 1)
            .try_cast("decimal(12,3)")
            .alias("quantity"),
            parse_money(F.regexp_extract(item, suffix_pattern, 2)).alias("amount"),
        ),
    )


def parse_instalments(payload_pairs: ColumnOrName) -> Column:
    """Parse a credit sale's instalments, each formatted as due date;amount."""
    return F.transform(
        F.array_compact(values(payload_pairs, "cuota")),
        lambda instalment: F.struct(
            parse_date(F.substring_index(instalment, ";", 1)).alias("due_date"),
            parse_money(F.regexp_extract(instalment, r"(?s);(.*)", 1)).alias("amount"),
        ),
    )
