import json
from random import Random

from tests.builders import request, collect_sorted_rows
from voucherflow.plans import requests


def test_invalid_utf8_replacement_matches_python(spark, source):
    # Generate deliberately malformed text from the boundary values of UTF-8's byte ranges.
    boundary_bytes = bytes.fromhex(
        "41 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    rng = Random(0)
    payloads = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(8))) for _ in range(3000)
    ]
    request_rows = [
        request(n, endpoint="void", texto=payload) for n, payload in enumerate(payloads)
    ]
    normalized_df = requests.normalize_payloads(spark, source(requests=request_rows))
    expected = [
        (n, payload.decode(errors="replace")) for n, payload in enumerate(payloads)
    ]
    assert collect_sorted_rows(normalized_df, "request_id", "payload_text") == expected


def test_parse_payload_pairs_handles_edge_cases(spark, source):
    payloads = [b"", b" \n", b"a|", b"a||", b"|", b" a |\tb\r\n| A|c|a"]
    folder = source(
        requests=[request(n, texto=payload) for n, payload in enumerate(payloads)]
    )
    pairs_df = requests.parse_payload_pairs(spark, folder)
    assert collect_sorted_rows(
        pairs_df, "request_id", "pair_no", "pair_key", "pair_value", "is_last"
    ) == [
        (2, 1, "a", None, True),
        (3, 1, "a", "", True),
        (4, 1, "", None, True),
        (5, 1, "a", "b", False),
        (5, 2, "A", "c", True),
        (5, 3, "a", None, True),
    ]


def test_large_payload_is_staged_without_truncation(spark, source):
    fields = {f"key{n}": f"value{n}" for n in range(40_000)} | {
        "k" * 60_000: "v" * 60_000
    }
    payload = "".join(f"{key}|{value}|" for key, value in fields.items()).encode()
    staged_df = requests.stage_payload_json(
        spark, source(requests=[request(1, texto=payload)])
    )
    assert dict(collect_sorted_rows(staged_df, "field_key", "field_value")) == fields
