"""All keys, passwords and tokens in this file are fake test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from voucherflow.llm.queries import read_table, secret_findings
from voucherflow.llm.secret_scan import (
    CHARACTER_CLASSES,
    redact,
    scan_secrets,
    window_entropies,
)

HEX_SECRET = "9f3a1c77d04be2856af1093cd7e4b650"
RANDOM_SECRET = "q7Zp2LxV9mKd4RwB8tYc1NfH"
BASE32_ALPHABET = string.ascii_lowercase + "234567"
BASE36_ALPHABET = string.ascii_lowercase + string.digits


def found(spark, texts, **options):
    rows = scan_secrets(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [[(s.kind, row.text[s.start : s.end]) for s in row.secrets] for row in rows]


def test_detects_secrets_by_pattern(spark):
    cases = {
        'é😀 PassWord\' : "hunter22"': [("assign", "PassWord' : \"hunter22")],
        "token=short apikey=longenough": [("assign", "apikey=longenough")],
        "token=secret: swallowed": [],
        "toKen=abcdefghij token\t=abcdefghij": [],
        "AKIA00000000000 xAKIA000000000000": [("access", "AKIA000000000000")],
        f"{'a' * 31} g{'a' * 32}": [("hex", "a" * 32)],
        f"secret={HEX_SECRET}": [
            ("assign", f"secret={HEX_SECRET}"),
            ("hex", HEX_SECRET),
        ],
    }
    assert found(spark, list(cases)) == list(cases.values())


def test_detects_high_entropy_spans_by_character_class(spark):
    padded = "A" * 300 + RANDOM_SECRET + "A" * 300
    cases = {
        f"é key <{RANDOM_SECRET}>.": [("entropy_base64", RANDOM_SECRET)],
        f"id {HEX_SECRET.upper()}": [("entropy_hex", HEX_SECRET.upper())],
        "otp J4XW6Z3TN5QHE2LPK7MB": [("entropy_base32", "J4XW6Z3TN5QHE2LPK7MB")],
        padded: [("entropy_base64", padded)],
        "aB3" * 40: [],
    }
    assert found(spark, list(cases)) == list(cases.values())


def test_allow_list_suppresses_entropy_spans_only(spark):
    benign_texts = [
        "thequickbrownfxjmpsvlazydg",
        "buildQuickJumpyFoxWizardVector",
        "docs/v2/quick-jumpy_wizard/Fox19",
        "7d9e4b1c-02fa-4c68-b35d-e8a61f907c24",
        f"sha256-{RANDOM_SECRET}",
        f"data:image/png;base64,{RANDOM_SECRET}",
        f"{RANDOM_SECRET}EXAMPLE",
    ]
    assert not any(found(spark, benign_texts))
    assert all(found(spark, benign_texts, allow_list=()))
    texts = [RANDOM_SECRET, f"token={RANDOM_SECRET}"]
    assert found(spark, texts, allow_list=[".+"]) == [[], [("assign", texts[1])]]


def test_placeholder_in_path_does_not_suppress_adjacent_key(spark):
    urls = [
        f"https://h.test/examples/{RANDOM_SECRET}",
        f"https://h.test/{RANDOM_SECRET}/example",
    ]
    example_key = "q7Zp2LxV9mKd4/RwB8tYc/1NfH5sEXAMPLEKEY/u3"
    assert [bool(spans) for spans in found(spark, [*urls, example_key])] == [
        True,
        True,
        False,
    ]


def test_entropy_spans_match_brute_force(spark):
    rng = random.Random(5)
    alphabets = [
        "0123456789ABCDEF",
        BASE36_ALPHABET,
        BASE32_ALPHABET.upper(),
        string.ascii_letters + "+/",
        "xy1",
    ]

    def generate_token() -> str:
        chars = rng.choices(rng.choice(alphabets), k=rng.randint(5, 40))
        return "".join(chars) + rng.choice(" é.-")

    def shannon_entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    def brute_force_spans(text: str) -> list[tuple[str, str]]:
        spans, covered = [], set()
        for char_class in CHARACTER_CLASSES:
            for match in re.finditer(f"[{char_class.alphabet}]+", text):
                windows = re.findall(f"(?=(.{{{char_class.window}}}))", match[0])
                positions = set(range(*match.span()))
                if (
                    any(
                        shannon_entropy(window) >= char_class.min_bits
                        for window in windows
                    )
                    and positions - covered
                ):
                    covered |= positions
                    spans.append((match.start(), len(spans), char_class.kind, match[0]))
        return [span[2:] for span in sorted(spans)]

    texts = ["".join(generate_token() for _ in range(6)) for _ in range(300)]
    assert found(spark, texts, allow_list=()) == list(map(brute_force_spans, texts))


def test_detects_random_keys(spark):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        BASE36_ALPHABET,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(300)
    ]
    spans = found(spark, [f"use {key} here" for key in keys])
    assert sum(
        key in dict(doc_spans).values() for key, doc_spans in zip(keys, spans)
    ) >= 0.99 * len(keys)


@pytest.mark.parametrize(
    "alphabet", [BASE32_ALPHABET, BASE36_ALPHABET], ids=["base32", "base36"]
)
@pytest.mark.parametrize(("length", "least_share"), [(20, 0.9), (24, 0.95), (32, 0.99)])
def test_detects_short_lowercase_keys(spark, alphabet, length, least_share):
    rng = random.Random(length)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(2000)]
    spans = found(spark, [f"use {key} here" for key in keys])
    n_found = sum(
        key in dict(doc_spans).values() for key, doc_spans in zip(keys, spans)
    )
    assert n_found >= least_share * len(keys)


def test_incremental_entropy_matches_direct_computation():
    text = "".join(random.Random(4).choices("aaabcdeXYZ019+/", k=3000))
    window_counts = (Counter(text[i : i + 20]).values() for i in range(len(text) - 19))
    expected = [
        -sum(c / 20 * math.log2(c / 20) for c in counts) for counts in window_counts
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)
    assert list(window_entropies("short", 20)) == []


def test_redacts_secrets_and_handles_edge_cases(spark):
    long_prefix = "word " * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{long_prefix}secret={HEX_SECRET} and {RANDOM_SECRET}!"] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    redacted_rows = scan_secrets(docs).select(redact("text", "secrets")).collect()
    assert Counter(row[0] for row in redacted_rows) == Counter(
        [*EDGE_CASE_TEXTS, *[f"{long_prefix}[SECRET] and [SECRET]!"] * 2]
    )
    assert found(spark, []) == []


def test_query_matches_reference_regex_scan(spark, sample_tables):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", f"(?ai){assignment_regex}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
    ]
    patterns.append(("hex", "[0-9a-f]+", 0, 32))
    source = sample_tables("sf0.01")
    findings_df = secret_findings(spark, source).join(
        read_table(spark, source, "documents"), "doc_id"
    )
    n_found = 0
    for row in findings_df.collect():
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, regex, group, min_length) in enumerate(patterns)
            for match in re.finditer(regex, row.text)
            if len(match[group]) >= min_length
        )
        serialized_spans = [span[2] for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        n_found += len(spans)
    assert n_found > 0
