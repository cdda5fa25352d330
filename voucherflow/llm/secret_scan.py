"""Detect credentials in text using regex patterns and the entropy of key-like strings."""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.llm.runtime import make_text_udf


@dataclass(frozen=True)
class Pattern:
    """A regex rule for one kind of secret.

    ``min_length`` applies to the last captured group, or to the whole match if there is none.
    """

    kind: str
    regex: str
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for keys drawn from one alphabet.

    Some ``window`` consecutive characters must reach an entropy of ``min_bits`` bits per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{12,}"),
    Pattern("hex", r"[0-9a-f]{32,}"),
)

# Ordered from the smallest alphabet to the largest. Each threshold is reached by 90% of random
# strings of the window's length, and by nearly all longer ones.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 24, 3.0),
    CharacterClass("entropy_base32", "A-Z0-9", 20, 3.5),
    CharacterClass("entropy_base36", "a-z0-9", 20, 3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.8),
)

# Known false positives. Entropy findings inside a match of one of these are suppressed.
ALLOW_LIST = (
    # Words, and identifiers or paths made of words and numbers.
    r"(?<![A-Za-z0-9])(?:"
    r"(?:[a-z]++(?:[A-Z][a-z]{2,}+)*+|(?:[A-Z][a-z]{2,}+)++|[A-Z][a-z]|[A-Z]++)?+"
    r"[0-9]*+(?:[^A-Za-z0-9]++|$))++",
    # UUIDs.
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    # Checksums with an algorithm prefix, and media embedded as data URIs.
    r"(?:md5|sha-?(?:1|256|384|512))[-:=][A-Za-z0-9+/]+",
    r"data:(?:image|font|audio|video)/[\w.+-]+;base64,[A-Za-z0-9+/]+",
    # Placeholders and alphabet sequences. In a path, this covers the segment that contains them
    # and any adjacent segments that are too short to be a key.
    r"(?i)(?<![\w+-])(?:[\w+-]{0,19}+/){0,8}"
    r"(?=[\w+-]*?(?:example|placeholder|xxxxxx|abcdefgh|01234567))[\w+-]++"
    r"(?:/[\w+-]{0,19}+(?![\w+-]))*+",
)

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

type Span = tuple[str, int, int]


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets`` to ``docs`` (text): an array of (kind, start, end), sorted by start and kind.

    Offsets are zero-based code point positions, and ends are exclusive. PATTERNS are matched
    leftmost-first without overlap within a kind, and are always reported. A run of characters from
    one of ``char_classes`` is reported if any of its windows reaches the entropy threshold, unless
    it is contained in an already reported span or in an ``allow_list`` match.

    Rows are scanned independently, without a shuffle. Null or empty text has no secrets, empty
    input returns no rows, and an existing ``secrets`` column is replaced. A task needs about ten
    times the size of its longest text in memory.
    """
    if not char_classes:
        raise ValueError("at least one character class is needed")
    candidate_regex = (
        rf"[!-~]{{{min(char_class.window for char_class in char_classes)},}}"
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for pattern in PATTERNS:
            for row, text in _filter_matching_texts(texts, pattern.regex):
                findings[row] += _pattern_spans(text, pattern)
        for row, text in _filter_matching_texts(texts, candidate_regex):
            findings[row] += _entropy_spans(
                text, candidate_regex, findings[row], char_classes, allow_list
            )
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in findings], _SPANS
        )

    scan_udf = make_text_udf(
        scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.withColumn("secrets", scan_udf(F.make_valid_utf8("text")))


def redact(
    text: Column | str, secrets: Column | str, marker: str = "[SECRET]"
) -> Column:
    """Replace the ``secrets`` spans in ``text`` with ``marker``, merging overlapping spans."""

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], marker]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([redact_text(t, s) if s else t for t, s in pairs], pa.string())

    return F.arrow_udf(redact_batch, "string")(F.make_valid_utf8(text), secrets)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of an ASCII string, in bits per character.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``.
    Advancing the window changes two counts, so only two terms of the sum are updated.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts = [0] * 128
    total = 0.0
    codes = text.encode("ascii")
    for position, incoming in enumerate(codes):
        if position >= window:
            outgoing = codes[position - window]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        if position >= window - 1:
            yield (terms[window] - total) / window


def _filter_matching_texts(texts: pa.Array, regex: str) -> Iterator[tuple[int, str]]:
    """Return (row index, text) for each text that matches ``regex``.

    Arrow is used as a prefilter: it is much faster than Python, but does not give match offsets.
    """
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, regex))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _pattern_spans(text: str, pattern: Pattern) -> list[Span]:
    return [
        (pattern.kind, *match.span())
        for match in re.finditer(pattern.regex, text, re.ASCII)
        if len(match[match.lastindex or 0]) >= pattern.min_length
    ]


def _entropy_spans(
    text: str,
    candidate_regex: str,
    reported_spans: list[Span],
    char_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> list[Span]:
    covered = bytearray(len(text))
    for _, start, end in reported_spans:
        covered[start:end] = b"\x01" * (end - start)
    spans = []
    for match in re.finditer(rf"(?<![!-~]){candidate_regex}", text):
        for kind, start, end in _find_high_entropy_runs(
            match[0], char_classes, allow_list
        ):
            start = match.start() + start
            end = match.start() + end
            if 0 in covered[start:end]:
                covered[start:end] = b"\x01" * (end - start)
                spans.append((kind, start, end))
    return spans


def _find_high_entropy_runs(
    candidate: str, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> list[Span]:
    """Return the runs in ``candidate`` that have a high-entropy window and are not allow-listed."""
    runs = [
        (char_class.kind, *run.span())
        for char_class in char_classes
        for run in re.finditer(
            rf"[{char_class.alphabet}]{{{char_class.window},}}", candidate
        )
        if any(
            bits >= char_class.min_bits
            for bits in window_entropies(run[0], char_class.window)
        )
    ]
    for regex in allow_list:
        if runs:
            allowed_spans = [
                match.span() for match in re.finditer(regex, candidate, re.ASCII)
            ]
            runs = [
                run for run in runs if not _is_within_spans(allowed_spans, *run[1:])
            ]
    return runs


def _is_within_spans(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Return whether one of the sorted, disjoint ``spans`` contains the range [start, end)."""
    index = bisect_right(spans, start, key=lambda span: span[0])
    return index > 0 and end <= spans[index - 1][1]
