import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_text,
    with_conflicting_columns,
)
from voucherflow.llm import tokenizing
from voucherflow.llm.packing import (
    assemble_sequences,
    place_pieces,
    plan_slots,
    tokenize_pieces,
)
from voucherflow.llm.queries import TOKENIZER_FILE, packed_pieces, read_table

PIECE_SCHEMA = "doc_id long, piece int, length long"


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(tokenizer, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    chunks = [ids[start : start + capacity] for start in range(0, len(ids), capacity)]
    return [
        (index, index * capacity, len(chunk), struct.pack(f"<{len(chunk)}I", *chunk))
        for index, chunk in enumerate(chunks)
    ]


def best_fit_decreasing(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def check_contiguous_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            s.first_sequence + n // s.per_sequence,
            s.first_offset + n % s.per_sequence * s[0],
            s[0],
        )
        for s in plan_slots(histogram, 24)
        for n in range(s.last_rank - s.first_rank + 1)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert check_contiguous_fills(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_reference_tokenizer(spark, name, by_word):
    tokenizer_edge_cases = [
        "it's 'll 12^ ^ ^^ a^b",
        "x<|endoftext|>y <|ENDOFTEXT|>",
        "a " * 15,
        "a " * 16,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        random_text(random.Random(6), 20_000),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    pieces_df = tokenize_pieces(
        docs, get_tokenizer_path(name), 16, ignores_spacing=by_word
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (n, *p)
        for n, text in enumerate(texts)
        for p in reference_pieces(tokenizer, text, 16)
    ]
    assert sorted(pieces_df.collect()) == expected


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_WORDS", 50)
    tokenizer_json = Path(get_tokenizer_path()).read_text("utf-8")
    rng = random.Random(11)
    uncached = tokenizing.TextEncoder(tokenizer_json)
    cached = tokenizing.CachedWordEncoder(tokenizer_json)
    for batch in [
        [None],
        *([random_text(rng, 60), ""] for _ in range(10)),
        EDGE_CASE_TEXTS,
    ]:
        expected, actual = (
            encoder.encode(pa.array(batch, pa.string()))
            for encoder in (uncached, cached)
        )
        assert [part.tolist() for part in actual] == [
            part.tolist() for part in expected
        ]


def test_pieces_round_trip_through_assembled_sequences(spark, many_partitions):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *["hot"] * 200,
        *(random_text(rng, rng.randint(1, 60)) for _ in range(200)),
    ]
    docs = documents(spark, texts, ids=[rng.choice([None, 1, 2]) for _ in texts])
    pieces_df = tokenize_pieces(docs, get_tokenizer_path(), 64, ignores_spacing=True)
    placed_df = place_pieces(with_conflicting_columns(pieces_df), 64)
    rows = placed_df.collect()
    fills = check_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fills == best_fit_decreasing([row.length for row in pieces_df.collect()], 64)
    unpacked = [
        (
            piece.doc_id,
            piece.start,
            row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for row in assemble_sequences(placed_df).collect()
        for piece in row.pieces
    ]
    assert Counter(unpacked) == Counter(
        (row.doc_id, row.start, row.ids) for row in rows
    )


def test_place_pieces_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert place_pieces(create_df(spark, [], PIECE_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(
            create_df(spark, [(1, 0, 9), (2, 0, None), (3, 0, 8)], PIECE_SCHEMA), 8
        )


def test_query_packs_all_documents_with_high_utilization(spark, sample_tables):
    source = sample_tables("sf0.01")
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = sorted(packed_pieces(spark, source).collect())
    assert [row[:5] for row in rows] == [
        (doc.doc_id, index, start, length, zlib.crc32(ids))
        for doc in sorted(read_table(spark, source, "documents").collect())
        for index, start, length, ids in reference_pieces(tokenizer, doc.text, 2048)
    ]
    fills = check_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(fills) <= 2048 and sum(fills) > 0.99 * 2048 * len(fills)
