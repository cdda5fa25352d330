from collections import Counter

from tests.llm.test_packing import check_contiguous_fills
from voucherflow.llm.packing import pack_documents, place_pieces, tokenize_pieces
from voucherflow.llm.queries import tokenizer_file

CAPACITY = 16
DOCUMENT_SCHEMA = "doc_id long, text string, pieces int, row_no int, document int"


def test_pack_documents_matches_tokenize_then_place(spark):
    long_text = " ".join(f"word{number}" for number in range(500))
    texts = [
        (1, long_text),
        (1, long_text),
        (2, None),
        (3, ""),
        (None, "no id"),
        (4, "a b c"),
    ]
    rows = [(*row, 0, 0, 0) for row in [*texts, (4, "the same id with a longer text")]]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    packed_df = pack_documents(docs, tokenizer_file(), CAPACITY)
    expected_df = place_pieces(
        tokenize_pieces(docs, tokenizer_file(), CAPACITY), CAPACITY
    )
    assert packed_df.dtypes == expected_df.dtypes
    assert Counter(packed_df.collect()) == Counter(expected_df.collect())


def test_packs_duplicates_into_separate_sequences_without_gaps(spark):
    rows = [
        (doc_id, "word " * (doc_id % 7), 0, 0, 0)
        for doc_id in [*range(60), *range(40), *[99] * 600]
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    packed_rows = pack_documents(
        docs, tokenizer_file(), CAPACITY, copies_apart=2
    ).collect()
    assert Counter(row.doc_id for row in packed_rows) == Counter(
        doc_id for doc_id, *_ in rows
    )
    assert (
        len({(row.doc_id, row.sequence_id) for row in packed_rows if row.doc_id != 99})
        == 100
    )
    fills = check_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert len(fills) <= sum(fills) / CAPACITY + 2


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        spark.createDataFrame([], DOCUMENT_SCHEMA), tokenizer_file()
    ).isEmpty()
