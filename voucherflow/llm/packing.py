"""Pack tokenised documents into fixed-length sequences, splitting only oversized documents.

Uses best-fit decreasing bin packing (Ding et al., 2024) on a histogram of lengths (Krell et al.,
2021). The size of the plan depends only on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from voucherflow.llm.runtime import (
    document_key,
    operator,
    make_text_udf,
    unpack_row,
    pack_row,
)
from voucherflow.llm.tokenizing import encoder_for
from voucherflow.operators.joins import skew_join
from voucherflow.operators.ordering import number_rows
from voucherflow.sources.scratch import stage

ID_BYTES = 4
ENCODED_BYTES_AT_ONCE = 4 * 1024 * 1024
# Maximum number of copies of a document whose slots are collected into one row.
COPIES_PER_ROW = 256


class SlotRange(NamedTuple):
    """Slots for the pieces of a given length with ranks from ``first_rank`` to ``last_rank``.

    The pieces fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    ignores_spacing: bool = False,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), append ``end_id`` and split every ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids), with ``ids`` encoded as little-endian uint32.
    ``tokenizer_file`` is a JSON file for the tokenizers library and is only read on the driver.
    Set ``ignores_spacing`` if the tokenizer splits on whitespace and discards it. Token IDs are
    then cached per word, which produces the same output several times faster.

    A null or empty text yields only ``end_id``. Duplicate rows and null document IDs are processed
    like any other row, and empty input returns no rows. A task needs memory of tens of times the
    size of its longest text.
    """
    piece_ids = _piece_ids(
        docs.sparkSession, tokenizer_file, capacity, end_id, ignores_spacing
    )
    return _explode_pieces(docs.select("doc_id", piece_ids), capacity)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    ignores_spacing: bool = False,
    copies_apart: int = 1,
) -> DataFrame:
    """Tokenise and pack documents without persisting or shuffling their token IDs.

    Combines ``tokenize_pieces`` and ``place_pieces``, and handles edge cases the same way. Token
    IDs are larger than the source text, so packing is planned from lengths alone and each text is
    tokenised again after being joined to its slots. Rows with the same doc_id and text are copies
    and share that work. Up to ``copies_apart`` copies are guaranteed to be in separate sequences,
    so that a model cannot simply repeat one copy from another in its context.
    """
    piece_ids = _piece_ids(
        docs.sparkSession, tokenizer_file, capacity, end_id, ignores_spacing
    )
    texts = _distinct_texts(docs)
    pieces = _explode_pieces(
        texts.select("document.doc_id", "document", "copies", piece_ids), capacity
    )
    replicated = pieces.drop("ids").withColumn(
        "copy", F.expr("explode(sequence(0, copies - 1))")
    )
    placed = place_pieces(replicated, capacity, apart_by=F.col("copy") % copies_apart)

    slot = F.struct("piece", "start", "length", "sequence_id", "offset")
    by_document = placed.groupBy("document", F.expr(f"copy div {COPIES_PER_ROW}"))
    slots = by_document.agg(F.collect_list(slot).alias("slots"))
    joined = skew_join(slots, texts, ["document"]).select(
        "document.doc_id", "slots", piece_ids
    )
    return joined.select("doc_id", "pieces", F.inline("slots")).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "pieces[piece] AS ids",
        "sequence_id",
        "offset",
    )


@operator
def _distinct_texts(docs: DataFrame) -> DataFrame:
    by_document = docs.groupBy(document_key())
    return by_document.agg(F.first("text").alias("text"), F.count("*").alias("copies"))


def _piece_ids(
    spark: SparkSession,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    ignores_spacing: bool,
) -> Column:
    """Build the ``pieces`` column, which holds the token IDs of each piece of ``text``."""
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, bounds = encoder_for(tokenizer_json.value, ignores_spacing).encode(texts)
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
        bounds = bounds + np.arange(len(bounds))
        n_pieces = -(-np.diff(bounds) // capacity)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        starts = np.repeat(bounds[:-1], n_pieces) + capacity * piece_indices
        return to_list_array(
            to_binary_array(ids, np.append(starts, len(ids))),
            lengths_to_offsets(n_pieces),
        )

    pieces_udf = make_text_udf(
        tokenize_and_split, "array<binary>", ENCODED_BYTES_AT_ONCE
    )
    return pieces_udf(F.make_valid_utf8("text")).alias("pieces")


def _explode_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Explode the ``pieces`` column into rows with (piece, start, length, ids)."""
    other_cols = tokenized.drop("pieces").columns
    return tokenized.select(
        *other_cols, F.posexplode("pieces").alias("piece", "ids")
    ).select(
        *other_cols,
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"octet_length(ids) DIV {ID_BYTES}").alias("length"),
        "ids",
    )


@operator
def place_pieces(
    pieces: DataFrame, capacity: int = 2048, apart_by: Column | None = None
) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on rows of (doc_id, piece, length).

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned to
    slots in the hash order of their IDs, so reruns are deterministic. ``apart_by`` is a
    low-cardinality integer column. Pieces with different values are packed separately and never
    share a sequence.

    Duplicate rows each get a slot, and empty input returns no rows. Raises ValueError if a length
    is null or not between 1 and ``capacity``.
    """
    row_id = F.monotonically_increasing_id().alias("row_id")
    sort_key = F.xxhash64("doc_id", "piece").alias("turn")
    lane = (
        F.zeroifnull(F.lit(0) if apart_by is None else apart_by)
        .cast("long")
        .alias("lane")
    )
    staged = stage(pieces.select(pack_row(), row_id, lane, "length", sort_key))

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = staged.groupBy("lane", valid_length).count().collect()
    if n_invalid := sum(n for _, length, n in counts if length is None):
        raise ValueError(f"{n_invalid} pieces are not 1 to {capacity} tokens long")
    plan = pieces.sparkSession.createDataFrame(_plan_lanes(counts, capacity))

    ranked = number_rows(
        staged.drop("row"), ["lane", "length"], ["turn", "row_id"], "rank"
    )
    candidate_slots = ranked.join(F.broadcast(plan), ["lane", "length"])
    placed = candidate_slots.filter("rank BETWEEN first_rank AND last_rank").selectExpr(
        "row_id",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return unpack_row(staged.join(placed, "row_id"), "sequence_id", "offset")


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Concatenate placed pieces into (sequence_id, ids, pieces); ``pieces`` records the layout."""
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped = placed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.transform("all", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _plan_lanes(counts: Sequence[tuple[int, int, int]], capacity: int) -> pa.Table:
    """Plan each lane's slots from (lane, length, n) counts, numbering sequences across lanes."""
    plan_rows, n_sequences = [], 0
    for lane, lane_counts in groupby(sorted(counts), itemgetter(0)):
        lane_offset = n_sequences
        for slots in plan_slots({length: n for _, length, n in lane_counts}, capacity):
            first_sequence = lane_offset + slots.first_sequence
            n_filled = (slots.last_rank - slots.first_rank + 1) // slots.per_sequence
            n_sequences = max(n_sequences, first_sequence + n_filled)
            plan_rows.append((lane, *slots._replace(first_sequence=first_sequence)))
    names = ("lane", *SlotRange._fields)
    return pa.table(
        list(np.array(plan_rows, np.int64).reshape(-1, len(names)).T), names
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout are tracked as one batch. The best-fitting batch is filled with
    as many pieces as possible, since each added piece only tightens the fit. Each distinct length
    adds at most two batches.
    """
    plan: list[SlotRange] = []
    batches: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, number of sequences)
    n_sequences = 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_remaining := n_pieces - n_placed:
            best_fit = bisect_left(batches, (length,))
            if best_fit < len(batches):
                free, first_seq, batch_size = batches.pop(best_fit)
            else:
                free = capacity
                first_seq = n_sequences
                batch_size = -(-n_remaining // (capacity // length))
                n_sequences += batch_size
            per_seq = min(free // length, n_remaining)
            n_used = min(batch_size, n_remaining // per_seq)
            last_rank = n_placed + n_used * per_seq
            plan.append(
                SlotRange(
                    length, n_placed + 1, last_rank, first_seq, per_seq, capacity - free
                )
            )
            n_placed = last_rank
            insort(batches, (free - per_seq * length, first_seq, n_used))
            if n_used < batch_size:
                insort(batches, (free, first_seq + n_used, batch_size - n_used))
    return plan
