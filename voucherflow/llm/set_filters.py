"""Executor side of the set-similarity join: filter and verify candidate pairs in bounded tiles."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from voucherflow.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    segment_ids,
    slice_by_cost,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

TILE_KEY = ("host", "low_block", "high_block")
# Candidate pairs are processed in chunks of about this many array elements.
PAIR_BUDGET = 500_000
SUFFIX_PARTS = 4


@dataclass(frozen=True)
class Jaccard:
    """A Jaccard similarity threshold, stored as ``shared / of`` for exact integer arithmetic."""

    shared: int
    of: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        if not 0.001 <= threshold <= 1:
            raise ValueError("the similarity threshold must lie between 0.001 and 1")
        return cls(*Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio())

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return a set's minimum overlap with any match, which is also the minimum match size."""
        return -(-size * self.shared // self.of)

    def largest_match(self, size: np.ndarray) -> np.ndarray:
        return size * self.of // self.shared

    def needed_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return -(-(size + other_size) * self.shared // (self.shared + self.of))


class TileBatch:
    """A batch of complete tiles, with the TILE_KEY columns and (block, size, tokens, places).

    A tile compares the sets in its low block with those in its high block, which may be the same
    block. ``tokens`` are sorted rarest first, and ``places`` holds the positions of the tokens to
    join on in this tile. Tokens found in only one set of a tile cannot match and are dropped.
    """

    def __init__(self, batch: pa.RecordBatch, jaccard: Jaccard):
        self.jaccard = jaccard
        self.sizes = batch["size"].to_numpy()
        hosts, low_blocks, high_blocks = (
            batch[column].to_numpy() for column in TILE_KEY
        )
        tile_ids = np.cumsum(run_start_mask(hosts, low_blocks, high_blocks)) - 1
        blocks = batch["block"].to_numpy()
        self.sides = blocks != low_blocks
        self.partner_sides = blocks != high_blocks

        tokens, offsets = from_list_array(batch["tokens"])
        positions, position_offsets = from_list_array(batch["places"])
        is_join_token = np.zeros(len(tokens), bool)
        is_join_token[offsets[segment_ids(position_offsets)] + positions] = True

        # Assign dense ids, rarest first, to the tokens shared by multiple sets in a tile.
        rows = segment_ids(offsets)
        vocab, ranks = np.unique(tokens, return_inverse=True)
        token_keys = tile_ids[rows] * len(vocab) + ranks
        unique_keys, inverse, set_counts = np.unique(
            token_keys, return_inverse=True, return_counts=True
        )
        is_shared = set_counts[inverse] > 1
        tokens_per_tile = np.bincount(
            unique_keys[set_counts > 1] // len(vocab), minlength=tile_ids[-1] + 1
        )

        self.rows = rows[is_shared]
        self.joined_on = is_join_token[is_shared]
        self.bounds = lengths_to_offsets(segment_sums(is_shared, offsets))
        self.tokens = (np.cumsum(set_counts > 1) - 1)[inverse[is_shared]]
        self.cells = self.rows << 32 | self.tokens

        # Also encode each set as a bitmap over its tile's tokens.
        self.n_bits = tokens_per_tile[tile_ids]
        self.bits = (
            self.tokens - lengths_to_offsets(tokens_per_tile)[tile_ids[self.rows]]
        )
        self.first_words = lengths_to_offsets(self.n_bits // 64 + 1)
        self.bitmaps = np.zeros(self.first_words[-1], np.uint64)
        word_indices = self.first_words[self.rows] + self.bits // 64
        np.bitwise_or.at(self.bitmaps, word_indices, _bit_mask(self.bits % 64))

    def similar_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of the similar pairs whose rarest shared token is a join token here."""
        for left, right in self._candidates():
            for pair_filter in (
                self._length,
                self._position,
                self._rarest_shared,
                self._suffix,
            ):
                mask = pair_filter(left, right)
                left, right = left[mask], right[mask]
            overlaps = self._shared_below(left, right, self.n_bits[self.rows[left]])
            is_similar = overlaps >= self._needed(left, right)
            yield self.rows[left[is_similar]], self.rows[right[is_similar]]

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join on prefix tokens and yield candidate pairs as indices into ``tokens``.

        Two sets whose previous tokens are also equal have already been paired. Skipping them avoids
        generating the same near-duplicate pair for every token in their prefixes.
        """
        postings = np.flatnonzero(self.joined_on)
        rows = self.rows[postings]
        tokens = self.tokens[postings]
        is_first = postings == self.bounds[rows]
        prev_tokens = np.where(
            is_first, len(self.tokens) + rows, self.tokens[postings - 1]
        )
        keys = (2 * tokens + self.sides[rows]) << 32 | prev_tokens
        order = np.argsort(keys)
        keys = keys[order]
        sorted_postings = postings[order]
        probe_keys = 2 * tokens + self.partner_sides[rows]
        starts = np.searchsorted(keys, probe_keys << 32 | prev_tokens, "right")
        n_candidates = np.searchsorted(keys, (probe_keys + 1) << 32) - starts
        for chunk in slice_by_cost(
            n_candidates * (self.n_bits[rows] // 64 + 1), PAIR_BUDGET
        ):
            candidates = sorted_postings[
                concat_ranges(starts[chunk], n_candidates[chunk])
            ]
            yield np.repeat(postings[chunk], n_candidates[chunk]), candidates

    def _needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self.sizes[self.rows[left]], self.sizes[self.rows[right]]
        return self.jaccard.needed_overlap(*sizes)

    def _ends(self, postings: np.ndarray) -> np.ndarray:
        return self.bounds[self.rows[postings] + 1]

    def _length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self.sizes[self.rows[left]], self.sizes[self.rows[right]]
        return np.maximum(*sizes) <= self.jaccard.largest_match(np.minimum(*sizes))

    def _position(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply the positional filter: both sets need enough tokens from the shared one onward."""
        remaining = np.minimum(self._ends(left) - left, self._ends(right) - right)
        return remaining >= self._needed(left, right)

    def _rarest_shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Keep a pair only at its rarest shared token, so the whole join verifies it once."""
        return self._shared_below(left, right, self.bits[left]) == 0

    def _suffix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply the suffix filter, splitting both suffixes at the same pivot tokens.

        The overlap of two corresponding parts is at most the length of the shorter one.
        """
        lengths = self._ends(left) - left
        row_keys = self.rows[right] << 32
        left_pivots = [
            left + lengths * part // SUFFIX_PARTS for part in range(1, SUFFIX_PARTS)
        ]
        right_pivots = [
            np.searchsorted(self.cells, row_keys | self.tokens[pivot])
            for pivot in left_pivots
        ]
        left_lengths = np.diff([left, *left_pivots, self._ends(left)], axis=0)
        right_lengths = np.diff([right, *right_pivots, self._ends(right)], axis=0)
        return np.minimum(left_lengths, right_lengths).sum(axis=0) >= self._needed(
            left, right
        )

    def _shared_below(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count the tokens each pair shares among the first ``limits`` tokens of its tile."""
        n_words = limits // 64 + 1
        intersection = self.bitmaps[
            concat_ranges(self.first_words[self.rows[left]], n_words)
        ]
        intersection &= self.bitmaps[
            concat_ranges(self.first_words[self.rows[right]], n_words)
        ]
        offsets = lengths_to_offsets(n_words)
        intersection[offsets[1:] - 1] &= _bit_mask(limits % 64) - 1
        return segment_sums(np.bitwise_count(intersection), offsets)


def summarise_links(batch: pa.RecordBatch, jaccard: Jaccard) -> pa.RecordBatch:
    """Aggregate a batch's similar pairs into one row per linked set, without emitting pair rows.

    ``root`` is the representative of the set's connected component within this batch.
    """
    ids = batch["set_id"].to_numpy()
    copies = batch["copies"].to_numpy()
    roots = np.arange(len(ids))
    earliest = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for left, right in TileBatch(batch, jaccard).similar_pairs():
        for src, dst in ((left, right), (right, left)):
            np.add.at(n_links, src, copies[dst])
            np.minimum.at(earliest, src, ids[dst])
        roots = union_roots(roots, left, right)
    columns = {
        "set_id": ids,
        "root": ids[roots],
        "earliest": earliest,
        "n_links": n_links,
    }
    return pa.record_batch(columns).filter(n_links > 0)


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each pair. Paths are fully compressed on input and output."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << positions.astype(np.uint64)
