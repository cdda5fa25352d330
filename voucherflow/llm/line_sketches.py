"""Candidate generation for the line join: exact duplicates and prefix, length and position filters.

A line's sketch is its size, its digest, its prefix and a 128-bit bitmap in which each word flips
one bit (Sandes et al., 2020). A document's sketches are stored together in one row.

The larger a corpus, the more of its words become hot keys, occurring in too many prefixes to
compare all their lines. Those lines are joined on word pairs instead. The second word that two
similar lines share lies at most one position beyond their prefixes (Wang et al., 2012), and few
lines share both words by chance.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    mix64,
    segment_ids,
    slice_by_cost,
    concat_ranges,
    run_start_mask,
    set_digests,
    unique_per_segment,
    to_binary_array,
    to_struct_array,
)
from voucherflow.llm.bundles import (
    Records,
    compute_num_shards,
    coalesce_records,
    reduce_by_shard,
    get_shard_ids,
)
from voucherflow.llm.counts import (
    FLUSH_BYTES,
    FrequentKeys,
    broadcast_frequent_keys,
    find_duplicate_keys,
)
from voucherflow.llm.runtime import document_key, make_text_udf
from voucherflow.llm.set_filters import PAIR_BUDGET, Jaccard, union_roots
from voucherflow.llm.set_join import encode_rarity_tokens
from voucherflow.llm.words import Words
from voucherflow.operators.joins import repartition_evenly
from voucherflow.operators.ordering import number_rows
from voucherflow.sources.scratch import stage, workspace

# Approximate number of lines or prefix words that a task unpacks, or a shard holds, at a time.
RECORDS_AT_ONCE = 500_000
# Every task sends a bundle to every shard, so smaller shards aren't worth the shuffle overhead.
MIN_SHARD_RECORDS = 20_000
# Postings are shuffled in passes, each with about this many per line or prefix word.
POSTINGS_PER_PASS = 0.5
# A task emits a word pair's count only if it occurs at least this often in FLUSH_BYTES of pairs.
MIN_REPORTED_PAIRS = 8

# A 32-bit hash is enough for prefix words: collisions only add candidates.
_TOKEN = np.uint32
# ``beyond`` is the word after the prefix, or 0 if there is none, in which case a single shared
# word may be enough for a match.
_SKETCH = np.dtype(
    [
        ("digest", np.int64, 2),
        ("bitmap", np.int64, 2),
        ("size", np.int32),
        ("beyond", _TOKEN),
    ]
)
_POSTING = {
    "token": _TOKEN,
    "second": _TOKEN,
    "place": np.int32,
    "set_id": np.int64,
    "size": np.int32,
    "high": np.int64,
    "low": np.int64,
}


def build_line_word_sets(
    words: Words, word_counts: FrequentKeys
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct word tokens, rarest first, and the line offsets."""
    tokens = encode_rarity_tokens(words.hashes, word_counts.look_up(words.hashes)[1])
    return unique_per_segment(tokens, np.searchsorted(words.starts, words.line_bounds))


class LineSketches:
    """Sketches of all lines in ``docs``. A line's ``set_id`` increases in order of appearance."""

    def __init__(
        self, docs: DataFrame, word_counts: Broadcast[FrequentKeys], jaccard: Jaccard
    ):
        sketch_udf = make_text_udf(
            lambda texts: _build_sketches(Words(texts), word_counts.value, jaccard),
            "n_lines long, load long, sketches binary, prefixes binary",
        )
        doc_keys = stage(docs.select(document_key()).distinct())
        numbered_docs = number_rows(doc_keys, [], ["document"], "first_id")
        rows = docs.select(document_key(), sketch_udf("text").alias("sketch"))
        rows = rows.dropDuplicates(["document"]).join(numbered_docs, "document")
        rows = stage(rows.select("document", "first_id", "sketch.*"))
        max_lines, total_load = rows.select(F.max("n_lines"), F.sum("load")).first()
        self._jaccard = jaccard
        self._stride = max_lines or 1
        self._load = total_load or 1
        n_shards = compute_num_shards(docs.sparkSession, total_load, RECORDS_AT_ONCE)
        self._n_shards = min(n_shards, self._load // MIN_SHARD_RECORDS + 1)
        self._rows = rows.withColumn("first_id", F.col("first_id") * self._stride)

    def by_document(self, lines: DataFrame) -> DataFrame:
        """Group the ``set_id`` values in ``lines`` into (first_id, line_nos, document) rows."""
        return self._line_numbers(lines).join(
            self._rows.select("first_id", "document"), "first_id"
        )

    def later_copies(self) -> DataFrame:
        """Return the ``set_id`` of every line that has the same word set as an earlier line."""
        n_shards = self._n_shards

        def emit_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
            for rows in _split_batches(batches):
                sketches, ids = _unpack_sketches(rows)
                has_words = sketches["size"] > 0
                high, low = sketches["digest"][has_words].T
                lines = {"set_id": ids[has_words], "high": high, "low": low}
                # Duplicates found within this batch are already resolved and can go to any shard.
                is_duplicate = _is_duplicate_line(lines)
                shards = get_shard_ids(
                    np.where(is_duplicate, mix64(ids[has_words]), high), n_shards
                )
                yield lines | {"is_later": is_duplicate, "shard": shards}

        def select_duplicates(_: int, lines: Records) -> dict:
            return {
                "set_id": lines["set_id"][lines["is_later"] | _is_duplicate_line(lines)]
            }

        fields = {
            "set_id": np.int64,
            "high": np.int64,
            "low": np.int64,
            "is_later": np.bool,
        }
        rows = self._rows.select("first_id", "load", "sketches")
        return reduce_by_shard(
            rows, emit_digests, fields, select_duplicates, "set_id long"
        )

    def meetings(self, excluded_lines: DataFrame, max_screened: int) -> DataFrame:
        """Return candidate groups as (set_id, host) rows, where ``host`` is the blocking key.

        Any two similar lines that aren't in ``excluded_lines`` share a host.
        """
        n_shards, jaccard = self._n_shards, self._jaccard
        prefixes = self._rows.select(F.col("prefixes").alias("text"))
        counts = find_duplicate_keys(
            prefixes, lambda packed: _token_key(from_binary_array(packed, _TOKEN)[0])
        )
        with workspace(counts.sparkSession):
            hot_words = broadcast_frequent_keys(
                stage(counts), "count", more_than=max_screened
            )
        rows = repartition_evenly(self._rows.drop("document"), "first_id")
        rows = rows.join(self._line_numbers(excluded_lines), "first_id", "left")
        # Stage the join so it runs once for all passes and their task count scales with table size.
        rows = stage(rows.withColumn("line_nos", F.coalesce("line_nos", F.array())))
        hot_pairs, n_pairs = _crowded_pairs(rows, jaccard, hot_words, max_screened)
        n_passes = round((self._load + n_pairs) / (self._load * POSTINGS_PER_PASS))

        def emit_postings(
            pass_index: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[Records]:
            chunks = _build_postings(
                batches, jaccard, hot_words.value, pass_index, n_passes
            )
            for postings in coalesce_records(chunks, FLUSH_BYTES):
                keys = _token_key(postings["token"], postings["second"])
                # Lines with a hot word pair are not compared here, so they can go to any shard.
                keys = np.where(
                    hot_pairs.value.look_up(keys)[0], mix64(postings["set_id"]), keys
                )
                yield postings | {"shard": get_shard_ids(keys, n_shards)}

        def filter_shard(_: int, postings: Records) -> dict:
            # Only the hottest keys are broadcast. Every other key has all its postings in one
            # shard, so it can be counted locally.
            postings["key"], keys = pd.factorize(
                _token_key(postings["token"], postings["second"])
            )
            is_hot = np.bincount(postings["key"]) > max_screened
            is_hot = (is_hot | hot_pairs.value.look_up(keys)[0])[postings["key"]]
            ids, hosts = _filter_candidates(
                {name: postings[name][~is_hot] for name in postings}, jaccard
            )
            return {
                "set_id": np.concatenate([ids, postings["set_id"][is_hot]]),
                "host": np.concatenate(
                    [hosts, ~postings["token"][is_hot].astype(np.int64)]
                ),
            }

        def run_pass(pass_index: int) -> DataFrame:
            map_fn = partial(emit_postings, pass_index)
            # Staging frees one pass's shuffle files before the next writes its own.
            return stage(
                reduce_by_shard(
                    rows, map_fn, _POSTING, filter_shard, "set_id long, host long"
                )
            )

        return reduce(DataFrame.union, map(run_pass, range(n_passes))).distinct()

    def _line_numbers(self, lines: DataFrame) -> DataFrame:
        line_no = F.col("set_id") % self._stride
        positions = lines.select(
            (F.col("set_id") - line_no).alias("first_id"), line_no.alias("no")
        )
        line_nos = F.sort_array(F.collect_set(F.col("no").cast("int"))).alias(
            "line_nos"
        )
        return positions.repartition("first_id").groupBy("first_id").agg(line_nos)


def _token_key(tokens: np.ndarray, seconds: np.ndarray | int = 0) -> np.ndarray:
    return mix64(np.int64(seconds) << 32 | tokens.astype(np.int64))


def _prefix_sizes(sizes: np.ndarray, jaccard: Jaccard) -> np.ndarray:
    return np.minimum(sizes - jaccard.least_overlap(sizes.astype(np.int64)) + 1, sizes)


def _build_sketches(
    words: Words, word_counts: FrequentKeys, jaccard: Jaccard
) -> pa.Array:
    tokens, offsets = build_line_word_sets(words, word_counts)
    sketches = np.empty(len(offsets) - 1, _SKETCH)
    sketches["size"] = np.diff(offsets)
    sketches["digest"] = np.column_stack(set_digests(tokens, offsets))
    bit_masks = 1 << (tokens & 63)
    high, combined = (
        _segment_xor(bits, offsets)
        for bits in (bit_masks * (tokens >> 6 & 1), bit_masks)
    )
    sketches["bitmap"] = np.column_stack([high, combined ^ high])

    prefix_sizes = _prefix_sizes(sketches["size"], jaccard)
    prefixes = tokens[concat_ranges(offsets[:-1], prefix_sizes)].astype(_TOKEN)
    next_tokens = np.append(tokens, 0)[offsets[:-1] + prefix_sizes].astype(_TOKEN)
    sketches["beyond"] = np.where(prefix_sizes < sketches["size"], next_tokens, 0)
    doc_line_offsets = np.searchsorted(words.line_bounds, words.text_bounds)
    doc_prefix_offsets = lengths_to_offsets(prefix_sizes)[doc_line_offsets]
    return to_struct_array(
        n_lines=np.diff(doc_line_offsets),
        load=np.diff(doc_line_offsets + doc_prefix_offsets),
        sketches=to_binary_array(sketches, doc_line_offsets),
        prefixes=to_binary_array(prefixes, doc_prefix_offsets),
    )


def _segment_xor(bits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise XOR of each segment."""
    cumulative = np.concatenate([[0], np.bitwise_xor.accumulate(bits)])[offsets]
    return cumulative[1:] ^ cumulative[:-1]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_cost(batch["load"].to_numpy(), RECORDS_AT_ONCE)
        )


def _unpack_sketches(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the line sketches and line ids for a batch of documents."""
    sketches, offsets = from_binary_array(rows["sketches"], _SKETCH)
    return sketches, concat_ranges(rows["first_id"].to_numpy(), np.diff(offsets))


def _is_duplicate_line(lines: Records) -> np.ndarray:
    order = np.lexsort((lines["set_id"], lines["low"], lines["high"]))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~run_start_mask(lines["high"][order], lines["low"][order])
    return is_duplicate


def _crowded_pairs(
    rows: DataFrame, jaccard: Jaccard, words: Broadcast[FrequentKeys], max_screened: int
) -> tuple[Broadcast[FrequentKeys], int]:
    """Return the pairs of hot ``words`` that could overload a shard, and the pair posting count.

    The pairs can be larger than the corpus and nearly all are rare, so only those that repeat
    within a task are shuffled. A hot pair spread too thinly to detect here is found in its shard.
    """
    if words.value.keys.empty:
        return words, 0

    def extract_pair_keys(postings: Records) -> Records:
        is_pair = words.value.look_up(_token_key(postings["token"]))[0]
        return {
            "key": _token_key(postings["token"][is_pair], postings["second"][is_pair])
        }

    def count_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in coalesce_records(
            map(extract_pair_keys, _build_postings(batches, jaccard, words.value)),
            FLUSH_BYTES,
        ):
            keys, counts = np.unique(pairs["key"], return_counts=True)
            is_frequent = counts >= MIN_REPORTED_PAIRS
            yield pa.record_batch(
                {"key": keys[is_frequent], "count": counts[is_frequent]}
            )
            rare_total = counts[~is_frequent].sum(keepdims=True)
            yield pa.record_batch({"key": pa.nulls(1, pa.int64()), "count": rare_total})

    with workspace(rows.sparkSession):
        counts = rows.mapInArrow(count_locally, "key long, count long")
        counts = stage(counts.groupBy("key").agg(F.sum("count").alias("count")))
        n_pairs = counts.select(F.sum("count")).first()[0] or 0
        return (
            broadcast_frequent_keys(counts.dropna(), "count", more_than=max_screened),
            n_pairs,
        )


def _build_postings(
    batches: Iterator[pa.RecordBatch],
    jaccard: Jaccard,
    hot_words: FrequentKeys,
    pass_index: int = 0,
    n_passes: int = 1,
) -> Iterator[Records]:
    """Yield the postings for one pass, excluding lines listed in their document's ``line_nos``.

    A prefix word has one posting or, if it is hot, one for each ``second`` word that may follow
    it. Two lines have no common word between the first two that they share, so a pair posting's
    ``place`` is the position just before its second word.
    """
    for rows in _split_batches(batches):
        sketches, ids = _unpack_sketches(rows)
        tokens = from_binary_array(rows["prefixes"], _TOKEN)[0]
        offsets = lengths_to_offsets(_prefix_sizes(sketches["size"], jaccard))
        token_lines = segment_ids(offsets)
        has_words = sketches["size"] > 0
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:][has_words] - 1] = sketches["beyond"][has_words]

        excluded, excluded_offsets = from_list_array(rows["line_nos"])
        is_included = np.ones(len(ids), bool)
        is_included[
            lengths_to_offsets(rows["n_lines"].to_numpy())[
                segment_ids(excluded_offsets)
            ]
            + excluded
        ] = False
        starts = np.flatnonzero(
            (tokens % n_passes == pass_index) & is_included[token_lines]
        )
        is_hot = hot_words.look_up(_token_key(tokens[starts]))[0]
        n_postings = np.where(is_hot, offsets[token_lines[starts] + 1] - starts, 1)
        for chunk in slice_by_cost(n_postings, RECORDS_AT_ONCE):
            first_idx, is_pair = (
                np.repeat(arr[chunk], n_postings[chunk]) for arr in (starts, is_hot)
            )
            token_idx = concat_ranges(starts[chunk], n_postings[chunk])
            line_idx = token_lines[token_idx]
            word_fields = (
                tokens[first_idx],
                np.where(is_pair, next_tokens[token_idx], 0),
                token_idx - offsets[line_idx],
            )
            line_fields = (
                arr[line_idx] for arr in (ids, sketches["size"], *sketches["bitmap"].T)
            )
            yield dict(zip(_POSTING, [*word_fields, *line_fields]))


def _filter_candidates(
    postings: Records, jaccard: Jaccard
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and hosts of lines that pass every filter against a posting with the same key.

    Keys must be numbered from 0. The host is the lowest line id in the connected component that
    the passing pairs form within that key.
    """
    keys = postings["key"].astype(np.int64) << 31 | postings["size"]
    order = np.argsort(keys)
    keys, ids = keys[order], postings["set_id"][order]
    sizes = postings["size"][order].astype(np.int64)
    high, low = (postings[half][order].view(np.uint64) for half in ("high", "low"))
    remaining = sizes - postings["place"][order]

    # Length filter: pair each line with the following lines that are not too long. As the shorter
    # of the two, it must contain the word in an even shorter prefix.
    rows = np.flatnonzero(remaining >= jaccard.needed_overlap(sizes, sizes))
    max_sizes = np.minimum(jaccard.largest_match(sizes[rows]), 2**31 - 1)
    n_candidates = (
        np.searchsorted(keys, keys[rows] - sizes[rows] + max_sizes, "right") - rows - 1
    )

    roots = np.arange(len(ids))
    has_candidate = np.zeros(len(ids), bool)
    for chunk in slice_by_cost(n_candidates, PAIR_BUDGET):
        left = np.repeat(rows[chunk], n_candidates[chunk])
        right = concat_ranges(rows[chunk] + 1, n_candidates[chunk])
        left_sizes = sizes[left]
        right_sizes = sizes[right]
        min_overlap = jaccard.needed_overlap(left_sizes, right_sizes)
        # Positional filter: enough words must remain to reach the required overlap.
        # Bitmap filter: each differing bit implies at least one differing word.
        passes = np.minimum(remaining[left], remaining[right]) >= min_overlap
        hamming_distance = sum(
            np.bitwise_count(half[left] ^ half[right]) for half in (high, low)
        )
        passes &= hamming_distance <= left_sizes + right_sizes - 2 * min_overlap
        left, right = left[passes], right[passes]
        has_candidate[left] = has_candidate[right] = True
        roots = union_roots(roots, left, right)
    hosts = ids.copy()
    np.minimum.at(hosts, roots[has_candidate], ids[has_candidate])
    return ids[has_candidate], hosts[roots[has_candidate]]
