"""Sum the weights of each text's keys, using a lookup table that is too large to broadcast."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.llm.arrays import run_start_mask, segment_sums
from voucherflow.llm.bloom import BITS_PER_ENTRY, KEYS_PER_SHARD
from voucherflow.llm.bundles import (
    BUFFER_BYTES,
    Records,
    map_to_bundles,
    from_bundles,
    sum_by_key,
    iter_pack_records,
    pack_schema,
    coalesce_records,
    reduce_by_shard,
    get_shard_ids,
    to_packs,
)
from voucherflow.llm.counts import MAX_FREQUENT_KEYS
from voucherflow.llm.key_index import KeyTable
from voucherflow.llm.runtime import operator, slice_texts
from voucherflow.sources.scratch import stage

type KeysOf = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

WEIGHTED_KEY = {"key": np.int64, "count": np.int64, "weight": np.float64}
_WEIGHT_FIELDS = {name: WEIGHTED_KEY[name] for name in ("key", "weight")}

# Each shard has three slots, read in this order. Their (key, value) records hold, respectively,
# (key, weight), (key, id of a text containing it) and (text id, weight already summed map-side).
_SLOTS = _WEIGHTS, _OCCURRENCES, _FOUND = range(3)
_KEY_VALUE_FIELDS = {"key": np.int64, "value": np.int64}
_TWO_BIT_MASKS = 1 << np.arange(4096) // 64 | 1 << np.arange(4096) % 64


@dataclass(frozen=True)
class Weights:
    """Weights quantised to ``step``, stored as ``packs`` of WEIGHTED_KEY and ``common`` records."""

    packs: DataFrame
    common: Records
    step: float


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter that stores a hash's four bits in one word, so a lookup is one read.

    Words cover equal hash ranges, so each shard owns a contiguous slice of the same size.
    """

    words: np.ndarray

    @staticmethod
    def bits_of(keys: np.ndarray) -> np.ndarray:
        return _TWO_BIT_MASKS.take(keys & 4095) | _TWO_BIT_MASKS.take(keys >> 12 & 4095)

    @classmethod
    def shard_words(cls, keys: np.ndarray, n_shards: int, n_words: int) -> np.ndarray:
        """Build the ``n_words`` filter words for the shard containing these keys."""
        words = np.zeros(n_words, np.int64)
        np.bitwise_or.at(
            words, get_shard_ids(keys, n_shards * n_words) % n_words, cls.bits_of(keys)
        )
        return words

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be present. There are no false negatives."""
        bits = self.bits_of(keys)
        return self.words.take(get_shard_ids(keys, len(self.words))) & bits == bits


@operator
def sum_weights(
    texts: DataFrame,
    keys_of: KeysOf,
    weights: Weights,
    min_shards: int,
    max_filter_bytes: int,
    n_passes: int,
) -> DataFrame:
    """Return partial sums (text_id, weight) of the key weights in ``texts`` (text_id, text).

    ``keys_of`` returns a batch's keys and their per-text offsets. Results are in units of
    ``weights.step``. Common and frequent keys are broadcast and summed map-side. The remaining keys
    are pre-filtered with a Bloom filter, if it fits, and joined in ``n_passes`` disjoint subsets.
    """
    packs = stage(weights.packs.select(*WEIGHTED_KEY))
    step = weights.step
    n_keys, n_occurrences = _count_totals(packs)
    n_shards = max(min_shards, n_keys // KEYS_PER_SHARD + 1)
    count_threshold = max(1, n_occurrences // MAX_FREQUENT_KEYS)
    frequent_weights = _broadcast_frequent(
        replace(weights, packs=packs), count_threshold
    )
    filter_fits = n_keys * BITS_PER_ENTRY <= 8 * max_filter_bytes
    bloom_filter = _broadcast_filter(packs, n_keys, n_shards) if filter_fits else None

    def run_join_pass(pass_idx: int) -> DataFrame:
        def is_in_pass(keys: np.ndarray) -> np.ndarray:
            return (keys & 0xFFFF) * n_passes >> 16 == pass_idx

        def emit_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
            for table in iter_pack_records(batches, _WEIGHT_FIELDS):
                mask = is_in_pass(table["key"])
                quantised = (table["weight"][mask] / step).astype(np.int64)
                yield _make_slot_records(
                    _WEIGHTS, table["key"][mask], quantised, n_shards
                )

        def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
            for ids, text_slice in _iter_slices_with_ids(batches):
                keys, bounds = keys_of(text_slice)
                found, values = frequent_weights.value.look_up(keys)
                if pass_idx == 0:
                    yield _make_slot_records(
                        _FOUND, ids, segment_sums(values, bounds), n_shards
                    )
                rare_idx = np.flatnonzero(
                    ~found & is_in_pass(keys) if n_passes > 1 else ~found
                )
                if bloom_filter:
                    rare_idx = rare_idx.compress(
                        bloom_filter.value.contains(keys[rare_idx])
                    )
                rare_text_ids = np.repeat(
                    ids, np.diff(np.searchsorted(rare_idx, bounds))
                )
                yield _make_slot_records(
                    _OCCURRENCES, keys[rare_idx], rare_text_ids, n_shards
                )

        build_df = map_to_bundles(
            packs.select(*_WEIGHT_FIELDS), emit_weights, _KEY_VALUE_FIELDS
        )
        probe_df = map_to_bundles(
            texts,
            lambda batches: coalesce_records(emit_occurrences(batches), BUFFER_BYTES),
            _KEY_VALUE_FIELDS,
        )
        return _join_and_sum_weights(build_df.union(probe_df), n_shards)

    try:
        return reduce(
            DataFrame.union,
            [stage(run_join_pass(pass_idx)) for pass_idx in range(n_passes)],
        )
    finally:
        for broadcast in filter(None, (frequent_weights, bloom_filter)):
            broadcast.destroy()


def _count_totals(packs: DataFrame) -> tuple[int, int]:
    """Return the number of keys and the sum of their counts."""

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_pack_records(batches, {"count": np.int64}):
            yield pa.record_batch(
                {"n": [len(table["count"])], "total": [table["count"].sum()]}
            )

    partials_df = packs.select("count").mapInArrow(
        compute_partial_totals, "n long, total long"
    )
    n_keys, total = partials_df.select(F.sum("n"), F.sum("total")).first()
    return n_keys or 0, total or 0


def _broadcast_frequent(weights: Weights, count_threshold: int) -> Broadcast[KeyTable]:
    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_pack_records(batches, WEIGHTED_KEY):
            frequent_idx = np.flatnonzero(table["count"] > count_threshold)
            yield to_packs(
                {name: table[name][frequent_idx] for name in _WEIGHT_FIELDS},
                _WEIGHT_FIELDS,
            )

    frequent_batches = (
        weights.packs.mapInArrow(filter_frequent, pack_schema(_WEIGHT_FIELDS))
        .toArrow()
        .to_batches()
    )
    parts = [
        weights.common,
        *iter_pack_records(filter(len, frequent_batches), _WEIGHT_FIELDS),
    ]
    keys, values = (
        np.concatenate([part[name] for part in parts]) for name in _WEIGHT_FIELDS
    )
    table = KeyTable.of(keys, (values / weights.step).astype(np.int64))
    return weights.packs.sparkSession.sparkContext.broadcast(table)


def _broadcast_filter(
    packs: DataFrame, n_keys: int, n_shards: int
) -> Broadcast[KeyBloomFilter]:
    n_words = n_keys * BITS_PER_ENTRY // (64 * n_shards) + 1
    fields = {"key": np.int64}

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for table in iter_pack_records(batches, fields):
            yield table | {"shard": get_shard_ids(table["key"], n_shards)}

    def build_shard_filter(shard: int, table: Records) -> dict:
        bits = KeyBloomFilter.shard_words(table["key"], n_shards, n_words).tobytes()
        return {"shard": [shard], "bits": [bits]}

    shards_df = reduce_by_shard(
        packs.select("key"),
        assign_shards,
        fields,
        build_shard_filter,
        "shard long, bits binary",
    )
    words = np.zeros((n_shards, n_words), np.int64)
    for shard, bits in stage(shards_df).toLocalIterator(prefetchPartitions=True):
        words[shard] = np.frombuffer(bits, np.int64)
    return packs.sparkSession.sparkContext.broadcast(KeyBloomFilter(words.ravel()))


def _iter_slices_with_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    for batch in batches:
        ids = batch["text_id"].to_numpy()
        for text_slice in slice_texts(batch["text"]):
            yield ids[: len(text_slice)].copy(), text_slice
            ids = ids[len(text_slice) :]


def _make_slot_records(
    slot: int, keys: np.ndarray, values: np.ndarray, n_shards: int
) -> Records:
    return {
        "shard": get_shard_ids(keys, n_shards) * len(_SLOTS) + slot,
        "key": keys,
        "value": values,
    }


def _join_and_sum_weights(slots_df: DataFrame, n_shards: int) -> DataFrame:
    """Join occurrences to weights and sum by text. Occurrences are streamed to handle key skew."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for records in coalesce_records(_lookup_weights(batches), BUFFER_BYTES):
            sums = sum_by_key(records, records["key"], "value")
            yield sums | {"shard": get_shard_ids(sums["key"], n_shards)}

    def merge_partial_sums(_: int, partials: Records) -> dict:
        sums = sum_by_key(partials, partials["key"], "value")
        return {"text_id": sums["key"], "weight": sums["value"]}

    shards_df = slots_df.repartition(
        F.expr(f"shard div {len(_SLOTS)}")
    ).sortWithinPartitions("shard")
    return reduce_by_shard(
        shards_df,
        compute_partial_sums,
        _KEY_VALUE_FIELDS,
        merge_partial_sums,
        "text_id long, weight long",
    )


def _lookup_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    """Yield (text id, partial weight) records from bundles sorted by slot."""
    weights = KeyTable.of(np.zeros(0, np.int64), np.zeros(0, np.int64))
    for slot, runs in groupby(_iter_slot_runs(batches), itemgetter(0)):
        if slot % len(_SLOTS) == _WEIGHTS:
            table = from_bundles(
                pa.concat_tables(bundles for _, bundles in runs), _KEY_VALUE_FIELDS
            )
            weights = KeyTable.of(table["key"], table["value"])
            continue
        for records in (
            from_bundles(bundles, _KEY_VALUE_FIELDS) for _, bundles in runs
        ):
            if slot % len(_SLOTS) == _OCCURRENCES:
                found, values = weights.look_up(records["key"])
                records = {"key": records["value"][found], "value": values[found]}
            yield records


def _iter_slot_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        slots = batch["shard"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(slots)), len(slots)]
        ):
            yield slots[start], pa.table(batch[start:end])
