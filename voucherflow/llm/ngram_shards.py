"""Compute exact n-gram counts per shard, without materializing a table of all n-grams.

A window is a token plus its preceding context, so it ends in one n-gram of each order. Its anchor
is the shortest of those n-grams that is not common (high-frequency). Partitioning by anchor
co-locates all windows that end in the same uncommon n-gram, while windows that end in a common
word or phrase are spread across all shards to avoid skew.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.llm.arrays import chain, mix64
from voucherflow.llm.bundles import (
    BUFFER_BYTES,
    Records,
    bundle_schema,
    map_to_bundles,
    from_bundles,
    sum_by_key,
    iter_pack_records,
    pack_schema,
    coalesce_records,
    reduce_by_shard,
    get_shard_ids,
    to_bundles,
    to_packs,
)
from voucherflow.llm.counts import KeysOf, reduce_counts
from voucherflow.llm.key_index import KeyIndex
from voucherflow.llm.runtime import operator, slice_texts
from voucherflow.llm.words import END, START, Words
from voucherflow.sources.scratch import stage

# Counting the windows for this much text uses tens of MB of memory.
TEXT_BYTES_PER_SHARD = 1024 * 1024
# Target size of a share (a hash bucket of the corpus). Shares grow once MAX_SHARES is reached.
TEXT_BYTES_PER_SHARE = 8 * 1024 * 1024
MAX_SHARES = 8
# Count above which an n-gram is common. Raised as needed so each order has at most MAX_COMMON.
COMMON_COUNT = 2**14
MAX_COMMON = 2**20
# Adjusted counts are capped at this value when used as a tally's grouping key.
MAX_TIMES = 5
# Sentinel shard IDs: tallies of common histories, and combined tallies of all other histories.
COMMON, OTHERS = -1, -2
# Words are keyed by their hash. These are the keys of the start-of-text and end-of-text tokens.
START_KEY, END_KEY = mix64(np.array([START, END], np.int64)).tolist()

_TALLY = {
    "history": np.int64,
    "order": np.int16,
    "times": np.int8,
    "key": np.int64,
    "suffix": np.int64,
    "n": np.int64,
    "adjusted": np.int64,
    "count": np.int64,
}
# Tally schema for an uncommon history whose total adjusted count is greater than one.
RECURRING = {
    "shard": np.int32,
    **{name: _TALLY[name] for name in ("history", "order", "times", "n", "adjusted")},
}
# Schema for an uncommon word's partial count from a single pass.
_WORD = {"key": np.int64, "adjusted": np.int64}


def suffix_keys(words: Sequence[np.ndarray], size: int) -> list[np.ndarray]:
    """Return the hash keys of the suffixes of ``words`` with length 0, 1, 2, ..."""
    nonempty_keys = [
        reduce(chain, words[start:]) for start in reversed(range(len(words)))
    ]
    return [np.zeros(size, np.int64), *nonempty_keys]


def start_context_keys(order: int) -> np.ndarray:
    """Return the history keys for a text's first token: runs of 0, 1, 2, ... start tokens."""
    return np.concatenate(suffix_keys([np.array([START_KEY])] * (order - 1), 1))


class KeySet:
    """Direct-mapped set of hashes, fast enough for a membership test on every token.

    Each key is indexed by its own bits. Colliding keys overflow into another, smaller table.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self._tables = keys, []
        while len(keys):
            shift = 8 * len(self._tables) % 64
            mask = (1 << max(len(keys).bit_length() + 1, 16)) - 1
            slots = np.full(mask + 1, keys[0])
            slots[keys >> shift & mask] = keys
            self._tables.append((shift, mask, slots))
            keys = keys[slots[keys >> shift & mask] != keys]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for shift, mask, slots in self._tables:
            found |= slots.take(keys >> shift & mask) == keys
        return found


def anchor_keys(keys: Sequence[np.ndarray], common_keys: KeySet) -> np.ndarray:
    """Return the first uncommon key at each position, falling back to the last key."""
    anchors = keys[0].copy()
    positions = np.flatnonzero(common_keys.contains(keys[0]))
    for next_keys in keys[1:]:
        anchors[positions] = next_keys = next_keys[positions]
        positions = positions[common_keys.contains(next_keys)]
    return anchors


def is_in_share(keys: np.ndarray, share: int, n_shares: int) -> np.ndarray:
    """Return a mask of the keys in ``share``, using different hash bits than shard assignment."""
    start, end = ((bound << 32) // n_shares for bound in (share, share + 1))
    return keys.astype(np.uint32) - start <= end - 1 - start


class TextWindows:
    """Sliding windows over a batch of texts, indexed by their last token's position in ``tokens``.

    A pass needs only a few windows, so multi-token n-grams are hashed on demand. ``bounds`` holds
    the text offsets into ``tokens``. Each text is padded with start tokens, where no window ends.
    """

    def __init__(self, texts: pa.Array, order: int):
        words, padding = Words(texts), order - 1
        insert_at = np.column_stack(
            [*[words.bounds[:-1]] * padding, words.bounds[1:]]
        ).ravel()
        markers = np.tile([*[START_KEY] * padding, END_KEY], len(texts))
        self.order = order
        self.tokens = np.insert(words.hashes, insert_at, markers)
        self.bounds = words.bounds + order * np.arange(len(words.bounds))
        self._padding = self.bounds[:-1, None] + np.arange(padding)

    def places(self, mask: np.ndarray) -> np.ndarray:
        """Return the window positions selected by ``mask``, excluding padding."""
        mask = mask.copy()
        mask[self._padding] = False
        return np.flatnonzero(mask)

    def keys(self, n: int, positions: np.ndarray) -> np.ndarray:
        """Return the hash key of the last ``n`` tokens of each window at ``positions``."""
        return reduce(chain, self.words(n, positions))

    def words(self, n: int, positions: np.ndarray) -> list[np.ndarray]:
        """Return the last ``n`` tokens of each window at ``positions``."""
        starts = positions - (n - 1)
        return [self.tokens[offset:].take(starts) for offset in range(n)]

    def in_share(self, share: int, n_shares: int, common_keys: KeySet) -> np.ndarray:
        """Return the positions of the windows whose anchors belong to ``share``."""
        is_selected = is_in_share(self.tokens, share, n_shares)
        positions = self.places(common_keys.contains(self.tokens))
        for n in range(2, self.order + 1):
            keys = self.keys(n, positions)
            is_selected[positions] = is_in_share(keys, share, n_shares)
            positions = positions.compress(common_keys.contains(keys))
        return self.places(is_selected)


@dataclass(frozen=True)
class Sharding:
    """Partitioning scheme for the windows of a corpus. Each share is spread across all shards."""

    order: int
    n_shares: int
    n_shards: int
    common: Broadcast[KeySet]

    @classmethod
    def of(cls, texts: DataFrame, order: int) -> "Sharding":
        n_bytes = (
            texts.select(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0]
            or 0
        )
        n_shares = min(n_bytes // TEXT_BYTES_PER_SHARE + 1, MAX_SHARES)
        n_shards = n_bytes // (n_shares * TEXT_BYTES_PER_SHARD) + 1
        threshold = max(COMMON_COUNT, n_bytes // MAX_COMMON)
        common_keys = KeySet(
            _find_common_keys(texts, order, threshold, n_shares * n_shards)
        )
        return cls(
            order,
            n_shares,
            n_shards,
            texts.sparkSession.sparkContext.broadcast(common_keys),
        )

    @property
    def fields(self) -> dict[str, type]:
        """Field names and dtypes of a window record."""
        return {f"word{i}": np.int64 for i in range(self.order)} | {"count": np.int64}

    def words(self, windows: Records) -> list[np.ndarray]:
        return [windows[f"word{i}"] for i in range(self.order)]

    def is_common(self, keys: np.ndarray) -> np.ndarray:
        return self.common.value.contains(keys)

    def ending_shards(self, windows: Records) -> np.ndarray:
        keys = suffix_keys(self.words(windows), len(windows["count"]))
        return get_shard_ids(anchor_keys(keys[1:], self.common.value), self.n_shards)

    def history_shards(self, windows: Records) -> np.ndarray:
        """Return the shard IDs of the windows' uncommon histories, partitioned as n-grams."""
        *history_words, last_word = self.words(windows)
        keys = suffix_keys(history_words, len(last_word))
        keys.append(chain(keys[-1], last_word))
        return get_shard_ids(anchor_keys(keys[1:], self.common.value), self.n_shards)

    def windows(
        self,
        texts: DataFrame,
        select_positions: Callable[[TextWindows], np.ndarray],
        assign_shards: Callable[[Records], np.ndarray],
    ) -> DataFrame:
        """Return bundles of the selected windows, pre-aggregated map-side before the shuffle."""

        def extract_windows(text_slice: pa.Array) -> Records:
            windows = TextWindows(text_slice, self.order)
            words = windows.words(self.order, select_positions(windows))
            records = dict(zip(self.fields, [*words, np.ones_like(words[0])]))
            return records | {"key": reduce(chain, words)}

        def count_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
            slices = (part for batch in batches for part in slice_texts(batch["text"]))
            for windows in coalesce_records(map(extract_windows, slices), BUFFER_BYTES):
                windows = sum_by_key(windows, windows.pop("key"), "count")
                yield windows | {"shard": assign_shards(windows)}

        return map_to_bundles(texts, count_locally, self.fields)

    def ngrams(self, windows: Records) -> Records:
        """Count the n-grams that a shard's windows end in.

        ``window`` is the index of a representative window, and ``suffix`` is the key of the n-gram
        without its first token. Below the highest order, ``adjusted`` is the continuation count:
        the number of uncommon n-grams with this one as their suffix. Counts of common n-grams are
        partial.
        """
        words = self.words(windows)
        counts = windows["count"]
        keys = suffix_keys(words, len(counts))
        histories = suffix_keys(words[:-1], len(counts))
        ngrams = {"window": np.arange(len(counts)), "count": counts, "adjusted": counts}
        parts = []
        for n in range(self.order, 0, -1):
            ngrams = sum_by_key(
                ngrams, keys[n].take(ngrams["window"]), "count", "adjusted"
            )
            idx = ngrams["window"]
            key_cols = {
                "key": keys[n][idx],
                "history": histories[n - 1][idx],
                "suffix": keys[n - 1][idx],
            }
            is_common = self.is_common(key_cols["key"])
            parts.append(
                ngrams
                | key_cols
                | {"order": np.full(len(idx), n), "is_common": is_common}
            )
            ngrams["adjusted"] = (~is_common).astype(np.int64)
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }


def _find_common_keys(
    texts: DataFrame, order: int, more_than: int, n_shards: int
) -> np.ndarray:
    """Return the keys of start contexts, common words and common phrases shorter than ``order``."""

    def extract_word_keys(text_slice: pa.Array) -> np.ndarray:
        return TextWindows(text_slice, 1).tokens

    def collect_common_keys(keys_of: KeysOf) -> np.ndarray:
        return (
            _keys_above_count(texts, keys_of, more_than, n_shards)
            .toArrow()["key"]
            .to_numpy()
        )

    keys = np.union1d(collect_common_keys(extract_word_keys), start_context_keys(order))
    if order < 3:
        return keys
    common_words = texts.sparkSession.sparkContext.broadcast(KeySet(keys))

    def extract_phrase_keys(text_slice: pa.Array) -> np.ndarray:
        """Return candidate phrase keys. A phrase can only be common if all of its words are."""
        windows = TextWindows(text_slice, order)
        phrases = []
        is_common = common_words.value.contains(windows.tokens)
        positions = windows.places(is_common)
        for n in range(2, order):
            positions = positions[is_common[positions - (n - 1)]]
            phrases.append(windows.keys(n, positions))
        return np.concatenate(phrases)

    return np.union1d(keys, collect_common_keys(extract_phrase_keys))


@operator
def _keys_above_count(
    texts: DataFrame, keys_of: KeysOf, more_than: int, n_shards: int
) -> DataFrame:
    def filter_by_count(_: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        return {"key": keys[counts > more_than]}

    return reduce_counts(texts, keys_of, n_shards, filter_by_count, "key long")


@operator
def tally_ngrams(texts: DataFrame, sharding: Sharding) -> DataFrame:
    """Aggregate n-grams by (history, order, times), the adjusted count capped at MAX_TIMES.

    Each row holds the number ``n`` of n-grams in the group and the sum of their ``adjusted``
    counts. ``shard`` is COMMON for a common history. All other histories are merged into OTHERS
    rows, which carry no history key. Each common n-gram gets its own row, and only those rows
    populate key, suffix and count.

    Most uncommon histories have a total adjusted count of one. Tallies for the rest are returned
    in additional rows, packed into ``recurring``, each with the shard ID of its history.
    """
    n_passes = (sharding.n_shares + 1) // 2
    passes = [
        stage(_count_ngrams(texts, sharding, share, n_passes))
        for share in range(n_passes)
    ]
    tallies = reduce(DataFrame.unionByName, passes)

    partial_counts = tallies.filter("times = 0")
    totals = partial_counts.groupBy("shard", "history", "order", "key", "suffix").agg(
        F.sum("count").alias("count"), F.sum("adjusted").alias("adjusted")
    )
    continuations = (
        partial_counts.filter("order > 1")
        .groupBy("suffix")
        .agg(F.count_distinct("key"))
    )
    totals = totals.join(
        F.broadcast(continuations.toDF("key", "n_common")), "key", "left"
    )
    adjusted = F.col("adjusted") + F.zeroifnull("n_common")
    totals = totals.withColumns(
        {
            "times": F.least(adjusted, F.lit(MAX_TIMES)),
            "n": F.lit(1),
            "adjusted": adjusted,
        }
    )
    words = _aggregate_word_counts(
        tallies.filter("words IS NOT NULL").select("words.*"), sharding.n_shards
    )
    parts = (
        part.select("shard", *_TALLY)
        for part in (totals, words, tallies.filter("times > 0"))
    )
    combined = reduce(DataFrame.union, parts)
    combined = combined.groupBy(
        "shard", "history", "order", "times", "key", "suffix"
    ).agg(*[F.sum(name).alias(name) for name in ("n", "adjusted", "count")])
    recurring = tallies.select("recurring").filter("recurring IS NOT NULL")
    return combined.unionByName(recurring, allowMissingColumns=True)


def _aggregate_word_counts(packs: DataFrame, n_shards: int) -> DataFrame:
    """Merge the per-pass partial counts of uncommon words into tallies."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for words in iter_pack_records(batches, _WORD):
            yield words | {"shard": get_shard_ids(words["key"], n_shards)}

    def aggregate_shard(_: int, words: Records) -> Records:
        adjusted = sum_by_key(words, words["key"], "adjusted")["adjusted"]
        times = np.minimum(adjusted, MAX_TIMES)
        tallies = {"times": times, "n": np.ones_like(times), "adjusted": adjusted}
        return sum_by_key(tallies, times, "n", "adjusted")

    tallies = reduce_by_shard(
        packs,
        assign_shards,
        _WORD,
        aggregate_shard,
        "times long, n long, adjusted long",
    )
    constants = {
        "shard": COMMON,
        "history": 0,
        "order": 1,
        "key": 0,
        "suffix": 0,
        "count": 0,
    }
    return tallies.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )


def _count_ngrams(
    texts: DataFrame, sharding: Sharding, share: int, n_shares: int
) -> DataFrame:
    """Run one counting pass, covering every history whose last word belongs to ``share``.

    A single pass yields only partial counts for unigrams and common n-grams. Common n-grams keep
    their keys and have ``times`` set to 0. Uncommon unigrams are packed into the ``words`` column.
    """

    def select_positions(windows: TextWindows) -> np.ndarray:
        in_share = is_in_share(windows.tokens, share, n_shares)
        return windows.places(np.roll(in_share, 1) if sharding.order > 1 else in_share)

    def filter_tallies(tallies: Records, mask: np.ndarray) -> Records:
        indices = np.flatnonzero(mask)
        return {name: values.take(indices) for name, values in tallies.items()}

    def sum_tallies(tallies: Records) -> Records:
        group_key = reduce(
            chain, (tallies[name] for name in ("history", "key", "order", "times"))
        )
        return sum_by_key(tallies, group_key, "n", "adjusted", "count")

    def aggregate_by_suffix(bundles: pa.Table) -> pa.Table:
        windows = from_bundles(bundles, sharding.fields)
        ngrams = sharding.ngrams(windows)
        is_partial = ngrams.pop("is_common") | (ngrams["order"] == 1)
        ngrams |= {
            name: ngrams[name] * is_partial for name in ("key", "suffix", "count")
        }
        ngrams["times"] = np.minimum(ngrams["adjusted"], MAX_TIMES) * ~is_partial
        ngrams["n"] = np.ones_like(ngrams["key"])
        ngrams["shard"] = np.where(
            sharding.is_common(ngrams["history"]),
            get_shard_ids(ngrams["history"] + ngrams["key"], sharding.n_shards),
            sharding.history_shards(windows)[ngrams.pop("window")],
        )
        return pa.table(to_bundles(sum_tallies(ngrams), _TALLY))

    def aggregate_by_history(bundles: pa.Table) -> pa.Table:
        tallies = from_bundles(bundles, _TALLY)
        histories = KeyIndex(tallies["history"])
        is_singleton = histories.sums(tallies["adjusted"]).take(histories.places) == 1
        is_common = sharding.is_common(tallies["history"])
        recurring = sum_tallies(filter_tallies(tallies, ~is_singleton & ~is_common))
        recurring["shard"] = np.full_like(recurring["n"], bundles["shard"][0].as_py())

        tallies["shard"] = np.where(is_common, COMMON, OTHERS)
        tallies["history"] = tallies["history"] * is_common
        tallies = sum_tallies(tallies)
        is_word = (tallies["times"] == 0) & ~sharding.is_common(tallies["key"])
        words = filter_tallies(tallies, is_word)
        others = filter_tallies(tallies, ~is_word)
        parts = [
            {name: values.astype(np.int64) for name, values in others.items()},
            {"recurring": to_packs(recurring, RECURRING).to_struct_array()},
            {"words": to_packs(words, _WORD).to_struct_array()},
        ]
        return pa.concat_tables(map(pa.table, parts), promote_options="default")

    windows = sharding.windows(texts, select_positions, sharding.ending_shards)
    tallies = windows.groupBy("shard").applyInArrow(
        aggregate_by_suffix, bundle_schema(_TALLY)
    )
    tally_ddl = ", ".join(f"{name} long" for name in [*_TALLY, "shard"])
    packs_ddl = f"recurring struct<{pack_schema(RECURRING)}>, words struct<{pack_schema(_WORD)}>"
    return tallies.groupBy("shard").applyInArrow(
        aggregate_by_history, f"{tally_ddl}, {packs_ddl}"
    )
