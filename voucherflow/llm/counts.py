"""Exact counts of hashed words and n-grams over a whole corpus.

Each task pre-aggregates its own texts and shuffles the partial counts in bundles. This costs about
nine bytes per distinct key and avoids skew: a hot key that makes up a third of the corpus costs no
more than any other.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.llm.arrays import run_start_mask
from voucherflow.llm.bundles import (
    Records,
    compute_num_shards,
    coalesce_records,
    reduce_by_shard,
    get_shard_ids,
)
from voucherflow.llm.runtime import slice_texts

# One shard per this many bytes of text limits each shard's counts to tens of MB.
TEXT_BYTES_PER_SHARD = 4 * 1024 * 1024
# A task flushes its partial counts after buffering this many bytes of keys.
FLUSH_BYTES = 16 * 1024 * 1024
# Maximum number of frequent keys. Each takes 16 bytes in the broadcast.
MAX_FREQUENT_KEYS = 2**22

type KeysOf = Callable[[pa.Array], np.ndarray]


def estimate_num_shards(docs: DataFrame) -> int:
    """Estimate the number of shards needed for counting, based on the total text size."""
    n_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0]
    return compute_num_shards(docs.sparkSession, n_bytes, TEXT_BYTES_PER_SHARD)


def reduce_counts(
    docs: DataFrame,
    extract_keys: KeysOf,
    n_shards: int,
    reduce_fn: Callable[[int, np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Count the keys that ``extract_keys`` finds in ``docs.text``, then reduce each shard.

    ``reduce_fn`` receives a shard id, its distinct keys and their counts, and returns the columns
    of ``schema``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        slices = (texts for batch in batches for texts in slice_texts(batch["text"]))
        for chunk in coalesce_records(
            ({"key": extract_keys(texts)} for texts in slices), FLUSH_BYTES
        ):
            keys = chunk.pop("key")
            keys.sort()
            run_starts = np.flatnonzero(run_start_mask(keys))
            keys, counts = keys[run_starts], np.diff(
                run_starts, append=len(keys)
            ).astype(np.int32)
            yield {"key": keys, "count": counts, "shard": get_shard_ids(keys, n_shards)}

    def merge_counts(shard_id: int, partial_counts: Records) -> dict:
        order = np.argsort(partial_counts["key"])
        keys = partial_counts["key"][order]
        counts = partial_counts["count"][order].astype(np.int64)
        run_starts = np.flatnonzero(run_start_mask(keys))
        return reduce_fn(
            shard_id, keys[run_starts], np.add.reduceat(counts, run_starts)
        )

    fields = {"key": np.int64, "count": np.int32}
    return reduce_by_shard(
        docs.select("text"), count_partition, fields, merge_counts, schema
    )


def find_duplicate_keys(docs: DataFrame, extract_keys: KeysOf) -> DataFrame:
    """Return (key, count) for every key that occurs at least twice."""

    def select_duplicates(_: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        return {"key": keys[counts > 1], "count": counts[counts > 1]}

    return reduce_counts(
        docs,
        extract_keys,
        estimate_num_shards(docs),
        select_duplicates,
        "key long, count long",
    )


@dataclass(frozen=True)
class FrequentKeys:
    """Lookup table for the most frequent keys. ``values`` ends with a default 0 for other keys."""

    keys: pd.Index
    values: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of which keys are frequent, and the value for each key."""
        indices = self.keys.get_indexer(keys)
        return indices >= 0, self.values[indices]


def broadcast_frequent_keys(
    counts: DataFrame, value: Column | str, more_than: int = 1
) -> Broadcast[FrequentKeys]:
    """Broadcast a lookup table of the frequent keys in ``counts`` (key, count, ...).

    A key is frequent if its count exceeds both ``more_than`` and 1 / MAX_FREQUENT_KEYS of all
    occurrences, which bounds the table size for any corpus. Tasks look these keys up locally, so
    joins on the remaining keys are much smaller.
    """
    total_count = counts.select(F.sum("count")).first()[0] or 0
    frequent = counts.where(
        F.col("count") > max(more_than, total_count // MAX_FREQUENT_KEYS)
    )
    keys, values = (
        c.to_numpy() for c in frequent.select("key", value).toArrow().columns
    )
    lookup = FrequentKeys(pd.Index(keys), np.append(values, 0))
    return counts.sparkSession.sparkContext.broadcast(lookup)
