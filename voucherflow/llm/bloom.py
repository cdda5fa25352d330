"""Sharded Bloom filters that are built on the executors and broadcast after a size check."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from voucherflow.llm.arrays import chain
from voucherflow.llm.bundles import compute_num_shards, shard_id_column, get_shard_ids
from voucherflow.sources.scratch import stage

# Together these give a false positive rate of about 1%.
BITS_PER_ENTRY = 10
N_HASHES = 5

KEYS_PER_SHARD = 250_000


def encode_entries(keys: np.ndarray, level: int = 1) -> np.ndarray:
    """Hash keys into filter entries. Each level of a key is an independent entry in its shard."""
    return chain(keys, level)


def build_shard_bitmap(entries: np.ndarray) -> bytes:
    """Build the bitmap for a shard containing the given entries."""
    bits = np.zeros((len(entries) * BITS_PER_ENTRY // 64 + 1) * 64, bool)
    for hash_index in range(N_HASHES):
        bits[_bit_index(entries, hash_index, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _bit_index(
    entries: np.ndarray, hash_index: int, n_bits: np.ndarray | int
) -> np.ndarray:
    return ((entries + hash_index * (entries >> 32)) & 0xFFFFFFFF) * n_bits >> 32


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as concatenated shard bitmaps, with their offsets and sizes in bits."""

    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_one_shard(cls, bits: bytes) -> "BloomFilter":
        return cls(
            np.frombuffer(bits, np.uint8), np.array([0]), np.array([8 * len(bits)])
        )

    @classmethod
    def gather(cls, shards_df: DataFrame, n_shards: int) -> "BloomFilter":
        """Collect (shard, bits) rows to the driver. The caller must check their size first."""
        # Missing shards all point to the first byte, which is zero.
        bits = bytearray(1)
        starts = np.zeros(n_shards, np.int64)
        sizes = np.full(n_shards, 8, np.int64)
        for shard_id, bitmap in shards_df.select("shard", "bits").toLocalIterator(
            prefetchPartitions=True
        ):
            starts[shard_id], sizes[shard_id] = 8 * len(bits), 8 * len(bitmap)
            bits += bitmap
        return cls(np.frombuffer(bits, np.uint8), starts, sizes)

    def contains(self, keys: np.ndarray, level: int = 1) -> np.ndarray:
        """Return a mask of keys that may be present at this level, with no false negatives."""
        shard_ids = get_shard_ids(keys, len(self.starts))
        starts = self.starts[shard_ids]
        sizes = self.sizes[shard_ids]
        entries = encode_entries(keys, level)
        found = np.ones(len(keys), np.uint8)
        for hash_index in range(N_HASHES):
            bit_pos = starts + _bit_index(entries, hash_index, sizes)
            found &= self.bits[bit_pos >> 3] >> (bit_pos & 7).astype(np.uint8)
        return found.view(bool)


def broadcast_prefilter(keys_df: DataFrame, max_bytes: int) -> Broadcast[BloomFilter]:
    """Broadcast a Bloom filter of ``keys_df.key`` for pruning most unmatched rows before a join.

    If it would exceed ``max_bytes``, a match-all filter is used. The join result is unaffected.
    """
    spark = keys_df.sparkSession
    n_keys = keys_df.count()
    if n_keys * BITS_PER_ENTRY > 8 * max_bytes:
        return spark.sparkContext.broadcast(BloomFilter.of_one_shard(b"\xff"))

    def build_shard(shard: pa.Table) -> pa.Table:
        bits = build_shard_bitmap(encode_entries(shard["key"].to_numpy()))
        return pa.table({"shard": shard["shard"][:1], "bits": [bits]})

    n_shards = compute_num_shards(spark, n_keys, KEYS_PER_SHARD)
    by_shard = keys_df.select(shard_id_column("key", n_shards), "key").groupBy("shard")
    shards_df = stage(by_shard.applyInArrow(build_shard, "shard long, bits binary"))
    return spark.sparkContext.broadcast(BloomFilter.gather(shards_df, n_shards))
