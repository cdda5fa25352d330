"""Language-model scoring with a log-frequency Bloom filter (Talbot and Osborne, 2007).

An n-gram with count ``c`` is stored as the entries (n-gram, 1) to (n-gram, 1 + log2 c). Its count
is recovered by probing successive levels until one is absent. The model therefore takes about two
bytes per distinct n-gram, and never underestimates a count by more than the quantisation error.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    run_start_mask,
    segment_sums,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from voucherflow.llm.bloom import BloomFilter, encode_entries, build_shard_bitmap
from voucherflow.llm.bundles import compute_num_shards, get_shard_ids
from voucherflow.llm.counts import (
    broadcast_frequent_keys,
    reduce_counts,
    estimate_num_shards,
)
from voucherflow.llm.runtime import operator, make_text_udf
from voucherflow.llm.words import NGrams
from voucherflow.operators.joins import skew_join
from voucherflow.sources.scratch import stage

# Additive smoothing constant for the unigram baseline.
BASE_PSEUDO_COUNT = 0.1
# Approximate maximum number of n-grams probed per task when the filter is not broadcast.
PROBES_PER_TASK = 2_000_000
# Target size of a section: a group of adjacent shards that are probed together.
SECTION_SIZE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class JelinekMercerSmoothing:
    """Jelinek-Mercer smoothing parameters for n-grams up to ``order``.

    The estimate for a history with count ``c`` has weight ``max_weight * c / (c + half_trust)``,
    and the remainder goes to the next lower order. Unigrams are smoothed like the baseline.
    """

    order: int = 2
    max_weight: float = 0.5
    half_trust: float = 300.0

    def __post_init__(self):
        if self.order < 1 or not 0 <= self.max_weight < 1 or self.half_trust <= 0:
            raise ValueError(f"not a valid smoothing: {self}")


@dataclass(frozen=True)
class _CorpusTotals:
    """Document, token and vocabulary counts for the training corpus."""

    n_texts: int
    n_tokens: int
    n_distinct: int

    @property
    def smoothed_tokens(self) -> float:
        return self.n_tokens + BASE_PSEUDO_COUNT * (self.n_distinct + 1)


@operator
def score_documents(
    docs: DataFrame,
    training: DataFrame,
    smoothing: JelinekMercerSmoothing = JelinekMercerSmoothing(),
    max_broadcast_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Score ``docs`` (doc_id, text) with a model of all n-grams in ``training`` (text).

    Tokens are the ASCII-lowercased words plus one end token. Returns one row per input row:

    * ``score``: the log10 probability of the text under the Bloom filter model;
    * ``base_score``: the log10 probability under exact unigram counts, as a baseline;
    * ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``.

    The filter is broadcast if it fits in ``max_broadcast_bytes``. Otherwise the n-grams are
    shuffled to its shards, which gives the same scores.

    Null or empty text yields only the end token. Duplicate rows are counted and scored separately,
    and IDs may be null. With no training data, all tokens map to the unknown token and score 0.
    Empty input returns no rows. A task needs memory of up to 30 times the size of its longest text.
    """
    n_shards = estimate_num_shards(training)
    model_df = stage(_train(training, smoothing.order, n_shards))
    # A token's gain is its baseline log10 probability minus that of an unknown token.
    gain = F.log10(1 + F.col("count") / BASE_PSEUDO_COUNT)
    vocab_df = model_df.select(F.inline("unigrams")).withColumn("gain", gain)
    n_tokens, n_distinct = vocab_df.select(F.sum("count"), F.count("*")).first()
    totals = _CorpusTotals(training.count(), n_tokens or 0, n_distinct)

    if _size(model_df) <= max_broadcast_bytes:
        bloom = docs.sparkSession.sparkContext.broadcast(
            BloomFilter.gather(model_df, n_shards)
        )

        def score_ngrams(keys: list[np.ndarray], offsets: np.ndarray) -> np.ndarray:
            levels = [_lookup_levels(bloom.value, order_keys) for order_keys in keys]
            return _log_probabilities(levels, offsets, totals, smoothing)

        scored_df = texts_df = _read(docs, vocab_df, smoothing.order, score_ngrams)
        bloom.destroy()
    else:
        texts_df = _read(docs, vocab_df, smoothing.order)
        scored_df = texts_df.join(
            _score_with_sharded_filter(texts_df, model_df, n_shards, totals, smoothing),
            "row_id",
        )

    rare_df = texts_df.select("row_id", F.explode("rare_tokens").alias("key"))
    rare_df = skew_join(rare_df, vocab_df, ["key"]).groupBy("row_id")
    rare_df = rare_df.agg(
        F.count("*").alias("n_rare"), F.sum("gain").alias("rare_gain")
    )
    unknown_log_prob = float(np.log10(BASE_PSEUDO_COUNT / totals.smoothed_tokens))
    base_score = (
        F.col("n_tokens") * unknown_log_prob
        + F.col("frequent_gain")
        + F.zeroifnull("rare_gain")
    )
    return scored_df.join(rare_df, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        F.lit(totals.n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
    )


def _ngram_keys(ngrams: NGrams) -> list[np.ndarray]:
    """Return the n-gram hashes for each order, with the lowest bit set for unigrams only."""
    unigrams, *higher_orders = ngrams.grams
    return [unigrams | 1, *(grams & ~1 for grams in higher_orders)]


def _train(training: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Build the model: one row per shard, with its filter bitmap and exact unigram counts."""

    def build_shard(shard_id: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        max_level = int(counts.max()).bit_length()
        entries = [
            encode_entries(keys[counts >= 2**exponent], exponent + 1)
            for exponent in range(max_level)
        ]
        bits = build_shard_bitmap(np.concatenate(entries))
        is_unigram = keys & 1 == 1
        unigrams = to_struct_array(key=keys[is_unigram], count=counts[is_unigram])
        return {
            "shard": [shard_id],
            "bits": [bits],
            "n_bytes": [len(bits)],
            "unigrams": to_list_array(unigrams, np.array([0, len(unigrams)])),
        }

    return reduce_counts(
        training,
        lambda texts: np.concatenate(_ngram_keys(NGrams(texts, order))),
        n_shards,
        build_shard,
        "shard long, bits binary, n_bytes long, unigrams array<struct<key: long, count: long>>",
    )


def _size(model_df: DataFrame) -> int:
    return model_df.select(F.sum("n_bytes")).first()[0] or 0


def _read(
    docs: DataFrame, vocab_df: DataFrame, order: int, score_fn: Callable | None = None
) -> DataFrame:
    """Compute and stage per-document statistics in a single pass over ``docs``.

    Each row has a row_id, the baseline sums over frequent tokens and the rare tokens still to be
    looked up. It also has the n-gram score if ``score_fn`` is given, or the text otherwise.
    """
    frequent_tokens = broadcast_frequent_keys(vocab_df, "gain")

    def compute_stats(texts: pa.Array) -> pa.Array:
        ngrams = NGrams(texts, order)
        keys, offsets = _ngram_keys(ngrams), ngrams.bounds
        is_frequent, gains = frequent_tokens.value.look_up(keys[0])
        n_tokens = np.diff(offsets)
        n_frequent = segment_sums(is_frequent, offsets)
        return to_struct_array(
            n_tokens=n_tokens,
            n_frequent=n_frequent,
            frequent_gain=segment_sums(gains, offsets),
            rare_tokens=to_list_array(
                keys[0][~is_frequent], lengths_to_offsets(n_tokens - n_frequent)
            ),
            **({"score": score_fn(keys, offsets)} if score_fn else {}),
        )

    schema = (
        "n_tokens long, n_frequent long, frequent_gain double, rare_tokens array<long>"
    )
    stats = make_text_udf(
        compute_stats, f"{schema}, score double" if score_fn else schema
    )("text")
    passthrough_cols = ["doc_id"] if score_fn else ["doc_id", "text"]
    texts_df = docs.select(*passthrough_cols, stats.alias("measured")).select(
        *passthrough_cols, "measured.*"
    )
    return stage(texts_df.withColumn("row_id", F.monotonically_increasing_id()))


def _lookup_levels(bloom: BloomFilter, keys: np.ndarray) -> np.ndarray:
    """Count the consecutive levels, starting from 1, at which each key is in the filter."""
    inverse, unique_keys = pd.factorize(keys)
    levels = np.zeros(len(unique_keys), np.int8)
    active_indices = np.arange(len(unique_keys))
    for level in range(1, 64):
        active_indices = active_indices[
            bloom.contains(unique_keys[active_indices], level)
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels[inverse]


def _log_probabilities(
    levels: Sequence[np.ndarray],
    offsets: np.ndarray,
    totals: _CorpusTotals,
    smoothing: JelinekMercerSmoothing,
) -> np.ndarray:
    """Compute each text's log10 probability from the levels of its n-grams of each order."""
    # Level n covers counts from 2 ** (n - 1) to 2 ** n - 1. Low counts are more common, so
    # decode a level as the geometric mean of these bounds.
    lower_bounds = 2.0 ** np.arange(-1, 63)
    level_to_count = np.sqrt(lower_bounds * (2 * lower_bounds - 1))
    counts = np.minimum(level_to_count[levels[0]], totals.n_tokens)
    probabilities = (counts + BASE_PSEUDO_COUNT) / totals.smoothed_tokens
    for order_levels in levels[1:]:
        history_counts = np.roll(counts, 1)
        history_counts[offsets[:-1]] = totals.n_texts
        # An n-gram cannot outnumber its prefix or suffix, so capping corrects many false positives.
        counts = np.minimum(
            level_to_count[order_levels], np.minimum(counts, history_counts)
        )
        weight_per_count = smoothing.max_weight / (
            history_counts + smoothing.half_trust
        )
        probabilities = (
            weight_per_count * counts
            + (1 - weight_per_count * history_counts) * probabilities
        )
    return segment_sums(np.log10(probabilities), offsets)


def _score_with_sharded_filter(
    texts_df: DataFrame,
    model_df: DataFrame,
    n_shards: int,
    totals: _CorpusTotals,
    smoothing: JelinekMercerSmoothing,
) -> DataFrame:
    """Return (row_id, score) rows without broadcasting the filter.

    Texts are hash-partitioned into buckets (the ``lot`` column). Each bucket sends its sorted,
    distinct n-grams as one packed request per filter section, and gets back one byte per n-gram.
    """
    n_keys = (texts_df.select(F.sum("n_tokens")).first()[0] or 0) * smoothing.order
    n_buckets = compute_num_shards(texts_df.sparkSession, n_keys, PROBES_PER_TASK)
    shards_per_section = min(
        n_shards, n_shards * SECTION_SIZE_BYTES // max(_size(model_df), 1) + 1
    )
    # The scored corpus may be far larger than the training corpus, so salt each section's probes.
    n_salts = n_buckets * shards_per_section // n_shards + 1

    def extract_ngram_keys(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ngrams = NGrams(bucket["text"].combine_chunks(), smoothing.order)
        return np.concatenate(_ngram_keys(ngrams)), ngrams.bounds

    def build_requests(bucket: pa.Table) -> pa.Table:
        keys = np.sort(pd.unique(extract_ngram_keys(bucket)[0]))
        section_ids = get_shard_ids(keys, n_shards) // shards_per_section
        starts = np.flatnonzero(run_start_mask(section_ids))
        routing_cols = {
            "lot": pa.repeat(bucket["lot"][0], len(starts)),
            "section": section_ids[starts],
        }
        return pa.table(
            routing_cols
            | {"bundle": to_binary_array(keys, np.append(starts, len(keys)))}
        )

    def probe_section(requests: pa.Table, shards: pa.Table) -> pa.Table:
        if not len(requests):
            return requests.drop("part")
        keys, offsets = from_binary_array(requests["bundle"].combine_chunks(), np.int64)
        bitmaps = dict(zip(shards["shard"].to_pylist(), shards["bits"].to_pylist()))
        levels = np.zeros(len(keys), np.int8)
        for shard_id, indices in (
            pd.Series(keys).groupby(get_shard_ids(keys, n_shards)).indices.items()
        ):
            levels[indices] = _lookup_levels(
                BloomFilter.of_one_shard(bitmaps.get(shard_id, bytes(1))), keys[indices]
            )
        return requests.select(["lot", "section"]).append_column(
            "bundle", to_binary_array(levels, offsets)
        )

    def score_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        keys, offsets = extract_ngram_keys(bucket)
        levels, _ = from_binary_array(
            responses.sort_by("section")["bundle"].combine_chunks(), np.int8
        )
        levels_by_order = levels[pd.factorize(keys, sort=True)[0]].reshape(
            smoothing.order, -1
        )
        scores = _log_probabilities(levels_by_order, offsets, totals, smoothing)
        return pa.table({"row_id": bucket["row_id"], "score": scores})

    bundle_schema = "lot long, section long, bundle binary"
    group_cols = ("section", "part")
    bucketed_df = texts_df.selectExpr(
        f"pmod(xxhash64(row_id), {n_buckets}) AS lot", "row_id", "text"
    )
    requests_df = (
        bucketed_df.groupBy("lot")
        .applyInArrow(build_requests, bundle_schema)
        .selectExpr("*", f"lot % {n_salts} part")
    )
    salt_expr = f"explode(sequence(0L, {n_salts - 1})) AS part"
    shards_df = model_df.selectExpr(
        f"shard div {shards_per_section} AS section", salt_expr, "shard", "bits"
    )
    cogrouped = requests_df.groupBy(*group_cols).cogroup(shards_df.groupBy(*group_cols))
    responses_by_bucket = stage(
        cogrouped.applyInArrow(probe_section, bundle_schema)
    ).groupBy("lot")
    return (
        bucketed_df.groupBy("lot")
        .cogroup(responses_by_bucket)
        .applyInArrow(score_bucket, "row_id long, score double")
    )
