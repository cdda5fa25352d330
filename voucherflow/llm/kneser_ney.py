"""Quality classifier based on perplexity under a model of trusted text, with per-language cutoffs.

The model is interpolated modified Kneser-Ney (Chen and Goodman, 1998). In back-off form, a text's
log probability is a per-text constant, plus a per-token constant, plus one ``weight`` for every
n-gram of the text that is in the model. Scoring is therefore a join of the texts' n-grams with the
model followed by a sum per text, with no need to restore token order.

Most n-grams occur only once, so a model is several times larger than its training text. It is
computed and joined one partition (``share``) at a time, from the text and from aggregated counts
of the recurring histories.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.llm.bundles import (
    Records,
    as_records,
    bundle_schema,
    map_to_bundles,
    from_bundles,
    sum_by_key,
    iter_pack_records,
    pack_schema,
    packed,
    to_bundles,
    to_packs,
)
from voucherflow.llm.key_index import KeyIndex, KeyTable
from voucherflow.llm.ngram_shards import (
    COMMON,
    END_KEY,
    RECURRING,
    KeySet,
    Sharding,
    TextWindows,
    suffix_keys,
    start_context_keys,
    tally_ngrams,
)
from voucherflow.llm.runtime import operator, make_text_udf, unpack_row, pack_row
from voucherflow.llm.weight_sums import WEIGHTED_KEY, Weights, sum_weights
from voucherflow.llm.words import Words
from voucherflow.operators.joins import (
    flag_key_exists,
    semi_join,
    bloom_filter_rows,
    skew_join,
    repartition_evenly,
)
from voucherflow.sources.scratch import stage

# Keys of the model's two order-0 rows, which hold the per-token and per-text constant weights.
PER_TOKEN, PER_TEXT = 0, 1
# Discounts for n-gram counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are quantised to multiples of this, so that sums are exact regardless of addition order.
WEIGHT_STEP = 2.0**-26
# Buckets per unit of log10 perplexity. Quantiles are exact at this resolution.
QUANTILE_STEPS = 10_000
# Aggregating the matched weights for this many scored tokens takes tens of MB of memory.
TOKENS_PER_SHARD = 500_000

# Sums over the n-grams that follow a history: adjusted counts (total) and discounts (freed).
_SUM_FIELDS = {"total": np.int64, "freed": np.float64}
_HISTORY_FIELDS = {"history": np.int64} | _SUM_FIELDS
_NGRAM_FIELDS = {"key": np.int64, "order": np.int32} | WEIGHTED_KEY
_NGRAM_SCHEMA = "key long, order int, count long, weight double"


@operator
def classify_by_perplexity(
    docs: DataFrame, trusted: DataFrame, keep_quantile: float = 0.9, order: int = 3
) -> DataFrame:
    """Flag the ``docs`` (doc_id, text, lang) that best match a model of ``trusted`` (doc_id) ones.

    The model is trained on the distinct full texts of all trusted ids, without sampling. To train
    on another corpus, call ``train``, ``perplexities`` and ``apply_language_cutoffs`` directly.
    Returns one row per input row, with the columns and edge-case handling of the last two.
    ``in_training`` flags the ids whose text is in the training set, including duplicates. Their
    perplexities are far lower than those of comparable unseen texts, so exclude them from rankings.
    """
    texts = _filter_trusted(docs.select("doc_id", "text"), trusted)
    model = train(
        repartition_evenly(texts.select("text"), "text").distinct(),
        order,
        in_packs=True,
    )
    classified = apply_language_cutoffs(perplexities(docs, model), keep_quantile)
    digests = stage(docs.select("doc_id", F.xxhash64("text").alias("digest")))
    training_docs = semi_join(digests, _filter_trusted(digests, trusted), ["digest"])
    flagged = flag_key_exists(
        classified, training_docs.select("doc_id").distinct(), "in_training"
    )
    return flagged.select(*classified.columns, "in_training")


def _filter_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the rows with a trusted id. A Bloom filter drops most others before the shuffle."""
    ids = trusted.select("doc_id")
    # Cast both sides to a common type, since equal ids of different types can hash differently.
    doc_id = F.col("doc_id").cast(docs.select("doc_id").union(ids).schema[0].dataType)
    docs = docs.withColumn("doc_id", doc_id)
    ids = ids.withColumn("doc_id", doc_id)
    return bloom_filter_rows(docs, ids, ["doc_id"]).join(ids, "doc_id", "left_semi")


def train(texts: DataFrame, order: int = 3, in_packs: bool = False) -> DataFrame:
    """Train a model on ``texts.text`` and return it as rows of (key, order, count, weight, share).

    Tokens are the words with ASCII letters lowercased, plus one end token. All out-of-vocabulary
    words map to a single unknown token. A model trained on no text gives every text probability 1.

    The n-grams of each ``share`` are recomputed from a copy of the texts on every read. To reuse
    a model, write it out and read it back. Common n-grams have a null ``share``, as do the two
    order-0 rows, whose ``count`` values hold the number of shares and the model's order.

    ``in_packs`` returns the same model with hundreds of n-grams per row, concatenated in binary
    columns. ``perplexities`` accepts either format, but the packed one is far cheaper to transfer.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = _select_text(texts)
    spark = texts.sparkSession
    sharding = Sharding.of(texts, order)
    counts = tally_ngrams(texts, sharding)
    histogram = (
        counts.filter("n > 0").groupBy("order", "times").agg(F.sum("n")).collect()
    )
    counts_of_counts = {
        n: {freq: k for row_order, freq, k in histogram if row_order == n}
        for n in range(1, order + 1)
    }
    uniform_prob = 1 / (sum(counts_of_counts[1].values()) + 1)

    discount_table = _quantise_weights(
        np.array([discounts(freqs) for freqs in counts_of_counts.values()])
    )
    common_counts = as_records(
        counts.filter(F.col("shard") == COMMON).drop("recurring").toArrow()
    )
    sums = _sums_by_history(_apply_discounts(common_counts, discount_table))
    ngrams = as_records(counts.filter("count > 0").drop("recurring").toArrow())
    probabilities, weights = _interpolate(
        ngrams,
        discount_table,
        sums.look_up(ngrams["history"])[1],
        np.full(len(ngrams["key"]), uniform_prob),
        _backoff_weights(sums, ngrams["key"], 1),
    )
    root_key, *start_keys = start_context_keys(order)
    suffix_probs = KeyTable.of(
        np.append(ngrams["key"], root_key), np.append(probabilities, uniform_prob)
    )
    common_stats = spark.sparkContext.broadcast(
        _CommonNgramStats(discount_table, sums, suffix_probs)
    )

    root_backoff, *start_backoffs = _backoff_weights(
        sums, np.array([root_key, *start_keys]), 1
    ).tolist()
    per_token = math.log10(root_backoff * uniform_prob)
    per_text = math.log10(math.prod(start_backoffs))
    constants = [
        [PER_TOKEN, PER_TEXT],
        [0, 0],
        [sharding.n_shares, order],
        [per_token, per_text],
    ]
    global_records = {
        name: np.append(weights[name], values)
        for name, values in zip(_NGRAM_FIELDS, constants)
    }
    model = stage(spark.createDataFrame(_to_model_table(global_records, in_packs)))
    model = model.withColumn("share", F.lit(None).cast("int"))

    def aggregate_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for recurring in iter_pack_records(batches, RECURRING):
            yield sum_by_key(
                _apply_discounts(recurring, discount_table),
                recurring["history"],
                *_SUM_FIELDS,
            )

    packs = counts.filter("recurring IS NOT NULL").select("recurring.*")
    histories = stage(map_to_bundles(packs, aggregate_histories, _HISTORY_FIELDS))
    for share_id in range(sharding.n_shares):
        weights = _compute_ngram_weights(
            texts, histories, sharding, common_stats, share_id, in_packs
        )
        model = model.union(weights.withColumn("share", F.lit(share_id)))
    return model


def _apply_discounts(counts: Records, discount_table: np.ndarray) -> Records:
    """Return each count record's contribution to its history's ``total`` and ``freed`` sums."""
    discount = discount_table[counts["order"] - 1, np.minimum(counts["times"], 3) - 1]
    sums = {"total": counts["adjusted"], "freed": counts["n"] * discount}
    return sums | {
        "history": counts["history"],
        "shard": counts["shard"].astype(np.int64),
    }


def _to_model_table(ngrams: Records, in_packs: bool) -> pa.Table:
    if in_packs:
        return pa.table(to_packs(ngrams, _NGRAM_FIELDS))
    return pa.table(
        {name: ngrams[name].astype(dtype) for name, dtype in _NGRAM_FIELDS.items()}
    )


def discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of n-grams seen 1 to 4 times."""
    n = [counts_of_counts.get(freq, 0) for freq in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    base_discount = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * base_discount * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > WEIGHT_STEP else FALLBACK_DISCOUNTS


@operator
def _select_text(texts: DataFrame) -> DataFrame:
    return texts.select("text")


@dataclass(frozen=True)
class _CommonNgramStats:
    """Broadcast state: discounts by order, common history sums and common n-gram probabilities."""

    discounts: np.ndarray
    sums: KeyTable
    probabilities: KeyTable


def _compute_ngram_weights(
    texts: DataFrame,
    histories: DataFrame,
    sharding: Sharding,
    common_stats: Broadcast[_CommonNgramStats],
    share_id: int,
    in_packs: bool,
) -> DataFrame:
    """Compute the weighted n-grams of one share.

    Token windows are first joined with their history sums, then reshuffled by suffix.
    """
    lengths = range(1, sharding.order)
    fields = sharding.fields | {
        f"{name}{n}": _HISTORY_FIELDS[name] for n in lengths for name in _SUM_FIELDS
    }

    def select_positions(windows: TextWindows) -> np.ndarray:
        return windows.in_share(share_id, sharding.n_shares, sharding.common.value)

    def join_history_sums(bundles: pa.Table, shard_histories: pa.Table) -> pa.Table:
        windows = from_bundles(bundles, sharding.fields)
        sums = _sums_by_history(from_bundles(shard_histories, _HISTORY_FIELDS))
        keys = suffix_keys(sharding.words(windows)[:-1], len(windows["count"]))
        for n in lengths:
            windows[f"total{n}"], windows[f"freed{n}"] = sums.look_up(keys[n])[1].T
        return pa.table(
            to_bundles(windows | {"shard": sharding.ending_shards(windows)}, fields)
        )

    def compute_weights(bundles: pa.Table, shard_histories: pa.Table) -> pa.Table:
        windows = from_bundles(bundles, fields)
        discount_table = common_stats.value.discounts
        ngrams = sharding.ngrams(windows)
        uncommon_idx = np.flatnonzero(~ngrams.pop("is_common"))
        ngrams = {name: values[uncommon_idx] for name, values in ngrams.items()}
        sums = common_stats.value.sums.look_up(ngrams["history"])[1]
        for n in lengths:
            order_idx = np.flatnonzero(ngrams["order"] == n + 1)
            for column, name in enumerate(_SUM_FIELDS):
                sums[order_idx, column] += windows[f"{name}{n}"][
                    ngrams["window"][order_idx]
                ]
        # A history with no sums occurred once, so its total is 1 and the count-1 discount applies.
        singletons = np.flatnonzero(sums[:, 0] == 0)
        sums[singletons, 0], sums[singletons, 1] = (
            1,
            discount_table[ngrams["order"][singletons] - 1, 0],
        )
        is_last = sharding.words(windows)[-1][ngrams["window"]] == END_KEY
        default_backoff = np.where(
            is_last, 1, np.append(discount_table[:, 0], 1)[ngrams["order"]]
        )
        shard_sums = _sums_by_history(from_bundles(shard_histories, _HISTORY_FIELDS))
        next_backoff = _backoff_weights(shard_sums, ngrams["key"], default_backoff)
        suffix_probs = common_stats.value.probabilities.look_up(ngrams["suffix"])[1]
        return _to_model_table(
            _interpolate(ngrams, discount_table, sums, suffix_probs, next_backoff)[1],
            in_packs,
        )

    df = sharding.windows(texts, select_positions, sharding.history_shards)
    model_schema = pack_schema(_NGRAM_FIELDS) if in_packs else _NGRAM_SCHEMA
    for func, schema in (
        (join_history_sums, bundle_schema(fields)),
        (compute_weights, model_schema),
    ):
        grouped_histories = histories.toDF(*histories.columns).groupBy("shard")
        df = df.groupBy("shard").cogroup(grouped_histories).applyInArrow(func, schema)
    return df


def _sums_by_history(records: Records) -> KeyTable:
    """Build a lookup table of (total, freed) sums keyed by history."""
    return KeyTable.of(records["history"], *(records[name] for name in _SUM_FIELDS))


def _backoff_weights(
    sums: KeyTable, keys: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    found, pairs = sums.look_up(keys)
    return np.where(found, pairs[:, 1] / np.maximum(pairs[:, 0], 1), default)


def _interpolate(
    ngrams: Records,
    discount_table: np.ndarray,
    sums: np.ndarray,
    suffix_probs: np.ndarray,
    next_backoff: np.ndarray,
) -> tuple[np.ndarray, Records]:
    """Return the interpolated probabilities of ``ngrams`` and their weighted model records.

    ``sums`` holds their history sums, and ``suffix_probs`` the lower-order probabilities of
    suffixes not in ``ngrams``. An n-gram's weight combines two factors: the ratio of its
    probability to the back-off estimate, and ``next_backoff``, its back-off weight as the history
    of the next token.
    """
    orders, adjusted, (total, discount_mass) = (
        ngrams["order"],
        ngrams["adjusted"],
        sums.T,
    )
    discounted_probs = (
        adjusted - discount_table[orders - 1, np.minimum(adjusted, 3) - 1]
    ) / total
    backoff = discount_mass / total
    suffix_probs = suffix_probs.copy()
    suffix_positions = KeyIndex(ngrams["key"]).find(ngrams["suffix"])
    for n in range(2, len(discount_table) + 1):
        order_idx = np.flatnonzero((orders == n) & (suffix_positions < len(orders)))
        suffix_idx = suffix_positions[order_idx]
        suffix_probs[order_idx] = (
            discounted_probs[suffix_idx]
            + backoff[suffix_idx] * suffix_probs[suffix_idx]
        )
    ratio = 1 + discounted_probs / (backoff * suffix_probs)
    return discounted_probs + backoff * suffix_probs, ngrams | {
        "weight": _quantise_weights(np.log10(ratio * next_backoff))
    }


def _quantise_weights(values: np.ndarray) -> np.ndarray:
    return np.rint(values / WEIGHT_STEP) * WEIGHT_STEP


@operator
def perplexities(
    docs: DataFrame,
    model: DataFrame,
    max_filter_bytes: int = 64 * 1024 * 1024,
    n_passes: int = 4,
) -> DataFrame:
    """Return (doc_id, lang, n_tokens, log_probability, perplexity) for each row of ``docs``.

    The model stays sharded. Only its common n-grams, which would be hot join keys, are summed
    map-side. A Bloom filter of up to ``max_filter_bytes`` per share drops most n-grams that are
    not in the model before the join. Only one share is on disk at a time, and if there are fewer
    shares than ``n_passes``, each is joined in several parts. Neither setting affects the result.
    Every pass reads ``docs``, so stage it first if it is expensive to compute or nondeterministic.

    A null or empty text is scored as just the end token. Duplicate rows and null ids are scored
    normally. Empty input gives empty output. A task needs memory of up to 30 times the size of its
    longest text.
    """
    if n_passes < 1:
        raise ValueError("n_passes must be at least 1")
    global_records = from_bundles(
        _ensure_packed(model.filter("share IS NULL")).toArrow(), _NGRAM_FIELDS
    )
    is_ngram = global_records["order"] > 0
    common_ngrams = {name: values[is_ngram] for name, values in global_records.items()}
    position_by_key = {global_records["key"][i]: i for i in np.flatnonzero(~is_ngram)}
    constant_idx = [position_by_key[PER_TOKEN], position_by_key[PER_TEXT]]
    n_shares, order = global_records["count"][constant_idx].tolist()
    per_token, per_text = global_records["weight"][constant_idx].tolist()
    common_keys = docs.sparkSession.sparkContext.broadcast(KeySet(common_ngrams["key"]))

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(Words(texts, lower=False).bounds) + 1)

    def extract_ngram_keys(
        share_id: int, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        windows = TextWindows(texts, order)
        positions = windows.in_share(share_id, n_shares, common_keys.value)
        keys = suffix_keys(windows.words(order, positions), len(positions))[1:]
        return (
            np.column_stack(keys).ravel(),
            np.searchsorted(positions, windows.bounds) * order,
        )

    text_id = F.xxhash64("doc_id", F.isnull("text"), "text").alias("text_id")
    token_count = make_text_udf(count_tokens, "long")("text").alias("n_tokens")
    doc_stats = stage(docs.select(text_id, "doc_id", "lang", token_count))

    n_parts = math.ceil(n_passes / n_shares)
    n_tokens = doc_stats.select(F.sum("n_tokens")).first()[0] or 0
    n_shards = n_tokens // (n_shares * n_parts * TOKENS_PER_SHARD) + 1
    texts = docs.select(text_id, "text")
    sums = doc_stats.select(
        "text_id", F.lit(0).alias("weight"), F.lit(1).alias("copies")
    )
    for share_id in range(n_shares):
        weights = Weights(
            _ensure_packed(model.filter(F.col("share") == share_id)),
            common_ngrams,
            WEIGHT_STEP,
        )
        key_fn = partial(extract_ngram_keys, share_id)
        partial_sums = sum_weights(
            texts, key_fn, weights, n_shards, max_filter_bytes, n_parts
        )
        sums = sums.union(partial_sums.withColumn("copies", F.lit(0)))
    # Duplicate (doc_id, text) rows all contribute to the same sum, so divide by their count.
    weight = F.expr("sum(weight) div sum(copies)") * WEIGHT_STEP
    sums = sums.groupBy("text_id").agg(weight.alias("weight"))

    log_probability = F.col("weight") + (per_text + F.col("n_tokens") * per_token)
    return skew_join(doc_stats, sums, ["text_id"], "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        log_probability.alias("log_probability"),
        F.pow(10, -log_probability / F.col("n_tokens")).alias("perplexity"),
    )


def _ensure_packed(model: DataFrame) -> DataFrame:
    return (
        model if dict(model.dtypes)["key"] == "binary" else packed(model, _NGRAM_FIELDS)
    )


@operator
def apply_language_cutoffs(scored: DataFrame, keep_quantile: float) -> DataFrame:
    """Add a per-language perplexity ``cutoff`` and a ``kept`` flag for rows at or below it.

    The cutoff is the lowest bucket boundary that covers ``keep_quantile`` of the language's rows,
    so ties are never split. A null ``lang`` is treated as its own language. The window function
    processes one row per bucket, regardless of how many documents a language has.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    bucket = F.ceil(F.log10("perplexity") * QUANTILE_STEPS).alias("step")
    bucketed = scored.select(pack_row(), F.struct("lang").alias("language"), bucket)
    lang_window = Window.partitionBy("language")
    cdf = F.sum("count").over(lang_window.orderBy("step")) / F.sum("count").over(
        lang_window
    )
    histogram = bucketed.groupBy("language", "step").count().withColumn("share", cdf)
    histogram = histogram.filter(F.col("share") >= keep_quantile)
    cutoffs = histogram.groupBy("language").agg(F.min("step").alias("last_step"))
    return unpack_row(
        skew_join(bucketed, stage(cutoffs), ["language"]),
        cutoff=F.pow(10, F.col("last_step") / QUANTILE_STEPS),
        kept=F.col("step") <= F.col("last_step"),
    )
