"""A toxicity classifier trained to be insensitive to identity terms.

The model is a sparse logistic regression on words and word prefixes. In labelled data, identity
terms occur mostly in toxic texts, so a plain classifier learns the terms themselves. Counterfactual
logit pairing (Garg et al., 2019) swaps the terms in the labelled sentences and penalises any
resulting change in score.

A text's score is the maximum over its sliding windows, so surrounding clean text cannot dilute
abuse. Training alternates between selecting each text's top-scoring window and fitting on it.
"""

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    unique_per_segment,
    to_list_array,
    to_struct_array,
)
from voucherflow.llm.runtime import (
    labelled_sample,
    ship_library,
    make_text_udf,
    slice_texts,
)
from voucherflow.llm.words import WHITE_SPACE, Words
from voucherflow.sources.scratch import stage, workspace

# Groups of interchangeable identity terms, keyed by a neutral word that can replace any of them.
IDENTITY_TERMS = {
    "local": (
        "african american arab asexual asian atheist bisexual black blind buddhist catholic "
        "chinese christian deaf disabled elderly european female gay heterosexual hindu hispanic "
        "homosexual indian indigenous japanese jewish latina latino lesbian lgbt male mexican "
        "muslim nonbinary protestant queer sikh straight trans transgender white"
    ).split(),
    "people": (
        "africans americans arabs asians atheists boys buddhists catholics christians foreigners "
        "gays girls hindus immigrants jews latinos lesbians men mexicans muslims refugees sikhs "
        "women"
    ).split(),
    "person": "boy foreigner girl immigrant jew man refugee woman".split(),
}

# Prefix lengths in bytes, used as features alongside the full word to match inflected forms.
STEM_BYTES = (3, 4, 5, 6, 7)
# Window size in words. Windows overlap by at least half; a shorter text is a single window.
WINDOW_WORDS = 100
# Added to each window's word count so that a single word cannot dominate a short text's score.
LENGTH_DAMPING = 100

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_FEATURES = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Spark vectorises up to ``max_documents`` texts and ``max_counterfactuals`` sentence pairs using
    up to ``max_features`` features. Only this bounded, sparse matrix is collected to the driver.
    The objective is the mean logistic loss, plus the mean squared counterfactual logit difference
    scaled by ``fairness``, plus an L1 penalty scaled by ``sparsity``. The top-scoring windows are
    reselected in each of the ``n_fits`` rounds.
    """

    max_documents: int = 10_000
    max_counterfactuals: int = 20_000
    max_features: int = 1_000
    fairness: float = 1.0
    sparsity: float = 1e-5
    n_steps: int = 1_000
    n_fits: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A small, picklable model of hashed features and their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the top window's toxicity probability. Null and empty texts get the minimum."""

        def predict(texts: pa.Array) -> pa.Array:
            windows, bounds = _featurise(texts, self.features)
            logits = np.maximum.reduceat(windows.times(self.weights), bounds[:-1])
            return pa.array(_sigmoid(logits + self.bias))

        return make_text_udf(predict, "double")(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if score >= threshold, else 0) to ``docs`` (text).

    Only the text column is used. Rows are scored independently, without a shuffle, so duplicates
    get the same score and empty input gives empty output. Existing columns with these names are
    overwritten. A task needs memory of about 30 times the size of its longest text.
    """
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` (text) that score below the threshold, unchanged."""
    return docs.where(model.score("text") < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    identity_terms: Mapping[str, Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model to ``docs`` (doc_id, text) and their ``labels`` (doc_id, toxic).

    Null ids and labels are ignored, and texts are deduplicated. If there are no labels, or no
    positive ones, the model classifies every text as non-toxic.
    """
    ship_library(docs.sparkSession.sparkContext)
    labels = labels.select("doc_id", (F.col("toxic") > 0).alias("label"))
    with workspace(docs.sparkSession):
        sample_df = stage(labelled_sample(docs, labels, config.max_documents))
        features, log_ratios = _select_features(sample_df, config.max_features)
        pairs_df = stage(
            generate_counterfactuals(
                sample_df, identity_terms, config.max_counterfactuals
            )
        )
        weights = log_ratios
        for _ in range(max(config.n_fits, 1)):
            vectorise = make_text_udf(
                partial(_top_scoring_windows, features, weights), _FEATURES
            )
            examples = sample_df.select(F.xxhash64("text"), "label", vectorise("text"))
            examples = examples.toDF("id", "label", "x").toArrow()
            examples = examples.sort_by([("id", "ascending"), ("label", "ascending")])
            pair_vectors = pairs_df.select(
                vectorise("sentence"), vectorise("swapped")
            ).toArrow()
            weights, bias = _fit(
                _Matrix.from_arrow(examples["x"]),
                examples["label"].to_numpy().astype(float),
                _Matrix.from_arrow(pair_vectors[0]).minus(
                    _Matrix.from_arrow(pair_vectors[1])
                ),
                log_ratios,
                config,
            )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def generate_counterfactuals(
    texts: DataFrame, identity_terms: Mapping[str, Sequence[str]], limit: int
) -> DataFrame:
    """Return up to ``limit`` (sentence, swapped) pairs for sentences containing an identity term.

    Each group's terms are replaced once with a term from that group and once with its neutral word.
    """
    variants = []
    for neutral, terms in identity_terms.items():
        pattern = F.lit(rf"(?iu)\b(?:{'|'.join(map(re.escape, terms))})\b")
        substitute = F.lit(list(terms))[F.pmod(F.hash("sentence"), F.lit(len(terms)))]
        variants += [
            F.regexp_replace("sentence", pattern, replacement)
            for replacement in (substitute, F.lit(neutral))
        ]
    sentences_df = texts.select(
        F.explode(F.split("text", r"[.!?\n]+")).alias("sentence")
    )
    all_terms = [term.lower() for terms in identity_terms.values() for term in terms]
    words = F.split(F.lower("sentence"), r"[\s\p{Punct}]+")
    mentions_df = sentences_df.where(F.exists(words, lambda word: word.isin(all_terms)))
    pairs_df = mentions_df.select(
        "sentence", F.explode(F.array("sentence", *variants)).alias("swapped")
    )
    pairs_df = pairs_df.where("sentence != swapped").distinct()
    return pairs_df.orderBy(F.xxhash64("sentence"), "swapped").limit(limit)


class _Matrix(NamedTuple):
    """A sparse matrix in sorted coordinate (COO) format, with one row per text or window."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.ChunkedArray) -> "_Matrix":
        vectors = vectors.combine_chunks()
        columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
        rows = segment_ids(lengths_to_offsets(vectors.value_lengths().to_numpy()))
        return cls(len(vectors), rows, columns.astype(np.int64), values.astype(float))

    def to_arrow(self) -> pa.Array:
        columns = self.columns.astype(np.int32)
        values = self.values.astype(np.float32)
        bounds = np.searchsorted(self.rows, np.arange(self.n_rows + 1))
        return to_list_array(to_struct_array(feature=columns, value=values), bounds)

    def picked(self, rows: np.ndarray) -> "_Matrix":
        """Select the given rows. The indices must be in ascending order."""
        mask = np.isin(self.rows, rows)
        new_rows = np.searchsorted(rows, self.rows[mask])
        return _Matrix(len(rows), new_rows, self.columns[mask], self.values[mask])

    def minus(self, other: "_Matrix") -> "_Matrix":
        coords = np.concatenate(
            [self.rows << 32 | self.columns, other.rows << 32 | other.columns]
        )
        coords, inverse = np.unique(coords, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        coords = coords[values != 0]
        values = values[values != 0]
        return _Matrix(self.n_rows, coords >> 32, coords & 0xFFFFFFFF, values)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def mean_gradient(self, logit_grads: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the mean weight gradient, given each row's gradient with respect to its logit."""
        sums = np.bincount(
            self.columns, self.values * logit_grads[self.rows], n_columns
        )
        return sums / max(self.n_rows, 1)


def _word_features(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, their vocabulary ids, and a row of feature hashes per vocabulary entry.

    A stem's hash is 0 if the word is shorter than the stem.
    """
    words = Words(texts, separators=_SEPARATORS)
    word_ids, vocab = pd.factorize(words.hashes)
    vocab_positions = np.empty(len(vocab), np.int64)
    vocab_positions[word_ids] = np.arange(len(word_ids))
    starts = words.starts[vocab_positions]
    ends = words.ends[vocab_positions]
    stems = [
        np.where(
            starts + n <= ends,
            ~words.hash_spans(starts, np.minimum(starts + n, ends)),
            0,
        )
        for n in STEM_BYTES
    ]
    return words, word_ids, np.column_stack([vocab, *stems])


def _featurise(texts: pa.Array, features: np.ndarray) -> tuple[_Matrix, np.ndarray]:
    """Compute the log-scaled, length-normalised frequency of each feature in each window.

    Also returns each text's window offsets. Every text, even an empty one, has at least one window.
    """
    words, word_ids, hashes = _word_features(texts)
    n_words = np.diff(words.bounds)
    stride = WINDOW_WORDS // 2
    last_starts = np.maximum(n_words - WINDOW_WORDS, 0)
    bounds = lengths_to_offsets(1 - last_starts // -stride)
    text_idx = segment_ids(bounds)
    offsets = np.minimum(
        (np.arange(bounds[-1]) - bounds[text_idx]) * stride, last_starts[text_idx]
    )
    starts = words.bounds[text_idx] + offsets
    lengths = np.minimum(n_words, WINDOW_WORDS)[text_idx]

    columns = pd.Index(features).get_indexer(hashes.ravel()).reshape(hashes.shape)
    match_positions = np.flatnonzero((columns >= 0).any(axis=1)[word_ids])
    first_matches = np.searchsorted(match_positions, starts)
    n_matches = np.searchsorted(match_positions, starts + lengths) - first_matches
    columns = columns[
        word_ids[match_positions[concat_ranges(first_matches, n_matches)]]
    ]
    coords = segment_ids(lengths_to_offsets(n_matches))[:, None] << 32 | columns
    coords, counts = np.unique(coords[columns >= 0], return_counts=True)
    values = np.log1p(counts / (1 + lengths[coords >> 32] / LENGTH_DAMPING))
    return _Matrix(len(starts), coords >> 32, coords & 0xFFFFFFFF, values), bounds


def _top_scoring_windows(
    features: np.ndarray, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return the feature vector of each text's highest-scoring window. Ties go to the first."""
    windows, bounds = _featurise(texts, features)
    ranked_idx = np.lexsort((-windows.times(weights), segment_ids(bounds)))
    return windows.picked(ranked_idx[bounds[:-1]]).to_arrow()


def _select_features(sample_df: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most predictive of toxicity and their log-likelihood ratios."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (False, True):
                for texts in slice_texts(
                    batch["text"].filter(pc.equal(batch["label"], is_toxic))
                ):
                    words, word_ids, hashes = _word_features(texts)
                    doc_features, _ = unique_per_segment(
                        hashes[word_ids].ravel(), words.bounds * hashes.shape[1]
                    )
                    keys, counts = np.unique(
                        doc_features[doc_features != 0], return_counts=True
                    )
                    yield pa.record_batch(
                        {"key": keys, "toxic": counts * is_toxic, "all": counts}
                    )

    n_toxic, n_texts = sample_df.select(F.count_if("label"), F.count("*")).first()
    counts_by_key = sample_df.mapInArrow(
        count_doc_freqs, "key long, toxic long, all long"
    ).groupBy("key")
    toxic_rate = F.sum("toxic") / max(n_toxic, 1)
    clean_rate = (F.sum("all") - F.sum("toxic") + 1) / (n_texts - n_toxic + 1)
    log_ratio = F.log(toxic_rate / clean_rate)
    scored_df = counts_by_key.agg(
        log_ratio.alias("evidence"),
        ((toxic_rate - clean_rate) * log_ratio).alias("gain"),
    )
    top_features = (
        scored_df.where("evidence > 0")
        .orderBy(F.desc("gain"), "key")
        .limit(limit)
        .toArrow()
    )
    return top_features["key"].to_numpy(), top_features["evidence"].to_numpy()


def _fit(
    examples: _Matrix,
    labels: np.ndarray,
    pair_diffs: _Matrix,
    log_ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the loss by accelerated proximal gradient descent. The bias is the last parameter.

    ``pair_diffs`` holds the feature difference of each counterfactual pair. Weights are constrained
    to be non-negative, so a benign word cannot offset an abusive one. Features with a lower
    log-likelihood ratio get a larger L1 penalty.
    """
    n = len(log_ratios)

    def gradient(
        logit_grads: np.ndarray, diffs: _Matrix, weights: np.ndarray
    ) -> np.ndarray:
        pairing_grad = diffs.mean_gradient(
            2 * config.fairness * diffs.times(weights), n
        )
        bias_grad = logit_grads.sum() / max(examples.n_rows, 1)
        return np.append(
            examples.mean_gradient(logit_grads, n) + pairing_grad, bias_grad
        )

    # The absolute row sums of an upper bound on the Hessian give a safe step size per parameter.
    ones = np.ones(n)
    abs_diffs = pair_diffs._replace(values=np.abs(pair_diffs.values))
    step_sizes = 1 / np.maximum(
        gradient((examples.times(ones) + 1) / 4, abs_diffs, ones), 1e-12
    )
    l1_penalties = np.append(
        config.sparsity * (log_ratios.max(initial=0) / log_ratios) ** 2, 0
    )
    lower_bounds = np.append(np.zeros(n), -np.inf)

    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    params = lookahead = np.append(np.zeros(n), np.log(prior / (1 - prior)))
    for step in range(config.n_steps):
        errors = _sigmoid(examples.times(lookahead[:n]) + lookahead[n]) - labels
        updated = np.maximum(
            lookahead
            - step_sizes * (gradient(errors, pair_diffs, lookahead[:n]) + l1_penalties),
            lower_bounds,
        )
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params[:n], float(params[n])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
