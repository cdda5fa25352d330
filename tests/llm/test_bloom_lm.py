import math
import random
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from voucherflow.llm.bloom_lm import JelinekMercerSmoothing, score_documents
from voucherflow.llm.queries import language_model_scores

TRIGRAM_SMOOTHING = JelinekMercerSmoothing(order=3, half_trust=20)


def tokens(text):
    return [*words(text), None]


def ngrams(text, n):
    padded = [0] * (n - 1) + tokens(text)
    return [tuple(padded[i : i + n]) for i in range(len(padded) - n + 1)]


def quantise_count(count):
    lower_bound = 2 ** (count.bit_length() - 1)
    return math.sqrt(lower_bound * (2 * lower_bound - 1))


def build_reference_scorer(train_texts, smoothing):
    orders = range(1, smoothing.order + 1)
    counts = Counter(
        ngram for text in train_texts for n in orders for ngram in ngrams(text, n)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def estimate_probability(ngram):
        if len(ngram) == 1:
            return (quantise_count(counts[ngram]) + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        context_count = (
            len(train_texts) if ngram[-2] == 0 else quantise_count(counts[ngram[:-1]])
        )
        weight = (
            smoothing.max_weight
            * context_count
            / (context_count + smoothing.half_trust)
        )
        relative_freq = (
            min(quantise_count(counts[ngram]) / context_count, 1)
            if context_count
            else 0
        )
        return weight * relative_freq + (1 - weight) * estimate_probability(ngram[1:])

    return lambda text: sum(
        math.log10(estimate_probability(ngram))
        for ngram in ngrams(text, smoothing.order)
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, rng.randint(1, 300)) for _ in range(150)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return with_conflicting_columns(documents(spark, texts))


@pytest.fixture(scope="module")
def scores(docs):
    return sorted(
        score_documents(
            docs, docs.filter("doc_id % 3 != 1"), TRIGRAM_SMOOTHING
        ).collect()
    )


def test_baseline_matches_exact_unigram_model(texts, scores):
    counts = Counter(
        token for i, text in enumerate(texts) if i % 3 != 1 for token in tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for text, row in zip(texts, scores, strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        assert row[1:4] == (
            len(token_counts),
            len(token_counts) - token_counts.count(0),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )


def test_bloom_filter_scores_match_quantised_reference_up_to_false_positives(
    texts, scores
):
    reference_scorer = build_reference_scorer(
        [text for i, text in enumerate(texts) if i % 3 != 1], TRIGRAM_SMOOTHING
    )
    errors = [
        abs(row.score - reference_scorer(text)) for text, row in zip(texts, scores)
    ]
    assert sum(errors) < 0.01 * sum(row.n_tokens for row in scores)
    assert sum(error < 1e-9 for error in errors) > 15


def test_sharded_filter_scores_match_broadcast_filter_scores(docs, scores):
    sharded_df = score_documents(
        docs, docs.filter("doc_id % 3 != 1"), TRIGRAM_SMOOTHING, max_broadcast_bytes=0
    )
    assert [row.score for row in sorted(sharded_df.collect())] == [
        row.score for row in scores
    ]


def test_scores_duplicate_rows_and_null_ids_individually(spark):
    docs = documents(spark, ["a b", "a b", "c", "d d d"], ids=[1, 1, None, None])
    rows = score_documents(docs, docs).orderBy("n_tokens").collect()
    expected = [(None, 2, 2, 12), (1, 3, 3, 12), (1, 3, 3, 12), (None, 4, 4, 12)]
    assert [row[:4] for row in rows] == expected


def test_handles_empty_tables(spark):
    docs = documents(spark, ["a b"])
    empty_df = documents(spark, [])
    assert score_documents(docs, empty_df).collect() == [(0, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(empty_df, empty_df, max_broadcast_bytes=-1).count() == 0


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_tables):
    rows = language_model_scores(spark, sample_tables("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline)
