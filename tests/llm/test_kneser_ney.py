import math
import pickle
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.event_log import labelled, get_task_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_text,
    with_conflicting_columns,
    words,
)
from voucherflow.llm import kneser_ney, ngram_shards, weight_sums
from voucherflow.llm.arrays import mix64
from voucherflow.llm.bundles import get_shard_ids
from voucherflow.llm.key_index import KeyTable
from voucherflow.llm.queries import perplexity_verdicts, read_table
from voucherflow.sources.scratch import stage


def ngrams(text, n):
    padded = [0] * (n - 1) + [*words(text), None]
    return [tuple(padded[i : i + n]) for i in range(len(padded) - n + 1)]


class ReferenceKneserNeyModel:
    """Kneser-Ney model computed from the recursive definition, without joins or back-off form."""

    def __init__(self, texts, order):
        counts = Counter(gram for text in texts for gram in ngrams(text, order))
        self.counts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        self.discounts = {}
        for n in range(order, 0, -1):
            self.discounts[n] = (0, *kneser_ney.discounts(Counter(counts.values())))
            self.counts |= counts
            for gram, count in counts.items():
                self.totals[gram[:-1]] += count
                self.freed[gram[:-1]] += self.discounts[n][min(count, 3)]
            self.vocabulary = [gram[0] for gram in counts]
            counts = Counter(gram[1:] for gram in counts)

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.vocabulary) + 1)
        lower_order_prob = self.probability(gram[1:])
        count = self.counts.get(gram, 0)
        if not self.totals[gram[:-1]]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(gram)][min(count, 3)]
        return (
            discounted_count + self.freed[gram[:-1]] * lower_order_prob
        ) / self.totals[gram[:-1]]


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 30, 4: 15}) == pytest.approx(
        (0.5, 1.1, 2.0)
    )
    assert kneser_ney.discounts({1: 100, 2: 50}) == kneser_ney.FALLBACK_DISCOUNTS
    assert (
        kneser_ney.discounts({1: 100, 2: 1, 3: 90, 4: 1})
        == kneser_ney.FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(
    ("order", "max_filter_bytes"), [(1, 10**6), (3, 10**6), (4, 0)]
)
def test_perplexities_match_reference_model(spark, order, max_filter_bytes):
    rng = random.Random(order)
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, 200), 600) for _ in range(80)),
    ]
    texts = [
        *training_texts[:20],
        random_text(rng, 20_000),
        *(random_text(rng, 50) for _ in range(30)),
    ]
    reference = ReferenceKneserNeyModel(training_texts, order)
    for context in (gram[:-1] for gram in ngrams("w1 w2 unseen", order)):
        tokens = [*reference.vocabulary, "any other"]
        assert sum(
            reference.probability((*context, t)) for t in tokens
        ) == pytest.approx(1)

    model = kneser_ney.train(documents(spark, training_texts), order)
    docs = with_conflicting_columns(documents(spark, texts))
    rows = sorted(kneser_ney.perplexities(docs, model, max_filter_bytes).collect())
    for text, row in zip(texts, rows, strict=True):
        log_probs = [
            math.log10(reference.probability(gram)) for gram in ngrams(text, order)
        ]
        assert row.log_probability == pytest.approx(sum(log_probs), rel=1e-6)
        assert row.perplexity == pytest.approx(
            10 ** (-sum(log_probs) / len(log_probs)), rel=1e-5
        )


def test_quantile_cutoff_is_computed_per_language(spark):
    rows = [("en", 10.0 * n) for n in range(1, 11)] + [
        (None, 1000.0 * n) for n in range(1, 6)
    ]
    scored_df = create_df(
        spark, [*rows, *[("de", 7.0)] * 4], "lang string, perplexity double"
    )
    classified_df = kneser_ney.apply_language_cutoffs(
        with_conflicting_columns(scored_df), 0.8
    )
    dropped = {
        (row.lang, row.perplexity) for row in classified_df.filter("NOT kept").collect()
    }
    assert dropped == {("en", 90.0), ("en", 100.0), (None, 5000.0)}
    assert (
        classified_df.filter("step = 'extra' AND kept = (perplexity <= cutoff)").count()
        == 19
    )


def test_handles_duplicates_nulls_and_empty_inputs(spark):
    docs = documents(
        spark, ["a b", "a b", None], ids=[1, 1, None], langs=["en", "en", None]
    )
    rows = kneser_ney.classify_by_perplexity(docs, docs.limit(0)).collect()
    assert [(row.perplexity, row.kept) for row in rows] == [(1.0, True)] * 3
    assert kneser_ney.classify_by_perplexity(documents(spark, []), docs).count() == 0


def test_rejects_low_quality_documents_with_small_training_set(spark, sample_tables):
    docs, labels = (
        read_table(spark, sample_tables("sf0.01"), t) for t in ("documents", "labels")
    )
    trusted_df = labels.filter("quality = 1 AND doc_id % 3 != 0")
    classified_df = kneser_ney.classify_by_perplexity(docs, trusted_df).filter(
        "doc_id % 3 = 0"
    )
    labeled_df = classified_df.join(labels, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rates = dict(labeled_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.5


def test_query_classifies_every_document(spark, sample_tables):
    kept_flags = [
        row.kept
        for row in perplexity_verdicts(spark, sample_tables("sf0.001")).collect()
    ]
    assert (
        len(kept_flags)
        == read_table(spark, sample_tables("sf0.001"), "documents").count()
    )
    assert 0.9 <= sum(kept_flags) / len(kept_flags) < 0.95


def test_flags_training_texts_and_their_duplicates(spark):
    docs = documents(spark, ["a trusted text", "another text", "a trusted text", None])
    classified_df = kneser_ney.classify_by_perplexity(docs, docs.filter("doc_id = 0"))
    training_flags = [
        row.in_training for row in classified_df.orderBy("doc_id").collect()
    ]
    assert training_flags == [True, False, True, False]


def test_trains_on_all_trusted_texts_without_sampling(spark):
    docs = documents(spark, [f"text number{n}" for n in range(5001)])
    classified_df = kneser_ney.classify_by_perplexity(docs, docs.filter("doc_id > 0"))
    held_out_row, *trusted_rows = classified_df.orderBy("doc_id").collect()
    assert not held_out_row.in_training and all(row.in_training for row in trusted_rows)
    assert (
        {row.perplexity for row in trusted_rows}
        == {trusted_rows[0].perplexity}
        != {held_out_row.perplexity}
    )


@pytest.mark.parametrize(
    ("order", "max_filter_bytes"), [(1, 0), (2, 0), (3, 10**6), (4, 10**6)]
)
def test_sharding_and_common_ngrams_do_not_change_model(
    spark, monkeypatch, order, max_filter_bytes
):
    monkeypatch.setattr(ngram_shards, "TEXT_BYTES_PER_SHARE", 16_000)
    monkeypatch.setattr(ngram_shards, "TEXT_BYTES_PER_SHARD", 1000)
    monkeypatch.setattr(ngram_shards, "COMMON_COUNT", 6)
    rng = random.Random(order)
    templated_texts = (
        f"same first words {random_text(rng, 100, 600)} same last words"
        for _ in range(80)
    )
    training_texts = [*EDGE_CASE_TEXTS, *templated_texts]
    texts = [*training_texts[:20], *(random_text(rng, 50) for _ in range(30))]
    reference = ReferenceKneserNeyModel(training_texts, order)

    model = stage(
        kneser_ney.train(documents(spark, training_texts), order).repartition(2)
    )
    grams = model.filter("order > 0").collect()
    assert {gram.share for gram in grams} == {None, 0, 1, 2}
    counts = Counter(
        gram for t in training_texts for n in range(order) for gram in ngrams(t, n + 1)
    )
    expected = Counter((len(gram), count) for gram, count in counts.items())
    assert Counter((gram.order, gram["count"]) for gram in grams) == expected

    docs = documents(spark, texts * 2, ids=[*range(len(texts))] * 2)
    rows = kneser_ney.perplexities(docs, model, max_filter_bytes, n_passes=1).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        log_probs = [
            math.log10(reference.probability(g))
            for g in ngrams(texts[row.doc_id], order)
        ]
        assert row.log_probability == pytest.approx(sum(log_probs), rel=1e-6)


def test_training_does_not_write_or_shuffle_one_row_per_ngram(spark):
    rng = random.Random(5)
    texts = [
        " ".join(f"w{rng.randrange(2000)}" for _ in range(500)) for _ in range(100)
    ]
    docs = documents(spark, texts)
    with labelled(spark, "training"):
        model = kneser_ney.train(docs)
    n_grams = len(
        {gram for text in texts for n in (1, 2, 3) for gram in ngrams(text, n)}
    )
    assert model.filter("order > 0").count() == n_grams
    tasks = get_task_metrics(spark)["training"]
    records_written = sum(task["Output Metrics"]["Records Written"] for task in tasks)
    records_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert 0 < records_written + records_shuffled < n_grams / 5


def test_accepts_trusted_ids_of_narrower_type(spark):
    docs = documents(spark, ["a trusted text", "another text"])
    classified_df = kneser_ney.classify_by_perplexity(
        docs, create_df(spark, [(0,), (None,)], "doc_id int")
    )
    first, second = classified_df.orderBy("doc_id").collect()
    assert (
        first.in_training
        and not second.in_training
        and first.perplexity < second.perplexity
    )


def test_classification_does_not_write_or_read_one_row_per_ngram_or_context(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(200)}" for _ in range(4000)) for _ in range(20)]
    docs = documents(spark, texts)
    with labelled(spark, "classifying"):
        classified_df = kneser_ney.classify_by_perplexity(docs, docs)
    assert [row.n_tokens for row in classified_df.collect()] == [4001] * 20
    tasks = get_task_metrics(spark)["classifying"]
    records_written = sum(task["Output Metrics"]["Records Written"] for task in tasks)
    records_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    n_contexts = len({gram for text in texts for gram in ngrams(text, 2)})
    assert 0 < records_written + records_read < n_contexts / 2


def test_packed_and_row_models_give_identical_scores(spark, monkeypatch):
    monkeypatch.setattr(ngram_shards, "TEXT_BYTES_PER_SHARE", 16_000)
    monkeypatch.setattr(ngram_shards, "COMMON_COUNT", 6)
    rng = random.Random(7)
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 100, 600) for _ in range(70))]
    trusted_df = documents(spark, texts[:-20])
    docs = documents(spark, texts)
    row_model, packed_model = (
        stage(kneser_ney.train(trusted_df, in_packs=packed)) for packed in (False, True)
    )
    assert packed_model.count() < row_model.count() / 100
    row_scores, packed_scores = (
        kneser_ney.perplexities(docs, model, n_passes=1)
        for model in (row_model, packed_model)
    )
    assert sorted(packed_scores.collect()) == sorted(row_scores.collect())


def test_sharding_finds_all_common_ngrams(spark, monkeypatch):
    monkeypatch.setattr(ngram_shards, "COMMON_COUNT", 6)
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"same start {random_text(rng, 100, 600)} same end" for _ in range(40)),
    ]
    windows = ngram_shards.TextWindows(pa.array(texts), 4)
    positions = windows.places(np.ones(len(windows.tokens), bool))
    keys, counts = np.unique(
        [windows.keys(n, positions) for n in (1, 2, 3)], return_counts=True
    )
    common = ngram_shards.Sharding.of(documents(spark, texts), 4).common.value
    assert set(common.keys) == {*keys[counts > 6], *ngram_shards.start_context_keys(4)}


@pytest.mark.parametrize("order", [1, 2, 4])
def test_window_keys_map_one_to_one_to_ngrams(order):
    texts = [*EDGE_CASE_TEXTS, "\x01 \x02 \x00", random_text(random.Random(9), 500, 20)]
    windows = ngram_shards.TextWindows(pa.array(texts), order)
    positions = windows.places(np.ones(len(windows.tokens), bool))
    lengths = np.diff(np.searchsorted(positions, windows.bounds)).tolist()
    assert lengths == [len(words(text)) + 1 for text in texts]
    keys = [key for n in range(order) for key in windows.keys(n + 1, positions)]
    grams = [
        gram for n in range(order) for text in texts for gram in ngrams(text, n + 1)
    ]
    assert len(set(zip(grams, keys, strict=True))) == len(set(grams)) == len(set(keys))


@pytest.mark.parametrize("n_keys", [0, 1, 128, 100_000])
def test_key_table_sums_duplicate_keys_and_reports_missing_keys(n_keys):
    rng = np.random.default_rng(n_keys)
    candidates = mix64(np.arange(n_keys + 9))
    keys = rng.choice(candidates, n_keys)
    values = rng.integers(-9, 9, n_keys)
    sums = Counter()
    for key, value in zip(keys, values):
        sums[key] += value
    found, actual_sums = pickle.loads(pickle.dumps(KeyTable.of(keys, values))).look_up(
        candidates
    )
    assert found.tolist() == [key in sums for key in candidates]
    assert actual_sums.tolist() == [sums[key] for key in candidates]


def test_sharded_bloom_filter_has_no_false_negatives_and_few_false_positives():
    inserted_keys, absent_keys = np.split(mix64(np.arange(128_000)), 2)
    shards = (
        inserted_keys[get_shard_ids(inserted_keys, 5) == shard] for shard in range(5)
    )
    bits = [weight_sums.KeyBloomFilter.shard_words(keys, 5, 2000) for keys in shards]
    bloom_filter = weight_sums.KeyBloomFilter(np.concatenate(bits))
    assert (
        bloom_filter.contains(inserted_keys).all()
        and bloom_filter.contains(absent_keys).mean() < 0.025
    )
