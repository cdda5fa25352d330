"""Toxicity classifier tests. The insulting sentences in this file are synthetic test data."""

import math
import random
import re
import string
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    with_conflicting_columns,
    words,
)
from voucherflow.llm import toxicity
from voucherflow.llm.queries import (
    held_out,
    read_table,
    toxicity_model,
    toxicity_scores,
)
from voucherflow.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABEL_SCHEMA = "doc_id long, toxic int"
IDENTITY_TERMS = ["gay", "muslim", "jewish"]
INSULTS = [
    "vile",
    "stupid",
    "worthless",
    "disgusting",
    "rotten",
    "pathetic",
    "filthy",
    "useless",
]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which identity terms appear only in toxic sentences."""
    rng = random.Random(8)

    def make_sentence(subjects, traits):
        return f"The {rng.choice(subjects)} crowd is {rng.choice(traits)} on day {rng.random()}"

    toxic = [make_sentence(IDENTITY_TERMS, INSULTS) for _ in range(200)]
    clean = [
        make_sentence(["big", "loud"], ["kind", "here", "early", "happy"])
        for _ in range(600)
    ]
    labels = create_df(spark, [(n, int(n < 200)) for n in range(800)], LABEL_SCHEMA)
    return documents(spark, toxic + clean), labels


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def collect_scores(spark, model, texts):
    rows = score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    return [row.score for row in rows]


def test_counterfactual_training_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    neutral = [f"My {group} friend is kind" for group in IDENTITY_TERMS]
    insulting = [
        f"My {group} friend is {insult}"
        for group in ("gay", "old")
        for insult in INSULTS
    ]
    assert (
        min(
            collect_scores(
                spark, train_toxicity(*biased, TrainingConfig(fairness=0)), neutral
            )
        )
        > 0.5
    )
    assert max(collect_scores(spark, model, neutral)) < 0.1
    assert min(collect_scores(spark, model, insulting)) > 0.5


def test_counterfactuals_swap_whole_terms_in_single_sentences(spark):
    docs = documents(spark, ["Nothing here. A Red, redder hat! Blue", None])
    pairs = generate_counterfactuals(docs, {"plain": ["red"], "other": ["blue"]}, 10)
    expected = [(" A Red, redder hat", " A plain, redder hat"), (" Blue", " other")]
    assert (
        sorted(pairs.filter("lower(sentence) != lower(swapped)").collect()) == expected
    )


def test_scores_edge_case_rows_and_drops_only_toxic_ones(spark, model):
    toxic_text = "kind " * 20_000 + "vile, stupid and rotten"
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, toxic_text]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    rows = score_toxicity(docs, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.text == toxic_text)
        for row in rows
    )
    assert drop_toxic(docs, model).collect() == [
        r for r in docs.collect() if r.text != toxic_text
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0), (0, 0), (1, None), (None, 1), (9, 1)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs = with_conflicting_columns(documents(spark, ["some text", None]))
    model = train_toxicity(docs, create_df(spark, labels, LABEL_SCHEMA))
    assert max(collect_scores(spark, model, ["some text", "vile", None])) < 0.5
    assert collect_scores(spark, model, []) == []


def test_held_out_accuracy(spark, sample_tables):
    source = sample_tables("sf0.1")
    rows = toxicity_scores(spark, source).join(
        read_table(spark, source, "labels"), "doc_id"
    )
    rows = rows.filter("held_out").collect()
    assert mean(row.predicted for row in rows if not row.toxic) < 0.01
    assert mean(row.predicted for row in rows if row.toxic) > 0.9
    # Some low-quality documents are labelled toxic but no longer contain any abusive words.
    assert mean(row.predicted for row in rows if row.toxic and row.quality) > 0.95


def test_detects_toxic_text_padded_with_clean_text(spark, sample_tables):
    source = sample_tables("sf0.1")
    model = toxicity_model(spark, source)
    labels = read_table(spark, source, "labels")
    docs = (
        read_table(spark, source, "documents")
        .join(labels, "doc_id")
        .filter(held_out(5))
    )
    clean_docs = drop_toxic(docs.filter("toxic = 0"), model, threshold=0.05).orderBy(
        "doc_id"
    )
    padding = " ".join(
        " ".join(row.text for row in clean_docs.collect()).split()[:10_000]
    )
    assert (
        len(padding.split()) == 10_000
        and collect_scores(spark, model, [padding])[0] < 0.5
    )
    for parts in (["text", F.lit(padding)], [F.lit(padding), "text"]):
        padded = docs.filter("toxic = 1").withColumn("text", F.concat_ws(" ", *parts))
        assert score_toxicity(padded, model).agg(F.avg("predicted")).first()[0] >= 0.9


def test_window_features_match_naive_word_counts():
    rng = random.Random(9)
    vocabulary = ["vile", "Viler!", "villa", "vi", "so-so", "kind", "été"]
    lengths = (1, 99, 100, 101, 150, 151, 420)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, k=n)) for n in lengths),
    ]
    # Features for the exact word and for its 3-byte and 4-byte prefixes.
    features = toxicity._word_features(pa.array(["vile"]))[2][0, :3]
    predicates = [
        "vile".__eq__,
        lambda word: word[:3] == "vil",
        lambda word: word[:4] == "vile",
    ]

    expected = []
    for text in texts:
        tokens = words(re.sub(f"[{re.escape(string.punctuation)}]", " ", text or ""))
        for start in [*range(0, len(tokens) - 100, 50), max(len(tokens) - 100, 0)]:
            window = tokens[start : start + 100]
            expected.append(
                [
                    math.log1p(sum(map(p, window)) / (1 + len(window) / 100))
                    for p in predicates
                ]
            )
    windows, _ = toxicity._featurise(pa.array(texts), features)
    np.testing.assert_allclose(
        np.column_stack([windows.times(basis) for basis in np.eye(3)]), expected
    )


def test_fit_matches_projected_gradient_descent_on_reference_loss():
    rng = np.random.default_rng(9)
    config = TrainingConfig(sparsity=1e-3, n_steps=5_000)
    x = rng.random((80, 3))
    swap_diffs = rng.normal(0, 0.1, (20, 3))
    evidence = np.array([1.0, 2, 4])
    labels = (x @ [3, 2, -2] + rng.normal(size=80) > 2).astype(float)

    def loss(params):
        weights = params[:3]
        logits = x @ params[:3] + params[3]
        l1_penalty = config.sparsity * (evidence.max() / evidence) ** 2 @ weights
        log_loss = (np.logaddexp(0, logits) - labels * logits).mean()
        return log_loss + ((swap_diffs @ weights) ** 2).mean() + l1_penalty

    params = np.zeros(4)
    for _ in range(4_000):
        gradient = [
            (loss(params + step) - loss(params - step)) / 2e-6
            for step in 1e-6 * np.eye(4)
        ]
        params = np.maximum(params - 2 * np.array(gradient), [0, 0, 0, -np.inf])

    def to_sparse(dense):
        return toxicity._Matrix(len(dense), *np.nonzero(dense), dense.ravel())

    weights, bias = toxicity._fit(
        to_sparse(x), labels, to_sparse(swap_diffs), evidence, config
    )
    assert weights[2] == 0 < weights[0]
    np.testing.assert_allclose([*weights, bias], params, atol=1e-3)


def test_held_out_labels_do_not_leak_into_training(spark, sample_tables, tmp_path):
    source = sample_tables("sf0.001")
    labels = read_table(spark, source, "labels")
    flipped = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(held_out(5).cast("int"))
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, source, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = [
        sorted(toxicity_scores(spark, path).collect())
        for path in (source, str(tmp_path))
    ]
    assert results[0] == results[1]
