import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_text,
    with_conflicting_columns,
    words,
)
from voucherflow.llm.quality_rules import (
    SIGNALS,
    Rule,
    apply_quality_rules,
    binomial_p_values,
    calibrate,
)
from voucherflow.llm.queries import read_table

LABEL_SCHEMA = "doc_id long, quality int"


def plain_signals(text):
    tokens = words(text, fold=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        len(lines),
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(9)
    random_texts = [
        "".join(rng.choices("aAé#<  \n", k=rng.randrange(400))) for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x y",
        "z x y z",
        random_text(rng, 100_000),
        *random_texts,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    rows = sorted(
        apply_quality_rules(docs, create_df(spark, [], LABEL_SCHEMA)).collect()
    )
    assert [tuple(row[name] for name in SIGNALS) for row in rows] == list(
        map(plain_signals, texts)
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed)


def test_p_values_are_exact():
    def binomial_cdf(k):
        return sum(
            math.comb(400, n) * 0.05**n * 0.95 ** (400 - n) for n in range(k + 1)
        )

    expected = [*map(binomial_cdf, range(21)), 1, 1]
    assert binomial_p_values(np.arange(23), 400, 0.05) == pytest.approx(expected)
    assert binomial_p_values(np.array([0]), 0, 0.05) == [1]


def test_false_rejection_bound_holds_simultaneously_for_all_strata(spark):
    """Good documents score uniformly on [0, 1), so a cutoff below 0.9 rejects over 10% of them."""
    rule = Rule("noise", "noise", tuple(n / 100 for n in range(70, 100)))
    holdout_df = spark.range(300_000).select(
        (F.col("id") % 100).alias("stratum"), (F.col("id") < 100_000).alias("is_good")
    )
    noise = F.when(F.col("is_good"), F.rand(1)).otherwise(0.7 + F.rand(2))
    rows = calibrate(holdout_df.withColumn("noise", noise), 0.1, 0.9, [rule]).collect()
    cutoffs = [row.cutoffs["noise"] for row in rows]
    assert len(cutoffs) == 100 and 0.9 <= min(cutoffs) and max(cutoffs) < 0.98


def test_cutoffs_match_exhaustive_grid_search(spark):
    rng, cutoffs = random.Random(10), (0.6, 0.8, 0.95)

    def generate_row(stratum: int) -> tuple:
        is_good = rng.random() < 0.8
        scales = (0.5 + stratum / 16, 1.1 - stratum / 16) if is_good else (1.5, 1.5)
        return stratum, is_good, *(rng.random() * scale for scale in scales)

    def find_best_cutoffs(rows: list[tuple]) -> list[dict]:
        """Return the certified cutoffs with the fewest errors, preferring the most lenient."""
        n_good = sum(row[1] for row in rows)
        candidates = []
        for (i, x), (j, y) in product(enumerate([*cutoffs, math.inf]), repeat=2):
            errors = [
                is_good for _, is_good, a, b in rows if is_good == (a > x or b > y)
            ]
            p_value = sum(
                math.comb(n_good, k) * 0.1**k * 0.9 ** (n_good - k)
                for k in range(sum(errors) + 1)
            )
            alpha_weight = math.prod(0.5 if index == 3 else 0.5 / 3 for index in (i, j))
            if p_value <= 0.1 / 10 * alpha_weight or i == j == 3:
                candidates.append((len(errors), -i - j, {"a": x, "b": y}))
        best_score = min(candidate[:2] for candidate in candidates)
        return [candidate[2] for candidate in candidates if candidate[:2] == best_score]

    strata = [
        [generate_row(stratum) for _ in range(40 + 50 * stratum)]
        for stratum in range(10)
    ]
    holdout_df = create_df(
        spark, sum(strata, []), "stratum int, is_good boolean, a double, b double"
    )
    calibrated = calibrate(
        holdout_df, 0.1, 0.9, [Rule(name, name, cutoffs) for name in "ab"]
    ).collect()
    assert len(calibrated) == 10 and len({str(row.cutoffs) for row in calibrated}) > 3
    for row in calibrated:
        assert dict.fromkeys("ab", math.inf) | row.cutoffs in find_best_cutoffs(
            strata[row.stratum]
        )


def test_cutoffs_are_calibrated_per_stratum(spark):
    plain_text = " ".join(f"word{n}" for n in range(60))
    symbol_text = plain_text.replace("word", "#wrd")
    cases = [
        *[(None, plain_text, 1), (None, symbol_text, 0), ("code", symbol_text, 1)]
        * 300,
        *[("rare", plain_text, 1), ("rare", symbol_text, 0)] * 20,
    ]
    langs, texts, quality = map(list, zip(*cases))
    docs = documents(spark, texts, langs=langs)
    docs = docs.union(docs.filter("lang = 'rare'")).union(
        documents(spark, [symbol_text], [None], [None])
    )
    labels = create_df(spark, [*enumerate(quality), (0, None), (None, 1)], LABEL_SCHEMA)
    classified_df = apply_quality_rules(docs, labels)
    assert classified_df.count() == docs.count()
    rejected = {
        row.doc_id: row.failed_rules
        for row in classified_df.filter("NOT kept").collect()
    }
    assert rejected == {doc_id: ["symbols"] for doc_id in [None, *range(1, 900, 3)]}


def test_handles_empty_input(spark):
    assert (
        apply_quality_rules(
            documents(spark, []), create_df(spark, [], LABEL_SCHEMA)
        ).count()
        == 0
    )


def test_cutoffs_generalize_to_held_out_labels(spark, sample_tables):
    docs, labels = (
        read_table(spark, sample_tables("sf0.1"), t) for t in ("documents", "labels")
    )
    classified_df = apply_quality_rules(docs, labels.filter("doc_id % 7 != 0"))
    held_out_df = classified_df.join(labels.filter("doc_id % 7 = 0"), "doc_id").filter(
        "NOT base_failed"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.2
