import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    with_conflicting_columns,
    words,
)
from voucherflow.llm.mixing import mix_sources, plan_mix, source_targets

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long"


def collect_source_targets(spark, sizes, weights, budget):
    sources_df = create_df(
        spark, list(sizes.items()), "source string, source_size long"
    )
    return dict(
        source_targets(sources_df, weights, budget, 2)
        .select("source", "target")
        .collect()
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Sorted by code point, nulls last, the weights are B 5, a 2, é 1 and null 5.
    # The total budget is 3,000.
    sizes = {"a": 1000, None: 450, "é": 500, "B": 50}
    expected = {"B": 100, None: 900, "a": 4000 / 3, "é": 2000 / 3}
    assert collect_source_targets(spark, sizes, (5, 2, 1), 1.5) == pytest.approx(
        expected
    )


def test_named_weights_with_unreachable_budget(spark):
    sizes = {"a": 100, "unnamed": 100, None: 10, "empty": 0}
    expected = {"a": 200, "unnamed": 0, None: 20, "empty": 0}
    assert (
        collect_source_targets(
            spark, sizes, {"a": 1, None: 3, "empty": 9, "absent": 9}, 1.5
        )
        == expected
    )


def test_cumulative_copies_track_sampling_rate(spark, many_partitions):
    rng = random.Random(5)
    sources = ["hot"] * 6 + ["a", "b", "c", "d", "e", None]
    rows = [
        (n, rng.choice(sources), int(rng.lognormvariate(4, 1)) + 1) for n in range(3000)
    ]
    sized_df = with_conflicting_columns(create_df(spark, rows, SIZED_DOCUMENT_SCHEMA))
    plan = plan_mix(sized_df, (5, 2, 1), budget=1.2).orderBy("doc_id").collect()
    for source in set(sources):
        source_rows = sorted(
            (row for row in plan if row.source == source), key=lambda row: -row.size
        )
        rate = source_rows[0].target / source_rows[0].source_size
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2}
        )
        cumulative_copies = accumulate(row.copies for row in source_rows)
        assert all(
            abs(total - n * rate) < 1 for n, total in enumerate(cumulative_copies, 1)
        )
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= source_rows[0].size
        )

    assert (
        plan_mix(sized_df.repartition(5), (5, 2, 1), 1.2).orderBy("doc_id").collect()
        == plan
    )
    assert (
        plan_mix(sized_df, (5, 2, 1), 1.2, seed=1).orderBy("doc_id").collect() != plan
    )


def test_copies_match_reference_systematic_sampling(spark, many_partitions):
    rng = random.Random(6)
    rows = [
        (n, rng.choice(["a", "a", "b", None]), rng.randrange(6)) for n in range(500)
    ]
    plan = plan_mix(
        create_df(spark, rows, SIZED_DOCUMENT_SCHEMA), (5, 2, 1), budget=1.1
    )
    plan = plan.selectExpr(
        "*", "pmod(xxhash64(source, 0), 1000000000) AS drawn"
    ).collect()
    for source in ("a", "b", None):
        source_rows = sorted(
            (r for r in plan if r.source == source), key=lambda r: (-r.size, r.doc_id)
        )
        expected_copies = [
            Fraction(row.target) / row.source_size if row.size else 0
            for row in source_rows
        ]
        prefix_sums = accumulate(
            expected_copies, initial=Fraction(source_rows[0].drawn, 10**9)
        )
        assert [row.copies for row in source_rows] == [
            int(end) - int(start) for start, end in pairwise(prefix_sums)
        ]


def test_mix_sources_replicates_rows_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "word " * 200_000]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    mixed_df = mix_sources(docs, [1], budget=2)
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(
        2 * [r for r in docs.collect() if words(r.text)]
    )


def test_handles_empty_input_and_null_or_zero_sizes(spark):
    assert mix_sources(documents(spark, []), [1]).count() == 0
    plan = plan_mix(
        create_df(spark, [(1, None, None), (2, None, 0)], SIZED_DOCUMENT_SCHEMA), [1]
    )
    assert [row[3:] for row in plan.collect()] == [(0, 0.0, 0)] * 2
