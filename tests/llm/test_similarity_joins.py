import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.event_log import labelled, get_task_metrics
from tests.event_log import labelled, get_task_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_df,
    random_text,
    with_conflicting_columns,
    words,
)
from voucherflow.llm import counts, line_dedup, line_sketches, near_duplicates, set_join
from voucherflow.llm.line_dedup import remove_similar_lines
from voucherflow.llm.line_sketches import LineSketches
from voucherflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from voucherflow.llm.set_filters import Jaccard
from voucherflow.llm.set_join import BLOCK_LOAD, MIN_LOAD

SMALL_BLOCK_LOAD = 6 * MIN_LOAD


def is_similar(left: set, right: set, threshold: float) -> bool:
    return bool(left and right) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def shingles(text, width):
    tokens = words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_groups(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    components, n_links = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if is_similar(sets[a], sets[b], threshold):
            n_links[a] += 1
            n_links[b] += 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(range(len(sets)), map(len, sets), components, n_links))


def generate_near_duplicates(seed: int, n_words: int, n_distinct: int) -> list[str]:
    """Generate exact duplicates, a large near-duplicate cluster, edit chains and a shared passage."""
    rng = random.Random(seed)
    base_text = random_text(rng, n_words, n_distinct)
    passage = random_text(rng, n_words // 2, n_distinct)
    texts = [base_text] * 30 + [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(70)
    ]
    for _ in range(25):
        texts.append(random_text(rng, rng.randint(1, 2 * n_words), n_distinct))
        texts += [f"{passage} {texts[-1]}", texts[-1].upper()]
        for _ in range(rng.randint(0, 8)):
            texts.append(apply_random_edits(rng, texts[-1], rng.randint(0, 3)))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_load"),
    [(5, 0.8, BLOCK_LOAD), (2, 0.5, SMALL_BLOCK_LOAD)],
)
def test_groups_match_brute_force(spark, many_partitions, width, threshold, block_load):
    texts = EDGE_CASE_TEXTS * 2 + generate_near_duplicates(width, 80, 300)
    docs = with_conflicting_columns(documents(spark, texts))
    groups = near_duplicate_groups(docs, width, threshold, block_load)
    assert sorted(groups.collect()) == brute_force_groups(texts, width, threshold)


def test_keeps_one_document_per_group_with_prefilter_disabled(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_FILTER_BYTES", 0)
    texts = EDGE_CASE_TEXTS * 2 + generate_near_duplicates(7, 80, 300)
    docs = with_conflicting_columns(documents(spark, texts))
    deduplicated = drop_near_duplicates(docs, block_load=SMALL_BLOCK_LOAD)
    expected_ids = sorted(
        {component for _, _, component, _ in brute_force_groups(texts, 5, 0.8)}
    )
    assert sorted(deduplicated.collect()) == [
        row for row in sorted(docs.collect()) if row.doc_id in expected_ids
    ]


def test_clusters_linked_by_one_document_form_one_group(spark):
    def range_text(start, end):
        return " ".join(map(str, range(start, end)))

    cluster_indices = range(BLOCK_LOAD // MIN_LOAD + 10)
    texts = [
        f"{range_text(start, start + 104)} own{n}"
        for start in (0, 22)
        for n in cluster_indices
    ]
    texts.append(range_text(0, 126))
    expected_ids = sorted(
        {component for _, _, component, _ in brute_force_groups(texts, 5, 0.8)}
    )
    deduplicated = drop_near_duplicates(documents(spark, texts))
    assert sorted(row.doc_id for row in deduplicated.collect()) == expected_ids == [0]


def test_shuffle_scales_linearly_with_cluster_size_without_link_counts(spark):
    shared_text = " ".join(map(str, range(104)))
    shuffle_bytes = {}
    for size in (2_000, 8_000):
        docs = documents(spark, [f"{shared_text} own{n}" for n in range(size)])
        with labelled(spark, f"crowd of {size}"):
            groups = near_duplicate_groups(docs, count_links=False)
        assert sorted(groups.collect()) == [(n, 101, 0) for n in range(size)]
        tasks = get_task_metrics(spark)[f"crowd of {size}"]
        shuffle_bytes[size] = sum(
            t["Shuffle Write Metrics"]["Shuffle Bytes Written"] for t in tasks
        )
    assert shuffle_bytes[8_000] < 4.2 * shuffle_bytes[2_000]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def range_text(start, end):
        return " ".join(map(str, range(start, end)))

    texts = [range_text(0, 50_004), range_text(0, 40_004), range_text(10_001, 50_004)]
    rows = sorted(near_duplicate_groups(documents(spark, texts)).collect())
    assert rows == [(0, 50_000, 0, 1), (1, 40_000, 0, 1), (2, 39_999, 2, 0)]


def test_document_dedup_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, ["a", "a", "A", "b", "c", "c"], ids=[5, 5, None, 5, None, None]
    )
    rows = map(tuple, near_duplicate_groups(docs).drop("n_shingles").collect())
    expected = [
        (5, 5, 2),
        (5, 5, 2),
        (None, 5, 2),
        (5, 5, 0),
        (None, None, 1),
        (None, None, 1),
    ]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert sorted(row.text for row in drop_near_duplicates(docs).collect()) == [
        "A",
        "b",
        "c",
    ]


@pytest.mark.parametrize(
    ("threshold", "max_screened", "block_load"),
    [(0.8, 2000, BLOCK_LOAD), (0.6, 5, SMALL_BLOCK_LOAD)],
)
def test_removed_lines_match_brute_force(
    spark, many_partitions, threshold, max_screened, block_load
):
    rng = random.Random(max_screened)
    lines = (
        generate_near_duplicates(1, 12, 60)
        + generate_near_duplicates(2, 40, 3000)
        + generate_near_duplicates(3, 400, 10**6)
        + ["", " "] * 20
    )
    rng.shuffle(lines)
    texts = EDGE_CASE_TEXTS + [
        "\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)
    ]

    expected, seen_lines = [], []
    for text in texts:
        doc_lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(set(words(line)) for line in doc_lines):
            if any(is_similar(line, other, threshold) for other in seen_lines):
                removed.append(line_no)
            seen_lines.append(line)
        expected_text = "\n".join(
            line for line_no, line in enumerate(doc_lines) if line_no not in removed
        )
        expected.append((text and expected_text, removed, "extra"))

    docs = with_conflicting_columns(
        documents(spark, texts[::-1], ids=range(len(texts))[::-1])
    )
    cleaned = remove_similar_lines(docs, threshold, max_screened, block_load)
    assert (
        cleaned.orderBy("doc_id").select("text", "removed_lines", "row").collect()
        == expected
    )


def test_frequent_words_skip_pairwise_screening_even_when_not_broadcast(
    spark, monkeypatch
):
    docs = documents(spark, [f"own{n} {' '.join('abcdefghijk')}" for n in range(50)])
    sketches = LineSketches(
        docs, line_dedup._broadcast_word_rarities(docs), Jaccard.at_least(0.8)
    )
    monkeypatch.setattr(counts, "MAX_FREQUENT_KEYS", 1)
    candidates = sketches.meetings(sketches.later_copies(), max_screened=5).collect()
    # The blocking key (`host`) is a line ID for screened lines and negative for a frequent word.
    assert len({row.set_id for row in candidates}) == 50 and all(
        row.host < 0 for row in candidates
    )


def test_lines_sharing_only_common_words_skip_verification(spark):
    rng = random.Random(5)
    lines = [" ".join(f"w{n}" for n in rng.sample(range(200), 15)) for _ in range(2000)]
    docs = documents(spark, [*lines, f"{lines[0]} more"])
    sketches = LineSketches(
        docs, line_dedup._broadcast_word_rarities(docs), Jaccard.at_least(0.8)
    )
    candidates = sketches.meetings(sketches.later_copies(), max_screened=40)
    candidate_docs = (
        sketches.by_document(candidates).select("document.doc_id").collect()
    )
    assert sorted(row.doc_id for row in candidate_docs) == [0, 2000]


def test_lines_with_frequent_words_are_not_replicated_across_tiles(spark):
    rng = random.Random(6)
    lines = [" ".join(f"w{n}" for n in rng.sample(range(200), 15)) for _ in range(2000)]
    docs = documents(
        spark, ["\n".join(lines[i : i + 100]) for i in range(0, len(lines), 100)]
    )
    with labelled(spark, "crowded words"):
        cleaned = remove_similar_lines(
            docs, max_screened_lines=40, block_load=5000
        ).collect()
    assert not any(row.removed_lines for row in cleaned)
    tasks = get_task_metrics(spark)["crowded words"]
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < 2000 * len(lines)


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_finds_all_matches_for_short_lines_with_frequent_words(spark, threshold):
    rng = random.Random(7)
    lines = [
        {f"w{n}" for n in rng.sample(range(60), rng.randint(1, 11))} for _ in range(300)
    ]
    lines += [line | {f"w{rng.randrange(60)}"} for line in lines[:150]]
    rng.shuffle(lines)
    expected = [
        line_no
        for line_no, line in enumerate(lines)
        if any(is_similar(line, other, threshold) for other in lines[:line_no])
    ]
    docs = documents(spark, ["\n".join(" ".join(sorted(line)) for line in lines)])
    assert remove_similar_lines(docs, threshold, 8).first().removed_lines == expected


@pytest.fixture
def seats(monkeypatch):
    """Record the number of replicated set rows shuffled by each tile join."""
    join_tiles, row_counts = set_join._join_tiles, []

    def join_tiles_spy(replicated_sets, *args):
        row_counts.append(replicated_sets.count())
        return join_tiles(replicated_sets, *args)

    monkeypatch.setattr(set_join, "_join_tiles", join_tiles_spy)
    return row_counts


def test_cluster_dissimilar_to_first_line_is_not_replicated_across_tiles(spark, seats):
    shared_text = " ".join(f"w{n}" for n in range(40))
    first_line = f"{shared_text} {' '.join(f'odd{n}' for n in range(8))}"
    lines = [first_line, *(f"{shared_text} a{n} b{n} c{n}" for n in range(600))]
    cleaned = remove_similar_lines(
        documents(spark, ["\n".join(lines)]), 0.8, 40, 30 * MIN_LOAD
    )
    assert cleaned.first().removed_lines == list(range(2, len(lines)))
    assert sum(seats) < 8 * len(lines)


def test_handles_small_block_whose_sets_were_all_resolved_in_another_block(spark):
    rows = [(n, 21, 1, [n, *range(100, 120)]) for n in range(20)]
    rows += [(n, 2, 1, [n, 200 + n]) for n in range(20, 30)]
    sets = create_df(
        spark, rows, "set_id long, size long, copies long, tokens array<long>"
    )
    candidate_rows = [*((n, -1) for n in range(30)), (5, -2), (6, -2)]
    candidates = create_df(spark, candidate_rows, "set_id long, host long")
    links = set_join.link_sets(
        sets, Jaccard.at_least(0.8), False, SMALL_BLOCK_LOAD, candidates, connect=False
    )
    assert {row.set_id for row in links.filter("earliest < set_id").collect()} == set(
        range(1, 20)
    )


def test_multi_pass_tile_shuffle_preserves_all_links(spark, monkeypatch, seats):
    monkeypatch.setattr(set_join, "MIN_PASS_LOAD", 0, raising=False)
    rng = random.Random(8)
    original = random_text(rng, 80, 300)
    texts = [apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(60)]
    groups = near_duplicate_groups(documents(spark, texts), 5, 0.8, SMALL_BLOCK_LOAD)
    assert sorted(groups.collect()) == brute_force_groups(texts, 5, 0.8)
    assert max(seats) < 0.7 * sum(seats)


def test_rare_pairs_of_frequent_words_are_counted_without_materializing(
    spark, monkeypatch
):
    labelled_frequent_pairs = labelled(spark, "pair counts")(
        line_sketches._crowded_pairs
    )
    monkeypatch.setattr(line_sketches, "_crowded_pairs", labelled_frequent_pairs)
    rng = random.Random(9)
    lines = [
        " ".join(f"w{n}" for n in rng.sample(range(2000), 15)) for _ in range(4000)
    ]
    docs = documents(spark, lines)
    sketches = LineSketches(
        docs, line_dedup._broadcast_word_rarities(docs), Jaccard.at_least(0.8)
    )
    assert sketches.meetings(sketches.later_copies(), max_screened=10).isEmpty()
    tasks = get_task_metrics(spark)["pair counts"]
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    staged_bytes = sum(task["Output Metrics"]["Bytes Written"] for task in tasks)
    assert 0 < shuffle_bytes + staged_bytes < 4 * len(lines)


def test_line_dedup_handles_duplicate_rows_null_ids_and_long_documents(spark):
    long_text = "\n".join(f"line {n % 20_000}" for n in range(60_000))
    docs = documents(spark, ["a\nb\nb", "a\nb\nb", "A", long_text], ids=[1, 1, None, 2])
    texts = [row.text for row in remove_similar_lines(docs).orderBy("doc_id").collect()]
    assert texts == ["A", "b", "b", "\n".join(long_text.split("\n")[:20_000])]


def test_line_batch_count_does_not_scale_with_partition_count(
    spark, configure, many_partitions
):
    rng = random.Random(10)
    texts = [
        "\n".join(random_text(rng, 30, 10**6) for _ in range(50)) for _ in range(100)
    ]
    docs = documents(spark, texts)
    rarities = line_dedup._broadcast_word_rarities(docs)
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    sketches = LineSketches(docs, rarities, Jaccard.at_least(0.8))
    with labelled(spark, "bundles of lines"):
        assert sketches.meetings(sketches.later_copies(), max_screened=2000).isEmpty()
    tasks = get_task_metrics(spark)["bundles of lines"]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 1500
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    assert near_duplicate_groups(empty_df).count() == 0
    assert remove_similar_lines(empty_df).columns == [
        *empty_df.columns,
        "removed_lines",
    ]


def test_join_with_removed_lines_does_not_sort_texts(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cleaned = remove_similar_lines(documents(spark, ["a b\nc", "b a\nd"]))
    assert sorted(row.text for row in cleaned.collect()) == ["a b\nc", "d"]
    assert "Sort" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(spark.range(0), threshold=80)
