"""All benchmark items and documents in this file are synthetic."""

import random
import re
import string
from itertools import groupby

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_df,
    random_text,
    with_conflicting_columns,
)
from voucherflow.llm import decontamination
from voucherflow.llm.decontamination import (
    MatchConfig,
    cut_contamination,
    drop_contaminated,
    find_contamination,
    leaked_items,
)

ITEM_SCHEMA = "item_id long, text string"


def words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return tuple(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", lowercased))


def runs(sequence, length):
    return [sequence[i : i + length] for i in range(len(sequence) - length + 1)]


def brute_force_matches(text, items, config):
    """Compare every probe with every window of the text; return word count, spans and item IDs."""
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        length = min(len(words(item)), config.window or len(words(item)))
        shingle_size = min(length, config.shingle)
        for probe in runs(words(item), length) if length else []:
            probe_shingles = set(runs(probe, shingle_size))
            for start, window in enumerate(runs(doc_words, length) or [doc_words]):
                n_shared = len(probe_shingles & set(runs(window, shingle_size)))
                meets_threshold = 100 * n_shared >= config.min_percent * len(
                    probe_shingles
                )
                if meets_threshold and (window == probe or not config.verbatim):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    islands = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return (
        len(doc_words),
        [(run[0][1], run[-1][1] + 1) for run in islands],
        sorted(matched_ids - {None}),
    )


def collect_matches(docs, items, config=MatchConfig()):
    rows = find_contamination(docs, items, config).orderBy("doc_id").collect()
    return [(row.n_words, list(map(tuple, row.spans)), row.item_ids) for row in rows]


@pytest.mark.parametrize(
    ("matching", "filter_words"),
    [
        (MatchConfig(), decontamination.MAX_FILTER_WORDS),
        # A saturated filter passes every shingle, as it would for a very large benchmark.
        (MatchConfig(), 1),
        (MatchConfig(window=None, shingle=3, min_percent=70, verbatim=False), 64),
        (MatchConfig(window=6, shingle=1, verbatim=False), 64),
    ],
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, matching, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(11)
    passages = [
        random_text(rng, length, 40) for length in (2, 4, 5, 9, 10, 11, 14, 25, 70)
    ]
    passages += [f"{passages[6]} and more", "a b " * 6, "ÉTÉ été", "One!", None, " .. "]
    items = [*enumerate(passages, 5), (5, passages[0]), (None, "same line same")]
    texts = [
        *EDGE_CASE_TEXTS,
        *passages,
        "b a " * 5,
        passages[4].upper().replace(" ", "_,\n"),
    ]
    for _ in range(40):
        edited_passages = [
            apply_random_edits(rng, passage, rng.randint(0, 2))
            for passage in rng.choices(passages[:9], k=2)
        ]
        texts.append(
            " ".join([random_text(rng, rng.randint(0, 70), 40), *edited_passages])[
                : rng.randint(20, 600)
            ]
        )
    docs = with_conflicting_columns(documents(spark, texts))
    expected = [brute_force_matches(text, items, matching) for text in texts]
    assert sum(bool(spans) for _, spans, _ in expected) > 30
    assert (
        collect_matches(
            docs,
            with_conflicting_columns(create_df(spark, items, ITEM_SCHEMA)),
            matching,
        )
        == expected
    )


def test_detects_passage_at_end_of_long_duplicated_text(spark):
    passage = "what is the sum of seven and five in base three"
    items = create_df(spark, [(1, passage)], ITEM_SCHEMA)
    texts = ["filler " * 300_000 + passage] * 2 + [None, "clean", "clean"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, None, 1, None, None])
    )
    assert collect_matches(docs, items).count((300_011, [(300_000, 300_011)], [1])) == 2
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted(row.text or "" for row in clean_df.collect()) == [
        "",
        "clean",
        "clean",
    ]


def remove_spans(text, spans):
    """Remove each span, from the start of its first word to the start of the word after it."""
    word_offsets = [
        word.start() for word in re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")
    ]
    for start, end in reversed(spans):
        text = text[: word_offsets[start]] + (
            text[word_offsets[end] :] if end < len(word_offsets) else ""
        )
    return text


def test_cut_contamination_removes_only_matched_spans(spark):
    rng = random.Random(5)
    items = [(1, "red fox"), (2, "été 7 😀"), (None, "Owl")]
    fragments = [
        "Red",
        "FOX",
        "red fox",
        "été 7 😀",
        "owl",
        "Zoo",
        " ",
        " ",
        ", ",
        "\n",
        "_",
        "@[`",
    ]
    texts = [None, "", "(Red fox)", "red fox", "filler " * 100_000 + "owl, the end"]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(80)
    ] * 2
    docs = with_conflicting_columns(documents(spark, texts))
    cleaned_df = cut_contamination(docs, create_df(spark, items, ITEM_SCHEMA))
    assert cleaned_df.columns == [*docs.columns, "n_cut_words"]

    expected_spans = [
        brute_force_matches(text, items, MatchConfig())[1] for text in texts
    ]
    assert sum(len(spans) > 1 for spans in expected_spans) > 10
    assert [
        (row.text, row.n_cut_words) for row in cleaned_df.orderBy("doc_id").collect()
    ] == [
        (remove_spans(text, spans), sum(end - start for start, end in spans))
        for text, spans in zip(texts, expected_spans)
    ]


def test_leaked_items_reports_overlap_and_documents_per_item(spark):
    items = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "b c"),
        (3, "x y"),
        (4, None),
        (None, "q"),
    ]
    docs = documents(spark, ["a b c", "a b c", "b c q b c", None], ids=[7, 7, 5, 1])
    report_df = leaked_items(
        docs, create_df(spark, items, ITEM_SCHEMA), MatchConfig(window=2)
    )
    assert {row[0]: row[1:] for row in report_df.collect()} == {
        1: (3, 2, 2, 5),
        2: (1, 1, 2, 5),
        3: (1, 0, 0, None),
        4: (0, 0, 0, None),
        None: (1, 1, 1, 5),
    }


def test_handles_empty_inputs(spark):
    assert collect_matches(
        documents(spark, ["two words"]), create_df(spark, [], ITEM_SCHEMA)
    ) == [(2, [], [])]
    assert (
        collect_matches(
            documents(spark, []), create_df(spark, [(1, "item")], ITEM_SCHEMA)
        )
        == []
    )


@pytest.mark.parametrize(
    "setting", [{"window": 0}, {"shingle": 0}, {"min_percent": 101}]
)
def test_match_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        MatchConfig(**setting)
