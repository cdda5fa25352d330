import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_pieces, get_tokenizer_path
from voucherflow.sources.files import Location
from voucherflow.sources.scratch import get_scratch_root, stage

TOXIC, COPY, REFLOWED, WITH_FOOTER = range(1000, 1004)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write clean documents plus one synthetic case per filtering stage; return the directory."""
    rng = random.Random(10)
    clean = [
        f"{random_text(rng, 60, 10**5)}\n{random_text(rng, 60, 10**5)}"
        for _ in range(90)
    ]
    toxic = [
        f"{random_text(rng, 50, 10**5)} idiot {random_text(rng, 50, 10**5)} moron"
        for _ in range(31)
    ]
    filter_cases = [
        toxic.pop(),
        clean[0],
        clean[1].replace("\n", " "),
        f"news of its own\n{clean[2]}",
    ]
    texts = [*clean, *toxic, *filter_cases, *EDGE_CASE_TEXTS[:3] * 2]
    ids = [*range(120), TOXIC, COPY, REFLOWED, WITH_FOOTER, *[None, 2001, 2002] * 2]
    sources = [rng.choice(["a", "b", None]) for _ in texts]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = with_conflicting_columns(documents(spark, texts, ids, sources=sources))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = create_df(
        spark, [(n, int(n >= 90)) for n in range(120)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def run_stages(spark, docs, corpus):
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        results[name] = docs = stage(
            transform(spark, with_conflicting_columns(docs), corpus)
        )
    return results


@pytest.fixture(scope="module")
def results(spark, corpus):
    return run_stages(spark, spark.read.parquet(f"{corpus}/documents.parquet"), corpus)


def test_each_stage_removes_only_its_target_documents(results):
    ids = {name: {row.doc_id for row in df.collect()} for name, df in results.items()}
    assert ids["toxicity"] == {
        *range(90),
        COPY,
        REFLOWED,
        WITH_FOOTER,
        None,
        2001,
        2002,
    }
    assert ids["toxicity"] - ids["line_dedup"] == {COPY}
    assert ids["line_dedup"] - ids["near_duplicates"] == {REFLOWED}
    trimmed = results["near_duplicates"].filter(f"doc_id = {WITH_FOOTER}").first()
    assert (trimmed.text, trimmed.n_chars) == ("news of its own", 15)
    for name in list(results)[:-1]:
        assert results[name].dtypes == results["toxicity"].dtypes
        assert tuple(results[name].columns) == corpus_pipeline.DOCUMENT_COLUMNS


def test_packs_every_copy_from_mixing_stage(results):
    copies = Counter(row.doc_id for row in results["mixing"].collect())
    assert max(copies.values()) == 2 and copies.total() == pytest.approx(
        1.5 * 91, abs=4
    )
    pieces = results["packing"].collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == copies
    assert len({(row.doc_id, row.sequence_id) for row in pieces}) == len(pieces)


def test_preserves_all_pieces_of_long_document(spark, corpus):
    rng = random.Random(11)
    text = "\n".join(random_text(rng, 60, 10**5) for _ in range(500))
    expected = reference_pieces(Tokenizer.from_file(get_tokenizer_path()), text, 2048)
    packed_df = run_stages(spark, documents(spark, [text]), corpus)["packing"]
    pieces_df = packed_df.select("piece", "start", "length", "ids").distinct()
    assert len(expected) > 10 and sorted(pieces_df.collect()) == expected


def test_run_applies_all_stages_and_cleans_up_intermediate_output(
    spark, corpus, results
):
    scratch = Location(spark, get_scratch_root(spark))
    n_before = len(scratch.children())
    assert sorted(corpus_pipeline.run(spark, corpus).collect()) == sorted(
        results["packing"].collect()
    )
    assert len(scratch.children()) == n_before + 1


def test_all_stages_handle_empty_input(spark, corpus):
    assert all(
        df.isEmpty() for df in run_stages(spark, documents(spark, []), corpus).values()
    )
