import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, words
from voucherflow.llm.arrays import mix64
from voucherflow.llm.bloom import BloomFilter, encode_entries, build_shard_bitmap
from voucherflow.llm.runtime import slice_texts, rebatch_by_group
from voucherflow.llm.words import Words

texts_strategy = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("aAbé \n\t\x00", max_size=60), min_size=1
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(texts_strategy, st.booleans())
def test_word_hashes_are_equal_iff_words_are_equal(batch, lowercase):
    tokenized = Words(pa.array(["skipped", *batch], pa.string())[1:], lower=lowercase)
    expected = [word for text in batch for word in words(text, lowercase)]
    assert np.diff(tokenized.bounds).tolist() == [len(words(text)) for text in batch]
    assert (
        len(set(zip(expected, tokenized.hashes)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )


@hypothesis_settings
@given(texts_strategy, st.integers(1, 100))
def test_slice_texts_keeps_every_text_intact(batch, n_bytes):
    slices = slice_texts(pa.array(batch, pa.string()), n_bytes)
    assert [text for part in slices for text in part.to_pylist()] == batch


@hypothesis_settings
@given(st.lists(st.integers(0, 9), min_size=1), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_group_never_splits_a_group(keys, batch_size, max_load):
    table = pa.table({"key": sorted(keys), "load": [1] * len(keys)})
    batches = rebatch_by_group(
        iter(table.to_batches(batch_size)), ["key"], "load", max_load
    )
    key_batches = [batch["key"].to_pylist() for batch in batches]
    assert sum(key_batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in key_batches) == len(set(keys))
    assert all(len(batch) - batch.count(batch[-1]) <= max_load for batch in key_batches)


def test_bloom_filter_has_no_false_negatives_and_about_one_percent_false_positives():
    members, non_members = np.split(mix64(np.arange(100_000)), 2)
    bloom = BloomFilter.of_one_shard(build_shard_bitmap(encode_entries(members)))
    assert bloom.contains(members).all()
    assert bloom.contains(non_members).mean() < 0.012
    assert bloom.contains(members, level=2).mean() < 0.012
