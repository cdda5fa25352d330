"""Group near-duplicate documents by the exact Jaccard similarity of their word n-gram sets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    set_digests,
    unique_per_segment,
    to_list_array,
    to_struct_array,
)
from voucherflow.llm.bloom import broadcast_prefilter
from voucherflow.llm.counts import find_duplicate_keys
from voucherflow.llm.link_groups import merge_link_components
from voucherflow.llm.runtime import (
    document_key,
    operator,
    make_text_udf,
    unpack_row,
    pack_row,
)
from voucherflow.llm.set_filters import Jaccard
from voucherflow.llm.set_join import BLOCK_LOAD, link_sets, rarity_token_column
from voucherflow.llm.words import Words
from voucherflow.operators.joins import skew_join
from voucherflow.sources.scratch import stage

MAX_FILTER_BYTES = 128 * 1024 * 1024


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_load: int = BLOCK_LOAD,
    count_links: bool = True,
) -> DataFrame:
    """Link ``docs`` (doc_id, text) whose shingles have Jaccard similarity at least ``threshold``.

    A document's shingles are its distinct n-grams of ``width`` words, ignoring ASCII case. A
    shorter text is a single shingle, and a text without words has no shingles and no links.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in
    its connected component) and ``n_links`` (the number of other rows it is similar to). Duplicate
    rows are linked like any other copies, and null ids take part but never identify a component.
    Empty input returns no rows. A task needs memory of up to thirty times its longest text.

    Counting links takes quadratic time in the size of a near-duplicate cluster. With
    ``count_links=False``, ``n_links`` is omitted and the same components are found with far fewer
    comparisons.
    """
    groups = _assign_duplicate_groups(
        docs, width, Jaccard.at_least(threshold), count_links, block_load
    )
    count_cols = ["n_links"] if count_links else []
    return groups.select("document.doc_id", "n_shingles", "component_id", *count_cols)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Texts without words belong to no group and are kept. Rows with the same ``doc_id`` and ``text``
    count as one document, and an arbitrary one of them is kept. Null ids sort first.
    """
    groups = _assign_duplicate_groups(
        docs, width, Jaccard.at_least(threshold), False, block_load
    )
    canonical_docs = (
        groups.filter("document = first_document").select("document").distinct()
    )
    rows = docs.select(pack_row(), document_key()).dropDuplicates(["document"])
    return unpack_row(rows.join(canonical_docs, "document"))


@operator
def _assign_duplicate_groups(
    docs: DataFrame, width: int, jaccard: Jaccard, count_links: bool, block_load: int
) -> DataFrame:
    """Return (document, n_shingles, component_id, first_document, n_links) for each input row."""
    if width < 1:
        raise ValueError("width must be at least 1")
    shared_shingles = stage(
        find_duplicate_keys(docs, lambda texts: _shingle_sets(texts, width)[0])
    )
    shingled_docs = stage(_shingle_documents(docs, shared_shingles, width, jaccard))
    distinct_sets = stage(_group_identical_sets(shingled_docs))
    links = link_sets(
        stage(_sort_shingles_by_frequency(distinct_sets, shared_shingles)),
        jaccard,
        count_links,
        block_load,
    )

    if count_links:
        n_links = F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)
    else:
        n_links = F.lit(None).cast("long")
        links = links.withColumn("n_links", n_links)
    distinct_sets = _with_components(distinct_sets.drop("shingles"), links)
    return skew_join(
        shingled_docs.drop("shingles"), distinct_sets, ["digest"], "left"
    ).select(
        "document",
        "n_shingles",
        F.coalesce("component_id", "document.doc_id").alias("component_id"),
        F.coalesce("first_document", "document").alias("first_document"),
        n_links.alias("n_links"),
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return unique_per_segment(*Words(texts).shingles(width))


def _shingle_documents(
    docs: DataFrame, shared_shingles: DataFrame, width: int, jaccard: Jaccard
) -> DataFrame:
    """Compute each text's shingle count, digest and, for candidates, possibly shared shingles.

    Shingles that occur only once are the rarest. Most texts have enough of them to fill their
    prefix, so they cannot match anything and their shingles are pruned here.
    """
    prefilter = broadcast_prefilter(shared_shingles, MAX_FILTER_BYTES)

    def compute_features(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, width)
        sizes = np.diff(offsets)
        keep_mask = prefilter.value.contains(shingles)
        n_maybe_shared = segment_sums(keep_mask, offsets)
        is_candidate = (sizes > 0) & (n_maybe_shared >= jaccard.least_overlap(sizes))
        keep_mask &= np.repeat(is_candidate, sizes)
        high, low = set_digests(shingles, offsets)
        return to_struct_array(
            n_shingles=sizes,
            digest=to_struct_array(high=high, low=low),
            is_candidate=is_candidate,
            shingles=to_list_array(
                shingles[keep_mask], lengths_to_offsets(n_maybe_shared * is_candidate)
            ),
        )

    fields = (
        "n_shingles long, digest struct<high: long, low: long>, is_candidate boolean"
    )
    features = make_text_udf(compute_features, f"{fields}, shingles array<long>")(
        "text"
    )
    return docs.select(document_key(), features.alias("measured")).select(
        "document", "measured.*"
    )


def _group_identical_sets(shingled_docs: DataFrame) -> DataFrame:
    """Deduplicate candidates by digest so each distinct shingle set is joined only once."""
    grouped = shingled_docs.filter("is_candidate").groupBy("digest")
    return grouped.agg(
        F.min("document").alias("document"),
        F.min("document.doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("n_shingles").alias("size"),
        F.first("shingles").alias("shingles"),
    ).withColumn("set_id", F.monotonically_increasing_id())


def _sort_shingles_by_frequency(
    distinct_sets: DataFrame, shared_shingles: DataFrame
) -> DataFrame:
    """Sort each set's shared shingles by document frequency."""
    shingles = distinct_sets.select("set_id", F.explode("shingles").alias("key"))
    tokens = F.sort_array(F.collect_list(rarity_token_column("key", "count"))).alias(
        "tokens"
    )
    # A set's shingles are spread over all tasks, so map-side aggregation would not help.
    with_counts = skew_join(shingles, shared_shingles, ["key"]).repartition("set_id")
    sorted_tokens = with_counts.groupBy("set_id").agg(tokens)
    return sorted_tokens.join(
        distinct_sets.select("set_id", "size", "copies"), "set_id"
    )


def _with_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each set's lowest id and first document with those of its connected component."""
    distinct_sets = distinct_sets.join(merge_link_components(links), "set_id", "left")
    distinct_sets = stage(
        distinct_sets.withColumn("component", F.coalesce("component", "set_id"))
    )
    component_labels = distinct_sets.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min("document").alias("first_document")
    )
    return skew_join(
        distinct_sets.drop("document", "doc_id"), component_labels, ["component"]
    )
