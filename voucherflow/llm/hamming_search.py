"""Exact k-nearest-neighbour search on binary codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into ``m`` segments and indexed by each one. Two codes that differ in fewer than
``m * (r + 1)`` bits differ in at most ``r`` bits of some segment, so probing every segment value
within radius ``r`` of the query's finds all such codes. The radius is increased until this range
covers the distance to the query's ``k``-th neighbour.
"""

import math
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.llm.runtime import operator
from voucherflow.operators.joins import skew_join, repartition_evenly
from voucherflow.operators.ordering import top_n_per_group
from voucherflow.sources.scratch import stage

WORD_BITS = 64
# Limits on the target segment width, which is log2(n_codes) to give about one code per bucket.
SEGMENT_BITS = (8, 32)


class _Segment(NamedTuple):
    """A range of ``width`` bits within one word of a code, starting at bit ``shift``."""

    word: int
    shift: int
    width: int

    def of(self, code_col: str) -> Column:
        shifted = F.shiftrightunsigned(F.col(code_col)[self.word], self.shift)
        return shifted.bitwiseAND(2**self.width - 1)


def sign_code(vector: Column | str, n_bits: int) -> Column:
    """Encode a vector's signs as an array of 64-bit words, with a 1 for each positive element.

    Null, NaN and missing elements are encoded as 0. Returns null for a null or empty vector.
    """

    def encode_bit(element: Column, position: Column) -> Column:
        is_set = F.zeroifnull(((element > 0) & ~F.isnan(element)).cast("long"))
        return F.call_function("shiftleft", is_set, position)

    def encode_word(offset: int) -> Column:
        bits = F.transform(
            F.slice(vector, offset + 1, min(WORD_BITS, n_bits - offset)), encode_bit
        )
        return F.aggregate(
            bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.when(
        F.size(vector) > 0, F.array(*map(encode_word, range(0, n_bits, WORD_BITS)))
    )


@operator
def nearest_codes(
    items: DataFrame, queries: DataFrame, n_bits: int, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest ``items`` (id, code) for each row of ``queries`` (id, code).

    Returns (query_id, rank, neighbor_id, distance), ranked by Hamming distance and then by id. A
    query that is also an item matches itself. If there are fewer than ``k`` items, all of them are
    returned. Rows with a null id or an incomplete code are dropped, and duplicate rows count once.
    The result is empty if either input is empty.

    Each distinct query code is searched once. Each distinct item code is indexed with only its
    ``k`` lowest ids, since higher ids always lose the tie-break. Neither input is collected to the
    driver, and the join only emits candidates within a query's current ``k``-th distance.
    """
    if k < 1 or n_bits < 1:
        raise ValueError("k and n_bits must be at least 1")
    items = stage(
        top_n_per_group(
            _filter_complete_codes(items, n_bits), ["code"], ["id"], k, "copy"
        )
    )
    queries = stage(_filter_complete_codes(queries, n_bits).toDF("query_id", "query"))
    segments = _plan_segments(n_bits, items.count())
    index = _explode_segments(
        items.selectExpr("id AS neighbor_id", "code"), "code", segments
    )

    active_queries = queries.select("query", F.lit(n_bits).alias("bound")).distinct()
    partial_results, final_results = None, []
    for radius in count():
        candidates = _candidates(active_queries, index.drop("width"), segments, radius)
        if partial_results is not None:
            candidates = candidates.unionByName(partial_results.drop("rank", "bound"))
        top_k = top_n_per_group(
            candidates, ["query"], ["distance", "neighbor_id"], k, "rank"
        )
        kth_distance = F.max(F.when(F.col("rank") == k, F.col("distance"))).over(
            Window.partitionBy("query")
        )
        # Left join so that queries with no candidates yet keep a row with a null neighbour.
        top_k = active_queries.select("query").join(top_k, "query", "left")
        top_k = stage(
            top_k.withColumn("bound", F.coalesce(kth_distance, F.lit(n_bits)))
        )

        is_final = F.col("bound") < len(segments) * (radius + 1)
        final_results.append(top_k.filter(is_final).dropna())
        if top_k.filter(~is_final).isEmpty():
            break
        partial_results = top_k.filter(~is_final).dropna()
        active_queries = (
            top_k.filter(~is_final).filter("nvl(rank, 1) = 1").select("query", "bound")
        )
    neighbors = skew_join(
        queries, reduce(DataFrame.unionByName, final_results), ["query"]
    )
    return neighbors.select("query_id", "rank", "neighbor_id", "distance")


def _filter_complete_codes(df: DataFrame, n_bits: int) -> DataFrame:
    """Return the distinct (id, code) rows with a non-null id and a complete code.

    The input is staged first, since the filter would otherwise recompute the codes.
    """
    is_complete = (F.size("code") == math.ceil(n_bits / WORD_BITS)) & F.forall(
        "code", F.isnotnull
    )
    return (
        stage(df.select("id", "code"))
        .filter(is_complete & F.isnotnull("id"))
        .distinct()
    )


def _plan_segments(n_bits: int, n_codes: int) -> list[_Segment]:
    min_width, max_width = SEGMENT_BITS
    width = min(max(math.log2(n_codes + 1), min_width), max_width)
    segments = []
    for word, offset in enumerate(range(0, n_bits, WORD_BITS)):
        word_bits = min(WORD_BITS, n_bits - offset)
        n_parts = math.ceil(word_bits / width)
        boundaries = [part * word_bits // n_parts for part in range(n_parts + 1)]
        segments += [
            _Segment(word, start, end - start) for start, end in pairwise(boundaries)
        ]
    return segments


def _explode_segments(
    df: DataFrame, code_col: str, segments: list[_Segment]
) -> DataFrame:
    """Explode each row into one row per segment, adding the segment's index, width and value."""
    structs = [
        F.struct(F.lit(i), F.lit(s.width), s.of(code_col))
        for i, s in enumerate(segments)
    ]
    return df.select(
        "*", F.inline(F.array(*structs)).alias("segment", "width", "value")
    )


def _candidates(
    active_queries: DataFrame, index: DataFrame, segments: list[_Segment], radius: int
) -> DataFrame:
    """Return (query, neighbor_id, distance) for the codes first matched at this radius."""
    probes = _explode_segments(active_queries, "query", segments).filter(
        F.col("width") >= radius
    )
    probes = repartition_evenly(probes, "query").withColumn("bit", F.lit(-1))
    # Flip bits in ascending order, leaving room for the remaining flips, to get each mask once.
    for n_flips in range(radius, 0, -1):
        probes = probes.withColumn(
            "bit", F.expr(f"explode(sequence(bit + 1, width - {n_flips}))")
        )
        probes = probes.withColumn("value", F.expr("value ^ shiftleft(1L, bit)"))

    segment_distances = [
        F.bit_count(s.of("query").bitwiseXOR(s.of("code"))) for s in segments
    ]
    distance = sum(segment_distances)
    # To avoid duplicates, match a code only on its nearest segment, breaking ties by lowest index.
    probe_order = [bits * len(segments) + i for i, bits in enumerate(segment_distances)]
    is_first_match = reduce(F.least, probe_order) == radius * len(segments) + F.col(
        "segment"
    )
    # Force a sort-merge join: Spark's size estimate ignores explode, so it would broadcast probes.
    joined = skew_join(
        probes.drop("bit", "width").hint("merge"), index, ["segment", "value"]
    )
    verified = joined.filter((distance <= F.col("bound")) & is_first_match)
    return verified.select("query", "neighbor_id", distance.alias("distance"))
