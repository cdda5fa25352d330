"""Exact Jaccard similarity self-join using prefix filtering (PPJoin+, Xiao et al., 2008).

With tokens sorted from rare to common, two similar sets share a token in their short prefixes.
Joining directly on those tokens would replicate each set once per prefix token and produce a row
for every candidate pair. Instead:

1. Each prefix token is assigned a *host*: the lowest id of any set with that token in its prefix.
   Similar sets share most of these tokens, so a set is a member of few hosts, and is shuffled once
   to each.
2. The members of a skewed host are hash-partitioned into blocks, and each pair of blocks forms a
   *tile* of bounded size. Tiles are distributed across all tasks, and are shuffled in multiple
   passes if there are many.
3. Each task joins its tiles on the prefix tokens, applies the length, positional and suffix
   filters, verifies the remaining candidates, and returns one row per linked set.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.llm.runtime import operator, rebatch_by_group
from voucherflow.llm.set_filters import TILE_KEY, Jaccard, summarise_links
from voucherflow.operators.joins import skew_join
from voucherflow.sources.scratch import stage

# Target number of tokens per block. Each set counts as at least MIN_LOAD tokens.
BLOCK_LOAD = 128 * 1024
MIN_LOAD = 512
# A pass shuffles about this many copies of the skewed hosts' blocks, or MIN_PASS_LOAD tokens if
# that is more.
COPIES_PER_PASS = 3
MIN_PASS_LOAD = 32 * 1024 * 1024

# A token packs its rarity class (four classes per doubling of its count) above a 55-bit hash.
_HASH_BITS = 55
_CLASSES_PER_DOUBLING = 4

_IS_SETTLED = "settled_by IS NOT NULL"


def encode_rarity_tokens(hashes: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Combine hashes with their ``rarity_class`` into tokens that sort from rare to common."""
    return rarity | hashes & (2**_HASH_BITS - 1)


def rarity_token_column(key: str, count: str) -> Column:
    """Return the column expression equivalent of ``encode_rarity_tokens``."""
    return rarity_class(count).bitwiseOR(F.col(key).bitwiseAND(2**_HASH_BITS - 1))


def rarity_class(count: str) -> Column:
    return F.shiftleft(F.floor(F.log2(count) * _CLASSES_PER_DOUBLING), _HASH_BITS)


@operator
def link_sets(
    sets: DataFrame,
    jaccard: Jaccard,
    count_links: bool = True,
    block_load: int = BLOCK_LOAD,
    meetings: DataFrame | None = None,
    connect: bool = True,
) -> DataFrame:
    """Find similar sets among the distinct ``sets`` (set_id, size, copies, tokens).

    ``tokens`` must be sorted ascending, from rare to common. Tokens unique to one set may be
    omitted, but still count towards ``size``. ``sets`` is read several times, so should be staged.

    Returns one or more rows (set_id, root, earliest, n_links) for each set that has a match. The
    edges from ``set_id`` to ``root`` form the same connected components as the similar pairs. A set
    has a row with ``earliest < set_id`` if and only if it matches a set with a lower id.
    ``n_links`` sums to the total ``copies`` of all its matches. Every root has a row with itself as
    root, as does a settled first member (see below) that has no matches.

    Counting links is quadratic in the size of a near-duplicate cluster. If ``count_links`` is
    false, members of a skewed host that match its first (lowest-id) member are marked as *settled*
    and are not compared with each other, and ``n_links`` is omitted. Only in this mode may the
    caller supply its own host assignments as ``meetings`` (set_id, host), in which any two similar
    sets must share a host.

    If ``connect`` is also false, any match with a lower id settles a set at all of its hosts.
    ``earliest`` remains exact, but the edges to ``root`` may no longer connect a whole component.
    """
    members = (
        _assign_hosts(sets, jaccard)
        if meetings is None
        else _expand_candidates(sets, meetings, jaccard)
    )
    members = stage(members).withColumn("settled_by", F.lit(None).cast("long"))
    block_plan = stage(_plan_blocks(members, block_load))
    if not count_links and not block_plan.isEmpty():
        settled = _match_first_member(members, block_plan, sets, jaccard)
        members = stage(
            members.drop("settled_by").join(settled, ["set_id", "host"], "left")
        )
        block_plan = stage(_plan_blocks(members, block_load))
        if (
            not connect
            and not (skewed_hosts := block_plan.filter("n_open > 1")).isEmpty()
        ):
            members = stage(
                _match_earlier_sets(members, skewed_hosts, sets, jaccard, block_load)
            )
            block_plan = stage(_plan_blocks(members, block_load))

    links = _join_in_passes(members, block_plan, sets, jaccard, block_load)
    if count_links:
        return links
    # A first member may have no links in any tile, but as a root it still needs its own row.
    settled = members.filter(_IS_SETTLED).select("set_id", "settled_by", "settled_by")
    return links.drop("n_links").union(settled)


def _load() -> Column:
    return F.greatest("size", F.lit(MIN_LOAD)).alias("load")


def _prefix_tokens(jaccard: Jaccard) -> Column:
    min_overlap = F.expr(
        f"(size * {jaccard.shared} + {jaccard.of - 1}) DIV {jaccard.of}"
    )
    prefix_length = F.greatest(F.size("tokens") - min_overlap + 1, F.lit(0)).cast("int")
    return F.slice("tokens", 1, prefix_length)


def _expand_candidates(
    sets: DataFrame, meetings: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Convert caller-supplied host assignments into members that join on their entire prefix.

    Hosts with the same first member are merged, so a cluster is not compared again for each token.
    """
    first_members = meetings.groupBy("host").agg(F.min("set_id").alias("first"))
    members = (
        skew_join(meetings, first_members, ["host"])
        .selectExpr("set_id", "first AS host")
        .distinct()
    )
    positions = F.sequence(F.lit(0), F.size(_prefix_tokens(jaccard)) - 1).alias(
        "places"
    )
    return members.join(sets.select("set_id", _load(), positions), "set_id")


def _assign_hosts(sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return (set_id, host, load, places), with the prefix positions of each host's tokens."""
    postings = sets.select(
        "set_id", _load(), F.posexplode(_prefix_tokens(jaccard)).alias("place", "token")
    )
    hosts = postings.groupBy("token").agg(
        F.min("set_id").alias("host"), F.count("*").alias("n")
    )
    host_postings = skew_join(postings, hosts.filter("n > 1").drop("n"), ["token"])
    return host_postings.groupBy("set_id", "host", "load").agg(
        F.collect_list("place").alias("places")
    )


def _plan_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Return each skewed host's first member and its open (unsettled) and settled block counts."""
    block_plan = members.groupBy("host").agg(
        F.min("set_id").alias("first"),
        F.ceil(F.expr(f"sum(if({_IS_SETTLED}, 0, load))") / block_load).alias("n_open"),
        F.ceil(F.expr(f"sum(if({_IS_SETTLED}, load, 0))") / block_load).alias(
            "n_settled"
        ),
    )
    return block_plan.filter("n_open + n_settled > 1")


def _match_first_member(
    members: DataFrame, skewed_hosts: DataFrame, sets: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return (set_id, host, settled_by) for members that match their skewed host's first member."""
    first_sets = sets.selectExpr(
        "set_id AS first", "size AS first_size", "tokens AS first_tokens"
    )
    first_sets = stage(
        skewed_hosts.join(first_sets, "first").select("host", *first_sets.columns)
    )
    candidates = skew_join(
        skew_join(members, skewed_hosts, ["host"], "left_semi"), sets, ["set_id"]
    )
    overlap = F.size(F.array_intersect("tokens", "first_tokens")).cast("long")
    is_similar = (
        overlap * (jaccard.shared + jaccard.of)
        >= F.expr("size + first_size") * jaccard.shared
    )
    matches = skew_join(candidates, first_sets, ["host"]).filter(
        is_similar | F.expr("set_id = first")
    )
    return matches.selectExpr("set_id", "host", "first AS settled_by")


def _match_earlier_sets(
    members: DataFrame,
    skewed_hosts: DataFrame,
    sets: DataFrame,
    jaccard: Jaccard,
    block_load: int,
) -> DataFrame:
    """Mark members as settled if they match a lower-id set at another host or in their own block.

    This replicates no sets across tiles, and leaves few members of a near-duplicate cluster open.
    """
    block = F.expr("pmod(xxhash64(set_id), n_open + n_settled)")
    diagonal_tile_cols = [
        block.alias(name) for name in ("block", "low_block", "high_block")
    ]
    tile_members = skew_join(members, skewed_hosts, ["host"]).select(
        "set_id", "places", "host", *diagonal_tile_cols
    )
    matches = _join_tiles(tile_members, sets, jaccard, block_load).select(
        "set_id", "earliest"
    )
    matches = matches.union(members.select("set_id", "settled_by")).filter(
        "earliest < set_id"
    )
    earliest_matches = matches.groupBy("set_id").agg(
        F.min("earliest").alias("earliest")
    )
    members = members.join(earliest_matches, "set_id", "left")
    return members.withColumn("settled_by", F.coalesce("settled_by", "earliest")).drop(
        "earliest"
    )


def _assign_tiles(members: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Assign each member to a block and replicate it to every tile that includes that block.

    A host's open blocks are numbered first, and no tile is created for two settled blocks. A host
    that is not skewed has a single open block, even if its members were settled elsewhere.
    """
    members_with_plan = skew_join(members, block_plan, ["host"], "left").fillna(
        {"n_open": 1, "n_settled": 0}
    )
    set_hash = "xxhash64(set_id)"
    in_settled_block = f"{_IS_SETTLED} AND n_settled > 0"
    return (
        members_with_plan.filter("n_open > 0")
        .selectExpr(
            "*",
            f"if({in_settled_block}, n_open + pmod({set_hash}, n_settled), pmod({set_hash}, n_open)) AS block",
            f"explode(sequence(0L, n_open + if({in_settled_block}, 0, n_settled) - 1)) AS other",
        )
        .selectExpr(
            "set_id",
            "places",
            "block",
            "host",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )


def _join_in_passes(
    members: DataFrame,
    block_plan: DataFrame,
    sets: DataFrame,
    jaccard: Jaccard,
    block_load: int,
) -> DataFrame:
    """Join all tiles, in multiple passes if needed to limit shuffle data on disk.

    The total number of tiles is quadratic in a host's size, but the number in each pass is not.
    """
    n_blocks, n_copies = block_plan.selectExpr(
        "zeroifnull(sum(n_open + n_settled))",
        "zeroifnull(sum(n_open * (n_open + 2 * n_settled)))",
    ).first()
    n_passes = (
        n_copies // max(COPIES_PER_PASS * n_blocks, MIN_PASS_LOAD // block_load, 1) + 1
    )
    tile_members = _assign_tiles(members, block_plan)
    if n_passes == 1:
        return _join_tiles(tile_members, sets, jaccard, block_load)

    def run_pass(pass_index: int) -> DataFrame:
        pass_members = tile_members.filter(
            F.pmod(F.xxhash64(*TILE_KEY), F.lit(n_passes)) == pass_index
        )
        by_edge = _join_tiles(pass_members, sets, jaccard, block_load).groupBy(
            "set_id", "root"
        )
        aggregates = F.min("earliest").alias("earliest"), F.sum("n_links").alias(
            "n_links"
        )
        # Staging frees this pass's shuffle files before the next pass writes its own.
        return stage(by_edge.agg(*aggregates))

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _join_tiles(
    seated: DataFrame, sets: DataFrame, jaccard: Jaccard, block_load: int
) -> DataFrame:
    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, TILE_KEY, "size", block_load):
            yield summarise_links(batch, jaccard)

    tiles = skew_join(seated, sets, ["set_id"])
    tiles = tiles.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "set_id")
    return tiles.mapInArrow(
        join_partition, "set_id long, root long, earliest long, n_links long"
    )
