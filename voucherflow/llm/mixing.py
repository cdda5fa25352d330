"""Mix sources to target weights by systematic sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.llm.runtime import document_key, operator, unpack_row, pack_row
from voucherflow.llm.words import WORD
from voucherflow.operators.joins import skew_join
from voucherflow.operators.ordering import number_rows
from voucherflow.sources.scratch import stage

# Expected copies are summed as decimals so rounding errors can't count an integer boundary twice.
_COPIES_TYPE = "decimal(17, 12)"

type Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD))).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` (doc_id, text, source) using the copy counts from ``plan_mix``.

    Sizes are word counts. Copies of a row are identical in every column. Memory use per text is a
    small multiple of its size, regardless of length.
    """
    size = word_count("text").alias("size")
    sized = docs.select(pack_row(), document_key().alias("doc_id"), "source", size)
    plan = plan_mix(sized, weights, budget, max_repeats, seed)
    return plan.select(F.inline(F.array_repeat("row", "copies")))


@operator
def plan_mix(
    sized: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows (doc_id, source, size).

    Each document's expected number of copies is ``target / source_size``. These are summed
    cumulatively within each source and shifted by one random offset per source, and a document is
    sampled once for each integer that its interval crosses. Documents are ordered by size, so a
    source's sampled size differs from its target by no more than its largest document. The result
    is deterministic for a given seed.

    Rows with a null or zero size are never sampled. A null source is treated as a separate source.
    Duplicate rows and rows with null ids are treated as ordinary documents; ties in size are broken
    by id. Empty input returns no rows, and existing columns with the three output names are
    overwritten.
    """
    row_id = F.monotonically_increasing_id().alias("row_id")
    size = F.zeroifnull("size").cast("long").alias("size")
    rows = stage(sized.select(pack_row(), row_id, "doc_id", "source", size))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, budget, max_repeats)

    # Expected copies are constant within a source, so the running sum is a multiple of the rank.
    ranked = number_rows(
        rows.drop("row"), ["source"], [F.desc("size"), "doc_id", "row_id"], "rank"
    )
    null_safe_key = {"source": F.struct("source")}
    ranked = skew_join(
        ranked.withColumns(null_safe_key),
        targets.withColumns(null_safe_key),
        ["source"],
    )
    sampling_rate = F.try_divide("target", "source_size").cast(_COPIES_TYPE)
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    rank = F.col("rank").cast("decimal(18, 0)")
    n_samples = F.floor(rank * sampling_rate + offset) - F.floor(
        (rank - 1) * sampling_rate + offset
    )
    copies = (
        F.when(F.col("size") > 0, n_samples).otherwise(0).cast("int").alias("copies")
    )

    plan = ranked.select("row_id", "source_size", "target", copies)
    return unpack_row(rows.join(plan, "row_id"), "source_size", "target", "copies")


@operator
def source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate ``budget`` times the total size across rows (source, source_size) as ``target``.

    ``weights`` maps sources to weights, with missing sources defaulting to 0. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed by weight.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or budget < 0 or max_repeats < 1:
        raise ValueError(
            "weights and budget must not be negative, and max_repeats be at least 1"
        )
    weighted = stage(_with_weights(stage(sources), weights))
    weight = F.col("weight")
    cap = (F.col("source_size") * max_repeats).cast("double")
    total_target = budget * (weighted.select(F.sum("source_size")).first()[0] or 0)

    # Water-filling: raise the size per unit of weight until no further source reaches its cap.
    size_per_weight, n_uncapped = 0.0, None
    while True:
        is_uncapped = weight * size_per_weight < cap
        prev_n_uncapped = n_uncapped
        n_uncapped, uncapped_weight, capped_size = weighted.select(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when(~is_uncapped, cap)),
        ).first()
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight, (total_target - (capped_size or 0)) / uncapped_weight
        )
    target = F.least(weight * size_per_weight, cap).alias("target")
    return weighted.select("source", "source_size", target)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            weight_lookup, "name string, weight double"
        )
        return sources.join(weight_lookup, F.expr("source <=> name"), "left").fillna(
            0.0, "weight"
        )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    ranked = number_rows(sources, [], [F.asc_nulls_last("source")], "place")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )
