"""Detect benchmark passages in a corpus with a prefix-filtered containment join.

Each item is split into *probes*: every run of ``window`` words, or the whole item. A probe is a set
of shingles, and a document contains it if a passage of the same length has enough of them.

1. A single corpus scan keeps only excerpts around shingles that pass the benchmark's Bloom filter.
2. Each probe's shingles are ranked by corpus frequency. A passage with ``needed`` of a probe's ``n``
   shingles must include one of the ``n - needed + 1`` rarest, so only that prefix is joined.
3. Most candidate pairs are pruned by document length and by the number of benchmark shingles near
   the position.
4. The remaining candidates are verified against the words of each probe-length passage, so hash
   collisions cannot cause a false match.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from voucherflow.llm.arrays import run_start_mask, to_list_array, to_struct_array
from voucherflow.llm.runtime import (
    document_key,
    operator,
    make_text_udf,
    slice_texts,
    unpack_row,
    pack_row,
)
from voucherflow.llm.words import Words
from voucherflow.operators.joins import flag_key_exists, anti_join, skew_join
from voucherflow.sources.scratch import stage

# A word is a run of ASCII letters, digits and non-ASCII characters, after lowercasing A-Z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(
    b for b in range(128) if chr(b) not in string.digits + string.ascii_lowercase
)
# The same separators as a regex character class, for text that has not been lowercased.
_SEPARATING = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Maximum size of the broadcast Bloom filter of benchmark shingles, in 64-bit words. Above roughly
# ten million shingles it produces more false positives, which the join then drops.
MAX_FILTER_WORDS = 2**22
_FILTER_BITS = (40, 46, 52)

# An excerpt covers at most this many hit positions, so its size is independent of document length.
POSITIONS_PER_EXCERPT = 64

_HITS = pa.list_(pa.struct({"place": pa.int64(), "n_near": pa.int64()}))
_EXCERPT = pa.schema(
    {"width": pa.int32(), "first": pa.int64(), "excerpt": pa.string(), "hits": _HITS}
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item against a document.

    Attributes:
        window: Number of consecutive item words per probe. A shorter item is a single probe.
            If None, every item is a single probe.
        shingle: Number of words per shingle. A shorter probe is a single shingle.
        min_percent: Minimum percentage of a probe's distinct shingles that a passage must contain.
        verbatim: Whether the passage must also match the probe word for word.
    """

    window: int | None = 10
    shingle: int = 5
    min_percent: int = 100
    verbatim: bool = True

    def __post_init__(self) -> None:
        if self.shingle < 1 or self.window is not None and self.window < 1:
            raise ValueError("window and shingle must be at least 1")
        if not 1 <= self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")


@operator
def find_contamination(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find matches of ``items`` (item_id, text) in each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, ``spans`` and ``item_ids``. Spans are the maximal runs of matched
    words, as zero-based (start, end) offsets with an exclusive end. Both lists are sorted in
    ascending order and are empty for a clean document.

    Null or empty text has no words and matches nothing. Duplicate documents each get a row, and
    null ids are kept. Duplicate items count once, and an item with a null id contributes spans but
    is not listed. Shingle frequency ties are broken by text, which does not affect the result.
    Other columns are ignored. If ``items`` is empty, all documents are clean; if ``docs`` is empty,
    no rows are returned. Each task needs about 30 times the size of its longest text in memory.
    """
    scanned, matches, probes = _find_matches(docs, items, matching)
    matched_items = skew_join(
        matches.select("document", "probe").distinct(), probes, ["probe"]
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    contamination = _merge_spans(matches).join(
        matched_items.groupBy("document").agg(item_ids), "document"
    )
    return skew_join(
        scanned.where("excerpt IS NULL"), contamination, ["document"], "left"
    ).select(
        "document.doc_id",
        "n_words",
        *[F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")],
    )


@operator
def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, preserving all columns."""
    _, matches, _ = _find_matches(docs, items, matching)
    return unpack_row(
        anti_join(docs.select(pack_row(), document_key()), matches, ["document"])
    )


@operator
def cut_contamination(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` from each row's text.

    Each span is removed with its trailing separators, and all other characters are preserved. Words
    that become adjacent after a removal are not rescanned. Null text stays null, and fully
    contaminated text becomes empty. Other columns are kept, and ``n_cut_words`` is added or replaced.
    """
    _, matches, _ = _find_matches(docs, items, matching)
    keyed_docs = docs.select(pack_row(), document_key())
    # Tokenize only contaminated texts. Element 1 of `pieces` is the text before the first word.
    text = F.when(F.isnotnull("spans"), F.col("row.text"))
    leading_separators = F.regexp_extract(text, f"^[{_SEPARATING}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATING}]+[{_SEPARATING}]*"), 0)
    clean_text_expr = """array_join(flatten(zip_with(
        array_prepend(spans.end, -1L), array_append(spans.start, size(pieces) - 1L),
        (first, beyond) -> slice(pieces, int(first + 2), int(beyond - first)))), '')"""
    docs_with_spans = skew_join(
        keyed_docs, stage(_merge_spans(matches)), ["document"], "left"
    )
    return unpack_row(
        docs_with_spans.withColumn(
            "pieces", F.array_prepend(words, leading_separators)
        ),
        text=F.expr(f"if(spans IS NULL, row.text, {clean_text_expr})"),
        n_cut_words=F.expr(
            "coalesce(aggregate(spans, 0L, (n, at) -> n + at.end - at.start), 0)"
        ),
    )


@operator
def leaked_items(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Aggregate ``find_contamination`` matches by item, to show which remain valid for evaluation.

    Returns one row per distinct item_id, including null: n_probes (distinct probes, 0 for an item
    with no words), n_leaked (probes found in the corpus), n_documents (matching documents) and
    first_doc_id (their lowest id). Rows with the same doc_id and text count as one document.
    """
    _, matches, probes = _find_matches(docs, items, matching)
    leak_flags = flag_key_exists(
        probes, matches.select("probe").distinct(), "is_leaked"
    ).drop("probe")
    matched_docs = (
        skew_join(matches, probes, ["probe"]).select("item_id", "document").distinct()
    )
    combined = leak_flags.unionByName(matched_docs, allowMissingColumns=True)
    return (
        combined.unionByName(items.select("item_id"), allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            F.count("is_leaked").alias("n_probes"),
            F.count_if("is_leaked").alias("n_leaked"),
            F.count("document").alias("n_documents"),
            F.min("document.doc_id").alias("first_doc_id"),
        )
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the corpus scan, verified matches (document, probe, start, end) and (item_id, probe)."""
    probes = stage(_build_probes(items, matching.window))
    shingle_sets = stage(_build_shingle_sets(probes, matching))
    context_sizes = dict(
        shingle_sets.groupBy("width").agg(F.max(F.expr("length - width"))).collect()
    )
    scanned = stage(
        _scan_corpus(docs, _build_shingle_filter(shingle_sets), context_sizes)
    )
    postings = _build_postings(scanned, max(context_sizes.values(), default=0))
    candidates = skew_join(
        postings, stage(_select_prefix_shingles(shingle_sets, postings)), ["shingle"]
    )
    length_filter = "n_words - width + 1 >= needed"
    positional_filter = "least(size(members) - rank, n_near) >= needed"
    verified = _verify_candidates(
        candidates.where(f"{length_filter} AND {positional_filter}"), matching
    )
    return scanned, stage(verified), probes


def _split_words(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def _shingles_expr(words: str) -> str:
    starts_expr = f"sequence(1, size({words}) - width + 1)"
    return f"transform({starts_expr}, first -> array_join(slice({words}, first, width), ' '))"


def _build_probes(items: DataFrame, window: int | None) -> DataFrame:
    length_expr = "size(words)" if window is None else f"least(size(words), {window})"
    return (
        items.select("item_id", _split_words(F.col("text")).alias("words"))
        .where("size(words) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, size(words) - {length_expr} + 1)) AS first"
        )
        .selectExpr(
            "item_id", f"array_join(slice(words, first, {length_expr}), ' ') AS probe"
        )
        .distinct()
    )


def _build_shingle_sets(probes: DataFrame, matching: MatchConfig) -> DataFrame:
    """Deduplicate probes across items and build the shingle set of each."""
    return (
        probes.select("probe")
        .distinct()
        .selectExpr("probe", "split(probe, ' ') AS words")
        .withColumn("length", F.size("words"))
        .withColumn("width", F.least("length", F.lit(matching.shingle)))
        .selectExpr(
            "probe",
            "length",
            "width",
            f"array_distinct({_shingles_expr('words')}) AS members",
        )
        .withColumn(
            "needed", F.expr(f"(size(members) * {matching.min_percent}L + 99) div 100")
        )
    )


def _build_shingle_filter(shingle_sets: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each probe shingle sets a few bits of one 64-bit word."""
    shingles = stage(
        shingle_sets.select(F.explode("members").alias("shingle")).distinct()
    )
    n_blocks = min(MAX_FILTER_WORDS, 4 << shingles.count().bit_length())

    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = Words(texts, separators=SEPARATORS)
        return pa.array(words.shingles(np.diff(words.bounds).max())[0])

    mask_expr = " | ".join(
        f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in _FILTER_BITS
    )
    nonzero_blocks = (
        shingles.select(make_text_udf(hash_shingles, "long")("shingle").alias("hash"))
        .groupBy(F.expr(f"hash & {n_blocks - 1}").alias("word"))
        .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    bits = np.zeros(n_blocks, np.int64)
    bits[nonzero_blocks["word"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bits


def _scan_corpus(
    docs: DataFrame, shingle_filter: np.ndarray, context_sizes: Mapping[int, int]
) -> DataFrame:
    """Return one row per document with its n_words, plus one row per excerpt.

    ``context_sizes`` maps each shingle width to the maximum number of additional words in a probe.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(shingle_filter)
    keyed_docs = docs.select(document_key(), "text")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_keys = batch["document"]
            for texts in slice_texts(batch["text"]):
                words = Words(texts, separators=SEPARATORS)
                doc_cols = {
                    "document": doc_keys[: len(texts)],
                    "n_words": np.diff(words.bounds),
                }
                doc_keys = doc_keys[len(texts) :]
                null_excerpt_cols = {
                    field.name: pa.nulls(len(texts), field.type) for field in _EXCERPT
                }
                yield pa.record_batch(doc_cols | null_excerpt_cols)
                for width, context_size in context_sizes.items():
                    doc_indices, excerpts = _extract_excerpts(
                        words, broadcast_filter.value, width, context_size
                    )
                    yield pa.record_batch(
                        {name: doc_cols[name].take(doc_indices) for name in doc_cols}
                        | excerpts
                    )

    doc_schema = keyed_docs.selectExpr("document", "bigint(NULL) AS n_words").schema
    return keyed_docs.mapInArrow(
        scan_partition, StructType([*doc_schema, *from_arrow_schema(_EXCERPT)])
    )


def _extract_excerpts(
    words: Words, bits: np.ndarray, width: int, context_size: int
) -> tuple[np.ndarray, dict]:
    """Return the source document index of each excerpt, and the excerpt columns.

    ``first`` is the position of the excerpt's first word. A hit is a shingle that passes the Bloom
    filter, and n_near counts the hits within ``context_size`` positions of it.
    """
    hashes, offsets = words.shingles(width)
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in _FILTER_BITS]
    )
    hits = np.flatnonzero(bits[hashes & len(bits) - 1] & masks == masks)
    doc_indices = np.searchsorted(offsets, hits, "right") - 1
    n_words = np.diff(words.bounds)
    hits = hits[n_words[doc_indices] >= width]
    doc_indices = doc_indices[n_words[doc_indices] >= width]
    positions = hits - offsets[doc_indices]
    n_near = np.searchsorted(
        hits, np.minimum(hits + context_size + 1, offsets[doc_indices + 1])
    )
    n_near -= np.searchsorted(
        hits, np.maximum(hits - context_size, offsets[doc_indices])
    )

    hit_offsets = np.append(
        np.flatnonzero(run_start_mask(doc_indices, positions // POSITIONS_PER_EXCERPT)),
        len(hits),
    )
    doc_indices = doc_indices[hit_offsets[:-1]]
    first_positions = np.maximum(positions[hit_offsets[:-1]] - context_size, 0)
    last_positions = (
        np.minimum(
            positions[hit_offsets[1:] - 1] + width + context_size, n_words[doc_indices]
        )
        - 1
    )
    byte_ranges = zip(
        words.starts[words.bounds[doc_indices] + first_positions],
        words.ends[words.bounds[doc_indices] + last_positions],
    )
    return doc_indices, {
        "width": np.full(len(doc_indices), width, np.int32),
        "first": first_positions,
        "excerpt": pa.array(
            [words.data[start:end] for start, end in byte_ranges], pa.string()
        ),
        "hits": to_list_array(
            to_struct_array(place=positions, n_near=n_near), hit_offsets
        ),
    }


def _build_postings(scanned: DataFrame, context_size: int) -> DataFrame:
    """Return one row per hit with its shingle and context words (``around``, from ``origin``)."""
    return (
        scanned.where("excerpt IS NOT NULL")
        .withColumn("words", F.regexp_extract_all("excerpt", F.lit(WORD), 0))
        .select("document", "n_words", "width", "first", "words", F.inline("hits"))
        .withColumn("origin", F.expr(f"greatest(place - {context_size}, first)"))
        .selectExpr(
            "document",
            "n_words",
            "place",
            "n_near",
            "origin",
            "array_join(slice(words, int(place - first + 1), width), ' ') AS shingle",
            f"slice(words, int(origin - first + 1), 2 * {context_size} + width) AS around",
        )
    )


def _select_prefix_shingles(shingle_sets: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each probe's rarest shingles with zero-based ranks, omitting those not in the corpus."""
    probe_shingles = shingle_sets.selectExpr(
        "probe", "size(members) - needed AS slack", "explode(members) shingle"
    )
    frequency_window = Window.partitionBy("probe").orderBy(
        F.asc_nulls_first("count"), "shingle"
    )
    return (
        skew_join(
            probe_shingles, postings.groupBy("shingle").count(), ["shingle"], "left"
        )
        .withColumn("rank", F.row_number().over(frequency_window) - 1)
        .where("rank <= slack AND count > 0")
        .select("probe", "shingle", "rank")
        .join(shingle_sets, "probe")
    )


def _verify_candidates(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the probe-length passages around each candidate's shingle that contain the probe."""
    min_start = "greatest(place + width - length, 0)"
    max_start = "greatest(n_words - length, 0)"
    starts_expr = f"sequence({min_start}, least(place, {max_start}))"
    verified = (
        candidates.selectExpr("*", f"explode({starts_expr}) AS start")
        .withColumn("stretch", F.expr("slice(around, int(start - origin + 1), length)"))
        .where(f"size(array_intersect(members, {_shingles_expr('stretch')})) >= needed")
    )
    if matching.verbatim:
        verified = verified.where("array_join(stretch, ' ') = probe")
    matches = verified.selectExpr(
        "document", "probe", "start", "start + size(stretch) AS end"
    )
    return matches.distinct()


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans."""
    doc_window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("document", "start", "end")
        .distinct()
        .withColumn("opens_span", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("opens_span").over(doc_window))
        .groupBy("document", "span_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
