"""Remove every line that is a near-duplicate of an earlier line anywhere in the corpus.

Lines share single words by chance far more often than documents share shingles, so the similarity
join starts with a cheap screening phase. Lines are joined on their rarest words, carrying only a
size, a position and a bitmap. Only the candidates that pass these filters are re-read and verified
exactly.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.functions.common import evaluate_once
from voucherflow.llm.arrays import to_list_array
from voucherflow.llm.counts import (
    FrequentKeys,
    broadcast_frequent_keys,
    find_duplicate_keys,
)
from voucherflow.llm.line_sketches import LineSketches, build_line_word_sets
from voucherflow.llm.runtime import (
    document_key,
    operator,
    make_text_udf,
    unpack_row,
    pack_row,
)
from voucherflow.llm.set_filters import Jaccard
from voucherflow.llm.set_join import BLOCK_LOAD, link_sets, rarity_class
from voucherflow.llm.words import Words
from voucherflow.operators.joins import flag_bloom_matches, skew_join
from voucherflow.sources.scratch import stage

# If a word appears in more line prefixes than this, its lines are joined on two words instead. If
# a word pair also exceeds the limit, its lines skip screening and go straight to verification.
MAX_SCREENED_LINES = 2_000


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    max_screened_lines: int = MAX_SCREENED_LINES,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Remove near-duplicate lines from ``docs`` (doc_id, text) and add a ``removed_lines`` column.

    Texts are split on line feeds, and each line is treated as a set of words with ASCII letters
    lowercased. A line is removed if its Jaccard similarity to an earlier line, ordered by
    ``doc_id`` and then position, is at least ``threshold``, even if that earlier line is also
    removed. ``removed_lines`` holds zero-based line numbers. ``max_screened_lines`` and
    ``block_load`` limit memory use per task and do not affect the result.

    Lines without words are kept, and so is every row, even if its text becomes empty. A null text
    stays null, and null ids sort first. Rows with the same ``doc_id`` and ``text`` count as one
    document and get the same result. Empty input gives empty output, and an existing
    ``removed_lines`` column is overwritten. A task needs memory of up to 30 times the size of its
    longest text.
    """
    removals = _find_lines_to_remove(
        docs, Jaccard.at_least(threshold), max_screened_lines, block_load
    )
    # A shuffle hash join streams the texts, whereas a sort-merge join would sort and spill them.
    removals = removals.hint("shuffle_hash")
    joined = skew_join(
        docs.select(pack_row(), document_key()), removals, ["document"], "left"
    )
    removed = F.col("line_nos")
    kept_lines = _select_lines(
        "row.text", lambda n: F.array_except(F.sequence(F.lit(0), n - 1), removed)
    )
    return unpack_row(
        joined,
        text=F.when(removed.isNull(), F.col("row.text")).otherwise(
            F.array_join(kept_lines, "\n")
        ),
        removed_lines=F.coalesce(removed, F.array().cast("array<int>")),
    )


@operator
def _find_lines_to_remove(
    docs: DataFrame, jaccard: Jaccard, max_screened: int, block_load: int
) -> DataFrame:
    """Return (document, line_nos) for each document that has lines to remove."""
    rarities = _broadcast_word_rarities(docs)
    sketches = LineSketches(docs, rarities, jaccard)
    # Deduplicate identical word sets so that only the first occurrence enters the join.
    exact_duplicates = stage(sketches.later_copies())
    candidates = stage(sketches.meetings(exact_duplicates, max_screened))

    word_sets = stage(
        _build_word_sets(docs, stage(sketches.by_document(candidates)), rarities)
    )
    links = link_sets(
        word_sets,
        jaccard,
        count_links=False,
        block_load=block_load,
        meetings=candidates,
        connect=False,
    )
    near_duplicates = links.filter("earliest < set_id").select("set_id")
    return sketches.by_document(exact_duplicates.union(near_duplicates)).select(
        "document", "line_nos"
    )


def _broadcast_word_rarities(docs: DataFrame) -> Broadcast[FrequentKeys]:
    """Count all words and broadcast the rarity classes of the frequent ones.

    Words too rare to be broadcast default to the first class.
    """
    counts = stage(find_duplicate_keys(docs, lambda texts: Words(texts).hashes))
    return broadcast_frequent_keys(counts, rarity_class("count"))


def _build_word_sets(
    docs: DataFrame, candidates: DataFrame, rarities: Broadcast[FrequentKeys]
) -> DataFrame:
    """Re-read the candidate lines and convert them to the word sets that ``link_sets`` expects."""

    def tokenize_lines(lines: pa.Array) -> pa.Array:
        return to_list_array(*build_line_word_sets(Words(lines), rarities.value))

    texts = flag_bloom_matches(
        docs.select(document_key(), "text"), candidates, ["document"], "is_wanted"
    )
    texts = (
        texts.filter("is_wanted")
        .dropDuplicates(["document"])
        .join(candidates, "document")
    )
    selected = _select_lines("text", lambda _: F.col("line_nos"))
    lines = texts.select(
        "first_id", F.inline(F.arrays_zip("line_nos", selected)).alias("no", "line")
    )
    tokens = make_text_udf(tokenize_lines, "array<long>")("line").alias("tokens")
    word_sets = lines.select(F.expr("first_id + no AS set_id"), tokens)
    return word_sets.selectExpr(
        "set_id", "bigint(size(tokens)) AS size", "1L AS copies", "tokens"
    )


def _select_lines(text_col: str, get_line_nos: Callable[[Column], Column]) -> Column:
    """Return the lines of ``text_col`` at the indices given by ``get_line_nos(line_count)``."""

    def extract_lines(lines: Column) -> Column:
        return F.transform(get_line_nos(F.size(lines)), lambda line_no: lines[line_no])

    return evaluate_once(F.split(text_col, "\n"), extract_lines)
