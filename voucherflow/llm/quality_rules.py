"""Heuristic quality filters with calibrated cutoffs (Learn then Test, Angelopoulos, 2021).

Each rule has a few predefined cutoffs. A configuration selects one cutoff per rule or disables the
rule. Its null hypothesis is that it rejects more than ``max_false_rejection`` of a stratum's good
documents. Each hypothesis is checked with an exact binomial test on labelled documents, with a
Bonferroni correction across all configurations and strata. A configuration is certified if its null
hypothesis is rejected. The guarantee holds for all strata simultaneously, whichever certified
configuration is selected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voucherflow.llm.arrays import chain, segment_ids, segment_sums, to_struct_array
from voucherflow.llm.runtime import operator, make_text_udf
from voucherflow.llm.words import WHITE_SPACE, Words
from voucherflow.operators.joins import skew_join
from voucherflow.sources.scratch import stage

SYMBOLS = b"#*$%&|<>"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Documents matching this predicate are always rejected, regardless of the labels.
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Rule:
    """Rejects a document if ``measure``, a SQL expression on SIGNALS, exceeds the active cutoff."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]

    def __post_init__(self):
        if not self.cutoffs or list(self.cutoffs) != sorted(self.cutoffs):
            raise ValueError(f"rule {self.name} needs cutoffs in ascending order")

    def n_exceeded(self) -> Column:
        """Count the exceeded cutoffs, which gives the index of the strictest one that passes."""
        measure = F.expr(self.measure)
        return sum(F.when(measure > cutoff, 1).otherwise(0) for cutoff in self.cutoffs)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (0.05, 0.1, 0.2, 0.4)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0.2, 0.3, 0.45, 0.6)),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", (0.1, 0.2, 0.3, 0.4)),
    Rule("long_words", "try_divide(word_chars, n_words)", (7.0, 8.0, 10.0, 14.0)),
    Rule("short_words", "try_divide(n_words, word_chars)", (0.25, 0.3, 0.4, 0.5)),
)


@operator
def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Flag ``docs`` (doc_id, text, stratum) with cutoffs calibrated on ``labels`` (doc_id, quality).

    With probability ``confidence``, the rules reject at most ``max_false_rejection`` of the good
    documents that pass the base check in every stratum, provided the labelled documents are a
    random sample. Nothing else is fitted, so all labelled documents serve as the holdout set.

    Returns one row per input row with ``doc_id``, ``base_failed``, ``kept``, the rule names in
    ``failed_rules``, and the SIGNALS. In order, these count words, characters in words, SYMBOLS,
    non-blank lines that duplicate an earlier line, words in a repeated trigram, and non-blank lines.

    A null or empty text fails the base check. Null is treated as a separate stratum. Strata with
    too few labels to certify any configuration get only the base check. Calibration ignores null
    IDs and labels, deduplicates rows, and uses the highest label for each ID. Empty input returns
    no rows. A task needs memory of up to 30 times the size of its longest text.
    """
    signals_udf = make_text_udf(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    signals = docs.select(
        "doc_id",
        F.struct(stratum).alias("stratum"),
        signals_udf("text").alias("signals"),
    ).select("doc_id", "stratum", "signals.*")
    signals = stage(signals.withColumn("base_failed", F.expr(BASE_FAILED)))

    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good")).dropna()
    )
    holdout = skew_join(
        signals.where("NOT base_failed"), doc_labels, ["doc_id"]
    ).distinct()
    cutoffs = calibrate(holdout, max_false_rejection, confidence, rules)

    violations = [
        F.when(F.expr(r.measure) > F.col("cutoffs")[r.name], r.name) for r in rules
    ]
    failed_rules = F.array_compact(F.array(*violations))
    return skew_join(
        signals, cutoffs.select("stratum", "cutoffs"), ["stratum"], "left"
    ).select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


@operator
def calibrate(
    holdout: DataFrame,
    max_false_rejection: float,
    confidence: float,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Select cutoffs for each stratum from rows of (stratum, is_good, SIGNALS).

    Returns (stratum, cutoffs, n_good, n_good_rejected, p_value), where ``cutoffs`` maps each active
    rule to its cutoff. Selects the certified configuration that misclassifies the fewest labelled
    documents, breaking ties in favour of the most lenient. Counts are pre-aggregated, so a task
    receives at most one row per combination of cutoffs, regardless of stratum size.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    cell = F.array(*[rule.n_exceeded() for rule in rules]).alias("cell")
    counts = [
        F.count_if("is_good").alias("good"),
        F.count_if(~F.col("is_good")).alias("bad"),
    ]
    cell_counts = stage(holdout.groupBy("stratum", cell).agg(*counts))
    alpha = (1 - confidence) / max(1, cell_counts.select("stratum").distinct().count())

    def select_cutoffs(stratum: pa.Table) -> pa.Table:
        good, bad = (_count_passing(stratum, label, rules) for label in ("good", "bad"))
        false_rejections = good.max() - good
        p_values = binomial_p_values(false_rejections, good.max(), max_false_rejection)
        certified = p_values <= alpha * _bonferroni_weights(rules)
        # The last configuration disables every rule, so it never rejects and is always valid.
        certified.flat[-1] = True
        errors = np.where(certified, false_rejections + bad, np.inf)
        leniency = np.indices(good.shape).sum(axis=0)
        best = np.unravel_index(
            np.where(errors == errors.min(), leniency, -1).argmax(), good.shape
        )
        active_cutoffs = {
            r.name: r.cutoffs[i] for r, i in zip(rules, best) if i < len(r.cutoffs)
        }
        columns = {
            "stratum": stratum["stratum"][:1],
            "cutoffs": pa.array([active_cutoffs], pa.map_(pa.string(), pa.float64())),
            "n_good": [good.max()],
            "n_good_rejected": [false_rejections[best]],
            "p_value": [p_values[best]],
        }
        return pa.table(columns)

    result_ddl = (
        "cutoffs map<string, double>, n_good long, n_good_rejected long, p_value double"
    )
    schema = StructType(
        [cell_counts.schema["stratum"], *StructType.fromDDL(result_ddl)]
    )
    return cell_counts.groupBy("stratum").applyInArrow(select_cutoffs, schema)


def binomial_p_values(failures: np.ndarray, n_trials: int, rate: float) -> np.ndarray:
    """Return exact lower-tail p-values, P(X <= failures) for X ~ Binomial(n_trials, rate).

    Counts above the expected value are not evidence of a lower rate, so their p-value is set to 1.
    """
    counts = np.arange(1, math.floor(n_trials * rate) + 1)
    log_ratios = np.log((n_trials - counts + 1) / counts * rate / (1 - rate))
    log_pmf = n_trials * math.log1p(-rate) + np.concatenate(
        [[0], np.cumsum(log_ratios)]
    )
    cdf = np.append(np.exp(np.logaddexp.accumulate(log_pmf)), 1)
    return cdf.take(failures, mode="clip")


def _count_passing(stratum: pa.Table, label: str, rules: Sequence[Rule]) -> np.ndarray:
    """How many documents pass each choice. There is an axis per rule, whose last index is off."""
    grid = np.zeros([len(rule.cutoffs) + 1 for rule in rules], np.int64)
    grid[tuple(np.array(stratum["cell"].to_pylist()).T)] = stratum[label].to_numpy()
    return reduce(np.cumsum, range(grid.ndim), grid)


def _bonferroni_weights(rules: Sequence[Rule]) -> np.ndarray:
    """Return Bonferroni weights that sum to 1 and favour configurations with few active rules."""
    per_rule = [[0.5 / len(rule.cutoffs)] * len(rule.cutoffs) + [0.5] for rule in rules]
    return reduce(np.multiply.outer, map(np.array, per_rule))


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = Words(texts, lower=False)
    is_word_char = ~words.is_any_of(WHITE_SPACE + _UTF8_CONTINUATION)

    line_bounds = words.line_bounds
    lines_by_text = np.searchsorted(line_bounds, words.text_bounds)
    has_word = np.diff(np.searchsorted(words.starts, line_bounds)) > 0
    line_keys = chain(
        words.hash_spans(line_bounds[:-1], line_bounds[1:]), segment_ids(lines_by_text)
    )
    is_duplicate = pd.Index(line_keys).duplicated(keep="first")

    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=segment_sums(is_word_char, words.text_bounds),
        n_symbols=segment_sums(words.is_any_of(SYMBOLS), words.text_bounds),
        n_dup_lines=segment_sums(has_word & is_duplicate, lines_by_text),
        n_repeat_words=segment_sums(_flag_repeated_trigrams(words), words.bounds),
        n_lines=segment_sums(has_word, lines_by_text),
    )


def _flag_repeated_trigrams(words: Words) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    hashes = words.hashes
    text_ids = segment_ids(words.bounds)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_keys = reduce(chain, [hashes[:-2], hashes[1:-1], hashes[2:], text_ids[2:]])
    repeated_starts = starts[pd.Index(trigram_keys[starts]).duplicated(keep=False)]
    mask = np.zeros(len(hashes), bool)
    for offset in range(3):
        mask[repeated_starts + offset] = True
    return mask
