"""Cluster the free-text fault messages of the intermediary (OSE) by cause.

Numbers and file names are masked first, which reduces millions of faults to a few templates.
Templates with similar word sets are then clustered. To avoid an all-pairs comparison, MinHash
locality-sensitive hashing (LSH) buckets similar templates together, and each template is compared
only with the most frequent template in each of its buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow import codes
from voucherflow.operators import replies
from voucherflow.operators.graphs import connected_components
from voucherflow.operators.joins import skew_join
from voucherflow.sources.scratch import stage

# Two templates with a Jaccard similarity of 0.6 share at least one bucket 99.7% of the time.
BANDS = 24
HASHES_PER_BAND = 3


def template(text: Column) -> Column:
    """Lowercase the text, mask tokens that contain a digit with #, and deduplicate its lines.

    Deduplication gives the same template to stack traces that differ only in how often a line
    repeats.
    """
    masked = F.regexp_replace(F.lower(text), r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "#")
    lines = F.transform(F.split(masked, r"[\r\n]+"), lambda line: F.trim(line))
    return F.trim(
        F.regexp_replace(F.array_join(F.array_distinct(lines), " "), r"\s+", " ")
    )


def extract_fault_texts(responses: DataFrame) -> DataFrame:
    """Return the distinct failed OSE replies that have an error text, each with its template."""
    parsed = replies.normalize_replies(responses.filter(F.col("channel") == codes.OSE))
    return (
        parsed.filter("NOT succeeded")
        .selectExpr(
            "response_id", "received_at", "ruc", "coalesce(fault, message) AS text"
        )
        .filter("text IS NOT NULL")
        .distinct()
        .withColumn("template", template(F.col("text")))
    )


def link_similar_templates(templates: DataFrame, min_similarity: float) -> DataFrame:
    """Return edges (a, b) between templates with Jaccard similarity >= ``min_similarity``.

    ``templates`` must include an n_faults column.
    """
    words = F.array_distinct(F.regexp_extract_all("template", F.lit(r"\p{L}+"), 0))
    band_key = f"""band -> xxhash64(band, transform(sequence(1, {HASHES_PER_BAND}),
        row -> array_min(transform(words, word -> xxhash64(band, row, word)))))"""
    bucketed = (
        templates.withColumn("words", words)
        .filter("size(words) > 0")
        .withColumn(
            "bucket", F.expr(f"explode(transform(sequence(1, {BANDS}), {band_key}))")
        )
    )
    representatives = bucketed.groupBy("bucket").agg(
        F.max(F.struct("n_faults", "template", "words")).alias("leader")
    )
    jaccard = "size(array_intersect(words, leader.words)) / size(array_union(words, leader.words))"
    return (
        skew_join(bucketed, representatives, ["bucket"])
        .filter(f"{jaccard} >= {min_similarity}")
        .selectExpr("template AS a", "leader.template AS b")
    )


def assign_causes(faults: DataFrame, min_similarity: float) -> DataFrame:
    """Add ``cause`` to each fault: the most frequent template in its cluster."""
    templates = faults.groupBy("template").agg(F.count("*").alias("n_faults"))
    components = connected_components(link_similar_templates(templates, min_similarity))
    clustered = templates.join(
        components.withColumnRenamed("node", "template"), "template", "left"
    )
    clustered = clustered.withColumn("component", F.coalesce("component", "template"))
    cluster_labels = clustered.groupBy("component").agg(
        F.max_by("template", F.struct("n_faults", "template")).alias("cause")
    )
    causes = skew_join(clustered, cluster_labels, ["component"]).select(
        "template", "cause"
    )
    return skew_join(faults, causes, ["template"])


def summarise_fault_causes(responses: DataFrame, min_similarity: float) -> DataFrame:
    """Return fault, template and issuer counts, time range and earliest full text per cause."""
    faults = assign_causes(stage(extract_fault_texts(responses)), min_similarity)
    return faults.groupBy("cause").agg(
        F.count("*").alias("n_faults"),
        F.count_distinct("template").alias("n_templates"),
        F.count_distinct("ruc").alias("n_issuers"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.min_by("text", F.struct(*replies.REPLY_ORDER)).alias("example"),
    )
