"""Run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.llm.bloom_lm import score_documents
from voucherflow.llm.decontamination import find_contamination
from voucherflow.llm.hamming_search import nearest_codes, sign_code
from voucherflow.llm.kneser_ney import classify_by_perplexity
from voucherflow.llm.line_dedup import remove_similar_lines
from voucherflow.llm.mixing import plan_mix, word_count
from voucherflow.llm.near_duplicates import near_duplicate_groups
from voucherflow.llm.packing import place_pieces, tokenize_pieces
from voucherflow.llm.quality_rules import apply_quality_rules
from voucherflow.llm.secret_scan import PATTERNS, scan_secrets
from voucherflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from voucherflow.llm.whitening import fit_and_whiten, identity_error

MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
# Rows whose ID is a multiple of this value are used as nearest-neighbour queries.
QUERY_STRIDE = 50
# Embeddings are quantised to integers before whitening, so sums and deviations are exact.
GRID_STEPS = 1024
GRID_ORIGIN = 100_000
N_COMPONENTS = 8


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out, by CRC32 of the ID. False for a null ID."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(0))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a Bloom filter language model trained on 90% of the corpus."""
    docs = read_table(spark, source, "documents")
    scores = score_documents(docs, docs.filter(~held_out(10)))
    return scores.select("doc_id", held_out(10).alias("held_out"), *scores.columns[1:])


def perplexity_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Keep the 90% of each language with the lowest perplexity under a model of good documents."""
    good_labels = read_table(spark, source, "labels").filter("quality = 1")
    return classify_by_perplexity(read_table(spark, source, "documents"), good_labels)


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a hash of PATTERNS matches."""
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_duplicate_groups(
        read_table(spark, source, "documents"), count_links=False
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    cleaned = remove_similar_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed_lines", F.size("removed_lines").cast("long"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the production data mix."""
    docs = read_table(spark, source, "documents")
    plan = plan_mix(
        docs.select("doc_id", "source", word_count("text").alias("size")), **MIX
    )
    sampled_words = F.expr("size * copies").alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 50th embedding by Hamming distance on sign bits."""
    vectors = read_table(spark, source, "embeddings")
    n_bits = vectors.select(F.max(F.array_size("embedding"))).first()[0] or 1
    codes = vectors.select("vec_id", sign_code("embedding", n_bits)).toDF("id", "code")
    return nearest_codes(codes, codes.filter(F.col("id") % QUERY_STRIDE == 0), n_bits)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents with the production tokenizer and split them into pieces."""
    path = tokenizer_file(tokenizer_dir)
    pieces = tokenize_pieces(docs, path, SEQUENCE_LENGTH, ignores_spacing=True)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    pieces = token_pieces(read_table(spark, source, "documents"), tokenizer_dir)
    return place_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity classifier, excluding the labels of the held-out 20% of documents."""
    labels = read_table(spark, source, "labels").filter(~held_out(5))
    return train_toxicity(read_table(spark, source, "documents"), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = score_toxicity(
        read_table(spark, source, "documents"), toxicity_model(spark, source)
    )
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate every document against quality rules calibrated per language."""
    docs, labels = (
        read_table(spark, source, table) for table in ("documents", "labels")
    )
    results = apply_quality_rules(docs, labels)
    return results.select(*results.drop("n_lines").columns, "n_lines")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the items matched."""
    docs, items = (
        read_table(spark, source, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Project each valid embedding onto the leading whitened components, with fit metrics.

    ``deviation`` is the squared distance from the mean, multiplied by n squared. It is exact, or
    null on 64-bit overflow, which can occur at a few million rows or more.
    """
    quantize_sql = f"transform(embedding, c -> try_add(floor({GRID_STEPS} * double(c)), {GRID_ORIGIN}))"
    finite_embeddings = read_table(spark, source, "embeddings").filter(
        "forall(embedding, c -> abs(c) < double('inf'))"
    )
    vectors = finite_embeddings.selectExpr("vec_id", f"{quantize_sql} AS x")
    model, whitened = fit_and_whiten(vectors, "x", N_COMPONENTS)

    n = F.lit(model.n).cast("long")
    sums = F.lit(model.sums.tolist()).try_cast("array<long>")
    offsets = F.zip_with(
        "x", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    squares = F.transform(offsets, lambda offset: F.try_multiply(offset, offset))
    deviation = F.aggregate(
        squares, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whitened.withColumn("deviation", deviation)
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "place").alias("explained"),
            F.lit(identity_error(whitened, len(model.variances))).alias(
                "identity_error"
            ),
        )
    )
