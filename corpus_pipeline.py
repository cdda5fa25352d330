"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. All but the last return the columns of ``documents`` and drop any others. See each
stage's operator for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.llm.line_dedup import remove_similar_lines
from voucherflow.llm.mixing import mix_sources
from voucherflow.llm.near_duplicates import drop_near_duplicates
from voucherflow.llm.packing import pack_documents
from voucherflow.llm.queries import (
    MIX,
    SEQUENCE_LENGTH,
    read_table,
    tokenizer_file,
    toxicity_model,
)
from voucherflow.llm.toxicity import drop_toxic
from voucherflow.llm.words import WORD
from voucherflow.sources.scratch import stage, staged_result

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left with no words as a result.

    Documents with no removed lines, including empty and null ones, pass through unchanged.
    """
    deduplicated_df = remove_similar_lines(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduplicated_df.filter(is_unchanged | F.col("text").rlike(WORD))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster.

    Texts with no words are never clustered. Documents are compared after line deduplication, so a
    near-duplicate whose shared lines were already removed no longer matches, and its few unique
    lines remain in the corpus.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id. Texts with no words are excluded."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), **MIX)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and position in a sequence.

    Copies of a document created by the mixing stage are never packed into the same sequence.
    """
    packed_df = pack_documents(
        docs,
        tokenizer_file(),
        SEQUENCE_LENGTH,
        ignores_spacing=True,
        copies_apart=MIX["max_repeats"],
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_to_weights),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""

    @staged_result
    def apply_stages(docs: DataFrame) -> DataFrame:
        *intermediate_stages, (_, final_transform) = STAGES
        for _, transform in intermediate_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return final_transform(spark, docs, sf_dir)

    return apply_stages(read_table(spark, sf_dir, "documents"))
