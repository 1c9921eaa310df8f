"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and fits any model or statistics on ``docs`` alone. All
but the last preserve the input columns, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import language, mixing, near_duplicates, packing, pii
from playmart.llm.corpus import repartition_if_small, read_corpus_table
from playmart.session import materialize_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language."""
    return language.keep_identified(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    redacted = pii.redact_pii(docs, pii.fit_pii_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 1, 2, 3, 1, ..., targeting the same total word count.

    Each row appears at most 3 times.
    """
    word_count = mixing.word_count()
    plan = mixing.plan_mix(docs, mixing.cycling_weights, word_count)
    nested_docs = docs.select(
        "doc_id", "source", "text", F.struct("*").alias("document")
    )
    return mixing.mix_sources(nested_docs, plan, word_count).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack the token ids into padded sequences of length 2048."""
    chunks = packing.tokenize_and_chunk(docs, id_bytes=2)
    return packing.assemble_sequences(packing.assign_chunks_to_sequences(chunks))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_steps(
            spark, partial(stage, spark, repartition_if_small(docs), sf_dir), name
        )
    return docs
