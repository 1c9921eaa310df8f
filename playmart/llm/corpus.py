"""Corpus table readers, the document key, and the holdout split for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import spread


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and ``columns`` of all documents, partitioned to use all cores."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return repartition_if_small(documents_df.select("doc_id", "text", *columns))


def repartition_if_small(documents_df: DataFrame) -> DataFrame:
    """Repartition a table that has too few input files for its scan to use all cores."""
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    return (
        documents_df
        if len(documents_df.inputFiles()) >= parallelism
        else spread(documents_df, "doc_id")
    )


def document_key() -> Column:
    """Build a document key that disambiguates duplicate or null IDs and sorts by ID, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def held_out() -> Column:
    """Flag the 25% of documents whose labels are held out from all model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, max_rows: int, hash_col: Column) -> DataFrame:
    """Sample up to ``max_rows`` training rows, one for each of the smallest ``hash_col`` values.

    ``hash_col`` is a 64-bit hash. Prefiltering on it limits the sort to a few times ``max_rows``.
    """
    fraction = 4 * max_rows / max(df.count(), 1)
    sampled_df = df.withColumn("draw", hash_col).filter(
        F.col("draw") / 2.0**64 + 0.5 <= fraction
    )
    return sampled_df.dropDuplicates(["draw"]).orderBy("draw").limit(max_rows)
