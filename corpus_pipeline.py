"""A text corpus made ready for training a language model, in five stages.

Each stage takes the documents that the one before kept, and what it decides takes effect: bad
texts go, repeated lines are deleted, one of each group of near copies stays, secrets are masked,
and what is left is packed into token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import jaccard_join, line_dedup, packing, quality, secrets
from panelkit.session import stored


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of docs, with n_chars as the text now is."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    found = quality.classified(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return found.where("predicted = 1").select(docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without long lines and runs of lines that came earlier."""
    return _like(docs, line_dedup.dedup_lines(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the least doc_id, or any if none has one.

    Each row counts as a document, also without a doc_id or with one that other rows have. Blank texts
    are no copies of each other: one stays for each doc_id, and one without.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "document-rows")
    groups = jaccard_join.jaccard_components(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    blank = F.col("n_shingles") == 0
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (
        groups.join(rows.select("_row", "doc_id"), "_row")
        .groupBy(F.when(~blank, F.col("component_id")).alias("copies"), F.when(blank, F.col("doc_id")).alias("blank"))
        .agg(first.alias("first")).select("first._row")
    )
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return _like(docs, secrets.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the token sequences."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", delete_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
