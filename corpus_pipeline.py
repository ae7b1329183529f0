"""From crawled documents to token ids: the stages of the training corpus, in order.

Each stage takes ``(spark, docs, root)`` and returns what it keeps; ``root`` holds the
``labels`` and ``benchmark`` tables.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm import covering_simhash, decontamination, pieces, queries, recompression
from wavelake.session import table_path, work_dir


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality model finds good enough."""
    return queries.graded(spark, root, docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest id.

    Rows without an id stay, and so do all rows that share the smallest id.
    """
    groups = covering_simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; other texts stay as they are."""
    out = recompression.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return out.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("n_chars"))).withColumn("text", text).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item; rows without an id stay."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(table_path(root, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts; each row is checked to decode to its text again (``restored``)."""
    words = queries.vocabulary()
    decoded = pieces.round_trip(docs.select("doc_id", "text"), words)
    return decoded.select("doc_id", "token_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("quality", drop_poor),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents at ``root``, each one's result written and read again."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
