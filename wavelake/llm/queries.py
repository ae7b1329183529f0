"""The operators applied to whole tables: ``(spark, root)``, tables at ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm import (collision_search, collocations, covering_simhash, decontamination, hash_ring, license_scan, ordinal_quality,
                          perspectives, pieces, recompression, token_counts, vector_codes, warc)
from wavelake.session import table_path

#: Least probability of the best grade for a document to be kept.
GOOD = 0.1
#: Tokens that fit into a model's context.
CONTEXT = 4096


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def vocabulary(model_file: str | None = None) -> pieces.Pieces:
    """The byte-pair vocabulary at ``model_file``, by default the one in the folder ``TOKENIZER_DIR``."""
    return pieces.Pieces(model_file or _model_file())


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back, and report each page's record."""
    index = warc.write_archives(_table(spark, root, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def graded(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """Rate ``docs`` by a model fitted on the labelled documents among them; ``kept`` tells which are good enough."""
    labels = _table(spark, root, "labels").select("doc_id", ordinal_quality.grades().alias("grade"))
    rated = ordinal_quality.rate(docs, ordinal_quality.train(docs, labels))
    return rated.withColumn("kept", F.element_at("tail", -1) >= GOOD)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, the probability of each grade or better, and whether it is kept."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return graded(spark, root, docs).select("doc_id", "expected_grade", "tail", "kept")


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered once for each speaker, with the spans to train on."""
    return perspectives.rotate(_table(spark, root, "conversations"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents, with their similarity and place."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one by inner product."""
    vectors = _table(spark, root, "embeddings")
    found = collision_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", "vec_id", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    words = vocabulary()
    docs = _table(spark, root, "documents").select("doc_id", "text")
    decoded = pieces.round_trip(docs, words)
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of earlier ones, and the hash of those kept."""
    out = recompression.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    return covering_simhash.near_duplicates(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents into 16 shards of equal row counts and report where each one lies."""
    placed = hash_ring.write_shards(_table(spark, root, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def set_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to four words."""
    return collocations.collocations(_table(spark, root, "documents"))


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _model_file())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def vector_codes_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as eight codebook indexes, with what the compression loses for it and for its label."""
    coded, books = vector_codes.compress(_table(spark, root, "embeddings"))
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return vector_codes.with_label_error(coded).select("vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.checksum(books)).alias("codebooks_sha256"))
