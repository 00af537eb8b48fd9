"""One query per operator, over the tables of one folder: ``query(spark, tables_dir) -> DataFrame``.

Each runs its operator over the whole table with production settings.  Results that would repeat whole
texts return digests of them instead.  ``tokenizer_dir`` is the folder of vocabulary files, on a path
that every executor can open; it defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (
    byte_bpe, exact_dedup, html_text, licenses, lm_score, merkle, near_dedup, packing, quality, repeats, sharding,
    token_counts, vector_clusters,
)
from tillstream.sources.tables import table_path

SHARD_BYTES = 64 << 20


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def _vocabulary(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document under the line-first quality rules."""
    return quality.quality_rules(_documents(spark, tables_dir)).drop("clean_text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_dedup.near_duplicates(spark, _documents(spark, tables_dir))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(spark.read.parquet(table_path(tables_dir, "pages")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    found = exact_dedup.exact_duplicates(spark, _documents(spark, tables_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = _documents(spark, tables_dir)
    return lm_score.score_documents(docs, *lm_score.train_network(spark, docs))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = _vocabulary(tokenizer_dir, "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_documents(spark, tables_dir), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none above 64 MiB of text."""
    return sharding.shard_documents(spark, _documents(spark, tables_dir), max_bytes=SHARD_BYTES)


def token_counts_per_document(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they pass 4096."""
    return token_counts.count_tokens(_documents(spark, tables_dir), _vocabulary(tokenizer_dir, "piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of 200 bytes that occur again, and a digest of the rest."""
    found = repeats.remove_repeats(spark, _documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_windows(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training windows of 4096 tokens."""
    pieces = packing.token_pieces(_documents(spark, tables_dir), _vocabulary(tokenizer_dir, "word_bpe_49k.json"))
    return packing.pack_pieces(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document, checked against a copy in which half lost their line feeds."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    manifest = merkle.merkle_manifest(
        spark, _documents(spark, tables_dir), ["doc_id", "source", "lang", "n_chars", "text"], presented={"text": altered})
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding among eight, after ten rounds of exact k-means."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return vector_clusters.cluster_vectors(spark, table).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and how freely they let it be used."""
    return licenses.scan_licenses(_documents(spark, tables_dir)).drop("found", "expressions")
