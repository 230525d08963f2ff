"""Corpus jobs over the tables of a folder: documents, labels, benchmark, embeddings.

Each job takes the session and the folder and returns one row per document (or
piece, or neighbour) with digests of what its operator produced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import (
    alignment, ball_tree, centroids, decontamination, language, language_model, line_dedup, minhash, packing, repeats, shingle_join,
    token_store, toxicity,
)
from snapmart.llm.common import remainder, shared_folder
from snapmart.llm.tokens import tokenizer_bytes, tokenizer_file


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into binary shards, read them back and report each document's place and checksum."""
    path = f"{shared_folder(spark)}/token-ids/{uuid.uuid4().hex}"
    token_store.write_ids(_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_store.read_ids(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length", "step_id",
    )


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of 20 code points or more that three documents share, removed from all but the largest doc_id."""
    return line_dedup.without_repeated_lines(_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a 13-word window of a benchmark item."""
    hits = decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return decontamination.judged(hits).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by 4-word shingle sets with a Jaccard similarity of 0.85 or more."""
    return shingle_join.near_duplicates(_table(spark, tables_dir, "documents"), words=4, percent=85)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.train(docs, _table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model trained on those that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    return language.identify(docs, language.train(docs)).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding whose vec_id is divisible by 50, the five others with the highest inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), ball_tree.whole_numbers("embedding").alias("vector")
    )
    return ball_tree.nearest(vectors.filter("id % 50 = 0"), vectors)


def score_by_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document, by a context tree over bytes and by smoothed word counts."""
    docs = _table(spark, tables_dir, "documents")
    trained = language_model.train(docs.filter(remainder("doc_id", 7) != 2))
    return language_model.score(docs, trained).select(
        "doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(trained.tokens).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte",
    )


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings of 200 bytes that occur more than once, removed from every document."""
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.without_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def group_by_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by 2-word shingle sets with a Jaccard similarity of 0.8 or more, found by MinHash."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), words=2, percent=80)


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 64-component embeddings in 16 clusters, with their distance to the centroid and the clusters' inertia."""
    vectors = _table(spark, tables_dir, "embeddings").filter(F.size("embedding") == 64).select(
        F.col("vec_id").alias("id"), ball_tree.whole_numbers("embedding", 64).alias("vector")
    )
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return centroids.clusters(vectors, k=16, rounds=3).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(centroid.cast("binary"), 256).alias("centroid_sha256"),
    )


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document."""
    found = alignment.align(_table(spark, tables_dir, "documents"), tokenizer_file(), tokenizer_bytes("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )
