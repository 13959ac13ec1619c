"""Queries that run each operator on a full table with standard settings and return easily compared summary columns.

Every query takes a Spark session and the directory containing ``documents.parquet`` and ``embeddings.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from meteomart.llm import bpe
from meteomart.llm.columns import text_or_empty
from meteomart.llm.grid_order_join import find_near_duplicate_vectors
from meteomart.llm.impact_search import quantize_vector, top_inner_products
from meteomart.llm.language import identify_language, train_language_model
from meteomart.llm.licences import scan_licences
from meteomart.llm.mixing import MixConfig, plan_mix
from meteomart.llm.pii import detect_pii, train_span_classifier
from meteomart.llm.pii_labelers import PII_TYPES
from meteomart.llm.repeated_passages import remove_repeated_passages
from meteomart.llm.sharding import assign_shards, shard_for_key

RANK_FILE = "byte_bpe_50k.tiktoken"
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
NUM_SHARDS = 16


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.9), connected component and keep flag."""
    return find_near_duplicate_vectors(read_embeddings(spark, sf_dir), threshold=0.9)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return bpe.encode_and_decode(
        read_documents(spark, sf_dir), load_vocabulary(), packed=True
    ).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_embedding_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, quantizing in steps of 1/256."""
    vectors = read_embeddings(spark, sf_dir).select(
        "vec_id", quantize_vector("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document under ``MIX_CONFIG``, with its source's size and target."""
    return plan_mix(read_documents(spark, sf_dir), MIX_CONFIG).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, sf_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences detected in each document, the positions of the common ones, and the resulting terms."""
    return scan_licences(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size("base_words").cast("long").alias("n_base"),
        array_min("base_words").alias("first_word"),
        array_max("base_words").alias("last_word"),
        array_join("base_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot among ``NUM_SHARDS`` equal shards, and its shard after adding one more."""
    docs = read_documents(spark, sf_dir).select(
        "doc_id",
        (octet_length(text_or_empty("text")).cast("long") + 1).alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(docs, [1] * NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", [1] * (NUM_SHARDS + 1))
    )


def pii_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those detected by format alone."""

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    docs = read_documents(spark, sf_dir)
    base_types = [pii_type.name for pii_type in PII_TYPES if pii_type.base]
    return detect_pii(docs, train_span_classifier(docs)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_types
        ),
        sha2(format_spans(filter_spans(*base_types)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's removed byte count and remaining-bytes digest after 50-byte substring deduplication."""
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    return remove_repeated_passages(read_documents(spark, sf_dir), min_bytes=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
