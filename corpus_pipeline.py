"""From raw documents to token ids: identify languages, drop near copies, redact, mix the sources and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, including arbitrary extra columns. Every stage processes texts without truncation
and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from meteomart.llm import bpe
from meteomart.llm.columns import text_or_empty
from meteomart.llm.language import filter_by_language, train_language_model
from meteomart.llm.mixing import mix_sources
from meteomart.llm.pii import redact_pii_spans, train_span_classifier
from meteomart.llm.queries import MIX_CONFIG, load_vocabulary, read_documents
from meteomart.llm.weighted_minhash import drop_near_duplicates
from meteomart.session import create_session
from meteomart.storage import store, temporary_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and keep the confidently classified documents.

    Texts that are null, contain no letters or tie between two languages are dropped. Unlabelled documents can be
    kept, but the result is empty if no document has a label. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each group.

    Null and empty texts are treated as duplicates of each other. Documents with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. All rows are kept, including null texts."""
    return redact_pii_spans(docs, train_span_classifier(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to ``MIX_CONFIG``, emitting one row each time a document is selected.

    A null source is its own group, null or empty texts count as zero words, and duplicate rows are sampled together.
    """
    return mix_sources(docs, MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether the token ids decode to the original text.

    Null or empty texts produce no tokens. Input columns other than the id, language and source are dropped.
    """
    return bpe.encode_and_decode(docs, load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_or_empty("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_copies),
    ("pii", redact_pii),
    ("mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    *preprocessing_stages, (_, last_stage) = STAGES
    with temporary_folder(spark, "corpus") as folder:
        docs = read_documents(spark, sf_dir)
        for _, stage in preprocessing_stages:
            docs = store(stage(spark, docs, sf_dir), folder)
        return store(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(create_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
