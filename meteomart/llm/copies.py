"""Exact text deduplication, so that expensive steps process each distinct text only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, substring, unhex

from meteomart.llm.columns import text_or_empty
from meteomart.operators.lookups import with_join_hint


def text_digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, treating null as an empty string."""
    return substring(unhex(sha2(text_or_empty(text), 256)), 1, 16)


def hash_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``doc``, ``text`` and ``digest`` for each row with a non-null id."""
    return docs.select(
        col(id_column).cast("long").alias("doc"),
        text_or_empty(text_column).alias("text"),
        text_digest(text_column).alias("digest"),
    ).filter(col("doc").isNotNull())


def find_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the ``digest`` of each duplicated text, with its smallest document id as ``original``."""
    groups = docs.groupBy("digest").agg(
        F.min("doc").alias("original"), count("*").alias("rows")
    )
    return with_join_hint(groups.filter(col("rows") > 1).drop("rows"))


def deduplicate_texts(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one row of ``doc``, ``text`` and ``digest`` per distinct text, keeping the smallest id."""
    originals = (
        docs.join(duplicates, "digest")
        .filter(col("doc") == col("original"))
        .drop("original")
        .distinct()
    )
    return docs.join(duplicates, "digest", "left_anti").unionByName(originals)
