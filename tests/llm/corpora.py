"""Synthetic documents and embeddings for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": "ka ra ta ma na la sha an".split(),
    "ee": "ée lè que ré tre eux ai ou".split(),
    "uu": "schü ung pf tz ver keit ö ß".split(),
}

# Output and intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc id key row record root node digest group slice size place shard slot score kept removed spans vector rank "
    "class_id component_id copies target labels terms lang_pred token_ids decoded version bytes a.b `"
).split()


def random_words(count: int, seed: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(count)
    ]


def random_text(count: int, seed: int, language: str = "aa") -> str:
    return " ".join(random_words(count, seed, language))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly selected words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    return table(spark, "vec_id long, embedding array<double>", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("theirs")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def preserved_columns(df: DataFrame) -> set[str]:
    """Return the columns added by ``with_conflicting_columns`` whose values are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    return {name for name, value in df.first().asDict().items() if value == "theirs"}
