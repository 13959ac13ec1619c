"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, struct, when

from meteomart.llm.arrays import lengths_to_offsets
from meteomart.llm.batches import limit_arrow_batch_size
from meteomart.llm.columns import (
    text_or_empty,
    temp_column_name,
    sanitize_utf8,
    with_struct_fields,
)

UNDETERMINED = "und"

_CHUNK_CHARACTERS = 2**16
_MAX_LANGUAGES_PER_TASK = 32
# Prior odds that a text is in a language the model was not trained on.
_UNKNOWN_LANGUAGE_PRIOR = 0.01
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lower-cased n-grams of 1 to ``longest`` characters into ``2 ** bits`` features."""

    longest: int = 4
    bits: int = 17

    @property
    def size(self) -> int:
        return 2**self.bits

    def sparse_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Yield hashed n-grams as sparse matrices of bounded size: (text index per row, row offsets, feature indices).

        Long texts are split across several rows. The feature index array has one row per n-gram length, and
        ``size`` is the padding index.
        """
        overlap = self.longest - 1
        text_indices, segments, buffered_chars = [], [], 0
        for text_index, text in enumerate(texts):
            padded = f" {text.as_py().lower()}{' ' * overlap}"
            for start in range(0, len(padded) - overlap, _CHUNK_CHARACTERS):
                text_indices.append(text_index)
                segments.append(padded[start : start + _CHUNK_CHARACTERS + overlap])
                buffered_chars += len(segments[-1])
                if buffered_chars >= _CHUNK_CHARACTERS:
                    yield text_indices, *self._features(segments)
                    text_indices, segments, buffered_chars = [], [], 0
        if text_indices:
            yield text_indices, *self._features(segments)

    def _features(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets([len(segment) for segment in segments])
        code_points = np.frombuffer(
            ("".join(segments) + " " * self.longest).encode("utf-32-le"), "<u4"
        )
        hashes = np.ones(offsets[-1], np.uint32)
        features = np.empty((self.longest, offsets[-1]), np.intp)
        for length in range(self.longest):
            hashes = (
                (hashes ^ (hashes >> 15)) + code_points[length : length + len(hashes)]
            ) * np.uint32(0x9E3779B1)
            features[length] = hashes >> (32 - self.bits)
        # Mask n-grams that start in a segment's overlap: they belong to the next segment or to trailing padding.
        features[:, (offsets[1:, None] - np.arange(1, self.longest)).ravel()] = (
            self.size
        )
        return offsets[:-1], features


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities with one row per language, in code-point order. The last column is for padding and is 0."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def _count_features(labelled_df: DataFrame, hasher: NgramHasher) -> DataFrame:
    """Return one row per language with its observed features and counts, pre-aggregating before the shuffle."""

    def flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            seen = np.flatnonzero(counts[:-1])
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(seen)),
                    "feature": seen,
                    "n": counts[seen],
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(hasher.size + 1, np.int64))
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for _, _, features in hasher.sparse_batches(texts):
                    totals[language] += np.bincount(
                        features.ravel(), minlength=hasher.size + 1
                    )
                if len(totals) >= _MAX_LANGUAGES_PER_TASK:
                    yield from flush_counts(totals)
        yield from flush_counts(totals)

    limit_arrow_batch_size(labelled_df.sparkSession)
    return (
        labelled_df.mapInArrow(count_partition, "language string, feature long, n long")
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .groupBy("language")
        .agg(collect_list(struct("feature", "n")).alias("seen"))
        .select("language", "seen.feature", "seen.n")
    )


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on the full text of every labelled row that contains a letter. Duplicate rows each count.

    The model uses four bytes per feature and language regardless of corpus size, so at most 128 MiB with the
    defaults. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels. If no rows are
    usable, the model has no languages.
    """
    labelled_df = docs.select(
        col(label_column).cast("string").alias("language"),
        sanitize_utf8(text_column).alias("text"),
    ).filter(col("language").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    doc_counts = dict(
        labelled_df.groupBy("language").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The column {label_column} holds more than {max_languages} languages."
        )

    languages = sorted(doc_counts)
    log_likelihoods = np.zeros((len(languages), hasher.size + 1), np.float32)
    for language, features, observed_counts in _count_features(
        labelled_df, hasher
    ).toLocalIterator():
        counts = np.full(hasher.size, float(smoothing))
        counts[features] += observed_counts
        log_likelihoods[languages.index(language), :-1] = np.log(counts / counts.sum())
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(hasher, languages, np.log(priors), log_likelihoods)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``score``, its posterior probability.

    The posterior includes an unknown-language class, so text in an unseen script scores close to 0. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties go to the
    language that sorts first. Duplicate rows are preserved, and existing columns with either name are overwritten.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return with_struct_fields(docs, undetermined)
    hasher = model.hasher
    languages = model.languages
    log_priors = model.log_priors
    log_likelihoods = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        # Log-likelihood ratios against a baseline in which every feature is equally likely.
        log_ratios = np.zeros((len(languages), len(texts)))
        for text_indices, offsets, features in hasher.sparse_batches(texts):
            baseline = np.where(
                features[0] < hasher.size,
                np.float32(-hasher.longest * np.log(hasher.size)),
                0,
            )
            for language_log_ratios, weights in zip(log_ratios, log_likelihoods.value):
                per_position = weights.take(features).sum(axis=0) - baseline
                np.add.at(
                    language_log_ratios,
                    text_indices,
                    np.add.reduceat(per_position, offsets, dtype=np.float64),
                )
        # N-grams that start at the same position are highly correlated, so count them as one observation.
        scores = log_priors[:, None] + log_ratios / hasher.longest
        posteriors = np.exp(
            scores.max(axis=0)
            - np.logaddexp.reduce(scores, initial=np.log(_UNKNOWN_LANGUAGE_PRIOR))
        )
        predicted_languages = pa.array(languages).take(scores.argmax(axis=0))
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(posteriors)], ["lang_pred", "score"]
        )

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so that filter pushdown does not duplicate the call and score every text twice.
    prediction = predict_language.asNondeterministic()(sanitize_utf8(text_column))
    return with_struct_fields(
        docs,
        when(text_or_empty(text_column).rlike(_LETTER_PATTERN), prediction).otherwise(
            undetermined
        ),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: list[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return the unchanged rows in one of ``languages`` (default: all trained) that score at least ``min_score``."""
    row_column = temp_column_name("row")
    scored_df = identify_language(
        docs.select(struct("*").alias(row_column), col(text_column).alias("text")),
        model,
    )
    allowed = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    return scored_df.filter(
        col("lang_pred").isin(allowed) & (col("score") >= min_score)
    ).select(f"{row_column}.*")
