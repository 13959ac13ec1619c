"""PII detection and redaction by weak supervision, using only Spark's built-in functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Spark counts each
combination of PII type, votes and span features across the corpus. From that bounded-size table,
expectation-maximisation estimates each labeler's reliability, and the resulting soft labels train a logistic span
classifier. Its weights are embedded in a column expression, so text is never shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    flatten,
    format_string,
    get,
    inline,
    lit,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from meteomart.llm.columns import text_or_empty, temp_column_name
from meteomart.llm.pii_labelers import PII_TYPES, LABELERS, SPAN_FEATURES
from meteomart.llm.text_spans import (
    let,
    locate_matches,
    replace_spans,
    split_at_matches,
)

# Prior labeler reliability and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# Labelers are assumed to be better than chance but not perfect.
_RELIABILITY_RANGE = (0.6, 0.995)
# Soft label for a candidate on which every labeler abstains.
_NO_EVIDENCE_PRIOR = 0.05
_RIDGE_PENALTY = 1.0
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities and the weights of the classifier trained from them."""

    reliabilities: dict[str, float]
    kind_weights: list[float]
    feature_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        terms = zip_with(
            candidate["features"],
            lit(self.feature_weights),
            lambda value, weight: value * weight,
        )
        bias = get(lit(self.kind_weights), candidate["kind"])
        return 1 / (1 + exp(-aggregate(terms, bias, lambda total, term: total + term)))


def _candidate_spans(text: Column) -> Column:
    """Return all candidate spans, ordered by PII type and start offset.

    Each has ``kind``, ``start``, ``end`` and ``features`` (labeler votes followed by span features).
    """
    triggers = list(dict.fromkeys(pii_type.trigger for pii_type in PII_TYPES))
    splits_by_type = let(
        array(*(text.rlike(trigger) for trigger in triggers)),
        lambda triggered: array(
            *(
                when(
                    triggered[triggers.index(pii_type.trigger)],
                    split_at_matches(text, pii_type.pattern),
                )
                for pii_type in PII_TYPES
            )
        ),
    )

    def extract_features(span: Column) -> Column:
        votes = [labeler(span) for labeler in LABELERS.values()]
        span_features = [
            feature_fn(span).cast("int") for feature_fn in SPAN_FEATURES.values()
        ]
        span_fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return struct(*span_fields, array(*votes, *span_features).alias("features"))

    def locate_spans(split: Column, type_index: Column) -> Column:
        spans = transform(
            locate_matches(split["matches"], split["gaps"]),
            lambda span: span.withField("kind", type_index),
        )
        return when(split.isNotNull(), spans)

    return transform(
        flatten(
            F.filter(
                transform(splits_by_type, locate_spans), lambda spans: spans.isNotNull()
            )
        ),
        extract_features,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, using expectation-maximisation on count-weighted vote rows.

    Labeler errors are assumed to be independent, so accuracy can be inferred from agreements and conflicts alone.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    # Ignore rows with a single vote: they only reinforce the current estimate and slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_MAX_STEPS):
        p_correct = _sigmoid(votes * (votes @ _log_odds(reliabilities))[:, None]) * (
            votes != 0
        )
        estimate = (counts @ p_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def _fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels using damped Newton steps, with an L2 penalty centred on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        return counts @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + _RIDGE_PENALTY / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (predicted - labels)) + _RIDGE_PENALTY * (
            weights - prior
        )
        hessian = (
            inputs.T * (counts * predicted * (1 - predicted))
        ) @ inputs + _RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def train_span_classifier(docs: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Train a classifier on every candidate span in the corpus, without manual labels.

    The driver collects one row per observed combination of PII type, votes and span features: at most 30,720 rows
    regardless of corpus size. With few or no candidates, the weights stay close to an equally weighted labeler vote.
    """
    candidates_df = docs.select(inline(_candidate_spans(text_or_empty(text_column))))
    count_rows = sorted(candidates_df.groupBy("kind", "features").count().collect())
    one_hot_types = np.eye(len(PII_TYPES))[
        [type_index for type_index, _, _ in count_rows]
    ]
    features = np.array([values for _, values, _ in count_rows], float).reshape(
        -1, len(LABELERS) + len(SPAN_FEATURES)
    )
    counts = np.array([count for _, _, count in count_rows], float)

    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    labels = np.where(
        votes.any(axis=1),
        _sigmoid(votes @ _log_odds(reliabilities)),
        _NO_EVIDENCE_PRIOR,
    )
    prior = np.concatenate(
        [
            np.full(len(PII_TYPES), -1.0),
            _log_odds(reliabilities),
            np.zeros(len(SPAN_FEATURES)),
        ]
    )
    weights = _fit_logistic(
        np.hstack([one_hot_types, features]), labels, counts, prior
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        weights[: len(PII_TYPES)],
        weights[len(PII_TYPES) :],
    )


def pii_spans(
    text: Column | str, classifier: SpanClassifier, min_probability: float = 0.5
) -> Column:
    """Return the PII spans in the full text, ordered by type and start offset.

    Each span has ``kind``, ``start``, ``end`` and ``probability``. Offsets are in code points, and ``end`` is
    exclusive. Emails, IP addresses, card numbers and international phone numbers are reported if and only if their
    format is valid; other types use the classifier. Spans of different types may overlap. Null or empty text has
    no spans.
    """
    type_names = lit([pii_type.name for pii_type in PII_TYPES])
    is_base = lit([pii_type.base for pii_type in PII_TYPES])

    def is_pii(candidate: Column) -> Column:
        has_valid_format = candidate["features"][list(LABELERS).index("format")] == 1
        exceeds_threshold = classifier.probability(candidate) > min_probability
        return when(get(is_base, candidate["kind"]), has_valid_format).otherwise(
            exceeds_threshold
        )

    def to_output_span(candidate: Column) -> Column:
        return struct(
            get(type_names, candidate["kind"]).alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            classifier.probability(candidate).alias("probability"),
        )

    return transform(
        F.filter(_candidate_spans(text_or_empty(text)), is_pii), to_output_span
    )


def detect_pii(
    docs: DataFrame, classifier: SpanClassifier, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite the ``spans`` column with each row's ``pii_spans``. Duplicate rows are preserved."""
    return docs.withColumn("spans", pii_spans(text_column, classifier))


def redact_pii_spans(
    docs: DataFrame, classifier: SpanClassifier, text_column: str = "text"
) -> DataFrame:
    """Replace each PII span with its type, e.g. ``[EMAIL]``. Other data, nulls and duplicate rows are preserved."""
    spans_column = temp_column_name("spans")
    redacted = replace_spans(
        col(text_column),
        col(spans_column),
        lambda span: format_string("[%s]", upper(span["kind"])),
    )
    return (
        docs.withColumn(spans_column, pii_spans(text_column, classifier))
        .withColumn(text_column, redacted)
        .drop(spans_column)
    )
