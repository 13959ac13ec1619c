"""PII detection and redaction tests. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from meteomart.llm import queries
from meteomart.llm.pii import (
    estimate_reliabilities,
    detect_pii,
    redact_pii_spans,
    train_span_classifier,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    random_text,
    preserved_columns,
    with_conflicting_columns,
)
from tests.physical import get_physical_plan


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_valid_card_number(text):
    digits = extract_digits(text)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_detected_spans(spark, texts):
    docs = documents(spark, enumerate(texts))
    detections = collect_sorted_tuples(
        detect_pii(docs, train_span_classifier(docs)), "doc_id", "spans"
    )
    return [
        [(span.kind, span.start, span.end) for span in spans] for _, spans in detections
    ]


def redact_texts(spark, texts):
    docs = documents(spark, enumerate(texts))
    return [
        text
        for _, text in collect_sorted_tuples(
            redact_pii_spans(docs, train_span_classifier(docs))
        )
    ]


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.6
    )
    estimate = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimate == pytest.approx(true_reliabilities, abs=0.02)


def test_base_spans_match_reference_regexes_on_random_input(spark):
    rng = random.Random(1)
    fragments = [
        *"@.+- (0125aZ_%\né😀",
        "a@b.co",
        "10.0.",
        "255.256",
        "0007.",
        "+44 20",
        "4111 1111 ",
        "1111-1111",
        "7946",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111 1", None]
    expected = [reference_spans(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == set(REFERENCE_RULES)
    assert [
        [span for span in spans if span[0] in REFERENCE_RULES]
        for spans in collect_detected_spans(spark, texts)
    ] == expected


def test_classifier_adds_only_spans_supported_by_labelers(spark):
    expected = {
        "Dear Ms Quenby Larkspur, hello": "Dear Ms [NAME], hello",
        "ask Dr. Quenby Larkspur": "ask Dr. [NAME]",
        "met Jane Example today": "met [NAME] today",
        "call (415) 555-0134": "call [LOCAL_PHONE]",
        "SSN 219-09-9999": "SSN [NATIONAL_ID]",
        "born on 1980-02-29": "born on [BIRTH_DATE]",
        "lives at 12 Imaginary Lane": "lives at [ADDRESS]",
        'api_key = "0a1b2c3d4e5f60718293a4b5"': 'api_key = "[SECRET]"',
    }
    non_pii = [
        "commit 0a1b2c3d4e5f60718293a4b5",
        "built 2021-03-04",
        "General Public License",
        "Kara Kara",
        "Tall Trees",
    ]
    non_pii += ["order 000-12-3456", "card 4111 1111 1111 1112", random_text(200, 1)]
    assert redact_texts(spark, [*expected, *non_pii]) == [*expected.values(), *non_pii]


def test_downweights_labeler_that_disagrees_with_others(spark):
    def train_and_redact(extra_texts):
        docs = documents(spark, enumerate(["order (415) 555-0134", *extra_texts]))
        classifier = train_span_classifier(docs)
        return (
            classifier.reliabilities["technical"],
            collect_sorted_tuples(redact_pii_spans(docs, classifier))[0][1],
        )

    baseline_reliability, unredacted_text = train_and_redact([])
    reduced_reliability, redacted_text = train_and_redact(
        ["contact for order jane@gmail.example"] * 300
    )
    assert reduced_reliability < 0.7 < baseline_reliability
    assert (unredacted_text, redacted_text) == (
        "order (415) 555-0134",
        "order [LOCAL_PHONE]",
    )


def test_overlapping_spans_are_redacted_together(spark):
    texts = ["😀 +1 10.20.30.40 5 é a@b.co", "x@1.2.3.4.org+1 222 333 4444", None, ""]
    assert redact_texts(spark, texts) == [
        "😀 [PHONE] é [EMAIL]",
        "[EMAIL][PHONE]",
        None,
        "",
    ]


def test_handles_long_repetitive_texts_and_many_matches(spark):
    long_texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "+1" + "(" * 200_000,
        "Ab " * 20_000,
    ]
    emails = {
        "x@y" + ".z" * 200_000: "[EMAIL]",
        "é a@b.co" * 20_000: "é [EMAIL]" * 20_000,
    }
    assert redact_texts(spark, [*long_texts, *emails]) == [
        *long_texts,
        *emails.values(),
    ]


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    assert redact_texts(spark, []) == []
    docs = with_conflicting_columns(documents(spark, [(None, "a@b.co")] * 2))
    classifier = train_span_classifier(docs)
    result = redact_pii_spans(docs, classifier)
    assert (collect_sorted_tuples(result, "text"), preserved_columns(result)) == (
        [("[EMAIL]",)] * 2,
        set(CONFLICTING_COLUMN_NAMES),
    )
    assert preserved_columns(detect_pii(docs, classifier)) == set(
        CONFLICTING_COLUMN_NAMES
    ) - {"spans"}


def test_query_matches_reference_without_python_udfs_or_shuffles(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    result = queries.pii_findings(spark, folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    texts = collect_sorted_tuples(
        queries.read_documents(spark, folder), "doc_id", "text"
    )
    for row, (doc_id, text) in zip(collect_sorted_tuples(result), texts, strict=True):
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        secrets = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', text)
        ]
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert row == (doc_id, *counts, digest, ",".join(serialized_spans + secrets))
