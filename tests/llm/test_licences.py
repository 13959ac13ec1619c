import re

import pytest

from meteomart.llm import queries
from meteomart.llm.licence_expressions import Terms, evaluate, to_postfix
from meteomart.llm.licences import BASE_PHRASES, LicenceScanner, scan_licences
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    preserved_columns,
    with_conflicting_columns,
)


def scan(text):
    return LicenceScanner(BASE_PHRASES).scan(text.encode())


def reference_licence_matches(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for ngram, label in phrases
        if words[i : i + len(ngram)] == ngram
    ]
    return len(words), [i for i, _ in matches], sorted({label for _, label in matches})


def test_operator_precedence_is_with_then_and_then_or():
    assert to_postfix("A OR B AND C WITH D") == [
        "a",
        "b",
        "c",
        "d",
        "with",
        "and",
        "or",
    ]
    assert to_postfix("(A or B) and C AND D") == [
        "a",
        "b",
        "or",
        "c",
        "and",
        "d",
        "and",
    ]


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "A B",
        "A OR",
        "AND A",
        "(A",
        "A)",
        "()",
        "(A OR B) WITH C",
        "A WITH (B)",
        "A WITH B WITH C",
        "A (B)",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        to_postfix(expression)


@pytest.mark.parametrize(
    ("expression", "families", "terms"),
    [
        ("MIT OR GPL-3.0-only", {"mit", "gpl"}, Terms.PERMISSIVE),
        ("MIT AND GPL-2.0+", {"mit", "gpl"}, Terms.COPYLEFT),
        (
            "MIT OR Apache-2.0 AND CC-BY-NC-4.0",
            {"mit", "apache", "cc-by-nc"},
            Terms.PERMISSIVE,
        ),
        (
            "(MIT OR Apache-2.0) AND CC-BY-NC-4.0",
            {"mit", "apache", "cc-by-nc"},
            Terms.RESTRICTED,
        ),
        ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}, Terms.WEAK_COPYLEFT),
        ("GPL-2.0-only WITH Font-exception-2.0", {"gpl"}, Terms.COPYLEFT),
        ("LicenseRef-ours AND MITRE", {"other"}, Terms.UNKNOWN),
    ],
)
def test_expressions_evaluate_to_least_restrictive_terms(expression, families, terms):
    result = evaluate(expression)
    assert (result.families, result.terms) == (families, terms)


def test_deeply_nested_parentheses_do_not_hit_recursion_limit():
    assert evaluate("(" * 50_000 + "ISC" + ")" * 50_000).families == {"isc"}


def test_parses_spdx_tag_to_end_of_line_or_comment():
    result = scan(
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0+) */\n<!-- spdx-license-identifier: ISC --> and more"
    )
    assert result["expressions"] == ["(MIT OR GPL-2.0+)", "ISC"]
    assert (result["labels"], result["base_labels"]) == (["gpl", "isc", "mit"], [])
    assert (result["terms"], result["score"]) == ("permissive", 1)


def test_malformed_spdx_tag_yields_unknown_terms():
    result = scan("SPDX-License-Identifier: MIT OR")
    assert (result["labels"], result["terms"]) == (["other"], "unknown")
    assert scan("what an SPDX license identifier is")["labels"] == []


def test_longest_match_determines_terms_and_preserves_base_label():
    result = scan("GNU Lesser General Public License")
    assert (result["labels"], result["base_words"], result["terms"]) == (
        ["gpl", "lgpl"],
        [2],
        "weak_copyleft",
    )


def test_open_licence_overrides_all_rights_reserved():
    assert scan("All rights reserved.")["terms"] == "restricted"
    result = scan(
        "All rights reserved. Redistribution and use in source\n * and binary forms"
    )
    assert (result["labels"], result["terms"], result["score"]) == (
        ["bsd", "proprietary"],
        "permissive",
        0.9,
    )


def test_edge_case_rows_match_reference_implementation(spark):
    texts = [
        None,
        "",
        "...",
        "MIT\nLicense mit_license",
        "submit license",
        "mit licenseé",
        "MİT license",
    ]
    texts += [
        "mit license",
        "apache license",
        "apache license",
        "word " * 200_000 + "General-Public-License",
    ]
    result = scan_licences(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        result, "doc_id", "n_words", "base_words", "base_labels"
    ) == [
        (doc_id, *reference_licence_matches(text)) for doc_id, text in enumerate(texts)
    ]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert scan_licences(documents(spark, [])).collect() == []
    result = scan_licences(
        with_conflicting_columns(documents(spark, [(None, "MIT License")]))
    )
    assert preserved_columns(result) == set(CONFLICTING_COLUMN_NAMES) - {
        "labels",
        "terms",
        "score",
    }


def test_query_matches_reference_implementation(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    expected = []
    for doc_id, text in collect_sorted_tuples(
        queries.read_documents(spark, folder), "doc_id", "text"
    ):
        word_count, positions, labels = reference_licence_matches(text)
        position_bounds = min(positions, default=None), max(positions, default=None)
        expected.append(
            (doc_id, word_count, len(positions), *position_bounds, ",".join(labels))
        )
    assert any(row[2] for row in expected)
    assert [
        row[:6]
        for row in collect_sorted_tuples(queries.licence_findings(spark, folder))
    ] == expected
