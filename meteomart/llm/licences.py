"""Licence detection that matches names, notices and identifier tags in a single Aho-Corasick pass."""

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from meteomart.llm.batches import limit_arrow_batch_size
from meteomart.llm.columns import sanitize_utf8, with_struct_fields
from meteomart.llm.licence_expressions import FAMILY_TERMS, OTHER, Terms, evaluate

# Licence names whose match positions are reported, mapped to their families.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Other licence names.
NAME_PHRASES = {
    "mit licence": "mit",
    "apache licence": "apache",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "all rights reserved": "proprietary",
}
# Phrases from standard licence notices.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache",
    "under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "free and unencumbered software released into the public domain": "unlicense",
}
# Tags that precede a licence expression in source files and Python package metadata.
TAG_PHRASES = ("spdx license identifier", "license expression")

NAME_SCORE = 0.6
NOTICE_SCORE = 0.9
TAG_SCORE = 1.0

_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "base_words": pa.list_(pa.int64()),
        "base_labels": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "expressions": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)
_SPACE = ord(" ")
# Lower-cases ASCII letters, keeps digits and non-ASCII bytes, and replaces everything else with a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# Matches a tag's last word and colon, then captures the candidate expression up to the end of the line or comment.
_TAG_EXPRESSION_PATTERN = re.compile(
    rb"\w+[ \t]*:[ \t]*((?:[A-Za-z0-9.+:() \t-]*[A-Za-z0-9+()])?)"
)


class LicenceScanner:
    """Matches licence phrases on whole words, ignoring case, punctuation and line breaks within a phrase."""

    def __init__(self, base_phrases: dict[str, str]):
        self._base = {
            self._words(phrase.encode()): label
            for phrase, label in base_phrases.items()
        }
        builtin_labels = {
            self._words(phrase.encode()): label
            for phrase, label in (NAME_PHRASES | NOTICE_PHRASES).items()
        }
        self._labels = builtin_labels | self._base
        self._automaton = ahocorasick.Automaton()
        for phrase in [
            *self._labels,
            *(self._words(tag.encode()) for tag in TAG_PHRASES),
        ]:
            self._automaton.add_word(phrase, phrase)
        self._automaton.make_automaton()

    @staticmethod
    def _words(text: bytes) -> str:
        """Normalise text to words with a single space before and after each, decoded as one character per byte."""
        return b" ".join(
            [b"", *text.translate(_WORD_TRANSLATION_TABLE).split(), b""]
        ).decode("latin-1")

    def _places(self, words: str) -> Iterator[tuple[int, int, str]]:
        """Yield (first word index, last word index, phrase) for every match."""
        previous_end, space_count = 0, 0
        for end, phrase in self._automaton.iter(words):
            space_count += words.count(" ", previous_end, end)
            previous_end = end
            yield space_count - phrase.count(" ") + 1, space_count - 1, phrase

    def _phrase_terms(self, matches: list[tuple[int, int, str]]) -> dict[str, Terms]:
        """Return terms by label, skipping matches nested in a longer one, such as the GPL's name in the LGPL's."""
        terms, max_end = {}, -1
        for _, end, phrase in sorted(matches, key=lambda match: (match[0], -match[1])):
            if end > max_end:
                terms[self._labels[phrase]] = FAMILY_TERMS.get(
                    self._labels[phrase], Terms.UNKNOWN
                )
                max_end = end
        return terms

    def scan(self, text: bytes) -> dict:
        words = self._words(text)
        matches = list(self._places(words))
        labelled_matches = [match for match in matches if match[2] in self._labels]
        labels = {self._labels[phrase] for _, _, phrase in labelled_matches}
        scores = [
            NOTICE_SCORE if phrase.strip() in NOTICE_PHRASES else NAME_SCORE
            for _, _, phrase in labelled_matches
        ]
        terms = self._phrase_terms(labelled_matches)
        # "All rights reserved" often precedes an open licence that overrides it, so use it only as a fallback.
        proprietary_terms = terms.pop("proprietary", None)

        expressions = _extract_tagged_expressions(
            text, [end for _, end, phrase in matches if phrase not in self._labels]
        )
        for expression in expressions:
            try:
                evaluation = evaluate(expression)
            except ValueError:
                labels.add(OTHER)
                terms[expression] = Terms.UNKNOWN
                scores.append(NAME_SCORE)
            else:
                labels |= evaluation.families
                terms[expression] = evaluation.terms
                scores.append(TAG_SCORE)

        strictest_terms = max(terms.values(), default=proprietary_terms)
        return {
            "n_words": words.count(" ") - 1,
            "base_words": sorted(
                start for start, _, phrase in labelled_matches if phrase in self._base
            ),
            "base_labels": sorted(
                {
                    self._base[phrase]
                    for _, _, phrase in labelled_matches
                    if phrase in self._base
                }
            ),
            "labels": sorted(labels),
            "expressions": expressions,
            "terms": None if strictest_terms is None else strictest_terms.name.lower(),
            "score": max(scores, default=0.0),
        }


def _extract_tagged_expressions(text: bytes, tag_end_indices: list[int]) -> list[str]:
    """Return the distinct expressions, verbatim, that follow the tags ending at the given word indices."""
    if not tag_end_indices:
        return []
    in_word = (
        np.frombuffer(b" " + text.translate(_WORD_TRANSLATION_TABLE), np.uint8)
        != _SPACE
    )
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    matches = (
        _TAG_EXPRESSION_PATTERN.match(text, start)
        for start in word_starts[tag_end_indices].tolist()
    )
    return list(dict.fromkeys(match[1].decode() for match in matches if match))


def scan_licences(
    docs: DataFrame,
    text_column: str = "text",
    base_phrases: dict[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan each full text for licences and add these columns, overwriting any with the same names.

    - ``n_words``: the number of runs of ASCII letters, digits and non-ASCII characters.
    - ``base_words`` and ``base_labels``: the zero-based word indices where base phrases start, and their labels.
    - ``labels``: the base labels plus the families of all other names, notices and tags, deduplicated and sorted.
    - ``expressions``: the expressions that follow tags. A malformed one gets the label ``other`` and unknown terms.
    - ``terms``: the most restrictive terms found, with each expression resolved to its least restrictive option.
    - ``score``: the highest match confidence, from 1 for a valid tag down to 0 for no match.

    Null or empty text yields zero words, empty lists and null terms. Duplicate rows are preserved, and no shuffle
    is needed.
    """

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenceScanner(base_phrases)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], _RESULT_TYPE)

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(
        docs, scan_batches(sanitize_utf8(text_column).cast("binary"))
    )
