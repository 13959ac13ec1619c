import pytest
from pyspark.sql.functions import bool_and, col, count_distinct

import corpus_pipeline
from meteomart.llm import bpe, queries
from meteomart.storage import store
from tests.builders import table, collect_sorted_tuples
from tests.llm.corpora import replace_words, random_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def results_by_stage(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = store(stage(spark, docs, ""))
    return results


def collect_doc_ids(docs):
    return [doc_id for doc_id, in collect_sorted_tuples(docs, "doc_id")]


def test_applies_every_stage_to_edge_case_rows(spark):
    original = random_text(300, 1)
    # The email address is synthetic test data.
    rows = [
        (1, original, "aa", "web", 0),
        (1, original, "aa", "web", 0),
        (2, replace_words(original, 1, 1), "aa", "books", None),
        (3, f"{random_text(40, 2, 'ee')} someone@example.org", "ee", "web", 0),
        (4, None, "aa", "web", None),
        (5, "", None, None, 0),
        (6, "123 456", "ee", "web", 7),
        (7, random_text(50_000, 3, "ee"), None, None, 0),
        (None, random_text(40, 4), "aa", "books", 0),
    ]
    docs = with_conflicting_columns(table(spark, SCHEMA, rows))
    results = results_by_stage(spark, docs)

    assert all(
        results[name].dtypes == docs.dtypes for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert collect_doc_ids(results["language_id"]) == [1, 1, 2, 3, 7, None]
    assert collect_doc_ids(results["near_dedup"]) == [1, 3, 7, None]
    redacted_text = f"{random_text(40, 2, 'ee')} [EMAIL]"
    assert collect_sorted_tuples(
        results["pii"].filter("doc_id = 3"), "text", "n_chars"
    ) == [(redacted_text, len(redacted_text))]
    assert (
        collect_doc_ids(results["mix"])
        == collect_doc_ids(results["bpe"])
        == [1, 1, 3, 3, 7, None, None]
    )
    decoded = bpe.decode(results["bpe"], queries.load_vocabulary()).select(
        "doc_id", col("decoded").cast("string")
    )
    assert collect_sorted_tuples(decoded) == collect_sorted_tuples(
        results["mix"], "doc_id", "text"
    )


def test_every_stage_handles_empty_input(spark):
    assert [
        result.count()
        for result in results_by_stage(spark, table(spark, SCHEMA, [])).values()
    ] == [0] * 5


def test_full_pipeline_retains_most_documents_and_round_trips(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    tokens_df = corpus_pipeline.run(spark, folder)
    doc_count, round_trips = tokens_df.agg(
        count_distinct("doc_id"), bool_and("round_trips")
    ).first()
    assert round_trips
    assert doc_count == pytest.approx(
        0.8 * queries.read_documents(spark, folder).count(), rel=0.15
    )
