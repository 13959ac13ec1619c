import pytest
from pyspark.sql.functions import col, count_if

from meteomart.operators import lookups
from meteomart.plans.catalogue import load_statement
from tests.builders import table, collect_sorted_tuples
from tests.comparison import QUERIES, assert_same_rows, run_sql
from tests.physical import get_physical_plan


def test_prefilter_keeps_all_matches_with_few_false_positives_at_eight_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "FILTER_WORDS", 256)
    keys = spark.range(2_048).select(col("id").cast("int"))
    filtered_df = lookups.prefilter_by_keys(spark.range(102_048), keys, ["id"])
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < 2_048), count_if(col("id") >= 2_048)
    ).first()
    assert true_positives == 2_048
    assert 0 < false_positives < 5_000


@pytest.mark.parametrize("broadcast_limit", [lookups.MAX_BROADCAST_BYTES, -1])
def test_join_lookup_matches_plain_join_with_saturated_filter_and_null_duplicate_or_no_keys(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr(lookups, "FILTER_WORDS", 1)
    df = table(
        spark,
        "key long, text string",
        [(1, "a"), (1, "a"), (2, "b"), (-1, "c"), (None, "d")],
    )
    keys = table(spark, "key long", [(key,) for key in (None, 2, *range(500))])
    assert collect_sorted_tuples(lookups.join_lookup(df, keys, ["key"])) == [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
    ]
    assert collect_sorted_tuples(
        lookups.join_lookup(df, keys, ["key"], "left_semi")
    ) == [(1, "a"), (1, "a"), (2, "b")]
    assert collect_sorted_tuples(lookups.join_lookup(df, keys.limit(0), ["key"])) == []


@pytest.mark.parametrize("name", ["read_manifest_chunks", "usable_responses"])
def test_text_rows_are_prefiltered_before_shuffle_join_with_large_lookup(
    spark, data_folder, monkeypatch, name
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    tables_dir = data_folder / "sf0.001"
    result = QUERIES[name](spark, str(tables_dir))
    plan_above_scan = get_physical_plan(result).split("FileScan")[0]
    assert (
        "BroadcastHashJoin [pmod(xxhash64"
        in plan_above_scan.split("Exchange hashpartitioning")[1]
    )
    assert_same_rows(result.toArrow(), run_sql(load_statement(name), tables_dir))
