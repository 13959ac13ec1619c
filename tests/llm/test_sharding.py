import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from meteomart.llm import queries
from meteomart.llm.sharding import (
    assign_shards,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    preserved_columns,
    with_conflicting_columns,
)


@pytest.fixture
def records(spark):
    return spark.range(20_000).select(col("id").alias("doc_id"))


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_tuples(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_sizes_are_proportional_to_weights(records):
    sharded_df = assign_shards(records, [1, 0, 3, 4])
    assert_contiguous_slots(sharded_df)
    assert dict(sharded_df.groupBy("shard").count().collect()) == pytest.approx(
        {0: 2500, 2: 7500, 3: 10_000}, rel=0.05
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(records):
    moves = Counter(
        shard
        for shard, in collect_sorted_tuples(
            find_shard_moves(records, [1] * 4, [1] * 5), "new_shard"
        )
    )
    assert moves == pytest.approx({4: 4000}, rel=0.05)


def test_removing_shard_moves_only_its_records(records):
    assert set(
        collect_sorted_tuples(
            find_shard_moves(records, [1, 1, 1], [1, 0, 1]), "shard", "new_shard"
        )
    ) == {(1, 0), (1, 2)}


def test_assignment_is_independent_of_partitioning_and_key_type(records):
    int_key_df = records.repartition(5).withColumn("doc_id", col("doc_id").cast("int"))
    assert collect_sorted_tuples(
        assign_shards(int_key_df, [1, 2])
    ) == collect_sorted_tuples(assign_shards(records, [1, 2]))


def test_null_and_duplicate_keys_get_same_shard_and_distinct_slots(spark):
    sharded_df = assign_shards(
        documents(
            spark, [(None, "a"), (None, None), (7, ""), (7, ""), (7, "x" * 10**6)]
        ),
        [1] * 3,
    )
    assert_contiguous_slots(sharded_df)
    assert sharded_df.count() == 5
    assert len(set(collect_sorted_tuples(sharded_df, "doc_id", "shard"))) == 2


def test_handles_empty_input_and_conflicting_columns(spark):
    assert assign_shards(documents(spark, []), [1]).collect() == []
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, [(1, "a")])), [1]
    )
    assert preserved_columns(sharded_df) == set(CONFLICTING_COLUMN_NAMES) - {
        "shard",
        "slot",
    }


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", weights)


def test_shards_round_trip_through_parquet(spark, records, tmp_path):
    write_shards(records, [1, 1], str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        stored_df, "doc_id", "shard", "slot"
    ) == collect_sorted_tuples(assign_shards(records, [1, 1]))


def test_query_assigns_every_document_to_a_shard(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    layout_df = queries.shard_layout(spark, folder)
    texts = collect_sorted_tuples(
        queries.read_documents(spark, folder), "doc_id", "text"
    )
    assert collect_sorted_tuples(layout_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert_contiguous_slots(layout_df)
    moves = set(collect_sorted_tuples(layout_df, "shard", "grown_shard"))
    assert {shard for shard, _ in moves} == set(range(16))
    assert {new_shard for shard, new_shard in moves if new_shard != shard} == {16}
