"""Tests for how many hourly rows the operators sort and shuffle, which drives the cost of a large history."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, input_file_name, lit, udf, when

from meteomart import storage
from meteomart.operators import climate, lookups, merge, quality
from meteomart.operators.cleaning import parse_times, sort_history
from meteomart.plans.history import queries
from meteomart.plans.mart import queries as mart_queries
from meteomart.schema import FIELD_COLUMNS, HISTORY_SCHEMA
from meteomart.session import limit_split_size
from meteomart.sinks import history_store, mart_store
from meteomart.sources import tables as input_tables
from meteomart.storage import store
from tests.builders import raw_history, override_settings, collect_sorted_tuples
from tests.physical import (
    get_physical_plan,
    count_range_shuffle_map_tasks,
    collect_operator_metrics,
)


def constant_hourly_history(spark, days):
    """Build `days` days of hourly rows for one province from 1 January 2023, with every field set to 1."""
    return spark.range(0, 24 * days, numPartitions=4).select(
        col("id").alias("row_id"),
        when(col("id") >= 0, "A").alias("province_name"),
        *(
            when(col("id") >= 0, 1).cast(HISTORY_SCHEMA[name].dataType).alias(name)
            for name in FIELD_COLUMNS
        ),
        expr("timestamp_ntz '2023-01-01' + make_dt_interval(0, int(id))").alias(
            "observed_at"
        ),
    )


@pytest.fixture(scope="module")
def history(spark):
    """Return 2,400 hourly rows plus later duplicates of the first three with a different temperature."""
    hourly_df = constant_hourly_history(spark, 100)
    revised_df = hourly_df.filter("row_id < 3").withColumns(
        {"row_id": col("row_id") + 2400, "temperature_2m": lit(2.0)}
    )
    return store(hourly_df.union(revised_df))


@pytest.fixture(scope="module")
def tables(history, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    history.withColumn("observed_at", col("observed_at").cast("string")).write.parquet(
        f"{folder}/weather_history.parquet"
    )
    return str(folder)


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Yield a function listing (column count, row count) per shuffle in its arguments and in prior writes and checkpoints."""
    shuffle_stats, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def record_shuffles(*dfs):
        for df in dfs:
            operator_metrics = collect_operator_metrics(df.select("*"))
            shuffle_stats.extend(
                (width, metrics["shuffleRecordsWritten"])
                for name, width, metrics in operator_metrics
                if name == "Exchange"
            )
        return shuffle_stats

    def instrument(action):
        def wrapper(df):
            record_shuffles(df)
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", instrument(checkpoint))
    monkeypatch.setattr(df_class, "write", property(instrument(write)))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield record_shuffles


def count_full_width_rows(shuffle_stats):
    return sum(
        row_count for width, row_count in shuffle_stats if width >= len(FIELD_COLUMNS)
    )


def test_rain_windows_span_quarters_without_exploding_rows_per_duration(spark):
    is_storm = col("observed_at").cast("date").between("2023-03-31", "2023-04-01")
    hourly_df = constant_hourly_history(spark, 365).withColumn(
        "precipitation", is_storm.cast("double")
    )
    maxima = climate.rain_intensity_maxima(hourly_df, (1, 24, 72))
    assert (
        max(
            metrics.get("numOutputRows", 0)
            for _, _, metrics in collect_operator_metrics(maxima)
        )
        < 1.1 * 8760
    )
    assert collect_sorted_tuples(maxima) == [
        ("A", 2023, 1, 8760, 1, datetime(2023, 3, 31)),
        ("A", 2023, 24, 8737, 24, datetime(2023, 3, 31, 23)),
        ("A", 2023, 72, 8689, 48, datetime(2023, 4, 1, 23)),
    ]


def test_find_ignored_revisions_shuffles_only_days_with_duplicates(history, shuffles):
    revisions = quality.find_ignored_revisions(history, "row_id")
    assert sum(row_count for _, row_count in shuffles(revisions)) < 240
    actual = collect_sorted_tuples(
        revisions, "row_id", "field", "kept_value", "revised_value"
    )
    assert actual == [(row_id, "temperature_2m", 1, 2) for row_id in range(2400, 2403)]


def test_merge_shuffles_only_days_with_duplicates(spark, history, shuffles):
    merged_df = merge.merge_history(
        history,
        constant_hourly_history(spark, 101).filter("row_id >= 2399"),
        ["row_id"],
    )
    assert count_full_width_rows(shuffles(merged_df)) <= 2 * 24 + 4
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        constant_hourly_history(spark, 101).drop("row_id")
    )


def test_skewed_hour_is_deduplicated_before_sort(spark, history, shuffles, monkeypatch):
    monkeypatch.setattr(merge, "CROWDED_SURPLUS", 100)
    first_hour = expr("timestamp_ntz '2023-01-01'")
    skewed_df = history.withColumns(
        {"row_id": col("row_id") + 5000, "observed_at": first_hour}
    )
    sorted_df = sort_history(
        merge.dedupe_keep_first(history.union(skewed_df), ["row_id"], for_sorting=True)
    )
    assert count_full_width_rows(shuffles(sorted_df)) < 2500
    assert sorted_df.collect() == constant_hourly_history(spark, 100).collect()


def test_append_shuffles_new_rows_once(spark, history, shuffles, tmp_path):
    path = str(tmp_path / "history")
    history_store.append_history(history.filter("row_id < 30"), path, ["row_id"])
    history_store.append_history(history, path, ["row_id"])
    assert count_full_width_rows(shuffles()) < 1.1 * 2400
    assert collect_sorted_tuples(
        history_store.read_history(spark, path)
    ) == collect_sorted_tuples(constant_hourly_history(spark, 100).drop("row_id"))


def test_append_expensive_batch_evaluates_input_once(spark, history, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(name):
        call_count.add(1)
        return name

    path = str(tmp_path / "history")
    history_store.append_expensive_batch(
        history.withColumn("province_name", count_calls("province_name")),
        path,
        ["row_id"],
    )
    assert (call_count.value, history_store.read_history(spark, path).count()) == (
        2403,
        2400,
    )


def test_daily_mismatches_aggregate_without_sort_and_check_every_stated_value(
    spark, checkpointed_plans
):
    stated_max = when(col("row_id") < 24, col("row_id") % 4).otherwise(1.0)
    mismatches = quality.daily_field_mismatches(
        constant_hourly_history(spark, 3).withColumn(
            "daily_temperature_2m_max", stated_max
        )
    )
    mismatches = mismatches.filter(col("field") == "daily_temperature_2m_max")
    assert not any(
        "ObjectHashAggregate" in plan
        for plan in (*checkpointed_plans, get_physical_plan(mismatches))
    )
    assert collect_sorted_tuples(mismatches, "stated_value", "hourly_value") == [
        (0, 1),
        (2, 1),
        (3, 1),
    ]


def test_reconcile_uploads_shuffles_only_uploaded_days_of_history(history, shuffles):
    uploaded_df = history.filter("row_id < 48 OR row_id >= 2400").withColumn(
        "bucket_name", lit("bucket")
    )
    report = quality.reconcile_uploads(
        uploaded_df, merge.dedupe_keep_first(history, ["row_id"])
    )
    assert count_full_width_rows(shuffles(report)) < 240
    assert collect_sorted_tuples(report) == [("bucket", 51, 48, 3, 0, 0)]


def test_dedupe_ranks_only_days_with_duplicates(history):
    deduped_df = merge.dedupe_keep_first(history, ["row_id"])
    assert (
        max(
            metrics["numOutputRows"]
            for name, _, metrics in collect_operator_metrics(deduped_df)
            if name == "WindowGroupLimit"
        )
        <= 27
    )
    assert collect_sorted_tuples(deduped_df, "row_id") == [
        (row_id,) for row_id in range(2400)
    ]


@pytest.mark.parametrize("for_sorting", [False, True])
def test_dedupe_keeps_sub_hour_timestamps_distinct_and_treats_nulls_as_equal(
    spark, for_sorting
):
    timestamps = [
        "2024-01-01 00:00",
        "2024-01-01 00:30",
        None,
        None,
        "2024-01-01 00:30",
        "2024-01-02 00:00",
    ]
    df = parse_times(
        raw_history(
            spark,
            *((name, timestamp) for name in ("A", None) for timestamp in timestamps),
        )
    )
    deduped_df = merge.dedupe_keep_first(df, ["row_id"], for_sorting)
    assert [row_id for (row_id,) in collect_sorted_tuples(deduped_df, "row_id")] == [
        0,
        1,
        2,
        5,
        6,
        7,
        8,
        11,
    ]


@pytest.fixture
def sorted_parts(spark, monkeypatch, tmp_path):
    """Yield a function counting the mart's hourly part files, in a session that defaults to one input partition."""
    monkeypatch.setattr(mart_store, "SORTED_SPLIT_BYTES", 2**20)
    monkeypatch.setattr(
        mart_queries, "scratch_folder", lambda spark, purpose: str(tmp_path)
    )
    with override_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "1g",
        },
    ):
        yield lambda: len(list(tmp_path.glob("*/raw_weather/part-*")))
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_statistics_cover_all_sorted_partitions(spark, tables, sorted_parts):
    statistics = mart_queries.mart_statistics(spark, tables)
    assert sorted_parts() >= 4
    assert collect_sorted_tuples(
        statistics, "raw_weather_rows", "daily_facts_rows"
    ) == [(2403, 100)]


def test_day_split_across_partitions_produces_one_fact_row(spark, tables, sorted_parts):
    facts = mart_queries.materialize_mart(spark, tables)
    assert sorted_parts() >= 4
    assert collect_sorted_tuples(facts, "record_count") == [(24,)] * 99 + [(27,)]


def test_views_cover_all_sorted_partitions(spark, tables, sorted_parts):
    monthly_df = mart_queries.register_views(spark, tables)
    assert sorted_parts() >= 4
    assert collect_sorted_tuples(monthly_df, "month", "total_rainfall") == [
        (1, 747),
        (2, 672),
        (3, 744),
        (4, 240),
    ]


@pytest.fixture
def senders(spark, monkeypatch):
    """Yield map task counts per range shuffle in full-width writes, in a session that defaults to one input partition."""
    map_task_counts = []
    df_class = type(spark.range(0))
    write = df_class.write.fget

    def record_map_tasks(df):
        if len(df.columns) >= len(FIELD_COLUMNS):
            map_task_counts.extend(count_range_shuffle_map_tasks(df.select("*")))
        return write(df)

    monkeypatch.setattr(df_class, "write", property(record_map_tasks))
    split_settings = {
        "minPartitionNum": "1",
        "maxPartitionBytes": "1g",
        "openCostInBytes": "16m",
    }
    with override_settings(
        spark,
        {f"spark.sql.files.{name}": value for name, value in split_settings.items()},
    ):
        yield map_task_counts
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


@pytest.mark.parametrize("publish", [queries.upload_chunks])
def test_published_history_sort_uses_multiple_map_tasks(
    spark, tables, senders, publish
):
    published_df = publish(spark, tables)
    assert min(senders) >= 4
    assert collect_sorted_tuples(published_df) == collect_sorted_tuples(
        constant_hourly_history(spark, 100).drop("row_id")
    )


def test_limit_split_size_preserves_smaller_session_setting(spark):
    with override_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1m"}
    ), limit_split_size(spark):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(2**20)


def test_append_scales_range_partitions_with_row_count(
    spark, history, senders, monkeypatch, tmp_path
):
    rows_per_range = 800 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(merge, "ROWS_PER_RANGE", rows_per_range)
    path = str(tmp_path / "history")
    history_store.append_history(history, path, ["row_id"])

    stored_df = history_store.read_history(spark, path)
    assert (
        max(
            row_count
            for _, row_count in stored_df.groupBy(input_file_name()).count().collect()
        )
        < 2 * rows_per_range
    )
    assert min(senders) >= 4
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        constant_hourly_history(spark, 100).drop("row_id")
    )


@pytest.fixture
def one_row_group(spark, tables, sorted_parts, monkeypatch, tmp_path_factory):
    """Write the history as a single row group and lower the limits so its 2,403 rows exceed one split."""
    folder = tmp_path_factory.mktemp("one_row_group")
    history = input_tables.read_table(spark, tables, "weather_history")
    history.coalesce(1).write.parquet(f"{folder}/weather_history.parquet")
    monkeypatch.setattr(input_tables, "MAX_SPLIT_ROWS", 1000)
    monkeypatch.setattr(mart_store, "SORTED_SPLIT_BYTES", 2**13)
    monkeypatch.setitem(storage._STORED_TABLE_OPTIONS, "parquet.block.size", 2**12)
    return str(folder)


def test_oversized_row_group_is_sorted_by_multiple_tasks(
    spark, one_row_group, sorted_parts
):
    facts = mart_queries.materialize_mart(spark, one_row_group)
    assert sorted_parts() >= 4
    assert collect_sorted_tuples(facts, "record_count") == [(24,)] * 99 + [(27,)]


def test_ensure_splittable_is_noop_for_small_row_groups(spark, tables):
    history = input_tables.read_table(spark, tables, "weather_history")
    assert input_tables.ensure_splittable(history) is history


def test_views_cover_all_rows_of_oversized_row_group(spark, one_row_group):
    monthly_df = mart_queries.register_views(spark, one_row_group)
    rows_per_file = [
        row_count
        for _, row_count in spark.table("raw_weather")
        .groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert max(rows_per_file) <= 1000 and sum(rows_per_file) == 2403
    assert collect_sorted_tuples(monthly_df, "month", "total_rainfall") == [
        (1, 747),
        (2, 672),
        (3, 744),
        (4, 240),
    ]


@pytest.mark.parametrize("open_cost", ["4m", "1"])
def test_sorted_partitions_respect_row_limit_for_highly_compressed_input(
    spark, tables, monkeypatch, open_cost
):
    monkeypatch.setattr(input_tables, "MAX_SPLIT_ROWS", 500)
    with override_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": open_cost,
        },
    ):
        monthly_df = mart_queries.register_views(spark, tables)
        assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost
    rows_per_file = [
        row_count
        for _, row_count in spark.table("raw_weather")
        .groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert max(rows_per_file) <= 500 and sum(rows_per_file) == 2403
    assert collect_sorted_tuples(monthly_df, "month", "total_rainfall") == [
        (1, 747),
        (2, 672),
        (3, 744),
        (4, 240),
    ]
