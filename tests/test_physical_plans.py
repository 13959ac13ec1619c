"""Physical plan tests for the optimizations that keep operators fast on large or skewed data."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    format_string,
    lit,
    nullif,
    row_number,
    sha2,
    when,
    xxhash64,
)

from meteomart.operators import lookups, neighbours
from meteomart.operators.cleaning import filter_province
from meteomart.operators.locations import add_locations
from meteomart.operators.manifests import find_orphaned_chunks
from meteomart.operators.merge import dedupe_keep_first
from meteomart.operators.outcomes import committable_blocks
from meteomart.operators.quality import find_ignored_revisions, reconcile_uploads
from meteomart.operators.star import assign_location_ids, attach_location_id
from meteomart.schema import FIELD_COLUMNS
from meteomart.sources.tables import read_table, repartition_small_table
from tests.builders import manifest, override_settings
from tests.comparison import QUERIES
from tests.physical import get_physical_plan, find_unscalable_operators

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows behave like gigabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def final_plan(spark, data_folder):
    def get_final_plan(query_name):
        with override_settings(
            spark,
            {
                "spark.sql.maxMetadataStringLength": "5000",
                "spark.sql.debug.maxToStringFields": "500",
            },
        ):
            result_df = QUERIES[query_name](spark, str(data_folder / "sf0.001"))
            result_df.collect()
            return get_physical_plan(result_df)

    return get_final_plan


def test_plan_check_detects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(3)
    assert find_unscalable_operators(get_physical_plan(df.crossJoin(df)))
    assert find_unscalable_operators(
        get_physical_plan(df.select(row_number().over(Window.orderBy("id"))))
    )


def test_monthly_summary_prunes_to_two_keys_and_seven_measures_and_parses_timestamps_once(
    final_plan,
):
    plan = final_plan("weather_monthly_summary")
    assert plan.split("ReadSchema: ")[1].splitlines()[0].count(":") == 2 + 7
    assert plan.count("RLIKE") == 1
    assert "Join" not in plan


def test_province_filter_is_pushed_down(spark, data_folder):
    history_df = read_table(spark, str(data_folder / "sf0.001"), "weather_history")
    assert "EqualTo(province_name,Huế)" in get_physical_plan(
        filter_province(history_df, "Huế")
    )


def test_validation_needs_no_shuffle(final_plan):
    plan = final_plan("validate_responses")
    assert "Exchange" not in plan and "EqualTo(http_status,200)" in plan


@pytest.mark.parametrize(
    "name", ["fetch_outcomes", "committable_blocks", "collector_run_report"]
)
def test_response_bodies_are_scanned_and_validated_once(final_plan, name):
    plan = final_plan(name)
    assert plan.count("FileScan") == 1
    assert plan.count("from_json(StructField(hourly") == 1


@pytest.mark.parametrize("name", ["fetch_outcomes", "dedupe_keep_first"])
def test_partial_deduplication_runs_before_single_shuffle(final_plan, name):
    _, before_shuffle = final_plan(name).split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in before_shuffle


def test_duplicate_place_names_are_aggregated_before_any_shuffle(spark, data_folder):
    locations_df, place_names_df, gazetteer_df = (
        read_table(spark, str(data_folder / "sf0.001"), name)
        for name in ("locations", "place_names", "gazetteer")
    )
    with override_settings(spark, LARGE_DATA_SETTINGS):
        plan = get_physical_plan(
            add_locations(locations_df, place_names_df, gazetteer_df)
        )
    plan_above_scan = plan[: plan.index("place_names")]
    assert plan_above_scan.rindex("HashAggregate") > plan_above_scan.rindex("Exchange")


def test_table_with_enough_partitions_is_not_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        repartition_small_table(spark.range(0, 1000, numPartitions=cores))
    )


def skewed_rows(spark, num_rows=30_000):
    """Return rows with an ``id``, a unique ``payload`` and a ``key`` that is 0 for a third of them."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    payload = sha2(col("id").cast("string"), 256)
    return spark.range(0, num_rows, numPartitions=16).select(
        "id", key.alias("key"), payload.alias("payload")
    )


def uses_skew_join(df):
    df.collect()
    return "skew=true" in get_physical_plan(df)


def test_committable_blocks_uses_skew_join_for_skewed_province(spark):
    outcomes_df = skewed_rows(spark).select(
        "payload",
        lit(date(2025, 1, 1)).alias("run_date"),
        col("key").cast("string").alias("province_name"),
        date_from_unix_date(col("id").cast("int")).alias("block_start"),
        when(col("id") % 7 == 0, "exhausted").otherwise("ok").alias("outcome"),
    )
    with override_settings(spark, LARGE_DATA_SETTINGS):
        assert uses_skew_join(committable_blocks(outcomes_df))


def test_attach_location_id_uses_skew_join_for_skewed_province(spark):
    hourly_df = skewed_rows(spark).select(
        "payload", col("key").cast("string").alias("province_name")
    )
    with override_settings(spark, LARGE_DATA_SETTINGS):
        assert uses_skew_join(
            attach_location_id(
                hourly_df,
                assign_location_ids(hourly_df.select("province_name").distinct()),
            )
        )


def history_with_skewed_hour(spark, num_rows):
    return skewed_rows(spark, num_rows).select(
        "id",
        col("payload").alias("bucket_name"),
        nullif(col("key").cast("string"), lit("1")).alias("province_name"),
        expr("timestamp_ntz '2024-01-01' + make_dt_interval(0, int(key))").alias(
            "observed_at"
        ),
        *(col("id").cast("double").alias(name) for name in FIELD_COLUMNS),
    )


def test_reconcile_uploads_uses_skew_join_for_skewed_hour(spark):
    history_df = history_with_skewed_hour(spark, 30_000)
    with override_settings(spark, LARGE_DATA_SETTINGS):
        assert uses_skew_join(
            reconcile_uploads(history_df, dedupe_keep_first(history_df, ["id"]))
        )


def test_find_ignored_revisions_uses_skew_join_for_skewed_hour(spark):
    with override_settings(spark, LARGE_DATA_SETTINGS):
        assert uses_skew_join(
            find_ignored_revisions(history_with_skewed_hour(spark, 3_000), "id").select(
                "field"
            )
        )


def test_find_orphaned_chunks_uses_skew_join_for_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    file_prefix = when(col("id") % 7 == 0, "metadata_").otherwise("chunk_")
    files_df = skewed_rows(spark).select(
        col("key").cast("string").alias("bucket_name"),
        format_string("weather_data/%s%s.csv", file_prefix, "payload").alias(
            "file_path"
        ),
        lit(None).alias("modified_at"),
        lit(manifest("a")).alias("file_text"),
    )
    with override_settings(spark, LARGE_DATA_SETTINGS):
        assert uses_skew_join(find_orphaned_chunks(files_df))


def scatter_locations(df, lat, lon, max_offset_degrees):
    def jitter_coordinate(centre, seed):
        return F.round(
            centre + xxhash64("key", lit(seed)) / 2.0**63 * max_offset_degrees, 4
        )

    return df.select(
        "payload", jitter_coordinate(lat, 1), jitter_coordinate(lon, 2)
    ).toDF("province_name", "lat", "lon")


def test_nearest_locations_uses_skew_join_for_skewed_coordinates(spark):
    with override_settings(spark, LARGE_DATA_SETTINGS):
        assert uses_skew_join(
            neighbours.nearest_locations(
                scatter_locations(skewed_rows(spark, 9_000), 16, 106, 5)
            )
        )


DENSE_LAYOUTS = {
    "a city among remote places": (
        "21 + a * if(id % 3 = 0, 0.01, 60)",
        "105 + b * if(id % 3 = 0, 0.01, 60)",
    ),
    "within a metre": ("16 + a * 4e-6", "108 + b * 4e-6"),
    "within a metre, named from south to north": (
        "16 + conv(left(payload, 8), 16, 10) * 2e-15",
        "108 + b * 4e-6",
    ),
    "a pole": ("90D", "b * 180"),
}


@pytest.mark.parametrize("layout", DENSE_LAYOUTS)
def test_neighbour_comparisons_scale_linearly_for_dense_layouts(
    spark, monkeypatch, layout
):
    num_locations = 6_000
    pair_counts = []
    original_with_found = neighbours._with_found

    def spy_with_found(pairs_df):
        pair_counts.append(pairs_df.count())
        return original_with_found(pairs_df)

    monkeypatch.setattr(neighbours, "_with_found", spy_with_found)
    df = skewed_rows(spark, num_locations).withColumns(
        {name: xxhash64("id", lit(name)) / 2.0**63 for name in "ab"}
    )
    locations_df = df.selectExpr("payload", *DENSE_LAYOUTS[layout]).toDF(
        "province_name", "lat", "lon"
    )
    assert neighbours.nearest_locations(locations_df).count() == 3 * num_locations
    assert sum(pair_counts) < 100 * num_locations
