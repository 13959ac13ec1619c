import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from meteomart.operators.changes import count_changed_rows
from meteomart.operators.cleaning import clean_history
from meteomart.operators.export_listing import (
    EXPORTED_OBJECTS,
    group_export_folders,
    build_export_manifest,
)
from meteomart.operators.star import aggregate_days, build_star
from meteomart.operators.views import build_mart_objects
from meteomart.schema import EXPORT_FILE_SCHEMA
from meteomart.sinks import exports
from tests.builders import raw_history, table, temperature, collect_sorted_tuples

MB = 2**20
OBJECTS = list(EXPORTED_OBJECTS)


def build_export_folders(spark, sizes):
    return group_export_folders(table(spark, EXPORT_FILE_SCHEMA, sizes.items()))


def load_manifests(folder):
    return [
        json.loads(line)
        for part in folder.glob("*.json")
        for line in part.read_text().splitlines()
    ]


def test_sizes_round_half_to_even_and_total_sums_rounded_sizes(spark):
    sizes = dict(zip(reversed(OBJECTS), [MB // 8, 3 * MB // 8, MB // 8 + 1, 5000, 0]))
    listing = {f"m.1/csv/2024-02-29/{name}.csv": size for name, size in sizes.items()}
    listing |= {f"m.1/parquet/2024-02-29/{name}.parquet": 5000 for name in OBJECTS}
    assert collect_sorted_tuples(
        build_export_manifest(build_export_folders(spark, listing))
    ) == [
        (
            "m.1",
            "csv",
            date(2024, 2, 29),
            OBJECTS[1:],
            [0, 0, 0.13, 0.38, 0.12],
            ["location_dim"],
            0.63,
        ),
        ("m.1", "parquet", date(2024, 2, 29), OBJECTS, [0] * 6, [], 0),
    ]


def test_ignores_paths_not_matching_export_layout(spark):
    valid_path = "m/csv/2024-01-31/date_dim.csv"
    replacements = [
        *(
            ("m/", "/"),
            ("m/", ""),
            ("m/", "a/m/"),
            ("csv", "json"),
            ("csv", "CSV"),
            (".csv", ".parquet"),
        ),
        *(
            ("01-31", "02-30"),
            ("01-31", "1-31"),
            ("2024", "0000"),
            ("date_dim", "raw_weather"),
            ("date", "Date"),
        ),
        *(
            (".csv", ".csv.tmp"),
            (".csv", ".csv\n"),
            (".csv", ".csv/part"),
            (".csv", ".csv/"),
            (".csv", "_csv"),
        ),
    ]
    assert build_export_folders(
        spark, {valid_path.replace(old, new): 1 for old, new in replacements}
    ).isEmpty()


def test_writes_json_manifest_with_nested_file_list(spark, tmp_path):
    path = 'm "1"/csv/2024-01-31/date_dim.csv'
    exports.write_manifests(
        build_export_folders(spark, {path: MB}), str(tmp_path / "json")
    )
    entry = {
        "name": "date_dim",
        "description": EXPORTED_OBJECTS["date_dim"],
        "file": path,
        "size_mb": 1,
    }
    assert load_manifests(tmp_path / "json") == [
        {
            "mart_name": 'm "1"',
            "file_format": "csv",
            "export_date": "2024-01-31",
            "files": [entry],
            "total_size_mb": 1,
        }
    ]


def test_edge_case_dates_round_trip_through_manifest(spark, tmp_path):
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    exports.write_manifests(
        build_export_folders(spark, {f"m/csv/{day}/date_dim.csv": 1 for day in days}),
        str(tmp_path / "json"),
    )
    manifests_df = exports.read_manifests(spark, str(tmp_path / "json"))
    assert collect_sorted_tuples(manifests_df.selectExpr("string(export_date)")) == [
        (day,) for day in days
    ]


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        (name, f"2024-01-0{day} 00:00", temperature(day / 3))
        for name in (' Huế, "a" ', None)
        for day in (1, 2)
    ]
    return build_star(aggregate_days(clean_history(raw_history(spark, *rows))))


@pytest.fixture
def target(tmp_path):
    return exports.ExportTarget(
        str(tmp_path), "mart", date(2025, 1, 10), "marts/v000001"
    )


@pytest.mark.parametrize(
    ("export", "file_format"),
    [(exports.export_parquet, "parquet"), (exports.export_csv, "csv")],
)
def test_export_writes_all_objects_and_manifest(
    spark, star, target, tmp_path, export, file_format
):
    results = export(star, target)
    assert [(result.name, result.status) for result in results] == [
        (name, "written") for name in OBJECTS
    ]
    for result, expected in zip(results, build_mart_objects(star).values()):
        assert (
            result.path
            == f"{tmp_path}/mart/{file_format}/2025-01-10/{result.name}.{file_format}"
        )
        assert collect_sorted_tuples(
            exports.read_export(spark, result.path, file_format, expected.schema)
        ) == collect_sorted_tuples(expected)

    (folder,) = tmp_path.glob(f"mart/manifest_{file_format}_*.json")
    (manifest,) = load_manifests(folder)
    assert manifest["mart_path"] == target.mart_path
    assert [f"{tmp_path}/{entry['file']}" for entry in manifest["files"]] == [
        result.path for result in results
    ]


def test_export_facts_writes_only_fact_table_without_manifest(star, target, tmp_path):
    exports.export_facts(star, target, "csv")
    assert [path.name for path in tmp_path.glob("mart/*")] == ["csv"]
    assert [path.name for path in tmp_path.glob("mart/csv/*/*.csv")] == [
        "weather_daily_facts.csv"
    ]
    with pytest.raises(ValueError, match="xlsx"):
        exports.export_facts(star, target, "xlsx")


def test_failed_object_is_reported_and_retry_completes_export(star, target):
    objects = {"location_dim": star.location_dim, "date_dim": star.date_dim}
    failing_df = star.location_dim.withColumn(
        "record_count", raise_error(lit("disk on fire")).cast("long")
    )
    results = exports.export_objects(
        {**objects, "location_dim": failing_df}, target, "parquet"
    )
    assert [result.status for result in results] == ["failed", "written"]
    with pytest.raises(RuntimeError, match="disk on fire"):
        exports.raise_on_failure(results)
    assert [
        result.status for result in exports.export_objects(objects, target, "parquet")
    ] == ["written", "kept"]


@pytest.mark.parametrize("earlier_format", ["parquet", "csv"])
def test_new_mart_version_replaces_same_date_exports_in_all_formats(
    spark, star, target, tmp_path, earlier_format
):
    exports.export_facts(star, target, earlier_format)
    exports.export_facts(
        star, replace(target, export_date=date(2025, 1, 9)), earlier_format
    )
    facts = star.weather_daily_facts.filter("day(date_key) = 1")
    new_target = replace(target, mart_path="marts/v000002")
    (result,) = exports.export_facts(
        replace(star, weather_daily_facts=facts), new_target
    )
    assert (result.status, collect_sorted_tuples(spark.read.parquet(result.path))) == (
        "written",
        collect_sorted_tuples(facts),
    )
    export_folders = {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("mart/[!_]*/2025-*")
    }
    assert export_folders == {
        f"mart/{earlier_format}/2025-01-09",
        "mart/parquet/2025-01-10",
    }


def test_csv_export_preserves_empty_strings_nulls_and_special_characters(spark, target):
    names = table(
        spark,
        "id int, name string",
        enumerate(["", None, " ", "a\nb", "a\r\nb", '"', "\\", "null"]),
    )
    (result,) = exports.export_objects({"location_dim": names}, target, "csv")
    assert collect_sorted_tuples(
        exports.read_export(spark, result.path, "csv", names.schema)
    ) == collect_sorted_tuples(names)


def test_counts_inserts_and_updates_beyond_tolerance_as_changes(spark):
    schema = "name string, value double, note string"
    before = [
        ("same", 1.0),
        (None, None, "x"),
        ("far", 1.0),
        ("nulled", 1.0),
        ("text", 1.0, "a"),
        ("gone",),
    ]
    after = [
        ("same", 1 + 1e-7),
        (None, None, "x"),
        ("far", 1.00001),
        ("nulled", None),
        ("text", 1.0, "A"),
    ]
    tables = table(spark, schema, before), table(
        spark, schema, [*after, ("new",), ("newer",)]
    )
    assert collect_sorted_tuples(count_changed_rows(*tables, ["name"])) == [(6, 7, 5)]


def test_rejects_mart_name_with_path_separator(target):
    with pytest.raises(ValueError, match="one folder"):
        replace(target, mart_name="team/mart")


def test_export_interrupted_before_commit_can_be_retried(spark, star, target):
    facts = star.weather_daily_facts
    facts.write.parquet(
        f"{target.path('weather_daily_facts', 'parquet')}/_temporary/0/task_20240101_0001_m_000000"
    )
    (result,) = exports.export_facts(star, target)
    assert collect_sorted_tuples(
        spark.read.parquet(result.path)
    ) == collect_sorted_tuples(facts)


def test_export_fails_without_modifying_existing_incomplete_output(
    star, target, tmp_path
):
    part = tmp_path / "mart/csv/2025-01-10/weather_daily_facts.csv/part-0.csv"
    part.parent.mkdir(parents=True)
    part.write_text("date_key")
    assert [result.status for result in exports.export_facts(star, target, "csv")] == [
        "failed"
    ]
    assert list(part.parent.iterdir()) == [part]
