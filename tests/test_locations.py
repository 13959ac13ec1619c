import unicodedata

import pytest
from pyspark.sql.functions import lit, raise_error

from meteomart.jobs.locate import (
    ensure_locations,
    extend_locations,
    read_saved_locations,
)
from meteomart.operators.locations import resolve_locations, unresolved_names
from meteomart.schema import GAZETTEER_SCHEMA, LOCATION_SCHEMA, PLACE_NAME_SCHEMA
from meteomart.sources.places import default_place_names
from tests.builders import table, collect_sorted_tuples


def names(spark, *values):
    return table(spark, PLACE_NAME_SCHEMA, [(value,) for value in values])


@pytest.fixture
def gazetteer(spark):
    entries = [
        ("Huế, Vietnam", 21.02855, -105.85415),
        ("No latitude, Vietnam", None, 1.0),
        ("NaN longitude, Vietnam", 1.0, float("nan")),
        ("Abroad, Viet Nam", 1.0, 1.0),
        ("Saved, Vietnam", 5.0, 5.0),
    ]
    return table(spark, GAZETTEER_SCHEMA, entries)


def test_resolve_locations_requires_exact_match_and_both_coordinates(spark, gazetteer):
    unmatched_names = [
        "huế",
        "Huế ",
        unicodedata.normalize("NFD", "Huế"),
        "No latitude",
        "NaN longitude",
        "Abroad",
    ]
    place_names = names(spark, "Huế", "Huế", *unmatched_names, *unmatched_names)
    assert collect_sorted_tuples(resolve_locations(place_names, gazetteer)) == [
        ("Huế", 21.0286, -105.8542)
    ]
    assert collect_sorted_tuples(unresolved_names(place_names, gazetteer)) == [
        (name,) for name in sorted(unmatched_names)
    ]


def test_saved_csv_has_bom_and_is_reused(spark, gazetteer, tmp_path):
    first_result = collect_sorted_tuples(
        ensure_locations(names(spark, "Huế", "Abroad"), gazetteer, str(tmp_path))
    )
    (locations_csv,), (misses_csv,) = tmp_path.glob("*/locations/*.csv"), tmp_path.glob(
        "*/misses/*.csv"
    )
    assert (
        locations_csv.read_bytes()
        == "Tinh_thanh,lat,lon\nHuế,21.0286,-105.8542\n".encode("utf-8-sig")
    )
    assert misses_csv.read_bytes() == "Tinh_thanh\nAbroad\n".encode("utf-8-sig")

    failing_gazetteer = gazetteer.withColumn(
        "lat", raise_error(lit("looked up again")).cast("double")
    )
    assert (
        collect_sorted_tuples(
            ensure_locations(names(spark, "Saved"), failing_gazetteer, str(tmp_path))
        )
        == first_result
    )


def test_edge_case_names_round_trip_through_csv(spark, tmp_path):
    edge_case_names = [
        *(
            "",
            " ",
            " a ",
            "\ta",
            '"',
            '""',
            'a "b"',
            '"a"',
            "a, b",
            "a, Vietnam",
            "\\",
            'a\\"',
            "#a",
            "'a'",
        ),
        *(
            "NA",
            "null",
            "NaN",
            "007",
            "Tinh_thanh",
            "\ufeffa",
            "😀",
            "e\u0302\u0301",
            "x" * 50_000,
        ),
        *("a\nb", "a\r\nb", "a\rb", "a\r", "\n", "a\u2028b", "a\x00b"),
    ]
    gazetteer = table(
        spark,
        GAZETTEER_SCHEMA,
        [(f"{name}, Vietnam", 0.0001, -0.0) for name in edge_case_names],
    )
    saved_df = ensure_locations(
        names(spark, *edge_case_names), gazetteer, str(tmp_path)
    )
    assert collect_sorted_tuples(saved_df) == [
        (name, 0.0001, 0.0) for name in sorted(edge_case_names)
    ]


def test_saves_empty_locations_when_no_names_match(spark, gazetteer, tmp_path):
    assert (
        collect_sorted_tuples(
            ensure_locations(names(spark, "Abroad"), gazetteer, str(tmp_path))
        )
        == []
    )


def test_incomplete_version_is_not_reused(spark, gazetteer, tmp_path):
    (tmp_path / "v000001" / "locations").mkdir(parents=True)
    assert ensure_locations(names(spark, "Huế"), gazetteer, str(tmp_path)).count() == 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_locations_from_standalone_csv(spark, tmp_path, line_end):
    path = tmp_path / "locations.csv"
    path.write_bytes(
        f"Tinh_thanh,lat,lon{line_end}Huế,16.4,107.5{line_end}{line_end}".encode(
            "utf-8-sig"
        )
    )
    assert collect_sorted_tuples(read_saved_locations(spark, str(path))) == [
        ("Huế", 16.4, 107.5)
    ]


@pytest.mark.parametrize(
    "text",
    ["Tinh_thanh,lon,lat\nHuế,107.5,16.4\n", "Tinh_thanh,lat,lon\nHuế,north,107.5\n"],
)
def test_read_fails_on_swapped_or_malformed_coordinates(spark, tmp_path, text):
    (tmp_path / "locations.csv").write_text(text, "utf-8")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_saved_locations(spark, str(tmp_path / "locations.csv")).collect()


def test_extend_locations_preserves_saved_coordinates_and_is_idempotent(
    spark, gazetteer, tmp_path
):
    saved_df = table(
        spark, LOCATION_SCHEMA, [("Saved", 1.23456, 2.0), ("Unlisted", 3.0, 4.0)]
    )
    place_names = names(spark, "Saved", "Huế", "Huế", "No latitude")
    assert collect_sorted_tuples(
        extend_locations(saved_df, place_names, gazetteer, str(tmp_path))
    ) == [
        ("Huế", 21.0286, -105.8542, "added"),
        ("No latitude", None, None, "not_found"),
        ("Saved", 1.23456, 2.0, "saved"),
        ("Unlisted", 3.0, 4.0, "saved"),
    ]
    extended_df = read_saved_locations(spark, str(tmp_path))
    assert collect_sorted_tuples(extended_df, "province_name") == [
        ("Huế",),
        ("Saved",),
        ("Unlisted",),
    ]

    rerun_df = extend_locations(extended_df, place_names, gazetteer, str(tmp_path))
    assert collect_sorted_tuples(rerun_df.groupBy("status").count()) == [
        ("not_found", 1),
        ("saved", 3),
    ]
    assert collect_sorted_tuples(
        read_saved_locations(spark, str(tmp_path))
    ) == collect_sorted_tuples(extended_df)


def test_default_place_names_has_63_distinct_provinces(spark):
    assert default_place_names(spark).distinct().count() == 63
