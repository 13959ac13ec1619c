import json
from datetime import datetime
from pathlib import Path

import pytest

from meteomart import storage
from meteomart.operators.cleaning import parse_times, sort_history
from meteomart.schema import HISTORY_COLUMNS
from meteomart.sinks.uploads import upload_chunks
from meteomart.sources.uploads import UPLOAD_ORDER, read_uploaded_history
from tests.builders import raw_history, collect_sorted_tuples

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day, 3) for day in (1, 2, 3))


def build_history(spark, *provinces):
    values = {
        "temperature_2m": -0.1,
        "precipitation": 1e-7,
        "weather_code": 61,
        "daily_sunrise": "06:05",
    }
    rows = [
        (province, f"2024-03-10 0{hour}:00", values)
        for province in provinces
        for hour in (3, 2)
    ]
    return parse_times(raw_history(spark, *rows)).drop("row_id")


def read_uploaded_provinces(spark, bucket):
    return {
        name
        for (name,) in collect_sorted_tuples(
            read_uploaded_history(spark, str(bucket)), "province_name"
        )
    }


def test_upload_passes_audit_and_round_trips_in_order(spark, tmp_path):
    history_df = build_history(
        spark, " padded ", 'say "hi", twice', "NA", "back\\slash", "Đà Nẵng", None
    )
    manifest = json.loads(
        Path(
            upload_chunks(history_df, str(tmp_path), MONDAY, rows_per_chunk=5)
        ).read_text()
    )

    assert manifest["total_rows"] == 12 and manifest["total_chunks"] >= 3
    sorted_df = read_uploaded_history(spark, str(tmp_path)).orderBy(*UPLOAD_ORDER)
    assert (
        sorted_df.select(*HISTORY_COLUMNS).collect()
        == sort_history(history_df).collect()
    )


def test_readers_see_previous_upload_until_new_upload_is_committed(
    spark, tmp_path, monkeypatch
):
    def fail_move(session, source, target):
        raise OSError("power cut")

    upload_chunks(build_history(spark, "old"), str(tmp_path), MONDAY)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(storage, "move", fail_move)
        upload_chunks(build_history(spark, "lost"), str(tmp_path), TUESDAY)
    with pytest.raises(ValueError, match="line break"):
        upload_chunks(
            build_history(spark, "two\nlines"), str(tmp_path), TUESDAY.replace(hour=4)
        )
    assert read_uploaded_provinces(spark, tmp_path) == {"old"}

    upload_chunks(build_history(spark, "new"), str(tmp_path), WEDNESDAY)
    assert read_uploaded_provinces(spark, tmp_path) == {"new"}


def test_upload_writes_nothing_if_empty_or_existing_manifest_sorts_later(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="no history"):
        upload_chunks(build_history(spark), str(tmp_path), MONDAY)
    latest_manifest_path = tmp_path / "weather_data" / "metadata_9.json"
    latest_manifest_path.parent.mkdir()
    latest_manifest_path.touch()
    with pytest.raises(FileExistsError, match="metadata_9.json"):
        upload_chunks(build_history(spark, "A"), str(tmp_path), MONDAY)
    assert list(latest_manifest_path.parent.iterdir()) == [latest_manifest_path]


def test_upload_does_not_list_individual_chunk_files(spark, tmp_path, monkeypatch):
    listed_files = []
    original_matching_files = storage.matching_files

    def spy_matching_files(session, pattern):
        listed_files.extend(original_matching_files(session, pattern))
        return original_matching_files(session, pattern)

    monkeypatch.setattr(storage, "matching_files", spy_matching_files)
    manifest = json.loads(
        Path(
            upload_chunks(build_history(spark, *"ABCDE"), str(tmp_path), MONDAY, 1)
        ).read_text()
    )
    assert manifest["total_chunks"] == len(manifest["chunks"]) == 10
    assert len(listed_files) == 1
