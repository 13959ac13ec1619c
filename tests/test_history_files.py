import pytest

from meteomart.operators.cleaning import parse_times, sort_history
from meteomart.schema import HISTORY_COLUMNS
from meteomart.sinks import history_store
from meteomart.sinks.history_store import append_history, read_history
from tests.builders import raw_history, temperature, collect_sorted_tuples


def test_read_history_returns_empty_df_for_missing_store(spark, tmp_path):
    history = read_history(spark, str(tmp_path / "store"))
    assert history.columns == HISTORY_COLUMNS and history.isEmpty()


@pytest.mark.parametrize("span_limit", [history_store.MAX_BROADCAST_SPANS, 0])
def test_append_inserts_only_new_keys_without_rewriting_files(
    spark, tmp_path, monkeypatch, span_limit
):
    monkeypatch.setattr(history_store, "MAX_BROADCAST_SPANS", span_limit)
    store_path = tmp_path / "store"
    old_keys = [
        ("A", "2023-12-31 23:00"),
        ("A", "2024-01-02 23:00"),
        (None, "2024-01-01 00:00"),
    ]
    new_keys = [
        ("A", "2024-01-01 05:00"),
        ("B", "2000-01-01 00:00"),
        (None, "2024-01-01 01:00"),
    ]
    append_history(
        raw_history(spark, *((*key, temperature(1)) for key in old_keys)),
        str(store_path),
        ["row_id"],
    )
    initial_files = set(store_path.rglob("*.parquet"))

    rows = [
        (*key, temperature(value))
        for value in (2, 3)
        for key in [*old_keys, *new_keys, ("A", "NaT")]
    ]
    for batch in (
        raw_history(spark, *rows),
        raw_history(spark, *rows),
        raw_history(spark),
    ):
        append_history(batch, str(store_path), ["row_id"])

    stored_rows = collect_sorted_tuples(
        read_history(spark, str(store_path)), "temperature_2m", "province_name"
    )
    assert stored_rows == [(1, "A"), (1, "A"), (1, None), (2, "A"), (2, "B"), (2, None)]
    assert initial_files < set(store_path.rglob("*.parquet"))
    assert {partition_dir.name for partition_dir in store_path.glob("year=*")} == {
        "year=2000",
        "year=2023",
        "year=2024",
    }


def test_append_handles_min_and_max_valid_timestamps(spark, tmp_path):
    batch = raw_history(spark, ("A", "0001-01-01 00:00"), ("A", "9999-12-31 23:59:59"))
    for _ in range(2):
        append_history(batch, str(tmp_path), ["row_id"])
    assert read_history(spark, str(tmp_path)).count() == 2


def test_append_ignores_uncommitted_output_from_killed_job(spark, tmp_path):
    batch = raw_history(spark, ("A", "2024-01-01 00:00"))
    # Hadoop stages a finished task's output at this path until the job commits.
    append_history(
        batch,
        str(tmp_path / "_temporary" / "0" / "task_20240101_0001_m_000000"),
        ["row_id"],
    )
    append_history(batch, str(tmp_path), ["row_id"])
    assert read_history(spark, str(tmp_path)).count() == 1
