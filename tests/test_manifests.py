import json
from datetime import datetime

import pytest

from meteomart.jobs.build import read_history_with_fallback
from meteomart.operators import lookups
from meteomart.operators.manifests import (
    audit_manifest_chunks,
    latest_manifest,
    read_first_available,
    read_manifest_chunks,
    find_orphaned_chunks,
)
from meteomart.schema import HISTORY_COLUMNS
from meteomart.sources.uploads import (
    UPLOAD_ORDER,
    IncompleteUpload,
    read_uploaded_history,
)
from tests.builders import (
    bucket_files,
    manifest,
    override_settings,
    collect_sorted_tuples,
)
from tests.physical import get_physical_plan

MANIFEST = "weather_data/metadata_9.json"


def chunk(*provinces):
    return "\ufeffTinh_thanh,Datetime\n" + "".join(
        f"{name},2024-01-01 00:00:00\n" for name in provinces
    )


def test_latest_manifest_is_last_in_lexicographic_order(spark):
    non_manifest_paths = [
        *(
            "weather_data/Metadata_z",
            "weather_data/metadata~z",
            "weather_data/metadata_z/a.json",
        ),
        *(
            "weather_data/old/metadata_z",
            "x/weather_data/metadata_z",
            "weatherXdata/metadata_z",
            "metadata_z",
        ),
    ]
    ignored_files = dict.fromkeys(non_manifest_paths, manifest())
    buckets = {
        "a": {
            MANIFEST: manifest("x", "x", total_chunks=5, total_rows=7),
            MANIFEST.replace("9", "10"): "",
            **ignored_files,
        },
        "b": ignored_files,
        "c": {"weather_data/metadata_": manifest(), MANIFEST: None},
    }
    assert collect_sorted_tuples(latest_manifest(bucket_files(spark, buckets))) == [
        ("a", 2, MANIFEST, True, 5, 7, 2),
        ("b", 0, None, False, None, None, None),
        ("c", 2, MANIFEST, False, None, None, None),
    ]


def test_manifest_requires_integer_totals_and_chunk_filenames(spark):
    def build_manifest(**overrides):
        return json.dumps({**json.loads(manifest("x")), **overrides})

    # Synthetic, deliberately malformed manifests.
    invalid_manifests = [
        *(
            "",
            "{}",
            manifest("x")[:-1],
            manifest("x") + "]",
            f"[{manifest()}]",
            manifest().upper(),
        ),
        *(
            build_manifest(total_rows=value)
            for value in (None, "3", 3.0, 2.5, True, [3], 2**63)
        ),
        *(build_manifest(total_chunks=value) for value in (None, "1", {})),
        *(
            build_manifest(chunks=value)
            for value in (None, "", "[]", 3, {}, {"filename": "x"})
        ),
        *(
            build_manifest(chunks=[{"filename": "x"}, entry])
            for entry in (None, "x", "", 3, [], [{"filename": "x"}], {})
        ),
        *(
            build_manifest(chunks=[entry, {"filename": "x"}])
            for entry in ("x", [], {"Filename": "x"})
        ),
        *(
            build_manifest(chunks=[{"filename": name}])
            for name in (None, 3, True, ["x"], {})
        ),
    ]
    valid_manifests = [
        *(
            manifest(),
            manifest(""),
            f"\n{manifest('x')}\n",
            build_manifest(total_rows=-1),
            build_manifest(total_rows=2**63 - 1),
        ),
        build_manifest(note={"chunks": 1}, chunks=[{"size": [1], "filename": "x"}]),
    ]
    files = bucket_files(
        spark, {text: {MANIFEST: text} for text in invalid_manifests + valid_manifests}
    )
    actual = dict(
        collect_sorted_tuples(latest_manifest(files), "bucket_name", "readable")
    )
    assert actual == {
        **dict.fromkeys(invalid_manifests, False),
        **dict.fromkeys(valid_manifests, True),
    }


def test_audit_counts_every_manifest_entry_including_duplicates(spark):
    files = {
        "two": "h\r\n1\r\n\r\n2",
        "header": "h\n",
        "mark": "\ufeff",
        "empty": "",
        "lost": None,
    }
    buckets = {
        "broken": {MANIFEST: "{", **files},
        "complete": {
            MANIFEST: manifest("two", "header", "mark", total_rows=2),
            **files,
        },
        "elsewhere": {MANIFEST: manifest("two", total_rows=2)},
        "messy": {
            MANIFEST: manifest(
                "two", "two", "Two", "Two", "empty", "lost", "lost", total_rows=4
            ),
            **files,
        },
        "no chunks": {MANIFEST: manifest()},
        "repeat": {MANIFEST: manifest("two", "two", total_rows=4), **files},
        "wrong chunks": {
            MANIFEST: manifest("two", total_chunks=2, total_rows=2),
            **files,
        },
        "wrong rows": {MANIFEST: manifest("two", total_rows=3), **files},
    }
    assert collect_sorted_tuples(
        audit_manifest_chunks(bucket_files(spark, buckets)).drop("manifest_path")
    ) == [
        ("complete", 3, 2, 3, 0, 0, 0, 2, True),
        ("elsewhere", 1, 2, 1, 0, 1, 0, 0, False),
        ("messy", 7, 4, 7, 3, 2, 3, 4, False),
        ("no chunks", 0, 0, 0, 0, 0, 0, 0, True),
        ("repeat", 2, 4, 2, 1, 0, 0, 4, False),
        ("wrong chunks", 2, 2, 1, 0, 0, 0, 2, False),
        ("wrong rows", 1, 3, 1, 0, 0, 0, 2, False),
    ]


@pytest.mark.parametrize("broadcast_limit", [lookups.MAX_BROADCAST_BYTES, 0])
def test_each_chunk_is_parsed_with_its_own_header(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_limit)
    # Synthetic chunks with deliberately dirty data.
    files = {
        MANIFEST: manifest("a", "absent", "b", "lost", "a"),
        "a": '\ufeffTinh_thanh,Nhiệt độ (°C),Datetime\n"Huế, ""old""",20.5,2024-01-01T05:00,surplus\n',
        "b": '"Mã thời tiết",extra,Nhiệt độ (°C),Tinh_thanh\r\n61.0,"x,y",NaN,B\r\n\r\nerr,,"7"',
        "lost": None,
        "unlisted": chunk("U"),
    }
    parsed_df = read_manifest_chunks(bucket_files(spark, {"bucket": files}))
    assert get_physical_plan(parsed_df).count("BroadcastHashJoin") == 1
    assert ("BroadcastHashJoin [bucket_name" in get_physical_plan(parsed_df)) == (
        broadcast_limit > 0
    )
    columns = (
        "chunk_index",
        "record_number",
        "province_name",
        "weather_code",
        "temperature_2m",
        "observed_at",
    )
    assert collect_sorted_tuples(parsed_df, *columns) == [
        (0, 1, 'Huế, "old"', None, 20.5, datetime(2024, 1, 1, 5)),
        (2, 1, "B", 61, None, None),
        (2, 2, None, None, 7, None),
        (4, 1, 'Huế, "old"', None, 20.5, datetime(2024, 1, 1, 5)),
    ]


def test_falls_back_to_single_csv_only_when_chunks_have_no_rows(spark):
    fallback_csv = {"data.csv": chunk("single")}
    buckets = {
        "chunks": {
            MANIFEST: manifest("a", "absent"),
            "a": chunk("chunk"),
            **fallback_csv,
        },
        "header only": {MANIFEST: manifest("a"), "a": chunk(), **fallback_csv},
        "no manifest": {"a": chunk("chunk"), **fallback_csv},
        "nothing": {MANIFEST: "{"},
    }
    files = bucket_files(
        spark,
        buckets
        | {"whole": {MANIFEST: manifest("a", total_rows=1), "a": chunk("chunk")}},
    )
    assert collect_sorted_tuples(
        read_first_available(files),
        "bucket_name",
        "province_name",
        "source",
        "is_complete",
    ) == [
        ("chunks", "chunk", "chunks", False),
        ("header only", "single", "csv", True),
        ("no manifest", "single", "csv", True),
        ("whole", "chunk", "chunks", True),
    ]
    assert collect_sorted_tuples(
        read_manifest_chunks(files), "bucket_name", "is_complete"
    ) == [("chunks", False), ("whole", True)]


def test_orphaned_chunks_are_reported_only_when_latest_manifest_is_readable(spark):
    old_path, new_path, unreadable_path = (
        f"weather_data/chunk_{number}.csv" for number in range(3)
    )
    files = {
        old_path: "đ\n",
        new_path: "a\n",
        unreadable_path: None,
        "data.csv": "a\n",
        "weather_data/metadata_1.json": manifest(old_path),
    }
    buckets = {
        "current": {**files, MANIFEST: manifest(new_path, new_path)},
        "cut off": {**files, MANIFEST: "{"},
        "emptied": {new_path: "a\n", MANIFEST: manifest()},
        "no manifest": {old_path: "a\n"},
    }
    assert collect_sorted_tuples(
        find_orphaned_chunks(bucket_files(spark, buckets)).drop("modified_at")
    ) == [
        ("current", old_path, 3),
        ("current", unreadable_path, None),
        ("emptied", new_path, 2),
    ]


def write_files(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, "utf-8")


def read_province_names(spark, root, **options):
    history = read_history_with_fallback(
        spark, str(root / "my bucket"), str(root / "data.csv"), **options
    )
    return [name for (name,) in collect_sorted_tuples(history, "province_name")]


def test_prefers_bucket_on_disk_and_skips_stale_chunks(spark, tmp_path):
    chunk_paths = ["weather_data/chunk_9 [đ+%].csv", "weather_data/chunk_9_1.csv"]
    files = {
        MANIFEST: manifest(*chunk_paths, total_rows=3),
        chunk_paths[0]: chunk("A", "B"),
        chunk_paths[1]: chunk("C"),
    }
    # The fake .gz file is not compressed, so opening it would fail the job.
    stale_chunks = {
        "weather_data/chunk_8_0.csv": chunk("old"),
        "weather_data/chunk_8_1.csv.gz": chunk("old"),
    }
    write_files(tmp_path / "my bucket", {**files, **stale_chunks})
    assert read_province_names(spark, tmp_path) == ["A", "B", "C"]


@pytest.mark.parametrize("broadcast_limit", [lookups.MAX_BROADCAST_BYTES, 0])
def test_chunks_split_across_tasks_match_whole_file_read(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_limit)
    # Synthetic chunks with deliberately irregular formatting.
    files = {
        MANIFEST: manifest("untidy", "long", "blank", "bare", "untidy", total_rows=306),
        "long": chunk(*range(300)),
        "untidy": '\ufeff\r\n\nDatetime,Nhiệt độ (°C),Tinh_thanh\r\n\r\nNaT,1.5,"a, ""b"""\r\n,err\r\n,,c\rd',
        "blank": "\n\n",
        "bare": chunk(),
        "not listed": chunk("old"),
    }
    write_files(tmp_path, files)
    whole_file_df = read_manifest_chunks(
        bucket_files(spark, {"bucket": files})
    ).orderBy("chunk_index", "record_number")
    with override_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        with pytest.raises(
            IncompleteUpload,
            match="'repeated_chunks': 1, 'absent_chunks': 0, .* 'found_rows': 306",
        ):
            read_uploaded_history(spark, str(tmp_path))
        split_df = read_uploaded_history(
            spark, str(tmp_path), allow_partial=True
        ).orderBy(*UPLOAD_ORDER)
        assert (
            split_df.select(*HISTORY_COLUMNS).collect()
            == whole_file_df.select(*HISTORY_COLUMNS).collect()
        )


def test_repeated_header_line_is_parsed_as_record(spark, tmp_path):
    text = "Tinh_thanh,Datetime\nA,2024-01-01 00:00\n" * 2
    write_files(
        tmp_path / "my bucket", {MANIFEST: manifest("a", total_rows=3), "a": text}
    )
    assert read_province_names(spark, tmp_path) == ["A", "A", "Tinh_thanh"]


def test_invalid_utf8_makes_entire_chunk_unreadable(spark, tmp_path):
    write_files(
        tmp_path / "my bucket",
        {MANIFEST: manifest("a", "b", total_rows=3), "a": chunk("A")},
    )
    # Deliberately corrupt the synthetic chunk with an invalid UTF-8 byte.
    (tmp_path / "my bucket" / "b").write_bytes(chunk("B").encode() + b"\xff,\n")
    with pytest.raises(IncompleteUpload, match="'unreadable_chunks': 1"):
        read_province_names(spark, tmp_path)
    assert read_province_names(spark, tmp_path, allow_partial=True) == ["A"]


@pytest.mark.parametrize(
    "files",
    [
        {},
        {"notes.txt": "x"},
        {MANIFEST: "{"},
        {MANIFEST: manifest("a"), "a": chunk()},
        {
            MANIFEST: "",
            "weather_data/metadata_1.json": manifest("a", total_rows=1),
            "a": chunk("stale"),
        },
    ],
)
def test_falls_back_to_csv_without_uploaded_rows(spark, tmp_path, files):
    write_files(tmp_path / "my bucket", files)
    write_files(tmp_path, {"data.csv": chunk("single")})
    assert read_province_names(spark, tmp_path) == ["single"]


def test_incomplete_upload_raises_unless_allow_partial(spark, tmp_path):
    write_files(
        tmp_path / "my bucket",
        {MANIFEST: manifest("a", "absent", total_rows=2), "a": chunk("A")},
    )
    with pytest.raises(IncompleteUpload, match="'absent_chunks': 1"):
        read_province_names(spark, tmp_path)
    assert read_province_names(spark, tmp_path, allow_partial=True) == ["A"]
