from datetime import date

from meteomart.jobs.bucket_marts import build_bucket_marts
from meteomart.operators.manifests import read_first_available
from tests.builders import bucket_files, manifest, collect_sorted_tuples

HEADER = "Tinh_thanh,Nhiệt độ (°C),Datetime\n"


def build(spark, root, buckets):
    files = bucket_files(spark, buckets)
    return collect_sorted_tuples(
        build_bucket_marts(files, read_first_available(files), str(root))
    )


def test_builds_one_mart_per_bucket(spark, tmp_path):
    chunk = (
        HEADER
        + "B,10,2024-01-01 00:00\n" * 2
        + "B,,2024-02-01 00:00\n,5,2024-01-01 00:00\nB,1,NaT\n"
    )
    buckets = {
        "": {"data.csv": HEADER + "A,30,2024-01-02 00:00\nB,20,2024-01-02 00:00"},
        "a/b": {"weather_data/metadata_1.json": manifest("x", "absent"), "x": chunk},
        "no valid time": {"data.csv": HEADER + "A,1,soon"},
        "nothing": {"notes.txt": "x"},
    }
    report = build(spark, tmp_path, buckets)
    assert [row[:-1] for row in report] == [
        ("", "csv", True, 0, 2, 2, 2, 2, date(2024, 1, 2), date(2024, 1, 2)),
        ("a/b", "chunks", False, 1, 4, 3, 3, 2, date(2024, 1, 1), date(2024, 2, 1)),
        ("no valid time", "csv", True, 1, 0, 0, 0, 0, None, None),
        ("nothing", None, None, 0, 0, 0, 0, 0, None, None),
    ]
    sizes = [row[-1] for row in report]
    assert [size > 0 for size in sizes] == [True, True, False, False]
    assert sum(sizes) == sum(
        part.stat().st_size for part in tmp_path.rglob("part-*.parquet")
    )

    location_ids = spark.sql(
        "SELECT bucket_name, location_id, province_name FROM bucket_location_dim"
    )
    assert collect_sorted_tuples(location_ids) == [
        ("", 1, "A"),
        ("", 2, "B"),
        ("a/b", 1, "B"),
        ("a/b", 2, None),
    ]
    moving_averages = spark.sql(
        "SELECT bucket_name, temp_30day_ma FROM bucket_temperature_trends WHERE province_name = 'B'"
    )
    assert collect_sorted_tuples(moving_averages) == [("", 20), ("a/b", 5), ("a/b", 10)]


def test_writes_no_data_for_buckets_without_rows(spark, tmp_path):
    assert build(spark, tmp_path, {"a": {"notes.txt": "x"}}) == [
        ("a", None, None, 0, 0, 0, 0, 0, None, None, 0)
    ]


def test_no_stage_launches_one_task_per_bucket(spark, tmp_path):
    num_buckets = 33 + 4 * spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    report = build(
        spark,
        tmp_path,
        {
            str(i): {"data.csv": HEADER + "A,1,2024-01-01 00:00"}
            for i in range(num_buckets)
        },
    )
    jobs = [
        tracker.getJobInfo(job)
        for job in set(tracker.getJobIdsForGroup()) - existing_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage) for job in jobs if job for stage in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < num_buckets
    assert sum(row[-1] for row in report) == sum(
        part.stat().st_size for part in tmp_path.rglob("part-*.parquet")
    )
