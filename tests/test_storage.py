from types import SimpleNamespace

import pytest

from meteomart import storage


def fake_session(master, checkpoint_dir=None):
    """Return a minimal SparkSession stub for resolving the shared folder."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: recorded_dirs[0] if recorded_dirs else None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        storage.shared_folder(fake_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.example:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(fake_session(master))


def test_local_session_reuses_temporary_folder():
    session = fake_session("local[2]")
    assert storage.shared_folder(session) == storage.shared_folder(session)


def test_scratch_folders_are_unique_and_inside_shared_folder(spark):
    first_path = storage.scratch_folder(spark, "test")
    second_path = storage.scratch_folder(spark, "test")
    assert first_path != second_path and first_path.startswith(
        storage.shared_folder(spark)
    )


def test_incomplete_versions_advance_numbering_but_are_not_read(spark, tmp_path):
    root = str(tmp_path / "data")
    assert storage.latest_version(spark, root) is None
    first_version = storage.next_version(spark, root)
    storage.mark_complete(spark, first_version)
    (tmp_path / "data" / "v000002").mkdir()
    (tmp_path / "data" / "various").mkdir()
    assert storage.latest_version(spark, root) == first_version
    assert storage.next_version(spark, root) == f"{root}/v000003"


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "published" / "manifest.json")
    for name in ("first", "second"):
        storage.write_text(spark, str(tmp_path / name), name)
    storage.move(spark, str(tmp_path / "first"), path)
    with pytest.raises(FileExistsError):
        storage.move(spark, str(tmp_path / "second"), path)
    assert storage.read_text(spark, path) == "first"


def test_store_truncates_lineage_and_temporary_folder_is_deleted_on_exit(spark):
    with storage.temporary_folder(spark, "test") as folder:
        stored_df = storage.store(spark.range(5).repartition(2), folder)
        assert stored_df.count() == 5
        assert all(folder in path for path in stored_df.inputFiles())
    assert not storage.exists(spark, folder)
