import pytest

from tillhouse import folders
from tillhouse.session import run_in_parallel


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with folders.materialized(spark, spark.range(5)) as df:
        path = folders.qualify_path(spark, df.inputFiles()[0])
        assert df.count() == 5
    assert path.startswith(
        folders.qualify_path(spark, folders.get_shared_folder(spark))
    )
    assert not folders.path_exists(spark, path)


def test_materialize_raises_on_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(folders, "_SHARED_FOLDER", "spark.unset")
    monkeypatch.setattr(folders, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        folders.materialize(spark.range(5))


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]
