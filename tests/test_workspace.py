from pathlib import Path
from unittest.mock import Mock

import pytest

from wattshed.workspace import new_scratch_path, get_shared_folder


def session_without_a_shared_folder(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_scratch_paths_are_unique_and_under_configured_directory():
    spark = session_without_a_shared_folder("yarn")
    spark.conf.get.return_value = "hdfs:///shared/"
    first = new_scratch_path(spark, "reports")
    second = new_scratch_path(spark, "reports")
    assert first.startswith("hdfs:///shared/reports-") and first != second
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_a_shared_folder("yarn"))


def test_local_mode_falls_back_to_temp_directory():
    assert Path(get_shared_folder(session_without_a_shared_folder("local[2]"))).is_dir()
