"""Runtime tests: checkpoint directory resolution and parallel execution of actions."""

from unittest.mock import Mock

import pytest

from shelfwatch.runtime import run_in_parallel, get_shared_folder


def session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert get_shared_folder(session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn", None))


def test_failed_action_does_not_cancel_other_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            {
                "fails": lambda: 1 / 0,
                "counts": lambda: counts.append(spark.range(9).count()),
            },
        )
    assert counts == [9]
