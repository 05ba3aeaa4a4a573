from unittest import mock

import pytest

from tripmill.session import CHECKPOINT_DIR_KEY, overriding, get_checkpoint_dir


def mock_cluster_session(conf: dict) -> mock.Mock:
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///checkpoints"})
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_cluster_session_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_cluster_session({}))


def test_overridden_conf_is_restored_after_exception(spark):
    with pytest.raises(ZeroDivisionError), overriding(
        spark, {"spark.sql.shuffle.partitions": 3}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
