"""Test Spark session configuration and the shared working directory."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from tallywatch.session import (
    SHARED_DIR_CONFIG_KEY,
    interim_scope,
    materialize,
    configure_session,
    get_shared_dir,
)

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def create_mock_session(master, **settings):
    session = mock.Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get, session.conf.set = settings.get, settings.__setitem__
    return session


def test_cluster_requires_shared_dir_config():
    configured_session = create_mock_session(
        "yarn", **{SHARED_DIR_CONFIG_KEY: "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(create_mock_session("yarn"))


def test_local_session_reuses_one_temp_dir(tmp_path):
    session = create_mock_session("local[2]")
    with mock.patch("tempfile.tempdir", str(tmp_path)):
        assert (
            get_shared_dir(session)
            == get_shared_dir(session)
            == str(next(tmp_path.iterdir()))
        )


def test_cluster_uses_rocksdb_state_store_unless_overridden():
    assert "RocksDB" in configure_session(create_mock_session("yarn")).conf.get(
        STATE_STORE_PROVIDER_KEY
    )
    assert (
        configure_session(
            create_mock_session("yarn", **{STATE_STORE_PROVIDER_KEY: "own"})
        ).conf.get(STATE_STORE_PROVIDER_KEY)
        == "own"
    )


def test_materialized_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with interim_scope(spark):
        df = materialize(spark.range(5))
        file_path = Path(urlparse(df.inputFiles()[0]).path)
        assert df.count() == 5
        assert file_path.is_relative_to(get_shared_dir(spark))
    assert not file_path.parent.exists()
