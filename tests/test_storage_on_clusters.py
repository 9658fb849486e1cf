"""Jobs that store tables or streams, on a cluster whose default warehouse all executors share."""

import pytest
from ridelake.sources.catalog import STORAGE_ROOT_CONF, seen_by_executors


@pytest.fixture
def shared_warehouse(spark, monkeypatch, tmp_path):
    """The session takes itself for one on a cluster; its executors do see the warehouse."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    spark.conf.set(STORAGE_ROOT_CONF, f"file:{tmp_path}/spark-warehouse")
    yield
    spark.conf.unset(STORAGE_ROOT_CONF)


def test_the_check_leaves_nothing_behind(spark, tmp_path):
    assert seen_by_executors(spark, str(tmp_path / "new"))
    assert not list((tmp_path / "new").iterdir())
