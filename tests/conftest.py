import os
from pathlib import Path

import pytest

from ienami.models import locations
from ienami.operators import (
    blocks,
    components,
    joins,
    polygon_groups,
    proximity,
    upsert,
    vectors,
)
from ienami.session import build_session
from tests.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(medium_dir, tmp_path_factory):
    """Write a copy of the medium tables with injected nulls, duplicates, hot keys and boundary values."""
    return write_dirty_tables(medium_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower every size threshold so that small inputs exercise the code paths for large inputs."""
    monkeypatch.setattr(joins, "ROWS_PER_OBSERVATION", 2)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(proximity, "MAX_BROADCAST_SITES", 0)
    monkeypatch.setattr(vectors, "MAX_BROADCAST_QUERIES", 150)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    monkeypatch.setattr(polygon_groups, "PILE_SIZE", 4)
    monkeypatch.setattr(locations, "MAX_POINTS_PER_CELL", 3)
    monkeypatch.setattr(upsert, "PRUNE_FROM_RATIO", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def at_either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
