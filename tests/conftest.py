import os
from pathlib import Path

import pytest

from millrace.session import build_session
from millrace.sources import scratch
from tests.awkward import generate_edge_case_tables
from tests.support import PlantUnderTest, configure_partitioning, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Plant timestamps are timezone-naive, so a session time zone with DST must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(scratch.CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    with configure_partitioning(spark):
        yield


@pytest.fixture(scope="session")
def sample_plant():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_plant(spark, tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_plant(spark, tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def any_plant(request):
    """Parametrize over the three plant datasets, flagging the edge-case one to run with many partitions."""
    return PlantUnderTest(
        request.getfixturevalue(f"{request.param}_plant"), request.param == "awkward"
    )
