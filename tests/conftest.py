import os
from pathlib import Path

import pytest

from costline.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.builders import override_group_limit

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["whole", "split"])
def either_route(request, spark):
    """Run a test twice: with each project in a single task, and with projects over 2 rows split."""
    with override_group_limit(spark, 100_000 if request.param == "whole" else 2):
        yield
