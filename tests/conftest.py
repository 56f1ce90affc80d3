import os
from pathlib import Path

import pytest

from growthlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "growthlens-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
