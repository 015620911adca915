import os
import pathlib
import sys
import tempfile

import pytest

sys.path.insert(0, str(pathlib.Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(pathlib.Path(__file__).resolve().parent))

from shoplens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> pathlib.Path:
    return pathlib.Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shoplens-test-")
    session = build_session(
        "shoplens-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": checkpoints,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="shoplens-warehouse-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shoplens-case-")
