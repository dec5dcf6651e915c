import os
from pathlib import Path

import pytest

from daybreak.session import start_local_session
from daybreak.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.building import make_arrow_table, write_data


@pytest.fixture(scope="session")
def spark():
    session = start_local_session(cores=8, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that resolves a sample dataset name to its directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda name: str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dirs(sample_dir, tmp_path_factory):
    """Return the directories of a typical dataset and an edge-case dataset."""
    return {
        "ordinary": sample_dir("sf0.01"),
        "awkward": write_data(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(1)
        ),
    }


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def data(tmp_path_factory):
    """Return a factory that writes the given tables to a new data directory."""
    return lambda **tables: write_data(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows using an input table's schema."""
    return lambda table, rows: spark.createDataFrame(make_arrow_table(table, rows))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
