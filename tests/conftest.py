import glob
import os
import tempfile

import pytest

from curato.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("curato-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curato-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    import duckdb
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_views(sf001)


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck_sf0001(sf0001):
    return duck_views(sf0001)


@pytest.fixture(scope="session")
def odd_dir():
    """The small tables with NULLs, repeated rows and repeated keys, when present beside the scales."""
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_views(odd_dir)
