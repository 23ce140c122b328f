import os
import tempfile

import duckdb
import pytest

from tabrisk.session import ensure_checkpoint_dir, local_session

TABLES = ("train_transaction", "test_transaction", "train_identity", "test_identity")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="tabrisk-tests")
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="tabrisk-test-checkpoint-"))
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tabrisk-test-")
