import os
import tempfile

import pytest

from churnlens.session import build_session

TABLES = ["users", "purchases", "feature_requests", "record_requests", "prediction_log",
          "service_log", "model_bundles", "contacts"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("churnlens-tests", master="local[8]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="churnlens-test-"))
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("churnlens.warehouse", tempfile.mkdtemp(prefix="churnlens-wh-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con
