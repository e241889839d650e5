import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ.setdefault("PYTHONPATH", REPO)


@pytest.fixture(scope="session")
def spark():
    from shopflow.session import build_session

    scratch = tempfile.mkdtemp(prefix="shopflow-tests-")
    session = build_session(
        "shopflow-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": os.path.join(scratch, "ck"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "ck"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path / "out")
