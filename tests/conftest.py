import os
import sys
import tempfile

import pytest

from slowlink.session import build_session

# Spark's Python workers import the library too
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="slowlink-test-")
    session = build_session("local[4]", app_name="slowlink-tests", shuffle_partitions=4,
                            checkpoint_dir=os.path.join(work, "checkpoints"),
                            extra={"spark.sql.session.timeZone": "UTC"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="slowlink-out-")
