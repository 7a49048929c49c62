import os
import tempfile

import pytest

from talentlake.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of source tables at ``scale``; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", app_name="talentlake-tests", shuffle_partitions=8,
                            extra_conf={"spark.sql.warehouse.dir":
                                        os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
