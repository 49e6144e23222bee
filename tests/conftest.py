import os

import pytest

from castwise.session import build_session, output_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="castwise-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    output_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request, data_root):
    """A small generated data set, and a copy of it with nulls and repeated rows and keys."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path
