import os
import tempfile

import pytest

from shoplens.session import build_session

FEEDS = ["customer_feed", "product_feed", "order_feed", "order_line_feed", "session_feed",
         "click_feed", "outbox_feed", "order_updates", "live_order_updates", "signup_feed", "order_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplens-test-")
    session = build_session("local[4]", "shoplens-tests", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                  "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="shoplens-run-")


@pytest.fixture(scope="session")
def feeds_small():
    """The smallest scale of the shop feeds."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def feeds_odd():
    """A small copy of the feeds with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def feeds_mid():
    return os.path.join(data_root(), "sf0.01")
