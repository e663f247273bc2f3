from __future__ import annotations

import uuid

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.support import local_session
from tierload import SqlDatabase, Table, Warehouse
from tierload.operators import skew
from tierload.session import session_settings

# Each example runs Spark jobs, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sql_database():
    """Return an in-memory Derby database embedded in the Spark JVM."""
    return SqlDatabase("jdbc:derby:memory:tests;create=true", connections=4)


@pytest.fixture(params=["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def any_zone(spark, request):
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(spark, monkeypatch, request):
    """Run a test with a broadcast join, then with a shuffle join forced by a zero key limit."""
    if request.param == "shuffle":
        monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield request.param
