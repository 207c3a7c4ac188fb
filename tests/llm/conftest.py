import pytest

from loanstream.runtime.scratch import broadcast_if_small
from loanstream.runtime.settings import session_settings


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable size-based broadcast joins to simulate query plans for a large corpus."""
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
