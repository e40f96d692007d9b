import pytest

from sitebeacon.llm.steps import MAX_BROADCAST_BYTES_SETTING
from sitebeacon.session import settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasts to exercise the query plans used for large corpora."""
    with settings(
        spark,
        {
            MAX_BROADCAST_BYTES_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
