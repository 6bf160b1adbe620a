import pytest


@pytest.fixture(scope="session")
def many_partitions(spark):
    """Return a session that forces large-table plans: no automatic broadcast joins or shuffle partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    return session
