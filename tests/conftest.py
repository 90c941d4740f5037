import os
from pathlib import Path

import pytest

from stakegraph.plans import sized
from stakegraph.plans.joins import BROADCAST_BYTES_KEY
from stakegraph.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with broadcast joins disabled, so that small inputs exercise the code paths for large ones."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def step_rows(monkeypatch):
    """Record the row count of each DataFrame materialized during the test."""
    counts, original = [], sized._sized
    monkeypatch.setattr(
        sized,
        "_sized",
        lambda df, metrics: counts.append(metrics["row_count"])
        or original(df, metrics),
    )
    return counts


@pytest.fixture
def saved_steps(monkeypatch):
    """Record the columns and row count of each DataFrame materialized during the test."""
    steps, original = [], sized._sized

    def record_step(df, metrics):
        steps.append((set(df.columns), metrics["row_count"]))
        return original(df, metrics)

    monkeypatch.setattr(sized, "_sized", record_step)
    return steps
