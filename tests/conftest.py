"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import json
import os
from types import SimpleNamespace

import pytest

from tests.odd_data import generate_edge_case_tables, write_tables
from tunemill.session import get_or_create_session
from tunemill.sources.scratch import release_scratch

# The suite runs thousands of tiny jobs, so the optimizing JIT compiler costs more than it saves.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {SHORT_JOB_JVM_OPTIONS}",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.log.level": "ERROR",
            # A large UTC offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    yield session
    release_scratch(session)
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffled(spark, settings, tmp_path_factory):
    """Run a job with auto-broadcast joins disabled and read shuffle metrics from its event log."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")

    def measure_shuffle(job) -> SimpleNamespace:
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            result = job()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "job").read_bytes().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        write_metrics = [task["Shuffle Write Metrics"] for task in task_metrics]
        return SimpleNamespace(
            result=result,
            rows=sum(write["Shuffle Records Written"] for write in write_metrics),
            size=sum(write["Shuffle Bytes Written"] for write in write_metrics),
            scanned=sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
            most_read=max(
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in task_metrics
            ),
        )

    return measure_shuffle


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
