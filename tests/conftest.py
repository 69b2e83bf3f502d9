import json
import os
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from hypothesis import Phase, settings
from pyspark.sql import SparkSession

from starsift.operators import joins
from starsift.plans import catalog
from starsift.plans.cleaning.queries import preprocess_reviews
from starsift.session import RECOMMENDED_SETTINGS, session_settings
from tests import awkward_tables, builders
from tests.comparison import run_sql

# Each example runs a Spark job over many values, so tests use few examples and shrinking is disabled.
settings.register_profile(
    "spark", deadline=None, database=None, phases=[Phase.explicit, Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


@pytest.fixture
def no_small_tables(configure, monkeypatch):
    """Force joins to use the code path for tables that are too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "_MOST_ROWS_TO_BROADCAST", 0)


@pytest.fixture
def cost_of(spark, tmp_path_factory):
    """Run an action and return its ``result``, with ``rows_read`` and ``rows_shuffled`` from the event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def measure(action):
        log_dir = tmp_path_factory.mktemp("events")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            result = action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_bytes().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return SimpleNamespace(
            result=result,
            rows_read=sum(
                metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
            ),
            rows_shuffled=sum(
                metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                for metrics in task_metrics
            ),
        )

    return measure


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return builders.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def cleaned_rows(data_dir):
    """Return the cleaned reviews for ``data_dir`` as a pandas DataFrame, computed without Spark."""
    reviews_pdf = run_sql(
        catalog.load_query_sql(preprocess_reviews), data_dir
    ).to_pandas()
    return reviews_pdf.assign(stars=reviews_pdf.rating.astype(int))
