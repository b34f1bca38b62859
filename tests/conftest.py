import os

import pytest
from pyspark.sql import SparkSession

from tests.support import corpora
from tests.support.compare import get_physical_plan
from wordloom.session import DEFAULT_SETTINGS

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=DEFAULT_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.maxMetadataStringLength", "1000")
        # Use a large UTC offset to expose date logic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample corpus {name}",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_corpus():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_corpus():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_corpus():
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("awkward"), **corpora.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(corpora.EDGE_CASE_TABLES, [])
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, since most tables would be too large on a cluster."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture
def every_task(spark):
    """Disable AQE partition coalescing so that skew is visible in small shuffles."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame checkpointed, written, counted or collected."""
    captured_plans = []
    dataframe_class = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args, **kwargs):
            captured_plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(
            dataframe_class, name, with_plan_capture(getattr(dataframe_class, name))
        )
    monkeypatch.setattr(
        dataframe_class,
        "write",
        property(with_plan_capture(dataframe_class.write.fget)),
    )
    return captured_plans


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(params=["sample", "awkward"])
def corpus(request):
    """Provide the sample corpus with default plans, then the edge-case one with shuffle joins."""
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_corpus")
