import pytest

from tallybridge.session import build_session
from tallybridge.sources.tables import find_table
from tests.support.rough_copy import write_fuzzed_copy
from tests.support.tables import get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The suite's hundreds of short queries run faster without the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "3g",
        # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory):
    return write_fuzzed_copy(tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "rough", "empty"])
def any_data(request):
    """Parametrize a test over the sample, fuzzed and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def data(tmp_path_factory):
    """Return a factory that creates a data directory from rows keyed by table name."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def table(spark, out):
    """Return a function that reads a job's published table from the output directory."""
    return lambda name: find_table(spark, out, name).read()
