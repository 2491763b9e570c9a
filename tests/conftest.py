import os
import uuid
from contextlib import contextmanager

import pytest

from wellgrid.runtime import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from wellgrid.session import create_session
from wellgrid.sources.outputs import OutputFolder

# Settings that force small test inputs through the large-input code paths.
LARGE_INPUT_CONF = {
    BROADCAST_BYTES_KEY: "0",
    ROWS_PER_TASK_KEY: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the dataset directory for end-to-end query tests. TEST_DATA_SET selects another."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 to test whole queries"
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only the session's Hadoop config can resolve."""
    mount_table = f"test{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./all", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/all"


@contextmanager
def configured(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(params=["small", "large"])
def at_both_scales(request, spark):
    """Run a test with defaults, then with salted shuffles, many partitions and no broadcasts."""
    with configured(spark, LARGE_INPUT_CONF if request.param == "large" else {}):
        yield
