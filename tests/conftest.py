import pytest

from tests.awkward_data import write_edge_case_dataset
from waybill.session import build_session
from waybill.sources.lake import Lake


@pytest.fixture(scope="session")
def spark():
    """Shared SparkSession. Its time zone is far from UTC and observes DST, neither of which may affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny jobs, where JIT compilation and checksums cost more than they save.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small edge-case dataset with nulls, ties, duplicates and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)
