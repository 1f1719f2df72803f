from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal, get_data_dir, collect_rows
from waybill.llm import cli, queries
from waybill.sources.scratch import get_scratch_dir


@pytest.fixture(autouse=True)
def the_tests_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_writes_result_and_cleans_up_intermediate_tables(spark, tmp_path):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    output_path = str(tmp_path / "result")
    initial_paths = set(scratch_dir.glob("waybill/*"))
    cli.main(["nearest_embeddings", get_data_dir("sf0.001"), output_path])
    assert set(scratch_dir.glob("waybill/*")) == initial_paths
    assert_rows_equal(
        spark.read.parquet(output_path),
        collect_rows(queries.nearest_embeddings(spark, get_data_dir("sf0.001"))),
    )
    assert set(scratch_dir.glob("waybill/*")) > initial_paths


def test_rejects_existing_output_path_before_reading_input(tmp_path):
    with pytest.raises(FileExistsError):
        cli.main(["secret_spans", str(tmp_path / "no-such-folder"), str(tmp_path)])
