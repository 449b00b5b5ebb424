"""Test running individual operators from the command line."""

import pytest
from pyspark.errors import AnalysisException

from hirestream.llm.cli import COMMANDS, main
from tests.llm.samples import sort_rows


@pytest.mark.parametrize("command", ["chats", "fingerprints", "secrets", "tokens"])
def test_writes_output_before_scratch_file_cleanup(spark, odd_dir, tmp_path, command):
    output_path = str(tmp_path / "result")
    main([command, "--data", odd_dir, "--output", output_path], spark)
    saved_rows = spark.read.parquet(output_path).collect()
    assert saved_rows and sort_rows(saved_rows) == sort_rows(
        COMMANDS[command](spark, odd_dir).collect()
    )


def test_does_not_overwrite_existing_directory(spark, odd_dir, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["fingerprints", "--data", odd_dir, "--output", str(tmp_path)], spark)
