import pytest
from pyspark.errors import AnalysisException

from millrace.llm import cli, queries
from millrace.llm.token_store import read_token_store
from tests.llm.corpora import corpus


def test_job_writes_files_and_result_without_overwriting(spark, tmp_path):
    corpus(spark, ["one two", None]).write.parquet(f"{tmp_path}/documents.parquet")
    cli.main(
        [
            "stored-token-ids",
            str(tmp_path),
            f"{tmp_path}/result",
            "--files",
            f"{tmp_path}/store",
        ]
    )
    for output_df in (
        spark.read.parquet(f"{tmp_path}/result"),
        read_token_store(spark, f"{tmp_path}/store"),
    ):
        assert sorted(row[:3] for row in output_df.collect()) == [(0, 0, 3), (1, 3, 1)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.run_job(queries.document_shards, [str(tmp_path), f"{tmp_path}/result"])
