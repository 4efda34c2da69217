from tallywheel.llm.__main__ import main
from tallywheel.sources.workspace import Workspace


def test_job_writes_result_table_and_shard_files(
    spark, small_dir, tmp_path, output_dir
):
    main(
        [
            "shard_documents",
            "--input",
            small_dir,
            "--output",
            output_dir,
            "--files",
            str(tmp_path / "shards"),
        ]
    )
    result_df = Workspace(spark, output_dir).read("shard_documents")
    assert result_df.count() == spark.read.parquet(str(tmp_path / "shards")).count() > 0
