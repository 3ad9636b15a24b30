"""Test that a directory of many small files is read with few tasks."""

from panelspark.plans.scoring import folders


def test_small_files_are_packed_into_few_partitions_and_config_is_restored(
    spark, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    input_dir = tmp_path / "inbox"
    task_counts = []
    input_dir.mkdir()
    for i in range(40 * cores):
        (input_dir / f"{i}.csv").write_text("client_nr\n1\n")

    def score(df):
        task_counts.append(
            spark.read.text(str(input_dir), wholetext=True).rdd.getNumPartitions()
        )
        return df.selectExpr("*", "0D AS score", "0 AS predicted_column")

    folders.score_folder(
        spark, str(input_dir), score, str(tmp_path / "out"), stream=False
    )

    assert task_counts[0] <= cores + 1
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 40 * cores
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
