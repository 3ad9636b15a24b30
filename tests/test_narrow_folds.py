"""Test that folds can be assigned to a wide table without scanning it."""

from pyspark.sql.functions import expr

from panelspark.operators.sampling import stratified_folds


def test_narrow_table_gives_same_folds_without_scanning_wide_table(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    narrow_df = spark.range(0, 500, 1, 2).withColumn("label", expr("int(id % 7 = 0)"))
    wide_df = narrow_df.mapInArrow(count_rows, narrow_df.schema)
    folds_df = stratified_folds(wide_df, ["id"], "label", 3, 0, narrow_df)

    assert rows_scanned.value == 0
    assert (
        folds_df.collect()
        == stratified_folds(narrow_df, ["id"], "label", 3, 0).collect()
    )
