"""Shared stages follow their input files."""

from ledgerlens.session import shared_stage


def test_a_replaced_input_gives_a_new_stage(spark, tmp_path):
    path = str(tmp_path / "input")
    stage = lambda: shared_stage(spark, "doubled", [path], lambda: spark.read.parquet(path).selectExpr("id * 2 AS id"))
    spark.range(5).write.parquet(path)
    assert stage().count() == 5 and stage().inputFiles() == stage().inputFiles()
    spark.range(3).write.mode("overwrite").parquet(path)
    assert stage().count() == 3
