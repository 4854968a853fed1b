"""Tables that are built once: found again, built anew when the input changes, ignored when interrupted."""

from riskweave.session import job_dir
from riskweave.sources.reuse import built_once


def test_built_once_per_state_of_the_input(spark):
    source = job_dir(spark, "reuse_source", fresh=True)
    name = "reuse_test/" + source.rsplit("/", 1)[1]
    spark.range(5).write.parquet(source)
    built = []

    def build(folder):
        built.append(folder)
        spark.range(1).write.parquet(f"{folder}/first")
        if len(built) == 1:
            raise RuntimeError("interrupted before the last table")
        spark.range(1).write.parquet(f"{folder}/last")

    try:
        built_once(spark, name, [source], "last", build)
    except RuntimeError:
        pass
    second = built_once(spark, name, [source], "last", build)
    assert len(built) == 2 and second == built[1]
    assert built_once(spark, name, [source], "last", build) == second
    spark.range(7).write.mode("append").parquet(source)
    assert built_once(spark, name, [source], "last", build) == built[2] != second
