"""Written tables: new folders per write, and scratch tables removed at the end
of a job while its result table stays."""

import os

from pyspark.sql import functions as F

from meterlens import session


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_scratch_removes_only_its_own_tables(spark):
    kept = session.write_table(spark.range(5), "kept")
    with session.Scratch(spark) as scratch:
        a = scratch.materialize(spark.range(10), "step_a")
        b = scratch.materialize(a.withColumn("twice", F.col("id") * 2), "step_b")
        result = session.write_table(b.where(F.col("twice") > 4), "result")
        paths = list(scratch.paths)
        assert all(os.path.isdir(_local(p)) for p in paths)
    assert len(paths) == 2
    assert not any(os.path.exists(_local(p)) for p in paths)
    assert os.path.isdir(_local(result)) and os.path.isdir(_local(kept))
    assert spark.read.parquet(result).count() == 7


def test_scratch_cleans_up_when_the_job_fails(spark):
    paths = []
    try:
        with session.Scratch(spark) as scratch:
            scratch.materialize(spark.range(3), "step")
            paths = list(scratch.paths)
            raise ValueError("made-up failure for the test")
    except ValueError:
        pass
    assert paths and not any(os.path.exists(_local(p)) for p in paths)


def test_each_write_takes_a_new_folder(spark):
    first = session.write_table(spark.range(2), "same_name")
    second = session.write_table(spark.range(3), "same_name")
    assert first != second
    assert spark.read.parquet(first).count() == 2 and spark.read.parquet(second).count() == 3
