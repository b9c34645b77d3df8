"""Session helpers: where jobs write their tables, and shipping this package
to Python workers.

Jobs write their result tables (and lineage-cutting intermediate tables) under
the shared folder that the cluster names in ``spark.checkpoint.dir``. Each
write goes to a new folder named after the table plus a unique suffix, so a job
never overwrites or deletes anything it did not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHIPPED = False


def ship_package() -> None:
    """Pickle this package's functions by value, so that Python workers can run
    grouped fits even when the package is not installed on the executors."""
    global _SHIPPED
    if _SHIPPED:
        return
    import pyspark.cloudpickle as cloudpickle

    import meterlens

    cloudpickle.register_pickle_by_value(meterlens)
    _SHIPPED = True


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a new temporary
    folder is taken and registered as the checkpoint folder. On a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlens-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for table ``name``."""
    return f"{shared_root(spark)}/meterlens/{name}-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    path: str | None = None,
) -> str:
    """Write ``df`` as Parquet to a new folder and return its path."""
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table and read it back, cutting the lineage."""
    path = write_table(df, name)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Intermediate tables of one job run, removed when the job is done.

    Jobs cut long lineages by writing intermediate tables (samples, scores)
    and reading them back; on large inputs these are as big as the inputs.
    Tables written through ``materialize`` here are removed when the ``with``
    block ends, after the job has written its own result table. Only folders
    this object created in this run are removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        path = write_table(df, name)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> bool:
        self.remove()
        return False

    def remove(self) -> None:
        """Delete the tables written so far."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for p in self.paths:
            path = jvm.org.apache.hadoop.fs.Path(p)
            path.getFileSystem(conf).delete(path, True)
        self.paths.clear()
