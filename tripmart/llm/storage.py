"""Intermediate tables of corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripmart.sources.tables import shared_dir

#: Lets Spark delete a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_path(spark, name: str) -> str:
    """A path that no other run uses."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later plans start from the files, and know their size."""
    return _write(df, new_path(df.sparkSession, name))


class Scratch:
    """Tables that a job needs on its way only: they are removed when the ``with`` block ends.

    The job's result has to be ``written`` inside the block, since a plan that reads a removed table fails.
    """

    def __init__(self, spark):
        self._spark, self._paths = spark, []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self.clear()

    def written(self, df: DataFrame, name: str) -> DataFrame:
        path = new_path(self._spark, name)
        self._paths.append(path)
        return _write(df, path)

    def clear(self) -> None:
        """Remove the tables written so far."""
        context = self._spark.sparkContext
        while self._paths:
            path = context._jvm.org.apache.hadoop.fs.Path(self._paths.pop())
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
