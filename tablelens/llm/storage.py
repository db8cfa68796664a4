"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting for removing an execution's shuffle files as soon as it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one only where none is configured."""
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if not folder:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-"))
        folder = context.getCheckpointDir()
    return folder


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Spark's setting ``name`` has this value inside the block, and its former one after it."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    This cuts the lineage, survives the loss of executors, and tells Spark the
    table's real size, so that it broadcasts small tables and only those. The
    shuffle files of the write are removed when it ends: a job of many steps
    then needs the disk of its largest step, not of all together.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    with setting(spark, _CLEAN_UP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
