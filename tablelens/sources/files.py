"""Table readers and writers.

Tables live as ``<base>/<name>.parquet``. Readers pin the session time zone
to UTC: the banking tables store wall-clock ``timestamp_ntz`` values, and
``date_trunc`` or a cast to ``timestamp`` goes through the session zone,
which would shift times that fall in a daylight-saving gap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tablelens.functions.columns import nan_to_null


def use_utc(spark: SparkSession) -> None:
    """Make session-zone conversions identity conversions."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    schema: StructType | None = None,
    nan_to_null_cols: bool = False,
) -> DataFrame:
    """Columnar scan; ``columns`` prunes the read schema.

    ``nan_to_null_cols`` rewrites every float column with ``nanvl``. That
    blocks filter pushdown on those columns, so it is off by default and
    callers convert the columns they aggregate.
    """
    use_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    if nan_to_null_cols:
        df = df.select(
            *[
                nan_to_null(f.name).alias(f.name)
                if isinstance(f.dataType, (DoubleType, FloatType))
                else F.col(f"`{f.name}`")
                for f in df.schema.fields
            ]
        )
    return df


def read_table(
    spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return read_parquet(spark, table_path(base, name), columns=columns)


#: Stands for NULL while a line is parsed, so that an empty text is not taken for it.
_NO_TEXT = "\0"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    decimal: str = ".",
    na_values: Sequence[str] = (),
    encoding: str = "UTF-8",
) -> DataFrame:
    """Typed table from delimited text with an explicit schema.

    Quotes are escaped by doubling (``""``). A field without any character is
    NULL; a quoted field without content is an empty text. With ``decimal=','`` the numeric
    columns are read as text, spaces removed and ',' turned into '.', then
    cast with ``try_cast``, so a malformed number becomes NULL.
    """
    use_utc(spark)
    numeric = {
        f.name
        for f in schema.fields
        if f.dataType.typeName() in ("double", "float", "decimal", "integer", "long")
    }
    read_schema = schema
    if decimal != ".":
        read_schema = StructType(
            [
                StructField(f.name, StringType(), True) if f.name in numeric else f
                for f in schema.fields
            ]
        )
    df = (
        spark.read.option("sep", sep)
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_TEXT)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .schema(read_schema)
        .csv(path)
    )
    if na_values:
        df = df.select(
            *[
                F.when(F.col(f.name).cast("string").isin(list(na_values)), None)
                .otherwise(F.col(f.name))
                .alias(f.name)
                if f.name not in numeric or decimal == "."
                else F.col(f.name)
                for f in read_schema.fields
            ]
        )
    if decimal != ".":
        df = df.select(
            *[
                F.regexp_replace(F.regexp_replace(F.col(f.name), "[ \u00a0\u202f]", ""), decimal, ".")
                .try_cast(f.dataType.simpleString())
                .alias(f.name)
                if f.name in numeric
                else F.col(f.name)
                for f in schema.fields
            ]
        )
    return df


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Table from JSON lines with an explicit schema (no inference scan)."""
    use_utc(spark)
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> str:
    """Write ``df`` as a folder of ``fmt`` files from the executors.

    ``mode='errorifexists'`` (the default) fails when ``path`` exists;
    pass ``mode='overwrite'`` to replace it. CSV gets a header line and keeps
    outer spaces; texts with line breaks need another format, as each line is a row.
    Returns ``path``.
    """
    if fmt not in ("parquet", "csv", "json"):
        raise ValueError(f"unsupported format {fmt!r}")
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
        writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if fmt in ("csv", "json"):
        writer = writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.save(path)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the cluster's shared checkpoint folder.

    Jobs that write intermediate or output tables put them here, so that a
    lost executor never takes the only copy with it. The setting
    ``spark.checkpoint.dir`` names the shared folder; it must be set.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    return f"{base.rstrip('/')}/tablelens/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once: written as Parquet to the cluster's shared folder and read again.

    This cuts the lineage, gives a task that is run again after a lost executor
    the same rows, and tells Spark the table's real size.
    """
    path = scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
