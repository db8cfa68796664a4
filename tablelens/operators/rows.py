"""Row and column selection: projections, derived columns, filters, type conversion, sampling."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from tablelens.functions.columns import hash_fraction_key, hash_order_key


def select_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    dtypes: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Columns chosen by name (``keep``) or by Spark SQL type name (``dtypes``), minus ``drop``, then renamed.

    ``dtypes`` accepts type names such as 'int', 'bigint', 'double' and the
    group name 'number' for every numeric type. Order follows the table.
    """
    fields = df.schema.fields
    chosen = [f.name for f in fields]
    if keep is not None:
        chosen = [c for c in chosen if c in set(keep)]
    if dtypes is not None:
        want = set(dtypes)
        chosen = [
            f.name for f in fields if f.name in chosen and (
                f.dataType.simpleString() in want or ("number" in want and isinstance(f.dataType, NumericType)))
        ]
    chosen = [c for c in chosen if c not in set(drop)]
    rename = dict(rename or {})
    return df.select(*[F.col(f"`{c}`").alias(rename.get(c, c)) for c in chosen])


def assign(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns; a later expression can use an earlier one."""
    out = df
    for name, e in exprs.items():
        out = out.withColumn(name, e)
    return out


def filter_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` is true (a missing result drops the row, as in SQL).

    Use ``tablelens.functions.ne`` / ``not_in`` to keep rows whose value is
    missing. The condition stays a Catalyst expression, so it reaches the scan.
    """
    return df.where(cond)


def astype(df: DataFrame, types: Mapping[str, DataType | str], errors: str = "raise") -> DataFrame:
    """Convert columns; with ``errors='coerce'`` a value that does not convert becomes NULL.

    Floating-point results have NaN turned into NULL.
    """
    out = df
    for name, t in types.items():
        c = F.col(f"`{name}`")
        conv = c.try_cast(t) if errors == "coerce" else c.cast(t)
        target = conv
        dtype = out.select(conv.alias("x")).schema["x"].dataType
        if isinstance(dtype, (DoubleType, FloatType)):
            target = F.nanvl(conv, F.lit(None).cast(dtype))
        out = out.withColumn(name, target)
    return out


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose key hashes below ``fraction``: independent of partitioning and row order.

    The hash is the first 8 hex digits of md5('<seed>:<key>'), so all rows
    sharing a key are kept or dropped together, and a sample at a larger
    fraction contains every smaller one. A filter, with no shuffle.
    """
    return df.where(hash_fraction_key(key, seed) < F.lit(fraction * 2.0**32))


def sample_n_by_key(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """The ``n`` rows with the smallest key hash (ties by key): a reproducible sample of fixed size.

    Planned as a distributed top-k; each task keeps at most ``n`` rows.
    """
    h = hash_order_key(key, seed)
    return df.withColumn("__h", h).orderBy("__h", key).limit(n).drop("__h")


def unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (NULL is a value here)."""
    return df.select(*cols).distinct()


def split_rows(df: DataFrame, col: str, sep: str, out: str | None = None,
               position: str | None = "position") -> DataFrame:
    """One row per piece of ``col`` split on the literal ``sep``, with its 0-based position.

    A row whose text is NULL is kept once with a NULL piece (outer explode).
    """
    out = out or col
    pieces = F.split(F.col(col), re.escape(sep))
    rest = [F.col(f"`{c}`") for c in df.columns if c != col]
    cols = ["__pos", "__piece"]
    exploded = df.select(*rest, F.posexplode_outer(pieces).alias(*cols))
    named = exploded.withColumnRenamed("__piece", out)
    return named.withColumnRenamed("__pos", position) if position else named.drop("__pos")


def split_columns(df: DataFrame, col: str, sep: str, names: Sequence[str]) -> DataFrame:
    """Split ``col`` on the literal ``sep`` into the columns ``names``; missing pieces are NULL."""
    pieces = F.split(F.col(col), re.escape(sep))
    return df.withColumns({n: F.get(pieces, i) for i, n in enumerate(names)})
