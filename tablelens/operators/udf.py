"""User functions: an analyst's pandas code applied at scale.

``apply`` runs a function over Arrow batches of column values (a Pandas
UDF), so Python sees whole vectors, never one row at a time.
``apply_groups`` runs a function once per group;
each group is materialised in one Python worker, so use it for groups of
bounded size (an account's transactions), never for a table-wide group.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType, StructType


def _ship(fn: Callable) -> None:
    """Send ``fn`` and this package to the Python workers by value.

    Executors then need neither this package nor the analyst's module
    installed; only the function's code and the globals it uses travel.
    """
    for name in ("tablelens", getattr(fn, "__module__", None)):
        module = sys.modules.get(name) if name else None
        if module is not None and name != "__main__":
            cloudpickle.register_pickle_by_value(module)


def apply(
    df: DataFrame,
    fn: Callable[..., pd.Series],
    cols: Sequence[str],
    return_type: DataType | str,
    name: str,
) -> DataFrame:
    """Add column ``name`` = ``fn(*series)`` computed on batches of ``cols``.

    ``fn`` takes one pandas Series per column and returns a Series of the
    same length. NaN in a float result becomes NULL.
    """

    _ship(fn)

    def run(*series: pd.Series) -> pd.Series:
        return fn(*series)

    udf = F.pandas_udf(run, returnType=return_type)
    out: Column = udf(*[F.col(c) for c in cols])
    type_name = return_type if isinstance(return_type, str) else return_type.typeName()
    if type_name in ("double", "float"):
        out = F.nanvl(out, F.lit(None).cast(type_name))
    return df.withColumn(name, out)


def apply_groups(
    df: DataFrame,
    by: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Run ``fn`` once per group; it returns zero, one or many rows of ``schema``.

    Sorted rows go to Python in batches of many groups, which are cut apart
    there: sending every group by itself costs several times what a short ``fn``
    does. Tasks are not merged by their bytes, as Python's time follows the
    number of groups. Whole numbers and booleans only change their type in groups
    that miss some.
    """
    _ship(fn)
    columns, by = df.columns, list(by)
    blank = {f.name: F.lit(0 if isinstance(f.dataType, IntegralType) else False).cast(f.dataType)
             for f in df.schema if isinstance(f.dataType, (IntegralType, BooleanType))}
    gone = {c: f"__gone_{i}" for i, c in enumerate(dict.fromkeys([*by, *blank]))}
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(tasks, *by).sortWithinPartitions(*by)
    sent = dealt.select(
        *[F.coalesce(f"`{c}`", blank[c]).alias(c) if c in blank else F.col(f"`{c}`") for c in columns],
        *[F.col(f"`{c}`").isNull().alias(g) for c, g in gone.items()])
    whole = list(blank)

    def starts(rows: pd.DataFrame) -> np.ndarray:
        """Where the groups start."""
        new = np.zeros(len(rows) - 1, bool)
        for c in by:
            value, missing = rows[c].to_numpy(), rows[gone[c]].to_numpy()
            differs = (value[1:] != value[:-1]) & ~(pd.isna(value[1:]) & pd.isna(value[:-1]))
            new |= differs.astype(bool) | (missing[1:] != missing[:-1])
        return np.append(0, np.flatnonzero(new) + 1)

    def results(rows: pd.DataFrame, bounds: np.ndarray) -> Iterator[pd.DataFrame]:
        """What ``fn`` returns for each group, joined where the types agree."""
        incomplete = [c for c in whole if rows[gone[c]].any()]
        values, found, kind = rows[columns], [], None
        for a, b in zip(bounds[:-1], bounds[1:]):
            group = values.iloc[a:b]
            group.index = pd.RangeIndex(b - a)
            if incomplete:
                group = group.copy()
            for c in incomplete:
                missing = rows[gone[c]].to_numpy()[a:b]
                if missing.any():
                    group[c] = group[c].astype(object if group[c].dtype == bool else "float64").mask(missing, None)
            out = fn(group)
            before, kind = kind, (list(out.columns), list(out.dtypes))
            if found and kind != before:
                yield pd.concat(found, ignore_index=True)
                found = []
            found.append(out)
        if found:
            yield pd.concat(found, ignore_index=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []  # rows of the group that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            if held:
                first = starts(pd.concat([held[-1].tail(1), batch], ignore_index=True))
                if len(first) == 1:  # the whole batch belongs to it
                    held.append(batch)
                    continue
                batch = pd.concat([*held, batch], ignore_index=True)
            at = starts(batch)
            if len(at) > 1:
                yield from results(batch.iloc[: at[-1]], at)
            held = [batch.iloc[at[-1] :]]
        if held:
            last = pd.concat(held, ignore_index=True)
            yield from results(last, np.array([0, len(last)]))

    return sent.mapInPandas(run, schema)
