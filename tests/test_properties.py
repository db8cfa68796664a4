"""Properties that must hold for any input, checked with generated tables."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelens.operators import aggregate, charts, ordering, profile, quantiles

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda v: round(v, 2))),
    min_size=1, max_size=60,
)
groups = st.sampled_from(["a", "b", "c", None])


@SETTINGS
@given(vals=values, bins=st.integers(min_value=1, max_value=12))
def test_histogram_counts_add_up(spark, vals, bins):
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    present = sum(v is not None for v in vals)
    h = charts.histogram(df, "x", bins=bins).collect()
    if present == 0:
        assert h == []
        return
    assert len(h) == bins
    assert sum(r["count"] for r in h) == present
    assert sum(r["density"] * (r["hi"] - r["lo"]) for r in h) == pytest.approx(1.0)


@SETTINGS
@given(keys=st.lists(groups, min_size=1, max_size=50))
def test_value_count_shares_add_to_one(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = profile.value_counts(df, "k").collect()
    assert sum(r["n"] for r in rows) == len(keys)
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)


@SETTINGS
@given(cells=st.dictionaries(st.tuples(st.sampled_from(["m1", "m2", "m3"]), st.sampled_from(["p", "q"])),
                             st.integers(min_value=-50, max_value=50).map(float), min_size=1))
def test_melt_undoes_pivot(spark, cells):
    df = spark.createDataFrame([(m, c, v) for (m, c), v in cells.items()], "m string, c string, v double")
    wide = aggregate.pivot_table(df, "m", "c", "v", ["p", "q"], fill_value=None)
    long = aggregate.melt(wide, ["m"], ["p", "q"], "c", "v").where(F.col("v").isNotNull())
    assert sorted(tuple(r) for r in long.collect()) == sorted((m, c, v) for (m, c), v in cells.items())


@SETTINGS
@given(vals=st.lists(st.integers(min_value=0, max_value=5), min_size=2, max_size=80),
       parts=st.integers(min_value=1, max_value=6), ranges=st.integers(min_value=1, max_value=12))
def test_order_independent_of_partitioning(spark, vals, parts, ranges):
    df = spark.createDataFrame([(i, float(v), "g" if i % 3 else "h") for i, v in enumerate(vals)],
                               "id long, v double, g string")
    a = ordering.global_positions(df, [("v", False), "id"], running={"s": "v"},
                                  partitions=ranges).select("id", "position", "s")
    b = ordering.global_positions(df.repartition(parts), [("v", False), "id"], running={"s": "v"},
                                  partitions=ranges).select("id", "position", "s")
    assert sorted(a.collect()) == sorted(b.collect())
    q = quantiles.exact_quantiles(df.repartition(parts), "v", {"m": 0.5, "p9": 0.9}, by=["g"],
                                  partitions=ranges).collect()
    for r in q:
        part = [float(v) for i, v in enumerate(vals) if ("g" if i % 3 else "h") == r["g"]]
        assert (r["m"], r["p9"]) == pytest.approx(tuple(np.quantile(part, [0.5, 0.9])))
