"""Operators on a small hand-built table with missing values, ties and odd text.

Expected values are worked out by hand, or with pandas and NumPy.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelens.functions import columns as C
from tablelens.operators import aggregate, charts, clean, joins, ordering, profile, quantiles, rows, windows

EDGE_ROWS = [
    (1, "a", 1.0, 2.0, " Привет ", dt.datetime(2024, 1, 1)),
    (2, "a", 2.0, 4.0, "x-12", dt.datetime(2024, 1, 2)),
    (3, "a", 2.0, None, "x-12", dt.datetime(2024, 1, 3)),
    (4, "a", None, 8.0, None, dt.datetime(2024, 1, 7)),
    (5, "b", 4.0, 0.0, "", dt.datetime(2024, 1, 8)),
    (6, "b", 100.0, 1.0, "a,b", dt.datetime(2024, 1, 22)),
    (7, None, 3.0, 3.0, "7", None),
    (8, "c", None, None, "1,5", dt.datetime(2024, 1, 22)),
]
EDGE_SCHEMA = "id bigint, grp string, x double, y double, s string, ts timestamp_ntz"


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_describe_matches_pandas(edge):
    row = profile.describe(edge, "x").collect()[0]
    s = pd.Series([r[2] for r in EDGE_ROWS], dtype="float64")
    assert row["count"] == 6
    assert row["mean"] == pytest.approx(s.mean())
    assert row["std"] == pytest.approx(s.std())
    assert (row["p25"], row["p50"], row["p75"]) == pytest.approx((2.0, 2.5, 3.75))
    assert (row["min"], row["max"]) == (1.0, 100.0)


def test_value_counts_keep_missing(edge):
    got = {r["grp"]: (r["n"], r["share"]) for r in profile.value_counts(edge, "grp").collect()}
    assert got["a"] == (4, pytest.approx(4 / 8))
    assert got[None] == (1, pytest.approx(1 / 8))
    assert sum(n for n, _ in got.values()) == 8


def test_ne_keeps_missing(edge):
    assert by_id(edge.where(C.ne("x", 2.0)), "id") == [1, 4, 5, 6, 7, 8]
    assert by_id(edge.where(C.not_in("grp", ["a"])), "id") == [5, 6, 7, 8]


def test_parse_and_extract(edge):
    out = edge.select("id", C.parse_decimal_text("s").alias("v"), C.extract("s", r"(\d+)").alias("e"))
    assert by_id(out, "v") == [None, None, None, None, None, None, 7.0, 1.5]
    assert by_id(out, "e") == [None, "12", "12", None, None, None, "7", "1"]


def test_strip_unicode_and_squeeze(spark):
    # Made-up text with a tab, a no-break space and doubled inner spaces.
    df = spark.createDataFrame([("\t Оплата   покупки \t",), (None,)], "s string")
    got = [r[0] for r in df.select(C.squeeze_spaces("s")).collect()]
    assert got == ["Оплата покупки", None]


def test_div_mod_round_clip(edge):
    out = edge.select("id", C.div("x", "y").alias("d"), C.clip("x", 0, 10).alias("c"))
    assert by_id(out, "d") == [0.5, 0.5, None, None, None, 100.0, 1.0, None]
    assert by_id(out, "c") == [1.0, 2.0, 2.0, None, 4.0, 10.0, 3.0, None]
    spark = edge.sparkSession
    vals = spark.createDataFrame([(2.5,), (3.5,), (250.0,), (350.0,), (-2.5,)], "v double")
    assert [r[0] for r in vals.select(C.round_even("v")).collect()] == [2.0, 4.0, 250.0, 350.0, -2.0]
    assert [r[0] for r in vals.select(C.round_even("v", -2)).collect()][2:4] == [200.0, 400.0]
    m = spark.createDataFrame([(7, -3), (-7, 3)], "a int, b int").select(C.mod("a", "b")).collect()
    assert [r[0] for r in m] == [7 % -3, -7 % 3]


def test_forward_fill_keeps_null_group(edge):
    out = clean.fill_along(edge, ["x"], ["id"], ["grp"], suffix="_f")
    assert by_id(out, "x_f") == [1.0, 2.0, 2.0, 2.0, 4.0, 100.0, 3.0, None]


def test_duplicated_first_kept(edge):
    out = clean.duplicated(edge, ["grp", "x"], ["id"], partitions=4)
    assert by_id(out, "is_repeat") == [False, False, True, False, False, False, False, False]


def test_cut_and_qcut(edge):
    out = edge.select("id", clean.cut(F.col("x"), [1, 2, 4, 100]).alias("b"))
    assert by_id(out, "b") == [None, 0, 0, None, 1, 2, 1, None]
    q = clean.qcut(edge.where(F.col("x").isNotNull()), "x", 2)
    assert by_id(q, "bin") == [0, 0, 0, 1, 1, 1]


def test_merge_counts_and_indicator(spark, edge):
    right = spark.createDataFrame([("a", 10), ("b", 20), ("b", 21), (None, 30), ("d", 40)], "grp string, w bigint")
    counts = {how: joins.merge(edge, right, ["grp"], how).count() for how in ("inner", "left", "right", "outer")}
    assert counts == {"inner": 8, "left": 10, "right": 10, "outer": 12}
    safe = {how: joins.merge(edge, right, ["grp"], how, null_equal=True).count()
            for how in ("inner", "left", "right", "outer")}
    assert safe == {"inner": 9, "left": 10, "right": 10, "outer": 11}
    origin = joins.merge(edge, right, ["grp"], "outer", indicator="o").groupBy("o").count().collect()
    assert {r["o"]: r["count"] for r in origin} == {"both": 8, "left_only": 2, "right_only": 2}


def test_isin_table_anti_keeps_null_key(spark, edge):
    other = spark.createDataFrame([("a",), (None,)], "grp string")
    assert by_id(joins.isin_table(edge, other, ["grp"], negate=True), "id") == [5, 6, 7, 8]


def test_corr_matches_numpy(edge):
    m = aggregate.corr_matrix(edge, ["x", "y"]).collect()
    r = {(row["x"], row["y"]): row for row in m}
    assert r[("x", "y")]["r"] == pytest.approx(-0.366125, abs=1e-6)
    assert r[("x", "y")]["n"] == 5
    assert r[("x", "x")]["r"] == 1.0


def test_average_rank_global_and_grouped(edge):
    g = ordering.global_average_rank(edge, "x", partitions=4)
    assert by_id(g, "rank") == [1.0, 2.5, 2.5, None, 5.0, 6.0, 4.0, None]
    w = windows.average_rank(edge, "x", ["grp"])
    assert by_id(w, "rank")[:3] == [1.0, 2.5, 2.5]


def test_rolling_and_cumulative(edge):
    rows = edge.where(F.col("grp").isNotNull())
    out = windows.rolling_rows(rows, {"m": F.avg("x")}, 2, ["id"], ["grp"])
    assert by_id(out, "m") == [None, 1.5, 2.0, 2.0, None, 52.0, None]
    cum = windows.cumulative(rows, {"c": F.count(F.lit(1))}, ["id"], ["grp"])
    assert by_id(cum, "c") == [1, 2, 3, 4, 1, 2, 1]


def test_rolling_time_window_is_half_open(spark):
    ts = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 14, 23)]
    df = spark.createDataFrame([(i, "k", t, 1.0) for i, t in enumerate(ts)], "id int, g string, t timestamp_ntz, v double")
    out = windows.rolling_time(df, {"n": F.count(F.lit(1))}, "t", 7, ["g"])
    # 2024-01-01 is exactly 7 days before 01-08, so it falls outside (t - 7d, t].
    assert by_id(out, "n") == [1, 2, 2, 3]


def test_histogram_ten_bins_on_edges(spark):
    df = spark.createDataFrame([(i / 100,) for i in range(11)], "v double")
    h = charts.histogram(df, "v", bins=10).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1] * 9 + [2]
    assert sum(r["density"] * (r["hi"] - r["lo"]) for r in h) == pytest.approx(1.0)


def test_histogram_constant_column_widens(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    h = charts.histogram(df, "v", bins=4).orderBy("bin").collect()
    assert h[0]["lo"] == 4.5 and h[-1]["hi"] == 5.5
    assert sum(r["count"] for r in h) == 2


def test_histogram_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    assert charts.histogram(df, "v").count() == 0


def test_ecdf_monotone_and_exact_on_grid_points(spark):
    df = spark.createDataFrame([(v,) for v in [0.5, 1.0, 1.0, 2.0, 7.0]], "v double")
    e = charts.ecdf(df, "v", [0.0, 1.0, 2.0, 5.0]).orderBy("point").collect()
    assert [r["n_le"] for r in e] == [0, 3, 4, 4]


def test_kde_integrates_to_one_and_binned_is_close(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(0, 1, 400), rng.normal(4, 0.5, 200)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    exact = charts.kde(df, "x").orderBy("k").toPandas()
    binned = charts.kde_binned(df, "x").orderBy("k").toPandas()
    step = exact["x"].iloc[1] - exact["x"].iloc[0]
    assert (exact["density"].sum() * step) == pytest.approx(1.0, abs=0.01)
    h = vals.std(ddof=1) * len(vals) ** -0.2
    g = exact["x"].to_numpy()
    brute = np.exp(-0.5 * ((g[:, None] - vals[None, :]) / h) ** 2).sum(1) / (len(vals) * h * math.sqrt(2 * math.pi))
    assert np.allclose(exact["density"], brute, rtol=1e-9, atol=1e-12)
    assert np.max(np.abs(binned["density"] - brute)) <= 0.005 * brute.max()


def test_kde_drops_constant_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 2.0)], "g string, x double")
    assert {r["g"] for r in charts.kde(df, "x", by=["g"], gridsize=5).collect()} == {"b"}


def test_box_stats_match_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 40.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    b = charts.box_stats(df, "x").collect()[0]
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    assert (b["q1"], b["q3"]) == pytest.approx((q1, q3))
    assert b["whisker_hi"] == 5.0 and b["n_outliers"] == 1


def test_hierarchy_shares(spark):
    leaves = spark.createDataFrame([("r1", "c1", "b1", 2.0), ("r1", "c1", "b2", 0.0), ("r2", "c2", "b3", 6.0)],
                                   "r string, c string, b string, v double")
    nodes = {r["id"]: r for r in charts.hierarchy(leaves, ["r", "c", "b"], "v").collect()}
    assert nodes["all"]["total"] == 8.0 and nodes["all"]["share"] == 1.0
    assert nodes["all/r1"]["share"] == pytest.approx(0.25)
    assert nodes["all/r1/c1/b2"]["share"] == 0.0
    assert nodes["all/r2/c2/b3"]["parent"] == "all/r2/c2"


def test_composition_merges_rest(spark):
    totals = spark.createDataFrame([(f"k{i}", float(10 - i)) for i in range(10)], "k string, v double")
    out = charts.composition(totals, "k", "v", top=3).orderBy("position").collect()
    assert [r["k"] for r in out] == ["k0", "k1", "k2", "other"]
    assert out[-1]["stack_hi"] == pytest.approx(1.0)


def test_pivot_margins_and_melt(spark):
    df = spark.createDataFrame([("m1", "a", 1.0), ("m1", "b", 2.0), ("m2", "a", 3.0)], "m string, c string, v double")
    wide = {r["m"]: r for r in aggregate.pivot_table(df, "m", "c", "v", ["a", "b"], margins=True).collect()}
    assert wide["m2"]["b"] == 0.0 and wide["All"]["all"] == 6.0
    long = aggregate.melt(df.groupBy("m").pivot("c", ["a", "b"]).sum("v"), ["m"], ["a", "b"])
    assert long.count() == 4 and long.where(F.col("value").isNull()).count() == 1


def test_resample_fills_empty_weeks(edge):
    out = aggregate.resample(edge.where(F.col("ts").isNotNull()), "ts", "week", {"n": F.count(F.lit(1))},
                             zero_fill={"n": 0})
    got = {r["period"].date(): r["n"] for r in out.collect()}
    assert got == {dt.date(2024, 1, 1): 4, dt.date(2024, 1, 8): 1, dt.date(2024, 1, 15): 0, dt.date(2024, 1, 22): 2}


def test_info_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "")], "v double, `odd name.x` string")
    got = {r["column_name"]: r for r in profile.info(df).collect()}
    assert got["v"]["non_null"] == 1
    assert got["odd name.x"]["non_null"] == 2 and got["odd name.x"]["dtype"] == "string"


@pytest.mark.parametrize("partitions", [None, 1, 60])
def test_global_positions_with_hot_key(spark, partitions):
    rng = np.random.default_rng(5)
    n = 600
    v = np.round(rng.exponential(5, n), 1)
    v[: n // 3] = 2.0
    pdf = pd.DataFrame({"id": np.arange(n), "v": v})
    df = spark.createDataFrame(pdf).repartition(5)
    out = ordering.global_positions(df, [("v", False), "id"], running={"cs": "v"},
                                    partitions=partitions).toPandas().sort_values("position")
    exp = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    assert list(out["position"]) == list(range(n))
    assert list(out["id"]) == list(exp["id"])
    assert np.allclose(out["cs"], exp["v"].cumsum())


@pytest.mark.parametrize("partitions", [None, 1, 60])
def test_exact_quantiles_hot_group(spark, partitions):
    rng = np.random.default_rng(8)
    g = np.where(rng.random(900) < 0.7, "hot", rng.choice(["p", "q"], 900))
    x = np.round(rng.normal(10, 3, 900), 2)
    pdf = pd.DataFrame({"g": g, "x": x})
    probs = {"a": 0.0, "b": 0.1, "c": 0.5, "d": 0.99, "e": 1.0}
    got = quantiles.exact_quantiles(spark.createDataFrame(pdf), "x", probs, by=["g"],
                                    partitions=partitions).toPandas().set_index("g")
    for grp, part in pdf.groupby("g"):
        assert np.allclose(got.loc[grp, list(probs)], np.quantile(part["x"], list(probs.values())))


def test_mode_smallest_on_tie(spark):
    df = spark.createDataFrame([("g", 3.0), ("g", 1.0), ("g", 3.0), ("g", 1.0), ("g", 2.0)], "k string, v double")
    assert quantiles.mode_by(df, "v", ["k"]).collect()[0]["mode"] == 1.0


def test_top_k_per_group_and_arg_extreme(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 9.0), ("a", 3, 9.0), ("b", 4, 1.0)], "g string, k int, v double")
    top = ordering.top_k(df, [("v", False), "k"], 1, by=["g"]).collect()
    assert sorted((r["g"], r["k"]) for r in top) == [("a", 2), ("b", 4)]
    best = aggregate.arg_extreme(df, "v", "k", ["g"]).collect()
    assert sorted((r["g"], r["k"]) for r in best) == [("a", 2), ("b", 4)]


def test_slice_rows_page(spark):
    df = spark.range(50).withColumn("t", -F.col("id"))
    page = ordering.slice_rows(df, ["t"], 10, 13).orderBy("position").collect()
    assert [(r["position"], r["id"]) for r in page] == [(10, 39), (11, 38), (12, 37)]


def test_select_columns_by_type_and_rename(edge):
    out = rows.select_columns(edge, dtypes=["number"], drop=["id"], rename={"x": "x_value"})
    assert out.columns == ["x_value", "y"]


def test_astype_coerce_and_assign(edge):
    out = rows.astype(edge.select("id", "s"), {"s": "double"}, errors="coerce")
    assert by_id(out, "s") == [None, None, None, None, None, None, 7.0, None]
    a = rows.assign(edge, z=F.col("x") * 2, w=F.col("z") + 1)
    assert by_id(a, "w")[:2] == [3.0, 5.0]


def test_sample_by_key_nested(spark):
    df = spark.range(2000)
    small = rows.sample_by_key(df, "id", 0.05)
    big = rows.sample_by_key(df, "id", 0.2)
    assert small.exceptAll(big).count() == 0
    assert 40 < small.count() < 180
    assert rows.sample_n_by_key(df, "id", 7).count() == 7


def test_split_rows_and_columns(edge):
    r = rows.split_rows(edge.select("id", "s"), "s", ",")
    got = sorted((x["id"], x["position"], x["s"]) for x in r.collect() if x["id"] in (4, 6))
    assert got == [(4, None, None), (6, 0, "a"), (6, 1, "b")]
    c = rows.split_columns(edge.where("id = 6"), "s", ",", ["a", "b", "c"]).collect()[0]
    assert (c["a"], c["b"], c["c"]) == ("a", "b", None)


def test_dropna_thresh_fillna_and_keep(edge):
    assert clean.dropna(edge, ["x", "y"], thresh=1).count() == 7
    assert clean.dropna(edge, ["x", "y"], how="all").count() == 7
    filled = clean.fillna(edge, {"x": 0.0})
    assert by_id(filled, "x")[3] == 0.0
    last = clean.drop_duplicates(edge, ["grp"], order_by=["id"], keep="last")
    assert sorted(r["id"] for r in last.collect()) == [4, 6, 7, 8]
    none = clean.drop_duplicates(edge, ["grp"], keep="none")
    assert sorted(r["id"] for r in none.collect()) == [7, 8]


def test_cut_edges_hold_minimum(edge):
    e = clean.cut_edges(1.0, 100.0, 3)
    out = edge.select("id", clean.cut(F.col("x"), e).alias("b"))
    assert by_id(out, "b") == [0, 0, 0, None, 0, 2, 0, None]


def test_aggregate_rules(edge):
    out = {r["grp"]: r for r in aggregate.aggregate(edge, ["grp"], total=("x", "sum"), med=("x", "median"),
                                                    rows=("x", "size")).collect()}
    assert None not in out
    assert (out["a"]["total"], out["b"]["total"], out["c"]["total"]) == (5.0, 104.0, 0.0)
    assert out["a"]["med"] == 2.0 and out["c"]["med"] is None and out["a"]["rows"] == 4
    keep = aggregate.aggregate(edge, ["grp"], dropna=False, n=("id", "count"))
    assert keep.count() == 4


def test_crosstab_normalize(spark):
    df = spark.createDataFrame([("r1", "a"), ("r1", "b"), ("r2", "a"), ("r2", "a")], "r string, c string")
    idx = {x["r"]: x for x in aggregate.crosstab(df, "r", "c", ["a", "b"], "index").collect()}
    assert idx["r1"]["a"] == 0.5 and idx["r2"]["b"] == 0.0
    cols = {x["r"]: x for x in aggregate.crosstab(df, "r", "c", ["a", "b"], "columns").collect()}
    assert cols["r2"]["a"] == pytest.approx(2 / 3)


def test_rank_methods(edge):
    got = {m: by_id(windows.rank(edge.where("grp = 'a'"), "x", [], method=m, order_by=["id"]), "rank")
           for m in ("min", "max", "dense", "first")}
    assert got["min"] == [1.0, 2.0, 2.0, None]
    assert got["max"] == [1.0, 3.0, 3.0, None]
    assert got["dense"] == [1.0, 2.0, 2.0, None]
    assert got["first"] == [1.0, 2.0, 3.0, None]


def test_masked_running_sum(edge):
    out = windows.cumulative(edge, {"s": F.sum("x")}, ["id"], [], mask_on="x")
    assert by_id(out, "s") == [1.0, 3.0, 5.0, None, 9.0, 109.0, 112.0, None]


def test_histogram_explicit_edges_and_weights(edge):
    h = charts.histogram(edge, "x", bins=[1, 2, 4, 100]).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 3, 2]
    w = charts.histogram(edge, "x", bins=[1, 2, 4, 100], weights="y").orderBy("bin").collect()
    assert [r["count"] for r in w] == [2.0, 7.0, 1.0]


def test_merge_validate(spark, edge):
    right = spark.createDataFrame([("a", 1), ("a", 2)], "grp string, w int")
    with pytest.raises(ValueError):
        joins.merge(edge, right, ["grp"], validate="many_to_one")
    assert joins.merge(edge, right.where("w = 1"), ["grp"], validate="many_to_one").count() == 4


def test_text_helpers(edge):
    out = edge.select("id", C.replace("s", r"\d", "#").alias("r"), C.split_part("s", "-", 1).alias("p"),
                      C.to_datetime(F.lit("2024-01-05 10:00"), "yyyy-MM-dd HH:mm").alias("t"),
                      C.to_datetime(F.lit("n/a"), "yyyy-MM-dd HH:mm").alias("bad"))
    assert by_id(out, "r")[1] == "x-##" and by_id(out, "p")[1] == "12"
    assert by_id(out, "t")[0] == dt.datetime(2024, 1, 5, 10, 0) and by_id(out, "bad")[0] is None


@pytest.mark.parametrize("partitions", [None, 1, 40])
def test_grouped_running_with_hot_group(spark, partitions):
    rng = np.random.default_rng(11)
    n = 500
    g = np.where(rng.random(n) < 0.4, 1, rng.integers(2, 30, n))
    pdf = pd.DataFrame({"g": g, "t": rng.permutation(n), "id": np.arange(n),
                        "v": np.round(rng.normal(5, 2, n), 2)})
    pdf.loc[pdf.index % 17 == 0, "v"] = None
    df = spark.createDataFrame(pdf.astype({"v": "float64"})).withColumn("v", C.nan_to_null("v")).repartition(4)
    out = ordering.grouped_running(
        df, ["g"], ["t", "id"],
        {"n": ("v", "count"), "s": ("v", "sum"), "mx": ("v", "max"), "mn": ("v", "min")},
        previous={"prev_id": "id", "prev_v": "v"}, partitions=partitions,
    ).toPandas().sort_values("id").reset_index(drop=True)
    e = pdf.sort_values(["g", "t", "id"]).copy()
    grp = e.groupby("g")
    e["n"] = grp["v"].transform(lambda x: x.notna().cumsum())
    e["s"] = grp["v"].transform(lambda x: x.cumsum().ffill())
    e["mx"] = grp["v"].transform(lambda x: x.cummax().ffill())
    e["mn"] = grp["v"].transform(lambda x: x.cummin().ffill())
    e["prev_id"] = grp["id"].shift(1)
    e["prev_v"] = grp["v"].shift(1)
    e = e.sort_values("id").reset_index(drop=True)
    assert (out["n"].to_numpy() == e["n"].to_numpy()).all()
    for c in ("s", "mx", "mn", "prev_v"):
        assert np.allclose(out[c].astype(float), e[c].astype(float), equal_nan=True), c
    assert np.array_equal(out["prev_id"].fillna(-1).to_numpy(), e["prev_id"].fillna(-1).to_numpy())


@pytest.mark.parametrize("partitions", [None, 1, 50])
def test_grouped_rolling_rows_with_hot_group(spark, partitions):
    rng = np.random.default_rng(12)
    n = 400
    g = np.where(rng.random(n) < 0.4, 1, rng.integers(2, 25, n))
    pdf = pd.DataFrame({"g": g, "t": rng.permutation(n), "id": np.arange(n),
                        "v": np.round(rng.normal(5, 2, n), 2)})
    df = spark.createDataFrame(pdf).repartition(3)
    out = ordering.grouped_rolling_rows(df, ["g"], ["t", "id"], "v", 5, mean="m", maximum="mx",
                                        partitions=partitions)
    got = out.toPandas().sort_values("id").reset_index(drop=True)
    e = pdf.sort_values(["g", "t", "id"]).copy()
    e["m"] = e.groupby("g")["v"].transform(lambda x: x.rolling(5).mean())
    e["mx"] = e.groupby("g")["v"].transform(lambda x: x.rolling(5).max())
    e = e.sort_values("id").reset_index(drop=True)
    assert np.allclose(got["m"].astype(float), e["m"], equal_nan=True)
    assert np.allclose(got["mx"].astype(float), e["mx"], equal_nan=True)


def test_rolling_time_ties_and_hot_group(spark):
    rng = np.random.default_rng(13)
    n = 300
    g = np.where(rng.random(n) < 0.5, 1, rng.integers(2, 10, n))
    base = dt.datetime(2024, 1, 1)
    # Whole days only, so many rows share a time and some lie exactly 3 days apart.
    t = [base + dt.timedelta(days=int(d)) for d in rng.integers(0, 20, n)]
    pdf = pd.DataFrame({"g": g, "t": t, "id": np.arange(n), "v": rng.normal(0.005, 0.002, n)})
    df = spark.createDataFrame(pdf).withColumn("t", F.col("t").cast("timestamp_ntz"))
    aggs = {"n": F.count(F.lit(1)), "total": F.sum("v")}
    got = windows.rolling_time(df, aggs, "t", 3, ["g"]).toPandas().set_index("id").sort_index()
    assert len(got) == n
    for i, r in pdf.iterrows():
        same = pdf[(pdf["g"] == r["g"]) & (pdf["t"] > r["t"] - dt.timedelta(days=3)) & (pdf["t"] <= r["t"])]
        assert got.loc[i, "n"] == len(same)
        assert got.loc[i, "total"] == pytest.approx(same["v"].sum())


def test_apply_turns_nan_into_null(spark):
    from tablelens.operators import udf

    df = spark.createDataFrame([(1.0,), (0.0,), (None,)], "v double")
    out = udf.apply(df, lambda s: 1.0 / s.where(s != 0), ["v"], "double", "inv")
    assert [r["inv"] for r in out.orderBy(F.col("v").asc_nulls_last()).collect()] == [None, 1.0, None]


def test_apply_groups_many_rows_per_group(spark):
    from tablelens.operators import udf

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "g string, v double")

    def spread(p: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"g": p["g"].iloc[0], "d": p["v"] - p["v"].mean()})

    out = udf.apply_groups(df, ["g"], spread, "g string, d double").collect()
    assert sorted((r["g"], r["d"]) for r in out) == [("a", -1.0), ("a", 1.0), ("b", 0.0)]


def test_window_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_A_TASK", 10)
    df = spark.range(400).select((F.col("id") % 3).alias("g"), F.col("id").alias("t"))
    out = ordering.as_of(df, ["g"], "t", {"last": ("t", "max")})
    assert re.search(r"hashpartitioning\(__range#\d+, g#\d+L, 40\), REPARTITION_BY_NUM", out._jdf.queryExecution().toString())
    assert all(r["last"] == (r["t"] - 3 if r["t"] > 2 else None) for r in out.collect())


def test_apply_groups_sends_many_groups_at_once(spark):
    """Groups that span batches, without a key or with missing values reach the function whole."""
    from tablelens.operators import udf

    big = 2**60 + 1
    rows = [(k % 7 if k % 7 else None, big + k, None if k % 7 == 3 and k % 2 else k % 2 == 0) for k in range(700)]
    df = spark.createDataFrame(rows, "g int, n long, b boolean").withColumn("n", F.when(~((F.col("g") == 5) & (F.col("n") % 2 == 0)) | F.col("g").isNull(), F.col("n")))

    def seen(p: pd.DataFrame) -> pd.DataFrame:
        most = None if p["n"].isna().any() else int(p["n"].max())
        return pd.DataFrame({"g": p["g"].iloc[:1], "rows": [len(p)], "most": pd.Series([most], dtype=object), "kinds": [f"{p['n'].dtype} {p['b'].dtype}"]})

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    try:
        out = udf.apply_groups(df, ["g"], seen, "g int, rows long, most long, kinds string")
        assert "FlatMapGroupsInPandas" not in out._jdf.queryExecution().toString()
        got = {r["g"]: (r["rows"], r["most"], r["kinds"]) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    last = {k % 7 or None: big + k for k in range(700)}
    expected = {g: (100, m, "int64 bool") for g, m in last.items()}
    expected[3] = (100, last[3], "int64 object")
    expected[5] = (100, None, "float64 bool")
    assert got == expected


def test_recode_pivot_agg_dummies_concat(spark, edge):
    out = edge.select("id", clean.recode(F.col("grp"), {"a": "A"}, keep_unmatched=True).alias("r"))
    assert by_id(out, "r") == ["A", "A", "A", "A", "b", "b", None, "c"]
    means = {r["grp"]: r for r in aggregate.pivot_table(edge.where("grp is not null"), "grp", "s", "x",
                                                        ["x-12"], agg="mean", fill_value=None).collect()}
    assert means["a"]["x-12"] == 2.0 and means["b"]["x-12"] is None
    d = edge.select("id", *aggregate.get_dummies(F.col("grp"), ["a", "b"], "g_", drop_first=True))
    assert d.columns == ["id", "g_b"]
    left = edge.select("id", "grp")
    right = edge.select("id", "x").withColumn("extra", F.lit(1))
    assert ordering.concat([left, right], join="inner").columns == ["id"]
    assert ordering.concat([left, right]).count() == 16


def test_histogram2d_by_group(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0), ("a", 1.0, 1.0), ("b", 1.0, 0.0)], "g string, x double, y double")
    out = charts.histogram2d(df, "x", "y", bins=2, by=["g"]).collect()
    assert len(out) == 8
    got = {(r["g"], r["x_bin"], r["y_bin"]): r["count"] for r in out}
    assert got[("a", 0, 0)] == 1 and got[("a", 1, 1)] == 1 and got[("b", 1, 0)] == 1
    assert sum(got.values()) == 3


def test_missing_values_follow_one_rule(spark):
    nan = float("nan")
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 2, nan), ("a", 3, None), (None, 4, 5.0), (None, 5, nan)], "g string, t int, v double")
    filled = clean.fillna_by_group(df, "v", ["g"], "mean").orderBy("t").collect()
    assert [r["v"] for r in filled] == [2.0, 2.0, 2.0, 5.0, 5.0]
    carried = clean.fill_along(df, ["v"], ["t"], ["g"]).orderBy("t").collect()
    assert [r["v"] for r in carried] == [2.0, 2.0, 2.0, 5.0, 5.0]
    rows = spark.createDataFrame([("a", None, 1), ("a", 7, 2)], "k string, t int, v int")
    assert clean.drop_duplicates(rows, ["k"], ["t"], keep="first").first()["v"] == 2


def test_pivot_of_an_empty_table_has_zero_totals(spark):
    df = spark.createDataFrame([], "m string, c string, v double")
    wide = aggregate.pivot_table(df, "m", "c", "v", ["x"], margins=True).collect()
    assert [tuple(r) for r in wide] == [("All", 0.0, 0.0)]
