"""Jobs about purchases per merchant category: affinity, unusual days and monthly shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import lower_code
from tablelens.plans.inputs import MERCHANT_CATEGORY_SQL, PURCHASES_SQL, merchant_category, purchases
from tablelens.sources.files import read_table, saved


def category_spend(spark: SparkSession, base: str, period: Column) -> DataFrame:
    """``category``, ``period`` and ``spend`` of all purchases at known merchants, saved as a small table.

    Summed per merchant first, so that a merchant with a tenth of all purchases
    joins its category as a few rows.
    """
    spent = purchases(spark, base, ["merchant_id", "txn_ts"]).groupBy("merchant_id", period.alias("period")).agg(F.sum("amount").alias("spend"))
    merchants = read_table(spark, base, "merchants").select("merchant_id", merchant_category(F.col("category")).alias("category"))
    return saved(spent.join(merchants, "merchant_id").groupBy("category", "period").agg(F.sum("spend").alias("spend")))


def _complete(spend: DataFrame, step: str) -> DataFrame:
    """``spend`` with a row for every category and period between the first and the last, 0 where nothing was bought."""
    span = spend.agg(F.struct(F.min("period").alias("first"), F.max("period").alias("last"))).scalar()
    periods = F.explode(F.sequence(span["first"], span["last"], F.expr(f"INTERVAL 1 {step}"))).alias("period")
    grid = spend.select("category").distinct().select("category", periods)
    return grid.join(spend, ["category", "period"], "left").withColumn("spend", F.coalesce("spend", F.lit(0.0)))


def daily_spend_anomalies(spark: SparkSession, base: str, days: int = 28, limit: float = 3.0) -> DataFrame:
    """Each category's daily spend with mean and deviation of the ``days`` before it; days beyond ``limit`` deviations stand out."""
    panel = _complete(category_spend(spark, base, F.col("txn_ts").cast("date")), "DAY")
    order = Window.partitionBy("category").orderBy("period")
    before = order.rowsBetween(-days, -1)
    full = F.row_number().over(order) > days
    banded = panel.select(
        "category", F.col("period").alias("day"), "spend",
        F.when(full, F.avg("spend").over(before)).alias("mean_28d"),
        F.when(full, F.stddev_samp("spend").over(before)).alias("sd_28d"),
    )
    z = F.when(F.col("sd_28d") > 0, (F.col("spend") - F.col("mean_28d")) / F.col("sd_28d"))
    return banded.withColumn("z", z).withColumn("is_unusual", F.abs("z") > limit)


def monthly_category_stack(spark: SparkSession, base: str) -> DataFrame:
    """Each month's spend by category as stacked shares, in one order: the categories' spend over all months."""
    spend = category_spend(spark, base, F.trunc(F.col("txn_ts").cast("date"), "month"))
    kopecks = F.round(F.sum("spend") * 100).cast("decimal(38,0)")
    place = F.row_number().over(Window.orderBy(F.desc("kopecks"), "category")) - 1  # one row a category
    places = spend.groupBy("category").agg(kopecks.alias("kopecks")).select("category", place.alias("position"))
    month = Window.partitionBy("period")
    share = F.try_divide("spend", F.sum("spend").over(month))
    bars = _complete(spend, "MONTH").join(places, "category").withColumn("share", share)
    top = F.sum("share").over(month.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return bars.withColumn("top", top).select(
        F.col("period").alias("month"), "category", "position", "spend", "share",
        (F.col("top") - F.col("share")).alias("stack_lo"), F.col("top").alias("stack_hi"))


def category_affinity(spark: SparkSession, base: str) -> DataFrame:
    """How much more often than by chance customers buy from two categories on one day.

    A basket is the set of categories that an account bought from on a day. Equal
    baskets are counted before their pairs are listed, so the pairs grow with
    the different baskets and not with the purchases.
    """
    merchants = read_table(spark, base, "merchants").select("merchant_id", lower_code("category").alias("category")).where("category <> ''")
    visits = purchases(spark, base, ["account_id", "merchant_id", "txn_ts"]).select(
        "account_id", F.col("txn_ts").cast("date").alias("day"), "merchant_id").distinct()
    named = visits.join(merchants, "merchant_id")
    baskets = named.groupBy("account_id", "day").agg(F.sort_array(F.collect_set("category")).alias("basket"))
    baskets = saved(baskets.groupBy("basket").agg(F.count("*").alias("n")))
    alone = baskets.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    later = F.slice("basket", F.col("place") + 2, F.size("basket"))
    firsts = baskets.select("basket", "n", F.posexplode("basket").alias("place", "category_a"))
    pairs = firsts.select("category_a", F.explode(later).alias("category_b"), "n")
    pairs = pairs.groupBy("category_a", "category_b").agg(F.sum("n").alias("n_both"))
    side = lambda x: alone.select(F.col("category").alias(f"category_{x}"), F.col("n").alias(f"n_{x}"))
    n = baskets.agg(F.sum("n")).scalar()
    lift = F.col("n_both").cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(side("a"), "category_a").join(side("b"), "category_b").select(
        "category_a", "category_b", "n_a", "n_b", "n_both", lift.alias("lift"))


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the tables).

_CATEGORIZED_SQL = f"""
SELECT p.*, CAST(txn_ts AS DATE) AS day, {MERCHANT_CATEGORY_SQL} AS cat
FROM ({PURCHASES_SQL}) p JOIN merchants m USING (merchant_id)
"""

DAILY_SPEND_ANOMALIES_SQL = f"""
WITH p AS ({_CATEGORIZED_SQL}),
g AS (SELECT cat, CAST(d AS DATE) AS day FROM (SELECT DISTINCT cat FROM p) c,
      (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM p) s),
t AS (SELECT cat, day, coalesce(sum(amount), 0) AS spend FROM g LEFT JOIN p USING (cat, day) GROUP BY ALL),
w AS (SELECT *, row_number() OVER o AS k, avg(spend) OVER b AS m, stddev_samp(spend) OVER b AS s FROM t
      WINDOW o AS (PARTITION BY cat ORDER BY day), b AS (PARTITION BY cat ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
v AS (SELECT cat AS category, day, spend, CASE WHEN k > 28 THEN m END AS mean_28d, CASE WHEN k > 28 THEN s END AS sd_28d FROM w)
SELECT *, CASE WHEN sd_28d > 0 THEN (spend - mean_28d) / sd_28d END AS z,
       CASE WHEN sd_28d > 0 THEN abs((spend - mean_28d) / sd_28d) > 3 END AS is_unusual
FROM v
"""

MONTHLY_CATEGORY_STACK_SQL = f"""
WITH p AS (SELECT cat, CAST(date_trunc('month', day) AS DATE) AS month, amount FROM ({_CATEGORIZED_SQL}) q),
o AS (SELECT cat, (row_number() OVER (ORDER BY round(100 * sum(amount)) DESC, cat) - 1)::INT AS position FROM p GROUP BY cat),
g AS (SELECT cat, position, CAST(m AS DATE) AS month FROM o,
      (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS m FROM p) s),
t AS (SELECT month, cat, position, coalesce(sum(amount), 0) AS spend FROM g LEFT JOIN p USING (cat, month) GROUP BY ALL),
s AS (SELECT *, CASE WHEN sum(spend) OVER w > 0 THEN spend / sum(spend) OVER w END AS share FROM t WINDOW w AS (PARTITION BY month))
SELECT month, cat AS category, position, spend, share,
       sum(share) OVER w - share AS stack_lo, sum(share) OVER w AS stack_hi
FROM s WINDOW w AS (PARTITION BY month ORDER BY position)
"""

CATEGORY_AFFINITY_SQL = f"""
WITH b AS (SELECT DISTINCT account_id, CAST(txn_ts AS DATE) AS day, lower(trim(category)) AS c
           FROM ({PURCHASES_SQL}) p JOIN merchants m USING (merchant_id) WHERE trim(category) <> ''),
n AS (SELECT c, count(*) AS n FROM b GROUP BY c),
p AS (SELECT x.c AS a, y.c AS b, count(*) AS n_both FROM b x JOIN b y ON x.account_id = y.account_id AND x.day = y.day AND x.c < y.c GROUP BY ALL)
SELECT a AS category_a, b AS category_b, na.n AS n_a, nb.n AS n_b, n_both,
       n_both * (SELECT count(*) FROM (SELECT DISTINCT account_id, day FROM b) d) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.c = a JOIN n nb ON nb.c = b
"""
