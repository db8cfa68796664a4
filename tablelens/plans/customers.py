"""Jobs about buying customers over time: timeline, retention, scores, activity and concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import MICROS_PER_DAY, lower_code, micros, nan_to_null
from tablelens.operators.charts import pair_grid
from tablelens.operators.ordering import as_of, concat, global_positions
from tablelens.operators.quantiles import values_at
from tablelens.plans.accounts import ACCOUNT_ACTIVITY_SUMMARY_SQL, account_activity_summary
from tablelens.plans.inputs import PURCHASES_SQL, UNIQUE_ACCOUNTS_SQL, UNIQUE_TXNS_SQL, purchases, unique_accounts, unique_txns
from tablelens.sources.files import read_table, saved

SEGMENTS = ("mass", "premium", "private")


def customer_timeline(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Account openings, card transactions and loan applications in one table, with the days since the previous event.

    The previous event is the account's latest one at a strictly earlier time,
    so events at the same instant share it.
    """
    opened = unique_accounts(spark, base, ["opened_at"]).select(
        F.lit("account").alias("source"), F.col("account_id").alias("id"), "account_id", F.col("opened_at").alias("event_ts"))
    cards = unique_txns(spark, base, ["account_id", "txn_ts", "amount", "status"]).select(
        F.lit("card").alias("source"), F.col("txn_id").alias("id"), "account_id", F.col("txn_ts").alias("event_ts"),
        "amount", F.col("status").alias("outcome"))
    loans = read_table(spark, base, "loan_applications").select(
        F.lit("loan").alias("source"), F.col("application_id").alias("id"), "account_id", F.col("applied_at").alias("event_ts"),
        nan_to_null("amount_requested").alias("amount"), F.col("decision").alias("outcome"))
    events = concat([opened, cards, loans]).withColumn("time", micros("event_ts"))
    known = as_of(events, ["account_id"], "time", {"previous": ("time", "max")}, partitions=partitions)
    since = (F.col("time") - F.col("previous")) / MICROS_PER_DAY
    return known.select("source", "id", "account_id", "event_ts", "amount", "outcome", since.alias("days_since_previous"))


def purchase_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many accounts of each month of first purchase still buy in every later month, and what they spend.

    Purchases are reduced to one row per account and month, which gives both
    the first month and the activity.
    """
    month = F.trunc(F.col("txn_ts").cast("date"), "month").alias("month")
    active = purchases(spark, base, ["account_id", "txn_ts"]).groupBy("account_id", month).agg(F.sum("amount").alias("spend"))
    first = F.min("month").over(Window.partitionBy("account_id")).alias("cohort")
    cells = saved(active.select(first, "month", "spend").groupBy("cohort", "month").agg(
        F.count("*").alias("n_active"), F.sum("spend").alias("spend")))
    last = cells.agg(F.max("month")).scalar()
    months = F.posexplode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month_no", "month")
    grid = cells.where("month = cohort").select("cohort", F.col("n_active").alias("cohort_size"), months)
    out = grid.join(cells, ["cohort", "month"], "left")
    n_active = F.coalesce("n_active", F.lit(0))
    return out.select("cohort", "month_no", "cohort_size", n_active.alias("n_active"),
                      (n_active / F.col("cohort_size")).alias("retention"), F.coalesce("spend", F.lit(0.0)).alias("spend"))


def customer_rfm_scores(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each account buys.

    A score is 1 plus the number of whole fifths of all accounts that are
    strictly worse. An account passes the k-th fifth if it is better than the
    account at that place from the bottom, so four values per measure decide
    all scores and no table is ranked and joined back.
    """
    customers = saved(purchases(spark, base, ["account_id", "txn_ts"]).groupBy("account_id").agg(
        F.unix_date(F.max("txn_ts").cast("date")).alias("last_day"),
        F.count("*").alias("n_purchases"),
        F.round(F.sum("amount"), 2).alias("spend"),
    ))
    fifths = {f"fifth{k}": F.ceil(k * F.col("n") / 5) - 1 for k in range(1, 5)}

    def score(measure: str) -> Column:
        bounds = values_at(customers, measure, fifths, partitions=partitions).select(F.struct(*fifths)).scalar()
        return sum(((F.col(measure) > bounds.getField(k)).cast("int") for k in fifths), F.lit(1))

    recency = customers.agg(F.max("last_day")).scalar() - F.col("last_day")
    return customers.select("account_id", recency.alias("recency_days"), "n_purchases", "spend",
                            score("last_day").alias("r_score"), score("n_purchases").alias("f_score"), score("spend").alias("m_score"))


def region_segment_mean_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Mean purchase per region and customer segment, for whole regions and for all of them.

    Sums and counts are added up, first per account, so that a total is a mean
    over purchases and a busy account joins as one row.
    """
    spent = purchases(spark, base, ["account_id"]).groupBy("account_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    accounts = unique_accounts(spark, base, ["branch_id", "segment"]).withColumn("segment", lower_code("segment"))
    regions = read_table(spark, base, "branches", ["branch_id", "region_name"])
    met = spent.join(accounts.where(F.col("segment").isin(*SEGMENTS)), "account_id").join(regions, "branch_id")
    cells = saved(met.groupBy("region_name", "segment").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    of = lambda segment, c: F.sum(F.when(F.col("segment") == segment, F.col(c)))
    means = [
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        *[(of(s, "amount") / of(s, "n")).alias(s) for s in SEGMENTS],
        (F.sum("amount") / F.sum("n")).alias("overall"),
    ]
    total = cells.agg(*means).select(F.lit(None).cast("string").alias("region_name"), "*")
    return cells.groupBy("region_name").agg(*means).unionByName(total)


def active_customers_trend(spark: SparkSession, base: str) -> DataFrame:
    """Customers with a purchase on each day, within 7 and within 30 days.

    A day with a purchase makes its account active until the window has passed
    or the account buys again. Counting where such stretches begin and end
    needs one row per account and day, whatever the window.
    """
    days = saved(purchases(spark, base, ["account_id", "txn_ts"]).select(
        "account_id", F.col("txn_ts").cast("date").alias("day")).distinct())
    again = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    widths = {"active_1d": 1, "active_7d": 7, "active_30d": 30}
    ends = [F.struct(F.least(F.date_add("day", n), "again").alias("day"), *[F.lit(-int(n == w)).alias(o) for o, w in widths.items()])
            for n in widths.values()]
    begins = F.struct("day", *[F.lit(1).alias(o) for o in widths])
    steps = days.withColumn("again", again).select(F.inline(F.array(begins, *ends)))
    steps = steps.groupBy("day").agg(*[F.sum(o).alias(o) for o in widths])
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    out = calendar.join(steps, "day", "left").select("day", *[F.coalesce(F.sum(o).over(upto), F.lit(0)).alias(o) for o in widths])
    return out.withColumn("stickiness", F.try_divide("active_1d", "active_30d"))


def spend_concentration_curve(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """What share of all spend the top 0 to 100 percent of customers bring.

    Customers are counted and summed along one order of their spend; each whole
    percent is read off where the count reaches it.
    """
    spent = purchases(spark, base, ["account_id"]).groupBy("account_id").agg(F.sum("amount").alias("spend"))
    customers = spent.groupBy("spend").agg(F.count("*").alias("c"))
    ranked = global_positions(customers, [("spend", False)], running={"upto": "c", "sum": F.col("spend") * F.col("c")},
                              position=None, totals=True, partitions=partitions)
    size, before = F.col("upto_total"), F.col("upto") - F.col("c")
    first = F.floor(before * 100 / size).cast("int")
    reached = F.transform(F.sequence(first, F.floor(F.col("upto") * 100 / size).cast("int")),
                          lambda pct: F.struct(pct.alias("pct"), F.ceil(pct * size / 100).alias("k")))
    inside = F.filter(reached, lambda p: (p["k"] > before) & (p["k"] <= F.col("upto")))
    rows = ranked.select("*", F.inline(inside)).select(
        "pct", F.col("k").alias("n_customers"),
        (F.col("sum") - (F.col("upto") - F.col("k")) * F.col("spend")).alias("total"),
        F.col("sum_total"), F.col("spend").alias("smallest_spend"))
    none = ranked.limit(1).select(F.lit(0).alias("pct"), F.lit(0).cast("long").alias("n_customers"), F.lit(0.0).alias("total"),
                                     F.lit(1.0).alias("sum_total"), F.lit(None).cast("double").alias("smallest_spend"))
    share = F.when(F.col("pct") == 100, 1.0).otherwise(F.col("total") / F.col("sum_total"))
    return rows.unionByName(none).select("pct", "n_customers", F.col("total").alias("spend"), share.alias("share"), "smallest_spend")


def customer_pair_grid_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Pair-plot counts of purchases, spend and balance per segment, on a logarithmic scale that keeps the sign."""
    measures = ["n_purchases", "spend", "last_balance"]
    segment = F.when(F.col("segment") != "", F.col("segment")).otherwise("unknown").alias("segment")
    scaled = [F.round(F.signum(c) * F.log10(1 + F.abs(c)), 6).alias(c) for c in measures]
    return pair_grid(saved(account_activity_summary(spark, base).select(segment, *scaled)), measures, by=["segment"])


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the tables).

CUSTOMER_TIMELINE_SQL = f"""
WITH e AS (
  SELECT 'account' AS source, account_id AS id, account_id, opened_at AS event_ts, NULL::DOUBLE AS amount, NULL AS outcome
  FROM ({UNIQUE_ACCOUNTS_SQL}) a
  UNION ALL SELECT 'card', txn_id, account_id, txn_ts, amount, status FROM ({UNIQUE_TXNS_SQL}) t
  UNION ALL SELECT 'loan', application_id, account_id, applied_at,
                   CASE WHEN isnan(amount_requested) THEN NULL ELSE amount_requested END, decision FROM loan_applications),
d AS (SELECT account_id, event_ts, lag(event_ts) OVER (PARTITION BY account_id ORDER BY event_ts) AS previous
      FROM (SELECT DISTINCT account_id, event_ts FROM e) x)
SELECT source, id, account_id, event_ts, amount, outcome,
       (epoch_us(event_ts) - epoch_us(previous)) / 86400e6 AS days_since_previous
FROM e JOIN d USING (account_id, event_ts)
"""

PURCHASE_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT account_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month, amount FROM ({PURCHASES_SQL}) q),
c AS (SELECT account_id, min(month) AS cohort FROM p GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
m AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM p), (SELECT max(month) FROM p), INTERVAL 1 MONTH)) AS DATE) AS month),
a AS (SELECT cohort, month, count(DISTINCT account_id) AS n_active, sum(amount) AS spend FROM p JOIN c USING (account_id) GROUP BY 1, 2)
SELECT s.cohort, datediff('month', s.cohort, m.month)::INT AS month_no, cohort_size, coalesce(n_active, 0) AS n_active,
       coalesce(n_active, 0) / cohort_size AS retention, coalesce(spend, 0) AS spend
FROM s JOIN m ON m.month >= s.cohort LEFT JOIN a ON a.cohort = s.cohort AND a.month = m.month
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT account_id, max(CAST(txn_ts AS DATE)) AS d, count(*) AS n_purchases, round(sum(amount), 2) AS spend
           FROM ({PURCHASES_SQL}) p GROUP BY 1),
r AS (SELECT *, ((SELECT max(d) FROM c) - d)::INT AS recency_days FROM c)
SELECT account_id, recency_days, n_purchases, spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM r
"""

REGION_SEGMENT_MEAN_PURCHASE_SQL = f"""
WITH r AS (SELECT b.region_name, lower(trim(a.segment)) AS segment, p.amount
           FROM ({PURCHASES_SQL}) p JOIN ({UNIQUE_ACCOUNTS_SQL}) a USING (account_id) JOIN branches b USING (branch_id)
           WHERE lower(trim(a.segment)) IN ('mass', 'premium', 'private'))
SELECT region_name, count(amount) AS n, avg(amount) FILTER (segment = 'mass') AS mass,
       avg(amount) FILTER (segment = 'premium') AS premium, avg(amount) FILTER (segment = 'private') AS private, avg(amount) AS overall
FROM r GROUP BY GROUPING SETS ((region_name), ())
"""

ACTIVE_CUSTOMERS_TREND_SQL = f"""
WITH p AS (SELECT DISTINCT account_id, CAST(txn_ts AS DATE) AS d FROM ({PURCHASES_SQL}) q),
c AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM p)
SELECT day, count(DISTINCT account_id) FILTER (d = day) AS active_1d, count(DISTINCT account_id) FILTER (d > day - 7) AS active_7d,
       count(DISTINCT account_id) AS active_30d,
       CASE WHEN count(account_id) > 0 THEN count(DISTINCT account_id) FILTER (d = day) / count(DISTINCT account_id) END AS stickiness
FROM c LEFT JOIN p ON d > day - 30 AND d <= day GROUP BY day
"""

SPEND_CONCENTRATION_CURVE_SQL = f"""
WITH s AS (SELECT sum(amount) AS spend FROM ({PURCHASES_SQL}) p GROUP BY account_id),
r AS (SELECT spend, row_number() OVER (ORDER BY spend DESC) AS k, count(*) OVER () AS n, sum(spend) OVER () AS total FROM s),
g AS (SELECT pct, ((pct * n + 99) // 100)::BIGINT AS k, total
      FROM (SELECT unnest(range(101))::INT AS pct) p, (SELECT max(n) AS n, max(total) AS total FROM r HAVING count(*) > 0) t)
SELECT pct, g.k AS n_customers, coalesce(sum(spend), 0) AS spend, coalesce(sum(spend), 0) / any_value(g.total) AS share,
       min(spend) AS smallest_spend
FROM g LEFT JOIN r ON r.k <= g.k GROUP BY pct, g.k
"""

CUSTOMER_PAIR_GRID_BY_SEGMENT_SQL = f"""
WITH a AS (SELECT row_number() OVER () AS r, coalesce(nullif(segment, ''), 'unknown') AS segment,
                  unnest([{{'i': 1, 'c': 'n_purchases', 'x': n_purchases::DOUBLE}}, {{'i': 2, 'c': 'spend', 'x': spend}},
                          {{'i': 3, 'c': 'last_balance', 'x': last_balance}}], recursive := true)
           FROM ({ACCOUNT_ACTIVITY_SUMMARY_SQL}) s),
v AS (SELECT r, segment, i, c, round(sign(x) * log10(1 + abs(x)), 6) AS v FROM a),
e AS (SELECT c, min(v) - CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS lo, max(v) + CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS hi
      FROM v GROUP BY c HAVING count(v) > 0),
b AS (SELECT r, segment, i, c, (SELECT count(*) FROM range(1, 10) g(k) WHERE lo + k * ((hi - lo) / 10) <= v)::INT AS bin
      FROM v JOIN e USING (c) WHERE v IS NOT NULL)
SELECT x.segment, x.c AS x_col, y.c AS y_col, x.bin AS x_bin, y.bin AS y_bin, count(*) AS count
FROM b x JOIN b y ON x.r = y.r AND x.i < y.i GROUP BY ALL
UNION ALL
SELECT s.segment, e.c, e.c, k::INT, NULL, count(b.r)
FROM (SELECT DISTINCT segment FROM v) s CROSS JOIN e CROSS JOIN range(10) g(k)
LEFT JOIN b ON b.segment = s.segment AND b.c = e.c AND b.bin = k GROUP BY ALL
"""
