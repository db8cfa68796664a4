"""Jobs that join purchases to the merchant directory: categories, ranks, composition, name cleaning.

``merchants`` has a fixed size (a directory, not a fact table), so Spark
broadcasts it; purchases are never shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import squeeze_spaces, strip
from tablelens.operators import charts, ordering, windows
from tablelens.operators.quantiles import exact_quantiles
from tablelens.plans.inputs import MERCHANT_CATEGORY_SQL, PURCHASES_SQL, merchant_category, purchases
from tablelens.sources.files import read_table

# Name prefixes that mark a registered legal form (LLC, sole trader, JSC, LLC).
LEGAL_FORM_PREFIXES = ("ооо ", "ип ", "ао ", "llc ")


def _purchases_with_category(spark: SparkSession, base: str) -> DataFrame:
    rows = purchases(spark, base, ["merchant_id"]).where(F.col("merchant_id").isNotNull())
    merchants = read_table(spark, base, "merchants").select(
        "merchant_id", merchant_category(F.col("category")).alias("category")
    )
    return rows.join(F.broadcast(merchants), "merchant_id")


def _spend_per_merchant(spark: SparkSession, base: str) -> DataFrame:
    rows = purchases(spark, base, ["merchant_id"]).where(F.col("merchant_id").isNotNull())
    return rows.groupBy("merchant_id").agg(F.sum("amount").alias("spend"))


def amount_box_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of purchase amounts per normalized merchant category."""
    return charts.box_stats(_purchases_with_category(spark, base), "amount", by=["category"])


def merchant_category_report(spark: SparkSession, base: str) -> DataFrame:
    """Per category: purchases, merchants, spend, median amount, share of spend and spend rank."""
    rows = _purchases_with_category(spark, base)
    totals = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count_distinct("merchant_id").alias("n_merchants"),
        F.sum("amount").alias("spend"),
    )
    med = exact_quantiles(rows, "amount", {"median_amount": 0.5}, by=["category"])
    out = totals.join(med, "category", "left")
    whole = Window.partitionBy()
    out = out.withColumn("share", F.col("spend") / F.sum("spend").over(whole))
    out = out.withColumn("spend_rank", F.rank().over(Window.orderBy(F.col("spend").desc())).cast("int"))
    return out.select("category", "n_txns", "n_merchants", "spend", "median_amount", "share", "spend_rank")


def merchant_rank_in_category(spark: SparkSession, base: str) -> DataFrame:
    """Average rank of each merchant's purchase spend within its category, largest first."""
    spend = _spend_per_merchant(spark, base)
    merchants = read_table(spark, base, "merchants").select(
        "merchant_id", merchant_category(F.col("category")).alias("category")
    )
    rows = spend.join(F.broadcast(merchants), "merchant_id")
    ranked = windows.average_rank(rows, "spend", ["category"], ascending=False, rank="rank",
                                  pct="pct_rank")
    return ranked.select("merchant_id", "category", "spend", "rank", "pct_rank")


def spend_composition_top_categories(spark: SparkSession, base: str, top: int = 8) -> DataFrame:
    """Spend of the ``top`` largest categories and 'other', with shares and stack bounds."""
    rows = _purchases_with_category(spark, base)
    totals = rows.groupBy("category").agg(F.sum("amount").alias("spend"))
    return charts.composition(totals, "category", "spend", top=top).select(
        "category", "position", "spend", "share", "stack_lo", "stack_hi"
    )


def top_merchants_per_city(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` merchants with the largest purchase spend in each merchant city."""
    spend = _spend_per_merchant(spark, base)
    merchants = read_table(spark, base, "merchants").select(
        "merchant_id", "merchant_name", strip(F.col("city")).alias("city")
    ).where(F.col("city").isNotNull() & (F.col("city") != ""))
    rows = spend.join(F.broadcast(merchants), "merchant_id")
    top = ordering.top_k(rows, [("spend", False), ("merchant_id", True)], k, by=["city"])
    return top.select("city", F.col("rank").cast("int"), "merchant_id", "merchant_name", "spend")


def normalize_merchant_names(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned merchant name, its length, a legal-form flag and how many merchants share it."""
    m = read_table(spark, base, "merchants").select("merchant_id", "merchant_name")
    clean = F.lower(squeeze_spaces("merchant_name"))
    legal = None
    for p in LEGAL_FORM_PREFIXES:
        t = F.col("name_clean").startswith(p)
        legal = t if legal is None else legal | t
    out = m.select("merchant_id", clean.alias("name_clean"))
    out = out.withColumn("name_length", F.length("name_clean")).withColumn("legal_form", legal)
    same = out.groupBy("name_clean").agg(F.count(F.lit(1)).alias("n_same_name"))
    return out.join(same, "name_clean").select(
        "merchant_id", "name_clean", "name_length", "legal_form", "n_same_name"
    )


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the tables).

_PM = f"""p AS ({PURCHASES_SQL}),
r AS (SELECT p.txn_id, p.merchant_id, p.amount, {MERCHANT_CATEGORY_SQL} AS category
      FROM p JOIN merchants m ON p.merchant_id = m.merchant_id)"""

_SPEND = f"""p AS ({PURCHASES_SQL}),
s AS (SELECT merchant_id, sum(amount) AS spend FROM p WHERE merchant_id IS NOT NULL GROUP BY merchant_id)"""

AMOUNT_BOX_BY_CATEGORY_SQL = f"""
WITH {_PM},
q AS (SELECT category, count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
             quantile_cont(amount, 0.75) AS q3 FROM r GROUP BY category)
SELECT q.category, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(r.amount) FILTER (r.amount >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(r.amount) FILTER (r.amount <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
       count_if(r.amount < q.q1 - 1.5 * (q.q3 - q.q1) OR r.amount > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN r ON q.category = r.category GROUP BY q.category, q.n, q.q1, q.median, q.q3
"""

MERCHANT_CATEGORY_REPORT_SQL = f"""
WITH {_PM},
c AS (SELECT category, count(*) AS n_txns, count(DISTINCT merchant_id) AS n_merchants, sum(amount) AS spend,
             quantile_cont(amount, 0.5) AS median_amount FROM r GROUP BY category)
SELECT *, spend / sum(spend) OVER () AS share, (rank() OVER (ORDER BY spend DESC))::INT AS spend_rank FROM c
"""

MERCHANT_RANK_IN_CATEGORY_SQL = f"""
WITH {_SPEND},
m AS (SELECT s.merchant_id, {MERCHANT_CATEGORY_SQL} AS category, s.spend FROM s JOIN merchants USING (merchant_id)),
k AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY spend DESC)
                 + (count(*) OVER (PARTITION BY category, spend) - 1) / 2.0 AS rank FROM m)
SELECT merchant_id, category, spend, rank, rank / count(*) OVER (PARTITION BY category) AS pct_rank FROM k
"""

SPEND_COMPOSITION_TOP_CATEGORIES_SQL = f"""
WITH {_PM},
c AS (SELECT category, sum(amount) AS spend FROM r GROUP BY category),
o AS (SELECT *, row_number() OVER (ORDER BY spend DESC, category) - 1 AS pos FROM c),
k AS (SELECT category, pos::INT AS position, spend FROM o WHERE pos < 8
      UNION ALL
      SELECT 'other', 8, sum(spend) FROM o WHERE pos >= 8 HAVING count(*) > 0),
w AS (SELECT *, spend / sum(spend) OVER () AS share FROM k)
SELECT *, coalesce(sum(share) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stack_lo,
       coalesce(sum(share) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + share AS stack_hi
FROM w
"""

TOP_MERCHANTS_PER_CITY_SQL = f"""
WITH {_SPEND},
m AS (SELECT trim(city) AS city, s.merchant_id, merchant_name, s.spend FROM s JOIN merchants USING (merchant_id)
      WHERE city IS NOT NULL AND trim(city) <> ''),
k AS (SELECT *, (row_number() OVER (PARTITION BY city ORDER BY spend DESC, merchant_id))::INT AS rank FROM m)
SELECT city, rank, merchant_id, merchant_name, spend FROM k WHERE rank <= 5
"""

NORMALIZE_MERCHANT_NAMES_SQL = """
WITH c AS (SELECT merchant_id,
                  lower(regexp_replace(regexp_replace(merchant_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS name_clean
           FROM merchants)
SELECT merchant_id, name_clean, length(name_clean)::INT AS name_length,
       starts_with(name_clean, 'ооо ') OR starts_with(name_clean, 'ип ') OR starts_with(name_clean, 'ао ')
         OR starts_with(name_clean, 'llc ') AS legal_form,
       count(*) OVER (PARTITION BY name_clean) AS n_same_name
FROM c
"""
