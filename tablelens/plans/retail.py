"""Jobs over the order tables (customers and orders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.sources.files import read_table

# SQL stating what ``segment_monthly_revenue`` returns, over views of the same names.
SEGMENT_MONTHLY_REVENUE_SQL = """
WITH m AS (
  SELECT c_mktsegment AS segment,
         CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
         count(*) AS n_orders,
         sum(CAST(o_totalprice AS DECIMAL(18,2))) AS rev
  FROM orders JOIN customer ON o_custkey = c_custkey
  WHERE o_orderstatus = 'F'
  GROUP BY 1, 2)
SELECT segment, month, n_orders, CAST(rev AS DOUBLE) AS revenue,
       round(CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY month) AS DOUBLE), 6) AS share
FROM m
"""


def segment_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue of finished orders per market segment, and its share of the month.

    Money is summed as DECIMAL(18,2), so totals do not depend on the order
    in which partial sums meet.
    """
    orders = read_table(spark, base, "orders").where(F.col("o_orderstatus") == "F")
    customers = read_table(spark, base, "customer").select("c_custkey", "c_mktsegment")
    joined = orders.join(customers, orders["o_custkey"] == customers["c_custkey"])
    month = F.trunc(F.col("o_orderdate").cast("date"), "month").alias("month")
    m = joined.groupBy(F.col("c_mktsegment").alias("segment"), month).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("rev"),
    )
    share = F.round(
        F.col("rev").cast("double") / F.sum("rev").over(Window.partitionBy("month")).cast("double"), 6
    )
    return m.select("segment", "month", "n_orders", F.col("rev").cast("double").alias("revenue"),
                    share.alias("share"))
