"""Jobs over daily balance snapshots: restatements, filling, changes, gap-free series, partitioned export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablelens.operators import clean, windows
from tablelens.plans.inputs import LATEST_BALANCES_SQL, latest_balances
from tablelens.sources.files import read_table, scratch_dir, write_table


def latest_balance_per_day(spark: SparkSession, base: str) -> DataFrame:
    """The last load of each account and day, with the number of distinct loads."""
    return latest_balances(spark, base, with_loads=True)


def forward_fill_balances(spark: SparkSession, base: str) -> DataFrame:
    """Each snapshot row's balance, and the last known balance carried forward over missing ones."""
    bal = latest_balances(spark, base).select("account_id", "as_of", "balance")
    return clean.fill_along(bal, ["balance"], ["as_of"], ["account_id"], suffix="_filled")


def balance_change(spark: SparkSession, base: str) -> DataFrame:
    """Change and relative change of each account's balance from its previous snapshot row."""
    bal = latest_balances(spark, base).select("account_id", "as_of", "balance")
    out = windows.diff_and_pct_change(bal, "balance", ["as_of"], ["account_id"], prev="prev_balance")
    return out.select("account_id", "as_of", "balance", "prev_balance", "change", "pct_change")


def daily_balance_series(spark: SparkSession, base: str) -> DataFrame:
    """A row for every day from each account's first to last snapshot, balances carried forward.

    Days are generated per account with ``explode(sequence())`` from its
    first and last date, joined to the snapshots, then filled in day order.
    An account's series is bounded by the calendar, not by the data volume.
    """
    bal = latest_balances(spark, base).select("account_id", "as_of", "balance")
    spans = bal.groupBy("account_id").agg(F.min("as_of").alias("a"), F.max("as_of").alias("b"))
    days = spans.select("account_id", F.explode(F.sequence("a", "b")).alias("day"))
    obs = bal.select("account_id", F.col("as_of").alias("day"), "balance")
    joined = days.join(obs, ["account_id", "day"], "left")
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "account_id", "day", F.col("balance").isNotNull().alias("observed"),
        F.last("balance", ignorenulls=True).over(w).alias("balance"),
    )


BALANCE_EXPORT_SCHEMA = StructType([
    StructField("account_id", LongType()),
    StructField("as_of", DateType()),
    StructField("balance", DoubleType()),
    StructField("overdraft_used", DoubleType()),
    StructField("currency", StringType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("as_of_month", DateType()),
])


def write_balances_by_month(spark: SparkSession, base: str, out: str | None = None,
                            fmt: str = "parquet", overwrite: bool = False) -> DataFrame:
    """Write every snapshot row partitioned by month in Parquet, CSV or JSON lines; read it back.

    Fails if the folder exists unless ``overwrite``. The folder is read back
    with an explicit schema, so partition values keep their date type.
    """
    snaps = read_table(spark, base, "balance_snapshots")
    frame = snaps.withColumn("as_of_month", F.trunc("as_of", "month"))
    path = out or scratch_dir(spark, f"balances_by_month_{fmt}")
    write_table(frame, path, fmt, partition_by=["as_of_month"],
                mode="overwrite" if overwrite else "errorifexists")
    reader = spark.read.schema(BALANCE_EXPORT_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"')
    if fmt in ("csv", "json"):
        reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    back = reader.load(path)
    return back.select(*[f.name for f in BALANCE_EXPORT_SCHEMA.fields])


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the tables).

_B = f"b AS ({LATEST_BALANCES_SQL})"

LATEST_BALANCE_PER_DAY_SQL = f"WITH {_B} SELECT * REPLACE (n_loads::INT AS n_loads) FROM b"

FORWARD_FILL_BALANCES_SQL = f"""
WITH {_B}
SELECT account_id, as_of, balance,
       last_value(balance IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY as_of
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance_filled
FROM b
"""

BALANCE_CHANGE_SQL = f"""
WITH {_B}, l AS (SELECT account_id, as_of, balance,
                        lag(balance) OVER (PARTITION BY account_id ORDER BY as_of) AS prev_balance FROM b)
SELECT *, balance - prev_balance AS change,
       CASE WHEN prev_balance = 0 THEN NULL ELSE (balance - prev_balance) / prev_balance END AS pct_change
FROM l
"""

DAILY_BALANCE_SERIES_SQL = f"""
WITH {_B},
s AS (SELECT account_id, min(as_of) AS a, max(as_of) AS z FROM b GROUP BY account_id),
d AS (SELECT account_id, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
j AS (SELECT d.account_id, d.day, b.balance FROM d LEFT JOIN b ON b.account_id = d.account_id AND b.as_of = d.day)
SELECT account_id, day, balance IS NOT NULL AS observed,
       last_value(balance IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY day
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM j
"""

WRITE_BALANCES_BY_MONTH_SQL = """
SELECT *, CAST(date_trunc('month', as_of) AS DATE) AS as_of_month FROM balance_snapshots
"""
