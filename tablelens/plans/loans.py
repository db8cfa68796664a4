"""Jobs over loan applications: completeness, filling, reshaping, correlation and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tablelens.functions.columns import MICROS_PER_DAY, hash_order_key, micros, nan_to_null, strip
from tablelens.operators import aggregate as agg
from tablelens.operators import charts, clean, profile
from tablelens.operators.clean import cut
from tablelens.operators.ordering import as_of, concat
from tablelens.operators.quantiles import exact_quantiles
from tablelens.plans.inputs import PURCHASES_SQL, purchases
from tablelens.sources.files import read_table

# Applicant measures a scoring model needs.
SCORING_MEASURES = ["amount_requested", "term_months", "age", "income_declared",
                    "employment_years", "existing_debt"]
# Unit-bearing names of the numeric columns.
NUMERIC_RENAMES = {"age": "age_years", "amount_requested": "amount_rub",
                   "income_declared": "income_rub", "existing_debt": "debt_rub"}
# Applicant age bands, right-closed: (17, 25], (25, 35], ..., (65, 75].
AGE_EDGES = [17, 25, 35, 45, 55, 65, 75]


def _loans(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loan_applications")


def complete_loan_applications(spark: SparkSession, base: str) -> DataFrame:
    """Applications with every scoring measure present."""
    loans = clean.dropna(_loans(spark, base), SCORING_MEASURES)
    return loans.select("application_id", *SCORING_MEASURES, "decision")


def fill_income_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Missing declared income filled with the median income of the same application channel."""
    loans = _loans(spark, base).select("application_id", "channel", "income_declared")
    out = clean.fillna_by_group(loans, "income_declared", ["channel"], "median", out="income_filled")
    return out.select("application_id", "channel", "income_declared", "income_filled",
                      F.col("income_declared").isNull().alias("was_filled"))


def loan_numeric_columns(spark: SparkSession, base: str) -> DataFrame:
    """The key and every numeric measure, chosen by type and given a unit-bearing name.

    Integer columns come first, then floating-point ones, each in table order.
    """
    loans = _loans(spark, base)
    ids = ("application_id", "account_id", "branch_id")
    fields = [f for f in loans.schema.fields if f.name not in ids]
    integral = [f.name for f in fields if isinstance(f.dataType, (IntegerType, LongType))]
    floating = [f.name for f in fields if isinstance(f.dataType, DoubleType)]
    return loans.select("application_id",
                        *[F.col(c).alias(NUMERIC_RENAMES.get(c, c)) for c in integral + floating])


def melt_loan_measures(spark: SparkSession, base: str) -> DataFrame:
    """Four measures of every application as long rows, missing values kept."""
    cols = ["amount_requested", "income_declared", "employment_years", "existing_debt"]
    loans = _loans(spark, base).select("application_id", "decision",
                                       *[nan_to_null(c).alias(c) for c in cols])
    return agg.melt(loans, ["application_id", "decision"], cols)


def loan_measure_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation matrix of applicant measures over pairwise complete rows."""
    cols = ["amount_requested", "term_months", "age", "income_declared", "employment_years",
            "existing_debt", "rate_pct"]
    return agg.corr_matrix(_loans(spark, base), cols)


def loan_pair_grid(spark: SparkSession, base: str) -> DataFrame:
    """Pair-plot counts for amount, income, debt and age on 10 bins each."""
    cols = ["amount_requested", "income_declared", "existing_debt", "age"]
    return charts.pair_grid(_loans(spark, base), cols, bins=10)


def loan_measures_by_decision(spark: SparkSession, base: str) -> DataFrame:
    """Spread, quantiles and most frequent value of every measure for approved, rejected and pending applications."""
    loans = _loans(spark, base).withColumn("decision", F.coalesce("decision", F.lit("pending")))
    quantiles = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}
    return profile.describe_columns(loans, [*SCORING_MEASURES, "rate_pct"], ["decision"], quantiles, name="measure")


def _purpose(c):
    p = F.lower(strip(c))
    return F.when(p.isNull() | (p == ""), F.lit("unknown")).otherwise(p)


def loan_amount_by_purpose(spark: SparkSession, base: str) -> DataFrame:
    """Mean requested amount per purpose with sd, standard error and a normal 95% interval."""
    loans = _loans(spark, base).select(_purpose(F.col("purpose")).alias("purpose"), "amount_requested")
    out = charts.estimate(loans, "amount_requested", ["purpose"])
    return out.select("purpose", F.col("n").cast("long"), "mean", "sd", "se", "ci_lo", "ci_hi")


def income_amount_trendline(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of requested amount on declared income per channel, with R²."""
    return charts.trendline(_loans(spark, base), "income_declared", "amount_requested", ["channel"])


def scatter_points_by_decision(spark: SparkSession, base: str, max_points: int = 500,
                               seed: int = 7) -> DataFrame:
    """At most ``max_points`` reproducibly chosen income-amount points per decision."""
    loans = _loans(spark, base).where(
        F.col("income_declared").isNotNull() & F.col("amount_requested").isNotNull()
    ).select(
        "application_id", F.coalesce(F.col("decision"), F.lit("pending")).alias("decision"),
        F.col("income_declared").alias("x"), F.col("amount_requested").alias("y"),
    )
    picked = charts.scatter_points(loans, "application_id", ["decision"], max_points,
                                   hash_order_key("application_id", seed))
    return picked.select("application_id", "decision", "x", "y")


def _decision_counts():
    d = F.col("decision")
    return {
        "n_apps": F.count(F.lit(1)),
        "n_approved": F.count_if(d == "approved"),
        "n_rejected": F.count_if(d == "rejected"),
        "n_pending": F.count_if(d.isNull()),
    }


def _approval_rate():
    decided = F.col("n_approved") + F.col("n_rejected")
    return F.when(decided > 0, F.col("n_approved") / decided)


def weekly_loan_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Applications per Monday-based week by decision, with the approval rate; empty weeks included."""
    loans = _loans(spark, base).select("applied_at", "decision")
    counts = _decision_counts()
    out = agg.resample(loans, "applied_at", "week", counts, period="week",
                       zero_fill={k: 0 for k in counts})
    return out.select(F.col("week").cast("date").alias("week"),
                      *[F.col(k).cast("long") for k in counts], _approval_rate().alias("approval_rate"))


def loan_age_band_profile(spark: SparkSession, base: str) -> DataFrame:
    """Decisions and income quartiles per applicant age band."""
    loans = _loans(spark, base).select("age", "decision", nan_to_null("income_declared").alias("income"))
    band = cut(F.col("age").cast("double"), AGE_EDGES, right=True)
    lo = F.get(F.array(*[F.lit(e) for e in AGE_EDGES[:-1]]), band)
    hi = F.get(F.array(*[F.lit(e) for e in AGE_EDGES[1:]]), band)
    banded = loans.where(band.isNotNull()).select(
        F.concat_ws("-", lo.cast("string"), hi.cast("string")).alias("age_band"),
        lo.cast("int").alias("band_lo"), hi.cast("int").alias("band_hi"), "decision", "income")
    counts = _decision_counts()
    totals = banded.groupBy("age_band", "band_lo", "band_hi").agg(*[v.alias(k) for k, v in counts.items()])
    qs = exact_quantiles(banded, "income", {"income_p25": 0.25, "income_median": 0.5, "income_p75": 0.75},
                         by=["age_band"])
    out = totals.join(qs, "age_band", "left")
    return out.select("age_band", "band_lo", "band_hi", *[F.col(k).cast("long") for k in counts],
                      _approval_rate().alias("approval_rate"), "income_p25", "income_median", "income_p75")


def loan_applicant_snapshot(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """What was known of each applicant when they applied: latest balance, spend of 90 days, earlier applications.

    Balances have two times: the day that they hold for and the time that they
    were loaded. Applications, purchases and loads are appended, and one pass in
    time order (``as_of``) tells each application what came before it. The 90
    days are the difference of two running totals: at the application, and 90
    days before it. Totals are decimals, which makes the difference exact.
    """
    loans = read_table(spark, base, "loan_applications", ["application_id", "account_id", "applied_at", "decision"])
    loans = loans.withColumn("time", micros("applied_at"))
    applicants = loans.select("account_id").distinct()
    bought = purchases(spark, base, ["account_id", "txn_ts"]).join(applicants, "account_id", "left_semi").select(
        "account_id", micros("txn_ts").alias("time"), F.col("amount").cast("decimal(28,6)").alias("amount"))

    loads = read_table(spark, base, "balance_snapshots", ["account_id", "as_of", "loaded_at", "balance"]).distinct()
    loaded = Window.partitionBy("account_id", "as_of").orderBy("loaded_at")
    loads = loads.join(applicants, "account_id", "left_semi").select(
        "account_id", micros("loaded_at").alias("loaded"), F.lead(micros("loaded_at")).over(loaded).alias("until"),
        F.struct("as_of", nan_to_null("balance").alias("balance")).alias("latest")).where("latest.balance IS NOT NULL")
    # A balance counts from the moment that it is loaded: an application at that moment sees it.
    standing = loads.where("until IS NULL").select("account_id", (F.col("loaded") - 1).alias("time"), "latest")

    now = loans.select("account_id", "time", "application_id", F.lit(1).alias("application"))
    then = loans.select("account_id", (F.col("time") - 90 * MICROS_PER_DAY).alias("time"), F.col("application_id").alias("window_of"))
    known = as_of(concat([now, then, bought, standing]), ["account_id"], "time", {
        "n": ("amount", "count"), "spend": ("amount", "sum"), "seen": ("latest", "max"), "earlier": ("application", "count"),
    }, partitions=partitions)
    started = known.where("window_of IS NOT NULL").select(
        F.col("window_of").alias("application_id"), F.col("n").alias("n_start"), F.col("spend").alias("spend_start"))
    known = known.where("application_id IS NOT NULL").select("application_id", "n", "spend", "seen", "earlier").join(started, "application_id")

    # Balances that were replaced later: an application can only see one on the days between both loads.
    day = lambda t: F.floor(F.col(t) / MICROS_PER_DAY)
    replaced = loads.where("until IS NOT NULL").withColumn("day", F.explode(F.sequence(day("loaded"), day("until"))))
    met = loans.withColumn("day", day("time")).join(replaced, ["account_id", "day"]).where("loaded <= time AND time < until")
    met = met.groupBy("application_id").agg(F.max("latest").alias("replaced"))
    out = loans.join(known, "application_id").join(met, "application_id", "left").withColumn("latest", F.greatest("seen", "replaced"))
    spend = F.coalesce("spend", F.lit(0)) - F.coalesce("spend_start", F.lit(0))
    return out.select(
        "application_id", "account_id", "applied_at", "decision", F.col("latest.as_of").alias("balance_date"), "latest.balance",
        (F.col("n") - F.col("n_start")).alias("n_purchases_90d"), spend.cast("double").alias("spend_90d"),
        F.col("earlier").alias("n_earlier_apps"))


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the tables).

COMPLETE_LOAN_APPLICATIONS_SQL = """
SELECT application_id, amount_requested, term_months, age, income_declared, employment_years, existing_debt, decision
FROM loan_applications
WHERE amount_requested IS NOT NULL AND NOT isnan(amount_requested) AND term_months IS NOT NULL AND age IS NOT NULL
  AND income_declared IS NOT NULL AND NOT isnan(income_declared)
  AND employment_years IS NOT NULL AND NOT isnan(employment_years)
  AND existing_debt IS NOT NULL AND NOT isnan(existing_debt)
"""

FILL_INCOME_BY_CHANNEL_SQL = """
WITH m AS (SELECT channel, quantile_cont(income_declared, 0.5) AS med FROM loan_applications GROUP BY channel)
SELECT application_id, l.channel, income_declared, coalesce(income_declared, m.med) AS income_filled,
       income_declared IS NULL AS was_filled
FROM loan_applications l LEFT JOIN m ON l.channel = m.channel
"""

LOAN_NUMERIC_COLUMNS_SQL = """
SELECT application_id, term_months, age AS age_years, amount_requested AS amount_rub, income_declared AS income_rub,
       employment_years, existing_debt AS debt_rub, rate_pct
FROM loan_applications
"""

MELT_LOAN_MEASURES_SQL = """
WITH m AS (
  SELECT application_id, decision,
         CASE WHEN isnan(amount_requested) THEN NULL ELSE amount_requested END AS amount_requested,
         CASE WHEN isnan(income_declared) THEN NULL ELSE income_declared END AS income_declared,
         CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years,
         CASE WHEN isnan(existing_debt) THEN NULL ELSE existing_debt END AS existing_debt
  FROM loan_applications)
SELECT application_id, decision, variable, value FROM m
UNPIVOT INCLUDE NULLS (value FOR variable IN (amount_requested, income_declared, employment_years, existing_debt))
"""

_CORR_COLS = ["amount_requested", "term_months", "age", "income_declared", "employment_years",
              "existing_debt", "rate_pct"]

LOAN_MEASURE_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, regr_count({b}, {a}) AS n, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN {'1.0' if a == b else f'regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))'} END AS r "
    f"FROM loan_applications"
    for a in _CORR_COLS for b in _CORR_COLS
)

LOAN_AMOUNT_BY_PURPOSE_SQL = """
WITH r AS (SELECT CASE WHEN purpose IS NULL OR trim(purpose) = '' THEN 'unknown' ELSE lower(trim(purpose)) END AS purpose,
                  amount_requested AS v FROM loan_applications WHERE amount_requested IS NOT NULL),
s AS (SELECT purpose, count(*) AS n, avg(v) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(v) END AS sd
      FROM r GROUP BY purpose)
SELECT *, sd / sqrt(n) AS se, mean - 1.96 * sd / sqrt(n) AS ci_lo, mean + 1.96 * sd / sqrt(n) AS ci_hi FROM s
"""

INCOME_AMOUNT_TRENDLINE_SQL = """
WITH r AS (SELECT channel, income_declared AS x, amount_requested AS y FROM loan_applications
           WHERE income_declared IS NOT NULL AND amount_requested IS NOT NULL),
s AS (SELECT channel, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             avg(x) AS mx, avg(y) AS my FROM r GROUP BY channel)
SELECT channel, n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM s
"""

SCATTER_POINTS_BY_DECISION_SQL = """
WITH r AS (SELECT application_id, coalesce(decision, 'pending') AS decision, income_declared AS x, amount_requested AS y,
                  ('0x' || substr(md5('7:' || CAST(application_id AS VARCHAR)), 1, 16))::UBIGINT AS h
           FROM loan_applications WHERE income_declared IS NOT NULL AND amount_requested IS NOT NULL)
SELECT application_id, decision, x, y FROM r
QUALIFY row_number() OVER (PARTITION BY decision ORDER BY h, application_id) <= 500
"""

WEEKLY_LOAN_DECISIONS_SQL = """
WITH w AS (SELECT CAST(date_trunc('week', applied_at) AS DATE) AS week, decision FROM loan_applications),
b AS (SELECT min(week) AS lo, max(week) AS hi FROM w),
g AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM b),
c AS (SELECT week, count(*) AS n_apps, count_if(decision = 'approved') AS n_approved,
             count_if(decision = 'rejected') AS n_rejected, count_if(decision IS NULL) AS n_pending FROM w GROUP BY week)
SELECT g.week, coalesce(n_apps, 0) AS n_apps, coalesce(n_approved, 0) AS n_approved,
       coalesce(n_rejected, 0) AS n_rejected, coalesce(n_pending, 0) AS n_pending,
       CASE WHEN coalesce(n_approved, 0) + coalesce(n_rejected, 0) > 0
            THEN n_approved / (n_approved + n_rejected) END AS approval_rate
FROM g LEFT JOIN c ON g.week = c.week
"""

LOAN_AGE_BAND_PROFILE_SQL = """
WITH e AS (SELECT * FROM (VALUES (17, 25), (25, 35), (35, 45), (45, 55), (55, 65), (65, 75)) v(lo, hi)),
r AS (SELECT e.lo, e.hi, l.decision, CASE WHEN isnan(l.income_declared) THEN NULL ELSE l.income_declared END AS income
      FROM loan_applications l JOIN e ON l.age > e.lo AND l.age <= e.hi)
SELECT lo || '-' || hi AS age_band, lo::INT AS band_lo, hi::INT AS band_hi, count(*) AS n_apps,
       count_if(decision = 'approved') AS n_approved, count_if(decision = 'rejected') AS n_rejected,
       count_if(decision IS NULL) AS n_pending,
       CASE WHEN count_if(decision = 'approved') + count_if(decision = 'rejected') > 0
            THEN count_if(decision = 'approved') / (count_if(decision = 'approved') + count_if(decision = 'rejected')) END
         AS approval_rate,
       quantile_cont(income, 0.25) AS income_p25, quantile_cont(income, 0.5) AS income_median,
       quantile_cont(income, 0.75) AS income_p75
FROM r GROUP BY lo, hi
"""

_PAIR_COLS = ["amount_requested", "income_declared", "existing_debt", "age"]


def _pair_grid_sql() -> str:
    edges = ", ".join(
        f"CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS {c}_lo, "
        f"CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS {c}_hi"
        for c in _PAIR_COLS
    )

    def bin_(c: str) -> str:
        return (f"CASE WHEN l.{c} IS NULL THEN NULL ELSE (SELECT count(*) FROM range(1, 10) g(i) "
                f"WHERE b.{c}_lo + g.i * ((b.{c}_hi - b.{c}_lo) / 10) <= l.{c}) END")

    binned = ", ".join(f"{bin_(c)} AS b_{c}" for c in _PAIR_COLS)
    parts = []
    for i, a in enumerate(_PAIR_COLS):
        for b in _PAIR_COLS[i + 1:]:
            parts.append(f"SELECT '{a}' AS x_col, '{b}' AS y_col, b_{a} AS x_bin, b_{b} AS y_bin, count(*) AS count "
                         f"FROM k WHERE b_{a} IS NOT NULL AND b_{b} IS NOT NULL GROUP BY ALL")
        parts.append(f"SELECT '{a}', '{a}', g.i, NULL, count(k.b_{a}) FROM range(0, 10) g(i) "
                     f"LEFT JOIN k ON k.b_{a} = g.i GROUP BY g.i")
    return (f"WITH b AS (SELECT {edges} FROM loan_applications), "
            f"k AS (SELECT {binned} FROM loan_applications l, b) "
            f"SELECT x_col, y_col, x_bin::INT AS x_bin, y_bin::INT AS y_bin, count FROM ({' UNION ALL '.join(parts)})")


LOAN_PAIR_GRID_SQL = _pair_grid_sql()

LOAN_APPLICANT_SNAPSHOT_SQL = f"""
WITH v AS (SELECT application_id, as_of, arg_max(b, loaded_at) AS valid
           FROM loan_applications l JOIN (SELECT *, {{'b': CASE WHEN isnan(balance) THEN NULL ELSE balance END}} AS b FROM balance_snapshots) s
             ON s.account_id = l.account_id AND loaded_at <= applied_at GROUP BY ALL),
k AS (SELECT application_id, max(as_of) AS balance_date, arg_max(valid.b, as_of) AS balance FROM v WHERE valid.b IS NOT NULL GROUP BY 1),
p AS (SELECT application_id, count(*) AS n, sum(amount) AS spend FROM loan_applications l JOIN ({PURCHASES_SQL}) t
        ON t.account_id = l.account_id AND txn_ts < applied_at AND txn_ts >= applied_at - INTERVAL 90 DAY GROUP BY 1)
SELECT l.application_id, account_id, applied_at, decision, balance_date, balance, coalesce(n, 0) AS n_purchases_90d,
       coalesce(spend, 0) AS spend_90d,
       (SELECT count(*) FROM loan_applications e WHERE e.account_id = l.account_id AND e.applied_at < l.applied_at) AS n_earlier_apps
FROM loan_applications l LEFT JOIN k USING (application_id) LEFT JOIN p USING (application_id)
"""

_MEASURE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT coalesce(decision, 'pending') AS decision, '{c}' AS measure, CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM loan_applications"
    for c in [*SCORING_MEASURES, "rate_pct"])
LOAN_MEASURES_BY_DECISION_SQL = f"""
WITH m AS ({_MEASURE_ROWS_SQL}),
k AS (SELECT decision, measure, v AS mode FROM m WHERE v IS NOT NULL GROUP BY decision, measure, v
      QUALIFY row_number() OVER (PARTITION BY decision, measure ORDER BY count(*) DESC, v) = 1)
SELECT decision, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, max(v) AS max, any_value(mode) AS mode
FROM m LEFT JOIN k USING (decision, measure) GROUP BY decision, measure
"""
