"""Jobs over card transactions: profiling, derived columns, orders, windows and chart data.

Input is ``card_txns``: one row per card operation, with redelivered
copies (equal ``txn_id``), mixed-case codes, NaN amounts and late bookings.
"Purchases" are approved rouble pos or online payments with a positive
amount (``tablelens.plans.inputs.purchases``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import (
    clip,
    date_part,
    div,
    elapsed_seconds,
    extract,
    hash_fraction_key,
    lower_code,
    nan_to_null,
    round_even,
    squeeze_spaces,
    upper_code,
)
from tablelens.operators import aggregate as agg
from tablelens.operators import charts, ordering, profile, windows
from tablelens.operators.aggregate import arg_extreme, filter_groups
from tablelens.operators.clean import qcut
from tablelens.plans.inputs import PURCHASES_SQL, UNIQUE_TXNS_SQL, purchases, unique_txns
from tablelens.sources.files import read_table, scratch_dir, write_table

AMOUNT_LEVELS_CHANNELS = ("pos", "online", "atm", "transfer")
STATUS_LEVELS = ("approved", "declined", "reversed")
# ECDF grid of purchase amounts: 0, 100, ..., 20000 roubles.
ECDF_POINTS = [100.0 * i for i in range(201)]


def column_info_card_txns(spark: SparkSession, base: str) -> DataFrame:
    """Type, row count, non-missing count and missing share of every raw column."""
    return profile.info(read_table(spark, base, "card_txns"))


def _amounts_by_channel(spark: SparkSession, base: str) -> DataFrame:
    txns = unique_txns(spark, base, ["channel", "amount"])
    return txns.select(lower_code("channel").alias("channel"), "amount")


def describe_amount_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Exact count, mean, std, min, quartiles and max of amounts per channel."""
    return profile.describe(_amounts_by_channel(spark, base), "amount", by=["channel"])


def describe_amount_approx(spark: SparkSession, base: str) -> DataFrame:
    """As ``describe_amount_by_channel`` with sketch quartiles (rank error 1e-4)."""
    return profile.describe(_amounts_by_channel(spark, base), "amount", by=["channel"], exact=False)


def describe_categorical_txns(spark: SparkSession, base: str) -> DataFrame:
    """Count, distinct values, top value and its frequency of each text column, as stored."""
    cols = ["currency", "channel", "status", "country", "description"]
    return profile.describe_categorical(unique_txns(spark, base, cols), cols)


def currency_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each raw currency value, NULL as its own row."""
    txns = unique_txns(spark, base, ["currency"])
    return profile.value_counts(txns, "currency", dropna=False).select("currency", "n", "share")


def distinct_merchants_per_account(spark: SparkSession, base: str) -> DataFrame:
    """Transactions, exact distinct merchants and distinct active days per account."""
    txns = unique_txns(spark, base, ["account_id", "merchant_id", "txn_ts"])
    return txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count_distinct("merchant_id").alias("n_merchants"),
        F.count_distinct(F.to_date("txn_ts")).alias("n_days"),
    )


def approx_accounts_per_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct transactions and HyperLogLog++ distinct accounts per merchant.

    Copies are removed by key first (a partial aggregate), so the count of
    rows per merchant is the exact distinct count; the sketch (1% relative
    error) keeps memory per merchant bounded, so the marketplace merchant
    costs no more than any other.
    """
    txns = read_table(spark, base, "card_txns").where(F.col("merchant_id").isNotNull())
    unique = txns.select("txn_id", "merchant_id", "account_id").dropDuplicates(["txn_id"])
    return unique.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.approx_count_distinct("account_id", 0.01).alias("n_accounts_est"),
    )


def txn_derived_columns(spark: SparkSession, base: str) -> DataFrame:
    """Amount net of cashback, booking delay in hours and a late-booking flag (over 72 h)."""
    txns = unique_txns(spark, base, ["amount", "cashback", "txn_ts", "posted_at"])
    delay = elapsed_seconds("posted_at", "txn_ts") / 3600.0
    return txns.select(
        "txn_id",
        "amount",
        "cashback",
        (F.col("amount") - F.coalesce(F.col("cashback"), F.lit(0.0))).alias("net_amount"),
        delay.alias("delay_hours"),
        (delay > 72).alias("is_late"),
    )


def txn_calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    """Year, quarter, month, ISO week, day, weekday (Monday 0), hour and booking delay in seconds."""
    txns = unique_txns(spark, base, ["txn_ts", "posted_at"])
    parts = ["year", "quarter", "month", "iso_week", "day", "weekday", "hour"]
    return txns.select(
        "txn_id",
        *[date_part("txn_ts", p).alias(p) for p in parts],
        elapsed_seconds("posted_at", "txn_ts").alias("post_delay_s"),
    )


def amount_arithmetic(spark: SparkSession, base: str) -> DataFrame:
    """Cashback ratio, amount rounded half-even to hundreds, clipped, its log, and its kopecks."""
    txns = unique_txns(spark, base, ["amount", "cashback"])
    a = F.col("amount")
    return txns.select(
        "txn_id",
        div("cashback", "amount").alias("cashback_ratio"),
        round_even(a, -2).alias("amount_r100"),
        clip(a, 0.0, 100000.0).alias("amount_clip"),
        F.when(a > 0, F.ln(a)).alias("log_amount"),
        F.pmod(F.rint(F.abs(a) * 100.0), F.lit(100.0)).cast("int").alias("kop"),
    )


def extract_order_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Order number: the digits right after the first '№' or '#' that is followed by a digit."""
    txns = unique_txns(spark, base, ["description"])
    order_no = extract(F.col("description"), "[№#]([0-9]+)", 1)
    return txns.select("txn_id", order_no.alias("order_no"), order_no.isNotNull().alias("has_order"))


def non_rub_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions not in roubles; a missing currency counts as not roubles."""
    txns = unique_txns(spark, base, ["currency", "amount", "country"])
    code = upper_code("currency")
    return txns.where(code.isNull() | (code != "RUB")).select("txn_id", "currency", "amount", "country")


def sample_card_txns(spark: SparkSession, base: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Rows whose key hash falls below ``fraction``: the same rows however the table is split.

    The hash is the first 8 hex digits of md5('<seed>:<txn_id>'), so every
    copy of a kept key is kept, and a larger fraction's sample contains a
    smaller one's. A pure filter: no shuffle.
    """
    txns = read_table(spark, base, "card_txns")
    keep = hash_fraction_key("txn_id", seed) < F.lit(fraction * 2.0**32)
    return txns.where(keep).select(
        "txn_id", "account_id", "txn_ts", nan_to_null("amount").alias("amount"), "channel"
    )


def txns_sorted_by_amount(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction numbered in one order: amount descending, missing last, then txn_id."""
    txns = unique_txns(spark, base, ["amount", "currency"])
    ranked = ordering.global_positions(
        txns, [("amount", False, True), ("txn_id", True, True)]
    )
    return ranked.select("position", "txn_id", "amount", "currency")


def txn_page_by_time(spark: SparkSession, base: str, start: int = 100, stop: int = 200) -> DataFrame:
    """Rows at positions ``[start, stop)`` in (txn_ts, txn_id) order, via a distributed top-k."""
    txns = unique_txns(spark, base, ["txn_ts", "amount", "channel"])
    page = ordering.slice_rows(txns, ["txn_ts", "txn_id"], start, stop)
    return page.select(F.col("position").cast("long"), "txn_id", "txn_ts", "amount", "channel")


def gap_since_previous_txn(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Previous transaction of the same account, seconds since it, and the amount change."""
    txns = unique_txns(spark, base, ["account_id", "txn_ts", "amount"])
    prev = {"prev_txn_id": "txn_id", "__prev_ts": "txn_ts", "__prev_amount": "amount"}
    shifted = ordering.grouped_running(txns, ["account_id"], _ACCOUNT_ORDER, {}, previous=prev, partitions=partitions)
    return shifted.select(
        "txn_id",
        "account_id",
        "prev_txn_id",
        elapsed_seconds("txn_ts", "__prev_ts").alias("gap_seconds"),
        (F.col("amount") - F.col("__prev_amount")).alias("amount_diff"),
    )


def hourly_txn_counts(spark: SparkSession, base: str) -> DataFrame:
    """Transactions and amount per channel for every hour of the period, empty hours included."""
    txns = unique_txns(spark, base, ["channel", "txn_ts", "amount"]).withColumn(
        "channel", lower_code("channel")
    )
    out = agg.resample(
        txns,
        "txn_ts",
        "hour",
        {"n_txns": F.count(F.lit(1)), "amount": F.sum("amount")},
        by=["channel"],
        period="hour",
        zero_fill={"n_txns": 0, "amount": 0.0},
    )
    return out.select("channel", "hour", F.col("n_txns").cast("long"), F.col("amount").cast("double"))


def status_by_channel_shares(spark: SparkSession, base: str) -> DataFrame:
    """Share of approved, declined and reversed transactions in each channel."""
    txns = unique_txns(spark, base, ["channel", "status"]).withColumn("channel", lower_code("channel"))
    return agg.crosstab_shares(txns, "channel", "status", STATUS_LEVELS)


def channel_month_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Approved rouble spend by month (rows) and channel (columns), with totals."""
    txns = unique_txns(
        spark, base, ["channel", "currency", "amount", "txn_ts"], where=F.col("status") == "approved"
    )
    rows = txns.where((upper_code("currency") == "RUB") & F.col("amount").isNotNull()).select(
        F.date_format("txn_ts", "yyyy-MM").alias("month"),
        lower_code("channel").alias("channel"),
        "amount",
    ).where(F.col("channel").isin(*AMOUNT_LEVELS_CHANNELS))
    return agg.pivot_table(
        rows, "month", "channel", "amount", AMOUNT_LEVELS_CHANNELS, margins=True
    )


def amount_cashback_grid(spark: SparkSession, base: str) -> DataFrame:
    """20 by 20 count grid of amount against cashback for approved transactions."""
    txns = unique_txns(spark, base, ["amount", "cashback"], where=F.col("status") == "approved")
    return charts.histogram2d(txns, "amount", "cashback", bins=20)


def amount_decile_bins(spark: SparkSession, base: str) -> DataFrame:
    """Each approved amount's decile bin on exact quantile edges, with the bin's edges."""
    txns = unique_txns(spark, base, ["amount"], where=F.col("status") == "approved")
    txns = txns.where(F.col("amount").isNotNull())
    return qcut(txns, "amount", 10).select("txn_id", "amount", F.col("bin").cast("int"), "lo", "hi")


def amount_histogram_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """20-bin histogram of approved amounts per channel on shared edges, empty bins included."""
    txns = unique_txns(spark, base, ["channel", "amount"], where=F.col("status") == "approved")
    txns = txns.withColumn("channel", lower_code("channel"))
    return charts.histogram(txns, "amount", bins=20, by=["channel"])


def description_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags of descriptions (lower-cased, once per description) with transaction and account counts."""
    txns = unique_txns(spark, base, ["account_id", "description"])
    tags = F.array_distinct(
        F.transform(F.regexp_extract_all("description", F.lit(r"#([\p{L}\p{Nd}_]+)"), 1), F.lower)
    )
    exploded = txns.select("account_id", F.explode(tags).alias("tag"))
    return exploded.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_txns"), F.count_distinct("account_id").alias("n_accounts")
    )


CLEAN_TXN_COLUMNS = [
    "txn_id", "account_id", "merchant_id", "txn_ts", "posted_at", "amount", "currency",
    "channel", "status", "mcc", "description", "cashback", "country", "is_contactless",
    "is_refund", "txn_month",
]


def clean_card_txns_frame(spark: SparkSession, base: str) -> DataFrame:
    """The clean transaction table, not yet written.

    One row per txn_id; channel lower-cased, currency and country
    upper-cased, description single-spaced, all stripped, empty text as
    NULL, NaN as NULL; adds ``is_refund`` and ``txn_month``.
    """
    txns = unique_txns(spark, base)

    def blank_to_null(c):
        return F.when(c != "", c)

    return txns.select(
        "txn_id", "account_id", "merchant_id", "txn_ts", "posted_at", "amount",
        blank_to_null(upper_code("currency")).alias("currency"),
        blank_to_null(lower_code("channel")).alias("channel"),
        "status", "mcc",
        blank_to_null(squeeze_spaces("description")).alias("description"),
        "cashback",
        blank_to_null(upper_code("country")).alias("country"),
        "is_contactless",
        (F.col("amount") < 0).alias("is_refund"),
        F.trunc(F.col("txn_ts").cast("date"), "month").alias("txn_month"),
    )


def clean_card_txns(spark: SparkSession, base: str, out: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Write the clean transaction table as Parquet partitioned by month; return it read back.

    Fails if ``out`` exists unless ``overwrite``. Without ``out`` a new
    folder under the shared checkpoint folder is used.
    """
    frame = clean_card_txns_frame(spark, base)
    path = out or scratch_dir(spark, "clean_card_txns")
    write_table(frame, path, "parquet", partition_by=["txn_month"],
                mode="overwrite" if overwrite else "errorifexists")
    return spark.read.schema(frame.schema).parquet(path).select(*CLEAN_TXN_COLUMNS)


def _log_purchases(spark: SparkSession, base: str) -> DataFrame:
    return purchases(spark, base).select("channel", F.log10("amount").alias("x"))


def amount_density(spark: SparkSession, base: str) -> DataFrame:
    """Exact Gaussian density of log10 purchase amounts per channel on 200 grid points."""
    return charts.kde(_log_purchases(spark, base), "x", by=["channel"], gridsize=200)


def amount_density_binned(spark: SparkSession, base: str) -> DataFrame:
    """Density like ``amount_density`` from linear binning, within 0.5% of each channel's peak."""
    return charts.kde_binned(_log_purchases(spark, base), "x", by=["channel"], gridsize=200)


def amount_violin_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Density of log10 purchase amounts scaled to a peak of 1, with quartiles, per channel."""
    return charts.violin(_log_purchases(spark, base), "x", by=["channel"], gridsize=100).select(
        "channel", "k", "x", "width", "q1", "median", "q3"
    )


def amount_ecdf(spark: SparkSession, base: str) -> DataFrame:
    """Share of purchases at or below each amount 0, 100, ..., 20000, per channel."""
    return charts.ecdf(purchases(spark, base), "amount", ECDF_POINTS, by=["channel"])


def amount_outlier_rows(spark: SparkSession, base: str) -> DataFrame:
    """Purchases beyond their channel's 1.5 IQR fences, with the fences."""
    rows = charts.outliers(purchases(spark, base), "amount", by=["channel"])
    return rows.select("txn_id", "channel", "amount", "lo_fence", "hi_fence")


def global_amount_rank(spark: SparkSession, base: str) -> DataFrame:
    """Average rank of every purchase amount over the whole table, and rank / n."""
    ranked = ordering.global_average_rank(purchases(spark, base), "amount")
    return ranked.select("txn_id", "amount", "rank", "pct")


def running_total_all_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Position and running spend of every purchase in one (txn_ts, txn_id) order."""
    rows = purchases(spark, base, ["txn_ts"])
    out = ordering.global_positions(
        rows, ["txn_ts", "txn_id"], running={"running_spend": "amount"}
    )
    return out.select("txn_id", "txn_ts", "position", "amount", "running_spend")


_ACCOUNT_ORDER = ["txn_ts", "txn_id"]


def running_spend_per_account(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Running count, spend and largest amount of each account's purchases in time order."""
    out = ordering.grouped_running(
        purchases(spark, base, ["account_id", "txn_ts"]), ["account_id"], _ACCOUNT_ORDER,
        {"running_count": ("amount", "count"), "running_spend": ("amount", "sum"), "running_max": ("amount", "max")},
        partitions=partitions,
    )
    return out.select("txn_id", "account_id", "txn_ts", "amount", "running_count",
                      "running_spend", "running_max")


def rolling_5_purchase_mean(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Mean and maximum of each account's last five purchases; NULL before the fifth."""
    rows = purchases(spark, base, ["account_id", "txn_ts"])
    out = ordering.grouped_rolling_rows(rows, ["account_id"], _ACCOUNT_ORDER, "amount", 5,
                                        mean="mean_5", maximum="max_5", partitions=partitions)
    return out.select("txn_id", "account_id", "mean_5", "max_5")


def rolling_7day_spend(spark: SparkSession, base: str) -> DataFrame:
    """Purchase count, spend and mean of the account over (t - 7 days, t] for each purchase."""
    rows = purchases(spark, base, ["account_id", "txn_ts"])
    out = windows.rolling_time(
        rows, {"n_7d": F.count(F.lit(1)), "spend_7d": F.sum("amount")}, "txn_ts", 7, ["account_id"])
    return out.select("txn_id", "account_id", "txn_ts", "n_7d", "spend_7d",
                      (F.col("spend_7d") / F.col("n_7d")).alias("mean_7d"))


def share_of_account_month(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase's share of its account-month spend and its z-score within that month."""
    rows = purchases(spark, base, ["account_id", "txn_ts"]).withColumn(
        "month", F.trunc(F.col("txn_ts").cast("date"), "month")
    )
    out = windows.transform(
        rows,
        ["account_id", "month"],
        {"__sum": F.sum("amount"), "__mean": F.avg("amount"), "__sd": F.stddev_samp("amount")},
    )
    z = F.when(F.col("__sd") > 0, (F.col("amount") - F.col("__mean")) / F.col("__sd"))
    return out.select("txn_id", "account_id", "month", "amount",
                      (F.col("amount") / F.col("__sum")).alias("share"), z.alias("z"))


def largest_purchase_per_account(spark: SparkSession, base: str) -> DataFrame:
    """Each account's largest purchase (smallest txn_id on a tie)."""
    rows = purchases(spark, base, ["account_id", "txn_ts", "merchant_id"])
    best = arg_extreme(rows, "amount", "txn_id", ["account_id"], largest=True,
                       carry=["txn_ts", "merchant_id"])
    return best.select("account_id", "txn_id", "amount", "txn_ts", "merchant_id")


def busy_merchant_purchases(spark: SparkSession, base: str, min_purchases: int = 100) -> DataFrame:
    """Purchases at merchants with at least ``min_purchases`` purchases, with the merchant's count."""
    rows = purchases(spark, base, ["merchant_id", "account_id"]).where(F.col("merchant_id").isNotNull())
    out = filter_groups(rows, ["merchant_id"], F.col("merchant_txns") >= min_purchases,
                        name="merchant_txns", stat=F.count(F.lit(1)))
    return out.select("txn_id", "merchant_id", "account_id", "amount",
                      F.col("merchant_txns").cast("long"))


def merchant_mcc_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Per merchant: transactions whose MCC differs from the merchant's registered MCC.

    Over transactions (one per txn_id) of known merchants where both codes
    are present: n_txns, n_mismatch and their ratio. The merchant directory
    has a fixed size and is broadcast; the counts are partial aggregates, so
    a merchant with a tenth of all transactions costs no more than others.
    """
    txns = unique_txns(spark, base, ["merchant_id", "mcc"]).where(
        F.col("merchant_id").isNotNull() & F.col("mcc").isNotNull())
    merchants = read_table(spark, base, "merchants").select(
        "merchant_id", F.col("mcc").alias("merchant_mcc")).where(F.col("merchant_mcc").isNotNull())
    joined = txns.join(F.broadcast(merchants), "merchant_id")
    out = joined.groupBy("merchant_id", "merchant_mcc").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count_if(F.col("mcc") != F.col("merchant_mcc")).alias("n_mismatch"),
    )
    return out.withColumn("mismatch_share", F.col("n_mismatch") / F.col("n_txns"))


def late_booking_share_by_month(spark: SparkSession, base: str, hours: float = 72.0) -> DataFrame:
    """Per month of use and channel: transactions booked more than ``hours`` after use, and their share.

    Over transactions (one per txn_id) with a booking time; channel
    stripped and lower-cased; month is the first day of the month of txn_ts.
    """
    txns = unique_txns(spark, base, ["channel", "txn_ts", "posted_at"]).where(
        F.col("posted_at").isNotNull())
    late = elapsed_seconds("posted_at", "txn_ts") > F.lit(hours * 3600.0)
    out = txns.groupBy(
        F.trunc(F.col("txn_ts").cast("date"), "month").alias("month"),
        lower_code("channel").alias("channel"),
    ).agg(F.count(F.lit(1)).alias("n_txns"), F.count_if(late).alias("n_late"))
    return out.withColumn("late_share", F.col("n_late") / F.col("n_txns"))


def amount_stats_by_mcc(spark: SparkSession, base: str) -> DataFrame:
    """Size, count, total, mean, min, max, std, var, median and mode of approved amounts per MCC."""
    from tablelens.operators.quantiles import exact_quantiles, mode_by

    txns = unique_txns(spark, base, ["mcc", "amount"], where=F.col("status") == "approved")
    txns = txns.where(F.col("mcc").isNotNull())
    stats = txns.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("size"),
        F.count("amount").alias("n"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
        F.avg("amount").alias("mean"),
        F.min("amount").alias("min"),
        F.max("amount").alias("max"),
        F.stddev_samp("amount").alias("std"),
        F.var_samp("amount").alias("var"),
    )
    med = exact_quantiles(txns, "amount", {"median": 0.5}, by=["mcc"])
    mode = mode_by(txns, "amount", ["mcc"], name="mode")
    out = stats.join(med, "mcc", "left").join(mode, "mcc", "left")
    return out.select("mcc", "size", "n", "total", "mean", "min", "max", "std", "var", "median", "mode")


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the tables).

_T = f"t AS ({UNIQUE_TXNS_SQL})"
_P = f"p AS ({PURCHASES_SQL})"

# Raw card_txns columns and their Spark SQL type names, in table order.
CARD_TXN_COLUMNS = [
    ("txn_id", "bigint"), ("account_id", "bigint"), ("merchant_id", "bigint"),
    ("txn_ts", "timestamp_ntz"), ("posted_at", "timestamp_ntz"), ("amount", "double"),
    ("currency", "string"), ("channel", "string"), ("status", "string"), ("mcc", "int"),
    ("description", "string"), ("cashback", "double"), ("country", "string"),
    ("is_contactless", "boolean"),
]

COLUMN_INFO_CARD_TXNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS dtype, count(*) AS n_rows, "
    + (f"count_if({c} IS NOT NULL AND NOT isnan({c}))" if t == "double" else f"count({c})")
    + " AS non_null, 1 - non_null / n_rows AS missing_share FROM card_txns"
    for i, (c, t) in enumerate(CARD_TXN_COLUMNS)
)

DESCRIBE_AMOUNT_BY_CHANNEL_SQL = f"""
WITH {_T}, v AS (SELECT lower(trim(channel)) AS channel, amount FROM t WHERE amount IS NOT NULL)
SELECT channel, count(*) AS count, avg(amount) AS mean, stddev_samp(amount) AS std,
       min(amount) AS min, quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, max(amount) AS max
FROM v GROUP BY channel
"""

DESCRIBE_CATEGORICAL_TXNS_SQL = f"""
WITH {_T},
l AS (UNPIVOT (SELECT currency, channel, status, country, description FROM t)
      ON currency, channel, status, country, description INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS count, count(*) AS unique,
       first(value ORDER BY n DESC, value) AS top, max(n) AS freq
FROM c GROUP BY column_name
"""

CURRENCY_VALUE_COUNTS_SQL = f"""
WITH {_T}
SELECT currency, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM t GROUP BY currency
"""

DISTINCT_MERCHANTS_PER_ACCOUNT_SQL = f"""
WITH {_T}
SELECT account_id, count(*) AS n_txns, count(DISTINCT merchant_id) AS n_merchants,
       count(DISTINCT CAST(txn_ts AS DATE)) AS n_days
FROM t GROUP BY account_id
"""

TXN_DERIVED_COLUMNS_SQL = f"""
WITH {_T}
SELECT txn_id, amount, cashback, amount - coalesce(cashback, 0) AS net_amount,
       (epoch_us(posted_at) - epoch_us(txn_ts)) / 3600e6 AS delay_hours,
       (epoch_us(posted_at) - epoch_us(txn_ts)) / 3600e6 > 72 AS is_late
FROM t
"""

TXN_CALENDAR_PARTS_SQL = f"""
WITH {_T}
SELECT txn_id, year(txn_ts)::INT AS year, quarter(txn_ts)::INT AS quarter,
       month(txn_ts)::INT AS month, week(txn_ts)::INT AS iso_week, day(txn_ts)::INT AS day,
       (isodow(txn_ts) - 1)::INT AS weekday, hour(txn_ts)::INT AS hour,
       (epoch_us(posted_at) - epoch_us(txn_ts)) / 1e6 AS post_delay_s
FROM t
"""

AMOUNT_ARITHMETIC_SQL = f"""
WITH {_T}
SELECT txn_id,
       CASE WHEN amount = 0 THEN NULL ELSE cashback / amount END AS cashback_ratio,
       round_even(amount / 100, 0) * 100 AS amount_r100,
       CASE WHEN amount < 0 THEN 0 WHEN amount > 100000 THEN 100000 ELSE amount END AS amount_clip,
       CASE WHEN amount > 0 THEN ln(amount) END AS log_amount,
       (round_even(abs(amount) * 100, 0) % 100)::INT AS kop
FROM t
"""

EXTRACT_ORDER_NUMBERS_SQL = f"""
WITH {_T}, e AS (SELECT txn_id, nullif(regexp_extract(description, '[№#]([0-9]+)', 1), '') AS order_no FROM t)
SELECT txn_id, order_no, order_no IS NOT NULL AS has_order FROM e
"""

NON_RUB_TRANSACTIONS_SQL = f"""
WITH {_T}
SELECT txn_id, currency, amount, country FROM t
WHERE currency IS NULL OR upper(trim(currency)) <> 'RUB'
"""

SAMPLE_CARD_TXNS_SQL = """
SELECT txn_id, account_id, txn_ts, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, channel
FROM card_txns
WHERE ('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 8))::UBIGINT < 0.01 * 4294967296
"""

TXNS_SORTED_BY_AMOUNT_SQL = f"""
WITH {_T}
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, txn_id) - 1 AS position, txn_id, amount, currency
FROM t
"""

TXN_PAGE_BY_TIME_SQL = f"""
WITH {_T}, o AS (SELECT row_number() OVER (ORDER BY txn_ts, txn_id) - 1 AS position, txn_id, txn_ts, amount, channel FROM t)
SELECT * FROM o WHERE position >= 100 AND position < 200
"""

GAP_SINCE_PREVIOUS_TXN_SQL = f"""
WITH {_T}
SELECT txn_id, account_id, lag(txn_id) OVER w AS prev_txn_id,
       (epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER w)) / 1e6 AS gap_seconds,
       amount - lag(amount) OVER w AS amount_diff
FROM t WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, txn_id)
"""

HOURLY_TXN_COUNTS_SQL = f"""
WITH {_T},
c AS (SELECT lower(trim(channel)) AS channel, date_trunc('hour', txn_ts) AS hour, count(*) AS n,
             sum(amount) AS a FROM t GROUP BY ALL),
b AS (SELECT min(date_trunc('hour', txn_ts)) AS lo, max(date_trunc('hour', txn_ts)) AS hi FROM t),
h AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b),
ch AS (SELECT DISTINCT lower(trim(channel)) AS channel FROM t)
SELECT ch.channel, h.hour, coalesce(c.n, 0) AS n_txns, coalesce(c.a, 0) AS amount
FROM ch CROSS JOIN h LEFT JOIN c ON c.channel = ch.channel AND c.hour = h.hour
"""

STATUS_BY_CHANNEL_SHARES_SQL = f"""
WITH {_T}
SELECT lower(trim(channel)) AS channel, count(*) AS n,
       avg((status = 'approved')::INT) AS approved, avg((status = 'declined')::INT) AS declined,
       avg((status = 'reversed')::INT) AS reversed
FROM t GROUP BY 1
"""

CHANNEL_MONTH_PIVOT_SQL = f"""
WITH {_T},
r AS (SELECT strftime(txn_ts, '%Y-%m') AS month, lower(trim(channel)) AS ch, amount FROM t
      WHERE status = 'approved' AND upper(trim(currency)) = 'RUB' AND amount IS NOT NULL),
w AS (SELECT month,
             coalesce(sum(amount) FILTER (ch = 'pos'), 0) AS pos,
             coalesce(sum(amount) FILTER (ch = 'online'), 0) AS online,
             coalesce(sum(amount) FILTER (ch = 'atm'), 0) AS atm,
             coalesce(sum(amount) FILTER (ch = 'transfer'), 0) AS transfer
      FROM r WHERE ch IN ('pos', 'online', 'atm', 'transfer') GROUP BY month)
SELECT *, pos + online + atm + transfer AS "all" FROM w
UNION ALL
SELECT 'All', sum(pos), sum(online), sum(atm), sum(transfer), sum(pos + online + atm + transfer) FROM w
"""


def _edges_sql(v: str, n: int) -> str:
    """lo and hi of column ``v`` over ``r``, widened by 0.5 when equal."""
    return (f"CASE WHEN min({v}) = max({v}) THEN min({v}) - 0.5 ELSE min({v}) END AS {v}_lo, "
            f"CASE WHEN min({v}) = max({v}) THEN max({v}) + 0.5 ELSE max({v}) END AS {v}_hi")


def _bin_sql(v: str, n: int) -> str:
    """Bin of ``r.{v}`` on the equal-width edges of ``b``, by exact comparison."""
    return (f"(SELECT count(*) FROM range(1, {n}) g(i) "
            f"WHERE b.{v}_lo + g.i * ((b.{v}_hi - b.{v}_lo) / {n}) <= r.{v})")


def _edge_sql(v: str, n: int, i: str) -> str:
    return f"CASE WHEN ({i}) = {n} THEN b.{v}_hi ELSE b.{v}_lo + ({i}) * ((b.{v}_hi - b.{v}_lo) / {n}) END"


AMOUNT_CASHBACK_GRID_SQL = f"""
WITH {_T},
r AS (SELECT amount AS x, cashback AS y FROM t
      WHERE status = 'approved' AND amount IS NOT NULL AND cashback IS NOT NULL),
b AS (SELECT {_edges_sql('x', 20)}, {_edges_sql('y', 20)} FROM r),
c AS (SELECT {_bin_sql('x', 20)} AS xb, {_bin_sql('y', 20)} AS yb, count(*) AS n FROM r, b GROUP BY ALL),
g AS (SELECT gx.i AS x_bin, gy.i AS y_bin FROM range(0, 20) gx(i), range(0, 20) gy(i))
SELECT g.x_bin::INT AS x_bin, g.y_bin::INT AS y_bin,
       {_edge_sql('x', 20, 'g.x_bin')} AS x_lo, {_edge_sql('x', 20, 'g.x_bin + 1')} AS x_hi,
       {_edge_sql('y', 20, 'g.y_bin')} AS y_lo, {_edge_sql('y', 20, 'g.y_bin + 1')} AS y_hi,
       coalesce(c.n, 0) AS count
FROM g CROSS JOIN b LEFT JOIN c ON c.xb = g.x_bin AND c.yb = g.y_bin
"""

AMOUNT_HISTOGRAM_BY_CHANNEL_SQL = f"""
WITH {_T},
r AS (SELECT lower(trim(channel)) AS channel, amount AS x FROM t
      WHERE status = 'approved' AND amount IS NOT NULL),
b AS (SELECT {_edges_sql('x', 20)} FROM r),
c AS (SELECT channel, {_bin_sql('x', 20)} AS xb, count(*) AS n FROM r, b GROUP BY ALL),
g AS (SELECT ch.channel, gx.i AS bin FROM (SELECT DISTINCT channel FROM r) ch, range(0, 20) gx(i)),
j AS (SELECT g.channel, g.bin::INT AS bin, {_edge_sql('x', 20, 'g.bin')} AS lo,
             {_edge_sql('x', 20, 'g.bin + 1')} AS hi, coalesce(c.n, 0) AS count
      FROM g CROSS JOIN b LEFT JOIN c ON c.channel = g.channel AND c.xb = g.bin)
SELECT *, count / (sum(count) OVER (PARTITION BY channel) * (hi - lo)) AS density FROM j
"""

AMOUNT_DECILE_BINS_SQL = f"""
WITH {_T},
r AS (SELECT txn_id, amount FROM t WHERE status = 'approved' AND amount IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(amount, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS u FROM r),
k AS (SELECT txn_id, amount, u, len(list_filter(u[2:len(u) - 1], lambda v: v < amount)) AS bin FROM r, e)
SELECT txn_id, amount, bin::INT AS bin, u[bin + 1] AS lo, u[bin + 2] AS hi FROM k
"""

DESCRIPTION_TAG_COUNTS_SQL = f"""
WITH {_T},
g AS (SELECT account_id, unnest(list_distinct(list_transform(
        regexp_extract_all(description, '#([\\p{{L}}\\p{{Nd}}_]+)', 1), lambda x: lower(x)))) AS tag FROM t)
SELECT tag, count(*) AS n_txns, count(DISTINCT account_id) AS n_accounts FROM g GROUP BY tag
"""

CLEAN_CARD_TXNS_SQL = f"""
WITH {_T}
SELECT txn_id, account_id, merchant_id, txn_ts, posted_at, amount,
       nullif(upper(trim(currency)), '') AS currency, nullif(lower(trim(channel)), '') AS channel,
       status, mcc,
       nullif(regexp_replace(regexp_replace(description, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), '') AS description,
       cashback, nullif(upper(trim(country)), '') AS country, is_contactless,
       amount < 0 AS is_refund, CAST(date_trunc('month', txn_ts) AS DATE) AS txn_month
FROM t
"""


def _kde_sql(gridsize: int) -> str:
    return f"""
x AS (SELECT channel, log10(amount) AS x FROM p),
s AS (SELECT channel, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx
      FROM x GROUP BY channel HAVING count(*) >= 2 AND stddev_samp(x) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT channel, n, h, r.k, (mn - 3 * h) + r.k * ((mx + 3 * h) - (mn - 3 * h)) / {gridsize - 1} AS gx
      FROM h, range(0, {gridsize}) r(k)),
d AS (SELECT g.channel, g.k::INT AS k, g.gx AS x,
             sum(exp(-0.5 * ((g.gx - x.x) / g.h) * ((g.gx - x.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
      FROM g JOIN x ON g.channel = x.channel GROUP BY g.channel, g.k, g.gx, g.n, g.h)
"""


AMOUNT_DENSITY_SQL = f"WITH {_P}, {_kde_sql(200)} SELECT * FROM d"

AMOUNT_VIOLIN_BY_CHANNEL_SQL = f"""
WITH {_P}, {_kde_sql(100)},
q AS (SELECT channel, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM x GROUP BY channel)
SELECT d.channel, d.k, d.x, d.density / max(d.density) OVER (PARTITION BY d.channel) AS width, q.q1, q.median, q.q3
FROM d JOIN q ON d.channel = q.channel
"""

AMOUNT_ECDF_SQL = f"""
WITH {_P},
pts AS (SELECT (i * 100)::DOUBLE AS point FROM range(0, 201) r(i)),
n AS (SELECT channel, count(*) AS n FROM p GROUP BY channel)
SELECT n.channel, pts.point, n.n, count(p.txn_id) AS n_le, count(p.txn_id) / n.n AS share
FROM n CROSS JOIN pts LEFT JOIN p ON p.channel = n.channel AND p.amount <= pts.point
GROUP BY n.channel, pts.point, n.n
"""

AMOUNT_OUTLIER_ROWS_SQL = f"""
WITH {_P},
q AS (SELECT channel, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM p GROUP BY channel),
f AS (SELECT channel, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM q)
SELECT p.txn_id, p.channel, p.amount, f.lo_fence, f.hi_fence FROM p JOIN f ON p.channel = f.channel
WHERE p.amount < f.lo_fence OR p.amount > f.hi_fence
"""

GLOBAL_AMOUNT_RANK_SQL = f"""
WITH {_P}
SELECT txn_id, amount,
       rank() OVER (ORDER BY amount) + (count(*) OVER (PARTITION BY amount) - 1) / 2.0 AS rank,
       (rank() OVER (ORDER BY amount) + (count(*) OVER (PARTITION BY amount) - 1) / 2.0) / count(*) OVER () AS pct
FROM p
"""

RUNNING_TOTAL_ALL_PURCHASES_SQL = f"""
WITH {_P}
SELECT txn_id, txn_ts, row_number() OVER w - 1 AS position, amount,
       sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_spend
FROM p WINDOW w AS (ORDER BY txn_ts, txn_id)
"""

RUNNING_SPEND_PER_ACCOUNT_SQL = f"""
WITH {_P}
SELECT txn_id, account_id, txn_ts, amount, count(*) OVER w AS running_count,
       sum(amount) OVER w AS running_spend, max(amount) OVER w AS running_max
FROM p WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, txn_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_5_PURCHASE_MEAN_SQL = f"""
WITH {_P}
SELECT txn_id, account_id,
       CASE WHEN count(*) OVER w >= 5 THEN avg(amount) OVER w END AS mean_5,
       CASE WHEN count(*) OVER w >= 5 THEN max(amount) OVER w END AS max_5
FROM p WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, txn_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

ROLLING_7DAY_SPEND_SQL = f"""
WITH {_P}
SELECT txn_id, account_id, txn_ts, count(*) OVER w AS n_7d, sum(amount) OVER w AS spend_7d,
       sum(amount) OVER w / count(*) OVER w AS mean_7d
FROM p WINDOW w AS (PARTITION BY account_id ORDER BY epoch_us(txn_ts)
                    RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW)
"""

SHARE_OF_ACCOUNT_MONTH_SQL = f"""
WITH {_P}, m AS (SELECT *, CAST(date_trunc('month', txn_ts) AS DATE) AS month FROM p)
SELECT txn_id, account_id, month, amount, amount / sum(amount) OVER w AS share,
       CASE WHEN stddev_samp(amount) OVER w > 0
            THEN (amount - avg(amount) OVER w) / stddev_samp(amount) OVER w END AS z
FROM m WINDOW w AS (PARTITION BY account_id, month)
"""

LARGEST_PURCHASE_PER_ACCOUNT_SQL = f"""
WITH {_P}
SELECT account_id, txn_id, amount, txn_ts, merchant_id FROM p
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, txn_id) = 1
"""

BUSY_MERCHANT_PURCHASES_SQL = f"""
WITH {_P}, c AS (SELECT *, count(*) OVER (PARTITION BY merchant_id) AS merchant_txns FROM p WHERE merchant_id IS NOT NULL)
SELECT txn_id, merchant_id, account_id, amount, merchant_txns FROM c WHERE merchant_txns >= 100
"""

AMOUNT_STATS_BY_MCC_SQL = f"""
WITH {_T}, r AS (SELECT mcc, amount FROM t WHERE status = 'approved' AND mcc IS NOT NULL),
md AS (SELECT mcc, first(amount ORDER BY n DESC, amount) AS mode
       FROM (SELECT mcc, amount, count(*) AS n FROM r WHERE amount IS NOT NULL GROUP BY ALL) GROUP BY mcc)
SELECT r.mcc, count(*) AS size, count(amount) AS n, coalesce(sum(amount), 0) AS total, avg(amount) AS mean,
       min(amount) AS min, max(amount) AS max, stddev_samp(amount) AS std, var_samp(amount) AS var,
       quantile_cont(amount, 0.5) AS median, any_value(md.mode) AS mode
FROM r LEFT JOIN md ON r.mcc = md.mcc GROUP BY r.mcc
"""

MERCHANT_MCC_MISMATCH_SQL = f"""
WITH {_T}
SELECT t.merchant_id, m.mcc AS merchant_mcc, count(*) AS n_txns, count_if(t.mcc <> m.mcc) AS n_mismatch,
       count_if(t.mcc <> m.mcc) / count(*) AS mismatch_share
FROM t JOIN merchants m ON t.merchant_id = m.merchant_id
WHERE t.mcc IS NOT NULL AND m.mcc IS NOT NULL
GROUP BY t.merchant_id, m.mcc
"""

LATE_BOOKING_SHARE_BY_MONTH_SQL = f"""
WITH {_T}
SELECT CAST(date_trunc('month', txn_ts) AS DATE) AS month, lower(trim(channel)) AS channel, count(*) AS n_txns,
       count_if(epoch_us(posted_at) - epoch_us(txn_ts) > 72 * 3600e6) AS n_late,
       count_if(epoch_us(posted_at) - epoch_us(txn_ts) > 72 * 3600e6) / count(*) AS late_share
FROM t WHERE posted_at IS NOT NULL GROUP BY ALL
"""
