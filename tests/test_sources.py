"""Readers and writers: exact round trips through CSV, JSON lines and Parquet."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablelens.sources import files

SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("amount", DoubleType()),
    StructField("note", StringType()),
    StructField("ts", TimestampNTZType()),
])

# Made-up rows: quotes, separators and Cyrillic inside text, a missing value, microseconds.
ROWS = [
    (1, 1234.5, 'Оплата "Абонемент"; месяц', dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (2, None, "a,b", dt.datetime(2024, 2, 29, 23, 59, 59)),
    (3, -0.25, None, None),
]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_write_and_read_back(spark, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch(), fmt)
    files.write_table(df, path, fmt, partition_by=["id"] if fmt == "parquet" else ())
    if fmt == "parquet":
        back = files.read_parquet(spark, path).select("id", "amount", "note", "ts")
    elif fmt == "csv":
        back = files.read_csv(spark, path, SCHEMA, sep=",")
    else:
        back = files.read_json(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(AnalysisException):
        files.write_table(df, path, fmt)


def test_read_csv_decimal_comma_and_na(spark):
    path = os.path.join(scratch(), "in.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up statement-style export with a decimal comma and a thousands space.
        f.write("id;amount;note;ts\n1;101 347,35;x;2024-01-01T00:00:00\n2;n/a;\"y;z\";\n")
    df = files.read_csv(spark, path, SCHEMA, sep=";", decimal=",", na_values=["n/a"])
    got = {r["id"]: r for r in df.collect()}
    assert got[1]["amount"] == pytest.approx(101347.35)
    assert got[2]["amount"] is None and got[2]["note"] == "y;z"


def test_read_parquet_nan_to_null(spark):
    path = os.path.join(scratch(), "nan")
    spark.createDataFrame([(float("nan"),), (1.0,)], "v double").write.parquet(path)
    got = files.read_parquet(spark, path, nan_to_null_cols=True).where(F.col("v").isNull()).count()
    assert got == 1


def test_statement_fields_keep_quoted_separators_at_any_length(spark):
    from tablelens.sources.statements import STATEMENT_LINE_SCHEMA, parse_statement_lines

    start = "01.02.2024 10:00;12345678901234567;-5,00;rub;"
    texts = {2: '"' + "x; " * 7_000 + '"', 3: 'Оплата "x; y"', 4: '"a ""b"" c"', 5: '"never closed', 6: '"' + '""' * 5_000 + '"'}
    lines = [("f", 1, "header"), *[("f", k, f"{start}{t};") for k, t in texts.items()]]
    ops, bad = parse_statement_lines(spark.createDataFrame(lines, STATEMENT_LINE_SCHEMA))
    found = {r["line_no"]: r["description"] for r in ops.collect()}
    assert found == {2: "x; " * 7_000, 3: 'Оплата "x; y"', 4: 'a "b" c', 6: '"' * 5_000}
    assert [r["line_no"] for r in bad.collect()] == [5]


def test_csv_round_trip_keeps_spaces_and_empty_texts(spark, tmp_path):
    rows = [(1, "  both  "), (2, ""), (3, None), (4, 'a "quoted", part'), (5, " "), (6, "back\\slash")]
    df = spark.createDataFrame(rows, "id int, t string")
    path = files.write_table(df, str(tmp_path / "out"), fmt="csv")
    assert sorted(tuple(r) for r in files.read_csv(spark, path, df.schema).collect()) == rows


def test_a_line_break_at_the_end_makes_a_value_invalid(spark):
    from tablelens.functions.columns import parse_decimal_text
    from tablelens.sources.app_events import parse_event_time

    df = spark.createDataFrame([("100", "1704067200000"), ("100\n", "1704067200000\n")], "income string, ts string")
    found = df.select(parse_decimal_text("income"), parse_event_time(df["ts"])).collect()
    assert None not in tuple(found[0]) and tuple(found[1]) == (None, None)
