"""Column expressions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from podlake.functions import parsing
from podlake.plans.kpi import decimal_mean
from podlake.functions import (
    EMPTY_KEY, half_up_minutes, parse_date, parse_money, parse_timestamp, parse_whole_number,
    seconds_between, surrogate_key, title_case,
)


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_surrogate_key_hashes_exact_text(spark):
    got = _one(spark, ["u1", None, " u1"], lambda c: surrogate_key(c))
    assert got[0] == "e4774cdda0793f86414e8b9140bb6db4"
    assert got[1] == EMPTY_KEY
    assert got[2] != got[0]


def test_timestamps_accept_iso_forms_and_reject_junk(spark):
    values = ["2024-01-01T23:30:00-05:00", "2024-01-01 10:00:00.081", " 2024-01-01 ", "2024-02-30",
              "31/12/2024 10:00", "1700000000", "2025/07/04", "TBD", "2024-01-01T25:00:00",
              "2020-12-29T01:43:41Z", None, "\t2024-01-01"]
    got = _one(spark, values, parse_timestamp)
    assert got[0] == dt.datetime(2024, 1, 1, 23, 30)
    assert got[1] == dt.datetime(2024, 1, 1, 10, 0, 0, 81000)
    assert got[2] == dt.datetime(2024, 1, 1)
    assert got[3:9] == [None] * 6
    assert got[9] == dt.datetime(2020, 12, 29, 1, 43, 41)
    assert got[10] is None and got[11] is None


def test_dates_come_from_the_parsed_timestamp(spark):
    got = _one(spark, ["2025-01-01T00:00:00", "2024-01-01 25:00:00", "2026-08-02"], parse_date)
    assert got == [dt.date(2025, 1, 1), None, dt.date(2026, 8, 2)]


def test_whole_numbers_round_half_away_from_zero(spark):
    got = _one(spark, ["12.5", "-12.5", " 90", "1e3", "n/a", "-", "", "3.0", "+7", "two"],
               parse_whole_number)
    assert got == [13, -13, 90, None, None, None, None, 3, 7, None]


def test_money_rounds_to_cents_and_rejects_overflow(spark):
    got = _one(spark, ["1.005", "100000000", "1,000", "$24.00", "-4.50", "99999999.99", "abc"],
               parse_money)
    assert got == [Decimal("1.01"), None, None, None, Decimal("-4.50"), Decimal("99999999.99"), None]


def test_title_case_breaks_on_space_and_punctuation_but_not_apostrophe(spark):
    # Made-up names for the test.
    values = ["mary-jane o'NEIL j.r.", "ÉMILE zola", "  ", None, "\tann", "ANNA  lee"]
    got = _one(spark, values, title_case)
    assert got[0] == "Mary-Jane O'neil J.R."
    assert got[1] == "Émile Zola"
    assert got[2] is None and got[3] is None
    assert got[4] == "\tAnn"
    assert got[5] == "Anna  Lee"


def test_title_case_is_idempotent(spark):
    values = ["mary-jane o'NEIL j.r.", "x.y.z", "a_b(c)d"]
    once = _one(spark, values, title_case)
    twice = _one(spark, once, title_case)
    assert once == twice


def test_seconds_truncate_to_whole_seconds_first(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00.9", "2024-01-01 00:00:01.1"),
                                ("2024-01-01 00:01:00", "2024-01-01 00:00:00")], "a string, b string")
    got = [r[0] for r in df.select(seconds_between(parse_timestamp("a"), parse_timestamp("b"))).collect()]
    assert got == [1, -60]


def test_minutes_round_half_up(spark):
    got = _one(spark, [13, 599, -13, None], half_up_minutes, "bigint")
    assert got == [Decimal("0.22"), Decimal("9.98"), Decimal("-0.22"), None]


def test_seed_loads_with_declared_types(spark, scratch):
    import os

    from podlake.sources.calendar import date_spine, load_seed

    path = os.path.join(scratch, "calendar.csv")
    date_spine(spark).limit(3).coalesce(1).write.option("header", True).csv(path)
    seed = load_seed(spark, path, {"date_key": "int", "date_value": "date", "is_weekend": "boolean"})
    types = dict(seed.dtypes)
    assert (types["date_key"], types["date_value"], types["is_weekend"]) == ("int", "date", "boolean")
    assert seed.count() == 3


def test_calendar_has_4018_days_with_iso_weeks(spark):
    from podlake.sources.calendar import date_spine

    cal = date_spine(spark)
    assert cal.count() == 4018
    first = cal.orderBy("date_key").first()
    assert (first.date_key, first.day_of_week, first.week_num, first.month_name, first.year_month) == \
        (20200101, 3, 1, "January", "2020-01")


def test_line_breaks_are_not_part_of_numbers_or_dates(spark):
    row = spark.createDataFrame([("12\n", "2024-01-01\n", "ßeta")], "n string, d string, t string").select(
        parsing.parse_whole_number("n"), parsing.parse_date("d"), parsing.title_case("t")).first()
    assert tuple(row) == (None, None, "ßeta")


def test_means_round_once(spark):
    rows = spark.range(40000).selectExpr("cast(if(id = 0, 1.24, 1.25) as decimal(10,2)) v")
    assert str(rows.agg(decimal_mean(F.col("v"), 1, "decimal(24,1)")).first()[0]) == "1.2"
    signed = spark.createDataFrame([(-1.25,)], "v double").select(F.col("v").cast("decimal(10,2)").alias("v"))
    assert str(signed.agg(decimal_mean(F.col("v"), 1, "decimal(24,1)")).first()[0]) == "-1.3"
