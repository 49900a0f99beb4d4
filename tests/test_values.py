"""Validation of measure texts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tonearm.functions.values import known_year, measure, present, year_value

VALID = {
    "1.5": 1.5, " 7 ": 7.0, "-0.0": 0.0, "0.7": 0.7, ".5": 0.5, "2.": 2.0,
    "1e3": 1000.0, "+3": 3.0,
}
MISSING = ["", "NA", "n/a", "nan", "NaN", "inf", "-Infinity", "Infinity", "1e50",
           "1.5f", "0x1p3", "1_0", "\t1", None]


@pytest.mark.parametrize("text,expected", sorted(VALID.items()))
def test_valid_measures(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(measure("v").alias("x")).first().x
    assert math.isclose(got, expected, rel_tol=1e-6)
    assert math.copysign(1.0, got) == 1.0 or expected != 0.0


@pytest.mark.parametrize("text", MISSING)
def test_missing_measures(spark, text):
    got = spark.createDataFrame([(text,)], "v string").select(measure("v").alias("x")).first().x
    assert got is None


def test_present_does_not_trim(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("A",)], "v string")
    assert [r.p for r in df.select(present("v").alias("p")).collect()] == [False, True, False, True]


def test_years(spark):
    df = spark.createDataFrame([("1999",), ("0",), ("",), ("19x9",), (None,)], "y string")
    rows = df.select(year_value("y").alias("a"), known_year("y").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(1999, 1999), (0, None), (None, None),
                                          (None, None), (None, None)]


def test_a_trailing_line_break_makes_a_number_invalid(spark):
    row = spark.createDataFrame([("2001\n", "1.5\n", " 1.5 ")], "y string, m string, s string").select(
        year_value("y").alias("y"), measure("m").alias("m"), measure(F.col("m")).alias("c"),
        measure("s").alias("s")).first()
    assert tuple(row) == (None, None, None, 1.5)
