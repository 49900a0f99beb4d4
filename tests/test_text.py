"""Title normalizing and splitting."""

from __future__ import annotations

from pyspark.sql import functions as F

from tonearm.functions.text import normalize_title, title_tokens, title_words


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr("t").alias("x")).first().x


def test_deletes_punctuation_and_digits(spark):
    assert _one(spark, normalize_title, "Don't Rock-n-Roll 99") == "DONT ROCKNROLL "


def test_sharp_s_upper_cases_to_double_s(spark):
    assert _one(spark, normalize_title, "Straße") == "STRASSE"


def test_tab_stays_inside_a_token(spark):
    assert _one(spark, title_tokens, "a\tb  c") == ["A\tB", "C"]


def test_letters_beyond_the_bmp_are_deleted(spark):
    # U+1D400 is a letter outside the Basic Multilingual Plane.
    assert _one(spark, normalize_title, "x\U0001D400y") == "XY"


def test_accented_letters_survive(spark):
    assert _one(spark, normalize_title, "Café Ñandú") == "CAFÉ ÑANDÚ"


def test_stop_words_are_dropped_after_upper_casing(spark):
    assert _one(spark, title_words, "The night and ME my") == ["NIGHT", "ME", "MY"]


def test_null_title_gives_no_words(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(F.explode(title_words("t"))).count() == 0
