import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from souk.functions import (
    email_is_valid,
    finite_number,
    normalize_gender,
    normalize_status,
    parse_active_flag,
    parse_iso_date,
    parse_order_date,
    price_band,
    py_strip,
    py_title,
)
from souk.functions.numbers import half_up_pct

TEXT = st.text(alphabet=st.sampled_from(list("aZé É'&-3 \t  xÇß.ôÔ_ \x1c")), max_size=12)


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    assert one_col(spark, values, py_strip) == [v.strip() for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT.filter(lambda s: "ß" not in s), min_size=1, max_size=20))
def test_title_matches_python(spark, values):
    assert one_col(spark, values, py_title) == [v.title() for v in values]


def test_title_cases(spark):
    got = one_col(spark, ["H&M MA", "o'neil", "3m abc", "épices bio", "", None], py_title)
    assert got == ["H&M Ma", "O'Neil", "3M Abc", "Épices Bio", "", None]


def test_order_dates(spark):
    values = ["2024-11-15", "15/11/2024", "Nov 15 2024", "nov 15 2024", "15-11-2024", "2024/11/15", "5/1/2024",
              "31/02/2024", "11/15/2024", "", " 2024-11-15", "2024-001-05", "12024-01-05", "n/a", None]
    got = one_col(spark, values, parse_order_date)
    d = dt.date(2024, 11, 15)
    assert got == [d, d, d, d, d, d, dt.date(2024, 1, 5), None, None, None, None, None, None, None, None]


def test_iso_dates(spark):
    got = one_col(spark, ["2024-01-05", "2024-1-5", "05/01/2024", ""], parse_iso_date)
    assert got == [dt.date(2024, 1, 5), None, None, None]


def test_finite_numbers(spark):
    values = ["0", "-3", "abc", "1,5", "NaN", "inf", "", "2.5", "1e2", " 7 ", "\t12.50 ", "1e400", ".5", "5.",
              "+4", "1_000", None]
    got = one_col(spark, values, finite_number)
    assert got == [0.0, -3.0, None, None, None, None, None, 2.5, 100.0, 7.0, 12.5, None, 0.5, 5.0, 4.0, None, None]


def test_status_codes(spark):
    values = [" OK ", "1", "KO", "livrée", "en cours", "", "RETOURNEE", "validated", "EN_COURS", None]
    got = one_col(spark, values, normalize_status)
    assert got == ["livree", "livree", "annulee", "inconnu", "inconnu", "inconnu", "retournee", "livree",
                   "en_cours", "inconnu"]


def test_gender_codes(spark):
    got = one_col(spark, ["H", "1", "0", "2", "Fe", "x", "", " female ", None], normalize_gender)
    assert got == ["M", "M", "F", "F", "F", "Inconnu", "Inconnu", "F", "Inconnu"]


def test_email_validation(spark):
    values = ["a+x@b-c.fr", "A@B.COM", "é@b.ma", " a@b.ma ", "a@b.co.ma", "a@b.c", "a@b", "é@b", "", None]
    got = one_col(spark, values, email_is_valid)
    assert got == [True, True, True, True, False, False, False, False, False, False]


def test_active_flag(spark):
    got = one_col(spark, ["true", "True", "false", "False", "FALSE", "oui", "1", None], parse_active_flag)
    assert got == [True, True, False, False, None, None, None, None]


def test_price_bands(spark):
    values = [0.0, 0.01, 99.99, 100.0, 499.99, 500.0, 999.0, 1000.0, 4999.99, 5000.0, -15.0, None]
    got = one_col(spark, values, price_band, "v double")
    assert got == ["Non renseigné", "< 100 MAD", "< 100 MAD", "100-500 MAD", "100-500 MAD", "500-1000 MAD",
                   "500-1000 MAD", "1000-5000 MAD", "1000-5000 MAD", "> 5000 MAD", None, None]


def test_half_up_percent(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (3, 0), (1, 200)], "r long, n long")
    got = [r[0] for r in df.select(half_up_pct(F.col("r"), F.col("n"))).collect()]
    assert [None if g is None else str(g) for g in got] == ["12.50", "33.33", "66.67", "0.00", None, "0.50"]
