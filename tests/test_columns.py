import datetime as dt

from pyspark.sql import functions as F

from tickerbook.functions import columns as C


def one(spark, value, fn, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(fn(F.col("v")).alias("r")).first()["r"]


def test_number_or_zero(spark):
    assert [one(spark, v, C.number_or_zero) for v in ["1,234", "--", "N/A", None, "", " 12.5 "]] == [
        1234,
        0,
        0,
        0,
        0,
        12.5,
    ]


def test_number_or_null_rejects_markers_and_non_finite(spark):
    assert [one(spark, v, C.number_or_null) for v in ["1.5", "--", "1,000", "NaN", "inf", None]] == [
        1.5,
        None,
        None,
        None,
        None,
        None,
    ]


def test_round_half_even_matches_numpy(spark):
    got = [one(spark, v, lambda c: C.round_half_even(c, 2), "v double") for v in [0.125, 1.015, 0.545]]
    assert got == [0.12, 1.01, 0.55]


def test_roc_dates(spark):
    assert one(spark, "1131104", C.roc_compact_date) == dt.date(2024, 11, 4)
    assert one(spark, "113年02月29日", C.roc_text_date) == dt.date(2024, 2, 29)
    assert one(spark, "112年02月29日", C.roc_text_date) is None
    assert one(spark, "abc", C.roc_compact_date) is None


def test_slash_date(spark):
    # Padding with ideographic space, one-digit months and impossible dates.
    values = [" 2024/07/01 ", "2024/7/1　", "2024/02/30", "2024-07-01", "-", None]
    got = [one(spark, v, C.slash_date) for v in values]
    assert got == [dt.date(2024, 7, 1), dt.date(2024, 7, 1), None, None, None, None]


def test_previous_quarter_and_filing_season(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 31),), (dt.date(2024, 4, 1),)], "d date"
    ).select(*C.previous_quarter("d"))
    assert [tuple(r) for r in df.collect()] == [(112, 4), (113, 1)]
    days = [dt.date(2024, 2, 1), dt.date(2024, 5, 15), dt.date(2024, 5, 16), dt.date(2024, 8, 15), dt.date(2024, 11, 15)]
    seasons = spark.createDataFrame([(d,) for d in days], "d date").select(C.filing_season("d")).collect()
    assert [r[0] for r in seasons] == [2, 1, 2, 3, 4]


def test_marker_strip_and_split(spark):
    assert one(spark, " － ", C.null_if_marker) is None
    assert one(spark, "　－　", C.null_if_marker) is None
    assert one(spark, " Japan ", C.null_if_marker) == " Japan "
    code, name = spark.createDataFrame([("1101　台泥",), ("1102 x",)], "v string").select(
        *C.split_code_name("v")
    ).collect()
    assert tuple(code) == ("1101", "台泥") and tuple(name) == (None, None)


def test_exclusion_is_numeric_and_keeps_nulls(spark):
    rows = spark.createDataFrame([("1409",), (" 1718 ",), ("01409",), ("abc",), (None,), ("1101",)], "v string")
    kept = rows.where(~C.is_excluded("v", [1409, 1718])).collect()
    assert sorted(str(r[0]) for r in kept) == ["1101", "None", "abc"]


def test_roc_year_and_year_start(spark):
    row = spark.createDataFrame([(dt.date(2024, 7, 19),)], "d date").select(C.roc_year("d"), C.year_start("d")).first()
    assert tuple(row) == (113, dt.date(2024, 1, 1))


def test_session_builder_settings():
    from tickerbook.session import RECOMMENDED_CONF, builder

    assert int(RECOMMENDED_CONF["spark.sql.execution.arrow.maxRecordsPerBatch"]) <= 1024
    assert builder("x", {"spark.sql.session.timeZone": "Asia/Taipei"}) is not None


def test_percent_finite_and_decimal_rounding(spark):
    df = spark.createDataFrame(
        [(1.0, 3.0), (5.0, 0.0), (None, 2.0), (float("nan"), 1.0), (float("inf"), 1.0)], "n double, d double"
    )
    got = [r[0] for r in df.select(C.safe_percent("n", "d", on_zero=0.0)).collect()]
    assert abs(got[0] - 100 / 3) < 1e-12 and got[1:] == [0.0, 0.0, 0.0, 0.0]
    # Decimal parsing rounds half away from zero, on both signs.
    assert [one(spark, v, lambda c: C.to_decimal(c, 10, 2)) for v in ["1.005", "-1.005", " 2.5 ", "abc"]] == [
        dt_decimal("1.01"), dt_decimal("-1.01"), dt_decimal("2.50"), None
    ]


def dt_decimal(text):
    """Decimal from its text form."""
    import decimal

    return decimal.Decimal(text)
