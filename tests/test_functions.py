from datetime import datetime

from pyspark.sql import functions as F

from syncwright.functions import (completed_years, contains_all, date_from_name, hour_boundaries,
                                  sanitize, type_label, within_lookback)


def test_sanitize_replaces_each_breaking_character(spark):
    df = spark.createDataFrame([("a\r\nb\tc’d",), (None,), ("émoji 🙂  two  spaces",)], "t string")
    out = [r[0] for r in df.select(sanitize("t")).collect()]
    assert out == ["a;;b;c;d", None, "émoji 🙂  two  spaces"]


def test_sanitize_is_idempotent_and_keeps_length(spark):
    df = spark.createDataFrame([("x\ny\r\n’z\t",)], "t string")
    once = df.select(sanitize("t").alias("t"))
    twice = once.select(sanitize("t").alias("t"))
    assert once.collect() == twice.collect()
    assert once.select(F.length("t")).first()[0] == df.select(F.length("t")).first()[0]


def test_hour_boundaries_counts_clock_hours(spark):
    df = spark.createDataFrame([(datetime(2021, 1, 1, 10, 59), datetime(2021, 1, 1, 11, 0)),
                                (datetime(2021, 1, 1, 10, 1), datetime(2021, 1, 1, 10, 59)),
                                (datetime(2021, 1, 1, 12, 0), datetime(2021, 1, 1, 11, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(hour_boundaries("a", "b")).collect()] == [1, 0, -1]


def test_lookback_boundary(spark):
    w = datetime(2021, 12, 31, 12, 30)
    df = spark.createDataFrame([(datetime(2021, 12, 31, 0, 59, 59),), (datetime(2021, 12, 31, 1, 0),),
                                (datetime(2021, 12, 31, 13, 0),)], "t timestamp_ntz")
    kept = [r[0] for r in df.filter(within_lookback("t", w, 12)).collect()]
    assert kept == [datetime(2021, 12, 31, 1, 0), datetime(2021, 12, 31, 13, 0)]


def test_keywords_any_order_ignoring_case(spark):
    df = spark.createDataFrame([("COVID vaccine",), ("vac then cov",), ("covid",), (None,)], "t string")
    assert [r[0] for r in df.filter(contains_all("t", ["cov", "vac"])).collect()] == ["COVID vaccine", "vac then cov"]


def test_completed_years(spark):
    df = spark.createDataFrame([("2000-03-15", "2020-03-14"), ("2000-03-15", "2020-03-15"), ("2000-02-29", "2021-02-28")],
                               "b string, d string").select(F.to_date("b").alias("b"), F.to_date("d").alias("d"))
    assert [r[0] for r in df.select(completed_years("b", "d")).collect()] == [19, 20, 20]


def test_date_from_name_skips_bad_names(spark):
    df = spark.createDataFrame([("surveillance_report_31122021.csv",), ("surveillance_report_99999999.csv",)], "n string")
    out = [r[0] for r in df.select(date_from_name("n")).collect()]
    assert str(out[0]) == "2021-12-31" and out[1] is None


def test_type_label(spark):
    df = spark.createDataFrame([("nvarchar", 255, None, None), ("nvarchar", -1, None, None), ("decimal", None, 10, 0),
                                ("int", None, 10, 0)], "t string, l int, p int, s int")
    assert [r[0] for r in df.select(type_label("t", "l", "p", "s")).collect()] == [
        "NVARCHAR(255)", "NVARCHAR(MAX)", "DECIMAL(10,0)", "INT"]


def test_clock_functions_ignore_the_session_time_zone(spark):
    from syncwright.functions import hour_floor, wall_clock
    previous = spark.conf.get("spark.sql.session.timeZone")
    # A zone with a half-hour offset and a daylight-saving gap on this date.
    spark.conf.set("spark.sql.session.timeZone", "Australia/Adelaide")
    try:
        df = spark.createDataFrame([(datetime(2021, 10, 3, 2, 45),)], "t timestamp_ntz")
        row = df.select(hour_floor("t").alias("h"), (F.col("t") >= wall_clock(datetime(2021, 10, 3, 2, 45))).alias("ge"),
                        hour_boundaries(wall_clock(datetime(2021, 10, 3, 1, 59)), "t").alias("g")).first()
        assert row["h"] == datetime(2021, 10, 3, 2, 0) and row["ge"] is True and row["g"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_elapsed_and_fractions(spark):
    from syncwright.functions import elapsed
    df = spark.createDataFrame([(datetime(2021, 12, 31, 18, 0, 0, 500000), datetime(2022, 1, 1, 0, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(elapsed("a", "b", "hours").alias("h"), elapsed("a", "b", "minutes", 1).alias("m")).first()
    assert abs(row["h"] - (6 - 0.5 / 3600)) < 1e-12 and row["m"] == 360.0


def test_format_time_patterns(spark):
    from syncwright.functions import format_time
    df = spark.createDataFrame([(datetime(2021, 12, 31, 7, 5, 9),)], "t timestamp_ntz")
    row = df.select(format_time("t", "ddMMyyyy"), format_time("t", "MM/dd/yyyy"), format_time("t", "yyyy-MM-dd HH:mm:ss")).first()
    assert tuple(row) == ("31122021", "12/31/2021", "2021-12-31 07:05:09")
