"""Column expressions on small hand-made rows, including malformed ones."""

import hashlib

import pytest
from pyspark.sql import functions as F

from contrail.functions import calendar, clock
from contrail.functions.cyclical import DAY_PERIOD, MINUTE_PERIOD, cyclical_pair
from contrail.functions.hashing import keyed_bucket, keyed_sample
from contrail.functions.numbers import is_bad_double, is_bad_int, parse_double, parse_int


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


CLOCKS = [
    ("0", "0000", 0, 1.0, 0.0),
    ("", "0000", 0, 1.0, 0.0),
    ("5", "0005", 5, 0.999762, 0.02183),
    ("600", "0600", 360, -0.001092, 0.999999),
    ("930", "0930", 570, -0.794405, 0.607389),
    ("1200", "1200", 720, -0.999998, -0.002183),
    ("12005", "1200", 720, -0.999998, -0.002183),
    ("1800", "1800", 1080, 0.003275, -0.999995),
    ("2359", "2359", 1439, 1.0, 0.0),
]


def test_clock_minutes_and_encoding(spark, ansi):
    df = spark.createDataFrame([(c,) for c, *_ in CLOCKS], "t string")
    x, y = cyclical_pair(clock.clock_minute("t"), MINUTE_PERIOD)
    got = {r.t: (r.p, r.m, r.x, r.y) for r in df.select("t", clock.pad_clock("t").alias("p"),
                                                             clock.clock_minute("t").alias("m"), x.alias("x"), y.alias("y")).collect()}
    for text, padded, minute, ex, ey in CLOCKS:
        assert got[text] == (padded, minute, ex, ey)


def test_invalid_clocks_give_null(spark, ansi):
    bad = ["2400", "960", "NA", "+930", "1565", None, "12a5", " 930"]
    df = spark.createDataFrame([(b,) for b in bad], "t string")
    assert [r.m for r in df.select(clock.clock_minute("t").alias("m")).collect()] == [None] * len(bad)


DATES = [
    ("1", "1", 0, 1.0, 0.0),
    ("1", "2", 1, 0.999851, 0.01726),
    ("2", "28", 58, 0.53932, 0.842101),
    ("2", "29", 58, 0.53932, 0.842101),
    ("02", "29", 58, 0.53932, 0.842101),
    ("3", "1", 59, 0.524705, 0.851284),
    ("03", "01", 59, 0.524705, 0.851284),
    ("7", "2", 182, -1.0, 0.0),
    ("12", "31", 364, 1.0, 0.0),
]


def test_calendar_day_of_year_and_encoding(spark, ansi):
    df = spark.createDataFrame([(m, d) for m, d, *_ in DATES], "m string, d string")
    doy = calendar.day_of_year(calendar.date_from_parts("m", "d"))
    x, y = cyclical_pair(doy, DAY_PERIOD)
    rows = df.select("m", "d", doy.alias("doy"), x.alias("x"), y.alias("y")).collect()
    got = {(r.m, r.d): (r.doy, r.x, r.y) for r in rows}
    for m, d, e_doy, ex, ey in DATES:
        assert got[(m, d)] == (e_doy, ex, ey)


def test_impossible_dates_give_null_without_error(spark, ansi):
    bad = [("2", "30"), ("4", "31"), ("6", "31"), ("13", "1"), ("4", "NA"), ("NA", "3"), (None, "1"), ("0", "5"), ("1", "0"), ("+1", "5")]
    df = spark.createDataFrame(bad, "m string, d string")
    assert [r.v for r in df.select(calendar.date_from_parts("m", "d").alias("v")).collect()] == [None] * len(bad)


def test_leap_day_fold_keeps_text_type(spark, ansi):
    df = spark.createDataFrame([("2", "29"), ("02", "29"), ("NA", "29"), ("2", "NA"), ("3", "29"), (None, None)], "m string, d string")
    assert [r.v for r in df.select(calendar.fold_leap_day("m", "d").alias("v")).collect()] == ["28", "28", "29", "NA", "29", None]


def test_strict_number_parsing(spark):
    texts = ["5", "+5", "-7", "1.5", "NA", " 5", "99999999999", "1e3", "NaN", ".5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_int(F.col("t")).alias("i"), parse_double(F.col("t")).alias("d"),
                     is_bad_int(F.col("t")).alias("bi"), is_bad_double(F.col("t")).alias("bd")).collect()
    assert [r.i for r in rows] == [5, 5, -7, None, None, None, None, None, None, None, None, None]
    doubles = [r.d for r in rows]
    assert doubles[:4] == [5.0, 5.0, -7.0, 1.5] and doubles[7] == 1000.0 and doubles[9] == 0.5
    assert doubles[8] != doubles[8]
    assert [r.bi for r in rows] == [False, False, False, True, False, True, True, True, True, True, False, None]


def test_keyed_bucket_matches_md5_rule(spark):
    keys = [0, 1, 7, 12345, 9876543210]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r.b for r in df.select(keyed_bucket("k").alias("b")).collect()]
    want = [int(hashlib.md5(f"1:{k}".encode()).hexdigest()[:8], 16) % 10000 for k in keys]
    assert got == want


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r.k: r.s for r in df.repartition(3).select("k", keyed_sample("k").alias("s")).collect()}
    b = {r.k: r.s for r in df.repartition(11).select("k", keyed_sample("k").alias("s")).collect()}
    assert a == b
    shares = {s: sum(1 for v in a.values() if v == s) / len(a) for s in ("Training", "Test", "Validation")}
    assert abs(shares["Training"] - 0.6) < 0.03 and abs(shares["Test"] - 0.2) < 0.03
