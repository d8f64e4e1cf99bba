"""Small operators on rows built here (values invented for the tests)."""

import collections
import datetime as dt
import random
import time
from decimal import Decimal
from pyspark.sql import functions as F

from sparkdw.functions import scalars as S
from sparkdw.operators import joins, measures, scd


def test_latest_per_key_and_current_version_join(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "z")],
                               "k int, seq int, v string")
    got = {r.k: r.v for r in measures.latest_per_key(df, ["k"], ["seq"]).collect()}
    assert got == {1: "c", 2: "z"}
    dim = spark.createDataFrame([(1, 10, False), (1, 11, True), (2, 20, True)],
                                "k int, sk int, IsCurrent boolean")
    fact = spark.createDataFrame([(1,), (2,), (3,)], "fk int")
    got = {r.fk: r._d_sk for r in joins.current_version_join(fact, dim, "fk", "k", ["sk"])
           .collect()}
    assert got == {1: 11, 2: 20, 3: None}


def test_point_in_time_join_is_half_open(spark):
    dim = spark.createDataFrame(
        [(1, 0, dt.date(2010, 1, 1), dt.date(2010, 3, 1)),
         (1, 1, dt.date(2010, 3, 1), dt.date(2010, 3, 1)),
         (1, 2, dt.date(2010, 3, 1), dt.date(9999, 12, 31))],
        "k int, sk int, EffectiveDate date, EndDate date")
    fact = spark.createDataFrame(
        [(1, dt.date(2009, 12, 31)), (1, dt.date(2010, 2, 28)), (1, dt.date(2010, 3, 1))],
        "k int, d date")
    got = sorted((r.d.isoformat(), r._d_sk) for r in
                 joins.point_in_time_join(fact, dim, "k", "k", "d", ["sk"]).collect())
    assert got == [("2009-12-31", None), ("2010-02-28", 0), ("2010-03-01", 2)]


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("20120230", "20120104-185103", "true", "2014-05-15 10:11:12")],
                               "d string, t string, f string, ts string")
    r = df.select(S.parse_compact_date(F.col("d")).alias("d"),
                  S.parse_compact_timestamp(F.col("t")).alias("t"),
                  S.parse_flag(F.col("f")).alias("f"),
                  *S.split_timestamp(F.col("ts").cast("timestamp_ntz")),
                  S.previous_quarters(F.to_date(F.lit("2015-05-15"))).alias("q")).first()
    assert r.d is None and r.t == dt.datetime(2012, 1, 4, 18, 51, 3) and r.f is True
    assert r[3] == dt.date(2014, 5, 15) and r[4] == "10:11:12"
    assert [(x.year, x.quarter) for x in r.q] == [(2015, 1), (2014, 4), (2014, 3), (2014, 2)]


def test_surrogate_keys_are_dense_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    keyed = scd.assign_surrogate_keys(df, ["k"], "sk", start=100, partitions=7)
    rows = sorted((r.k, r.sk) for r in keyed.collect())
    assert [sk for _, sk in rows] == list(range(100, 5100))


def test_rolling_extremes_with_gaps_repeats_and_nulls(spark):
    rng = random.Random(5)
    first = dt.date(2015, 1, 1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, *(first + dt.timedelta(days=rng.randint(0, 60)) for _ in range(20))]),
             rng.choice([None, *map(Decimal, range(5, 12))]), rng.choice([None, *map(Decimal, range(1, 25))])) for _ in range(300)]
    df = spark.createDataFrame(rows, "key string, day date, high decimal(8,2), low decimal(8,2)")
    got = measures.rolling_extremes(df, "key", "day", "high", "low", days=10)
    assert got.columns == ["key", "day", "high", "low", "high_52", "high_52_date", "low_52", "low_52_date"]
    want = []
    for key, day, high, low in rows:
        frame = [r for r in rows if r[0] == key and (r[1] is None if day is None else r[1] and 0 <= (day - r[1]).days < 10)]
        top = max(frame, key=lambda r: (r[2] is not None, r[2] or 0, -(r[1] or first).toordinal()))
        bottom = min(frame, key=lambda r: (r[3] is not None, r[3] or 0, (r[1] or first).toordinal()))
        want.append((key, day, high, low, top[2], top[1], bottom[3], bottom[1]))
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(want)


def test_rolling_extremes_of_keys_that_span_batches(spark):
    rows = [(key, dt.date(2015, 1, 1) + dt.timedelta(days=i), (i * 7) % 11) for key, n in ((None, 9), ("a", 3), ("b", 1), ("c", 20)) for i in range(n)]
    df = spark.createDataFrame(rows, "key string, day date, price int")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4")
    try:
        got = measures.rolling_extremes(df.coalesce(1), "key", "day", "price", "price", days=6).collect()
    finally:
        spark.conf.set(setting, before)
    frame = lambda key, day: [p for k, d, p in rows if k == key and 0 <= (day - d).days < 6]
    assert collections.Counter((r.key, r.day, r.high_52, r.low_52) for r in got) == collections.Counter(
        (key, day, max(frame(key, day)), min(frame(key, day))) for key, day, _ in rows)


def test_rolling_extremes_cost_little_over_long_frames(spark):
    n = 60_000
    df = spark.range(n).selectExpr("'a' AS key", "date_add(date'1900-01-01', int(id)) AS day", "id % 1000 AS high", "-(id % 1000) AS low")
    started = time.monotonic()
    got = measures.rolling_extremes(df, "key", "day", "high", "low", days=n).agg(F.min("high_52"), F.max("high_52"), F.min("low_52")).first()
    assert tuple(got) == (0, 999, -999)
    assert time.monotonic() - started < 20
