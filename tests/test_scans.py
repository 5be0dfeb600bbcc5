"""Scans in slices equal plain windows over whole keys, with a hot key, NULLs and ties."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import diff
from timeweave.operators.scans import SLICE, fill_forward, greatest, in_slices, next_greater, number, scan
from timeweave.operators.versions import forward_fill

SCHEMA = "k bigint, s timestamp_ntz, seq bigint, a string, b bigint"


def rows(seed=7, n=3000):
    rnd = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    out = []
    for seq in range(n):
        # key 1 holds about half of the rows and spans many months
        k = 1 if rnd.random() < 0.5 else rnd.randint(2, 40)
        s = base + dt.timedelta(days=rnd.randint(0, 900), hours=rnd.choice([0, 0, 6]))
        a = rnd.choice([None, None, "x", "y", "z"])
        b = rnd.choice([None, None, None, rnd.randint(0, 9)])
        out.append((k, s, seq, a, b))
        if rnd.random() < 0.05:  # a repeated start with another version
            out.append((k, s, seq + n, None, rnd.choice([None, 5])))
    return out


@pytest.fixture
def many_slices(spark):
    """Small tables are cut into as many slices as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hot_key_is_cut_into_even_slices(spark, many_slices):
    # Half of the rows have one key and all of them lie in one hour.
    df = spark.range(8000).selectExpr("IF(id % 2 = 0, 0, id) AS k", "timestampadd(MILLISECOND, id, timestamp_ntz'2024-01-01') AS s")
    found = in_slices(df, ["k"], ["s"]).where("k = 0").groupBy(SLICE).count().collect()
    assert len(found) >= 4 and max(r["count"] for r in found) < 1600


def test_fill_forward_equals_window(spark, many_slices):
    df = spark.createDataFrame(rows(), SCHEMA)
    plain = forward_fill(df, ["k"], [F.col("s"), F.col("seq")], ["a", "b"])
    assert sorted(plain.collect(), key=repr) == sorted(fill_forward(df, ["k"], ["s", "seq"], ["a", "b"]).collect(), key=repr)


def test_next_greater_equals_brute_force(spark, many_slices):
    data = rows(seed=11)
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.k, r.seq): r.nxt for r in next_greater(df, ["k"], "s", "nxt").collect()}
    starts = {}
    for k, s, *_ in data:
        starts.setdefault(k, set()).add(s)
    for k, s, seq, *_ in data:
        later = [t for t in starts[k] if t > s]
        assert got[(k, seq)] == (min(later) if later else None)
    assert len(got) == len(data)


def test_numbers_and_maxima_equal_brute_force(spark, many_slices):
    data = rows(seed=5) + [(None, dt.datetime(2021, 1, i + 1), 9000 + i, None, i % 3) for i in range(9)]
    numbered = number(spark.createDataFrame(data, SCHEMA), ["k"], "seq", "at", "n")
    got = {r.seq: (r.at, r.n, r.top) for r in scan(numbered, ["k"], ["seq"], before={"top": greatest(F.col("b"))}).collect()}
    for key in {r[0] for r in data}:
        of_key = sorted((r for r in data if r[0] == key), key=lambda r: r[2])
        for i, r in enumerate(of_key):
            assert got[r[2]] == (i, len(of_key), max((x[4] for x in of_key[:i] if x[4] is not None), default=None))
