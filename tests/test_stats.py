"""Statistics, splits, transforms and neighbours against brute-force versions
on small inputs built here (all values are made up for the test)."""

import math

import numpy as np
import pandas as pd
import pytest

from ludex.functions.distributions import t_two_sided_p
from ludex.operators import  splits


def test_t_p_value():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.07338803, abs=1e-6)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_stratified_split_and_folds(spark):
    # One stratum holds most rows; two are tiny and one has a single row.
    rows = [(f"id{i}", "big") for i in range(157)] + [(f"s{i}", "small") for i in range(7)] + [("one", "solo")]
    df = spark.createDataFrame(rows, "appid string, band string").repartition(5)
    out = splits.stratified_split(df, "band").collect()
    again = {r["appid"]: r["split"] for r in splits.stratified_split(df.repartition(3), "band").collect()}
    assert {r["appid"]: r["split"] for r in out} == again
    for band, n in (("big", 157), ("small", 7), ("solo", 1)):
        tests = sum(1 for r in out if r["band"] == band and r["split"] == "test")
        assert tests == math.floor(0.2 * n + 0.5)
    folds = splits.stratified_folds(df, "band").groupBy("band", "fold").count().collect()
    for band in ("big", "small"):
        sizes = [r["count"] for r in folds if r["band"] == band]
        assert max(sizes) - min(sizes) <= 1


def test_rank_is_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"a{i}", "x" if i % 3 else "y") for i in range(200)], "appid string, s string")
    a = {r["appid"]: r["_rank"] for r in splits.rank_within(df.repartition(7), "s", "appid").collect()}
    b = {r["appid"]: r["_rank"] for r in splits.rank_within(df.repartition(2), "s", "appid").collect()}
    assert a == b
    for s in ("x", "y"):
        ranks = sorted(v for k, v in a.items() if (int(k[1:]) % 3 != 0) == (s == "x"))
        assert ranks == list(range(len(ranks)))
