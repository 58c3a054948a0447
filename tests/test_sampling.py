"""Quota sampling and sample restriction: exact quotas, no repeats, the same
draw on every run, and a plan that trims strata before the shuffle."""

import pytest
from pyspark.sql import functions as F

from ludex.operators import splits
from ludex.plans import catalog as catalog_jobs
from ludex.plans import profiles
from ludex.sources.tables import load
from tests import helpers as H


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quota_sample_takes_min_of_quota_and_available(spark, scale):
    root = H.data_root(scale)
    sample = profiles.quota_sample_by_price(spark, root)
    rows = sample.collect()
    assert len({r.appid for r in rows}) == len(rows)

    images = load(spark, root, "image_vectors").select("appid")
    items = catalog_jobs.catalog(spark, root).join(images, "appid", "left_semi")
    avail = {r.stratum: r.n for r in items.select(profiles.price_stratum(F.col("price")).alias("stratum"))
             .where(F.col("stratum").isNotNull()).groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {}
    for r in rows:
        got[r.stratum] = got.get(r.stratum, 0) + 1
    for name, quota in profiles.PRICE_STRATA:
        assert got.get(name, 0) == min(quota, avail.get(name, 0)), name

    by_id = {r.appid: r.price for r in items.select("appid", "price").collect()}
    for r in rows:
        assert r.price == by_id[r.appid]
    again = sorted(tuple(r) for r in profiles.quota_sample_by_price(spark, root).collect())
    assert again == sorted(tuple(r) for r in rows)


def test_quota_sample_plans_a_group_limit(spark):
    plan = profiles.quota_sample_by_price(spark, H.data_root("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_restrict_to_filters_without_multiplying(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    sample = spark.createDataFrame([(2,), (2,), (3,), (9,)], "k int")
    assert sorted(tuple(r) for r in splits.restrict_to(df, sample, "k").collect()) == [(2, "b"), (3, "c")]
