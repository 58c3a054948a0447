"""Jobs that keep state between runs, and the density curve, on small inputs."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.functions.distributions import t_two_sided_p
from ludex.plans import catalog, features, profiles
from ludex.streaming.reviews import update_totals
from tests import helpers as H


def land_details(spark, folder, rows):
    """Responses made up for the test: (fetch id, item, day, price in cents)."""
    def payload(item, cents):
        return json.dumps({item: {"success": True, "data": {"name": item, "price_overview": {"initial": cents},
                                                            "release_date": {"coming_soon": False, "date": "5 Dec, 2019"}}}})
    rows = [(i, item, f"2025-01-{day:02d} 00:00:00", payload(item, cents)) for i, item, day, cents in rows]
    df = spark.createDataFrame(rows, "fetch_id long, appid string, fetched_at string, payload string")
    df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")).write.parquet(f"{folder}/app_details.parquet")


def test_second_ingest_merges_into_the_stored_catalogue(spark, tmp_path):
    land_details(spark, tmp_path / "a", [(1, "x", 5, 500), (2, "y", 5, 700)])
    land_details(spark, tmp_path / "b", [(3, "x", 9, 400), (4, "y", 1, 100), (5, "z", 2, 900)])
    for part in "ab":
        got = catalog.ingest_app_details(spark, str(tmp_path / part), catalog_path=str(tmp_path / "catalogue"))
    assert {r.appid: r.price for r in got.collect()} == {"x": 4.0, "y": 7.0, "z": 9.0}


def test_late_page_moves_a_review_to_its_first_item(spark, tmp_path):
    # Pages made up for the test: review r1 stands on items a and b.
    def land(name, item, page, ids):
        rows = [(item, page, [(i, i != "r2") for i in ids])]
        schema = "appid string, page int, reviews array<struct<recommendationid: string, voted_up: boolean>>"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "pages"))

    def totals():
        return {r.appid: (r.reviews, r.positive) for r in update_totals(spark, str(tmp_path / "pages"), str(tmp_path / "state")).collect()}
    land("late", "b", 1, ["r1", "r2", None])
    assert totals() == {"b": (2, 1)}
    land("early", "a", 1, ["r1"])
    assert totals() == {"a": (1, 1), "b": (1, 0)} == totals()


def test_density_curves_hold_all_items(spark):
    curves = profiles.distribution_curves(spark, H.data_root("sf0.01")).where("curve = 'density'").toPandas()
    for _, c in curves.groupby("column"):
        assert abs(np.trapezoid(c.y, c.x) - 1) < 0.03


def test_popularity_model_table_has_no_missing_numbers(spark):
    root = H.data_root("sf0.01")
    got = features.popularity_model_table(spark, root).toPandas()
    known = set(catalog.mutual_fill_history(spark, root).toPandas().appid)
    table = features.assemble_feature_tables(spark, root).where("table_name = 'popularity'").toPandas()
    assert sorted(got.appid) == sorted(a for a in table.appid if a in known) and len(got)
    assert not got.drop(columns="v_clip").isna().any().any() and got["flags"].map(len).nunique() == 1


@pytest.mark.parametrize("t, dof, p", [(0.0, 5, 1.0), (1.0, 1, 0.5), (-2.0, 2, 0.18350341907227397), (1.959963984540054, 1e7, 0.05)])
def test_tails_of_students_t(t, dof, p):
    assert t_two_sided_p(t, dof) == pytest.approx(p, rel=1e-6)
