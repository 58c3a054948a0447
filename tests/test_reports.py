"""Item reports and prices against those of similar items, over stored tables."""

import numpy as np
import pytest

from ludex.functions.catalog import PRICE_BANDS
from ludex.operators.images import network_vectors
from ludex.plans import reports
from tests.helpers import data_root


def test_a_network_gets_images_of_its_size(spark):
    # A made-up network that returns the mean of each colour.
    def load_network():
        return lambda images: images.reshape(len(images), -1, 3).mean(axis=1)

    rows = [("a", bytearray([255, 0, 51] * 6), 3, 2), ("b", bytearray([0, 255, 0] * 2), 2, 2), ("c", None, 2, 2)]
    found = network_vectors(spark.createDataFrame(rows, "appid string, pixels binary, width int, height int"), load_network, (4, 4), batch=1)
    assert {r.appid: r.embedding for r in found.collect()} == {"a": pytest.approx([1, 0, 0.2]), "b": pytest.approx([0, 0.5, 0])}


def test_saved_levels_know_no_price(spark, tmp_path):
    # Made-up items: dear ones have another image than cheap ones, every fifth has none.
    rows = [(str(i), 45.0 if i % 2 else 1.0, PRICE_BANDS[-1 if i % 2 else 1], None if i % 5 == 0 else [float(i % 2), 1.0 - i % 2]) for i in range(60)]
    items = spark.createDataFrame(rows, "appid string, price double, price_band string, v_clip array<float>")
    bands = lambda model, df: {r.appid: r.expected_band for r in model.expect(df).collect()}
    found = bands(reports.fit_levels(spark, items, str(tmp_path / "levels")), items)
    assert all(found[appid] == band for appid, _, band, image in rows if image) and len(found) == 60
    assert found == bands(reports.load_levels(spark, str(tmp_path / "levels")), items.selectExpr("appid", "0.0D as price", "'Free' as price_band", "v_clip"))
    bare = items.selectExpr("appid", "price", "price_band", "cast(null as array<float>) as v_clip")
    assert set(bands(reports.fit_levels(spark, bare, str(tmp_path / "bare")), bare).values()) == {PRICE_BANDS[4]}
