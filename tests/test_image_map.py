"""The saved map of images: similar ones lie close, and new ones find their place."""

import numpy as np
import pytest

from ludex.plans import image_map
from ludex.sources.tables import load

from tests.helpers import data_root


def _closeness(coords, fitted, vectors, rows):
    """Mean distance on the map to the four most similar fitted images, as a share of that to all fitted ones."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near, every = [], []
    for i in rows:
        others = np.array([j for j in np.flatnonzero(fitted) if j != i])
        apart = np.linalg.norm(coords[others] - coords[i], axis=1)
        best = np.argsort(-(unit[others] @ unit[i]))[:4]
        near.append(apart[best].mean())
        every.append(apart.mean())
    return np.mean(near) / np.mean(every)


@pytest.fixture(scope="module")
def placed(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("map") / "saved")
    return path, image_map.place_new_images(spark, data_root(), path).toPandas().sort_values("appid", ignore_index=True)


def test_similar_images_lie_close(spark, placed):
    found = placed[1]
    images = load(spark, data_root(), "image_vectors").where("v_clip is not null").toPandas().sort_values("appid", ignore_index=True)
    assert list(found["appid"]) == list(images["appid"])
    coords, fitted = np.vstack(found["coords"]), found["fitted"].to_numpy()
    assert coords.shape[1] == 16 and np.isfinite(coords).all() and (~fitted).mean() >= 0.1
    for rows in (np.flatnonzero(fitted), np.flatnonzero(~fitted)):
        assert _closeness(coords, fitted, np.vstack(images["v_clip"]).astype(float), rows) < 0.8


def test_a_new_image_is_placed_alone_as_with_others(spark, placed):
    path, found = placed
    saved = image_map.load_map(spark, path)
    new = found[~found["fitted"]].iloc[0]
    alone = load(spark, data_root(), "image_vectors").where(f"appid = '{new['appid']}'").select("appid", "v_clip")
    assert image_map.place_images(saved, alone).first().coords == pytest.approx(list(new["coords"]), abs=1e-12)
    again = image_map.place_new_images(spark, data_root(), path).toPandas().sort_values("appid", ignore_index=True)
    assert np.array_equal(np.vstack(again["coords"]), np.vstack(found["coords"]))
