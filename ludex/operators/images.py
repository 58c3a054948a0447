"""Cover bitmaps: brightness and embeddings, computed in Arrow batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ludex.functions.catalog import ratio_half_up

CHANNEL_OFFSETS = {"R": 0, "G": 1, "B": 2}


@pandas_udf(T.LongType())
def _channel_sum_r(pixels: pd.Series) -> pd.Series:
    return pixels.map(lambda b: int(np.frombuffer(b, dtype=np.uint8)[0::3].sum(dtype=np.int64)))


@pandas_udf(T.LongType())
def _channel_sum_g(pixels: pd.Series) -> pd.Series:
    return pixels.map(lambda b: int(np.frombuffer(b, dtype=np.uint8)[1::3].sum(dtype=np.int64)))


@pandas_udf(T.LongType())
def _channel_sum_b(pixels: pd.Series) -> pd.Series:
    return pixels.map(lambda b: int(np.frombuffer(b, dtype=np.uint8)[2::3].sum(dtype=np.int64)))


_SUMS = {"R": _channel_sum_r, "G": _channel_sum_g, "B": _channel_sum_b}


def readable(bitmaps: DataFrame) -> DataFrame:
    """Bitmaps whose byte length matches width*height*3 (others are unreadable)."""
    return bitmaps.where(F.octet_length("pixels") == F.col("width") * F.col("height") * 3)


def image_brightness(bitmaps: DataFrame, channel: str = "R", decimals: int = 4) -> DataFrame:
    """Mean of one channel (red by default), rounded half up.

    The channel sum runs in a vectorised pandas UDF; the division and the
    exact half-up rounding are integer column arithmetic.
    """
    ok = readable(bitmaps)
    s = _SUMS[channel](F.col("pixels"))
    n = F.col("width") * F.col("height")
    return ok.select("appid", ratio_half_up(s, n, decimals).alias("brightness"))


def network_vectors(bitmaps: DataFrame, load_network, size: tuple[int, int], batch: int = 64) -> DataFrame:
    """``appid`` and the ``embedding`` that a network gives each bitmap.

    ``load_network`` takes no argument and returns a function from an array of images
    (batch, height, width, 3), red to blue from 0 to 1, to one vector per image.  It is called once per
    Python worker, so large weights are read there and never sent with the tasks.  Images are
    brought to ``size`` (height, width) by their nearest pixels; missing bytes are black.
    """
    def make():
        network = load_network()

        def predict(pixels, heights, widths):
            images = np.empty((len(pixels), *size, 3), dtype="float32")
            for i, (data, height, width) in enumerate(zip(pixels, heights.astype(int), widths.astype(int))):
                need = height * width * 3
                image = np.frombuffer(bytes(data)[:need].ljust(need, b"\0"), dtype=np.uint8).reshape(height, width, 3)
                rows, columns = np.arange(size[0]) * height // size[0], np.arange(size[1]) * width // size[1]
                images[i] = image[np.ix_(rows, columns)] / 255.0
            return np.asarray(network(images), dtype="float32")
        return predict

    vectors = predict_batch_udf(make, return_type=T.ArrayType(T.FloatType()), batch_size=batch)
    known = bitmaps.where("pixels is not null and width > 0 and height > 0")
    return known.select("appid", vectors("pixels", "height", "width").alias("embedding"))
