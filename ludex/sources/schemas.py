"""Declared schemas of the stored responses, so nothing is inferred at scale."""

from pyspark.sql import types as T

_label = T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())])

APP_DATA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("required_age", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("header_image", T.StringType()),
    T.StructField("supported_languages", T.StringType()),
    T.StructField("capsule_imagev5", T.StringType()),
    T.StructField("developers", T.ArrayType(T.StringType())),
    T.StructField("publishers", T.ArrayType(T.StringType())),
    T.StructField("categories", T.ArrayType(_label)),
    T.StructField("genres", T.ArrayType(_label)),
    T.StructField("metacritic", T.StructType([T.StructField("score", T.LongType())])),
    T.StructField("price_overview", T.StructType([
        T.StructField("currency", T.StringType()),
        T.StructField("initial", T.LongType()),
        T.StructField("final", T.LongType()),
        T.StructField("discount_percent", T.LongType()),
        T.StructField("initial_formatted", T.StringType()),
        T.StructField("final_formatted", T.StringType()),
    ])),
    T.StructField("release_date", T.StructType([
        T.StructField("coming_soon", T.BooleanType()),
        T.StructField("date", T.StringType()),
    ])),
])

# One item-detail response: {"<appid>": {"success": bool, "data": {...}}}
APP_DETAILS_PAYLOAD = T.MapType(T.StringType(), T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("data", APP_DATA),
]))

# The raw app_details table as it lands in files.
APP_DETAILS_ROW = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("appid", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
