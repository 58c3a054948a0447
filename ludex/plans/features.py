"""Per-item feature tables for the popularity and price models, and the final
model tables joined with image vectors and video engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.catalog import price_band
from ludex.operators import history, labels, launch, videos
from ludex.plans.catalog import catalog, mutual_fill_history
from ludex.plans.store import persist_table, stored_once
from ludex.sources.tables import load

NUMERIC_FIELDS = ["price", "description_len", "num_languages", "release_year"]
HISTORY_FIELDS = [f"{p}{c}" for p in ("dev_", "pub_") for c in ("prior_count", "is_first", "prior_ema", "prior_max")]


def stored_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The accepted catalogue written once to the shared folder and read back,
    for jobs that use it in several actions."""
    return stored_once(spark, root, "catalog", lambda: catalog(spark, root))


def with_target(spark: SparkSession, root: str, cat: DataFrame) -> DataFrame:
    """Catalogue rows with ``total`` and ``reviews_30d`` (null without a window)."""
    tgt = launch.reviews_30d(launch.launch_window(load(spark, root, "review_histograms"), cat))
    return cat.join(tgt.select("appid", "total", "reviews_30d"), "appid", "left")


def stored_catalog_with_target(spark: SparkSession, root: str) -> DataFrame:
    """``with_target`` over the stored catalogue, itself written once, for
    jobs that pass over it several times (fits, curves)."""
    return stored_once(spark, root, "catalog_with_target", lambda: with_target(spark, root, stored_catalog(spark, root)))


def _wide_history(cat: DataFrame, value: str) -> DataFrame:
    return history.history_wide(history.creator_history(cat, value))


def _fields(df: DataFrame) -> list:
    return ["appid", "name", "release_date", "developer", "publisher", "genres", "categories",
            *NUMERIC_FIELDS]


def popularity_features(spark: SparkSession, root: str, cat: DataFrame | None = None,
                        vocab: labels.LabelVocabularyModel | None = None) -> DataFrame:
    """Items with a 30-day target: catalogue fields, label flags, the target and
    the developer's and publisher's review track records."""
    cat = cat if cat is not None else stored_catalog(spark, root)
    vocab = vocab or labels.LabelVocabulary().fit(cat)
    ct = with_target(spark, root, cat)
    hist = _wide_history(ct, "reviews_30d")
    base = vocab.flags_wide(ct.select(*_fields(ct), "total", "reviews_30d").where(F.col("reviews_30d").isNotNull()))
    return base.join(hist, "appid", "left")


def price_features(spark: SparkSession, root: str, cat: DataFrame | None = None,
                   vocab: labels.LabelVocabularyModel | None = None) -> DataFrame:
    """Every catalogue item: catalogue fields, price band, label flags and the
    creators' earlier price records."""
    cat = cat if cat is not None else stored_catalog(spark, root)
    vocab = vocab or labels.LabelVocabulary().fit(cat)
    hist = _wide_history(cat, "price")
    base = vocab.flags_wide(cat.select(*_fields(cat), price_band("price").alias("price_band")))
    return base.join(hist, "appid", "left")


def history_features(spark: SparkSession, root: str, cat: DataFrame | None = None,
                     vocab: labels.LabelVocabularyModel | None = None) -> DataFrame:
    """Every catalogue item: numeric fields, label flags and review track records."""
    cat = cat if cat is not None else stored_catalog(spark, root)
    vocab = vocab or labels.LabelVocabulary().fit(cat)
    hist = _wide_history(with_target(spark, root, cat), "reviews_30d")
    flags = [c for _, _, c in vocab.flag_columns()]
    wide = vocab.flags_wide(cat.select("appid", "genres", "categories", *NUMERIC_FIELDS))
    return wide.select("appid", *NUMERIC_FIELDS, *flags).join(hist, "appid", "left")


def engagement(spark: SparkSession, root: str) -> DataFrame:
    slots = videos.video_slots(videos.normalize_video_lists(load(spark, root, "video_lists")))
    return videos.engagement_score(slots).select("appid", "score", "engagement")


MODEL_TABLE_COLUMNS = ["table_name", "appid", "price", "price_band", "reviews_30d", "brillo", "v_clip", "engagement"]


def price_table(spark: SparkSession, root: str, cat=None, vocab=None) -> DataFrame:
    images = load(spark, root, "image_vectors")
    return price_features(spark, root, cat, vocab).join(images, "appid")


def popularity_table(spark: SparkSession, root: str, cat=None, vocab=None) -> DataFrame:
    images = load(spark, root, "image_vectors")
    return (popularity_features(spark, root, cat, vocab).join(images, "appid")
            .join(engagement(spark, root), "appid"))


#: The columns each model table holds in ``assemble_feature_tables``.
TABLE_COLUMNS = {"popularity": ("appid", "price", "reviews_30d", "brillo", "v_clip", "engagement")}


def assemble_feature_tables(spark: SparkSession, root: str) -> DataFrame:
    """Writes the price and popularity model tables to the shared folder and
    returns both, stacked, in a common column set."""
    cat = stored_catalog(spark, root)
    vocab = labels.LabelVocabulary().fit(cat)
    price = persist_table(spark, price_table(spark, root, cat, vocab), "price_table")
    pop = persist_table(spark, popularity_table(spark, root, cat, vocab), "popularity_table")
    p = price.select(F.lit("price").alias("table_name"), "appid", "price", "price_band",
                     F.lit(None).cast("bigint").alias("reviews_30d"), "brillo", "v_clip",
                     F.lit(None).cast("double").alias("engagement"))
    q = pop.select(F.lit("popularity").alias("table_name"), "appid", "price",
                   F.lit(None).cast("string").alias("price_band"), "reviews_30d", "brillo", "v_clip",
                   "engagement")
    return p.unionByName(q)


def popularity_model_table(spark: SparkSession, root: str) -> DataFrame:
    """The popularity table ready for training: one history and one video measure,
    all label flags in one array, and 0 for missing numbers."""
    cat = stored_catalog(spark, root)
    vocab = labels.LabelVocabulary().fit(cat)
    slots = videos.video_slots(videos.normalize_video_lists(load(spark, root, "video_lists")))
    comments = slots.select("appid", sum((F.col(f"comments_{i}") for i in range(2, videos.SLOTS + 1)), F.col("comments_1")).alias("comments_total"))
    table = (popularity_table(spark, root, cat, vocab).drop("pub_prior_ema")
             .join(mutual_fill_history(spark, root).select("appid", "pub_prior_ema"), "appid").join(comments, "appid"))

    def number(name: str, kind: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    flags = F.array(*[F.col(f"`{column}`") for _, _, column in vocab.flag_columns()]).cast("array<int>")
    return table.select("appid", number("description_len", "int"), number("price", "double"), number("num_languages", "int"),
                        number("release_year", "int"), flags.alias("flags"), number("pub_prior_ema", "double"),
                        number("comments_total", "long"), number("brillo", "double"), "v_clip", number("reviews_30d", "long"))
