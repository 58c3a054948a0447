"""Splits, folds, strata, class weights, baselines and fitted feature
transforms over the model tables."""

from __future__ import annotations

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import labels, scaling, splits
from ludex.plans import features
from ludex.plans.store import persist_table, stored_once
from ludex.sources.tables import load

SCALED = ["price", "description_len", "num_languages"]
SHAPED = ["price", "reviews_30d"]


def price_split(spark: SparkSession, root: str) -> DataFrame:
    """The price model table with its stored 80/20 split by price band."""
    def build():
        cat = features.stored_catalog(spark, root)
        vocab = labels.LabelVocabulary().fit(cat)
        table = persist_table(spark, features.price_table(spark, root, cat, vocab), "price_table")
        return splits.stratified_split(table, "price_band")
    return stored_once(spark, root, "price_split", build)


def target_split(spark: SparkSession, root: str) -> DataFrame:
    """Items with a 30-day target and an image in a stored 80/20 split by target stratum, with or without videos."""
    def build():
        items = features.stored_catalog_with_target(spark, root).where(F.col("reviews_30d").isNotNull())
        items = items.join(load(spark, root, "image_vectors").select("appid"), "appid", "left_semi")
        rows = persist_table(spark, items.select("appid", "reviews_30d", splits.target_stratum(F.col("reviews_30d")).alias("stratum")), "target_rows")
        return splits.stratified_split(rows, "stratum")
    return stored_once(spark, root, "target_split", build)


def popularity_split(spark: SparkSession, root: str) -> DataFrame:
    """The popularity model table, which holds items with a video list, in the split of all items."""
    def build():
        cat = features.stored_catalog(spark, root)
        vocab = labels.LabelVocabulary().fit(cat)
        return features.popularity_table(spark, root, cat, vocab).join(target_split(spark, root).select("appid", "stratum", "split"), "appid")
    return stored_once(spark, root, "popularity_split", build)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return price_split(spark, root).select("appid", "price_band", "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    train = price_split(spark, root).where(F.col("split") == "train")
    return splits.stratified_folds(train, "price_band").select("appid", "fold")


def target_strata(spark: SparkSession, root: str) -> DataFrame:
    from ludex.plans.catalog import reviews_30d_target
    t = reviews_30d_target(spark, root)
    return t.select("appid", F.col("reviews_30d").cast("bigint"), splits.target_stratum(F.col("reviews_30d")).alias("stratum"))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    train = price_split(spark, root).where(F.col("split") == "train").select("appid", "price_band")
    return splits.balanced_weights(train, "price_band").select("appid", "price_band", "weight")


def constant_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Training mean and median of the 30-day target and the commonest band,
    predicted for every test row of the respective split."""
    pop = target_split(spark, root)
    price = price_split(spark, root)
    ptrain = pop.where(F.col("split") == "train")
    m = ptrain.agg(F.avg(F.col("reviews_30d").cast("double")).alias("mean"),
                   F.percentile(F.col("reviews_30d").cast("double"), 0.5).alias("median")).first()
    mode = (price.where(F.col("split") == "train").groupBy("price_band").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("price_band")).first())
    ptest = pop.where(F.col("split") == "test").select("appid")
    btest = price.where(F.col("split") == "test").select("appid")
    parts = [ptest.select(F.lit("mean").alias("baseline"), "appid", F.lit(m["mean"]).cast("string").alias("prediction")),
             ptest.select(F.lit("median").alias("baseline"), "appid", F.lit(m["median"]).cast("string").alias("prediction")),
             btest.select(F.lit("mode").alias("baseline"), "appid",
                          F.lit(mode["price_band"] if mode else None).cast("string").alias("prediction"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _catalog_train(spark, root):
    cat = features.stored_catalog(spark, root)
    train_ids = price_split(spark, root).where(F.col("split") == "train").select("appid")
    return cat, cat.join(train_ids, "appid", "left_semi")


def standard_scale(spark: SparkSession, root: str, columns=SCALED) -> DataFrame:
    cat, train = _catalog_train(spark, root)
    model = scaling.fit_standard(train, columns)
    return scaling.long_form(cat, "appid", {c: model.expr(c) for c in columns}, "z")


def minmax_scale(spark: SparkSession, root: str, columns=SCALED) -> DataFrame:
    cat, train = _catalog_train(spark, root)
    model = scaling.fit_minmax(train, columns)
    return scaling.long_form(cat, "appid", {c: model.expr(c) for c in columns}, "scaled")


def _with_target_train(spark, root):
    """Catalogue rows with their target, stored once (the fits make several
    passes), and the training rows among them."""
    ct = features.stored_catalog_with_target(spark, root)
    train_ids = price_split(spark, root).where(F.col("split") == "train").select("appid")
    return ct, ct.join(train_ids, "appid", "left_semi")


def power_transform(spark: SparkSession, root: str, columns=SHAPED) -> DataFrame:
    ct, train = _with_target_train(spark, root)
    model = scaling.fit_power(train, columns)
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(model.params[c][0]).alias("lambda"),
                             model.expr(c).alias("value")) for c in columns])
    return ct.select("appid", F.inline(arr))


def quantile_normalize(spark: SparkSession, root: str, columns=SHAPED) -> DataFrame:
    ct, train = _with_target_train(spark, root)
    model = scaling.fit_quantiles(train, columns)
    return model.transform(ct, "appid", columns)


# Roles of the price model's feature columns.
ROLE_SCALE = ["description_len", "num_languages", "release_year"]
ROLE_POWER = ["price", "dev_prior_count", "dev_prior_ema", "dev_prior_max", "pub_prior_count", "pub_prior_ema",
              "pub_prior_max"]
ROLE_PCA = "v_clip"
PCA_COMPONENTS = 16


def preprocess_by_role(spark: SparkSession, root: str, components: int = PCA_COMPONENTS) -> DataFrame:
    """Standard-scales count-like columns, power-transforms skewed ones,
    projects the image vector on its leading components, keeps label flags
    as they are, and assembles one ``features`` vector per item.  Every
    transform is fitted on training rows only."""
    table = price_split(spark, root)
    train = table.where(F.col("split") == "train")
    std = scaling.fit_standard(train, ROLE_SCALE)
    pw = scaling.fit_power(train, ROLE_POWER)
    flags = [c for c in table.columns if c.startswith("genre_") or c.startswith("category_")]
    width = table.agg(F.max(F.size(ROLE_PCA))).first()[0] or 1
    prepared = table.select("appid", "split", "price_band",
                            *[F.coalesce(std.expr(c), F.lit(0.0)).alias(f"s_{c}") for c in ROLE_SCALE],
                            *[F.coalesce(pw.expr(c), F.lit(0.0)).alias(f"p_{c}") for c in ROLE_POWER],
                            *[F.col(f"`{c}`").cast("double").alias(f"f_{i}") for i, c in enumerate(flags)],
                            array_to_vector(F.coalesce(F.col(ROLE_PCA), F.array_repeat(F.lit(0.0), width)).cast("array<double>")).alias("_img"))
    pca = PCA(k=components, inputCol="_img", outputCol="_pcs").fit(prepared.where(F.col("split") == "train"))
    cols = [f"s_{c}" for c in ROLE_SCALE] + [f"p_{c}" for c in ROLE_POWER] + [f"f_{i}" for i in range(len(flags))] + ["_pcs"]
    out = VectorAssembler(inputCols=cols, outputCol="features").transform(pca.transform(prepared))
    return out.select("appid", "split", "price_band", "features")
