"""Popularity, price band and review verdict models, their tuning, scoring
and held-out evaluation.  Estimators are MLlib's; features are assembled
from the stored model tables and splits."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes,
                                       OneVsRest)
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PCA, IndexToString, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression, LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ludex.operators import metrics, neighbors, scaling, splits
from ludex.plans import modeling, text as text_jobs
from ludex.plans.store import input_version, persist_table
from ludex.session import checkpoint_dir, scratch_path

POP_FEATURES = ["price", "description_len", "num_languages", "release_year",
                "dev_prior_count", "dev_prior_ema", "dev_prior_max",
                "pub_prior_count", "pub_prior_ema", "pub_prior_max", "engagement"]
PRICE_NUMERIC = ["description_len", "num_languages", "release_year",
                 "dev_prior_count", "dev_prior_ema", "dev_prior_max",
                 "pub_prior_count", "pub_prior_ema", "pub_prior_max"]
IMAGE_COMPONENTS = 16
SEED = 42


def _zero_filled(df: DataFrame, cols) -> list:
    return [F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)).alias(c) for c in cols]


def _log_target():
    return F.log1p(F.col("reviews_30d").cast("double")).alias("label")


def _back(c):
    return F.greatest(F.lit(0.0), F.expm1(c))


def popularity_frame(spark: SparkSession, root: str) -> DataFrame:
    """Popularity split rows with zero-filled features and the log target."""
    t = modeling.popularity_split(spark, root)
    return t.select("appid", "split", "reviews_30d", "v_clip", *_zero_filled(t, POP_FEATURES), _log_target())


def _assembled(df: DataFrame, cols, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def popularity_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary least squares (normal equations, no penalty) on log1p target."""
    df = _assembled(popularity_frame(spark, root), POP_FEATURES)
    lr = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0,
                          standardization=False, fitIntercept=True)
    model = lr.fit(df.where(F.col("split") == "train"))
    out = model.transform(df.where(F.col("split") == "test"))
    return out.select("appid", _back(F.col("prediction")).alias("prediction"))


def forward_select(spark: SparkSession, root: str, candidates=POP_FEATURES) -> DataFrame:
    """Forward selection on AIC from one Gram-matrix aggregation.

    X'X, X'y and y'y over the training rows (with an intercept column) are a
    single pass; every candidate subset's residual sum of squares is then
    solved on that small matrix.
    """
    df = popularity_frame(spark, root).where(F.col("split") == "train")
    cols = list(candidates)
    p = len(cols)
    xs = [F.lit(1.0)] + [F.col(c) for c in cols]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("label") * F.col("label")).alias("yy")]
    aggs += [F.sum(xs[i] * F.col("label")).alias(f"xy{i}") for i in range(p + 1)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"xx{i}_{j}") for i in range(p + 1) for j in range(i, p + 1)]
    r = df.agg(*aggs).first()
    n = float(r["n"])
    XX = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            XX[i, j] = XX[j, i] = r[f"xx{i}_{j}"] or 0.0
    Xy = np.array([r[f"xy{i}"] or 0.0 for i in range(p + 1)])
    yy = float(r["yy"] or 0.0)

    def aic(subset):
        idx = [0] + [1 + cols.index(c) for c in subset]
        A, b = XX[np.ix_(idx, idx)], Xy[idx]
        beta = np.linalg.lstsq(A, b, rcond=None)[0]
        rss = max(yy - 2 * beta @ b + beta @ A @ beta, 1e-300)
        return n * math.log(2 * math.pi * rss / n) + n + 2 * len(idx)

    chosen, rows = [], []
    current = math.inf
    while len(chosen) < p:
        scores = sorted((aic(chosen + [c]), c) for c in cols if c not in chosen)
        best_aic, best = scores[0]
        if chosen and not best_aic < current:
            break
        chosen.append(best)
        current = best_aic
        rows.append((len(chosen), best, float(best_aic)))
    return spark.createDataFrame(rows, "step int, feature string, aic double")


def popularity_knn_regress(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    df = popularity_frame(spark, root)
    train = df.where(F.col("split") == "train")
    mm = scaling.fit_minmax(train, POP_FEATURES)
    vec = F.array(*[F.coalesce(mm.expr(c), F.lit(0.0)) for c in POP_FEATURES]).alias("v")
    tr = train.select("appid", vec, "label")
    te = df.where(F.col("split") == "test").select("appid", vec)
    nn = neighbors.nearest(te, tr, "appid", "v", k, payload=["label"])
    return nn.groupBy("appid").agg(_back(F.avg("label")).alias("prediction"))


def price_frame(spark: SparkSession, root: str) -> DataFrame:
    t = modeling.price_split(spark, root)
    flags = [c for c in t.columns if c.startswith("genre_") or c.startswith("category_")]
    return t.select("appid", "split", "price", "price_band", "v_clip", *_zero_filled(t, PRICE_NUMERIC + flags)), \
        PRICE_NUMERIC + flags


def _scaled_price_vectors(train: DataFrame, rows: DataFrame, cols) -> DataFrame:
    mm = scaling.fit_minmax(train, cols)
    return rows.select("appid", "price_band", F.array(*[F.coalesce(mm.expr(c), F.lit(0.0)) for c in cols]).alias("v"))


def vote(nn: DataFrame, weighted: bool) -> DataFrame:
    """Band with the largest (inverse-distance) weight; ties to the lowest band text.
    With inverse distance, neighbours at distance 0 take all the weight."""
    w = Window.partitionBy("appid")
    zero = F.min("distance").over(w) == 0
    weight = F.lit(1.0) if not weighted else F.when(zero, F.when(F.col("distance") == 0, 1.0).otherwise(0.0)) \
        .otherwise(1.0 / F.col("distance"))
    votes = nn.withColumn("_w", weight).groupBy("appid", "price_band").agg(F.sum("_w").alias("_s"))
    return votes.groupBy("appid").agg(F.min_by("price_band", F.struct(-F.col("_s"), F.col("price_band"))).alias("predicted_band"))


GRID_K = list(range(1, 40, 2))


def knn_grid_search(spark: SparkSession, root: str, folds: int = splits.FOLDS) -> DataFrame:
    """Mean fold weighted F1 for every (k, distance, weights) setting.

    Per fold and distance one neighbour search returns the 39 nearest; every
    k and weighting is then evaluated from those ranked lists in Spark.
    """
    df, cols = price_frame(spark, root)
    train = df.where(F.col("split") == "train")
    fl = splits.stratified_folds(train, "price_band").select("appid", "fold")
    train = persist_table(spark, train.join(fl, "appid"), "knn_folds")
    kmax = max(GRID_K)
    scored = []
    for f in range(folds):
        fit = train.where(F.col("fold") != f)
        val = train.where(F.col("fold") == f)
        tr = _scaled_price_vectors(fit, fit, cols)
        va = _scaled_price_vectors(fit, val, cols)
        for metric in ("euclidean", "manhattan"):
            nn = neighbors.nearest(va.select("appid", "v"), tr, "appid", "v", kmax, metric=metric, payload=["price_band"])
            scored.append(nn.select(F.lit(f).alias("fold"), F.lit(metric).alias("metric"), "appid",
                                    "rank", "distance", "price_band"))
    allnn = scored[0]
    for s in scored[1:]:
        allnn = allnn.unionByName(s)
    allnn = persist_table(spark, allnn, "knn_grid_neighbors")
    ks = spark.createDataFrame([(k,) for k in GRID_K], "k int")
    topk = allnn.join(F.broadcast(ks), F.col("rank") <= F.col("k"))
    wq = Window.partitionBy("fold", "metric", "k", "appid")
    zero = F.min("distance").over(wq) == 0
    inv = F.when(zero, F.when(F.col("distance") == 0, 1.0).otherwise(0.0)).otherwise(1.0 / F.col("distance"))
    weighted = topk.select("*", F.lit(1.0).alias("w_uniform"), inv.alias("w_distance"))
    preds = []
    for name in ("uniform", "distance"):
        v = weighted.groupBy("fold", "metric", "k", "appid", "price_band").agg(F.sum(f"w_{name}").alias("_s"))
        p = v.groupBy("fold", "metric", "k", "appid").agg(
            F.min_by("price_band", F.struct(-F.col("_s"), F.col("price_band"))).alias("predicted_band"))
        preds.append(p.withColumn("weights", F.lit(name)))
    pred = preds[0].unionByName(preds[1])
    truth = train.select("appid", F.col("price_band").alias("true_band"))
    j = pred.join(truth, "appid")
    per = j.withColumn("model", F.concat_ws("|", "fold", "metric", "k", "weights"))
    cm = metrics.classification_metrics(per.select("model", "appid", "predicted_band"),
                                        train.select("appid", "price_band"))
    parts = F.split("model", r"\|")
    res = cm.select(parts[0].cast("int").alias("fold"), parts[1].alias("distance"), parts[2].cast("int").alias("k"),
                    parts[3].alias("weights"), "weighted_f1")
    score = res.groupBy("k", "distance", "weights").agg(F.avg("weighted_f1").alias("score"))
    order = {(k, d, w): i for i, (k, d, w) in enumerate((k, d, w) for k in GRID_K for d in ("euclidean", "manhattan")
                                                         for w in ("uniform", "distance"))}
    rows = score.collect()
    best = max(rows, key=lambda r: (r["score"], -order[(r["k"], r["distance"], r["weights"])])) if rows else None
    out = [(r["k"], r["distance"], r["weights"], float(r["score"]), best is not None and r == best) for r in rows]
    return spark.createDataFrame(out, "k int, distance string, weights string, score double, best boolean")


def _gbt_popularity(train: DataFrame, depths=(3, 5), iters=(20, 50), seed: int = SEED):
    gbt = GBTRegressor(featuresCol="features", labelCol="label", seed=seed)
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, list(depths)).addGrid(gbt.maxIter, list(iters)).build()
    tvs = TrainValidationSplit(estimator=gbt, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"),
                               trainRatio=0.8, seed=seed, parallelism=4)
    return tvs.fit(train)


def popularity_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    df = _assembled(popularity_frame(spark, root), POP_FEATURES)
    tuned = _gbt_popularity(df.where(F.col("split") == "train"))
    out = tuned.bestModel.transform(df.where(F.col("split") == "test"))
    best = tuned.bestModel
    return out.select("appid", _back(F.col("prediction")).alias("prediction"),
                      F.lit(best.getMaxDepth()).alias("max_depth"), F.lit(best.getNumTrees).alias("trees"))


def feature_importance(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Importance of each popularity feature in the tuned tree model, top 20."""
    t = modeling.popularity_split(spark, root)
    flags = [c for c in t.columns if c.startswith("genre_") or c.startswith("category_")]
    cols = POP_FEATURES + flags
    df = _assembled(t.select("appid", "split", *_zero_filled(t, cols), _log_target()), cols)
    model = _gbt_popularity(df.where(F.col("split") == "train")).bestModel
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(cols, imp), key=lambda x: (-x[1], x[0]))[:top]
    return spark.createDataFrame([(i + 1, c, float(v)) for i, (c, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def popularity_tweedie(spark: SparkSession, root: str, power: float = 1.5) -> DataFrame:
    """Tweedie GLM (log link) on raw 30-day counts over standardised features."""
    df = _assembled(popularity_frame(spark, root), POP_FEATURES, "_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    train = df.where(F.col("split") == "train")
    sm = scaler.fit(train)
    glm = GeneralizedLinearRegression(family="tweedie", variancePower=power, linkPower=0.0, featuresCol="features",
                                      labelCol="y", maxIter=50, regParam=1e-4)
    model = glm.fit(sm.transform(train).withColumn("y", F.col("reviews_30d").cast("double")))
    out = model.transform(sm.transform(df.where(F.col("split") == "test")))
    return out.select("appid", F.col("prediction").alias("prediction"))


def _image_vector(col: str = "v_clip", width: int = 512):
    return array_to_vector(F.coalesce(F.col(col), F.array_repeat(F.lit(0.0), width)).cast("array<double>"))


def popularity_fusion(spark: SparkSession, root: str, components: int = IMAGE_COMPONENTS) -> DataFrame:
    """Image branch (linear model on clip components) and tabular branch
    (boosted trees), combined by a linear model fitted on a held-out slice
    of the training rows."""
    df = popularity_frame(spark, root)
    width = df.agg(F.max(F.size("v_clip"))).first()[0] or 1
    df = _assembled(df.withColumn("_img", _image_vector("v_clip", width)), POP_FEATURES)
    train = df.where(F.col("split") == "train")
    part = F.pmod(F.xxhash64("appid", F.lit(SEED)), F.lit(5)) == 0
    fit, hold = train.where(~part), train.where(part)
    pca = PCA(k=components, inputCol="_img", outputCol="_pcs").fit(fit)
    img = LinearRegression(featuresCol="_pcs", labelCol="label", predictionCol="image_pred").fit(pca.transform(fit))
    tab = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="tabular_pred", maxDepth=4,
                       maxIter=30, seed=SEED).fit(fit)

    def branches(x):
        return tab.transform(img.transform(pca.transform(x)))

    stack_in = VectorAssembler(inputCols=["image_pred", "tabular_pred"], outputCol="_stack")
    fuse = LinearRegression(featuresCol="_stack", labelCol="label", predictionCol="_fused").fit(
        stack_in.transform(branches(hold)))
    test = fuse.transform(stack_in.transform(branches(df.where(F.col("split") == "test"))))
    return test.select("appid", _back(F.col("image_pred")).alias("image_prediction"),
                       _back(F.col("tabular_pred")).alias("tabular_prediction"),
                       _back(F.col("_fused")).alias("prediction"))


def price_model_input(df: DataFrame, width: int) -> DataFrame:
    """Rows prepared for the price pipeline: the clip vector as an ML vector
    (zeros when missing)."""
    return df.withColumn("_img", _image_vector("v_clip", width))


def _price_pipeline(cols, classifier, components: int = IMAGE_COMPONENTS) -> Pipeline:
    """Training feature path of the price models: zero-filled numeric and
    flag columns standardised, clip components, band label indexing and the
    classifier.  Input rows come from ``price_model_input``."""
    fill = SQLTransformer(statement="SELECT *, " + ", ".join(
        [f"coalesce(CAST(`{c}` AS DOUBLE), 0D) AS `_n_{i}`" for i, c in enumerate(cols)]) + " FROM __THIS__")
    num = VectorAssembler(inputCols=[f"_n_{i}" for i in range(len(cols))], outputCol="_num")
    scale = StandardScaler(inputCol="_num", outputCol="_nums", withMean=True, withStd=True)
    pca = PCA(k=components, inputCol="_img", outputCol="_pcs")
    feats = VectorAssembler(inputCols=["_nums", "_pcs"], outputCol="features")
    idx = StringIndexer(inputCol="price_band", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep")
    return Pipeline(stages=[fill, num, scale, pca, feats, idx, classifier])


LABEL_STAGE = 5


def _decode(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[LABEL_STAGE].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_band", labels=labels).transform(scored)


def _price_data(spark, root, paid_only: bool = False):
    t = modeling.price_split(spark, root)
    if paid_only:
        t = t.where(F.col("price") > 0)
    flags = [c for c in t.columns if c.startswith("genre_") or c.startswith("category_")]
    width = t.agg(F.max(F.size("v_clip"))).first()[0] or 1
    t = price_model_input(t, width)
    train = splits.balanced_weights(t.where(F.col("split") == "train"), "price_band")
    return t, train, PRICE_NUMERIC + flags, width


def _fit_price(spark, root, classifier, paid_only=False):
    t, train, cols, width = _price_data(spark, root, paid_only)
    model = _price_pipeline(cols, classifier).fit(train)
    scored = _decode(model, model.transform(t.where(F.col("split") == "test")))
    return scored.select("appid", "price_band", "predicted_band")


def price_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial logistic regression over the seven paid bands, balanced weights."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", family="multinomial",
                            maxIter=100, regParam=0.01)
    return _fit_price(spark, root, lr, paid_only=True)


def price_boosted_classify(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest boosted trees with balanced row weights."""
    gbt = GBTClassifier(maxIter=20, maxDepth=4, seed=SEED)
    ovr = OneVsRest(classifier=gbt, featuresCol="features", labelCol="label", weightCol="weight", parallelism=4)
    return _fit_price(spark, root, ovr)


def price_mlp_classify(spark: SparkSession, root: str, hidden=(64, 32)) -> DataFrame:
    """Feed-forward network with two hidden layers over the price features."""
    t, train, cols, width = _price_data(spark, root)
    n_in = len(cols) + IMAGE_COMPONENTS
    n_out = train.select("price_band").distinct().count() + 1
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=[n_in, *hidden, n_out],
                                         maxIter=200, seed=SEED)
    model = _price_pipeline(cols, mlp).fit(train)
    scored = _decode(model, model.transform(t.where(F.col("split") == "test")))
    return scored.select("appid", "price_band", "predicted_band")


def _verdict_vectors(spark, root, weights: DataFrame, value: str) -> DataFrame:
    """Every review with its verdict, split and sparse vector from a long
    (review_id, term, value) table; without a term the vector is all zero.
    The term index is the vocabulary (bounded by the vectoriser) broadcast.

    The rows are stored, since a fit reads them several times, and read back
    as MLlib vectors, of which Parquet holds the size, places and values."""
    vocab = weights.select("term").distinct().orderBy("term")
    vocab = persist_table(spark, vocab.withColumn("_i", F.row_number().over(Window.orderBy("term")) - 1), "vocabulary")
    entry = F.struct("_i", F.col(value).cast("double").alias("_x"))
    grouped = weights.join(F.broadcast(vocab), "term").groupBy("review_id").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    reviews = text_jobs.stored_reviews(spark, root).join(grouped, "review_id", "left")
    sparse = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(vocab.count()).alias("size"),
                      F.coalesce("_e._i", F.array().cast("array<int>")).alias("indices"),
                      F.coalesce("_e._x", F.array().cast("array<double>")).alias("values"))
    rows = reviews.select("review_id", F.col("is_positive").cast("double").alias("label"), sparse.alias("features"),
                          splits.hash_split(F.col("review_id")).alias("split"))
    path = scratch_path(spark, "verdict_vectors")
    rows.write.parquet(path)
    schema = StructType([StructField(f.name, VectorUDT() if f.name == "features" else f.dataType) for f in rows.schema])
    return spark.read.schema(schema).parquet(path)


def sentiment_logistic(spark: SparkSession, root: str) -> DataFrame:
    w = persist_table(spark, text_jobs.tfidf_weights(spark, root), "tfidf")
    df = _verdict_vectors(spark, root, w, "weight")
    train = splits.balanced_weights(df.where(F.col("split") == "train"), "label")
    # TF-IDF rows are already L2-normalised; standardising would blow up rare terms.
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.001,
                            standardization=False)
    model = lr.fit(train)
    out = model.transform(df.where(F.col("split") == "test"))
    return out.select("review_id", (F.col("prediction") == 1.0).alias("prediction"),
                      F.get(vector_to_array("probability"), 1).alias("probability"))


def sentiment_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    df = _verdict_vectors(spark, root, text_jobs.term_counts(spark, root), "count")
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="complement", smoothing=1.0)
    model = nb.fit(df.where(F.col("split") == "train"))
    out = model.transform(df.where(F.col("split") == "test"))
    return out.select("review_id", (F.col("prediction") == 1.0).alias("prediction"))


def sampled_search(spark: SparkSession, root: str, trials: int = 8, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Random search over boosted-tree settings and feature switches (clip
    components on or off), each trial scored by mean validation RMSE of the
    log target over hash folds of the training rows."""
    df = popularity_frame(spark, root)
    width = df.agg(F.max(F.size("v_clip"))).first()[0] or 1
    df = df.withColumn("_img", _image_vector("v_clip", width))
    train = df.where(F.col("split") == "train").withColumn("_fold", F.pmod(F.xxhash64("appid", F.lit(seed)), F.lit(folds)))
    train = persist_table(spark, train, "search_rows")
    rng = random.Random(seed)
    settings = [(rng.choice([2, 3, 4, 5, 6]), rng.choice([10, 20, 40]), rng.choice([0.05, 0.1, 0.2]), rng.random() < 0.5)
                for _ in range(trials)]
    # Fold inputs are prepared once per feature switch; the image components
    # of a fold do not depend on the tree settings.
    prepared = {}
    for f in range(folds):
        fit, val = train.where(F.col("_fold") != f), train.where(F.col("_fold") == f)
        prepared[(f, False)] = (_assembled(fit, POP_FEATURES), _assembled(val, POP_FEATURES))
        if any(s[3] for s in settings):
            pca = PCA(k=8, inputCol="_img", outputCol="_pcs").fit(fit)
            cols = list(POP_FEATURES) + ["_pcs"]
            prepared[(f, True)] = (_assembled(pca.transform(fit), cols), _assembled(pca.transform(val), cols))

    def score(setting):
        depth, iters, step, images = setting
        errs = []
        for f in range(folds):
            fit, val = prepared[(f, images)]
            m = GBTRegressor(featuresCol="features", labelCol="label", maxDepth=depth, maxIter=iters, stepSize=step,
                             seed=seed).fit(fit)
            errs.append(RegressionEvaluator(metricName="rmse").evaluate(m.transform(val)))
        return float(np.mean(errs))

    # Trials are independent Spark jobs; a few run at once to fill the cluster.
    with ThreadPoolExecutor(max_workers=4) as pool:
        scores = list(pool.map(score, settings))
    rows = [(t + 1, d, i, st, im, sc) for t, ((d, i, st, im), sc) in enumerate(zip(settings, scores))]
    return spark.createDataFrame(rows, "trial int, max_depth int, trees int, step_size double, use_images boolean, "
                                       "validation_rmse double")


def _model_root(spark: SparkSession) -> str:
    return os.path.join(checkpoint_dir(spark), "models")


def _default_model_path(spark: SparkSession, root: str, cols, width: int) -> str:
    """Default home of the served model: one folder per version of the input and
    feature set, so a model is only reused for the data it was fitted on."""
    digest = hashlib.sha1(json.dumps([root, input_version(spark, root), list(cols), width]).encode("utf-8")).hexdigest()[:16]
    return os.path.join(_model_root(spark), f"price_logistic-{digest}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def fit_or_load_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The price model at ``path``: loaded when saved before, otherwise the
    regularisation is tuned on a validation slice, the pipeline fitted and
    saved next to a settings file.  Test rows are scored either way.

    A saved model whose feature list differs from the current table's is
    refused rather than applied to columns it was not fitted on."""
    t, train, cols, width = _price_data(spark, root, paid_only=True)
    path = path or _default_model_path(spark, root, cols, width)
    settings_path = os.path.join(path, "settings.json")
    if _exists(spark, os.path.join(path, "pipeline")):
        saved = json.loads(spark.read.text(settings_path).first()["value"]) if _exists(spark, settings_path) else {}
        if saved.get("features") != cols or saved.get("image_width") != width:
            raise ValueError(f"the model saved at {path} was fitted on other features; choose another path")
        model = PipelineModel.load(os.path.join(path, "pipeline"))
        status = "loaded"
    else:
        part = F.pmod(F.xxhash64("appid", F.lit(SEED)), F.lit(5)) == 0

        def validate(reg):
            lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", family="multinomial",
                                    maxIter=100, regParam=reg)
            m = _price_pipeline(cols, lr).fit(train.where(~part))
            held = _decode(m, m.transform(train.where(part))).withColumn("model", F.lit("v"))
            s = metrics.classification_metrics(held.select("model", "appid", "predicted_band"),
                                               train.select("appid", "price_band")).first()
            return s["weighted_f1"] if s else 0.0

        regs = (0.001, 0.01, 0.1)
        scores = [validate(reg) for reg in regs]
        best, best_score = None, -1.0
        for reg, score in zip(regs, scores):
            if score > best_score:
                best, best_score = reg, score
        lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", family="multinomial",
                                maxIter=100, regParam=best)
        model = _price_pipeline(cols, lr).fit(train)
        model.write().overwrite().save(os.path.join(path, "pipeline"))
        settings = {"regParam": best, "validation_weighted_f1": best_score, "features": cols, "image_width": width}
        spark.createDataFrame([(json.dumps(settings),)], "value string").coalesce(1).write.mode("overwrite").text(settings_path)
        status = "fitted"
    scored = _decode(model, model.transform(t.where(F.col("split") == "test")))
    return scored.select("appid", "price_band", "predicted_band", F.lit(status).alias("model_status"))
