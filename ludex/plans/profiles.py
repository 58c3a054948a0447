"""Profiles of the catalogue and its targets: summaries, shares, histograms,
box statistics, null and cardinality profiles, label coverage, shape and
normality, rank correlations, variance inflation, cohorts and samples."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.catalog import price_band
from ludex.functions.distributions import normal_ppf, t_two_sided_p
from ludex.operators import labels, rivals, stats
from ludex.plans import features
from ludex.plans.catalog import catalog, catalog_with_target, label_flags, launch_windows, reviews_30d_target
from ludex.plans.store import persist_table
from ludex.operators import history
from ludex.sources.tables import load

PROFILED = ["price", "reviews_30d"]
THRESHOLDS = [10, 50, 100, 500, 1000, 10000]
HISTOGRAM_BINS = 24
RANKED_FEATURES = ["price", "description_len", "num_languages", "release_year", "reviews_30d",
                   "dev_prior_count", "dev_prior_max", "pub_prior_count", "pub_prior_max"]
VIF_FEATURES = ["price", "description_len", "num_languages", "release_year",
                "dev_prior_count", "dev_prior_ema", "dev_prior_max",
                "pub_prior_count", "pub_prior_ema", "pub_prior_max"]
# Main genres of the combination label, in this order.
MAIN_GENRES = ["Action", "Adventure", "Casual", "Indie", "RPG", "Simulation", "Strategy"]
# Multiplayer categories counted by the price model.
MULTIPLAYER_CATEGORIES = ["Multi-player", "Online PvP", "Co-op", "Online Co-op", "Shared/Split Screen",
                          "Cross-Platform Multiplayer", "PvP", "LAN Co-op"]
# Store-feature categories counted by the price model.
STORE_CATEGORIES = ["Achievements", "Cloud Saves", "Trading Cards", "Leaderboards", "Stats"]
# Price strata (euros) and the items drawn from each.
PRICE_STRATA = [("low", 400), ("mid", 300), ("high", 100)]
SAMPLE_SEED = 42


def _targets(spark, root) -> DataFrame:
    """Catalogue items that have a 30-day target."""
    return catalog_with_target(spark, root).where(F.col("reviews_30d").isNotNull())


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(catalog_with_target(spark, root), PROFILED)


def threshold_shares(spark: SparkSession, root: str, thresholds=THRESHOLDS) -> DataFrame:
    t = reviews_30d_target(spark, root)
    parts = [F.struct(F.lit(th).cast("bigint").alias("threshold"),
                      (100.0 * F.count(F.when(F.col("reviews_30d") > th, 1)) / F.count(F.lit(1))).alias("pct_above"),
                      (100.0 * F.count(F.when(F.col("reviews_30d") < th, 1)) / F.count(F.lit(1))).alias("pct_below"))
             for th in thresholds]
    return t.agg(F.array(*parts).alias("_t")).select(F.inline("_t"))


def target_histogram(spark: SparkSession, root: str, bins: int = HISTOGRAM_BINS, upper: float = 0.98) -> DataFrame:
    """Equal-width bins over [0, p98]; the top edge is closed, values above it are left out."""
    t = reviews_30d_target(spark, root).select(F.col("reviews_30d").cast("double").alias("v"))
    hi = t.agg(F.percentile("v", upper).alias("hi"))
    width = F.col("hi") / bins
    binned = (t.crossJoin(F.broadcast(hi)).where(F.col("v") <= F.col("hi"))
              .select(F.when(F.col("v") >= F.col("hi"), F.lit(bins))
                      .otherwise(F.least(F.floor(F.col("v") * bins / F.col("hi")) + 1, F.lit(bins)))
                      .cast("int").alias("bin")))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("items"))
    domain = (t.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
              .crossJoin(F.broadcast(hi)))
    out = domain.join(F.broadcast(counts), "bin", "left")
    return out.select("bin", ((F.col("bin") - 1) * width).alias("lo"), (F.col("bin") * width).alias("hi"),
                      F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def median_target_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = _targets(spark, root).where(F.col("release_year").isNotNull())
    return t.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile(F.col("reviews_30d").cast("double"), 0.5).alias("median_reviews_30d"))


def box_stats_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles per band, then whiskers and outliers against the band's fences.

    The per-band quartiles are at most one row per price band, so they are
    broadcast back to the rows.
    """
    t = (_targets(spark, root).select(price_band("price").alias("price_band"),
                                      F.col("reviews_30d").cast("double").alias("v"))
         .where(F.col("price_band").isNotNull()))
    q = t.groupBy("price_band").agg(stats.percentile_array(F.col("v"), (0.25, 0.5, 0.75)).alias("_q"))
    q = q.select("price_band", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"),
                 F.get("_q", 2).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    j = t.join(F.broadcast(q), "price_band")
    return j.groupBy("price_band", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count(F.when((F.col("v") < lo) | (F.col("v") > hi), 1)).alias("outliers"))


def null_profile(spark: SparkSession, root: str, vector: str = "v_clip") -> DataFrame:
    """Null (or NaN) counts per column of the popularity model table and per
    dimension of the image vector.

    Columns are counted in one aggregation.  Vector dimensions are counted in
    long form: the elements are exploded with their position and the present
    ones counted per position (a partial aggregate over at most ``width``
    keys), so the plan does not grow with the vector width; a dimension's
    nulls are the rows minus its present values."""
    cat = features.stored_catalog(spark, root)
    pop = features.popularity_table(spark, root, cat).select(*features.TABLE_COLUMNS["popularity"])
    pop = persist_table(spark, pop, "popularity_profile")
    types = dict(pop.dtypes)
    parts = []
    for c in pop.columns:
        isnull = F.col(c).isNull()
        if types[c] in ("double", "float"):
            isnull = isnull | F.isnan(F.col(c))
        parts.append(F.struct(F.lit(c).alias("column"), F.count(F.when(isnull, 1)).alias("nulls")))
    head = pop.agg(F.count(F.lit(1)).alias("_n"), F.max(F.size(vector)).alias("_w"), F.array(*parts).alias("_p"))
    head = persist_table(spark, head, "null_profile_head")
    cols = head.select("_n", F.inline("_p"))
    present = (pop.select(F.posexplode(vector).alias("_i", "_e"))
               .where(F.col("_e").isNotNull() & ~F.isnan(F.col("_e")))
               .groupBy("_i").agg(F.count(F.lit(1)).alias("_ok")))
    dims = (head.select("_n", F.explode(F.sequence(F.lit(0), F.greatest(F.coalesce("_w", F.lit(0)) - 1, F.lit(-1))))
                        .alias("_i"))
            .join(present, "_i", "left")
            .select("_n", F.concat(F.lit(f"{vector}["), F.col("_i").cast("string"), F.lit("]")).alias("column"),
                    (F.col("_n") - F.coalesce(F.col("_ok"), F.lit(0))).alias("nulls")))
    return cols.unionByName(dims).select(
        "column", F.col("nulls").cast("bigint"), F.try_divide(100.0 * F.col("nulls"), F.col("_n")).alias("pct"))


def cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null values per feature column, by unpivot and a two-level
    distinct count (map-side combined)."""
    wide = features.history_features(spark, root)
    cols = [c for c in wide.columns if c != "appid"]
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value"))
                        for c in cols])
    long_ = wide.select(F.inline(entries)).where(F.col("value").isNotNull())
    distinct = long_.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    domain = spark.createDataFrame([(c,) for c in cols], "column string")
    out = domain.join(F.broadcast(distinct), "column", "left")
    d = F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint")
    kind = F.when(d <= 1, "constant").when(d == 2, "binary").otherwise("continuous")
    return out.select("column", d.alias("distinct"), kind.alias("kind"))


def rare_flags(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    fl = label_flags(spark, root)
    c = fl.groupBy("kind", "label").agg(F.sum("flag").alias("ones"), F.count(F.lit(1)).alias("n"))
    zeros = F.col("n") - F.col("ones")
    minority = F.when(F.col("ones") <= zeros, 1).otherwise(0)
    out = c.select("kind", "label", minority.cast("int").alias("minority_value"),
                   F.least(F.col("ones"), zeros).cast("bigint").alias("minority_count"))
    return out.where(F.col("minority_count") < limit)


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    cat = features.stored_catalog(spark, root)
    model = labels.LabelVocabulary().fit(cat)
    fl = model.flags_long(cat)
    per_label = fl.groupBy("kind", "label").agg(F.sum("flag").cast("bigint").alias("items"))
    per_item = fl.groupBy("appid").agg(
        F.max(F.when(F.col("kind") == "genre", F.col("flag"))).alias("g"),
        F.max(F.when(F.col("kind") == "category", F.col("flag"))).alias("c"))
    items = cat.select("appid").join(per_item, "appid", "left")
    no_g = F.coalesce(F.col("g"), F.lit(0)) == 0
    no_c = F.coalesce(F.col("c"), F.lit(0)) == 0
    none = items.agg(F.array(
        F.struct(F.lit("none").alias("kind"), F.lit("no_genre").alias("label"), F.count(F.when(no_g, 1)).alias("items")),
        F.struct(F.lit("none").alias("kind"), F.lit("no_category").alias("label"), F.count(F.when(no_c, 1)).alias("items")),
        F.struct(F.lit("none").alias("kind"), F.lit("neither").alias("label"),
                 F.count(F.when(no_g & no_c, 1)).alias("items"))).alias("_n")).select(F.inline("_n"))
    return per_label.unionByName(none)


def band_genre_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled counts over the bands present and the kept genres.

    The domain is the product of two small fitted sets (at most eight bands
    and twenty kept genres), built from their collected values.
    """
    cat = features.stored_catalog(spark, root)
    model = labels.LabelVocabulary().fit(cat)
    genres = model.vocab.get("genre", [])
    banded = cat.select("appid", "genres", price_band("price").alias("price_band")).where(F.col("price_band").isNotNull())
    present = [r[0] for r in banded.select("price_band").distinct().collect()]
    domain = spark.createDataFrame([(b, g) for b in present for g in genres], "price_band string, genre string")
    hits = (banded.select("price_band", F.explode(F.array_distinct("genres")).alias("genre"))
            .where(F.col("genre").isin(genres) if genres else F.lit(False))
            .groupBy("price_band", "genre").agg(F.count(F.lit(1)).alias("items")))
    out = domain.join(hits, ["price_band", "genre"], "left")
    return out.select("price_band", "genre", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def top_genres_per_band(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    x = band_genre_crosstab(spark, root).where(F.col("items") > 0)
    w = Window.partitionBy("price_band").orderBy(F.col("items").desc(), F.col("genre"))
    r = x.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return r.select("price_band", F.col("rank").cast("int"), "genre", "items")


def shape_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.shape(catalog_with_target(spark, root), PROFILED)


def normality_test(spark: SparkSession, root: str) -> DataFrame:
    return stats.dagostino_pearson(catalog_with_target(spark, root), PROFILED)


def top_items_by_reviews(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Global top-k: Spark keeps k rows per task before the single final merge."""
    t = _targets(spark, root).select("appid", "name", "reviews_30d")
    best = t.orderBy(F.col("reviews_30d").desc(), F.col("appid")).limit(top)
    w = Window.orderBy(F.col("reviews_30d").desc(), F.col("appid"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "appid", "name",
                       F.col("reviews_30d").cast("bigint"))


def price_stratum(price) -> F.Column:
    return (F.when((price > 0) & (price < 10), "low")
            .when((price >= 10) & (price < 30), "mid")
            .when((price >= 30) & (price <= 100), "high"))


def quota_sample_by_price(spark: SparkSession, root: str, quotas=PRICE_STRATA, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exact quotas per price stratum among items with image vectors.

    Items are ordered by a seeded hash of their id, so the draw is the same
    on every run and on any partitioning.  ``row_number() <= quota`` is
    planned with a per-task group limit before the shuffle, so no stratum is
    gathered whole into one task.
    """
    images = load(spark, root, "image_vectors").select("appid")
    items = catalog(spark, root).select("appid", "price").join(images, "appid")
    s = items.select("appid", "price", price_stratum(F.col("price")).alias("stratum")).where(F.col("stratum").isNotNull())
    w = Window.partitionBy("stratum").orderBy(F.xxhash64("appid", F.lit(seed)), "appid")
    ranked = s.withColumn("_r", F.row_number().over(w))
    quota = F.lit(0)
    for name, q in quotas:
        quota = F.when(F.col("stratum") == name, F.lit(q)).otherwise(quota)
    # The literal bound lets Spark plan the per-task group limit; the
    # per-stratum quota then trims each stratum to its own size.
    largest = max(q for _, q in quotas)
    return (ranked.where(F.col("_r") <= F.lit(largest)).where(F.col("_r") <= quota)
            .select("stratum", "appid", "price"))


def cohort_filter(spark: SparkSession, root: str) -> DataFrame:
    ct = catalog_with_target(spark, root).join(features.engagement(spark, root).select("appid", "score"),
                                               "appid", "left")
    cohorts = F.array(
        F.when((F.col("price") > 0) & (F.col("price") <= 100), F.lit("paid")),
        F.when(F.col("reviews_30d") >= 10, F.lit("reviewed")),
        F.when(F.col("score") > 0, F.lit("engaged")))
    return ct.select("appid", F.explode(F.filter(cohorts, lambda c: c.isNotNull())).alias("cohort")) \
             .select("cohort", "appid")


def trim_outliers(spark: SparkSession, root: str, upper: float = 0.99) -> DataFrame:
    t = _targets(spark, root).select("appid", "price", "reviews_30d")
    p = t.agg(F.percentile(F.col("reviews_30d").cast("double"), upper).alias("p_r"),
              F.percentile(F.col("price"), upper).alias("p_p"))
    j = t.crossJoin(F.broadcast(p))
    kept = j.where((F.col("price") > 0) & (F.col("reviews_30d") < F.col("p_r")) & (F.col("price") < F.col("p_p")))
    return kept.select("appid", "price", F.col("reviews_30d").cast("bigint"))


def _count_in(col, values):
    return F.size(F.array_intersect(F.array_distinct(F.coalesce(F.col(col), F.array())),
                                    F.array(*[F.lit(v) for v in values])))


def summarize_flags(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    mp = _count_in("categories", MULTIPLAYER_CATEGORIES)
    st = _count_in("categories", STORE_CATEGORIES)
    cats = F.coalesce(F.col("categories"), F.array())
    controller = (F.when(F.array_contains(cats, "Full controller support"), 0)
                  .when(F.array_contains(cats, "Partial Controller Support"), 1).otherwise(2))
    return cat.select(
        "appid", F.when(mp > 0, 1).otherwise(0).cast("int").alias("multiplayer_any"), mp.cast("int").alias("multiplayer_count"),
        st.cast("int").alias("store_count"),
        F.when(st == 0, 0).when(st == len(STORE_CATEGORIES), 1).otherwise(2).cast("int").alias("store_code"),
        controller.cast("int").alias("controller"),
        F.size(F.array_distinct(F.coalesce(F.col("genres"), F.array()))).cast("int").alias("genre_count"))


def genre_combinations(spark: SparkSession, root: str, keep: int = 50) -> DataFrame:
    """Main-genre combination per item; the ``keep`` commonest keep their name.

    There are at most 2^7 combinations, so their ranking is a small table
    broadcast back to the items.
    """
    cat = catalog(spark, root)
    g = F.coalesce(F.col("genres"), F.array())
    present = F.array(*[F.when(F.array_contains(g, x), F.lit(x)) for x in MAIN_GENRES])
    combo = F.array_join(F.filter(present, lambda e: e.isNotNull()), "|")
    items = cat.select("appid", F.when(combo == "", "none").otherwise(combo).alias("combo"))
    counts = items.groupBy("combo").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("combo"))
    ranked = counts.select("combo", F.row_number().over(w).alias("_r"))
    j = items.join(F.broadcast(ranked), "combo")
    return j.select("appid", F.when(F.col("_r") <= keep, F.col("combo")).otherwise("other").alias("combo"))


def search_catalog(spark: SparkSession, root: str, q: str = "") -> DataFrame:
    cat = catalog(spark, root)
    hits = cat.where(F.lower(F.col("name")).contains(q.lower())) if q else cat
    lw = launch_windows(spark, root).select("appid", "up", "down")
    j = hits.select("appid", "name", "price").join(lw, "appid", "left")
    tot = F.col("up") + F.col("down")
    pct = F.when(tot > 0, F.floor((200 * F.col("up") + tot) / (2 * tot)))
    return j.select("appid", "name", "price", pct.cast("int").alias("positive_pct"))


def _ranked_input(spark, root) -> DataFrame:
    cat = features.stored_catalog(spark, root)
    ct = features.with_target(spark, root, cat)
    hist = history.history_wide(history.creator_history(ct, "reviews_30d"))
    return ct.join(hist, "appid", "left")


def spearman_matrix(spark: SparkSession, root: str, columns=RANKED_FEATURES) -> DataFrame:
    pairs = stats.spearman_pairs(_ranked_input(spark, root), list(columns))
    mirror = pairs.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "n", "rho")
    return pairs.unionByName(mirror).select("column_a", "column_b", F.col("n").cast("bigint"), "rho")


def target_correlation(spark: SparkSession, root: str, target: str = "reviews_30d") -> DataFrame:
    feats = [c for c in RANKED_FEATURES if c != target]
    pairs = stats.spearman_pairs(_ranked_input(spark, root), feats + [target], pairs=[(f, target) for f in feats])
    rows = []
    for r in pairs.collect():
        n, rho = int(r["n"]), r["rho"]
        t = p = None
        if rho is not None and n > 2:
            t = math.inf if abs(rho) >= 1 else rho * math.sqrt((n - 2) / (1 - rho * rho))
            if abs(rho) >= 1:
                t = math.copysign(math.inf, rho)
            p = t_two_sided_p(t, n - 2)
        rows.append((r["column_a"], n, rho, t, p))
    return spark.createDataFrame(rows, "feature string, n bigint, rho double, t double, p_value double")


def variance_inflation(spark: SparkSession, root: str, columns=VIF_FEATURES) -> DataFrame:
    cat = features.stored_catalog(spark, root)
    hist = history.history_wide(history.creator_history(cat, "price"))
    return stats.vif(cat.join(hist, "appid", "left"), list(columns))


def distribution_curves(spark: SparkSession, root: str, points: int = 99, grid: int = 128,
                        bins: int = 1024) -> DataFrame:
    """Q-Q points against the normal and a Gaussian kernel density curve.

    Q-Q: the sample percentiles at ``points`` equally spaced probabilities
    against the standard normal quantiles.  Density: a binned kernel estimate
    (Silverman bandwidth) on the logarithm of the distance from the smallest
    value, as both columns have long tails, given as density of the value
    itself.  Spark counts the ``bins``-bucket histogram; only that reaches the
    driver.  The input is stored once, as it is read four times.
    """
    df = features.stored_catalog_with_target(spark, root)
    probs = [(i + 0.5) / points for i in range(points)]
    rows = []
    for c in PROFILED:
        x = stats.num(c)
        s = df.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"),
                   stats.percentile_array(x, probs).alias("q"),
                   stats.percentile_array(x, (0.25, 0.75)).alias("iqr")).first()
        if not s["n"]:
            continue
        for p, qv in zip(probs, s["q"]):
            rows.append((c, "qq", float(normal_ppf(p)), float(qv)))
        lo, n = float(s["lo"]), int(s["n"])
        top = math.log1p(float(s["hi"]) - lo)
        width = top / bins if top > 0 else 1.0
        hist = (df.select(F.log1p(x - lo).alias("z")).where(F.col("z").isNotNull())
                .groupBy(F.least(F.floor(F.col("z") / width), F.lit(bins - 1)).alias("b"))
                .agg(F.count(F.lit(1)).alias("k")).collect())
        centers = np.array([(r["b"] + 0.5) * width for r in hist])
        counts = np.array([r["k"] for r in hist], dtype=float)
        sd = math.sqrt(np.average((centers - np.average(centers, weights=counts)) ** 2, weights=counts))
        iqr = math.log1p(s["iqr"][1] - lo) - math.log1p(s["iqr"][0] - lo)
        spread = min(sd, iqr / 1.34) if iqr > 0 else sd
        h = max(0.9 * spread * n ** (-0.2), width)
        zs = np.linspace(0, top + 4 * h, grid)[:, None]
        # What the kernel would spread below the smallest value is folded back above it.
        kernel = np.exp(-0.5 * ((zs - centers) / h) ** 2) + np.exp(-0.5 * ((zs + centers) / h) ** 2)
        dens = kernel @ counts / (n * h * math.sqrt(2 * math.pi)) / np.exp(zs[:, 0])
        rows.extend((c, "density", float(lo + a), float(b)) for a, b in zip(np.expm1(zs[:, 0]), dens))
    return spark.createDataFrame(rows, "column string, curve string, x double, y double")


def launch_rivals(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """How crowded each item's launch was: items released within ``days`` of it that share a main genre."""
    return rivals.launch_rivals(catalog_with_target(spark, root), MAIN_GENRES, days)
