"""Creator track records: how many earlier items a creator released, and the
moving average and maximum of a value over them.

For each creator, items are ordered by ``(release_date, name, appid)``.  Row
``i`` gets:

* ``prior_count`` = i - 1 and ``is_first`` = 1 when it is 0;
* ``prior_ema`` = e(i-1) where e1 = x1 and ei = a*xi + (1-a)*e(i-1) (0 first);
* ``prior_max`` = maximum of earlier values (0 first).

Null values count as 0.  A null creator belongs to no group.

Scale: a single creator may own a large share of the catalogue, so the scan
is done in two levels instead of one window per creator.  Level one windows
over ``(creator, release_date)`` groups; level two windows over one summary
row per group, whose number per creator is bounded by the number of distinct
release dates.  The exponential average is a linear recurrence, so a group
summary (row count, decayed sum) carries it across groups exactly; frames are
cut where the decay makes older terms smaller than 2**-64 of the value range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPS = 2.0 ** -64


def frame_rows(alpha: float) -> int:
    """Rows after which ``(1-alpha)**rows`` drops below ``EPS``."""
    if alpha >= 1.0:
        return 1
    return max(1, math.ceil(math.log(EPS) / math.log(1.0 - alpha)))


def _decayed_sum(list_col, alpha: float):
    """alpha * sum (1-alpha)**(k-j) x_j over a list in order (0 for empty)."""
    return F.aggregate(list_col, F.lit(0.0),
                       lambda acc, x: acc * F.lit(1.0 - alpha) + F.lit(alpha) * x)


def track_record(df: DataFrame, entity: str, value: str, key: str = "appid",
                 coarse: str = "release_date", fine: tuple = ("name",), alpha: float = 0.5,
                 prefix: str = "prior_") -> DataFrame:
    """Per row of ``df``: key, creator and the four history columns."""
    T = frame_rows(alpha)
    base = df.select(F.col(key), F.col(entity).alias("creator"), F.col(coarse).alias("_c"),
                     *[F.col(f).alias(f"_f{i}") for i, f in enumerate(fine)],
                     F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("_x"))
    named = base.where(F.col("creator").isNotNull())
    orphans = base.where(F.col("creator").isNull())

    fine_order = [F.col(f"_f{i}").asc_nulls_last() for i in range(len(fine))] + [F.col(key).asc()]
    wl = Window.partitionBy("creator", "_c").orderBy(*fine_order)
    wl_all = Window.partitionBy("creator", "_c")
    rows = named.select(
        key, "creator", "_c", "_x",
        F.row_number().over(wl).alias("_k"),
        F.count(F.lit(1)).over(wl_all).alias("_m"),
        _decayed_sum(F.collect_list("_x").over(wl.rowsBetween(-(T - 1), 0)), alpha).alias("_lk"),
        _decayed_sum(F.collect_list("_x").over(wl.rowsBetween(-T, -1)), alpha).alias("_lprev"),
        F.max("_x").over(wl.rowsBetween(Window.unboundedPreceding, -1)).alias("_lmax"),
        F.max("_x").over(wl_all).alias("_gmax"),
    )
    groups = rows.where(F.col("_k") == F.col("_m")).select(
        "creator", "_c", "_m", F.col("_lk").alias("_s"), "_gmax")
    firsts = rows.where(F.col("_k") == 1).select("creator", "_c", F.col("_x").alias("_gx1"))
    groups = groups.join(firsts, ["creator", "_c"])

    wg = Window.partitionBy("creator").orderBy(F.col("_c").asc_nulls_last())
    before = wg.rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_ca", F.sum("_m").over(wg.rowsBetween(Window.unboundedPreceding, 0)))
    groups = groups.select(
        "creator", "_c", "_m", "_s", "_gmax",
        F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_cb"),
        F.max("_gmax").over(before).alias("_maxb"),
        F.first("_gx1").over(wg.rowsBetween(Window.unboundedPreceding, 0)).alias("_x1"),
        F.collect_list(F.struct("_s", "_ca")).over(wg.rowsBetween(-T, -1)).alias("_prev"),
    )
    # State after all earlier groups: (1-a)^C * x1 + sum S_g * (1-a)^(C - C_after(g)).
    d = 1.0 - alpha
    state = F.pow(F.lit(d), F.col("_cb")) * F.col("_x1") + F.aggregate(
        F.col("_prev"), F.lit(0.0),
        lambda acc, g: acc + g["_s"] * F.pow(F.lit(d), F.col("_cb") - g["_ca"]))
    groups = groups.select("creator", "_c", "_cb", "_maxb", state.alias("_state"))

    out = rows.join(groups, ["creator", "_c"])
    count = (F.col("_cb") + F.col("_k") - 1).cast("int")
    ema = F.when(count == 0, F.lit(0.0)).otherwise(
        F.pow(F.lit(d), F.col("_k") - 1) * F.col("_state") + F.col("_lprev"))
    mx = F.coalesce(F.greatest(F.col("_maxb"), F.col("_lmax")), F.lit(0.0))
    named_out = out.select(key, "creator", count.alias(f"{prefix}count"),
                           F.when(count == 0, 1).otherwise(0).cast("int").alias("is_first"),
                           ema.alias(f"{prefix}ema"), mx.alias(f"{prefix}max"))
    orphan_out = orphans.select(key, "creator", F.lit(None).cast("int").alias(f"{prefix}count"),
                                F.lit(0).alias("is_first"), F.lit(0.0).alias(f"{prefix}ema"),
                                F.lit(0.0).alias(f"{prefix}max"))
    return named_out.unionByName(orphan_out)


def creator_history(catalog: DataFrame, value: str, roles=("developer", "publisher"),
                    key: str = "appid") -> DataFrame:
    """Long table: one row per item and creator role."""
    parts = []
    for role in roles:
        tr = track_record(catalog, role, value, key=key)
        parts.append(tr.select(key, F.lit(role).alias("role"), "creator", "prior_count",
                               "is_first", "prior_ema", "prior_max"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_wide(history_long: DataFrame, key: str = "appid") -> DataFrame:
    """One row per item with ``dev_`` and ``pub_`` history columns."""
    cols = ["prior_count", "is_first", "prior_ema", "prior_max"]
    aggs = []
    for role, pfx in (("developer", "dev_"), ("publisher", "pub_")):
        for c in cols:
            aggs.append(F.max(F.when(F.col("role") == role, F.col(c))).alias(pfx + c))
    return history_long.groupBy(key).agg(*aggs)


def mutual_fill(wide: DataFrame) -> DataFrame:
    """Drop items with no history on either side; copy one side to the other.

    When one side's count is null all four of its columns come from the other
    side (``coalesce`` would not do: three of them are 0, not null).
    """
    cols = ["prior_count", "is_first", "prior_ema", "prior_max"]
    kept = wide.where(F.col("dev_prior_count").isNotNull() | F.col("pub_prior_count").isNotNull())
    sel = ["appid"]
    for own, other in (("dev_", "pub_"), ("pub_", "dev_")):
        for c in cols:
            sel.append(F.when(F.col(own + "prior_count").isNull(), F.col(other + c))
                       .otherwise(F.col(own + c)).alias(own + c))
    return kept.select(*sel)


def lookup_history(ids: DataFrame, stored: DataFrame, key: str = "appid", order_col: str | None = None) -> DataFrame:
    """Stored history for ids to score; ids without a stored row get 0 in all columns.

    The first stored row per id wins (by ``order_col`` when given); stored
    nulls stay null thanks to a match marker.
    """
    value_cols = [c for c in stored.columns if c not in (key, order_col)]
    if order_col:
        first = stored.groupBy(key).agg(F.min_by(F.struct(*value_cols), F.col(order_col)).alias("_v"))
    else:
        first = stored.groupBy(key).agg(F.first(F.struct(*value_cols)).alias("_v"))
    first = first.select(key, "_v.*", F.lit(True).alias("_hit"))
    j = ids.select(key).join(first, key, "left")
    sel = [key]
    for c in value_cols:
        zero = F.lit(0.0) if dict(stored.dtypes)[c] == "double" else F.lit(0)
        sel.append(F.when(F.col("_hit").isNull(), zero.cast(dict(stored.dtypes)[c])).otherwise(F.col(c)).alias(c))
    return j.select(*sel)
