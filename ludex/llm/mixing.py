"""Mixing sources to target weights.

Each source gets a share of a word budget in proportion to its weight, but
never more than ``max_epochs`` times its own words.  What capped sources cannot
take is shared out again by weight until no source is above its cap.  The
targets are then met by repetition: every document of a source is taken a whole
number of times, and one more pass over a seeded shuffle of the source stops,
inside a document if need be, where the target is reached.

Null sources form a source of their own.  Null texts count no words.  Repeated
rows are kept and taken alike.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.plans.store import persist_table

WORD = r"[^\x20\x09-\x0D]++"
#: The shuffled order of a source is cut into so many ranges, of which one is looked at row by row.
ORDER_RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights=(1, 2, 3)) -> DataFrame:
    """Weights dealt in turn to the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (place % len(weights) + 1).cast("int")))


def water_level(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """Words per unit of weight at which the targets add up to ``budget``.

    A source is capped when its level, cap over weight, is reached.  Each step
    sums the caps reached so far and shares the rest among the others; only
    those two sums leave the cluster.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        capped, open_weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                          F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            return float("inf") if capped is not None else 0.0
        risen = (budget - capped) / open_weight
        if risen <= level * (1 + 1e-12):
            return level
        level = risen


def plan_mix(spark: SparkSession, docs: DataFrame, weigh=cyclic_weights, share: float = 1.0,
             max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """One row per source: its size, target, whole repeats and where the last, partial pass ends."""
    sized = persist_table(spark, docs.select("source", _order(docs, seed).alias("at"), word_count(docs.text).alias("size")),
                          "mix-sizes")
    bucket = F.pmod(F.shiftrightunsigned("at", 20), F.lit(ORDER_RANGES))
    buckets = persist_table(spark, sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size")),
                            "mix-buckets")
    sources = persist_table(spark, weigh(buckets.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, share * total, max_epochs)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    # A part of the last pass is a number of words; of a full pass nothing is left over.
    targets = (sources.withColumn("target", F.when(F.col("source_size") == 0, 0.0).otherwise(F.least(cap, F.col("weight") * F.lit(level))))
               .withColumn("whole", F.when(F.col("source_size") == 0, 0).otherwise(F.floor(F.col("target") / F.col("source_size"))).cast("long"))
               .withColumn("rest", F.greatest(F.lit(0), F.round("target").cast("long") - F.col("whole") * F.col("source_size"))))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("bucket")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = (buckets.withColumn("before", before).alias("b")
            .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
            .where("rest > before and rest <= before + size")
            .select("b.source", "bucket", (F.col("rest") - F.col("before")).alias("left")))
    # Within the range that holds the end, rows with one place in the order are copies and share what is left.
    near = (sized.withColumn("bucket", bucket).alias("s")
            .join(ends.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")) & (F.col("s.bucket") == F.col("e.bucket")))
            .groupBy("s.source", "at", "left").agg(F.sum("s.size").alias("size"), F.count("*").alias("rows"))
            .withColumn("before", F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("at")
                                                                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .where("left > before and left <= before + size")
            .select("source", F.col("at").alias("end_at"), F.expr("(left - before) div rows").alias("end_words")))
    out = (targets.alias("t").join(near.alias("n"), F.col("t.source").eqNullSafe(F.col("n.source")), "left")
           .select("t.source", "source_size", "target", "whole", "rest", "end_at", "end_words",
                   F.pmod(F.shiftrightunsigned("end_at", 20), F.lit(ORDER_RANGES)).alias("end_bucket")))
    return persist_table(spark, out, "mix-plan")


def mix(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """``docs`` with, in a struct column ``mix``, how often each row is taken.

    ``size``: its words; ``whole``: full repeats; ``part``: words of one more,
    partial repeat; ``source_size`` and ``target``: those of its source.
    ``options`` are those of ``plan_mix``.
    """
    seed = options.get("seed", 17)
    plan = plan_mix(spark, docs, **options).select(F.struct("*").alias("_plan"))
    at = _order(docs, seed)
    bucket = F.pmod(F.shiftrightunsigned(at, 20), F.lit(ORDER_RANGES))
    end = F.struct(F.col("_plan.end_bucket"), F.col("_plan.end_at"))
    here = F.struct(bucket.alias("end_bucket"), at.alias("end_at"))
    size = F.col("_size")
    part = (F.when(F.col("_plan.end_at").isNull(), 0).when(here < end, size)
            .when(here == end, F.least(size, F.col("_plan.end_words"))).otherwise(0)).cast("long")
    return (docs.withColumn("_size", word_count(docs.text))
            .join(plan, docs.source.eqNullSafe(F.col("_plan.source")))
            .withColumn("mix", F.struct(size.alias("size"), F.col("_plan.whole").alias("whole"), part.alias("part"),
                                        F.col("_plan.source_size").alias("source_size"), F.col("_plan.target").alias("target")))
            .drop("_size", "_plan"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: one row per repeat, the text of a partial one cut after its last taken word."""
    columns = [c for c in mixed.columns if c != "mix"]
    whole, part = F.col("mix.whole"), F.col("mix.part")
    # Documents without a word have no size to repeat by; they follow their source's whole passes.
    copies = whole + F.when(part > 0, 1).otherwise(0)
    cut = F.array_join(F.slice(F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, part.cast("int")), "")
    rows = mixed.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    text = F.when((F.col("_copy") > whole) & (part < F.col("mix.size")), cut).otherwise(F.col("text"))
    return rows.withColumn("text", text).select(*columns)


def _order(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), docs.doc_id)
