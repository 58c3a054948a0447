"""Quality rules with thresholds that adapt to each language and source.

Fixed rules reject texts that are too short or repeat themselves.  The other
limits are learned: the measures of all documents are summed up in mergeable
quantile sketches per language and source, and a document is rejected when it
lies far outside the middle half of its own group.  Sketches of small groups
are merged into one per language.

Null texts have no words.  Null languages and sources form groups of their own.
Repeated rows are judged alike.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans.store import persist_table

SPACES = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Per measure: the upper limit of groups whose middle half is one value and tells nothing of how far texts differ.
#: A high quantile would not do there, since more than one text in a hundred may be junk.
FIXED_LIMITS = {"symbol_share": 0.25, "word_length": 12.0, "dup_line_share": 0.5}


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES + "+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight that the text holds at least twice."""
    def covered(windows: Column) -> Column:
        def flagged(placed: Column) -> Column:
            return F.sort_array(F.filter(F.transform(placed, lambda x, i: F.when(
                (F.get(placed, i - 1)["h"] == x["h"]) | (F.get(placed, i + 1)["h"] == x["h"]), x["i"])), lambda x: x.isNotNull()))
        at = _let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), flagged)
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                           lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
                           lambda a: a["n"])

    def count(ws: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(ws) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(ws, i, WINDOW)))
        return F.when(F.size(ws) > WINDOW, _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)
    return _let(words, count).cast("long")


def measures(text: Column) -> dict[str, Column]:
    plain = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(plain, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": _let(words_of(text), F.size).cast("long"),
        "word_chars": F.length(F.translate(plain, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.length(plain) - F.length(F.translate(plain, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words_of(text)),
    }


def limits(spark: SparkSession, measured: DataFrame, reach: float = 6.0, min_group: int = 200) -> DataFrame:
    """Upper limits per language and source: upper quartile plus ``reach`` times the middle half's width."""
    names = list(FIXED_LIMITS)
    groups = persist_table(spark, measured.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(c)).alias(c) for c in names]), "quality-sketches")
    by_lang = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(F.col(c)).alias(f"lang_{c}") for c in names])

    def limit(name: str) -> Column:
        sketch = F.when(F.col("n") >= min_group, F.col(name)).otherwise(F.col(f"lang_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return F.when(high > low, high + reach * (high - low)).otherwise(F.lit(FIXED_LIMITS[name])).alias(f"max_{name}")
    joined = groups.alias("g").join(by_lang.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
    return persist_table(spark, joined.select("g.lang", "source", *map(limit, names)), "quality-limits")


def judge(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """One row per document: its measures, whether the fixed rules fail it, and whether it is kept."""
    base = docs.select("doc_id", "lang", "source", *[c.alias(k) for k, c in measures(docs.text).items()])
    n = F.greatest(F.col("n_words"), F.lit(1))
    measured = persist_table(spark, base.withColumns({
        "symbol_share": F.col("n_symbols") / n, "word_length": F.col("word_chars") / n,
        "dup_line_share": F.col("n_dup_lines") * 8 / n}), "quality-measures")
    bounds = limits(spark, measured, **options)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    outside = F.lit(False)
    for name in FIXED_LIMITS:
        outside = outside | F.coalesce(F.col(name) > F.col(f"max_{name}"), F.lit(False))
    joined = measured.alias("m").join(bounds.alias("b"), F.col("m.lang").eqNullSafe(F.col("b.lang"))
                                      & F.col("m.source").eqNullSafe(F.col("b.source")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~outside).alias("kept"),
                         *[f"max_{c}" for c in FIXED_LIMITS])
