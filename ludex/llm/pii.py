"""Personal data by fixed forms and by learned contexts.

E-mail addresses, IP addresses, card numbers and phone numbers in their strict
forms are found first.  They are the seeds: the words in front of them become
lexical patterns, and the same patterns stand before other, looser number
groups.  Patterns and the values they introduce form a graph over which trust
is passed back and forth; a pattern is trusted by the share of its values that
are trusted, and a value by the patterns that introduce it.  Values that end up
behind trusted patterns are personal data too, of the pattern's kind if they can
have its form.

Null texts are empty and hold nothing.  Repeated rows are searched alike.  An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans.store import persist_table

KINDS = ("email", "ip", "card", "phone")
#: One match starts at most once in each run of characters it could start in; \G lets one follow another directly.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Whole digit groups of 14 to 19 digits; longer and shorter groups are no cards.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Number groups in a looser form, which only a trusted context makes personal data.
LOOSE = r"(?<![0-9A-Za-z@._%+-])(?<![0-9][\x20-])[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![\x20().-]{0,2}[0-9])"
#: Matches whose places are added up in one array.
RUN = 256
#: Characters before a value in which its two words of context are looked for.
REACH = 64


def _needs(text: Column, kind: str) -> Column:
    return text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else text.rlike("[0-9]{2}|[0-9][ .-][0-9]")


def _luhn(digits: Column) -> Column:
    def step(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = d * 2
        return total + F.when(i % 2 == 1, d).when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def find_matches(text: Column, pattern: str) -> Column:
    """All matches as structs of ``start``, ``end`` (code points, end exclusive) and ``value``."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")), lambda x: x["value"].isNotNull())
    kind = "array<struct<start:int,end:int,value:string>>"
    length = lambda x: x["gap"] + F.length(x["value"])

    def add(a: Column, x: Column) -> Column:
        start = a["at"] + x["gap"]
        end = start + F.length(x["value"])
        return F.struct(end.alias("at"), F.array_append(a["found"], F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))).alias("found"))
    # An array is copied whenever something is appended, so each holds no more than RUN matches and starts from the sum before it.
    first = F.sequence(F.lit(0), F.size(pairs), F.lit(RUN))
    runs = F.transform(first, lambda i: F.slice(pairs, i + 1, F.lit(RUN)))
    sizes = F.transform(runs, lambda r: F.aggregate(r, F.lit(0), lambda a, x: a + length(x)))
    whole = F.arrays_zip(runs.alias("run"), sizes.alias("size"))

    def join(a: Column, r: Column) -> Column:
        return F.struct((a["at"] + r["size"]).alias("at"), F.array_append(a["found"], F.aggregate(
            r["run"], F.struct(a["at"].alias("at"), F.array().cast(kind).alias("found")), add, lambda b: b["found"])).alias("found"))
    return F.aggregate(whole, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found")), join, lambda a: F.flatten(a["found"]))


def strict_spans(text: Column) -> Column:
    """The strict forms as structs of ``start``, ``rank`` (place in KINDS), ``end`` and ``value``, in that order."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")

    def of(rank: int, kind: str) -> Column:
        valid = F.filter(find_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.when(_needs(text, kind), F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["value"].alias("value")))).otherwise(none)
    return F.array_sort(F.concat(*[of(rank, kind) for rank, kind in enumerate(KINDS)]))


def _can_be(value: Column, rank: Column) -> Column:
    """Whether a loose number group can be of the kind that its context introduces: never an address with letters."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    forms = {"ip": value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "card": digits >= 12, "phone": digits <= 15}
    return F.coalesce(*[F.when(rank == KINDS.index(kind), form) for kind, form in forms.items()], F.lit(False))


def _context(text: Column, start: Column) -> Column:
    """The two words before ``start`` in lower case, null where there are fewer."""
    before = F.substring(text, F.greatest(start - REACH, F.lit(0)) + 1, F.least(start, F.lit(REACH)))
    return F.nullif(F.lower(F.regexp_extract(before, r"([^\s]+\s+[^\s]+)\s+[(]?$", 1)), F.lit(""))


def trusted_contexts(spark: SparkSession, graph: DataFrame, rounds: int = 3, min_trust: float = 0.8, min_values: int = 5) -> DataFrame:
    """Pairs of ``context`` and ``rank`` whose values can be trusted to be of that kind.

    ``graph`` has one row per context and value; ``rank`` is null for values of
    unknown kind.  A context needs ``min_values`` distinct trusted values, whether
    of strict form or trusted because other contexts introduce them.
    """
    edges = persist_table(spark, graph.groupBy("context", "value").agg(F.min("rank").alias("rank")), "pii-graph")
    sums = edges.groupBy("context").agg(F.count("*").alias("n"), *[F.sum((F.col("rank") == r).cast("int")).alias(f"k{r}") for r in range(len(KINDS))])
    contexts = persist_table(spark, sums.select("context", "n", F.inline(F.array(*[
        F.struct(F.lit(r).alias("kind"), F.coalesce(f"k{r}", F.lit(0)).alias("seeds")) for r in range(len(KINDS))]))).where(f"n >= {min_values}"), "pii-contexts")
    trust = contexts.where(f"seeds >= {min_values}").withColumn("trust", F.col("seeds") / F.col("n"))
    unknown = edges.where("rank is null")
    for _ in range(rounds):
        # A value is as sure as its contexts together: one minus the chance that all of them err.
        errs = trust.select("context", "kind", F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6))).alias("errs"))
        values = unknown.join(errs, "context").groupBy("value", "kind").agg(F.sum("errs").alias("all_err"))
        # What a context adds to its own values counts for it only as far as it has seeds.
        others = 1 - F.exp(F.col("all_err") - F.coalesce("errs", F.lit(0.0)))
        gained = unknown.join(values, "value").join(errs, ["context", "kind"], "left").groupBy("context", "kind").agg(
            F.sum(others).alias("others"), F.sum(1 - F.exp("all_err") - others).alias("own"), F.count_if(others >= min_trust).alias("found"))
        known = contexts.join(gained, ["context", "kind"], "left").fillna(0, ["others", "own", "found"])
        trust = persist_table(spark, known.where(F.col("seeds") + F.col("found") >= min_values).select("context", "n", "kind", "seeds", F.least(
            F.lit(1.0), (F.col("seeds") + F.col("others") + F.col("own") * F.col("seeds") / F.col("n")) / F.col("n")).alias("trust")), "pii-trust")
    best = trust.where(F.col("trust") >= min_trust).groupBy("context").agg(F.max(F.struct("trust", -F.col("kind"))).alias("best"))
    return best.select("context", (-F.col("best").getField("col2")).alias("rank"))


def find_personal_data(spark: SparkSession, docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), **options) -> DataFrame:
    """The ``keep`` columns as a struct ``kept``, with the ``strict`` and ``learned`` spans of every row."""
    bare = lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "value")])
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    texts = docs.select(F.struct(*[docs[c] for c in keep]).alias("kept"), F.coalesce(docs.text, F.lit("")).alias("text"))
    spans = texts.withColumn("strict", strict_spans(F.col("text"))).withColumn(
        "loose", F.when(F.col("text").rlike("[0-9]"), find_matches(F.col("text"), LOOSE)).otherwise(none))
    apart = lambda m: ~F.exists("strict", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    context = lambda s: _context(F.col("text"), s["start"]).alias("context")
    spans = persist_table(spark, spans.select(
        F.monotonically_increasing_id().alias("row"), "kept",
        F.transform("strict", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "value")], context(s))).alias("strict"),
        F.transform(F.filter("loose", apart), lambda m: F.struct(*[m[c].alias(c) for c in ("start", "end", "value")], context(m))).alias("loose")), "pii-spans")
    seeds = spans.select(F.inline("strict")).where("context is not null").select("context", "value", "rank")
    others = persist_table(spark, spans.select("row", F.inline("loose")).where("context is not null"), "pii-loose")
    contexts = trusted_contexts(spark, seeds.unionByName(others.select("context", "value", F.lit(None).cast("int").alias("rank"))), **options)
    learned = others.join(contexts, "context").where(_can_be(F.col("value"), F.col("rank"))).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "value"))).alias("learned"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    return spans.join(learned, "row", "left").select("kept", F.transform("strict", bare).alias("strict"), F.coalesce("learned", empty).alias("learned"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span, overlapping ones as one, replaced by its kind in brackets."""
    names = F.array(*map(F.lit, KINDS))

    def step(a: Column, s: Column) -> Column:
        inside = s["start"] < a["at"]
        added = F.when(inside, a["out"]).otherwise(F.concat(
            a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.get(names, s["rank"]), F.lit("]")))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), added.alias("out"))
    cut = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                      lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
