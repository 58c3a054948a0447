"""Review text: markup stripping, folding, tokens, roots, nouns, n-gram counts,
TF-IDF, lexicon sentiment and length statistics.

Per-review work is array expressions on the review's own row (no shuffle);
lookups against the lexicon are ordinary joins, which Spark broadcasts when
the lexicon side is small and shuffles otherwise.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.catalog import col_

# Punctuation kept by folding (everything else that is not a letter, digit or
# white space becomes a space).
KEPT_PUNCTUATION = ".,!?\"'()$%;-&/"
NEGATOR = "not"
NEGATION_FACTOR = -0.5


def _fold_table() -> tuple[str, str]:
    """Translation table from accented Latin letters and full-width forms to
    plain letters, derived from Unicode decompositions."""
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        d = unicodedata.normalize("NFKD", ch)
        if len(d) > 1 and d[0].isascii() and d[0].isalpha() and all(unicodedata.combining(c) for c in d[1:]):
            src.append(ch)
            dst.append(d[0])
    for cp in range(0xFF01, 0xFF5F):
        src.append(chr(cp))
        dst.append(chr(cp - 0xFEE0))
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()


def strip_markup(c) -> Column:
    """Links ('http' and the non-space run after it) and one-line ``[...]``
    spans removed, white space collapsed and trimmed."""
    x = F.regexp_replace(col_(c), r"(?U)http\S+", "")
    x = F.regexp_replace(x, r"\[.*?\]", "")
    # Runs of white space, but for single spaces, which stay as they are.
    x = F.regexp_replace(x, r"(?U)[\s&&[^ ]]\s*| \s+", " ")
    return F.trim(x)


def fold(c) -> Column:
    """Accents and full-width forms folded, other symbols spaced out, lower-cased."""
    x = col_(c)
    folded = F.translate(F.regexp_replace(x, r"\p{M}+", ""), FOLD_FROM, FOLD_TO)
    # Texts of plain characters, one byte each, have nothing to fold.
    x = F.when(F.octet_length(x) == F.char_length(x), x).otherwise(folded)
    kept = r"\p{L}\p{Nd}" + "".join("\\" + ch if ch in "\\-[]^" else ch for ch in KEPT_PUNCTUATION)
    # Runs of white space and other symbols, but for single spaces.
    x = F.regexp_replace(x, rf"(?U)[^{kept} ][^{kept}]*| [^{kept}]+", " ")
    return F.lower(F.trim(x))


def strip_and_fold(reviews: DataFrame, text: str = "text", keep=("review_id",)) -> DataFrame:
    """``keep`` columns with the stripped text and its folded form."""
    keep = list(keep)
    stripped = strip_markup(text)
    return reviews.select(*keep, stripped.alias("stripped")).select(
        *keep, "stripped", fold("stripped").alias("folded"))


def letter_tokens(c) -> Column:
    """Words of a-z only: other characters are deleted, then split on white space."""
    x = F.regexp_replace(col_(c), r"(?U)[^a-z\s]", "")
    return F.filter(F.split(x, r"(?U)\s+"), lambda t: t != F.lit(""))


def token_arrays(folded: DataFrame, stop_words: DataFrame, text: str = "folded") -> DataFrame:
    """Per review, its a-z tokens without stop words, in order.

    Tokens are exploded with their original position, stop words removed by
    an anti join, and the array regrouped per review (a review is one group
    of bounded size) with positions renumbered from 0.
    """
    toks = folded.select("review_id", F.posexplode(letter_tokens(text)).alias("_p", "token"))
    stops = stop_words.select(F.col("word").alias("token")).distinct()
    kept = toks.join(stops, "token", "left_anti")
    grouped = kept.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct("_p", "token"))).alias("_t"))
    return grouped.select("review_id", F.transform("_t", lambda e: e["token"]).alias("tokens"))


def tokens_long(arrays: DataFrame) -> DataFrame:
    return arrays.select("review_id", F.posexplode("tokens").alias("position", "token")).select(
        "review_id", F.col("position").cast("int"), "token")


def stop_words(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("is_stop")).select("word").distinct()


def lemma_map(lexicon: DataFrame) -> DataFrame:
    """word -> smallest lemma over the languages that list the word."""
    return lexicon.groupBy("word").agg(F.min("lemma").alias("lemma"))


def with_roots(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    j = tokens.join(lemma_map(lexicon).withColumnRenamed("word", "token"), "token", "left")
    return j.select("review_id", "position", "token", F.coalesce("lemma", "token").alias("root"))


def noun_roots(roots: DataFrame, lexicon: DataFrame, min_nouns: int = 5) -> DataFrame:
    nouns = lexicon.where(F.col("pos") == "NOUN").select(F.col("word").alias("token")).distinct()
    j = roots.join(nouns, "token", "left_semi")
    g = j.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct("position", "root"))).alias("_n"))
    out = g.select("review_id", F.transform("_n", lambda e: e["root"]).alias("nouns"))
    return out.where(F.size("nouns") >= min_nouns)


def mentioned_nouns(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``review_id`` and each root of a noun in its text, once however often it occurs.

    Only words of the lexicon can be nouns, so all others are dropped before anything is shuffled.
    """
    nouns = lexicon.groupBy("word").agg(F.min("lemma").alias("lemma"), F.bool_or(F.col("pos") == "NOUN").alias("noun"), F.bool_or("is_stop").alias("stop"))
    nouns = nouns.where("noun and not coalesce(stop, false)").select("word", F.coalesce("lemma", "word").alias("root"))
    words = strip_and_fold(reviews).select("review_id", F.explode(F.array_distinct(letter_tokens("folded"))).alias("word"))
    return words.join(nouns, "word").select("review_id", "root").distinct()


def item_strengths(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How positive the reviews of an item that mention a thing are, against all its reviews."""
    positive = F.coalesce(F.col("is_positive"), F.lit(False)).cast("int")
    verdicts = reviews.select("review_id", "appid", positive.alias("positive"))
    shares = verdicts.groupBy("appid").agg(F.avg("positive").alias("item_share"))
    found = mentioned_nouns(reviews, lexicon).join(verdicts, "review_id").groupBy("appid", "root").agg(
        F.count("*").alias("mentions"), F.avg("positive").alias("positive_share"))
    return found.join(shares, "appid").select("appid", "root", "mentions", "positive_share", "item_share")


def with_bigrams(tokens_col: str = "tokens") -> Column:
    """Tokens followed by adjacent pairs joined by a space, as (n, term) structs."""
    t = F.col(tokens_col)
    uni = F.transform(t, lambda x: F.struct(F.lit(1).alias("n"), x.alias("term")))
    bi = F.transform(F.sequence(F.lit(1), F.greatest(F.size(t) - 1, F.lit(0))),
                     lambda i: F.struct(F.lit(2).alias("n"), F.concat_ws(" ", F.get(t, i - 1), F.get(t, i)).alias("term")))
    bi = F.when(F.size(t) >= 2, bi).otherwise(F.array().cast("array<struct<n:int,term:string>>"))
    return F.concat(uni, bi)


def top_terms_by(arrays: DataFrame, by: list, top: int = 100) -> DataFrame:
    """Occurrences of unigrams and bigrams per group; top counts per group and n.

    Counting is a partial aggregate; the ranking filter is planned with a
    per-task group limit, so only ``top`` candidates per task are shuffled.
    """
    terms = arrays.select(*by, F.explode(with_bigrams()).alias("_t")).select(*by, "_t.n", "_t.term")
    counts = terms.groupBy(*by, "n", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy(*by, "n").orderBy(F.col("occurrences").desc(), F.col("term"))
    r = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return r.select(*by, F.col("n").cast("int"), F.col("rank").cast("int"), "term", "occurrences")


def word_runs(c) -> Column:
    """Maximal runs of two or more word characters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(r"(?U)(\w\w+)"), 1)


def count_vectorize(folded: DataFrame, text: str = "folded", min_df: int = 5, max_df_share: float = 0.75,
                    max_terms: int = 5000) -> DataFrame:
    """Counts of kept unigrams and bigrams per review.

    The vocabulary is fitted from document frequencies: terms in at least
    ``min_df`` reviews and at most ``max_df_share`` of them, then the
    ``max_terms`` most frequent (global top-k).  The kept vocabulary has at
    most ``max_terms`` rows and is broadcast back to the terms, so that only
    kept ones are shuffled by review.
    """
    arrays = folded.select("review_id", word_runs(text).alias("tokens"))
    terms = arrays.select("review_id", F.transform(with_bigrams(), lambda t: t["term"]).alias("terms"))
    # Every occurrence, and each term once more for its review.  Lists are taken apart with
    # empty ones: the filter on them would take the text apart again for every term.
    seen = F.concat(*[F.transform(of, lambda t: F.struct(t.alias("term"), F.lit(once).alias("once")))
                      for once, of in ((0, F.col("terms")), (1, F.array_distinct("terms")))])
    n_reviews = folded.agg(F.count(F.lit(1)).alias("_n"))
    stats = terms.select(F.inline_outer(seen)).where(F.col("term").isNotNull()).groupBy("term").agg(F.sum("once").alias("df"), F.count_if(F.col("once") == 0).alias("tf"))
    stats = stats.crossJoin(F.broadcast(n_reviews)).where(
        (F.col("df") >= min_df) & (F.col("df") <= max_df_share * F.col("_n")))
    vocab = stats.orderBy(F.col("tf").desc(), F.col("term")).limit(max_terms).select("term")
    kept = terms.select("review_id", F.explode_outer("terms").alias("term")).join(F.broadcast(vocab), "term")
    return kept.groupBy("review_id", "term").agg(F.count(F.lit(1)).cast("int").alias("count"))


def tfidf(counts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Smoothed IDF weights, L2-normalised per review.

    All ``reviews`` count towards the IDF, also those without a kept term.
    Document frequencies come from the count table; their table is bounded by
    the vocabulary, so it is sent to every task.
    """
    n = reviews.agg(F.count(F.lit(1)).alias("_n"))
    df_ = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df_.crossJoin(F.broadcast(n)).select(
        "term", (F.log((1 + F.col("_n")) / (1 + F.col("df"))) + 1).alias("idf"))
    raw = counts.join(F.broadcast(idf), "term").select("review_id", "term", (F.col("count") * F.col("idf")).alias("raw"))
    w = Window.partitionBy("review_id")
    return raw.select("review_id", "term", (F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(w))).alias("weight"))


def distinctive_terms(weights: DataFrame, verdicts: DataFrame, top: int = 100) -> DataFrame:
    """Mean weight difference of positive minus negative reviews per term, over all reviews."""
    j = weights.join(verdicts.select("review_id", "is_positive"), "review_id")
    n = verdicts.agg(
        F.count(F.when(F.col("is_positive"), 1)).alias("_np"),
        F.count(F.when(~F.col("is_positive"), 1)).alias("_nn"))
    sums = j.groupBy("term").agg(F.sum(F.when(F.col("is_positive"), F.col("weight")).otherwise(0.0)).alias("_sp"),
                                 F.sum(F.when(~F.col("is_positive"), F.col("weight")).otherwise(0.0)).alias("_sn"))
    d = sums.crossJoin(F.broadcast(n)).select(
        "term", (F.coalesce(F.try_divide("_sp", "_np"), F.lit(0.0))
                 - F.coalesce(F.try_divide("_sn", "_nn"), F.lit(0.0))).alias("diff"))
    pos = d.withColumn("rank", F.row_number().over(Window.orderBy(F.col("diff").desc(), F.col("term"))))
    neg = d.withColumn("rank", F.row_number().over(Window.orderBy(F.col("diff").asc(), F.col("term"))))
    pos = pos.where(F.col("rank") <= top).select(F.lit("positive").alias("side"), "rank", "term", "diff")
    neg = neg.where(F.col("rank") <= top).select(F.lit("negative").alias("side"), "rank", "term", "diff")
    return pos.unionByName(neg).select("side", F.col("rank").cast("int"), "term", "diff")


def word_count(c) -> Column:
    t = F.trim(F.regexp_replace(col_(c), r"(?U)\s+", " "))
    return F.when(F.coalesce(t, F.lit("")) == "", 0).otherwise(F.size(F.split(t, " "))).cast("int")


def length_profile(reviews: DataFrame) -> DataFrame:
    """Word-count statistics per verdict; the mode comes from value counts."""
    w = reviews.select("is_positive", word_count("text").alias("words"))
    main = w.groupBy("is_positive").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("words").alias("mean_words"),
        F.percentile(F.col("words").cast("double"), 0.5).alias("median_words"),
        F.max("words").cast("int").alias("max_words"))
    vc = w.groupBy("is_positive", "words").agg(F.count(F.lit(1)).alias("_c"))
    mode = vc.groupBy("is_positive").agg(
        F.max_by("words", F.struct(F.col("_c"), -F.col("words"))).cast("int").alias("mode_words"))
    return main.join(mode, "is_positive", "left", ).select(
        "is_positive", "reviews", "mean_words", "mode_words", "median_words", "max_words")


def lexicon_sentiment(folded: DataFrame, lexicon: DataFrame, text: str = "folded") -> DataFrame:
    """Mean polarity and subjectivity of lexicon words, negation after 'not'.

    Tokens keep their positions (also those left empty by stripping), so
    'directly after' means the previous white-space token.
    """
    toks = F.transform(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"(?U)\s+"),
                       lambda t: F.regexp_replace(t, r"^\p{Punct}+|\p{Punct}+$", ""))
    # A column of its own, and no filter on empty lists, which Spark adds to a plain explode and
    # moves below that column: within the pairs, the text would be split again for every token.
    words = folded.select("review_id", toks.alias("_tokens"))
    pairs = F.transform("_tokens", lambda t, i: F.struct(
        t.alias("token"), F.when(i > 0, F.get("_tokens", i - 1)).alias("prev")))
    exploded = words.select("review_id", F.explode_outer(pairs).alias("_t")).select("review_id", "_t.token", "_t.prev")
    lex = (lexicon.where(F.col("polarity") != 0).groupBy("word")
           .agg(F.avg("polarity").alias("pol"), F.avg("subjectivity").alias("subj"))
           .withColumnRenamed("word", "token"))
    # Every review yields at least one token (an empty text splits to [""]),
    # so one grouped pass over the tokens covers all reviews; the lexicon is a
    # fixed reference table and is broadcast.
    hits = exploded.join(F.broadcast(lex), "token", "left")
    pol = F.when(F.col("prev") == NEGATOR, F.col("pol") * NEGATION_FACTOR).otherwise(F.col("pol"))
    out = hits.groupBy("review_id").agg(F.avg(pol).alias("polarity"), F.avg("subj").alias("subjectivity"),
                                        F.count("pol").cast("int").alias("matches"))
    return out.select("review_id", F.coalesce("polarity", F.lit(0.0)).alias("polarity"),
                      F.coalesce("subjectivity", F.lit(0.0)).alias("subjectivity"),
                      F.coalesce("matches", F.lit(0)).cast("int").alias("matches"))


def verdict_mismatch(sentiment: DataFrame, verdicts: DataFrame, margin: float = 0.3) -> DataFrame:
    j = sentiment.join(verdicts.select("review_id", "is_positive"), "review_id")
    bad = (F.col("is_positive") & (F.col("polarity") < -margin)) | (~F.col("is_positive") & (F.col("polarity") > margin))
    g = j.groupBy("is_positive").agg(F.count(F.lit(1)).alias("reviews"), F.count(F.when(bad, 1)).alias("mismatched"))
    return g.select("is_positive", "reviews", "mismatched", (F.col("mismatched") / F.col("reviews")).alias("share"))
