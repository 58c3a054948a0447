"""Review text jobs: stripping and folding, language, tokens, roots, nouns,
term statistics, TF-IDF, lexicon sentiment and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import language, text, topics
from ludex.operators.reviews import distinct_reviews
from ludex.plans.reviews import explode_reviews
from ludex.plans.store import persist_table, stored_once
from ludex.sources.files import write_csv
from ludex.session import scratch_path
from ludex.sources.tables import load


def stored_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviews written once to the shared folder for the text jobs."""
    return stored_once(spark, root, "reviews", lambda: explode_reviews(spark, root))


def _folded(spark, root) -> DataFrame:
    """Their folded texts, stored likewise: term statistics read them several times."""
    return stored_once(spark, root, "folded_reviews", lambda: text.strip_and_fold(stored_reviews(spark, root)))


def _all_reviews(spark, root) -> DataFrame:
    """Distinct reviews of all items, however many an item has."""
    return persist_table(spark, distinct_reviews(load(spark, root, "review_pages")), "distinct_reviews")


def strip_review_text(spark: SparkSession, root: str, reviews: DataFrame | None = None) -> DataFrame:
    r = reviews if reviews is not None else explode_reviews(spark, root)
    return text.strip_and_fold(r)


def language_model(spark: SparkSession, root: str):
    return language.fit_language_model(load(spark, root, "language_samples"))


def detect_review_language(spark: SparkSession, root: str) -> DataFrame:
    return language.detect(language_model(spark, root), strip_review_text(spark, root), "stripped")


def clean_reviews(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """All distinct reviews in one language with stripped and folded text."""
    r = _all_reviews(spark, root)
    cols = ["review_id", "appid", "author_id", "is_positive", "weight", "early_access"]
    sf = text.strip_and_fold(r, keep=cols)
    langs = language.detect(language_model(spark, root), sf, "stripped", keep=cols + ["stripped", "folded"])
    return langs.where(F.col("language") == lang).select(*cols, "stripped", "folded", "language")


def _lexicon(spark, root):
    return load(spark, root, "word_lexicon")


def _token_arrays(spark, root) -> DataFrame:
    return text.token_arrays(strip_review_text(spark, root), text.stop_words(_lexicon(spark, root)))


def tokenize_reviews(spark: SparkSession, root: str) -> DataFrame:
    return text.tokens_long(_token_arrays(spark, root))


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    return text.with_roots(tokenize_reviews(spark, root), _lexicon(spark, root))


def content_words(spark: SparkSession, root: str) -> DataFrame:
    return text.noun_roots(normalize_tokens(spark, root), _lexicon(spark, root))


def item_strengths(spark: SparkSession, root: str) -> DataFrame:
    """What the reviews of each item praise or fault: a noun is a strong point where ``positive_share`` exceeds ``item_share``."""
    return text.item_strengths(_all_reviews(spark, root), _lexicon(spark, root))


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    verdicts = explode_reviews(spark, root).select("review_id", "is_positive")
    arrays = _token_arrays(spark, root).join(verdicts, "review_id")
    return text.top_terms_by(arrays, ["is_positive"])


def count_vectorize(spark: SparkSession, root: str) -> DataFrame:
    return text.count_vectorize(_folded(spark, root))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts of ``count_vectorize``, stored for the weights and models made of them."""
    return stored_once(spark, root, "term_counts", lambda: count_vectorize(spark, root))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    return text.tfidf(term_counts(spark, root), stored_reviews(spark, root))


def distinctive_terms(spark: SparkSession, root: str) -> DataFrame:
    return text.distinctive_terms(tfidf_weights(spark, root), stored_reviews(spark, root))


def review_length_profile(spark: SparkSession, root: str) -> DataFrame:
    return text.length_profile(explode_reviews(spark, root))


def lexicon_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return text.lexicon_sentiment(strip_review_text(spark, root), _lexicon(spark, root))


def verdict_mismatch(spark: SparkSession, root: str) -> DataFrame:
    r = stored_reviews(spark, root)
    sent = text.lexicon_sentiment(text.strip_and_fold(r), _lexicon(spark, root))
    return text.verdict_mismatch(sent, r)


def _fitted_topics(spark, root):
    """All distinct reviews, their nouns, and the topics of these."""
    reviews, lexicon = _all_reviews(spark, root), _lexicon(spark, root)
    tokens = text.tokens_long(text.token_arrays(strip_review_text(spark, root, reviews), text.stop_words(lexicon)))
    docs = persist_table(spark, text.noun_roots(text.with_roots(tokens, lexicon), lexicon), "review_nouns")
    return reviews, docs, topics.fit_topics(docs)


def review_topics(spark: SparkSession, root: str, words: int = 10) -> DataFrame:
    """Top words per topic and each review's topic weights, in one long table:
    ``record`` is 'word' (topic, rank, term, weight) or 'review' (review_id,
    topic, weight)."""
    _, docs, model = _fitted_topics(spark, root)
    tw = model.top_words(words).select(F.lit("word").alias("record"), "topic", "rank", "term",
                                       F.lit(None).cast("string").alias("review_id"), "weight")
    rw = model.weights(docs).select("review_id", F.posexplode("weights").alias("topic", "weight"))
    rw = rw.select(F.lit("review").alias("record"), F.col("topic").cast("int"), F.lit(None).cast("int").alias("rank"),
                   F.lit(None).cast("string").alias("term"), "review_id", "weight")
    return tw.unionByName(rw)


def topic_summary(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Reviews per heaviest topic and verdict, also written as CSV."""
    reviews, docs, model = _fitted_topics(spark, root)
    best = topics.heaviest_topic(model.weights(docs))
    verdicts = reviews.select("review_id", "is_positive")
    counts = best.join(verdicts, "review_id").groupBy("topic", "is_positive").agg(
        F.count(F.lit(1)).alias("reviews"))
    stored = persist_table(spark, counts, "topic_summary")
    write_csv(stored.coalesce(1), out_path or scratch_path(spark, "topic_summary_csv"))
    return stored
