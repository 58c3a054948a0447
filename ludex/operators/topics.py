"""Topic model over review nouns: MLlib count vectors and online LDA."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPICS = 7
SEED = 7


@dataclass
class TopicModel:
    vectorizer: CountVectorizerModel
    lda: LDAModel

    def top_words(self, words: int = 10) -> DataFrame:
        vocab = self.vectorizer.vocabulary
        topics = self.lda.describeTopics(words)
        spark = topics.sparkSession
        vocab_df = spark.createDataFrame([(i, w) for i, w in enumerate(vocab)], "_i int, term string")
        rows = topics.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "_e"))
        rows = rows.select(F.col("topic").cast("int"), (F.col("rank") + 1).cast("int").alias("rank"),
                           F.col("_e.termIndices").alias("_i"), F.col("_e.termWeights").alias("weight"))
        return rows.join(F.broadcast(vocab_df), "_i").select("topic", "rank", "term", "weight")

    def weights(self, docs: DataFrame, key: str = "review_id", words: str = "nouns") -> DataFrame:
        vec = self.vectorizer.transform(docs.select(key, words))
        out = self.lda.transform(vec)
        return out.select(key, vector_to_array("topicDistribution").alias("weights"))


def fit_topics(docs: DataFrame, words: str = "nouns", k: int = TOPICS, vocab_size: int = 5000,
               min_df: float = 2.0, iterations: int = 30, seed: int = SEED) -> TopicModel:
    cv = CountVectorizer(inputCol=words, outputCol="features", vocabSize=vocab_size, minDF=min_df).fit(docs)
    lda = LDA(k=k, maxIter=iterations, seed=seed, optimizer="online", featuresCol="features")
    model = lda.fit(cv.transform(docs))
    return TopicModel(cv, model)


def heaviest_topic(weights: DataFrame) -> DataFrame:
    """The topic with the largest weight (smallest index on ties)."""
    best = F.array_max(F.col("weights"))
    return weights.select("review_id", (F.array_position("weights", best) - 1).cast("int").alias("topic"), best.alias("weight"))
