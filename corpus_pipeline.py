"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near duplicates stays,
personal data is replaced by its kind, sources are mixed to target weights, and
the texts are packed into sequences.  Every stage takes (spark, docs, root) and
works on all that the one before it kept.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import language_id, mixing, near_duplicates, packing, pii, toxicity, words
from ludex.plans.store import persist_table


#: Texts go to Python in batches of so many bytes, so that a worker holds little besides its models.
BATCH_BYTES = 4 << 20


def _batch_texts(spark: SparkSession) -> None:
    # The models and counts of the stage before are no longer needed here.
    words.give_back()
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Learn from the labelled documents and keep what scores below the threshold."""
    _batch_texts(spark)
    languages = language_id.fit(docs)
    net = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"), languages)
    # Longer than any column of the documents, so it is none of them.
    name = "score" + "_" * max(map(len, docs.columns))
    return toxicity.score(docs, net, languages, keep=tuple(docs.columns), name=name).where(F.col(name) < toxicity.THRESHOLD).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and those without an id."""
    _batch_texts(spark)
    groups = near_duplicates.group_near_duplicates(spark, docs)
    return docs.join(groups.where("doc_id <> class_id"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = pii.find_personal_data(spark, docs, keep=tuple(docs.columns))
    text = pii.redact(F.col("kept.text"), F.array_sort(F.concat("strict", "learned")))
    return _with_text(found.select("kept", text.alias("text")), "kept", docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    rows = docs.select("doc_id", "source", "text", F.struct(*map(_quoted, docs.columns)).alias("row"))
    return _with_text(mixing.repeat_documents(mixing.mix(spark, rows)), "row", docs.columns)


def _quoted(column: str) -> str:
    return f"`{column}`"


def _with_text(rows: DataFrame, packed: str, columns: list[str]) -> DataFrame:
    """The ``columns`` of the struct ``packed`` with the new ``text`` and its length."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[new.get(c, F.col(packed)[c]).alias(c) for c in columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize with the file in the folder that TOKENIZER_DIR names, and pack into sequences of 2048."""
    _batch_texts(spark)
    return packing.pack(docs, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn, each reading what the last one wrote."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = persist_table(spark, stage(spark, docs, root), f"corpus-{name}")
    return docs
