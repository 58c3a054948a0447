"""The corpus operators applied to the tables of a folder; each returns its whole result."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import language_id, language_model, mixing, near_duplicates, nearest, packing, pii, quality, similar_vectors, token_alignment, toxicity, warc
from ludex.llm import vector_codes as vector_coding
from ludex.plans.store import persist_table
from ludex.session import scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    mixed = mixing.mix(spark, _table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.whole") * F.col("mix.size") + F.col("mix.part")).alias("taken"), "source")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """The index of a web archive of all pages, read back from the stored records and payloads."""
    path = scratch_path(spark, "archive")
    warc.write_archive(_table(spark, root, "pages"), path)
    return warc.read_index(spark, path)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    found = pii.find_personal_data(spark, _table(spark, root, "documents"))

    def count(rank: int) -> Column:
        return F.size(F.filter("strict", lambda s: s["rank"] == rank)).cast("long")
    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(pii.KINDS)]
    return found.select("kept.doc_id", *counts, F.sha2(pii.span_list(F.col("strict")), 256).alias("base_sha256"),
                        pii.span_list(F.array_sort(F.concat("strict", "learned"))).alias("spans"), F.size("learned").alias("n_learned"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it passes fixed and learned limits."""
    return quality.judge(spark, _table(spark, root, "documents"))


def _remainder(doc_id: str, divisor: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under a model of six sevenths of them."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_remainder("doc_id", 7) == 2, F.lit(False))
    model = language_model.fit(spark, docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of up to 2048 tokens.

    The tokenizer file lies in the folder named by the environment variable TOKENIZER_DIR.
    """
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return packing.pack(_table(spark, root, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    return language_id.label(docs, language_id.fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, root: str) -> tuple[toxicity.Network | None, language_id.Languages]:
    """A classifier learned from the labels of three quarters of the documents."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    learned = F.coalesce(_remainder("doc_id", 4) != 2, F.lit(True))
    languages = language_id.fit(docs.where(learned))
    return toxicity.fit(docs, labels.where(learned), languages), languages


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic."""
    scored = toxicity.score(_table(spark, root, "documents"), *toxicity_model(spark, root))
    return scored.select("doc_id", F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate texts that every document belongs to."""
    return near_duplicates.group_near_duplicates(spark, _table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return nearest.search(spark, _table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate vectors that every vector belongs to, of which the smallest id is kept."""
    found = similar_vectors.link_vectors(spark, _table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """All vectors as codes of 16 bytes, with the error that each and all of its label make."""
    vectors = _table(spark, root, "embeddings")
    books = vector_coding.fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = persist_table(spark, vector_coding.encode(vectors, books, keep=("vec_id", "label")), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def align_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common their links are.

    The tokenizer files lie in the folder named by the environment variable TOKENIZER_DIR.
    """
    folder = Path(os.environ["TOKENIZER_DIR"])
    files = (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    aligned = token_alignment.align_texts(_table(spark, root, "documents"), *files)
    aligned = persist_table(spark, aligned.select(*columns, digest, "pairs", "times"), "aligned-tokens")
    counts = token_alignment.count_pairs(spark, aligned, token_alignment.pair_numbers(*files))
    return token_alignment.weigh_links(aligned, counts, keep=(*columns, "groups_sha256")).select(*columns, "n_best", "count_sum", "groups_sha256")
