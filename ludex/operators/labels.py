"""Genre and category flags against a fitted vocabulary.

A label is kept when at least ``min_share`` of all items carry it (counted
once per item).  An item has few labels, so the kept vocabulary is small: it is
collected as fitted state and applied as literal column expressions, without a
join or shuffle at scoring time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {"genre": "genres", "category": "categories"}

# Frozen vocabularies used when serving without a fit: the served price model's labels.
SERVED_GENRES = ["Action", "Adventure", "Casual", "Early Access", "Free To Play", "Indie", "RPG",
                 "Simulation", "Strategy"]


def flag_column_name(kind: str, label: str) -> str:
    """Column name of a label flag: the kind, an underscore and the label text."""
    return f"{kind}_{label}"


@dataclass
class LabelVocabularyModel:
    vocab: dict = field(default_factory=dict)  # kind -> sorted list of labels

    def flags_long(self, df: DataFrame, key: str = "appid") -> DataFrame:
        """One row per item, kind and kept label, with a 0/1 flag."""
        parts = []
        for kind, col in KINDS.items():
            labels_ = self.vocab.get(kind, [])
            if not labels_:
                continue
            arr = F.array(*[F.lit(l) for l in labels_])
            entries = F.transform(arr, lambda l: F.struct(
                l.alias("label"),
                F.coalesce(F.array_contains(F.col(col), l), F.lit(False)).cast("int").alias("flag")))
            parts.append(df.select(key, F.lit(kind).alias("kind"), F.explode(entries).alias("_e"))
                         .select(key, "kind", "_e.label", "_e.flag"))
        if not parts:
            return df.select(key, F.lit("").alias("kind"), F.lit("").alias("label"), F.lit(0).alias("flag")).where(F.lit(False))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def flags_wide(self, df: DataFrame) -> DataFrame:
        """Adds one 0/1 column per kept label; unknown labels are ignored."""
        cols = []
        for kind, col in KINDS.items():
            for l in self.vocab.get(kind, []):
                cols.append(F.coalesce(F.array_contains(F.col(col), F.lit(l)), F.lit(False))
                            .cast("int").alias(flag_column_name(kind, l)))
        return df.select("*", *cols)

    def flag_columns(self) -> list[tuple[str, str, str]]:
        return [(kind, l, flag_column_name(kind, l)) for kind in KINDS for l in self.vocab.get(kind, [])]


@dataclass
class LabelVocabulary:
    min_share: float = 0.05

    def fit(self, df: DataFrame) -> LabelVocabularyModel:
        n = df.count()
        vocab = {}
        for kind, col in KINDS.items():
            rows = (df.select(F.explode(F.array_distinct(F.col(col))).alias("label"))
                    .where(F.col("label").isNotNull())
                    .groupBy("label").count()
                    .where(F.col("count") >= F.lit(self.min_share * n))
                    .orderBy("label").collect())
            vocab[kind] = [r["label"] for r in rows]
        return LabelVocabularyModel(vocab)


def frozen_model(genres=None, categories=None) -> LabelVocabularyModel:
    return LabelVocabularyModel({"genre": list(genres or SERVED_GENRES), "category": list(categories or [])})
