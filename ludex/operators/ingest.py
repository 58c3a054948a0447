"""Item-detail responses to the accepted catalogue, with rejects quarantined.

Each stored response is parsed once with a declared schema.  A ``when`` chain
gives the first failing rule as ``reject_reason``; accepted rows are reduced
to the latest fetch per item with a partial aggregate (``max_by``), so a hot
item never concentrates its rows in one task before the map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.catalog import parse_store_date, split_languages
from ludex.sources.schemas import APP_DETAILS_PAYLOAD

REJECT_REASONS = ("malformed", "no_content", "coming_soon", "bad_date")

CATALOG_COLUMNS = ["appid", "name", "description_len", "price", "languages", "num_languages",
                   "developer", "publisher", "genres", "categories", "release_date",
                   "release_year", "fetched_at"]


REJECT_REASONS = ("malformed", "no_content", "coming_soon", "bad_date")


def parse_app_details(raw: DataFrame, payload: str = "payload", key: str = "appid", stated_date: bool = False) -> DataFrame:
    """Every response with its flattened fields and ``reject_reason`` (null if accepted).

    ``stated_date`` adds the release date as the store wrote it.
    """
    # A list of one, taken apart: as a plain column it would be parsed again for the fields and for filters on them.
    parsed = F.array(F.from_json(F.col(payload), APP_DETAILS_PAYLOAD))
    bodies = F.transform(parsed, lambda p: F.coalesce(F.try_element_at(p, F.col(key)), F.get(F.map_values(p), 0)))
    raw, body = raw.select("*", F.explode_outer(bodies).alias("_body")), F.col("_body")
    data = body["data"]
    rd = data["release_date"]
    release = parse_store_date(rd["date"])
    reason = (F.when(F.get_json_object(F.col(payload), "$").isNull(), F.lit("malformed"))
              .when(F.coalesce(body["success"], F.lit(False)) != F.lit(True), F.lit("no_content"))
              .when(data.isNull(), F.lit("no_content"))
              .when(F.coalesce(rd["coming_soon"], F.lit(True)), F.lit("coming_soon"))
              .when(release.isNull(), F.lit("bad_date")))
    po = data["price_overview"]
    return raw.select(
        "fetch_id", F.col(key).alias("appid"), "fetched_at",
        reason.alias("reject_reason"),
        data["name"].alias("name"),
        F.coalesce(F.length(data["short_description"]), F.lit(0)).cast("int").alias("description_len"),
        F.when(po.isNull(), F.lit(0.0)).otherwise(po["initial"] / F.lit(100.0)).alias("price"),
        split_languages(data["supported_languages"]).alias("languages"),
        F.get(data["developers"], 0).alias("developer"),
        F.get(data["publishers"], 0).alias("publisher"),
        F.coalesce(F.transform(data["genres"], lambda g: g["description"]),
                   F.array().cast("array<string>")).alias("genres"),
        F.coalesce(F.transform(data["categories"], lambda g: g["description"]),
                   F.array().cast("array<string>")).alias("categories"),
        release.alias("release_date"),
        *([rd["date"].alias("stated_date")] if stated_date else []),
    ).withColumn("num_languages", F.size("languages").cast("int")) \
     .withColumn("release_year", F.year("release_date").cast("int"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected responses with their reason, one row per fetch."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("fetch_id", "appid", "fetched_at", "reject_reason"))


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The row with the largest ``order_cols`` per ``key``.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key
    before the shuffle, so repeated or hot keys cost one row each.
    """
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*others), F.struct(*order_cols)).alias("_best")
    return df.groupBy(key).agg(best).select(key, "_best.*")


def accepted_catalog(parsed: DataFrame) -> DataFrame:
    """One current row per item: the latest accepted fetch (ties by larger fetch_id)."""
    acc = parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    latest = latest_per_key(acc, "appid", ["fetched_at", "fetch_id"])
    return latest.select(*CATALOG_COLUMNS)


def upsert_latest(current: DataFrame, incoming: DataFrame, key: str = "appid",
                  order_cols=("fetched_at", "fetch_id")) -> DataFrame:
    """Merge new rows into a keyed table; the newest version of a key wins.

    A late row (older than the stored one) never replaces it, and re-merging
    rows already present changes nothing.
    """
    cols = current.columns
    both = current.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_key(both, key, list(order_cols)).select(*cols)
