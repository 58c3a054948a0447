"""Video search pages and video statistics: candidate ids, gaming videos,
engagement scores, name mentions before release and a relevance filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAMING_CATEGORY = "20"
SLOTS = 4
# Engagement weights of log10(views+1), log10(likes+1), log10(comments+1).
VIEW_WEIGHT, LIKE_WEIGHT, COMMENT_WEIGHT = 0.5, 0.3, 0.2

VIDEO_TYPE = ("array<struct<id:string,title:string,channel:string,views:bigint,likes:bigint,"
              "favorites:bigint,comments:bigint>>")


def whole_number(c):
    """A counter string as a whole number; null when missing, empty or not numeric."""
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def extract_video_ids(searches: DataFrame, html: str = "html") -> DataFrame:
    """One row per watch link in a stored search page, in order of appearance.

    Links containing ``shorts`` are skipped.  The id is the text after the
    first ``=`` up to the first ``&`` (so ``&amp;`` parameters are cut).
    """
    hrefs = F.regexp_extract_all(F.col(html), F.lit('href="([^"]*)"'), 1)
    watch = F.filter(hrefs, lambda h: h.contains("watch?v=") & ~h.contains("shorts"))
    ids = F.transform(watch, lambda h: F.substring_index(
        F.substring(h, F.instr(h, "=") + 1, 1 << 30), "&", 1))
    return (searches.select("appid", F.posexplode(ids).alias("position", "video_id"))
            .select("appid", F.col("position").cast("int"), "video_id"))


def normalize_video_lists(lists: DataFrame) -> DataFrame:
    """One row per item: its gaming videos with parsed counters, in stored order.

    For repeated items the first response by ``fetched_at`` (then name) wins;
    the pick is a partial aggregate, so repeated items cost one row per task.
    """
    first = (lists.groupBy("appid")
             .agg(F.min_by(F.col("items"), F.struct("fetched_at", "name")).alias("items")))
    gaming = F.filter("items", lambda v: v["snippet"]["categoryId"] == F.lit(GAMING_CATEGORY))
    videos = F.transform(gaming, lambda v: F.struct(
        v["id"].alias("id"), v["snippet"]["title"].alias("title"),
        v["snippet"]["channelTitle"].alias("channel"),
        whole_number(v["statistics"]["viewCount"]).alias("views"),
        whole_number(v["statistics"]["likeCount"]).alias("likes"),
        whole_number(v["statistics"]["favoriteCount"]).alias("favorites"),
        whole_number(v["statistics"]["commentCount"]).alias("comments")))
    return first.select("appid", F.coalesce(videos, F.array().cast(VIDEO_TYPE)).alias("videos"))


def video_slots(videos: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The first ``slots`` videos widened to columns; missing is 0."""
    cols = ["appid"]
    for i in range(slots):
        v = F.get(F.col("videos"), i)
        for name in ("views", "likes", "comments"):
            cols.append(F.coalesce(v[name], F.lit(0)).cast("long").alias(f"{name}_{i + 1}"))
    return videos.select(*cols)


def engagement_score(slotted: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Weighted log engagement summed over slots, then divided by its maximum.

    The maximum is one global aggregate joined back as a single row.
    """
    terms = [F.lit(VIEW_WEIGHT) * F.log10(F.col(f"views_{i}") + 1)
             + F.lit(LIKE_WEIGHT) * F.log10(F.col(f"likes_{i}") + 1)
             + F.lit(COMMENT_WEIGHT) * F.log10(F.col(f"comments_{i}") + 1)
             for i in range(1, slots + 1)]
    any_pos = F.greatest(*[F.col(f"{n}_{i}") for n in ("views", "likes", "comments")
                           for i in range(1, slots + 1)]) > 0
    score = F.when(any_pos, sum(terms[1:], terms[0])).otherwise(F.lit(0.0))
    scored = slotted.withColumn("score", score)
    mx = scored.agg(F.max("score").alias("_max"))
    out = scored.crossJoin(F.broadcast(mx))
    return out.withColumn("engagement", F.when(F.col("_max") > 0, F.col("score") / F.col("_max"))
                          .otherwise(F.col("score"))).drop("_max")


def engagement_rates(slotted: DataFrame, slots: int = SLOTS) -> DataFrame:
    def total(n):
        return sum([F.col(f"{n}_{i}") for i in range(2, slots + 1)], F.col(f"{n}_1"))
    out = slotted.select("appid", total("views").alias("total_views"),
                         total("likes").alias("total_likes"), total("comments").alias("total_comments"))
    v = F.when(F.col("total_views") == 0, F.lit(1)).otherwise(F.col("total_views")).cast("double")
    return out.select("*", (F.col("total_likes") / v).alias("like_rate"),
                      (F.col("total_comments") / v).alias("comment_rate"))


#: Sizes of the pieces by which names are looked up in titles: the largest that fits covers two thirds of a name.
PIECE_SIZES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64)


def _pieces(text, sizes):
    """Hashes of all substrings of ``text`` that have one of ``sizes`` characters."""
    fitting = F.filter(sizes, lambda s: s <= F.length(text))
    return F.array_distinct(F.flatten(F.transform(fitting, lambda s: F.transform(
        F.sequence(F.lit(1), F.length(text) - s + 1), lambda i: F.xxhash64(text.substr(i, s))))))


def titles_with_names(titles: DataFrame, names: DataFrame) -> DataFrame:
    """All pairs of a ``title`` and a ``needle`` that it contains, from distinct ``titles`` and ``names``.

    Each name is looked up by the piece of it that fewest titles hold, and only
    titles with that piece are searched for the whole name.  Titles have many
    more pieces than rows, so no join may send them to every task.
    """
    size = F.greatest(F.lit(1), *[F.when(F.length("needle") >= s, s) for s in PIECE_SIZES])
    keys = names.select("needle", F.explode(_pieces(F.col("needle"), F.array(size))).alias("piece"))
    used = F.broadcast(names.agg(F.collect_set(size).alias("sizes")))
    numbered = titles.select("title", F.xxhash64("title").alias("at"))
    pieces = numbered.crossJoin(used).select("at", F.explode(_pieces(F.col("title"), F.col("sizes"))).alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count("*").alias("titles"))
    rarest = keys.join(counts.hint("merge"), "piece", "left").groupBy("needle").agg(
        F.min_by("piece", F.struct(F.coalesce("titles", F.lit(0)), "piece")).alias("piece"))
    near = rarest.join(pieces.hint("merge"), "piece").select("needle", "at")
    return near.join(numbered.hint("merge"), "at").where(F.col("title").contains(F.col("needle"))).select("title", "needle")


def pre_release_mentions(lists: DataFrame, catalog: DataFrame, top: int = SLOTS) -> DataFrame:
    """Per item, the most viewed gaming videos whose title contains the item's
    name (case ignored) and that were published before release.

    Items of one name share its videos, of which only the ``top`` of each day
    can be among the ``top`` before any release.
    """
    vids = (lists.select(F.explode("items").alias("v"))
            .where(F.col("v.snippet.categoryId") == GAMING_CATEGORY)
            .select(F.col("v.id").alias("video_id"), F.lower(F.col("v.snippet.title")).alias("title"),
                    F.try_to_date(F.substring(F.col("v.snippet.publishedAt"), 1, 10), "yyyy-MM-dd").alias("published"),
                    F.coalesce(whole_number(F.col("v.statistics.viewCount")), F.lit(0)).alias("views"))
            .where(F.col("title").isNotNull() & F.col("published").isNotNull()))
    items = (catalog.select("appid", F.lower(F.trim(F.col("name"))).alias("needle"), "release_date")
             .where(F.col("needle").isNotNull() & (F.length("needle") > 0) & F.col("release_date").isNotNull()))

    def most_viewed(videos, *group):
        once = videos.groupBy(*group, "video_id").agg(F.max("views").alias("views"))
        w = Window.partitionBy(*group).orderBy(F.col("views").desc(), F.col("video_id"))
        return once.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)

    named = titles_with_names(vids.select("title").distinct(), items.select("needle").distinct())
    daily = most_viewed(named.join(vids.hint("merge"), "title"), "needle", "published").drop("rank")
    releases = items.select("needle", "release_date").distinct()
    before = daily.join(releases.hint("merge"), "needle").where(F.col("published") < F.col("release_date"))
    ranked = items.join(most_viewed(before, "needle", "release_date").hint("merge"), ["needle", "release_date"])
    return ranked.select("appid", F.col("rank").cast("int"), "video_id", F.col("views").cast("long"))


def _words(text, shortest: int = 1):
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"),
                                     lambda t: F.length(t) >= shortest))


def relevance_filter(videos: DataFrame, catalog: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Keep the videos a relevance judge accepts, in order; items may end empty.

    The judge is token overlap: a video is about the item when at least
    ``min_overlap`` of the distinct words of the item's name occur in its
    title.  Words of one character count only in names that have no others, and
    a name without any word must occur in the title as it is.  Items absent from the catalogue are kept aside by the inner join
    instead of ending the job.  Videos are judged on their own rows
    (``posexplode_outer``) and regrouped by position.
    """
    long_ = _words(F.col("name"), 2)
    names = catalog.select("appid", F.lower(F.trim("name")).alias("name_text"),
                           F.when(F.size(long_) > 0, long_).otherwise(_words(F.col("name"))).alias("name_words"))
    exploded = (videos.join(names, "appid")
                .select("appid", "name_words", "name_text", F.posexplode_outer("videos").alias("pos", "v")))
    tw = _words(F.col("v.title"))
    overlap = F.size(F.array_intersect(tw, F.col("name_words"))) / F.greatest(F.size("name_words"), F.lit(1))
    whole = (F.size("name_words") == 0) & (F.length("name_text") > 0) & F.contains(F.lower("v.title"), F.col("name_text"))
    judged = exploded.withColumn("keep", F.col("v").isNotNull() & ((overlap >= min_overlap) | F.coalesce(whole, F.lit(False))))
    kept = F.array_sort(F.collect_list(F.when(F.col("keep"), F.struct("pos", "v"))))
    out = judged.groupBy("appid").agg(kept.alias("_k"))
    return out.select("appid", F.transform("_k", lambda e: e["v"]).alias("videos"))
