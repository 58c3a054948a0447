"""Videos that mention an item before its release, against a plain search of made-up titles."""

import datetime as dt
import random

import pytest

from ludex.operators import videos

VIDEO = "struct<id:string,snippet:struct<categoryId:string,title:string,publishedAt:string>,statistics:struct<viewCount:string>>"


@pytest.fixture
def mentions(spark):
    r = random.Random(4)
    words = ["Iron", "Ash", "Sea", "X", "Lighthouse", "of", "Kö", "7", "Keeper", "Tide"]
    phrase = lambda most: " ".join(r.choice(words) for _ in range(r.randint(1, most)))
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(r.randrange(60))
    items = [(f"i{n}", f" {phrase(5)} ", day()) for n in range(80)] + [("none", None, day()), ("blank", " ", day())]
    found = [(f"v{n % 350}", (r.choice("222") + r.choice("0003"), phrase(9).upper(), f"{day()}T00:00:00Z"), (str(r.randrange(40)),)) for n in range(400)]
    lists = spark.createDataFrame([(found[n: n + 8],) for n in range(0, 400, 8)], f"items array<{VIDEO}>")
    return items, found, videos.pre_release_mentions(lists, spark.createDataFrame(items, "appid string, name string, release_date date"))


def test_names_of_any_length_are_found_in_titles(mentions):
    items, found, rows = mentions
    expected = set()
    for appid, name, release in items:
        views = {}
        for video, (category, title, published), (count,) in found:
            if (name or "").strip() and category == "20" and name.strip().lower() in title.lower() and published[:10] < str(release):
                views[video] = max(views.get(video, 0), int(count))
        best = sorted(views.items(), key=lambda v: (-v[1], v[0]))[:4]
        expected |= {(appid, place + 1, video, count) for place, (video, count) in enumerate(best)}
    assert len(expected) > 100 and {tuple(r) for r in rows.collect()} == expected


def test_pieces_of_titles_are_never_sent_to_every_task(mentions):
    assert "BroadcastHashJoin" not in mentions[2]._jdf.queryExecution().executedPlan().toString()
