"""Launch rivals on a few made-up items."""

from datetime import date

from ludex.operators.rivals import launch_rivals


def test_rivals_share_a_genre_and_a_month(spark):
    rows = [("A", date(2024, 3, 1), ["Action", "Indie"], 5), ("B", date(2024, 3, 31), ["Action", "Indie"], 7), ("C", date(2024, 4, 1), ["Indie"], 7),
            ("D", date(2024, 3, 1), ["Racing"], 9), ("E", None, ["Indie"], 9), ("F", date(2024, 3, 1), None, None)]
    items = spark.createDataFrame(rows, "appid string, release_date date, genres array<string>, reviews_30d long")
    found = {r.appid: (r.rivals, r.rival_reviews, r.strongest_rival) for r in launch_rivals(items, ["Action", "Indie"]).collect()}
    none = (0, 0, None)
    assert found == {"A": (1, 7, "B"), "B": (2, 12, "C"), "C": (1, 7, "B"), "D": none, "E": none, "F": none}
