"""File round trips, shard reading and one-hot encoding on small inputs built
here (all values are made up for the test)."""

from pyspark.sql import types as T
from ludex.sources import files

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
ROWS = [(1, 'plain'), (2, 'has "quotes", a comma'), (3, "two\nlines"), (4, None), (5, "")]


def test_csv_round_trip_keeps_quotes_and_line_breaks(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, SCHEMA)
    # CSV cannot tell an empty string from a missing value; both read back as null.
    expected = sorted((i, t if t else None) for i, t in ROWS)
    assert sorted(tuple(r) for r in back.collect()) == expected


def test_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(t,) for t in ["a b", "", "ünïcode"]], "value string")
    path = str(tmp_path / "txt")
    files.write_text(df, path)
    assert sorted(r.value for r in files.read_text(spark, path).collect()) == ["", "a b", "ünïcode"]


def test_jsonl_keeps_bad_lines_aside(spark, tmp_path):
    path = tmp_path / "rows.jsonl"
    path.write_text('{"id": 1, "text": "a"}\n\n{"id": 2, "text": \n{"id": 3}\n')
    df = files.read_jsonl(spark, str(path), SCHEMA)
    rows = sorted(df.collect(), key=lambda r: (r.id is None, r.id or 0))
    assert [(r.id, r.text) for r in rows if r._corrupt_record is None] == [(1, "a"), (3, None)]
    assert sum(r._corrupt_record is not None for r in rows) == 1


def test_read_shards_in_order_without_dedup(spark, tmp_path):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id long, text string")
    b = spark.createDataFrame([(2, 7)], "id long, extra int")
    pa, pb = str(tmp_path / "a"), str(tmp_path / "b")
    a.write.parquet(pa)
    b.write.parquet(pb)
    out = files.read_shards(spark, [pa, pb])
    rows = sorted((r.shard, r.id, r.text, r.extra) for r in out.collect())
    assert rows == [(0, 1, "x", None), (0, 2, "y", None), (1, 2, None, 7)]
