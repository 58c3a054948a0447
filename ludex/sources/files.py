"""Line-delimited JSON, Parquet, CSV and text readers and writers.

Every path is any Hadoop URI (local, HDFS or object store).  JSON and CSV are
read with a declared schema so that no pass is spent on inference and bad
records land in a corrupt-record column instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def read_jsonl(spark: SparkSession, path, schema: T.StructType, keep_corrupt: bool = True) -> DataFrame:
    """JSON lines (plain or gzip); blank lines are skipped, bad lines kept aside.

    Unlike a whole-file loader, one bad line only marks that line: its text is
    kept in ``_corrupt_record`` so that it can be quarantined.
    """
    fields = list(schema.fields)
    if keep_corrupt and CORRUPT_COLUMN not in schema.fieldNames():
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType()))
    return (spark.read.schema(T.StructType(fields))
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .json(path))


def read_json_array(spark: SparkSession, path, element_schema: T.DataType | None = None) -> DataFrame:
    """A file holding one JSON array of records (or of bare ids).

    Records come out one per row with their position in the array.
    """
    if isinstance(element_schema, T.StructType):
        df = spark.read.schema(element_schema).option("multiLine", True).json(path)
        return df
    elem = element_schema or T.StringType()
    text = spark.read.text(path, wholetext=True)
    return (text.select(F.posexplode(F.from_json("value", T.ArrayType(elem))).alias("position", "value")))


def write_jsonl(df: DataFrame, path: str, mode: str = "append", compression: str | None = "gzip") -> None:
    """Line-delimited JSON, appended or overwritten, optionally gzipped."""
    w = df.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_parquet(spark: SparkSession, path, columns=None, drop=None) -> DataFrame:
    df = spark.read.parquet(path)
    if columns:
        df = df.select(*columns)
    if drop:
        df = df.drop(*drop)
    return df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; quotes inside fields are doubled, so text may span lines."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("quoteAll", False).csv(path))


def read_csv(spark: SparkSession, path, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))


def write_text(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def read_text(spark: SparkSession, path) -> DataFrame:
    return spark.read.text(path)


def read_shards(spark: SparkSession, paths, reader=None, shard_column: str = "shard") -> DataFrame:
    """Several shard files of one dataset as one table, in shard order.

    Each path is read with ``reader(spark, path)`` (Parquet by default) and
    tagged with its position in ``paths``; shards may lack columns that others
    have (filled with nulls).  Rows are not de-duplicated, so a row stored in
    two shards appears twice.
    """
    read = reader or (lambda s, p: s.read.parquet(p))
    out = None
    for i, p in enumerate(paths):
        part = read(spark, p).withColumn(shard_column, F.lit(i))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("no shard paths given")
    return out
