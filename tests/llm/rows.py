"""Small made-up document tables for the tests."""

from pyspark.sql import types as T

SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()), T.StructField("source", T.StringType())]
)


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source), with a further column."""
    return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "web") for r in rows], SCHEMA)


def clashing(df):
    """The same table with columns named like intermediate results."""
    from pyspark.sql import functions as F

    for name in ("size", "h", "shard", "slot", "hash", "row", "count", "kept", "copies", "region", "bucket"):
        df = df.withColumn(name, F.lit("x"))
    return df
