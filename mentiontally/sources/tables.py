"""Readers for the service's input tables, with schemas fixed up front.

Every table lives in one folder as ``<name>.parquet``. Schemas are declared
here and never inferred, so a drifting writer fails loudly instead of changing
column types under the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("added_ts", T.TimestampType()),
])

LOOKUPS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client", T.StringType()),
    T.StructField("requested_ts", T.TimestampType()),
    T.StructField("args", T.StringType()),
])

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SPELLINGS_SCHEMA = T.StructType([
    T.StructField("variant", T.StringType()),
    T.StructField("word", T.StringType()),
])

WORD_CLUSTERS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

MODEL_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("watch_id", T.LongType()),
    T.StructField("place", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "messages": MESSAGES_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "lookups": LOOKUPS_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "spellings": SPELLINGS_SCHEMA,
    "word_clusters": WORD_CLUSTERS_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Where the table ``name`` lives under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
