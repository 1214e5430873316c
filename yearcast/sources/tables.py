"""Readers for the workload's input tables, each with an explicit schema.

Explicit schemas keep reads stable when a file's footer differs and let Catalyst prune
columns and push filters into the Parquet scan without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SCORED_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

RECORD_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

MODEL_DIRS_SCHEMA = T.StructType(
    [
        T.StructField("dir_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("n_files", T.IntegerType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("lowest_year", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "train_lines": LINES_SCHEMA,
    "test_lines": LINES_SCHEMA,
    "scored_rows": SCORED_ROWS_SCHEMA,
    "record_scores": RECORD_SCORES_SCHEMA,
    "model_dirs": MODEL_DIRS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}

# The two line tables and the split name each one feeds.
SPLIT_TABLES = {"train": "train_lines", "test": "test_lines"}


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_lines(spark: SparkSession, root: str, split: str) -> DataFrame:
    """Raw lines of the `train` or `test` export."""
    return read_table(spark, root, SPLIT_TABLES[split])
