"""Access to stored tables by name.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``). Readers select
the columns they need right away so that Parquet only decodes those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a delivery in the result store, without the free-text note.
MATCH_COLUMNS = (
    "match_id", "league_id", "season", "match_date", "home_team", "away_team",
    "home_goals", "away_goals", "outcome", "home_shots", "away_shots", "home_sot", "away_sot",
    "home_corners", "away_corners", "odds_home", "odds_draw", "odds_away", "loaded_at",
)


def path_of(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``folder``; ``columns`` prunes the scan."""
    df = spark.read.parquet(path_of(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The result store without the note column, which can be kilobytes per row."""
    return read(spark, folder, "match_results", MATCH_COLUMNS)


def read_optional(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Read table ``name`` if it is stored, else an empty DataFrame with ``schema``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(path_of(folder, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        return spark.read.schema(schema).parquet(path_of(folder, name))
    return spark.createDataFrame([], schema)
