"""Session settings the operators rely on.

All timestamps in the stored tables are UTC and every label is rendered in UTC, so the session
time zone is pinned to UTC. Iterative operators cut their lineage with reliable checkpoints in
the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings that operator results depend on."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering ``spark.checkpoint.dir`` when needed.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="matchcast-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_written: list[str] = []
_tables: list[str] = []


def delete_intermediate(spark: SparkSession) -> None:
    """Delete the tables that ``cut_lineage`` wrote in this process; their DataFrames end with them."""
    while _tables:
        spark.sql(f"DROP TABLE IF EXISTS {_tables.pop()}")
    while _written:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path under the checkpoint folder that nothing uses yet."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/matchcast-{kind}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Later stages start from stored data, so a lost executor never replays the earlier plan, and
    the data is computed once (a reliable ``checkpoint`` of an uncached plan computes it twice).
    The copy stays until ``delete_intermediate``.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/matchcast-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _written.append(path)
    return spark.read.parquet(path)


def store_dealt(df: DataFrame, tasks: int, key: str) -> DataFrame:
    """``cut_lineage`` of rows that are dealt by ``key`` to so many ``tasks``, and are so again when read.

    The table is bucketed by the key: windows and groups within it need no shuffle.
    """
    spark, name = df.sparkSession, f"matchcast_{uuid.uuid4().hex}"
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}"
    df.write.bucketBy(tasks, key).format("parquet").option("path", path).saveAsTable(name)
    _tables.append(name)
    _written.append(path)
    return spark.table(name)


def tasks_for(spark: SparkSession, matches: int, share: int = 50_000) -> int:
    """Tasks among which to deal the rows of so many matches, so that none gets more on larger tables.

    Left to itself, Spark joins small parts of a shuffle by their compressed size; windows over many
    columns need a multiple of that as memory, and spill.
    """
    return max(spark.sparkContext.defaultParallelism, -(-matches // share))


def builder(app_name: str = "matchcast", cores: str = "*", shuffle_partitions: int = 8):
    """A local session builder with the settings the tests and timing runs use."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
