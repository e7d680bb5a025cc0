"""Exact deduplication by content hash, with the bytes compared inside every hash group.

Documents group by a 128-bit hash together with the text itself, so two different texts that
share a hash stay apart. Copies collapse inside each task before the shuffle, so a text that fills
a third of the corpus reaches the reducers as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import tables
from matchcast.llm.text import whole


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", digest=content_hash) -> DataFrame:
    """Every document with the id that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input row. A null text
    equals an empty one. Null ids never win over other ids; rows that repeat an id are all marked
    kept where that id stays. Other columns are ignored. ``keep`` is "smallest" or "largest".
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select("doc_id", whole().alias("text")).withColumn("digest", digest(F.col("text")))
    sha = F.sha2(F.col("text"), 256).alias("text_sha256")
    groups = (
        rows.groupBy("digest", "text")
        .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", sha, "keep_id", "group_size")
    )
    return rows.select("doc_id", "digest", sha).join(groups, ["digest", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One whole row per distinct text, with the columns of ``docs``.

    The row with the smallest (or largest) id stays; among rows that repeat that id, exactly one.
    """
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text"]
    row = F.struct(F.col("text").isNull().alias("no_text"), *others)
    order = F.struct(F.col("doc_id").isNull() if keep == "smallest" else F.col("doc_id").isNotNull(),
                     F.col("doc_id"))
    best = (
        docs.select(whole().alias("body"), row.alias("row"), order.alias("order"))
        .groupBy(content_hash(F.col("body")).alias("digest"), "body")
        .agg(pick("row", "order").alias("row"))
    )
    return best.select(*[
        F.when(~F.col("row.no_text"), F.col("body")).alias(c) if c == "text"
        else F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)
    ])


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's exact copies; of equal texts the newest id stays."""
    return exact_duplicates(tables.read(spark, folder, "documents", ["doc_id", "text"]), "largest")
