"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One or more ASCII white-space characters; everything else belongs to a word.
BLANKS = r"[ \t-\r]+"
BATCH_BYTES = 4 << 20


def whole(text: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order, an empty array where it has none."""
    return F.array_remove(F.split(text, BLANKS), "")


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """A repeatable fold number from the decimal form of an id; a null id falls in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session now hands rows to Python functions a few megabytes at a time.

    Spark's own limit counts rows, so long texts would fill a worker's memory.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs
