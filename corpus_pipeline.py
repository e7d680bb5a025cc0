"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which ``run`` stores as Parquet and
reads again for the next stage. All stages but the last return the columns of ``documents``, with
any others that the table has. Null ids and texts, repeated ids and empty tables are fine: stages
judge rows by id and text together, and a text without letters goes in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import tables
from matchcast.llm import exact_dedup, language_id, mixing, packing, simhash
from matchcast.llm.text import fold
from matchcast.session import cut_lineage

# Share of the tokens that the mixture keeps; one pass, so that no document comes back as a copy.
MIXTURE_SHARE = 0.9


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with its predicted language; texts without any letter go.

    Where no document has a language to learn from, the readable texts stay as they are.
    """
    net = language_id.train(docs.where(fold() != 0))
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: f"_own_{c}" for c in docs.columns if c != "text"}  # safe from the prediction's column names
    found = language_id.identify(docs.withColumnsRenamed(own), net).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select(*[F.col("lang_pred" if c == "lang" else own.get(c, c)).alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of identical texts."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out domains, languages and sources that are above their target weights."""
    plan = mixing.mixture_plan(docs, budget_share=MIXTURE_SHARE, max_epochs=1)
    return mixing.apply_mixture(docs, plan).where("_copies > 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = cut_lineage(packing.tokenised_pieces(docs, ranks).withColumn("_row", F.monotonically_increasing_id()))
    # Lengths are enough to find the places; the ids join them afterwards, outside of Python.
    return packing.pack_pieces(pieces.drop("ids")).join(pieces.select("_row", "ids"), "_row").drop("_row")


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
