"""Rule-based quality filter with a hashed n-gram likelihood ratio.

Each document gets word, symbol, line and repetition counts, and the mean log-likelihood ratio of
its n-grams between a trusted corpus and the raw corpus. The n-grams are all words, all pairs of
neighbouring words and the last three characters of each word, with case and punctuation. Words and
pairs tell the vocabulary and its order; endings are a closed set, where broken markup, shouting and
table debris show even in words that never occurred before. Both multinomials count every document
and live in a fixed number of hash buckets, a third for each kind, so the model's size is a parameter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import tables
from matchcast.llm.text import whole, words
from matchcast.session import cut_lineage

BUCKETS = 3 * 16384
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Mean log ratio per n-gram below which a document reads unlike the trusted corpus.
MIN_RATIO = -0.5
SYMBOLS = r"[#*$%&|<>]"


def _hashes(words: str) -> Column:
    """A hash of each word, in order."""
    return F.transform(words, lambda w: F.xxhash64(w))


def _buckets(words: str, hashes: str, buckets: int) -> Column:
    """Hash buckets of every word, every pair of neighbouring words and every word's ending."""
    third = buckets // 3
    bucket = lambda h, kind: (F.pmod(h, F.lit(third)) + kind * third).cast("int")
    first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0)))
    return F.concat(
        F.transform(hashes, lambda h: bucket(h, 0)),
        F.transform(first, lambda h, i: bucket(F.xxhash64(h, F.get(hashes, i + 1)), 1)),
        F.transform(words, lambda w: bucket(F.xxhash64(F.substring(w, -3, 3)), 2)))


def ratio_weights(docs: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket, the log ratio of its smoothed shares in the trusted and in the raw corpus.

    ``docs`` has text and a boolean ``trusted``; the raw corpus is all of it. At most ``buckets``
    counts reach the driver. All weights are 0 where no trusted document has words.
    """
    counts = (
        docs.select("trusted", words(whole()).alias("words")).withColumn("hashes", _hashes("words"))
        .select("trusted", F.explode(_buckets("words", "hashes", buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("every"), F.count_if("trusted").alias("good"))
        .collect()
    )
    every, good = sum(r.every for r in counts), sum(r.good for r in counts)
    weights = [0.0] * buckets
    for r in counts if good else []:
        weights[r.bucket] = math.log((r.good + 1) / (good + buckets) * (every + buckets) / (r.every + 1))
    return weights


def _repeated_words() -> Column:
    """Words inside three-word windows that occur at least twice, from their sorted ``places``.

    A place holds a window's hash above the bits of ``mask`` and its position in them, so equal
    windows are neighbours. Each repeated window adds the words up to the next one, three at most.
    """
    mask = F.col("mask")
    following = F.slice("places", F.lit(2), F.size("places"))
    equal = F.array_compact(F.zip_with("places", following, lambda a, b: F.when(
        a.bitwiseXOR(b).between(0, mask), F.struct(a.bitwiseAND(mask).alias("a"), b.bitwiseAND(mask).alias("b")))))
    return F.sort_array(F.array_distinct(F.concat(equal["a"], equal["b"])))


def _covered(starts: str) -> Column:
    after = lambda i: F.coalesce(F.get(starts, i + 1), F.lit(2**62))
    return F.aggregate(F.transform(starts, lambda p, i: F.least(F.lit(3).cast("long"), after(i) - p)),
                       F.lit(0).cast("long"), lambda n, x: n + x)


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, ``words`` and their ``hashes`` with the counts of each text.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that equal
    an earlier line) and n_repeat_words. A null text has no words.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    count = lambda c: F.size(c).cast("long")
    rows = docs.select("doc_id", whole().alias("text"))
    rows = rows.select(
        "doc_id", words(F.col("text")).alias("words"), lines.alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    rows = rows.select("*", _hashes("words").alias("hashes"))
    rows = rows.withColumn("mask", F.expr("shiftleft(1L, length(bin(size(words)))) - 1"))
    place = lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)).bitwiseAND(
        -1 - F.col("mask")).bitwiseOR(i.cast("long"))
    rows = rows.withColumn("places", F.sort_array(F.slice(
        F.transform("hashes", place), F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0)))))
    rows = rows.withColumn("repeated", _repeated_words())
    return rows.select(
        "doc_id", "words", "hashes", count("words").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (count("lines") - count(F.array_distinct("lines"))).alias("n_dup_lines"),
        _covered("repeated").alias("n_repeat_words"),
    )


def apply_rules(docs: DataFrame, weights: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """Counts and verdict for every document.

    Returns doc_id, the counts of ``text_measures``, base_failed (too short or too repetitive),
    log_ratio (mean weight per n-gram, 0 without words) and kept. Rows with equal ids or texts are
    judged one by one.
    """
    rows = text_measures(docs)
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate(_buckets("words", "hashes", len(weights)), F.lit(0.0), lambda s, b: s + F.get(table, b))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.when(F.col("n_words") > 0, total / (3 * F.col("n_words") - 1)).otherwise(0.0).alias("log_ratio"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_ratio))


def mark_members(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` plus the boolean ``name``: whether doc_id occurs in ``ids``; false for null.

    The ids become bitmaps of 32,768 neighbouring ids each, one bit per id, so that Spark can
    broadcast far more of them before it has to shuffle the texts.
    """
    bitmaps = cut_lineage(ids.where("doc_id is not null").groupBy(
        F.bitmap_bucket_number("doc_id").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias("_bits")))
    member = F.expr("""getbit(cast(conv(hex(substring(
        _bits, cast(bitmap_bit_position(doc_id) div 8 as int) + 1, 1)), 16, 10) as int),
        cast(bitmap_bit_position(doc_id) % 8 as int)) = 1""")
    joined = docs.withColumn("_bucket", F.bitmap_bucket_number("doc_id")).join(bitmaps, "_bucket", "left")
    return joined.withColumn(name, F.coalesce(member, F.lit(False))).drop("_bucket", "_bits")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document against those that reviewers marked as good."""
    docs = tables.read(spark, folder, "documents", ["doc_id", "text"])
    good = tables.read(spark, folder, "labels", ["doc_id", "quality"]).where("quality = 1")
    return apply_rules(docs, ratio_weights(mark_members(docs, good, "trusted")))
