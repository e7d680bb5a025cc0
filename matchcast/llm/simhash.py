"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

The 64 fingerprint bits are grouped into partitions of correlated bits. If the partitions'
thresholds plus one add up to the greatest distance plus one, any linked pair is within the
threshold of some partition. Dynamic programming picks the thresholds with the least work, from
candidate counts estimated over all fingerprints. Fingerprints that share a key form a block;
inside it every member is compared with those not reached yet, so a block gives at most one link
per member however many of its pairs match. Blocks above a fixed size are split into pairs of
chunks that different tasks compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from matchcast import tables
from matchcast.llm.components import connected_components
from matchcast.llm.text import in_small_batches, whole
from matchcast.session import cut_lineage

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CHUNK = 4096          # members of a block that one task compares with another chunk
GROUP_ROWS = 50_000   # rows that one grouped call works on
ROW_COST = 1000       # work of moving one key, in comparisons of two fingerprints
WORDS_AT_ONCE = 200_000


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text; a bit is set where over half of the shingles' hashes have it."""
    counts, total, tail, rest = np.zeros(BITS, np.int64), 0, [], text.lower()
    while rest:
        words = rest.split(None, WORDS_AT_ONCE)
        rest = words.pop() if len(words) > WORDS_AT_ONCE else b""
        words = tail + words
        if not rest and not total and 0 < len(words) < size:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        tail = words[len(words) - size + 1:] if len(words) >= size else words
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little", signed=True)


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([simhash(t) for t in texts], dtype="int64")


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many have both set."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            x = _bits(batch["fp"].to_numpy()).astype(np.float32)
            n, both = n + len(x), both + x.T @ x
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    rows = prints.select("fp").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for r in rows:
        cells[r["cell"]] = r["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups, each filled with the bits most correlated with it."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p))) + 1e-9
    tied = np.abs(both / max(n, 1) - np.outer(p, p)) / spread
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [left.pop(int(np.argmax(tied[np.ix_(left, left)].sum(1))))]
        while len(group) < BITS * (k + 1) // parts - BITS * k // parts:
            group.append(left.pop(int(np.argmax(tied[np.ix_(left, group)].sum(1)))))
        groups.append(sorted(group))
    return groups


def choose_thresholds(n: int, both: np.ndarray, max_distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """Partitions (bits, threshold) with the least estimated work that still find every pair."""
    n = max(n, 1)
    p = np.diag(both) / n
    differ = 2 * p * (1 - p)
    best = (np.inf, [])
    for parts in range(1, max_distance + 2):
        plans = {0: (0.0, [])}  # by the sum of thresholds plus one
        for bits in group_bits(n, both, parts):
            chance = np.zeros(max_distance + 1)
            chance[0] = 1.0
            for b in bits:
                chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
                chance[0] *= 1 - differ[b]
            work = [0.0] + [n * n / 2 * chance[: t + 1].sum() + ROW_COST * n * comb(len(bits), t)
                            for t in range(max_distance + 1)]
            plans = {
                s: min(((plans[s - k][0] + w, plans[s - k][1] + [(bits, k - 1)] * (k > 0))
                        for k, w in enumerate(work) if s - k in plans), key=lambda x: x[0])
                for s in range(max_distance + 2) if any(s - k in plans for k in range(len(work)))
            }
        best = min(best, plans[max_distance + 1], key=lambda x: x[0])
    return best[1]


def key_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """Bit masks whose equal values bring together all pairs within the partitions' thresholds."""
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    return [signed(sum(1 << b for b in bits if b not in left_out))
            for bits, threshold in plan for left_out in combinations(bits, threshold)]


def spanning_links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first member, others reached from it) of each group of linked fingerprints in a block."""
    while len(prints) > 1:
        first, prints = prints[0], prints[1:]
        todo = [first]
        while todo and len(prints):
            near = np.bitwise_count(prints ^ todo.pop()) <= max_distance
            if near.any():
                reached, prints = prints[near], prints[~near]
                todo.extend(reached)
                yield first, reached


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, chunk: int = CHUNK) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints ``fp`` within ``max_distance`` bits."""
    n, both = bit_statistics(prints)
    masks = key_masks(choose_thresholds(n, both, max_distance))
    fp = F.col("fp")
    keys = prints.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(masks)])).alias("key"))
    large = cut_lineage(keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > chunk))
    chunks = F.ceil(F.coalesce("members", F.lit(1)) / chunk).cast("int")
    rows = keys.join(large, "key", "left").select(
        "fp", "key", chunks.alias("chunks"), F.pmod(F.xxhash64("fp"), chunks).cast("int").alias("own"))
    others = F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), F.col("own")))
    rows = rows.select("fp", "own", F.explode(others).alias("other"), "key").select(
        "fp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))

    def link(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["key", "fp"])
        values, key = block["fp"].to_numpy(), block["key"].to_numpy()
        cuts = np.flatnonzero(np.diff(key)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(key))
        u, v = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for s in np.flatnonzero(ends - starts > 1):
            for first, reached in spanning_links(values[starts[s]:ends[s]], max_distance):
                u.append(reached)
                v.append(np.full(len(reached), first))
        return pd.DataFrame({"u": np.concatenate(u), "v": np.concatenate(v)})

    groups = n * len(masks) // GROUP_ROWS + 1
    return rows.groupBy(F.pmod("key", F.lit(groups)).alias("part")).applyInPandas(
        lambda part, block: link(block), "u long, v long")


def linked_prints(docs: DataFrame, max_distance: int, *keys: Column) -> DataFrame:
    """``keys`` and ``fp`` of every document, its ``component`` and the smallest doc_id in that."""
    prints = cut_lineage(in_small_batches(docs).select("doc_id", *keys, fingerprint(whole().cast("binary")).alias("fp")))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(distinct, max_distance)).select(F.col("node").alias("fp"), "component")
    members = distinct.join(roots, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = cut_lineage(members.join(least, "component").select("fp", "component", "component_id"))
    return prints.join(labels, "fp")


def near_duplicates(docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every document with its fingerprint and the component of documents it is linked to.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest id among the
    documents reachable over links. Texts without words, null ones included, have fingerprint zero
    and link like any other. Rows may repeat ids or texts; a component of null ids alone has a null
    component_id.
    """
    return linked_prints(docs, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents that stay, one of each component: that with the smallest id, null being the largest.

    Rows that repeat an id with another text are judged apart. Rows that repeat both id and text are
    one document and stay or go together.
    """
    key = F.xxhash64(whole())
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_text_key")
    rows = linked_prints(docs, max_distance, key.alias("_text_key")).select("component", rank.alias("rank"))
    stays = rows.groupBy("component").agg(F.min("rank").alias("least"))
    dropped = cut_lineage(rows.join(stays, "component").where("rank != least").select(
        F.col("rank.doc_id").alias("_dropped_id"), F.col("rank._text_key").alias("_dropped_key")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_dropped_id")) & (key == F.col("_dropped_key"))
    return docs.join(dropped, same, "left_anti")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(tables.read(spark, folder, "documents", ["doc_id", "text"]))
