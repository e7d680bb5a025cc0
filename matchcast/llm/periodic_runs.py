"""Periodic runs: stretches of a text in which a passage repeats over and over.

Crawled pages stutter: a menu, a phrase or a table row comes back many times in a row. A run is a
longest stretch of words in which every word equals the one ``period`` words later, for the smallest
such period. Each text is cut into overlapping tiles, whose length grows with the octave of periods;
tiles are solved apart from each other. The fragments then meet by document and period, where those of one run
are stitched together. Tiles stay in the task that has read the text, since shuffling them would
write every word many times; only texts with fragments and the fragments themselves are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.text import BLANKS, in_small_batches, whole
from matchcast.session import cut_lineage

LEAST_REPEATS = 4       # a run holds its period at least so often ...
LEAST_WORDS = 6         # ... and has at least so many words
SHORT_OCTAVES = 11      # periods below 2^11 words share their tiles; longer ones have tiles of their own
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def word_numbers(text: bytes) -> np.ndarray:
    """A number for each word of a text; equal words have equal numbers."""
    numbers, words = defaultdict(count().__next__), text.split()
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def tiles(n: int) -> Iterator[tuple[range, int, int]]:
    """Octaves of periods, start and end of each tile; octave k has periods from 2^k to below 2^(k + 1).

    Neighbours share enough words for the shortest run of the longest of these periods, so each run
    has its first words in some tile that shows it as a run.
    """
    octaves = range(SHORT_OCTAVES)
    while LEAST_REPEATS << octaves.start <= n:
        shared = max(2 * LEAST_REPEATS << octaves[-1], LEAST_WORDS)
        for start in range(0, max(n - shared, 1), 3 * shared):
            yield octaves, start, min(start + 4 * shared, n)
        octaves = range(octaves.stop, octaves.stop + 1)


def boundary_matches(blocks: np.ndarray, longer: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries, and the periods from ``step`` to below twice that at which the Z-function there
    reaches twice the step. ``blocks`` and ``longer`` hash the step and twice the step of words from
    each place on.

    Boundaries lie a step apart, so that every run has one of them early enough. A period that is a
    multiple of a shorter one is left out, which leaves two for each boundary at most.
    """
    rows = -(-(len(longer) - step) // step)
    shifted = longer[step:]
    if rows * step > len(shifted):
        shifted = np.append(shifted, np.zeros(rows * step - len(shifted), np.uint64))
    row, column = np.nonzero(shifted.reshape(rows, step) == longer[:rows * step:step, None])
    at, period = row * step, column + step
    if not len(at):
        return at, period
    # The shortest period at each boundary: a run of that one hides its multiples.
    places, back = np.unique(at, return_inverse=True)
    near = blocks[places[:, None] + np.arange(1, step + 1)] == blocks[places, None]
    root = np.where(near.any(1), near.argmax(1) + 1, period.max() + 1)[back]
    end = at + np.maximum(period - root - step, 0)
    multiple = (root < period) & (period % root == 0)
    multiple[multiple] = blocks[end[multiple]] == blocks[end[multiple] + root[multiple]]
    return at[~multiple], period[~multiple]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def solve(words: np.ndarray, octaves: range) -> set[tuple[int, int, int]]:
    """(period, start, end) of the runs that a tile shows, for the periods of some octaves."""
    found = set()
    longer = mixed(words.astype(np.uint64))
    for octave in range(octaves.stop):
        step = 1 << octave
        if LEAST_REPEATS * step > len(words):
            break
        blocks, longer = longer, mixed(longer[:-step] * np.uint64(0x9E3779B97F4A7C15) + longer[step:])
        if octave not in octaves:
            continue
        boundaries, periods = boundary_matches(blocks, longer, step)
        for period in set(periods.tolist()):
            # Where the text differs from itself one period later; a run lies between two such places.
            differs = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period]), [len(words) - period]])
            after = np.unique(np.searchsorted(differs, boundaries[periods == period]))
            starts, ends = differs[after - 1] + 1, differs[after] + period
            long = ends - starts >= max(LEAST_REPEATS * period, LEAST_WORDS)
            found.update((period, a, b) for a, b in zip(starts[long].tolist(), ends[long].tolist()))
    return found


def fragments(text: bytes) -> list[tuple[int, int, int]]:
    """(period, start, end) of all runs in all tiles of a text."""
    words = word_numbers(text)
    return sorted({(period, start + a, start + b) for octaves, start, end in tiles(len(words))
                   for period, a, b in solve(words[start:end], octaves)})


def without_repeats(text: bytes, runs: list) -> str:
    """The words of a text but for those that a run repeats, joined by single spaces."""
    words = text.split()
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept)).decode()


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``runs``, in order of start and period, and ``collapsed``, the text without them.

    ``runs`` holds start, length and period in words, which ASCII white space separates. ``collapsed``
    has its words joined by single spaces; of every run only the first period stays. A null text
    counts as empty, and such texts have no runs. Repeated rows and ids are treated one by one.
    Input columns named ``runs`` and ``collapsed`` are replaced.
    """
    @F.pandas_udf("array<struct<period:bigint,start:bigint,end:bigint>>")
    def in_tiles(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("period", "start", "end"), f)) for f in fragments(t)] for t in texts])

    @F.pandas_udf("string")
    def collapse(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([without_repeats(t, r) for t, r in zip(texts, runs)], dtype="object")

    docs = in_small_batches(docs).drop("runs", "collapsed")
    text = whole().cast("binary")
    # Stored once: both kinds of rows below start from the fragments.
    tiled = cut_lineage(docs.withColumns({"_fragments": in_tiles(text), "_row": F.monotonically_increasing_id()}))
    plain = tiled.where(F.size("_fragments") == 0).drop("_fragments", "_row").withColumns({
        "runs": F.array().cast(RUNS),
        "collapsed": F.regexp_replace(F.regexp_replace(whole(), f"^{BLANKS}|{BLANKS}$", ""), BLANKS, " ")})
    running = tiled.where(F.size("_fragments") > 0)
    runs = stitch(running.select("_row", F.inline("_fragments")))
    return plain.unionByName(running.drop("_fragments").join(runs, "_row").drop("_row").withColumn("collapsed", collapse(text, "runs")))


def stitch(found: DataFrame) -> DataFrame:
    """All runs of each ``_row`` from the fragments of its tiles.

    Two fragments with the same period belong together if they share a whole period.
    """
    before = Window.partitionBy("_row", "period").orderBy("start", "end")
    furthest = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") + F.col("period") > furthest, F.lit(True)).cast("int")
    return (found.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(before))
            .groupBy("_row", "period", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "end"))).alias("runs"))
            .withColumn("runs", F.transform("runs", lambda r: F.struct(
                r["start"].alias("start"), (r["end"] - r["start"]).alias("length"), r["period"].alias("period")))))
