"""Pack tokenised documents into sequences of bounded length, with certified bin counts.

Documents longer than a sequence are cut; every other document stays whole. Pieces are dealt to
groups of bounded size, each packed by best-fit decreasing. A dual feasible function gives a lower
bound on each group's sequences: where the packing meets it, the group is done but for its emptiest
sequence; otherwise the emptier half of its sequences opens again. Opened documents of all groups are
dealt anew to groups of the same bounded size and packed again, as long as that saves sequences.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import tables
from matchcast.llm.text import in_small_batches, whole
from matchcast.session import cut_lineage

CAPACITY = 1024
END = 2                    # id that closes every document
GROUP_PIECES = 10_000
PIECES_AT_ONCE = 1000      # pieces that a worker hands on together
KNOWN_WORDS = 300_000      # words whose ids a worker remembers
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space next to a space, or of a rarer kind: such texts are not cut at spaces.
UNEVEN = re.compile("[\\t\\r\\x0b\\x0c\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")


class WordTokenizer:
    """Byte-level BPE that remembers the ids of words; a space before a word always starts a token.

    The added tokens stand in the JSON file beside the rank file. Each has one id wherever a text
    contains it, and the text on either side is encoded by itself.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.known: dict[str, bytes] = {}
        with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as f:
            added = json.load(f)["added_tokens"]
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def plain(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        parts = self.at_added.split(text)
        return b"".join(self.added[part] if i % 2 else self.between(part) for i, part in enumerate(parts))

    def between(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        if "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " " or UNEVEN.search(text):
            return self.plain(text)
        first, *words = text.split(" ")
        new = list({w for w in words if w not in self.known})
        if new:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
                new = list(set(words))
            ids = np.array(self.bpe.encode_ordinary(" " + " ".join(new)), "<u4")
            ends = np.cumsum(self.lengths[ids])
            cuts = np.searchsorted(ends, np.cumsum([len(w.encode()) + 1 for w in new])) + 1
            raw, at = ids.tobytes(), 0
            for word, cut in zip(new, cuts.tolist()):
                self.known[word] = raw[at * 4:cut * 4]
                at = cut
        return self.plain(first) + b"".join(map(self.known.__getitem__, words))


def tokenised_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. A null text is empty and has the end id
    alone. A document above ``capacity`` ids is cut so that only its first piece is shorter. Rows
    that repeat an id are documents of their own.
    """
    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(ranks_file)  # ends with the task, and its known words too
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if len(rows) >= PIECES_AT_ONCE:
                    yield frame(rows)
                    rows = []
                ids = tokenizer.encode(text) + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield frame(rows)

    texts = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), whole().alias("text"))
    return texts.mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def least_bins(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Lower bound on the sequences that hold ``lengths``, the best over a dual feasible family.

    For each limit k, pieces above capacity - k count as whole sequences and those below k as none.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number = np.append(np.cumsum(count[::-1])[::-1], 0)             # pieces of length i or more
    amount = np.append(np.cumsum((count * np.arange(capacity + 1))[::-1])[::-1], 0)
    k = np.arange(capacity // 2 + 1)
    used = capacity * number[capacity - k + 1] + amount[k] - amount[capacity - k + 1]
    return int(-(-used.max() // capacity))


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of each piece, longest first into the fullest bin with room; room per bin."""
    bins, offsets, room = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0                                                   # bit r: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = open_rooms >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                open_rooms ^= 1 << r
        else:
            r, b = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i] = b, capacity - r
        room[b] = r - size
        if room[b]:
            by_room[room[b]].append(b)
            open_rooms |= 1 << room[b]
    return bins, offsets, room


def _pack_groups(pieces: DataFrame, groups: int, round_: int, capacity: int) -> DataFrame:
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "opened")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(names).schema)

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        bins, offsets, room = best_fit(lengths, capacity)
        room = np.array(room)
        count = 1 if len(room) == least_bins(lengths, capacity) else (len(room) + 1) // 2
        opened = np.zeros(len(room), bool)
        opened[np.argsort(-room, kind="stable")[:count]] = True
        opened &= room > 0
        return rows[names].assign(sequence_id=bins + ((round_ << 20) + key[0] << 24), offset=offsets, opened=opened[bins])

    group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(round_)), F.lit(groups)).alias("group")
    return cut_lineage(pieces.groupBy(group).applyInPandas(
        pack, f"{schema}, sequence_id long, offset long, opened boolean"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) plus sequence_id and offset.

    Lengths lie between 1 and ``capacity``. Full pieces are sequences of their own and never move.
    """
    bins = lambda df: df.select("sequence_id").distinct().count()
    full = pieces.where(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    short = pieces.where(F.col("length") < capacity)
    groups, round_ = short.count() // group_pieces + 1, 0
    packed, done = _pack_groups(short, groups, 0, capacity), [full]
    while groups > 1:
        done.append(packed.where(~F.col("opened")).drop("opened"))
        opened = packed.where("opened")
        groups, round_ = opened.count() // group_pieces + 1, round_ + 1
        again = _pack_groups(opened, groups, round_, capacity)
        if bins(again) >= bins(opened):
            packed = opened
            break
        packed = again
    done.append(packed.drop("opened"))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = tables.read(spark, folder, "documents", ["doc_id", "text"])
    pieces = tokenised_pieces(docs, ranks).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(cut_lineage(pieces))
