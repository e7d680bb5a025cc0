"""Toxic spans: a linear-chain conditional random field over the words of each sentence.

Only whole documents have labels, so the words of the training documents are labelled first: a word
of a toxic document is toxic if it, or how it begins, occurs in toxic documents far more often than
chance allows. The field learns from those words and from the way that toxic words follow each other.
Its forward-backward marginals say how likely each word is toxic. Words above one half form the spans
of a document, and its score is the chance that any of them is toxic (without such words, the highest
marginal).
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import tables
from matchcast.llm.text import fold, in_small_batches, whole

SAMPLE_TOXIC = 1000         # documents that the field learns from, at most
SAMPLE_CLEAN = 2000
SAMPLE_BYTES = 16_000       # of a longer training document, random stretches of so many bytes count
THRESHOLD = 0.7
AT_ONCE = 1 << 20           # bytes of text whose words are scored together
PREFIXES = (4, 5)           # letters of a word's beginning that are features of their own
CHANCE = 0.05               # expected number of words that pass for toxic by mere chance
BASE = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])
STOP = np.array([b in b".!?\n" for b in range(256)])


class Words:
    """The letter sequences of some texts: place, sentence starts and hashed features of each."""

    def __init__(self, texts: list[bytes]):
        data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        edges = np.flatnonzero(np.diff(LETTER[data], prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.text = np.searchsorted(begins, self.start, side="right") - 1
        self.begin = begins
        self.letters = np.cumsum((data & 0xC0) != 0x80)     # code points up to each byte
        stops = np.cumsum(STOP[data])[self.start]
        self.opens = np.diff(stops, prepend=-1) > 0
        self.keys = self._keys(data)

    def _keys(self, data: np.ndarray) -> np.ndarray:
        """A row of hashes for whole words, and one for each length of beginning."""
        size = self.end - self.start
        if not len(size):
            return np.empty((1 + len(PREFIXES), 0), np.uint64)
        powers = np.cumprod(np.full(max(size.max(), 8), BASE))
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first, size)
        word = np.add.reduceat(data[LETTER[data]] * powers[place], first)
        heads, head = [], np.zeros(len(size), np.uint64)
        for k in range(max(PREFIXES)):
            head = head + np.where(size > k, data[np.minimum(self.start + k, len(data) - 1)], 0) * powers[k]
            if k + 1 in PREFIXES:
                heads.append(head)
        return np.array([(h ^ (h >> np.uint64(32))) * BASE + np.uint64(kind) for kind, h in enumerate((word, *heads))])


def products(m: np.ndarray) -> np.ndarray:
    """Products of the first 1, 2, 3 ... of n two-by-two matrices (four rows of n), each scaled to sum 1.

    Neighbours are multiplied pairwise first, so the number of steps grows with the logarithm of n.
    """
    if m.shape[1] < 2:
        return m
    pairs = products(times(m[:, :-1:2], m[:, 1::2]))
    out = np.empty_like(m)
    out[:, 0], out[:, 1::2] = m[:, 0], pairs
    out[:, 2::2] = times(pairs[:, :(m.shape[1] - 1) // 2], m[:, 2::2])
    return out


def times(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    out = np.array([x[0] * y[0] + x[1] * y[2], x[0] * y[1] + x[1] * y[3],
                    x[2] * y[0] + x[3] * y[2], x[2] * y[1] + x[3] * y[3]])
    return out / out.sum(0)


class ToxicField:
    """Weights of features that speak for a toxic word, and of a clean or toxic word before it."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.weights = np.zeros(len(self.keys))
        self.after = np.full(3, -4.0)       # first word of a sentence, after a clean word, after a toxic one
        self.known = np.zeros(1 << 20, bool)
        self.known[self.keys & np.uint64((1 << 20) - 1)] = True

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word and weight number of every feature that the field knows."""
        kind, word = np.nonzero(self.known[keys & np.uint64((1 << 20) - 1)])
        found = keys[kind, word]
        at = np.minimum(np.searchsorted(self.keys, found), max(len(self.keys) - 1, 0))
        same = self.keys[at] == found if len(self.keys) else np.zeros(0, bool)
        return word[same], at[same]

    def marginals(self, opens: np.ndarray, places: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic, and that it is so after each of the three cases."""
        n = len(opens)
        if not n:
            return np.zeros(0), np.zeros((3, 0))
        odds = np.bincount(places[0], self.weights[places[1]], n)
        # How much likelier toxic is than clean, after a clean word and after a toxic one. At the start
        # of a sentence both are alike, which parts it from the sentence before.
        x = [np.exp(np.clip(odds + np.where(opens, self.after[0], a), -30, 30)) for a in self.after[1:]]
        m = np.array([np.ones(n), x[0], np.ones(n), x[1]])
        m /= m.sum(0)
        ahead = products(m)[:2]
        back = products(m[[0, 2, 1, 3]][:, ::-1])[:, ::-1]
        behind = np.ones((2, n))
        behind[:, :-1] = (back[:2] + back[2:])[:, 1:]
        both = ahead * behind
        toxic_now = both[1] / both.sum(0)
        before = np.zeros((2, n))
        before[:, 1:] = ahead[:, :-1]
        before = np.where(opens, [[1.0], [0.0]], before)
        pairs = np.array([before[0] * m[1] * behind[1], before[1] * m[3] * behind[1]])
        every = pairs.sum(0) + before[0] * m[0] * behind[0] + before[1] * m[2] * behind[0]
        pairs /= every
        return toxic_now, np.array([np.where(opens, pairs[0], 0), np.where(opens, 0, pairs[0]), np.where(opens, 0, pairs[1])])

    def fit(self, words: Words, toxic: np.ndarray, rounds: int = 60, rate: float = 1.0) -> ToxicField:
        """Adaptive-gradient ascent on the likelihood of the labelled words, with a slight pull to zero.

        Of the sentences without any known feature one in eight is enough.
        """
        sentence = np.cumsum(words.opens)
        told = np.bincount(sentence[self.places(words.keys)[0]], minlength=len(words.opens) + 1) > 0
        used = told[sentence] | (sentence % 8 == 0)
        opens, toxic, places = words.opens[used], toxic[used], self.places(words.keys[:, used])
        before = np.append(False, toxic[:-1])
        cases = np.array([opens, ~opens & ~before, ~opens & before])
        seen, seen_after = np.full(len(self.keys), 1e-6), np.full(3, 1e-6)
        want = np.bincount(places[1], toxic[places[0]], len(self.keys))
        for _ in range(rounds):
            now, pairs = self.marginals(opens, places)
            step = want - np.bincount(places[1], now[places[0]], len(self.keys)) - 0.01 * self.weights
            step_after = (cases * toxic - pairs).sum(1) - 0.01 * self.after
            seen += step ** 2
            seen_after += step_after ** 2
            self.weights += rate * step / np.sqrt(seen)
            self.after += rate * step_after / np.sqrt(seen_after)
        return self

    def tag(self, texts: list[bytes]) -> list[tuple[float, list[dict]]]:
        """Score and toxic spans of each text; spans are in code points, with an exclusive end."""
        words = Words(texts)
        odds = self.marginals(words.opens, self.places(words.keys))[0]
        scores = np.zeros(len(texts))
        np.maximum.at(scores, words.text, odds)
        likely = odds > 0.5
        clean = np.bincount(words.text[likely], np.log1p(-np.minimum(odds[likely], 1 - 1e-12)), len(texts))
        scores = np.maximum(scores, -np.expm1(clean))
        out = [(s, []) for s in scores.tolist()]
        last = -2
        for i in np.flatnonzero(likely).tolist():
            text, spans = words.text[i], out[words.text[i]][1]
            origin = words.letters[words.begin[text]] - 1
            place = [int(words.letters[x] - 1 - origin) for x in (words.start[i], words.end[i])]
            if last == i - 1 and spans and not words.opens[i]:
                spans[-1]["end"] = place[1]
            else:
                spans.append({"start": place[0], "end": place[1]})
            last = i
        return out


def first_copies(words: Words, n: int) -> np.ndarray:
    """Whether each of ``n`` texts is the first with its wording; of near copies only one is a witness.

    Texts are copies if the least hash of their five-word sequences is the same, for one of three hashes.
    """
    fives = sum(np.roll(words.keys[0], -k) * np.uint64(2 * k + 1) for k in range(5))
    first = np.ones(n, bool)
    for salt in np.array([0x632BE59BD9B4E019, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64):
        least = np.full(n, np.iinfo(np.uint64).max)
        h = (fives ^ salt) * BASE
        np.minimum.at(least, words.text, h ^ (h >> np.uint64(29)))
        here = np.zeros(n, bool)
        here[np.unique(least, return_index=True)[1]] = True
        first &= here
    return first


def toxic_words(words: Words, labels: np.ndarray) -> np.ndarray:
    """Which words of toxic documents are toxic, judged by the documents that share their features.

    A feature counts if toxic documents hold it nearly alone, and so many of them that of all the
    features as frequent as it, fewer than ``CHANCE`` would do so by accident.
    """
    witness = first_copies(words, len(labels))
    share = labels[witness].mean()
    heard = np.flatnonzero(witness[words.text])
    marked = np.zeros(len(words.text), bool)
    for keys in words.keys:
        order = heard[np.lexsort((words.text[heard], keys[heard]))]
        k, t = keys[order], words.text[order]
        new = np.append(True, (k[1:] != k[:-1]) | (t[1:] != t[:-1]))
        kinds, number, documents = np.unique(k[new], return_inverse=True, return_counts=True)
        toxic = np.bincount(number, labels[t[new]], len(kinds))
        rarer = np.searchsorted(np.sort(documents), documents)
        alone = (documents - toxic) * share <= 0.02 * toxic * (1 - share)
        surprise = toxic * -np.log(max(share, 1e-9))
        marked |= np.isin(keys, kinds[alone & (surprise > np.log((len(kinds) - rarer) / CHANCE))])
    return marked & labels[words.text].astype(bool)


def stretches(text: bytes, size: int = 1000) -> bytes:
    """A text of at most ``SAMPLE_BYTES``: if it is longer, pieces of it, chosen by their hash."""
    if len(text) <= SAMPLE_BYTES:
        return text
    pieces = [text[i:i + size] for i in range(0, len(text), size)]
    return b"\n".join(sorted(pieces, key=zlib.crc32)[:SAMPLE_BYTES // size])


def train(labelled: DataFrame, docs: DataFrame) -> ToxicField:
    """Fit on a sample of the ``labelled`` ids (doc_id, toxic), drawn by hash.

    At most ``SAMPLE_TOXIC`` and ``SAMPLE_CLEAN`` documents and ``SAMPLE_BYTES`` of each reach the
    driver. Null labels and ids are left out; repeated ones count once. Without toxic or without clean
    documents the field knows no toxic word.
    """
    usable = labelled.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic")).distinct()
    drawn = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for kind, most in ((True, SAMPLE_TOXIC), (False, SAMPLE_CLEAN))]

    @F.pandas_udf("binary")
    def some(texts: pd.Series) -> pd.Series:
        return texts.map(stretches)

    rows = (in_small_batches(docs).select("doc_id", whole().cast("binary").alias("text"))
            .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("doc_id", "toxic", some("text").alias("text")).collect())
    rows = sorted({(r.doc_id, r.toxic, bytes(r.text)) for r in rows})
    labels = np.array([r[1] for r in rows], float)
    if not 0 < labels.sum() < len(labels):
        return ToxicField(np.empty(0, np.uint64))
    words = Words([r[2] for r in rows])
    toxic = toxic_words(words, labels)
    return ToxicField(words.keys[:, toxic]).fit(words, toxic)


def tag_documents(docs: DataFrame, field: ToxicField, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` plus score (0 to 1, higher is more toxic), predicted (1 from ``threshold`` on) and spans.

    ``spans`` holds start and end of toxic passages in code points. Null and empty texts, and those
    without letters, score 0. Input columns of these names are replaced; repeated rows are scored alike.
    """
    @F.pandas_udf("struct<score:double,spans:array<struct<start:bigint,end:bigint>>>")
    def tagged(texts: pd.Series) -> pd.DataFrame:
        out, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= AT_ONCE:
                out += field.tag(group)
                group, size = [], 0
        return pd.DataFrame(out + (field.tag(group) if group else []), columns=["score", "spans"])

    found = in_small_batches(docs).drop("score", "predicted", "spans").withColumn("_tagged", tagged(whole().cast("binary")))
    return found.select("*", "_tagged.*").drop("_tagged").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out of the training."""
    docs = tables.read(spark, folder, "documents", ["doc_id", "text"])
    labels = tables.read(spark, folder, "labels", ["doc_id", "toxic"])
    field = train(labels.where(fold(folds=3) != 1), docs)
    return tag_documents(docs.withColumn("held_out", fold(folds=3) == 1), field).select(
        "doc_id", "held_out", "score", "predicted", "spans")
