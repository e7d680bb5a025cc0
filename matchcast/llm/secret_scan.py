"""Secret scan that weighs how widely each candidate is copied.

Fixed patterns find assignments, access keys and hexadecimal tokens. Wider patterns find further
candidates; one of those counts as a secret only where a single owner has it in few different texts,
because a key that many owners or texts publish is a documentation example. Texts are scanned once,
and only the scan's narrow result is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import tables
from matchcast.llm.text import whole
from matchcast.session import cut_lineage

# Kind, pattern, group that holds the secret, and its least length.
BASE = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Candidates that need an owner of their own: mixed-case keys with digits, signed tokens, key blocks.
WIDER = (
    ("mixed", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", 0, 20),
    ("signed", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    ("block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+", 0, 60),
)
SPAN = "array<struct<start:int,rank:int,kind:string,stop:int,secret:binary>>"
MAX_OWNERS = 1
MAX_TEXTS = 20        # different texts of one owner, such as versions of a file, that may hold a live secret
SPANS_AT_ONCE = 256


def find_spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches with their places in characters, short secrets left out.

    The pieces between the matches give the places: a match starts after all earlier pieces and
    matches.
    """
    p = F.lit(pattern)
    found = F.arrays_zip(
        F.regexp_extract_all(text, p, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, p, F.lit(group)).alias("secret"),
        F.split(text, pattern).alias("before"),
    )
    none = F.array().cast(SPAN)

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["before"])
        end = begin + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("stop"), F.unhex(F.md5(m["secret"].cast("binary"))).alias("secret"))
        spans = F.when(F.length(m["secret"]) >= least, F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(spans, state["spans"]).cast(SPAN).alias("spans"))

    def block(state: Column, matches: Column) -> Column:
        done = F.aggregate(matches, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return F.transform(F.array(done), lambda d: F.struct(
            d["at"].alias("at"), F.concat(state["blocks"], F.array(d["spans"])).alias("blocks")))[0]

    # Appending copies an array, so spans gather in short ones, which are joined at the end. The
    # one-element arrays name a value, so that it is computed once.
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
    blocks = F.transform(F.array(found), lambda all_: F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(SPANS_AT_ONCE)), lambda i: F.slice(all_, i, F.lit(SPANS_AT_ONCE))))[0]
    return F.when(text.rlike(pattern), F.flatten(F.aggregate(blocks, start, block)["blocks"])).otherwise(none)


def _all_spans(kinds, first: int) -> Column:
    return F.concat(*[find_spans(F.col("text"), first + i, *kind) for i, kind in enumerate(kinds)])


def _written(spans: Column) -> Column:
    """Spans as kind:start:end by start and kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, owner: str = "source", max_owners: int = MAX_OWNERS,
                 max_texts: int = MAX_TEXTS) -> DataFrame:
    """Every document with its secrets.

    Returns doc_id, n_assign, n_access, n_hex, base_spans and spans (text), n_live (spans whose
    secret has at most ``max_owners`` owners and ``max_texts`` texts) and n_copied (the others). Base
    spans always stay; wider candidates are added where they are live. Repositories are different
    texts and owners are the values of ``owner``; null counts as one owner. Copies of a whole text
    count once, for the first of their owners. A null text is empty; rows that repeat an id or
    a text each get their own row.
    """
    scanned = cut_lineage(
        docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                    whole().alias("text"))
        .select("doc_id", "owner", F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key"),
                _all_spans(BASE, 0).alias("base"), _all_spans(WIDER, len(BASE)).alias("wider"))
    )
    held = scanned.select("doc_id", "owner", "text_key", F.explode(F.concat("base", "wider")).alias("span"))
    owners = (
        held.groupBy("span.secret", "text_key").agg(F.min("owner").alias("owner"))
        .groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("secret").agg(F.count(F.lit(1)).alias("owners"), F.sum("texts").alias("texts"))
    )
    live = (F.col("owners") <= max_owners) & (F.col("texts") <= max_texts)
    # Equal texts have equal secrets, so the verdicts are kept once per text.
    verdicts = (
        held.select("text_key", "span", F.col("span.secret").alias("secret")).distinct()
        .join(owners, "secret")
        .groupBy("text_key").agg(
            F.collect_list(F.when(live & (F.col("span.rank") >= len(BASE)), F.col("span"))).alias("added"),
            F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"))
    )
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    added = F.coalesce("added", F.array().cast(SPAN))
    return scanned.join(verdicts, "text_key", "left").select(
        "doc_id", *[number(kind[0]).alias(f"n_{kind[0]}") for kind in BASE],
        _written(F.col("base")).alias("base_spans"), _written(F.concat("base", added)).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with a digest of the fixed patterns' spans."""
    found = scan_secrets(tables.read(spark, folder, "documents", ["doc_id", "text", "source"]))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_live", "n_copied")
